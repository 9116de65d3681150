"""Operators on documents, against brute-force versions on rows made up for the tests.

All secrets, tokens and corrupted texts in here are made up.
"""

from __future__ import annotations

import collections
import hashlib
import json
import random
import re
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from starloom.llm import classifier, mixing, packing, quality_rules, repeats, secrets, simhash, token_files
from starloom.llm.components import connected_components
from starloom.llm.tokens import WordEncoder, tokenizer_path

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, row int"


def _text(rng: random.Random, words: int) -> str:
    return " ".join(rng.choice("alder birch cedar elm fir hazel maple oak pine yew the of and".split())
                    for _ in range(words))


@pytest.fixture(scope="module")
def rows():
    """Odd rows too: nulls, empty and long texts, repeated rows, one id with two texts, clashing columns."""
    rng = random.Random(4)
    passage = _text(rng, 60)
    texts = [_text(rng, rng.randint(0, 120)) for _ in range(40)]
    texts += [passage + " " + _text(rng, 30), _text(rng, 9) + "\n" + passage, passage, passage + " elm"]
    texts += [None, "", " \n", "é" * 300, "x " * 4000, "\0" * 150 + "a", "naïve  café\n\n漢字"]
    found = [(i, t, "en", f"s{i % 3}", 0, "big", 1) for i, t in enumerate(texts)]
    return found + [(5, texts[5], "en", "s2", 0, "big", 1), (6, passage, None, None, None, None, None),
                    (None, passage, "en", "s0", 0, "big", 1), (None, None, None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_components_follow_chains(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, 101), (101, 100), (7, 7)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == {**dict.fromkeys(range(31), 0), 100: 100, 101: 100}


def _brute_removed(texts: list[str], length: int) -> list[bytes]:
    seen, masks = set(), []
    for data in texts:
        mask = bytearray(len(data))
        for at in range(len(data) - length + 1):
            window = data[at:at + length]
            if window in seen:
                mask[at:at + length] = b"\1" * length
            seen.add(window)
        masks.append(bytes(mask))
    return masks


def test_repeats_match_comparing_every_window(docs, rows, empty):
    order = sorted({(r[0] is not None, r[0] or 0, r[1] or "") for r in rows if r[0] != 6})
    found = repeats.remove_repeats(docs.where("doc_id <> 6 or doc_id is null"), 100).collect()
    data = [t.encode() for _, _, t in order]
    want = collections.defaultdict(set)
    for (known, doc, _), text, mask in zip(order, data, _brute_removed(data, 100)):
        kept = bytes(c for c, m in zip(text, mask) if not m)
        want[doc if known else None].add((len(text), sum(mask), len(re.findall(b"\1+", mask)), kept))
    # Rows without an id are ordered among themselves by a hash, so only their lengths are fixed.
    for row in found:
        if row.doc_id is not None:
            assert (row.n_bytes, row.n_removed, row.n_spans, bytes(row.kept)) in want[row.doc_id]
    assert len(found) == len([r for r in rows if r[0] != 6])
    assert repeats.remove_repeats(empty).count() == 0


@pytest.mark.parametrize("alphabet", [b"a", b"ab", b"abc \0"])
def test_bucket_repeats_on_periodic_and_random_bytes(alphabet):
    rng = random.Random(1)
    for _ in range(60):
        length = rng.choice([20, 33])
        blocks = [bytes(rng.choice(alphabet) for _ in range(rng.randint(5, 60))) for _ in range(3)]
        texts = [b"".join(rng.choice(blocks) for _ in range(rng.randint(0, 5))) for _ in range(6)]
        found = [s for i, t in enumerate(texts) for s in repeats.stretches((i, 0), t, length)]
        rng.shuffle(found)
        masks = [bytearray(len(t)) for t in texts]
        for doc, _, start, end in repeats.bucket_repeats(found, length):
            masks[doc][start:end] = b"\1" * (end - start)
        assert [bytes(m) for m in masks] == _brute_removed(texts, length)


def test_prefix_intervals_list_every_group():
    found = {(n, tuple(sorted(m))) for n, m in repeats.prefix_intervals([b"aab", b"aac", b"ab", b"b", b"aab"])}
    assert found == {(3, (0, 4)), (2, (0, 1, 4)), (1, (0, 1, 2, 4)), (0, (0, 1, 2, 3, 4))}


def test_quality_measures(docs, rows, empty):
    def measure(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = collections.Counter(zip(words, words[1:], words[2:]))
        inside = {i + k for i in range(len(words) - 2) for k in range(3) if windows[tuple(words[i:i + 3])] > 1}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
                len(lines) - len(set(lines)), len(inside))

    found = quality_rules.quality_verdicts(docs).collect()
    got = [tuple(r)[1:6] for r in found]
    assert collections.Counter(got) == collections.Counter(measure(r[1]) for r in rows)
    assert all(r.base_failed == (r.n_words < 50 or 2 * r.n_repeat_words > r.n_words) for r in found)
    assert not any(r.kept and r.base_failed for r in found)
    assert quality_rules.quality_verdicts(empty).count() == 0


def test_profile_far_from_the_language_is_rejected(spark):
    rng = random.Random(2)
    clean = [(i, _text(rng, 150), "en") for i in range(60)]
    rows = [*clean, (99, " ".join(w + "%%%#" for w in clean[0][1].split()), "en")]
    found = quality_rules.quality_verdicts(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    verdicts = {r.doc_id: (r.class_distance > 0.25) for r in found.collect()}
    assert [k for k, far in verdicts.items() if far] == [99]


@pytest.mark.parametrize("labelled", [True, False])
def test_texts_without_a_language_are_judged_by_the_nearest(spark, labelled):
    rng = random.Random(4)
    rows = []
    for lang, n in (("en", 60), ("de", 6), ("fr", 6), ("es", 6)):
        words = [*quality_rules.COMMON_WORDS[lang], *(f"{lang}wort{c}" for c in "abcdefghijkl")]
        for i in range(n):
            rows.append((len(rows), " ".join(rng.choices(words, k=150)), lang if labelled and i % 2 else None))
    noisy = " ".join(w + "%%%#" for w in rows[0][1].split())
    one_word = " ".join("the" if i % 2 else f"w{i}" for i in range(150))
    rows += [(98, noisy, None), (99, one_word, None)]
    found = quality_rules.quality_verdicts(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert sorted(r.doc_id for r in found.collect() if not r.kept) == [98, 99]


def test_secrets_match_searching_the_whole_text():
    rng = random.Random(3)
    parts = ["password", "Token", "=", ":", " ", "'", "abc", "AKIA", "AKIAABCDEFGHIJKL0", "0123456789abcdef", "é", "İ",
             "ſecret", "secret", "api_key", "x" * 8, "\n", "f"]
    assign = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    for _ in range(4000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 25)))
        want = [("assign", *m.span()) for m in re.finditer(assign, text, re.ASCII | re.IGNORECASE) if len(m[2]) >= 8]
        want += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
        want += [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
        assert sorted(secrets.find_secrets(text)) == sorted(want)
    assert secrets.find_secrets(None) == []


def test_token_checksum_decides():
    body, digits, value = "Ab3" * 10, "", zlib.crc32(("Ab3" * 10).encode())
    for _ in range(6):
        value, digit = divmod(value, 62)
        digits = secrets.BASE62[digit] + digits
    good = f"see ghp_{body}{digits} here"
    assert secrets.find_secrets(good) == [("checked_token", 4, 44)]
    assert secrets.find_secrets(good.replace("Ab3", "Ab4", 1)) == []
    assert secrets.redact(good) == "see [secret] here"


def test_redaction_keeps_rows_and_columns(docs, spark):
    out = secrets.redact_secrets(docs)
    assert out.schema == docs.schema
    assert out.exceptAll(docs).count() == 0
    one = spark.createDataFrame([(1, "password=abcdefgh1 ok", 21)], "doc_id long, text string, n_chars long")
    assert secrets.redact_secrets(one).collect()[0][1:] == ("[secret] ok", 11)


def _fingerprint(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 3]), 42) for i in range(max(1, len(words) - 2))] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups(docs, rows, empty):
    found = simhash.simhash_groups(docs).collect()
    prints = [(r[0], _fingerprint(r[1])) for r in rows]
    assert sorted((r.doc_id or -1, r.fp % 2**64) for r in found) == sorted((a or -1, b) for a, b in prints)
    group = {p: {p} for _, p in prints}
    for p in list(group):
        for q in list(group):
            if (p ^ q).bit_count() <= 2 and group[p] is not group[q]:
                group[p] |= group[q]
                for x in group[p]:
                    group[x] = group[p]
    for r in found:
        assert r.component_id == min(d for d, p in prints if d is not None and p in group[r.fp % 2**64])
    assert simhash.simhash_groups(empty).count() == 0
    kept = simhash.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    least = [min(d for d, p in prints if d is not None and p in own) for own in {frozenset(g) for g in group.values()}]
    assert sorted(r.doc_id for r in kept.collect()) == sorted(least)


@pytest.mark.parametrize("pairwise", [512, 2])
def test_bucket_links_equal_all_pairs(monkeypatch, pairwise):
    monkeypatch.setattr(simhash, "PAIRWISE_BUCKET", pairwise)
    rng = np.random.default_rng(0)
    prints = np.unique((rng.integers(0, 2**62, 20)[:, None] ^ (1 << rng.integers(0, 62, (20, 30)))).astype(np.uint64))
    near = np.argwhere(np.bitwise_count(prints[:, None] ^ prints) <= 2)
    want = simhash.local_labels(len(prints), near[:, 0], near[:, 1])
    keys = [(i, int(p & simhash._masks(5, i, 2)), int(p)) for i in range(5) for p in prints]
    first, key, value = map(np.array, zip(*sorted(keys)))
    a, b = simhash.bucket_links(first, key.astype(np.uint64), value.astype(np.uint64), 2, 5)
    got = simhash.local_labels(len(prints), np.searchsorted(prints, a), np.searchsorted(prints, b))
    assert (got == want).all()


def test_encoder_equals_the_library():
    rng = random.Random(3)
    parts = [" ", "  ", "\n", "\t", "\xa0", "\x1d", "'s", "'", "ll", "é", "é", "Σ", "12", "$$", "a", "The", ",",
             "<|endoftext|>", "İ", "漢字", "🙂", "\r\n"]
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        encoder = WordEncoder(tokenizer_path(name))
        texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 14))) for _ in range(3000)]
        assert [x.tolist() for x in encoder.encode(texts)] == [encoder.encode_whole(t) for t in texts]
        assert [len(x) for x in encoder.encode([None, ""])] == [0, 0]


@pytest.mark.parametrize("n", [1, 2, 64, 5000, 300_000])
def test_token_block_round_trip(n):
    ids = (np.random.default_rng(n).zipf(1.3, n) % 50_000).astype("<u2")
    freq = token_files.Frequencies.from_counts(np.bincount(ids, minlength=1 << 16))
    block = token_files.encode_block(ids, freq)
    assert (token_files.decode_block(block, freq, freq.owners()) == ids).all()
    if n == 300_000:
        second = token_files.decode_block(block, freq, freq.owners(), range(1, 2))
        assert (second == ids[token_files.SECTION_STEPS * token_files.LANES:]).all()
        with pytest.raises(ValueError):
            damaged = bytearray(block)  # a deliberately corrupted block
            damaged[-9] ^= 1
            token_files.decode_block(bytes(damaged), freq, freq.owners())


def test_token_files_read_back(docs, rows, empty, scratch, spark):
    token_files.write_token_files(docs, f"{scratch}/tokens")
    found = token_files.read_token_files(spark, f"{scratch}/tokens").orderBy("start").collect()
    encoder = WordEncoder(tokenizer_path("byte_bpe_50k.json"))
    want = collections.Counter((r[0], np.array([*encoder.encode_whole(r[1] or ""), 0], "<u4").tobytes()) for r in rows)
    assert collections.Counter((r.doc_id, bytes(r.ids)) for r in found) == want
    assert [r.doc_id or -1 for r in found] == sorted(r[0] or -1 for r in rows)
    assert [r.start for r in found] == np.cumsum([0, *(len(r.ids) // 4 for r in found)])[:-1].tolist()
    token_files.write_token_files(empty, f"{scratch}/no-tokens")
    assert token_files.read_token_files(spark, f"{scratch}/no-tokens").count() == 0


def test_vocabulary_beyond_two_bytes(spark, scratch):
    with open(tokenizer_path("byte_bpe_50k.json"), encoding="utf-8") as file:
        vocabulary = json.load(file)
    for token in vocabulary["added_tokens"]:
        token["id"] += 40_000
    vocabulary["model"]["vocab"] = {token: i + 40_000 for token, i in vocabulary["model"]["vocab"].items()}
    with open(f"{scratch}/moved.json", "w", encoding="utf-8") as file:
        json.dump(vocabulary, file)
    texts = ["The quick brown fox, naturally.", None, "Étude in E"] * 40
    docs = spark.createDataFrame([(None if i % 3 == 0 else i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    token_files.write_token_files(docs, f"{scratch}/moved", f"{scratch}/moved.json")
    found = [np.frombuffer(r.ids, "<u4").tolist() for r in token_files.read_token_files(spark, f"{scratch}/moved").collect()]
    encoder = WordEncoder(tokenizer_path("byte_bpe_50k.json"))
    assert sorted(found) == sorted([*(i + 40_000 for i in encoder.encode_whole(t or "")), 0] for t in texts)


def test_encoder_remembers_words_without_changing_ids(monkeypatch):
    from starloom.llm import tokens

    monkeypatch.setattr(tokens, "WORDS_KEPT", 50)
    monkeypatch.setattr(tokens, "TEXT_AT_ONCE", 200)
    rng = random.Random(8)
    words = ["the", "Émile", "naïve.", "x1", "don't", "(so)", "straße", "日本", *(f"w{i}ord" for i in range(90))]
    texts = ["\n".join(" ".join(rng.choices(words, k=5)) for _ in range(3)) for _ in range(200)]
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        encoder = WordEncoder(tokenizer_path(name))
        assert [x.tolist() for x in encoder.encode(texts)] == [encoder.encode_whole(t) for t in texts]


def test_fullest_equals_trying_all():
    rng = random.Random(0)
    for _ in range(200):
        counts = {rng.randint(1, 30): rng.randint(1, 3) for _ in range(5)}
        capacity = rng.randint(1, 80)
        sums = {0}
        for length, n in counts.items():
            sums = {s + k * length for s in sums for k in range(n + 1)}
        chosen = packing.fullest(capacity, counts)
        assert all(counts[x] >= n for x, n in chosen.items())
        assert sum(x * n for x, n in chosen.items()) == max(s for s in sums if s <= capacity)


def test_packing_places_every_token_once(docs, rows, empty):
    found = packing.pack_documents(docs, capacity=64).collect()
    encoder = WordEncoder(tokenizer_path("word_bpe_49k.json"))
    want = collections.Counter()
    for r in rows:
        data = np.array([*encoder.encode_whole(r[1] or ""), 0], "<u4").tobytes()
        for i in range(0, len(data), 256):
            want[r[0], i // 256, i // 4, zlib.crc32(data[i:i + 256])] += 1
    assert collections.Counter((r.doc_id, r.piece, r.start, r.ids_crc32) for r in found) == want
    ends: dict = {}
    for r in sorted(found, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 64 and len(ends) <= -(-sum(ends.values()) // 64) + 1
    assert packing.pack_documents(empty).count() == 0


def test_mix_meets_targets(spark, docs, rows, empty):
    rng = random.Random(8)
    made = [(i, _text(rng, rng.randint(1, 60)), f"s{i % 4 if i % 5 else 0}") for i in range(3000)]
    table = spark.createDataFrame(made, "doc_id long, text string, source string")
    found = mixing.mix_sources(table).select("row.doc_id", "row.source", "size", "source_size", "target", "taken").collect()
    total = sum(r.size for r in found)
    by_source = {r.source: r for r in found}
    assert sum(r.target for r in by_source.values()) == pytest.approx(total)
    for source, r in by_source.items():
        assert r.target <= 3 * r.source_size
        assert sum(x.taken for x in found if x.source == source) == pytest.approx(r.target, abs=5)
    assert all(r.taken <= 3 * r.size for r in found)
    again = mixing.mix_sources(table.repartition(7)).select("row.doc_id", "taken").collect()
    assert sorted(again) == sorted((r.doc_id, r.taken) for r in found)
    assert mixing.mix_sources(docs).count() == len(rows)
    assert mixing.apply_mix(docs).columns == docs.columns
    assert mixing.mix_sources(empty).count() == 0


def test_targets_spill_over_to_sources_with_room(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), (None, 500)], "source string, source_size long")
    found = {r.source: r.target for r in mixing.source_targets(sizes, (5, 2, 1), 3).collect()}
    assert found == pytest.approx({"a": 30.0, "b": 1480 * 2 / 3, None: 1480 / 3})


def test_classifier_on_held_out_texts(spark, docs, empty):
    rng = random.Random(6)
    made = [(i, _text(rng, 80), 1) if i % 3 else (i, " ".join(w.upper() + "!!" for w in _text(rng, 80).split()), 0)
            for i in range(300)]
    table = spark.createDataFrame([r[:2] for r in made], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in made] + [(None, 1), (3, None)], "doc_id long, quality int")
    network = classifier.fit_quality(table, labels)
    scored = table.select("doc_id", classifier.held_out(F.col("doc_id")).alias("out"),
                          classifier.quality_score(F.col("text"), network).alias("s")).where("out").collect()
    assert len(scored) > 50 and all((r.s >= 0.5) == bool(r.doc_id % 3) for r in scored)
    assert classifier.keep_good(docs, network).columns == docs.columns
    unlabelled = classifier.fit_quality(docs, labels.limit(0))
    assert classifier.keep_good(docs, unlabelled).count() == docs.count()
    assert classifier.keep_good(empty, network).count() == 0


def test_long_text_scores_like_its_chunks():
    network = classifier.untrained()
    table = network.table()
    codes = classifier.state_codes("Word, 12 *** ébène\n" * 40)
    means = classifier._chunk_means(table, codes)
    want = [table[:, codes[i:i + 256]].mean(axis=1) for i in range(0, len(codes) - 128, 128)]
    assert np.allclose(means, want, atol=1e-4)
    assert hashlib.sha256(table.tobytes()).digest() == hashlib.sha256(classifier.untrained().table().tobytes()).digest()
