"""License phrases and notices against plain loops over words and lines."""

from __future__ import annotations

import random
import re

import pyarrow.parquet as pq
import pytest

from starloom.llm import licenses, queries

BETWEEN = re.compile(r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return [w for w in BETWEEN.split(lowered) if w]


def places_of(text):
    words = words_of(text)
    return sorted((i, label) for phrase, label in licenses.PHRASES.items() for k in [len(phrase.split())]
                  for i in range(len(words)) if words[i:i + k] == phrase.split())


def lines_of(text, share):
    out = []
    for number, line in enumerate((text or "").split("\n")):
        words = set(words_of(line))
        for label, notice in licenses.NOTICES:
            own = set(words_of(notice))
            if len(words & own) >= share * len(own) - 1e-9:
                out.append((number, label, len(words & own) / len(own)))
    return sorted(out)


def _found(spark, texts, share):
    docs = spark.createDataFrame([(i % 70, t, 1, "x") for i, t in enumerate(texts)],
                                 "doc_id long, text string, lines int, places string")
    return sorted((r["doc_id"], r["n_words"], [tuple(p) for p in r["places"]], sorted(map(tuple, r["lines"])))
                  for r in licenses.find_licenses(docs, least_share=share).collect())


@pytest.mark.parametrize("share", [0.5, 0.8, 0.9, 1.0])
def test_scan_equals_plain_loops(spark, share):
    rng = random.Random(11)
    vocabulary = sorted(set().union(*[licenses.notice_words(n) for _, n in licenses.NOTICES])) + ["house", "é", "lİcense"]
    texts = [None, "", "\n\n", "MIT\nLicense", "mit license MIT LICENSE mit-license", "General public  license",
             "the Kernel mit license", "commit license", "z " * 200_000 + "\nReleased under the MIT License.", "same", "same"]
    for _ in range(60):  # notices with words lost, added and moved
        lines = []
        for _ in range(rng.randint(1, 4)):
            line = [w for w in rng.choice(licenses.NOTICES)[1].split() if rng.random() > 0.12]
            line += rng.sample(vocabulary, rng.randint(0, 12))
            rng.shuffle(line)
            lines.append(" ".join(line))
        texts.append("\n".join(lines))
    want = sorted((i % 70, len(words_of(t)), places_of(t), lines_of(t, share)) for i, t in enumerate(texts))
    assert _found(spark, texts, share) == want


def test_empty_table(spark):
    assert licenses.find_licenses(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_query_reports_every_document(spark, odd_dir):
    docs = pq.read_table(f"{odd_dir}/documents.parquet", columns=["doc_id", "text"]).to_pylist()
    got = {r["doc_id"]: tuple(r)[1:] for r in queries.scan_licenses(spark, odd_dir).collect()}
    assert len(got) == len(docs)
    for d in docs:
        places, lines = places_of(d["text"]), lines_of(d["text"], licenses.LEAST_SHARE)
        base = {label for _, label in places}
        starts = [i for i, _ in places]
        assert got[d["doc_id"]] == pytest.approx((
            len(words_of(d["text"])), len(places), min(starts, default=None), max(starts, default=None),
            ",".join(sorted(base)), ",".join(sorted(base | {label for _, label, _ in lines})),
            1.0 if places else max((s for _, _, s in lines), default=0.0)))
    assert any(r[4] != r[5] for r in got.values())
