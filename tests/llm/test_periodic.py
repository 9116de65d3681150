"""Runs of words against a search that tries every start and period."""

from __future__ import annotations

import random

import numpy as np
import pytest

from starloom.llm import periodic


def runs_of(words):
    """All (start, length, period): smallest periods of stretches that cannot be extended."""
    found, n = {}, len(words)
    for q in range(1, n // 4 + 1):
        i = 0
        while i + q < n:
            if words[i] != words[i + q]:
                i += 1
                continue
            start = i
            while i + q < n and words[i] == words[i + q]:
                i += 1
            length = i + q - start
            if length >= max(6, 4 * q):
                found.setdefault((start, length), q)
    return sorted((s, n, q) for (s, n), q in found.items())


def collapsed(words, runs):
    gone = {i for s, n, q in runs for i in range(s + q, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def made_up(rng, letters):
    """Words with planted repeats of repeats."""
    out = []
    while len(out) < rng.randint(0, 120):
        piece = [rng.choice(letters) for _ in range(rng.randint(1, 9))] * rng.choice([1, 1, 3, 4, 5, 9])
        out += (piece + [rng.choice(letters)]) * rng.choice([1, 1, 1, 4])
    return out


@pytest.mark.parametrize("letters", ["ab", "abc", "abcdefghijkl"])
def test_runs_equal_a_full_search(letters):
    rng = random.Random(len(letters))
    texts = [made_up(rng, letters) for _ in range(300)]
    numbers = np.array([ord(w) for t in texts for w in t], np.int64)
    text, runs = periodic.find_runs(numbers, np.array([len(t) for t in texts]))
    got = [[] for _ in texts]
    for t, run in zip(text, runs.tolist()):
        got[t].append(tuple(run))
    for words, own in zip(texts, got):
        assert sorted(own) == runs_of(words)
        assert [(s, q) for s, _, q in own] == sorted((s, q) for s, _, q in own)


def test_collapsed_texts(spark):
    rng = random.Random(3)
    texts = [" ".join(made_up(rng, ["x", "déjà", "y\xa0z", "\x1c"])) for _ in range(40)]
    texts += [None, "", " \t\n", "  one\x0btwo\x0c ", "a " * 7, "the same row", "the same row", "b\r\n" * 5]
    docs = spark.createDataFrame([(i % 46, t, 1, 2) for i, t in enumerate(texts)],
                                 "doc_id long, text string, runs int, collapsed int")
    got = sorted((r["doc_id"], r["collapsed"], tuple(map(tuple, r["runs"]))) for r in periodic.collapse_runs(docs).collect())
    want = []
    for i, text in enumerate(texts):
        words = [w.decode() for w in (text or "").encode().split()]
        runs = runs_of(words)
        want.append((i % 46, collapsed(words, runs), tuple(sorted(runs, key=lambda r: (r[0], r[2])))))
    assert got == sorted(want)


def test_empty_table_and_very_long_texts(spark, monkeypatch):
    schema = "doc_id long, text string"
    assert periodic.collapse_runs(spark.createDataFrame([], schema)).collect() == []
    rng = random.Random(5)
    line = [str(rng.random()) for _ in range(3_000)]
    long = [str(rng.random()) for _ in range(100_000)] + line * 5 + ["end"]
    docs = spark.createDataFrame([(1, " ".join(long)), (2, "w " * 500_000), (3, "few words")], schema)
    got = {r["doc_id"]: r for r in periodic.collapse_runs(docs).collect()}
    assert [tuple(r) for r in got[1]["runs"]] == [(100_000, 15_000, 3_000)]
    assert got[1]["collapsed"] == " ".join(long[:103_000] + ["end"])
    assert [tuple(r) for r in got[2]["runs"]] == [(0, 500_000, 1)] and got[2]["collapsed"] == "w"


def test_texts_are_the_same_in_any_portions(monkeypatch):
    import pyarrow as pa

    rng = random.Random(9)
    batch = pa.RecordBatch.from_arrays([pa.array(range(60)), pa.array([" ".join(made_up(rng, "abcd")) for _ in range(60)])],
                                       ["id", "text"])
    whole = periodic._collapse(batch.column(1))[1].to_pylist()
    monkeypatch.setattr(periodic, "TEXT_AT_ONCE", 300)
    parts = list(periodic._portions(batch))
    assert len(parts) > 5 and [t for p in parts for t in periodic._collapse(p.column(1))[1].to_pylist()] == whole
