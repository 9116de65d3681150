"""Parallel numbering equals a global ordering; the split is exact, disjoint and stable."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from starloom.operators import keys
from starloom.operators.facts import number_by_year_and_price
from starloom.operators.keys import dense_key_parallel, dense_key_window
from starloom.operators.split import split_exact


def _rows(n=3000, seed=7):
    rng = random.Random(seed)
    rows = [(i, rng.randint(1990, 2024), rng.choice([100, 200, 300, None]), rng.random())
            for i in range(n)]
    return rows


def test_parallel_numbering_matches_window(spark):
    df = spark.createDataFrame(_rows(), "id long, year int, price int, x double")
    order = ["year", "price", "id"]
    want = {r["id"]: r["k"] for r in dense_key_window(df, order, "k").collect()}
    for parts in (1, 3, 17):
        shuffled = df.repartition(parts, "x")
        got = {r["id"]: r["k"] for r in dense_key_parallel(shuffled, order, "k", 5).collect()}
        assert got == want
    assert sorted(want.values()) == list(range(1, len(want) + 1))


def test_parallel_numbering_with_hot_value(spark):
    # A third of the rows share the leading sort value.
    rows = [(i, 2020 if i % 3 == 0 else 1990 + i % 30) for i in range(3000)]
    df = spark.createDataFrame(rows, "id long, year int")
    keyed = dense_key_parallel(df, ["year", "id"], "k", 7)
    got = [r["id"] for r in keyed.orderBy("k").collect()]
    assert got == [i for i, _ in sorted(rows, key=lambda r: (r[1], r[0]))]


def test_numbering_by_cells_matches_window(spark, monkeypatch):
    rows = [*_rows(), (3000, None, 100, 0.1), (3001, None, None, 0.2), (3002, -5, 300, 0.3), (3003, 2020, -1, 0.4)]
    df = spark.createDataFrame([(i, year, price, i % 7, x) for i, year, price, x in rows],
                               "id long, year int, price int, mileage int, x double").repartition(5, "x")
    want = {r["id"]: r["k"] for r in dense_key_window(df, ["year", "price", "mileage", "id"], "k").collect()}
    with monkeypatch.context() as patch:
        patch.setattr(type(df), "repartitionByRange", lambda *args: 1 / 0)  # neither sampled nor kept in between
        numbered = number_by_year_and_price(df, "k", "id")
        assert numbered.columns == [*df.columns, "k"]
        assert {r["id"]: r["k"] for r in numbered.collect()} == want
    monkeypatch.setattr(keys, "MAX_CELLS", 3)  # too many cells: numbered by ranges
    assert {r["id"]: r["k"] for r in number_by_year_and_price(df, "k", "id").collect()} == want
    none = number_by_year_and_price(df.limit(0), "k", "id")
    assert none.columns == [*df.columns, "k"] and none.count() == 0


def _split_rows():
    rows = [(i % 1500, f"m{i % 37}", i % 11) for i in range(2000)]
    rows += [(7, "m7", 7)] * 25  # repeated copies of one row
    return rows


def test_split_exact_size_and_complete(spark):
    rows = _split_rows()
    df = spark.createDataFrame(rows, "a long, b string, c int")
    out = split_exact(df, 0.2, 42).collect()
    parts = Counter(r["part"] for r in out)
    assert parts["flat"] == round(0.2 * len(rows))
    assert Counter(tuple(r)[:3] for r in out) == Counter(rows)


def test_split_ignores_partitioning(spark):
    rows = _split_rows()
    df = spark.createDataFrame(rows, "a long, b string, c int")
    first = Counter(tuple(r) for r in split_exact(df, 0.2, 42).collect())
    again = Counter(tuple(r) for r in split_exact(df.repartition(9, "c"), 0.2, 42).collect())
    assert first == again
    other_seed = Counter(tuple(r) for r in split_exact(df, 0.2, 43).collect())
    assert other_seed != first


def test_split_rounds_half_to_even(spark):
    df = spark.createDataFrame([(i,) for i in range(10)], "a long")
    assert split_exact(df, 0.25, 1).where(F.col("part") == "flat").count() == 2
