"""Proving rows of small tables against a Merkle root."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from starloom.llm import manifest


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, found string, rank int, tree string, digest string"


def _docs(spark, rows):
    """Rows with extra columns whose names the manifest uses itself."""
    return spark.createDataFrame([(*r, 1, "x", "y") for r in rows], SCHEMA)


def test_root_of_a_few_rows_by_hand(spark):
    rows = [(2, "web", "en", 1, "b", "b"), (1, "web", "en", 1, "ä", "changed"), (3, None, None, None, None, None)]
    got = {r["doc_id"]: r for r in manifest.verify_rows(_docs(spark, rows), found={"text": "found"}).collect()}
    one, two = h("1:1", "3:web", "2:en", "1:1", "2:ä"), h("1:2", "3:web", "2:en", "1:1", "1:b")
    three = h("1:3", "-", "-", "-", "-")
    english = h(one, two)
    root = h(three, english)  # rows without a language come first
    assert (got[1]["leaf"], got[1]["subroot"], got[1]["root"]) == (one, english, root)
    assert got[1]["proof_sha256"] == h(two, three) and got[3]["proof_sha256"] == h(english)
    assert [got[i]["verified"] for i in (1, 2, 3)] == [False, True, True]
    assert got[1]["folded_root"] == h(three, h(h("1:1", "3:web", "2:en", "1:1", "7:changed"), two))


@pytest.mark.parametrize("n", [1, 7, 8, 9, 64, 65, 600])
def test_every_row_of_any_number_verifies(spark, n):
    rows = [(i // 2, "s", "en" if i % 3 else "fr", i, "t" * (i % 5), None) for i in range(n)]  # ids come twice
    got = manifest.verify_rows(_docs(spark, rows)).collect()
    assert len(got) == n and all(r["verified"] for r in got) and len({r["root"] for r in got}) == 1


def test_repeated_rows_long_texts_and_row_order(spark):
    rows = [(5, "s", "en", 3, "z" * 2_000_000, None)] * 20 + [(None, "s", "en", 0, "", None)] * 3
    got = manifest.verify_rows(_docs(spark, rows)).collect()
    again = manifest.verify_rows(_docs(spark, rows[::-1]).repartition(3)).collect()
    assert len(got) == 23 and all(r["verified"] for r in got)
    assert {r["root"] for r in got} == {r["root"] for r in again}


def test_empty_table(spark):
    out = manifest.verify_rows(_docs(spark, []))
    assert out.collect() == [] and out.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root",
                                                   "verified"]


def test_only_requested_rows_are_proved(spark, scratch):
    leaves = spark.range(100).select(F.lit("a").alias("tree"), F.col("id").alias("rank"), F.lit(100).alias("n"),
                                     F.sha2(F.col("id").cast("string"), 256).alias("digest"))
    folder = f"{scratch}/levels"
    levels = manifest._write_levels(leaves, 100, folder)
    nothing = F.array().cast("array<struct<left: string, right: string>>")
    tops = manifest._tops(leaves, levels, folder).withColumn("path", nothing)
    asked = leaves.where("rank IN (0, 63, 99)").drop("n")
    got = manifest._descend(tops, levels, folder, asked).withColumn("root", manifest.fold(F.col("digest"), F.col("path")))
    assert {r["rank"] for r in got.collect()} == {0, 63, 99}
    assert {r["root"] for r in got.collect()} == {tops.first()["digest"]}
