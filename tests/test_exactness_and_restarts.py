"""Rounding, text files, strict checks, and streams that are stopped or fed again.

All rows, malformed text included, are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from starloom import jobs
from starloom.operators import clean, keys, normalize, profile, scd
from starloom.plans.reports import round_pct_half_up
from starloom.sources import csv, store
from starloom.sources.tables import read_table
from starloom.streaming import changes, listings


def test_shares_round_half_away_from_zero_exactly(spark):
    rows = [(500, 10_000_001, 0.0), (1, 3, 33.33), (500, 10_000_000, 0.01), (2, 3, 66.67), (7, 7, 100.0),
            (10**12, 3 * 10**12, 33.33)]
    found = spark.createDataFrame(rows, "part long, whole long, want double").select(
        round_pct_half_up(F.col("part"), F.col("whole")).alias("got"), "want").collect()
    assert [r.got for r in found] == [r.want for r in found]


def test_text_files_tell_empty_from_missing(spark, scratch):
    schema = StructType([StructField("name", StringType()), StructField("n", IntegerType())])
    rows = [("", 1), (None, 2), ("a\nb", None), ("NA", 4)]
    path = csv.write_csv(spark.createDataFrame(rows, schema), f"{scratch}/empty_text")
    assert Counter(map(tuple, csv.read_csv(spark, path, schema).collect())) == Counter(rows)


def test_null_tokens_in_number_columns(spark, scratch):
    text = spark.createDataFrame([("x", "NA"), ("n/a", "7"), ("", "8")], "name string, n string")
    path = csv.write_csv(text, f"{scratch}/tokens_text")
    schema = StructType([StructField("name", StringType()), StructField("n", IntegerType())])
    found = csv.read_csv(spark, path, schema, null_tokens=("NA", "n/a")).collect()
    assert Counter(map(tuple, found)) == Counter([("x", None), (None, 7), ("", 8)])


def test_malformed_numbers_stop_or_are_counted(spark):
    text = spark.createDataFrame([(" 12 ",), ("1,200",), (None,), ("abc",)], "price string")
    with pytest.raises(Exception, match="CAST_INVALID_INPUT"):
        clean.parse_integers(text, ["price"]).collect()
    parsed = clean.parse_integers(text, ["price"], lenient=True)
    assert sorted(r.price or 0 for r in parsed.collect()) == [0, 0, 0, 12]
    assert [tuple(r)[1] for r in clean.malformed_counts(parsed, ["price"]).collect()] == [2]


def test_comparison_can_fail(spark):
    left = spark.createDataFrame([(1,), (2,)], "a int")
    assert normalize.reconcile(left, left, fail=True).count() == 0
    with pytest.raises(normalize.TablesDiffer, match="left_only: 2"):
        normalize.reconcile(left, left.limit(2).where("a = 1"), fail=True)


def test_inputs_of_unknown_size_use_the_shuffle_partitions(spark):
    rows = spark.createDataFrame([(1,), (2,)], "a int").checkpoint()
    assert keys.range_partitions(rows) == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_approximate_cardinality_is_near(spark):
    df = spark.range(5000).select(F.col("id"), (F.col("id") % 7).alias("few"))
    found = {r[0]: r[1] for r in profile.profile_cardinality_approx(df).collect()}
    assert found["few"] == 7 and abs(found["id"] - 5000) < 500


def test_streams_read_a_table_that_is_a_folder(spark, odd_dir, scratch):
    source = f"{scratch}/folder_tables"
    raw = read_table(spark, odd_dir, "car_listings")
    raw.repartition(3).write.parquet(f"{source}/car_listings.parquet")
    listings.ingest_listings(spark, source, f"{scratch}/folder_ingest", f"{scratch}/folder_ingest_ck")
    found = listings.processed_listings(spark, f"{scratch}/folder_ingest").count()
    assert found == clean.prepare_listings(raw).count() > 0


@pytest.fixture
def dimension(spark):
    start = dt.datetime(2024, 1, 1)
    return spark.createDataFrame(
        [(1, 1, start, None, 10, "A", "X", "Y", True)],
        "manufacturer_tk long, version int, date_from timestamp, date_to timestamp, manufacturer_id int, "
        "name string, country string, region string, is_current boolean")


def _changes(spark, *rows):
    return spark.createDataFrame(
        [(i, 10, dt.datetime(2024, 5, day), name, "X", "Y") for i, day, name in rows],
        "change_id long, manufacturer_id int, effective_from timestamp, name string, country string, region string"
    ).withColumn("received_at", F.col("effective_from"))


def _start(dimension, target):
    store.write_table(dimension, target, f"versions/batch={changes.FIRST}")


def _names(spark, target):
    state = changes.dimension_after(spark, target).orderBy("version").collect()
    return [(r["name"], r["is_current"]) for r in state]


def test_change_batch_replayed_over_its_own_result(spark, dimension, scratch):
    target = f"{scratch}/replayed"
    _start(dimension, target)
    changes.apply_batch(spark, _changes(spark, (1, 2, "B")), 0, target)
    for _ in range(2):
        changes.apply_batch(spark, _changes(spark, (2, 4, "C")), 1, target)
        assert _names(spark, target) == [("A", False), ("B", False), ("C", True)]


def test_old_change_of_the_same_day_delivered_again(spark, dimension, scratch):
    target = f"{scratch}/again"
    _start(dimension, target)
    changes.apply_batch(spark, _changes(spark, (1, 2, "B"), (2, 2, "C")), 0, target)
    changes.apply_batch(spark, _changes(spark, (3, 2, "B")), 1, target)
    assert _names(spark, target) == [("A", False), ("C", True)]
    assert scd.SCD2_STATE == ("name", "country", "region")


def test_published_star_switches_folders(spark, small_dir):
    before = jobs.published_folder(spark, small_dir)
    jobs.build_star(spark, small_dir)
    after = jobs.published_folder(spark, small_dir)
    assert before != after and store.list_tables(spark, before) == store.list_tables(spark, after)
    assert jobs.investigate_unknowns(spark, small_dir).columns == ["section", "item", "detail"]
