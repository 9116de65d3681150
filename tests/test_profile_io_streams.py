"""Profiles against plain Python, text round trips, fallback publishing and streams."""

from __future__ import annotations

import math
from collections import Counter

import pytest

from starloom import domain, jobs
from starloom.operators import clean, profile
from starloom.plans.star import load_star
from starloom.sources import csv, publish
from starloom.sources.tables import declared_schema, read_table
from starloom.streaming import listings as stream_listings


def test_numeric_profile_interpolates(spark):
    df = spark.createDataFrame([(1,), (2,), (4,), (10,)], "v int")
    row = profile.profile_numeric(df, ["v"]).collect()[0]
    assert row["median"] == 3.0 and row["q1"] == 1.75 and row["n"] == 4
    assert math.isclose(row["stddev_samp"], 4.0311288741, rel_tol=1e-9)
    one = profile.profile_numeric(spark.createDataFrame([(5,)], "v int"), ["v"]).collect()[0]
    assert one["stddev_samp"] is None and one["var_samp"] is None


def test_numeric_profile_matches_pandas(spark, odd_dir):
    processed = clean.prepare_listings(read_table(spark, odd_dir, "car_listings"))
    cols = ["year", "price", "mileage", "tax", "mpg", "engineSize"]
    got = {r["column_name"]: r for r in profile.profile_numeric(processed, cols).collect()}
    pdf = processed.select(*cols).toPandas()
    for c in cols:
        s = pdf[c].astype(float)
        assert got[c]["n"] == len(s)
        assert math.isclose(got[c]["median"], s.quantile(0.5), rel_tol=1e-12)
        assert math.isclose(got[c]["q1"], s.quantile(0.25), rel_tol=1e-12)
        assert math.isclose(got[c]["stddev_samp"], s.std(ddof=1), rel_tol=1e-9)


def test_shape_and_value_counts_match_pandas(spark, odd_dir):
    raw = read_table(spark, odd_dir, "car_listings")
    pdf = raw.toPandas()
    shape = {r["column_name"]: r for r in profile.profile_shape(raw).collect()}
    for c in pdf.columns:
        col = pdf[c]
        nulls = int(col.isna().sum())
        assert shape[c]["nulls"] == nulls, c
        assert shape[c]["rows"] == len(pdf)
    counts = profile.profile_value_counts(raw).where("column_name = 'Manufacturer'").collect()
    want = Counter(v for v in pdf["Manufacturer"] if v is not None)
    assert {r["value"]: r["n"] for r in counts} == dict(want)
    ns = [r["n"] for r in counts]
    assert ns == sorted(ns, reverse=True)


def test_text_round_trip_is_exact(spark, scratch):
    # Made-up listings with awkward text: commas, quotes, padding, non-ASCII letters.
    rows = [(1, 'Model, "S"', 2020, 1, " Manual", 1, "Petrol ", 1, 0.1 + 0.2, 1.5, "Škoda",
             "2020s", "Czech Republic", "Europe", "Low", "Medium", 5, "Recent"),
            (2, "Ünïcode\tmodel", 1999, 2, "Auto", 2, "Diesel", 2, 1e-7, 2.0, "BMW",
             "1990s", "Germany", "Europe", "High", "Large", 26, "Vintage")]
    df = spark.createDataFrame(rows, declared_schema("listings_enriched"))
    path = csv.write_csv(df, f"{scratch}/text/listings")
    back = csv.read_csv(spark, path, declared_schema("listings_enriched"))
    assert back.schema == df.schema
    assert Counter(map(tuple, back.collect())) == Counter(map(tuple, df.collect()))
    header = spark.read.text(path).collect()[0][0]
    assert header.startswith("listing_id,model,")


def test_fallback_when_primary_fails(spark, scratch):
    tables = {"dim_date": spark.createDataFrame([(1, 2020, "2020s")], "date_tk int, year int, decade string"),
              "fact_car_sales": spark.createDataFrame([(1,), (2,)], "car_sales_tk long")}
    calls = []

    def primary(df, name):
        calls.append(name)
        if name == "fact_car_sales":
            raise OSError("primary store refused the table")  # made-up failure for the test
        df.write.mode("overwrite").parquet(f"{scratch}/primary/{name}")
        return df

    out = publish.publish_with_fallback(spark, tables, primary, lambda: calls.append("retire"),
                                        f"{scratch}/fallback")
    got = {r["table_name"]: (r["sink"], r["rows"]) for r in out.collect()}
    assert got["dim_date"] == ("primary", 1)
    assert got["fact_car_sales"] == ("fallback", 2)
    assert got["dim_fuel"] == ("skipped", None)
    assert calls[0] == "retire" and calls[-1] == "fact_car_sales"


def test_stream_ingest_equals_batch_and_resumes(spark, odd_dir, scratch):
    target, ck = f"{scratch}/ingest", f"{scratch}/ingest_ck"
    stream_listings.ingest_listings(spark, odd_dir, target, ck)
    first = Counter(map(tuple, stream_listings.processed_listings(spark, target).collect()))
    want = Counter(map(tuple, clean.prepare_listings(read_table(spark, odd_dir, "car_listings")).collect()))

    def key(c):
        return Counter({tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in k): n
                        for k, n in c.items()})
    assert key(first) == key(want)
    stream_listings.ingest_listings(spark, odd_dir, target, ck)
    again = Counter(map(tuple, stream_listings.processed_listings(spark, target).collect()))
    assert key(again) == key(first)
    rejected = spark.read.parquet(f"{target}/rejected").count()
    raw = read_table(spark, odd_dir, "car_listings").count()
    assert rejected + sum(first.values()) == raw


def test_stream_market_share_matches_batch(spark, odd_dir, scratch):
    target, ck = f"{scratch}/share", f"{scratch}/share_ck"
    stream_listings.running_market_share(spark, odd_dir, target, ck)
    got = {r["manufacturer"]: (r["car_count"], r["min_price"]) for r in
           stream_listings.market_share_result(spark, target).collect()}
    batch = clean.prepare_listings(read_table(spark, odd_dir, "car_listings")).toPandas()
    want = batch.groupby("manufacturer")["price"].agg(["count", "min"])
    assert got == {m: (int(r["count"]), int(r["min"])) for m, r in want.iterrows()}
    assert pytest.approx(sum(r["market_share_pct"] for r in
                             stream_listings.market_share_result(spark, target).collect())) == 100


def test_stream_resumes_over_several_files(spark, odd_dir, scratch, monkeypatch):
    import glob
    import os
    import shutil

    # Split the raw feed into three files; the stream is started on two, then on three.
    staging = f"{scratch}/stream_parts"
    raw = read_table(spark, odd_dir, "car_listings")
    raw.repartition(3, "listing_id").write.mode("overwrite").parquet(staging)
    parts = sorted(glob.glob(f"{staging}/part-*.parquet"))
    assert len(parts) == 3
    source = f"{scratch}/stream_source"
    os.makedirs(source, exist_ok=True)
    for i, part in enumerate(parts[:2]):
        shutil.copy(part, f"{source}/car_listings-{i}.parquet")
    target, ck = f"{scratch}/resume", f"{scratch}/resume_ck"
    monkeypatch.setattr(stream_listings, "BATCH_BYTES_DEFAULT", "1")  # one file per micro-batch
    stream_listings.ingest_listings(spark, source, target, ck)
    first = stream_listings.processed_listings(spark, target).count()
    shutil.copy(parts[2], f"{source}/car_listings-2.parquet")
    stream_listings.ingest_listings(spark, source, target, ck)
    got = Counter(map(tuple, stream_listings.processed_listings(spark, target).collect()))
    want = Counter(map(tuple, clean.prepare_listings(raw).collect()))

    def key(c):
        return Counter({tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in k): n
                        for k, n in c.items()})
    assert 0 < first < sum(want.values())
    assert key(got) == key(want)
    batches = {os.path.basename(p) for p in glob.glob(f"{target}/processed/batch=*")}
    assert len(batches) == 3


@pytest.mark.parametrize("refused", [(), ("DIM_VEHICLE", "fact_car_sales"), domain.PUBLISH_ORDER])
def test_refused_tables_go_to_text_and_keep_their_rows(spark, odd_dir, refused):
    report = {r["table_name"]: (r["sink"], r["rows"])
              for r in jobs.publish_fallback_forced(spark, odd_dir, refused).collect()}
    names = {name.lower() for name in refused}
    star = load_star(spark, odd_dir)
    assert report == {name: ("fallback" if name in names else "primary", star[name].count()) for name in domain.PUBLISH_ORDER}
