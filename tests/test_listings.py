"""The listing chain against plain-Python versions of the same rules, on the odd tables."""

from __future__ import annotations

import math
from collections import Counter

import pandas as pd

from starloom import domain
from starloom.operators import clean, enrich, normalize
from starloom.plans.listings import ListingChain
from starloom.sources.tables import read_table


def _py_strip(v):
    return v.strip() if isinstance(v, str) else v


def _py_prepare(raw: pd.DataFrame) -> list[tuple]:
    out = []
    for row in raw.itertuples(index=False):
        vals = [_py_strip(v) for v in row]
        rec = dict(zip(raw.columns, vals))
        m = rec.pop("Manufacturer")
        if m is not None:
            m = m.lower()
            m = domain.MANUFACTURER_ALIASES.get(m, m)
        rec["manufacturer"] = m
        bad = any(v is None or (isinstance(v, float) and math.isnan(v)) for v in rec.values())
        if not bad:
            out.append(tuple(rec.values()))
    return out


def _key(row):
    return tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in row)


def test_prepare_matches_plain_python(spark, odd_dir):
    raw = read_table(spark, odd_dir, "car_listings")
    got = Counter(_key(tuple(r)) for r in clean.prepare_listings(raw).collect())
    pdf = raw.toPandas().astype(object).where(raw.toPandas().notna(), None)
    want = Counter(_key(r) for r in _py_prepare(pdf))
    assert got == want


def test_prepare_ignores_brand_case_and_padding(spark):
    # Two listings made up for the test, differing only in the brand's case and padding.
    rows = [(1, "A", 2020, 1, "Manual", 1, "Petrol", 1, 1.0, 1.0, " MERC\t"),
            (2, "A", 2020, 1, "Manual", 1, "Petrol", 1, 1.0, 1.0, "merc")]
    df = spark.createDataFrame(rows, ", ".join(
        f"{c} {t}" for c, t in zip(domain.RAW_COLUMNS, ["bigint", "string", "int", "int", "string",
                                                        "int", "string", "int", "double", "double",
                                                        "string"])))
    got = {r["manufacturer"] for r in clean.prepare_listings(df).collect()}
    assert got == {"Mercedes-Benz"}


def test_enrich_labels(spark):
    # Listings made up for the test, placed on bin edges.
    schema = ("listing_id bigint, model string, year int, price int, transmission string, "
              "mileage int, fuelType string, tax int, mpg double, engineSize double, "
              "manufacturer string")
    rows = [(1, "A", 1995, 1, "Manual", -1, "Petrol", 1, 1.0, 0.0, "BMW"),
            (2, "A", 2031, 1, "Manual", 150000, "Petrol", 1, 1.0, 2.5, "bmw"),
            (3, "A", 2022, 1, "Manual", 4999, "Petrol", 1, 1.0, 1.5, "Skoda")]
    got = enrich.enrich_listings(spark.createDataFrame(rows, schema)).orderBy("listing_id").collect()
    assert [(r.decade, r.country, r.region, r.mileageCategory, r.engineSizeClass, r.age,
             r.ageCategory) for r in got] == [
        ("1990s", "Germany", "Europe", "Unknown", "Unknown", 30, "Vintage"),
        ("2030s", "Unknown", "Unknown", "Extreme", "Large", -6, "Unknown"),
        ("2020s", "Czech Republic", "Europe", "Very Low", "Medium", 3, "Recent")]


def test_chain_round_trip_and_split(spark, odd_dir):
    chain = ListingChain(spark, odd_dir)
    assert chain.store_roundtrip().count() == 0
    split = chain.split().collect()
    enriched = chain.enriched().collect()
    assert Counter(_key(tuple(r)[:-1]) for r in split) == Counter(_key(tuple(r)) for r in enriched)
    flat = sum(1 for r in split if r["part"] == "flat")
    assert flat == round(0.2 * len(enriched))
    tables = chain.store_tables()
    car_ids = sorted(r["car_id"] for r in tables["car"].collect())
    assert car_ids == list(range(1, len(car_ids) + 1))
    for table, _, value_col, _ in normalize.FLAT_LOOKUPS:
        values = [r[value_col] for r in tables[table].collect()]
        assert len(values) == len(set(values))
    models = [(r["name"], r["manufacturer_id"]) for r in tables["model"].collect()]
    assert len(models) == len(set(models))


def test_row_counts_reported(spark, odd_dir):
    counts = ListingChain(spark, odd_dir).row_counts()
    raw = read_table(spark, odd_dir, "car_listings").count()
    assert counts["rows_before"] == raw
    assert counts["rows_after"] < raw


def test_split_rows_are_written_once(spark, odd_dir):
    chain = ListingChain(spark, odd_dir)
    both = chain.split()
    assert {"flat_listings", "store_listings"} == {path.split("/")[-2] for path in both.inputFiles()}
    assert both.where("part = 'flat'").count() == round(0.2 * chain.enriched().count())


def test_checked_tables_are_compared_once(spark):
    left = spark.range(5).selectExpr("id % 2 AS a")
    plan = normalize.reconcile(left, left, fail=True)._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate" not in plan  # the differences were kept when the first was looked for


def test_cars_are_numbered_without_being_sampled(spark, odd_dir, monkeypatch):
    listings = ListingChain(spark, odd_dir).enriched()
    lookups = normalize.build_lookups(listings)
    monkeypatch.setattr(type(listings), "repartitionByRange", lambda *args: 1 / 0)
    cars = [r.price for r in normalize.encode_cars(listings, lookups).orderBy("car_id").collect()]
    once = listings.groupBy("listing_id").count().where("count = 1").select("listing_id")
    order = [r.listing_id for r in listings.orderBy("listing_id").collect()]
    price = {r.listing_id: r.price for r in listings.join(once, "listing_id").collect()}
    assert len(cars) == len(order) and price
    assert all(price.get(i, paid) == paid for i, paid in zip(order, cars))
