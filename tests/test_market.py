"""The market tree, shares as of a day, segments and estimates, held against their own laws."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from starloom import jobs
from starloom.operators import cluster
from starloom.plans import history, market
from starloom.plans.olap import TREE_LEVELS
from starloom.plans.star import fact_with, load_star
from starloom.sources.tables import WAREHOUSE_SOURCES, read_tables


def test_tree_nodes_equal_counts_of_the_fact(spark, odd_dir):
    star = load_star(spark, odd_dir)
    cars = [(r[0], r[1], r[2], r[3], r[4]) for r in fact_with(star, "dim_manufacturer", "dim_vehicle").select(
        "manufacturer__region", "manufacturer__country", "manufacturer__name", "vehicle__model_name", "price").collect()]
    brands = defaultdict(list)
    for car in cars:
        brands[car[2]].append(car[4])
    mean = {b: sum(p) / len(p) for b, p in brands.items()}
    segment = {b: "Luxury" if m > 30000 else "Premium" if m > 25000 else "Mid-Range" if m > 15000 else "Budget"
               for b, m in mean.items()}
    nodes = defaultdict(list)
    for region, country, name, model, price in cars:
        path = (region, country, segment[name], name, model)
        for depth in range(6):
            nodes[path[:depth]].append(price)
    got = {(r["level"], tuple(r[c] for c in TREE_LEVELS)): r for r in jobs.market_tree(spark, odd_dir).collect()}
    assert len(got) == len(nodes) - 1
    for path, prices in nodes.items():
        if path:
            row = got[TREE_LEVELS[len(path) - 1], path + (None,) * (5 - len(path))]
            assert row["car_count"] == len(prices)
            assert row["avg_price"] == pytest.approx(np.mean(prices))
            assert row["parent_share_pct"] == pytest.approx(100 * len(prices) / len(nodes[path[:-1]]))


def _history(spark):
    # A made-up brand that is renamed on 10 May, and one known only from the feed.
    return spark.createDataFrame(
        [(-1, 1, dt.datetime(1900, 1, 1), -1, "Unknown", "Unknown", "Unknown"),
         (1, 1, dt.datetime(2024, 12, 1), 5, "Nordhavn", "Denmark", "Europe"),
         (7, 2, dt.datetime(2025, 5, 10, 15), 5, "Nordhavn Motor", "Norway", "Europe"),
         (2, 1, dt.datetime(2024, 12, 1), None, "Zelvik", "Unknown", "Unknown")],
        "manufacturer_tk long, version int, date_from timestamp, manufacturer_id int, name string, "
        "country string, region string")


@pytest.mark.parametrize("day,name", [(dt.date(2025, 5, 9), "Nordhavn"), (dt.date(2025, 5, 10), "Nordhavn Motor")])
def test_a_renamed_brand_moves_on_the_right_day(spark, day, name):
    fact = spark.createDataFrame([(1, 100), (1, 300), (7, 200), (2, 50), (-1, 10)], "manufacturer_tk long, price int")
    got = {r["manufacturer"]: (r["car_count"], r["market_share_pct"], r["avg_price"])
           for r in history.market_share_as_of(fact, _history(spark), day).collect()}
    assert got == {name: (3, 60.0, 200.0), "Zelvik": (1, 20.0, 50.0), "Unknown": (1, 20.0, 10.0)}


def test_shares_of_any_day_hold_every_car(spark, odd_dir):
    n = load_star(spark, odd_dir)["fact_car_sales"].count()
    for day in (dt.date(2024, 12, 1), dt.date(2026, 1, 1)):
        assert jobs.market_share_as_of(spark, odd_dir, day).agg(F.sum("car_count")).first()[0] == n


def test_segments_keep_their_promises(spark, small_dir):
    rows = jobs.market_segmentation(spark, small_dir).collect()
    again = {(r["source"], r["id"]): r["segment"] for r in jobs.market_segmentation(spark, small_dir).collect()}
    assert again == {(r["source"], r["id"]): r["segment"] for r in rows}
    src = read_tables(spark, small_dir, ("car", "listings_enriched"))
    measures = {(r[0], r[1]): r[2:] for r in market._measured(src["car"], "database", "car_id").unionByName(
        market._measured(src["listings_enriched"], "csv", "listing_id")).collect()}
    assert len(rows) == len(measures)
    x = np.array([measures[r["source"], r["id"]] for r in rows])
    segment = np.array([r["segment"] for r in rows])
    z = (x - x.mean(0)) / np.where(x.std(0) > 0, x.std(0), 1)
    centres = np.array([z[segment == s].mean(0) for s in (1, 2, 3, 4)])
    to = np.sqrt(((z[:, None] - centres) ** 2).sum(2))
    own = to[np.arange(len(z)), segment - 1]
    assert np.mean(own > to.min(1) + 1e-9) <= 0.01
    np.testing.assert_allclose([r["distance"] for r in rows], own, atol=1e-6)
    prices = [x[segment == s, 0].mean() for s in (1, 2, 3, 4)]
    assert prices == sorted(prices, reverse=True)


@pytest.mark.parametrize("values,k,groups", [([1.0] * 5, 4, 1), ([1.0, 1.0, 2.0, 900.0], 3, 3), ([5.0, 5.0, 5.0, 5.0, 6.0, 7.0], 3, 3),
                                             ([], 4, 0), ([1.0, 2.0], 4, 2), ([3.0, 4.0], 1, 1)])
def test_no_group_stays_empty_while_rows_differ(spark, values, k, groups):
    points = cluster.standardised(spark.createDataFrame([(v, 0.0) for v in values], "x double, y double"), ["x", "y"])
    centres, means = cluster.k_means(points, k, 2)
    got = cluster.assign(points, centres, means).collect()
    assert len(got) == len(values) and len({r["group"] for r in got}) == groups == len(means)
    by_value = defaultdict(set)
    for r in got:
        by_value[r["x"]].add(r["group"])
    assert all(len(g) == 1 for g in by_value.values())


def test_estimates_beat_brand_means_and_ignore_the_asked_price(spark, odd_dir):
    src = dict(read_tables(spark, odd_dir, WAREHOUSE_SOURCES))
    rows = market.estimate_prices(src).collect()
    assert len(rows) == src["listings_enriched"].count() and all(r["estimated_price"] > 0 for r in rows)
    names = (src["car"].join(src["car_model"], "model_id", "left").join(
        src["manufacturer"].withColumnRenamed("name", "brand"), "manufacturer_id", "left")
        .select(F.lower(F.trim("brand")).alias("brand"), "price"))
    mean = {r[0]: r[1] for r in names.groupBy("brand").agg(F.avg("price")).collect() if r[0]}
    overall = names.agg(F.avg("price")).first()[0]
    brand = {r[0]: (r[1] or "").strip().lower() for r in src["listings_enriched"].select("listing_id", "manufacturer").collect()}
    plain = np.mean([abs(r["price"] - mean.get(brand[r["listing_id"]], overall)) for r in rows])
    assert np.mean([abs(r["price"] - r["estimated_price"]) for r in rows]) <= 0.6 * plain
    src["listings_enriched"] = src["listings_enriched"].withColumn("price", F.lit(1))
    other = {r["listing_id"]: r["estimated_price"] for r in market.estimate_prices(src).collect()}
    for r in rows:
        assert other[r["listing_id"]] == pytest.approx(r["estimated_price"])


def test_distances_are_compiled_arithmetic(spark):
    points = spark.createDataFrame([([1.0, 2.0],), ([4.0, 6.0],)], "z array<double>")
    found = cluster.assign(points, [[1.0, 2.0], [4.0, 5.0]], [[1.0, 2.0], [4.0, 5.0]])
    assert [(r["group"], r["distance"]) for r in found.collect()] == [(0, 0.0), (1, 1.0)]
    assert "lambda" not in found._jdf.queryExecution().optimizedPlan().toString()
