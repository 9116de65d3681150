"""Loading later deliveries into a published star, and streaming them."""

from __future__ import annotations

import uuid
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

from starloom import jobs
from starloom.functions import conform
from starloom.operators import clean
from starloom.plans import cube, deliveries
from starloom.plans.star import STAR_JOB, load_star
from starloom.session import job_dir
from starloom.sources import store
from starloom.sources.tables import FEED_DELIVERIES, read_table
from starloom.streaming import listings as stream_listings


@pytest.fixture
def fresh_star(spark, small_dir, scratch):
    """A star of its own that begins as the published one."""
    load_star(spark, small_dir)
    root = f"{scratch}/delivered-{uuid.uuid4().hex}"
    deliveries.start_deliveries(spark, root, store.read_manifest(spark, job_dir(spark, small_dir, STAR_JOB)))
    return root


def _feeds(spark, folder):
    return [read_table(spark, folder, name) for name in FEED_DELIVERIES]


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_each_complete_listing_is_loaded_once_with_its_first_delivery(spark, small_dir, fresh_star):
    base = deliveries.delivered_star(spark, fresh_star)["fact_car_sales"]
    before, n = _rows(base), base.count()
    for number, raw in enumerate(_feeds(spark, small_dir), start=1):
        deliveries.load_delivery(spark, fresh_star, number, raw)
    cars = deliveries.delivered_cars(spark, fresh_star)
    lines = pd.concat([pd.read_parquet(f"{small_dir}/{name}.parquet").assign(delivery=number)
                       for number, name in enumerate(FEED_DELIVERIES, start=1)])
    lines = lines.dropna().drop_duplicates("listing_id").astype({"price": int, "year": int})  # the first is kept
    first = list(lines[["listing_id", "delivery", "price", "year"]].itertuples(index=False, name=None))
    got = cars.select("listing_id", "delivery", "price", "year")
    assert _rows(got) == sorted(first, key=str)
    keys = [r[0] for r in cars.orderBy("delivery", "year", "price").select("car_sales_tk").collect()]
    assert sorted(keys) == list(range(n + 1, n + 1 + len(keys)))
    by_delivery = {r[0]: (r[1], r[2]) for r in cars.groupBy("delivery").agg(
        F.min("car_sales_tk"), F.max("car_sales_tk")).collect()}
    assert by_delivery[1][1] < by_delivery[2][0] and by_delivery[2][1] < by_delivery[3][0]
    after = deliveries.delivered_star(spark, fresh_star)["fact_car_sales"]
    assert after.count() == n + len(keys)
    assert _rows(after.where(F.col("car_sales_tk") <= n)) == before  # old rows and keys stay


def test_new_labels_get_members_and_loading_again_adds_nothing(spark, small_dir, fresh_star):
    raw = read_table(spark, small_dir, "feed_delivery_1").dropna().limit(30)
    # Brands, models and types made up for the test.
    raw = raw.withColumns({"Manufacturer": F.lit(" Nordhavn "), "model": F.lit("Fjordur"), "fuelType": F.lit("hydrogen"),
                           "year": F.lit(1951)}).where(~F.isnan("mpg"))
    tops = {t: deliveries.delivered_star(spark, fresh_star)[t].agg(F.max(k)).first()[0]
            for t, k in (("dim_manufacturer", "manufacturer_tk"), ("dim_vehicle", "vehicle_tk"), ("dim_fuel", "fuel_tk"))}
    added = deliveries.load_delivery(spark, fresh_star, 1, raw)
    assert added == raw.count() > 0
    assert deliveries.load_delivery(spark, fresh_star, 1, raw) == 0
    assert deliveries.load_delivery(spark, fresh_star, 2, raw.unionByName(raw)) == 0
    cars = deliveries.delivered_cars(spark, fresh_star)
    assert {tuple(r) for r in cars.select("manufacturer", "model", "fuel_type", "year").collect()} == {
        ("Nordhavn", "Fjordur", "Hydrogen", 1951)}
    star = deliveries.delivered_star(spark, fresh_star)
    assert star["dim_manufacturer"].where("name = 'Nordhavn'").first()["manufacturer_tk"] == tops["dim_manufacturer"] + 1
    assert star["dim_vehicle"].where("model_name = 'Fjordur'").first()["vehicle_tk"] == tops["dim_vehicle"] + 1
    assert star["dim_fuel"].where("type = 'Hydrogen'").first()["fuel_tk"] == tops["dim_fuel"] + 1
    assert star["dim_date"].where("year = 1951").first()["decade"] == "1950s"


def test_a_delivery_is_numbered_without_being_sampled(spark, small_dir, fresh_star, monkeypatch):
    raw = read_table(spark, small_dir, "feed_delivery_1")
    monkeypatch.setattr(type(raw), "repartitionByRange", lambda *args: 1 / 0)
    assert deliveries.load_delivery(spark, fresh_star, 1, raw) > 0
    cars = deliveries.delivered_cars(spark, fresh_star).toPandas().sort_values("car_sales_tk")
    assert cars.car_sales_tk.diff().dropna().eq(1).all()
    assert list(zip(cars.year, cars.price)) == sorted(zip(cars.year, cars.price))


@pytest.mark.parametrize("stopped_at", ["fact_car_sales", "manifest"])
def test_load_stopped_midway_is_completed_by_a_rerun(spark, small_dir, fresh_star, monkeypatch, stopped_at):
    first, second, _ = _feeds(spark, small_dir)
    deliveries.load_delivery(spark, fresh_star, 1, first)
    before = _rows(deliveries.delivered_cars(spark, fresh_star))

    def stop(*args, **kwargs):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(store, "write_manifest" if stopped_at == "manifest" else "write_table", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            deliveries.load_delivery(spark, fresh_star, 2, second)
    assert _rows(deliveries.delivered_cars(spark, fresh_star)) == before
    added = deliveries.load_delivery(spark, fresh_star, 2, second)
    cars = deliveries.delivered_cars(spark, fresh_star)
    assert cars.count() == len(before) + added == cars.select("car_sales_tk").distinct().count()


def test_reports_on_the_published_star_do_not_change(spark, small_dir):
    before = _rows(jobs.market_share(spark, small_dir))
    labels = jobs.incremental_load(spark, small_dir).select("manufacturer").distinct()
    assert _rows(jobs.market_share(spark, small_dir)) == before
    assert labels.where(~F.col("manufacturer").eqNullSafe(conform("manufacturer"))).count() == 0


def _streamed(spark, target):
    kept = spark.read.parquet(f"{target}/processed").drop("batch")
    rejected = spark.read.parquet(f"{target}/rejected").drop("batch")
    return Counter(map(tuple, kept.collect())), Counter(map(str, rejected.collect()))


def test_delivery_stream_keeps_every_line_with_its_delivery(spark, odd_dir, scratch):
    target = f"{scratch}/stream-{uuid.uuid4().hex}"
    stream_listings.ingest_deliveries(spark, odd_dir, FEED_DELIVERIES, target, f"{target}/_checkpoint")
    kept, rejected = _streamed(spark, target)
    want = Counter()
    for number, raw in enumerate(_feeds(spark, odd_dir), start=1):
        want.update(map(tuple, clean.prepare_listings(raw).select("*", F.lit(number)).collect()))
    columns = spark.read.parquet(f"{target}/processed").drop("batch").columns
    place = columns.index("delivery")
    assert Counter((*r[:place], *r[place + 1:], r[place]) for r in kept.elements()) == want
    assert kept.total() + rejected.total() == sum(raw.count() for raw in _feeds(spark, odd_dir))


def test_delivery_stream_is_the_same_for_any_cut_and_after_a_stop(spark, small_dir, scratch, monkeypatch):
    whole, cut = (f"{scratch}/stream-{uuid.uuid4().hex}" for _ in range(2))
    stream_listings.ingest_deliveries(spark, small_dir, FEED_DELIVERIES, whole, f"{whole}/_checkpoint")
    folder = f"{scratch}/parts-{uuid.uuid4().hex}"  # the same deliveries as folders of several files
    for name, raw in zip(FEED_DELIVERIES, _feeds(spark, small_dir)):
        raw.repartition(3).write.parquet(f"{folder}/{name}.parquet")
    monkeypatch.setattr(stream_listings, "BATCH_BYTES_DEFAULT", "1")  # one file a batch
    stream_listings.ingest_deliveries(spark, folder, FEED_DELIVERIES[:2], cut, f"{cut}/_checkpoint")
    stream_listings.ingest_deliveries(spark, folder, FEED_DELIVERIES, cut, f"{cut}/_checkpoint")
    assert spark.read.parquet(f"{cut}/processed").select("batch").distinct().count() > 3
    assert _streamed(spark, cut) == _streamed(spark, whole)


def test_a_withdrawn_delivery_leaves_as_if_it_had_never_come(spark, small_dir, fresh_star, monkeypatch):
    feeds = dict(enumerate(_feeds(spark, small_dir), start=1))
    # Some cars of the second delivery come again in the third, at another price and with a new fuel made up for the test.
    again = feeds[2].limit(40).withColumns({"price": F.lit(4321).cast(feeds[2].schema["price"].dataType),
                                            "fuelType": F.lit("Steam")})
    known = feeds[3].join(again, "listing_id", "left_anti")
    feeds[3] = known.unionByName(again).checkpoint()
    for number, raw in feeds.items():
        deliveries.load_delivery(spark, fresh_star, number, raw)
    before = {r.listing_id: r for r in deliveries.delivered_cars(spark, fresh_star).collect()}
    others = {number: raw for number, raw in feeds.items() if number != 2}

    def stop(*args):
        raise RuntimeError("stopped before the switch")

    with monkeypatch.context() as patch:
        patch.setattr(store, "write_manifest", stop)
        with pytest.raises(RuntimeError):
            deliveries.withdraw_delivery(spark, fresh_star, 2, others)
    assert {r.listing_id: r for r in deliveries.delivered_cars(spark, fresh_star).collect()} == before

    gone = deliveries.withdraw_delivery(spark, fresh_star, 2, others)
    after = {r.listing_id: r for r in deliveries.delivered_cars(spark, fresh_star).collect()}
    complete = {number: set(raw.toPandas().dropna().listing_id) for number, raw in others.items()}
    assert set(after) == complete[1] | complete[3]
    assert gone == len(before) - len(after) > 0
    moved = {i for i, r in before.items() if r.delivery == 2} & set(after)
    third = feeds[3].toPandas().dropna().drop_duplicates("listing_id").set_index("listing_id")
    assert moved and all(after[i].delivery == 3 and after[i].price == int(third.price[i]) for i in moved)
    steam = {i for i in moved if third.fuelType[i] == "Steam"}
    assert steam and all((after[i].fuel_type == "Steam") == (i in steam) for i in moved)
    assert all(after[i].car_sales_tk == before[i].car_sales_tk for i in after)
    assert all(after[i] == before[i] for i in after if i not in moved)

    assert deliveries.withdraw_delivery(spark, fresh_star, 2, others) == 0
    assert deliveries.load_delivery(spark, fresh_star, 2, feeds[2]) == gone
    assert {r.listing_id for r in deliveries.delivered_cars(spark, fresh_star).select("listing_id").collect()} == set(before)


def test_totals_follow_deliveries_and_equal_a_new_count(spark, small_dir, fresh_star, scratch, monkeypatch):
    root = f"{scratch}/totals-{uuid.uuid4().hex}"
    cube.update_totals(spark, root, fresh_star)
    deliveries.load_delivery(spark, fresh_star, 1, _feeds(spark, small_dir)[0])
    with monkeypatch.context() as patch:
        patch.setattr(store, "write_manifest", lambda *args: 1 / 0)  # stops before the switch
        with pytest.raises(ZeroDivisionError):
            cube.update_totals(spark, root, fresh_star)
    totals = cube.update_totals(spark, root, fresh_star)
    rows = _rows(totals)
    star = deliveries.delivered_star(spark, fresh_star)
    assert rows == _rows(cube.market_totals(star)) == _rows(cube.update_totals(spark, root, fresh_star))
    found = totals.toPandas()
    whole = found[found[list(cube.ATTRIBUTES)].isna().all(axis=1)]
    prices = star["fact_car_sales"].select("price").toPandas().price
    assert whole[["car_count", "total_price", "min_price", "max_price"]].values.tolist() == [
        [len(prices), prices.sum(), prices.min(), prices.max()]]
    for name in cube.ATTRIBUTES:
        others = [a for a in cube.ATTRIBUTES if a != name]
        parts, sums = found[found[name].notna()], found[found[name].isna()]
        added = parts.groupby(others, dropna=False).car_count.sum()
        assert sorted(added) == sorted(sums.car_count) and len(added) == len(sums)
