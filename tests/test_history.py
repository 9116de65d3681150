"""Type 1 and type 2 change application on small tables built here."""

from __future__ import annotations

import datetime as dt
import random
import uuid

from pyspark.sql import functions as F

from starloom import jobs
from starloom.operators import scd
from starloom.sources import store
from starloom.streaming import changes as stream_changes

LOAD = dt.datetime(2024, 12, 1)


def _type1(spark):
    # Dimension rows and changes made up for the test.
    dim = spark.createDataFrame(
        [(-1, None, "Unknown", LOAD), (1, 2, "Automatic", LOAD), (2, 1, "Manual", LOAD),
         (3, 3, "Semi-auto", LOAD)],
        "transmission_tk long, transmission_id int, type string, last_updated timestamp")
    changes = spark.createDataFrame(
        [(1, 3, "Semi-Automatic", dt.datetime(2025, 1, 1)), (2, 1, " manual", dt.datetime(2025, 1, 1)),
         (3, 5, "CVT", dt.datetime(2025, 2, 1)), (4, 3, "semi-auto", dt.datetime(2024, 12, 1)),
         (5, 5, "CVT", dt.datetime(2025, 2, 1)), (6, 2, "Auto", dt.datetime(2024, 11, 1))],
        "change_id long, transmission_id int, type string, effective_from timestamp")
    return dim, changes


def test_type1_overwrites_and_inserts(spark):
    dim, changes = _type1(spark)
    out = scd.scd1_apply(dim, changes, "transmission_tk", "transmission_id", "type", LOAD)
    got = {r["transmission_tk"]: (r["transmission_id"], r["type"], r["last_updated"])
           for r in out.collect()}
    assert got == {
        -1: (None, "Unknown", LOAD),
        1: (2, "Automatic", LOAD),            # change before the load is ignored
        2: (1, "Manual", LOAD),               # same after conforming: unchanged
        3: (3, "Semi-automatic", dt.datetime(2025, 1, 1)),
        4: (5, "Cvt", dt.datetime(2025, 2, 1)),
    }
    again = scd.scd1_apply(out, changes, "transmission_tk", "transmission_id", "type", LOAD)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, out.collect()))


def _type2(spark):
    # Versions and changes made up for the test (brand names included).
    cols = ("manufacturer_tk long, version int, date_from timestamp, date_to timestamp, "
            "manufacturer_id int, name string, country string, region string, is_current boolean")
    dim = spark.createDataFrame(
        [(-1, 1, dt.datetime(1900, 1, 1), None, -1, "Unknown", "Unknown", "Unknown", True),
         (1, 1, LOAD, None, 1, "Audi", "Germany", "Europe", True),
         (2, 1, LOAD, None, 2, "Bmw", "Germany", "Europe", True),
         (3, 1, LOAD, None, 4, "Hyundai", "South Korea", "Asia", True),
         (4, 1, LOAD, None, None, "Zelvik", "Unknown", "Unknown", True)], cols)
    changes = spark.createDataFrame(
        [(1, 2, "Bmw Group", "Germany", "Europe", dt.datetime(2025, 1, 1)),
         (2, 1, "Audi", "Germany", "Europe", dt.datetime(2025, 1, 1)),
         (3, 9, "Nordhavn", "United Kingdom", "Europe", dt.datetime(2025, 2, 1)),
         (4, 9, "Nordhavn", "United Kingdom", "Europe", dt.datetime(2025, 2, 1)),
         (5, 4, "Hyundai", "Japan", "Asia", dt.datetime(2025, 3, 1)),
         (6, 4, "Hyundai Motor", "Japan", "Asia", dt.datetime(2025, 3, 1, 17)),
         (7, 2, "Bmw", "Germany", "Europe", dt.datetime(2024, 6, 1))],
        "change_id long, manufacturer_id int, name string, country string, region string, "
        "effective_from timestamp")
    return dim, changes


def test_type2_history(spark):
    dim, changes = _type2(spark)
    out, rejected = scd.scd2_apply(dim, changes)
    rows = {(r["manufacturer_id"], r["version"]): r for r in out.collect()}
    assert [r["change_id"] for r in rejected.collect()] == [7]
    bmw1, bmw2 = rows[(2, 1)], rows[(2, 2)]
    assert bmw1["date_to"] == dt.datetime(2024, 12, 31, 23, 59, 59, 999999)
    assert not bmw1["is_current"] and bmw2["is_current"] and bmw2["name"] == "Bmw Group"
    assert bmw2["date_from"] == dt.datetime(2025, 1, 1) and bmw2["date_to"] is None
    assert (1, 2) not in rows                      # no difference: nothing added
    hy2 = rows[(4, 2)]                             # same-day change replaced version 2
    assert (hy2["name"], hy2["country"]) == ("Hyundai Motor", "Japan")
    assert (4, 3) not in rows
    new = rows[(9, 1)]
    assert new["is_current"] and new["date_from"] == dt.datetime(2025, 2, 1)
    keys = sorted(r["manufacturer_tk"] for r in out.collect())
    assert keys == [-1, 1, 2, 3, 4, 5, 6, 7]       # new keys above the old maximum
    assert rows[(2, 2)]["manufacturer_tk"] == 5    # in the order changes take effect
    assert out.where(F.col("manufacturer_id").isNull()).count() == 1


def test_type2_rerun_changes_nothing(spark):
    dim, changes = _type2(spark)
    out, _ = scd.scd2_apply(dim, changes)
    again, _ = scd.scd2_apply(out, changes)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, out.collect()))


def _stream(spark, scratch, dim, changes, batches):
    """The dimension and the rejected changes after ``changes``, cut into the given batches."""
    target = f"{scratch}/changes-{uuid.uuid4().hex}"
    store.write_table(dim, target, f"versions/batch={stream_changes.FIRST}")
    for number, ids in enumerate(batches):
        stream_changes.apply_batch(spark, changes.where(F.col("change_id").isin(*ids)), number, target)
    rejected = spark.read.parquet(f"{target}/rejected")
    return (sorted(map(tuple, stream_changes.dimension_after(spark, target).collect()), key=str),
            sorted(r["change_id"] for r in rejected.collect()), target)


def test_streamed_changes_apply_in_arrival_order(spark, scratch):
    dim, _ = _type2(spark)
    at, on = lambda hour: dt.datetime(2025, 6, 1, hour), lambda day, hour=0: dt.datetime(2025, 5, day, hour)
    # Changes made up for the test, in the order they arrive.
    changes = spark.createDataFrame(
        [(1, 1, "Audi C", "Germany", "Europe", on(10, 9), at(1)),
         (2, 1, "Audi B", "Germany", "Europe", on(5), at(2)),       # earlier day: too late
         (3, 1, "Audi D", "Germany", "Europe", on(10, 7), at(3)),   # same day, earlier hour: overwrites
         (4, 2, "Bmw", "Germany", "Europe", on(20), at(4)),         # no difference: starts nothing
         (5, 2, "Bmw Group", "Germany", "Europe", on(15), at(5)),
         (6, 1, "Audi C", "Germany", "Europe", on(10, 9), at(6)),   # repeat of the first
         (7, 9, "Nordhavn", None, None, on(1), at(7))],
        "change_id long, manufacturer_id int, name string, country string, region string, "
        "effective_from timestamp, received_at timestamp")
    once, rejected, _ = _stream(spark, scratch, dim, changes, [range(1, 8)])
    names = {(r[4], r[1]): (r[0], r[5]) for r in map(lambda r: dict(enumerate(r)), once)}
    assert rejected == [2]
    assert names[(1, 2)] == (5, "Audi D") and (1, 3) not in names
    assert names[(2, 2)] == (6, "Bmw Group") and names[(9, 1)] == (7, "Nordhavn")
    for cut in ([[1], [2], [3], [4], [5], [6], [7]], [[1, 2], [3, 4, 5], [6, 7]]):
        assert _stream(spark, scratch, dim, changes, cut)[:2] == (once, rejected)


def test_replayed_batch_changes_nothing_and_leaves_other_members_alone(spark, scratch):
    dim, changes = _type2(spark)
    changes = changes.withColumn("received_at", F.col("effective_from"))
    state, rejected, target = _stream(spark, scratch, dim, changes, [[1, 2, 3], [4, 5, 6, 7]])
    stream_changes.apply_batch(spark, changes.where("change_id > 3"), 1, target)
    assert sorted(map(tuple, stream_changes.dimension_after(spark, target).collect()), key=str) == state
    written = spark.read.parquet(f"{target}/versions").where("batch = 1")
    assert {r["manufacturer_id"] for r in written.collect()} == {4}


def test_change_stream_resumes(spark, odd_dir):
    first = sorted(map(tuple, jobs.stream_manufacturer_changes(spark, odd_dir).collect()), key=str)
    again = sorted(map(tuple, jobs.stream_manufacturer_changes(spark, odd_dir).collect()), key=str)
    assert first == again          # a restart with nothing new changes nothing


def _fold_in_order(versions, changes):
    """Type 2 rules applied one change after another, as a check on the windows."""
    out = {m: [dict(v)] for m, v in versions.items()}
    late = []
    for c in sorted(changes, key=lambda c: (c["eff"], c["id"])):
        rows = out.setdefault(c["m"], [])
        if rows and c["eff"] < rows[-1]["from"]:
            late.append(c["id"])
        elif rows and rows[-1]["name"] == c["name"]:
            continue
        elif rows and rows[-1]["from"].date() == c["eff"].date():
            rows[-1]["name"] = c["name"]
        else:
            rows.append({"from": c["eff"], "name": c["name"]})
    return {(m, i + 1): (r["from"], r["name"]) for m, rows in out.items() for i, r in enumerate(rows)}, late


def test_type2_windows_equal_a_fold_over_random_changes(spark):
    rng = random.Random(7)
    dim, _ = _type2(spark)
    made_up = [{"id": i, "m": rng.choice([1, 2, 4, 9, 11]), "name": rng.choice("AB"),
                "eff": LOAD + dt.timedelta(days=rng.randint(-2, 6), hours=rng.randint(0, 3))} for i in range(120)]
    changes = spark.createDataFrame([(c["id"], c["m"], c["name"], "Germany", "Europe", c["eff"]) for c in made_up],
                                    "change_id long, manufacturer_id int, name string, country string, "
                                    "region string, effective_from timestamp")
    dim = dim.withColumns({"country": F.lit("Germany"), "region": F.lit("Europe")})
    out, rejected = scd.scd2_apply(dim, changes)
    start = {r["manufacturer_id"]: {"from": r["date_from"], "name": r["name"]}
             for r in dim.where("manufacturer_id > 0").collect()}
    want, late = _fold_in_order(start, made_up)
    got = {(r["manufacturer_id"], r["version"]): (r["date_from"], r["name"])
           for r in out.where("manufacturer_id > 0").collect()}
    assert got == want
    # Repeats of a late change are reported once.
    assert {r["change_id"] for r in rejected.collect()} <= set(late)
    assert out.where("is_current AND manufacturer_id > 0").count() == len({m for m, _ in want})
