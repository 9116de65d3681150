"""Loading later deliveries of the listing feed into a published star, without a rebuild.

A star that takes deliveries is a base load plus one part per delivery.  A part holds only
what the delivery added: new dimension members and the fact rows of its new cars, each with
the listing it came from.  Nothing written earlier is touched, and keys continue from the
highest ones in use.  The parts also are the ledger of loaded listings, so a listing that
comes again is skipped, whether a later delivery repeats it or a delivery is loaded again.

The manifest names the base and its parts.  It is replaced in one step after a part is
complete: a load that stops earlier leaves the star as it was, and its rerun starts that
delivery afresh.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom import domain
from starloom.operators import clean, enrich
from starloom.operators import dimensions as D
from starloom.operators.facts import lookup_dimension_keys, number_by_year_and_price, stage_flat
from starloom.operators.joins import row_counts
from starloom.operators.keys import SMALL_TABLE_ROWS
from starloom.plans.star import StarTables, default_load_time, fact_with
from starloom.session import ensure_checkpoint_dir
from starloom.sources import store

FACT_KEY = "car_sales_tk"
# Dimensions whose members may come from the feed, and the columns that tell members apart.
GROWING_DIMENSIONS = {
    "dim_manufacturer": ["name"],
    "dim_vehicle": ["model_name", "manufacturer_name"],
    "dim_transmission": ["type"],
    "dim_fuel": ["type"],
    "dim_date": ["year"],
}


def _table(spark: SparkSession, manifest: Mapping, name: str) -> DataFrame:
    """A table's rows in the base and in every part that added some."""
    out = store.read_table(spark, manifest["base"], name, manifest["schemas"][name])
    added = [f"{part['path']}/{name}" for part in manifest["parts"] if name in part["tables"]]
    if added:
        out = out.unionByName(spark.read.schema(out.schema).parquet(*added))
    return out


def fact_paths(manifest: Mapping) -> list[str]:
    """The fact files that deliveries added, in the order they were loaded."""
    return [f"{part['path']}/{domain.FACT}" for part in manifest["parts"] if domain.FACT in part["tables"]]


def _open(spark: SparkSession, manifest: Mapping) -> StarTables:
    return StarTables({name: _table(spark, manifest, name) for name in domain.PUBLISH_ORDER}, manifest["rows"])


def delivered_star(spark: SparkSession, root: str) -> StarTables:
    """The star kept under ``root`` with everything its deliveries added."""
    return _open(spark, store.read_manifest(spark, root))


def start_deliveries(spark: SparkSession, root: str, published: Mapping) -> None:
    """Let the star under ``root`` begin as a published load, given by its manifest.

    Nothing is copied.  A star that already began from this load is left as it is.
    """
    current = store.read_manifest(spark, root)
    if current and current["base"] == published["path"]:
        return
    manifest = {"base": published["path"], "schemas": published["schemas"], "rows": published["rows"], "parts": []}
    tables = _open(spark, manifest)
    keys = {name: domain.DIMENSION_KEYS[name] for name in GROWING_DIMENSIONS} | {domain.FACT: FACT_KEY}
    highest = None
    for name, key in keys.items():
        own = tables[name].agg(F.coalesce(F.max(key), F.lit(0)).cast("bigint").alias("key")).withColumn("t", F.lit(name))
        highest = own if highest is None else highest.unionByName(own)
    last_keys = {row["t"]: max(row["key"], 0) for row in highest.collect()}
    store.write_manifest(spark, root, {**manifest, "last_keys": last_keys})


def _new_members(star: StarTables, listings: DataFrame, last_keys: Mapping[str, int],
                 load_time: dt.datetime) -> tuple[dict[str, DataFrame], dict[str, int]]:
    """Members for the labels in ``listings`` that no current member has, and their number.

    As in the first load, a brand known only from the feed has no id and unknown geography.
    """
    labels = D.flat_label_summary(listings).cache()
    pairs = D.summary_labels(labels, "pair", model_name="a", manufacturer_name="b")
    no_id, unknown = F.lit(None).cast("int"), F.lit(domain.UNKNOWN)
    found = {
        "dim_manufacturer": pairs.select(no_id.alias("manufacturer_id"), F.col("manufacturer_name").alias("name"),
                                         unknown.alias("country"), unknown.alias("region")).distinct(),
        "dim_vehicle": pairs.withColumn("vehicle_id", no_id),
        "dim_transmission": D.summary_labels(labels, "transmission", type="a").withColumn("transmission_id", no_id),
        "dim_fuel": D.summary_labels(labels, "fuel", type="a").withColumn("fuel_id", no_id),
        "dim_date": D.date_members(D.summary_labels(labels, "year", year="year")),
    }
    missing = {}
    for name, natural in GROWING_DIMENSIONS.items():
        current = star[name].where("is_current") if "is_current" in star[name].columns else star[name]
        missing[name] = found[name].join(current.select(*natural), natural, "left_anti")
    counts = row_counts(missing)
    members = {}
    for name, new in missing.items():
        if not counts[name]:
            continue
        key = domain.DIMENSION_KEYS[name]
        if name != "dim_date":  # a year is its own key
            keyed = D.with_keys(new, key, GROWING_DIMENSIONS[name], counts[name] <= SMALL_TABLE_ROWS)
            new = keyed.withColumn(key, F.col(key) + last_keys[name])
        stamp = D.scd2_stamp if name in domain.TYPE2_DIMENSIONS else D.scd1_stamp
        members[name] = stamp(new, load_time).select(*domain.STAR_COLUMNS[name])
    return members, counts


def _add_members(spark: SparkSession, manifest: Mapping, path: str, delivery: int, listings: DataFrame,
                 load_time: dt.datetime | None) -> dict:
    """Write members for labels in ``listings`` that have none; returns the manifest with a part
    at ``path`` that holds them, and no facts yet."""
    last = manifest["last_keys"]
    members, added = _new_members(_open(spark, manifest), listings, last, load_time or default_load_time())
    if members:
        store.write_tables({name: df.coalesce(1) if added[name] <= SMALL_TABLE_ROWS else df
                            for name, df in members.items()}, path)
    return {**manifest, "rows": {name: n + added.get(name, 0) for name, n in manifest["rows"].items()},
            "last_keys": {name: key + added.get(name, 0) for name, key in last.items()},
            "parts": [*manifest["parts"], {"delivery": delivery, "cars": 0, "path": path, "tables": list(members)}]}


def load_delivery(spark: SparkSession, root: str, delivery: int, raw: DataFrame,
                  load_time: dt.datetime | None = None) -> int:
    """Load one delivery of the raw feed into the star under ``root``; returns the cars added.

    Listings are cleaned and enriched as in the first load.  Incomplete ones and those loaded
    before are left out, and of copies within the delivery one is taken.  New members are
    written before the facts that point to them.
    """
    ensure_checkpoint_dir(spark)
    manifest = store.read_manifest(spark, root)
    listings = enrich.enrich_listings(clean.prepare_listings(raw))
    rest = [c for c in listings.columns if c != "listing_id"]
    fresh = (listings.groupBy("listing_id").agg(F.min(F.struct(*rest)).alias("car"))
             .select("listing_id", "car.*"))
    if fact_paths(manifest):
        loaded = spark.read.parquet(*fact_paths(manifest))
        fresh = fresh.join(loaded.select("listing_id"), "listing_id", "left_anti")
    fresh = fresh.checkpoint()
    cars = fresh.count()
    if not cars:
        return 0

    path = f"{root}/delivery-{delivery}-{uuid.uuid4().hex}"
    grown = _add_members(spark, manifest, path, delivery, fresh, load_time)
    facts = number_by_year_and_price(
        lookup_dimension_keys(stage_flat(fresh), _open(spark, grown), grown["rows"]), FACT_KEY, "car_id")
    last = manifest["last_keys"][domain.FACT]
    store.write_table(facts.withColumn(FACT_KEY, F.col(FACT_KEY) + last).select(
        *domain.STAR_COLUMNS[domain.FACT], F.col("car_id").alias("listing_id"), F.lit(delivery).alias("delivery")),
        path, domain.FACT)

    *parts, part = grown["parts"]
    part = {**part, "cars": cars, "tables": [*part["tables"], domain.FACT]}
    store.write_manifest(spark, root, {**grown, "last_keys": grown["last_keys"] | {domain.FACT: last + cars},
                                       "parts": [*parts, part]})
    return cars


def start_from(spark: SparkSession, root: str, other: str) -> None:
    """Let the star under ``root`` begin as the one under ``other`` is now, sharing its files.

    A star that already began from that state is left as it is.
    """
    manifest, current = store.read_manifest(spark, other), store.read_manifest(spark, root)
    state = [manifest["base"], *(part["path"] for part in manifest["parts"])]
    if not current or current.get("began") != state:
        store.write_manifest(spark, root, {**manifest, "began": state})


def withdraw_delivery(spark: SparkSession, root: str, delivery: int, others: Mapping[int, DataFrame],
                      load_time: dt.datetime | None = None) -> int:
    """Take a delivery back out of the star under ``root``; returns the number of cars that left.

    ``others`` holds the raw lines of the deliveries that stay, by number.  A car that one of
    them brought complete too keeps its key and takes the values of the earliest; the rest
    leave.  All other fact rows, keys and members stay.  Only replaced rows are written, and one
    switch of the manifest makes the withdrawal visible, so a stop before it changes nothing.
    Withdrawing again changes nothing, and loading the delivery again brings back what left.
    """
    ensure_checkpoint_dir(spark)
    manifest = store.read_manifest(spark, root)
    # All fact rows of a part count for one delivery.
    parts = [part for part in manifest["parts"] if part["delivery"] == delivery and domain.FACT in part["tables"]]
    if not parts:
        return 0
    keys = spark.read.parquet(*[f"{part['path']}/{domain.FACT}" for part in parts]).select("listing_id", FACT_KEY)
    stay = {**manifest, "parts": [{**part, "cars": 0, "tables": [t for t in part["tables"] if t != domain.FACT]}
                                  if part in parts else part for part in manifest["parts"]]}
    lines = None
    for number, raw in others.items():
        own = clean.prepare_listings(raw).join(keys, "listing_id", "left_semi").withColumn("delivery", F.lit(number))
        lines = own if lines is None else lines.unionByName(own)
    found = {}
    if lines is not None:
        rest = [c for c in lines.columns if c not in ("listing_id", "delivery")]
        kept = (lines.groupBy("listing_id").agg(F.min(F.struct("delivery", *rest)).alias("car"))
                .select("listing_id", "car.*").checkpoint())
        found = {row["delivery"]: row["count"] for row in kept.groupBy("delivery").count().collect()}
    for number, cars in sorted(found.items()):
        path = f"{root}/delivery-{number}-{uuid.uuid4().hex}"
        listings = enrich.enrich_listings(kept.where(F.col("delivery") == number).drop("delivery"))
        stay = _add_members(spark, stay, path, number, listings, load_time)
        facts = lookup_dimension_keys(stage_flat(listings), _open(spark, stay), stay["rows"])
        store.write_table(facts.join(keys, facts["car_id"] == keys["listing_id"]).select(
            *domain.STAR_COLUMNS[domain.FACT], "listing_id", F.lit(number).alias("delivery")), path, domain.FACT)
        *before, part = stay["parts"]
        stay = {**stay, "parts": [*before, {**part, "cars": cars, "tables": [*part["tables"], domain.FACT]}]}
    store.write_manifest(spark, root, stay)
    return sum(part["cars"] for part in parts) - sum(found.values())


def delivered_cars(spark: SparkSession, root: str) -> DataFrame:
    """Every car that deliveries added to the star under ``root``: the listing and delivery it
    came from, its fact key, and the labels of the members its fact row points to."""
    manifest = store.read_manifest(spark, root)
    star = _open(spark, manifest)
    paths = fact_paths(manifest)
    facts = (spark.read.parquet(*paths) if paths else
             star[domain.FACT].limit(0).selectExpr("*", "0L AS listing_id", "0 AS delivery"))
    labelled = fact_with(StarTables({**star, domain.FACT: facts}, star.rows),
                         "dim_manufacturer", "dim_vehicle", "dim_transmission", "dim_fuel", "dim_date")
    return labelled.select("listing_id", "delivery", FACT_KEY, F.col("manufacturer__name").alias("manufacturer"),
                           F.col("vehicle__model_name").alias("model"), F.col("transmission__type").alias("transmission"),
                           F.col("fuel__type").alias("fuel_type"), F.col("date__year").alias("year"), "price")
