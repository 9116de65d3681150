"""Change batches applied to warehouse dimensions, starting from a given load."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom import domain
from starloom.operators import dimensions as D
from starloom.operators import scd

Sources = Mapping[str, DataFrame]

# Load time of the dimensions the example change batches are applied to.
BATCH_BASE_LOAD = dt.datetime(2024, 12, 1)


def transmission_dimension(src: Sources, load_time: dt.datetime) -> DataFrame:
    """dim_transmission as the warehouse load builds it, -1 member included."""
    members = D.type_members(src["transmission_type"], "transmission_id", "type",
                             src.get("listings_enriched"), "transmission")
    dim = D.scd1_stamp(D.with_keys(members, "transmission_tk", ["type"])
                       .withColumnRenamed("business_id", "transmission_id"), load_time)
    dim = dim.select(*domain.STAR_COLUMNS["dim_transmission"])
    return D.add_unknown_member(dim, "dim_transmission", load_time)


def manufacturer_dimension(src: Sources, load_time: dt.datetime) -> DataFrame:
    """dim_manufacturer as the warehouse load builds it, -1 member included."""
    members = D.manufacturer_members(src["manufacturer"], src["country"], src["world_region"],
                                     src.get("listings_enriched"))
    dim = D.scd2_stamp(D.with_keys(members, "manufacturer_tk", ["region", "country", "name"]),
                       load_time).select(*domain.STAR_COLUMNS["dim_manufacturer"])
    return D.add_unknown_member(dim, "dim_manufacturer", load_time)


def apply_transmission_changes(src: Sources, load_time: dt.datetime = BATCH_BASE_LOAD) -> DataFrame:
    """The type 1 transmission dimension after the transmission change batch."""
    dim = transmission_dimension(src, load_time)
    return scd.scd1_apply(dim, src["transmission_changes"], "transmission_tk", "transmission_id",
                          "type", load_time)


def apply_manufacturer_changes(src: Sources, changes: DataFrame | None = None,
                               load_time: dt.datetime = BATCH_BASE_LOAD
                               ) -> tuple[DataFrame, DataFrame]:
    """The type 2 manufacturer dimension after the change batch, and rejected changes."""
    dim = manufacturer_dimension(src, load_time)
    raw = src["manufacturer_changes"] if changes is None else changes
    states = scd.manufacturer_change_states(raw, src["country"], src["world_region"])
    return scd.scd2_apply(dim, states)


def members_as_of(history: DataFrame, day: dt.date) -> DataFrame:
    """For every key of a type 2 manufacturer dimension, the member's name, country and region
    on ``day``: those of its latest version that starts on or before that day.

    Members without a business id have one version each, so their key tells them apart.
    Columns: manufacturer_tk, name, country, region (NULL if the member began later).
    """
    member = F.coalesce(F.concat(F.lit("id "), F.col("manufacturer_id").cast("string")),
                        F.concat(F.lit("key "), F.col("manufacturer_tk").cast("string")))
    versions = history.withColumn("_member", member)
    valid = (versions.where(F.to_date("date_from") <= F.lit(day)).groupBy("_member")
             .agg(F.max_by(F.struct(*scd.SCD2_STATE), "version").alias("_then")))
    return versions.select("manufacturer_tk", "_member").join(valid, "_member", "left").select(
        "manufacturer_tk", "_then.*")


def market_share_as_of(fact: DataFrame, history: DataFrame, day: dt.date) -> DataFrame:
    """Cars, share of all cars and mean price per manufacturer, under the names and home
    countries valid on ``day``.

    A fact row belongs to the member its key points to, whichever version that is.  The fact is
    summed per key before it meets the history.
    """
    per_key = fact.groupBy("manufacturer_tk").agg(
        F.count(F.lit(1)).alias("cars"), F.sum(F.col("price").cast("bigint")).alias("total"),
        F.count("price").alias("priced"))
    named = per_key.join(members_as_of(history, day), "manufacturer_tk", "left")
    shares = named.groupBy(F.col("name").alias("manufacturer"), "country", "region").agg(
        F.sum("cars").alias("car_count"), (F.sum("total") / F.sum("priced")).alias("avg_price"))
    all_cars = shares.agg(F.sum("car_count").alias("_all"))  # one row
    return shares.crossJoin(F.broadcast(all_cars)).select(
        "manufacturer", "country", "region", "car_count",
        (100 * F.col("car_count") / F.col("_all")).alias("market_share_pct"), "avg_price")
