"""Applying change batches to dimensions: type 1 (overwrite) and type 2 (history).

Type 1 is a set operation: the winning change per member (latest effective time, then
highest change id) is picked with a partially aggregated ``max`` over a struct, so a
member with many changes never sits in one task, and merged with a full outer join.

Type 2 reduces a member's changes to its days and derives versions from windows over them,
which spill to disk.  New versions get keys above the current maximum, in the order the
changes take effect.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom import domain
from starloom.functions import conform
from starloom.operators.joins import small_side
from starloom.operators.keys import dense_key
from starloom.session import ensure_checkpoint_dir


def scd1_apply(dim: DataFrame, changes: DataFrame, key: str, business_id: str, attribute: str,
               load_time: dt.datetime) -> DataFrame:
    """Overwrite ``attribute`` of type 1 members from ``changes`` and insert new members.

    Per business id the change with the latest effective time wins (ties: highest change
    id); changes effective before ``load_time`` are ignored.  The conformed value replaces
    the stored one only when it differs, and then ``last_updated`` becomes the change's
    effective time.  New business ids get keys above the current maximum.  Keys never
    change, and applying the same batch again changes nothing.
    """
    latest = (changes.where(F.col("effective_from") >= F.lit(load_time))
              .groupBy(business_id)
              .agg(F.max(F.struct("effective_from", "change_id", conform(attribute).alias("v")))
                   .alias("c"))
              .select(business_id, F.col("c.effective_from").alias("_eff"),
                      F.col("c.v").alias("_new")))
    joined = dim.join(latest, business_id, "full_outer")
    existing = joined.where(F.col(key).isNotNull())
    changed = F.col("_new").isNotNull() & ~F.col(attribute).eqNullSafe(F.col("_new"))
    kept = existing.select(
        key, business_id,
        F.when(changed, F.col("_new")).otherwise(F.col(attribute)).alias(attribute),
        F.when(changed, F.col("_eff")).otherwise(F.col("last_updated")).alias("last_updated"))
    new = joined.where(F.col(key).isNull())
    top = dim.agg(F.coalesce(F.max(key), F.lit(0)).alias("_top"))
    # New members of one batch are few; the key offset is a single row.
    inserted = (new.crossJoin(F.broadcast(top))
                .withColumn(key, (F.col("_top") + F.row_number().over(
                    Window.orderBy(business_id))).cast("bigint"))
                .select(key, business_id, F.col("_new").alias(attribute),
                        F.col("_eff").alias("last_updated")))
    return kept.unionByName(inserted).select(*dim.columns)


SCD2_STATE = ("name", "country", "region")


def day_before(start: Column) -> Column:
    """The last microsecond of the day before ``start``: the end of the version it replaces."""
    return F.date_trunc("day", start) - F.expr("INTERVAL '0.000001' SECOND")


def number_versions(new: DataFrame, dim: DataFrame, order: list[str]) -> DataFrame:
    """``new`` with ``manufacturer_tk`` above every key in ``dim``, in the given order."""
    top = dim.agg(F.greatest(F.coalesce(F.max("manufacturer_tk"), F.lit(0)), F.lit(0)).alias("_top"))  # one row
    return (dense_key(new, order, "manufacturer_tk").crossJoin(F.broadcast(top))
            .withColumn("manufacturer_tk", F.col("manufacturer_tk") + F.col("_top")).drop("_top"))


def scd2_apply(dim: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply manufacturer changes to the type 2 dimension; returns (dimension, rejected).

    ``changes`` carries manufacturer_id, change_id, effective_from and the full new state
    (name conformed, country, region).  Repeated changes (same member, state and effective
    time) count once.  Rows without a business id (flat-only members, the -1 member) pass
    through untouched.

    Changes apply in the order they take effect.  So a member's state after a day is the last
    one of that day, and a day adds a version if any of its changes differs from the state
    before it.  Windows run over a member's days only, however many changes it has.
    """
    ensure_checkpoint_dir(dim.sparkSession)
    member, state = "manufacturer_id", F.struct(*SCD2_STATE)
    open_row = F.col("is_current") & (F.col("manufacturer_tk") != -1)
    current = dim.where(open_row & F.col(member).isNotNull()).select(
        member, F.col("version").alias("_version"), F.col("date_from").alias("_from"), state.alias("_state"))
    changes = (changes.groupBy(member, "effective_from", *SCD2_STATE).agg(F.min("change_id").alias("change_id"))
               .join(current, member, "left")
               .select(member, "change_id", "effective_from", "_version", "_from", "_state",
                       F.to_date("effective_from").alias("_day"), state.alias("_new")).checkpoint())
    late = F.coalesce(F.col("effective_from") < F.col("_from"), F.lit(False))
    rejected = changes.where(late).select("change_id", member, F.lit("late").alias("reason"))

    by_day = Window.partitionBy(member).orderBy("_day")
    days = (changes.where(~late).groupBy(member, "_day")
            .agg(F.max_by("_new", F.struct("effective_from", "change_id")).alias("_last"),
                 F.first("_state").alias("_state"), F.first("_from").alias("_from"))
            .withColumn("_before", F.coalesce(F.lag("_last").over(by_day), "_state"))
            .withColumn("_overwrites", F.coalesce(F.col("_day") == F.to_date("_from"), F.lit(False)))
            .select(member, "_day", "_last", "_before", "_overwrites"))
    started = (changes.where(~late).join(days.where("NOT _overwrites"), [member, "_day"])
               .where(~F.col("_new").eqNullSafe(F.col("_before")))
               .groupBy(member, "_day", "_last")
               .agg(F.min(F.struct("effective_from", "change_id")).alias("_start"), F.first("_version").alias("_version")))
    following = F.lead("_start.effective_from").over(by_day)
    versions = started.select(
        member, (F.coalesce("_version", F.lit(0)) + F.row_number().over(by_day)).cast("int").alias("version"),
        F.col("_start.effective_from").alias("date_from"), day_before(following).alias("date_to"), "_last.*",
        following.isNull().alias("is_current"), F.col("_start.change_id").alias("_change")).checkpoint()

    overwritten = days.where("_overwrites").select(member, F.col("_last").alias("_now"))
    closed = versions.groupBy(member).agg(F.min("date_from").alias("_next"))
    touched = overwritten.join(closed, member, "full").withColumnRenamed(member, "_member")
    is_closed, is_overwritten = F.col("_next").isNotNull(), F.col("_now").isNotNull()
    kept = (dim.withColumn("_member", F.when(open_row, F.col(member))).join(touched, "_member", "left")
            .withColumns({
                "date_to": F.when(is_closed, day_before(F.col("_next"))).otherwise(F.col("date_to")),
                "is_current": F.col("is_current") & ~is_closed,
                **{c: F.when(is_overwritten, F.col(f"_now.{c}")).otherwise(F.col(c)) for c in SCD2_STATE}}))
    new = number_versions(versions, dim, ["date_from", "_change"])
    return kept.select(*dim.columns).unionByName(new.select(*dim.columns)), rejected


def manufacturer_change_states(changes: DataFrame, country: DataFrame,
                               world_region: DataFrame) -> DataFrame:
    """Manufacturer changes with their full conformed state: name, and the country and
    region reached through country_id ('Unknown' when missing)."""
    geo = (country.select("country_id", F.col("name").alias("_c"), "region_id")
           .join(world_region.select("region_id", F.col("name").alias("_r")), "region_id", "left"))
    return (changes.join(small_side(geo), "country_id", "left")
            .select("change_id", "manufacturer_id", "effective_from", "received_at",
                    conform("name").alias("name"),
                    F.coalesce(conform("_c"), F.lit(domain.UNKNOWN)).alias("country"),
                    F.coalesce(conform("_r"), F.lit(domain.UNKNOWN)).alias("region")))
