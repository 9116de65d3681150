"""Applying manufacturer changes to the type 2 dimension in the order they arrive.

The change table is read as a stream, and each micro-batch is applied to the state that the
batches before it left.  A batch writes only what it changed, into folders of its own:

* ``versions``: versions it closed, overwrote or added; the latest batch's row of a key counts,
* ``taken``: the changes it took, so that one delivered again later is left out,
* ``rejected``: changes that came too late, with the reason.

A batch reads earlier batches only.  So a batch replayed after a stop overwrites its own
folders with the same rows, and how the changes are cut into batches makes no difference.
"""

from __future__ import annotations

import sys
from collections.abc import Mapping

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.scd import SCD2_STATE, manufacturer_change_states, number_versions
from starloom.session import ensure_checkpoint_dir
from starloom.sources import store
from starloom.streaming.listings import read_table_stream

FIRST = -1  # the batch number of the dimension that the stream starts from
_SAME_CHANGE = ["manufacturer_id", "effective_from", *SCD2_STATE]
_FOLDED = ("manufacturer_tk long, version int, date_from timestamp, date_to timestamp, manufacturer_id int, "
           "name string, country string, region string, is_current boolean, received_at timestamp, "
           "change_id long, reason string")


def fold_member(current: dict | None, changes: list[dict]) -> tuple[list[dict], list[dict]]:
    """Apply one member's changes in the order given to its current version.

    Returns the versions that were touched or added, and the rejected changes.  A change is
    rejected if it takes effect on an earlier day than the version then current; one of the
    same day overwrites that version.
    """
    touched: list[dict] = []
    rejected = []
    for change in changes:
        state = {c: change[c] for c in SCD2_STATE}
        start = change["effective_from"]
        if current is not None:
            day, since = start.normalize(), current["date_from"].normalize()
            if day < since:
                rejected.append({**change, "reason": "late"})
                continue
            if all(current[c] == state[c] for c in SCD2_STATE):
                continue
            if not any(current is row for row in touched):
                touched.append(current)
            if day == since:
                current.update(state)
                continue
            current.update(date_to=day - pd.Timedelta(microseconds=1), is_current=False)
        current = {**state, "manufacturer_tk": None, "version": current["version"] + 1 if current else 1,
                   "manufacturer_id": change["manufacturer_id"], "date_from": start, "date_to": None,
                   "is_current": True, "received_at": change["received_at"], "change_id": change["change_id"]}
        touched.append(current)
    return touched, rejected


def _fold_group(current: pd.DataFrame, changes: pd.DataFrame) -> pd.DataFrame:
    ordered = changes.astype(object).where(changes.notna(), None).sort_values(["received_at", "change_id"])
    rows = current.astype(object).where(current.notna(), None).to_dict("records")
    touched, rejected = fold_member(rows[0] if rows else None, ordered.to_dict("records"))
    names = [c.split()[0] for c in _FOLDED.split(", ")]
    out = pd.DataFrame(touched + rejected, columns=names)
    kinds = {"manufacturer_tk": "Int64", "version": "Int32", "manufacturer_id": "Int32", "change_id": "Int64",
             "is_current": "boolean", **dict.fromkeys([*SCD2_STATE, "reason"], object)}
    times = {c: pd.to_datetime(out[c]) for c in ("date_from", "date_to", "received_at")}
    return out.assign(**times).astype(kinds)


def dimension_after(spark: SparkSession, target: str, before: int | None = None) -> DataFrame:
    """The dimension after all batches, or after those numbered below ``before``."""
    versions = spark.read.parquet(f"{target}/versions")
    if before is not None:
        versions = versions.where(F.col("batch") < before)
    columns = [c for c in versions.columns if c != "batch"]
    return (versions.groupBy("manufacturer_tk").agg(F.max_by(F.struct(*columns), "batch").alias("v")).select("v.*"))


def apply_batch(spark: SparkSession, changes: DataFrame, batch: int, target: str) -> None:
    """Apply one batch of conformed changes to the dimension kept under ``target``.

    Only members with changes are read into groups, each with its current version and its
    changes of this batch, which ``starloom.stream.batch.bytes`` bounds.
    """
    ensure_checkpoint_dir(spark)
    first = (changes.groupBy(*_SAME_CHANGE).agg(F.min(F.struct("received_at", "change_id")).alias("a"))
             .select(*_SAME_CHANGE, "a.*"))
    if batch > 0 and store.path_exists(spark, f"{target}/taken"):
        taken = spark.read.schema(first.select(*_SAME_CHANGE).schema.add("batch", "integer")).parquet(f"{target}/taken")
        taken = taken.where(F.col("batch") < batch)
        first = first.join(taken, [first[c].eqNullSafe(taken[c]) for c in _SAME_CHANGE], "left_anti")
    first = first.checkpoint()
    dim = dimension_after(spark, target, before=batch)
    current = (dim.where(F.col("is_current") & (F.col("manufacturer_tk") != -1))
               .join(first.select("manufacturer_id").distinct(), "manufacturer_id", "left_semi"))
    folded = (current.groupBy("manufacturer_id").cogroup(first.groupBy("manufacturer_id"))
              .applyInPandas(_fold_group, _FOLDED)).checkpoint()
    versions = folded.where(F.col("reason").isNull())
    new = number_versions(versions.where(F.col("manufacturer_tk").isNull()).drop("manufacturer_tk"), dim,
                          ["received_at", "change_id"])
    changed = versions.where(F.col("manufacturer_tk").isNotNull()).unionByName(new).select(*dim.columns)
    rejected = folded.where(F.col("reason").isNotNull()).select("change_id", "manufacturer_id", "reason")
    store.write_tables({"versions": changed, "taken": first.select(*_SAME_CHANGE), "rejected": rejected},
                       target, within=f"batch={batch}")


def apply_change_stream(spark: SparkSession, source_dir: str, initial: DataFrame,
                        lookups: Mapping[str, DataFrame], target: str, checkpoint: str) -> None:
    """Fold every arriving batch of changes into the dimension kept under ``target``, which
    begins as ``initial``."""
    if not store.path_exists(spark, f"{target}/versions/batch={FIRST}/_SUCCESS"):
        store.write_table(initial, target, f"versions/batch={FIRST}")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        states = manufacturer_change_states(batch, lookups["country"], lookups["world_region"])
        apply_batch(spark, states, batch_id, target)

    query = (read_table_stream(spark, source_dir, "manufacturer_changes").writeStream.foreachBatch(write_batch)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


# Members are folded in Python workers; shipping this module's functions by value lets
# executors run them without the package installed on them.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
