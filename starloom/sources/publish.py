"""Publishing a star to a primary store, with a text-file fallback per table."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Mapping

from pyspark.sql import DataFrame, SparkSession

from starloom import domain
from starloom.operators.joins import row_counts
from starloom.sources import csv, store

# Writes one table under a name and returns it as written.
Writer = Callable[[DataFrame, str], DataFrame]
log = logging.getLogger(__name__)


def parquet_writer(spark: SparkSession, root: str) -> Writer:
    """Primary store: one Parquet folder per table under ``root``, overwritten on rerun."""
    def write(df: DataFrame, name: str) -> DataFrame:
        store.write_table(df, root, name)
        return store.read_table(spark, root, name)
    return write


class TableRefused(RuntimeError):
    """The primary store does not take this table."""


def refusing_writer(writer: Writer, refused: Collection[str]) -> Writer:
    """``writer`` for a store that takes all tables but the named ones, in either case."""
    names = {name.lower() for name in refused}

    def write(df: DataFrame, name: str) -> DataFrame:
        if name.lower() in names:
            raise TableRefused(f"the primary store does not take {name}")
        return writer(df, name)
    return write


def publish_with_fallback(spark: SparkSession, tables: Mapping[str, DataFrame | None],
                          primary: Writer, retire_fact: Callable[[], None],
                          fallback_root: str) -> DataFrame:
    """Publish in dependency order: retire the old fact (``retire_fact`` makes the target
    stop publishing it), write the nine dimensions, then the fact.  A table whose primary
    write fails is written as header-first text under ``fallback_root`` instead; absent tables
    are skipped.  Returns one row per table:
    table_name, sink ('primary', 'fallback' or 'skipped'), rows as written.
    """
    retire_fact()
    report = []
    written: dict[str, DataFrame] = {}
    for name in domain.PUBLISH_ORDER:
        df = tables.get(name)
        if df is None:
            report.append((name, "skipped"))
            continue
        try:
            written[name] = primary(df, name)
            report.append((name, "primary"))
        except Exception as exc:  # any failure of the primary store routes to the fallback
            path = csv.write_csv(df, f"{fallback_root}/{name}")
            report.append((name, "fallback"))
            log.warning("primary write of %s failed, written as text to %s: %s", name, path, exc)
            written[name] = csv.read_csv(spark, path, df.schema)
    counts = row_counts(written)
    rows = [(name, sink, counts.get(name) if sink != "skipped" else None) for name, sink in report]
    return spark.createDataFrame(rows, "table_name string, sink string, rows bigint")
