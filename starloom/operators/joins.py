"""Joins of a large table against lookups whose size is checked before broadcasting."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Lookups up to this many rows are broadcast to every task; above it the join is left to
# the planner (sort-merge, or a runtime broadcast chosen by adaptive execution).
BROADCAST_MAX_ROWS = 2_000_000


def row_counts(frames: Mapping[str, DataFrame]) -> dict[str, int]:
    """Row counts of several tables in one job (a union of per-table counts)."""
    parts = [df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("t"), "n")
             for name, df in frames.items()]
    if not parts:
        return {}
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return {row["t"]: int(row["n"]) for row in out.collect()}


def small_side(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS,
               rows: int | None = None) -> DataFrame:
    """``df`` marked for broadcast when its row count is at most ``max_rows``.

    ``rows`` is the known row count (for example recorded when the table was written);
    without it the table is counted, which callers only do for small, materialised
    lookups.  A lookup over the bound is returned unmarked.
    """
    n = df.count() if rows is None else rows
    return F.broadcast(df) if n <= max_rows else df
