"""Dense surrogate keys 1..n in a given order.

Small tables (dimension members, bounded by the number of distinct labels) are numbered
with a global ``row_number`` after their size is checked.  Large tables are numbered in
parallel:

1. range-partition on the full, unique ordering so every partition holds a contiguous,
   balanced slice (a unique key cannot be skewed), sort within partitions, and
   checkpoint to reliable storage so partition contents are fixed;
2. count rows per partition (a tiny aggregate with one row per partition);
3. running sum of those counts gives each partition's offset; the offsets table has
   exactly as many rows as partitions, so broadcasting it is bounded;
4. key = offset + position inside the partition + 1.

No step sorts the whole table in one task.

Where the caller can number cells, short stretches of the order, the rows of each cell are
counted first.  That fixes every partition and its first key before any row moves, so the table
is shuffled once and neither sampled nor checkpointed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.session import ensure_checkpoint_dir

# Above this many rows a table is numbered in parallel rather than in one window.
SMALL_TABLE_ROWS = 1_000_000

_POS_BITS = 33  # monotonically_increasing_id keeps the row position in the low 33 bits

# Cells are used up to this number, as each task gets the list of them, and up to this many rows in
# one, as a cell is not divided.
MAX_CELLS = 200_000
MAX_CELL_ROWS = 1_000_000


def _order_cols(order: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


# Spark reports about 2**63 bytes for inputs without file statistics.
_UNKNOWN_BYTES = 1 << 60


def input_bytes(df: DataFrame) -> int | None:
    """Bytes the plan reads: the sum of its leaf relations' size estimates (file sizes
    for Parquet scans), unaffected by the loose estimates Spark keeps for joins; None if
    the size of any input is unknown."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    total = sum(int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size()))
    return total if total < _UNKNOWN_BYTES else None


# Setting: compressed input bytes per range partition.
RANGE_BYTES_CONF = "starloom.range.partition.bytes"
RANGE_BYTES_DEFAULT = "256m"


def range_partitions(df: DataFrame) -> int:
    """Range partitions for numbering ``df``: at least the shuffle partition count, and
    enough that each holds about ``starloom.range.partition.bytes`` of input (or the
    session's advisory partition size, if larger).  An input of unknown size gets the
    shuffle partition count."""
    spark = df.sparkSession
    floor_n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    advisory = _bytes(spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64m"))
    target = max(advisory, _bytes(spark.conf.get(RANGE_BYTES_CONF, RANGE_BYTES_DEFAULT)))
    return max(floor_n, -(-(input_bytes(df) or 0) // target))


def _bytes(text: str) -> int:
    units = {"k": 1 << 10, "m": 1 << 20, "g": 1 << 30, "t": 1 << 40}
    t = text.strip().lower().rstrip("b")
    return int(float(t[:-1]) * units[t[-1]]) if t and t[-1] in units else int(t)


def dense_key_window(df: DataFrame, order: Sequence[str | Column], key: str) -> DataFrame:
    """Number a table of checked, small size with one ordered window."""
    return df.withColumn(key, F.row_number().over(Window.orderBy(*_order_cols(order)))
                         .cast("bigint"))


def _dense_key_by_cells(df: DataFrame, order: Sequence[str | Column], key: str, cell: Column,
                        n: int) -> DataFrame | None:
    """Number a table whose cells are few and small in one shuffle; None if they are not."""
    celled = df.withColumn("__dk_cell", F.coalesce(cell.cast("bigint"), F.lit(-1 << 63)))
    counts = celled.groupBy("__dk_cell").agg(F.count(F.lit(1)).alias("__dk_n")).checkpoint()
    found = counts.agg(F.count(F.lit(1)).alias("cells"), F.max("__dk_n").alias("most"),
                       F.sum("__dk_n").alias("rows")).first()
    if not 0 < found["cells"] <= MAX_CELLS or found["most"] > max(MAX_CELL_ROWS, found["rows"] // n):
        return None
    before = F.sum("__dk_n").over(Window.orderBy("__dk_cell").rowsBetween(Window.unboundedPreceding, -1))
    places = (counts.withColumn("__dk_offset", F.coalesce(before, F.lit(0)))
              .withColumn("__dk_part", F.floor(F.col("__dk_offset") / F.lit(found["rows"]) * n).cast("int"))
              .withColumn("__dk_offset", F.min("__dk_offset").over(Window.partitionBy("__dk_part")))
              .drop("__dk_n"))
    placed = (celled.join(F.broadcast(places), "__dk_cell").drop("__dk_cell")
              .repartitionById(n, "__dk_part").sortWithinPartitions(*_order_cols(order)))
    position = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << _POS_BITS) - 1))
    return placed.withColumn(key, F.col("__dk_offset") + position + 1).drop("__dk_part", "__dk_offset")


def dense_key_parallel(df: DataFrame, order: Sequence[str | Column], key: str,
                       num_partitions: int | None = None, cell: Column | None = None) -> DataFrame:
    """Number a large table in parallel; ``order`` must be unique per row.

    ``cell`` may give a whole number that never falls along ``order``, such as an id in steps.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = num_partitions or range_partitions(df)
    if cell is not None and (keyed := _dense_key_by_cells(df, order, key, cell, n)) is not None:
        return keyed
    cols = _order_cols(order)
    ranged = df.repartitionByRange(n, *cols).sortWithinPartitions(*cols).checkpoint(eager=True)
    positioned = ranged.withColumn("__dk_mid", F.monotonically_increasing_id()).withColumns({
        "__dk_part": F.shiftright("__dk_mid", _POS_BITS),
        "__dk_pos": F.col("__dk_mid").bitwiseAND(F.lit((1 << _POS_BITS) - 1)),
    })
    counts = positioned.groupBy("__dk_part").agg(F.count(F.lit(1)).alias("__dk_n"))
    offsets = counts.withColumn(
        "__dk_offset",
        F.coalesce(F.sum("__dk_n").over(Window.orderBy("__dk_part").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)).cast("bigint"),
    ).select("__dk_part", "__dk_offset")
    # One row per range partition: the broadcast is bounded by the partition count.
    keyed = positioned.join(F.broadcast(offsets), "__dk_part")
    return keyed.withColumn(key, (F.col("__dk_offset") + F.col("__dk_pos") + 1).cast("bigint")).drop(
        "__dk_mid", "__dk_part", "__dk_pos", "__dk_offset")


def dense_key(df: DataFrame, order: Sequence[str | Column], key: str,
              small_rows: int = SMALL_TABLE_ROWS) -> DataFrame:
    """Dense key 1..n in ``order``: one window when the table is proven small, else the
    parallel method.  ``order`` should make rows unique for a reproducible result."""
    if df.count() <= small_rows:
        return dense_key_window(df, order, key)
    return dense_key_parallel(df, order, key)
