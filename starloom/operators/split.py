"""Seeded split of a table into an exact-size sample and its complement.

Each row gets a seeded 64-bit hash of its values, so the choice does not depend on row
order or partitioning.  The sample is the ``round(fraction * n)`` rows with the smallest
hashes, found without sorting the table:

1. a histogram of the hash's top bits (at most 2**12 buckets, so tasks send counts, not rows)
   locates the bucket where the running count reaches the sample size;
2. buckets below it are wholly in the sample, buckets above wholly out;
3. only the rows of that one boundary bucket are numbered (in parallel, so even a bucket
   swollen by many identical rows is split across tasks).

Identical rows (re-delivered copies) share a hash; they are ordered among themselves
arbitrarily, which cannot change the resulting bags because the copies are equal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.operators.keys import dense_key_parallel
from starloom.session import ensure_checkpoint_dir

BUCKET_BITS = 12
# Rows of the boundary bucket numbered by one task.
EDGE_ROWS = 1_000_000


def sample_size(n: int, fraction: float) -> int:
    """round(fraction * n) with halves to even."""
    return round(fraction * n)


def split_exact(df: DataFrame, fraction: float, seed: int, part: str = "part",
                chosen: str = "flat", rest: str = "store") -> DataFrame:
    """Every row once, with ``part`` set to ``chosen`` for exactly round(fraction * n)
    rows and ``rest`` for the others."""
    cols = df.columns
    hashed = df.withColumn("_h", F.xxhash64(F.lit(seed), *cols)).withColumn(
        "_b", F.shiftrightunsigned("_h", 64 - BUCKET_BITS))
    ensure_checkpoint_dir(df.sparkSession)
    hist = hashed.groupBy("_b").agg(F.count(F.lit(1)).alias("_n")).checkpoint()
    k = sample_size(hist.agg(F.coalesce(F.sum("_n"), F.lit(0))).first()[0], fraction)
    running = hist.withColumn("_upto", F.sum("_n").over(Window.orderBy("_b")))
    boundary = (running.where(F.col("_upto") >= k).orderBy("_b").limit(1)
                .select("_b", "_n", (F.lit(k) - (F.col("_upto") - F.col("_n"))).alias("_r")).collect())
    if k == 0 or not boundary:
        label = F.lit(rest) if k == 0 else F.lit(chosen)
        return hashed.select(*cols, label.alias(part))
    b, r = boundary[0]["_b"], boundary[0]["_r"]
    settled = hashed.where(F.col("_b") != b).select(
        *cols, F.when(F.col("_b") < b, F.lit(chosen)).otherwise(F.lit(rest)).alias(part))
    edge = hashed.where(F.col("_b") == b).withColumn("_tie", F.monotonically_increasing_id())
    numbered = dense_key_parallel(edge, ["_h", *cols, "_tie"], "_rank",
                                  num_partitions=-(-boundary[0]["_n"] // EDGE_ROWS))
    edge_rows = numbered.select(
        *cols, F.when(F.col("_rank") <= r, F.lit(chosen)).otherwise(F.lit(rest)).alias(part))
    return settled.unionByName(edge_rows)
