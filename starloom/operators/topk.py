"""Skew-safe smallest-k per group."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def smallest_per_group(df: DataFrame, group: str, value: str, k: int,
                       salt_buckets: int = 64) -> DataFrame:
    """The ``k`` smallest distinct ``value`` per ``group``, as an ascending array.

    A hot group is first split by a hash of the value into ``salt_buckets`` sub-groups,
    each keeping its own ``k`` smallest; the final ranking then sees at most
    ``salt_buckets * k`` rows per group, so no task holds a whole group.
    """
    distinct = df.select(group, value).where(F.col(value).isNotNull()).distinct()
    salted = distinct.withColumn("_salt", F.pmod(F.xxhash64(value), F.lit(salt_buckets)))
    w1 = Window.partitionBy(group, "_salt").orderBy(value)
    local = salted.withColumn("_r", F.row_number().over(w1)).where(F.col("_r") <= k)
    w2 = Window.partitionBy(group).orderBy(value)
    top = local.withColumn("_r", F.row_number().over(w2)).where(F.col("_r") <= k)
    return top.groupBy(group).agg(F.array_sort(F.collect_list(value)).alias("values"))
