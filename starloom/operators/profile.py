"""Column profiles of a table, each computed as one distributed aggregation.

Wide profiles unpivot the table into (column, value) pairs so one ``groupBy`` serves every
column; a hot value is combined map-side before the shuffle, so a value holding a third of
the rows costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.operators.stats import grouped_quantiles

FRACTIONAL = ("double", "float")


def _kinds(df: DataFrame) -> dict[str, str]:
    return {f.name: f.dataType.simpleString() for f in df.schema.fields}


def value_text(c: str, kind: str) -> Column:
    """A value as text: integers plainly, doubles in shortest round-trip form, NaN 'NaN'."""
    col = F.col(c)
    if kind in FRACTIONAL:
        return F.when(F.isnan(col), F.lit("NaN")).otherwise(col.cast("string"))
    return col.cast("string")


def _long(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    kinds = _kinds(df)
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), value_text(c, kinds[c]).alias("value"))
                      for c in columns])
    return df.select(F.explode(pairs).alias("p")).select("p.*")


def profile_shape(df: DataFrame) -> DataFrame:
    """Per column: type, table rows, NULLs (NaN too for doubles) and exact distinct
    non-NULL values (NaN is one value, -0.0 equals 0.0; strings compare exactly).

    Rows and NULLs come from one aggregation.  Distinct values come from the table
    unpivoted into (column, value) pairs and de-duplicated with partial aggregation, so
    low-cardinality columns shuffle almost nothing and no row is expanded per column.
    """
    kinds = _kinds(df)
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(df.columns):
        missing = F.col(c).isNull()
        if kinds[c] in FRACTIONAL:
            missing = missing | F.isnan(F.col(c))
        aggs.append(F.count_if(missing).alias(f"_n{i}"))
    one = df.agg(*aggs)
    pairs = ", ".join(f"'{c}', '{kinds[c]}', _n{i}" for i, c in enumerate(df.columns))
    counts = one.selectExpr(
        "_rows", f"stack({len(df.columns)}, {pairs}) as (column_name, data_type, nulls)")

    def normalized(c: str) -> Column:
        if kinds[c] in FRACTIONAL:
            col = F.col(c)
            return F.when(col == 0, F.lit("0.0")).otherwise(value_text(c, kinds[c]))
        return value_text(c, kinds[c])

    values = F.array(*[F.struct(F.lit(c).alias("column_name"), normalized(c).alias("value"))
                       for c in df.columns])
    distinct = (df.select(F.explode(values).alias("p")).select("p.*")
                .where(F.col("value").isNotNull()).distinct()
                .groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct_values")))
    return (counts.join(distinct, "column_name", "left")
            .select("column_name", "data_type", F.col("_rows").alias("rows"),
                    F.col("nulls").cast("bigint").alias("nulls"),
                    F.coalesce("distinct_values", F.lit(0)).cast("bigint").alias("distinct_values")))


def profile_cardinality_approx(df: DataFrame, rsd: float = 0.05) -> DataFrame:
    """Approximate distinct non-NULL values per column (HyperLogLog++, relative standard
    error ``rsd``), for inputs too wide or large for exact counts."""
    one = df.agg(*[F.approx_count_distinct(c, rsd).alias(f"_a{i}") for i, c in enumerate(df.columns)])
    pairs = ", ".join(f"'{c}', _a{i}" for i, c in enumerate(df.columns))
    return one.selectExpr(f"stack({len(df.columns)}, {pairs}) as (column_name, approx_distinct)") \
        .select("column_name", F.col("approx_distinct").cast("bigint"))


def profile_value_counts(df: DataFrame) -> DataFrame:
    """Frequency of every non-NULL value of every column, most frequent first."""
    return (_long(df, df.columns).where(F.col("value").isNotNull())
            .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
            .orderBy("column_name", F.desc("n"), "value"))


def profile_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per numeric column: count, extremes, mean, exact median and first quartile, and
    sample deviation and variance (NULL below two values).  NaN counts as missing, and a
    column without values has no row."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"),
                               F.col(c).cast("double").alias("v")) for c in columns])
    long = df.select(F.explode(pairs).alias("p")).select("p.*").where(
        F.col("v").isNotNull() & ~F.isnan("v"))
    moments = long.groupBy("column_name").agg(
        F.count("v").alias("n"), F.min("v").alias("min"), F.max("v").alias("max"),
        F.avg("v").alias("mean"), F.stddev_samp("v").alias("stddev_samp"), F.var_samp("v").alias("var_samp"))
    quantiles = grouped_quantiles(long, "column_name", "v", {"median": 0.5, "q1": 0.25})
    return moments.join(quantiles, "column_name").select(
        "column_name", "n", "min", "max", "mean", "median", "q1", "stddev_samp", "var_samp")


def profile_domains(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct values of the given columns as (column_name, value) text pairs."""
    return _long(df, columns).where(F.col("value").isNotNull()).distinct()


def sentinel_rows(df: DataFrame, column: str, value) -> DataFrame:
    """Rows whose ``column`` equals the sentinel ``value`` (for doubles -0.0 equals 0.0)."""
    return df.where(F.col(column) == F.lit(value))
