"""Data-quality audits and repairs of a published star.

Every audit returns its findings as a DataFrame.  Audits that look at many columns or
tables compute all counts in one aggregation per table and union the per-table results,
so each table is scanned once per audit; joins to dimensions are broadcasts of small,
size-checked tables.  Table names compare case-insensitively.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom import domain
from starloom.functions import decade
from starloom.operators import dimensions as D
from starloom.operators.joins import row_counts
from starloom.operators.topk import smallest_per_group
from starloom.session import ensure_checkpoint_dir

Tables = Mapping[str, DataFrame]


def _find(tables: Tables, name: str) -> DataFrame | None:
    for key, df in tables.items():
        if key.lower() == name.lower():
            return df
    return None


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _spark(tables: Tables) -> SparkSession:
    return next(iter(tables.values())).sparkSession


def audit_inventory(tables: Tables) -> DataFrame:
    """Expected, missing and extra tables with row and column counts, plus a total row."""
    spark = _spark(tables)
    expected = {name.lower(): name for name in domain.PUBLISH_ORDER}
    present = {key.lower(): key for key in tables}
    counts = row_counts({key: tables[key] for key in present.values()})
    rows = []
    for low, name in expected.items():
        if low in present:
            key = present[low]
            rows.append((name, "present", counts[key], len(tables[key].columns)))
        else:
            rows.append((name, "missing", None, None))
    for low, key in sorted(present.items()):
        if low not in expected:
            rows.append((key, "extra", counts[key], len(tables[key].columns)))
    found = [r for r in rows if r[1] != "missing"]
    rows.append(("TOTAL", "total", sum(r[2] for r in found), sum(r[3] for r in found)))
    return spark.createDataFrame(rows, "table_name string, status string, rows bigint, "
                                       "columns_count int")


def audit_structure(tables: Tables) -> DataFrame:
    """Columns missing from or extra to each table's declared list, with its row count."""
    spark = _spark(tables)
    present = {name: _find(tables, name) for name in domain.PUBLISH_ORDER}
    present = {k: v for k, v in present.items() if v is not None}
    counts = row_counts(present)
    rows = []
    for name, df in present.items():
        declared = [c.lower() for c in domain.STAR_COLUMNS[name]]
        actual = [c.lower() for c in df.columns]
        rows += [(name, c, "missing", counts[name]) for c in declared if c not in actual]
        rows += [(name, c, "extra", counts[name]) for c in actual if c not in declared]
    return spark.createDataFrame(rows, "table_name string, column_name string, "
                                       "problem string, rows bigint")


def _null_grade(table: str, column: str) -> str | None:
    """Policy class of a column: 'critical', 'acceptable' or None (review)."""
    if column.endswith("_tk") or column in domain.NULL_CRITICAL \
            or f"{table}.{column}" in domain.NULL_CRITICAL:
        return "critical"
    if column in domain.NULL_ACCEPTABLE or f"{table}.{column}" in domain.NULL_ACCEPTABLE:
        return "acceptable"
    return None


def audit_nulls(tables: Tables) -> DataFrame:
    """NULLs per column of the fact and six dimensions, graded by the NULL policy.

    One aggregation per table counts rows and every column's NULLs (NaN is not NULL).
    """
    parts = []
    for name in domain.NULL_POLICY_TABLES:
        df = _find(tables, name)
        if df is None:
            continue
        cols = df.columns
        one = df.agg(F.count(F.lit(1)).alias("_rows"),
                     *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)])
        pairs = ", ".join(f"'{c}', _n{i}" for i, c in enumerate(cols))
        long = one.selectExpr("_rows", f"stack({len(cols)}, {pairs}) as (column_name, nulls)")
        classes = F.create_map(*[F.lit(x) for c in cols
                                 for x in (c, _null_grade(name, c) or "review")])
        grade = (F.when(F.col("nulls") == 0, "none")
                 .when(classes[F.col("column_name")] == "acceptable",
                       F.when(F.col("nulls") == F.col("rows"), "acceptable_all_null")
                       .otherwise("acceptable"))
                 .otherwise(classes[F.col("column_name")]))
        graded = (long.where(F.col("_rows") > 0)
                  .select(F.lit(name).alias("table_name"), "column_name",
                          F.col("_rows").alias("rows"), F.col("nulls").cast("bigint").alias("nulls"))
                  .withColumn("null_pct", 100 * F.col("nulls") / F.col("rows"))
                  .withColumn("grade", grade))
        empty = (one.where(F.col("_rows") == 0)
                 .select(F.lit(name).alias("table_name"),
                         F.lit(None).cast("string").alias("column_name"),
                         F.col("_rows").alias("rows"), F.lit(0).cast("bigint").alias("nulls"),
                         F.lit(None).cast("double").alias("null_pct"),
                         F.lit("empty").alias("grade")))
        parts += [graded, empty]
    return _union(parts)


def audit_duplicate_keys(tables: Tables) -> DataFrame:
    """Surplus rows per dimension surrogate key: rows minus distinct keys (NULL is a value)."""
    parts = []
    for name in domain.DIMENSIONS:
        df = _find(tables, name)
        if df is None:
            continue
        key = domain.DIMENSION_KEYS[name]
        k = F.col(key)
        parts.append(df.agg(F.count(F.lit(1)).alias("rows"),
                            (F.count_distinct(k) + F.max(F.when(k.isNull(), 1).otherwise(0)))
                            .alias("distinct_keys"))
                     .select(F.lit(name).alias("table_name"), F.lit(key).alias("key_column"),
                             "rows", F.coalesce("distinct_keys", F.lit(0)).cast("bigint")
                             .alias("distinct_keys"))
                     .withColumn("duplicates", F.col("rows") - F.col("distinct_keys")))
    return _union(parts)


# (rule, measure, comparison, bound): a row breaks the rule when measure <op> bound.
VALUE_RULES = (
    ("negative_price", "price", "<", 0),
    ("negative_mileage", "mileage", "<", 0),
    ("negative_tax", "tax", "<", 0),
    ("negative_mpg", "mpg", "<", 0),
    ("negative_engine_size", "engine_size", "<", 0),
    ("negative_age", "age", "<", 0),
    ("price_below_100", "price", "<", 100),
    ("price_above_500000", "price", ">", 500000),
    ("age_below_0", "age", "<", 0),
    ("age_above_50", "age", ">", 50),
)


def audit_value_ranges(tables: Tables) -> DataFrame:
    """Fact rows breaking each value rule, every rule listed (NULL and NaN break none; a
    rule on a column the fact lacks reports NULL)."""
    fact = _find(tables, domain.FACT)

    def count(measure: str, op: str, bound) -> Column:
        if measure not in fact.columns:
            return F.lit(None).cast("bigint")
        c = F.col(measure)
        broken = (c < bound) if op == "<" else (c > bound)
        return F.count_if(F.coalesce(broken & ~F.isnan(c), F.lit(False)))

    one = fact.agg(*[count(m, op, b).alias(f"_r{i}")
                     for i, (_, m, op, b) in enumerate(VALUE_RULES)])
    pairs = ", ".join(f"'{rule[0]}', _r{i}" for i, rule in enumerate(VALUE_RULES))
    return one.selectExpr(f"stack({len(VALUE_RULES)}, {pairs}) as (rule, violations)").select(
        "rule", F.col("violations").cast("bigint").alias("violations"))


def _dated(tables: Tables) -> DataFrame:
    return _find(tables, "dim_date").where(F.col("date_tk") != -1)


def audit_year_range(tables: Tables, lowest: int = 1900, highest: int = 2030) -> DataFrame:
    """Lowest and highest year of the date dimension, flagged outside [lowest, highest]."""
    d = _dated(tables)
    return d.agg(F.min("year").alias("min_year"), F.max("year").alias("max_year"),
                 F.count(F.lit(1)).alias("years")).withColumn(
        "flagged", F.coalesce((F.col("min_year") < lowest) | (F.col("max_year") > highest),
                              F.lit(False)))


def audit_blank_values(tables: Tables) -> DataFrame:
    """Empty-or-NULL values per non-key string column of the nine dimensions."""
    parts = []
    for name in domain.DIMENSIONS:
        df = _find(tables, name)
        if df is None:
            continue
        cols = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"
                and not f.name.endswith(("_tk", "_id"))]
        if not cols:
            continue
        one = df.agg(*[F.count_if(F.col(c).isNull() | (F.col(c) == "")).alias(f"_b{i}")
                       for i, c in enumerate(cols)])
        pairs = ", ".join(f"'{c}', _b{i}" for i, c in enumerate(cols))
        parts.append(one.selectExpr(f"stack({len(cols)}, {pairs}) as (column_name, blanks)")
                     .select(F.lit(name).alias("table_name"), "column_name",
                             F.col("blanks").cast("bigint").alias("blanks")))
    return _union(parts)


def audit_orphans(tables: Tables, samples: int = 5) -> DataFrame:
    """Per fact foreign key: rows whose key is not NULL, not -1 and absent from its
    dimension, with up to ``samples`` smallest distinct orphan values."""
    spark = _spark(tables)
    fact = _find(tables, domain.FACT)
    dims = {dim: _find(tables, dim) for dim in set(domain.FACT_FOREIGN_KEYS.values())}
    # One scan of the fact: all keys are unfolded and counted by value before the shuffle.
    keys = F.array(*[F.struct(F.lit(fk).alias("foreign_key"), F.col(fk).cast("bigint").alias("v"))
                     for fk in domain.FACT_FOREIGN_KEYS])
    used = (fact.select(F.inline(keys)).where(F.col("v").isNotNull() & (F.col("v") != -1))
            .groupBy("foreign_key", "v").agg(F.count(F.lit(1)).alias("n")))
    known = [dims[dim].select(F.lit(fk).alias("foreign_key"),
                              F.col(domain.DIMENSION_KEYS[dim]).cast("bigint").alias("v"))
             for fk, dim in domain.FACT_FOREIGN_KEYS.items() if dims[dim] is not None]
    ensure_checkpoint_dir(spark)
    orphans = (used.join(_union(known), ["foreign_key", "v"], "left_anti") if known else used).checkpoint()
    counts = orphans.groupBy("foreign_key").agg(F.sum("n").alias("orphans"))
    tops = smallest_per_group(orphans, "foreign_key", "v", samples)
    names = spark.createDataFrame(list(domain.FACT_FOREIGN_KEYS.items()),
                                  "foreign_key string, dimension string")
    return (names.join(counts, "foreign_key", "left").join(tops, "foreign_key", "left")
            .select("foreign_key", "dimension",
                    F.coalesce("orphans", F.lit(0)).cast("bigint").alias("orphans"),
                    F.coalesce("values", F.array().cast("array<bigint>")).alias("samples")))


def audit_unknown_rates(tables: Tables) -> DataFrame:
    """Rows and percent of rows carrying the unknown key -1, per foreign key."""
    fact = _find(tables, domain.FACT)
    fks = list(domain.FACT_FOREIGN_KEYS)
    one = fact.agg(F.count(F.lit(1)).alias("_all"),
                   *[F.count_if(F.col(fk) == -1).alias(f"_u{i}") for i, fk in enumerate(fks)])
    pairs = ", ".join(f"'{fk}', _u{i}" for i, fk in enumerate(fks))
    long = one.selectExpr("_all", f"stack({len(fks)}, {pairs}) as (foreign_key, unknown_rows)")
    return long.select("foreign_key", F.col("unknown_rows").cast("bigint").alias("unknown_rows"),
                       F.when(F.col("_all") > 0, 100 * F.col("unknown_rows") / F.col("_all"))
                       .alias("unknown_pct"))


def audit_unknown_rows(tables: Tables, n: int = 10) -> DataFrame:
    """The ``n`` fact rows with the smallest keys among those with any foreign key -1."""
    fact = _find(tables, domain.FACT)
    any_unknown = None
    for fk in domain.FACT_FOREIGN_KEYS:
        cond = F.col(fk) == -1
        any_unknown = cond if any_unknown is None else any_unknown | cond
    cols = [c for c in domain.STAR_COLUMNS[domain.FACT] if c in fact.columns]
    return fact.where(any_unknown).select(*cols).orderBy("car_sales_tk").limit(n)


def audit_unknown_members(tables: Tables) -> DataFrame:
    """Whether each dimension holds its -1 member."""
    parts = []
    for name in domain.DIMENSIONS:
        df = _find(tables, name)
        if df is None:
            continue
        key = domain.DIMENSION_KEYS[name]
        parts.append(df.agg(F.count_if(F.col(key) == -1).alias("unknown_members"))
                     .select(F.lit(name).alias("table_name"),
                             F.col("unknown_members").cast("bigint").alias("unknown_members"))
                     .withColumn("present", F.col("unknown_members") > 0))
    return _union(parts)


def audit_open_versions(tables: Tables) -> DataFrame:
    """Per type 2 dimension: rows with an open validity end, all rows, current rows."""
    parts = []
    for name in domain.TYPE2_DIMENSIONS:
        df = _find(tables, name)
        if df is None:
            continue
        parts.append(df.agg(F.count_if(F.col("date_to").isNull()).alias("open_rows"),
                            F.count(F.lit(1)).alias("total_rows"),
                            F.count_if(F.col("is_current")).alias("current_rows"))
                     .select(F.lit(name).alias("table_name"),
                             *[F.col(c).cast("bigint").alias(c)
                               for c in ("open_rows", "total_rows", "current_rows")]))
    return _union(parts)


def audit_derived_column(tables: Tables) -> DataFrame:
    """Years whose stored decade is NULL or differs (case-sensitively) from the computed one."""
    d = _dated(tables).select("year", F.col("decade").alias("stored_decade"),
                              decade("year").alias("expected_decade"))
    return d.where(~F.col("stored_decade").eqNullSafe(F.col("expected_decade"))).orderBy("year")


def audit_decade_coverage(tables: Tables) -> DataFrame:
    """Years per decade between the decades of the lowest and highest year, gaps as 0."""
    d = _dated(tables).where(F.col("year").isNotNull()).select(
        (F.floor(F.col("year") / 10) * 10).cast("int").alias("start"))
    span = d.agg(F.min("start").alias("lo"), F.max("start").alias("hi"))
    all_decades = span.select(F.explode(F.sequence("lo", "hi", F.lit(10))).alias("start"))
    counts = d.groupBy("start").agg(F.count(F.lit(1)).alias("years"))
    return (all_decades.join(counts, "start", "left")
            .select(F.concat(F.col("start").cast("string"), F.lit("s")).alias("decade"),
                    F.coalesce("years", F.lit(0)).cast("bigint").alias("years"),
                    F.lit(True).alias("expected"), "start")
            .orderBy("start").drop("start"))


# Repairs -------------------------------------------------------------------------------

def repair_unknown_members(tables: Tables, load_time: dt.datetime) -> dict[str, tuple[DataFrame, int]]:
    """Each dimension with its -1 member added where missing, and 1 or 0 rows changed."""
    present = audit_unknown_members(tables).collect()
    out = {}
    for row in present:
        name = row["table_name"]
        dim = _find(tables, name)
        if row["present"]:
            out[name] = (dim, 0)
        else:
            out[name] = (D.add_unknown_member(dim, name, load_time), 1)
    return out


def repair_decades(dim_date: DataFrame) -> tuple[DataFrame, Column]:
    """dim_date with NULL decades (year other than -1) filled from the year; the second
    value counts the rows that change."""
    needs = F.col("decade").isNull() & (F.col("year") != -1) & F.col("year").isNotNull()
    fixed = dim_date.withColumn("decade", F.when(needs, decade("year")).otherwise(F.col("decade")))
    return fixed, F.count_if(needs)
