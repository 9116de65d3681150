"""Row-level quality rules: conforming a table to its contract and sorting out invalid rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starloom import domain
from starloom.functions import blank_to_null
from starloom.operators.joins import row_counts, small_side


class ContractViolation(ValueError):
    """Raised when a table breaks its contract and failure was requested."""


def conform_types(df: DataFrame, schema: StructType) -> DataFrame:
    """Project ``df`` onto the declared columns and types (``try_cast``: a value that does
    not fit becomes NULL and is then reported by the NOT NULL rule)."""
    return df.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields])


def contract_report(df: DataFrame, key: str, not_null: Sequence[str],
                    foreign_keys: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """Violations per (rule, column): NOT NULL per listed column, uniqueness of ``key``
    (rows minus distinct values) and foreign keys (non-NULL values absent from the
    parent).  Every rule is listed, also at zero."""
    one = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"_nn{i}") for i, c in enumerate(not_null)],
                 (F.count(F.lit(1)) - F.count_distinct(key)
                  - F.max(F.when(F.col(key).isNull(), 1).otherwise(0))).alias("_uq"))
    pairs = ", ".join(f"'not_null', '{c}', _nn{i}" for i, c in enumerate(not_null))
    pairs += f", 'unique', '{key}', _uq"
    parts = [one.selectExpr(f"stack({len(not_null) + 1}, {pairs}) as (rule, column_name, violations)")]
    sizes = row_counts({col: parent for col, (parent, _) in foreign_keys.items()})
    for col, (parent, parent_key) in foreign_keys.items():
        ids = parent.select(F.col(parent_key).alias(col))
        missing = df.select(col).where(F.col(col).isNotNull()).join(
            small_side(ids, rows=sizes[col]), col, "left_anti")
        parts.append(missing.agg(F.count(F.lit(1)).alias("violations")).select(
            F.lit("foreign_key").alias("rule"), F.lit(col).alias("column_name"), "violations"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.select("rule", "column_name",
                      F.coalesce(F.col("violations"), F.lit(0)).cast("bigint").alias("violations"))


def enforce_car_contract(car: DataFrame, car_model: DataFrame, transmission_type: DataFrame,
                         fuel_type: DataFrame, schema: StructType,
                         fail: bool = False) -> tuple[DataFrame, DataFrame]:
    """The car table with declared types, and its contract violations.

    With ``fail`` the violations are counted and any violation raises ContractViolation.
    """
    conformed = conform_types(car, schema)
    report = contract_report(
        conformed, "car_id",
        ["year", "price", "mileage", "tax", "mpg", "engineSize", "age"],
        {"model_id": (car_model, "model_id"),
         "transmission_id": (transmission_type, "transmission_id"),
         "fuel_id": (fuel_type, "fuel_id")})
    if fail:
        bad = report.where(F.col("violations") > 0).collect()
        if bad:
            raise ContractViolation(
                "car breaks its contract: " +
                ", ".join(f"{r['rule']}({r['column_name']})={r['violations']}" for r in bad))
    return conformed, report


def classify_invalid_rows(listings: DataFrame) -> DataFrame:
    """Every enriched listing with blank text as NULL, a kept flag and the first failing
    reason: null_key, price, year, mileage (NULL reason when kept)."""
    strings = [f.name for f in listings.schema.fields if f.dataType.simpleString() == "string"]
    df = listings.withColumns({c: blank_to_null(c) for c in strings})
    lo_p, hi_p = domain.VALID_PRICE
    lo_y, hi_y = domain.VALID_YEAR

    def ok(cond):
        # A NULL value fails the rule.
        return F.coalesce(cond, F.lit(False))

    reason = (F.when(F.col("listing_id").isNull() | F.col("model").isNull()
                     | F.col("manufacturer").isNull(), "null_key")
              .when(~ok(F.col("price").between(lo_p, hi_p)), "price")
              .when(~ok(F.col("year").between(lo_y, hi_y)), "year")
              .when(~ok(F.col("mileage") >= 0), "mileage"))
    return df.withColumn("reason", reason).withColumn("kept", F.col("reason").isNull())
