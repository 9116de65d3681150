"""Declared schemas of the source tables and readers that enforce them."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


class SchemaMismatch(ValueError):
    """A source table is missing or its columns differ from the declaration."""


RAW_LISTING_SCHEMA = (
    "listing_id bigint, model string, year int, price int, transmission string, "
    "mileage int, fuelType string, tax int, mpg double, engineSize double, "
    "Manufacturer string")

# Later deliveries of the raw listing feed, in the order they came.
FEED_DELIVERIES = ("feed_delivery_1", "feed_delivery_2", "feed_delivery_3")

# Declared schemas (DDL) of the market's source tables.
DECLARED_SCHEMAS = {
    "car_listings": RAW_LISTING_SCHEMA,
    **dict.fromkeys(FEED_DELIVERIES, RAW_LISTING_SCHEMA),
    "listings_enriched": (
        "listing_id bigint, model string, year int, price int, transmission string, "
        "mileage int, fuelType string, tax int, mpg double, engineSize double, "
        "manufacturer string, decade string, country string, region string, "
        "mileageCategory string, engineSizeClass string, age int, ageCategory string"),
    "car": (
        "car_id bigint, year int, price int, mileage int, tax int, mpg double, "
        "engineSize double, age int, model_id int, transmission_id int, fuel_id int"),
    "car_model": "model_id int, name string, manufacturer_id int",
    "manufacturer": "manufacturer_id int, name string, country_id int",
    "country": "country_id int, name string, region_id int",
    "world_region": "region_id int, name string",
    "transmission_type": "transmission_id int, type string",
    "fuel_type": "fuel_id int, type string",
    "manufacturer_changes": (
        "change_id bigint, manufacturer_id int, name string, country_id int, "
        "effective_from timestamp, received_at timestamp"),
    "transmission_changes": (
        "change_id bigint, transmission_id int, type string, effective_from timestamp, "
        "received_at timestamp"),
}

# The normalised store, in dependency order, and the flat feed beside it.
STORE_TABLES = ("world_region", "country", "manufacturer", "car_model", "transmission_type",
                "fuel_type", "car")
WAREHOUSE_SOURCES = STORE_TABLES + ("listings_enriched",)


def declared_schema(name: str) -> StructType:
    return StructType.fromDDL(DECLARED_SCHEMAS[name])


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def _same_columns(actual: StructType, declared: StructType) -> bool:
    if len(actual.fields) != len(declared.fields):
        return False
    return all(a.name == d.name and a.dataType == d.dataType
               for a, d in zip(actual.fields, declared.fields))


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one source table and check it against its declared schema.

    A missing table or a column list that differs raises ``SchemaMismatch`` naming the
    table; nothing is ever replaced by an empty frame.
    """
    path = table_path(source_dir, name)
    try:
        df = spark.read.parquet(path)
    except Exception as exc:  # the reader raises AnalysisException for a missing path
        raise SchemaMismatch(f"table {name} could not be read from {path}: {exc}") from exc
    if name in DECLARED_SCHEMAS:
        declared = declared_schema(name)
        if not _same_columns(df.schema, declared):
            raise SchemaMismatch(
                f"table {name} has columns {df.schema.simpleString()}, "
                f"declared {declared.simpleString()}")
    return df


def read_tables(spark: SparkSession, source_dir: str,
                names: Iterable[str]) -> dict[str, DataFrame]:
    """Read several source tables into a name -> DataFrame mapping (lazy scans)."""
    return {name: read_table(spark, source_dir, name) for name in names}


def extraction_report(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table read: its row count and column count.

    Each count is a metadata-friendly ``count(*)`` over the scan; the per-table rows are
    unioned into one small result.
    """
    parts = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), "rows",
            F.lit(len(df.columns)).cast("int").alias("columns_count"))
        for name, df in tables.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
