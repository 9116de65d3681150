"""Normalising flat listings into the relational store, rebuilding them, and comparing.

The store holds ten lookup tables (a region > country > manufacturer > model hierarchy and
six flat lookups) and the car table with foreign keys.  All lookup values come from one
pass over the listings that keeps each distinct (kind, value, parent) once, so lookups
are as small as the vocabulary and are joined back to the cars by broadcast.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.joins import row_counts, small_side
from starloom.sources import store
from starloom.operators.keys import SMALL_TABLE_ROWS, dense_key_parallel, dense_key_window
from starloom.session import ensure_checkpoint_dir

# Flat lookups: (table, id column, value column, listing column).
FLAT_LOOKUPS = (
    ("transmission_type", "transmission_id", "type", "transmission"),
    ("fuel_type", "fuel_id", "type", "fuelType"),
    ("decade", "decade_id", "decade", "decade"),
    ("mileage_category", "mileage_category_id", "category", "mileageCategory"),
    ("engine_size_class", "engine_size_class_id", "size_class", "engineSizeClass"),
    ("age_category", "age_category_id", "category", "ageCategory"),
)

STORE_ORDER = ("region", "country", "manufacturer", "model") + tuple(t for t, *_ in FLAT_LOOKUPS)

# Cars are numbered by cells of this many bits of listing ids.
LISTING_CELL_BITS = 16

# The flat columns rebuilt from the store, in order.
FLAT_COLUMNS = ("model", "year", "price", "transmission", "mileage", "fuelType", "tax", "mpg",
                "engineSize", "manufacturer", "decade", "country", "region", "mileageCategory",
                "engineSizeClass", "age", "ageCategory")


def _vocabulary(listings: DataFrame) -> DataFrame:
    """Distinct (kind, value, parent) triples of every looked-up column in one pass.

    Cars share few combinations of labels, so those are made distinct before they are unfolded.
    """
    def item(kind: str, value: str, parent: str | None = None):
        p = F.col(parent) if parent else F.lit(None).cast("string")
        return F.struct(F.lit(kind).alias("kind"), F.col(value).alias("value"), p.alias("parent"))

    items = [item("region", "region"), item("country", "country", "region"),
             item("manufacturer", "manufacturer", "country"),
             item("model", "model", "manufacturer")]
    items += [item(table, col) for table, _, _, col in FLAT_LOOKUPS]
    labels = ["region", "country", "manufacturer", "model", *[col for *_, col in FLAT_LOOKUPS]]
    return (listings.select(*labels).distinct()
            .select(F.explode(F.array(*items)).alias("v")).select("v.*").distinct())


def write_lookups(listings: DataFrame, root: str) -> None:
    """Build the ten lookup tables and write them under ``root``; the cached vocabulary
    they share is released once they are written."""
    lookups, vocab = _lookups(listings)
    try:
        store.write_tables(lookups, root, parallelism=len(lookups))
    finally:
        vocab.unpersist()


def build_lookups(listings: DataFrame) -> dict[str, DataFrame]:
    """The ten lookup tables; ids 1..k follow the sorted value (models by name, then
    manufacturer name).  A value that appears with several parents keeps the smallest."""
    return _lookups(listings)[0]


def _lookups(listings: DataFrame) -> tuple[dict[str, DataFrame], DataFrame]:
    vocab = _vocabulary(listings).cache()
    small = sum(row_counts({"vocab": vocab}).values()) <= SMALL_TABLE_ROWS

    def kind(k: str) -> DataFrame:
        return vocab.where(F.col("kind") == k)

    def keyed(df: DataFrame, order: list[str], key: str) -> DataFrame:
        if small:
            return dense_key_window(df, order, key)
        return dense_key_parallel(df, order, key)

    regions = keyed(kind("region").select(F.col("value").alias("name")), ["name"], "region_id")
    countries = kind("country").groupBy(F.col("value").alias("name")).agg(
        F.min("parent").alias("_region"))
    countries = keyed(countries, ["name"], "country_id").join(
        regions.select(F.col("name").alias("_region"), "region_id"), "_region", "left")
    makers = kind("manufacturer").groupBy(F.col("value").alias("name")).agg(
        F.min("parent").alias("_country"))
    makers = keyed(makers, ["name"], "manufacturer_id").join(
        countries.select(F.col("name").alias("_country"), "country_id"), "_country", "left")
    models = keyed(kind("model").select(F.col("value").alias("name"), F.col("parent").alias("_mf")),
                   ["name", "_mf"], "model_id").join(
        makers.select(F.col("name").alias("_mf"), "manufacturer_id"), "_mf", "left")
    out = {
        "region": regions.select(F.col("region_id").cast("int"), "name"),
        "country": countries.select(F.col("country_id").cast("int"), "name",
                                    F.col("region_id").cast("int")),
        "manufacturer": makers.select(F.col("manufacturer_id").cast("int"), "name",
                                      F.col("country_id").cast("int")),
        "model": models.select(F.col("model_id").cast("int"), "name",
                               F.col("manufacturer_id").cast("int")),
    }
    for table, id_col, value_col, _ in FLAT_LOOKUPS:
        out[table] = keyed(kind(table).select(F.col("value").alias(value_col)), [value_col],
                           id_col).select(F.col(id_col).cast("int"), value_col)
    return out, vocab


def encode_cars(listings: DataFrame, lookups: Mapping[str, DataFrame],
                sizes: Mapping[str, int] | None = None) -> DataFrame:
    """The car table: ids of every label, the numeric columns, and car_id 1..n in
    listing_id order (copies of one listing in any order), numbered in parallel."""
    sizes = sizes or {}
    # Grouped by label, a lookup cannot repeat a car, so counting cars skips the joins.
    models = lookups["model"].join(
        lookups["manufacturer"].select("manufacturer_id", F.col("name").alias("_mf")),
        "manufacturer_id", "left").groupBy(F.col("name").alias("model"), F.col("_mf").alias("manufacturer")).agg(
        F.min("model_id").alias("model_id"))
    out = listings.join(small_side(models, rows=sizes.get("model")), ["model", "manufacturer"], "left")
    for table, id_col, value_col, col in FLAT_LOOKUPS:
        lk = lookups[table].groupBy(F.col(value_col).alias(col)).agg(F.min(id_col).alias(id_col))
        out = out.join(small_side(lk, rows=sizes.get(table)), col, "left")
    columns = ["year", "price", "mileage", "tax", "mpg", "engineSize", "age",
               "model_id", "transmission_id", "fuel_id", "decade_id",
               "mileage_category_id", "engine_size_class_id", "age_category_id"]
    # Labels stay behind: only what the car table keeps is shuffled.
    out = out.select("listing_id", *columns, F.monotonically_increasing_id().alias("_tie"))
    keyed = dense_key_parallel(out, ["listing_id", "_tie"], "car_id",
                               cell=F.shiftright("listing_id", LISTING_CELL_BITS))
    return keyed.select("car_id", *columns)


def denormalize(tables: Mapping[str, DataFrame], sizes: Mapping[str, int] | None = None) -> DataFrame:
    """Rebuild the flat rows from the store: the car table joined through every lookup."""
    sizes = sizes or {}
    hierarchy = (tables["model"].select("model_id", F.col("name").alias("model"), "manufacturer_id")
                 .join(tables["manufacturer"].select("manufacturer_id",
                                                     F.col("name").alias("manufacturer"),
                                                     "country_id"), "manufacturer_id", "left")
                 .join(tables["country"].select("country_id", F.col("name").alias("country"),
                                                "region_id"), "country_id", "left")
                 .join(tables["region"].select("region_id", F.col("name").alias("region")),
                       "region_id", "left")
                 .select("model_id", "model", "manufacturer", "country", "region"))
    out = tables["car"].join(small_side(hierarchy, rows=sizes.get("model")), "model_id", "inner")
    for table, id_col, value_col, col in FLAT_LOOKUPS:
        lk = tables[table].select(id_col, F.col(value_col).alias(col))
        out = out.join(small_side(lk, rows=sizes.get(table)), id_col, "inner")
    return out.select(*FLAT_COLUMNS)


def row_text(cols) -> F.Column:
    return F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("NULL")) for c in cols])


class TablesDiffer(ValueError):
    """Two tables that should be equal are not."""


def reconcile(left: DataFrame, right: DataFrame, fail: bool = False) -> DataFrame:
    """Differences between two tables: columns on one side only, then rows whose
    multiplicity differs (NULL equals NULL, NaN equals NaN), with the excess count.
    With ``fail`` any difference raises ``TablesDiffer``, naming the first.

    Both sides are tagged +1 and -1, unioned and summed per distinct row in one
    aggregation (combined map-side), so many copies of one row cost one counter rather
    than a shuffle of every copy.
    """
    spark = left.sparkSession
    lcols, rcols = list(left.columns), list(right.columns)
    column_rows = ([("left_only_column", c, None) for c in lcols if c not in rcols]
                   + [("right_only_column", c, None) for c in rcols if c not in lcols])
    columns = spark.createDataFrame(column_rows, "side string, row_text string, count bigint")
    common = [c for c in lcols if c in rcols]
    tagged = (left.select(*common, F.lit(1).alias("_side"))
              .unionByName(right.select(*common, F.lit(-1).alias("_side"))))
    net = tagged.groupBy(*common).agg(F.sum("_side").alias("_net")).where(F.col("_net") != 0)
    rows = net.select(
        F.when(F.col("_net") > 0, F.lit("left_only")).otherwise(F.lit("right_only")).alias("side"),
        row_text(common).alias("row_text"), F.abs("_net").cast("bigint").alias("count"))
    differences = columns.unionByName(rows)
    if fail:
        ensure_checkpoint_dir(spark)
        differences = differences.checkpoint()  # so that looking at the first does not compare twice
        if first := differences.first():
            raise TablesDiffer(f"{first['side']}: {first['row_text']}")
    return differences
