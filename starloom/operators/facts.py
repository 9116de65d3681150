"""Fact assembly: stage both feeds onto natural labels, look up surrogate keys, number rows.

The large inputs (the store's car table and the flat feed) are only ever scanned and
joined map-side against small lookups whose size is checked (``small_side``); nothing in
this module shuffles the fact except the step that numbers it.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom import domain
from starloom.functions import bin_open_ended, conform
from starloom.functions.dates import age as age_expr
from starloom.operators.dimensions import UNKNOWN_KEY, category_key
from starloom.operators.joins import row_counts, small_side
from starloom.operators.keys import dense_key_parallel

LABEL_COLUMNS = ("manufacturer_name", "model_name", "transmission_type", "fuel_type",
                 "country_name", "region_name")
MEASURE_COLUMNS = ("year", "price", "mileage", "tax", "mpg", "engine_size", "age")
# Rows are numbered by cells of one year's prices in steps of this many bits.
PRICE_CELL_BITS = 6


def model_labels(car_model: DataFrame, manufacturer: DataFrame, country: DataFrame,
                 world_region: DataFrame) -> DataFrame:
    """Per model id: conformed model, brand, home country and region names.

    Follows model -> manufacturer -> country -> region with left joins, so a NULL or
    missing link leaves that label and those above it NULL.  Built from the small store
    lookups only.
    """
    return (car_model.select("model_id", F.col("name").alias("_model"), "manufacturer_id")
            .join(manufacturer.select("manufacturer_id", F.col("name").alias("_mf"), "country_id"),
                  "manufacturer_id", "left")
            .join(country.select("country_id", F.col("name").alias("_country"), "region_id"),
                  "country_id", "left")
            .join(world_region.select("region_id", F.col("name").alias("_region")),
                  "region_id", "left")
            .select("model_id",
                    conform("_model").alias("model_name"),
                    conform("_mf").alias("manufacturer_name"),
                    conform("_country").alias("country_name"),
                    conform("_region").alias("region_name")))


def stage_cars(car: DataFrame, car_model: DataFrame, manufacturer: DataFrame,
               country: DataFrame, world_region: DataFrame, transmission_type: DataFrame,
               fuel_type: DataFrame, lookup_rows: int | None = None) -> DataFrame:
    """Each store car row with its conformed natural labels; one row per car row.

    The four-level model hierarchy is flattened into one small per-model table first, so
    the car table meets three broadcast lookups instead of six joins.  ``lookup_rows`` is
    a known upper bound on the lookups' sizes; without it one job counts them.
    """
    # The model labels have one row per car_model row.
    if lookup_rows is None:
        sizes = row_counts({"car_model": car_model, "transmission_type": transmission_type,
                            "fuel_type": fuel_type})
    else:
        sizes = dict.fromkeys(("car_model", "transmission_type", "fuel_type"), lookup_rows)
    labels = small_side(model_labels(car_model, manufacturer, country, world_region),
                        rows=sizes["car_model"])
    trans = small_side(transmission_type.select(
        "transmission_id", conform("type").alias("transmission_type")),
        rows=sizes["transmission_type"])
    fuel = small_side(fuel_type.select("fuel_id", conform("type").alias("fuel_type")),
                      rows=sizes["fuel_type"])
    return (car.join(labels, "model_id", "left")
            .join(trans, "transmission_id", "left")
            .join(fuel, "fuel_id", "left")
            .select("car_id", "year", "price", "mileage", "tax", "mpg",
                    F.col("engineSize").alias("engine_size"), "age", *LABEL_COLUMNS,
                    F.lit("database").alias("source")))


def stage_flat(listings: DataFrame, as_of_year: int = domain.AS_OF_YEAR) -> DataFrame:
    """The flat feed projected onto the same labels, with age recomputed from the year."""
    return listings.select(
        F.col("listing_id").alias("car_id"), "year", "price", "mileage", "tax", "mpg",
        F.col("engineSize").alias("engine_size"), age_expr("year", as_of_year).alias("age"),
        conform("manufacturer").alias("manufacturer_name"),
        conform("model").alias("model_name"),
        conform("transmission").alias("transmission_type"),
        conform("fuelType").alias("fuel_type"),
        conform("country").alias("country_name"),
        conform("region").alias("region_name"),
        F.lit("csv").alias("source"))


def union_sources(*staged: DataFrame) -> DataFrame:
    """Bag union of the staged feeds by column name."""
    present = [s for s in staged if s is not None]
    if not present:
        raise ValueError("no staged feed to union")
    out = present[0]
    for part in present[1:]:
        out = out.unionByName(part, allowMissingColumns=True)
    return out


def _current(dim: DataFrame) -> DataFrame:
    keep = F.col(dim.columns[0]) != UNKNOWN_KEY
    if "is_current" in dim.columns:
        keep = keep & F.col("is_current")
    return dim.where(keep)


def _lookup_map(dim: DataFrame, key: str, natural: Mapping[str, str]) -> DataFrame:
    """natural key columns -> surrogate key, one row per natural key (smallest key)."""
    cols = [F.col(src).alias(dst) for src, dst in natural.items()]
    return (_current(dim).select(F.col(key).alias(key), *cols)
            .groupBy(*natural.values()).agg(F.min(key).alias(key)))


def lookup_dimension_keys(staged: DataFrame, dims: Mapping[str, DataFrame],
                          dim_rows: Mapping[str, int] | None = None) -> DataFrame:
    """Replace natural labels with the surrogate keys of current members; -1 when unmatched.

    Equality never matches NULL, so a NULL label gives -1.  Date and category keys are
    computed from the values, as their members are fixed.  ``dim_rows`` holds known
    dimension sizes; a lookup map has at most as many rows as its dimension.
    """
    dim_rows = dim_rows or {}
    lookups = (
        ("dim_manufacturer", "manufacturer_tk", {"name": "manufacturer_name"}),
        ("dim_vehicle", "vehicle_tk", {"model_name": "model_name",
                                       "manufacturer_name": "manufacturer_name"}),
        ("dim_transmission", "transmission_tk", {"type": "transmission_type"}),
        ("dim_fuel", "fuel_tk", {"type": "fuel_type"}),
        ("dim_location", "location_tk", {"country": "country_name"}),
    )
    out = staged
    for table, key, natural in lookups:
        mapping = small_side(_lookup_map(dims[table], key, natural), rows=dim_rows.get(table))
        out = out.join(mapping, list(natural.values()), "left")
    mileage_cat = bin_open_ended("mileage", domain.MILEAGE_BINS)
    engine_cat = bin_open_ended("engine_size", domain.ENGINE_SIZE_BINS)
    age_cat = bin_open_ended("age", domain.AGE_BINS)
    return out.select(
        F.coalesce(F.col("year"), F.lit(UNKNOWN_KEY)).cast("int").alias("date_tk"),
        *[F.coalesce(F.col(k), F.lit(UNKNOWN_KEY)).cast("bigint").alias(k)
          for k in ("manufacturer_tk", "vehicle_tk", "transmission_tk", "fuel_tk", "location_tk")],
        category_key(mileage_cat, domain.MILEAGE_BINS).alias("mileage_category_tk"),
        category_key(engine_cat, domain.ENGINE_SIZE_BINS).alias("engine_size_class_tk"),
        category_key(age_cat, domain.AGE_BINS).alias("age_category_tk"),
        "price", "mileage", "tax", "mpg", "engine_size", "age", "source",
        "year", "car_id")


def year_and_price() -> Column:
    """One number that rises with the year, then the price (NULLs first): quick to sort by."""
    lowest = F.lit(-1 << 31)
    return F.shiftleft(F.coalesce("year", lowest).cast("bigint"), 32).bitwiseOR(
        F.coalesce("price", lowest).cast("bigint") + F.lit(1 << 31))


def number_by_year_and_price(rows: DataFrame, key: str, *ties: str) -> DataFrame:
    """Dense key 1..n in order of year, price, mileage and ``ties``, numbered in parallel."""
    order = [year_and_price(), "year", "price", "mileage", *ties]
    return dense_key_parallel(rows, order, key, cell=F.shiftright(year_and_price(), PRICE_CELL_BITS))


def assign_fact_keys(fact: DataFrame, key: str = "car_sales_tk") -> DataFrame:
    """Dense fact key 1..n non-decreasing in (year, price, mileage), numbered in parallel.

    Ties are broken by source and source row id, which makes the order unique and the
    numbering independent of how the input is partitioned.
    """
    return number_by_year_and_price(fact, key, "source", "car_id").select(*domain.STAR_COLUMNS[domain.FACT])
