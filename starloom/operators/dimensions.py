"""Dimension members, surrogate keys, history stamps and the unknown member.

Members come from the normalised store and, where a dimension allows it, from the flat
feed.  Both feeds are conformed first, then merged so that there is one member per
conformed natural key and the store's row wins.  All inputs to these builders are either
the small store lookups or a ``distinct`` over the flat feed (partially aggregated before
any shuffle), so members stay small and are numbered with the checked window method.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starloom import domain
from starloom.functions import conform, decade
from starloom.operators.keys import dense_key, dense_key_parallel, dense_key_window

UNKNOWN_KEY = -1
EARLIEST = dt.datetime(1900, 1, 1)


def _unknown(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(domain.UNKNOWN))


def manufacturer_members(manufacturer: DataFrame, country: DataFrame, world_region: DataFrame,
                         flat: DataFrame | None = None) -> DataFrame:
    """One member per conformed brand name, with conformed home country and region.

    Store brands reach geography through their ids ('Unknown' when missing); brands only
    in the flat feed get a NULL id and Unknown geography.  Among store rows with the same
    conformed name the smallest id wins.  Columns: manufacturer_id, name, country, region.
    """
    geo = (country.select("country_id", F.col("name").alias("_country"), "region_id")
           .join(world_region.select("region_id", F.col("name").alias("_region")),
                 "region_id", "left"))
    store = (manufacturer.join(geo, "country_id", "left")
             .select("manufacturer_id", conform("name").alias("name"),
                     conform("_country").alias("country"), conform("_region").alias("region"))
             .withColumns({"country": _unknown("country"), "region": _unknown("region")})
             .groupBy("name")
             .agg(F.min(F.struct("manufacturer_id", "country", "region")).alias("_m"))
             .select(F.col("_m.manufacturer_id").alias("manufacturer_id"), "name",
                     F.col("_m.country").alias("country"), F.col("_m.region").alias("region")))
    if flat is None:
        return store
    flat_names = (flat.select(conform("manufacturer").alias("name")).where(F.col("name").isNotNull())
                  .distinct().join(store.select("name"), "name", "left_anti")
                  .select(F.lit(None).cast("int").alias("manufacturer_id"), "name",
                          F.lit(domain.UNKNOWN).alias("country"),
                          F.lit(domain.UNKNOWN).alias("region")))
    return store.unionByName(flat_names)


def vehicle_members(car_model: DataFrame, manufacturer: DataFrame,
                    flat: DataFrame | None = None) -> DataFrame:
    """One member per conformed (model, manufacturer) pair from both feeds.

    A store pair keeps its smallest model_id as vehicle_id; a flat-only pair has a NULL
    id.  A model name shared by two brands gives two members.
    Columns: vehicle_id, model_name, manufacturer_name.
    """
    store = (car_model.join(manufacturer.select("manufacturer_id", F.col("name").alias("_mf")),
                            "manufacturer_id", "left")
             .select("model_id", conform("name").alias("model_name"),
                     conform("_mf").alias("manufacturer_name"))
             .groupBy("model_name", "manufacturer_name")
             .agg(F.min("model_id").alias("vehicle_id")))
    if flat is not None:
        flat_pairs = flat.select(conform("model").alias("model_name"),
                                 conform("manufacturer").alias("manufacturer_name")).distinct()
        flat_only = flat_pairs.alias("f").join(
            store.alias("s"),
            F.col("f.model_name").eqNullSafe(F.col("s.model_name"))
            & F.col("f.manufacturer_name").eqNullSafe(F.col("s.manufacturer_name")),
            "left_anti")
        store = store.unionByName(flat_only.withColumn("vehicle_id", F.lit(None).cast("int")))
    return store.select("vehicle_id", "model_name", "manufacturer_name")


def type_members(store: DataFrame, id_col: str, type_col: str,
                 flat: DataFrame | None = None, flat_col: str | None = None) -> DataFrame:
    """One member per conformed type ('other' and 'Other' merge).

    business_id is the smallest store id with that type, NULL for a flat-only type.
    Columns: business_id, type.
    """
    members = (store.select(F.col(id_col).alias("business_id"), conform(type_col).alias("type"))
               .groupBy("type").agg(F.min("business_id").alias("business_id")))
    if flat is not None:
        flat_types = (flat.select(conform(flat_col).alias("type")).where(F.col("type").isNotNull())
                      .distinct().join(members.select("type"), "type", "left_anti")
                      .withColumn("business_id", F.lit(None).cast("int")))
        members = members.unionByName(flat_types)
    return members.select("business_id", "type")


def location_members(country: DataFrame, world_region: DataFrame) -> DataFrame:
    """One member per store country with its conformed region ('Unknown' when missing).
    Columns: location_id, country, region."""
    return (country.join(world_region.select("region_id", F.col("name").alias("_region")),
                         "region_id", "left")
            .select(F.col("country_id").alias("location_id"), conform("name").alias("country"),
                    _unknown_conformed("_region").alias("region")))


def _unknown_conformed(c: str) -> Column:
    return F.coalesce(conform(c), F.lit(domain.UNKNOWN))


def date_members(*year_sources: DataFrame) -> DataFrame:
    """Every distinct non-NULL year seen in any source, with its decade; gaps stay gaps.
    Columns: date_tk, year, decade."""
    years = None
    for src in year_sources:
        part = src.select(F.col("year").cast("int").alias("year")).where(F.col("year").isNotNull())
        years = part if years is None else years.unionByName(part)
    return (years.distinct()
            .select(F.col("year").alias("date_tk"), "year", decade("year").alias("decade")))


def category_members(spark: SparkSession, name: str, spec: domain.BinSpec) -> DataFrame:
    """Literal members of a category dimension: id follows bin order, key is alphabetical.
    Columns: <name>_tk, <name>_id, <name>."""
    labels = list(spec.labels)
    rows = [(sorted(labels).index(label) + 1, i + 1, label) for i, label in enumerate(labels)]
    schema = f"{name}_tk bigint, {name}_id int, {name} string"
    return spark.createDataFrame(rows, schema)


def category_key(label: Column, spec: domain.BinSpec) -> Column:
    """Surrogate key of a category label, as ``category_members`` assigns it."""
    ordered = sorted(spec.labels)
    mapping = F.create_map(*[F.lit(x) for i, lab in enumerate(ordered) for x in (lab, i + 1)])
    return F.coalesce(mapping[label], F.lit(UNKNOWN_KEY)).cast("bigint")


def with_keys(members: DataFrame, key: str, order: list[str], small: bool | None = None) -> DataFrame:
    """Dense keys 1..n in ``order`` (ties broken by the remaining columns).

    ``small`` says whether the members are known to be within the single-window bound;
    when unknown they are counted first.
    """
    rest = [c for c in members.columns if c not in order]
    full = [*order, *rest]
    if small is None:
        return dense_key(members, full, key)
    return dense_key_window(members, full, key) if small else dense_key_parallel(members, full, key)


def flat_label_summary(flat: DataFrame) -> DataFrame:
    """Distinct conformed labels of the flat feed in one pass, one row per (kind, label).

    Kinds: 'pair' (model, manufacturer), 'transmission', 'fuel' and 'year'.  Each task
    de-duplicates its rows before the shuffle, so the result is as small as the label
    vocabulary however large the feed is, and only distinct labels are conformed.
    Columns: kind, a, b, year.
    """
    none = F.lit(None).cast("string")
    no_year = F.lit(None).cast("int")

    def label(kind: str, a: Column, b: Column, year: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), a.alias("a"), b.alias("b"), year.alias("year"))

    kinds = F.array(
        label("pair", conform("model"), conform("manufacturer"), no_year),
        label("transmission", conform("transmission"), none, no_year),
        label("fuel", conform("fuelType"), none, no_year),
        label("year", none, none, F.col("year").cast("int")),
    )
    return (flat.select("model", "manufacturer", "transmission", "fuelType", "year").distinct()
            .select(F.explode(kinds).alias("l")).select("l.*").distinct())


def summary_labels(summary: DataFrame, kind: str, **names: str) -> DataFrame:
    """The labels of one kind from ``flat_label_summary`` under the feed's column names."""
    return summary.where(F.col("kind") == kind).select(
        *[F.col(src).alias(dst) for dst, src in names.items()])


def scd2_stamp(df: DataFrame, load_time: dt.datetime) -> DataFrame:
    """Initial type 2 history: version 1, valid from the load time, open, current."""
    return df.withColumns({
        "version": F.lit(1),
        "date_from": F.lit(load_time).cast("timestamp"),
        "date_to": F.lit(None).cast("timestamp"),
        "is_current": F.lit(True),
    })


def scd1_stamp(df: DataFrame, load_time: dt.datetime) -> DataFrame:
    """Type 1 stamp: the time the row was last written."""
    return df.withColumn("last_updated", F.lit(load_time).cast("timestamp"))


def unknown_member(spark: SparkSession, table: str, schema: StructType,
                   load_time: dt.datetime) -> DataFrame:
    """The -1 member of a dimension: every label 'Unknown' (the decade too), year -1, valid
    and current."""
    values = {}
    key = domain.DIMENSION_KEYS[table]
    for field in schema.fields:
        name, kind = field.name, field.dataType.simpleString()
        if name == key:
            values[name] = UNKNOWN_KEY
        elif name == "year":
            values[name] = -1
        elif name == "manufacturer_id":
            values[name] = UNKNOWN_KEY
        elif kind == "string":
            values[name] = domain.UNKNOWN
        elif name == "version":
            values[name] = 1
        elif name == "is_current":
            values[name] = True
        elif name == "date_from":
            values[name] = EARLIEST if table == "dim_manufacturer" else load_time
        elif name == "last_updated":
            values[name] = load_time
        else:
            values[name] = None
    return spark.createDataFrame([tuple(values[f.name] for f in schema.fields)], schema)


def add_unknown_member(dim: DataFrame, table: str, load_time: dt.datetime) -> DataFrame:
    """Append the -1 member unless the dimension already holds key -1 (idempotent)."""
    key = domain.DIMENSION_KEYS[table]
    row = unknown_member(dim.sparkSession, table, dim.schema, load_time)
    missing = row.join(dim.select(key), key, "left_anti")
    return dim.unionByName(missing)
