"""The warehouse load: nine dimensions and the car sales fact, published in order.

``build_dimensions`` derives every dimension from the normalised store and the flat feed;
``build_fact`` stages both feeds, looks up surrogate keys against the dimensions and
numbers the rows.  ``publish_star`` writes the dimensions, then the fact, and marks the
set complete; ``load_star`` does all of it for a source folder and reuses a complete,
up-to-date load instead of rebuilding it.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom import domain
from starloom.operators import dimensions as D
from starloom.operators.facts import (assign_fact_keys, lookup_dimension_keys, stage_cars,
                                      stage_flat, union_sources)
from starloom.operators.joins import row_counts, small_side
from starloom.operators.keys import SMALL_TABLE_ROWS
from starloom.session import job_dir
from starloom.sources import store
from starloom.sources.tables import WAREHOUSE_SOURCES, read_tables, table_path

STAR_JOB = "star"


def default_load_time() -> dt.datetime:
    """Load time, taken once per load and passed to every table (UTC, whole seconds)."""
    return dt.datetime.now(dt.timezone.utc).replace(microsecond=0, tzinfo=None)


def _finish(df: DataFrame, table: str) -> DataFrame:
    return df.select(*domain.STAR_COLUMNS[table])


class StarTables(Mapping):
    """Star tables by name, with an upper bound on each table's rows (``rows``), used to
    decide broadcasts without counting again."""

    def __init__(self, tables: Mapping[str, DataFrame], rows: Mapping[str, int] | None = None):
        self._tables = tables
        self.rows = dict(rows or {})
        self.cached: list[DataFrame] = []

    def __getitem__(self, name: str) -> DataFrame:
        return self._tables[name]

    def __iter__(self):
        return iter(self._tables)

    def __len__(self) -> int:
        return len(self._tables)


def build_dimensions(src: Mapping[str, DataFrame], load_time: dt.datetime,
                     with_unknown: bool = True) -> StarTables:
    """All nine dimensions from the store tables and the flat feed (``listings_enriched``).

    The flat feed is reduced once to its distinct conformed labels (cached, small), and
    the car table once to its distinct years; every dimension derives from those and the
    store lookups.  One counting job bounds the member count of every dimension (labels
    plus store rows plus the unknown member); the bound decides between the single-window
    and the parallel numbering and is returned as ``rows`` for later broadcasts.  Members are keyed densely in their
    declared order, stamped with their history columns and, by default, given their -1
    member.
    """
    spark = src["car"].sparkSession
    flat = src.get("listings_enriched")
    summary = D.flat_label_summary(flat).cache() if flat is not None else None
    car_years = src["car"].select("year").where(F.col("year").isNotNull()).distinct().cache()
    sizes = row_counts({"summary": summary if summary is not None else car_years.limit(0),
                        "car_years": car_years,
                        **{t: src[t] for t in ("manufacturer", "car_model", "country",
                                               "transmission_type", "fuel_type")}})
    bound = sum(sizes.values()) + 1
    small = bound <= SMALL_TABLE_ROWS

    def labels(kind: str, **names: str) -> DataFrame | None:
        return D.summary_labels(summary, kind, **names) if summary is not None else None

    dims: dict[str, DataFrame] = {}
    pairs = labels("pair", model="a", manufacturer="b")
    manufacturers = D.manufacturer_members(src["manufacturer"], src["country"],
                                           src["world_region"], pairs)
    dims["dim_manufacturer"] = D.scd2_stamp(
        D.with_keys(manufacturers, "manufacturer_tk", ["region", "country", "name"], small),
        load_time)

    vehicles = D.vehicle_members(src["car_model"], src["manufacturer"], pairs)
    dims["dim_vehicle"] = D.scd2_stamp(
        D.with_keys(vehicles, "vehicle_tk", ["model_name", "manufacturer_name"], small),
        load_time)

    transmissions = D.type_members(src["transmission_type"], "transmission_id", "type",
                                   labels("transmission", transmission="a"), "transmission")
    dims["dim_transmission"] = D.scd1_stamp(
        D.with_keys(transmissions, "transmission_tk", ["type"], small)
        .withColumnRenamed("business_id", "transmission_id"), load_time)

    fuels = D.type_members(src["fuel_type"], "fuel_id", "type", labels("fuel", fuelType="a"),
                           "fuelType")
    dims["dim_fuel"] = D.scd2_stamp(
        D.with_keys(fuels, "fuel_tk", ["type"], small).withColumnRenamed("business_id", "fuel_id"),
        load_time)

    locations = D.location_members(src["country"], src["world_region"])
    dims["dim_location"] = D.scd1_stamp(
        D.with_keys(locations, "location_tk", ["region", "country", "location_id"], small),
        load_time)

    year_sources = [car_years] + ([labels("year", year="year")] if summary is not None else [])
    dims["dim_date"] = D.date_members(*year_sources)

    for name, spec in domain.CATEGORY_DIMENSIONS:
        dims[f"dim_{name}"] = D.scd2_stamp(D.category_members(spark, name, spec), load_time)

    out = {}
    for table in domain.DIMENSIONS:
        dim = _finish(dims[table], table)
        if with_unknown:
            # Fresh keys run 1..n, so the -1 member can be appended without a check.
            dim = dim.unionByName(D.unknown_member(spark, table, dim.schema, load_time))
        # Members are bounded by the label vocabulary checked above: one file each.
        out[table] = dim.coalesce(1) if small else dim
    built = StarTables(out, {table: bound for table in domain.DIMENSIONS})
    built.cached = [df for df in (summary, car_years) if df is not None]
    return built


def stage_star_sources(src: Mapping[str, DataFrame], as_of_year: int = domain.AS_OF_YEAR,
                       lookup_rows: int | None = None) -> DataFrame:
    """Both feeds on the shared staged layout: store rows tagged 'database', flat 'csv'."""
    cars = stage_cars(src["car"], src["car_model"], src["manufacturer"], src["country"],
                      src["world_region"], src["transmission_type"], src["fuel_type"],
                      lookup_rows)
    flat = src.get("listings_enriched")
    return union_sources(cars, stage_flat(flat, as_of_year) if flat is not None else None)


def build_fact(src: Mapping[str, DataFrame], dims: Mapping[str, DataFrame],
               as_of_year: int = domain.AS_OF_YEAR,
               dim_rows: Mapping[str, int] | None = None) -> DataFrame:
    """The car sales fact: one row per car row and per flat row, keyed 1..n."""
    # Every store lookup is counted into the dimensions' bound.
    bound = max(dim_rows.values()) if dim_rows else None
    staged = stage_star_sources(src, as_of_year, bound)
    return assign_fact_keys(lookup_dimension_keys(staged, dims, dim_rows))


def publish_star(spark: SparkSession, src: Mapping[str, DataFrame], root: str,
                 load_time: dt.datetime | None = None,
                 as_of_year: int = domain.AS_OF_YEAR,
                 manifest: Mapping | None = None) -> StarTables:
    """Build and write the star under ``root``; returns the tables as written.

    Every load has a folder of its own: the nine dimensions are written there, then the fact
    built against them, and the manifest under ``root`` is switched to the new folder last.
    So an old fact is never read beside new dimensions, running reports keep the files they
    read, and a stopped load leaves the published star as it was.
    """
    load_time = load_time or default_load_time()
    load = f"{root}/load-{uuid.uuid4().hex}"
    built = build_dimensions(src, load_time)
    store.write_tables(built, load, parallelism=len(built))
    for df in built.cached:
        df.unpersist()
    rows = built.rows
    dims = store.read_table_set(spark, load, domain.DIMENSIONS)
    # One folder per production year: year filters and joins to a filtered dim_date prune
    # whole folders (statically or through dynamic partition pruning).
    store.write_table(build_fact(src, dims, as_of_year, rows), load, domain.FACT,
                      partition_by=["date_tk"])
    fact = store.read_table(spark, load, domain.FACT).select(*domain.STAR_COLUMNS[domain.FACT])
    schemas = store.schemas_of({**dims, domain.FACT: fact})
    store.write_manifest(spark, root, {"path": load, "load_time": load_time.isoformat(),
                                       "rows": rows, "schemas": schemas, **(manifest or {})})
    return StarTables(store.read_table_set(spark, load, domain.PUBLISH_ORDER, schemas), rows)


def published_star(spark: SparkSession, root: str, sources: str) -> StarTables | None:
    """The star published under ``root``, if it was loaded from these sources."""
    done = store.read_manifest(spark, root)
    if not done or done.get("sources") != sources or "path" not in done:
        return None
    return StarTables(store.read_table_set(spark, done["path"], domain.PUBLISH_ORDER, done["schemas"]), done["rows"])


def published_folder(spark: SparkSession, source_dir: str) -> str:
    """Folder of the star's current load (loading it if needed)."""
    load_star(spark, source_dir)
    return store.read_manifest(spark, job_dir(spark, source_dir, STAR_JOB))["path"]


def namespace_tables(spark: SparkSession, source_dir: str) -> store.TableSet:
    """Every table present in the published star's folder (loading the star if needed),
    the star's own tables opened with their recorded schemas."""
    folder = published_folder(spark, source_dir)
    done = store.read_manifest(spark, job_dir(spark, source_dir, STAR_JOB))
    return store.read_table_set(spark, folder, store.list_tables(spark, folder),
                                done["schemas"], done["rows"])


def load_star(spark: SparkSession, source_dir: str, rebuild: bool = False,
              load_time: dt.datetime | None = None) -> dict[str, DataFrame]:
    """The published star for ``source_dir``, built first when absent or out of date.

    A load is reused when its manifest says it completed over the same source files
    (same sizes and modification times); otherwise it is rebuilt and republished.
    """
    root = job_dir(spark, source_dir, STAR_JOB)
    paths = [table_path(source_dir, name) for name in WAREHOUSE_SOURCES]
    stamp = store.fingerprint(spark, paths)
    with store.path_lock(root):
        current = None if rebuild else published_star(spark, root, stamp)
        if current is not None:
            return current
        src = read_tables(spark, source_dir, WAREHOUSE_SOURCES)
        return publish_star(spark, src, root, load_time, manifest={"sources": stamp})


def fact_with(star: Mapping[str, DataFrame], *dims: str) -> DataFrame:
    """The fact joined to the named dimensions on their surrogate keys.

    Dimensions are small and read from the published load, so each join is a broadcast
    after a size check.  Dimension columns are prefixed with the dimension's short name
    (``manufacturer.name`` becomes ``manufacturer_name``) unless already unambiguous.
    """
    rows = getattr(star, "rows", {})
    out = star[domain.FACT]
    for table in dims:
        key = domain.DIMENSION_KEYS[table]
        dim = star[table]
        short = table[len("dim_"):]
        renamed = [F.col(c).alias(c if c == key else f"{short}__{c}") for c in dim.columns]
        out = out.join(small_side(dim.select(*renamed), rows=rows.get(table)), key, "left")
    return out


def current_members(dim: DataFrame) -> DataFrame:
    return dim.where(F.col("is_current")) if "is_current" in dim.columns else dim
