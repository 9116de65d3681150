"""The listing chain: raw feed -> processed -> enriched -> split -> relational store.

Each stage is written as a table under the job folder and reused while the raw feed is
unchanged, so later stages (and reruns) start from the written result instead of
recomputing the chain.  ``raw_to_market_share`` runs the chain end to end and loads a
star from the store part and the flat part.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom import domain
from starloom.operators import clean, enrich, normalize, split
from starloom.operators.joins import row_counts
from starloom.plans import reports
from starloom.plans.star import StarTables, publish_star, published_star
from starloom.session import job_dir
from starloom.sources import store
from starloom.sources.tables import read_table, table_path

LISTINGS_JOB = "listings"
SPLIT_FRACTION = 0.2
SPLIT_SEED = 42


class ListingChain:
    """The chain's stages over one source folder, each built at most once per raw feed."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir
        self.root = job_dir(spark, source_dir, LISTINGS_JOB)
        self.stamp = store.fingerprint(spark, [table_path(source_dir, "car_listings")])

    def raw(self) -> DataFrame:
        return read_table(self.spark, self.source_dir, "car_listings")

    def _stage(self, name: str, build, extra=None) -> DataFrame:
        return store.ensure_table(self.spark, self.root, name, self.stamp, build, extra)

    def processed(self) -> DataFrame:
        """Cleaned listings; the stage manifest records row counts before and after."""
        def build():
            return clean.prepare_listings(self.raw())
        out = self._stage("processed_listings", build)
        marker = f"{self.root}/_processed_listings"
        info = store.read_manifest(self.spark, marker) or {}
        if "rows_before" not in info:
            counts = row_counts({"before": self.raw(), "after": out})
            store.write_manifest(self.spark, marker, {**info, "rows_before": counts["before"],
                                                      "rows_after": counts["after"]})
        return out

    def row_counts(self) -> dict:
        self.processed()
        info = store.read_manifest(self.spark, f"{self.root}/_processed_listings")
        return {"rows_before": info["rows_before"], "rows_after": info["rows_after"]}

    def enriched(self) -> DataFrame:
        return self._stage("enriched_listings", lambda: enrich.enrich_listings(self.processed()))

    def split(self) -> DataFrame:
        """Both parts with a ``part`` column; each part is written as its own table, and only there."""
        parts = {"flat_listings": "flat", "store_listings": "store"}
        with store.path_lock(f"{self.root}/_parts"):
            if not all(store.is_current(self.spark, self.root, name, self.stamp) for name in parts):
                both = split.split_exact(self.enriched(), SPLIT_FRACTION, SPLIT_SEED)
                # The two parts are independent writes: run them side by side.
                with ThreadPoolExecutor(max_workers=2) as pool:
                    done = [pool.submit(self._stage, name, lambda p=p: both.where(F.col("part") == p)
                                        .drop("part")) for name, p in parts.items()]
                    for fut in done:
                        fut.result()
        flat, rest = (store.read_table(self.spark, self.root, name).withColumn("part", F.lit(p))
                      for name, p in parts.items())
        return flat.unionByName(rest)

    def flat_part(self) -> DataFrame:
        self.split()
        return store.read_table(self.spark, self.root, "flat_listings")

    def store_part(self) -> DataFrame:
        self.split()
        return store.read_table(self.spark, self.root, "store_listings")

    def store_tables(self) -> store.TableSet:
        """The normalised store: ten lookups written first, the car table last.  The
        lookups' row counts ride along as ``.rows``."""
        root = f"{self.root}/store"
        with store.path_lock(root):
            return self._store_tables(root)

    def _store_tables(self, root: str) -> store.TableSet:
        marker = f"{root}/_manifest"
        done = store.read_manifest(self.spark, marker)
        names = list(normalize.STORE_ORDER) + ["car"]
        if not (done and done.get("stamp") == self.stamp):
            store.mark_loading(self.spark, root)
            part = self.store_part()
            normalize.write_lookups(part, root)
            lookups = store.read_table_set(self.spark, root, normalize.STORE_ORDER)
            sizes = row_counts(lookups)
            store.write_table(normalize.encode_cars(part, lookups, sizes), root, "car")
            store.write_manifest(self.spark, marker, {"stamp": self.stamp, "rows": sizes})
            done = {"rows": sizes}
        return store.read_table_set(self.spark, root, names, rows=done.get("rows"))

    def store_roundtrip(self, fail: bool = False) -> DataFrame:
        """Differences between the store part and its rebuild from the store; with ``fail``
        any difference raises ``normalize.TablesDiffer``."""
        tables = self.store_tables()
        left = self.store_part().drop("listing_id")
        right = normalize.denormalize(tables, tables.rows)
        return normalize.reconcile(left, right, fail=fail)

    def star(self) -> StarTables:
        """A star loaded from the chain's store part and flat part."""
        tables = self.store_tables()
        src = {"car": tables["car"], "car_model": tables["model"],
               "manufacturer": tables["manufacturer"], "country": tables["country"],
               "world_region": tables["region"], "transmission_type": tables["transmission_type"],
               "fuel_type": tables["fuel_type"], "listings_enriched": self.flat_part()}
        root = f"{self.root}/star"
        with store.path_lock(root):
            done = published_star(self.spark, root, self.stamp)
            return done if done is not None else publish_star(
                self.spark, src, root, manifest={"sources": self.stamp})


def raw_to_market_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw listings through every stage and the star load to the market share report."""
    return reports.market_share(ListingChain(spark, source_dir).star())
