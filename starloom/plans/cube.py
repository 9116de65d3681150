"""Ready-made totals of the market for every combination of five attributes.

Dashboards read these totals and never the fact.  They are kept in step with the star: the load
is counted once, and after each delivery only its new cars are counted and added.  One document
names the totals that count and the fact files in them, and is switched at once, so an update
that stops midway counts no car twice when it runs again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom import domain
from starloom.plans import deliveries
from starloom.plans.star import StarTables, fact_with
from starloom.sources import store

ATTRIBUTES = ("manufacturer", "year", "fuel_type", "transmission", "engine_size_class")
TOTALS = "totals"


def market_totals(star: StarTables) -> DataFrame:
    """Cars and prices for every combination of values of every subset of ``ATTRIBUTES``; NULL in
    an attribute means all.  Cars without a member count under 'Unknown' (year -1)."""
    labelled = fact_with(star, "dim_manufacturer", "dim_date", "dim_fuel", "dim_transmission", "dim_engine_size_class")
    labels = {"manufacturer": "manufacturer__name", "year": "date__year", "fuel_type": "fuel__type",
              "transmission": "transmission__type", "engine_size_class": "engine_size_class__engine_size_class"}
    cars = labelled.select("price", *[
        F.coalesce(F.col(column), F.lit(-1 if name == "year" else domain.UNKNOWN)).alias(name)
        for name, column in labels.items()])
    # The finest combinations come first, so that cars are not multiplied by the subsets.
    finest = cars.groupBy(*ATTRIBUTES).agg(
        F.count(F.lit(1)).alias("car_count"), F.sum(F.col("price").cast("bigint")).alias("total_price"),
        F.min("price").alias("min_price"), F.max("price").alias("max_price"))
    # The empty subset is one row even without cars, which is then left out.
    return finest.cube(*ATTRIBUTES).agg(*_added()).where("car_count > 0")


def _added() -> list:
    return [F.sum("car_count").alias("car_count"), F.sum("total_price").alias("total_price"),
            F.min("min_price").alias("min_price"), F.max("max_price").alias("max_price")]


def update_totals(spark: SparkSession, root: str, star_root: str) -> DataFrame:
    """Bring the totals under ``root`` in step with the star under ``star_root`` and return them.

    Fact files not yet counted are added one by one.  If counted ones have left the star, all
    are counted anew.
    """
    manifest = store.read_manifest(spark, star_root)
    star = deliveries.delivered_star(spark, star_root)
    files = [manifest["base"], *deliveries.fact_paths(manifest)]
    state = store.read_manifest(spark, root) or {"counted": []}
    if state["counted"] != files[:len(state["counted"])]:
        state = {"counted": []}
    for path in files[len(state["counted"]):]:
        if path == manifest["base"]:
            fact = store.read_table(spark, path, domain.FACT, manifest["schemas"][domain.FACT])
        else:
            fact = spark.read.parquet(path)
        totals = market_totals(StarTables({**star, domain.FACT: fact}, star.rows))
        if state["counted"]:
            totals = (spark.read.parquet(state["path"]).unionByName(totals)
                      .groupBy(*ATTRIBUTES).agg(*_added()))
        written = store.write_table(totals, f"{root}/{uuid.uuid4().hex}", TOTALS)
        state = {"counted": [*state["counted"], path], "path": written}
        store.write_manifest(spark, root, state)
    return spark.read.parquet(state["path"])
