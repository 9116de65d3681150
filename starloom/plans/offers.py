"""The cars worth a buyer's look: those that no other car of the same model beats."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions import conform
from starloom.operators.joins import row_counts, small_side
from starloom.plans.market import PLAUSIBLE_PRICE
from starloom.plans.reports_sql import conform_sql

MODEL = ("manufacturer", "model")
SLICES = 64  # parts that the cars of one model and year are first thinned out in


def market_cars(car: DataFrame, car_model: DataFrame, manufacturer: DataFrame, listings: DataFrame) -> DataFrame:
    """Cars of the store and the flat feed with conformed names; NULL where the store knows none."""
    names = (car_model.select("model_id", "manufacturer_id", conform("name").alias("model"))
             .join(manufacturer.select("manufacturer_id", conform("name").alias("manufacturer")), "manufacturer_id"))
    names = small_side(names, rows=row_counts({"car_model": car_model})["car_model"])
    measures = ("year", "price", "mileage")
    stored = car.join(names, "model_id", "left").select(
        F.lit("database").alias("source"), F.col("car_id").cast("bigint").alias("id"), *MODEL, *measures)
    return stored.unionByName(listings.select(
        F.lit("csv").alias("source"), F.col("listing_id").cast("bigint").alias("id"),
        *[conform(name).alias(name) for name in MODEL], *measures))


def _unbeaten(offers: DataFrame, *within: str) -> DataFrame:
    """Different offers for which no other one of the same ``within`` is as good in all of price,
    mileage and year.  In this order whatever beats an offer comes before it."""
    before = (Window.partitionBy(*within).orderBy("price", "mileage", F.desc("year"))
              .rowsBetween(Window.unboundedPreceding, -1))
    least = F.min("mileage").over(before)
    return offers.withColumn("least", least).where("least is null or mileage < least").drop("least")


def best_offers(cars: DataFrame) -> DataFrame:
    """Cars that no car of their manufacturer and model beats: none is at most as dear, at most
    as far driven and at least as new, and better in one of these.  Equal cars all stay.

    Cars without a manufacturer, model, year or mileage, and implausible prices, are left out.

    Each model's year is thinned out first in slices and then whole, which leaves few offers
    however many cars there are.  These then compete in every year up to their own.
    """
    cars = (cars.where(F.col("price").between(*PLAUSIBLE_PRICE)).dropna(subset=["year", "mileage"])
            .where((F.col("manufacturer") != "") & (F.col("model") != "")))
    offers = cars.select(*MODEL, "year", "price", "mileage").distinct()
    offers = _unbeaten(offers.withColumn("slice", F.pmod(F.xxhash64("price", "mileage"), F.lit(SLICES))),
                       *MODEL, "year", "slice").drop("slice")
    offers = _unbeaten(offers, *MODEL, "year")
    years = offers.groupBy(*MODEL).agg(F.collect_set("year").alias("years"))
    rivals = offers.join(years, list(MODEL)).select(
        *MODEL, "year", "price", "mileage",
        F.explode(F.filter("years", lambda y: y <= F.col("year"))).alias("wanted_year"))
    best = _unbeaten(rivals, *MODEL, "wanted_year").where("year = wanted_year").drop("wanted_year")
    return cars.join(best, [*MODEL, "year", "price", "mileage"], "left_semi").select(
        "source", "id", *MODEL, "year", "price", "mileage")


BEST_OFFERS_SQL = f"""
WITH market AS (
  SELECT 'database' AS source, c.car_id AS id, {conform_sql('mf.name')} AS manufacturer,
         {conform_sql('m.name')} AS model, c.year, c.price, c.mileage
  FROM car c JOIN car_model m ON c.model_id = m.model_id
  JOIN manufacturer mf ON m.manufacturer_id = mf.manufacturer_id
  UNION ALL
  SELECT 'csv', listing_id, {conform_sql('manufacturer')}, {conform_sql('model')}, year, price, mileage
  FROM listings_enriched
),
plausible AS (SELECT * FROM market WHERE price BETWEEN 100 AND 500000 AND manufacturer <> '' AND model <> '')
SELECT * FROM plausible c
WHERE NOT EXISTS (
  SELECT 1 FROM plausible o
  WHERE o.manufacturer = c.manufacturer AND o.model = c.model
    AND o.price <= c.price AND o.mileage <= c.mileage AND o.year >= c.year
    AND (o.price < c.price OR o.mileage < c.mileage OR o.year > c.year))"""
