"""Models of the market: segments of similar cars, and estimated asking prices."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom import domain
from starloom.functions import conform
from starloom.operators import cluster
from starloom.operators.facts import stage_cars

Sources = Mapping[str, DataFrame]

SEGMENT_MEASURES = ("price", "mileage", "tax", "mpg", "engineSize", "age")


def _measured(df: DataFrame, source: str, key: str) -> DataFrame:
    rows = df.withColumn("age", domain.AS_OF_YEAR - F.col("year")).select(
        F.lit(source).alias("source"), F.col(key).cast("bigint").alias("id"),
        *[F.col(c).cast("double").alias(c) for c in SEGMENT_MEASURES])
    return rows.dropna()  # NULL and NaN


def market_segmentation(car: DataFrame, listings: DataFrame, k: int = 4) -> DataFrame:
    """All cars of the store and the flat feed in ``k`` segments of similar price, use and
    engine, numbered from the dearest, each car with its distance to the segment's centre.

    Measures count in deviations from their mean.  Cars that lack one are left out.
    """
    cars = _measured(car, "database", "car_id").unionByName(_measured(listings, "csv", "listing_id"))
    points = cluster.standardised(cars, SEGMENT_MEASURES).select("source", "id", "z").cache()
    centres, means = cluster.k_means(points, k, len(SEGMENT_MEASURES))
    points.unpersist()
    # The price is the first measure; segments of one mean price are told apart by the others.
    dearest = sorted(range(len(means)), key=lambda i: [-m for m in means[i]])
    number = F.array(*[F.lit(dearest.index(i) + 1) for i in range(len(means))] or [F.lit(1)])
    return cluster.assign(points, centres, means).select(
        "source", "id", F.element_at(number, F.col("group") + 1).alias("segment"), "distance")


# Prices outside these bounds are typing errors or placeholders, and nothing is learnt from them.
PLAUSIBLE_PRICE = (100, 500_000)
PRICE_LABELS = ("manufacturer", "vehicle", "fuel", "transmission")
PRICE_NUMBERS = ("age", "old_age", "young_age", "mileage", "engine", "no_engine")


def _price_features(manufacturer: Column, model: Column, fuel: Column, transmission: Column,
                    engine: Column) -> dict[str, Column]:
    """What an estimate may use: everything about a car but its price.

    A car loses value faster in its first years, so age counts in three stretches.
    """
    age = F.greatest(F.lit(0.0), F.least(F.lit(60.0), domain.AS_OF_YEAR - F.col("year").cast("double")))
    size = F.when((engine > 0) & ~F.isnan(engine), F.least(engine, F.lit(10.0)))
    text = {"manufacturer": manufacturer, "vehicle": F.concat_ws("/", manufacturer, model), "fuel": fuel,
            "transmission": transmission}
    return {
        **{name: F.coalesce(F.nullif(value, F.lit("")), F.lit(domain.UNKNOWN)) for name, value in text.items()},
        "age": F.coalesce(age, F.lit(10.0)),
        "old_age": F.greatest(F.coalesce(age, F.lit(10.0)) - 15, F.lit(0.0)),
        "young_age": F.least(F.coalesce(age, F.lit(10.0)), F.lit(4.0)),
        "mileage": F.coalesce(F.least(F.greatest(F.col("mileage"), F.lit(0)), F.lit(300_000)) / 10_000, F.lit(5.0)),
        "engine": F.coalesce(size, F.lit(0.0)),
        "no_engine": size.isNull().cast("double"),
    }


def fit_prices(src: Sources) -> PipelineModel:
    """A model of the logarithm of the price, fitted to the store's cars by least squares.

    The equations are summed in one pass over the cars, so they need not fit in memory.
    """
    cars = stage_cars(src["car"], src["car_model"], src["manufacturer"], src["country"], src["world_region"],
                      src["transmission_type"], src["fuel_type"]).where(F.col("price").between(*PLAUSIBLE_PRICE))
    features = _price_features(F.col("manufacturer_name"), F.col("model_name"), F.col("fuel_type"),
                               F.col("transmission_type"), F.col("engine_size"))
    known = cars.select(F.log("price").alias("log_price"), *[c.alias(n) for n, c in features.items()])
    numbered = [f"{c}_number" for c in PRICE_LABELS]
    marked = [f"{c}_mark" for c in PRICE_LABELS]
    return Pipeline(stages=[
        StringIndexer(inputCols=list(PRICE_LABELS), outputCols=numbered, handleInvalid="keep",
                      stringOrderType="alphabetAsc"),
        OneHotEncoder(inputCols=numbered, outputCols=marked),
        VectorAssembler(inputCols=[*marked, *PRICE_NUMBERS], outputCol="features"),
        LinearRegression(labelCol="log_price", predictionCol="log_estimate", regParam=0.001),
    ]).fit(known)


def estimate_prices(src: Sources) -> DataFrame:
    """Every flat listing with the price that the store's cars suggest for it, and how far its
    own price lies from that, in percent (below 0 for a bargain)."""
    model = fit_prices(src)
    features = _price_features(conform("manufacturer"), conform("model"), conform("fuelType"),
                               conform("transmission"), F.col("engineSize"))
    listings = src["listings_enriched"].select("listing_id", "price", *[c.alias(n) for n, c in features.items()])
    low, high = (F.log(F.lit(p)) for p in PLAUSIBLE_PRICE)
    estimate = F.exp(F.least(F.greatest(F.col("log_estimate"), low), high))
    return (model.transform(listings).withColumn("estimated_price", estimate)
            .select("listing_id", "price", "estimated_price",
                    (100 * (F.col("price") - F.col("estimated_price")) / F.col("estimated_price")).alias("gap_pct")))
