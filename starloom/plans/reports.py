"""Reporting queries over the published star.

Each report is a function of the star's table mapping.  Reports join the fact to the few
dimensions they name (small, broadcast after a size check), aggregate with partial
aggregation before the shuffle, and order only the small aggregated result.  Shares of
the whole are computed with a window over the aggregated rows, not a second fact scan.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom import domain
from starloom.functions import band_closed_right, tier
from starloom.plans.star import fact_with

Star = Mapping[str, DataFrame]


def value(c: str) -> Column:
    """A measure with NaN treated as missing, so averages and extremes skip it."""
    return F.when(~F.isnan(F.col(c)), F.col(c))


def share_of_total(count_col: str = "car_count") -> Column:
    """Sum of ``count_col`` over all rows of a small aggregated result."""
    return F.sum(count_col).over(Window.partitionBy())


def round_pct_half_up(part: Column, whole: Column, places: int = 2) -> Column:
    """100 * part / whole rounded half away from zero, exactly, for non-negative counts.

    Integer arithmetic avoids the binary representation of the ratio deciding the rounding.
    """
    scale = 10 ** places
    num = part.cast("decimal(38,0)") * (200 * scale) + whole.cast("decimal(38,0)")
    den = whole.cast("decimal(38,0)") * 2
    # A quotient of decimals is rounded, so the remainder goes first and the rest divides evenly.
    return (F.floor((num - num % den) / den) / F.lit(scale)).cast("double")


def market_share(star: Star) -> DataFrame:
    """Per manufacturer: listings, percent of all fact rows (2 places), price figures."""
    g = (fact_with(star, "dim_manufacturer")
         .groupBy(F.col("manufacturer__name").alias("manufacturer"))
         .agg(F.count(F.lit(1)).alias("car_count"), F.avg("price").alias("avg_price"),
              F.min("price").alias("min_price"), F.max("price").alias("max_price")))
    return (g.withColumn("market_share_pct",
                         round_pct_half_up(F.col("car_count"), share_of_total()))
            .select("manufacturer", "car_count", "market_share_pct", "avg_price",
                    "min_price", "max_price")
            .orderBy(F.desc("car_count"), "manufacturer"))


def _dated(star: Star) -> DataFrame:
    f = fact_with(star, "dim_date")
    return f.where(F.col("date__year").isNotNull() & (F.col("date__year") != -1))


def yearly_trends(star: Star) -> DataFrame:
    """Per production year: listings and mean price, mileage and age."""
    return (_dated(star).groupBy(F.col("date__year").alias("year"))
            .agg(F.count(F.lit(1)).alias("car_count"), F.avg("price").alias("avg_price"),
                 F.avg("mileage").alias("avg_mileage"), F.avg("age").alias("avg_age"))
            .orderBy("year"))


def fuel_analysis(star: Star) -> DataFrame:
    """Per fuel type: listings and mean price, fuel economy and engine size."""
    return (fact_with(star, "dim_fuel").groupBy(F.col("fuel__type").alias("fuel_type"))
            .agg(F.count(F.lit(1)).alias("car_count"), F.avg("price").alias("avg_price"),
                 F.avg(value("mpg")).alias("avg_mpg"),
                 F.avg(value("engine_size")).alias("avg_engine_size"))
            .orderBy(F.desc("car_count"), "fuel_type"))


def transmission_analysis(star: Star) -> DataFrame:
    """Per transmission type: listings and mean price and fuel economy."""
    return (fact_with(star, "dim_transmission")
            .groupBy(F.col("transmission__type").alias("transmission"))
            .agg(F.count(F.lit(1)).alias("car_count"), F.avg("price").alias("avg_price"),
                 F.avg(value("mpg")).alias("avg_mpg"))
            .orderBy(F.desc("car_count"), "transmission"))


def mileage_price_bands(star: Star) -> DataFrame:
    """Listings, mean price and mean age in four mileage bands closed on the right."""
    band = band_closed_right("mileage", domain.MILEAGE_REPORT_BANDS)
    return (star[domain.FACT].groupBy(band.alias("mileage_band"))
            .agg(F.count(F.lit(1)).alias("car_count"), F.avg("price").alias("avg_price"),
                 F.avg("age").alias("avg_age"))
            .orderBy(F.desc("avg_price"), "mileage_band"))


def _brand_aggregate(star: Star) -> DataFrame:
    return (fact_with(star, "dim_manufacturer")
            .groupBy(F.col("manufacturer__name").alias("manufacturer"))
            .agg(F.count(F.lit(1)).alias("car_count"), F.avg("price").alias("avg_price"),
                 F.sum("price").cast("bigint").alias("total_value"),
                 F.min("price").alias("min_price"), F.max("price").alias("max_price")))


def brand_price_tiers(star: Star, min_rows: int = 1000) -> DataFrame:
    """Brands with more than ``min_rows`` listings, tiered by mean price."""
    return (_brand_aggregate(star).where(F.col("car_count") > min_rows)
            .select("manufacturer", "car_count", "avg_price",
                    tier("avg_price", domain.BRAND_TIERS, domain.BRAND_TIER_DEFAULT).alias("tier"))
            .orderBy(F.desc("avg_price"), "manufacturer"))


def geographic_distribution(star: Star) -> DataFrame:
    """Per home country and region: listings and mean price, unknown places left out."""
    f = fact_with(star, "dim_location")
    known = F.col("location__country").isNotNull() & (F.col("location__country") != domain.UNKNOWN)
    return (f.where(known)
            .groupBy(F.col("location__country").alias("country"),
                     F.col("location__region").alias("region"))
            .agg(F.count(F.lit(1)).alias("car_count"), F.avg("price").alias("avg_price"))
            .orderBy(F.desc("car_count"), "country", "region"))


def summary_statistics(star: Star) -> DataFrame:
    """One row: counts, distinct brands and vehicles, price and mileage figures, spread."""
    return star[domain.FACT].agg(
        F.count(F.lit(1)).alias("total_cars"),
        F.count_distinct("manufacturer_tk").alias("distinct_manufacturers"),
        F.count_distinct("vehicle_tk").alias("distinct_vehicles"),
        F.min("price").alias("min_price"), F.max("price").alias("max_price"),
        F.avg("price").alias("avg_price"), F.stddev_pop("price").alias("price_stddev"),
        F.min("mileage").alias("min_mileage"), F.max("mileage").alias("max_mileage"),
        F.avg("mileage").alias("avg_mileage"))


def top_brands_by_price(star: Star, k: int = 10) -> DataFrame:
    """The ``k`` brands with the highest mean price, with listings and total value."""
    return (_brand_aggregate(star).select("manufacturer", "car_count", "avg_price", "total_value")
            .orderBy(F.desc_nulls_last("avg_price"), "manufacturer").limit(k))


def top_brands_by_volume(star: Star, k: int = 5) -> DataFrame:
    """The ``k`` brands with the most listings, with mean price."""
    return (_brand_aggregate(star).select("manufacturer", "car_count", "avg_price")
            .orderBy(F.desc("car_count"), "manufacturer").limit(k))


def price_overview(star: Star) -> DataFrame:
    """One row: fact rows, price extremes and mean, and the year range through dim_date."""
    f = fact_with(star, "dim_date")
    year = F.when(F.col("date__year") != -1, F.col("date__year"))
    return f.agg(F.count(F.lit(1)).alias("total_cars"), F.min("price").alias("min_price"),
                 F.max("price").alias("max_price"), F.avg("price").alias("avg_price"),
                 F.min(year).alias("min_year"), F.max(year).alias("max_year"))


def price_ranges(star: Star) -> DataFrame:
    """Fact rows in five price bands closed on the right, fewest first."""
    band = band_closed_right("price", domain.PRICE_REPORT_BANDS)
    return (star[domain.FACT].groupBy(band.alias("price_range"))
            .agg(F.count(F.lit(1)).alias("count"))
            .orderBy("count", "price_range"))


KPI_NAMES = ("Overall Max Price", "Avg. Mpg", "Avg. Mileage", "Avg. Price", "Max. Age",
             "Avg. Age", "Count of car sales")


def kpi_measures(star: Star) -> DataFrame:
    """Seven headline measures as (measure, value) rows."""
    one = star[domain.FACT].agg(
        F.max(value("price")).cast("double").alias("a"),
        F.avg(value("mpg")).cast("double").alias("b"),
        F.avg(value("mileage")).cast("double").alias("c"),
        F.avg(value("price")).cast("double").alias("d"),
        F.max(value("age")).cast("double").alias("e"),
        F.avg(value("age")).cast("double").alias("f"),
        F.count(F.lit(1)).cast("double").alias("g"))
    pairs = ", ".join(f"'{name}', {col}" for name, col in zip(KPI_NAMES, "abcdefg"))
    return one.selectExpr(f"stack(7, {pairs}) as (measure, value)")


def top_models_by_price(star: Star, k: int = 10) -> DataFrame:
    """The ``k`` (manufacturer, model) pairs with the highest single listed price."""
    f = fact_with(star, "dim_vehicle").where(F.col("vehicle_tk") != -1)
    return (f.groupBy(F.col("vehicle__manufacturer_name").alias("manufacturer"),
                      F.col("vehicle__model_name").alias("model"))
            .agg(F.max("price").alias("max_price"))
            .orderBy(F.desc_nulls_last("max_price"), F.asc_nulls_first("manufacturer"),
                     F.asc_nulls_first("model"))
            .limit(k))


def preview_rows(star: Star, n: int = 10) -> DataFrame:
    """The ``n`` fact rows with the smallest keys, with their year through dim_date."""
    f = fact_with(star, "dim_date")
    return (f.select("car_sales_tk", F.col("date__year").alias("year"), "price", "mileage",
                     "source")
            .orderBy("car_sales_tk").limit(n))
