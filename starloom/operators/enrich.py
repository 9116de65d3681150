"""Enrichment of processed listings: decade, home geography, age and category labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom import domain
from starloom.functions import bin_label, decade, lookup_pair
from starloom.functions.dates import age


def enrich_listings(processed: DataFrame, as_of_year: int = domain.AS_OF_YEAR) -> DataFrame:
    """Add decade, country, region, mileage category, engine size class, age and age
    category; one output row per input row, in the enriched column order."""
    out = processed.withColumns({
        "decade": decade("year"),
        "country": lookup_pair("manufacturer", domain.MANUFACTURER_HOME, 0, domain.UNKNOWN),
        "region": lookup_pair("manufacturer", domain.MANUFACTURER_HOME, 1, domain.UNKNOWN),
        "mileageCategory": bin_label("mileage", domain.MILEAGE_BINS),
        "engineSizeClass": bin_label("engineSize", domain.ENGINE_SIZE_BINS),
        "age": age("year", as_of_year),
    }).withColumn("ageCategory", bin_label("age", domain.AGE_BINS))
    return out.select(*[F.col(c) for c in domain.ENRICHED_COLUMNS])
