"""Expression helpers at their edges: conforming, trimming, decades, bins, bands, tiers."""

from __future__ import annotations

from pyspark.sql import functions as F

from starloom import domain
from starloom.functions import (band_closed_right, bin_label, bin_open_ended, conform, decade,
                                map_values, strip_ws, tier)


def _eval(spark, values, ddl, expr):
    df = spark.createDataFrame([(v,) for v in values], f"x {ddl}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_conform(spark):
    got = _eval(spark, [" korrin  motors\t", "BMW", "Semi-Auto", " united states ", None, "other"],
                "string", conform)
    assert got == ["Korrin  Motors", "Bmw", "Semi-auto", "United States", None, "Other"]


def test_strip_keeps_inner_text(spark):
    got = _eval(spark, ["\t a  b  ", "x", ""], "string", strip_ws)
    assert got == ["a  b", "x", ""]


def test_strip_removes_every_kind_of_white_space(spark):
    values = [" \u00a0a\u3000", "\x1fé b\u2028 ", "\u2003", "a\u0085", "é", "~ ", "\x7f", None]
    assert _eval(spark, values, "string", strip_ws) == [v and v.strip() for v in values]


def test_decade(spark):
    got = _eval(spark, [1995, 2000, 2010, 2015, 2020, 2025, 1969, 2031], "int", decade)
    assert got == ["1990s", "2000s", "2010s", "2010s", "2020s", "2020s", "1960s", "2030s"]


def test_alias_mapping(spark):
    got = _eval(spark, ["merc", "tesla", "bmw"], "string",
                lambda c: map_values(c, domain.MANUFACTURER_ALIASES))
    assert got == ["Mercedes-Benz", "tesla", "BMW"]


def test_mileage_bins(spark):
    got = _eval(spark, [-1, None, 0, 4999, 5000, 20000, 150000], "int",
                lambda c: bin_label(c, domain.MILEAGE_BINS))
    assert got == ["Unknown", "Unknown", "Very Low", "Very Low", "Low", "Medium", "Extreme"]


def test_engine_bins(spark):
    got = _eval(spark, [0.0, None, 0.1, 1.5, 2.5, float("nan")], "double",
                lambda c: bin_label(c, domain.ENGINE_SIZE_BINS))
    assert got == ["Unknown", "Unknown", "Small", "Medium", "Large", "Unknown"]


def test_age_bins(spark):
    got = _eval(spark, [-1, 0, 3, 7, 12, 20], "int", lambda c: bin_label(c, domain.AGE_BINS))
    assert got == ["Unknown", "New", "Recent", "Mature", "Old", "Vintage"]


def test_open_ended_bins(spark):
    assert _eval(spark, [-1, None, 4999, 149999, 150000], "int",
                 lambda c: bin_open_ended(c, domain.MILEAGE_BINS)) == [
        "Very Low", "Extreme", "Very Low", "Very High", "Extreme"]
    assert _eval(spark, [0.0, None, 1.49, 2.5], "double",
                 lambda c: bin_open_ended(c, domain.ENGINE_SIZE_BINS)) == [
        "Small", "Large", "Small", "Large"]
    assert _eval(spark, [-1, None, 19, 20], "int",
                 lambda c: bin_open_ended(c, domain.AGE_BINS)) == [
        "New", "Vintage", "Old", "Vintage"]


def test_right_closed_bands(spark):
    assert _eval(spark, [20000, 50000, 100000, 100001, None, -5], "int",
                 lambda c: band_closed_right(c, domain.MILEAGE_REPORT_BANDS)) == [
        "Low (0-20k)", "Medium (20-50k)", "High (50-100k)", "Very High (100k+)",
        "Very High (100k+)", "Low (0-20k)"]
    assert _eval(spark, [10000, 20000, 30000, 50000, 50001], "int",
                 lambda c: band_closed_right(c, domain.PRICE_REPORT_BANDS)) == [
        "Under £10k", "£10k-£20k", "£20k-£30k", "£30k-£50k", "Over £50k"]


def test_tiers(spark):
    got = _eval(spark, [25000.0, 25000.5, 15000.0, 15000.1], "double",
                lambda c: tier(c, domain.BRAND_TIERS, domain.BRAND_TIER_DEFAULT))
    assert got == ["Mid-Range", "Premium", "Budget", "Mid-Range"]
