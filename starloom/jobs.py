"""Runnable jobs: each takes a session and the folder holding the source tables.

These are the entry points a scheduler calls.  Jobs that report on the warehouse use
``load_star``, which builds and publishes the star once per source state and reuses the
published tables afterwards, as a warehouse is loaded once and queried many times.
Written tables go to the session's workspace (see ``starloom.session``).
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from starloom.operators import facts, profile, quality
from starloom.plans import audits, cube, deliveries, history, listings, market, members, offers, olap, reports, validation
from starloom.plans.listings import ListingChain
from starloom.plans.star import (STAR_JOB, default_load_time, load_star, namespace_tables,
                                 published_folder)
from starloom.session import job_dir
from starloom.sources import csv, publish, store
from starloom.streaming import changes as stream_changes
from starloom.streaming import listings as stream_listings
from starloom.sources.tables import (FEED_DELIVERIES, STORE_TABLES, WAREHOUSE_SOURCES, declared_schema,
                                     extraction_report, read_table, read_tables)


def build_star(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the warehouse load (always rebuilds) and return the published fact."""
    return load_star(spark, source_dir, rebuild=True)["fact_car_sales"]


def incremental_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the feed's later deliveries on top of the published star; returns the added cars.

    The star that takes deliveries is kept beside the published one, which stays as loaded, so
    reports on either can be repeated.  Deliveries loaded before add nothing.
    """
    root = job_dir(spark, source_dir, "delivered_star")
    load_star(spark, source_dir)
    published = store.read_manifest(spark, job_dir(spark, source_dir, STAR_JOB))
    with store.path_lock(root):
        deliveries.start_deliveries(spark, root, published)
        for number, name in enumerate(FEED_DELIVERIES, start=1):
            deliveries.load_delivery(spark, root, number, read_table(spark, source_dir, name))
        return deliveries.delivered_cars(spark, root)


def market_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Totals of the star with all deliveries, for every combination of five attributes."""
    incremental_load(spark, source_dir)
    root = job_dir(spark, source_dir, "market_totals")
    with store.path_lock(root):
        return cube.update_totals(spark, root, job_dir(spark, source_dir, "delivered_star"))


def withdraw_delivery(spark: SparkSession, source_dir: str, withdrawn: int = 2) -> DataFrame:
    """Take one delivery back out of the star that holds them all; returns the delivered cars left.

    The star it is taken from stays beside the one that takes deliveries.
    """
    incremental_load(spark, source_dir)
    root = job_dir(spark, source_dir, f"star_without_delivery_{withdrawn}")
    others = {number: read_table(spark, source_dir, name)
              for number, name in enumerate(FEED_DELIVERIES, start=1) if number != withdrawn}
    with store.path_lock(root):
        deliveries.start_from(spark, root, job_dir(spark, source_dir, "delivered_star"))
        deliveries.withdraw_delivery(spark, root, withdrawn, others)
        return deliveries.delivered_cars(spark, root)


def market_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per manufacturer: listings, share of all fact rows, price figures."""
    return reports.market_share(load_star(spark, source_dir))


def yearly_trends(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per production year: listings and mean price, mileage and age."""
    return reports.yearly_trends(load_star(spark, source_dir))


def fuel_analysis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per fuel type: listings and mean price, fuel economy and engine size."""
    return reports.fuel_analysis(load_star(spark, source_dir))


def transmission_analysis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per transmission type: listings, mean price and mean fuel economy."""
    return reports.transmission_analysis(load_star(spark, source_dir))


def mileage_price_bands(spark: SparkSession, source_dir: str) -> DataFrame:
    """Listings, mean price and mean age in four mileage bands closed on the right."""
    return reports.mileage_price_bands(load_star(spark, source_dir))


def brand_price_tiers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Brands with more than 1,000 listings tiered Premium, Mid-Range or Budget by mean price."""
    return reports.brand_price_tiers(load_star(spark, source_dir))


def geographic_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per home country and region of the brand: listings and mean price, unknown places
    left out."""
    return reports.geographic_distribution(load_star(spark, source_dir))


def summary_statistics(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row: listings, distinct brands and vehicles, price and mileage extremes and
    means, price spread."""
    return reports.summary_statistics(load_star(spark, source_dir))


def top_brands_by_price(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten brands with the highest mean price, with listings and total listed value."""
    return reports.top_brands_by_price(load_star(spark, source_dir))


def top_brands_by_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five brands with the most listings, with mean price."""
    return reports.top_brands_by_volume(load_star(spark, source_dir))


def price_overview(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row: listings, price extremes and mean, and the production-year range."""
    return reports.price_overview(load_star(spark, source_dir))


def price_ranges(spark: SparkSession, source_dir: str) -> DataFrame:
    """Listings in five price bands closed on the right, fewest first."""
    return reports.price_ranges(load_star(spark, source_dir))


def kpi_measures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seven headline measures as (measure, value) rows."""
    return reports.kpi_measures(load_star(spark, source_dir))


def top_models_by_price(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten (brand, model) pairs with the highest single listed price."""
    return reports.top_models_by_price(load_star(spark, source_dir))


# OLAP operations and analyses ---------------------------------------------------------

def olap_slice(spark: SparkSession, source_dir: str) -> DataFrame:
    """Listings of the German brands among current manufacturer members."""
    return olap.olap_slice(load_star(spark, source_dir))


def olap_dice(spark: SparkSession, source_dir: str) -> DataFrame:
    """German petrol cars built 2018 to 2022 priced above 50,000."""
    return olap.olap_dice(load_star(spark, source_dir))


def olap_drill_down(spark: SparkSession, source_dir: str) -> DataFrame:
    """Manufacturers of Germany within Europe, with listings and mean price."""
    return olap.olap_drill_down(load_star(spark, source_dir))


def olap_roll_up(spark: SparkSession, source_dir: str) -> DataFrame:
    """Listings and mean price with subtotals at model, brand, region and grand-total level."""
    return olap.olap_roll_up(load_star(spark, source_dir))


def olap_pivot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Year by fuel matrix of mean price and listings."""
    return olap.olap_pivot(load_star(spark, source_dir))


def manufacturer_fuel_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Manufacturer by fuel matrix of mean price."""
    return olap.manufacturer_fuel_matrix(load_star(spark, source_dir))


def slice_any_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """All labels and measures of the BMW listings."""
    return olap.slice_any_dimension(load_star(spark, source_dir))


def engine_class_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per year: listings and prices of petrol cars with a medium engine, 2015 to 2020."""
    return olap.engine_class_trend(load_star(spark, source_dir))


def year_over_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per year: decade, listings, mean price and its change from the year before."""
    return olap.year_over_year(load_star(spark, source_dir))


def brand_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    """Brands ranked by share, with mean price, tier, model count and price range."""
    return olap.brand_ranking(load_star(spark, source_dir))


def price_box_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Five-number price summary per engine size class, age category and mileage category."""
    return olap.price_box_summary(load_star(spark, source_dir))


def correlation_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pearson correlation of every pair of fact measures, graded by strength."""
    return olap.correlation_matrix(load_star(spark, source_dir))


def segment_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Listings, mean, median and price range for the four brand segments."""
    return olap.segment_performance(load_star(spark, source_dir))


def segment_trends(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly mean price of luxury brands against budget brands."""
    return olap.segment_trends(load_star(spark, source_dir))


def depreciation_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean price by age within each engine size class, and value lost since the youngest age."""
    return olap.depreciation_curve(load_star(spark, source_dir))


def value_for_money(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten (brand, model) pairs with the best fuel economy per 1,000 of price."""
    return olap.value_for_money(load_star(spark, source_dir))


def buyer_quadrants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Listings split cheap or dear and young or old at the medians, summarised per quadrant."""
    return olap.buyer_quadrants(load_star(spark, source_dir))


def price_factor_effects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Grand mean price and each level's effect for age category, mileage category and fuel."""
    return olap.price_factor_effects(load_star(spark, source_dir))


def hierarchy_shares(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each brand within its region and each fuel within its decade."""
    return olap.hierarchy_shares(load_star(spark, source_dir))


def distribution_shape(spark: SparkSession, source_dir: str) -> DataFrame:
    """Equal-width price histogram and price deciles against normal quantiles."""
    return olap.distribution_shape(load_star(spark, source_dir))


def price_trend_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Least-squares trend of yearly mean price, projected five years on."""
    return olap.price_trend_forecast(load_star(spark, source_dir))


def price_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Listings priced beyond 1.5 interquartile ranges outside their brand's quartiles."""
    return olap.price_outliers(load_star(spark, source_dir))


def approx_price_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate price quartiles and median per brand, from bounded sketches."""
    return olap.approx_price_quantiles(load_star(spark, source_dir))


# Dimension members and staging, computed straight from the sources ---------------------

def dimension_members(spark: SparkSession, source_dir: str) -> DataFrame:
    """The manufacturer dimension alone, -1 member included."""
    src = read_tables(spark, source_dir, ("manufacturer", "country", "world_region",
                                          "listings_enriched"))
    return members.manufacturer_dimension(src, default_load_time())


def vehicle_members(spark: SparkSession, source_dir: str) -> DataFrame:
    """The vehicle dimension's members: conformed (model, brand) pairs from both feeds."""
    src = read_tables(spark, source_dir, ("car_model", "manufacturer", "listings_enriched"))
    return members.vehicle_dimension_members(src)


def type_members(spark: SparkSession, source_dir: str) -> DataFrame:
    """The transmission and fuel dimensions' members: conformed types from both feeds."""
    src = read_tables(spark, source_dir, ("transmission_type", "fuel_type", "listings_enriched"))
    return members.type_dimension_members(src)


def location_members(spark: SparkSession, source_dir: str) -> DataFrame:
    """The location dimension's members: store countries with their regions."""
    src = read_tables(spark, source_dir, ("country", "world_region"))
    return members.location_dimension_members(src)


def date_members(spark: SparkSession, source_dir: str) -> DataFrame:
    """The date dimension's members: every production year seen in either feed."""
    src = read_tables(spark, source_dir, ("car", "listings_enriched"))
    return members.date_dimension_members(src)


def stage_cars(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store car rows resolved to their conformed natural labels."""
    src = read_tables(spark, source_dir, STORE_TABLES)
    return facts.stage_cars(src["car"], src["car_model"], src["manufacturer"], src["country"],
                            src["world_region"], src["transmission_type"], src["fuel_type"])


def assign_fact_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dense keys over the car table in (year, price, mileage, car_id) order, in parallel."""
    car = read_tables(spark, source_dir, ("car",))["car"]
    keyed = facts.number_by_year_and_price(car.select("car_id", "year", "price", "mileage"), "fact_key", "car_id")
    return keyed.select("car_id", "fact_key")


# Audits, validation and repairs of the published star ----------------------------------

def _published(spark: SparkSession, source_dir: str):
    """Every table present in the published star's namespace (loading it if needed)."""
    return namespace_tables(spark, source_dir)


def market_tree(spark: SparkSession, source_dir: str) -> DataFrame:
    """The market as a tree of regions, countries, brand segments, manufacturers and models."""
    return olap.market_tree(load_star(spark, source_dir))


def market_segmentation(spark: SparkSession, source_dir: str, k: int = 4) -> DataFrame:
    """All cars on the market in segments of similar price, use and engine."""
    src = read_tables(spark, source_dir, ("car", "listings_enriched"))
    return market.market_segmentation(src["car"], src["listings_enriched"], k)


def best_offers(spark: SparkSession, source_dir: str) -> DataFrame:
    """The cars that no other car of the same model beats on price, mileage and year."""
    src = read_tables(spark, source_dir, ("car", "car_model", "manufacturer", "listings_enriched"))
    return offers.best_offers(offers.market_cars(
        src["car"], src["car_model"], src["manufacturer"], src["listings_enriched"]))


def estimate_prices(spark: SparkSession, source_dir: str) -> DataFrame:
    """The price of every flat listing as the store's cars suggest it, and the gap to its own."""
    return market.estimate_prices(read_tables(spark, source_dir, WAREHOUSE_SOURCES))


def audit_inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Expected, missing and extra warehouse tables with row and column counts."""
    return audits.audit_inventory(_published(spark, source_dir))


def audit_structure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Columns missing from or extra to each warehouse table's declared list."""
    return audits.audit_structure(_published(spark, source_dir))


def audit_nulls(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULLs per column of the fact and six dimensions, graded by the warehouse NULL policy."""
    return audits.audit_nulls(_published(spark, source_dir))


def audit_duplicate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Surplus rows per dimension surrogate key."""
    return audits.audit_duplicate_keys(_published(spark, source_dir))


def audit_value_ranges(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows breaking each value rule."""
    return audits.audit_value_ranges(_published(spark, source_dir))


def audit_year_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lowest and highest production year, flagged outside 1900 to 2030."""
    return audits.audit_year_range(_published(spark, source_dir))


def audit_blank_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Empty-or-NULL values per non-key text column of the dimensions."""
    return audits.audit_blank_values(_published(spark, source_dir))


def audit_orphans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows per foreign key whose key has no dimension row, with sample keys."""
    return audits.audit_orphans(_published(spark, source_dir))


def audit_unknown_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows and percent of rows carrying the unknown key -1, per foreign key."""
    return audits.audit_unknown_rates(_published(spark, source_dir))


def audit_unknown_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first ten fact rows with any unknown key."""
    return audits.audit_unknown_rows(_published(spark, source_dir))


def audit_unknown_members(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each dimension holds its -1 unknown member."""
    return audits.audit_unknown_members(_published(spark, source_dir))


def audit_open_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Open, total and current versions per type 2 dimension."""
    return audits.audit_open_versions(_published(spark, source_dir))


def audit_derived_column(spark: SparkSession, source_dir: str) -> DataFrame:
    """Years whose stored decade is missing or differs from the computed one."""
    return audits.audit_derived_column(_published(spark, source_dir))


def audit_decade_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Years per decade across the whole span, gaps included."""
    return audits.audit_decade_coverage(_published(spark, source_dir))


def validate_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full validation of the published star: one verdict row per check and overall."""
    return validation.validate_warehouse(spark, _published(spark, source_dir))


def repair_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Add missing -1 members and fill NULL decades in the published star."""
    return validation.repair_warehouse(spark, published_folder(spark, source_dir))


def investigate_unknowns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unknown-key rates, unknown rows, missing members, open versions and decade
    mismatches in one listing."""
    return validation.investigate_unknowns(spark, _published(spark, source_dir))


def preview_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first fact rows in key order, with their year."""
    return reports.preview_rows(load_star(spark, source_dir))


# Source-level checks --------------------------------------------------------------------

def extract_store_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the store and the flat feed with their declared schemas; fail on a bad table."""
    return extraction_report(spark, read_tables(spark, source_dir, WAREHOUSE_SOURCES))


def enforce_contract(spark: SparkSession, source_dir: str) -> DataFrame:
    """Contract violations of the normalised car table."""
    src = read_tables(spark, source_dir, ("car", "car_model", "transmission_type", "fuel_type"))
    _, report = quality.enforce_car_contract(src["car"], src["car_model"],
                                             src["transmission_type"], src["fuel_type"],
                                             declared_schema("car"))
    return report


def repair_invalid_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Classify enriched listings as kept or rejected, writing both parts as tables."""
    listings = read_tables(spark, source_dir, ("listings_enriched",))["listings_enriched"]
    classified = quality.classify_invalid_rows(listings).checkpoint(eager=True)
    root = job_dir(spark, source_dir, "invalid_rows")
    store.write_tables({"kept": classified.where("kept").drop("kept", "reason"),
                        "rejected": classified.where("NOT kept").drop("kept")}, root)
    return classified.select("listing_id", "model", "manufacturer", "year", "price", "mileage",
                             "kept", "reason")


# The listing chain and its profiles -----------------------------------------------------

def prepare_listings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned listings (written as the processed listings table)."""
    return ListingChain(spark, source_dir).processed()


def enrich_listings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Processed listings with decade, home geography, age and category labels (written as
    a table)."""
    return ListingChain(spark, source_dir).enriched()


def split_listings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Enriched listings with their seeded part, flat (20%) or store; both parts written as
    tables."""
    return ListingChain(spark, source_dir).split()


def normalize_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """The normalised car table (lookups are written beside it)."""
    return ListingChain(spark, source_dir).store_tables()["car"]


def verify_store_roundtrip(spark: SparkSession, source_dir: str, fail: bool = True) -> DataFrame:
    """Every difference between the store part of the split and its rebuild; none expected.
    A difference stops the job unless ``fail`` is false."""
    return ListingChain(spark, source_dir).store_roundtrip(fail)


def raw_to_market_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw listings through every stage and the warehouse load to the market share report."""
    return listings.raw_to_market_share(spark, source_dir)


def explore_listings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per raw column: type, rows, missing values and exact distinct values."""
    return profile.profile_shape(read_table(spark, source_dir, "car_listings"))


def approx_profile_cardinality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct values per raw column, for very wide or large feeds."""
    return profile.profile_cardinality_approx(read_table(spark, source_dir, "car_listings"))


def profile_value_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Frequency of every value of every raw column, most frequent first."""
    return profile.profile_value_counts(read_table(spark, source_dir, "car_listings"))


def profile_numeric(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extremes, mean, median, first quartile, deviation and variance of the processed numbers."""
    return profile.profile_numeric(ListingChain(spark, source_dir).processed(),
                                   ["year", "price", "mileage", "tax", "mpg", "engineSize"])


def profile_domains(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct brands, years and models of the processed listings."""
    return profile.profile_domains(ListingChain(spark, source_dir).processed(),
                                   ["manufacturer", "year", "model"])


def profile_sentinel_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Processed listings whose engine size is the feed's 'unknown' marker, 0.0."""
    return profile.sentinel_rows(ListingChain(spark, source_dir).processed(), "engineSize", 0.0)


# Change batches --------------------------------------------------------------------------

def scd1_apply_transmission(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transmission changes applied to the type 1 transmission dimension."""
    src = read_tables(spark, source_dir, ("transmission_type", "transmission_changes",
                                          "listings_enriched"))
    return history.apply_transmission_changes(src)


def scd2_apply_manufacturer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Manufacturer changes applied to the type 2 manufacturer dimension; rejected late
    changes are written beside the result."""
    src = read_tables(spark, source_dir, ("manufacturer", "country", "world_region",
                                          "manufacturer_changes", "listings_enriched"))
    dim, rejected = history.apply_manufacturer_changes(src)
    store.write_table(rejected, job_dir(spark, source_dir, "manufacturer_history"),
                      "rejected_changes")
    return dim.select("manufacturer_tk", "version", "date_from", "date_to", "manufacturer_id",
                      "name", "country", "region", "is_current")


def market_share_as_of(spark: SparkSession, source_dir: str, as_of: dt.date = dt.date(2025, 4, 15)) -> DataFrame:
    """Market share under the manufacturers' names and home countries valid on a day."""
    src = read_tables(spark, source_dir, ("manufacturer", "country", "world_region",
                                          "manufacturer_changes", "listings_enriched"))
    changed, _ = history.apply_manufacturer_changes(src)
    return history.market_share_as_of(load_star(spark, source_dir)["fact_car_sales"], changed, as_of)


# Text files, publishing and streams --------------------------------------------------------

def csv_roundtrip_listings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the enriched flat feed as header-first text, then read it back typed."""
    listings = read_table(spark, source_dir, "listings_enriched")
    path = csv.write_csv(listings, f"{job_dir(spark, source_dir, 'text')}/listings_enriched")
    return csv.read_csv(spark, path, declared_schema("listings_enriched"))


def _publish(spark: SparkSession, source_dir: str, job: str, refused: Collection[str] = ()) -> DataFrame:
    star = load_star(spark, source_dir)
    root = job_dir(spark, source_dir, job)
    load = f"{root}/load-{uuid.uuid4().hex}"  # holds no old fact; the manifest switches to it last
    report = publish.publish_with_fallback(
        spark, star, publish.refusing_writer(publish.parquet_writer(spark, load), refused),
        lambda: store.mark_loading(spark, root), f"{load}_text")
    sinks = {r["table_name"]: r["sink"] for r in report.collect()}
    store.write_manifest(spark, root, {"status": "complete", "path": load, "sinks": sinks})
    return report


def publish_with_fallback(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the loaded star to the warehouse store, text files being the fallback."""
    return _publish(spark, source_dir, "warehouse")


def publish_fallback_forced(spark: SparkSession, source_dir: str,
                            refused: Collection[str] = ("dim_vehicle", "fact_car_sales")) -> DataFrame:
    """Publish the loaded star to a store that refuses the named tables, which go to text files."""
    return _publish(spark, source_dir, "partial_warehouse", refused)


def stream_listing_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the raw feed through cleaning into the processed listings; returns all rows
    appended so far (a rerun resumes from the saved progress)."""
    root = job_dir(spark, source_dir, "listing_stream")
    stream_listings.ingest_listings(spark, source_dir, root, f"{root}/_checkpoint")
    return stream_listings.processed_listings(spark, root)


def stream_listing_ingest_batches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the feed's later deliveries, in order, through cleaning; returns all complete
    lines with the delivery each came in."""
    root = job_dir(spark, source_dir, "delivery_stream")
    stream_listings.ingest_deliveries(spark, source_dir, FEED_DELIVERIES, root, f"{root}/_checkpoint")
    lines = stream_listings.processed_listings(spark, root)
    return lines.select("delivery", *[c for c in lines.columns if c != "delivery"])


def stream_market_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Running per-manufacturer figures over the cleaned listing stream."""
    root = job_dir(spark, source_dir, "market_share_stream")
    stream_listings.running_market_share(spark, source_dir, root, f"{root}/_checkpoint")
    return stream_listings.market_share_result(spark, root)


def stream_manufacturer_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Manufacturer changes applied in arrival order to the type 2 dimension."""
    src = read_tables(spark, source_dir, ("manufacturer", "country", "world_region",
                                          "listings_enriched"))
    initial = history.manufacturer_dimension(src, history.BATCH_BASE_LOAD)
    root = job_dir(spark, source_dir, "manufacturer_stream")
    stream_changes.apply_change_stream(spark, source_dir, initial, src, root,
                                       f"{root}/_checkpoint")
    state = stream_changes.dimension_after(spark, root)
    return state.select("manufacturer_tk", "version", "date_from", "date_to", "manufacturer_id",
                        "name", "country", "region", "is_current")
