"""Each report and member query against its SQL statement, run by DuckDB on the same tables."""

from __future__ import annotations

import pytest

from sqlcheck import duck, same_rows
from starloom import jobs
from starloom.plans import listings_sql, members_sql, offers, olap, reports_sql

CASES = [
    ("market_share", jobs.market_share, reports_sql.MARKET_SHARE_SQL, True),
    ("yearly_trends", jobs.yearly_trends, reports_sql.YEARLY_TRENDS_SQL, True),
    ("fuel_analysis", jobs.fuel_analysis, reports_sql.FUEL_ANALYSIS_SQL, False),
    ("transmission_analysis", jobs.transmission_analysis, reports_sql.TRANSMISSION_ANALYSIS_SQL, False),
    ("mileage_price_bands", jobs.mileage_price_bands, reports_sql.MILEAGE_PRICE_BANDS_SQL, True),
    ("price_ranges", jobs.price_ranges, reports_sql.PRICE_RANGES_SQL, False),
    ("geographic_distribution", jobs.geographic_distribution,
     reports_sql.GEOGRAPHIC_DISTRIBUTION_SQL, False),
    ("summary_statistics", jobs.summary_statistics, reports_sql.SUMMARY_STATISTICS_SQL, False),
    ("top_brands_by_price", jobs.top_brands_by_price, reports_sql.TOP_BRANDS_BY_PRICE_SQL, True),
    ("top_brands_by_volume", jobs.top_brands_by_volume, reports_sql.TOP_BRANDS_BY_VOLUME_SQL, True),
    ("price_overview", jobs.price_overview, reports_sql.PRICE_OVERVIEW_SQL, False),
    ("kpi_measures", jobs.kpi_measures, reports_sql.KPI_MEASURES_SQL, False),
    ("top_models_by_price", jobs.top_models_by_price, reports_sql.TOP_MODELS_BY_PRICE_SQL, True),
    ("olap_dice", jobs.olap_dice, reports_sql.OLAP_DICE_SQL, False),
    ("olap_pivot", jobs.olap_pivot, reports_sql.OLAP_PIVOT_SQL, True),
    ("year_over_year", jobs.year_over_year, reports_sql.YEAR_OVER_YEAR_SQL, True),
    ("brand_ranking", jobs.brand_ranking, reports_sql.BRAND_RANKING_SQL, False),
    ("segment_performance", jobs.segment_performance, reports_sql.SEGMENT_PERFORMANCE_SQL, False),
    ("segment_trends", jobs.segment_trends, reports_sql.SEGMENT_TRENDS_SQL, False),
    ("depreciation_curve", jobs.depreciation_curve, reports_sql.DEPRECIATION_CURVE_SQL, False),
    ("value_for_money", jobs.value_for_money, reports_sql.VALUE_FOR_MONEY_SQL, True),
    ("buyer_quadrants", jobs.buyer_quadrants, reports_sql.BUYER_QUADRANTS_SQL, False),
    ("hierarchy_shares", jobs.hierarchy_shares, reports_sql.HIERARCHY_SHARES_SQL, False),
    ("price_box_summary", jobs.price_box_summary, reports_sql.PRICE_BOX_SUMMARY_SQL, False),
    ("price_outliers", jobs.price_outliers, reports_sql.PRICE_OUTLIERS_SQL, False),
    ("price_factor_effects", jobs.price_factor_effects, reports_sql.PRICE_FACTOR_EFFECTS_SQL, False),
    ("olap_roll_up", jobs.olap_roll_up, reports_sql.OLAP_ROLL_UP_SQL, False),
    ("olap_drill_down", jobs.olap_drill_down, reports_sql.OLAP_DRILL_DOWN_SQL, False),
    ("manufacturer_fuel_matrix", jobs.manufacturer_fuel_matrix, reports_sql.MANUFACTURER_FUEL_MATRIX_SQL, False),
    ("slice_any_dimension", jobs.slice_any_dimension, reports_sql.SLICE_ANY_DIMENSION_SQL, False),
    ("engine_class_trend", jobs.engine_class_trend, reports_sql.ENGINE_CLASS_TREND_SQL, False),
    ("olap_slice", jobs.olap_slice, reports_sql.OLAP_SLICE_SQL, False),
    ("price_trend_forecast", jobs.price_trend_forecast, reports_sql.PRICE_TREND_FORECAST_SQL, True),
    ("correlation_matrix", jobs.correlation_matrix, reports_sql.CORRELATION_MATRIX_SQL, False),
    ("distribution_shape", jobs.distribution_shape, reports_sql.DISTRIBUTION_SHAPE_SQL, False),
    ("prepare_listings", jobs.prepare_listings, listings_sql.PREPARE_LISTINGS_SQL, False),
    ("enrich_listings", jobs.enrich_listings, listings_sql.ENRICH_LISTINGS_SQL, False),
    ("explore_listings", jobs.explore_listings, listings_sql.EXPLORE_LISTINGS_SQL, False),
    ("best_offers", jobs.best_offers, offers.BEST_OFFERS_SQL, False),
    ("profile_numeric", jobs.profile_numeric, listings_sql.PROFILE_NUMERIC_SQL, False),
    ("profile_domains", jobs.profile_domains, listings_sql.PROFILE_DOMAINS_SQL, False),
    ("profile_sentinel_rows", jobs.profile_sentinel_rows, listings_sql.PROFILE_SENTINEL_ROWS_SQL, False),
    ("audit_value_ranges", jobs.audit_value_ranges, reports_sql.AUDIT_VALUE_RANGES_SQL, False),
    ("audit_unknown_rates", jobs.audit_unknown_rates, reports_sql.AUDIT_UNKNOWN_RATES_SQL, False),
    ("audit_year_range", jobs.audit_year_range, reports_sql.AUDIT_YEAR_RANGE_SQL, False),
    ("audit_decade_coverage", jobs.audit_decade_coverage, reports_sql.AUDIT_DECADE_COVERAGE_SQL, False),
    ("preview_rows", jobs.preview_rows, reports_sql.PREVIEW_ROWS_SQL, True),
    ("assign_fact_keys", jobs.assign_fact_keys, reports_sql.ASSIGN_FACT_KEYS_SQL, False),
    ("dimension_members", jobs.dimension_members, members_sql.DIMENSION_MEMBERS_SQL, False),
    ("raw_to_market_share", jobs.raw_to_market_share, listings_sql.RAW_TO_MARKET_SHARE_SQL, True),
    ("stream_listing_ingest", jobs.stream_listing_ingest, listings_sql.STREAM_LISTING_INGEST_SQL, False),
    ("stream_market_share", jobs.stream_market_share, listings_sql.STREAM_MARKET_SHARE_SQL, False),
    ("market_tree", jobs.market_tree, reports_sql.MARKET_TREE_SQL, False),
    ("stream_listing_ingest_batches", jobs.stream_listing_ingest_batches,
     listings_sql.STREAM_LISTING_INGEST_BATCHES_SQL, False),
    ("scd1_apply_transmission", jobs.scd1_apply_transmission, members_sql.SCD1_APPLY_TRANSMISSION_SQL, False),
    ("enforce_contract", jobs.enforce_contract, members_sql.ENFORCE_CONTRACT_SQL, False),
    ("extract_store_tables", jobs.extract_store_tables, members_sql.EXTRACT_STORE_TABLES_SQL, False),
    ("repair_invalid_rows", jobs.repair_invalid_rows, members_sql.REPAIR_INVALID_ROWS_SQL, False),
    ("audit_duplicate_keys", jobs.audit_duplicate_keys, members_sql.AUDIT_DUPLICATE_KEYS_SQL, False),
    ("audit_open_versions", jobs.audit_open_versions, members_sql.AUDIT_OPEN_VERSIONS_SQL, False),
    ("audit_unknown_members", jobs.audit_unknown_members, members_sql.AUDIT_UNKNOWN_MEMBERS_SQL, False),
    ("audit_inventory", jobs.audit_inventory, members_sql.AUDIT_INVENTORY_SQL, False),
    ("audit_structure", jobs.audit_structure, members_sql.AUDIT_STRUCTURE_SQL, False),
    ("audit_derived_column", jobs.audit_derived_column, members_sql.AUDIT_DERIVED_COLUMN_SQL, False),
    ("audit_orphans", jobs.audit_orphans, members_sql.AUDIT_ORPHANS_SQL, False),
    ("audit_blank_values", jobs.audit_blank_values, members_sql.AUDIT_BLANK_VALUES_SQL, False),
    ("csv_roundtrip_listings", jobs.csv_roundtrip_listings,
     listings_sql.CSV_ROUNDTRIP_LISTINGS_SQL, False),
    ("verify_store_roundtrip", jobs.verify_store_roundtrip,
     listings_sql.VERIFY_STORE_ROUNDTRIP_SQL, False),
    ("repair_warehouse", jobs.repair_warehouse, members_sql.REPAIR_WAREHOUSE_SQL, False),
    ("validate_warehouse", jobs.validate_warehouse, members_sql.VALIDATE_WAREHOUSE_SQL, False),
    ("build_star", jobs.build_star, members_sql.BUILD_STAR_SQL, False),
    ("audit_unknown_rows", jobs.audit_unknown_rows, members_sql.AUDIT_UNKNOWN_ROWS_SQL, True),
    ("stage_cars", jobs.stage_cars, members_sql.STAGE_CARS_SQL, False),
    ("date_members", jobs.date_members, members_sql.DATE_MEMBERS_SQL, False),
    ("location_members", jobs.location_members, members_sql.LOCATION_MEMBERS_SQL, False),
    ("type_members", jobs.type_members, members_sql.TYPE_MEMBERS_SQL, False),
    ("vehicle_members", jobs.vehicle_members, members_sql.VEHICLE_MEMBERS_SQL, False),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_query_matches_its_sql(spark, data_root, folder, name, job, sql, ordered):
    source = f"{data_root}/{folder}"
    got = [tuple(r) for r in job(spark, source).collect()]
    want = duck(source, sql)
    same_rows(got, want, ordered=ordered)


@pytest.mark.parametrize("attribute", ["region", "year", "decade", "age_category"])
def test_slices_over_all_values_hold_every_row_once(spark, data_root, attribute):
    star = jobs.load_star(spark, f"{data_root}/odd")
    column = {"region": ("dim_manufacturer", "region"), "year": ("dim_date", "year"),
              "decade": ("dim_date", "decade"), "age_category": ("dim_age_category", "age_category")}[attribute]
    values = {r[0] for r in star[column[0]].select(column[1]).distinct().collect()}
    values = {v for v in values if v is not None} | {-1 if attribute == "year" else "Unknown"}
    slices = [olap.slice_any_dimension(star, attribute, v).count() for v in values]
    assert sum(slices) == star["fact_car_sales"].count()


def test_brand_tiers_threshold_is_exclusive(spark, small_dir):
    from starloom.plans import reports
    from starloom.plans.star import load_star

    star = load_star(spark, small_dir)
    counts = {r["manufacturer"]: r["car_count"] for r in reports.market_share(star).collect()}
    edge = sorted(counts.values())[len(counts) // 2]
    kept = {r["manufacturer"] for r in reports.brand_price_tiers(star, min_rows=edge).collect()}
    assert kept == {m for m, n in counts.items() if n > edge}
