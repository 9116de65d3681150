"""Whole-warehouse validation, repair and investigation runs built from the audits."""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom import domain
from starloom.plans import audits, reports
from starloom.plans.star import default_load_time
from starloom.sources import store

Tables = Mapping[str, DataFrame]

DECIDING_CHECKS = ("tables_present", "structure", "orphans")


def _total(df: DataFrame, col: str) -> int:
    return int(df.agg(F.coalesce(F.sum(col), F.lit(0))).first()[0])


def _sample_queries_failing(tables: Tables) -> int:
    failed = 0
    for report in (reports.top_brands_by_price, reports.top_brands_by_volume,
                   reports.price_overview, reports.price_ranges):
        try:
            report(tables).collect()
        except Exception:  # a report that cannot run is itself the finding
            failed += 1
    return failed


def validate_warehouse(spark: SparkSession, tables: Tables, parallelism: int = 8) -> DataFrame:
    """One verdict row per check, plus an overall verdict decided by the deciding checks.

    Each check's findings is the count of offending items its audit reports; the sample
    queries check counts how many of the sample reports fail to run.  The checks are
    independent, so their jobs are submitted side by side.
    """
    checks = {
        "tables_present": lambda: audits.audit_inventory(tables).where(
            F.col("status") == "missing").count(),
        "structure": lambda: audits.audit_structure(tables).where(
            F.col("problem") == "missing").count(),
        "critical_nulls": lambda: audits.audit_nulls(tables).where(
            F.col("grade") == "critical").count(),
        "duplicate_keys": lambda: _total(audits.audit_duplicate_keys(tables), "duplicates"),
        "value_ranges": lambda: _total(audits.audit_value_ranges(tables), "violations"),
        "year_range": lambda: int(bool((audits.audit_year_range(tables).first() or {"flagged": 0})
                                       ["flagged"])),
        "blank_values": lambda: _total(audits.audit_blank_values(tables), "blanks"),
        "orphans": lambda: _total(audits.audit_orphans(tables), "orphans"),
        "sample_queries": lambda: _sample_queries_failing(tables),
    }
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        futures = {name: pool.submit(check) for name, check in checks.items()}
        findings = {name: int(fut.result()) for name, fut in futures.items()}
    rows = [(check, n, n == 0) for check, n in findings.items()]
    deciding_failed = sum(1 for check in DECIDING_CHECKS if findings[check] > 0)
    rows.append(("overall", deciding_failed, deciding_failed == 0))
    return spark.createDataFrame(rows, "check string, findings bigint, passed boolean")


def repair_warehouse(spark: SparkSession, root: str,
                     load_time: dt.datetime | None = None) -> DataFrame:
    """Add missing -1 members and fill NULL decades in the star published under ``root``.

    Only changed tables are rewritten, and each is complete before it takes the old one's
    place.  Running it twice changes nothing the second time.
    """
    load_time = load_time or default_load_time()
    tables = store.read_table_set(spark, root, [t for t in domain.DIMENSIONS
                                                if store.path_exists(spark, f"{root}/{t}")])
    report = []
    repaired = audits.repair_unknown_members(tables, load_time)
    for name, (dim, changed) in repaired.items():
        report.append((name, "add_unknown_member", changed))
        if changed:
            store.replace_table(dim, root, name)
    dates = store.read_table(spark, root, "dim_date")
    fixed, needs = audits.repair_decades(dates)
    n = int(dates.agg(needs).first()[0])
    if n:
        store.replace_table(fixed, root, "dim_date")
    report.append(("dim_date", "fill_decade", n))
    return spark.createDataFrame(report, "table_name string, action string, rows_changed bigint")


def investigate_unknowns(spark: SparkSession, tables: Tables) -> DataFrame:
    """Unknown-key rates, sample unknown rows, missing unknown members, open versions and
    decade mismatches, gathered into one (section, item, detail) listing."""
    parts = [
        audits.audit_unknown_rates(tables).select(
            F.lit("unknown_rates").alias("section"), F.col("foreign_key").alias("item"),
            F.format_string("%d rows (%.2f%%)", "unknown_rows",
                            F.coalesce("unknown_pct", F.lit(0.0))).alias("detail")),
        audits.audit_unknown_rows(tables).select(
            F.lit("unknown_rows").alias("section"),
            F.col("car_sales_tk").cast("string").alias("item"),
            F.to_json(F.struct(*domain.STAR_COLUMNS[domain.FACT][1:])).alias("detail")),
        audits.audit_unknown_members(tables).where(~F.col("present")).select(
            F.lit("missing_unknown_member").alias("section"), F.col("table_name").alias("item"),
            F.lit("no -1 member").alias("detail")),
        audits.audit_open_versions(tables).select(
            F.lit("open_versions").alias("section"), F.col("table_name").alias("item"),
            F.format_string("%d open of %d rows", "open_rows", "total_rows").alias("detail")),
        audits.audit_derived_column(tables).select(
            F.lit("decade_mismatch").alias("section"), F.col("year").cast("string").alias("item"),
            F.format_string("stored %s, expected %s", F.coalesce("stored_decade", F.lit("NULL")),
                            "expected_decade").alias("detail")),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
