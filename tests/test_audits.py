"""Audits on small tables built here, each with defects planted on purpose."""

from __future__ import annotations

import datetime as dt

from starloom import domain
from starloom.operators import quality
from starloom.plans import audits, validation
from starloom.sources import store

T = dt.datetime(2024, 12, 1)


def _star(spark, damaged: bool):
    # A tiny star made up for the test; ``damaged`` plants the defects the audits must find.
    fact_cols = ", ".join(f"{c} {'bigint' if c.endswith('_tk') and c != 'date_tk' else 'int'}"
                          for c in domain.STAR_COLUMNS[domain.FACT][:10])
    fact_cols += (", price int, mileage int, tax int, mpg double, engine_size double, age int, "
                  "source string")
    base = [1, 2020, 1, 1, 1, 1, 1, 1, 1, 1]
    rows = [tuple(base[:0] + [i] + base[1:]) + (10000, 1000, 100, 50.0, 1.5, 5, "csv")
            for i in range(1, 6)]
    if damaged:
        rows.append((6, 2020, 7, 9, -1, 1, 1, 1, 1, 1, -1, 1000, 100, float("nan"), 1.5, 60, "csv"))
        rows.append((7, -1, 7, 9, 1, 1, 1, 1, 1, 1, None, 1000, 100, 50.0, 1.5, 5, "csv"))
    tables = {domain.FACT: spark.createDataFrame(rows, fact_cols)}
    dims = {
        "dim_date": ("date_tk int, year int, decade string",
                     [(-1, -1, None), (2020, 2020, "2020s" if not damaged else None)]),
        "dim_manufacturer": ("manufacturer_tk bigint, version int, date_from timestamp, "
                             "date_to timestamp, manufacturer_id int, name string, country string, "
                             "region string, is_current boolean",
                             [(-1, 1, T, None, -1, "Unknown", "Unknown", "Unknown", True),
                              (1, 1, T, None, 1, "Audi", "Germany", "Europe", True)]
                             + ([(1, 1, T, None, 1, "", "Germany", "Europe", True)] if damaged else [])),
    }
    for name, (ddl, data) in dims.items():
        tables[name] = spark.createDataFrame(data, ddl)
    for name in domain.DIMENSIONS:
        if name in tables:
            continue
        key = domain.DIMENSION_KEYS[name]
        cols = [f"{c} {'bigint' if c == key else 'string'}" for c in domain.STAR_COLUMNS[name]]
        ddl = ", ".join(c if not c.startswith(("version", "is_current", "date_", "last_updated"))
                        else c.split()[0] + {"version": " int", "is_current": " boolean"}.get(
                            c.split()[0], " timestamp") for c in cols)
        width = len(domain.STAR_COLUMNS[name])
        tables[name] = spark.createDataFrame([(-1,) + (None,) * (width - 1),
                                              (1,) + (None,) * (width - 1)], ddl)
    if damaged:
        tables["dim_vehicle"] = tables["dim_vehicle"].where("vehicle_tk <> -1")
        tables["scratch_table"] = tables["dim_date"]
    return tables


def test_clean_star_finds_nothing(spark):
    t = _star(spark, damaged=False)
    assert all(r["orphans"] == 0 for r in audits.audit_orphans(t).collect())
    assert all(r["duplicates"] == 0 for r in audits.audit_duplicate_keys(t).collect())
    assert all(r["violations"] == 0 for r in audits.audit_value_ranges(t).collect())
    assert audits.audit_derived_column(t).count() == 0


def test_damaged_star_findings(spark):
    t = _star(spark, damaged=True)
    orphans = {r["foreign_key"]: (r["orphans"], r["samples"]) for r in audits.audit_orphans(t).collect()}
    assert orphans["manufacturer_tk"] == (2, [7])
    assert orphans["vehicle_tk"] == (2, [9])
    assert orphans["date_tk"] == (0, [])
    dups = {r["table_name"]: r["duplicates"] for r in audits.audit_duplicate_keys(t).collect()}
    assert dups["dim_manufacturer"] == 1
    ranges = {r["rule"]: r["violations"] for r in audits.audit_value_ranges(t).collect()}
    assert ranges["negative_price"] == 1 and ranges["price_below_100"] == 1
    assert ranges["age_above_50"] == 1 and ranges["negative_mpg"] == 0
    rates = {r["foreign_key"]: r["unknown_rows"] for r in audits.audit_unknown_rates(t).collect()}
    assert rates["transmission_tk"] == 1 and rates["date_tk"] == 1
    assert [r["car_sales_tk"] for r in audits.audit_unknown_rows(t).collect()] == [6, 7]
    present = {r["table_name"]: r["present"] for r in audits.audit_unknown_members(t).collect()}
    assert present["dim_vehicle"] is False and present["dim_date"] is True
    derived = audits.audit_derived_column(t).collect()
    assert [(r["year"], r["stored_decade"], r["expected_decade"]) for r in derived] == [
        (2020, None, "2020s")]
    inventory = {r["table_name"]: r["status"] for r in audits.audit_inventory(t).collect()}
    assert inventory["scratch_table"] == "extra" and inventory["TOTAL"] == "total"
    blanks = {(r["table_name"], r["column_name"]): r["blanks"]
              for r in audits.audit_blank_values(t).collect()}
    assert blanks[("dim_manufacturer", "name")] == 1
    nulls = {(r["table_name"], r["column_name"]): r["grade"] for r in audits.audit_nulls(t).collect()}
    assert nulls[(domain.FACT, "price")] == "critical"
    assert nulls[("dim_date", "decade")] == "acceptable_all_null"  # both decades are NULL


def test_repair_is_idempotent(spark, scratch):
    t = _star(spark, damaged=True)
    root = f"{scratch}/repair_star"
    store.write_tables({k: v for k, v in t.items() if k in domain.DIMENSIONS}, root)
    first = {(r["table_name"], r["action"]): r["rows_changed"]
             for r in validation.repair_warehouse(spark, root).collect()}
    assert first[("dim_vehicle", "add_unknown_member")] == 1
    assert first[("dim_date", "fill_decade")] == 1
    second = validation.repair_warehouse(spark, root).collect()
    assert all(r["rows_changed"] == 0 for r in second)


def test_contract_report_counts_every_rule(spark):
    from starloom.sources.tables import declared_schema

    car = spark.createDataFrame(
        [(1, 2020, 1, 1, 1, 1.0, 1.0, 1, 1, 1, 1), (1, None, 1, 1, 1, 1.0, 1.0, 1, 99, None, 1)],
        declared_schema("car"))
    parent = spark.createDataFrame([(1,)], "model_id int")
    trans = spark.createDataFrame([(1,)], "transmission_id int")
    fuel = spark.createDataFrame([(1,)], "fuel_id int")
    _, report = quality.enforce_car_contract(car, parent, trans, fuel, declared_schema("car"))
    got = {(r["rule"], r["column_name"]): r["violations"] for r in report.collect()}
    assert got[("not_null", "year")] == 1 and got[("unique", "car_id")] == 1
    assert got[("foreign_key", "model_id")] == 1 and got[("foreign_key", "transmission_id")] == 0
    assert len(got) == 11
    try:
        quality.enforce_car_contract(car, parent, trans, fuel, declared_schema("car"), fail=True)
    except quality.ContractViolation:
        pass
    else:
        raise AssertionError("a violating table must fail when failure is requested")


def test_invalid_rows_first_reason(spark):
    rows = [(1, "A", "Audi", 2020, 5000, 10), (2, "  ", "Audi", 2020, 5000, 10),
            (3, "A", "Audi", 2020, 0, -1), (4, "A", "Audi", 1899, 5000, -1),
            (5, "A", "Audi", 2020, 5000, -1)]
    df = spark.createDataFrame(rows, "listing_id bigint, model string, manufacturer string, "
                                     "year int, price int, mileage int")
    got = {r["listing_id"]: (r["kept"], r["reason"]) for r in quality.classify_invalid_rows(df).collect()}
    assert got == {1: (True, None), 2: (False, "null_key"), 3: (False, "price"),
                   4: (False, "year"), 5: (False, "mileage")}
