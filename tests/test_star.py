"""Invariants of the warehouse load: row counts, dense keys, unknown members, no orphans."""

from __future__ import annotations

from starloom import domain
from starloom.operators.dimensions import flat_label_summary
from starloom.plans import audits
from starloom.plans.star import load_star
from starloom.sources.tables import read_table


def test_fact_rows_equal_both_feeds(spark, odd_dir):
    star = load_star(spark, odd_dir)
    fact = star[domain.FACT]
    cars = read_table(spark, odd_dir, "car").count()
    flat = read_table(spark, odd_dir, "listings_enriched").count()
    assert fact.count() == cars + flat
    by_source = {r["source"]: r["count"] for r in fact.groupBy("source").count().collect()}
    assert by_source == {"database": cars, "csv": flat}


def test_fact_keys_dense_and_ordered(spark, odd_dir):
    fact = load_star(spark, odd_dir)[domain.FACT]
    rows = fact.select("car_sales_tk", "date_tk", "price", "mileage").orderBy("car_sales_tk").collect()
    assert [r[0] for r in rows] == list(range(1, len(rows) + 1))
    triples = [(r[1], r[2], r[3]) for r in rows]
    assert triples == sorted(triples)


def test_dimensions_have_unknown_member_and_dense_keys(spark, odd_dir):
    star = load_star(spark, odd_dir)
    for name in domain.DIMENSIONS:
        key = domain.DIMENSION_KEYS[name]
        keys = sorted(r[0] for r in star[name].select(key).collect())
        assert keys[0] == -1, name
        if name != "dim_date":
            assert keys[1:] == list(range(1, len(keys))), name
        assert list(star[name].columns) == list(domain.STAR_COLUMNS[name])


def test_clean_load_passes_audits(spark, odd_dir):
    star = load_star(spark, odd_dir)
    assert all(r["orphans"] == 0 for r in audits.audit_orphans(star).collect())
    assert all(r["duplicates"] == 0 for r in audits.audit_duplicate_keys(star).collect())
    assert audits.audit_structure(star).count() == 0
    assert audits.audit_derived_column(star).count() == 0
    assert all(r["present"] for r in audits.audit_unknown_members(star).collect())


def test_shared_model_names_do_not_multiply_rows(spark, odd_dir):
    star = load_star(spark, odd_dir)
    fact = star[domain.FACT]
    joined = fact.join(star["dim_vehicle"], "vehicle_tk", "left")
    assert joined.count() == fact.count()


def test_rerun_replaces_tables(spark, small_dir):
    first = load_star(spark, small_dir, rebuild=True)[domain.FACT].count()
    second = load_star(spark, small_dir, rebuild=True)[domain.FACT].count()
    assert first == second


def test_reports_use_no_python_udf(spark, small_dir):
    from starloom.plans import olap, reports

    star = load_star(spark, small_dir)
    for df in (reports.market_share(star), olap.olap_roll_up(star), olap.price_box_summary(star)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "Python" not in plan
    # The only single-partition step may be the per-partition row counts.
    lines = fact_key_plan(spark, small_dir).splitlines()
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            assert "__dk_part" in lines[i + 1], lines[i:i + 2]


def fact_key_plan(spark, source_dir):
    from starloom.operators.keys import dense_key_parallel

    car = read_table(spark, source_dir, "car")
    keyed = dense_key_parallel(car, ["year", "price", "mileage", "car_id"], "k")
    return keyed._jdf.queryExecution().executedPlan().toString()


def test_only_distinct_labels_are_conformed(spark):
    rows = [(" bmw", "X5", "Manual", "petrol", 2019)] * 3 + [("BMW ", "x5", "manual", "Petrol", 2019)]
    flat = spark.createDataFrame(rows, "manufacturer string, model string, transmission string, fuelType string, year int")
    summary = flat_label_summary(flat)
    assert sorted(r["kind"] for r in summary.collect()) == ["fuel", "pair", "transmission", "year"]
    plan = summary._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate" in plan[plan.index("Generate"):]  # made distinct before labels are unfolded
