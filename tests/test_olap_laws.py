"""Laws the OLAP queries must keep, checked on the loaded star of the odd tables."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest

from starloom.plans import olap
from starloom.plans.star import load_star


@pytest.fixture(scope="module")
def star(spark, odd_dir):
    return load_star(spark, odd_dir)


def test_rollup_children_sum_to_parents(star):
    rows = olap.olap_roll_up(star).collect()
    by_level = defaultdict(dict)
    for r in rows:
        by_level[r["grouping_level"]][(r["region"], r["manufacturer"], r["model"])] = r["car_count"]
    total = by_level[3][(None, None, None)]
    assert sum(by_level[2].values()) == total
    for (region, maker, _), n in by_level[1].items():
        kids = sum(c for (rg, mk, _), c in by_level[0].items() if rg == region and mk == maker)
        assert kids == n


def test_hierarchy_shares_sum_to_100(star):
    sums = defaultdict(float)
    for r in olap.hierarchy_shares(star).collect():
        sums[(r["pairing"], r["parent"])] += r["share_pct"]
    assert all(math.isclose(v, 100.0, rel_tol=1e-9) for v in sums.values())


def test_correlation_is_symmetric_with_unit_diagonal(star):
    r = {(row["x"], row["y"]): row["r"] for row in olap.correlation_matrix(star).collect()}
    assert len(r) == 36
    for (x, y), v in r.items():
        if v is None:
            assert r[(y, x)] is None
            continue
        assert math.isclose(v, r[(y, x)], abs_tol=1e-12)
        assert -1.0 - 1e-9 <= v <= 1.0 + 1e-9
        if x == y:
            assert v == 1.0


def test_factor_effects_balance(star):
    rows = olap.price_factor_effects(star).collect()
    weighted = defaultdict(float)
    for r in rows:
        if r["factor"] != "base" and r["effect"] is not None:
            weighted[r["factor"]] += r["car_count"] * r["effect"]
    base = [r for r in rows if r["factor"] == "base"][0]
    scale = base["effect"] * base["car_count"]
    assert all(abs(v) <= 1e-9 * scale for v in weighted.values())


def test_pivot_counts_add_up_per_year(star):
    yearly = {r["year"]: r["car_count"] for r in olap.year_over_year(star).collect()}
    for r in olap.olap_pivot(star).collect():
        listed = sum(r[f"{f.lower()}_count"] for f in olap.PIVOT_FUELS)
        assert listed <= yearly[r["year"]]


def test_distribution_bins_cover_every_price(star):
    rows = olap.distribution_shape(star).collect()
    bins = [r for r in rows if r["kind"] == "bin"]
    deciles = [r for r in rows if r["kind"] == "decile"]
    assert [r["idx"] for r in bins] == list(range(1, 21))
    assert [r["idx"] for r in deciles] == list(range(1, 10))
    priced = star["fact_car_sales"].where("price IS NOT NULL").count()
    assert sum(r["n"] for r in bins) == priced
    los = [r["lo"] for r in deciles]
    assert los == sorted(los)


def test_forecast_extends_past_last_year(star):
    rows = olap.price_trend_forecast(star, horizon=5).collect()
    actual_years = [r["year"] for r in rows if r["actual"] is not None]
    assert rows[-1]["year"] == max(actual_years) + 5
    assert rows[-1]["actual"] is None and rows[-1]["fitted"] is not None


def test_quadrants_cover_priced_rows(star):
    rows = olap.buyer_quadrants(star).collect()
    n = star["fact_car_sales"].where("price IS NOT NULL AND age IS NOT NULL").count()
    assert sum(r["car_count"] for r in rows) == n


def test_approximate_quantiles_are_close_in_rank(star):
    # Each returned quantile is a price of the group whose rank lies within 1% of n of the
    # exact rank.
    from collections import defaultdict

    prices = defaultdict(list)
    f = star["fact_car_sales"].join(star["dim_manufacturer"], "manufacturer_tk", "left")
    for r in f.select("name", "price").where("price IS NOT NULL").collect():
        prices[r["name"]].append(r["price"])
    for row in olap.approx_price_quantiles(star).collect():
        values = sorted(prices[row["manufacturer"]])
        n = len(values)
        assert row["n"] == n
        for q, col in ((0.25, "q1"), (0.5, "median"), (0.75, "q3")):
            v = row[col]
            assert v in values
            lo = values.index(v) + 1
            hi = n - values[::-1].index(v)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1, (row, col)
