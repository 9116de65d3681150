"""What the warehouse reports return, stated as DuckDB SQL over the source tables.

Each constant is a complete query over the source tables registered as views under their
own names.  The warehouse fact is restated from its definition (one row per store car and
per flat listing, labels conformed, unmatched labels under 'Unknown'), so these queries
check the whole load as well as the report on top of it.  Tests run them next to the
Spark jobs and compare the results.
"""

from __future__ import annotations

from statistics import NormalDist


def conform_sql(x: str) -> str:
    """Trim, lower-case, upper-case the first letter of each space-separated word."""
    return (f"array_to_string(list_transform(string_split(lower(regexp_replace({x}, "
            f"'^\\s+|\\s+$', '', 'g')), ' '), lambda w: upper(left(w, 1)) || substr(w, 2)), ' ')")


C = conform_sql

# The fact restated: measures and the labels each row resolves to.
FACT_CTE = f"""
staged AS (
  SELECT c.car_id AS source_id, c.year, c.price, c.mileage, c.tax, c.mpg,
         c.engineSize AS engine_size, c.age,
         {C('m.name')} AS model_name, {C('mf.name')} AS manufacturer_name,
         {C('t.type')} AS transmission_type, {C('f.type')} AS fuel_type,
         {C('co.name')} AS country_name, 'database' AS source
  FROM car c
  LEFT JOIN car_model m ON c.model_id = m.model_id
  LEFT JOIN manufacturer mf ON m.manufacturer_id = mf.manufacturer_id
  LEFT JOIN country co ON mf.country_id = co.country_id
  LEFT JOIN transmission_type t ON c.transmission_id = t.transmission_id
  LEFT JOIN fuel_type f ON c.fuel_id = f.fuel_id
  UNION ALL
  SELECT listing_id, year, price, mileage, tax, mpg, engineSize, CAST(2025 - year AS INTEGER),
         {C('model')}, {C('manufacturer')}, {C('transmission')}, {C('fuelType')},
         {C('country')}, 'csv'
  FROM listings_enriched
),
store_countries AS (SELECT DISTINCT {C('name')} AS country FROM country),
fact AS (
  SELECT s.*,
         coalesce(manufacturer_name, 'Unknown') AS manufacturer,
         CASE WHEN model_name IS NOT NULL AND manufacturer_name IS NOT NULL
              THEN model_name END AS vehicle_model,
         CASE WHEN model_name IS NOT NULL AND manufacturer_name IS NOT NULL
              THEN manufacturer_name END AS vehicle_manufacturer,
         coalesce(transmission_type, 'Unknown') AS transmission,
         coalesce(fuel_type, 'Unknown') AS fuel,
         sc.country AS location_country
  FROM staged s LEFT JOIN store_countries sc ON s.country_name = sc.country
)"""


def _with(body: str) -> str:
    return f"WITH {FACT_CTE}\n{body}"


MARKET_SHARE_SQL = _with("""
, g AS (SELECT manufacturer, count(*) AS car_count, avg(price) AS avg_price,
               min(price) AS min_price, max(price) AS max_price FROM fact GROUP BY 1)
SELECT manufacturer, car_count,
       ((20000 * car_count + sum(car_count) OVER ()) // (2 * sum(car_count) OVER ())) / 100.0
         AS market_share_pct,
       avg_price, min_price, max_price
FROM g ORDER BY car_count DESC, manufacturer""")

YEARLY_TRENDS_SQL = _with("""
SELECT year, count(*) AS car_count, avg(price) AS avg_price, avg(mileage) AS avg_mileage,
       avg(age) AS avg_age
FROM fact WHERE year IS NOT NULL GROUP BY year ORDER BY year""")

FUEL_ANALYSIS_SQL = _with("""
SELECT fuel AS fuel_type, count(*) AS car_count, avg(price) AS avg_price,
       avg(CASE WHEN NOT isnan(mpg) THEN mpg END) AS avg_mpg,
       avg(CASE WHEN NOT isnan(engine_size) THEN engine_size END) AS avg_engine_size
FROM fact GROUP BY 1 ORDER BY car_count DESC, fuel_type""")

TRANSMISSION_ANALYSIS_SQL = _with("""
SELECT transmission, count(*) AS car_count, avg(price) AS avg_price,
       avg(CASE WHEN NOT isnan(mpg) THEN mpg END) AS avg_mpg
FROM fact GROUP BY 1 ORDER BY car_count DESC, transmission""")

MILEAGE_PRICE_BANDS_SQL = _with("""
SELECT CASE WHEN mileage <= 20000 THEN 'Low (0-20k)' WHEN mileage <= 50000 THEN 'Medium (20-50k)'
            WHEN mileage <= 100000 THEN 'High (50-100k)' ELSE 'Very High (100k+)' END
         AS mileage_band,
       count(*) AS car_count, avg(price) AS avg_price, avg(age) AS avg_age
FROM fact GROUP BY 1 ORDER BY avg_price DESC""")

PRICE_RANGES_SQL = _with("""
SELECT CASE WHEN price <= 10000 THEN 'Under £10k' WHEN price <= 20000 THEN '£10k-£20k'
            WHEN price <= 30000 THEN '£20k-£30k' WHEN price <= 50000 THEN '£30k-£50k'
            ELSE 'Over £50k' END AS price_range,
       count(*) AS count
FROM fact GROUP BY 1 ORDER BY count""")

BRAND_PRICE_TIERS_SQL = _with("""
, g AS (SELECT manufacturer, count(*) AS car_count, avg(price) AS avg_price FROM fact GROUP BY 1)
SELECT manufacturer, car_count, avg_price,
       CASE WHEN avg_price > 25000 THEN 'Premium' WHEN avg_price > 15000 THEN 'Mid-Range'
            ELSE 'Budget' END AS tier
FROM g WHERE car_count > 1000 ORDER BY avg_price DESC""")

GEOGRAPHIC_DISTRIBUTION_SQL = _with("""
, loc AS (
  SELECT {country} AS country, coalesce({region}, 'Unknown') AS region
  FROM country c LEFT JOIN world_region r ON c.region_id = r.region_id)
, one AS (SELECT country, min(region) AS region FROM loc GROUP BY country)
SELECT f.location_country AS country, one.region, count(*) AS car_count, avg(price) AS avg_price
FROM fact f JOIN one ON f.location_country = one.country
WHERE f.location_country <> 'Unknown'
GROUP BY 1, 2 ORDER BY car_count DESC, country""".format(country=C("c.name"), region=C("r.name")))

SUMMARY_STATISTICS_SQL = _with("""
SELECT count(*) AS total_cars, count(DISTINCT manufacturer) AS distinct_manufacturers,
       count(DISTINCT coalesce(vehicle_model || '|' || vehicle_manufacturer, '-1'))
         AS distinct_vehicles,
       min(price) AS min_price, max(price) AS max_price, avg(price) AS avg_price,
       stddev_pop(price) AS price_stddev, min(mileage) AS min_mileage,
       max(mileage) AS max_mileage, avg(mileage) AS avg_mileage
FROM fact""")

TOP_BRANDS_BY_PRICE_SQL = _with("""
SELECT manufacturer, count(*) AS car_count, avg(price) AS avg_price,
       CAST(sum(price) AS BIGINT) AS total_value
FROM fact GROUP BY 1 ORDER BY avg_price DESC NULLS LAST, manufacturer LIMIT 10""")

TOP_BRANDS_BY_VOLUME_SQL = _with("""
SELECT manufacturer, count(*) AS car_count, avg(price) AS avg_price
FROM fact GROUP BY 1 ORDER BY car_count DESC, manufacturer LIMIT 5""")

PRICE_OVERVIEW_SQL = _with("""
SELECT count(*) AS total_cars, min(price) AS min_price, max(price) AS max_price,
       avg(price) AS avg_price, min(year) AS min_year, max(year) AS max_year
FROM fact""")

KPI_MEASURES_SQL = _with("""
SELECT * FROM (
  SELECT 'Overall Max Price' AS measure, CAST(max(price) AS DOUBLE) AS value FROM fact
  UNION ALL SELECT 'Avg. Mpg', avg(CASE WHEN NOT isnan(mpg) THEN mpg END) FROM fact
  UNION ALL SELECT 'Avg. Mileage', avg(mileage) FROM fact
  UNION ALL SELECT 'Avg. Price', avg(price) FROM fact
  UNION ALL SELECT 'Max. Age', CAST(max(age) AS DOUBLE) FROM fact
  UNION ALL SELECT 'Avg. Age', avg(age) FROM fact
  UNION ALL SELECT 'Count of car sales', CAST(count(*) AS DOUBLE) FROM fact)""")

TOP_MODELS_BY_PRICE_SQL = _with("""
SELECT vehicle_manufacturer AS manufacturer, vehicle_model AS model, max(price) AS max_price
FROM fact WHERE vehicle_model IS NOT NULL
GROUP BY 1, 2 ORDER BY max_price DESC NULLS LAST, manufacturer, model LIMIT 10""")

OLAP_DICE_SQL = _with("""
, geo AS (
  SELECT {name} AS manufacturer, {country} AS country
  FROM manufacturer m LEFT JOIN country c ON m.country_id = c.country_id)
SELECT f.manufacturer, f.fuel AS fuel_type, f.year, f.price, f.engine_size
FROM fact f JOIN geo g ON f.manufacturer = g.manufacturer
WHERE g.country = 'Germany' AND f.fuel = 'Petrol' AND f.year BETWEEN 2018 AND 2022
  AND f.price > 50000""".format(name=C("m.name"), country=C("c.name")))

YEAR_OVER_YEAR_SQL = _with("""
, y AS (SELECT year, count(*) AS car_count, avg(price) AS avg_price FROM fact
        WHERE year IS NOT NULL GROUP BY year)
SELECT y.year, CAST(floor(y.year / 10) * 10 AS BIGINT) || 's' AS decade, y.car_count,
       y.avg_price, p.avg_price AS prev_avg_price,
       CASE WHEN p.avg_price <> 0 THEN 100 * (y.avg_price - p.avg_price) / p.avg_price END
         AS change_pct
FROM y LEFT JOIN y p ON p.year = y.year - 1 ORDER BY y.year""")

OLAP_PIVOT_SQL = _with("""
SELECT year,
       avg(price) FILTER (WHERE fuel = 'Petrol') AS petrol_avg_price,
       count(*) FILTER (WHERE fuel = 'Petrol') AS petrol_count,
       avg(price) FILTER (WHERE fuel = 'Diesel') AS diesel_avg_price,
       count(*) FILTER (WHERE fuel = 'Diesel') AS diesel_count,
       avg(price) FILTER (WHERE fuel = 'Hybrid') AS hybrid_avg_price,
       count(*) FILTER (WHERE fuel = 'Hybrid') AS hybrid_count,
       avg(price) FILTER (WHERE fuel = 'Electric') AS electric_avg_price,
       count(*) FILTER (WHERE fuel = 'Electric') AS electric_count,
       avg(price) FILTER (WHERE fuel = 'Other') AS other_avg_price,
       count(*) FILTER (WHERE fuel = 'Other') AS other_count
FROM fact WHERE year IS NOT NULL GROUP BY year ORDER BY year""")

# Labels the OLAP queries read from the dimensions, restated per fact row.
_FACT_LABELS = f"""
, maker AS (
  SELECT {C('m.name')} AS name, min(coalesce({C('c.name')}, 'Unknown')) AS country,
         min(coalesce({C('r.name')}, 'Unknown')) AS region
  FROM manufacturer m LEFT JOIN country c ON m.country_id = c.country_id
  LEFT JOIN world_region r ON c.region_id = r.region_id GROUP BY 1)
, lf AS (
  SELECT f.*, coalesce(mk.country, 'Unknown') AS maker_country,
         coalesce(mk.region, 'Unknown') AS maker_region,
         CASE WHEN mileage < 5000 THEN 'Very Low' WHEN mileage < 20000 THEN 'Low'
              WHEN mileage < 50000 THEN 'Medium' WHEN mileage < 100000 THEN 'High'
              WHEN mileage < 150000 THEN 'Very High' ELSE 'Extreme' END AS mileage_category,
         CASE WHEN engine_size < 1.5 THEN 'Small' WHEN engine_size < 2.5 THEN 'Medium'
              ELSE 'Large' END AS engine_size_class,
         CASE WHEN age < 3 THEN 'New' WHEN age < 7 THEN 'Recent' WHEN age < 12 THEN 'Mature'
              WHEN age < 20 THEN 'Old' ELSE 'Vintage' END AS age_category,
         CAST(floor(year / 10) * 10 AS BIGINT) || 's' AS decade
  FROM fact f LEFT JOIN maker mk ON f.manufacturer = mk.name)"""


def _labelled(body: str) -> str:
    return _with(_FACT_LABELS + "\n" + body)


_TIER = ("CASE WHEN {a} > 25000 THEN 'Premium' WHEN {a} > 15000 THEN 'Mid-Range' "
         "ELSE 'Budget' END")
_SEGMENT = ("CASE WHEN {a} > 30000 THEN 'Luxury' WHEN {a} > 25000 THEN 'Premium' "
            "WHEN {a} > 15000 THEN 'Mid-Range' ELSE 'Budget' END")

BRAND_RANKING_SQL = _with(f"""
, g AS (SELECT manufacturer, count(*) AS car_count, avg(price) AS avg_price,
               count(DISTINCT CASE WHEN vehicle_model IS NOT NULL
                                   THEN vehicle_model || '|' || vehicle_manufacturer END)
                 AS model_count,
               min(price) AS min_price, max(price) AS max_price FROM fact GROUP BY 1)
SELECT manufacturer, CAST(rank() OVER (ORDER BY car_count DESC) AS INTEGER) AS rank, car_count,
       100.0 * car_count / sum(car_count) OVER () AS share_pct, avg_price,
       {_TIER.format(a='avg_price')} AS tier, model_count, min_price, max_price
FROM g ORDER BY rank, manufacturer""")

SEGMENT_PERFORMANCE_SQL = _with(f"""
, b AS (SELECT manufacturer, {_SEGMENT.format(a='avg(price)')} AS segment FROM fact GROUP BY 1)
SELECT b.segment, count(*) AS car_count, count(DISTINCT f.manufacturer) AS brands,
       avg(price) AS avg_price, quantile_cont(price, 0.5) AS median_price,
       min(price) AS min_price, max(price) AS max_price
FROM fact f JOIN b ON f.manufacturer = b.manufacturer GROUP BY 1""")

SEGMENT_TRENDS_SQL = _with(f"""
, b AS (SELECT manufacturer, {_SEGMENT.format(a='avg(price)')} AS segment FROM fact GROUP BY 1)
SELECT b.segment, f.year, count(*) AS car_count, avg(price) AS avg_price
FROM fact f JOIN b ON f.manufacturer = b.manufacturer
WHERE b.segment IN ('Luxury', 'Budget') AND f.year IS NOT NULL GROUP BY 1, 2""")

DEPRECIATION_CURVE_SQL = _labelled("""
, g AS (SELECT engine_size_class, age, count(*) AS car_count, avg(price) AS avg_price
        FROM lf WHERE age IS NOT NULL GROUP BY 1, 2)
, b AS (SELECT engine_size_class, arg_min(avg_price, age) AS base_price FROM g GROUP BY 1)
SELECT g.engine_size_class, g.age, g.car_count, g.avg_price, b.base_price,
       CASE WHEN b.base_price <> 0 THEN 100 * (1 - g.avg_price / b.base_price) END
         AS value_lost_pct
FROM g JOIN b ON g.engine_size_class = b.engine_size_class""")

VALUE_FOR_MONEY_SQL = _with("""
, g AS (SELECT vehicle_manufacturer AS manufacturer, vehicle_model AS model, count(*) AS car_count,
               avg(price) AS avg_price, avg(CASE WHEN NOT isnan(mpg) THEN mpg END) AS avg_mpg,
               avg(CASE WHEN NOT isnan(engine_size) THEN engine_size END) AS avg_engine_size
        FROM fact WHERE vehicle_model IS NOT NULL GROUP BY 1, 2)
SELECT *, CASE WHEN avg_price > 0 THEN avg_mpg / (avg_price / 1000) END AS score FROM g
WHERE avg_price > 0 AND avg_mpg IS NOT NULL
ORDER BY score DESC, manufacturer, model LIMIT 10""")

BUYER_QUADRANTS_SQL = _with("""
, p AS (SELECT * FROM fact WHERE price IS NOT NULL AND age IS NOT NULL)
, m AS (SELECT quantile_cont(price, 0.5) AS mp, quantile_cont(age, 0.5) AS ma FROM p)
SELECT CASE WHEN price <= mp THEN 'cheap' ELSE 'dear' END AS price_side,
       CASE WHEN age <= ma THEN 'young' ELSE 'old' END AS age_side,
       count(*) AS car_count, avg(price) AS avg_price, avg(age) AS avg_age,
       avg(mileage) AS avg_mileage
FROM p, m GROUP BY 1, 2""")

HIERARCHY_SHARES_SQL = _labelled("""
, pairs AS (
  SELECT 'region-manufacturer' AS pairing, maker_region AS parent, manufacturer AS child FROM lf
  UNION ALL SELECT 'decade-fuel_type', decade, fuel FROM lf)
, g AS (SELECT pairing, parent, child, count(*) AS car_count FROM pairs GROUP BY 1, 2, 3)
SELECT pairing, parent, child, car_count,
       sum(car_count) OVER (PARTITION BY pairing, parent) AS parent_count,
       100.0 * car_count / sum(car_count) OVER (PARTITION BY pairing, parent) AS share_pct
FROM g""")

PRICE_BOX_SUMMARY_SQL = _labelled("""
, long AS (
  SELECT 'engine_size_class' AS category_type, engine_size_class AS category, price FROM lf
  UNION ALL SELECT 'age_category', age_category, price FROM lf
  UNION ALL SELECT 'mileage_category', mileage_category, price FROM lf)
SELECT category_type, category, count(price) AS n, CAST(min(price) AS DOUBLE) AS min,
       quantile_cont(price, 0.25) AS q1, quantile_cont(price, 0.5) AS median,
       quantile_cont(price, 0.75) AS q3, CAST(max(price) AS DOUBLE) AS max
FROM long WHERE price IS NOT NULL GROUP BY 1, 2""")

PRICE_OUTLIERS_SQL = _with("""
, q AS (SELECT manufacturer, quantile_cont(price, 0.25) AS q1, quantile_cont(price, 0.75) AS q3
        FROM fact WHERE price IS NOT NULL GROUP BY 1)
SELECT f.manufacturer, f.price, q.q1, q.q3,
       CASE WHEN f.price < q.q1 - 1.5 * (q.q3 - q.q1) THEN 'low' ELSE 'high' END AS side
FROM fact f JOIN q ON f.manufacturer = q.manufacturer
WHERE f.price < q.q1 - 1.5 * (q.q3 - q.q1) OR f.price > q.q3 + 1.5 * (q.q3 - q.q1)""")

PRICE_FACTOR_EFFECTS_SQL = _labelled("""
, grand AS (SELECT avg(price) AS g, count(*) AS n FROM lf)
SELECT 'base' AS factor, NULL AS level, n AS car_count, g AS effect FROM grand
UNION ALL
SELECT 'age_category', age_category, count(*), avg(price) - any_value(g) FROM lf, grand GROUP BY 2
UNION ALL
SELECT 'mileage_category', mileage_category, count(*), avg(price) - any_value(g)
FROM lf, grand GROUP BY 2
UNION ALL
SELECT 'fuel_type', fuel, count(*), avg(price) - any_value(g) FROM lf, grand GROUP BY 2""")

OLAP_ROLL_UP_SQL = _labelled("""
SELECT maker_region AS region, manufacturer, vehicle_model_or_unknown AS model,
       CAST(CASE grouping(maker_region, manufacturer, vehicle_model_or_unknown)
            WHEN 0 THEN 0 WHEN 1 THEN 1 WHEN 3 THEN 2 ELSE 3 END AS INTEGER) AS grouping_level,
       count(*) AS car_count, avg(price) AS avg_price
FROM (SELECT *, coalesce(vehicle_model, 'Unknown') AS vehicle_model_or_unknown FROM lf)
GROUP BY ROLLUP (maker_region, manufacturer, vehicle_model_or_unknown)""")

OLAP_DRILL_DOWN_SQL = _labelled("""
SELECT 'manufacturer' AS level, manufacturer AS member, count(*) AS car_count,
       avg(price) AS avg_price
FROM lf WHERE maker_region = 'Europe' AND maker_country = 'Germany' GROUP BY 2""")

OLAP_SLICE_SQL = _labelled("""
SELECT manufacturer, year, price, mileage FROM lf WHERE maker_country = 'Germany'""")

MANUFACTURER_FUEL_MATRIX_SQL = _with("""
SELECT manufacturer,
       avg(price) FILTER (WHERE fuel = 'Petrol') AS petrol_avg_price,
       avg(price) FILTER (WHERE fuel = 'Diesel') AS diesel_avg_price,
       avg(price) FILTER (WHERE fuel = 'Hybrid') AS hybrid_avg_price,
       avg(price) FILTER (WHERE fuel = 'Electric') AS electric_avg_price,
       avg(price) FILTER (WHERE fuel = 'Other') AS other_avg_price
FROM fact GROUP BY manufacturer""")

SLICE_ANY_DIMENSION_SQL = _labelled("""
SELECT manufacturer, maker_country AS country, maker_region AS region,
       coalesce(vehicle_model, 'Unknown') AS model, transmission, fuel AS fuel_type,
       coalesce(year, -1) AS year, coalesce(decade, 'Unknown') AS decade, mileage_category,
       engine_size_class, age_category, price, mileage, tax, mpg, engine_size, age
FROM lf WHERE manufacturer = 'Bmw'""")

MARKET_TREE_SQL = _labelled("""
, brands AS (
  SELECT manufacturer, CASE WHEN avg(price) > 30000 THEN 'Luxury' WHEN avg(price) > 25000 THEN 'Premium'
                            WHEN avg(price) > 15000 THEN 'Mid-Range' ELSE 'Budget' END AS segment
  FROM lf GROUP BY manufacturer)
, cars AS (
  SELECT maker_region AS region, maker_country AS country, segment, manufacturer,
         coalesce(vehicle_model, 'Unknown') AS model, price
  FROM lf JOIN brands USING (manufacturer))
, nodes AS (
  SELECT 5 - bit_count(grouping(region, country, segment, manufacturer, model)) AS depth,
         region, country, segment, manufacturer, model, count(*) AS car_count, avg(price) AS avg_price
  FROM cars GROUP BY ROLLUP (region, country, segment, manufacturer, model))
SELECT ['region', 'country', 'segment', 'manufacturer', 'model'][n.depth] AS level, n.region, n.country,
       n.segment, n.manufacturer, n.model, n.car_count, n.avg_price,
       100.0 * n.car_count / above.car_count AS parent_share_pct
FROM nodes n JOIN nodes above ON above.depth = n.depth - 1
  AND (n.depth < 2 OR above.region = n.region) AND (n.depth < 3 OR above.country = n.country)
  AND (n.depth < 4 OR above.segment = n.segment) AND (n.depth < 5 OR above.manufacturer = n.manufacturer)""")

ENGINE_CLASS_TREND_SQL = _labelled("""
SELECT year, count(*) AS car_count, avg(price) AS avg_price, min(price) AS min_price,
       max(price) AS max_price
FROM lf WHERE fuel = 'Petrol' AND engine_size_class = 'Medium' AND year BETWEEN 2015 AND 2020
GROUP BY year""")

PRICE_TREND_FORECAST_SQL = _with("""
, pts AS (SELECT year, avg(price) AS avg_price FROM fact WHERE year IS NOT NULL GROUP BY year)
, fit AS (SELECT regr_slope(avg_price, year) AS slope, regr_intercept(avg_price, year) AS icpt,
                 count(*) AS n, min(year) AS lo, max(year) AS hi FROM pts)
SELECT CAST(y.year AS INTEGER) AS year, pts.avg_price AS actual,
       CASE WHEN fit.n >= 2 THEN fit.icpt + fit.slope * y.year END AS fitted
FROM fit, (SELECT unnest(generate_series((SELECT lo FROM fit), (SELECT hi FROM fit) + 5)) AS year) y
LEFT JOIN pts ON pts.year = y.year ORDER BY year""")


_MEASURES = ("price", "mileage", "tax", "mpg", "engine_size", "age")


def _pair(x: str, y: str) -> str:
    valid = (f"{x} IS NOT NULL AND {y} IS NOT NULL AND NOT isnan({x}) AND NOT isnan({y})")
    if x == y:
        return (f"SELECT '{x}' AS x, '{y}' AS y, CASE WHEN stddev_samp({x}) FILTER (WHERE {valid})"
                f" > 0 THEN 1.0 END AS r FROM m")
    return (f"SELECT '{x}', '{y}', CASE WHEN stddev_samp({x}) FILTER (WHERE {valid}) > 0 AND "
            f"stddev_samp({y}) FILTER (WHERE {valid}) > 0 THEN corr({y}, {x}) FILTER "
            f"(WHERE {valid}) END FROM m")


CORRELATION_MATRIX_SQL = _with(
    "\n, m AS (SELECT " + ", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in _MEASURES)
    + " FROM fact)\n, r AS (" + "\n  UNION ALL ".join(_pair(x, y) for x in _MEASURES
                                                        for y in _MEASURES)
    + ")\nSELECT x, y, r, CASE WHEN r IS NULL THEN NULL WHEN abs(r) >= 0.5 THEN 'High' "
    "WHEN abs(r) >= 0.3 THEN 'Medium' ELSE 'Low' END AS strength FROM r")

# Standard normal quantiles of the nine deciles.
_Z = ", ".join(f"({i}, {NormalDist().inv_cdf(i / 10)!r})" for i in range(1, 10))

DISTRIBUTION_SHAPE_SQL = _with(f"""
, p AS (SELECT CAST(price AS DOUBLE) AS price FROM fact WHERE price IS NOT NULL)
, s AS (SELECT min(price) AS lo, max(price) AS hi, avg(price) AS mean, stddev_samp(price) AS sd
        FROM p)
, b AS (SELECT CASE WHEN s.hi > s.lo THEN least(CAST(floor((p.price - s.lo) / ((s.hi - s.lo) / 20)) AS BIGINT) + 1, 20)
                    ELSE 1 END AS idx
        FROM p, s)
, bins AS (SELECT unnest(generate_series(1, 20)) AS idx)
SELECT 'bin' AS kind, CAST(bins.idx AS INTEGER) AS idx,
       s.lo + (bins.idx - 1) * ((s.hi - s.lo) / 20) AS lo,
       CASE WHEN bins.idx = 20 THEN s.hi ELSE s.lo + bins.idx * ((s.hi - s.lo) / 20) END AS hi,
       (SELECT count(*) FROM b WHERE b.idx = bins.idx) AS n, CAST(NULL AS DOUBLE) AS normal
FROM bins, s
UNION ALL
SELECT 'decile', CAST(z.i AS INTEGER), d.qs[z.i], d.qs[z.i], NULL, s.mean + s.sd * z.q
FROM (SELECT quantile_cont(price, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) AS qs FROM p) d,
     s, (VALUES {_Z}) z(i, q)""")

# The audits' findings on a correct load, restated from the fact's definition.
_RULES = (("negative_price", "price < 0"), ("negative_mileage", "mileage < 0"),
          ("negative_tax", "tax < 0"), ("negative_mpg", "mpg < 0"),
          ("negative_engine_size", "engine_size < 0"), ("negative_age", "age < 0"),
          ("price_below_100", "price < 100"), ("price_above_500000", "price > 500000"),
          ("age_below_0", "age < 0"), ("age_above_50", "age > 50"))

AUDIT_VALUE_RANGES_SQL = _with("\n" + "\nUNION ALL ".join(
    f"SELECT '{rule}' AS rule, count(*) FILTER (WHERE coalesce({cond}, false)) AS violations "
    f"FROM fact" for rule, cond in _RULES))

_UNKNOWN = (("date_tk", "year IS NULL"), ("manufacturer_tk", "manufacturer_name IS NULL"),
            ("vehicle_tk", "vehicle_model IS NULL"), ("transmission_tk", "transmission_type IS NULL"),
            ("fuel_tk", "fuel_type IS NULL"), ("location_tk", "location_country IS NULL"),
            ("mileage_category_tk", "false"), ("engine_size_class_tk", "false"),
            ("age_category_tk", "false"))

AUDIT_UNKNOWN_RATES_SQL = _with("\n" + "\nUNION ALL ".join(
    f"SELECT '{fk}' AS foreign_key, count(*) FILTER (WHERE {cond}) AS unknown_rows, "
    f"CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE {cond}) / count(*) END "
    f"AS unknown_pct FROM fact" for fk, cond in _UNKNOWN))

_YEARS = "(SELECT year FROM car UNION SELECT year FROM listings_enriched)"

AUDIT_YEAR_RANGE_SQL = f"""
SELECT min(year) AS min_year, max(year) AS max_year, count(*) AS years,
       coalesce(min(year) < 1900 OR max(year) > 2030, false) AS flagged
FROM {_YEARS} WHERE year IS NOT NULL"""

AUDIT_DECADE_COVERAGE_SQL = f"""
WITH y AS (SELECT CAST(floor(year / 10) * 10 AS BIGINT) AS start FROM {_YEARS}
           WHERE year IS NOT NULL),
span AS (SELECT unnest(generate_series(min(start), max(start), 10)) AS start FROM y)
SELECT span.start || 's' AS decade, count(y.start) AS years, true AS expected
FROM span LEFT JOIN y ON y.start = span.start GROUP BY span.start ORDER BY span.start"""

PREVIEW_ROWS_SQL = _with("""
SELECT row_number() OVER (ORDER BY year, price, mileage, source, source_id) AS car_sales_tk,
       coalesce(year, -1) AS year, price, mileage, source
FROM fact ORDER BY car_sales_tk LIMIT 10""")

ASSIGN_FACT_KEYS_SQL = """
SELECT car_id, row_number() OVER (ORDER BY year, price, mileage, car_id) AS fact_key FROM car"""
