"""What the listing-chain queries return, stated as DuckDB SQL over the raw feed.

The cleaning and enrichment rules are restated from their definitions in
``starloom.domain`` (brand aliases, home countries, bin edges), so a change to a rule
changes both sides.
"""

from __future__ import annotations

from starloom import domain
from starloom.sources.tables import FEED_DELIVERIES


def _trim(x: str) -> str:
    return f"regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"


def _case(expr: str, mapping: dict, default: str) -> str:
    whens = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in mapping.items())
    return f"CASE {expr} {whens} ELSE {default} END"


def _bins(col: str, spec: domain.BinSpec) -> str:
    edges = list(spec.edges)
    parts = []
    for i, label in enumerate(spec.labels):
        cond = f"{col} >= {edges[i]}"
        if i + 1 < len(edges):
            cond += f" AND {col} < {edges[i + 1]}"
        parts.append(f"WHEN {cond} THEN '{label}'")
    return f"CASE {' '.join(parts)} ELSE 'Unknown' END"


_BRAND = _case(f"lower({_trim('Manufacturer')})", domain.MANUFACTURER_ALIASES,
               f"lower({_trim('Manufacturer')})")

# NaN is found by its text: DuckDB may settle isnan() from file statistics, which leave NaN out.
PREPARED_CTE = f"""
prepared AS (
  SELECT * FROM (
    SELECT listing_id, {_trim('model')} AS model, year, price,
           {_trim('transmission')} AS transmission, mileage, {_trim('fuelType')} AS fuelType,
           tax, mpg, engineSize, {_BRAND} AS manufacturer
    FROM car_listings)
  WHERE listing_id IS NOT NULL AND model IS NOT NULL AND year IS NOT NULL
    AND price IS NOT NULL AND transmission IS NOT NULL AND mileage IS NOT NULL
    AND fuelType IS NOT NULL AND tax IS NOT NULL AND mpg IS NOT NULL AND CAST(mpg AS VARCHAR) <> 'nan'
    AND engineSize IS NOT NULL AND CAST(engineSize AS VARCHAR) <> 'nan' AND manufacturer IS NOT NULL)"""

PREPARE_LISTINGS_SQL = f"WITH {PREPARED_CTE}\nSELECT * FROM prepared"

# Each later delivery, prepared like the first feed.
STREAM_LISTING_INGEST_BATCHES_SQL = "\nUNION ALL ".join(
    f"SELECT {number} AS delivery, * FROM (WITH {PREPARED_CTE.replace('FROM car_listings', f'FROM {name}')} SELECT * FROM prepared)"
    for number, name in enumerate(FEED_DELIVERIES, start=1))

_HOME_COUNTRY = _case("manufacturer", {k: v[0] for k, v in domain.MANUFACTURER_HOME.items()},
                      "'Unknown'")
_HOME_REGION = _case("manufacturer", {k: v[1] for k, v in domain.MANUFACTURER_HOME.items()},
                     "'Unknown'")

ENRICH_LISTINGS_SQL = f"""WITH {PREPARED_CTE}
, e AS (SELECT *, CAST(2025 - year AS INTEGER) AS age FROM prepared)
SELECT listing_id, model, year, price, transmission, mileage, fuelType, tax, mpg, engineSize,
       manufacturer, CAST(floor(year / 10) * 10 AS BIGINT) || 's' AS decade,
       {_HOME_COUNTRY} AS country, {_HOME_REGION} AS region,
       {_bins('mileage', domain.MILEAGE_BINS)} AS mileageCategory,
       {_bins('engineSize', domain.ENGINE_SIZE_BINS)} AS engineSizeClass,
       age, {_bins('age', domain.AGE_BINS)} AS ageCategory
FROM e"""

_RAW_TYPES = (("listing_id", "bigint"), ("model", "string"), ("year", "int"), ("price", "int"),
              ("transmission", "string"), ("mileage", "int"), ("fuelType", "string"),
              ("tax", "int"), ("mpg", "double"), ("engineSize", "double"),
              ("Manufacturer", "string"))


def _shape(col: str, kind: str) -> str:
    missing = f"{col} IS NULL" + (f" OR isnan({col})" if kind == "double" else "")
    return (f"SELECT '{col}' AS column_name, '{kind}' AS data_type, count(*) AS rows, "
            f"count(*) FILTER (WHERE {missing}) AS nulls, count(DISTINCT {col}) AS distinct_values "
            f"FROM car_listings")


EXPLORE_LISTINGS_SQL = "\nUNION ALL ".join(_shape(c, k) for c, k in _RAW_TYPES)

_NUMERIC = ("year", "price", "mileage", "tax", "mpg", "engineSize")


def _numeric(col: str) -> str:
    v = f"CAST({col} AS DOUBLE)"
    return (f"SELECT '{col}' AS column_name, count({col}) AS n, min({v}) AS min, "
            f"max({v}) AS max, avg({v}) AS mean, quantile_cont({v}, 0.5) AS median, "
            f"quantile_cont({v}, 0.25) AS q1, stddev_samp({v}) AS stddev_samp, "
            f"var_samp({v}) AS var_samp FROM prepared")


PROFILE_NUMERIC_SQL = f"WITH {PREPARED_CTE}\n" + "\nUNION ALL ".join(_numeric(c) for c in _NUMERIC)

PROFILE_DOMAINS_SQL = f"""WITH {PREPARED_CTE}
SELECT DISTINCT 'manufacturer' AS column_name, manufacturer AS value FROM prepared
UNION SELECT DISTINCT 'year', CAST(year AS VARCHAR) FROM prepared
UNION SELECT DISTINCT 'model', model FROM prepared"""

PROFILE_SENTINEL_ROWS_SQL = f"""WITH {PREPARED_CTE}
SELECT * FROM prepared WHERE engineSize = 0.0"""


def _conform(x: str) -> str:
    return (f"array_to_string(list_transform(string_split(lower({_trim(x)}), ' '), "
            f"lambda w: upper(left(w, 1)) || substr(w, 2)), ' ')")


# Every kept listing reaches the fact exactly once whatever the split, so the end-to-end
# market share is the share of the prepared listings per conformed brand.
RAW_TO_MARKET_SHARE_SQL = f"""WITH {PREPARED_CTE}
, g AS (SELECT {_conform('manufacturer')} AS manufacturer, count(*) AS car_count,
               avg(price) AS avg_price, min(price) AS min_price, max(price) AS max_price
        FROM prepared GROUP BY 1)
SELECT manufacturer, car_count,
       ((20000 * car_count + sum(car_count) OVER ()) // (2 * sum(car_count) OVER ())) / 100.0
         AS market_share_pct,
       avg_price, min_price, max_price
FROM g ORDER BY car_count DESC, manufacturer"""

STREAM_LISTING_INGEST_SQL = PREPARE_LISTINGS_SQL

STREAM_MARKET_SHARE_SQL = f"""WITH {PREPARED_CTE}
, g AS (SELECT manufacturer, count(*) AS car_count, avg(price) AS avg_price,
               min(price) AS min_price, max(price) AS max_price FROM prepared GROUP BY 1)
SELECT manufacturer, car_count, avg_price, min_price, max_price,
       100.0 * car_count / sum(car_count) OVER () AS market_share_pct
FROM g"""

# Text written and read back with the declared schema is the flat feed itself.
CSV_ROUNDTRIP_LISTINGS_SQL = "SELECT * FROM listings_enriched"

# Normalising and rebuilding the store part loses and adds nothing.
VERIFY_STORE_ROUNDTRIP_SQL = """
SELECT CAST(NULL AS VARCHAR) AS side, CAST(NULL AS VARCHAR) AS row_text,
       CAST(NULL AS BIGINT) AS count WHERE false"""
