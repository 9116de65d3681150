"""What the dimension member and staging queries return, stated as DuckDB SQL over the
source tables registered as views under their own names."""

from __future__ import annotations

from starloom.plans.reports_sql import conform_sql as C

STAGE_CARS_SQL = f"""
SELECT c.car_id, c.year, c.price, c.mileage, c.tax, c.mpg, c.engineSize AS engine_size, c.age,
       {C('mf.name')} AS manufacturer_name, {C('m.name')} AS model_name,
       {C('t.type')} AS transmission_type, {C('f.type')} AS fuel_type,
       {C('co.name')} AS country_name, {C('r.name')} AS region_name, 'database' AS source
FROM car c
LEFT JOIN car_model m ON c.model_id = m.model_id
LEFT JOIN manufacturer mf ON m.manufacturer_id = mf.manufacturer_id
LEFT JOIN country co ON mf.country_id = co.country_id
LEFT JOIN world_region r ON co.region_id = r.region_id
LEFT JOIN transmission_type t ON c.transmission_id = t.transmission_id
LEFT JOIN fuel_type f ON c.fuel_id = f.fuel_id"""

DATE_MEMBERS_SQL = """
SELECT year AS date_tk, year, CAST(floor(year / 10) * 10 AS BIGINT) || 's' AS decade
FROM (SELECT year FROM car UNION SELECT year FROM listings_enriched)
WHERE year IS NOT NULL"""

LOCATION_MEMBERS_SQL = f"""
WITH l AS (
  SELECT c.country_id AS location_id, {C('c.name')} AS country,
         coalesce({C('r.name')}, 'Unknown') AS region
  FROM country c LEFT JOIN world_region r ON c.region_id = r.region_id)
SELECT row_number() OVER (ORDER BY region, country, location_id) AS location_tk,
       location_id, country, region
FROM l"""

TYPE_MEMBERS_SQL = f"""
WITH t AS (
  SELECT 'transmission' AS dimension, {C('type')} AS type, transmission_id AS id
  FROM transmission_type
  UNION ALL SELECT 'transmission', {C('transmission')}, NULL FROM listings_enriched
  UNION ALL SELECT 'fuel', {C('type')}, fuel_id FROM fuel_type
  UNION ALL SELECT 'fuel', {C('fuelType')}, NULL FROM listings_enriched),
g AS (SELECT dimension, type, min(id) AS business_id FROM t WHERE type IS NOT NULL
      GROUP BY 1, 2)
SELECT dimension, type, business_id,
       row_number() OVER (PARTITION BY dimension ORDER BY type) AS tk
FROM g"""

VEHICLE_MEMBERS_SQL = f"""
WITH s AS (
  SELECT {C('m.name')} AS model_name, {C('mf.name')} AS manufacturer_name, m.model_id
  FROM car_model m LEFT JOIN manufacturer mf ON m.manufacturer_id = mf.manufacturer_id),
store AS (SELECT model_name, manufacturer_name, min(model_id) AS vehicle_id FROM s
          GROUP BY 1, 2),
flat AS (SELECT DISTINCT {C('model')} AS model_name, {C('manufacturer')} AS manufacturer_name
         FROM listings_enriched),
members AS (
  SELECT * FROM store
  UNION ALL
  SELECT f.model_name, f.manufacturer_name, NULL FROM flat f
  WHERE NOT EXISTS (SELECT 1 FROM store s WHERE s.model_name IS NOT DISTINCT FROM f.model_name
                    AND s.manufacturer_name IS NOT DISTINCT FROM f.manufacturer_name))
SELECT row_number() OVER (ORDER BY model_name NULLS FIRST, manufacturer_name NULLS FIRST,
                          vehicle_id NULLS FIRST) AS vehicle_tk,
       vehicle_id, model_name, manufacturer_name
FROM members"""

DIMENSION_MEMBERS_SQL = f"""
WITH store AS (
  SELECT {C('m.name')} AS name, min(m.manufacturer_id) AS manufacturer_id,
         arg_min(coalesce({C('c.name')}, 'Unknown'), m.manufacturer_id) AS country,
         arg_min(coalesce({C('r.name')}, 'Unknown'), m.manufacturer_id) AS region
  FROM manufacturer m LEFT JOIN country c ON m.country_id = c.country_id
  LEFT JOIN world_region r ON c.region_id = r.region_id GROUP BY 1),
flat AS (
  SELECT DISTINCT {C('manufacturer')} AS name FROM listings_enriched
  WHERE manufacturer IS NOT NULL AND {C('manufacturer')} NOT IN (SELECT name FROM store)),
members AS (
  SELECT manufacturer_id, name, country, region FROM store
  UNION ALL SELECT NULL, name, 'Unknown', 'Unknown' FROM flat)
SELECT row_number() OVER (ORDER BY region, country, name, manufacturer_id) AS manufacturer_tk,
       1 AS version, manufacturer_id, name, country, region, true AS is_current,
       CAST(NULL AS TIMESTAMP) AS date_to
FROM members
UNION ALL
SELECT -1, 1, -1, 'Unknown', 'Unknown', 'Unknown', true, NULL"""

# Base load time of the transmission dimension the change batch is applied to.
_BASE = "TIMESTAMP '2024-12-01 00:00:00'"

SCD1_APPLY_TRANSMISSION_SQL = f"""
WITH t AS (
  SELECT {C('type')} AS type, transmission_id AS id FROM transmission_type
  UNION ALL SELECT {C('transmission')}, NULL FROM listings_enriched),
members AS (SELECT type, min(id) AS business_id FROM t WHERE type IS NOT NULL GROUP BY 1),
dim AS (
  SELECT row_number() OVER (ORDER BY type, business_id) AS transmission_tk, business_id AS
         transmission_id, type, {_BASE} AS last_updated FROM members
  UNION ALL SELECT -1, NULL, 'Unknown', {_BASE}),
latest AS (
  SELECT transmission_id, new_type, eff FROM (
    SELECT transmission_id, {C('type')} AS new_type, CAST(effective_from AS TIMESTAMP) AS eff,
           row_number() OVER (PARTITION BY transmission_id
                              ORDER BY effective_from DESC, change_id DESC) AS rn
    FROM transmission_changes WHERE CAST(effective_from AS TIMESTAMP) >= {_BASE})
  WHERE rn = 1)
SELECT d.transmission_tk, d.transmission_id,
       CASE WHEN l.new_type IS NOT NULL AND l.new_type IS DISTINCT FROM d.type THEN l.new_type
            ELSE d.type END AS type,
       CASE WHEN l.new_type IS NOT NULL AND l.new_type IS DISTINCT FROM d.type THEN l.eff
            ELSE d.last_updated END AS last_updated
FROM dim d LEFT JOIN latest l ON d.transmission_id = l.transmission_id
UNION ALL
SELECT (SELECT max(transmission_tk) FROM dim) + row_number() OVER (ORDER BY l.transmission_id),
       l.transmission_id, l.new_type, l.eff
FROM latest l
WHERE l.transmission_id NOT IN (SELECT transmission_id FROM dim WHERE transmission_id IS NOT NULL)"""

ENFORCE_CONTRACT_SQL = """
SELECT 'not_null' AS rule, 'year' AS column_name, count(*) FILTER (WHERE year IS NULL) AS violations FROM car
UNION ALL SELECT 'not_null', 'price', count(*) FILTER (WHERE price IS NULL) FROM car
UNION ALL SELECT 'not_null', 'mileage', count(*) FILTER (WHERE mileage IS NULL) FROM car
UNION ALL SELECT 'not_null', 'tax', count(*) FILTER (WHERE tax IS NULL) FROM car
UNION ALL SELECT 'not_null', 'mpg', count(*) FILTER (WHERE mpg IS NULL) FROM car
UNION ALL SELECT 'not_null', 'engineSize', count(*) FILTER (WHERE engineSize IS NULL) FROM car
UNION ALL SELECT 'not_null', 'age', count(*) FILTER (WHERE age IS NULL) FROM car
UNION ALL SELECT 'unique', 'car_id', count(*) - count(DISTINCT car_id)
                 - max(CASE WHEN car_id IS NULL THEN 1 ELSE 0 END) FROM car
UNION ALL SELECT 'foreign_key', 'model_id', count(*) FROM car
          WHERE model_id IS NOT NULL AND model_id NOT IN (SELECT model_id FROM car_model)
UNION ALL SELECT 'foreign_key', 'transmission_id', count(*) FROM car
          WHERE transmission_id IS NOT NULL
            AND transmission_id NOT IN (SELECT transmission_id FROM transmission_type)
UNION ALL SELECT 'foreign_key', 'fuel_id', count(*) FROM car
          WHERE fuel_id IS NOT NULL AND fuel_id NOT IN (SELECT fuel_id FROM fuel_type)"""

_STORE_WIDTHS = (("world_region", 2), ("country", 3), ("manufacturer", 3), ("car_model", 3),
                 ("transmission_type", 2), ("fuel_type", 2), ("car", 11),
                 ("listings_enriched", 18))

EXTRACT_STORE_TABLES_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows, {w} AS columns_count FROM {t}"
    for t, w in _STORE_WIDTHS)


def _blank(x: str) -> str:
    return f"CASE WHEN regexp_replace({x}, '^\\s+|\\s+$', '', 'g') = '' THEN NULL ELSE {x} END"


REPAIR_INVALID_ROWS_SQL = f"""
WITH b AS (SELECT listing_id, {_blank('model')} AS model, {_blank('manufacturer')} AS manufacturer,
                  year, price, mileage FROM listings_enriched),
r AS (SELECT *, CASE WHEN listing_id IS NULL OR model IS NULL OR manufacturer IS NULL
                     THEN 'null_key'
                     WHEN NOT coalesce(price BETWEEN 1 AND 999999, false) THEN 'price'
                     WHEN NOT coalesce(year BETWEEN 1900 AND 2025, false) THEN 'year'
                     WHEN NOT coalesce(mileage >= 0, false) THEN 'mileage' END AS reason
      FROM b)
SELECT listing_id, model, manufacturer, year, price, mileage, reason IS NULL AS kept, reason FROM r"""

# Rows of every table a correct load publishes: each dimension's members plus its -1
# member, and one fact row per store car and flat listing.
_TABLE_ROWS = f"""
counts AS (
  SELECT 'dim_date' AS table_name, 'date_tk' AS key_column,
         (SELECT count(*) FROM (SELECT year FROM car UNION SELECT year FROM listings_enriched)
          WHERE year IS NOT NULL) + 1 AS rows, 3 AS columns_count
  UNION ALL SELECT 'dim_manufacturer', 'manufacturer_tk',
         (SELECT count(*) FROM ({DIMENSION_MEMBERS_SQL})), 9
  UNION ALL SELECT 'dim_vehicle', 'vehicle_tk', (SELECT count(*) FROM ({VEHICLE_MEMBERS_SQL})) + 1, 8
  UNION ALL SELECT 'dim_transmission', 'transmission_tk',
         (SELECT count(*) FROM ({TYPE_MEMBERS_SQL}) WHERE dimension = 'transmission') + 1, 4
  UNION ALL SELECT 'dim_fuel', 'fuel_tk',
         (SELECT count(*) FROM ({TYPE_MEMBERS_SQL}) WHERE dimension = 'fuel') + 1, 7
  UNION ALL SELECT 'dim_location', 'location_tk', (SELECT count(*) FROM country) + 1, 5
  UNION ALL SELECT 'dim_mileage_category', 'mileage_category_tk', 7, 7
  UNION ALL SELECT 'dim_engine_size_class', 'engine_size_class_tk', 4, 7
  UNION ALL SELECT 'dim_age_category', 'age_category_tk', 6, 7
  UNION ALL SELECT 'fact_car_sales', NULL,
         (SELECT count(*) FROM car) + (SELECT count(*) FROM listings_enriched), 17)"""

AUDIT_DUPLICATE_KEYS_SQL = f"""WITH {_TABLE_ROWS}
SELECT table_name, key_column, rows, rows AS distinct_keys, 0 AS duplicates FROM counts
WHERE key_column IS NOT NULL"""

AUDIT_OPEN_VERSIONS_SQL = f"""WITH {_TABLE_ROWS}
SELECT table_name, rows AS open_rows, rows AS total_rows, rows AS current_rows FROM counts
WHERE table_name IN ('dim_manufacturer', 'dim_vehicle', 'dim_fuel', 'dim_mileage_category',
                     'dim_engine_size_class', 'dim_age_category')"""

AUDIT_UNKNOWN_MEMBERS_SQL = f"""WITH {_TABLE_ROWS}
SELECT table_name, 1 AS unknown_members, true AS present FROM counts WHERE key_column IS NOT NULL"""

AUDIT_INVENTORY_SQL = f"""WITH {_TABLE_ROWS}
SELECT table_name, 'present' AS status, rows, columns_count FROM counts
UNION ALL SELECT 'TOTAL', 'total', sum(rows), sum(columns_count) FROM counts"""

# A correct load leaves these audits with nothing to report.
AUDIT_STRUCTURE_SQL = """
SELECT CAST(NULL AS VARCHAR) AS table_name, CAST(NULL AS VARCHAR) AS column_name,
       CAST(NULL AS VARCHAR) AS problem, CAST(NULL AS BIGINT) AS rows WHERE false"""

AUDIT_DERIVED_COLUMN_SQL = """
SELECT CAST(NULL AS INTEGER) AS year, CAST(NULL AS VARCHAR) AS stored_decade,
       CAST(NULL AS VARCHAR) AS expected_decade WHERE false"""

AUDIT_ORPHANS_SQL = """
SELECT * FROM (VALUES
  ('date_tk', 'dim_date'), ('manufacturer_tk', 'dim_manufacturer'), ('vehicle_tk', 'dim_vehicle'),
  ('transmission_tk', 'dim_transmission'), ('fuel_tk', 'dim_fuel'), ('location_tk', 'dim_location'),
  ('mileage_category_tk', 'dim_mileage_category'),
  ('engine_size_class_tk', 'dim_engine_size_class'), ('age_category_tk', 'dim_age_category'))
  k(foreign_key, dimension), (SELECT 0 AS orphans, CAST([] AS BIGINT[]) AS samples)"""

# Blank (NULL or empty) labels of a correct load: vehicle members whose model has no brand (or a
# blank label in the store).
AUDIT_BLANK_VALUES_SQL = f"""
WITH v AS ({VEHICLE_MEMBERS_SQL}),
m AS ({DIMENSION_MEMBERS_SQL}),
t AS ({TYPE_MEMBERS_SQL}),
l AS ({LOCATION_MEMBERS_SQL})
SELECT 'dim_date' AS table_name, 'decade' AS column_name, 0 AS blanks
UNION ALL SELECT 'dim_manufacturer', 'name', count(*) FILTER (WHERE coalesce(name, '') = '') FROM m
UNION ALL SELECT 'dim_manufacturer', 'country', count(*) FILTER (WHERE coalesce(country, '') = '') FROM m
UNION ALL SELECT 'dim_manufacturer', 'region', count(*) FILTER (WHERE coalesce(region, '') = '') FROM m
UNION ALL SELECT 'dim_vehicle', 'model_name', count(*) FILTER (WHERE coalesce(model_name, '') = '') FROM v
UNION ALL SELECT 'dim_vehicle', 'manufacturer_name',
          count(*) FILTER (WHERE coalesce(manufacturer_name, '') = '') FROM v
UNION ALL SELECT 'dim_transmission', 'type',
          count(*) FILTER (WHERE dimension = 'transmission' AND coalesce(type, '') = '') FROM t
UNION ALL SELECT 'dim_fuel', 'type',
          count(*) FILTER (WHERE dimension = 'fuel' AND coalesce(type, '') = '') FROM t
UNION ALL SELECT 'dim_location', 'country', count(*) FILTER (WHERE coalesce(country, '') = '') FROM l
UNION ALL SELECT 'dim_location', 'region', count(*) FILTER (WHERE coalesce(region, '') = '') FROM l
UNION ALL SELECT 'dim_mileage_category', 'mileage_category', 0
UNION ALL SELECT 'dim_engine_size_class', 'engine_size_class', 0
UNION ALL SELECT 'dim_age_category', 'age_category', 0"""

# A correct load already has every -1 member and every decade: the repair changes nothing.
REPAIR_WAREHOUSE_SQL = """
SELECT * FROM (VALUES
  ('dim_date', 'add_unknown_member', 0), ('dim_manufacturer', 'add_unknown_member', 0),
  ('dim_vehicle', 'add_unknown_member', 0), ('dim_transmission', 'add_unknown_member', 0),
  ('dim_fuel', 'add_unknown_member', 0), ('dim_location', 'add_unknown_member', 0),
  ('dim_mileage_category', 'add_unknown_member', 0),
  ('dim_engine_size_class', 'add_unknown_member', 0),
  ('dim_age_category', 'add_unknown_member', 0), ('dim_date', 'fill_decade', 0))
  r(table_name, action, rows_changed)"""


def _validation_sql() -> str:
    from starloom.plans.reports_sql import AUDIT_VALUE_RANGES_SQL, AUDIT_YEAR_RANGE_SQL

    return f"""
WITH f AS (
  SELECT 'tables_present' AS "check", 0 AS findings
  UNION ALL SELECT 'structure', 0
  UNION ALL SELECT 'critical_nulls', 0
  UNION ALL SELECT 'duplicate_keys', 0
  UNION ALL SELECT 'value_ranges', (SELECT sum(violations) FROM ({AUDIT_VALUE_RANGES_SQL}))
  UNION ALL SELECT 'year_range',
            (SELECT CASE WHEN flagged THEN 1 ELSE 0 END FROM ({AUDIT_YEAR_RANGE_SQL}))
  UNION ALL SELECT 'blank_values', (SELECT sum(blanks) FROM ({AUDIT_BLANK_VALUES_SQL}))
  UNION ALL SELECT 'orphans', 0
  UNION ALL SELECT 'sample_queries', 0)
SELECT "check", findings, findings = 0 AS passed FROM f
UNION ALL SELECT 'overall', 0, true"""


# The validation verdict of a correct load: only value ranges, the year range and blank
# labels can report findings, and none of them decides the overall verdict.
VALIDATE_WAREHOUSE_SQL = _validation_sql()


def _category_key(col: str, edges: tuple, labels: tuple) -> str:
    """Open-ended fact bins turned into the category dimension's alphabetical keys."""
    keys = {label: i + 1 for i, label in enumerate(sorted(labels))}
    whens = " ".join(f"WHEN {col} < {hi} THEN {keys[label]}"
                     for hi, label in zip(edges[1:], labels[:-1]))
    return f"CASE {whens} ELSE {keys[labels[-1]]} END"


def _fact_sql() -> str:
    from starloom import domain
    from starloom.plans.reports_sql import FACT_CTE

    mileage = _category_key("f.mileage", domain.MILEAGE_BINS.edges, domain.MILEAGE_BINS.labels)
    engine = _category_key("f.engine_size", domain.ENGINE_SIZE_BINS.edges,
                           domain.ENGINE_SIZE_BINS.labels)
    age = _category_key("f.age", domain.AGE_BINS.edges, domain.AGE_BINS.labels)
    return f"""WITH {FACT_CTE},
mem AS (SELECT * FROM ({DIMENSION_MEMBERS_SQL}) WHERE manufacturer_tk <> -1),
veh AS (SELECT * FROM ({VEHICLE_MEMBERS_SQL})),
typ AS (SELECT * FROM ({TYPE_MEMBERS_SQL})),
loc AS (SELECT country, min(location_tk) AS location_tk FROM ({LOCATION_MEMBERS_SQL}) GROUP BY 1),
keyed AS (
  SELECT row_number() OVER (ORDER BY f.year, f.price, f.mileage, f.source, f.source_id)
           AS car_sales_tk,
         CAST(coalesce(f.year, -1) AS INTEGER) AS date_tk,
         coalesce(mem.manufacturer_tk, -1) AS manufacturer_tk,
         coalesce(veh.vehicle_tk, -1) AS vehicle_tk,
         coalesce(tt.tk, -1) AS transmission_tk, coalesce(ft.tk, -1) AS fuel_tk,
         coalesce(loc.location_tk, -1) AS location_tk,
         {mileage} AS mileage_category_tk, {engine} AS engine_size_class_tk,
         {age} AS age_category_tk,
         f.price, f.mileage, f.tax, f.mpg, f.engine_size, f.age, f.source
  FROM fact f
  LEFT JOIN mem ON f.manufacturer_name = mem.name
  LEFT JOIN veh ON f.model_name = veh.model_name AND f.manufacturer_name = veh.manufacturer_name
  LEFT JOIN typ tt ON tt.dimension = 'transmission' AND f.transmission_type = tt.type
  LEFT JOIN typ ft ON ft.dimension = 'fuel' AND f.fuel_type = ft.type
  LEFT JOIN loc ON f.country_name = loc.country)"""


# The whole car sales fact of a correct load: labels resolved to member keys, unmatched
# labels to -1, rows numbered in (year, price, mileage) order, ties by feed and row id.
BUILD_STAR_SQL = _fact_sql() + "\nSELECT * FROM keyed"

AUDIT_UNKNOWN_ROWS_SQL = _fact_sql() + """
SELECT * FROM keyed
WHERE -1 IN (date_tk, manufacturer_tk, vehicle_tk, transmission_tk, fuel_tk, location_tk,
             mileage_category_tk, engine_size_class_tk, age_category_tk)
ORDER BY car_sales_tk LIMIT 10"""
