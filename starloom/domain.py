"""The used-car market as configuration.

Operators in this package know nothing about cars; everything specific to the
market lives here: brand aliases, home countries, bin edges, the star's
declared columns and the warehouse NULL policy.
"""

from __future__ import annotations

from dataclasses import dataclass

# Year that ages are measured against.
AS_OF_YEAR = 2025

# Lower-cased brand spellings in the raw feed mapped to their canonical names.
MANUFACTURER_ALIASES = {
    "audi": "Audi",
    "bmw": "BMW",
    "ford": "Ford",
    "hyundi": "Hyundai",
    "merc": "Mercedes-Benz",
    "skoda": "Skoda",
    "toyota": "Toyota",
    "vauxhall": "Vauxhall",
    "volkswagen": "Volkswagen",
}

# Canonical brand -> (home country, world region); anything else is Unknown/Unknown.
MANUFACTURER_HOME = {
    "Audi": ("Germany", "Europe"),
    "BMW": ("Germany", "Europe"),
    "Ford": ("United States", "North America"),
    "Hyundai": ("South Korea", "Asia"),
    "Mercedes-Benz": ("Germany", "Europe"),
    "Skoda": ("Czech Republic", "Europe"),
    "Toyota": ("Japan", "Asia"),
    "Vauxhall": ("United Kingdom", "Europe"),
    "Volkswagen": ("Germany", "Europe"),
}

UNKNOWN = "Unknown"


@dataclass(frozen=True)
class BinSpec:
    """Half-open bins [edge_i, edge_i+1); the last bin is open above."""

    edges: tuple
    labels: tuple


# Enrichment bins: values below the first edge (or NULL) are Unknown.
MILEAGE_BINS = BinSpec((0, 5000, 20000, 50000, 100000, 150000),
                       ("Very Low", "Low", "Medium", "High", "Very High", "Extreme"))
ENGINE_SIZE_BINS = BinSpec((0.1, 1.5, 2.5), ("Small", "Medium", "Large"))
AGE_BINS = BinSpec((0, 3, 7, 12, 20), ("New", "Recent", "Mature", "Old", "Vintage"))

# Warehouse category dimensions: (dimension suffix, bins).  Member ids follow the
# bin order; surrogate keys follow alphabetical label order.
CATEGORY_DIMENSIONS = (
    ("mileage_category", MILEAGE_BINS),
    ("engine_size_class", ENGINE_SIZE_BINS),
    ("age_category", AGE_BINS),
)

# Reporting bands closed on the right: (upper bound inclusive, label); the last label
# takes everything above, and NULLs.
MILEAGE_REPORT_BANDS = ((20000, "Low (0-20k)"), (50000, "Medium (20-50k)"),
                        (100000, "High (50-100k)"), (None, "Very High (100k+)"))
PRICE_REPORT_BANDS = ((10000, "Under £10k"), (20000, "£10k-£20k"), (30000, "£20k-£30k"),
                      (50000, "£30k-£50k"), (None, "Over £50k"))

# Average-price tiers for brands: (exclusive lower bound, tier), checked in order.
BRAND_TIERS = ((25000, "Premium"), (15000, "Mid-Range"))
BRAND_TIER_DEFAULT = "Budget"
SEGMENTS = ((30000, "Luxury"), (25000, "Premium"), (15000, "Mid-Range"))
SEGMENT_DEFAULT = "Budget"

# Raw listing feed column order.
RAW_COLUMNS = ("listing_id", "model", "year", "price", "transmission", "mileage",
               "fuelType", "tax", "mpg", "engineSize", "Manufacturer")

# Enriched listing column order (also both halves of the split).
ENRICHED_COLUMNS = ("listing_id", "model", "year", "price", "transmission", "mileage",
                    "fuelType", "tax", "mpg", "engineSize", "manufacturer", "decade",
                    "country", "region", "mileageCategory", "engineSizeClass", "age",
                    "ageCategory")

SCD2_COLUMNS = ("version", "date_from", "date_to")

# Declared columns of every published warehouse table, in order.
STAR_COLUMNS = {
    "dim_date": ("date_tk", "year", "decade"),
    "dim_manufacturer": ("manufacturer_tk", *SCD2_COLUMNS, "manufacturer_id", "name",
                         "country", "region", "is_current"),
    "dim_vehicle": ("vehicle_tk", *SCD2_COLUMNS, "vehicle_id", "model_name",
                    "manufacturer_name", "is_current"),
    "dim_transmission": ("transmission_tk", "transmission_id", "type", "last_updated"),
    "dim_fuel": ("fuel_tk", *SCD2_COLUMNS, "fuel_id", "type", "is_current"),
    "dim_location": ("location_tk", "location_id", "country", "region", "last_updated"),
    "dim_mileage_category": ("mileage_category_tk", *SCD2_COLUMNS, "mileage_category_id",
                             "mileage_category", "is_current"),
    "dim_engine_size_class": ("engine_size_class_tk", *SCD2_COLUMNS,
                              "engine_size_class_id", "engine_size_class", "is_current"),
    "dim_age_category": ("age_category_tk", *SCD2_COLUMNS, "age_category_id",
                         "age_category", "is_current"),
    "fact_car_sales": ("car_sales_tk", "date_tk", "manufacturer_tk", "vehicle_tk",
                       "transmission_tk", "fuel_tk", "location_tk", "mileage_category_tk",
                       "engine_size_class_tk", "age_category_tk", "price", "mileage", "tax",
                       "mpg", "engine_size", "age", "source"),
}

DIMENSIONS = tuple(name for name in STAR_COLUMNS if name.startswith("dim_"))
FACT = "fact_car_sales"
# Publishing order: dimensions first, the fact last.
PUBLISH_ORDER = DIMENSIONS + (FACT,)

# Surrogate key column of each dimension.
DIMENSION_KEYS = {name: STAR_COLUMNS[name][0] for name in DIMENSIONS}

# Foreign keys of the fact and the dimension each points to.
FACT_FOREIGN_KEYS = {
    "date_tk": "dim_date",
    "manufacturer_tk": "dim_manufacturer",
    "vehicle_tk": "dim_vehicle",
    "transmission_tk": "dim_transmission",
    "fuel_tk": "dim_fuel",
    "location_tk": "dim_location",
    "mileage_category_tk": "dim_mileage_category",
    "engine_size_class_tk": "dim_engine_size_class",
    "age_category_tk": "dim_age_category",
}

TYPE2_DIMENSIONS = ("dim_manufacturer", "dim_vehicle", "dim_fuel", "dim_mileage_category",
                    "dim_engine_size_class", "dim_age_category")

FACT_MEASURES = ("price", "mileage", "tax", "mpg", "engine_size", "age")

# Warehouse NULL policy: tables it covers, and columns where NULLs are critical or
# acceptable (table-qualified entries apply to that table only).
NULL_POLICY_TABLES = ("fact_car_sales", "dim_date", "dim_manufacturer", "dim_vehicle",
                      "dim_transmission", "dim_fuel", "dim_location")
NULL_CRITICAL = ("year", "name", "model_name", "type", "dim_location.country", "price")
NULL_ACCEPTABLE = ("decade", "dim_manufacturer.country", "region", "tax", "mpg",
                   "engine_size", "mileage")

# Validity rules for enriched listings, checked in this order.
VALID_PRICE = (1, 999999)
VALID_YEAR = (1900, AS_OF_YEAR)
