"""Single dimensions built on their own, for inspecting members before a full load.

These use the same builders as the warehouse load, so a member listed here is the member
the load publishes (the load adds the -1 member to every dimension).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators import dimensions as D

Sources = Mapping[str, DataFrame]


def manufacturer_dimension(src: Sources, load_time: dt.datetime) -> DataFrame:
    """The type 2 manufacturer dimension with its -1 member, keyed by region, country, name."""
    members = D.manufacturer_members(src["manufacturer"], src["country"], src["world_region"],
                                     src.get("listings_enriched"))
    dim = D.scd2_stamp(D.with_keys(members, "manufacturer_tk", ["region", "country", "name"]),
                       load_time)
    cols = ["manufacturer_tk", "version", "date_from", "date_to", "manufacturer_id", "name",
            "country", "region", "is_current"]
    dim = D.add_unknown_member(dim.select(*cols), "dim_manufacturer", load_time)
    return dim.select("manufacturer_tk", "version", "manufacturer_id", "name", "country",
                      "region", "is_current", "date_to")


def vehicle_dimension_members(src: Sources) -> DataFrame:
    """Distinct conformed (model, manufacturer) pairs from both feeds with dense keys."""
    members = D.vehicle_members(src["car_model"], src["manufacturer"], src.get("listings_enriched"))
    keyed = D.with_keys(members, "vehicle_tk", ["model_name", "manufacturer_name"])
    return keyed.select("vehicle_tk", "vehicle_id", "model_name", "manufacturer_name")


def type_dimension_members(src: Sources) -> DataFrame:
    """Transmission and fuel members: conformed types from both feeds, alphabetical keys."""
    flat = src.get("listings_enriched")
    parts = []
    for dimension, table, id_col, flat_col in (("transmission", "transmission_type",
                                                "transmission_id", "transmission"),
                                               ("fuel", "fuel_type", "fuel_id", "fuelType")):
        members = D.type_members(src[table], id_col, "type", flat, flat_col)
        keyed = D.with_keys(members, "tk", ["type"])
        parts.append(keyed.select(F.lit(dimension).alias("dimension"), "type", "business_id", "tk"))
    return parts[0].unionByName(parts[1])


def location_dimension_members(src: Sources) -> DataFrame:
    """Store countries with their region, keyed by region then country."""
    members = D.location_members(src["country"], src["world_region"])
    keyed = D.with_keys(members, "location_tk", ["region", "country", "location_id"])
    return keyed.select("location_tk", "location_id", "country", "region")


def date_dimension_members(src: Sources) -> DataFrame:
    """Every production year seen in either feed, with its decade."""
    sources = [src["car"]] + ([src["listings_enriched"]] if "listings_enriched" in src else [])
    return D.date_members(*sources)
