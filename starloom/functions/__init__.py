"""Column expressions shared by the operators."""

from starloom.functions.bins import band_closed_right, bin_label, bin_open_ended, tier
from starloom.functions.dates import age, decade
from starloom.functions.text import blank_to_null, conform, lookup_pair, map_values, strip_ws

__all__ = ["age", "band_closed_right", "bin_label", "bin_open_ended", "blank_to_null",
           "conform", "decade", "lookup_pair", "map_values", "strip_ws", "tier"]
