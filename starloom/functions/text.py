"""String expressions, all JVM-side built-ins (no Python UDFs)."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing white space in the Unicode sense (tabs, no-break spaces, ...)
# plus the ASCII separator controls that Python's str.strip also removes.
_EDGE_WHITESPACE = r"(?U)^[\s\x{1C}-\x{1F}]+|[\s\x{1C}-\x{1F}]+$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: str | Column) -> Column:
    """Remove leading and trailing white space of any kind; inner text is untouched.

    ``trim`` only removes ASCII spaces, so tabs and other white space need a regex.  It is left
    out for values that then begin and end with a visible ASCII character, which most do.
    """
    col = F.trim(_col(c))
    bare = (col >= "!") & (col < "\x7f") & F.substring(col, -1, 1).between("!", "~")
    return F.when(bare, col).otherwise(F.regexp_replace(col, _EDGE_WHITESPACE, ""))


def conform(c: str | Column) -> Column:
    """Conformed natural key: trimmed, lower-cased, first letter of each space-separated
    word upper-cased ('BMW' -> 'Bmw', 'Semi-Auto' -> 'Semi-auto')."""
    return F.initcap(F.lower(strip_ws(c)))


def blank_to_null(c: str | Column) -> Column:
    """NULL for strings that are empty after trimming white space."""
    col = _col(c)
    return F.when(strip_ws(col) == "", F.lit(None).cast("string")).otherwise(col)


def map_values(c: str | Column, mapping: Mapping[str, str]) -> Column:
    """Replace whole values found in ``mapping``; others pass through unchanged."""
    col = _col(c)
    lookup = F.create_map(*[F.lit(x) for pair in mapping.items() for x in pair])
    return F.coalesce(lookup[col], col)


def lookup_pair(c: str | Column, mapping: Mapping[str, tuple], index: int,
                default: str) -> Column:
    """Exact, case-sensitive lookup of ``mapping[value][index]`` with a default."""
    col = _col(c)
    lookup = F.create_map(*[F.lit(x) for k, v in mapping.items() for x in (k, v[index])])
    return F.coalesce(lookup[col], F.lit(default))
