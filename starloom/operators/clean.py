"""Cleaning the raw listing feed: white space, canonical brand names, incomplete rows,
numeric parsing."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom import domain
from starloom.functions import map_values, strip_ws


class MalformedNumber(ValueError):
    """Raised by strict numeric parsing when a value is not an integer."""


def clean_whitespace(df: DataFrame) -> DataFrame:
    """Strip white space from column names and from both ends of every string value."""
    renamed = df.toDF(*[name.strip() for name in df.columns])
    strings = [f.name for f in renamed.schema.fields if f.dataType.simpleString() == "string"]
    return renamed.withColumns({c: strip_ws(c) for c in strings})


def canonicalize_values(df: DataFrame, source: str = "Manufacturer", target: str = "manufacturer",
                        aliases: Mapping[str, str] = domain.MANUFACTURER_ALIASES) -> DataFrame:
    """Rename ``source`` to ``target``, lower-case it and map whole-value aliases; unmapped
    values stay lower-cased."""
    return df.withColumnRenamed(source, target).withColumn(
        target, map_values(F.lower(F.col(target)), aliases))


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Drop rows with any NULL value, or NaN in a floating-point column; duplicates stay."""
    fractional = {f.name for f in df.schema.fields
                  if f.dataType.simpleString() in ("double", "float")}
    keep = None
    for c in df.columns:
        cond = F.col(c).isNotNull()
        if c in fractional:
            cond = cond & ~F.isnan(F.col(c))
        keep = cond if keep is None else keep & cond
    return df.where(keep)


def prepare_listings(raw: DataFrame) -> DataFrame:
    """Trim text, canonicalise brand names and drop incomplete rows; order of columns
    and numbers are unchanged.

    Cleaning turns no value into NULL, so incomplete rows go first and each text is cleaned once.
    """
    return canonicalize_values(clean_whitespace(drop_incomplete(raw)))


def parse_integers(df: DataFrame, columns: Sequence[str], lenient: bool = False) -> DataFrame:
    """Parse text columns into integers after trimming.

    Strict mode uses an ANSI cast, so a malformed value fails the job.  Lenient mode
    turns malformed text into NULL and adds ``<column>_malformed`` flags so callers can
    count what was lost.
    """
    out = df
    for c in columns:
        text = strip_ws(F.col(c).cast("string"))
        if lenient:
            parsed = text.try_cast("int")
            out = out.withColumns({c: parsed,
                                   f"{c}_malformed": text.isNotNull() & parsed.isNull()})
        else:
            out = out.withColumn(c, text.cast("int"))
    return out


def malformed_counts(parsed: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows per column whose text could not be parsed (after lenient parsing)."""
    one = parsed.agg(*[F.count_if(f"{c}_malformed").alias(c) for c in columns])
    pairs = ", ".join(f"'{c}', {c}" for c in columns)
    return one.selectExpr(f"stack({len(columns)}, {pairs}) as (column_name, malformed)")
