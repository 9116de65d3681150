"""Comma-separated text: reading with a declared or inferred schema, and writing with a
header and no index column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

# Writer options that keep text exactly: no trimming of values, quotes where needed.
_EXACT_TEXT = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
               "escapeQuotes": "true", "encoding": "UTF-8"}


# Stands for a missing field while reading; unlike the default it differs from empty text.
_NO_TEXT = "\u0001"


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> str:
    """Write ``df`` as header-first comma-separated text; values holding commas, quotes
    or line breaks are quoted, and no value is trimmed."""
    df.write.mode(mode).options(header="true", **_EXACT_TEXT).csv(path)
    return path


def read_csv(spark: SparkSession, path: str, schema: StructType | None = None,
             null_tokens: Sequence[str] = (), multiline: bool = True) -> DataFrame:
    """Read header-first comma-separated text.

    With ``schema`` the columns get their declared types (no inference pass over the
    data); without it types are inferred, which costs an extra read.  ``null_tokens``
    lists text read as NULL in columns of any type.  An empty field is NULL, a quoted
    empty field is empty text.  ``multiline`` allows quoted line breaks, at the price of
    reading each file in one task.
    """
    reader = spark.read.options(header="true", nullValue=_NO_TEXT, emptyValue="", multiLine=str(multiline).lower(),
                                ignoreLeadingWhiteSpace="false",
                                ignoreTrailingWhiteSpace="false", mode="FAILFAST")
    if schema is not None and null_tokens:
        # Tokens must go before numbers are parsed.
        text = reader.schema(StructType([StructField(f.name, StringType()) for f in schema])).csv(path)
        return text.select(*[F.when(~F.col(f"`{f.name}`").isin(*null_tokens), F.col(f"`{f.name}`"))
                             .cast(f.dataType).alias(f.name) for f in schema])
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", "true")
    df = reader.csv(path)
    for token in null_tokens:
        df = df.replace(token, None)
    return df
