"""Helpers to run SQL statements in DuckDB and compare result sets with Spark's."""

from __future__ import annotations

import math
import os

import duckdb


def duck(source_dir: str, sql: str) -> list[tuple]:
    """Run ``sql`` in DuckDB with every Parquet table of ``source_dir`` as a view."""
    con = duckdb.connect()
    for name in os.listdir(source_dir):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{source_dir}/{name}')")
    con.execute("SET TimeZone = 'UTC'")
    return con.execute(sql).fetchall()


def _norm(v):
    """Floats (and decimals) as floats, NaN as a marker so it equals itself."""
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else v
    if hasattr(v, "__float__") and not isinstance(v, (int, bool)):
        return float(v)
    return v


def _sort_key(row):
    """Order rows by their values, floats rounded so tiny summation differences between
    the two engines do not reorder rows."""
    return tuple((x is None, f"{x:.4f}" if isinstance(x, float) else str(x)) for x in row)


def same_rows(spark_rows, duck_rows, ordered: bool = False) -> None:
    """Assert two result sets are equal as bags (or lists); floats to a relative 1e-9."""
    left = [tuple(_norm(v) for v in row) for row in spark_rows]
    right = [tuple(_norm(v) for v in row) for row in duck_rows]
    if not ordered:
        left, right = sorted(left, key=_sort_key), sorted(right, key=_sort_key)
    assert len(left) == len(right), (len(left), len(right))
    for a, b in zip(left, right):
        assert len(a) == len(b)
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9), (a, b)
            else:
                assert x == y, (a, b)
