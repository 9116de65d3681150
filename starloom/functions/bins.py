"""Binning expressions generated from a bin specification."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.domain import UNKNOWN, BinSpec


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def bin_label(c: str | Column, spec: BinSpec, otherwise: str = UNKNOWN) -> Column:
    """Half-open bins ``[edge_i, edge_i+1)``, the last open above.

    Values below the first edge, NULL and NaN get ``otherwise``.
    """
    col = _col(c)
    expr = None
    bounds = list(spec.edges[1:]) + [None]
    for lo, hi, label in zip(spec.edges, bounds, spec.labels):
        cond = col >= F.lit(lo)
        if hi is not None:
            cond = cond & (col < F.lit(hi))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    nan_guard = F.isnan(col) if _is_fractional(spec) else F.lit(False)
    return F.when(nan_guard, F.lit(otherwise)).otherwise(expr.otherwise(F.lit(otherwise)))


def bin_open_ended(c: str | Column, spec: BinSpec) -> Column:
    """Upper bounds only: anything below the second edge takes the first label, and
    everything not below the last inner edge (NULL and NaN included) takes the last."""
    col = _col(c)
    expr = None
    for hi, label in zip(spec.edges[1:], spec.labels[:-1]):
        cond = col < F.lit(hi)
        if _is_fractional(spec):
            cond = cond & ~F.isnan(col)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(spec.labels[-1]))


def band_closed_right(c: str | Column, bands) -> Column:
    """Bands closed on the right: ``value <= bound`` picks the first matching band; the
    band with bound None takes the rest, NULL included."""
    col = _col(c)
    expr = None
    for bound, label in bands:
        if bound is None:
            return expr.otherwise(F.lit(label))
        cond = col <= F.lit(bound)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def tier(c: str | Column, tiers, default: str) -> Column:
    """First tier whose exclusive lower bound the value exceeds, else ``default``."""
    col = _col(c)
    expr = None
    for bound, label in tiers:
        cond = col > F.lit(bound)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default))


def _is_fractional(spec: BinSpec) -> bool:
    return any(isinstance(e, float) for e in spec.edges)
