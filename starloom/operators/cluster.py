"""Grouping rows by distance in a few numeric measures (Lloyd's k-means).

Centres are a handful of numbers, so each round is one aggregation over the table with the
centres as literals.  The start is fixed, nothing is sampled, and centres are rounded after
every round, so the order in which tasks finish cannot change the grouping.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DIGITS = 12  # significant digits kept of means, deviations and centres
SAME_PLACE = 1e-18  # squared distance below which a row counts as lying on a centre


def _rounded(values: Sequence[float]) -> list[float]:
    return [float(f"{v:.{DIGITS}g}") for v in values]


def standardised(df: DataFrame, measures: Sequence[str], column: str = "z") -> DataFrame:
    """``df`` with an array of the measures, each less its mean and divided by its population
    deviation over all rows (0 for a constant measure)."""
    row = df.agg(*[f(c).cast("double") for c in measures for f in (F.avg, F.stddev_pop)]).first()
    stats = [_rounded([row[2 * i] or 0.0, row[2 * i + 1] or 0.0]) for i in range(len(measures))]
    return df.withColumn(column, F.array(*[
        (F.col(c) - mean) / deviation if deviation else F.lit(0.0) for c, (mean, deviation) in zip(measures, stats)]))


def _distance(z: str, centre: Sequence[float]) -> Column:
    """Squared distance of an array to a fixed point, as plain arithmetic that Spark compiles."""
    return sum(((F.col(z)[i] - c) * (F.col(z)[i] - c) for i, c in enumerate(centre)), F.lit(0.0))


def _nearest(z: str, centres: Sequence[Sequence[float]]) -> Column:
    """Distance (squared) to and number of the nearest centre; of equally near ones the first."""
    each = [F.struct(_distance(z, c).alias("d"), F.lit(i).alias("i")) for i, c in enumerate(centres)]
    return F.least(*each) if len(each) > 1 else each[0]


def _bands(points: DataFrame, z: str, k: int, measures: int) -> list[list[float]]:
    """The first centres: means of ``k`` bands of the first measure, about equal in rows.

    The cuts are exact quantiles of the measure in thousandths of its deviation, so there is a
    bounded number of values to count.
    """
    cuts = points.agg(F.percentile(F.round(F.col(z)[0], 3), F.array(*[F.lit(i / k) for i in range(1, k)]))
                      ).first()[0] if k > 1 else []
    band = sum(((F.col(z)[0] > c).cast("int") for c in cuts or []), F.lit(0))
    rows = points.groupBy(band.alias("band")).agg(*[F.avg(F.col(z)[i]) for i in range(measures)]).orderBy("band").collect()
    return [_rounded(r[1:]) for r in rows]


def k_means(points: DataFrame, k: int, measures: int, z: str = "z", moved_share: float = 0.005,
            rounds: int = 200) -> tuple[list[list[float]], list[list[float]]]:
    """Centres that settle the groups of ``points`` (an array of ``measures`` numbers in ``z``).

    Returns the centres that rows are assigned by and the means of the rows so assigned, in
    the same order.  Rounds end when at most ``moved_share`` of all rows lie nearer to the mean
    of another group, so assigning by the first and measuring from the second agree.  A group
    left without rows starts again at the row farthest from its centre; only a table with
    fewer than ``k`` different rows has fewer groups.
    """
    centres = _bands(points, z, k, measures)
    if not centres:
        return [], []
    before = None
    for _ in range(rounds):
        assigned = points.withColumn("own", _nearest(z, centres))
        moved = F.lit(1) if before is None else (F.col("own.i") != _nearest(z, before)["i"]).cast("int")
        groups = {r["i"]: r for r in assigned.groupBy("own.i").agg(
            F.count(F.lit(1)).alias("n"), F.sum(moved).alias("moved"), *[F.avg(F.col(z)[j]).alias(f"m{j}") for j in range(measures)]
        ).collect()}
        if before is not None and (sum(r["moved"] for r in groups.values())
                                   <= moved_share * sum(r["n"] for r in groups.values())):
            return before, centres
        means = [_rounded([groups[i][f"m{j}"] for j in range(measures)]) for i in sorted(groups)]
        if len(means) == k:
            before, centres = centres, means
            continue
        farthest = assigned.agg(F.max(F.struct("own.d", z)).alias("far")).first()["far"]
        if farthest["d"] <= SAME_PLACE:  # every row lies on its centre: no more rows differ
            return means, means
        # Rows equal to the new centre are all nearest to it, so it keeps them.
        before, centres = None, means + [list(farthest[z])]
    raise RuntimeError(f"groups still change after {rounds} rounds")


def assign(points: DataFrame, centres: Sequence[Sequence[float]], means: Sequence[Sequence[float]],
           z: str = "z") -> DataFrame:
    """``points`` with ``group`` (by nearest centre, from 0) and ``distance`` to the group's mean."""
    if not centres:  # no rows either
        return points.withColumns({"group": F.lit(0), "distance": F.lit(0.0)})
    to_means = F.array(*[_distance(z, m) for m in means])
    return (points.withColumn("group", _nearest(z, centres)["i"])
            .withColumn("distance", F.sqrt(F.element_at(to_means, F.col("group") + 1))))
