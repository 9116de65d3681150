"""Connected components of a link table, and the same on one task's arrays.

``connected_components`` alternates the large-star and small-star steps: every node's
neighbours are re-linked to the smallest node it sees, until the links form stars.  Both
steps are a minimum per node (combined before the shuffle) and an equi-join, so a node with
very many links is never gathered into one group.  Links are checkpointed between rounds.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.session import ensure_checkpoint_dir


def _star(links: DataFrame) -> DataFrame:
    """Links (a, b) joined to the smallest node linked with ``a``, as column ``m``."""
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    return links.join(least, "a").withColumn("m", F.least("a", "m"))


def _stamp(links: DataFrame) -> tuple:
    row = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
    return row[0], row[1]


def connected_components(links: DataFrame) -> DataFrame:
    """``node``, ``component`` (the smallest node reachable) for every node of ``links``.

    ``links`` holds two columns ``a`` and ``b`` of one ordered type; direction and repeated
    links do not matter, and rows with a null end are ignored.  An empty table gives an
    empty result.
    """
    ensure_checkpoint_dir(links.sparkSession)
    links = (links.where(F.col("a") != F.col("b"))
             .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .distinct().checkpoint())
    before = _stamp(links)
    while before[0]:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        links = (_star(both).where(F.col("b") > F.col("a"))
                 .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        starred = _star(links)
        links = (starred.select("a", F.col("m").alias("b"))
                 .union(starred.select(F.col("b").alias("a"), F.col("m").alias("b")))
                 .where(F.col("a") != F.col("b")).distinct().checkpoint())
        after = _stamp(links)
        if after == before:
            break
        before = after
    return (links.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .union(links.select(F.col("b").alias("node"), F.col("b").alias("component")))
            .distinct())


def local_labels(n: int, a: np.ndarray, b: np.ndarray, labels: np.ndarray | None = None) -> np.ndarray:
    """The smallest position reachable from each of ``n`` positions over links ``a``-``b``.

    Passing earlier ``labels`` adds links to them, so links can be merged in pieces and
    never have to be held together.
    """
    labels = np.arange(n) if labels is None else labels.copy()
    while True:
        la, lb = labels[a], labels[b]
        apart = la != lb
        if not apart.any():
            return labels
        la, lb = la[apart], lb[apart]
        low = np.minimum(la, lb)
        np.minimum.at(labels, la, low)
        np.minimum.at(labels, lb, low)
        while True:
            jumped = labels[labels]
            if (jumped == labels).all():
                break
            labels = jumped
