"""Mixing sources to target weights with weighted sampling inside each source.

Each source gets a word budget from its mixing weight.  A source is first taken whole as many
times as its budget allows; what is left is filled by Efraimidis-Spirakis sampling: every
document draws an exponential key whose rate is its quality weight, and documents are taken in
key order while their running word count stays within the budget.  The gap that is left is
filled by the one document of the next few whose size comes nearest to it.

The running count is never built in one sorted pass over a source.  Documents fall into key
ranges of about ``RANGE_ROWS`` rows, ranges are summed and accumulated per source, and only
the inside of a range is sorted, so a source that holds a third of all rows is spread like
many small ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
RANGE_ROWS = 2_000
LEAST_WEIGHT = 0.25


def word_count(text: Column) -> Column:
    """Number of words in the text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def plain_text_weight(text: Column) -> Column:
    """Quality weight from 0.25 to 1: one less four times the share of mark-up symbols."""
    symbols = F.regexp_count(text, F.lit(r"[#*$%&|<>!]"))
    share = symbols / F.greatest(F.length(text), F.lit(1))
    return F.coalesce(F.greatest(F.lit(LEAST_WEIGHT), 1 - 4 * share), F.lit(LEAST_WEIGHT))


def source_targets(sizes: DataFrame, weights: Sequence[float], max_epochs: int) -> DataFrame:
    """Word budget of each source, as column ``target``.

    ``sizes`` has one row per source: ``source``, ``source_size``.  Sources in code point
    order, null last, take ``weights`` in turn and share the total of all sizes.  No target
    exceeds ``max_epochs`` times its source's size; what that leaves over is shared by weight
    among the rest.  The level at which all targets fit is found in one pass over the sources
    sorted by how soon they fill up.
    """
    everything = Window.partitionBy()
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    filling = Window.orderBy("fills_at", F.col("source").asc_nulls_last())
    level = ((F.sum("source_size").over(everything)
              - F.coalesce(F.sum("most").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
             / F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing)))
    return (sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                                                    (turn + 1).cast("int")))
            .withColumn("most", F.col("source_size") * F.lit(float(max_epochs)))
            .withColumn("fills_at", F.col("most") / F.col("weight"))
            .withColumn("level", level)
            .withColumn("level", F.max(F.when(F.col("fills_at") >= F.col("level"), F.col("level")))
                        .over(everything))
            .withColumn("target", F.least("most", F.coalesce(F.col("level") * F.col("weight"), F.col("most"))))
            .drop("weight", "most", "fills_at", "level"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), max_epochs: int = 3,
                quality: Column | None = None, seed: int = 0) -> DataFrame:
    """How often each row of ``docs`` enters the mix.

    Returns ``row`` (a struct of all columns of ``docs``), ``size`` (words), ``source_size``,
    ``target`` (word budget of its source), ``copies`` and ``taken`` (size times copies).

    ``quality`` is a positive weight per row; its default is ``plain_text_weight``.  Keys come
    from a hash of id, text and seed, so reruns agree whatever the partitioning.  Null texts
    have no words; a null source is a source of its own; repeated rows are separate rows, each
    with the same key.
    """
    quality = plain_text_weight(F.col("text")) if quality is None else quality
    draw = F.xxhash64(F.lit(seed), "doc_id", "text")
    uniform = (F.shiftrightunsigned(draw, 11).cast("double") + 0.5) / F.lit(float(1 << 53))
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col("source").alias("__source"),
        word_count(F.col("text")).alias("size"), (-F.log(uniform) / quality).alias("__key"),
        draw.alias("__draw"))
    sizes = docs.groupBy("source").agg(F.sum(word_count(F.col("text"))).alias("source_size"),
                                       F.count(F.lit(1)).alias("__rows"))
    sources = source_targets(sizes, weights, max_epochs)
    full = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    sources = (sources.withColumn("__full", full.cast("int"))
               .withColumn("__budget", F.col("target") - F.col("__full") * F.col("source_size"))
               .withColumn("__ranges", F.ceil(F.col("__rows") / F.lit(RANGE_ROWS))))
    # For rate-one keys 1 - exp(-key) is uniform, which makes the ranges about equal.
    key_range = F.floor((1 - F.exp(-F.col("__key"))) * F.col("__ranges")).cast("long")
    drawn = (rows.join(sources, F.col("__source").eqNullSafe(F.col("source"))).drop("source")
             .withColumn("__range", key_range))
    sums = drawn.groupBy("__source", "__range").agg(F.sum("size").alias("__sum"))
    earlier = Window.partitionBy("__source").orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select(F.col("__source").alias("__s"), F.col("__range").alias("__r"),
                       "__sum", F.coalesce(F.sum("__sum").over(earlier), F.lit(0)).alias("__before"))
    inside = (Window.partitionBy("__source", "__range").orderBy("__key", "__draw", "size")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    placed = (drawn.withColumn("__upto", F.sum("size").over(inside))
              .join(sums, F.col("__source").eqNullSafe(F.col("__s")) & (F.col("__range") == F.col("__r"))))
    upto, budget = F.col("__before") + F.col("__upto"), F.col("__budget")
    fits = upto <= budget
    together = Window.partitionBy("__source", "__range")
    gap = budget - F.coalesce(F.max(F.when(fits, upto)).over(together), F.col("__before"))
    # The range in which the budget runs out gives one more document: the one that fills the gap best.
    runs_out = (F.col("__before") <= budget) & (F.col("__before") + F.col("__sum") > budget)
    placed = (placed.withColumn("__fits", fits)
              .withColumn("__miss", F.when(runs_out & ~fits, F.abs(gap - F.col("size"))))
              .withColumn("__gap", gap))
    best = F.row_number().over(together.orderBy(F.col("__miss").asc_nulls_last(), "__key", "__draw"))
    filler = F.coalesce((F.col("__miss") < F.col("__gap")) & (best == 1), F.lit(False))
    copies = F.col("__full") + F.when(F.col("__fits") | filler, 1).otherwise(0)
    return (placed.withColumn("copies", copies)
            .select("row", "size", "source_size", "target", "copies",
                    (F.col("size") * F.col("copies")).alias("taken")))


def apply_mix(docs: DataFrame, **options) -> DataFrame:
    """``docs`` as mixed: each row as often as the mix takes it, all columns kept."""
    mixed = mix_sources(docs, **options).where(F.col("copies") > 0)
    return (mixed.withColumn("__copy", F.explode(F.sequence(F.lit(1), "copies")))
            .select("row.*"))
