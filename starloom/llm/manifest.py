"""A Merkle manifest of a dataset: proof for every row that it is, or is no longer, as recorded.

Every row has a leaf digest.  The leaves of a group, in order, are digested eight at a time
until one digest remains, and the groups' digests likewise give the root.  The manifest is
content-addressed: it stores which children each digest was made from, one table per level.

A row is proved from the root.  Its place in the order, written in base eight, names the child
to take at each level; the children not taken are its siblings.  Requests for many rows share
the way down: each digest is opened once, and only if a requested row lies below it.  Read from
the leaf upwards, the siblings suffice to compute the root anew from the row alone.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.joins import small_side
from starloom.operators.keys import dense_key, dense_key_parallel
from starloom.session import workspace_dir

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
BITS = 3  # a run has 2 ** 3 = 8 digests


def digest(parts: Column) -> Column:
    """Lowercase hexadecimal SHA-256 of an array of strings, concatenated."""
    return F.sha2(F.array_join(parts, ""), 256)


def leaf_digest(fields: Sequence[Column]) -> Column:
    """Digest of a row: each field as its UTF-8 length, a colon and its value, or ``-`` for null."""
    written = [F.coalesce(F.concat(F.octet_length(f).cast("string"), F.lit(":"), f), F.lit("-"))
               for f in (f.cast("string") for f in fields)]
    return F.sha2(F.concat(*written), 256)


def _write_levels(nodes: DataFrame, most: int, folder: str) -> int:
    """Digest runs of nodes (``tree``, ``rank``, ``n`` nodes in the tree, ``digest``) until every
    tree has one, and write each level's records; returns the number of levels."""
    spark, level = nodes.sparkSession, 0
    while most > 1:
        level, most = level + 1, (most + (1 << BITS) - 1) >> BITS
        runs = (nodes.where("n > 1").groupBy("tree", F.shiftright("rank", BITS).alias("run"))
                .agg(F.sort_array(F.collect_list(F.struct("rank", "digest")))["digest"].alias("children"),
                     F.shiftright(F.first("n") + (1 << BITS) - 1, BITS).alias("n")))
        runs.select("tree", F.col("run").alias("rank"), "n", digest(F.col("children")).alias("digest"),
                    "children").write.parquet(f"{folder}/level={level}")
        nodes = spark.read.parquet(f"{folder}/level={level}")
    return level


def _tops(leaves: DataFrame, levels: int, folder: str) -> DataFrame:
    """The last digest of every tree and the number of levels below it."""
    tops = leaves.where("n = 1").select("tree", "digest", F.lit(0).alias("depth"))
    if levels:
        above = leaves.sparkSession.read.parquet(folder).where("n = 1")
        tops = tops.unionByName(above.select("tree", "digest", F.col("level").alias("depth")))
    return tops


def _siblings(children: Column, chosen: Column) -> Column:
    """The digests left and right of the chosen one, each side concatenated."""
    return F.struct(F.array_join(F.slice(children, 1, chosen), "").alias("left"),
                    F.array_join(F.slice(children, chosen + 2, 1 << BITS), "").alias("right"))


def _descend(tops: DataFrame, levels: int, folder: str, requests: DataFrame) -> DataFrame:
    """``requests`` (``tree``, ``rank``) with ``path``: the siblings from the leaf up to the root.

    ``tops`` holds where each tree is entered (``tree``, ``digest``, ``depth``, ``path`` above it).
    """
    spark, wanted = requests.sparkSession, [requests.select("tree", "rank")]
    for _ in range(levels):
        wanted.append(wanted[-1].select("tree", F.shiftright("rank", BITS).alias("rank")).distinct())
    entered = tops.where("depth > 0").select("tree", "depth", F.lit(0).cast("long").alias("run"), "digest", "path")
    opened = None
    for level in range(levels, 0, -1):
        here = entered.where(F.col("depth") == level).drop("depth")
        if opened is not None:
            chosen = F.transform("children", lambda d, i: F.struct(
                (F.shiftleft("run", BITS) + i).alias("run"), d.alias("digest"),
                F.concat(F.array(_siblings(F.col("children"), i)), F.col("path")).alias("path")))
            below = opened.select("tree", F.inline(chosen))
            asked = [below["tree"].eqNullSafe(wanted[level]["tree"]), below["run"] == wanted[level]["rank"]]
            here = below.join(wanted[level], asked, "left_semi").unionByName(here)
        records = (spark.read.parquet(f"{folder}/level={level}")
                   .groupBy("digest").agg(F.first("children").alias("children")))  # equal digests, equal children
        opened = here.join(records, "digest").select("tree", "run", "children", "path")
    alone = tops.where("depth = 0").select("tree", F.lit(0).cast("long").alias("run"),
                                           F.lit(None).cast("array<string>").alias("children"), "path")
    runs = (alone if opened is None else opened.unionByName(alone)).withColumnRenamed("tree", "_tree")
    place = F.col("rank").bitwiseAND((1 << BITS) - 1).cast("int")
    own = F.when(F.col("children").isNull(), F.col("path")).otherwise(
        F.concat(F.array(_siblings(F.col("children"), place)), F.col("path")))
    return (requests.join(runs, [requests["tree"].eqNullSafe(runs["_tree"]), F.shiftright("rank", BITS) == F.col("run")])
            .withColumn("path", own).drop("_tree", "run", "children"))


def fold(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and its siblings."""
    return F.aggregate(path, leaf, lambda d, s: F.sha2(F.concat(s["left"], d, s["right"]), 256))


def verify_rows(docs: DataFrame, found: Mapping[str, str] | None = None, fields: Sequence[str] = FIELDS,
                group: str = "lang", order: str = "doc_id") -> DataFrame:
    """Record ``docs`` in a manifest and prove every row against its root.

    ``found`` names, for a field, the column with the value found later; the row is verified
    with it, while the manifest and the siblings come from the recorded values.  Returns a row
    per row: ``order``, ``leaf``, ``subroot`` (its group's digest), ``root``, ``proof_sha256``
    (digest of all siblings), ``folded_root`` (from the row as found) and ``verified``.

    Leaves are ordered by ``order``, equal ones by their digest; a null comes first, among rows
    and among groups.  Repeated rows are leaves of their own.  An empty table gives no rows.
    """
    spark, found = docs.sparkSession, found or {}
    folder = f"{workspace_dir(spark)}/manifest-{uuid.uuid4().hex}"
    # Texts are read and digested once; all later steps see digests only.
    docs.select(F.col(order).alias("id"), F.col(group).cast("string").alias("tree"),
                leaf_digest([F.col(f) for f in fields]).alias("digest"),
                leaf_digest([F.col(found.get(f, f)) for f in fields]).alias("now")).write.parquet(f"{folder}/rows")
    numbered = dense_key_parallel(spark.read.parquet(f"{folder}/rows"), ["tree", "id", "digest", "now"], "number")
    sizes = numbered.groupBy("tree").agg(F.min("number").alias("first"), F.count(F.lit(1)).alias("n"))
    sizes.write.parquet(f"{folder}/groups")
    sizes = spark.read.parquet(f"{folder}/groups").withColumnRenamed("tree", "_tree")
    groups, most = sizes.agg(F.count(F.lit(1)), F.max("n")).first()
    if not groups:
        return docs.limit(0).select(order, *[F.lit("").alias(c) for c in (
            "leaf", "subroot", "root", "proof_sha256", "folded_root")], F.lit(True).alias("verified"))
    (numbered.join(small_side(sizes, rows=groups), F.col("tree").eqNullSafe(F.col("_tree")))
     .select("id", "tree", (F.col("number") - F.col("first")).alias("rank"), "n", "digest", "now")
     .write.parquet(f"{folder}/leaves"))
    leaves = spark.read.parquet(f"{folder}/leaves")
    levels = _write_levels(leaves, most, f"{folder}/nodes")

    subroots = _tops(leaves, levels, f"{folder}/nodes")
    ordered = dense_key(subroots, ["tree"], "number").select(
        F.lit("").alias("tree"), (F.col("number") - 1).alias("rank"), F.lit(groups).alias("n"), "digest",
        F.col("tree").alias("name"), "depth").checkpoint()
    upper = _write_levels(ordered, groups, f"{folder}/groups_above")
    top = _tops(ordered, upper, f"{folder}/groups_above").first()
    nothing = F.array().cast("array<struct<left: string, right: string>>")
    root = spark.createDataFrame([("", top["digest"], top["depth"])], "tree string, digest string, depth int")
    entries = _descend(root.withColumn("path", nothing), upper, f"{folder}/groups_above", ordered).select(
        F.col("name").alias("tree"), "digest", "depth", "path").checkpoint()

    proved = _descend(entries, levels, f"{folder}/nodes", leaves)
    tops = small_side(entries.select(F.col("tree").alias("_tree"), F.col("digest").alias("subroot")), rows=groups)
    siblings = F.flatten(F.transform("path", lambda s: F.array(s["left"], s["right"])))
    return (proved.join(tops, F.col("tree").eqNullSafe(F.col("_tree")))
            .select(F.col("id").alias(order), F.col("digest").alias("leaf"), "subroot", F.lit(top["digest"]).alias("root"),
                    digest(siblings).alias("proof_sha256"), fold(F.col("now"), F.col("path")).alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))
