"""Training-data jobs over a folder of source tables, each ``(spark, source_dir) -> DataFrame``.

Each job applies one operator to the whole of its table and reports the result by id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm import (classifier, html_pages, licenses, mixing, packing, periodic, quality_rules, repeats, secrets,
                          simhash, token_files, vectors)


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def remove_repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """What every document keeps once strings of 100 bytes that occur earlier are removed."""
    left = repeats.remove_repeats(_table(spark, source_dir, "documents"), length=100)
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def write_and_read_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Place, number and checksum of every document's token ids, read back from compressed files."""
    folder = token_files.new_folder(spark)
    token_files.write_token_files(_table(spark, source_dir, "documents"), folder)
    return token_files.read_token_files(spark, folder).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def profile_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Word and line measures of every document, and whether its profile suits its language."""
    return quality_rules.quality_verdicts(_table(spark, source_dir, "documents"))


def scan_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets found in every document: counts by kind, and all spans in code points."""
    found = _table(spark, source_dir, "documents").select("doc_id", secrets.secret_spans(F.col("text")).alias("s"))

    def count(kind: str):
        return F.size(F.filter("s", lambda x: x["kind"] == kind)).cast("long")

    def listed(spans):
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    plain = F.filter("s", lambda x: x["kind"] != "checked_token")
    return found.select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
        F.sha2(listed(plain), 256).alias("base_sha256"), listed(F.col("s")).alias("spans"))


def extract_articles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text of every web page."""
    found = html_pages.main_text(_table(spark, source_dir, "pages"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def link_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number of near-duplicate vectors (cosine 0.95 or more) and group of every vector."""
    linked = vectors.link_vectors(_table(spark, source_dir, "embeddings"), threshold=0.95)
    return linked.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def pack_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """The place of every document piece in training sequences of 2048 tokens."""
    return packing.pack_documents(_table(spark, source_dir, "documents"))


def mix_by_weight(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of every document a mix with source weights 5, 2, 1 takes."""
    mixed = mixing.mix_sources(_table(spark, source_dir, "documents"))
    return mixed.select("row.doc_id", "size", "source_size", "target", "taken")


def group_near_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    groups = simhash.simhash_groups(_table(spark, source_dir, "documents"), shingle_words=3, max_bits=2)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def score_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality score of every document by a network trained on the labels that are not held out."""
    docs = _table(spark, source_dir, "documents")
    network = classifier.fit_quality(docs, _table(spark, source_dir, "labels"))
    scored = docs.select("doc_id", classifier.held_out(F.col("doc_id")).alias("held_out"),
                         classifier.quality_score(F.col("text"), network).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def report_runs(docs: DataFrame) -> DataFrame:
    """Periodic runs of every document: their number, the one with most periods (of equals the
    first, then the one of the shortest period), and digests of all runs and of the collapsed text."""
    def more_periods(best, run):
        return F.when(best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"]), run).otherwise(best)

    none = F.lit(None).cast("struct<start: long, length: long, period: long>")
    written = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = periodic.collapse_runs(docs).withColumn("best", F.aggregate("runs", none, more_periods))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.*",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(written, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def scan_licenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licenses named in every document.  ``score`` is the largest share of a notice that one line
    holds, 1 where a phrase names a license, and 0 without either."""
    found = licenses.find_licenses(_table(spark, source_dir, "documents"))

    def listed(labels):
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    named, noticed = F.col("places.label"), F.col("lines.label")
    return found.select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
        F.array_min("places.start").alias("first_word"), F.array_max("places.start").alias("last_word"),
        listed(named).alias("base_labels"), listed(F.concat(named, noticed)).alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce(F.array_max("lines.share"), F.lit(0.0))).alias("score"))
