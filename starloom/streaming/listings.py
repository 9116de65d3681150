"""Streaming ingest of the raw listing feed and a running market share over it.

Both read the feed with Structured Streaming's file source and keep their progress in a
checkpoint folder, so a stopped query resumes where it stopped.  Sinks are idempotent per
micro-batch: each batch writes its own folder, overwritten if the batch is replayed after
a failure, so a replay never duplicates rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.operators import clean
from starloom.sources import store
from starloom.sources.tables import declared_schema


# Setting: bytes of input files that one micro-batch takes at most (one file at least).
BATCH_BYTES_CONF = "starloom.stream.batch.bytes"
BATCH_BYTES_DEFAULT = str(4 << 30)


def read_table_stream(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """A source table as a stream with its declared schema.

    The table may be a folder of part files, or one or more files whose names begin with its
    own.  ``starloom.stream.batch.bytes`` bounds a micro-batch.
    """
    reader = (spark.readStream.schema(declared_schema(table))
              .option("maxBytesPerTrigger", spark.conf.get(BATCH_BYTES_CONF, BATCH_BYTES_DEFAULT)))
    folder = f"{source_dir}/{table}.parquet"
    if store.is_folder(spark, folder):
        return reader.parquet(folder)
    return reader.option("pathGlobFilter", f"{table}*.parquet").parquet(source_dir)


def _complete(df: DataFrame) -> F.Column:
    keep = None
    fractional = {f.name for f in df.schema.fields if f.dataType.simpleString() == "double"}
    for c in df.columns:
        cond = F.col(c).isNotNull()
        if c in fractional:
            cond = cond & ~F.isnan(F.col(c))
        keep = cond if keep is None else keep & cond
    return keep


def ingest_listings(spark: SparkSession, source_dir: str, target: str, checkpoint: str) -> None:
    """Clean each arriving row as the batch preparation does and append it to
    ``target/processed``; incomplete rows go to ``target/rejected``.  Runs until all
    available input is processed."""
    _append_cleaned(read_table_stream(spark, source_dir, "car_listings"), target, checkpoint)


def _append_cleaned(lines: DataFrame, target: str, checkpoint: str) -> None:
    """Clean the lines of a stream and write each batch's complete and incomplete ones apart."""
    cleaned = clean.canonicalize_values(clean.clean_whitespace(lines))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        keep = _complete(batch)
        tagged = batch.withColumn("_ok", F.coalesce(keep, F.lit(False))).cache()
        tagged.where("_ok").drop("_ok").write.mode("overwrite").parquet(
            f"{target}/processed/batch={batch_id}")
        tagged.where("NOT _ok").drop("_ok").write.mode("overwrite").parquet(
            f"{target}/rejected/batch={batch_id}")
        tagged.unpersist()

    query = (cleaned.writeStream.foreachBatch(write_batch)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def ingest_deliveries(spark: SparkSession, source_dir: str, deliveries: Sequence[str], target: str,
                      checkpoint: str) -> None:
    """Read successive deliveries of the raw feed as one stream, in the order given.

    Deliveries become visible to the stream one after another, as they would arrive, and its
    progress spans them all.  So every batch holds lines of one delivery, however many batches
    ``starloom.stream.batch.bytes`` cuts it into.  Cleaned lines are appended to
    ``target/processed`` and incomplete ones to ``target/rejected``, each with the number of its
    delivery and as often as it was delivered.
    """
    for number, last in enumerate(deliveries, start=1):
        seen = ",".join(deliveries[:number])
        lines = (spark.readStream.schema(declared_schema(last))
                 .option("maxBytesPerTrigger", spark.conf.get(BATCH_BYTES_CONF, BATCH_BYTES_DEFAULT))
                 .parquet(f"{source_dir}/{{{seen}}}.parquet"))
        names = [F.when(F.col("_metadata.file_path").contains(f"/{name}.parquet"), i)
                 for i, name in enumerate(deliveries, start=1)]
        _append_cleaned(lines.withColumn("delivery", F.coalesce(*names)), target, checkpoint)


def processed_listings(spark: SparkSession, target: str) -> DataFrame:
    """The processed listings appended so far (all batches)."""
    return spark.read.parquet(f"{target}/processed").drop("batch")


def running_market_share(spark: SparkSession, source_dir: str, target: str, checkpoint: str) -> None:
    """Keep per-manufacturer count, price sum, minimum and maximum over the cleaned stream.

    The aggregation state lives in the checkpoint; each micro-batch rewrites the complete
    result table, so readers always see whole, current figures.
    """
    cleaned = clean.prepare_listings(read_table_stream(spark, source_dir, "car_listings"))
    agg = cleaned.groupBy("manufacturer").agg(
        F.count(F.lit(1)).alias("car_count"), F.sum(F.col("price").cast("bigint")).alias("price_sum"),
        F.min("price").alias("min_price"), F.max("price").alias("max_price"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{target}/state")

    query = (agg.writeStream.outputMode("complete").foreachBatch(write_batch)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def market_share_result(spark: SparkSession, target: str) -> DataFrame:
    """The running figures as the market share report: shares are not rounded."""
    state = spark.read.parquet(f"{target}/state")
    total = F.sum("car_count").over(Window.partitionBy())
    return state.select("manufacturer", "car_count",
                        (F.col("price_sum") / F.col("car_count")).alias("avg_price"),
                        "min_price", "max_price",
                        (100 * F.col("car_count") / total).alias("market_share_pct"))
