"""The rating log as a Structured Streaming job with an idempotent upsert.

New rating files in a source folder are read as a stream. Each micro-batch
is reduced to one partial row per (user, movie) -- the latest (rated_at,
rating) and the row count -- and written to its own folder named by the
batch id, replacing any earlier attempt of the same batch. The clean table
is the merge of all partials: the latest (rated_at, rating) wins and the
counts add up. Both steps are associative and commutative, so any file
order and any batch split give the same table; the streaming checkpoint
records which files each batch read, so a restart replays an unfinished
batch into the same folder and neither loses nor duplicates rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelrank.functions.scalars import attach_scalars
from reelrank.sources.ratings import best_per_pair, finish_ratings, is_clean
from reelrank.sources.tables import RAW_SCHEMAS

PARTIALS = "partials"
QUARANTINE = "quarantine"
STATUS = "status"


def write_batch(batch: DataFrame, batch_id: int, table_dir: str) -> None:
    """Write one micro-batch's partials, quarantined rows and row counts under its batch id."""
    base = table_dir.rstrip("/")
    best_per_pair(batch).write.mode("overwrite").parquet(f"{base}/{PARTIALS}/batch={batch_id}")
    batch.where(~is_clean()).write.mode("overwrite").parquet(f"{base}/{QUARANTINE}/batch={batch_id}")
    counts = batch.agg(F.count("*").alias("rows_read"), F.count_if(~is_clean()).alias("quarantined"),
                       F.count_if(is_clean()).alias("merged"))
    counts.write.mode("overwrite").parquet(f"{base}/{STATUS}/batch={batch_id}")


def start_rating_ingest(spark: SparkSession, source_dir: str, table_dir: str,
                        checkpoint_dir: str, files_per_batch: int | None = None,
                        available_now: bool = True) -> StreamingQuery:
    """Start the stream from ``source_dir`` into ``table_dir``.

    With ``available_now`` the query processes every file present and
    stops; otherwise it keeps watching the folder.
    """
    reader = spark.readStream.schema(RAW_SCHEMAS["ratings"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.parquet(source_dir)
    writer = (stream.writeStream
              .foreachBatch(lambda df, batch_id: write_batch(df, batch_id, table_dir))
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else \
        writer.trigger(processingTime="1 minute")
    return writer.start()


def read_clean_ratings(spark: SparkSession, table_dir: str) -> DataFrame:
    """The clean rating table: the merge of every batch's partials."""
    partials = spark.read.parquet(f"{table_dir.rstrip('/')}/{PARTIALS}")
    merged = (partials.groupBy("user_id", "movie_id")
              .agg(F.max("_best").alias("_best"), F.sum("n_rows").alias("n_rows")))
    return finish_ratings(merged)


def ingest_status(spark: SparkSession, table_dir: str) -> DataFrame:
    """One row: rows read, quarantined and merged over all micro-batches, and the clean table's size."""
    batches = spark.read.parquet(f"{table_dir.rstrip('/')}/{STATUS}")
    totals = batches.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("rows_read", "quarantined", "merged")])
    return attach_scalars(totals, read_clean_ratings(spark, table_dir).agg(F.count("*").alias("clean_rows")))


def compact(spark: SparkSession, table_dir: str, out_dir: str) -> DataFrame:
    """Write the merged clean table to ``out_dir`` (one row per pair) and return it."""
    merged = read_clean_ratings(spark, table_dir)
    merged.write.mode("overwrite").parquet(out_dir)
    return spark.read.parquet(out_dir)
