"""The streaming rating ingest equals the batch ingest whatever the file order and restarts."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from reelrank.sources.ratings import ingest_ratings
from reelrank.sources.tables import read_table
from reelrank.streaming.ratings_ingest import (read_clean_ratings, start_rating_ingest,
                                               write_batch)


def _rows(df):
    return sorted(tuple(r) for r in df.select("user_id", "movie_id", "rating", "rated_ts",
                                               "rated_day", "n_rows").collect())


def _chunks(spark, tables_dir, folder, parts=4):
    raw = read_table(spark, tables_dir, "ratings")
    # spread the rows over files in an order unrelated to time or key
    keyed = raw.withColumn("_chunk", F.pmod(F.xxhash64("user_id", "movie_id", "rated_at",
                                                        "rating"), F.lit(parts)))
    for c in range(parts):
        keyed.where(F.col("_chunk") == c).drop("_chunk").coalesce(1) \
            .write.mode("overwrite").parquet(os.path.join(folder, f"part{c}"))
    return raw


def test_stream_equals_batch_across_restarts(spark, tiny):
    work = tempfile.mkdtemp(prefix="ingest-")
    staged, source = os.path.join(work, "staged"), os.path.join(work, "source")
    raw = _chunks(spark, tiny, staged)
    os.makedirs(source)
    table, ckpt = os.path.join(work, "table"), os.path.join(work, "ckpt")
    files = sorted(os.path.join(dp, f) for dp, _, fs in os.walk(staged) for f in fs
                   if f.endswith(".parquet"))
    # first run sees half of the files, a restart sees the rest
    for i, f in enumerate(files[:2]):
        os.link(f, os.path.join(source, f"r{i}.parquet"))
    start_rating_ingest(spark, source, table, ckpt, files_per_batch=1).awaitTermination()
    for i, f in enumerate(files[2:], start=2):
        os.link(f, os.path.join(source, f"r{i}.parquet"))
    start_rating_ingest(spark, source, table, ckpt, files_per_batch=1).awaitTermination()
    assert _rows(read_clean_ratings(spark, table)) == _rows(ingest_ratings(raw).ratings)


def test_replayed_batch_does_not_duplicate(spark, tiny):
    table = tempfile.mkdtemp(prefix="ingest-")
    raw = read_table(spark, tiny, "ratings")
    write_batch(raw, 0, table)
    write_batch(raw, 0, table)
    assert _rows(read_clean_ratings(spark, table)) == _rows(ingest_ratings(raw).ratings)
