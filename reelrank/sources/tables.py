"""Declared schemas of the raw tables and a reader that applies them.

Reading with a declared schema (never inference) keeps every job's types
fixed whatever the files contain, and lets the Parquet scan prune columns
and push filters down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RAW_SCHEMAS: dict[str, T.StructType] = {
    "movies": T.StructType([
        T.StructField("movie_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("genres", T.StringType()),
    ]),
    "links": T.StructType([
        T.StructField("movie_id", T.LongType()),
        T.StructField("imdb_id", T.LongType()),
        T.StructField("tmdb_id", T.LongType()),
    ]),
    "ratings": T.StructType([
        T.StructField("user_id", T.LongType()),
        T.StructField("movie_id", T.LongType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("rated_at", T.LongType()),
    ]),
    "movie_details": T.StructType([
        T.StructField("tmdb_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("payload", T.StringType()),
    ]),
    "movie_credits": T.StructType([
        T.StructField("tmdb_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("payload", T.StringType()),
    ]),
    "sentence_vectors": T.StructType([
        T.StructField("movie_id", T.LongType()),
        T.StructField("encoded_at", T.TimestampType()),
        T.StructField("vector", T.ArrayType(T.FloatType())),
    ]),
    "token_vectors": T.StructType([
        T.StructField("movie_id", T.LongType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("vector", T.ArrayType(T.FloatType())),
    ]),
    "pair_requests": T.StructType([
        T.StructField("request_id", T.LongType()),
        T.StructField("person", T.IntegerType()),
        T.StructField("liked", T.ArrayType(T.StringType())),
        T.StructField("disliked", T.ArrayType(T.StringType())),
        T.StructField("made_at", T.TimestampType()),
    ]),
    "genre_synonyms": T.StructType([
        T.StructField("raw_name", T.StringType()),
        T.StructField("genre", T.StringType()),
    ]),
    "stop_words": T.StructType([
        T.StructField("word", T.StringType()),
    ]),
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one raw table from ``tables_dir`` with its declared schema."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(table_path(tables_dir, name))


class Tables:
    """Lazy access to the raw tables of one folder: ``Tables(spark, dir).ratings``."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in RAW_SCHEMAS:
            return read_table(self.spark, self.tables_dir, name)
        raise AttributeError(name)
