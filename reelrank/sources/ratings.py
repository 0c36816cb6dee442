"""The raw rating log to one clean rating per (user, movie)."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def valid_rating(rating: Column, lo: float = 0.5, hi: float = 5.0, step: float = 0.5) -> Column:
    """Rating inside [lo, hi] on the ``step`` grid."""
    steps = rating / F.lit(step)
    return (rating >= lo) & (rating <= hi) & (steps == F.floor(steps))


def utc_day(epoch_seconds: Column) -> Column:
    """UTC calendar day of epoch seconds, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(epoch_seconds / F.lit(86400)).cast("int"))


@dataclass
class IngestedRatings:
    ratings: DataFrame
    quarantined: DataFrame


def is_clean() -> Column:
    """Whether a raw row has all its keys and a valid rating; never null."""
    return F.coalesce(valid_rating(F.col("rating")) & F.col("user_id").isNotNull()
                      & F.col("movie_id").isNotNull() & F.col("rated_at").isNotNull(), F.lit(False))


def best_per_pair(raw: DataFrame) -> DataFrame:
    """Per (user, movie): ``_best``, its latest then highest valid rating, and ``n_rows``, all its raw rows.

    ``_best`` is null if no row is valid. A single aggregation: partial
    results combine map-side, so a hot movie or user never lands whole in
    one task.
    """
    return (raw.where("user_id is not null and movie_id is not null")
            .groupBy("user_id", "movie_id")
            .agg(F.max(F.when(is_clean(), F.struct("rated_at", "rating"))).alias("_best"),
                 F.count("*").alias("n_rows")))


def finish_ratings(best: DataFrame) -> DataFrame:
    """Final columns from the per-pair winner struct ``_best`` and ``n_rows``."""
    return best.where("_best is not null").select(
        "user_id", "movie_id",
        F.col("_best.rating").alias("rating"),
        F.timestamp_seconds(F.col("_best.rated_at")).alias("rated_ts"),
        utc_day(F.col("_best.rated_at")).alias("rated_day"),
        F.col("n_rows").cast("long").alias("n_rows"))


def ingest_ratings(raw: DataFrame) -> IngestedRatings:
    """Quarantine out-of-range ratings and resolve the rest to one row per pair."""
    return IngestedRatings(finish_ratings(best_per_pair(raw)), raw.where(~is_clean()))
