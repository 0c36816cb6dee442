"""Offline evaluation: score cutoff, folds, CV precision, precision at N and novelty.

Profiles are additive, so cross-validation never refits: one aggregation
gives every user's per-fold partial profile, the total is their sum, and
the training profile of fold f is the total minus fold f's part. Only
known (user, movie) pairs are scored for CV and precision at N; the
all-pairs steps (the cutoff and the top-n lists behind novelty) use the
tiled scorer.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.functions.hashing import hash_order
from reelrank.functions.quantiles import rank_within
from reelrank.operators.sparse import score_rated


def stratified_folds(prepared: DataFrame, k: int = 5, seed: int = 54,
                     min_count: int | None = None) -> DataFrame:
    """(user_id, movie_id, fold) for users with at least ``min_count`` (default k) rows.

    Each user's rows are ordered by a seeded hash and dealt round-robin
    from a seeded offset, so per-user fold sizes differ by at most one and
    the assignment does not depend on partitioning. Ranks within a user
    come from a range-partitioned numbering, so a very active user is not
    sorted in one task.
    """
    m = k if min_count is None else min_count
    counts = prepared.groupBy("user_id").agg(F.count("*").alias("_n")).where(F.col("_n") >= m)
    rows = (prepared.select("user_id", "movie_id")
            .join(counts.select("user_id"), "user_id", "left_semi")
            .withColumn("_h", hash_order(seed, "user_id", "movie_id")))
    rows = rank_within(rows, "user_id", [F.col("_h"), F.col("movie_id")], "_i")
    offset = F.pmod(hash_order(seed + 1, "user_id"), F.lit(k))
    return rows.select("user_id", "movie_id",
                       F.pmod(F.col("_i") - 1 + offset, F.lit(k)).cast("int").alias("fold"))


def given_k_split(prepared: DataFrame, k: int = 3, seed: int = 62) -> DataFrame:
    """(user_id, movie_id, train): k seeded-random rows per user are training rows."""
    rows = prepared.select("user_id", "movie_id").withColumn(
        "_h", hash_order(seed, "user_id", "movie_id"))
    ranked = rank_within(rows, "user_id", [F.col("_h"), F.col("movie_id")], "_i")
    return ranked.select("user_id", "movie_id", (F.col("_i") <= k).alias("train"))


def cv_precision(prepared: DataFrame, folds: DataFrame, vectors: DataFrame, cutoff: float,
                 scale: str = "ternary", similarity: str = "cosine", k: int = 5) -> DataFrame:
    """Per fold: hits (test rows scoring >= cutoff), good hits and their share.

    ``folds`` are numbered below ``k``. A final row with fold = -1 holds the
    mean and population deviation of the defined fold precisions, with the
    summed counts.
    """
    rated = prepared.join(folds, ["user_id", "movie_id"]).select(
        "user_id", "movie_id", "fold", F.col(scale).cast("double").alias("r"),
        F.col("binary").alias("good"), F.lit(False).alias("train"))
    return fold_precision(score_rated(rated, vectors, k, similarity).select(
        "fold", "good", F.round("cv_score", 9).alias("score")), cutoff)


def fold_precision(scored: DataFrame, cutoff: float) -> DataFrame:
    """The rows of :func:`cv_precision` from test rows (fold, good, score)."""
    hit = F.col("score") >= F.lit(round(float(cutoff), 9))
    per_fold = scored.groupBy("fold").agg(
        F.count_if(hit).alias("hits"), F.count_if(hit & (F.col("good") == 1)).alias("good"))
    per_fold = per_fold.select("fold", F.col("hits").cast("long"), F.col("good").cast("long"),
                               F.try_divide(F.col("good"), F.col("hits")).alias("precision"),
                               F.lit(None).cast("double").alias("sd"))
    summary = per_fold.agg(F.lit(-1).alias("fold"), F.sum("hits").cast("long").alias("hits"),
                           F.sum("good").cast("long").alias("good"),
                           F.avg("precision").alias("precision"),
                           F.stddev_pop("precision").alias("sd"))
    return per_fold.select(F.col("fold").cast("int"), "hits", "good", "precision", "sd") \
        .unionByName(summary.select(F.col("fold").cast("int"), "hits", "good", "precision", "sd"))


def eligible_users(prepared: DataFrame, split: DataFrame, n: int = 10) -> DataFrame:
    """Users with more than n good and more than n bad test rows."""
    test = prepared.join(split.where(~F.col("train")), ["user_id", "movie_id"])
    counts = test.groupBy("user_id").agg(F.count_if(F.col("binary") == 1).alias("good"),
                                         F.count_if(F.col("binary") == 0).alias("bad"))
    return counts.where((F.col("good") > n) & (F.col("bad") > n)).select(
        "user_id", F.col("good").cast("long"), F.col("bad").cast("long"))


def precision_at_n(prepared: DataFrame, split: DataFrame, vectors: DataFrame, n: int = 10,
                   scale: str = "ternary", similarity: str = "cosine") -> DataFrame:
    """One row: eligible users, ranked rows and the share of good rows in each top n.

    Profiles come from the training rows only; each eligible user's test
    movies are ranked by score (9 decimals) then movie_id.
    """
    rated = (prepared.join(split, ["user_id", "movie_id"])
             .join(eligible_users(prepared, split, n).select("user_id"), "user_id", "left_semi")
             .select("user_id", "movie_id", "binary", "train", F.lit(None).cast("int").alias("fold"),
                     F.col(scale).cast("double").alias("r")))
    return precision_of_ranked(score_rated(rated, vectors, 1, similarity).where(~F.col("train")).select(
        "user_id", "movie_id", "binary", F.round("split_score", 9).alias("score")), n)


def precision_of_ranked(scored: DataFrame, n: int) -> DataFrame:
    """The row of :func:`precision_at_n` from the eligible users' test rows (user_id, movie_id, binary, score)."""
    w = Window.partitionBy("user_id").orderBy(F.col("score").desc(), F.col("movie_id"))
    top = scored.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= n)
    return top.agg(F.countDistinct("user_id").cast("long").alias("users"),
                   F.count("*").cast("long").alias("rows"),
                   F.avg(F.col("binary").cast("double")).alias("precision"))


def novelty(recommendations: DataFrame, popularity: DataFrame) -> DataFrame:
    """One row: recommended pairs and minus their mean log2 popularity (missing adds 0)."""
    joined = recommendations.select("movie_id").join(
        popularity.select("movie_id", "log_pop"), "movie_id", "left")
    return joined.agg(F.count("*").cast("long").alias("pairs"),
                      F.try_divide(-F.sum(F.coalesce(F.col("log_pop"), F.lit(0.0))),
                                   F.count("*")).alias("novelty"))


@dataclass
class Metrics:
    cv_precision: float | None
    cv_sd: float | None
    precision_at_10: float | None
    novelty: float | None
