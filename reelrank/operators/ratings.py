"""Rating preparation: per-user standardised, binary and ternary scales.

Ratings lie on a half-star grid, so each user has at most ten distinct
values. All per-user statistics (count, mean, sample deviation, the
interpolated quantile and each value's cumulative count) are computed on
the per-(user, rating) histogram, which a partial aggregation builds
map-side. No step ever holds all rows of a user in one task, however
active the user; the rows join back to their histogram cell once.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.functions.hashing import hash_order
from reelrank.functions.quantiles import global_rank
from reelrank.functions.scalars import attach_scalars
from reelrank.session import materialise


@dataclass
class PreparedRatings:
    ratings: DataFrame      # user_id, movie_id, rating, z, threshold, binary, ternary
    removed: DataFrame      # rows removed by each filter


def ratings_after_release(ratings: DataFrame, items: DataFrame) -> DataFrame:
    """Ratings of catalog items dated on or after the item's release (UTC day).

    The item side is an id and a date per catalog movie, so it is sent whole
    to every machine and the ratings stay where they are.
    """
    rel = F.broadcast(items.select("movie_id", "release_date"))
    return (ratings.join(rel, "movie_id", "inner")
            .where(F.col("rated_day") >= F.col("release_date"))
            .drop("release_date"))


def rating_histogram_cells(ratings: DataFrame, q: float = 0.6) -> DataFrame:
    """Per (user, rating) cell: the user's n, mean, deviation, threshold and the cell's label.

    A value is good when its cumulative count ``le`` satisfies
    ``le - 1 >= q (n - 1)``: exactly the test ``z >= interpolated quantile``,
    decided with integers so ties at the threshold are never lost to
    rounding. ``threshold`` is the quantile in z units.
    """
    frac = Fraction(q).limit_denominator(10 ** 6)
    cells = ratings.groupBy("user_id", "rating").agg(F.count("*").alias("c"))
    per_user = Window.partitionBy("user_id")
    running = per_user.orderBy("rating").rowsBetween(Window.unboundedPreceding, 0)
    cells = (cells
             .withColumn("n", F.sum("c").over(per_user))
             .withColumn("le", F.sum("c").over(running))
             .withColumn("mean", F.sum(F.col("c") * F.col("rating")).over(per_user) / F.col("n"))
             .withColumn("distinct_values", F.count("*").over(per_user)))
    cells = cells.withColumn(
        "sd", F.sqrt(F.try_divide(
            F.sum(F.col("c") * F.pow(F.col("rating") - F.col("mean"), 2)).over(per_user),
            F.col("n") - 1)))
    h = F.lit(float(q)) * (F.col("n") - 1)
    lo_idx = F.floor(h)
    hi_idx = F.least(lo_idx + 1, F.col("n") - 1)
    # value at 0-based index k: the smallest rating whose cumulative count exceeds k
    cells = (cells
             .withColumn("x_lo", F.min(F.when(F.col("le") > lo_idx, F.col("rating"))).over(per_user))
             .withColumn("x_hi", F.min(F.when(F.col("le") > hi_idx, F.col("rating"))).over(per_user)))
    quant = F.col("x_lo") + (h - lo_idx) * (F.col("x_hi") - F.col("x_lo"))
    good = F.lit(frac.denominator) * (F.col("le") - 1) >= F.lit(frac.numerator) * (F.col("n") - 1)
    return cells.select(
        "user_id", "rating", "n", "mean", "sd", "distinct_values",
        F.try_divide(quant - F.col("mean"), F.col("sd")).alias("threshold"),
        F.when(good, 1).otherwise(0).cast("int").alias("binary"))


def prepare_ratings(clean: DataFrame, items: DataFrame, min_count: int = 3,
                    q: float = 0.6) -> PreparedRatings:
    """Standardise each kept user's ratings and label them good or bad.

    Steps: ratings of catalog items on or after release; users with at
    least ``min_count`` such rows; users whose ratings are not all equal.
    """
    # read twice, and far smaller than what it is made of
    dated = materialise(ratings_after_release(clean.select("user_id", "movie_id", "rating", "rated_day"),
                                              items).drop("rated_day"))
    cells = rating_histogram_cells(dated, q)
    kept = cells.where((F.col("n") >= min_count) & (F.col("distinct_values") > 1))
    joined = dated.join(kept, ["user_id", "rating"], "inner")
    out = joined.select(
        "user_id", "movie_id", "rating",
        F.try_divide(F.col("rating") - F.col("mean"), F.col("sd")).alias("z"),
        "threshold", "binary",
        F.when(F.col("binary") == 1, 1).otherwise(-1).cast("int").alias("ternary"))
    per_user = cells.groupBy("user_id").agg(F.first("n").alias("n"),
                                            F.first("distinct_values").alias("dv"))
    removed = per_user.agg(
        F.sum(F.when(F.col("n") < min_count, F.col("n")).otherwise(0)).alias("thin_users_rows"),
        F.sum(F.when((F.col("n") >= min_count) & (F.col("dv") == 1), F.col("n"))
              .otherwise(0)).alias("constant_users_rows"))
    return PreparedRatings(out, removed)


def sample_users(prepared: DataFrame, n: int = 10000, seed: int = 20) -> DataFrame:
    """Exactly min(n, users) distinct users, uniformly, fixed by ``seed``.

    Users are ordered by a seeded hash of their id; the first n form a
    uniform sample without replacement. ``orderBy().limit()`` runs as a
    distributed top-n, never a full sort.
    """
    users = prepared.select("user_id").distinct()
    return (users.withColumn("_h", hash_order(seed, "user_id"))
            .orderBy("_h", "user_id").limit(n).select("user_id"))


def attach_rating_counts(clean: DataFrame) -> DataFrame:
    """Each rating with its user's and its movie's rating counts.

    Counts come from aggregations joined back, not windows: a window on the
    movie key would put a blockbuster's rows in one task.
    """
    users = clean.groupBy("user_id").agg(F.count("*").alias("user_ratings"))
    movies = clean.groupBy("movie_id").agg(F.count("*").alias("movie_ratings"))
    return (clean.select("user_id", "movie_id", "rating")
            .join(users, "user_id").join(movies, "movie_id")
            .select("user_id", "movie_id", "rating", "user_ratings", "movie_ratings"))


def item_mean_rating(clean: DataFrame, movies: DataFrame) -> DataFrame:
    """Rating count and mean raw rating per listed movie."""
    return (clean.join(movies.select("movie_id").distinct(), "movie_id", "left_semi")
            .groupBy("movie_id").agg(F.count("*").alias("n"),
                                     F.avg("rating").alias("mean_rating")))


def item_log_popularity(clean: DataFrame) -> DataFrame:
    """log2(ratings of the movie / number of distinct rated movies)."""
    per_movie = clean.groupBy("movie_id").agg(F.count("*").alias("n"))
    m = per_movie.agg(F.count("*").alias("m"))
    # one-row scalar side
    return (attach_scalars(per_movie, m)
            .select("movie_id", "n", F.log2(F.col("n") / F.col("m")).alias("log_pop")))


def export_rating_matrix(prepared: DataFrame, scale: str, path: str | None = None,
                         width: int = 1000) -> DataFrame:
    """Wide movie-by-user table of one scale, blanks for unrated cells, for any number of users.

    Users are numbered by id and laid out in blocks of ``width`` columns: a
    row holds a movie's ratings by one block of users. With ``path`` the
    table is written as CSV, and beside it (``path`` + ``_users``) the user
    that each block and column stands for.
    """
    users = global_rank(prepared.select("user_id").distinct(), [F.col("user_id")], "number").select(
        "user_id", F.floor((F.col("number") - 1) / width).alias("user_block"),
        ((F.col("number") - 1) % width).cast("int").alias("place"))
    users = materialise(users)
    wide = (prepared.select("user_id", "movie_id", scale).join(users, "user_id")
            .groupBy("movie_id", "user_block").pivot("place", list(range(width))).agg(F.first(scale)))
    wide = wide.select("movie_id", "user_block", *[F.col(str(k)).alias(f"c{k}") for k in range(width)])
    if path:
        wide.write.mode("overwrite").option("header", True).csv(path)
        users.write.mode("overwrite").option("header", True).csv(f"{path}_users")
    return wide
