"""User cohorts on standardised ratings, used to pick users worth explaining.

Each cohort is an aggregation per user (and genre, band or class) followed
by a per-group top-k. Top-1 picks use ``min_by`` over a sort struct, a
plain aggregate that combines map-side; per-genre top-k uses ``row_number``
with a rank filter, which Spark plans as a partial window-group limit
before the shuffle, so a genre with millions of raters ships only k rows
per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.functions.hashing import hash_order
from reelrank.functions.quantiles import exact_quantile, global_rank, grouped_quantile
from reelrank.functions.scalars import attach_scalars


def user_counts(prepared: DataFrame) -> DataFrame:
    return prepared.groupBy("user_id").agg(F.count("*").alias("ratings"))


def heavy_raters(prepared: DataFrame, q: float = 0.5) -> DataFrame:
    """Users whose count is strictly above the q-quantile of counts weighted by count.

    Each user's count appears count times, so the median is taken over
    rating rows. The quantile runs on the (count, rows) frequency table.
    """
    counts = user_counts(prepared)
    cut = grouped_quantile(counts.withColumn("_all", F.lit(1)), ["_all"], "ratings", q, "cut",
                           weight=F.col("ratings")).drop("_all")
    # one-row scalar
    return (attach_scalars(counts, cut).where(F.col("ratings") > F.col("cut"))
            .select("user_id", F.col("ratings").cast("long"), "cut"))


def item_genres(items: DataFrame) -> DataFrame:
    """(movie_id, genre): each catalog genre of a movie once."""
    return items.select("movie_id", F.explode(F.array_distinct("genres")).alias("genre"))


def genre_affinity(prepared: DataFrame, items: DataFrame, heavy: DataFrame,
                   k: int = 3) -> DataFrame:
    """Per genre, the k heavy raters with the highest and the lowest mean z."""
    rows = (prepared.join(heavy.select("user_id"), "user_id", "left_semi")
            .join(item_genres(items), "movie_id"))
    stats = rows.groupBy("genre", "user_id").agg(F.count("*").alias("n"),
                                                 F.avg("z").alias("mean_z"))
    out = None
    for side, order in (("top", F.col("mean_z").desc()), ("bottom", F.col("mean_z").asc())):
        w = Window.partitionBy("genre").orderBy(order, F.col("user_id"))
        part = (stats.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
                .select("genre", F.lit(side).alias("side"), F.col("rank").cast("int"),
                        "user_id", F.col("n").cast("long"), "mean_z"))
        out = part if out is None else out.unionByName(part)
    return out


def best_per_group(stats: DataFrame, group: str) -> DataFrame:
    """Per group, the row with the highest mean_z, ties by smallest user_id."""
    best = stats.groupBy(group).agg(
        F.min_by(F.struct("user_id", "n", "mean_z"),
                 F.struct(-F.col("mean_z"), F.col("user_id"))).alias("b"))
    return best.select(group, F.col("b.user_id").alias("user_id"),
                       F.col("b.n").cast("long").alias("n"), F.col("b.mean_z").alias("mean_z"))


def runtime_band_affinity(prepared: DataFrame, items: DataFrame, heavy: DataFrame,
                          short: float = 90, long: float = 120, min_n: int = 10) -> DataFrame:
    """Heavy rater with the best mean z on short (< 90) and on long (> 120) films."""
    band = (F.when(F.col("runtime") < short, "short")
            .when(F.col("runtime") > long, "long"))
    bands = items.select("movie_id", band.alias("band")).where(F.col("band").isNotNull())
    stats = (prepared.join(heavy.select("user_id"), "user_id", "left_semi")
             .join(bands, "movie_id")
             .groupBy("band", "user_id").agg(F.count("*").alias("n"), F.avg("z").alias("mean_z"))
             .where(F.col("n") >= min_n))
    return best_per_group(stats, "band")


def popularity_affinity(prepared: DataFrame, low: int = 500, high: int = 1000,
                        min_n: int = 5) -> DataFrame:
    """Best mean z on niche (< low rows) and on mainstream (> high rows) movies."""
    pop = prepared.groupBy("movie_id").agg(F.count("*").alias("pop"))
    cls = F.when(F.col("pop") < low, "niche").when(F.col("pop") > high, "mainstream")
    classes = pop.select("movie_id", cls.alias("class")).where(F.col("class").isNotNull())
    stats = (prepared.join(classes, "movie_id")
             .groupBy("class", "user_id").agg(F.count("*").alias("n"), F.avg("z").alias("mean_z"))
             .where(F.col("n") >= min_n))
    return best_per_group(stats, "class")


def popularity_fans(prepared: DataFrame, low: int = 500, high: int = 1000, fewest: int = 20) -> DataFrame:
    """One user per class as :func:`popularity_affinity` finds them, even where a class has no movies.

    A bound that hardly any movie passes moves until ``fewest`` movies lie
    beyond it. Where one user would stand for both classes, the next best
    stands for the second.
    """
    pop = prepared.groupBy("movie_id").agg(F.count("*").alias("pop"))
    # the bounds of the rarest and the most rated movies: at most ``fewest`` rows each
    rare = pop.orderBy("pop", "movie_id").limit(fewest).agg(F.max("pop")).first()[0] or 0
    common = pop.orderBy(F.desc("pop"), "movie_id").limit(fewest).agg(F.min("pop")).first()[0] or 0
    niche = popularity_affinity(prepared, max(low, rare + 1), 1 << 62)
    others = prepared.join(niche.select("user_id"), "user_id", "left_anti")
    stats = (others.join(pop.where(F.col("pop") > min(high, common - 1)), "movie_id", "left_semi")
             .groupBy("user_id").agg(F.count("*").alias("n"), F.avg("z").alias("mean_z"))
             .where("n >= 5").withColumn("class", F.lit("mainstream")))
    return niche.unionByName(best_per_group(stats, "class"))


def taste_spread(prepared: DataFrame, items: DataFrame, heavy: DataFrame, catalog: DataFrame) -> DataFrame:
    """Sample deviation of each heavy rater's counts per catalog genre, unrated genres as 0.

    Only rated genres are aggregated; the zeros enter through G, the number
    of genres in ``catalog``: var = (sum c^2 - (sum c)^2 / G) / (G - 1).
    """
    genres = item_genres(items)
    g = item_genres(catalog).agg(F.countDistinct("genre").alias("G"))
    counts = (prepared.join(heavy.select("user_id"), "user_id", "left_semi")
              .join(genres, "movie_id")
              .groupBy("user_id", "genre").agg(F.count("*").alias("c")))
    sums = counts.groupBy("user_id").agg(F.sum("c").alias("s1"),
                                         F.sum(F.col("c") * F.col("c")).alias("s2"))
    users = heavy.select("user_id").join(sums, "user_id", "left").fillna(0, ["s1", "s2"])
    # exact in integers up to the final division: G s2 - s1^2 over G (G - 1)
    var = F.try_divide((F.col("G") * F.col("s2") - F.col("s1") * F.col("s1")).cast("double"),
                       (F.col("G") * (F.col("G") - 1)).cast("double"))
    spread = attach_scalars(users, g).select(
        "user_id", F.sqrt(F.greatest(var, F.lit(0.0))).alias("spread"))
    # rank on the spread rounded to 9 decimals, so equal spreads tie exactly
    return global_rank(spread.withColumn("_r", F.round("spread", 9)),
                       [F.col("_r").asc(), F.col("user_id").asc()], "rank_low").drop("_r").withColumn(
        "rank_low", F.col("rank_low").cast("int"))


def activity_extremes(prepared: DataFrame, k_least: int = 3, k_most: int = 1) -> DataFrame:
    """The k least active users and the most active one (distributed top-k)."""
    counts = user_counts(prepared)
    least = counts.orderBy(F.col("ratings").asc(), F.col("user_id").asc()).limit(k_least)
    most = counts.orderBy(F.col("ratings").desc(), F.col("user_id").asc()).limit(k_most)
    out = None
    for side, part, order in (("least", least, F.col("ratings").asc()),
                              ("most", most, F.col("ratings").desc())):
        # at most k rows: ranking them needs no partitioning
        ranked = part.withColumn("rank", F.row_number().over(
            Window.partitionBy(F.lit(side)).orderBy(order, F.col("user_id"))))
        ranked = ranked.select(F.lit(side).alias("side"), F.col("rank").cast("int"), "user_id",
                               F.col("ratings").cast("long"))
        out = ranked if out is None else out.unionByName(ranked)
    return out


def typical_users(users: DataFrame, lo: float = 0.47, hi: float = 0.53,
                  n: int = 2, seed: int = 53) -> DataFrame:
    """A seeded sample of the users inside the middle quantile bands of ``ratings`` and ``spread``.

    The bands include both ends, as many users share the middle count.
    Spreads are compared at 9 decimals.
    """
    users = users.select("user_id", "ratings", F.round("spread", 9).alias("spread"))
    inside = F.lit(True)
    for measure in ("ratings", "spread"):
        ends = [exact_quantile(users, measure, q) for q in (lo, hi)]
        inside = inside & F.round(measure, 9).between(*[F.round(F.lit(e), 9) for e in ends])
    return (users.where(inside).withColumn("_h", hash_order(seed, "user_id"))
            .orderBy("_h", "user_id").limit(n).select("user_id"))


def evaluation_panel(genre_aff: DataFrame, band_aff: DataFrame, pop_aff: DataFrame,
                     spread: DataFrame, extremes: DataFrame, typical: DataFrame,
                     genre_counts: DataFrame) -> DataFrame:
    """Ten labelled user pairs drawn from the cohort tables.

    Rows are (group_id, label, user_id, role). The two most common genres
    supply three pairs (each genre's fan against its critic, and the two
    fans); runtime bands, popularity classes, taste spread, activity and
    the typical sample supply the rest. A pair whose cohort is empty has
    fewer members.
    """
    g = genre_counts.where(F.col("rank") <= 2).select("genre", F.col("rank").alias("grank"))
    ga = genre_aff.where(F.col("rank") == 1).join(F.broadcast(g), "genre")

    def member(df: DataFrame, gid: int, label: str, role: Column) -> DataFrame:
        return df.select(F.lit(gid).cast("long").alias("group_id"), F.lit(label).alias("label"),
                         F.col("user_id").cast("long"), role.alias("role"))

    parts = [
        member(ga.where(F.col("grank") == 1), 0, "fan and critic of the most common genre",
               F.concat(F.col("side"), F.lit(" "), F.col("genre"))),
        member(ga.where(F.col("grank") == 2), 1, "fan and critic of the second genre",
               F.concat(F.col("side"), F.lit(" "), F.col("genre"))),
        member(ga.where(F.col("side") == "top"), 2, "fans of the two most common genres",
               F.concat(F.lit("top "), F.col("genre"))),
        member(band_aff, 3, "short and long film fans", F.concat(F.col("band"), F.lit(" films"))),
        member(pop_aff, 4, "niche and mainstream fans", F.concat(F.col("class"), F.lit(" movies"))),
        member(spread.where(F.col("rank_low") <= 2), 5, "two narrowest tastes",
               F.concat(F.lit("spread rank "), F.col("rank_low").cast("string"))),
        member(spread.where(F.col("rank_low") == 1)
               .unionByName(spread.orderBy(F.col("rank_low").desc()).limit(1)),
               6, "narrowest and widest taste",
               F.when(F.col("rank_low") == 1, "narrowest").otherwise("widest")),
        member(extremes.where(((F.col("side") == "least") & (F.col("rank") == 1))
                              | (F.col("side") == "most")), 7, "least and most active",
               F.col("side")),
        member(extremes.where((F.col("side") == "least") & (F.col("rank") > 1)), 8,
               "two next least active", F.concat(F.lit("least rank "), F.col("rank").cast("string"))),
        member(typical, 9, "typical users", F.lit("typical")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.dropDuplicates(["group_id", "user_id"])

