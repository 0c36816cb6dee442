"""Recommendation: per user, per group, by consensus, from seed titles, similar items."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.functions.text import strip_space
from reelrank.operators.features import FeatureSpace
from reelrank.operators.scoring import top_n
from reelrank.operators.sparse import block_of, empty, shared_products, sum_vectors, unit
from reelrank.session import materialise


def recommend_top_n(profiles: DataFrame, vectors: DataFrame, prepared: DataFrame, n: int = 10,
                    similarity: str = "cosine", remove_rated: bool = True,
                    sizes: tuple[int, int] | None = None) -> DataFrame:
    """Each user's n best unrated items; exclusion comes before the limit.

    With similarity 'pearson', ``sizes`` (items, features) divides sums by the
    number of items instead of features. Profiles and vectors are read more than
    once, so they should be stored.
    """
    queries = profiles.select(F.col("user_id").alias("qid"), "vec")
    rated = prepared.select(F.col("user_id").alias("qid"), "movie_id") if remove_rated else None
    out = top_n(queries, vectors, n, similarity, sizes, exclude=rated, store=False)
    return out.select(F.col("qid").alias("user_id"), "rank", "movie_id", "score")


def block_contributions(top: DataFrame, profiles: DataFrame, space: FeatureSpace, blocks: list[str]) -> DataFrame:
    """What each of ``blocks`` adds to the cosine of every row of ``top``; a block without features adds 0."""
    top = materialise(top)
    names = [b.name for b in space.blocks]
    parts = (shared_products(top, profiles, space.vectors)
             .select("user_id", "movie_id", "product", block_of(F.col("j")).alias("block_no"))
             .groupBy("user_id", "movie_id").agg(*[
                 F.sum(F.when(F.col("block_no") == names.index(b), F.col("product"))).alias(f"part_{i}")
                 for i, b in enumerate(blocks)]))
    each = F.array(*[F.struct(F.lit(b).alias("block"), F.coalesce(f"part_{i}", F.lit(0.0)).alias("contribution"))
                     for i, b in enumerate(blocks)])
    return (top.select("user_id", "rank", "movie_id").join(parts, ["user_id", "movie_id"], "left")
            .select("user_id", "rank", "movie_id", F.inline(each)))


def list_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Movies in exactly one of a user's two lists, with rank and score from that list."""
    key = ["user_id", "movie_id"]
    entered = after.join(before, key, "left_anti").withColumn("change", F.lit("entered"))
    left = before.join(after, key, "left_anti").withColumn("change", F.lit("left"))
    return entered.unionByName(left).select(*key, "change", "rank", "score")


def count_changed(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """One row: the lists (one per ``key``) on either side, and those whose set of movies differs."""
    sides = before.select(key, "movie_id", F.lit(1).alias("side")).unionByName(
        after.select(key, "movie_id", F.lit(2).alias("side")))
    return (sides.groupBy(key, "movie_id").agg(F.countDistinct("side").alias("sides"))
            .groupBy(key).agg(F.min("sides").alias("sides"))
            .agg(F.count("*").alias("lists"), F.count_if(F.col("sides") == 1).alias("changed")))


def pair_groups(prepared: DataFrame) -> DataFrame:
    """Default groups: every user with group_id = user_id div 2."""
    return prepared.select("user_id").distinct().select(
        F.expr("user_id div 2").alias("group_id"), "user_id")


def group_profiles(members: DataFrame, profiles: DataFrame) -> DataFrame:
    """(group_id, vec): sum of the members' unit-length profiles.

    A member with a zero profile adds nothing, so opposite tastes can cancel.
    """
    units = members.join(profiles, "user_id").select("group_id", unit(F.col("vec")).alias("u"))
    return sum_vectors(units.repartition("group_id"), ["group_id"], "u")


def group_exclusions(members: DataFrame, prepared: DataFrame) -> DataFrame:
    """(qid, movie_id): every movie some member of the group has rated."""
    return (members.join(prepared.select("user_id", "movie_id"), "user_id")
            .select(F.col("group_id").alias("qid"), "movie_id").distinct())


def recommend_for_groups(members: DataFrame, profiles: DataFrame, vectors: DataFrame,
                         prepared: DataFrame, n: int = 10, remove_rated: bool = True) -> DataFrame:
    """Best n items per group by cosine to the group profile, nothing any member rated."""
    queries = group_profiles(members, profiles).withColumnRenamed("group_id", "qid")
    rated = group_exclusions(members, prepared) if remove_rated else None
    return top_n(queries, vectors, n, "cosine", exclude=rated).select(
        F.col("qid").alias("group_id"), "rank", "movie_id", "score")


def recommend_by_consensus(members: DataFrame, profiles: DataFrame, vectors: DataFrame,
                           prepared: DataFrame, n: int = 10) -> DataFrame:
    """Best n items per group by the mean of the members' own cosine scores.

    The mean of cosines equals the sum of unit profiles dotted with the
    unit item vector, divided by the member count, so one tiled pass ranks
    every group; member scores are then computed for the chosen rows only.
    """
    sizes = members.groupBy("group_id").agg(F.count("*").alias("k"))
    g = group_profiles(members, profiles).join(sizes, "group_id")
    queries = g.select(F.col("group_id").alias("qid"),
                       F.struct("vec.j", F.transform("vec.v", lambda x: x / F.col("k")).alias("v")).alias("vec"))
    top = materialise(top_n(queries, vectors, n, "item_cosine", exclude=group_exclusions(members, prepared)).select(
        F.col("qid").alias("group_id"), "rank", "movie_id", F.col("score").alias("mean_score")))
    per_member = top.join(members, "group_id")
    cosines = (shared_products(per_member, profiles, vectors).groupBy("user_id", "movie_id")
               .agg(F.sum("product").alias("cosine")))
    return per_member.join(cosines, ["user_id", "movie_id"], "left").select(
        "group_id", "rank", "movie_id", "mean_score", "user_id",
        F.coalesce("cosine", F.lit(0.0)).alias("member_score"))


def list_overlap(a: DataFrame, b: DataFrame) -> DataFrame:
    """Per group of ``a``: movies present in both top lists."""
    a = materialise(a.select("group_id", "movie_id").distinct())
    shared = (a.join(b.select("group_id", "movie_id").distinct(), ["group_id", "movie_id"])
              .groupBy("group_id").agg(F.count("*").alias("shared")))
    return (a.select("group_id").distinct().join(shared, "group_id", "left")
            .select("group_id", F.coalesce("shared", F.lit(0)).cast("long").alias("shared")))


# ---- seed titles -------------------------------------------------------------------

def typed_titles(requests: DataFrame) -> DataFrame:
    """(request_id, person, list, position, typed) per typed title; repeated rows once."""
    r = requests.select("request_id", "person", "liked", "disliked").distinct()
    liked = r.select("request_id", "person", F.lit("liked").alias("list"),
                     F.posexplode("liked").alias("position", "typed"))
    disliked = r.select("request_id", "person", F.lit("disliked").alias("list"),
                        F.posexplode("disliked").alias("position", "typed"))
    return liked.unionByName(disliked).withColumn("position", F.col("position").cast("int"))


def preferences_to_ratings(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """Typed titles to +1 / -1 seeds with the number of movies each title matched.

    A title matches movies whose trimmed title equals the trimmed text
    exactly; the title index is one row per distinct title.
    """
    titles = (catalog.select(strip_space("title").alias("key"), "movie_id")
              .groupBy("key").agg(F.count("*").alias("matches"), F.min("movie_id").alias("one")))
    typed = typed_titles(requests).withColumn("key", strip_space("typed"))
    out = typed.join(titles, "key", "left")
    return out.select(
        "request_id", "person", "list", "position", "typed",
        F.coalesce("matches", F.lit(0)).cast("long").alias("matches"),
        F.when(F.col("matches") == 1, F.col("one")).alias("movie_id"),
        F.when(F.col("list") == "liked", 1).otherwise(-1).cast("int").alias("weight"))


def only_shared_dislikes(requests: DataFrame) -> DataFrame:
    """The requests, without the disliked titles of those in which just one person dislikes anything."""
    both = (requests.where(F.size("disliked") > 0).groupBy("request_id")
            .agg(F.countDistinct("person").alias("_persons")).where("_persons > 1"))
    return (requests.join(both, "request_id", "left")
            .withColumn("disliked", F.when(F.col("_persons").isNotNull(), F.col("disliked"))
                        .otherwise(F.array().cast("array<string>"))).drop("_persons"))


def seed_matches(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every (typed title, matched movie) pair; an ambiguous title gives all its movies."""
    titles = catalog.select(strip_space("title").alias("key"), "movie_id")
    typed = typed_titles(requests).withColumn("key", strip_space("typed"))
    return typed.join(titles, "key", "inner").select(
        "request_id", "person", "list", "position", "typed", "movie_id",
        F.when(F.col("list") == "liked", 1.0).otherwise(-1.0).alias("w"))


@dataclass
class PairAnswer:
    recommendations: DataFrame
    title_report: DataFrame     # unmatched and ambiguous typed titles per request
    unanswered: DataFrame       # requests not answered and why


def recommend_from_seeds(requests: DataFrame, catalog: DataFrame, vectors: DataFrame,
                         n: int = 5, min_likes: int = 3, titles: DataFrame | None = None,
                         pool: int | None = None) -> PairAnswer:
    """Shared picks for two people from liked and disliked titles alone.

    Each person's profile is liked minus disliked item vectors; the pair's
    profile is the sum of the two unit profiles. A request is answered when
    both people exist, each has a matched like and the matched likes total
    at least ``min_likes``. Every matched seed is excluded before the cut.
    ``catalog`` holds the items titles are matched against; ``titles``
    (movie_id, title), default ``catalog``, supplies the display titles.
    With ``pool`` the cut comes first: seeds are taken out of the best ``pool``
    movies, which may leave fewer than ``n``.
    """
    prefs = preferences_to_ratings(requests, catalog)
    matches = seed_matches(requests, catalog)
    people = requests.select("request_id", "person").distinct()
    likes = (prefs.where((F.col("list") == "liked") & (F.col("matches") > 0))
             .groupBy("request_id", "person").agg(F.count("*").alias("likes")))
    per_person = people.join(likes, ["request_id", "person"], "left").fillna(0, ["likes"])
    gate = per_person.groupBy("request_id").agg(
        F.countDistinct("person").alias("persons"),
        F.min("likes").alias("min_likes"), F.sum("likes").alias("likes"))
    reason = (F.when(F.col("persons") < 2, "one person only")
              .when(F.col("min_likes") < 1, "a person has no matched like")
              .when(F.col("likes") < min_likes, f"fewer than {min_likes} matched likes"))
    gate = gate.withColumn("reason", reason)
    answered = gate.where(F.col("reason").isNull()).select("request_id")
    unanswered = gate.where(F.col("reason").isNotNull()).select("request_id", "reason")

    weighted = (matches.join(answered, "request_id", "left_semi")
                .join(vectors, "movie_id"))
    person_vec = sum_vectors(weighted, ["request_id", "person"], "vec", "w")
    group_vec = sum_vectors(person_vec.select("request_id", unit(F.col("vec")).alias("u")),
                            ["request_id"], "u")
    seeds = matches.select(F.col("request_id").alias("qid"), "movie_id").distinct()
    # seeds without features leave a zero profile, which scores every item 0
    queries = (answered.join(group_vec, "request_id", "left")
               .select(F.col("request_id").alias("qid"), F.coalesce("vec", empty()).alias("vec")))
    if pool is None:
        top = top_n(queries, vectors, n, "cosine", exclude=seeds)
    else:
        # at most ``pool`` rows per request
        place = F.row_number().over(Window.partitionBy("qid").orderBy("rank")).cast("int")
        top = (top_n(queries, vectors, pool).join(seeds, ["qid", "movie_id"], "left_anti")
               .withColumn("rank", place).where(F.col("rank") <= n))
    shown = titles if titles is not None else catalog
    titled = top.join(shown.select("movie_id", "title"), "movie_id", "left").select(
        F.col("qid").alias("request_id"), "rank", "movie_id", "title", "score")
    report = prefs.where(F.col("matches") != 1).select(
        "request_id", "person", "list", "position", "typed", "matches",
        F.when(F.col("matches") == 0, "unmatched").otherwise("ambiguous").alias("problem"))
    return PairAnswer(titled, report, unanswered)


def first_word_seeds(items: DataFrame) -> DataFrame:
    """(pattern_id, seed_id): for each word that titles begin with, the first movie with it."""
    word = F.regexp_extract("title", r"^(\w+)", 1)
    return (items.select(word.alias("w"), "movie_id").where(F.col("w") != "").groupBy("w")
            .agg(F.min("movie_id").alias("seed_id")).select(F.xxhash64("w").alias("pattern_id"), "seed_id"))


def matching_seeds(items: DataFrame, patterns: DataFrame) -> DataFrame:
    """(pattern_id, seed_id): the first movie whose title matches each ``regex``.

    Patterns are what a person asks for, a short list, broadcast against the titles.
    """
    return (items.select("movie_id", "title")
            .join(F.broadcast(patterns), F.expr("regexp_like(title, regex)"))
            .groupBy("pattern_id").agg(F.min("movie_id").alias("seed_id")))


def similar_items(items: DataFrame, vectors: DataFrame, patterns: DataFrame | None = None,
                  n: int = 10) -> DataFrame:
    """Per pattern, the n items closest to the first matching item, itself included.

    Without patterns (pattern_id, regex), each word that titles begin with is one.
    """
    hits = first_word_seeds(items) if patterns is None else matching_seeds(items, patterns)
    queries = (hits.join(vectors, hits.seed_id == vectors.movie_id)
               .select(F.col("pattern_id").alias("qid"), "vec"))
    top = top_n(queries, vectors, n, "cosine")
    return (top.join(hits.withColumnRenamed("pattern_id", "qid"), "qid")
            .select(F.col("qid").alias("pattern_id"), "seed_id", "rank", "movie_id", "score"))


def explain_groups(members: DataFrame, profiles: DataFrame, space: FeatureSpace,
                   prepared: DataFrame, n: int = 10) -> DataFrame:
    """Per feature: each member's unit profile beside the unit sum of the group's top items.

    The top items come from the group ranking without removing rated ones.
    """
    member_rows = (members.join(profiles, "user_id")
                   .select("group_id", F.col("user_id").cast("string").alias("series"), "vec"))
    top = recommend_for_groups(members, profiles, space.vectors, prepared, n, remove_rated=False)
    summed = sum_vectors(top.join(space.vectors, "movie_id"), ["group_id"])
    both = member_rows.unionByName(summed.select("group_id", F.lit("recommended").alias("series"), "vec"))
    return space.values(both.withColumn("vec", unit(F.col("vec"))), "group_id", "series")
