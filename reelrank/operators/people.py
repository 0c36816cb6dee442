"""Credited people: appearance counts and the frequent or top-quantile cut."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions.quantiles import grouped_quantile


def catalog_credits(credits: DataFrame, items: DataFrame) -> DataFrame:
    """Credit rows of films in the item table (semi join on ``tmdb_id``)."""
    return credits.join(items.select("tmdb_id").distinct(), "tmdb_id", "left_semi")


def appearances(credits: DataFrame) -> DataFrame:
    """Per role and person: credited slots (repeats in one film count) and usual name.

    The name is the person's most frequent non-null name, ties the smallest.
    """
    slots = credits.where(F.col("person_id").isNotNull())
    counts = slots.groupBy("role", "person_id").agg(F.count("*").alias("appearances"))
    names = (slots.where(F.col("name").isNotNull())
             .groupBy("role", "person_id", "name").agg(F.count("*").alias("c"))
             .groupBy("role", "person_id")
             .agg(F.min_by("name", F.struct(-F.col("c"), F.col("name"))).alias("name")))
    return counts.join(names, ["role", "person_id"], "left")


def frequent_people(credits: DataFrame, min_counts: dict[str, int] | None = None) -> DataFrame:
    """People with at least k slots: by default 10 for cast, 5 for directors."""
    mins = min_counts or {"cast": 10, "director": 5}
    cond = F.lit(False)
    for role, k in mins.items():
        cond = cond | ((F.col("role") == role) & (F.col("appearances") >= k))
    return appearances(credits).where(cond).select("role", "person_id", "name", "appearances")


def top_quantile_people(credits: DataFrame, q: float = 0.99, singles: DataFrame | None = None) -> DataFrame:
    """People whose count is strictly above the role's interpolated q-quantile of counts.

    Each row of ``singles`` lowers the quantile as one more person with a
    single appearance in every role would; none of them is returned.

    The quantile runs on a (count, people) frequency table, whose size is
    bounded by the largest count, not by the number of people.
    """
    counts = (credits.where(F.col("person_id").isNotNull())
              .groupBy("role", "person_id").agg(F.count("*").alias("appearances")))
    all_counts = counts.select("role", "appearances")
    if singles is not None:
        roles = F.explode(F.array(F.lit("cast"), F.lit("director")))
        all_counts = all_counts.unionByName(singles.select(roles.alias("role"), F.lit(1).cast("long").alias("appearances")))
    cuts = grouped_quantile(all_counts, ["role"], "appearances", q, "cut")
    # one row per role
    return (counts.join(F.broadcast(cuts), "role")
            .where(F.col("appearances") > F.col("cut"))
            .select("role", "person_id", "appearances", "cut"))
