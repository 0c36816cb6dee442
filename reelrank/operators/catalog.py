"""The item table used for features, and genre vocabulary jobs."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.functions.text import has_content, strip_space
from reelrank.sources.payloads import trimmed_names


@dataclass(frozen=True)
class CatalogRules:
    """The filters that turn linked, parsed movies into the item table."""
    year_lo: int = 2010
    year_hi: int = 2029
    language: str = "en"
    release_lo: dt.date = dt.date(2010, 1, 1)
    release_hi: dt.date = dt.date(2022, 10, 16)
    status: str = "Released"
    allow_adult: bool = False
    zero_as_null: tuple[str, ...] = ("budget", "revenue", "runtime")


def catalog_steps(rules: CatalogRules) -> list[tuple[str, Column]]:
    """Named row tests in the order they are applied; a null fails every test."""
    def t(c: Column) -> Column:
        return F.coalesce(c, F.lit(False))

    steps = [
        ("title year", t(F.col("year").between(rules.year_lo, rules.year_hi))),
        ("language", t(F.col("original_language") == rules.language)),
        ("release window", t(F.col("release_date").between(F.lit(rules.release_lo),
                                                           F.lit(rules.release_hi)))),
        ("released", t(F.col("status") == rules.status)),
        ("not adult", F.lit(True) if rules.allow_adult else t(F.col("adult") == F.lit(False))),
        ("overview", t(has_content(F.col("overview")))),
    ]
    return steps


def link_details(catalog: DataFrame, details: DataFrame) -> DataFrame:
    """Linked catalog rows joined to their parsed details (inner on ``tmdb_id``)."""
    d = details.select("tmdb_id", "original_title", "original_language", "overview",
                       "tagline", "status", "adult", "budget", "revenue", "runtime",
                       "release_date", "genre_names")
    return catalog.where(F.col("tmdb_id").isNotNull()).join(d, "tmdb_id", "inner")


def prepare_catalog(catalog: DataFrame, details: DataFrame,
                    rules: CatalogRules = CatalogRules()) -> DataFrame:
    """Linked, English, released, non-adult, described films; zero measures made null."""
    linked = link_details(catalog, details)
    keep = F.lit(True)
    for _, test in catalog_steps(rules):
        keep = keep & test
    out = linked.where(keep)
    measures = [F.nullif(F.col(c), F.lit(0.0)).alias(c) if c in rules.zero_as_null
                else F.col(c) for c in ("budget", "revenue", "runtime")]
    return out.select("movie_id", "tmdb_id", "title", "original_title", "overview",
                      "release_date", *measures, "genres")


def movie_genres(items: DataFrame) -> DataFrame:
    """(movie_id, genre, position) rows from a ``genres`` list column."""
    return items.select("movie_id", F.posexplode("genres").alias("position", "genre"))


def mapped_genres(details: DataFrame, synonyms: DataFrame) -> DataFrame:
    """(tmdb_id, position, genre): each payload genre name mapped to the catalog vocabulary.

    The synonym list is a fixed lookup that does not grow with the data, so
    it is broadcast.
    """
    names = details.select("tmdb_id", F.posexplode("genre_names").alias("position", "raw"))
    names = names.select("tmdb_id", "position", strip_space("raw").alias("raw")) \
        .where(F.col("raw").isNotNull() & (F.col("raw") != ""))
    lookup = (synonyms.select(strip_space("raw_name").alias("raw"), "genre")
              .groupBy("raw").agg(F.min("genre").alias("mapped")))
    return names.join(F.broadcast(lookup), "raw", "left").select(
        "tmdb_id", "position", F.coalesce("mapped", "raw").alias("genre"))


def recode_genres(details: DataFrame, synonyms: DataFrame) -> DataFrame:
    """The mapped genres of each film, one row per (film, genre)."""
    return (mapped_genres(details, synonyms).groupBy("tmdb_id", "genre")
            .agg(F.min("position").cast("int").alias("position")))


def genre_domain_check(details: DataFrame, synonyms: DataFrame) -> DataFrame:
    """Per genre: is it a clean 0/1 indicator, or do payload names count it twice in a film?"""
    values = mapped_genres(details, synonyms).groupBy("tmdb_id", "genre").agg(F.count("*").alias("x"))
    return values.groupBy("genre").agg(
        F.count("*").alias("films"), F.max("x").alias("highest"), F.count_if(F.col("x") > 1).alias("outside"),
        (F.max("x") == 1).alias("ok"))


def genre_value_counts(catalog: DataFrame) -> DataFrame:
    """Movies per catalog genre with a rank (most common first, ties by name)."""
    from reelrank.functions.quantiles import global_rank
    counts = (catalog.select("movie_id", F.explode("genres").alias("genre"))
              .groupBy("genre").agg(F.countDistinct("movie_id").alias("movies")))
    return (global_rank(counts, [F.col("movies").desc(), F.col("genre")], "rank")
            .withColumn("rank", F.col("rank").cast("int")))


def catalog_genre_names(catalog: DataFrame) -> DataFrame:
    return catalog.select(F.explode("genres").alias("genre")).distinct()


def payload_genre_names(details: DataFrame) -> DataFrame:
    return details.select(F.explode(trimmed_names(F.col("genre_names"))).alias("genre")).distinct()


def genre_vocabulary_diff(catalog: DataFrame, details: DataFrame) -> DataFrame:
    """Genre names found in exactly one of the two sources."""
    a = catalog_genre_names(catalog)
    b = payload_genre_names(details)
    return (a.subtract(b).withColumn("source", F.lit("catalog"))
            .unionByName(b.subtract(a).withColumn("source", F.lit("payload"))))


def genre_source_counts(items: DataFrame, details: DataFrame) -> DataFrame:
    """Per genre name: films listing it in the catalog and in the payloads."""
    cat = (items.select("movie_id", F.explode("genres").alias("genre")).distinct()
           .groupBy("genre").agg(F.count("*").alias("catalog_count")))
    pay_names = details.select("tmdb_id", trimmed_names(F.col("genre_names")).alias("g"))
    pay = (items.select("movie_id", "tmdb_id").join(pay_names, "tmdb_id")
           .select("movie_id", F.explode("g").alias("genre")).distinct()
           .groupBy("genre").agg(F.count("*").alias("payload_count")))
    return (cat.join(pay, "genre", "full")
            .select("genre", F.coalesce("catalog_count", F.lit(0)).alias("catalog_count"),
                    F.coalesce("payload_count", F.lit(0)).alias("payload_count")))


def title_mismatches(details: DataFrame) -> DataFrame:
    """Films whose title and original title are not both present and equal."""
    same = F.coalesce(F.col("title") == F.col("original_title"), F.lit(False))
    return details.where(~same).select("tmdb_id", "title", "original_title",
                                       "original_language")


def link_audit(catalog: DataFrame, records: DataFrame) -> DataFrame:
    """One row per catalog movie with an external record: do ids, titles and years agree?

    ``records`` has tmdb_id, imdb_id ('tt' and digits), title, original_title
    and release_date. Titles are compared without the parenthesised groups at
    the end, trimmed and in lower case. A movie is suspect if the ids differ,
    or if the titles do and the years are more than one apart; what is unknown
    never makes it suspect. ``sharing`` counts the movies linked to the record.
    """
    def plain(title: Column) -> Column:
        return F.lower(strip_space(title))

    records = records.select("tmdb_id", F.regexp_extract("imdb_id", r"^tt(\d+)$", 1).alias("number"),
                             F.array_compact(F.array(plain(F.col("title")), plain(F.col("original_title"))))
                             .alias("names"), F.year("release_date").alias("released"))
    sharing = catalog.groupBy("tmdb_id").agg(F.count("*").alias("sharing"))
    named = plain(F.regexp_replace("title", r"(?U)(\s*\([^()]*\))+\s*$", ""))
    both = (catalog.join(records, "tmdb_id").join(sharing, "tmdb_id")
            .withColumns({"imdb_agrees": F.expr("try_cast(number AS bigint)") == F.col("imdb_id"),
                          "title_agrees": F.when(F.size("names") > 0, F.array_contains("names", named)),
                          "year_gap": F.col("released") - F.col("year")}))
    suspect = ~F.col("imdb_agrees") | (~F.col("title_agrees") & (F.abs("year_gap") > 1))
    return both.select("movie_id", "tmdb_id", "imdb_agrees", "title_agrees", "year_gap", "sharing",
                       F.coalesce(suspect, F.lit(False)).alias("suspect"))
