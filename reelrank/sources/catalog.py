"""Raw catalog plus external ids to one clean row per movie."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.functions.text import strip_space

NO_GENRES = "(no genres listed)"


def title_year(title: Column) -> Column:
    """Year in the parenthesised four-digit group that ends the title, else null."""
    year = F.regexp_extract(title, r"\((\d{4})\)$", 1)
    return F.when(year != "", year.cast("int"))


def split_genres(genres: Column, sep: str = "|", placeholder: str = NO_GENRES) -> Column:
    """Delimited genre string to a list: trimmed, first occurrence kept, no placeholder."""
    parts = F.transform(F.split(genres, "\\" + sep if sep in ".|*+?^$()[]{}\\" else sep),
                        lambda x: strip_space(x))
    kept = F.filter(parts, lambda x: (x != F.lit("")) & (x != F.lit(placeholder)))
    return F.array_distinct(kept)


@dataclass
class IngestedCatalog:
    catalog: DataFrame       # one row per movie
    rejected: DataFrame      # rows with a null or repeated movie_id
    link_issues: DataFrame   # movies without a link, or with conflicting links


def ingest_catalog(movies: DataFrame, links: DataFrame) -> IngestedCatalog:
    """Validate ids, parse the year and genre list, attach the external ids.

    Exact repeats of a links row count once; a movie with several distinct
    links rows (or none) gets null ids and is reported.
    """
    counted = movies.withColumn("_n", F.count("*").over(Window.partitionBy("movie_id")))
    valid = counted.where(F.col("movie_id").isNotNull() & (F.col("_n") == 1)).drop("_n")
    rejected = (counted.where(F.col("movie_id").isNull() | (F.col("_n") > 1))
                .select("movie_id", F.when(F.col("movie_id").isNull(), "null movie_id")
                        .otherwise("repeated movie_id").alias("reason")))
    link_rows = (links.distinct().groupBy("movie_id")
                 .agg(F.count("*").alias("link_rows"), F.first("imdb_id").alias("imdb_id"),
                      F.first("tmdb_id").alias("tmdb_id")))
    joined = valid.join(link_rows, "movie_id", "left")
    single = F.col("link_rows") == 1
    catalog = joined.select(
        "movie_id",
        strip_space("title").alias("title"),
        title_year(strip_space("title")).alias("year"),
        split_genres(F.col("genres")).alias("genres"),
        F.when(single, F.col("imdb_id")).alias("imdb_id"),
        F.when(single, F.col("tmdb_id")).alias("tmdb_id"),
    )
    issues = (joined.where(F.col("link_rows").isNull() | (F.col("link_rows") > 1))
              .select("movie_id", F.when(F.col("link_rows").isNull(), "no link")
                      .otherwise("conflicting links").alias("issue"),
                      F.coalesce(F.col("link_rows"), F.lit(0)).alias("link_rows")))
    return IngestedCatalog(catalog, rejected, issues)
