"""Fetched JSON payloads (movie details and credits) to typed tables.

Payloads are parsed once into Spark's VARIANT type with ``try_parse_json``,
which yields null for truncated or otherwise malformed text instead of
failing the job. A payload is *good* when it is a JSON object without
``success: false``; the latest good fetch per ``tmdb_id`` wins. Malformed
text is quarantined with its key and fetch time, and error payloads are
counted by their status code.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.functions.text import strip_space
from reelrank.session import cut_lineage

DETAIL_STRINGS = ("title", "original_title", "original_language", "overview", "tagline",
                  "status")
DETAIL_DOUBLES = ("budget", "revenue", "runtime", "popularity", "vote_average")


def _get(path: str, type_name: str, col: str = "v") -> Column:
    return F.expr(f"try_variant_get({col}, '{path}', '{type_name}')")


def classify_payloads(raw: DataFrame) -> DataFrame:
    """Add ``v`` (the parsed payload) and ``kind``: good, error or malformed."""
    parsed = raw.withColumn("v", F.expr("try_parse_json(payload)"))
    is_object = F.expr("schema_of_variant(v)").startswith("OBJECT")
    failed = F.coalesce(_get("$.success", "boolean") == F.lit(False), F.lit(False))
    kind = (F.when(F.col("v").isNull() | ~is_object, F.lit("malformed"))
            .when(failed, F.lit("error"))
            .otherwise(F.lit("good")))
    return parsed.withColumn("kind", kind)


def latest_good(classified: DataFrame, key: str = "tmdb_id",
                order: str = "fetched_at") -> DataFrame:
    """The latest good payload per key, with ``fetches`` counting every row of the key.

    One partial aggregation keyed by ``key``; rows equal in (key, time) are
    copies, so the choice among them does not matter.
    """
    return (classified
            .groupBy(key)
            .agg(F.expr(f"max_by(struct({order}, payload), {order}) "
                        f"FILTER (WHERE kind = 'good')").alias("_best"),
                 F.count("*").alias("fetches"))
            .where(F.col("_best").isNotNull())
            .select(key, F.col(f"_best.{order}").alias(order),
                    F.expr("parse_json(_best.payload)").alias("v"), "fetches"))


def quarantine(classified: DataFrame, key: str = "tmdb_id",
               order: str = "fetched_at") -> DataFrame:
    """Malformed payloads with their key and fetch time (text left out)."""
    return (classified.where(F.col("kind") == "malformed")
            .select(key, order, F.length("payload").alias("payload_chars")))


def error_counts(classified: DataFrame) -> DataFrame:
    """Error payloads counted by their ``status_code``."""
    return (classified.where(F.col("kind") == "error")
            .groupBy(_get("$.status_code", "bigint").alias("status_code"))
            .agg(F.count("*").alias("payloads")))


def fetch_backlog(catalog: DataFrame, details: DataFrame, credits: DataFrame, year_lo: int = 2010,
                  year_hi: int = 2029) -> DataFrame:
    """External records of catalog movies that still lack a good payload, per kind, and why.

    A good payload counts even if a later fetch failed. ``movies`` is the
    number of catalog movies that wait for the record.
    """
    needed = (catalog.where(F.col("tmdb_id").isNotNull() & F.col("year").between(year_lo, year_hi))
              .groupBy("tmdb_id").agg(F.count("*").alias("movies"))
              .withColumn("kind", F.explode(F.array(F.lit("details"), F.lit("credits")))))
    fetched = [classify_payloads(raw).select("tmdb_id", F.lit(kind).alias("kind"), "fetched_at",
                                             F.col("kind").alias("state"))
               for kind, raw in (("details", details), ("credits", credits))]
    history = fetched[0].unionByName(fetched[1]).groupBy("tmdb_id", "kind").agg(
        F.count("*").alias("fetches"), F.max(F.struct("fetched_at", "state")).alias("last"),
        F.count_if(F.col("state") == "good").alias("good"))
    return (needed.join(history, ["tmdb_id", "kind"], "left").where("coalesce(good, 0) = 0")
            .select("tmdb_id", "kind", F.coalesce("last.state", F.lit("missing")).alias("reason"),
                    F.coalesce("fetches", F.lit(0)).alias("fetches"),
                    F.col("last.fetched_at").alias("last_fetched_at"), "movies"))


@dataclass
class ParsedDetails:
    details: DataFrame
    quarantined: DataFrame
    errors: DataFrame


def parse_detail_payloads(movie_details: DataFrame) -> ParsedDetails:
    """Typed detail columns from the latest good detail payload per ``tmdb_id``."""
    classified = classify_payloads(movie_details)
    best = latest_good(classified)
    genres = F.transform(_get("$.genres", "array<variant>"),
                         lambda e: F.try_variant_get(e, "$.name", "string"))
    cols = [F.col("tmdb_id"), F.col("fetched_at")]
    cols += [_get(f"$.{c}", "string").alias(c) for c in DETAIL_STRINGS]
    cols.append(_get("$.adult", "boolean").alias("adult"))
    cols += [_get(f"$.{c}", "double").alias(c) for c in DETAIL_DOUBLES]
    cols.append(_get("$.vote_count", "bigint").alias("vote_count"))
    cols.append(F.try_to_date(_get("$.release_date", "string"), "yyyy-MM-dd")
                .alias("release_date"))
    cols.append(genres.alias("genre_names"))
    cols.append(F.col("fetches"))
    details = best.select(*cols)
    return ParsedDetails(details, quarantine(classified), error_counts(classified))


def record_identity(movie_details: DataFrame) -> DataFrame:
    """What the latest good payload per ``tmdb_id`` says about which movie it is."""
    return latest_good(classify_payloads(movie_details)).select(
        "tmdb_id", *[_get(f"$.{c}", "string").alias(c) for c in ("imdb_id", "title", "original_title")],
        F.try_to_date(_get("$.release_date", "string"), "yyyy-MM-dd").alias("release_date"))


@dataclass
class Credits:
    credits: DataFrame
    quarantined: DataFrame


def extract_credits(movie_credits: DataFrame, job: str = "Director", max_cast: int = 100,
                    max_crew: int = 1) -> Credits:
    """Directors (crew entries with ``job``, renumbered from 0) and cast slots.

    Keeps crew slots below ``max_crew`` and cast slots below ``max_cast``,
    both in payload order, from the latest good credit payload per film.
    """
    classified = classify_payloads(movie_credits)
    best = latest_good(classified).select("tmdb_id", "v")

    def entry(role: str):
        return lambda e, i: F.struct(F.lit(role).alias("role"), i.cast("int").alias("slot"),
                                     F.try_variant_get(e, "$.id", "bigint").alias("person_id"),
                                     F.try_variant_get(e, "$.name", "string").alias("name"))

    cast = F.slice(_get("$.cast", "array<variant>"), 1, max_cast)
    crew = F.filter(_get("$.crew", "array<variant>"),
                    lambda e: F.coalesce(F.try_variant_get(e, "$.job", "string") == F.lit(job),
                                         F.lit(False)))
    people = F.concat(F.coalesce(F.transform(cast, entry("cast")), F.array()),
                      F.coalesce(F.transform(F.slice(crew, 1, max_crew), entry(job.lower())),
                                 F.array()))
    # one pass over each payload: cast and directors leave in the same explode
    rows = best.select("tmdb_id", F.explode(people).alias("p")).select("tmdb_id", "p.*")
    return Credits(rows, quarantine(classified))


def flatten_payload_paths(movie_details: DataFrame, exclude: Sequence[str] = ()) -> DataFrame:
    """One row per JSON leaf of each latest good detail payload.

    ``path`` joins object keys with ``_`` and appends list positions
    directly (``genres0_name``). Keys in ``exclude`` are skipped with their
    subtrees at any depth; empty lists and objects give no row. Each level
    of nesting is one ``variant_explode``, until no container is left.
    """
    frontier = cut_lineage(latest_good(classify_payloads(movie_details)).select(
        "tmdb_id", F.lit("").alias("path"), "v"))
    spark = movie_details.sparkSession
    kind = F.expr("schema_of_variant(v)")
    container = kind.startswith("OBJECT") | kind.startswith("ARRAY")
    leaf_value = (F.when(F.expr("is_variant_null(v)"), F.lit(None).cast("string"))
                  .when(kind == "STRING", F.try_variant_get("v", "$", "string"))
                  .otherwise(F.to_json("v")))
    excluded = list(exclude)
    leaves = []
    while True:
        leaves.append(frontier.where(~container).select("tmdb_id", "path", leaf_value.alias("value")))
        if not frontier.where(container).limit(1).count():
            break
        nested = frontier.where(container)
        exploded = nested.lateralJoin(
            spark.tvf.variant_explode(F.col("v").outer()).alias("e")).select(
            "tmdb_id", "path", F.col("e.pos").alias("pos"), F.col("e.key").alias("key"),
            F.col("e.value").alias("child"))
        if excluded:
            exploded = exploded.where(F.col("key").isNull() | ~F.col("key").isin(excluded))
        child_path = (F.when(F.col("key").isNull(), F.concat("path", F.col("pos").cast("string")))
                      .when(F.col("path") == "", F.col("key"))
                      .otherwise(F.concat_ws("_", "path", "key")))
        frontier = cut_lineage(exploded.where("child is not null").select(
            "tmdb_id", child_path.alias("path"), F.col("child").alias("v")))
    out = leaves[0]
    for part in leaves[1:]:
        out = out.unionByName(part)
    return out.where(F.col("path") != "")


def trimmed_names(col: Column) -> Column:
    """Trim each name of a string array, dropping empty and null names."""
    return F.filter(F.transform(col, lambda x: strip_space(x)),
                    lambda x: x.isNotNull() & (x != F.lit("")))
