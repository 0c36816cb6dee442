"""Jobs over a folder of raw tables: each takes (spark, tables_dir) and returns a DataFrame.

Optional ``out_dir`` arguments write the job's tables (and side reports)
as Parquet under that folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.operators import catalog as cat
from reelrank.operators import people
from reelrank.operators import ratings as rat
from reelrank.operators import recommend as rec
from reelrank.operators.features import TUNED_WEIGHTS, people_block, write_feature_space
from reelrank.operators.scoring import top_n, user_profiles
from reelrank.operators.vectors import explained_variance as _explained
from reelrank.operators.vectors import pool_token_vectors as _pool
from reelrank.plans.tables_sql import (CLEAN_CATALOG, CLEAN_RATINGS, CREDITS, DETAILS, ITEMS,
                                       PREPARED, with_stages)
from reelrank.plans.workspace import Workspace, persist
from reelrank.session import checkpoint_dir
from reelrank.sources import payloads as pay
from reelrank.sources.tables import Tables


def _write(df: DataFrame, out_dir: str | None, name: str) -> None:
    if out_dir:
        df.write.mode("overwrite").parquet(f"{out_dir.rstrip('/')}/{name}")


# ---- ingest and payloads ---------------------------------------------------------

def ingest_catalog(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean catalog: one row per movie with year, genre list and external ids."""
    ws = Workspace(spark, tables_dir)
    result = ws.ingested_catalog
    _write(result.catalog, out_dir, "catalog")
    _write(result.rejected, out_dir, "catalog_rejected")
    _write(result.link_issues, out_dir, "catalog_link_issues")
    return result.catalog


def ingest_ratings(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean ratings: one row per (user, movie), latest rating wins."""
    from reelrank.sources.ratings import ingest_ratings as _ingest
    result = _ingest(Tables(spark, tables_dir).ratings)
    _write(result.ratings, out_dir, "ratings")
    _write(result.quarantined, out_dir, "ratings_quarantined")
    return result.ratings


def streaming_ingest_status(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ingest the rating log as a stream and report the rows read, quarantined and merged.

    The tables and the stream's progress go to ``out_dir``; a call with the
    same folder goes on where the last one stopped. By default a new folder
    beside the checkpoints is used.
    """
    from reelrank.streaming.ratings_ingest import ingest_status, start_rating_ingest
    folder = (out_dir or f"{checkpoint_dir(spark)}/ingest-{uuid.uuid4().hex}").rstrip("/")
    start_rating_ingest(spark, f"{tables_dir.rstrip('/')}/ratings[.]parquet", f"{folder}/ratings",
                        f"{folder}/progress").awaitTermination()
    return ingest_status(spark, f"{folder}/ratings")


def parse_detail_payloads(spark: SparkSession, tables_dir: str,
                          out_dir: str | None = None) -> DataFrame:
    """Typed details from the latest good detail payload per tmdb_id."""
    result = pay.parse_detail_payloads(Tables(spark, tables_dir).movie_details)
    _write(result.details, out_dir, "details")
    _write(result.quarantined, out_dir, "details_quarantined")
    _write(result.errors, out_dir, "details_error_counts")
    return result.details


def fetch_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Details and credits of catalog movies that have to be fetched, or fetched again."""
    ws = Workspace(spark, tables_dir)
    return pay.fetch_backlog(ws.catalog, ws.tables.movie_details, ws.tables.movie_credits)


def flatten_payload_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per JSON leaf of each latest good detail payload."""
    return pay.flatten_payload_paths(Tables(spark, tables_dir).movie_details)


def extract_credits(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """First director and cast slots 0-99 of the latest good credit payload per film."""
    result = pay.extract_credits(Tables(spark, tables_dir).movie_credits)
    _write(result.quarantined, out_dir, "credits_quarantined")
    return result.credits


def prepare_catalog(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The item table used for features."""
    ws = Workspace(spark, tables_dir)
    _write(ws.items, out_dir, "items")
    if out_dir:
        from reelrank.operators.profiling import cleaning_audit as _audit
        _write(_audit(ws).where(F.col("chain") == "catalog"), out_dir, "items_removed")
    return ws.items


def recode_genres(spark: SparkSession, tables_dir: str) -> DataFrame:
    ws = Workspace(spark, tables_dir)
    return cat.recode_genres(ws.details, ws.tables.genre_synonyms)


def genre_domain_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each payload genre is a clean 0/1 indicator, and how many films break it."""
    ws = Workspace(spark, tables_dir)
    return cat.genre_domain_check(ws.details, ws.tables.genre_synonyms)


def genre_value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cat.genre_value_counts(Workspace(spark, tables_dir).catalog)


def genre_vocabulary_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    ws = Workspace(spark, tables_dir)
    return cat.genre_vocabulary_diff(ws.catalog, ws.details)


def genre_source_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    ws = Workspace(spark, tables_dir)
    return cat.genre_source_counts(ws.items, ws.details)


def title_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cat.title_mismatches(Workspace(spark, tables_dir).details)


# ---- ratings ----------------------------------------------------------------------

def prepare_ratings(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per-user z, threshold, binary and ternary scales of the kept ratings."""
    ws = Workspace(spark, tables_dir)
    _write(ws.prepared, out_dir, "prepared_ratings")
    if out_dir:
        from reelrank.operators.profiling import cleaning_audit as _audit
        _write(_audit(ws).where(F.col("chain") == "ratings"), out_dir, "prepared_removed")
    return ws.prepared


def sample_users(spark: SparkSession, tables_dir: str, n: int = 10000, seed: int = 20) -> DataFrame:
    return rat.sample_users(Workspace(spark, tables_dir).prepared, n, seed)


def attach_rating_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rat.attach_rating_counts(Workspace(spark, tables_dir).clean_ratings)


def item_mean_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    ws = Workspace(spark, tables_dir)
    return rat.item_mean_rating(ws.clean_ratings, ws.tables.movies)


def item_log_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rat.item_log_popularity(Workspace(spark, tables_dir).clean_ratings)


def export_rating_matrix(spark: SparkSession, tables_dir: str, scale: str = "ternary",
                         out_dir: str | None = None) -> DataFrame:
    """Wide movie-by-user export of one scale for all prepared users, in blocks of columns."""
    path = f"{out_dir.rstrip('/')}/rating_matrix_{scale}" if out_dir else None
    return rat.export_rating_matrix(Workspace(spark, tables_dir).prepared, scale, path)


# ---- people, vectors and features -------------------------------------------------

def frequent_people(spark: SparkSession, tables_dir: str) -> DataFrame:
    return people.frequent_people(Workspace(spark, tables_dir).item_credits)


def top_quantile_people(spark: SparkSession, tables_dir: str, q: float = 0.99) -> DataFrame:
    return people.top_quantile_people(Workspace(spark, tables_dir).item_credits, q)


def latest_sentence_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Workspace(spark, tables_dir).latest_vectors


def pool_token_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _pool(Tables(spark, tables_dir).token_vectors)


def pca_block(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    return Workspace(spark, tables_dir).pca_values(k)


def explained_variance(spark: SparkSession, tables_dir: str, threshold: float = 0.95) -> DataFrame:
    rows = _explained(Workspace(spark, tables_dir).pca, threshold)
    return spark.createDataFrame(rows, "component int, share double, cumulative double, "
                                       "reaches boolean")


def random_block(spark: SparkSession, tables_dir: str, dims: int = 3, seed: int = 7) -> DataFrame:
    from reelrank.operators.features import random_values
    return random_values(Workspace(spark, tables_dir).items, dims, seed)


def build_feature_matrix(spark: SparkSession, tables_dir: str,
                         out_dir: str | None = None) -> DataFrame:
    """The tuned hybrid feature matrix in long form (non-zero values only)."""
    space = Workspace(spark, tables_dir).feature_space(blocks=list(TUNED_WEIGHTS))
    if out_dir:
        write_feature_space(space, out_dir)
    return space.long()


# ---- recommendation ---------------------------------------------------------------

def fit_and_recommend(spark: SparkSession, tables_dir: str, n: int = 10,
                      out_dir: str | None = None) -> DataFrame:
    """Each user's n best unrated catalog movies by cosine to the taste profile."""
    ws = Workspace(spark, tables_dir)
    space = ws.hybrid
    profiles = ws.profiles(space)
    out = rec.recommend_top_n(profiles, space.vectors, ws.prepared, n)
    _write(profiles, out_dir, "user_profiles")
    _write(out, out_dir, "recommendations")
    return out


def movie_audiences(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """For every catalog movie, the n users who haven't rated it and whose taste fits it best."""
    ws = Workspace(spark, tables_dir)
    movies = ws.hybrid.vectors.select(F.col("movie_id").alias("qid"), "vec")
    users = ws.profiles(ws.hybrid).select(F.col("user_id").alias("movie_id"), "vec")
    rated = ws.prepared.select(F.col("movie_id").alias("qid"), F.col("user_id").alias("movie_id"))
    best = top_n(movies, users, n, exclude=rated, store=False)  # the search with movies and users in each other's place
    return best.select(F.col("qid").alias("movie_id"), "rank", F.col("movie_id").alias("user_id"), "score")


def link_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which catalog movies seem to be linked to another movie's external record."""
    ws = Workspace(spark, tables_dir)
    return cat.link_audit(ws.catalog, pay.record_identity(ws.tables.movie_details))


def explain_recommendations(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """What each weighted feature block adds to the score of every recommended movie."""
    ws = Workspace(spark, tables_dir)
    space = ws.hybrid
    profiles = ws.profiles(space)
    top = rec.recommend_top_n(profiles, space.vectors, ws.prepared, n)
    blocks = [name for name, weight in TUNED_WEIGHTS.items() if weight > 0]
    return rec.block_contributions(top, profiles, space, blocks)


def recommendation_changes(spark: SparkSession, tables_dir: str, since: int = 1672531200, n: int = 10,
                           out_dir: str | None = None) -> DataFrame:
    """Movies that entered or left each user's list through the ratings made from ``since`` on.

    ``since`` is in epoch seconds, by default the start of 2023 (UTC).
    """
    from reelrank.sources.ratings import ingest_ratings as _ingest
    ws = Workspace(spark, tables_dir)
    space = ws.hybrid
    after = persist(rec.recommend_top_n(ws.profiles(space), space.vectors, ws.prepared, n))
    earlier = _ingest(ws.tables.ratings.where(F.col("rated_at") < since)).ratings
    prepared = persist(rat.prepare_ratings(earlier, ws.items).ratings)
    profiles = persist(user_profiles(prepared.withColumn("r", F.col("ternary")), space.vectors))
    before = persist(rec.recommend_top_n(profiles, space.vectors, prepared, n))
    _write(after, out_dir, "recommendations")
    return rec.list_changes(before, after)


def pearson_recommend(spark: SparkSession, tables_dir: str, n: int = 10,
                      count: str = "features") -> DataFrame:
    ws = Workspace(spark, tables_dir)
    space = ws.hybrid
    sizes = (space.vectors.count(), space.d) if count == "items" else None
    return rec.recommend_top_n(ws.profiles(space), space.vectors, ws.prepared, n, "pearson", sizes=sizes)


def group_recommendations(spark: SparkSession, tables_dir: str, n: int = 10,
                          members: DataFrame | None = None) -> DataFrame:
    ws = Workspace(spark, tables_dir)
    space = ws.hybrid
    m = members if members is not None else rec.pair_groups(ws.prepared)
    return rec.recommend_for_groups(m, ws.profiles(space), space.vectors, ws.prepared, n)


def consensus_recommendations(spark: SparkSession, tables_dir: str, n: int = 10,
                              members: DataFrame | None = None) -> DataFrame:
    ws = Workspace(spark, tables_dir)
    space = ws.hybrid
    m = members if members is not None else rec.pair_groups(ws.prepared)
    return rec.recommend_by_consensus(m, ws.profiles(space), space.vectors, ws.prepared, n)


def list_overlap(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    ws = Workspace(spark, tables_dir)
    space = ws.hybrid
    m = rec.pair_groups(ws.prepared)
    prof = ws.profiles(space)
    a = rec.recommend_for_groups(m, prof, space.vectors, ws.prepared, n)
    b = rec.recommend_by_consensus(m, prof, space.vectors, ws.prepared, n)
    return rec.list_overlap(a, b)


def preferences_to_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    ws = Workspace(spark, tables_dir)
    return rec.preferences_to_ratings(ws.tables.pair_requests, ws.catalog)


def recommend_from_pair_requests(spark: SparkSession, tables_dir: str, n: int = 5,
                                 out_dir: str | None = None) -> DataFrame:
    ws = Workspace(spark, tables_dir)
    # typed titles match the whole catalog; only movies with features shape the profiles
    answer = rec.recommend_from_seeds(ws.tables.pair_requests, ws.catalog, ws.hybrid.vectors, n,
                                      titles=ws.tables.movies)
    _write(answer.title_report, out_dir, "request_title_report")
    _write(answer.unanswered, out_dir, "requests_unanswered")
    return answer.recommendations


def legacy_rule_effects(spark: SparkSession, tables_dir: str, n: int = 10, pair_n: int = 5) -> DataFrame:
    """How many recommendation lists would differ under each of four rules that older recommenders follow.

    'rated_nonzero' lists movies again that the user rated 0 on the binary
    scale. 'ids_as_people' counts every movie as one more person when it
    looks for frequent people. 'pool_of_20' takes a pair's own movies out of
    its 20 best only afterwards. 'shared_dislikes' ignores disliked titles
    unless both persons of a request have some.
    """
    ws = Workspace(spark, tables_dir)
    space = ws.hybrid
    tastes = ws.profiles(space, "binary")
    effects = {"rated_nonzero": rec.count_changed(
        rec.recommend_top_n(tastes, space.vectors, ws.prepared, n),
        rec.recommend_top_n(tastes, space.vectors, ws.prepared.where("binary <> 0"), n), "user_id")}

    kept = people.top_quantile_people(ws.item_credits, ws.people_q, singles=ws.items)
    cast = people_block("cast", ws.items, ws.item_credits.where("role = 'cast'"), kept.where("role = 'cast'"))
    others = [name for name, weight in TUNED_WEIGHTS.items() if weight and name != "cast"]
    changed = ws.feature_space(blocks=others, extra_blocks=[cast])  # directors have no weight
    effects["ids_as_people"] = rec.count_changed(
        rec.recommend_top_n(ws.profiles(space), space.vectors, ws.prepared, n),
        rec.recommend_top_n(ws.profiles(changed), changed.vectors, ws.prepared, n), "user_id")

    requests = ws.tables.pair_requests

    def pair_lists(asked: DataFrame, pool: int | None = None) -> DataFrame:
        return rec.recommend_from_seeds(asked, ws.catalog, space.vectors, pair_n, pool=pool).recommendations

    usual = persist(pair_lists(requests))
    effects["pool_of_20"] = rec.count_changed(usual, pair_lists(requests, 20), "request_id")
    effects["shared_dislikes"] = rec.count_changed(usual, pair_lists(rec.only_shared_dislikes(requests)), "request_id")
    rows = [df.select(F.lit(rule).alias("rule"), "lists", "changed") for rule, df in effects.items()]
    return rows[0].unionByName(rows[1]).unionByName(rows[2]).unionByName(rows[3])


def similar_items(spark: SparkSession, tables_dir: str, n: int = 10,
                  patterns: DataFrame | None = None) -> DataFrame:
    ws = Workspace(spark, tables_dir)
    return rec.similar_items(ws.items, ws.hybrid.vectors, patterns, n)


# ---- reference SQL (DuckDB) for tests ---------------------------------------------

LINK_AUDIT_SQL = with_stages(CLEAN_CATALOG, DETAILS) + """
, facts AS (
  SELECT c.movie_id, c.tmdb_id,
         TRY_CAST(regexp_extract(json_extract_string(b.payload, '$.imdb_id'), '^tt([0-9]+)$', 1) AS BIGINT)
           = c.imdb_id AS imdb_agrees,
         lower(trim(regexp_replace(c.title, '(\\s*\\([^()]*\\))+\\s*$', ''))) AS own,
         lower(trim(d.title)) AS a, lower(trim(d.original_title)) AS b,
         CAST(year(d.release_date) - c.year AS INTEGER) AS year_gap,
         count(*) OVER (PARTITION BY c.tmdb_id) AS sharing
  FROM catalog c JOIN details d USING (tmdb_id) JOIN best_details b USING (tmdb_id)),
judged AS (SELECT *, CASE WHEN a IS NOT NULL OR b IS NOT NULL
                          THEN coalesce(own = a, false) OR coalesce(own = b, false) END AS title_agrees FROM facts)
SELECT movie_id, tmdb_id, imdb_agrees, title_agrees, year_gap, sharing,
       coalesce(NOT imdb_agrees OR (NOT title_agrees AND abs(year_gap) > 1), false) AS suspect FROM judged"""

INGEST_CATALOG_SQL = with_stages(CLEAN_CATALOG) + """
SELECT movie_id, title, year, genres, imdb_id, tmdb_id FROM catalog"""

INGEST_RATINGS_SQL = with_stages(CLEAN_RATINGS) + """
SELECT user_id, movie_id, rating, make_timestamp(rated_at * 1000000) AS rated_ts, rated_day,
       n_rows FROM clean_ratings"""

PARSE_DETAIL_PAYLOADS_SQL = with_stages(DETAILS) + "SELECT * FROM details"

PREPARE_CATALOG_SQL = with_stages(CLEAN_CATALOG, DETAILS, ITEMS) + "SELECT * FROM items"

PREPARE_RATINGS_SQL = with_stages(CLEAN_CATALOG, DETAILS, ITEMS, CLEAN_RATINGS, PREPARED) + """
SELECT * FROM prepared"""

ATTACH_RATING_COUNTS_SQL = with_stages(CLEAN_RATINGS) + """
SELECT user_id, movie_id, rating, count(*) OVER (PARTITION BY user_id) AS user_ratings,
       count(*) OVER (PARTITION BY movie_id) AS movie_ratings
FROM clean_ratings"""

ITEM_MEAN_RATING_SQL = with_stages(CLEAN_RATINGS) + """
SELECT movie_id, count(*) AS n, avg(rating) AS mean_rating FROM clean_ratings
WHERE movie_id IN (SELECT movie_id FROM movies) GROUP BY movie_id"""

ITEM_LOG_POPULARITY_SQL = with_stages(CLEAN_RATINGS) + """
SELECT movie_id, count(*) AS n,
       log2(count(*) / (SELECT count(DISTINCT movie_id) FROM clean_ratings)) AS log_pop
FROM clean_ratings GROUP BY movie_id"""

GENRE_VALUE_COUNTS_SQL = with_stages(CLEAN_CATALOG) + """
SELECT genre, movies, CAST(row_number() OVER (ORDER BY movies DESC, genre) AS INTEGER) AS rank
FROM (SELECT genre, count(DISTINCT movie_id) AS movies
      FROM (SELECT movie_id, unnest(genres) AS genre FROM catalog) GROUP BY genre)"""

TITLE_MISMATCHES_SQL = with_stages(DETAILS) + """
SELECT tmdb_id, title, original_title, original_language FROM details
WHERE NOT coalesce(title = original_title, false)"""

GENRE_VOCABULARY_DIFF_SQL = with_stages(CLEAN_CATALOG, DETAILS) + r"""
, a AS (SELECT DISTINCT unnest(genres) AS genre FROM catalog),
b AS (SELECT DISTINCT g AS genre FROM (
        SELECT regexp_replace(unnest(genre_names), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS g
        FROM details) WHERE g IS NOT NULL AND g <> '')
SELECT genre, 'catalog' AS source FROM (SELECT genre FROM a EXCEPT SELECT genre FROM b)
UNION ALL
SELECT genre, 'payload' AS source FROM (SELECT genre FROM b EXCEPT SELECT genre FROM a)"""

GENRE_SOURCE_COUNTS_SQL = with_stages(CLEAN_CATALOG, DETAILS, ITEMS) + r"""
, c AS (SELECT genre, count(DISTINCT movie_id) AS catalog_count
        FROM (SELECT movie_id, unnest(genres) AS genre FROM items) GROUP BY genre),
p AS (SELECT genre, count(DISTINCT movie_id) AS payload_count FROM (
        SELECT i.movie_id,
               regexp_replace(unnest(d.genre_names), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS genre
        FROM items i JOIN details d USING (tmdb_id))
      WHERE genre IS NOT NULL AND genre <> '' GROUP BY genre)
SELECT genre, coalesce(catalog_count, 0) AS catalog_count,
       coalesce(payload_count, 0) AS payload_count
FROM c FULL JOIN p USING (genre)"""

RECODE_GENRES_SQL = with_stages(DETAILS) + r"""
, names AS (
  SELECT tmdb_id, CAST(u.i - 1 AS INTEGER) AS position,
         regexp_replace(genre_names[u.i], '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS raw
  FROM details, LATERAL (SELECT unnest(range(1, len(genre_names) + 1)) AS i) u),
syn AS (
  SELECT regexp_replace(raw_name, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS raw, min(genre) AS genre
  FROM genre_synonyms GROUP BY 1)
SELECT n.tmdb_id, coalesce(s.genre, n.raw) AS genre, min(n.position) AS position
FROM names n LEFT JOIN syn s USING (raw)
WHERE n.raw IS NOT NULL AND n.raw <> ''
GROUP BY 1, 2"""

LATEST_SENTENCE_VECTORS_SQL = """
WITH lens AS (SELECT len(vector) AS l, count(*) AS c FROM sentence_vectors GROUP BY 1),
common AS (SELECT l FROM lens ORDER BY c DESC, l DESC LIMIT 1)
SELECT movie_id, max(encoded_at) AS encoded_at,
       CAST(arg_max(vector, encoded_at) AS DOUBLE[]) AS vector
FROM sentence_vectors WHERE len(vector) = (SELECT l FROM common) GROUP BY movie_id"""

EXTRACT_CREDITS_SQL = with_stages(CLEAN_CATALOG, DETAILS, ITEMS, CREDITS) + """
SELECT tmdb_id, role, slot, person_id, name FROM credits"""

FREQUENT_PEOPLE_SQL = with_stages(CLEAN_CATALOG, DETAILS, ITEMS, CREDITS) + """
, names AS (
  SELECT role, person_id, name, count(*) AS c FROM item_credits
  WHERE person_id IS NOT NULL AND name IS NOT NULL GROUP BY 1, 2, 3),
best_name AS (
  SELECT role, person_id, name FROM names
  QUALIFY row_number() OVER (PARTITION BY role, person_id ORDER BY c DESC, name) = 1)
SELECT a.role, a.person_id, b.name, a.appearances
FROM appearances a LEFT JOIN best_name b USING (role, person_id)
WHERE (a.role = 'cast' AND a.appearances >= 10) OR (a.role = 'director' AND a.appearances >= 5)"""

TOP_QUANTILE_PEOPLE_SQL = with_stages(CLEAN_CATALOG, DETAILS, ITEMS, CREDITS) + """
, cuts AS (SELECT role, quantile_cont(appearances, 0.99) AS cut FROM appearances GROUP BY role)
SELECT a.role, a.person_id, a.appearances, c.cut
FROM appearances a JOIN cuts c USING (role) WHERE a.appearances > c.cut"""

POOL_TOKEN_VECTORS_SQL = """
WITH t AS (SELECT movie_id, position, CAST(vector AS DOUBLE[]) AS v FROM token_vectors),
valid AS (SELECT movie_id FROM t GROUP BY movie_id HAVING count(DISTINCT len(v)) = 1),
cls AS (SELECT movie_id, 'cls' AS mode, v AS vector FROM t
        WHERE position = 0 AND movie_id IN (SELECT movie_id FROM valid)),
cells AS (SELECT movie_id, u.j, avg(v[u.j]) AS x FROM t,
          LATERAL (SELECT unnest(range(1, len(v) + 1)) AS j) u
          WHERE position >= 1 AND movie_id IN (SELECT movie_id FROM valid) GROUP BY movie_id, u.j),
av AS (SELECT movie_id, 'avg' AS mode, list(x ORDER BY j) AS vector FROM cells GROUP BY movie_id)
SELECT * FROM cls UNION ALL SELECT * FROM av"""

GENRE_DOMAIN_CHECK_SQL = """
WITH films AS (SELECT tmdb_id, unnest(genre_names) AS name FROM ({details})),
lookup AS (SELECT trim(raw_name) AS name, min(genre) AS genre FROM genre_synonyms GROUP BY 1),
counts AS (SELECT tmdb_id, coalesce(l.genre, trim(f.name)) AS genre, count(*) AS x
           FROM films f LEFT JOIN lookup l ON trim(f.name) = l.name WHERE trim(f.name) <> '' GROUP BY ALL)
SELECT genre, count(*) AS films, max(x) AS highest, count(*) FILTER (WHERE x > 1) AS outside, max(x) = 1 AS ok
FROM counts GROUP BY genre""".format(details=PARSE_DETAIL_PAYLOADS_SQL)
