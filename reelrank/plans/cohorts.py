"""User cohort jobs over a folder of raw tables: each takes (spark, tables_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.operators import cohorts as co
from reelrank.operators.catalog import genre_value_counts
from reelrank.operators.scoring import user_profiles
from reelrank.plans.tables_sql import (CLEAN_CATALOG, CLEAN_RATINGS, DETAILS, ITEMS, PREPARED,
                                       with_stages)
from reelrank.plans.workspace import Workspace, persist


class Cohorts:
    """Shared cohort tables of one workspace, each built once."""

    def __init__(self, ws: Workspace):
        self.ws = ws
        self.heavy = persist(co.heavy_raters(ws.prepared))
        self._spread = None

    @property
    def spread(self) -> DataFrame:
        if self._spread is None:
            self._spread = persist(co.taste_spread(self.ws.prepared, self.ws.items, self.heavy,
                                                   self.ws.catalog))
        return self._spread

    def typical(self, n: int = 2, seed: int = 53) -> DataFrame:
        """Users of middling activity and taste spread, among all prepared users."""
        counts = persist(co.user_counts(self.ws.prepared))
        spread = co.taste_spread(self.ws.prepared, self.ws.items, counts, self.ws.catalog)
        return co.typical_users(persist(counts.join(spread, "user_id")), n=n, seed=seed)


def heavy_raters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users above the median rating count taken over rating rows."""
    return co.heavy_raters(Workspace(spark, tables_dir).prepared)


def genre_affinity(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """Each genre's top and bottom k heavy raters by mean standardised rating."""
    ws = Workspace(spark, tables_dir)
    c = Cohorts(ws)
    return co.genre_affinity(ws.prepared, ws.items, c.heavy, k)


def runtime_band_affinity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best heavy rater on short films and on long films."""
    ws = Workspace(spark, tables_dir)
    return co.runtime_band_affinity(ws.prepared, ws.items, Cohorts(ws).heavy)


def popularity_affinity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best user on niche movies and on mainstream movies."""
    return co.popularity_affinity(Workspace(spark, tables_dir).prepared)


def taste_spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deviation of each heavy rater's per-genre rating counts, ranked from the narrowest."""
    return Cohorts(Workspace(spark, tables_dir)).spread


def activity_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three least active users and the most active one."""
    return co.activity_extremes(Workspace(spark, tables_dir).prepared)


def typical_users(spark: SparkSession, tables_dir: str, n: int = 2, seed: int = 53) -> DataFrame:
    """Seeded sample of users in the middle band of activity and spread."""
    return Cohorts(Workspace(spark, tables_dir)).typical(n, seed)


def panel(ws: Workspace) -> DataFrame:
    """The ten labelled user pairs of one workspace."""
    c = Cohorts(ws)
    return co.evaluation_panel(
        co.genre_affinity(ws.prepared, ws.items, c.heavy, 3),
        co.runtime_band_affinity(ws.prepared, ws.items, c.heavy),
        co.popularity_fans(ws.prepared),
        c.spread, co.activity_extremes(ws.prepared), c.typical(),
        genre_value_counts(ws.items))


def evaluation_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten labelled user pairs from the cohort jobs: (group_id, label, user_id, role)."""
    return panel(Workspace(spark, tables_dir))


# ---- reference SQL (DuckDB) for tests ---------------------------------------------

_PREPARED_STAGES = with_stages(CLEAN_CATALOG, DETAILS, ITEMS, CLEAN_RATINGS, PREPARED)

_HEAVY = """
, counts AS (SELECT user_id, count(*) AS ratings FROM prepared GROUP BY user_id),
cut AS (SELECT quantile_cont(c, 0.5) AS cut FROM (
          SELECT ratings AS c FROM counts, range(ratings))),
heavy AS (SELECT user_id, ratings, cut FROM counts, cut WHERE ratings > cut),
item_genres AS (SELECT DISTINCT movie_id, unnest(genres) AS genre FROM items)"""

HEAVY_RATERS_SQL = _PREPARED_STAGES + _HEAVY + "\nSELECT * FROM heavy"

ACTIVITY_EXTREMES_SQL = _PREPARED_STAGES + _HEAVY + """
SELECT * FROM (
  SELECT 'least' AS side, CAST(row_number() OVER (ORDER BY ratings, user_id) AS INTEGER) AS rank,
         user_id, ratings FROM counts QUALIFY rank <= 3)
UNION ALL
SELECT * FROM (
  SELECT 'most', CAST(row_number() OVER (ORDER BY ratings DESC, user_id) AS INTEGER) AS rank,
         user_id, ratings FROM counts QUALIFY rank <= 1)"""

GENRE_AFFINITY_SQL = _PREPARED_STAGES + _HEAVY + """
, stats AS (
  SELECT g.genre, p.user_id, count(*) AS n, avg(p.z) AS mean_z
  FROM prepared p JOIN item_genres g USING (movie_id)
  WHERE p.user_id IN (SELECT user_id FROM heavy) GROUP BY 1, 2)
SELECT genre, 'top' AS side,
       CAST(row_number() OVER (PARTITION BY genre ORDER BY mean_z DESC, user_id) AS INTEGER) AS rank,
       user_id, n, mean_z FROM stats QUALIFY rank <= 3
UNION ALL
SELECT genre, 'bottom',
       CAST(row_number() OVER (PARTITION BY genre ORDER BY mean_z, user_id) AS INTEGER) AS rank,
       user_id, n, mean_z FROM stats QUALIFY rank <= 3"""

RUNTIME_BAND_AFFINITY_SQL = _PREPARED_STAGES + _HEAVY + """
, bands AS (SELECT movie_id, CASE WHEN runtime < 90 THEN 'short' WHEN runtime > 120 THEN 'long'
                                  END AS band FROM items),
stats AS (SELECT b.band, p.user_id, count(*) AS n, avg(p.z) AS mean_z
          FROM prepared p JOIN bands b USING (movie_id)
          WHERE b.band IS NOT NULL AND p.user_id IN (SELECT user_id FROM heavy)
          GROUP BY 1, 2 HAVING count(*) >= 10)
SELECT band, user_id, n, mean_z FROM stats
QUALIFY row_number() OVER (PARTITION BY band ORDER BY mean_z DESC, user_id) = 1"""

POPULARITY_AFFINITY_SQL = _PREPARED_STAGES + """
, pop AS (SELECT movie_id, count(*) AS pop FROM prepared GROUP BY movie_id),
cls AS (SELECT movie_id, CASE WHEN pop < 500 THEN 'niche' WHEN pop > 1000 THEN 'mainstream' END
               AS class FROM pop),
stats AS (SELECT c.class, p.user_id, count(*) AS n, avg(p.z) AS mean_z
          FROM prepared p JOIN cls c USING (movie_id) WHERE c.class IS NOT NULL
          GROUP BY 1, 2 HAVING count(*) >= 5)
SELECT class, user_id, n, mean_z FROM stats
QUALIFY row_number() OVER (PARTITION BY class ORDER BY mean_z DESC, user_id) = 1"""

TASTE_SPREAD_SQL = _PREPARED_STAGES + _HEAVY + """
, vocab AS (SELECT DISTINCT unnest(genres) AS genre FROM catalog),
grid AS (SELECT h.user_id, v.genre FROM heavy h, vocab v),
cnt AS (SELECT p.user_id, g.genre, count(*) AS c FROM prepared p JOIN item_genres g
        USING (movie_id) GROUP BY 1, 2),
spread AS (SELECT grid.user_id, stddev_samp(coalesce(cnt.c, 0)) AS spread
           FROM grid LEFT JOIN cnt USING (user_id, genre) GROUP BY grid.user_id)
SELECT user_id, spread,
       CAST(row_number() OVER (ORDER BY round(spread, 9), user_id) AS INTEGER) AS rank_low
FROM spread"""


def explain_groups(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Per feature, each panel member's unit profile beside the unit sum of the pair's top n."""
    from reelrank.operators.recommend import explain_groups as _explain
    ws = Workspace(spark, tables_dir)
    members = persist(panel(ws).select("group_id", "user_id").distinct())
    space = ws.hybrid
    # the panel has a few dozen users at most, and only their tastes are asked for
    rated = ws.prepared.join(F.broadcast(members.select("user_id").distinct()), "user_id", "left_semi")
    profiles = persist(user_profiles(rated, space.vectors, "ternary"))
    return _explain(members, profiles, space, ws.prepared, n)
