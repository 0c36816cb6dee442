"""Jobs on small hand-made inputs whose answers can be worked out by hand or with NumPy."""

from __future__ import annotations

import numpy as np
import pytest
from compare import sparse
from pyspark.sql import functions as F

from reelrank.functions.quantiles import sorted_quantiles
from reelrank.operators import cohorts as co
from reelrank.operators import evaluation as ev
from reelrank.operators import features as feat
from reelrank.operators import recommend as rec
from reelrank.operators import text as tx
from reelrank.operators.catalog import link_audit
from reelrank.operators.profiling import histogram
from reelrank.operators.vectors import explained_variance, fit_pca
from reelrank.plans import cohorts, jobs
from reelrank.sources.payloads import fetch_backlog
from reelrank.sources.ratings import ingest_ratings
from reelrank.sources.wide_matrix import read_wide_matrix, write_wide_matrix

FAR = 2 ** 60
VECTORS = [(1, [1.0, 0.0]), (2, [1.0, 0.1]), (3, [1.0, 0.3]), (4, [0.0, 1.0]), (5, [0.1, 1.0])]


@pytest.fixture(scope="module")
def vectors(spark):
    return sparse(spark.createDataFrame(VECTORS, "movie_id long, vec array<double>"))


@pytest.fixture(scope="module")
def log(spark):
    """Made-up raw ratings: a repeat, a re-rating, two invalid values and a pair without a valid one."""
    rows = [(1, 1, 4.0, 10), (1, 1, 4.0, 10), (1, 1, 2.5, 20), (1, 1, 9.0, 30), (2, 1, 0.7, 5), (2, 2, 5.0, 5)]
    return spark.createDataFrame(rows, "user_id long, movie_id long, rating double, rated_at long")


def test_a_pair_counts_its_invalid_rows(log):
    found = ingest_ratings(log)
    assert {(r.user_id, r.movie_id): (r.rating, r.n_rows) for r in found.ratings.collect()} == {
        (1, 1): (2.5, 4), (2, 2): (5.0, 1)}
    assert found.quarantined.count() == 2


def test_backlog_lists_records_without_a_good_payload(spark):
    """Made-up payloads: good then failed, failed, broken text, and none at all."""
    catalog = spark.createDataFrame([(1, 10, 2015), (2, 11, 2015), (3, 11, 2016), (4, 12, 2015), (5, 13, 1999), (6, None, 2015)],
                                    "movie_id long, tmdb_id long, year int")
    schema, failed = "tmdb_id long, at long, payload string", '{"success": false}'
    details = [(10, 1, '{"id": 10}'), (10, 2, failed), (11, 1, "{"), (11, 2, failed), (12, 3, "[1]"), (13, 1, "{")]
    credits = [(10, 1, "{}"), (11, 1, "{}")]
    raw = [spark.createDataFrame(rows, schema).withColumn("fetched_at", F.timestamp_seconds("at")) for rows in (details, credits)]
    got = {(r.tmdb_id, r.kind): (r.reason, r.fetches, r.movies) for r in fetch_backlog(catalog, *raw).collect()}
    assert got == {(11, "details"): ("error", 2, 2), (12, "details"): ("malformed", 1, 1), (12, "credits"): ("missing", 0, 1)}


def test_ingest_status_is_the_same_after_a_restart(spark, log, tmp_path):
    log.repartition(3).write.parquet(str(tmp_path / "ratings.parquet"))
    for _ in range(2):
        status = jobs.streaming_ingest_status(spark, str(tmp_path), str(tmp_path / "out")).first()
        assert status.asDict() == {"rows_read": 6, "quarantined": 2, "merged": 4, "clean_rows": 2}


def test_wide_files_give_back_every_cell(spark, tmp_path):
    cells = {(FAR + u, m, (u - m) / 3) for u in range(10) for m in range(4) if (u * m) % 3 != 1}
    frame = spark.createDataFrame(sorted(cells), "user_id long, movie_id long, z double")
    write_wide_matrix(frame, "z", str(tmp_path / "wide"), width=4)
    assert {tuple(r) for r in read_wide_matrix(spark, str(tmp_path / "wide")).collect()} == cells
    (tmp_path / "plain.csv").write_text("1,,0\n2, 3.5 ,\nmovie_id,8,9\n")
    assert {tuple(r) for r in read_wide_matrix(spark, str(tmp_path / "plain.csv")).collect()} == {
        (9, 1, 0.0), (8, 2, 3.5)}


def test_precision_at_n_and_eligible_users(spark, vectors):
    rows = [(1, 1, 1, 1, True), (1, 2, 1, 1, False), (1, 3, 1, 1, False), (1, 4, 0, -1, False), (1, 5, 0, -1, False),
            (2, 4, 1, 1, True), (2, 1, 1, 1, False), (2, 2, 1, 1, False), (2, 3, 0, -1, False), (2, 5, 0, -1, False),
            (3, 4, 1, 1, True), (3, 1, 1, 1, False)]
    rated = spark.createDataFrame(rows, "user_id long, movie_id long, binary int, ternary int, train boolean")
    prepared, split = rated.drop("train"), rated.select("user_id", "movie_id", "train")
    assert {tuple(r) for r in ev.eligible_users(prepared, split, 1).collect()} == {(1, 2, 2), (2, 2, 2)}
    assert tuple(ev.precision_at_n(prepared, split, vectors, 1).first()) == (2, 2, 0.5)


def test_novelty_counts_unrated_movies_as_zero(spark):
    popular = spark.createDataFrame([(1, 2.0), (3, 9.0)], "movie_id long, log_pop double")
    assert tuple(ev.novelty(spark.createDataFrame([(1,), (2,)], "movie_id long"), popular).first()) == (2, -1.0)


def test_typed_titles_become_seeds(spark):
    films = spark.createDataFrame([(1, "Ash (2011)"), (2, "Ash (2011)"), (3, "Elm (2012) ")], "movie_id long, title string")
    asks = spark.createDataFrame([(7, 1, ["Elm (2012)", "Ash (2011)"], ["elm (2012)"])],
                                 "request_id long, person int, liked array<string>, disliked array<string>")
    got = {(r.list, r.position): (r.matches, r.movie_id, r.weight) for r in rec.preferences_to_ratings(asks, films).collect()}
    assert got == {("liked", 0): (1, 3, 1), ("liked", 1): (2, None, 1), ("disliked", 0): (0, None, -1)}


def test_similar_items_start_from_the_first_match(spark, vectors):
    items = spark.createDataFrame([(1, "Ash"), (2, "Alder"), (3, "Elm"), (4, "Oak"), (5, "Aspen")], "movie_id long, title string")
    asks = spark.createDataFrame([(9, "^A[ls]"), (8, "oak"), (7, "Oak")], "pattern_id long, regex string")
    got = {(r.pattern_id, r["rank"]): (r.seed_id, r.movie_id) for r in rec.similar_items(items, vectors, asks, 2).collect()}
    assert got == {(9, 1): (1, 1), (9, 2): (1, 2), (7, 1): (4, 4), (7, 2): (4, 5)}


def test_first_words_of_titles_are_default_patterns(spark):
    titles = ["The End", "Theory", "The Start", "(2010)", "Café", None]
    items = spark.createDataFrame([(9 - k, t) for k, t in enumerate(titles)], "movie_id long, title string")
    words = spark.createDataFrame([("The",), ("Theory",), ("Caf",)], "w string").select(F.xxhash64("w").alias("h"), "w")
    names = {r.h: r.w for r in words.collect()}
    assert {names[r.pattern_id]: r.seed_id for r in rec.first_word_seeds(items).collect()} == {"The": 7, "Theory": 8, "Caf": 5}


def test_lists_overlap_and_change(spark):
    schema = "user_id long, rank int, movie_id long, score double"
    before = spark.createDataFrame([(1, 1, 10, .9), (1, 2, 11, .8), (2, 1, 10, .5)], schema)
    after = spark.createDataFrame([(1, 1, 11, .8), (1, 2, 12, .7), (3, 1, 10, .4)], schema)
    assert {(r.user_id, r.movie_id, r.change, r["rank"]) for r in rec.list_changes(before, after).collect()} == {
        (1, 10, "left", 1), (1, 12, "entered", 2), (2, 10, "left", 1), (3, 10, "entered", 1)}
    groups = [d.withColumnRenamed("user_id", "group_id") for d in (before, after)]
    assert {tuple(r) for r in rec.list_overlap(*groups).collect()} == {(1, 1), (2, 0)}


def test_block_contributions_add_up_to_the_score(spark, vectors):
    profiles = sparse(spark.createDataFrame([(1, [3.0, 1.0]), (2, [0.0, 0.0])], "user_id long, vec array<double>"))
    rated = spark.createDataFrame([], "user_id long, movie_id long")
    top = rec.recommend_top_n(profiles, vectors, rated, 3)
    blocks = [feat.Block(name, feat.MEASURE, None, None) for name in ("a", "b", "none")]
    space = feat.FeatureSpace(blocks, None, None, {}, vectors)
    parts = rec.block_contributions(top, profiles, space, ["a", "b", "none"])
    sums = {(r.user_id, r["rank"]): r.s for r in parts.groupBy("user_id", "rank").agg(F.sum("contribution").alias("s")).collect()}
    assert parts.count() == 18
    assert sums == pytest.approx({(r.user_id, r["rank"]): r.score for r in top.collect()}, abs=1e-8)


def test_consensus_and_group_lists_match_numpy(spark, vectors):
    tastes = {1: [3.0, 1.0], 2: [1.0, 4.0]}
    profiles = sparse(spark.createDataFrame(list(tastes.items()), "user_id long, vec array<double>"))
    members = spark.createDataFrame([(5, 1), (5, 2)], "group_id long, user_id long")
    rated = spark.createDataFrame([(2, 3)], "user_id long, movie_id long")
    u = sum(np.array(v) / np.linalg.norm(v) for v in tastes.values())
    score = {m: float(u @ v / np.linalg.norm(v)) for m, v in VECTORS if m != 3}
    best = sorted(score, key=lambda m: (-score[m], m))[:3]
    group = {r["rank"]: r for r in rec.recommend_for_groups(members, profiles, vectors, rated, 3).collect()}
    both = {r["rank"]: r for r in rec.recommend_by_consensus(members, profiles, vectors, rated, 3).collect()}
    for k, m in enumerate(best, 1):
        assert group[k].movie_id == both[k].movie_id == m
        assert group[k].score == pytest.approx(score[m] / np.linalg.norm(u), abs=1e-8)
        assert both[k].mean_score == pytest.approx(score[m] / 2, abs=1e-8)


def test_svd_block_matches_numpy(spark):
    x = np.random.default_rng(3).random((7, 5))
    cells = [(m, f"t{j}", float(x[m, j])) for m in range(7) for j in range(5)]
    got = np.zeros((7, 2))
    for r in tx.svd_block(spark.createDataFrame(cells, "movie_id long, term string, value double"), 2).collect():
        got[r.movie_id, r.component] = r.value
    v = np.linalg.svd(x)[2][:2].T
    assert np.allclose(got, x @ (v * np.sign(v[np.abs(v).argmax(axis=0), [0, 1]])), atol=1e-6)


def test_stored_vectors_come_before_encoded_ones(spark):
    docs = spark.createDataFrame([(1, "a tall tree"), (2, "a tall tree"), (3, None)], "movie_id long, overview string")
    stored = spark.createDataFrame([(1, [9.0, 9.0])], "movie_id long, vector array<double>")
    got = {r.movie_id: r for r in tx.embed_corpus(docs, stored, dim=4).collect()}
    assert got[1].source == "stored" and got[1].vector == [9.0, 9.0]
    assert got[2].source == "encoded" and np.linalg.norm(got[2].vector) == pytest.approx(1)


def test_explained_variance_stops_at_the_threshold(spark):
    points = [(k, [10.0 * k, float(k % 2), 0.0]) for k in range(20)]
    rows = explained_variance(fit_pca(spark.createDataFrame(points, "movie_id long, vector array<double>")), 0.95)
    assert [r[3] for r in rows] == [True, False, False] and rows[-1][2] == pytest.approx(1)


def test_histogram_closes_its_last_bin(spark):
    got = histogram(spark.createDataFrame([(x,) for x in (0.0, 1.0, 5.0, 10.0)], "x double"), "x", 2).collect()
    assert {(r.bin, r["count"], r.lo, r.hi) for r in got} == {(0, 2, 0.0, 5.0), (1, 2, 5.0, 10.0)}


def test_typical_users_share_the_middle_values(spark):
    users = spark.createDataFrame([(u, 5 if 3 <= u <= 7 else u, 1.0 if u % 2 else 9.0 * u) for u in range(1, 10)],
                                  "user_id long, ratings long, spread double")
    frame = users.toPandas()
    inside = frame[frame["ratings"].between(*frame["ratings"].quantile([.47, .53]))
                   & frame["spread"].between(*frame["spread"].quantile([.47, .53]))]
    got = {r.user_id for r in co.typical_users(users).collect()}
    assert got <= set(inside["user_id"]) and len(got) == min(2, len(inside))


def test_panel_has_ten_groups(spark, small):
    sizes = {r.group_id: r["count"] for r in cohorts.evaluation_panel(spark, small).groupBy("group_id").count().collect()}
    assert sizes == dict.fromkeys(range(10), 2)


def test_spread_counts_genres_that_no_item_has(spark):
    prepared = spark.createDataFrame([(1, m) for m in range(4)], "user_id long, movie_id long")
    items = spark.createDataFrame([(m, ["a" if m else "b"]) for m in range(4)], "movie_id long, genres array<string>")
    catalog = items.union(spark.createDataFrame([(9, ["c", "d"])], items.schema))
    found = co.taste_spread(prepared, items, prepared.select("user_id").distinct(), catalog).first()
    assert found.spread == pytest.approx(np.std([3, 1, 0, 0], ddof=1))


def test_links_to_other_movies_are_suspect(spark):
    catalog = spark.createDataFrame(
        [(1, "Glass (Verre) (2010)", 2010, 7, 70), (2, "Glass (2010)", 2010, 8, 70), (3, "Stone (2015)", 2015, 9, 90),
         (4, "Stone (2015)", 2015, 9, 91), (5, "Alone", None, 5, None)],
        "movie_id long, title string, year int, imdb_id long, tmdb_id long")
    records = spark.createDataFrame(
        [(70, "tt0000007", "x", " GLASS ", "2010-03-01"), (90, "9", "Wood", None, "2012-01-01"), (91, None, None, None, None)],
        "tmdb_id long, imdb_id string, title string, original_title string, release_date string")
    found = {r.movie_id: tuple(r)[2:] for r in link_audit(catalog, records).collect()}
    assert found == {1: (True, True, 0, 2, False), 2: (False, True, 0, 2, True), 3: (None, False, -3, 1, True),
                     4: (None, None, None, 1, False)}


def test_quantiles_of_sorted_groups_match_numpy(spark):
    rng = np.random.default_rng(4)
    values = {"many": rng.random(500), "ties": rng.integers(0, 4, 301).astype(float), "one": np.array([7.0])}
    rows = [(g, float(x)) for g, xs in values.items() for x in xs] + [("ties", None), ("none", None)]
    got = sorted_quantiles(spark.createDataFrame(rows, "g string, x double"), "g", "x", (0.0, 0.25, 0.9, 1.0)).collect()
    assert {r.g for r in got} == set(values)
    for r in got:
        assert list(r)[1:] == pytest.approx(list(np.quantile(values[r.g], (0.0, 0.25, 0.9, 1.0))))
