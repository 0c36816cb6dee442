"""Sparse features and profiles against full matrices of the same blocks."""

from __future__ import annotations

import re

import compare
import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from reelrank.operators import features as feat
from reelrank.operators import recommend, scoring, sparse
from reelrank.operators.blocks import Screen
from reelrank.operators.ratings import ratings_after_release
from reelrank.operators.scoring import _range_of_ranks, _tile_counts
from reelrank.operators.sparse import TOTAL, SparseRows, shared_products, sparse_scores, sum_vectors, unit
from reelrank.plans import cohorts, evaluate
from reelrank.plans.workspace import Workspace


@pytest.fixture(scope="module")
def ws(spark, tiny):
    return Workspace(spark, tiny)


def full_matrix(ids, blocks, weights, scaling):
    """Every feature of every item, scaled by the rules of its block."""
    columns = []
    for block in blocks:
        members = np.isin(ids, block.members.toPandas()["movie_id"])
        for _, own in block.cells.toPandas().groupby("feature"):
            x = np.full(len(ids), 0.0 if block.kind == feat.INDICATOR else np.nan)
            x[np.searchsorted(ids, own["movie_id"])] = own["x"]
            x[~members] = np.nan
            some = x[~np.isnan(x)]
            low, width = {"zscore": (some.mean(), some.std(ddof=1) if len(some) > 1 else 0),
                          "minmax": (some.min(), np.ptp(some)), "none": (0, 1)}[scaling]
            if width > 0:
                columns.append(np.nan_to_num((x - low) / width * weights[block.name]))
    return np.column_stack(columns)


def cosines(p, f):
    lengths = np.outer(np.linalg.norm(p, axis=1), np.linalg.norm(f, axis=1))
    return np.divide(p @ f.T, lengths, out=np.zeros_like(lengths), where=lengths > 1e-12)


@pytest.mark.parametrize("scaling", ["zscore", "minmax", "none"])
@pytest.mark.parametrize("similarity", ["cosine", "pearson"])
def test_scores_equal_those_of_full_vectors(ws, scaling, similarity):
    blocks = [*ws.blocks(["metadata", "genres", "cast", "directors"]), evaluate.text_block(ws, "words")]
    weights = {"metadata": 1.0, "genres": 0.7, "cast": 0.4, "directors": 0.0, "words": 0.6}
    rows = feat.build_feature_space(ws.items, blocks, weights, scaling).vectors.toPandas().sort_values("movie_id")
    full = full_matrix(rows["movie_id"].to_numpy(), blocks, weights, scaling)
    full = full[:, np.abs(full).max(0) > 0]
    if similarity == "pearson":
        full = full - full.mean(1, keepdims=True)
    vec = rows["vec"].map(lambda row: {"j": row["j"], "v": row["v"]})
    np.testing.assert_allclose(sparse_scores(vec, vec, similarity), cosines(full, full), atol=1e-9)


def test_rare_and_common_features_are_both_multiplied():
    rng = np.random.default_rng(3)
    full = rng.standard_normal((500, 900)) * (rng.random((500, 900)) < np.r_[np.full(20, 0.5), np.full(880, 0.004)])
    full[7] = 0
    rows = pd.Series([{"j": np.flatnonzero(x), "v": x[np.flatnonzero(x)]} for x in full])
    np.testing.assert_allclose(sparse_scores(rows[:200], rows), cosines(full[:200], full), atol=1e-12)
    nothing = pd.Series([{"j": [], "v": []}] * 2)
    assert not sparse_scores(nothing, rows).any() and not sparse_scores(rows, nothing).any()


def test_sums_and_unit_vectors(spark):
    rows = spark.createDataFrame([(1, 2.0, ([1, 3], [1.0, 2.0])), (1, -1.0, ([3, 5], [4.0, 5.0])), (2, 1.0, ([], []))],
                                 "key long, w double, vec struct<j:array<bigint>,v:array<double>>")
    sums = {r.key: r for r in sum_vectors(rows, ["key"], "vec", "w").withColumn("unit", unit(F.col("vec"))).collect()}
    assert (sums[1].vec.j, sums[1].vec.v, sums[2].vec.j) == ([1, 3, 5], [2.0, 0.0, -5.0], [])
    np.testing.assert_allclose(sums[1].unit.v, np.array([2, 0, -5]) / np.sqrt(29))
    assert sums[2].unit.j == []


def shuffled(df):
    """How often the plan of ``df`` deals rows out by a key."""
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_profiles_shuffle_ratings_and_not_their_features(ws, monkeypatch):
    rated = ws.prepared.withColumn("r", F.col("ternary"))
    profiles = scoring.user_profiles(rated, ws.hybrid.vectors)
    assert shuffled(profiles) == 1
    monkeypatch.setattr(scoring, "SENT_WHOLE", -1)
    for a, b in zip(profiles.orderBy("user_id").collect(),
                    scoring.user_profiles(rated, ws.hybrid.vectors).orderBy("user_id").collect(), strict=True):
        assert (a.user_id, a.vec.j) == (b.user_id, b.vec.j)
        np.testing.assert_allclose(a.vec.v, b.vec.v, atol=1e-9)


def test_group_profiles_shuffle_whole_vectors(ws):
    profiles, members = ws.profiles(ws.hybrid), recommend.pair_groups(ws.prepared)
    assert shuffled(recommend.group_profiles(members, profiles)) - shuffled(members.join(profiles, "user_id")) == 1


def test_products_of_pairs_are_made_where_both_vectors_meet(ws, monkeypatch):
    pairs, profiles, vectors = ws.prepared.limit(300), ws.profiles(ws.hybrid), ws.hybrid.vectors
    products = shared_products(pairs, profiles, vectors)
    assert "hashpartitioning(user_id#0, j#0" not in re.sub(
        r"#\d+L?", "#0", products._jdf.queryExecution().executedPlan().toString())
    got = products.groupBy("user_id", "movie_id").agg(F.sum("product").alias("cosine")).toPandas()
    monkeypatch.setattr(sparse, "SENT_WHOLE", -1)
    assert shared_products(pairs, profiles, vectors).count() == products.count()
    users, movies = [df.toPandas().set_index(key)["vec"] for df, key in ((profiles, "user_id"), (vectors, "movie_id"))]
    both = [pd.Series([{"j": v["j"], "v": v["v"]} for v in side.loc[own]])
            for side, own in ((users, got["user_id"]), (movies, got["movie_id"]))]
    np.testing.assert_allclose(got["cosine"], np.diag(sparse_scores(*both)), atol=1e-9)


def test_ratings_stay_where_they_are_when_release_dates_are_compared(ws):
    clean = ws.clean_ratings
    assert shuffled(ratings_after_release(clean, ws.items)) == 0


def test_metrics_equal_those_of_the_single_jobs(spark, tiny, ws):
    found = evaluate.metrics(ws, ws.hybrid)
    cv = evaluate.cv_precision(spark, tiny).where("fold = -1").first()
    assert (found.cv_precision, found.cv_sd) == (pytest.approx(cv.precision), pytest.approx(cv.sd))
    assert found.precision_at_10 == evaluate.precision_at_n(spark, tiny).first().precision
    assert found.novelty == pytest.approx(evaluate.novelty(spark, tiny).first().novelty)


def test_text_models_cover_every_block(spark, tiny):
    rows = {r.model: r for r in evaluate.evaluate_text_models(spark, tiny).collect()}
    assert list(rows) == list(evaluate.TEXT_BLOCKS)
    assert all(0 < r.cv_precision < 1 and r.novelty > 0 for r in rows.values())


def test_blocks_need_weights(ws):
    with pytest.raises(ValueError, match="no weight"):
        feat.build_feature_space(ws.items, ws.blocks(["genres"]), {})


def test_hybrids_keep_their_laws(spark, tiny):
    """Without text features a model shares all of its own lists; with sentence vectors it is the tuned model."""
    rows = {r.model: r for r in evaluate.hybrid_text_models(spark, tiny).collect()}
    assert set(rows) == {"none", "embedding", *evaluate.TEXT_BLOCKS}
    assert rows["none"].shared == 1 and all(0 < r.shared < 1 for name, r in rows.items() if name != "none")
    assert rows["embedding"].novelty == pytest.approx(evaluate.novelty(spark, tiny).first().novelty, abs=1e-6)


@pytest.mark.parametrize("similarity", ["cosine", "pearson", "item_cosine"])
def test_screened_scores_are_never_too_low_and_exact_on_request(similarity):
    rng = np.random.default_rng(5)
    numbers = np.concatenate(([TOTAL, -1], np.arange(60)))

    def some(count: int) -> SparseRows:
        has = rng.random((count, len(numbers))) < np.linspace(1, 0.01, len(numbers))
        values = np.where(numbers < 0, 0.1, 1.0) * rng.normal(size=has.shape)
        return SparseRows(np.concatenate(([0], np.cumsum(has.sum(1)))), np.tile(numbers, (count, 1))[has], values[has])

    queries, items = some(90), some(250)
    want = sparse_scores(queries, items, similarity)
    screen = Screen(queries, items, similarity, 64)
    got = np.hstack([block.copy() for _, block in screen.blocks(0, 90)])
    assert (got >= want).all() and (got <= want + screen.slack[:, None]).all()
    rows, columns = np.indices(want.shape).reshape(2, -1)
    assert screen.exact(rows, columns, got.ravel()) == pytest.approx(want.ravel(), abs=1e-12)


def test_a_search_copies_each_side_as_rarely_as_memory_allows():
    users, movies = (3_000_000, 3 << 30), (140_000, 60 << 20)
    assert _tile_counts(users, movies, 1 << 26, (1024, 2048), 48) == (48, 1)
    assert _tile_counts(movies, users, 1 << 26, (1024, 2048), 48) == (1, 48)
    assert _tile_counts((2000, 1 << 20), (900, 1 << 19), 1 << 26, (1024, 2048), 48) == (2, 1)


def test_rough_scores_find_the_range_of_a_rank(ws):
    users = ws.profiles(ws.hybrid).select(F.col("user_id").alias("qid"), "vec")
    profiles, vectors = [df.toPandas()["vec"] for df in (users, ws.hybrid.vectors)]
    scores = np.sort(sparse_scores(profiles, vectors).ravel())
    rank = int(0.6 * len(scores))
    lo, hi = _range_of_ranks(users, ws.hybrid.vectors, "cosine", 4096, (rank, rank + 1))
    assert lo <= scores[rank] <= scores[rank + 1] <= hi
    assert hi - lo < 0.01


def test_scoring_rated_pairs_does_not_shuffle_their_features(spark):
    movies = spark.createDataFrame([(1, [1.0, 0.5]), (2, [0.2, 1.0])], "movie_id long, vec array<double>")
    rated = spark.createDataFrame([(1, 1, 1.0, 0, True), (1, 2, -1.0, 1, False)],
                                  "user_id long, movie_id long, r double, fold int, train boolean")
    plan = sparse.score_rated(rated, compare.sparse(movies), 2)._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(user_id#" in plan and not re.search(r"hashpartitioning\(user_id#\w+, j#", plan)


def test_a_quantile_of_all_scores_takes_two_passes(ws, monkeypatch):
    users = ws.profiles(ws.hybrid).select(F.col("user_id").alias("qid"), "vec")
    whole = scoring.all_pairs_quantile(users, ws.hybrid.vectors, 0.6)
    passes, histogram = [], scoring.score_histogram
    monkeypatch.setattr(scoring, "score_histogram", lambda *a, **k: passes.append(a) or histogram(*a, **k))
    assert scoring.all_pairs_quantile(users, ws.hybrid.vectors, 0.6, max_collect=whole[0] // 2) == whole
    assert len(passes) == 2


def test_each_pair_of_tiles_is_searched_in_its_own_task(spark):
    pairs = [(a, b, a + b) for a in range(3) for b in range(4)]
    sides = [spark.createDataFrame(pairs, f"_qt int, _it int, {key} long") for key in ("qid", "movie_id")]
    met = scoring._meet(*sides, 3, 4).applyInPandas(
        lambda q, i: pd.DataFrame({"_pair": [q["_pair"][0]], "task": [TaskContext.get().partitionId()]}),
        "_pair int, task int")
    assert sorted((r._pair, r.task) for r in met.collect()) == [(n, n) for n in range(12)]


def test_movies_left_out_of_a_search_are_sent_without_null_vectors(spark):
    items = spark.createDataFrame([(1, [1.0, 0.5])], "movie_id long, vec array<double>")
    for kind in (items, compare.sparse(items)):
        none = kind.select(scoring._no_vector(kind).alias("vec"))
        assert none.where("vec is null").count() == 0
        assert none.schema["vec"].dataType.simpleString() == kind.schema["vec"].dataType.simpleString()


def test_explaining_the_panel_sums_only_its_members_tastes(spark, tiny, monkeypatch):
    asked, profiles = [], cohorts.user_profiles
    monkeypatch.setattr(cohorts, "user_profiles", lambda *a: asked.append(profiles(*a)) or asked[0])
    series = {r.series for r in cohorts.explain_groups(spark, tiny).select("series").distinct().collect()}
    assert {str(r.user_id) for r in asked[0].select("user_id").collect()} >= series - {"recommended"}
    assert asked[0].count() <= 30


def test_lengths_of_full_vectors_are_divided_out_once(monkeypatch):
    rows = np.random.default_rng(3).normal(size=(30, 4))
    rows[7] = 0.0
    table = pa.table({"vec": pa.array(rows.tolist())})
    expected = scoring.score_matrix(rows, rows)
    monkeypatch.setattr(scoring, "score_matrix", None)
    found = np.hstack([block for _, block in scoring._blocks(table, table, "cosine", 8).blocks(0, 30)])
    assert np.allclose(found, expected, atol=1e-12)
