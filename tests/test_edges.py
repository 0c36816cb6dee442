"""Large ids, measures without values, deep payloads and exports of many users."""

from __future__ import annotations

import json

import pytest
from compare import sparse
from pyspark.sql import functions as F

from reelrank.functions.quantiles import global_rank
from reelrank.operators.profiling import describe_measures
from reelrank.operators.ratings import export_rating_matrix
from reelrank.operators.recommend import pair_groups, recommend_from_seeds
from reelrank.operators.scoring import above_threshold, top_n
from reelrank.sources.payloads import flatten_payload_paths

FAR = 2 ** 60


def test_rated_items_of_users_with_large_ids_stay_out(spark):
    users = spark.createDataFrame([(FAR + 1, [1.0, 0.0]), (FAR + 2, [0.0, 1.0])], "qid long, vec array<double>")
    items = spark.createDataFrame([(1, [1.0, 0.1]), (2, [0.1, 1.0]), (3, [1.0, 1.0])], "movie_id long, vec array<double>")
    rated = spark.createDataFrame([(FAR + 1, 1), (FAR + 2, 3)], "qid long, movie_id long")
    best = {(r.qid, r["rank"]): r.movie_id for r in top_n(users, items, 2, exclude=rated).collect()}
    assert best == {(FAR + 1, 1): 3, (FAR + 1, 2): 2, (FAR + 2, 1): 2, (FAR + 2, 2): 1}
    above = above_threshold(users.withColumn("thr", F.lit(0.5)), items, exclude=rated).collect()
    assert {(r.qid, r.movie_id) for r in above} == {(FAR + 1, 3), (FAR + 2, 2)}


def test_users_pair_up_by_integer_division(spark):
    users = spark.createDataFrame([(FAR + k,) for k in range(4)], "user_id long")
    assert {r.user_id - FAR: r.group_id - FAR // 2 for r in pair_groups(users).collect()} == {0: 0, 1: 0, 2: 1, 3: 1}


def test_measure_without_values_has_a_row(spark):
    details = spark.createDataFrame([(0, 5), (0, 7)], "budget int, runtime int")
    rows = {r.measure: r for r in describe_measures(details, ["budget", "runtime"]).collect()}
    assert (rows["budget"].n, rows["budget"]["mean"], rows["runtime"].n, rows["runtime"].q50) == (0, None, 2, 6.0)


def test_payload_nested_eight_levels_deep_is_flattened(spark):
    """A made-up payload with objects in lists in objects."""
    deep = {"a": [{"b": [{"c": [{"d": [1, None, {"e": "x"}]}]}]}]}
    payload = {"id": 5, "title": "T", "empty": [], "nested": deep, "skip": {"me": 1}}
    frame = spark.createDataFrame([(5, json.dumps(payload))], "tmdb_id long, payload string").withColumn(
        "fetched_at", F.current_timestamp())
    got = {r.path: r.value for r in flatten_payload_paths(frame, exclude=["skip"]).collect()}
    stem = "nested_a0_b0_c0_d"
    assert got == {"id": "5", "title": "T", f"{stem}0": "1", f"{stem}1": None, f"{stem}2_e": "x"}


def test_export_holds_every_user(spark, tmp_path):
    cells = [(u, m, float(u + m)) for u in range(25) for m in range(4) if (u + m) % 3]
    frame = spark.createDataFrame(cells, "user_id long, movie_id long, z double")
    path = str(tmp_path / "matrix")
    wide = export_rating_matrix(frame, "z", path, width=10).collect()
    users = {(int(r.user_block), int(r.place)): int(r.user_id)
             for r in spark.read.option("header", True).csv(f"{path}_users").collect()}
    got = {(users[r.user_block, k], r.movie_id, r[f"c{k}"]) for r in wide for k in range(10) if r[f"c{k}"] is not None}
    assert got == set(cells)
    assert spark.read.option("header", True).csv(path).count() == len(wide)


def test_ranks_are_long(spark):
    assert dict(global_rank(spark.range(5), [F.col("id")]).dtypes)["rank"] == "bigint"


def test_answered_request_without_features_gets_rows_with_score_zero(spark):
    titles = spark.createDataFrame([(k, f"Film {k} (2011)") for k in range(1, 9)], "movie_id long, title string")
    vectors = spark.createDataFrame([(k, [1.0, float(k)]) for k in range(5, 9)], "movie_id long, vec array<double>")
    asks = spark.createDataFrame([(1, 1, ["Film 1 (2011)", "Film 2 (2011)"], []), (1, 2, ["Film 3 (2011)"], [])],
                                 "request_id long, person int, liked array<string>, disliked array<string>"
                                 ).withColumn("made_at", F.current_timestamp())
    answer = recommend_from_seeds(asks, titles, sparse(vectors), n=3)
    rows = next(v for v in vars(answer).values() if "score" in v.columns).collect()
    assert len(rows) == 3 and all(r.score == pytest.approx(0) for r in rows)
