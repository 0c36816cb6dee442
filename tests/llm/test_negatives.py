"""Hard negatives against scores of all pairs."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelrank.llm import negatives
from reelrank.llm.negatives import TileIndex, hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int"


def by_hand(rows, every):
    good = [(i, np.floor(256 * np.array(v, dtype=np.float32).astype(float)).astype(int), label) for i, v, label in rows
            if v is not None and label is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for i, v, label in good:
        if i % every:
            continue
        scored = sorted((-int(v @ w), j, other == label) for j, w, other in good if j != i)
        for ps, p, _ in [s for s in scored if s[2]][:5]:
            window = [s for s in scored if not s[2] and 80 * -ps <= 100 * -s[0] <= 100 * -ps][:5]
            out += [(i, p, rank, n, -ps, -ns) for rank, (ns, n, _) in enumerate(window, 1)]
    return sorted(out)


@pytest.mark.parametrize("tile", [16_384, 90])
def test_equals_scores_of_all_pairs(spark, monkeypatch, tile):
    monkeypatch.setattr(negatives, "TILE_ROWS", tile)
    monkeypatch.setattr(negatives, "TILE_ANCHORS", tile)
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(6, 20))
    rows = [(i, (0.1 * (centres[i % 6] + rng.normal(size=20) * rng.choice([0.1, 0.6, 1.5]))).tolist(),
             int(rng.integers(0, 4))) for i in range(600)]
    rows += [(600 + i, rows[i][1], rows[i][2]) for i in range(40)]  # ties
    rows += [(700, None, 1), (705, [0.0] * 20, 1), (710, [None] + [0.1] * 19, 1), (715, [float("nan")] * 20, 2),
             (720, [0.1] * 20, None), (725, [float("inf")] * 20, 2), (730, [-0.2] * 20, 9), (735, [0.3] * 20, 7)]
    found = hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 5 == 0).collect()
    expected = by_hand(rows, 5)
    assert sorted(map(tuple, found)) == expected and len(expected) > 500


def test_threshold_join_finds_every_pair_and_skips_rows():
    rng = np.random.default_rng(2)
    x = (rng.normal(size=(400, 64)) * 30 * np.geomspace(1, 0.05, 64)).astype(np.int64)
    q = x[:50]
    low = np.full(50, 6000.0)
    i, j, score = TileIndex(x).reaching(q, low)
    every = x @ q.T
    assert {(a, b) for a, b, s in zip(i.tolist(), j.tolist(), score) if s >= 6000} == set(
        zip(*[p.tolist() for p in np.nonzero(every >= 6000)]))
    assert (score == every[i, j]).all() and len(i) < every.size / 10


def test_small_and_repeated_rows(spark):
    rows = [(0, [0.5, 0.5], 1), (0, [0.5, 0.5], 1), (1, [0.5], 1), (2, [0.45, 0.0], 2), (None, [1.0, 1.0], 2)]
    vectors = spark.createDataFrame(rows, SCHEMA).withColumn("row", F.lit(1)).withColumn("anchor", F.lit("x"))
    found = hard_negatives(vectors, F.col("vec_id") == 0).collect()
    assert [tuple(r) for r in found] == [(0, 1, 1, 2, 128 * 128, 128 * 115)]
    assert hard_negatives(vectors.limit(0), F.lit(True)).count() == 0
