"""Mine hard negatives: rows of other labels that score nearly as high as an anchor's positives.

Rows and anchors are cut into tiles and each pair of tiles meets once. Within it
a threshold join runs over an inverted index. The index leaves out a row's last
dimensions where their norm proves that they alone reach no anchor's threshold.
Partial scores add up over the indexed dimensions; a row is dropped once the norms of
what remains can't lift it to any threshold. Thresholds start high and fall
until every anchor's windows are full or searched to their lower end.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.session import cut_lineage

TILE_ROWS = 16_384
TILE_ANCHORS = 4_096
ANCHORS_AT_ONCE = 256
DIMENSIONS_AT_ONCE = 8
FALL = 0.75
LOWEST_STEP = 0.1
PAIRS_AT_ONCE = 1 << 18
SLACK = 1e-9


def stacked(vectors: pd.Series, width: int) -> np.ndarray:
    """Vectors as rows of one matrix; missing last components are zero."""
    out = np.zeros((len(vectors), width), dtype=np.int64)
    for row, vector in zip(out, vectors):
        row[:len(vector)] = vector
    return out


def tails(x: np.ndarray) -> np.ndarray:
    """Column j holds the norm of each row from dimension j on; the last column is zero."""
    squares = np.cumsum(x[:, ::-1] ** 2, axis=1)[:, ::-1]
    return np.sqrt(np.concatenate((squares, np.zeros((len(x), 1))), axis=1))


class TileIndex:
    """The rows of a tile, ready for threshold joins."""

    def __init__(self, rows: np.ndarray):
        self.exact, self.x = rows, rows.astype(np.float64)
        self.tails = tails(self.x)

    def reaching(self, anchors: np.ndarray, low: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(row, anchor, score) of every pair whose inner product is at least ``low`` of its anchor."""
        q = anchors.astype(np.float64)
        q_tails = tails(q)
        low = low - SLACK * (1 + q_tails[:, 0] * self.tails[:, 0].max(initial=0))
        # a row's dimensions from the first tail below this length on can't reach any threshold by themselves
        length = np.min(np.where(low > 0, low / np.maximum(q_tails[:, 0], SLACK), -np.inf), initial=np.inf)
        indexed = (self.tails[:, :-1] >= length).sum(axis=1)
        rows = np.argsort(-indexed, kind="stable")
        rows = rows[indexed[rows] > 0] if length > 0 else rows
        scores = np.zeros((len(rows), len(q)))
        done = np.zeros(len(rows), dtype=np.int64)
        for start in range(0, self.x.shape[1], DIMENSIONS_AT_ONCE):
            end = min(start + DIMENSIONS_AT_ONCE, self.x.shape[1])
            listed = np.searchsorted(-indexed[rows], -start)  # rows with dimensions of this part in the index
            if not listed:
                break
            scores[:listed] += self.x[rows[:listed], start:end] @ q[:, start:end].T
            done[:listed] = end
            able = np.ones(len(rows), dtype=bool)
            able[:listed] = (scores[:listed] + np.outer(self.tails[rows[:listed], end], q_tails[:, end])
                             >= low).any(axis=1)
            if not able.all():
                rows, scores, done = rows[able], scores[able], done[able]
        i, j = np.nonzero(scores + self.tails[rows, done][:, None] * q_tails[:, done].T >= low)
        i = rows[i]
        exact = np.concatenate([np.zeros(0, np.int64), *[
            np.einsum("ij,ij->i", self.exact[i[at:at + PAIRS_AT_ONCE]], anchors[j[at:at + PAIRS_AT_ONCE]])
            for at in range(0, len(i), PAIRS_AT_ONCE)]])
        return i, j, exact


def fill_windows(index: TileIndex, ids: np.ndarray, labels: np.ndarray, anchors: np.ndarray, anchor_ids: np.ndarray,
                 anchor_labels: np.ndarray, lows: np.ndarray, highs: np.ndarray, same: bool,
                 most: int) -> list[tuple[np.ndarray, ...]]:
    """(anchor, window, row, score) of the tile's first ``most`` rows in each window of scores.

    ``lows`` and ``highs`` have a row per anchor and a column per window; a
    window that is not used has its low end above its high end. Only rows of
    the anchor's label count if ``same``, else only rows of other labels.
    """
    norms = np.linalg.norm(anchors.astype(np.float64), axis=1)
    top = np.minimum(norms * index.tails[:, 0].max(initial=0), highs.max(axis=1))
    floor = np.where(lows <= highs, lows, np.inf).min(axis=1)
    waiting, step, found = np.flatnonzero(floor < np.inf), FALL, []
    while len(waiting):
        low = np.maximum(top[waiting] * step, floor[waiting]) if step > LOWEST_STEP else floor[waiting]
        low = np.where(top[waiting] > 0, low, floor[waiting])
        i, j, score = index.reaching(anchors[waiting], low)
        asked = waiting[j]
        use = ((labels[i] == anchor_labels[asked]) == same) & (ids[i] != anchor_ids[asked]) & (score >= low[j])
        i, j, score = i[use], j[use], score[use]
        order = np.lexsort((ids[i], -score, j))
        i, j, score = i[order], j[order], score[order]
        full, lists = np.ones(len(waiting), dtype=bool), []
        for window in range(lows.shape[1]):
            lowest, highest = lows[waiting, window], highs[waiting, window]
            inside = np.flatnonzero((score >= lowest[j]) & (score <= highest[j]))
            own = j[inside]
            place = np.arange(len(own)) - np.searchsorted(own, own)
            full &= (np.bincount(own, minlength=len(waiting)) >= most) | (low <= lowest) | (lowest > highest)
            lists.append((window, inside[place < most]))
        for window, chosen in lists:
            chosen = chosen[full[j[chosen]]]
            found.append((waiting[j[chosen]], np.full(len(chosen), window), i[chosen], score[chosen]))
        waiting, step = waiting[~full], step * FALL
    return found


def first_in_windows(rows: DataFrame, anchors: DataFrame, same: bool, most: int) -> DataFrame:
    """(anchor_id, window, row_id, score, rank): each window's first ``most`` rows by score, then by id.

    ``rows`` has vec_id, label and vector; ``anchors`` also the arrays lows and highs.
    """
    row_tiles = max(1, -(-rows.count() // TILE_ROWS))
    anchor_tiles = max(1, -(-anchors.count() // TILE_ANCHORS))

    def tile(tiles: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(tiles)).cast("int")

    def every(tiles: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(tiles - 1)))

    left = rows.select("vec_id", "label", "vector", tile(row_tiles).alias("row_tile"),
                       every(anchor_tiles).alias("anchor_tile"))
    right = anchors.select(F.col("vec_id").alias("anchor_id"), F.col("label").alias("anchor_label"),
                           F.col("vector").alias("anchor"), "lows", "highs", every(row_tiles).alias("row_tile"),
                           tile(anchor_tiles).alias("anchor_tile"))

    def search(own: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        columns = ["anchor_id", "window", "row_id", "score"]
        if not len(own) or not len(asked):
            return pd.DataFrame(columns=columns).astype("int64")
        width = max(own["vector"].map(len).max(), asked["anchor"].map(len).max())
        ids, labels, index = own["vec_id"].to_numpy(), own["label"].to_numpy(), TileIndex(stacked(own["vector"], width))
        found = [pd.DataFrame(columns=columns).astype("int64")]
        for start in range(0, len(asked), ANCHORS_AT_ONCE):
            some = asked.iloc[start:start + ANCHORS_AT_ONCE]
            anchor_ids = some["anchor_id"].to_numpy()
            for anchor, window, row, score in fill_windows(
                    index, ids, labels, stacked(some["anchor"], width), anchor_ids, some["anchor_label"].to_numpy(),
                    np.stack(some["lows"].to_list()), np.stack(some["highs"].to_list()), same, most):
                found.append(pd.DataFrame(dict(zip(columns, (anchor_ids[anchor], window, ids[row], score)))))
        return pd.concat(found)

    keys = ["row_tile", "anchor_tile"]
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(
        search, "anchor_id long, window int, row_id long, score long")
    order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "row_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5,
                   least_percent: int = 80, scale: int = 256) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for training by contrast.

    ``vectors`` has vec_id, label and embedding, an array of any length. Each
    component x counts as floor(``scale`` * x), so scores, the inner products,
    are whole numbers; they are exact as long as they fit in 64 bits. Higher
    scores come first, ties by the smaller vec_id. An anchor's positives are its
    first ``positives`` other rows of its label. For each of them the first
    ``negatives`` rows of other labels are returned that score at most as high
    and at least ``least_percent`` of it; ranks count from one.

    Rows take no part if the vec_id, label or embedding is null or a
    component null or not finite. Rows that repeat a vec_id count as one, the
    smallest by label, then embedding. Components missing from a shorter vector
    are zero. Other columns are ignored; an empty table gives an empty result.
    """
    e = F.col("embedding")
    usable = (F.col("vec_id").isNotNull() & F.col("label").isNotNull() & e.isNotNull()
              & F.forall(e, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))))
    whole = F.transform(e, lambda v: F.floor(v.cast("double") * scale).cast("long"))
    rows = cut_lineage(vectors.withColumn("anchor", is_anchor).where(usable)
                       .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
                       .agg(F.min(F.struct("label", whole.alias("vector"),
                                           "anchor")).alias("row")).select("vec_id", "row.*"))
    anchors = rows.where("anchor").drop("anchor")
    least, most = -(1 << 63), (1 << 63) - 1
    open_window = anchors.select("*", F.array(F.lit(least)).alias("lows"), F.array(F.lit(most)).alias("highs"))
    best = cut_lineage(first_in_windows(rows, open_window, True, positives))

    # a window for each positive; unused ones are empty
    score, window = F.col("score"), F.col("rank") - 1
    low = F.when(score >= 0, F.expr(f"(score * {least_percent} + 99) div 100")).otherwise(F.lit(most))
    by_place = best.select("anchor_id", window.alias("place"), low.alias("low"), score.alias("high"))
    spread = by_place.groupBy("anchor_id").agg(F.map_from_entries(F.collect_list(
        F.struct("place", F.struct("low", "high")))).alias("ends"))
    places = F.array(*[F.lit(n) for n in range(positives)])
    asked = (anchors.join(spread, F.col("vec_id") == F.col("anchor_id"))
             .select("vec_id", "label", "vector",
                     F.transform(places, lambda n: F.coalesce(F.col("ends")[n]["low"], F.lit(most))).alias("lows"),
                     F.transform(places, lambda n: F.coalesce(F.col("ends")[n]["high"], F.lit(least))).alias("highs")))
    wrong = first_in_windows(rows, asked, False, negatives)
    return (wrong.withColumnRenamed("row_id", "negative_id").withColumnRenamed("score", "negative_score")
            .join(best.select("anchor_id", window.alias("window"), F.col("row_id").alias("positive_id"),
                              score.alias("positive_score")), ["anchor_id", "window"])
            .select("anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), "negative_id",
                    "positive_score", "negative_score"))
