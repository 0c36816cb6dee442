"""Taste profiles and similarity scoring.

Profiles are sums (not means) of rating times item vector, in sparse form
(see :mod:`reelrank.operators.sparse`).

All-pairs scoring never materialises user-by-item rows. Queries (users,
groups, seeds) and items are hashed into tiles; every (query tile, item
tile) pair meets in one task that scores the two block by block (see
:mod:`reelrank.operators.blocks`), leaves out excluded items and emits only a
local top-n (or a histogram of scores). Tile sizes bound the memory of a task
whatever the data size; with more than one item tile a per-query window
merges the local lists.

Known pairs (cross-validation, precision at N) are scored by joins on the
features that both sides have.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from reelrank.functions.quantiles import value_at_rank
from reelrank.operators.blocks import Screen, Whole, best_items, dense_rows
from reelrank.operators.sparse import SENT_WHOLE, SparseRows, empty, sparse_scores, stored, sum_vectors
from reelrank.session import materialise

SIMILARITIES = ("cosine", "pearson", "item_cosine", "neg_euclidean")
ZERO_NORM = 1e-12
#: Queries scored at once with a block of items, few enough for the scores to stay in the processor's cache.
ROWS_AT_ONCE = 256


def user_profiles(ratings: DataFrame, vectors: DataFrame, value: str = "r",
                  key: str | list[str] = "user_id") -> DataFrame:
    """(key..., vec): sum over the key's rated items of ``value`` times the item vector.

    Items without a vector add nothing. Only the ratings are shuffled, unless
    the items' vectors are too large to be sent whole to every machine.
    """
    keys = [key] if isinstance(key, str) else list(key)
    rated = ratings.select(*keys, "movie_id", F.col(value).cast("double").alias("_r"))
    vectors = vectors.select("movie_id", "vec")
    if stored(vectors)[1] <= SENT_WHOLE:
        rated, vectors = rated.repartition(*keys), F.broadcast(vectors)
    return sum_vectors(rated.join(vectors, "movie_id"), keys, "vec", "_r")


def unit(vec: Column) -> Column:
    """The vector divided by its length; a zero vector stays zero."""
    norm = F.sqrt(F.aggregate(vec, F.lit(0.0), lambda acc, x: acc + x * x))
    return F.when(norm > ZERO_NORM, F.transform(vec, lambda x: x / norm)).otherwise(
        F.transform(vec, lambda x: x * 0.0))


def score_matrix(Q: np.ndarray, I: np.ndarray, similarity: str = "cosine") -> np.ndarray:
    """Scores of every dense query row against every dense item row."""
    if similarity == "neg_euclidean":
        sq = (Q * Q).sum(1)[:, None] + (I * I).sum(1)[None, :] - 2.0 * (Q @ I.T)
        return -np.sqrt(np.maximum(sq, 0.0))
    if similarity != "cosine":
        raise ValueError("dense vectors are compared by cosine or distance only")
    lengths = np.outer(np.linalg.norm(Q, axis=1), np.linalg.norm(I, axis=1))
    able = np.outer(np.linalg.norm(Q, axis=1) > ZERO_NORM, np.linalg.norm(I, axis=1) > ZERO_NORM)
    return np.divide(Q @ I.T, lengths, out=np.zeros_like(lengths), where=able)


def _stack(series: pd.Series, width: int) -> np.ndarray:
    if len(series) == 0:
        return np.zeros((0, width))
    return np.vstack([np.asarray(v, dtype=float) for v in series])


def tile_scores(queries: pd.Series, items: pd.Series, similarity: str,
                sizes: tuple[int, int] | None = None) -> np.ndarray:
    """Scores of a tile's queries with its items, whose vectors are both dense arrays or both sparse."""
    if isinstance(items.iloc[0], dict):
        return sparse_scores(queries, items, similarity, sizes)
    dense = _stack(items, 0)
    return score_matrix(_stack(queries, dense.shape[1]), dense, similarity)


def _unit_rows(rows: np.ndarray) -> np.ndarray:
    lengths = np.linalg.norm(rows, axis=1, keepdims=True)
    return np.divide(rows, lengths, out=np.zeros_like(rows), where=lengths > ZERO_NORM)


def _blocks(queries: pa.Table, items: pa.Table, similarity: str, width: int,
            sizes: tuple[int, int] | None = None) -> Whole | Screen:
    """The scores of a tile's queries with its items, ``width`` items at a time."""
    q, i = [t["vec"].combine_chunks() for t in (queries, items)]
    if not pa.types.is_struct(i.type):
        q, i = dense_rows(q), dense_rows(i)
        if similarity == "cosine":  # lengths are divided out once, not for every pair
            return Whole(_unit_rows(q), _unit_rows(i), lambda a, b: a @ b.T, width)
        return Whole(q, i, partial(score_matrix, similarity=similarity), width)
    q, i = SparseRows.of(q), SparseRows.of(i)
    if sizes is not None:
        return Whole(q, i, partial(sparse_scores, similarity=similarity, sizes=sizes), width)
    return Screen(q, i, similarity, width)


TOPN_SCHEMA = "qid long, movie_id long, score double, rank int"


def _tiles(count: int, size: int) -> int:
    return max(1, math.ceil(count / max(1, size)))


def _tile_counts(queries: tuple[int, int], items: tuple[int, int], tile_bytes: int, rows: tuple[int, int],
                 tasks: int) -> tuple[int, int]:
    """Tiles of the queries and of the items, whose (rows, bytes) are given.

    Each tile of one side takes a copy of the whole other side. So there are as
    few as ``tile_bytes`` allow, and where these are too few for ``tasks``,
    the larger side is cut further, down to the ``rows`` that are scored at once.
    """
    counts = [_tiles(side[1], tile_bytes) for side in (queries, items)]
    larger = int(items[1] > queries[1])
    most = _tiles((queries, items)[larger][0], rows[larger])
    counts[larger] = max(counts[larger], min(most, math.ceil(tasks / counts[1 - larger])))
    return counts[0], counts[1]


def _tile_of(col: str, tiles: int) -> Column:
    """Tile number of a key, as int like the exploded tile numbers it is grouped with."""
    return F.pmod(F.xxhash64(col), F.lit(tiles)).cast("int")


def _no_vector(items: DataFrame) -> Column:
    """An empty vector like those of ``items``: long runs of null ones are slow to send to Python."""
    kind = items.schema["vec"].dataType
    return empty() if isinstance(kind, T.StructType) else F.array().cast(kind)


def _meet(queries: DataFrame, items: DataFrame, tq: int, ti: int):
    """The rows of both sides by pair of tiles (``_qt``, ``_it``), each pair in a task of its own.

    Hashed to tasks, some would get several pairs while others get none.
    """
    pair = (F.col("_qt") * ti + F.col("_it")).alias("_pair")
    q, i = [side.select(pair, *[c for c in side.columns if c not in ("_qt", "_it")])
            .repartitionById(tq * ti, "_pair").groupBy("_pair") for side in (queries, items)]
    return q.cogroup(i)


def _tiled(queries: DataFrame, items: DataFrame, tq: int, ti: int):
    """Pair every query tile with every item tile (block matrix layout).

    Each query row is copied to the ti item tiles and each item row to the
    tq query tiles, so every (query, item) pair meets in exactly one group.
    Columns are re-aliased so that both sides may come from one DataFrame.
    """
    q = queries.select(*[F.col(c).alias(c) for c in queries.columns])
    i = items.select(*[F.col(c).alias(c) for c in items.columns])
    q = (q.withColumn("_qt", _tile_of("qid", tq))
         .withColumn("_it", F.explode(F.sequence(F.lit(0), F.lit(ti - 1)))))
    i = (i.withColumn("_it", _tile_of("movie_id", ti))
         .withColumn("_qt", F.explode(F.sequence(F.lit(0), F.lit(tq - 1)))))
    return _meet(q, i, tq, ti)


def top_n(queries: DataFrame, items: DataFrame, n: int, similarity: str = "cosine",
          sizes: tuple[int, int] | None = None, tile_bytes: int = 1 << 26, query_rows: int = 1024,
          item_tile: int = 2048, exclude: DataFrame | None = None, store: bool = True) -> DataFrame:
    """Best ``n`` items per query by (score rounded to 9 places desc, movie_id asc).

    ``queries`` has (qid long, vec); ``items`` has (movie_id long, vec); both
    vectors are dense arrays or sparse. ``exclude`` holds (qid, movie_id) pairs to
    leave out. Each excluded pair is sent to the one tile pairing where
    that query meets that item, as an extra row on the item side, so no
    query's excluded list is ever gathered in one place. A task holds
    ``tile_bytes`` of queries and of items and scores ``query_rows`` with
    ``item_tile`` of them at a time. Both sides are read more than once; without
    ``store`` they are taken to be stored already.
    """
    if similarity not in SIMILARITIES:
        raise ValueError(f"similarity must be one of {SIMILARITIES}")
    queries, items = queries.select("qid", "vec"), items.select("movie_id", "vec")
    if store:
        queries, items = materialise(queries), materialise(items)
    q_size, i_size = stored(queries), stored(items)
    if q_size[0] == 0 or i_size[0] == 0:
        return queries.sparkSession.createDataFrame([], TOPN_SCHEMA)
    tq, ti = _tile_counts(q_size, i_size, tile_bytes, (query_rows, item_tile),
                          4 * queries.sparkSession.sparkContext.defaultParallelism)
    q = (queries.select(F.col("qid").alias("qid"), F.col("vec").alias("vec"))
         .withColumn("_qt", _tile_of("qid", tq))
         .withColumn("_it", F.explode(F.sequence(F.lit(0), F.lit(ti - 1)))))
    i = (items.select(F.col("movie_id").alias("movie_id"), F.col("vec").alias("vec"),
                      F.lit(0).cast("long").alias("ex_qid"), F.lit(False).alias("excluded"))
         .withColumn("_it", _tile_of("movie_id", ti))
         .withColumn("_qt", F.explode(F.sequence(F.lit(0), F.lit(tq - 1)))))
    if exclude is not None:
        ex = exclude.select(F.col("movie_id").cast("long").alias("movie_id"),
                            _no_vector(items).alias("vec"),
                            F.col("qid").cast("long").alias("ex_qid"), F.lit(True).alias("excluded"))
        ex = (ex.withColumn("_it", _tile_of("movie_id", ti))
              .withColumn("_qt", _tile_of("ex_qid", tq)))
        i = i.unionByName(ex)

    def kernel(q: pa.Table, i: pa.Table) -> pa.Table:
        out = pa.schema([("qid", pa.int64()), ("movie_id", pa.int64()), ("score", pa.float64()), ("rank", pa.int32())])
        own = i.filter(pc.invert(i["excluded"])).sort_by("movie_id")
        if not q.num_rows or not own.num_rows:
            return out.empty_table()
        qids, ids = q["qid"].to_numpy(), own["movie_id"].to_numpy()
        ex = i.filter(i["excluded"])
        rows = pd.Index(qids).get_indexer(ex["ex_qid"].to_numpy())
        columns = np.minimum(np.searchsorted(ids, ex["movie_id"].to_numpy()), len(ids) - 1)
        hit = (rows >= 0) & (ids[columns] == ex["movie_id"].to_numpy())
        scores = _blocks(q, own, similarity, item_tile, sizes)
        found = [np.concatenate(part) for part in zip(*best_items(
            scores, len(qids), (rows[hit], columns[hit]), n, min(query_rows, ROWS_AT_ONCE)))]
        return pa.table([qids[found[0]], ids[found[1]], found[2], found[3].astype(np.int32)], schema=out)

    out = _meet(q, i, tq, ti).applyInArrow(kernel, TOPN_SCHEMA)
    if ti > 1:
        w = Window.partitionBy("qid").orderBy(F.round("score", 9).desc(), F.col("movie_id"))
        out = (out.withColumn("rank", F.row_number().over(w).cast("int"))
               .where(F.col("rank") <= n))
    return out


ABOVE_SCHEMA = "qid long, movie_id long, score double"


def above_threshold(queries: DataFrame, items: DataFrame, similarity: str = "cosine",
                    query_tile: int = 2048, item_tile: int = 8192,
                    exclude: DataFrame | None = None) -> DataFrame:
    """Every (query, item) whose score (9 decimals) is at least the query's ``thr``.

    ``queries`` has (qid, vec, thr). Tiled like :func:`top_n`; excluded
    pairs travel to their tile as extra item-side rows.
    """
    queries = materialise(queries.select("qid", "vec", "thr"))
    items = materialise(items.select("movie_id", "vec"))
    nq, ni = queries.count(), items.count()
    if nq == 0 or ni == 0:
        return queries.sparkSession.createDataFrame([], ABOVE_SCHEMA)
    tq, ti = _tiles(nq, query_tile), _tiles(ni, item_tile)
    q = (queries.select(F.col("qid").alias("qid"), F.col("vec").alias("vec"),
                        F.col("thr").alias("thr"))
         .withColumn("_qt", _tile_of("qid", tq))
         .withColumn("_it", F.explode(F.sequence(F.lit(0), F.lit(ti - 1)))))
    i = (items.select(F.col("movie_id").alias("movie_id"), F.col("vec").alias("vec"),
                      F.lit(0).cast("long").alias("ex_qid"), F.lit(False).alias("excluded"))
         .withColumn("_it", _tile_of("movie_id", ti))
         .withColumn("_qt", F.explode(F.sequence(F.lit(0), F.lit(tq - 1)))))
    if exclude is not None:
        ex = exclude.select(F.col("movie_id").cast("long").alias("movie_id"),
                            _no_vector(items).alias("vec"),
                            F.col("qid").cast("long").alias("ex_qid"), F.lit(True).alias("excluded"))
        i = i.unionByName(ex.withColumn("_it", _tile_of("movie_id", ti))
                          .withColumn("_qt", _tile_of("ex_qid", tq)))

    def kernel(qpdf: pd.DataFrame, ipdf: pd.DataFrame) -> pd.DataFrame:
        empty = pd.DataFrame({"qid": [], "movie_id": [], "score": []})
        mask = ~ipdf["excluded"].astype(bool)
        if qpdf.empty or ipdf.empty or not mask.any():
            return empty
        idf = ipdf[mask].sort_values("movie_id")
        ids = idf["movie_id"].to_numpy(np.int64)
        S = tile_scores(qpdf["vec"], idf["vec"], similarity)
        R = np.round(S, 9)
        ex = ipdf[~mask]
        if len(ex):
            qpos = pd.Series(np.arange(len(qpdf)), index=qpdf["qid"].to_numpy(np.int64))
            rows = qpos.reindex(ex["ex_qid"].to_numpy(np.int64)).to_numpy()
            cols = np.searchsorted(ids, ex["movie_id"].to_numpy(np.int64))
            ok = ~np.isnan(rows) & (cols < len(ids))
            rows, cols = rows[ok].astype(np.int64), cols[ok]
            hit = ids[cols] == ex["movie_id"].to_numpy(np.int64)[ok]
            R[rows[hit], cols[hit]] = -np.inf
        thr = np.round(qpdf["thr"].to_numpy(float), 9)[:, None]
        r, c = np.nonzero(R >= thr)
        return pd.DataFrame({"qid": qpdf["qid"].to_numpy(np.int64)[r], "movie_id": ids[c],
                             "score": S[r, c]})

    return _meet(q, i, tq, ti).applyInPandas(
        kernel, ABOVE_SCHEMA)


HIST_SCHEMA = "bucket long, c long, mn double, mx double"


def score_histogram(queries: DataFrame, items: DataFrame, lo: float, hi: float, buckets: int,
                    similarity: str = "cosine", tile_bytes: int = 1 << 26, query_rows: int = 1024,
                    item_tile: int = 2048, collect_values: bool = False, rough: bool = False,
                    ends: bool = True) -> DataFrame:
    """Counts of all query-by-item scores in equal-width buckets of [lo, hi].

    Scores below ``lo`` fall in bucket -1 and above ``hi`` in ``buckets``;
    with ``collect_values`` the scores inside [lo, hi] are emitted instead
    (one row each in bucket 0, used only once the range holds few values),
    beside the count of those below. ``rough`` counts scores that may be too
    high, by at most the highest ``mx``. Without ``ends`` the least and the
    highest score of each of several buckets are left out.
    """
    queries = queries.select("qid", "vec")
    items = items.select("movie_id", "vec")
    tq, ti = _tile_counts(stored(queries), stored(items), tile_bytes, (query_rows, item_tile),
                          4 * queries.sparkSession.sparkContext.defaultParallelism)
    width = (hi - lo) / buckets if hi > lo else 1.0
    schema = pa.schema([("bucket", pa.int64()), ("c", pa.int64()), ("mn", pa.float64()), ("mx", pa.float64())])

    def kernel(q: pa.Table, i: pa.Table) -> pa.Table:
        if not q.num_rows or not i.num_rows:
            return schema.empty_table()
        scores = _blocks(q, i, similarity, item_tile)
        # the last two are for scores below and above the range
        counts, values = np.zeros(buckets + 2, np.int64), []
        low, high = np.full(buckets + 2, np.inf), np.full(buckets + 2, -np.inf)
        at_once = min(query_rows, ROWS_AT_ONCE)
        for first in range(0, q.num_rows, at_once):
            last = min(first + at_once, q.num_rows)
            for start, block in scores.blocks(first, last):
                if rough:
                    block -= lo
                    block *= 1 / width
                    np.clip(block, 0, buckets - 1, out=block)
                    counts[:buckets] += np.bincount(block.ravel().astype(np.int64), minlength=buckets)
                    continue
                if isinstance(scores, Whole):
                    exact = block.ravel()
                    below = np.count_nonzero(exact < lo)
                else:
                    down, up = block.dtype.type(-np.inf), block.dtype.type(np.inf)
                    least = np.nextafter(block.dtype.type(lo), down)
                    most = np.nextafter((hi + scores.slack[first:last]).astype(block.dtype), up)
                    r, c = np.divmod(np.flatnonzero((block >= least) & (block <= most[:, None])), block.shape[1])
                    exact = scores.exact(first + r, start + c, block[r, c])
                    below = np.count_nonzero(block < least) + np.count_nonzero(exact < lo)
                within = exact.min(initial=np.inf) >= lo and exact.max(initial=-np.inf) <= hi
                inside = exact if within else exact[(exact >= lo) & (exact <= hi)]
                counts[buckets:] += below, block.size - below - len(inside)
                if collect_values:
                    values.append(inside)
                    continue
                if buckets == 1:
                    counts[0] += len(inside)
                    low[0], high[0] = min(low[0], inside.min(initial=np.inf)), max(high[0], inside.max(initial=-np.inf))
                    continue
                at = np.minimum((inside - lo) / width, buckets - 1).astype(np.int64)
                counts[:buckets] += np.bincount(at, minlength=buckets)
                if ends:
                    np.minimum.at(low, at, inside)
                    np.maximum.at(high, at, inside)
        if collect_values:
            found = np.concatenate([[-np.inf], *values])  # the first row is for all scores below the range
            number = np.where(np.arange(len(found)) == 0, counts[buckets], 1)
            return pa.table([np.where(np.isneginf(found), -1, 0), number, found, found], schema=schema)
        if rough:
            high[:] = scores.slack.max()
        used = np.flatnonzero(counts)
        return pa.table([np.where(used == buckets, -1, np.minimum(used, buckets)), counts[used],
                         low[used], high[used]], schema=schema)

    return _tiled(queries, items, tq, ti).applyInArrow(kernel, HIST_SCHEMA)


def _range_of_ranks(queries: DataFrame, items: DataFrame, similarity: str, buckets: int,
                    ranks: tuple[int, int], counted: bool = False) -> tuple:
    """A narrow range that holds the cosines or correlations of two successive ranks, from rough scores.

    If ``counted``, a number follows that is no less than that of the scores in this range.
    """
    lo, hi = -1.001, 1.001
    rows = (score_histogram(queries, items, lo, hi, buckets, similarity, rough=True)
            .groupBy("bucket").agg(F.sum("c").alias("c"), F.max("mx").alias("slack")).orderBy("bucket").collect())
    ends = np.cumsum([r.c for r in rows])
    first, last = [rows[int(np.searchsorted(ends, rank, side="right"))].bucket for rank in ranks]
    width, slack = (hi - lo) / buckets, max(r.slack for r in rows)
    # single precision may also put a score into the bucket beside its own
    start, end = lo + (first - 1) * width - slack - 1e-6, lo + (last + 2) * width + 1e-6
    if not counted:
        return start, end
    return start, end, sum(r.c for r in rows if start - 2 * width <= lo + r.bucket * width <= end + slack + width)


def all_pairs_quantile(queries: DataFrame, items: DataFrame, q: float,
                       similarity: str = "cosine", buckets: int = 65536,
                       max_collect: int = 1 << 24) -> tuple[int, float | None]:
    """(pairs, interpolated q-quantile) of every query-by-item score, exactly.

    Cosine and Pearson scores lie in [-1, 1]. Rough scores of sparse vectors
    tell which small part of that range to look at; exact scores are then
    computed there only. While the range may hold more than ``max_collect``
    scores, a further pass narrows it to the bucket with the needed ranks. The
    scores in it are then stored and searched. Only bucket counts and a
    bounded set of scores ever reach the driver. Each pass reads both sides, so
    they should be stored.
    """
    queries, items = queries.select("qid", "vec"), items.select("movie_id", "vec")
    n = queries.count() * items.count()
    if n == 0:
        return 0, None
    h = q * (n - 1)
    ranks = math.floor(h), min(math.floor(h) + 1, n - 1)
    lo, hi, inside = -math.inf, math.inf, n
    if n > max_collect:
        if similarity not in ("cosine", "pearson", "item_cosine"):
            lo, hi = score_histogram(queries, items, -1e300, 1e300, 1, similarity).agg(F.min("mn"), F.max("mx")).first()
        elif isinstance(items.schema["vec"].dataType, T.StructType):
            lo, hi, inside = _range_of_ranks(queries, items, similarity, buckets, ranks, counted=True)
        else:
            lo, hi = -1.0 - 1e-9, 1.0 + 1e-9
    while inside > max_collect and lo < hi:
        rows = (score_histogram(queries, items, lo, hi, buckets, similarity).where(F.col("bucket") < buckets)
                .groupBy("bucket").agg(F.sum("c").alias("c"), F.min("mn").alias("mn"), F.max("mx").alias("mx"))
                .orderBy("bucket").collect())
        ends = np.cumsum([r.c for r in rows])
        low, high = [rows[int(np.searchsorted(ends, rank, side="right"))] for rank in ranks]
        if low.bucket != high.bucket:  # the last score of one bucket and the first of the next
            return n, low.mx + (h - ranks[0]) * (high.mn - low.mx)
        lo, hi, inside = low.mn, low.mx, low.c
    if lo == hi:
        return n, lo
    scores = materialise(score_histogram(queries, items, lo, hi, 1, similarity, collect_values=True))
    own = F.col("bucket") == 0
    below, lo, hi = scores.agg(F.sum(F.when(~own, F.col("c"))), F.min(F.when(own, F.col("mn"))),
                               F.max(F.when(own, F.col("mx")))).first()
    low, high = [value_at_rank(scores.where(own).select(F.col("mn").alias("x")), rank, lo, hi, below)
                 for rank in ranks]
    return n, low + (h - ranks[0]) * (high - low)
