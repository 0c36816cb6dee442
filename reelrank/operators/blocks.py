"""Scores of a tile's queries with its items, one block of both at a time.

Most scores only have to be known well enough to be passed over. For sparse
vectors, :class:`Screen` therefore computes them in single precision and gives
exact scores of the cells that a caller picks. :class:`Whole` does the same
for vectors and similarities whose blocks are exact from the start.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

from reelrank.operators.sparse import SparseRows, signs_of, squares

EXACT_AT_ONCE = 1 << 16
#: A feature is laid out as a matrix if at least one in so many pairs of a query and an item share it.
SHARED_BY = 128
MATRIX_CELLS = 1 << 26


def _inverse(x: np.ndarray) -> np.ndarray:
    return np.divide(1.0, x, out=np.zeros_like(x), where=x > 0)


def _runs(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions of all runs, one run after the other."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


def dense_rows(vectors: pa.Array) -> np.ndarray:
    """Arrays of one length as the rows of a matrix."""
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(vectors), -1)


class Whole:
    """Blocks of exact scores from ``score``, a function of some queries and some items."""

    def __init__(self, queries, items, score: Callable, width: int):
        self.queries, self.items, self.score, self.width = queries, items, score, width
        self.slack = np.zeros(len(queries))

    def blocks(self, first: int, last: int) -> Iterator[tuple[int, np.ndarray]]:
        for start in range(0, len(self.items), self.width):
            yield start, self.score(self.queries[first:last], self.items[start:start + self.width])

    def exact(self, rows: np.ndarray, columns: np.ndarray, scores: np.ndarray) -> np.ndarray:
        return scores


class Screen:
    """Blocks of scores of sparse vectors, each too high by at most the query's ``slack``, never too low.

    A block is only good until the next one is asked for.

    Features that many pairs share are multiplied as matrices. For the others,
    each value of a query is added to the items that have the feature.
    """

    def __init__(self, queries: SparseRows, items: SparseRows, similarity: str, width: int):
        self.width, self.count = width, len(items)
        q_rows, q_numbers, q_values = queries.cells()
        i_rows, i_numbers, i_values = items.cells()
        of_total = -1.0 if similarity == "pearson" else 0.0
        q_square = squares(q_rows, signs_of(q_numbers, of_total), q_values, len(queries))
        i_signs = signs_of(i_numbers, of_total)
        i_square = squares(i_rows, i_signs, i_values, len(items))
        # a mean of unit profiles is left as it is: its product is then the mean of their cosines
        q_scale = (q_square > 0).astype(float) if similarity == "item_cosine" else np.sqrt(q_square)
        q_values = q_values * _inverse(q_scale)[q_rows]
        i_values = i_signs * i_values * _inverse(np.sqrt(i_square))[i_rows]
        used = i_values != 0
        i_rows, i_numbers, i_values = i_rows[used], i_numbers[used], i_values[used]
        index, places, uses = np.unique(i_numbers, return_inverse=True, return_counts=True)
        at = np.searchsorted(index, q_numbers)
        known = np.flatnonzero((at < len(index)) & (q_values != 0))
        known = known[index[at[known]] == q_numbers[known]]
        q_rows, at, q_values = q_rows[known], at[known], q_values[known]

        self.features = len(index)
        keys = q_rows * self.features + at
        order = np.argsort(keys, kind="stable")
        self.q_keys, self.q_cells = keys[order], q_values[order]
        self.i_starts = np.searchsorted(i_rows, np.arange(len(items) + 1))
        self.i_places, self.i_cells = places, i_values

        shared = uses * np.bincount(at, minlength=len(index)).astype(float)
        common = shared * SHARED_BY >= max(1, len(queries)) * len(items)
        room = MATRIX_CELLS // max(1, len(items))
        if common.sum() > room:
            common[np.argsort(-shared, kind="stable")[room:]] = False
        column = np.cumsum(common) - 1
        self.k = int(common.sum())
        q_length = np.sqrt(np.bincount(q_rows, q_values * q_values, len(queries)))
        i_length = np.sqrt(np.bincount(i_rows, i_values * i_values, len(items)))
        self.known = q_length > 0
        terms = self.k + 8 + int(np.diff(self.i_starts).max(initial=0))
        # every rounding of a sum is at most this share of the two lengths; the last column adds it
        self.error = terms * 2.0 ** -23 * q_length
        self.slack = 2.0 * self.error * i_length.max(initial=0.0)
        dense = common[places]
        self.right = np.zeros((self.k + 1, len(items)), dtype=np.float32)
        self.right[column[places[dense]], i_rows[dense]] = i_values[dense]
        self.right[self.k] = i_length

        dense_q = common[at]
        self.dense = q_rows[dense_q], column[at[dense_q]], q_values[dense_q]
        self.rare = q_rows[~dense_q], at[~dense_q], q_values[~dense_q]
        blocks = -(-len(items) // width)
        keys = i_rows[~dense] // width * self.features + places[~dense]
        order = np.argsort(keys, kind="stable")
        self.having, self.amounts = i_rows[~dense][order] % width, i_values[~dense][order]
        self.having_starts = np.concatenate(([0], np.cumsum(np.bincount(keys, minlength=blocks * self.features))))

    def blocks(self, first: int, last: int) -> Iterator[tuple[int, np.ndarray]]:
        rows, columns, values = self.dense
        own = slice(*np.searchsorted(rows, [first, last]))
        left = np.zeros((last - first, self.k + 1), dtype=np.float32)
        left[rows[own] - first, columns[own]] = values[own]
        left[:, self.k] = self.error[first:last]
        rows, places, values = self.rare
        own = slice(*np.searchsorted(rows, [first, last]))
        rows, places, values = rows[own] - first, places[own], values[own]
        room = np.empty((last - first) * self.width, dtype=np.float32)  # one for all blocks, as fresh memory is slow
        for block, start in enumerate(range(0, self.count, self.width)):
            right = self.right[:, start:start + self.width]
            scores = np.matmul(left, right, out=room[:len(left) * right.shape[1]].reshape(len(left), -1))
            at = block * self.features + places
            sizes = self.having_starts[at + 1] - self.having_starts[at]
            cells = _runs(self.having_starts[at], sizes)
            np.add.at(scores.reshape(-1), np.repeat(rows * scores.shape[1], sizes) + self.having[cells],
                      (np.repeat(values, sizes) * self.amounts[cells]).astype(np.float32))
            yield start, scores

    def exact(self, rows: np.ndarray, columns: np.ndarray, scores: np.ndarray) -> np.ndarray:
        """Scores in double precision of the given cells, always summed in the same order."""
        out = np.zeros(len(rows))
        asked = np.flatnonzero(self.known[rows])
        for first in range(0, len(asked), EXACT_AT_ONCE):
            own = asked[first:first + EXACT_AT_ONCE]
            starts = self.i_starts[columns[own]]
            sizes = self.i_starts[columns[own] + 1] - starts
            cells, pair = _runs(starts, sizes), np.repeat(np.arange(len(own)), sizes)
            keys = rows[own][pair] * self.features + self.i_places[cells]
            at = np.minimum(np.searchsorted(self.q_keys, keys), len(self.q_keys) - 1)
            hit = self.q_keys[at] == keys
            out[own] = np.bincount(pair[hit], self.q_cells[at[hit]] * self.i_cells[cells[hit]], len(own))
        return out


def best_items(scores: Whole | Screen, queries: int, excluded: tuple[np.ndarray, np.ndarray], n: int,
               query_rows: int) -> Iterator[tuple[np.ndarray, ...]]:
    """(query, item, score, rank) arrays: the n best items of each query, equal scores in the order of the items.

    Scores count as equal if their first 9 places are. ``excluded`` holds
    queries and items that don't go together.
    """
    across = -(-scores.count // scores.width) if isinstance(scores, Screen) else -(-len(scores.items) // scores.width)
    keys = excluded[0] // query_rows * across + excluded[1] // scores.width
    order = np.argsort(keys, kind="stable")
    keys, out_rows, out_columns = keys[order], excluded[0][order], excluded[1][order]
    for first in range(0, queries, query_rows):
        last = min(first + query_rows, queries)
        rows, columns, values = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
        rank, floor = rows, np.full(last - first, -np.inf)
        for start, block in scores.blocks(first, last):
            key = first // query_rows * across + start // scores.width
            own = slice(*np.searchsorted(keys, [key, key + 1]))
            block[out_rows[own] - first, out_columns[own] - start] = -np.inf
            # a full list only takes what beats its last item, as equal ones came first
            least = floor + 4e-10
            short = np.flatnonzero(np.isneginf(floor))
            if len(short) and block.shape[1] > n:
                least[short] = (np.partition(block[short], -n, axis=1)[:, -n].astype(float)
                                - scores.slack[first + short] - 2e-9)
            least = np.nextafter(least.astype(block.dtype), block.dtype.type(-np.inf))
            r, c = np.divmod(np.flatnonzero(block >= least[:, None]), block.shape[1])
            new = np.isfinite(block[r, c])
            r, c = r[new], c[new]
            if not len(r):
                continue
            exact = scores.exact(first + r, start + c, block[r, c])
            rows, columns = np.concatenate((rows, r)), np.concatenate((columns, start + c))
            values = np.concatenate((values, exact))
            rounded = np.round(values, 9)
            order = np.lexsort((columns, -rounded, rows))
            rows = rows[order]
            heads = np.flatnonzero(np.diff(rows, prepend=-1))
            rank = np.arange(len(rows)) - np.repeat(heads, np.diff(heads, append=len(rows))) + 1
            keep = rank <= n
            rows, rank, order = rows[keep], rank[keep], order[keep]
            columns, values = columns[order], values[order]
            floor[rows[rank == n]] = rounded[order[rank == n]]
        yield first + rows, columns, values, rank
