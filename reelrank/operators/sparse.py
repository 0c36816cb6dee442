"""Sparse vectors: how features and taste profiles are stored, summed and compared.

A vector is a struct of ascending feature numbers ``j`` and their values
``v``; what it lacks is 0. The upper bits of a number name the feature's
block. Features with a number below zero count negatively in inner products,
which lets a standardised vector stay sparse (see
:func:`reelrank.operators.features.build_feature_space`). Sums of such vectors
keep all inner products, so profiles have the same form.

``TOTAL`` holds the sum of all values over the root of the number of features.
Cosines leave it out. Counted negatively it centres the vectors, which turns
their cosine into Pearson's correlation.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

TOTAL = -(1 << 62)
BLOCK_BITS = 40
#: Squared lengths up to this, or up to this share of the summed squares, are rounding residue of a zero vector.
ZERO_SQUARE = 1e-20
RESIDUE = 1e-13
#: Vectors of up to so many bytes are sent whole to every machine, which spares shuffling what they are joined to.
SENT_WHOLE = 1 << 27
#: Bytes of rated movies' vectors that one task sorts by user and feature.
CELLS_OF_TASK = 1 << 26


def empty() -> Column:
    return F.struct(F.array().cast("array<bigint>").alias("j"), F.array().cast("array<double>").alias("v"))


def sign(j: Column, similarity: str = "cosine") -> Column:
    """How a feature counts in inner products."""
    return (F.when(j == TOTAL, F.lit(-1.0 if similarity == "pearson" else 0.0))
            .when(j < 0, F.lit(-1.0)).otherwise(F.lit(1.0)))


def block_of(j: Column) -> Column:
    return F.shiftright(F.when(j < 0, -1 - j).otherwise(j), BLOCK_BITS)


def is_length(square: Column, gross: Column) -> Column:
    """Whether a squared length is more than the rounding residue of a zero vector."""
    return (square > ZERO_SQUARE) & (square > RESIDUE * gross)


def stored(rows: DataFrame) -> tuple[int, int]:
    """(rows, bytes) of a table of vectors, dense or sparse."""
    vec = "vec.v" if isinstance(rows.schema["vec"].dataType, T.StructType) else "vec"
    found = rows.agg(F.count("*").alias("n"), F.sum(F.size(vec)).alias("cells")).first()
    return found["n"], 16 * (found["cells"] or 0) + 64 * found["n"]


def cells_of(df: DataFrame, *keys: str, vec: str = "vec") -> DataFrame:
    """(keys..., j, v): a row for each stored value of the vectors."""
    return df.select(*keys, F.inline(F.arrays_zip(F.col(f"{vec}.j"), F.col(f"{vec}.v"))).alias("j", "v"))


def pack(cells: DataFrame, *keys: str) -> DataFrame:
    """(keys..., vec) from (keys..., j, v), where a null ``j`` only keeps its key."""
    one = F.when(F.col("j").isNotNull(), F.struct("j", "v"))
    return (cells.groupBy(*keys).agg(F.sort_array(F.collect_list(one)).alias("_cells"))
            .select(*keys, F.struct(F.col("_cells.j").alias("j"), F.col("_cells.v").alias("v")).alias("vec")))


def sum_vectors(df: DataFrame, keys: list[str], vec: str = "vec", weight: str | None = None) -> DataFrame:
    """(keys..., vec): per key, the sum of ``weight`` times the vectors.

    Values are summed per key and feature, map-side first, so a key that
    holds a third of all rows spreads over as many tasks as it has features.
    Rows that are already dealt out by ``keys`` are summed where they lie.
    """
    w = F.lit(1.0) if weight is None else F.col(weight).cast("double")
    cells = df.select(*keys, w.alias("_w"), F.inline_outer(
        F.arrays_zip(F.col(f"{vec}.j"), F.col(f"{vec}.v"))).alias("j", "v"))
    return pack(cells.groupBy(*keys, "j").agg(F.sum(F.col("_w") * F.col("v")).alias("v")), *keys)


def unit(vec: Column) -> Column:
    """The vector divided by its length; a zero vector becomes empty."""
    gross = F.aggregate(vec["v"], F.lit(0.0), lambda total, v: total + v * v)
    return F.aggregate(
        F.zip_with(vec["j"], vec["v"], lambda j, v: sign(j) * v * v), F.lit(0.0), lambda total, x: total + x,
        lambda square: F.when(is_length(square, gross), F.struct(
            vec["j"].alias("j"), F.transform(vec["v"], lambda v: v / F.sqrt(square)).alias("v"))).otherwise(empty()))


def shared_products(pairs: DataFrame, profiles: DataFrame, vectors: DataFrame) -> DataFrame:
    """(user_id, movie_id, j, product): what each feature adds to the cosine of the given pairs."""
    tastes = (profiles.select("user_id", unit(F.col("vec")).alias("u"))
              .select("user_id", F.map_from_arrays("u.j", "u.v").alias("taste")))
    movies = vectors.select("movie_id", unit(F.col("vec")).alias("u"))
    if stored(vectors)[1] <= SENT_WHOLE:
        movies = F.broadcast(movies)
    products = F.transform(F.arrays_zip("u.j", "u.v"), lambda cell: F.struct(cell["j"].alias("j"), (
        sign(cell["j"]) * F.try_element_at("taste", cell["j"]) * cell["v"]).alias("product")))
    return (pairs.select("user_id", "movie_id").distinct().join(tastes, "user_id").join(movies, "movie_id")
            .select("user_id", "movie_id", F.inline(products)).where("product is not null"))


def score_rated(rated: DataFrame, vectors: DataFrame, folds: int, similarity: str = "cosine") -> DataFrame:
    """Add ``cv_score`` and ``split_score``, the similarities of each rated pair, to ``rated``.

    ``rated`` has user_id, movie_id, r, a ``fold`` (0 to ``folds`` - 1, or
    null) and ``train``. A row's cv_score goes by the user's rows of all
    other folds; its split_score by the rows marked ``train``. A training row
    without a fold is not scored: both are 0.

    Each stored value of a rated movie meets the user's sums for its feature in
    a window. Only the ratings are shuffled, unless the items' vectors are too
    large to be sent whole to every machine.
    """
    features = cells_of(vectors, "movie_id")
    counts = sign(F.col("j"), similarity)
    rows, sent = rated.select("user_id", "movie_id", "r", "fold", "train"), vectors.select("movie_id", "vec")
    items, size = stored(vectors)
    if size <= SENT_WHOLE:
        tasks = max(2 * rated.sparkSession.sparkContext.defaultParallelism,
                    math.ceil(rated.count() * size / max(1, items) / CELLS_OF_TASK))
        rows, sent = rows.repartition(tasks, "user_id"), F.broadcast(sent)
    cells = cells_of(rows.join(sent, "movie_id"), "user_id", "movie_id", "r", "fold", "train")
    weighed = F.col("r") * F.col("v")
    sums = {f"part_{f}": F.sum(F.when(F.col("fold") == f, weighed).otherwise(0.0)) for f in range(folds)}
    sums["given"] = F.sum(F.when(F.col("train"), weighed).otherwise(0.0))
    total = sum((F.col(f"part_{f}") for f in range(folds)), F.lit(0.0))
    others = F.array(*[total - F.col(f"part_{f}") for f in range(folds)]).alias("others")

    def lengths(value: Column) -> Column:
        return F.struct(F.sum(counts * value * value).alias("square"), F.sum(value * value).alias("gross"))

    users = (cells.groupBy("user_id", "j").agg(*[column.alias(name) for name, column in sums.items()])
             .select("user_id", "j", "given", others).groupBy("user_id")
             .agg(F.array(*[lengths(F.col("others")[f]) for f in range(folds)]).alias("others_length"),
                  lengths(F.col("given")).alias("given_length")))
    movies = features.groupBy("movie_id").agg(lengths(F.col("v")).alias("length"))
    own = counts * F.col("v")
    alike = Window.partitionBy("user_id", "j")
    products = (cells.withColumns({name: column.over(alike) for name, column in sums.items()})
                .where(F.col("fold").isNotNull() | ~F.col("train"))
                .select("user_id", "movie_id", "fold", "j", "v", "given", others)
                .groupBy("user_id", "movie_id")
                .agg(F.sum(own * F.get("others", F.col("fold"))).alias("cv_product"),
                     F.sum(own * F.col("given")).alias("split_product")))

    def score(product: str, length: Column) -> Column:
        known = is_length(length["square"], length["gross"]) & is_length(F.col("length.square"), F.col("length.gross"))
        return F.coalesce(F.when(known, F.col(product) / F.sqrt(length["square"] * F.col("length.square"))), F.lit(0.0))

    return (rated.join(products, ["user_id", "movie_id"], "left").join(users, "user_id", "left")
            .join(movies, "movie_id", "left")
            .withColumns({"cv_score": score("cv_product", F.get("others_length", F.col("fold"))),
                          "split_score": score("split_product", F.col("given_length"))})
            .select(*rated.columns, "cv_score", "split_score"))


class SparseRows:
    """Sparse vectors in three flat arrays: where each starts, feature numbers and values."""

    def __init__(self, starts: np.ndarray, numbers: np.ndarray, values: np.ndarray):
        self.starts, self.numbers, self.values = starts, numbers, values

    @classmethod
    def of(cls, vectors: pa.Array) -> SparseRows:
        lists = pc.struct_field(vectors, "j")
        starts = np.concatenate(([0], np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False))))
        return cls(starts.astype(np.int64), lists.flatten().to_numpy(zero_copy_only=False),
                   pc.struct_field(vectors, "v").flatten().to_numpy(zero_copy_only=False))

    def __len__(self) -> int:
        return len(self.starts) - 1

    def __getitem__(self, rows: slice) -> SparseRows:
        first, last, _ = rows.indices(len(self))
        cells = slice(self.starts[first], self.starts[last])
        return SparseRows(self.starts[first:last + 1] - self.starts[first], self.numbers[cells], self.values[cells])

    def cells(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Row, feature number and value of every stored value."""
        return np.repeat(np.arange(len(self)), np.diff(self.starts)), self.numbers, self.values


def _flat(rows: pd.Series | SparseRows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, feature number and value of every stored value."""
    if isinstance(rows, SparseRows):
        return rows.cells()
    sizes = [len(row["j"]) for row in rows]
    numbers = np.concatenate([np.asarray(row["j"], dtype=np.int64) for row in rows])
    return np.repeat(np.arange(len(rows)), sizes), numbers, np.concatenate([np.asarray(row["v"], float) for row in rows])


def signs_of(numbers: np.ndarray, of_total: float) -> np.ndarray:
    """How features count in inner products."""
    return np.where(numbers == TOTAL, of_total, np.where(numbers < 0, -1.0, 1.0))


def squares(rows: np.ndarray, signs: np.ndarray, values: np.ndarray, count: int) -> np.ndarray:
    """Squared lengths, 0 for what is only rounding residue."""
    square = np.bincount(rows, signs * values * values, count)
    gross = np.bincount(rows, values * values, count)
    return np.where((square > ZERO_SQUARE) & (square > RESIDUE * gross), square, 0.0)


def _products(queries: tuple, items: tuple, shape: tuple[int, int], at_once: int = 128,
              cells_at_once: int = 1 << 15) -> np.ndarray:
    """Inner products of sparse rows (row, feature number, value); ``items`` carry the signs.

    Features that many items have are laid out as matrices. For the others
    each item reads only its own features' values, for some queries at a time.
    """
    (q_rows, q_numbers, q_values), (i_rows, i_numbers, i_values) = queries, items
    out = np.zeros(shape)
    index, places, uses = np.unique(i_numbers, return_inverse=True, return_counts=True)
    if not len(index) or not len(q_numbers):
        return out
    common = uses * 64 >= shape[1]
    column = np.where(common, np.cumsum(common), np.cumsum(~common)) - 1
    at = np.minimum(np.searchsorted(index, q_numbers), len(index) - 1)
    known = index[at] == q_numbers
    q_rows, at, q_values = q_rows[known], at[known], q_values[known]

    q_own, i_own = common[at], common[places]
    left, right = np.zeros((shape[0], common.sum())), np.zeros((common.sum(), shape[1]))
    left[q_rows[q_own], column[at[q_own]]] = q_values[q_own]
    right[column[places[i_own]], i_rows[i_own]] = i_values[i_own]
    out += left @ right

    q_rows, at, q_values = q_rows[~q_own], column[at[~q_own]], q_values[~q_own]
    filled, starts = np.unique(i_rows[~i_own], return_index=True)
    places, i_values = column[places[~i_own]], i_values[~i_own]
    if not len(filled) or not len(q_rows):
        return out
    cuts = [0, *np.flatnonzero(np.diff(starts // cells_at_once)) + 1, len(filled)]
    for first in range(0, shape[0], at_once):
        own = slice(*np.searchsorted(q_rows, [first, first + at_once]))
        table = np.zeros(((~common).sum(), min(at_once, shape[0] - first)))
        table[at[own], q_rows[own] - first] = q_values[own]
        for a, b in zip(cuts, cuts[1:]):
            cells = slice(starts[a], starts[b] if b < len(filled) else len(places))
            sums = np.add.reduceat(table[places[cells]] * i_values[cells, None], starts[a:b] - starts[a], axis=0)
            out[first:first + table.shape[1], filled[a:b]] += sums.T
    return out


def sparse_scores(queries: pd.Series | SparseRows, items: pd.Series | SparseRows, similarity: str = "cosine",
                  sizes: tuple[int, int] | None = None) -> np.ndarray:
    """Similarities of every query with every item.

    ``sizes``, the numbers of items and of features, asks for Pearson's
    correlation with sums divided by the number of items.
    """
    q_rows, q_numbers, q_values = _flat(queries)
    i_rows, i_numbers, i_values = _flat(items)
    of_total = -1.0 if similarity == "pearson" and sizes is None else 0.0
    i_signs = signs_of(i_numbers, of_total)
    q_square = squares(q_rows, signs_of(q_numbers, of_total), q_values, len(queries))
    i_square = squares(i_rows, i_signs, i_values, len(items))
    products = _products((q_rows, q_numbers, q_values), (i_rows, i_numbers, i_signs * i_values),
                         (len(queries), len(items)))
    if similarity == "pearson" and sizes is not None:
        m, d = sizes
        q_total = np.bincount(q_rows, np.where(q_numbers == TOTAL, q_values, 0.0), len(queries))
        i_total = np.bincount(i_rows, np.where(i_numbers == TOTAL, i_values, 0.0), len(items))
        q_spread = np.sqrt(np.maximum(q_square - q_total ** 2, 0.0) / d) + 1e-7
        i_spread = np.sqrt(np.maximum(i_square - i_total ** 2, 0.0) / d) + 1e-7
        return (products - np.outer(q_total, i_total) * d / m) / (m * np.outer(q_spread, i_spread))
    # a mean of unit profiles is left as it is: its product is then the mean of their cosines
    q_scale = np.where(q_square > 0, 1.0, 0.0) if similarity == "item_cosine" else np.sqrt(q_square)
    scale = np.outer(q_scale, np.sqrt(i_square))
    return np.divide(products, scale, out=np.zeros_like(products), where=scale > 0)
