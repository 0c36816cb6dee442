"""Near-duplicate embeddings by cosine, decided on randomised-rotation binary codes.

A vector's code holds the signs of its randomly rotated unit vector and one
correction factor, its inner product with the code. Dividing by that factor
makes the estimate of another vector's cosine unbiased, with a known bound
on the error. Only pairs whose upper bound reaches the threshold are
computed again in double precision.

Signs of further rotations form band keys. Vectors that agree on a whole
band are compared; the number of bands follows from the share of pairs at
the threshold that may be missed.

Equal vectors are compared as one and counted as many.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions.components import component_of_links
from reelrank.llm.buckets import GROUP, pair_groups
from reelrank.llm.union_find import merge
from reelrank.session import cut_lineage

BUCKET_ROWS = 64
GROUP_ROWS = 4096
BLOCK = 1024
BOUND_DEVIATIONS = 4.0
HOT_SHARE = 1000


def rotation(dim: int, number: int, seed: int) -> np.ndarray:
    """A random orthogonal matrix, the same on every worker."""
    gauss = np.random.default_rng([seed, dim, number]).standard_normal((dim, dim))
    q, r = np.linalg.qr(gauss)
    return q * np.sign(np.diag(r))


def unit(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length one in double precision, safe for very large and small values."""
    x = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def codes(vectors: np.ndarray, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Sign bits of the rotated unit vectors, and each vector's inner product with its code."""
    rotated = vectors @ rotation(vectors.shape[1], 0, seed)
    signs = rotated >= 0
    return signs, np.abs(rotated).sum(axis=1) / math.sqrt(vectors.shape[1])


def upper_bounds(signs: np.ndarray, factors: np.ndarray, rotated: np.ndarray) -> np.ndarray:
    """Upper confidence bounds of the cosines of coded rows with full rotated vectors."""
    dim = signs.shape[1]
    estimate = (2.0 * signs - 1.0) @ rotated.T / math.sqrt(dim) / factors[:, None]
    spread = np.sqrt(np.maximum(0.0, 1 - factors ** 2) / max(1, dim - 1)) / factors
    return estimate + BOUND_DEVIATIONS * spread[:, None]


def band_plan(count: int, threshold: float, miss: float) -> tuple[int, int]:
    """(bits in a band, bands) for ``count`` vectors.

    Bits grow with the logarithm of the table, which keeps the usual bucket
    at ``BUCKET_ROWS``; bands then follow from ``miss``, the chance to
    overlook a pair exactly at the threshold.
    """
    bits = min(30, max(4, round(math.log2(max(2, count) / BUCKET_ROWS))))
    agree = (1 - math.acos(threshold) / math.pi) ** bits
    return bits, max(1, math.ceil(math.log(miss) / math.log1p(-agree))) if agree < 1 else 1


def _compare(rows: slice, cols: slice, x: np.ndarray, rotated: np.ndarray, signs: np.ndarray,
             factors: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (i in rows, j in cols) whose exact cosine reaches the threshold."""
    i, j = np.nonzero(upper_bounds(signs[rows], factors[rows], rotated[cols]) >= threshold)
    i, j = i + rows.start, j + cols.start
    hit = np.empty(len(i), dtype=bool)
    for at in range(0, len(i), 1 << 16):
        part = slice(at, at + (1 << 16))
        hit[part] = np.einsum("ij,ij->i", x[i[part]], x[j[part]]) >= threshold
    return i[hit], j[hit]


def near_vectors(vectors: DataFrame, threshold: float = 0.9, miss: float = 0.01,
                 seed: int = 7) -> DataFrame:
    """One row per vec_id: n_links, component_id and kept.

    Vectors (column ``embedding``, an array of any length) link when their
    cosine is at least ``threshold``; every reported link is exact.
    n_links counts a vector's links, component_id is the smallest vec_id
    reachable over links, and kept marks that vector. Vectors of unlike
    length never link, nor do vectors that are null, empty or zero, hold a
    null or non-finite component, or have no vec_id. Rows that repeat a
    vec_id count as one vector, the smallest in array order. Other columns
    are ignored.
    """
    e = F.col("embedding")
    usable = (F.col("vec_id").isNotNull() & (F.size(e) > 0)
              & F.forall(e, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
              & F.exists(e, lambda v: v != 0))
    every = cut_lineage(vectors.groupBy("vec_id").agg(F.min("embedding").alias("embedding")))
    good = every.where(F.coalesce(usable, F.lit(False)))
    single = cut_lineage(good.groupBy("embedding").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")))
    count = single.count()
    bits, bands = band_plan(count, threshold, miss)
    weights = 1 << np.arange(bits, dtype=np.int64)

    @F.pandas_udf("code binary, factor double, keys array<int>")
    def encode(column: pd.Series) -> pd.DataFrame:
        out = pd.DataFrame({"code": None, "factor": 0.0, "keys": None}, index=column.index,
                           dtype=object)
        lengths = column.map(len)
        for dim in lengths.unique():
            at = np.flatnonzero(lengths == dim)
            x = unit(np.stack(column.iloc[at].to_list()).astype(np.float64))
            signs, factors = codes(x, seed)
            turns = [x @ rotation(dim, 1 + r, seed) >= 0 for r in range(-(-bits * bands // dim))]
            keys = (np.hstack(turns)[:, :bits * bands].reshape(len(at), bands, bits) @ weights)
            for row, code, factor, key in zip(at, np.packbits(signs, axis=1), factors,
                                              keys.astype(np.int32)):
                out.iloc[row] = [code.tobytes(), factor, key]
        return out.astype({"factor": float})

    coded = cut_lineage(single.select("vec_id", "copies", "embedding", encode("embedding").alias("c"))
                        .select("vec_id", "copies", "embedding", "c.*"))
    rows = coded.select("*", F.posexplode("keys").alias("place", "key")).withColumn(
        "band", F.size("embedding") * F.lit(bands) + F.col("place"))
    groups = pair_groups(rows, ["vec_id"], max(1, -(-count // GROUP_ROWS)), GROUP_ROWS)

    def link(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["key", "vec_id"], kind="stable")
        x = unit(np.stack(group["embedding"].to_list()).astype(np.float64))
        dim = x.shape[1]
        signs = np.unpackbits(np.frombuffer(b"".join(group["code"]), dtype=np.uint8)
                              .reshape(len(x), -1), axis=1)[:, :dim]
        factors, keys = group["factor"].to_numpy(), np.stack(group["keys"].to_list())
        rotated, tile = x @ rotation(dim, 0, seed), group["tile"].to_numpy()
        across = group["tile_a"].iloc[0] != group["tile_b"].iloc[0]
        place = int(group["band"].iloc[0]) % bands
        key = group["key"].to_numpy()
        starts = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1])))
        copies = group["copies"].to_numpy()
        links, labels = np.zeros(len(x), dtype=np.int64), np.arange(len(x))
        for start, end in zip(starts, [*starts[1:], len(x)]):
            for a in range(start, end, BLOCK):
                for b in range(a, end, BLOCK):
                    i, j = _compare(slice(a, min(end, a + BLOCK)), slice(b, min(end, b + BLOCK)),
                                    x, rotated, signs, factors, threshold)
                    new = i < j
                    if across:
                        new &= tile[i] != tile[j]
                    i, j = i[new], j[new]
                    # a pair counts in the first band on which it agrees
                    first = ~(keys[i, :place] == keys[j, :place]).any(axis=1)
                    i, j = i[first], j[first]
                    np.add.at(links, i, copies[j])
                    np.add.at(links, j, copies[i])
                    labels = merge(labels, i, j)
        ids, hit = group["vec_id"].to_numpy(), links > 0
        return pd.DataFrame({"vec_id": ids[hit], "links": links[hit], "peer": ids[labels[hit]]})

    found = cut_lineage(groups.select("vec_id", "copies", "embedding", "code", "factor", "keys", "key", "tile",
                                      *GROUP).groupBy(*GROUP)
                        .applyInPandas(link, "vec_id long, links long, peer long"))
    totals = found.groupBy("vec_id").agg(F.sum("links").alias("n_links"))
    classes = component_of_links(found.select(F.col("vec_id").alias("src"),
                                              F.col("peer").alias("dst")))
    named = cut_lineage(single.join(totals, "vec_id", "left")
                        .join(classes.withColumnRenamed("id", "vec_id"), "vec_id", "left")
                        .select("embedding", "copies", F.coalesce("component", "vec_id").alias("component_id"),
                                (F.col("copies") - 1 + F.coalesce("n_links", F.lit(0))).alias("n_links")))
    # fewer than HOT_SHARE vectors can each be more than that part of all rows
    often = F.col("copies") > max(1, good.count() // HOT_SHARE)
    hot, usual = F.broadcast(named.where(often)), named.where(~often)
    linked = (good.join(hot, "embedding").unionByName(
        good.join(hot.select("embedding"), "embedding", "left_anti").join(usual, "embedding")))
    alone = every.where(~F.coalesce(usable, F.lit(False))).select(
        "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return (linked.select("vec_id", "n_links", "component_id").unionByName(alone)
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))
