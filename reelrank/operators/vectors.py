"""Text vectors: latest sentence vectors, token pooling, PCA and explained variance."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def of_common_length(vectors: DataFrame) -> DataFrame:
    """The rows whose ``vector`` has the most common length, the longer one if two are as common."""
    lengths = vectors.groupBy(F.size("vector").alias("len")).agg(F.count("*").alias("c"))
    common = lengths.orderBy(F.col("c").desc(), F.col("len").desc()).limit(1)
    return vectors.join(F.broadcast(common.select("len")), F.size(vectors["vector"]) == F.col("len"), "left_semi")


def latest_sentence_vectors(vectors: DataFrame) -> DataFrame:
    """The latest encoding per movie, as doubles, dropping vectors of an odd length.

    The common length is found with a small (length, count) aggregate.
    """
    return (of_common_length(vectors).groupBy("movie_id")
            .agg(F.max_by(F.struct("encoded_at", "vector"), "encoded_at").alias("_b"))
            .select("movie_id", F.col("_b.encoded_at").alias("encoded_at"),
                    F.col("_b.vector").cast(T.ArrayType(T.DoubleType())).alias("vector")))


def pool_token_vectors(tokens: DataFrame) -> DataFrame:
    """Per movie: 'cls' = the position-0 vector; 'avg' = element-wise mean of positions >= 1.

    Elements are averaged with a (movie, dim) aggregation; a movie whose
    vectors differ in length has no row.
    """
    t = tokens.select("movie_id", "position", F.col("vector").cast("array<double>").alias("v"))
    lengths = t.groupBy("movie_id").agg(F.countDistinct(F.size("v")).alias("lens"))
    valid = t.join(lengths.where(F.col("lens") == 1).select("movie_id"), "movie_id", "left_semi")
    cls = valid.where(F.col("position") == 0).select(
        "movie_id", F.lit("cls").alias("mode"), F.col("v").alias("vector"))
    dims = (valid.where(F.col("position") >= 1)
            .select("movie_id", F.posexplode("v").alias("dim", "x"))
            .groupBy("movie_id", "dim").agg(F.avg("x").alias("x")))
    avg = (dims.groupBy("movie_id")
           .agg(F.sort_array(F.collect_list(F.struct("dim", "x"))).alias("p"))
           .select("movie_id", F.lit("avg").alias("mode"),
                   F.transform("p", lambda e: e["x"]).alias("vector")))
    return cls.unionByName(avg)


@dataclass
class PCAModel:
    mean: np.ndarray           # d
    components: np.ndarray     # d x d, column c is component c
    eigenvalues: np.ndarray    # d, descending

    def project(self, vectors: DataFrame, k: int, vec_col: str = "vector") -> DataFrame:
        """(movie_id, component, value) for the first k centred coordinates.

        Each task multiplies its rows by the d x k loadings with NumPy; the
        loadings travel with the task closure (d x k doubles).
        """
        k = min(k, self.components.shape[1])
        P = self.components[:, :k].copy()
        mu = self.mean.copy()

        def run(batches):
            for pdf in batches:
                if pdf.empty:
                    continue
                X = np.vstack([np.asarray(v, dtype=float) for v in pdf["v"]])
                Y = (X - mu) @ P
                yield pd.DataFrame({
                    "movie_id": np.repeat(pdf["movie_id"].to_numpy(np.int64), k),
                    "component": np.tile(np.arange(k, dtype=np.int32), len(pdf)),
                    "value": Y.ravel()})

        return vectors.select("movie_id", F.col(vec_col).alias("v")).mapInPandas(
            run, "movie_id long, component int, value double")


def fit_pca(vectors: DataFrame, vec_col: str = "vector", max_dim: int = 4096) -> PCAModel:
    """Principal components of the vectors' covariance, in one distributed pass.

    Each task sums its rows' x, x x' and count with NumPy; a grouped sum
    combines the partials and only the d x d Gram matrix (d checked
    against ``max_dim``) reaches the driver, where it is centred and
    decomposed. Each component's largest-magnitude loading is positive.
    """
    def partial(batches):
        acc, tot, n = None, None, 0
        for pdf in batches:
            if pdf.empty:
                continue
            X = np.vstack([np.asarray(v, dtype=float) for v in pdf["v"]])
            g = X.T @ X
            acc = g if acc is None else acc + g
            tot = X.sum(0) if tot is None else tot + X.sum(0)
            n += len(X)
        if acc is not None:
            d = acc.shape[0]
            a, b = np.meshgrid(np.arange(d), np.arange(d), indexing="ij")
            yield pd.DataFrame({"a": np.r_[a.ravel(), np.arange(d), -1].astype(np.int32),
                                "b": np.r_[b.ravel(), np.full(d, -1), -1].astype(np.int32),
                                "s": np.r_[acc.ravel(), tot, n].astype(float)})

    cells = (vectors.select(F.col(vec_col).alias("v")).mapInPandas(partial, "a int, b int, s double")
             .groupBy("a", "b").agg(F.sum("s").alias("s")).collect())
    dim = max((r["a"] for r in cells), default=-1) + 1
    if dim > max_dim:
        raise ValueError(f"{dim} dimensions exceed max_dim={max_dim}")
    G, tot, n = np.zeros((dim, dim)), np.zeros(dim), 0.0
    for r in cells:
        if r["a"] >= 0 and r["b"] >= 0:
            G[r["a"], r["b"]] = r["s"]
        elif r["a"] >= 0:
            tot[r["a"]] = r["s"]
        else:
            n = r["s"]
    mean = tot / n if n else tot
    cov = (G - n * np.outer(mean, mean)) / (n - 1) if n > 1 else np.zeros_like(G)
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1]
    vals, pc = np.maximum(vals[order], 0.0), vecs[:, order]
    for c in range(pc.shape[1]):
        j = int(np.argmax(np.abs(pc[:, c])))
        if pc[j, c] < 0:
            pc[:, c] = -pc[:, c]
    return PCAModel(mean=mean, components=pc, eigenvalues=vals)


def explained_variance(model: PCAModel, threshold: float = 0.95) -> list[tuple]:
    """(component, share, cumulative, reaches) rows for every component."""
    shares = model.eigenvalues / model.eigenvalues.sum() if model.eigenvalues.sum() else \
        model.eigenvalues
    cum = np.cumsum(shares)
    hit = next((i for i, c in enumerate(cum) if c >= threshold), None)
    return [(int(i), float(s), float(c), i == hit) for i, (s, c) in enumerate(zip(shares, cum))]
