"""Byte n-grams hashed into a fixed number of buckets, counted and weighted."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKET_BITS = 16
SIZES = (2, 3, 4)
SCAN_BYTES = 1 << 20
PENDING = 1 << 22


def buckets(data: bytes, sizes: Sequence[int] = SIZES) -> Iterator[np.ndarray]:
    """Bucket numbers of all n-grams of ``data``, in parts of bounded length."""
    for at in range(0, len(data), SCAN_BYTES):
        for size in sizes:
            part = np.frombuffer(data[at:at + SCAN_BYTES + size - 1], dtype=np.uint8)
            n = len(part) - size + 1
            if n <= 0:
                continue
            h = np.full(n, size, dtype=np.uint32)
            for k in range(size):
                h = h * np.uint32(257) + part[k:k + n]
            yield (h * np.uint32(2654435769)) >> np.uint32(32 - BUCKET_BITS)


def mean_weight(data: bytes, weights: np.ndarray) -> np.ndarray:
    """Mean over the n-grams of ``data`` of the rows of ``weights`` (buckets x outputs)."""
    total, n = np.zeros(weights.shape[1]), 0
    for found in buckets(data):
        total += np.ones(len(found), dtype=weights.dtype) @ weights.take(found, axis=0)
        n += len(found)
    return total / max(1, n)


def class_frequencies(docs: DataFrame, shares: Sequence[str], read: Callable[[str], bytes],
                      smoothing: float = 0.5) -> np.ndarray:
    """Smoothed n-gram frequencies per class, one row for each column of ``shares``.

    A ``shares`` column says how much of a document's ``text`` belongs to the
    class (0 to 1); ``read`` turns the text into bytes. Each document weighs
    alike, however long. Tasks count for themselves and send one number per
    class and bucket they met, so what reaches the driver has the size of the
    model, not of the corpus.
    """
    size, classes = 1 << BUCKET_BITS, len(shares)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = np.zeros((classes, size))
        parts, weights, waiting = [], [], 0

        def add() -> None:
            each = np.array(weights)
            for k in range(classes):
                use = np.flatnonzero(each[:, k])
                if len(use):
                    long = np.repeat(each[use, k], [len(parts[i]) for i in use])
                    totals[k] += np.bincount(np.concatenate([parts[i] for i in use]), long, size)

        for batch in batches:
            for text, share in zip(batch["text"], batch[list(shares)].to_numpy(dtype=float)):
                data = read(text)
                n = sum(max(0, len(data) - s + 1) for s in SIZES)
                for part in buckets(data):
                    parts.append(part)
                    weights.append(share * (1000.0 / n))
                    waiting += len(part)
                    if waiting > PENDING:
                        add()
                        parts, weights, waiting = [], [], 0
        if parts:
            add()
        k, b = np.nonzero(totals)
        yield pd.DataFrame({"k": k, "b": b, "n": totals[k, b]})

    sums = (docs.select("text", *shares).where("text is not null")
            .mapInPandas(count, "k int, b int, n double")
            .groupBy("k", "b").agg(F.sum("n").alias("n")).toPandas())
    table = np.full((classes, size), smoothing)
    table[sums["k"], sums["b"]] += sums["n"]
    return table / table.sum(axis=1, keepdims=True)
