"""Exact duplicate documents by content-defined chunk recipes.

A text is cut where a rolling hash of its last bytes says so, so equal
texts are cut alike whatever surrounds them. Each distinct chunk gets a
128-bit identifier, and one pass over the chunks proves that no two
different chunks share one. A document is then its ordered identifier list:
about a hundredth of the text, compared and shuffled in its place.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.session import cut_lineage

CHUNK_BITS = 11
LONGEST_CHUNK = 1 << 14
ID_BYTES = 16
SCAN_BYTES = 1 << 22
_GEAR = np.random.default_rng(2011).integers(0, 1 << 32, size=256, dtype=np.uint32)
_WINDOW = 16


def normalised(text: str | None) -> bytes:
    """The text in UTF-8 with A-Z lower-cased; null counts as empty."""
    return (text or "").encode("utf-8", "surrogatepass").lower()


def cut_points(data: bytes) -> list[int]:
    """Ends of the chunks of ``data``: on average every 2 KB, at most 16 KB apart."""
    ends = []
    for at in range(0, len(data), SCAN_BYTES):
        lead = min(at, _WINDOW - 1)
        h = _GEAR[np.frombuffer(data, dtype=np.uint8, offset=at - lead,
                                count=min(SCAN_BYTES, len(data) - at) + lead)]
        for step in (1, 2, 4, 8):  # doubles the window each time, up to 16 bytes
            h[step:] = h[step:] + (h[:-step] << np.uint32(step))
        hits = np.flatnonzero(h[lead:] >> np.uint32(32 - CHUNK_BITS) == 0)
        ends.append(hits + at + 1)
    points, last = [], 0
    for end in [*(np.concatenate(ends).tolist() if ends else []), len(data)]:
        points.extend(range(last + LONGEST_CHUNK, end, LONGEST_CHUNK))
        if end > last:
            points.append(end)
        last = end
    return points


def chunks(data: bytes) -> list[bytes]:
    ends = cut_points(data)
    return [data[a:b] for a, b in zip([0, *ends], ends)]


def chunk_id(chunk: bytes, salt: int, id_bytes: int = ID_BYTES) -> bytes:
    return xxhash.xxh3_128_digest(chunk, salt)[:id_bytes]


def clashes(texts: DataFrame, salt: int, id_bytes: int) -> bool:
    """Whether two different chunks of the corpus have one identifier under ``salt``.

    Each batch sends a chunk once, so a passage that many documents share
    does not pile up in one task.
    """
    def distinct_chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen = {c for text in batch["text"] for c in chunks(normalised(text))}
            yield pd.DataFrame({"id": [chunk_id(c, salt, id_bytes) for c in seen],
                                "chunk": list(seen)})

    sent = texts.select("text").mapInPandas(distinct_chunks, "id binary, chunk binary")
    return bool(sent.repartition("id").distinct().groupBy("id").count()
                .where("count > 1").limit(1).count())


def exact_duplicates(docs: DataFrame, id_bytes: int = ID_BYTES) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept and text_sha256.

    Texts are equal when identical after lower-casing A-Z; null counts as
    empty. Of equal texts the row with the largest doc_id stays. Rows that
    repeat a doc_id with an equal text are kept or dropped together and each
    count in group_size. A null doc_id stays only if its group has no other
    id. ``text_sha256`` is of the normalised text. Other columns are ignored.

    Should two chunks ever share an identifier, all are made anew with the
    next salt, so the result does not rest on a hash being free of clashes.
    """
    salt = 0
    while clashes(docs, salt, id_bytes):
        salt += 1

    @F.pandas_udf("recipe binary, text_sha256 string")
    def describe(texts: pd.Series) -> pd.DataFrame:
        data = [normalised(t) for t in texts]
        return pd.DataFrame({
            "recipe": [b"".join([chunk_id(c, salt, id_bytes) for c in chunks(d)]) for d in data],
            "text_sha256": [hashlib.sha256(d).hexdigest() for d in data]})

    listed = cut_lineage(docs.select("doc_id", describe("text").alias("d")).select("doc_id", "d.*"))
    groups = listed.groupBy("recipe").agg(F.max("doc_id").alias("keep_id"),
                                          F.count("*").alias("group_size"))
    return (listed.join(groups, "recipe")
            .select("doc_id", "keep_id", "group_size",
                    F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"))
