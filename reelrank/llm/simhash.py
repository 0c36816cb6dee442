"""Near-duplicate documents by 64-bit SimHash fingerprints.

Fingerprints that differ in few bits are found by walking a binary trie
against itself. Spark deals the trie out: two fingerprints within ``k``
bits agree on at least one of ``k + 1`` blocks of bits, so for each block
the fingerprints are grouped by its value and each group is one subtrie,
with that block as the leading bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions.components import component_of_links
from reelrank.llm.buckets import GROUP, pair_groups
from reelrank.llm.union_find import merge
from reelrank.session import cut_lineage

BITS = 64
HASH_SEED = 42
GROUP_ROWS = 16_384
FRONTIER = 1 << 20
SHINGLES_AT_ONCE = 1 << 16


def fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of the word shingles of a text, as an unsigned integer.

    A-Z are lower-cased, words are split at ASCII white space and repeated
    shingles count each time. A text shorter than a shingle is one shingle;
    without a word the fingerprint is zero.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    n = len(words) - width + 1
    shingles = map(b" ".join, zip(*(islice(words, start, None) for start in range(width))))
    ones = np.zeros(BITS, dtype=np.int64)
    while digests := b"".join(map(xxhash.xxh64_digest, islice(shingles, SHINGLES_AT_ONCE), repeat(HASH_SEED))):
        bits = np.unpackbits(np.frombuffer(digests, dtype=np.uint8)).reshape(-1, BITS)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big")


def trie_links(prints: np.ndarray, shared: int, budget: int) -> np.ndarray:
    """Component labels of sorted distinct fingerprints linked within ``budget`` bits.

    Only fingerprints with equal leading ``shared`` bits are compared. A trie
    node is a run of the sorted array. Pairs of nodes go down one level at a
    time, adding one difference where they take unlike branches; a pair is
    dropped when it is over the budget or when all its leaves are already in
    one component. Large frontiers are cut, so memory stays bounded.
    """
    n = len(prints)
    labels = np.arange(n)
    if n < 2:
        return labels
    heads = prints >> np.uint64(BITS - shared) if shared else np.zeros(n, dtype=np.uint64)
    cuts = np.flatnonzero(heads[1:] != heads[:-1]) + 1
    lo, hi = np.concatenate(([0], cuts)), np.concatenate((cuts, [n]))
    stack = [(shared, np.stack([lo, hi, lo, hi, np.zeros_like(lo)]))]
    while stack:
        level, pairs = stack.pop()
        if pairs.shape[1] > FRONTIER:
            half = pairs.shape[1] // 2
            stack += [(level, pairs[:, half:]), (level, pairs[:, :half])]
            continue
        a0, a1, b0, b1, _ = pairs
        leaf = (a1 - a0 == 1) & (b1 - b0 == 1)
        left, right = a0[leaf], b0[leaf]
        near = np.bitwise_count(prints[left] ^ prints[right]) <= budget
        labels = merge(labels, left[near], right[near])
        changes = np.concatenate(([0], np.cumsum(labels[1:] != labels[:-1])))
        joined = ((labels[a0] == labels[b0]) & (changes[a1 - 1] == changes[a0])
                  & (changes[b1 - 1] == changes[b0]))
        a0, a1, b0, b1, differing = pairs[:, ~leaf & ~joined]
        if not len(a0):
            continue
        ones = np.concatenate(([0], np.cumsum(
            (prints >> np.uint64(BITS - 1 - level)) & np.uint64(1), dtype=np.int64)))
        am, bm = a1 - (ones[a1] - ones[a0]), b1 - (ones[b1] - ones[b0])
        itself = a0 == b0
        children = np.concatenate([
            np.stack([a0, am, b0, bm, differing]),
            np.stack([am, a1, bm, b1, differing]),
            np.stack([a0, am, bm, b1, differing + 1]),
            np.stack([am, a1, b0, bm, differing + 1])[:, ~itself]], axis=1)
        alive = ((children[0] < children[1]) & (children[2] < children[3])
                 & (children[4] <= budget))
        stack.append((level + 1, children[:, alive]))
    return labels


def near_fingerprints(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links (src, dst) that connect all distinct ``fingerprint`` values within ``max_bits``.

    Each group returns at most one link per fingerprint, never all its pairs.
    """
    blocks = max_bits + 1
    width = BITS // blocks
    count = prints.count()

    def value(block: int):
        shifted = F.shiftrightunsigned("fingerprint", BITS - (block + 1) * width)
        return F.struct(F.lit(block).alias("band"),
                        shifted.bitwiseAND(F.lit((1 << width) - 1)).cast("long").alias("key"))

    rows = prints.select("fingerprint", F.inline(F.array(*[value(b) for b in range(blocks)])))
    groups = pair_groups(rows, ["fingerprint"], max(1, -(-count // GROUP_ROWS)), GROUP_ROWS)

    def link(group: pd.DataFrame) -> pd.DataFrame:
        own = group["fingerprint"].to_numpy().view(np.uint64)
        turn = int(group["band"].iloc[0]) * width
        led = (own << np.uint64(turn)) | (own >> np.uint64(BITS - turn)) if turn else own
        order = np.argsort(led)
        labels = trie_links(led[order], width, max_bits)
        own = own[order].view(np.int64)
        linked = np.flatnonzero(labels != np.arange(len(labels)))
        return pd.DataFrame({"src": own[linked], "dst": own[labels[linked]]})

    return groups.select("fingerprint", *GROUP).groupBy(*GROUP).applyInPandas(
        link, "src long, dst long")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hex digits) and component_id.

    Documents whose fingerprints differ in at most ``max_bits`` (0 to 15) are
    linked, and component_id is the smallest doc_id reachable over links, the
    document's own included. Null and empty texts have fingerprint zero and
    link like any other. Rows that repeat a doc_id each get a row. A null
    doc_id is never a component_id unless its component has no other id.
    Other columns are ignored; an empty table gives an empty result.
    """
    if not 0 <= max_bits <= 15:
        raise ValueError("max_bits must be between 0 and 15")

    @F.pandas_udf("long")
    def simhash(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            values = np.array([fingerprint(t, shingle_words) for t in batch], dtype=np.uint64)
            yield pd.Series(values.view(np.int64))

    hashed = cut_lineage(docs.select("doc_id", simhash("text").alias("fingerprint")))
    prints = cut_lineage(hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    found = component_of_links(near_fingerprints(prints, max_bits))
    named = (prints.join(found.withColumnRenamed("id", "fingerprint"), "fingerprint", "left")
             .withColumn("component", F.coalesce("component", "fingerprint")))
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    classes = named.join(smallest, "component").select("fingerprint", "component_id")
    return (hashed.join(classes, "fingerprint")
            .select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
                    "component_id"))
