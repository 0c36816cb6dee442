"""Pack documents into training sequences along a space-filling curve.

A document's hashed token vector is projected to a few dimensions; its
position on the Hilbert curve through them is the sort key. Spark
range-sorts the token ids by that key and each task cuts its stretch of the
curve into full sequences, so neighbours in a sequence are alike.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterable, Iterator, Sequence
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reelrank.session import cut_lineage

END_ID = 1
DIMENSIONS = 4
LEVELS = 12
TOKENS_PER_TASK = 1 << 22
CACHED_CHARS = 1 << 22
CHARS_AT_ONCE = 1 << 20
WORD_END = "</w>"
STOPS = tuple(".,;:!?")
_MARK = "\x01"


class Numbering(dict):
    """Numbers words in the order in which they are first asked for; ``fresh`` lists those not yet encoded."""

    def __init__(self, words: Iterable[str] = ()):
        super().__init__(zip(words, count()))
        self.fresh: list[str] = []

    def __missing__(self, word: str) -> int:
        number = self[word] = len(self)
        self.fresh.append(word)
        return number


class WordTokenizer:
    """Token ids of texts, for tokenizers that never join words across a space.

    Word tokenizers spend nearly all their time on words they have met
    before. This one keeps the ids of the words it has seen, up to a fixed
    length, and sends only new words to the tokenizer, many in one call. When
    it has too many, the less used half goes.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.mark = self._ids(_MARK)
        size = self.tokenizer.get_vocab_size()
        self.closing = np.array([(self.tokenizer.id_to_token(i) or "").endswith(WORD_END) for i in range(size)])
        self.closes_words = bool(self.closing.any())
        self.places = Numbering()
        self.ids = np.zeros(1 << 16, dtype=np.uint32)
        self.used = self.chars = 0
        self.starts, self.lengths, self.uses = np.zeros((3, 0), dtype=np.int64)

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _gather(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the words at these places, one after another, and where each word starts and the last ends."""
        lengths = self.lengths[at]
        upto = np.concatenate(([0], np.cumsum(lengths)))
        return self.ids[np.arange(upto[-1]) + np.repeat(self.starts[at] - upto[:-1], lengths)], upto

    def _keep_frequent(self) -> None:
        often = np.median(self.uses)
        kept = [(word, at) for word, at in self.places.items() if self.uses[at] > often]
        self.ids, upto = self._gather(np.array([at for _, at in kept], dtype=np.int64))
        self.starts, self.lengths, self.used = upto[:-1], np.diff(upto), int(upto[-1])
        self.places = Numbering(word for word, _ in kept)
        self.uses = np.zeros(len(kept), dtype=np.int64)
        self.chars = sum(map(len, self.places))

    def _encode_lettered(self, words: list[str]) -> tuple[np.ndarray, np.ndarray] | None:
        """Ids and lengths of words of letters alone: each is over at its first id that closes a word."""
        if not self.closes_words:
            return None
        ids = np.array(self.tokenizer.encode_batch_fast([" ".join(words)], add_special_tokens=False)[0].ids,
                       dtype=np.uint32)
        last = np.flatnonzero(self.closing[ids])
        return (ids, np.diff(last, prepend=-1)) if len(last) == len(words) else None

    def _encode_marked(self, words: list[str]) -> tuple[np.ndarray, np.ndarray] | None:
        """Ids and lengths of any words, told apart by a mark after each."""
        ids = np.array(self.tokenizer.encode_batch_fast(
            [f" {_MARK} ".join([*words, ""])], add_special_tokens=False)[0].ids, dtype=np.uint32)
        marks = np.flatnonzero(ids == self.mark[-1])
        if len(marks) != len(words):  # the mark's id also stands in a word
            return None
        keep = np.ones(len(ids), dtype=bool)
        for back in range(len(self.mark)):
            keep[marks - back] = False
        return ids[keep], np.diff(marks, prepend=-1) - len(self.mark)

    def _store(self, numbers: Sequence[int], ids: np.ndarray, lengths: np.ndarray) -> None:
        if self.used + len(ids) > len(self.ids):
            self.ids = np.concatenate((self.ids[:self.used], np.zeros(self.used + 2 * len(ids), dtype=np.uint32)))
        self.ids[self.used:self.used + len(ids)] = ids
        self.lengths[numbers] = lengths
        self.starts[numbers] = self.used + np.cumsum(lengths) - lengths
        self.used += len(ids)

    def _learn(self) -> None:
        """Encode the fresh words. A word and the stop after it are put together from their parts."""
        fresh, first = self.places.fresh, len(self.lengths)
        lettered, other, stopped, parts = [], [], [], []
        for number, word in enumerate(fresh, first):  # goes on to the parts it adds
            if word.lower().isalpha():
                lettered.append(number)
            elif self.closes_words and word[-1:] in STOPS and word[:-1].lower().isalpha():
                stopped.append(number)
                parts += (self.places[word[:-1]], self.places[word[-1]])
            else:
                other.append(number)
        more = np.zeros(len(fresh), dtype=np.int64)
        self.starts, self.lengths, self.uses = [np.concatenate((x, more)) for x in (self.starts, self.lengths, self.uses)]
        self.chars += sum(map(len, fresh))
        for numbers, encode in ((lettered, self._encode_lettered), (other, self._encode_marked)):
            words = [fresh[number - first] for number in numbers]
            found = encode(words) if words else None
            if found is None:
                each = [np.array(self._ids(word), dtype=np.uint32) for word in words]
                found = np.concatenate([*each, np.zeros(0, np.uint32)]), np.array([len(i) for i in each], dtype=np.int64)
            self._store(numbers, *found)
        if stopped:
            ids, upto = self._gather(np.array(parts))
            self._store(stopped, ids, np.diff(upto[::2]))
        self.places.fresh = []

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text."""
        words: list[str] = []
        counts = []
        for text in texts:
            own = text.replace("\n", " ").split(" ")
            words += own
            counts.append(len(own))
        if self.chars > CACHED_CHARS:
            self._keep_frequent()
        at = np.fromiter(map(self.places.__getitem__, words), dtype=np.int64, count=len(words))
        if self.places.fresh:
            self._learn()
        self.uses += np.bincount(at, minlength=len(self.uses))
        ids, upto = self._gather(at)
        return np.split(ids, upto[np.cumsum(counts)[:-1]])


_TOKENIZERS: dict[str, WordTokenizer] = {}


def word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer per worker process and file."""
    if path not in _TOKENIZERS:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        _TOKENIZERS[path] = WordTokenizer(path)
    return _TOKENIZERS[path]


def batches_of_text(texts: pd.Series) -> Iterator[list[str]]:
    """The texts in order, null as empty, in lists of bounded total length."""
    held, size = [], 0
    for text in texts:
        held.append(text or "")
        size += len(held[-1])
        if size > CHARS_AT_ONCE:
            yield held
            held, size = [], 0
    if held:
        yield held


def projections(seed: int, vocabulary: int) -> np.ndarray:
    """For each token id the projection of its hashed dimension (ids x ``DIMENSIONS``)."""
    rng = np.random.default_rng(seed)
    hashed = rng.standard_normal((1 << 12, DIMENSIONS), dtype=np.float32)
    ids = np.arange(vocabulary, dtype=np.uint32)
    return hashed[(ids * np.uint32(2654435769)) >> np.uint32(20)]


def hilbert_keys(cells: np.ndarray, levels: int) -> np.ndarray:
    """Positions on the Hilbert curve of integer cells (points x dimensions, ``levels`` bits each).

    From the highest bit down, each set bit flips or swaps the lower bits of
    the axes; Gray-decoding the result and interleaving its bits gives the
    position.
    """
    x = cells.astype(np.int64).T.copy()
    dims = len(x)
    bit = 1 << (levels - 1)
    while bit > 1:
        low = bit - 1
        for axis in range(dims):
            high = (x[axis] & bit) != 0
            swap = np.where(high, 0, (x[0] ^ x[axis]) & low)
            x[0] ^= np.where(high, low, swap)
            x[axis] ^= swap
        bit >>= 1
    for axis in range(1, dims):
        x[axis] ^= x[axis - 1]
    turn = np.zeros_like(x[0])
    for level in range(levels - 1, 0, -1):
        turn ^= np.where(x[-1] & (1 << level), (1 << level) - 1, 0)
    x ^= turn
    key = np.zeros_like(x[0])
    for level in range(levels - 1, -1, -1):
        for axis in range(dims):
            key = (key << 1) | ((x[axis] >> level) & 1)
    return key


def curve_keys(ids: list[np.ndarray], table: np.ndarray) -> np.ndarray:
    """Hilbert keys of documents given as token ids."""
    points = np.array([table[i].sum(axis=0, dtype=np.float64) for i in ids])
    points /= np.maximum(np.linalg.norm(points, axis=1, keepdims=True), 1e-12)
    cells = np.clip((points + 1) / 2 * (1 << LEVELS), 0, (1 << LEVELS) - 1)
    return hilbert_keys(cells, LEVELS)


def tokenise(docs: DataFrame, tokenizer_path: str, seed: int) -> DataFrame:
    """(doc_id, curve_key, doc_tokens, ids): ids end with ``END_ID``, as little-endian integers."""

    @F.pandas_udf("curve_key long, doc_tokens long, ids binary")
    def encode(texts: pd.Series) -> pd.DataFrame:
        tokenizer = word_tokenizer(tokenizer_path)
        size = tokenizer.tokenizer.get_vocab_size()
        table = projections(seed, size)
        kind = "<u2" if size <= 1 << 16 else "<u4"
        keys, counts, packed = [], [], []
        for held in batches_of_text(texts):
            ids = [np.append(i, np.uint32(END_ID)) for i in tokenizer.encode(held)]
            keys.append(curve_keys(ids, table))
            counts += [len(i) for i in ids]
            packed += [i.astype(kind).tobytes() for i in ids]
        return pd.DataFrame({"curve_key": np.concatenate(keys) if keys else [],
                             "doc_tokens": counts, "ids": packed})

    return docs.select("doc_id", encode("text").alias("t")).select("doc_id", "t.*")


def pack_documents(docs: DataFrame, tokenizer_path: str, length: int = 2048, seed: int = 13,
                   with_ids: bool = False) -> DataFrame:
    """One row per piece of a document in a sequence of at most ``length`` tokens.

    Columns: doc_id, start (the document's ids before the piece), length,
    ids_crc32 (of the piece's ids as little-endian 32-bit integers),
    doc_tokens, sequence_id, offset and, if asked, the ``ids`` themselves.
    Each id lies in exactly one piece. A null or empty text is the end id
    alone. Rows that repeat a document are packed each time. Only the last
    sequence of a task is not full; tasks hold about four million tokens, so
    padding is below one in a thousand. Other columns are ignored.

    The tokenizer must treat a space as a break between words.
    """
    tokens = cut_lineage(tokenise(docs, tokenizer_path, seed))
    total = tokens.agg(F.sum("doc_tokens")).first()[0] or 0
    ranged = tokens.repartitionByRange(max(1, total // TOKENS_PER_TASK), "curve_key", "doc_id")
    ranged = ranged.sortWithinPartitions("curve_key", "doc_id").withColumn("task", F.spark_partition_id())

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        filled = 0  # tokens that this task has placed so far
        for batch in batches:
            rows = []
            for doc_id, count, packed, task in zip(batch["doc_id"], batch["doc_tokens"],
                                                   batch["ids"], batch["task"]):
                ids = np.frombuffer(packed, dtype=f"<u{len(packed) // count}").astype("<u4")
                start = 0
                while start < count:
                    offset = filled % length
                    piece = ids[start:start + length - offset].tobytes()
                    rows.append((doc_id, start, len(piece) // 4, zlib.crc32(piece), count,
                                 (int(task) << 40) + filled // length, offset, piece if with_ids else None))
                    start += len(piece) // 4
                    filled += len(piece) // 4
            out = pd.DataFrame(rows, columns=["doc_id", "start", "length", "ids_crc32", "doc_tokens",
                                              "sequence_id", "offset", "ids"])
            yield out.astype({"doc_id": "Int64"})

    pieces = ranged.select(F.col("doc_id").cast("long"), "doc_tokens", "ids", "task").mapInPandas(
        cut, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
             "sequence_id long, offset long, ids binary")
    return pieces if with_ids else pieces.drop("ids")
