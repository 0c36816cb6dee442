"""An interpolated modified Kneser-Ney n-gram model for scoring texts.

Spark first numbers the words, then deals n-grams out by their last two words,
so that all that end alike are counted in one place, and adds up what follows
each context. The model is a folder of sorted hash arrays, cut into ranges.
Workers map the files into memory and read only the pages they need, so a
model larger than a machine's memory still works.

Most long n-grams occur once. The text that such an n-gram comes from knows
that it occurs, so it is only kept if a text asks for it that the model did
not learn from.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from urllib.parse import urlparse

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.session import checkpoint_dir

END = np.uint64(0xC2B2AE3D27D4EB4F)
#: Numbers that stand for no word of the vocabulary: an unknown word, and the start of a text.
UNKNOWN, START, FIRST_WORD = 0, 1, 2
GRAMS_PER_RANGE = 1 << 20
COUNTED_AT_ONCE = 1 << 20
SCORED_AT_ONCE = 1 << 19

#: What is kept of an n-gram: its count, which for all but the longest is the number of distinct words before it;
#: and of a context: the counts that follow it, and how many are one, two and more. The values are those of an
#: n-gram that occurs once, and of a context with one successor that occurs once.
GRAM, CONTEXT = 0, 1
ONCE = {GRAM: (1,), CONTEXT: (1, 1, 0, 0)}
#: Summed over the n-grams of one length: counts, and how many counts are 1, 2, 3, 4 and above 2.
TOTALS = 6
PARTS = "part int, role int, length int, grams binary, sums binary, totals array<long>"


@dataclass(frozen=True)
class Discounts:
    """Modified Kneser-Ney discounts for counts of one, two and more."""

    one: float
    two: float
    more: float

    @classmethod
    def of(cls, n1: int, n2: int, n3: int, n4: int) -> Discounts:
        """From the numbers of entries counted one to four times; 0.5 each where they are too few."""
        if not (n1 and n2 and n3):
            return cls(0.5, 0.5, 0.5)
        y = n1 / (n1 + 2 * n2)
        raw = (1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3)
        return cls(*[min(max(d, 0.1), k - 0.1) for k, d in enumerate(raw, start=1)])

    def per_count(self, counts: np.ndarray) -> np.ndarray:
        return np.array([0.0, self.one, self.two, self.more])[np.minimum(counts, 3).astype(np.int64)]


@dataclass(frozen=True)
class NgramModel:
    """Where the arrays lie and the totals that scoring needs."""

    folder: str
    range_bits: int
    train_tokens: int
    vocabulary: int
    discounts: tuple[Discounts, ...]
    word_kinds: tuple[int, int, int, int]

    @property
    def order(self) -> int:
        return len(self.discounts)


def token_hashes(text: str | None) -> np.ndarray:
    """Hashes of the lower-cased (A-Z) words of a text and of the end token."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    hashes = np.frombuffer(b"".join(map(xxhash.xxh3_64_digest, words)), dtype=">u8")
    return np.append(hashes.astype(np.uint64), END)


def gram_keys(grams: np.ndarray, bits: int) -> np.ndarray:
    """A hash of each column of words whose leading ``bits`` depend on its last two words alone."""
    h = lead = np.zeros(grams.shape[1], dtype=np.uint64)
    for place, words in enumerate(grams[::-1]):
        h = (h ^ words.astype(np.uint64)) + np.uint64(0x9E3779B97F4A7C15)
        for _ in range(2):
            h = h * np.uint64(0xD6E8FEB86659FD93)
            h ^= h >> np.uint64(32)
        lead = h if place < 2 else lead
    own = np.uint64((1 << (64 - bits)) - 1)
    return (lead & ~own) | (h & own)


def grams_of(words: np.ndarray, lengths: list[int], order: int, start: int) -> np.ndarray:
    """Each word of texts of these lengths as a column, below the ``order - 1`` words before it."""
    at = np.arange(len(words)) + np.repeat(np.arange(1, len(lengths) + 1) * (order - 1), lengths)
    flat = np.full(len(words) + len(lengths) * (order - 1), start, dtype=np.int64)
    flat[at] = words
    return np.stack([flat[at - back] for back in range(order - 1, -1, -1)])


def _packed(numbers: np.ndarray) -> bytes:
    """Rows of integers byte plane by byte plane, so that the zeros of small numbers compress away."""
    numbers = np.ascontiguousarray(numbers, dtype="<u4" if numbers.max(initial=0) < 1 << 32 else "<u8")
    planes = numbers.view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes()
    sizes = np.array([*numbers.shape, numbers.itemsize], dtype="<i8").tobytes()
    return sizes + pa.compress(planes, codec="zstd", asbytes=True)


def _unpacked(data: bytes) -> np.ndarray:
    rows, columns, width = np.frombuffer(data[:24], dtype="<i8").tolist()
    planes = pa.decompress(data[24:], rows * columns * width, codec="zstd", asbytes=True)
    numbers = np.ascontiguousarray(np.frombuffer(planes, dtype=np.uint8).reshape(width, -1).T)
    return numbers.view(f"<u{width}").reshape(rows, columns).astype(np.int64)


def _ranges(sorted_hashes: np.ndarray, bits: int) -> np.ndarray:
    """Start of each of the 2^bits equal hash ranges in a sorted array, and its end."""
    edges = (np.arange(1 << bits, dtype=np.uint64) << np.uint64(64 - bits)) if bits else np.zeros(1, np.uint64)
    return np.append(np.searchsorted(sorted_hashes, edges), len(sorted_hashes))


def _order(keys: np.ndarray, roughly: bool = False) -> np.ndarray:
    """Places of the keys in order; ``roughly``: by their leading bits.

    A plain sort of numbers that hold a key and its place takes a third of
    the time of ``argsort``.
    """
    keys = keys.astype(np.uint64, copy=False)
    room = len(keys).bit_length()
    places, low = np.arange(len(keys), dtype=np.uint64), np.uint64((1 << room) - 1)
    if roughly:
        both = keys & ~low | places
    elif int(keys.max(initial=0)).bit_length() + room <= 64:
        both = keys << np.uint64(room) | places
    else:
        return np.argsort(keys)
    both.sort()
    return (both & low).astype(np.int64)


def _distinct(keys: np.ndarray, roughly: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """(an index of each distinct key, in order; the place of every key among them); ``roughly``: a few may repeat."""
    order = _order(keys, roughly)
    ranked = keys[order]
    new = np.concatenate((np.ones(min(1, len(keys)), dtype=bool), ranked[1:] != ranked[:-1]))
    places = np.empty(len(keys), dtype=np.int64)
    places[order] = np.cumsum(new) - 1
    return order[new], places


def _endings(grams: np.ndarray, shortest: int = 1) -> list[tuple[np.ndarray, np.ndarray]]:
    """``_distinct`` of the last ``shortest`` words of each column, and of ever more, ordered from the last word on."""
    keys, found = grams[-1], []
    for length in range(1, len(grams) + 1):
        if length > 1:
            words = grams[-length]
            keys = keys << int(words.max(initial=0)).bit_length() | words
        if length >= min(shortest, 2):
            found.append(_distinct(keys))
            keys = found[-1][1]
    return found[-1 - len(grams) + shortest:]


def _summed(places: np.ndarray, sums: np.ndarray, size: int) -> np.ndarray:
    return np.stack([np.bincount(places, row, size) for row in sums]).astype(np.int64)


def _dealt(role: int, grams: np.ndarray, sums: np.ndarray, bits: int, names: np.ndarray | None = None) -> list[tuple]:
    """Rows of ``PARTS``, one for each range: its distinct n-grams by their last word, and their sums.

    With ``names``, the n-grams consist of places in this ordered array of words.
    """
    at, places = _endings(grams, len(grams))[-1]
    grams, sums = grams[:, at], _summed(places, sums, len(at))
    grams = grams if names is None else names[grams]
    parts = gram_keys(grams, bits) >> np.uint64(64 - bits) if bits else np.zeros(len(at))
    parts = parts.astype(np.min_scalar_type((1 << bits) - 1))
    order = np.argsort(parts, kind="stable")
    cuts, rows = np.append(0, np.cumsum(np.bincount(parts, minlength=1 << bits))), []
    for part in np.flatnonzero(np.diff(cuts)):
        own = order[cuts[part]:cuts[part + 1]]
        words = grams[:, own]
        words[-1] = np.diff(words[-1], prepend=0)
        rows.append((part, role, len(grams), _packed(words), _packed(sums[:, own]), None))
    return rows


def _gathered(group: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams and sums of rows that ``_dealt`` made."""
    grams = [_unpacked(g) for g in group["grams"]]
    for words in grams:
        words[-1] = np.cumsum(words[-1])
    return np.concatenate(grams, axis=1), np.concatenate([_unpacked(s) for s in group["sums"]], axis=1)


def _save(folder: str, name: str, array: np.ndarray) -> None:
    """Write counts as narrow as they allow; whole or not at all, so a task may run again."""
    array = array.astype(np.min_scalar_type(int(array.max(initial=0))) if array.dtype != np.uint64 else np.uint64)
    part = os.path.join(folder, f"{name}.{uuid.uuid4().hex}")
    with open(part, "wb") as out:
        np.save(out, array)
    os.replace(part, os.path.join(folder, f"{name}.npy"))


def model_folder(spark: SparkSession) -> str:
    """A new folder for a model beside the session's checkpoints, as a path that workers can map."""
    place = urlparse(checkpoint_dir(spark))
    if place.scheme not in ("", "file"):
        raise ValueError("pass a folder that is mounted on all machines: workers map the model's files")
    return os.path.join(place.path, f"ngrams-{uuid.uuid4().hex}")


def _keep(folder: str, role: int, part: int, grams: np.ndarray, sums: np.ndarray, bits: int) -> None:
    """Write what scoring needs of one range; the last row of ``sums`` says which n-grams are asked for."""
    once = np.all(sums[:-1] == np.array(ONCE[role])[:, None], axis=0)
    kept = np.flatnonzero((sums[0] > 0) & (~once | (sums[-1] > 0)))
    keys = gram_keys(grams[:, kept], bits)
    order = np.argsort(keys)
    _save(folder, f"keys-{role}-{len(grams)}-{part}", keys[order])
    _save(folder, f"sums-{role}-{len(grams)}-{part}", sums[:-1, kept[order]].T)


def _totals(order: int, counts: dict[int, np.ndarray]) -> tuple:
    """A row of ``PARTS`` with the totals of the n-grams of each length."""
    totals = np.zeros((order, TOTALS), dtype=np.int64)
    for length, n in counts.items():
        totals[length - 1] = [n.sum(), *[(n == k).sum() for k in (1, 2, 3, 4)], (n > 2).sum()]
    return -1, GRAM, 0, None, None, totals.ravel()


def _number_words(texts: DataFrame, folder: str, bits: int) -> tuple[int, int]:
    """Write the words of the texts with their counts and a number each, small for frequent ones; (tokens, words)."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def dealt() -> pd.DataFrame:
            cuts = _ranges(words, bits)
            return pd.DataFrame([(part, words[cuts[part]:cuts[part + 1]].tobytes(),
                                  _packed(counts[None, cuts[part]:cuts[part + 1]]))
                                 for part in np.flatnonzero(np.diff(cuts))], columns=["part", "words", "counts"])

        words, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for batch in batches:
            for tokens in _token_groups(batch["text"], COUNTED_AT_ONCE):
                new, more = np.unique(np.concatenate(tokens), return_counts=True)
                both = np.concatenate((words, new))
                at, places = _distinct(both)
                words, counts = both[at], _summed(places, np.concatenate((counts, more))[None], len(at))[0]
                if len(words) > 4 * COUNTED_AT_ONCE:
                    yield dealt()
                    words, counts = words[:0], counts[:0]
        yield dealt()

    def write(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        words = np.concatenate([np.frombuffer(w, dtype=np.uint64) for w in group["words"]])
        at, places = _distinct(words)
        counts = _summed(places, np.concatenate([_unpacked(c) for c in group["counts"]], axis=1), len(at))[0]
        numbers = np.empty(len(at), dtype=np.int64)
        numbers[np.argsort(-counts, kind="stable")] = np.arange(len(at)) * (1 << bits) + key[0] + FIRST_WORD
        os.makedirs(folder, exist_ok=True)
        _save(folder, f"keys-words-{key[0]}", words[at])
        _save(folder, f"sums-words-{key[0]}", np.stack([numbers, counts], axis=1))
        return pd.DataFrame({"tokens": [counts.sum()], "words": [len(at)]})

    found = (texts.mapInPandas(count, "part int, words binary, counts binary")
             .groupBy("part").applyInPandas(write, "tokens long, words long")
             .agg(F.sum("tokens"), F.sum("words")).first())
    return found[0] or 0, found[1] or 0


def train(docs: DataFrame, learn_from: Column, folder: str | None = None, order: int = 3) -> NgramModel:
    """Count the runs of up to ``order`` successive tokens in ``text`` and write the model's arrays.

    The model learns from the rows where ``learn_from`` holds and can score
    the texts of ``docs``. Tasks add up equal n-grams before each shuffle.
    """
    folder = folder or model_folder(docs.sparkSession)
    letters = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    bits = max(0, int(letters / 8 / GRAMS_PER_RANGE).bit_length())
    columns = ["part", "role", "length", "grams", "sums", "totals"]
    train_tokens, vocabulary = _number_words(docs.where(learn_from).select("text"), folder, bits)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for learned, own in batch.groupby("learned"):
                for tokens in _token_groups(own["text"], COUNTED_AT_ONCE):
                    names, _, grams = _numbered(folder, tokens, order, bits)
                    sums = np.full((2, grams.shape[1]), [[int(learned)], [int(not learned)]])
                    yield pd.DataFrame(_dealt(GRAM, grams, sums, bits, names), columns=columns)

    def count_endings(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        """All n-grams that end in the same two words are here: their counts are final, those of contexts are not."""
        os.makedirs(folder, exist_ok=True)
        grams, sums = _gathered(group)
        endings, rows, counts = _endings(grams), [], {}
        at, places = endings[-1]
        sums = _summed(places, sums, len(at))
        for length in range(order, 1, -1):
            own, (n, asked) = grams[-length:, at], sums
            counts[length] = n
            _keep(folder, GRAM, key[0], own, sums, bits)
            rows += _dealt(CONTEXT, own[:-1], np.stack([n, n == 1, n == 2, n > 2, asked]), bits)
            shorter, places = endings[length - 2]
            sums = _summed(places[at], np.stack([n > 0, asked]), len(shorter))
            at = shorter
        rows += _dealt(GRAM, grams[-1:, at], sums, bits)
        return pd.DataFrame([*rows, _totals(order, counts)], columns=columns)

    def add_up(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        if key[0] < 0:
            return group.assign(totals=[np.asarray(t) for t in group["totals"]])
        counts = {}
        for (role, length), own in group.groupby(["role", "length"]):
            grams, sums = _gathered(own)
            at, places = _endings(grams, length)[-1]
            sums = _summed(places, sums, len(at))
            _keep(folder, role, key[0], grams[:, at], sums, bits)
            if role == GRAM:
                counts[length] = sums[0]
        return pd.DataFrame([_totals(order, counts)], columns=columns)

    found = (docs.select("text", F.coalesce(learn_from, F.lit(False)).alias("learned")).mapInPandas(count, PARTS)
             .groupBy("part").applyInPandas(count_endings, PARTS)
             .groupBy("part").applyInPandas(add_up, PARTS).select("totals").collect())
    t = np.sum([row.totals for row in found] or [[0] * order * TOTALS], axis=0).reshape(order, TOTALS).tolist()
    return NgramModel(folder, bits, train_tokens, vocabulary, tuple(Discounts.of(*x[1:5]) for x in t),
                      (t[0][0], t[0][1], t[0][2], t[0][5]))


def _token_groups(texts: pd.Series, limit: int) -> Iterator[list[np.ndarray]]:
    """Token hashes of texts in order, in lists of about ``limit`` tokens."""
    held, size = [], 0
    for text in texts:
        held.append(token_hashes(text))
        size += len(held[-1])
        if size > limit:
            yield held
            held, size = [], 0
    if held:
        yield held


@lru_cache(maxsize=4096)
def _mapped(folder: str, name: str) -> np.ndarray | None:
    path = os.path.join(folder, f"{name}.npy")
    return np.load(path, mmap_mode="r") if os.path.exists(path) else None


def _look_up(folder: str, name: str, keys: np.ndarray, bits: int, missing: tuple[int, ...]) -> np.ndarray:
    """The sums kept of each key, ``missing`` for those that the arrays lack."""
    order = _order(keys, roughly=True)
    asked = keys[order]
    found = np.tile(np.array(missing, dtype=np.int64), (len(keys), 1))
    cuts = np.append(0, np.cumsum(np.bincount((asked >> np.uint64(64 - bits)).astype(np.int64), minlength=1 << bits))
                     if bits else len(keys))
    for part in np.flatnonzero(np.diff(cuts)):
        known = _mapped(folder, f"keys-{name}-{part}")
        if known is not None and len(known):
            own = asked[cuts[part]:cuts[part + 1]]
            at = np.minimum(np.searchsorted(known, own), len(known) - 1)
            hit = np.flatnonzero(known[at] == own)
            found[order[cuts[part] + hit]] = _mapped(folder, f"sums-{name}-{part}")[at[hit]]
    return found


def _numbered(folder: str, tokens: list[np.ndarray], order: int,
              bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(distinct words of the texts by number, their training counts, the texts' n-grams as places among these)."""
    hashes = np.concatenate(tokens)
    at, places = _distinct(hashes, roughly=True)
    found = np.concatenate(([[START, 0]], _look_up(folder, "words", hashes[at], bits, (UNKNOWN, 0))))
    first, back = _distinct(found[:, 0])
    return found[first, 0], found[first, 1], grams_of(back[places + 1], [len(t) for t in tokens], order, back[0])


def log_probabilities(model: NgramModel, names: np.ndarray, grams: np.ndarray, learned: bool) -> np.ndarray:
    """log10 probability of each column's last word after the others, given as places in ``names``.

    ``learned`` says that the model has learnt from these texts.

    Each estimate gives what its discounts free to the one with a word less of
    context, which goes by the distinct words before an n-gram. The last gives
    to an even share for each word of the vocabulary and one for all unknown
    words.
    """
    def sums(role: int, own: np.ndarray) -> np.ndarray:
        if len(own) == 1 and own is not every:
            return sums(role, every)[own[0]]
        words = names[own]
        return _look_up(model.folder, f"{role}-{len(own)}", gram_keys(words, model.range_bits), model.range_bits,
                        ONCE[role] if learned else (0,) * len(ONCE[role]))

    every = np.arange(len(names))[None]

    chance = np.full(grams.shape[1], 1 / (model.vocabulary + 1))
    for length, d in enumerate(model.discounts, start=1):
        own = grams[-length:]
        count = sums(GRAM, own)[:, 0]
        context = np.array([model.word_kinds]) if length == 1 else sums(CONTEXT, own[:-1])
        seen = np.maximum(context[:, 0], 1)
        left = np.where(context[:, 0] > 0, context[:, 1:] @ np.array([d.one, d.two, d.more]) / seen, 1.0)
        chance = (count - d.per_count(count)) / seen + left * chance
    return np.log10(chance)


def score_texts(docs: DataFrame, learn_from: Column, folder: str | None = None, order: int = 3) -> DataFrame:
    """One row per document: doc_id, n_tokens, n_known, train_tokens, base_score, score, perplexity.

    The model learns from the texts of the rows where ``learn_from`` holds
    and scores all; a token's probability depends on the ``order - 1`` tokens
    before it. Tokens are the words, with A-Z lower-cased, and one end
    token, so a null or empty text has one token. ``score`` is the log10
    probability of the text, ``base_score`` that of a model of single words
    with one added to each count. Without training rows every token has
    probability one. Repeated rows each get a row and count each time in
    training; other columns are ignored. ``learn_from`` must say the same of
    a row each time it is computed.
    """
    model = train(docs, learn_from, folder, order)
    scale = np.log10(model.train_tokens + model.vocabulary + 1)

    @F.pandas_udf("n_tokens long, n_known long, base_score double, score double")
    def score(texts: pd.Series, learned: pd.Series) -> pd.DataFrame:
        out = np.zeros((len(texts), 4))
        for seen in (True, False):
            rows = np.flatnonzero(learned.to_numpy(dtype=bool) == seen)
            for tokens in _token_groups(texts.iloc[rows], SCORED_AT_ONCE):
                names, counts, grams = _numbered(model.folder, tokens, model.order, model.range_bits)
                logs, counts = log_probabilities(model, names, grams, seen), counts[grams[-1]]
                lengths = [len(text) for text in tokens]
                starts = np.cumsum([0, *lengths[:-1]])
                out[rows[:len(tokens)]] = np.stack([
                    lengths, np.add.reduceat((counts > 0).astype(float), starts),
                    np.add.reduceat(np.log10(counts + 1.0) - scale, starts), np.add.reduceat(logs, starts)], axis=1)
                rows = rows[len(tokens):]
        out = pd.DataFrame(out, columns=["n_tokens", "n_known", "base_score", "score"])
        return out.astype({"n_tokens": "int64", "n_known": "int64"})

    return (docs.select("doc_id", score("text", F.coalesce(learn_from, F.lit(False))).alias("s"))
            .select("doc_id", "s.n_tokens", "s.n_known", F.lit(model.train_tokens).cast("long").alias("train_tokens"),
                    "s.base_score", "s.score", F.pow(F.lit(10.0), -F.col("s.score") / F.col("s.n_tokens"))
                    .alias("perplexity")))
