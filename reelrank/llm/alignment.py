"""Align the tokens of two tokenizers and count which of them end together.

Texts are cut before white space, where neither tokenizer joins anything, so
each distinct word is encoded and aligned once. Blocks of documents keep their
(pair, document, times) records in the order of the second tokenizer's ids. The
pairs of a block, with their sums, are dealt by the leading bits of that id as
compressed runs. One task merges the runs of a range with a heap: equal
pairs meet and are counted, the pairs of an id come one after another and give
its maximum, and both go back to each block in the order of its own run.
"""

from __future__ import annotations

import hashlib
import heapq
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import sentencepiece
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reelrank.session import cut_lineage

CACHED_CHARS = 1 << 22
CHARS_AT_ONCE = 1 << 20
RECORDS_PER_BLOCK = 1 << 20
CHARS_PER_RANGE = 1 << 30
DOC_BITS = 20
NO_DIGEST = ""

_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_OTHER_SPACE = _SPACE.replace(r"\t-\r ", r"\t\x0b-\r")
#: A word with the white space before it. Words are parted at a space or a line end, not at rarer white space.
WORD = re.compile(rf"(?:[ \n][{_SPACE}]*+)?[^{_SPACE}]++(?:[{_OTHER_SPACE}][{_SPACE}]*+[^{_SPACE}]*+)*+|[{_SPACE}]++")
_CUT = re.compile(rf"(?<=[^{_SPACE}]) (?=[^{_SPACE}])")
_ENDS_IN_SPACE = re.compile(rf"[{_SPACE}]\Z")


def _pack(numbers: np.ndarray) -> bytes:
    """Integers as compressed byte planes: the high bytes of small numbers cost next to nothing."""
    return zstandard.compress(numbers.astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def _unpack(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), dtype=np.uint8)
    return np.ascontiguousarray(planes.reshape(8, -1).T).view("<i8").ravel()


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary: itself if printable, else from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    return {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(sorted({*range(256)} - {*plain}))}


class WordAligner:
    """Both tokenizers' ids of words, aligned, for words met before and new ones."""

    def __init__(self, byte_level_path: str, pieces_path: str):
        self.first = Tokenizer.from_file(byte_level_path)
        self.first.encode_special_tokens = True
        self.second = sentencepiece.SentencePieceProcessor(model_file=pieces_path)
        letters = _byte_letters()
        size = self.first.get_vocab_size()
        entries = [self.first.id_to_token(i) or "" for i in range(size)]
        self.first_bytes = [bytes(letters[c] for c in e) if all(c in letters for c in e) else e.encode()
                            for e in entries]
        pieces = [self.second.id_to_piece(i) for i in range(self.second.get_piece_size())]
        if any(re.search("[^▁]▁|.\n|\n.", p, re.S) for p in pieces):
            raise ValueError("the tokenizer of pieces joins words across white space")
        self.second_bytes = [bytes([int(p[3:5], 16)]) if self.second.is_byte(i) else p.replace("▁", " ").encode()
                             for i, p in enumerate(pieces)]
        self.first_lengths = np.array([len(b) for b in self.first_bytes])
        self.second_lengths = np.array([len(b) for b in self.second_bytes])
        self.first_bits = max(1, (size - 1).bit_length())
        self.second_bits = max(1, (len(pieces) - 1).bit_length())
        self.blank = self.second.piece_to_id("▁")
        self.places: dict[str, int] = {}
        self.groups: list[bytes] = []
        self.counts = np.zeros((0, 3), dtype=np.int64)
        self.pairs, self.starts, self.uses = np.zeros((3, 0), dtype=np.int64)
        self.chars = 0

    def scattered(self, second: np.ndarray) -> np.ndarray:
        """Ids in another order, one to one, so that frequent ones spread over all ranges."""
        return second * 0x9E3779B1 & ((1 << self.second_bits) - 1)

    def _pair_places(self, places: np.ndarray) -> np.ndarray:
        lengths = self.counts[places, 2]
        ends = np.cumsum(lengths)
        return np.arange(lengths.sum()) + np.repeat(self.starts[places] - ends + lengths, lengths)

    def pairs_of(self, places: np.ndarray) -> np.ndarray:
        """The linked pairs of words, one after another."""
        return self.pairs[self._pair_places(places)]

    def _keep(self, words: list[str]) -> None:
        """Forget all words but these."""
        kept = np.array([self.places[w] for w in words], dtype=np.int64)
        counts = self.counts[kept]
        ends = np.cumsum(counts[:, 2])
        self.pairs = self.pairs[self._pair_places(kept)]
        self.groups = [self.groups[i] for i in kept]
        self.places = {w: n for n, w in enumerate(words)}
        self.counts, self.starts = counts, ends - counts[:, 2]
        self.uses = np.zeros(len(kept), dtype=np.int64)
        self.chars = sum(map(len, words))

    def _add(self, words: list[str], counts: np.ndarray, groups: list[bytes], pairs: np.ndarray) -> None:
        ends = len(self.pairs) + np.cumsum(counts[:, 2])
        self.places.update(zip(words, range(len(self.groups), len(self.groups) + len(words))))
        self.groups += groups
        self.counts = np.concatenate((self.counts, counts))
        self.starts = np.concatenate((self.starts, ends - counts[:, 2]))
        self.pairs = np.concatenate((self.pairs, pairs))
        self.uses = np.concatenate((self.uses, np.zeros(len(words), dtype=np.int64)))
        self.chars += sum(map(len, words))

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Ids of a text by both tokenizers, without the space that the second puts in front."""
        first = self.first.encode_batch_fast([text], add_special_tokens=False)[0].ids
        own = text.startswith(" ")
        second = self.second.encode(text[own:], num_threads=1) if text != " " else [self.blank]
        if not own and second[:1] == [self.blank]:
            second = second[1:]
        return np.array(first, dtype=np.int64), np.array(second, dtype=np.int64)

    def learn(self, words: list[str]) -> None:
        """Encode new words in one go and align them; a word that a tokenizer does not give back has no tokens."""
        data = "".join(words).encode("utf-8", "surrogatepass")
        first, second = self.encode("".join(words))
        whole = (b"".join(map(self.first_bytes.__getitem__, first.tolist())) == data
                 == b"".join(map(self.second_bytes.__getitem__, second.tolist())))
        if not whole:
            if len(words) == 1:
                self._add(words, np.array([[-1, 0, 0]]), [b""], np.zeros(0, dtype=np.int64))
            else:
                self.learn(words[:len(words) // 2])
                self.learn(words[len(words) // 2:])
            return
        ends = np.cumsum([len(w.encode("utf-8", "surrogatepass")) for w in words])
        first_ends, second_ends = np.cumsum(self.first_lengths[first]), np.cumsum(self.second_lengths[second])
        _, a, b = np.intersect1d(first_ends, second_ends, assume_unique=True, return_indices=True)
        pairs = (self.scattered(second[b]) << self.first_bits) | first[a]
        upto = np.stack([np.searchsorted(e, ends, side="right") for e in (first_ends, second_ends, first_ends[a])],
                        axis=1)
        left, right = [b",".join(map(b"%d".__mod__, ids.tolist())).split(b",") for ids in (first, second)]
        groups = [b",".join(left[a0:a1]) + b"|" + b",".join(right[b0:b1]) for a0, a1, b0, b1 in zip(
            [0, *(a[:-1] + 1).tolist()], (a + 1).tolist(), [0, *(b[:-1] + 1).tolist()], (b + 1).tolist())]
        marks = [0, *upto[:, 2].tolist()]
        self._add(words, np.diff(upto, axis=0, prepend=0),
                  [b";".join(groups[i:j]) for i, j in zip(marks, marks[1:])], pairs)

    def look_up(self, parts: list[list[str]]) -> list[np.ndarray]:
        """Places of the words of each part. Calls may forget words, the least used first."""
        if self.chars > CACHED_CHARS:
            often = np.median(self.uses)
            self._keep([w for w, i in self.places.items() if self.uses[i] > often])
        new = [w for w in dict.fromkeys(chain.from_iterable(parts)) if w not in self.places]
        plain = [w for w in new if not _ENDS_IN_SPACE.search(w)]
        if plain:
            self.learn(plain)
        for word in set(new).difference(plain):  # the last of a text: before other words it would be cut differently
            self.learn([word])
        found = [np.fromiter(map(self.places.__getitem__, part), dtype=np.int64, count=len(part)) for part in parts]
        self.uses += np.bincount(np.concatenate(found), minlength=len(self.uses)) if found else 0
        return found


@lru_cache(maxsize=1)
def word_aligner(byte_level_path: str, pieces_path: str) -> WordAligner:
    """One aligner per worker process."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordAligner(byte_level_path, pieces_path)


def stretches(text: str) -> Iterator[str]:
    """A space and the text, in parts of about ``CHARS_AT_ONCE`` cut between words."""
    text, start = " " + text, 0
    while len(text) - start > CHARS_AT_ONCE and (cut := _CUT.search(text, start + CHARS_AT_ONCE)):
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:] if start else text


class Block:
    """Counts and digests of some documents, and their (pair, document, times) records."""

    def __init__(self):
        self.ids, self.counts, self.digests, self.groups = [], [], [], []
        self.keys, self.times, self.records = [], [], 0

    def open(self, doc_id: int | None) -> None:
        self.ids.append(doc_id)
        self.counts.append(np.zeros(3, dtype=np.int64))
        self.digests.append(hashlib.sha256())
        self.groups.append([])

    def add(self, doc: int, aligner: WordAligner, places: np.ndarray, with_groups: bool) -> np.ndarray:
        """Take in words of a document; returns its pairs, each marked with the document."""
        counts = aligner.counts[places]
        if self.digests[doc] is None or (counts[:, 0] < 0).any():
            self.digests[doc] = None
            return np.zeros(0, dtype=np.int64)
        text = b";".join(map(aligner.groups.__getitem__, places.tolist()))
        self.digests[doc].update(b";" + text if self.counts[doc][0] else text)
        if with_groups:
            self.groups[doc].append(text.decode())
        self.counts[doc] += counts.sum(axis=0)
        return (aligner.pairs_of(places) << DOC_BITS) | doc

    def merge(self, keys: np.ndarray) -> None:
        keys, times = np.unique(keys, return_counts=True)
        self.keys.append(keys)
        self.times.append(times)
        self.records += len(keys)

    def row(self, number: int, range_bits: int, pair_bits: int) -> dict:
        """The block as a row: its documents, their records by pair, and a run of pair sums per range."""
        keys, at = np.unique(np.concatenate([*self.keys, np.zeros(0, np.int64)]), return_inverse=True)
        times = np.zeros(len(keys), dtype=np.int64)
        np.add.at(times, at, np.concatenate([*self.times, np.zeros(0, np.int64)]))
        whole = np.array([d is not None for d in self.digests])
        good = whole[keys & ((1 << DOC_BITS) - 1)]
        keys, times = keys[good], times[good]
        pairs = keys >> DOC_BITS
        first = np.flatnonzero(np.diff(pairs, prepend=-1))
        totals = np.add.reduceat(times, first) if len(first) else times
        cuts = np.searchsorted(pairs[first] >> (pair_bits - range_bits), np.arange((1 << range_bits) + 1))
        runs = [{"range": part, "pairs": _pack(np.diff(pairs[first[i:j]], prepend=0)), "totals": _pack(totals[i:j])}
                for part, (i, j) in enumerate(zip(cuts, cuts[1:])) if j > i]
        counts = np.stack(self.counts) * whole[:, None]
        return {"block": number, "doc_ids": self.ids, "counts": counts.ravel().tolist(),
                "digests": [d.hexdigest() if d else NO_DIGEST for d in self.digests],
                "groups": [";".join(g) if d else "" for g, d in zip(self.groups, self.digests)],
                "docs": _pack(keys & ((1 << DOC_BITS) - 1)), "times": _pack(times),
                "widths": _pack(np.diff(first, append=len(keys))), "runs": runs}


def merged_runs(runs: list[tuple[bytes, bytes]], first_bits: int) -> list[tuple[bytes, bytes]]:
    """For each run its pairs' totals over all runs, and the highest total that the pair's second id has with any."""
    def entries(number: int, pairs: bytes, totals: bytes) -> Iterator[tuple[int, int, int]]:
        return zip(np.cumsum(_unpack(pairs)).tolist(), _unpack(totals).tolist(), iter(lambda: number, None))

    totals, highest = [array("q") for _ in runs], [array("q") for _ in runs]
    merged = heapq.merge(*[entries(number, *run) for number, run in enumerate(runs)])
    for _, of_id in groupby(merged, lambda entry: entry[0] >> first_bits):
        best, takers = 0, []
        for _, equal in groupby(of_id, itemgetter(0)):
            equal = list(equal)
            total = sum(map(itemgetter(1), equal))
            best = max(best, total)
            for _, _, number in equal:
                totals[number].append(total)
                takers.append(number)
        for number in takers:
            highest[number].append(best)
    return [(_pack(np.array(t)), _pack(np.array(h))) for t, h in zip(totals, highest)]


def align_tokenizers(docs: DataFrame, byte_level_path: str, pieces_path: str, with_groups: bool = False) -> DataFrame:
    """One row per document: doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256.

    A space and the text are encoded by a byte-level BPE tokenizer (A) and by
    one of sentence pieces (B), without special tokens. Where tokens of both end
    at the same byte, a group ends and its last two tokens are linked. A pair of
    ids counts as often as the corpus links it. ``n_best`` says how many of a
    document's links have the highest count of their B id, ``count_sum`` adds up
    their counts. Groups read ``a1,a2|b1;a3|b2,b3``; the digest is of that text,
    which itself is the column ``groups`` if asked for.

    Null and empty texts, and those that a tokenizer doesn't give back byte for
    byte, have zeros and an empty digest. Repeated rows count each time; other
    columns are ignored.
    """
    letters = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    wanted_bits = int(letters / CHARS_PER_RANGE * 8).bit_length()

    def gather(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        aligner = word_aligner(byte_level_path, pieces_path)
        pair_bits = aligner.first_bits + aligner.second_bits
        bits = min(aligner.second_bits, wanted_bits)
        block, held, size, number = Block(), [], 0, 0

        def settle() -> None:
            places = aligner.look_up([WORD.findall(part) for _, part in held])
            keys = [block.add(doc, aligner, own, with_groups) for (doc, _), own in zip(held, places)]
            block.merge(np.concatenate(keys) if keys else np.zeros(0, np.int64))

        for batch in batches:
            task = int(batch["task"].iloc[0]) if len(batch) else 0
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                block.open(None if doc_id is None else int(doc_id))
                if not text:
                    block.digests[-1] = None
                    text = ""
                for part in stretches(text) if text else ():
                    held.append((len(block.ids) - 1, part))
                    size += len(part)
                    if size > CHARS_AT_ONCE:
                        settle()
                        held, size = [], 0
                if block.records > RECORDS_PER_BLOCK or len(block.ids) >> DOC_BITS:
                    settle()
                    yield pd.DataFrame([block.row((task << 32) + number, bits, pair_bits)])
                    block, held, size, number = Block(), [], 0, number + 1
        if block.ids:
            settle()
            yield pd.DataFrame([block.row((task << 32) + number, bits, pair_bits)])

    blocks = cut_lineage(docs.select(F.col("doc_id").cast("string"), "text", F.spark_partition_id().alias("task"))
                         .mapInPandas(gather, "block long, doc_ids array<long>, counts array<long>, "
                                              "digests array<string>, groups array<string>, docs binary, "
                                              "times binary, widths binary, "
                                              "runs array<struct<range:int,pairs:binary,totals:binary>>"))

    def count(group: pd.DataFrame) -> pd.DataFrame:
        first_bits = word_aligner(byte_level_path, pieces_path).first_bits
        answers = merged_runs(list(zip(group["pairs"], group["totals"])), first_bits)
        return pd.DataFrame({"block": group["block"], "range": group["range"],
                             "totals": [t for t, _ in answers], "highest": [h for _, h in answers]})

    answers = (blocks.select("block", F.inline("runs")).groupBy("range")
               .applyInPandas(count, "block long, range int, totals binary, highest binary")
               .groupBy("block").agg(F.sort_array(F.collect_list(F.struct("range", "totals", "highest")))
                                     .alias("answers")))

    def give_back(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for row in chain.from_iterable(batch.itertuples() for batch in batches):
            parts = row.answers if row.answers is not None else []
            totals, highest = [np.concatenate([np.zeros(0, np.int64), *[_unpack(p[name]) for p in parts]])
                               for name in ("totals", "highest")]
            at, docs_of, times = np.repeat(np.arange(len(totals)), _unpack(row.widths)), _unpack(row.docs), _unpack(
                row.times)
            best, sums = np.zeros((2, len(row.doc_ids)), dtype=np.int64)
            np.add.at(sums, docs_of, totals[at] * times)
            np.add.at(best, docs_of, times * (totals == highest)[at])
            counts = np.asarray(row.counts).reshape(-1, 3)
            yield pd.DataFrame({"doc_id": pd.array(row.doc_ids, dtype="Int64"), "n_a": counts[:, 0],
                                "n_b": counts[:, 1], "n_groups": counts[:, 2], "n_links": counts[:, 2],
                                "n_best": best, "count_sum": sums, "groups_sha256": row.digests,
                                "groups": row.groups})

    found = blocks.drop("runs").join(answers, "block", "left").mapInPandas(
        give_back, "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, "
                   "groups_sha256 string, groups string")
    return found if with_groups else found.drop("groups")
