"""Token alignment against both tokenizers run over whole texts."""

from __future__ import annotations

import collections
import hashlib
import os
import random

import pytest
import sentencepiece
from tokenizers import Tokenizer

from reelrank.llm import alignment
from reelrank.llm.alignment import align_tokenizers, merged_runs


@pytest.fixture(scope="module")
def paths():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def by_hand(texts, paths):
    """The same figures from whole texts, token by token."""
    first = Tokenizer.from_file(paths[0])
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=paths[1])
    letters = alignment._byte_letters()
    rows, counts = [], collections.Counter()
    for text in texts:
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        a_bytes = [bytes(letters[c] for c in first.id_to_token(i)) for i in a]
        b_bytes = [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode()
                   for i, p in zip(b, map(second.id_to_piece, b))]
        if not text or not b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
            rows.append(None)
            continue
        ends, at = {}, 0
        for i, part in enumerate(a_bytes):
            at += len(part)
            ends[at] = i
        groups, links, at, a0, b0 = [], [], 0, 0, 0
        for j, part in enumerate(b_bytes):
            at += len(part)
            if at in ends:
                i = ends[at]
                groups.append(",".join(map(str, a[a0:i + 1])) + "|" + ",".join(map(str, b[b0:j + 1])))
                links.append((a[i], b[j]))
                a0, b0 = i + 1, j + 1
        counts.update(links)
        rows.append((len(a), len(b), len(groups), links, ";".join(groups)))
    highest = collections.Counter()
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    return [(0, 0, 0, 0, 0, 0, "", "") if r is None else
            (*r[:3], len(r[3]), sum(counts[x] == highest[x[1]] for x in r[3]), sum(counts[x] for x in r[3]),
             hashlib.sha256(r[4].encode()).hexdigest(), r[4]) for r in rows]


def test_equals_whole_text_encoding(make_docs, words, paths, monkeypatch):
    monkeypatch.setattr(alignment, "RECORDS_PER_BLOCK", 3000)
    monkeypatch.setattr(alignment, "CHARS_AT_ONCE", 5000)
    monkeypatch.setattr(alignment, "CACHED_CHARS", 3000)
    monkeypatch.setattr(alignment, "CHARS_PER_RANGE", 20_000)
    rng = random.Random(5)
    odd = [" ", "  ", "\n", "\n\n", "\t", "\r\n", "\u3000", "\u2003", "\xa0", "\x85", "\x1c", ".\r", "{\r\n", "'s", "<|endoftext|>",
           "</s>", "<0x41>", "é", "日本語", "🙂", "123", "...", "İ", "don't"]
    texts = ["".join(rng.choice(odd if rng.random() < 0.3 else [" " + w for w in words]) for _ in range(rng.randint(1, 60)))
             for _ in range(500)]
    texts += [None, "", " ", "\n", "a", "x▁y", "fine ▁", "word " * 9000, "x" * 20_000, *texts[:9]]
    found = {r.doc_id: tuple(r)[1:] for r in align_tokenizers(make_docs(texts), *paths, with_groups=True).collect()}
    expected = by_hand(texts, paths)
    assert [found[i] for i in range(len(texts))] == expected
    assert sum(e[0] == 0 for e in expected) >= 4 and sum(e[4] < e[3] for e in expected) > 100


def test_merging_runs_counts_pairs_and_finds_maxima():
    def run(pairs):
        import numpy as np
        keys = np.array(sorted(pairs))
        return alignment._pack(np.diff(keys, prepend=0)), alignment._pack(np.array([pairs[k] for k in keys]))

    answers = merged_runs([run({4: 1, 5: 2, 9: 7}), run({5: 5, 6: 3}), run({8: 9})], first_bits=2)
    assert [[alignment._unpack(x).tolist() for x in pair] for pair in answers] == [
        [[1, 7, 7], [7, 7, 9]], [[7, 3], [7, 7]], [[9], [9]]]


def test_rows_that_repeat_and_empty_tables(make_docs, paths):
    docs = make_docs([(3, "one two", "en", "web")] * 2 + [(None, "one two", None, None)])
    rows = align_tokenizers(docs.withColumn("task", docs.lang), *paths).collect()
    assert sorted((r.doc_id or 0, r.count_sum) for r in rows) == [(0, 6), (3, 6), (3, 6)]
    assert align_tokenizers(docs.limit(0), *paths).count() == 0
