"""Language, quality and n-gram models: held-out accuracy and brute-force probabilities."""

from __future__ import annotations

import collections
import math
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelrank.llm import language_id, ngram_model, quality, queries


@pytest.mark.parametrize("classes", [1, 2, 3, 6, 7, 40])
def test_codewords_lie_apart(classes):
    code = language_id.codewords(classes)
    assert code.shape[0] == classes and set(np.unique(code)) <= {-1.0, 1.0}
    if classes > 1:
        apart = (code.shape[1] - code @ code.T) / 2 + np.eye(classes) * 99
        assert apart.min() >= max(1, code.shape[1] // 5)


def test_held_out_languages(spark, small):
    docs = spark.read.parquet(os.path.join(small, "documents.parquet"))
    rows = (queries.document_languages(spark, small).join(docs.select("doc_id", "lang"), "doc_id")
            .where("held_out").collect())
    assert len(rows) > 150
    assert np.mean([r.lang_pred == r.lang for r in rows]) > 0.98
    assert all(0 <= r.score <= 1 for r in rows)


def test_language_of_odd_texts(make_docs):
    texts = [(1, "the cat and the dog", "en", None), (2, "der hund und die katze", "de", None), (3, None, "en", None),
             (4, "123 ...", "en", None), (5, "the dog", None, None), (6, "", None, None), (7, "und der hund", None, None)]
    docs = make_docs(texts)
    got = {r.doc_id: r.lang_pred for r in language_id.identify_languages(
        docs.withColumn("score", F.lit("x")), F.lit(True)).collect()}
    assert got == {1: "en", 2: "de", 3: "und", 4: "und", 5: "en", 6: "und", 7: "de"}
    nothing = language_id.identify_languages(docs, F.lit(False)).collect()
    assert {r.lang_pred for r in nothing} == {"und"}
    assert language_id.identify_languages(docs.limit(0), F.lit(True)).count() == 0


def test_quality_agrees_with_labels(spark, small):
    labels = spark.read.parquet(os.path.join(small, "labels.parquet"))
    rows = queries.document_quality(spark, small).join(labels, "doc_id").collect()
    good = [r.kept for r in rows if r.quality == 1]
    bad = [r.kept for r in rows if r.quality == 0]
    assert np.mean(good) > 0.97 and np.mean(bad) < 0.2


def test_rule_accuracies_are_recovered():
    """Votes drawn from known accuracies; no label is given."""
    rng = random.Random(3)
    right = [0.95, 0.9, 0.8, 0.75, 0.7, 0.97, 0.85]
    patterns, truth = collections.Counter(), collections.defaultdict(list)
    for _ in range(20_000):
        good = rng.random() < 0.8
        votes = "".join("0" if rng.random() < 0.2 else "+" if good == (rng.random() < p) else "-" for p in right)
        patterns[votes] += 1
        truth[votes].append(good)
    post = quality.posteriors(patterns, slips=1.0)
    hits = sum(sum(t == (post[v] > 0.5) for t in truth[v]) for v in truth)
    assert hits / 20_000 > 0.95


def test_quality_of_odd_texts(make_docs):
    docs = make_docs([None, "", " \n ", "A plain sentence. And one more, for good measure.", "x"])
    got = {r.doc_id: r for r in quality.judge_quality(docs).collect()}
    assert not any(got[i].kept for i in (0, 1, 2)) and got[3].posterior > got[0].posterior
    assert quality.judge_quality(docs.limit(0)).count() == 0


def plain_ngram_model(texts, order):
    """Interpolated modified Kneser-Ney probabilities from dictionaries."""
    split = [[*["<s>"] * (order - 1), *"".join(c.lower() if c.isascii() else c for c in t or "").split(), "</s>"]
             for t in texts]
    tokens = collections.Counter(w for t in split for w in t[order - 1:])
    counts = {order: collections.Counter(g for t in split for g in zip(*[t[i:] for i in range(order)]))}
    for length in range(order - 1, 0, -1):
        counts[length] = collections.Counter(g[1:] for g in counts[length + 1])

    def discount(counts):
        n = [sum(c == k for c in counts) for k in (1, 2, 3, 4)]
        d = ngram_model.Discounts.of(*n)
        return lambda c: (0, d.one, d.two, d.more)[min(c, 3)]

    discounts = {length: discount(c.values()) for length, c in counts.items()}
    after = {length: collections.defaultdict(dict) for length in counts}
    for length, grams in counts.items():
        for g, c in grams.items():
            after[length][g[:-1]][g[-1]] = c

    def p(*gram):
        if not gram:
            return 1 / (len(tokens) + 1)
        d, follow = discounts[len(gram)], after[len(gram)].get(gram[:-1], {})
        total, c = sum(follow.values()), follow.get(gram[-1], 0)
        return (c - d(c) + sum(map(d, follow.values())) * p(*gram[1:])) / total if total else p(*gram[1:])

    return p, tokens


@pytest.mark.parametrize("order", [2, 3, 4])
def test_ngram_scores_match_dictionaries(make_docs, words, monkeypatch, order):
    monkeypatch.setattr(ngram_model, "GRAMS_PER_RANGE", 200)
    rng = random.Random(6)
    texts = [" ".join(rng.choices(words[:60], k=rng.randint(0, 40), weights=range(60, 0, -1))) for _ in range(150)]
    texts += [None, "", "Never  Seen\nbefore", words[0].upper(), "É é"]
    docs = make_docs(texts)
    learn = F.col("doc_id") % 3 != 0
    scores = ngram_model.score_texts(docs.withColumn("score", F.lit(1)), learn, order=order)
    got = {r.doc_id: r for r in scores.collect()}
    p, tokens = plain_ngram_model([t for i, t in enumerate(texts) if i % 3], order)
    n, v = sum(tokens.values()), len(tokens)
    for i, text in enumerate(texts):
        own = [*["<s>"] * (order - 1), *"".join(c.lower() if c.isascii() else c for c in text or "").split(), "</s>"]
        row = got[i]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (
            len(own) - order + 1, sum(tokens[w] > 0 for w in own[order - 1:]), n)
        grams = zip(*[own[i:] for i in range(order)])
        assert row.score == pytest.approx(sum(math.log10(p(*g)) for g in grams), abs=1e-9)
        assert row.base_score == pytest.approx(
            sum(math.log10((tokens[w] + 1) / (n + v + 1)) for w in own[order - 1:]), abs=1e-9)
    known = [*tokens, "unknown"]
    for context in ("<s>", words[0], "unknown"):
        assert sum(p(*[context] * (order - 1), w) for w in known) == pytest.approx(1)


def test_ngram_model_without_training_text(make_docs):
    docs = make_docs(["a b", None])
    rows = ngram_model.score_texts(docs, F.lit(False)).collect()
    assert [(r.train_tokens, r.n_known, r.score, r.base_score) for r in rows] == [(0, 0, 0.0, 0.0)] * 2
    assert ngram_model.score_texts(docs.limit(0), F.lit(True)).count() == 0


def test_ngrams_that_occur_once_take_no_room(make_docs, words, tmp_path):
    rng = random.Random(8)
    docs = make_docs([" ".join(rng.choices(words, k=400)) for _ in range(50)])
    ngram_model.score_texts(docs, F.lit(True), str(tmp_path)).collect()
    assert sum(f.stat().st_size for f in tmp_path.iterdir()) < 8 * 50 * 400
