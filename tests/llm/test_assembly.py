"""Mixing, packing, quote linking, URL filtering and the whole pipeline."""

from __future__ import annotations

import collections
import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from reelrank.llm import host_reputation as hr
from reelrank.llm import mixing, packing, queries, quotes


def plain_targets(sizes, weights, share, cap):
    """Share by weight, stop at the cap, share the excess again until none is above."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    total, fixed = share * sum(sizes.values()), {}
    while True:
        rest = [s for s in names if s not in fixed]
        level = (total - sum(fixed.values())) / sum(weight[s] for s in rest)
        over = [s for s in rest if level * weight[s] > cap * sizes[s]]
        if not over:
            return fixed | {s: level * weight[s] for s in rest}
        fixed |= {s: cap * sizes[s] for s in over}


def test_mixture_meets_its_targets(spark, small):
    docs = spark.read.parquet(os.path.join(small, "documents.parquet")).select("doc_id", "text", "source").toPandas()
    got = queries.source_mixture(spark, small).toPandas().merge(docs, on="doc_id")
    size = docs["text"].map(lambda t: len((t or "").encode().split()))
    sizes = size.groupby(docs["source"]).sum().to_dict()
    want = plain_targets(sizes, (5, 2, 1), 1.5, 2.0)
    assert len(got) == len(docs) and (got["taken"] <= 2 * got["size"]).all()
    for source, rows in got.groupby("source"):
        assert rows["target"].iloc[0] == pytest.approx(want[source])
        assert rows["source_size"].iloc[0] == sizes[source]
        assert rows["taken"].sum() == pytest.approx(want[source], rel=0.01)


def test_mixture_of_odd_rows(make_docs):
    rows = [(i, "a b c", "en", "big") for i in range(500)] + [(900 + i, "word " * (i % 7), "en", None) for i in range(80)]
    rows += [(None, "x y", "en", "b"), (5000, None, "en", "b"), (5001, "", "en", "empty"), (5002, "one two", "en", "é")]
    docs = make_docs(rows).withColumn("size", F.lit("x"))
    first = sorted(mixing.mix_sources(docs, cap=2.0).collect(), key=str)
    again = sorted(mixing.mix_sources(docs.repartition(5), cap=2.0).collect(), key=str)
    assert first == again and len(first) == len(rows)
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_hot_equal_documents_are_ranked_in_parts(make_docs, monkeypatch):
    monkeypatch.setattr(mixing, "SHARE_ROWS", 40)
    docs = make_docs([(i, "same size", "en", "a") for i in range(1000)] + [(2000, "w " * 1000, "en", "b")])
    got = mixing.mix_sources(docs, weights=(1, 1), share=0.8).groupBy("source_size", "target").agg(
        F.sum("taken").alias("taken")).collect()
    assert all(abs(r.taken - r.target) <= 1000 for r in got)
    assert abs(next(r.taken - r.target for r in got if r.source_size == 2000)) <= 2


@pytest.mark.parametrize("dims,levels", [(2, 4), (3, 3), (4, 2)])
def test_hilbert_curve_visits_each_cell_next_to_the_last(dims, levels):
    cells = np.stack(np.meshgrid(*[np.arange(1 << levels)] * dims, indexing="ij"), axis=-1).reshape(-1, dims)
    keys = packing.hilbert_keys(cells, levels)
    assert sorted(keys) == list(range(len(cells)))
    steps = np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1)
    assert (steps == 1).all()


def test_cached_tokenizer_equals_the_plain_one(words, monkeypatch):
    monkeypatch.setattr(packing, "CACHED_CHARS", 50)
    path = queries.tokenizer_path()
    plain, cached = Tokenizer.from_file(path), packing.WordTokenizer(path)
    texts = ["", " ", "\n\n", "It's 3rd-rate, isn't it?!  ", "tab\tand\x0bfeed\x0c", "é e\u0301 É", "a\u00a0b\u2003c",
             "x\x01y \x01 z", "\x01", "<|endoftext|> in<|startoftext|>side", "\x1c \x1d", "日本語 текст", "İstanbul ẞ",
             "Well. well, No! no? a; b: İ. 1. é, .. a.. 's. s'.", " \u0301 mark", "\ud7ff\U0001F600 ok", " ".join(words[:200])]
    for part in (texts, texts[::-1], texts[3:5]):
        assert [i.tolist() for i in cached.encode(part)] == [
            plain.encode(t, add_special_tokens=False).ids for t in part]


def test_pieces_restore_every_document(make_docs, words):
    rng = random.Random(5)
    texts = [" ".join(rng.choices(words, k=rng.choice([0, 3, 50, 4000]))) for _ in range(60)] + [None]
    docs = make_docs(texts).withColumn("ids", F.lit(1))
    rows = packing.pack_documents(docs, queries.tokenizer_path(), 512, with_ids=True).collect()
    plain = Tokenizer.from_file(queries.tokenizer_path())
    by_doc, by_sequence = collections.defaultdict(list), collections.defaultdict(list)
    for r in rows:
        assert r.ids_crc32 == zlib.crc32(r.ids) and len(r.ids) == 4 * r.length
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append(r)
    for i, text in enumerate(texts):
        pieces = sorted(by_doc[i], key=lambda r: r.start)
        ids = np.frombuffer(b"".join(r.ids for r in pieces), dtype="<u4").tolist()
        assert ids == [*plain.encode(text or "", add_special_tokens=False).ids, 1]
        assert [r.start for r in pieces] == np.cumsum([0, *[r.length for r in pieces]])[:-1].tolist()
        assert {r.doc_tokens for r in pieces} == {len(ids)}
    filled = []
    for pieces in by_sequence.values():
        pieces.sort(key=lambda r: r.offset)
        assert [r.offset for r in pieces] == np.cumsum([0, *[r.length for r in pieces]])[:-1].tolist()
        filled.append(sum(r.length for r in pieces))
    assert sorted(filled)[1:] == [512] * (len(filled) - 1)


def test_packing_without_documents(make_docs):
    assert packing.pack_documents(make_docs(["x"]).limit(0), queries.tokenizer_path()).count() == 0


def test_quotes_link_replies(spark):
    """Made-up mail: a question, an answer, an interleaved reply and a stranger."""
    mails = [
        (1, 1, "Shall we meet?\nPerhaps on Monday.", "a"),
        (2, 2, "Monday is fine.\n\n> Shall  we meet?\n> Perhaps on MONDAY.", "a"),
        (3, 3, "> > Shall we meet?\n> > Perhaps on Monday.\n>\n> Monday is fine.\nThen Monday it is.", "a"),
        (4, 4, "> Never written here.\nHello.", "a"),
        (5, 5, "Then Monday it is.\n> Then Monday it is.", "b"),
        (6, None, "> Monday is fine.", "a"),
        (7, 7, None, "a"), (8, 8, "", "a"), (None, 9, "lost", "a"), (2, 2, "Monday is fine.\n\n> Shall  we meet?\n> Perhaps on MONDAY.", "a"),
    ]
    frame = spark.createDataFrame(mails, "message_id long, sent_at long, text string, box string")
    got = {r.message_id: r for r in quotes.link_quotes(frame.withColumn("level", F.lit(1)), ["box"]).collect()}
    assert {i: (r.reply_to, r.conversation_id, r.depth) for i, r in got.items()} == {
        1: (None, 1, 0), 2: (1, 1, 1), 3: (2, 1, 2), 4: (None, 4, 0), 5: (None, 5, 0), 6: (None, 6, 0),
        7: (None, 7, 0), 8: (None, 8, 0)}
    assert got[3].text == "Then Monday it is." and (got[3].n_quotes, got[3].n_linked) == (2, 2)
    assert (got[4].n_quotes, got[4].n_linked, got[6].text) == (1, 0, "")
    assert quotes.link_quotes(frame.limit(0)).count() == 0 if "box" in frame.columns else True


def test_partial_quotes_link_replies(spark):
    """Made-up mail that quotes a line, a rewrapped paragraph, and parts with answers in between."""
    first = "Hi all,\nthe meeting is on Monday at nine.\nBring the figures.\n\nLunch is at the harbour,\nas it was last year."
    mails = [
        (1, first), (2, "Hi all,\nwho has the key of the archive?"),
        (3, "> Bring the figures.\nWhich ones?"),
        (4, "> Lunch is at the\n> harbour, as it was last year.\nGood."),
        (5, "> the meeting is on Monday at nine.\nToo early.\n> Lunch is at the harbour,\nToo far."),
        (6, "> Hi all,\n> who has the key of the archive?\nI have."),
        (7, "> Hi all,\n> a long message that nobody can find in this archive any more.\nIndeed."),
        (8, "> > Bring the figures.\n> Which ones?\nThose of May."),
    ]
    frame = spark.createDataFrame([(i, i, text) for i, text in mails], "message_id long, sent_at long, text string")
    got = {r.message_id: r for r in quotes.link_quotes(frame).collect()}
    assert {i: r.reply_to for i, r in got.items()} == {1: None, 2: None, 3: 1, 4: 1, 5: 1, 6: 2, 7: None, 8: 3}
    assert [(got[i].n_quotes, got[i].n_linked) for i in (5, 7, 8)] == [(2, 2), (1, 0), (2, 2)]


def test_common_passages_link_to_the_latest(spark):
    """Made-up mail: everybody writes the same thanks, and every third message quotes only that."""
    mails = [(i, i // 2, "> Thanks!\nWelcome." if i % 3 == 2 else "Thanks!") for i in range(400)]
    frame = spark.createDataFrame(mails, "message_id long, sent_at long, text string")
    got = {r.message_id: r.reply_to for r in quotes.link_quotes(frame).collect()}
    assert got == {i: i - 1 if i % 3 == 2 else None for i in range(400)}


def test_long_reply_chain(spark):
    chain = spark.range(1, 301).select(F.col("id").alias("message_id"), F.nullif(
        F.col("id") - 1, F.lit(0)).alias("reply_to"))
    got = quotes.roots(chain).collect()
    assert all(r.conversation_id == 1 and r.depth == r.message_id - 1 for r in got)


def test_url_parts_and_rules(spark):
    rules = [hr.Rule("allow", "com", "/"), hr.Rule("block", "example.com", "/en/"),
             hr.Rule("allow", "www.example.com", "/en/"), hr.Rule("block", "net", "/es/")]
    cases = {
        "https://Example.COM/en/x?q=/fr/": ("example.com", "/en/x", "example.com/en/", "block"),
        "http://a.www.example.com/en/": ("a.www.example.com", "/en/", "www.example.com/en/", "allow"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://x.net/es": ("x.net", "/es", None, "allow"),
        "ftp://x.net/es/#a://b": ("x.net", "/es/", "net/es/", "block"),
        "http://com?x": ("com", "", None, "allow"),
        "no scheme/es/": ("", "", None, "allow"), None: ("", "", None, "allow"), "://": ("", "", None, "allow"),
        "http://ÄB.net#/es/": ("Äb.net", "", None, "allow"),
    }
    pages = spark.createDataFrame(list(enumerate(cases)), "page_id long, url string").withColumn("host", F.lit(1))
    none = spark.createDataFrame([], "page_id long, bad int")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in hr.judge_urls(pages, none, rules).collect()}
    assert got == dict(enumerate(cases.values()))
    assert hr.judge_urls(pages.limit(0), none, rules).count() == 0


def test_bad_hosts_are_blocked_once_there_is_evidence(spark):
    rng, pages, outcomes = random.Random(1), [], []
    shares = {"bad.one.org": 0.95, "good.one.org": 0.05, "new.one.org": 1.0, "fine.two.org": 0.1, "ok.three.net": 0.1}
    for host, share in shares.items():
        for _ in range(2 if host.startswith("new") else 300):
            outcomes.append((len(pages), int(rng.random() < share)))
            pages.append((len(pages), f"http://{host}/{len(pages)}"))
    got = hr.judge_urls(spark.createDataFrame(pages, "page_id long, url string"),
                        spark.createDataFrame(outcomes, "page_id long, bad int")).collect()
    assert {r.host for r in got if r.verdict == "block"} == {"bad.one.org"}
    share = {r.host: r.bad_share for r in got}
    assert abs(share["bad.one.org"] - 0.95) < 0.05 and 0.1 < share["new.one.org"] < 0.95


def test_subdomains_share_evidence_under_long_suffixes(spark):
    """Made-up hosts: one owner's many small bad ones among those of good owners."""
    hosts = [(f"h{i}.bad.co.uk", 1) for i in range(60)] + [(f"www.good{i}.co.uk", 0) for i in range(200)]
    pages = [(i, f"http://{host}/{i}", bad) for i, (host, bad) in enumerate(h for h in hosts for _ in range(2))]
    frame = spark.createDataFrame(pages, "page_id long, url string, bad int")
    got = hr.judge_urls(frame, frame).where("verdict = 'block'").select("host").distinct().collect()
    assert {r.host for r in got} == {host for host, bad in hosts if bad}
    cut = spark.createDataFrame([("a.b.co.uk",), ("a.b.com",), ("co.uk",), ("x.y.city.co.uk",), ("",)], "host string")
    named = cut.select(hr.last_labels(F.col("host"), ["co.uk", "city.co.uk"], 1).alias("domain")).collect()
    assert [r.domain for r in named] == ["b.co.uk", "b.com", "co.uk", "y.city.co.uk", ""]
