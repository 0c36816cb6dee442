"""Exact duplicates, SimHash groups and near-duplicate vectors against brute force."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from reelrank.functions.components import component_of_links
from reelrank.llm import near_vectors as nv
from reelrank.llm import recipes, simhash


def components(ids, linked):
    """Smallest id reachable from each id, by plain search."""
    near = {i: set() for i in ids}
    for a, b in linked:
        near[a].add(b)
        near[b].add(a)
    found = {}
    for i in sorted(ids):
        if i not in found:
            todo = [i]
            while todo:
                x = todo.pop()
                if x not in found:
                    found[x] = i
                    todo += near[x]
    return found


def test_components_of_chain_hub_and_pairs(spark):
    chain = [(i, i + 1) for i in range(1000)]
    hub = [(5000, i) for i in range(4000, 4200)]
    links = [*chain, *hub, (9001, 9000), (9001, 9001)]
    got = {r.id: r.component for r in component_of_links(
        spark.createDataFrame([*links, (None, 3)], "src long, dst long")).collect()}
    assert got == components({x for link in links for x in link}, links)


def test_components_without_links(spark):
    assert component_of_links(spark.createDataFrame([], "src long, dst long")).count() == 0


def test_exact_duplicates_match_normalised_texts(make_docs, words):
    rng = random.Random(1)
    long = " ".join(rng.choices(words, k=30_000))
    texts = ["", None, "One text", "one TEXT", "one text ", "É", "é", long, long.upper(), long + "x", "One text"]
    got = {r.doc_id: r for r in recipes.exact_duplicates(make_docs(texts)).collect()}
    plain = ["".join(c.lower() if c.isascii() else c for c in t or "") for t in texts]
    for i, text in enumerate(plain):
        group = [j for j, other in enumerate(plain) if other == text]
        row = got[i]
        assert (row.keep_id, row.group_size, row.kept) == (max(group), len(group), i == max(group))
        assert row.text_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_exact_duplicates_survive_short_identifiers(make_docs, words):
    """With one-byte identifiers chunks clash under some salts; those salts are not used."""
    ids = [recipes.chunk_id(w.encode(), 0, 1) for w in words]
    n = next(k for k in range(2, len(ids)) if ids[k] in ids[:k]) + 1
    docs = make_docs(words[:n] * 2)
    assert recipes.clashes(docs, 0, 1)
    rows = recipes.exact_duplicates(docs, id_bytes=1).collect()
    assert all(r.group_size == 2 and r.keep_id == r.doc_id % n + n for r in rows)


def test_exact_duplicates_of_repeated_and_missing_ids(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (None, "a"), (None, "b")], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.keep_id or 0, r.group_size, r.kept)
                 for r in recipes.exact_duplicates(docs.withColumn("recipe", F.lit(1))).collect())
    assert got == [(0, 0, 1, True), (0, 1, 3, False), (1, 1, 3, True), (1, 1, 3, True)]
    assert recipes.exact_duplicates(docs.limit(0)).count() == 0


def test_chunks_are_bounded_and_join_to_the_text(words):
    data = ("x" * 100_000 + " ".join(words * 40)).encode()
    parts = recipes.chunks(data)
    assert b"".join(parts) == data and max(map(len, parts)) <= recipes.LONGEST_CHUNK
    assert len(set(parts) & set(recipes.chunks(b"other start" + data))) > len(set(parts)) // 2


def plain_fingerprint(text, size):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups_match_all_pairs(make_docs, words):
    rng = random.Random(2)
    texts = [None, "", " \n", "word", "two words", "Word", "naïve café x y z"]
    for _ in range(12):
        base = rng.choices(words, k=300)
        for _ in range(25):
            base[rng.randrange(300)] = rng.choice(words)
            texts.append(" ".join(base))
    got = {r.doc_id: r for r in simhash.near_duplicates(make_docs(texts, start=5)).collect()}
    prints = {i: plain_fingerprint(t, 3) for i, t in enumerate(texts, 5)}
    links = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 3]
    assert len(links) > 100
    assert {i: int(r.fingerprint, 16) for i, r in got.items()} == prints
    assert {i: r.component_id for i, r in got.items()} == components(prints, links)


@pytest.mark.parametrize("budget", [0, 1, 3, 7])
def test_trie_join_links_what_all_pairs_link(monkeypatch, budget):
    monkeypatch.setattr(simhash, "FRONTIER", 64)
    rng = np.random.default_rng(budget)
    centres = rng.integers(0, 1 << 63, size=40, dtype=np.uint64)
    flips = np.bitwise_or.reduce(np.uint64(1) << rng.integers(0, 64, size=(600, 3), dtype=np.uint64), axis=1)
    prints = np.unique(np.concatenate((centres[rng.integers(0, 40, 600)] ^ flips, centres)))
    apart = np.bitwise_count(prints[:, None] ^ prints[None, :])
    want = components(range(len(prints)), np.argwhere(apart <= budget).tolist())
    assert simhash.trie_links(prints, 0, budget).tolist() == [want[i] for i in range(len(prints))]


def test_hot_block_values_are_cut_into_tiles(spark, monkeypatch):
    monkeypatch.setattr(simhash, "GROUP_ROWS", 50)
    rng = np.random.default_rng(3)
    prints = sorted({int(x) for x in rng.integers(0, 1 << 12, size=900)})  # upper blocks all zero
    frame = spark.createDataFrame([(p << 3,) for p in prints], "fingerprint long")
    got = {r.id: r.component for r in component_of_links(simhash.near_fingerprints(frame, 2)).collect()}
    keys = [p << 3 for p in prints]
    links = [(a, b) for a in keys for b in keys if a < b and (a ^ b).bit_count() <= 2]
    want = components(keys, links)
    assert {k: got.get(k, k) for k in keys} == want


def clustered_vectors(rng, groups, per_group, dim=32):
    centres = rng.standard_normal((groups, dim))
    return np.concatenate([c + rng.normal(0, 0.15, (per_group, dim)) for c in centres])


def test_near_vectors_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(nv, "GROUP_ROWS", 60)
    rng = np.random.default_rng(8)
    x = np.concatenate((clustered_vectors(rng, 12, 25), rng.standard_normal((300, 32)), [[1e300] * 32] * 2))
    rows = [(i, v) for i, v in enumerate(x.tolist())]
    got = {r.vec_id: r for r in nv.near_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>"), 0.9, miss=1e-4).collect()}
    u = nv.unit(x)
    hit = (u @ u.T >= 0.9) & ~np.eye(len(x), dtype=bool)
    assert hit.sum() > 3000
    assert [got[i].n_links for i in range(len(x))] == hit.sum(axis=1).tolist()
    want = components(range(len(x)), np.argwhere(hit).tolist())
    assert {i: r.component_id for i, r in got.items()} == want
    assert all(r.kept == (r.component_id == i) for i, r in got.items())


def test_many_equal_vectors_count_each_other(spark):
    """With the default share of pairs that may be missed, and a third of all rows equal."""
    rng = np.random.default_rng(5)
    common, others = rng.standard_normal(32), rng.standard_normal((400, 32))
    near = common + 0.02 * rng.standard_normal((3, 32))
    rows = [(i, common.tolist()) for i in range(10, 20_010)]
    rows += [(30_000 + i, v) for i, v in enumerate([*others.tolist(), *near.tolist()])] + [(1, near[0].tolist())]
    got = nv.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).toPandas().set_index("vec_id")
    assert (got.loc[10:20_009, "n_links"] == 20_003).all() and (got.loc[10:20_009, "component_id"] == 1).all()
    assert got.loc[[1, 30_400, 30_401, 30_402], "n_links"].tolist() == [20_003] * 4
    assert (got.loc[30_000:30_399, "n_links"] == 0).all() and got["kept"].sum() == 401


def test_links_are_found_with_the_default_share_of_misses(spark):
    rng = np.random.default_rng(6)
    x = nv.unit(rng.standard_normal((3000, 64)))
    y = nv.unit(0.91 * x + np.sqrt(1 - 0.91 ** 2) * nv.unit(rng.standard_normal((3000, 64))))
    rows = [(2 * i, v) for i, v in enumerate(x.tolist())] + [(2 * i + 1, v) for i, v in enumerate(y.tolist())]
    got = nv.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).toPandas()
    linked = (np.einsum("ij,ij->i", x, y) >= 0.9).sum()
    assert linked > 2000 and 0.98 * linked <= (got["n_links"].sum() / 2) <= linked


def test_unusable_vectors_link_with_nothing(spark):
    rows = [(1, [1.0, 2.0]), (2, [2.0, 4.0]), (3, None), (4, []), (5, [0.0, 0.0]), (6, [1.0, None]),
            (7, [1.0, float("nan")]), (8, [float("inf"), 1.0]), (9, [1.0, 2.0, 0.0]), (None, [1.0, 2.0]),
            (2, [2.0, 4.0])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumn("code", F.lit("x"))
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in nv.near_vectors(frame).collect()}
    assert got == {1: (1, 1, True), 2: (1, 1, False), None: (0, None, True),
                   **{i: (0, i, True) for i in range(3, 10)}}
    assert nv.near_vectors(frame.limit(0)).count() == 0


def test_codes_estimate_without_bias_and_bounds_hold():
    rng = np.random.default_rng(1)
    x = nv.unit(rng.standard_normal((600, 64)))
    y = nv.unit(x + 0.06 * rng.standard_normal((600, 64)))
    errors, over = [], []
    for seed in range(20):
        signs, factors = nv.codes(x, seed)
        bounds = nv.upper_bounds(signs, factors, y @ nv.rotation(64, 0, seed)).diagonal()
        spread = nv.BOUND_DEVIATIONS * np.sqrt((1 - factors ** 2) / 63) / factors
        truth = np.einsum("ij,ij->i", x, y)
        errors.append((bounds - spread - truth).mean())
        over.append((bounds < truth).mean())
    assert abs(np.mean(errors)) < 0.005 and np.mean(over) < 0.001
