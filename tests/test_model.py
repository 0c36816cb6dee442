"""The model's jobs against small dense NumPy versions of the same formulas."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from reelrank.operators import evaluation as ev
from reelrank.operators import features as feat
from reelrank.operators import recommend as rec
from reelrank.operators.ratings import sample_users
from reelrank.operators.sparse import unit
from reelrank.plans import evaluate, jobs
from reelrank.plans.workspace import Workspace


@pytest.fixture(scope="module")
def ws(spark, small):
    return Workspace(spark, small)


def dense(vectors_df) -> tuple[np.ndarray, np.ndarray]:
    pdf = vectors_df.select("movie_id", "vec").toPandas().sort_values("movie_id")
    return pdf["movie_id"].to_numpy(np.int64), np.vstack([np.asarray(v, float) for v in pdf["vec"]])


def dense_space(space) -> tuple[np.ndarray, np.ndarray]:
    """Movie ids and the full matrix of all their features."""
    ids = np.sort(space.vectors.select("movie_id").toPandas()["movie_id"].to_numpy(np.int64))
    cells = space.long().toPandas()
    names = cells["block"] + "/" + cells["feature"]
    columns = {name: i for i, name in enumerate(sorted(names.unique()))}
    full = np.zeros((len(ids), len(columns)))
    full[np.searchsorted(ids, cells["movie_id"]), names.map(columns)] = cells["value"]
    return ids, full


def cosine_rows(P: np.ndarray, F_: np.ndarray) -> np.ndarray:
    pn = np.linalg.norm(P, axis=1, keepdims=True)
    fn = np.linalg.norm(F_, axis=1, keepdims=True)
    Pu = np.divide(P, pn, out=np.zeros_like(P), where=pn > 1e-12)
    Fu = np.divide(F_, fn, out=np.zeros_like(F_), where=fn > 1e-12)
    return Pu @ Fu.T


def test_feature_matrix_follows_the_scaling_rules(ws):
    space = ws.hybrid
    got = space.long().toPandas().set_index(["movie_id", "block", "feature"])["value"]
    items = set(ws.items.select("movie_id").toPandas()["movie_id"])
    want = {}
    for block in ws.blocks():
        w = feat.TUNED_WEIGHTS[block.name]
        cells = block.cells.toPandas()
        members = set(block.members.toPandas()["movie_id"])
        for f, grp in cells.groupby("feature"):
            x = dict(zip(grp["movie_id"], grp["x"]))
            if block.kind == feat.INDICATOR:
                values = np.array([x.get(m, 0.0) for m in members])
            else:
                values = np.array(list(x.values()))
            sd = values.std(ddof=1) if len(values) > 1 else np.nan
            if not (sd > 0) or w == 0:
                continue
            mean = values.mean()
            for m in members & items:
                if m in x or block.kind == feat.INDICATOR:
                    v = (x.get(m, 0.0) - mean) / sd * w
                    if v != 0:
                        want[(m, block.name, str(f))] = v
    assert len(got) == len(want)
    for key, v in want.items():
        assert got[key] == pytest.approx(v, rel=1e-9, abs=1e-9)


def test_top_n_matches_dense_scores(ws):
    space = ws.hybrid
    ids, F_ = dense_space(space)
    prepared = ws.prepared.select("user_id", "movie_id", "ternary").toPandas()
    got = rec.recommend_top_n(ws.profiles(space), space.vectors, ws.prepared, 10).toPandas()
    users = sorted(prepared["user_id"].unique())[:60]
    pos = {m: i for i, m in enumerate(ids)}
    for u in users:
        rows = prepared[prepared["user_id"] == u]
        P = np.zeros(F_.shape[1])
        for m, r in zip(rows["movie_id"], rows["ternary"]):
            P += r * F_[pos[m]]
        s = cosine_rows(P[None, :], F_)[0]
        rated = set(rows["movie_id"])
        cand = sorted(((-round(s[i], 9), m) for i, m in enumerate(ids) if m not in rated))[:10]
        mine = got[got["user_id"] == u].sort_values("rank")
        assert list(mine["movie_id"]) == [m for _, m in cand]
        assert np.allclose(mine["score"], [-v for v, _ in cand], atol=1e-8)


def test_consensus_ranking_equals_group_ranking_for_pairs(ws):
    space = ws.hybrid
    prof = ws.profiles(space)
    nonzero = prof.where(F.size(unit(F.col("vec"))["j"]) > 0)
    members = rec.pair_groups(ws.prepared).join(nonzero.select("user_id"), "user_id", "left_semi")
    full = members.groupBy("group_id").count().where("count = 2").select("group_id")
    members = members.join(full, "group_id", "left_semi")
    a = rec.recommend_for_groups(members, prof, space.vectors, ws.prepared, 10).toPandas()
    b = rec.recommend_by_consensus(members, prof, space.vectors, ws.prepared, 10) \
        .select("group_id", "rank", "movie_id", "mean_score").distinct().toPandas()
    assert len(a) > 0
    ja = a.sort_values(["group_id", "rank"]).groupby("group_id")["movie_id"].apply(list)
    jb = b.sort_values(["group_id", "rank"]).groupby("group_id")["movie_id"].apply(list)
    agree = (ja == jb.reindex(ja.index)).mean()
    assert agree > 0.95


def test_pca_matches_numpy(ws):
    got = ws.pca_values(5).toPandas()
    vec = ws.item_vectors.toPandas().sort_values("movie_id")
    X = np.vstack([np.asarray(v, float) for v in vec["vector"]])
    Xc = X - X.mean(0)
    vals, vecs = np.linalg.eigh(np.cov(Xc, rowvar=False))
    order = np.argsort(vals)[::-1]
    V = vecs[:, order[:5]]
    for c in range(5):
        j = np.argmax(np.abs(V[:, c]))
        if V[j, c] < 0:
            V[:, c] = -V[:, c]
    Y = Xc @ V
    got = got.pivot(index="movie_id", columns="component", values="value").sort_index()
    assert np.allclose(got.to_numpy(), Y, atol=1e-6)


def test_folds_are_balanced_and_stable(ws):
    folds = ev.stratified_folds(ws.prepared).toPandas()
    sizes = folds.groupby(["user_id", "fold"]).size().unstack(fill_value=0)
    assert (sizes.max(axis=1) - sizes.min(axis=1)).max() <= 1
    again = ev.stratified_folds(ws.prepared.repartition(3)).toPandas()
    merged = folds.merge(again, on=["user_id", "movie_id"])
    assert len(merged) == len(folds) and (merged["fold_x"] == merged["fold_y"]).all()


def test_given_k_split_has_k_training_rows(ws):
    split = ev.given_k_split(ws.prepared).toPandas()
    per = split.groupby("user_id")["train"].agg(["sum", "count"])
    assert (per["sum"] == np.minimum(3, per["count"])).all()


def test_sample_is_exact_and_repeatable(ws):
    users = ws.prepared.select("user_id").distinct().count()
    a = sample_users(ws.prepared, 50, 20).toPandas()["user_id"]
    b = sample_users(ws.prepared.repartition(5), 50, 20).toPandas()["user_id"]
    assert len(a) == min(50, users) and a.is_unique
    assert set(a) == set(b)


def test_random_block_is_standard_normal(ws, spark):
    many = spark.range(20000).select(F.col("id").alias("movie_id"))
    vals = feat.random_values(many, 3, 7).toPandas()
    assert abs(vals["value"].mean()) < 0.05
    assert abs(vals["value"].std() - 1) < 0.05
    again = feat.random_values(many.repartition(4), 3, 7).toPandas()
    m = vals.merge(again, on=["movie_id", "dim"])
    assert (m["value_x"] == m["value_y"]).all()


def test_cv_precision_matches_dense_folds(ws):
    space = ws.hybrid
    cut = 0.0
    got = ev.cv_precision(ws.prepared, ws.folds, space.vectors, cut).toPandas().set_index("fold")
    ids, F_ = dense_space(space)
    pos = {m: i for i, m in enumerate(ids)}
    rows = ws.prepared.join(ws.folds, ["user_id", "movie_id"]).select(
        "user_id", "movie_id", "fold", "ternary", "binary").toPandas()
    for f in range(5):
        hits = good = 0
        train = rows[rows["fold"] != f]
        prof = {}
        for u, m, r in zip(train["user_id"], train["movie_id"], train["ternary"]):
            prof.setdefault(u, np.zeros(F_.shape[1]))
            prof[u] += r * F_[pos[m]]
        test = rows[rows["fold"] == f]
        for u, m, b in zip(test["user_id"], test["movie_id"], test["binary"]):
            p = prof.get(u, np.zeros(F_.shape[1]))
            s = cosine_rows(p[None, :], F_[pos[m]][None, :])[0, 0]
            if round(s, 9) >= cut:
                hits += 1
                good += b
        assert got.loc[f, "hits"] == hits
        assert got.loc[f, "good"] == good


@pytest.mark.parametrize("similarity", ["cosine", "pearson"])
def test_precision_at_n_matches_dense_lists(ws, similarity):
    got = ev.precision_at_n(ws.prepared, ws.split, ws.hybrid.vectors, 3, similarity=similarity).first()
    ids, movies = dense_space(ws.hybrid)
    rows = ws.prepared.join(ws.split, ["user_id", "movie_id"]).select(
        "user_id", "movie_id", "ternary", "binary", "train").toPandas()
    good = []
    for _, own in rows.groupby("user_id"):
        train, test = own[own["train"]], own[~own["train"]]
        if not (test["binary"].sum() > 3 and (test["binary"] == 0).sum() > 3):
            continue
        p = train["ternary"].to_numpy() @ movies[np.searchsorted(ids, train["movie_id"])]
        f = movies[np.searchsorted(ids, test["movie_id"])]
        if similarity == "pearson":
            p, f = p - p.mean(), f - f.mean(1, keepdims=True)
        order = np.lexsort((test["movie_id"], -np.round(cosine_rows(p[None, :], f)[0], 9)))[:3]
        good += list(test["binary"].to_numpy()[order])
    assert (got["rows"], got["precision"]) == (len(good), pytest.approx(np.mean(good)))


def test_contributions_add_up_to_the_scores(ws, spark, small):
    parts = jobs.explain_recommendations(spark, small).groupBy("user_id", "movie_id").agg(F.sum("contribution").alias("sum"))
    scores = rec.recommend_top_n(ws.profiles(ws.hybrid), ws.hybrid.vectors, ws.prepared)
    both = parts.join(scores, ["user_id", "movie_id"]).toPandas()
    assert len(both) > 0.99 * scores.count() > 0
    np.testing.assert_allclose(both["sum"], both["score"], atol=1e-9)


def test_groups_are_explained_by_unit_profiles(ws):
    """Values per feature equal those of the full vectors, those of features that every liked movie lacks included."""
    members = rec.pair_groups(ws.prepared).where("group_id < 20")
    ids, movies = dense_space(ws.hybrid)
    users, profiles = _profiles_dense(ws, ws.hybrid, ids, movies)
    found = rec.explain_groups(members, ws.profiles(ws.hybrid), ws.hybrid, ws.prepared).toPandas()
    assert set(found["series"]) > {"recommended"}
    for series, own in found.groupby("series"):
        if series != "recommended":
            full = profiles[users.index(int(series))]
            full = full[np.abs(full) > 1e-11] / np.linalg.norm(full)
            np.testing.assert_allclose(np.sort(own["value"]), np.sort(full), atol=1e-9)


def _profiles_dense(ws, space, ids, F_):
    prepared = ws.prepared.select("user_id", "movie_id", "ternary").toPandas()
    pos = {m: i for i, m in enumerate(ids)}
    users = sorted(prepared["user_id"].unique())
    P = np.zeros((len(users), F_.shape[1]))
    row = {u: i for i, u in enumerate(users)}
    for u, m, r in zip(prepared["user_id"], prepared["movie_id"], prepared["ternary"]):
        P[row[u]] += r * F_[pos[m]]
    return users, P


@pytest.mark.parametrize("max_collect", [10**7, 2000])
def test_all_pairs_quantile_is_exact(ws, max_collect):
    from reelrank.operators.scoring import all_pairs_quantile
    space = ws.hybrid
    ids, F_ = dense_space(space)
    _, P = _profiles_dense(ws, space, ids, F_)
    S = np.round(cosine_rows(P, F_), 12).ravel()
    q = ws.profiles(space).select(F.col("user_id").alias("qid"), "vec")
    pairs, cut = all_pairs_quantile(q, space.vectors, 0.6, buckets=64, max_collect=max_collect)
    assert pairs == S.size
    assert cut == pytest.approx(np.quantile(S, 0.6), abs=1e-9)


def test_tiled_top_n_equals_single_tile(ws):
    from reelrank.operators.scoring import top_n
    space = ws.hybrid
    q = ws.profiles(space).select(F.col("user_id").alias("qid"), "vec")
    rated = ws.prepared.select(F.col("user_id").alias("qid"), "movie_id")
    one = top_n(q, space.vectors, 10, exclude=rated).toPandas()
    many = top_n(q, space.vectors, 10, tile_bytes=1 << 17, query_rows=70, item_tile=40, exclude=rated).toPandas()
    merged = many.merge(rated.toPandas(), on=["qid", "movie_id"])
    assert merged.empty
    key = ["qid", "rank"]
    a, b = one.sort_values(key).reset_index(drop=True), many.sort_values(key).reset_index(drop=True)
    assert list(a["movie_id"]) == list(b["movie_id"])
    assert np.allclose(a["score"], b["score"], atol=1e-12)


def test_pair_requests_match_dense_model(ws, spark, small):
    from reelrank.plans import jobs
    got = jobs.recommend_from_pair_requests(spark, small).toPandas()
    space = ws.hybrid
    ids, F_ = dense_space(space)
    pos = {m: i for i, m in enumerate(ids)}
    titles = {}
    for m, t in ws.catalog.select("movie_id", "title").toPandas().itertuples(index=False):
        titles.setdefault(t.strip(), []).append(m)
    req = ws.tables.pair_requests.toPandas()
    req = req.drop_duplicates(subset=["request_id", "person"])
    want = {}
    for rid, grp in req.groupby("request_id"):
        if set(grp["person"]) != {1, 2}:
            continue
        units, likes, seeds, ok = [], [], set(), True
        for _, row in grp.iterrows():
            prof = np.zeros(F_.shape[1])
            n_like = 0
            for lst, sign in ((row["liked"], 1.0), (row["disliked"], -1.0)):
                for typed in lst:
                    hits = titles.get(typed.strip(), [])
                    if hits and sign > 0:
                        n_like += 1
                    for m in hits:
                        seeds.add(m)
                        if m in pos:
                            prof += sign * F_[pos[m]]
            likes.append(n_like)
            nrm = np.linalg.norm(prof)
            units.append(prof / nrm if nrm > 1e-12 else prof)
        if min(likes) < 1 or sum(likes) < 3:
            continue
        s = cosine_rows(sum(units)[None, :], F_)[0]
        cand = sorted((-round(s[i], 9), m) for i, m in enumerate(ids) if m not in seeds)[:5]
        want[rid] = [m for _, m in cand]
    mine = got.sort_values(["request_id", "rank"]).groupby("request_id")["movie_id"].apply(list)
    assert dict(mine) == want


def test_quantile_selection_matches_dense_model(ws):
    from reelrank.plans.evaluate import quantile_selection
    space = ws.hybrid
    ids, F_ = dense_space(space)
    users, P = _profiles_dense(ws, space, ids, F_)
    S = cosine_rows(P, F_)
    got = quantile_selection(ws, space, 10).toPandas()
    rated = ws.prepared.select("user_id", "movie_id").toPandas()
    rated = set(zip(rated["user_id"], rated["movie_id"]))
    m = len(ids)
    want = set()
    for r, u in enumerate(users):
        thr = round(np.quantile(S[r], 1 - 10 / m), 9)
        for c, mid in enumerate(ids):
            if round(S[r, c], 9) >= thr and (u, mid) not in rated:
                want.add((u, mid))
    assert set(zip(got["user_id"], got["movie_id"])) == want


@pytest.mark.parametrize("count", ["features", "items"])
def test_pearson_top_n_matches_dense_scores(ws, count):
    space = ws.hybrid
    ids, F_ = dense_space(space)
    users, P = _profiles_dense(ws, space, ids, F_)
    m, d = len(ids), F_.shape[1]
    if count == "features":
        Pc, Fc = P - P.mean(1, keepdims=True), F_ - F_.mean(1, keepdims=True)
        S = cosine_rows(Pc, Fc)
    else:
        sp, sf = P.sum(1), F_.sum(1)
        sdp = np.sqrt(np.maximum((P * P).sum(1) / d - (sp / d) ** 2, 0))
        sdf = np.sqrt(np.maximum((F_ * F_).sum(1) / d - (sf / d) ** 2, 0))
        S = (P @ F_.T - np.outer(sp, sf) / m) / (m * np.outer(sdp + 1e-7, sdf + 1e-7))
    assert space.d == d
    got = rec.recommend_top_n(ws.profiles(space), space.vectors, ws.prepared, 10, "pearson",
                              sizes=(m, d) if count == "items" else None).toPandas()
    rated = ws.prepared.select("user_id", "movie_id").toPandas()
    rated = rated.groupby("user_id")["movie_id"].apply(set)
    for r, u in list(enumerate(users))[:80]:
        cand = sorted((-round(S[r, i], 9), mid) for i, mid in enumerate(ids)
                      if mid not in rated[u])[:10]
        mine = got[got["user_id"] == u].sort_values("rank")
        assert list(mine["movie_id"]) == [mid for _, mid in cand]


def test_audiences_match_dense_scores(spark, small, ws):
    found = jobs.movie_audiences(spark, small).toPandas()
    ids, movies = dense_space(ws.hybrid)
    users, profiles = _profiles_dense(ws, ws.hybrid, ids, movies)
    users = np.array(users)
    scores = np.round(cosine_rows(profiles, movies), 9).T
    rated = ws.prepared.groupBy("movie_id").agg(F.collect_set("user_id").alias("u")).toPandas().set_index("movie_id")["u"]
    for at, movie in enumerate(ids[:80]):
        out = set(rated.get(movie, ()))
        order = [k for k in np.lexsort((users, -scores[at])) if users[k] not in out][:10]
        mine = found[found["movie_id"] == movie].sort_values("rank")
        np.testing.assert_allclose(mine["score"], scores[at][order], atol=2e-9)
    assert set(found["movie_id"]) == set(ids)


def test_effects_of_older_rules(spark, small, ws):
    rows = {r.rule: r for r in jobs.legacy_rule_effects(spark, small).collect()}
    assert set(rows) == {"rated_nonzero", "ids_as_people", "pool_of_20", "shared_dislikes"}
    assert all(0 <= r.changed <= r.lists and r.lists for r in rows.values())
    ids, movies = dense_space(ws.hybrid)
    changed = users = 0
    for _, own in ws.prepared.select("user_id", "movie_id", "binary").toPandas().groupby("user_id"):
        at = np.searchsorted(ids, own["movie_id"])
        scores = np.round(cosine_rows((own["binary"].to_numpy() @ movies[at])[None, :], movies)[0], 9)
        order = np.lexsort((ids, -scores))
        lists = [set([k for k in order if k not in set(out)][:10]) for out in (at, at[own["binary"] != 0])]
        users, changed = users + 1, changed + (lists[0] != lists[1])
    assert rows["rated_nonzero"].lists == users and abs(rows["rated_nonzero"].changed - changed) <= users // 200


def test_pool_and_dislikes_of_pairs(spark):
    """A pool cut before the seeds leave can shorten a list; one person's dislikes alone are dropped."""
    catalog = spark.createDataFrame([(i, f"m{i}") for i in range(6)], "movie_id long, title string")
    vectors = spark.createDataFrame([(i, ([1, 2], [1.0, i / 10])) for i in range(6)],
                                    "movie_id long, vec struct<j:array<bigint>,v:array<double>>")
    requests = spark.createDataFrame(
        [(1, 1, ["m0", "m1"], ["m5"]), (1, 2, ["m2"], []), (2, 1, ["m0", "m1"], ["m5"]), (2, 2, ["m2"], ["m4", None]),
         (3, 1, ["m0"], None)], "request_id long, person int, liked array<string>, disliked array<string>")
    kept = {(r.request_id, r.person): r.disliked for r in rec.only_shared_dislikes(requests).collect()}
    assert kept == {(1, 1): [], (1, 2): [], (2, 1): ["m5"], (2, 2): ["m4", None], (3, 1): []}
    likes = rec.only_shared_dislikes(requests.where("request_id = 1"))
    full = rec.recommend_from_seeds(likes, catalog, vectors).recommendations.collect()
    pooled = rec.recommend_from_seeds(likes, catalog, vectors, pool=4).recommendations.collect()
    assert {r.movie_id for r in full} == {3, 4, 5} and [(r.movie_id, r["rank"]) for r in pooled] == [(3, 1)]


def test_movies_counted_as_people_lower_the_cut(spark):
    from reelrank.operators.people import top_quantile_people
    credits = spark.createDataFrame([("cast", p) for p in range(1, 5) for _ in range(p)], "role string, person_id long")
    def kept(**extra):
        return {r.person_id for r in top_quantile_people(credits, 0.5, **extra).collect()}
    assert kept() == {3, 4} and kept(singles=spark.range(10)) == {2, 3, 4}


def test_rules_for_good_ratings(spark, tiny):
    rows = {r.rule: r for r in evaluate.compare_good_rules(spark, tiny).collect()}
    ws = Workspace(spark, tiny)
    p = ws.prepared.toPandas()
    z = p["z"].round(9)
    good = {"user": p["binary"] == 1, "global": z >= z.quantile(0.6), "scale": p["rating"] > 2.75}
    often = p.groupby("user_id")["z"].transform("size") >= 5
    for name, own in good.items():
        share = own.groupby(p["user_id"]).mean()
        assert (rows[name].good, rows[name].changed) == (own.sum(), (own != good["user"]).sum())
        assert rows[name].one_sided == share.isin([0, 1]).sum()
        assert rows[name].base_rate == pytest.approx(own[often].mean()) and 0 < rows[name].cv_precision < 1
