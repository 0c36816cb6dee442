"""Evaluation jobs: cutoff, folds, CV precision, precision at N, novelty and sweeps.

Every configuration of a sweep shares the workspace's fold assignment,
given-k split, popularity table and feature statistics; only the
scaled vectors, the profiles and the metrics are rebuilt per configuration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.functions.quantiles import exact_quantile
from reelrank.operators import evaluation as ev
from reelrank.operators import features as feat
from reelrank.operators.recommend import recommend_top_n
from reelrank.operators.scoring import all_pairs_quantile, user_profiles
from reelrank.operators.sparse import score_rated
from reelrank.operators.text import ngram_tfidf_block
from reelrank.operators.vectors import of_common_length, pool_token_vectors
from reelrank.plans.workspace import Workspace, persist

SCALE_COLUMNS = {"binary": "binary", "ternary": "ternary", "standardised": "z"}
BLOCKS = ("metadata", "genres", "cast", "directors", "embedding")


def cutoff(ws: Workspace, space: feat.FeatureSpace, scale: str = "ternary",
           similarity: str = "cosine", q: float = 0.6) -> tuple[int, float | None]:
    """(pairs, q-quantile) of the scores of every prepared user against every item."""
    profiles = ws.profiles(space, scale).select(F.col("user_id").alias("qid"), "vec")
    return all_pairs_quantile(profiles, space.vectors, q, similarity)


def metrics(ws: Workspace, space: feat.FeatureSpace, scale: str = "ternary",
            similarity: str = "cosine", n: int = 10) -> ev.Metrics:
    """CV precision (mean, sd), precision at n and novelty of one configuration."""
    return metrics_and_lists(ws, space, scale, similarity, n)[0]


def metrics_and_lists(ws: Workspace, space: feat.FeatureSpace, scale: str = "ternary",
                      similarity: str = "cosine", n: int = 10) -> tuple[ev.Metrics, DataFrame]:
    """The metrics of one configuration and its lists (user_id, rank, movie_id, score).

    One pass over the rated pairs scores them for all folds and for the split.
    """
    col = SCALE_COLUMNS.get(scale, scale)
    _, cut = cutoff(ws, space, col, similarity)
    lists = persist(recommend_top_n(ws.profiles(space, col), space.vectors, ws.prepared, n, similarity))
    rated = (ws.prepared.select("user_id", "movie_id", F.col(col).cast("double").alias("r"), "binary")
             .join(ws.folds, ["user_id", "movie_id"], "left").join(ws.split, ["user_id", "movie_id"]))
    scored = persist(score_rated(rated, space.vectors, 5, similarity))
    cv = ev.fold_precision(scored.where("fold is not null").select(
        "fold", F.col("binary").alias("good"), F.round("cv_score", 9).alias("score")), cut or 0.0)
    users = ev.eligible_users(ws.prepared, ws.split, n).select("user_id")
    test = (scored.where(~F.col("train")).join(users, "user_id", "left_semi")
            .select("user_id", "movie_id", "binary", F.round("split_score", 9).alias("score")))
    overall = cv.where(F.col("fold") == -1).first()
    return ev.Metrics(overall["precision"], overall["sd"], ev.precision_of_ranked(test, n).first()["precision"],
                      ev.novelty(lists, ws.popularity).first()["novelty"]), lists


def score_cutoff(spark: SparkSession, tables_dir: str, q: float = 0.6) -> DataFrame:
    """The q-quantile of all user-by-item cosine scores of the tuned model."""
    ws = Workspace(spark, tables_dir)
    pairs, value = cutoff(ws, ws.hybrid, "ternary", "cosine", q)
    return spark.createDataFrame([(pairs, value)], "pairs long, cutoff double")


def stratified_folds(spark: SparkSession, tables_dir: str, k: int = 5, seed: int = 54) -> DataFrame:
    """Five seeded folds per user with five or more prepared ratings."""
    return ev.stratified_folds(Workspace(spark, tables_dir).prepared, k, seed)


def cv_precision(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five-fold cross-validated precision of the tuned model, per fold and overall."""
    ws = Workspace(spark, tables_dir)
    space = ws.hybrid
    _, cut = cutoff(ws, space)
    return ev.cv_precision(ws.prepared, ws.folds, space.vectors, cut if cut is not None else 0.0)


def given_k_split(spark: SparkSession, tables_dir: str, k: int = 3, seed: int = 62) -> DataFrame:
    """Three seeded training ratings per user; the rest are test rows."""
    return ev.given_k_split(Workspace(spark, tables_dir).prepared, k, seed)


def eligible_users(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Users with more than n good and more than n bad test ratings."""
    ws = Workspace(spark, tables_dir)
    return ev.eligible_users(ws.prepared, ws.split, n)


def precision_at_n(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Precision at n of the tuned model on each eligible user's test movies."""
    ws = Workspace(spark, tables_dir)
    return ev.precision_at_n(ws.prepared, ws.split, ws.hybrid.vectors, n)


def novelty(spark: SparkSession, tables_dir: str, n: int = 10,
            selection: str = "top") -> DataFrame:
    """Minus the mean log2 popularity of every user's recommended movies.

    ``selection`` 'top' takes each user's top-n unrated movies; 'quantile'
    takes every unrated movie scoring at least the user's 1 - n/m quantile
    of the scores of all m items, ties included.
    """
    ws = Workspace(spark, tables_dir)
    space = ws.hybrid
    if selection == "top":
        recs = recommend_top_n(ws.profiles(space), space.vectors, ws.prepared, n)
    elif selection == "quantile":
        recs = quantile_selection(ws, space, n)
    else:
        raise ValueError("selection must be 'top' or 'quantile'")
    return ev.novelty(recs, ws.popularity)


def quantile_selection(ws: Workspace, space: feat.FeatureSpace, n: int) -> DataFrame:
    """(user_id, movie_id): unrated movies scoring at least the user's 1 - n/m score quantile.

    With m items the interpolated 1 - n/m quantile lies between the user's
    (n+1)-th and n-th best scores over all items (weight n/m on the n-th),
    so one top-(n+1) pass gives every threshold.
    """
    from reelrank.operators.scoring import above_threshold, top_n
    profiles = ws.profiles(space).select(F.col("user_id").alias("qid"), "vec")
    m = space.vectors.count()
    if m <= n:
        thr = profiles.select("qid", F.lit(float("-inf")).alias("thr"))
    else:
        best = top_n(profiles, space.vectors, n + 1, store=False)
        thr = best.groupBy("qid").agg(
            F.max(F.when(F.col("rank") == n, F.col("score"))).alias("x_hi"),
            F.max(F.when(F.col("rank") == n + 1, F.col("score"))).alias("x_lo")).select(
            "qid", (F.col("x_lo") + F.lit(n / m) * (F.col("x_hi") - F.col("x_lo"))).alias("thr"))
    queries = profiles.join(thr, "qid")
    rated = ws.prepared.select(F.col("user_id").alias("qid"), "movie_id")
    return above_threshold(queries, space.vectors, exclude=rated).select(
        F.col("qid").alias("user_id"), "movie_id", "score")


def configurations() -> list[tuple[str, str, str]]:
    """(similarity, scale, scaling): similarity x scale with z-scores, then the scalings."""
    out = [(sim, scale, "zscore") for sim in ("cosine", "pearson")
           for scale in ("binary", "ternary", "standardised")]
    out += [("cosine", "ternary", scaling) for scaling in ("none", "minmax")]
    return out


def evaluate_configurations(spark: SparkSession, tables_dir: str,
                            out_dir: str | None = None) -> DataFrame:
    """CV precision, precision at 10 and novelty for each configuration."""
    ws = Workspace(spark, tables_dir)
    rows = []
    for sim, scale, scaling in configurations():
        m = metrics(ws, ws.feature_space(feat.TUNED_WEIGHTS, scaling), scale, sim)
        rows.append((sim, scale, scaling, m.cv_precision, m.cv_sd, m.precision_at_10, m.novelty))
    out = spark.createDataFrame(rows, "similarity string, scale string, scaling string, "
                                      "cv_precision double, cv_sd double, "
                                      "precision_at_10 double, novelty double")
    if out_dir:
        out.write.mode("overwrite").parquet(f"{out_dir.rstrip('/')}/configuration_results")
    return out


def weight_label(weights: dict[str, float]) -> str:
    return "/".join(f"{weights[b]:g}" for b in BLOCKS)


def weight_vectors() -> list[dict[str, float]]:
    """All ones, each block left out in turn, and the tuned mix."""
    ones = {b: 1.0 for b in BLOCKS}
    out = [ones]
    for b in BLOCKS:
        out.append({**ones, b: 0.0})
    out.append({b: feat.TUNED_WEIGHTS.get(b, 0.0) for b in BLOCKS})
    return out


def weight_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The metrics for each block-weight vector and for the random control block."""
    ws = Workspace(spark, tables_dir)
    rows = []
    for w in weight_vectors():
        m = metrics(ws, ws.feature_space(w, "zscore", list(BLOCKS)))
        rows.append((weight_label(w), m.cv_precision, m.precision_at_10, m.novelty))
    control = ws.feature_space({"random": 1.0}, "zscore", ["random"])
    m = metrics(ws, control)
    rows.append(("random", m.cv_precision, m.precision_at_10, m.novelty))
    return spark.createDataFrame(rows, "weights string, cv_precision double, "
                                       "precision_at_10 double, novelty double")


def dimension_sweep(spark: SparkSession, tables_dir: str,
                    pca_sizes=(2, 5, 10, 20), svd_sizes=(5, 10, 20)) -> DataFrame:
    """The metrics of the text block alone at several reduced sizes.

    method 'pca': the sentence-vector block projected on k principal
    components (fitted once, then sliced); method 'svd': the TF-IDF block
    reduced by truncated SVD to k components.
    """
    from reelrank.operators.text import svd_block
    ws = Workspace(spark, tables_dir)
    d = ws.pca.components.shape[1]
    rows = []
    for k in pca_sizes:
        if k > d:
            continue
        space = ws.feature_space({"embedding": 1.0}, "zscore", ["embedding"], embedding_k=k)
        m = metrics(ws, space)
        rows.append(("pca", k, m.cv_precision, m.precision_at_10, m.novelty))
    tfidf = ws.tfidf()
    for k in svd_sizes:
        block = feat.long_vector_block("svd", svd_block(tfidf, k))
        space = ws.feature_space({"svd": 1.0}, extra_blocks=[block])
        m = metrics(ws, space)
        rows.append(("svd", k, m.cv_precision, m.precision_at_10, m.novelty))
    return spark.createDataFrame(rows, "method string, k int, cv_precision double, "
                                       "precision_at_10 double, novelty double")


def text_block(ws: Workspace, name: str) -> feat.Block:
    """A block of what movies' descriptions say.

    'words' and 'ngrams' are TF-IDF weights, where a term that a described
    movie lacks is 0; 'token_start' and 'token_mean' are pooled token vectors.
    """
    if name in ("words", "ngrams"):
        cells = (ws.tfidf() if name == "words" else
                 ngram_tfidf_block(ws.doc_terms).withColumnRenamed("ngram", "term")).select(
            "movie_id", F.col("term").alias("feature"), F.col("value").alias("x"))
        cells = persist(cells)
        return feat.Block(name, feat.INDICATOR, cells, cells.select("movie_id").distinct())
    mode = {"token_start": "cls", "token_mean": "avg"}[name]
    pooled = (pool_token_vectors(ws.tables.token_vectors).where(F.col("mode") == mode)
              .join(ws.items.select("movie_id"), "movie_id", "left_semi"))
    values = of_common_length(pooled).select("movie_id", F.posexplode("vector").alias("component", "value"))
    return feat.long_vector_block(name, persist(values))


TEXT_BLOCKS = ("words", "ngrams", "token_start", "token_mean")


def evaluate_text_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well movies are recommended by their descriptions alone, for four ways to read these.

    Each model has one block of features. All share the folds and the split.
    """
    ws = Workspace(spark, tables_dir)
    rows = []
    for name in TEXT_BLOCKS:
        m = metrics(ws, ws.feature_space({name: 1.0}, extra_blocks=[text_block(ws, name)]))
        rows.append((name, m.cv_precision, m.cv_sd, m.precision_at_10, m.novelty))
    return spark.createDataFrame(rows, "model string, cv_precision double, cv_sd double, "
                                       "precision_at_10 double, novelty double")


def hybrid_text_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the tuned model gains from each kind of text feature in place of its sentence vectors.

    ``shared`` is the share of a model's recommendations that the model
    without any text feature gives as well.
    """
    ws = Workspace(spark, tables_dir)
    others = {name: w for name, w in feat.TUNED_WEIGHTS.items() if name != "embedding" and w}
    rows, without = [], None
    for name in ("none", "embedding", *TEXT_BLOCKS):
        text = {"none": [], "embedding": ws.blocks(["embedding"])}[name] if name in ("none", "embedding") else [
            text_block(ws, name)]
        weights = others | {block.name: feat.TUNED_WEIGHTS["embedding"] for block in text}
        m, lists = metrics_and_lists(ws, ws.feature_space(weights, blocks=list(others), extra_blocks=text))
        without = lists if without is None else without
        both = lists.join(without.select("user_id", "movie_id"), ["user_id", "movie_id"], "left_semi").count()
        total = lists.count()
        rows.append((name, m.cv_precision, m.precision_at_10, m.novelty, both / total if total else None))
    return spark.createDataFrame(rows, "model string, cv_precision double, precision_at_10 double, "
                                       "novelty double, shared double")


def compare_good_rules(spark: SparkSession, tables_dir: str, q: float = 0.6, middle: float = 2.75) -> DataFrame:
    """What changes if a rating counts as good by another rule than the user's own threshold.

    'user' is that threshold, 'global' the q-quantile of all standardised
    ratings, 'scale' a rating above the middle of the scale. Each rule's
    profiles add good movies and subtract the others.
    """
    ws = Workspace(spark, tables_dir)
    vectors = ws.hybrid.vectors
    z = F.round("z", 9)
    cut = exact_quantile(ws.prepared.select(z.alias("z")), "z", q)
    rules = {"user": F.col("binary") == 1, "global": z >= F.lit(cut), "scale": F.col("rating") > middle}
    rows = []
    for name, good in rules.items():
        judged = persist(ws.prepared.select("user_id", "movie_id", F.col("binary").alias("usual"),
                                            good.cast("int").alias("binary"))
                         .withColumn("r", 2 * F.col("binary") - 1))
        users = judged.groupBy("user_id").agg(F.count("*").alias("n"), F.sum("binary").alias("good"),
                                              F.count_if(F.col("binary") != F.col("usual")).alias("changed"))
        often = F.when(F.col("n") >= 5, F.col("good")), F.when(F.col("n") >= 5, F.col("n"))
        t = users.agg(F.sum("good").alias("good"), F.sum("changed").alias("changed"),
                      F.count_if(F.col("good").isin(0) | (F.col("good") == F.col("n"))).alias("one_sided"),
                      F.try_divide(F.sum(often[0]), F.sum(often[1])).alias("base_rate")).first()
        profiles = persist(user_profiles(judged, vectors).select(F.col("user_id").alias("qid"), "vec"))
        _, cutoff_score = all_pairs_quantile(profiles, vectors, 0.6)
        cv = ev.cv_precision(judged, ws.folds, vectors, cutoff_score or 0.0, "r").where("fold = -1").first()
        rows.append((name, t["good"] or 0, t["changed"] or 0, t["one_sided"], t["base_rate"], cv["precision"]))
    return spark.createDataFrame(rows, "rule string, good long, changed long, one_sided long, "
                                       "base_rate double, cv_precision double")
