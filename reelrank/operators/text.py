"""Text features of item descriptions: terms, n-grams, TF-IDF, vocabulary and SVD.

Tokenising, stop-word removal and n-gram building are array expressions
on each document's row, so they need no shuffle at all. The stop-word list
is a fixed lookup: it is gathered into one array and broadcast as a one-row
side of a cross join, never brought to the driver. Document frequencies
are a partial aggregation by term; TF-IDF joins term counts to them.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelrank.functions.quantiles import global_rank
from reelrank.functions.scalars import attach_scalars

# Runs of two or more Unicode letters, digits or underscores.
TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"


def document_terms(docs: DataFrame, stop_words: DataFrame | None, text_col: str = "overview",
                   lowercase: bool = True) -> DataFrame:
    """(movie_id, terms array<string>): kept tokens of each document in text order."""
    text = F.col(text_col)
    tokens = F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), 0)
    if lowercase:
        tokens = F.transform(tokens, lambda t: F.lower(t))
    base = docs.select("movie_id", F.coalesce(tokens, F.array().cast("array<string>"))
                       .alias("terms"))
    if stop_words is None:
        return base
    stops = stop_words.agg(F.collect_set("word").alias("_stops"))
    # a fixed lookup list: one row, broadcast to every task
    return attach_scalars(base, stops).select(
        "movie_id", F.filter("terms", lambda t: ~F.array_contains(F.col("_stops"), t))
        .alias("terms"))


def corpus_terms(doc_terms: DataFrame) -> DataFrame:
    """(movie_id, position, term): one row per kept token, positions from 0."""
    return doc_terms.select("movie_id", F.posexplode("terms").alias("position", "term")) \
        .select("movie_id", F.col("position").cast("int"), "term")


def corpus_ngrams(doc_terms: DataFrame, lo: int = 1, hi: int = 4) -> DataFrame:
    """(movie_id, k, start, ngram): every run of k consecutive kept terms, lo <= k <= hi."""
    parts = []
    for k in range(lo, hi + 1):
        grams = F.transform(
            F.sequence(F.lit(0), F.greatest(F.size("terms") - k, F.lit(-1))),
            lambda i: F.array_join(F.slice("terms", i + 1, k), " "))
        grams = F.when(F.size("terms") >= k, grams).otherwise(F.array().cast("array<string>"))
        parts.append(doc_terms.select("movie_id", F.lit(k).alias("k"),
                                      F.posexplode(grams).alias("start", "ngram")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("movie_id", F.col("k").cast("int"), F.col("start").cast("int"), "ngram")


def term_counts(doc_terms: DataFrame) -> DataFrame:
    """(movie_id, term, tf): occurrences of each term in each document."""
    return (doc_terms.select("movie_id", F.explode("terms").alias("term"))
            .groupBy("movie_id", "term").agg(F.count("*").alias("tf")))


def document_frequencies(tf: DataFrame) -> DataFrame:
    """(term, df, occurrences): documents containing the term and its total count."""
    return tf.groupBy("term").agg(F.count("*").alias("df"), F.sum("tf").alias("occurrences"))


def vocabulary(dfreq: DataFrame, n_docs: DataFrame, min_df: int | float = 1,
               max_df: int | float = 1.0) -> DataFrame:
    """Terms inside the document-frequency bounds; an int is a count, a float a share.

    ``n_docs`` is a one-row frame with column ``n``.
    """
    lo = F.lit(min_df) if isinstance(min_df, int) else F.ceil(F.lit(float(min_df)) * F.col("n"))
    hi = F.lit(max_df) if isinstance(max_df, int) else F.floor(F.lit(float(max_df)) * F.col("n"))
    return (attach_scalars(dfreq, n_docs)
            .where((F.col("df") >= lo) & (F.col("df") <= hi)).drop("n"))


def tfidf_block(doc_terms: DataFrame, min_df: int | float = 3,
                max_df: int | float = 1.0) -> DataFrame:
    """(movie_id, term, value): smoothed TF-IDF, L2-normalised per document.

    idf = ln((1 + n) / (1 + df)) + 1 with n the number of documents. The
    norm is taken over vocabulary terms only; documents without one have no
    row.
    """
    return weigh_terms(term_counts(doc_terms), doc_terms.agg(F.count("*").alias("n")), min_df, max_df)


def ngram_tfidf_block(doc_terms: DataFrame, lo: int = 1, hi: int = 4, min_df: int | float = 3) -> DataFrame:
    """(movie_id, ngram, value): the weights of :func:`tfidf_block` for runs of ``lo`` to ``hi`` words."""
    tf = (corpus_ngrams(doc_terms, lo, hi).groupBy("movie_id", F.col("ngram").alias("term"))
          .agg(F.count("*").alias("tf")))
    return weigh_terms(tf, doc_terms.agg(F.count("*").alias("n")), min_df).withColumnRenamed("term", "ngram")


def weigh_terms(tf: DataFrame, n_docs: DataFrame, min_df: int | float, max_df: int | float = 1.0) -> DataFrame:
    """TF-IDF values from the counts (movie_id, term, tf) and the one-row number of documents ``n``."""
    vocab = vocabulary(document_frequencies(tf), n_docs, min_df, max_df)
    idf = attach_scalars(vocab, n_docs).select(
        "term", (F.log((1 + F.col("n")) / (1 + F.col("df"))) + 1).alias("idf"))
    w = tf.join(idf, "term").select("movie_id", "term", (F.col("tf") * F.col("idf")).alias("w"))
    norms = w.groupBy("movie_id").agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("norm"))
    return w.join(norms, "movie_id").select("movie_id", "term",
                                            (F.col("w") / F.col("norm")).alias("value"))


def vocabulary_sweep(doc_terms: DataFrame, min_dfs: Sequence[int] = tuple(range(1, 20))
                     ) -> DataFrame:
    """(min_df, terms): vocabulary size for each minimum document frequency.

    One pass over the corpus: a histogram of df values, then each
    threshold sums the histogram cells at or above it.
    """
    hist = document_frequencies(term_counts(doc_terms)).groupBy("df").agg(
        F.count("*").alias("c"))
    spark = doc_terms.sparkSession
    thresholds = spark.createDataFrame([(int(m),) for m in min_dfs], "min_df int")
    # the threshold list is a parameter of a few rows
    return (F.broadcast(thresholds).join(hist, F.col("df") >= F.col("min_df"), "left")
            .groupBy("min_df").agg(F.coalesce(F.sum("c"), F.lit(0)).cast("long").alias("terms")))


def frequent_terms(doc_terms: DataFrame, min_df: int = 3, above: int = 500) -> DataFrame:
    """Vocabulary terms with total occurrences, df and whether occurrences exceed ``above``."""
    n_docs = doc_terms.agg(F.count("*").alias("n"))
    vocab = vocabulary(document_frequencies(term_counts(doc_terms)), n_docs, min_df)
    return vocab.select("term", F.col("occurrences").cast("long"), F.col("df").cast("long"),
                        (F.col("occurrences") > above).alias("above"))


# ---- encoding with a caller-supplied encoder ---------------------------------------

Encoder = Callable[[pd.Series], np.ndarray]


def hashing_encoder(dim: int = 48, seed: int = 11) -> Encoder:
    """A deterministic stand-in text encoder: signed feature hashing of lower-cased words.

    Any callable from a Series of texts to an (n, dim) array can replace it
    (for example a sentence-embedding model loaded on the executors).
    """
    import re

    import xxhash

    word = re.compile(r"\w\w+")

    def encode(texts: pd.Series) -> np.ndarray:
        out = np.zeros((len(texts), dim))
        for r, text in enumerate(texts):
            for w in word.findall((text or "").lower()):
                h = xxhash.xxh64_intdigest(w, seed=seed)
                out[r, h % dim] += 1.0 if (h >> 32) & 1 else -1.0
        norms = np.linalg.norm(out, axis=1, keepdims=True)
        return np.divide(out, norms, out=np.zeros_like(out), where=norms > 0)

    return encode


def embed_corpus(docs: DataFrame, stored: DataFrame, encoder: Encoder | None = None,
                 dim: int = 48, text_col: str = "overview") -> DataFrame:
    """One vector per document: the stored vector if present, else a freshly encoded one.

    Texts without a stored vector are de-duplicated first, so each
    distinct text is encoded once, in Arrow batches by ``mapInPandas``;
    the vectors join back to every document with that text.
    """
    enc = encoder or hashing_encoder(dim)
    keep = stored.select("movie_id", F.col("vector").cast("array<double>").alias("vector"))
    todo = docs.select("movie_id", F.col(text_col).alias("text")).join(keep, "movie_id",
                                                                         "left_anti")
    texts = todo.select("text").distinct()

    def run(batches):
        for pdf in batches:
            vecs = enc(pdf["text"])
            yield pd.DataFrame({"text": pdf["text"], "vector": [list(map(float, v)) for v in vecs]})

    encoded = texts.mapInPandas(run, "text string, vector array<double>")
    fresh = todo.join(encoded, "text").select("movie_id", "vector",
                                              F.lit("encoded").alias("source"))
    reused = (docs.select("movie_id").join(keep, "movie_id")
              .select("movie_id", "vector", F.lit("stored").alias("source")))
    return reused.unionByName(fresh)


# ---- truncated SVD ------------------------------------------------------------------

def svd_block(tfidf: DataFrame, k: int = 10, max_terms: int = 1_000_000) -> DataFrame:
    """(movie_id, component, value): X V for the top-k right singular vectors of X.

    X is the sparse documents-by-terms TF-IDF matrix, uncentred. MLlib's
    ``RowMatrix.computeSVD`` does the distributed Gramian-vector products;
    only V (terms x k, checked against ``max_terms``) reaches the driver.
    Each vector is signed so its largest-magnitude entry is positive. The
    projection joins V back to the cells and sums per document.
    """
    from pyspark.mllib.linalg import Vectors
    from pyspark.mllib.linalg.distributed import RowMatrix

    spark = tfidf.sparkSession
    terms = global_rank(tfidf.select("term").distinct(), [F.col("term")], "j")
    n_terms = terms.count()
    if n_terms > max_terms:
        raise ValueError(f"{n_terms} terms exceed max_terms={max_terms}; prune the vocabulary")
    if n_terms == 0:
        return spark.createDataFrame([], "movie_id long, component int, value double")
    k = min(k, n_terms)
    cells = tfidf.join(terms, "term").select("movie_id", (F.col("j") - 1).alias("j"), "value")
    rows = (cells.groupBy("movie_id")
            .agg(F.sort_array(F.collect_list(F.struct("j", "value"))).alias("c"))
            .rdd.map(lambda r: Vectors.sparse(n_terms, [e[0] for e in r["c"]],
                                               [e[1] for e in r["c"]])))
    svd = RowMatrix(rows).computeSVD(k, computeU=False)
    V = np.array(svd.V.toArray(), dtype=float)
    for c in range(V.shape[1]):
        j = int(np.argmax(np.abs(V[:, c])))
        if V[j, c] < 0:
            V[:, c] = -V[:, c]
    loadings = spark.createDataFrame(
        pd.DataFrame({"j": np.repeat(np.arange(n_terms), V.shape[1]),
                      "component": np.tile(np.arange(V.shape[1]), n_terms).astype(np.int32),
                      "v": V.ravel()}))
    return (cells.join(loadings, "j")
            .groupBy("movie_id", "component")
            .agg(F.sum(F.col("value") * F.col("v")).alias("value"))
            .select("movie_id", F.col("component").cast("int"), "value"))


def svd_schema() -> T.StructType:
    return T.StructType([T.StructField("movie_id", T.LongType()),
                         T.StructField("component", T.IntegerType()),
                         T.StructField("value", T.DoubleType())])
