"""Text jobs over the item overviews: each takes (spark, tables_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelrank.operators import text as tx
from reelrank.plans.tables_sql import CLEAN_CATALOG, DETAILS, ITEMS, TERMS, with_stages
from reelrank.plans.workspace import Workspace


def corpus_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positioned, lower-cased overview terms without stop words."""
    return tx.corpus_terms(Workspace(spark, tables_dir).doc_terms)


def corpus_ngrams(spark: SparkSession, tables_dir: str, lo: int = 1, hi: int = 4) -> DataFrame:
    """Word n-grams of lengths lo to hi over the kept overview terms."""
    return tx.corpus_ngrams(Workspace(spark, tables_dir).doc_terms, lo, hi)


def tfidf_block(spark: SparkSession, tables_dir: str, min_df: int = 3) -> DataFrame:
    """Smoothed, L2-normalised TF-IDF of the overviews after df pruning."""
    return Workspace(spark, tables_dir).tfidf(min_df)


def ngram_tfidf_block(spark: SparkSession, tables_dir: str, min_df: int = 3) -> DataFrame:
    """The same weights for word sequences of one to four words."""
    return tx.ngram_tfidf_block(Workspace(spark, tables_dir).doc_terms, min_df=min_df)


def vocabulary_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vocabulary size for each minimum document frequency 1 to 19."""
    return tx.vocabulary_sweep(Workspace(spark, tables_dir).doc_terms)


def frequent_terms(spark: SparkSession, tables_dir: str, min_df: int = 3,
                   above: int = 500) -> DataFrame:
    """Occurrences and df of each vocabulary term, flagging the very frequent."""
    return tx.frequent_terms(Workspace(spark, tables_dir).doc_terms, min_df, above)


def embed_overviews(spark: SparkSession, tables_dir: str, encoder: tx.Encoder | None = None
                    ) -> DataFrame:
    """One vector per item: the stored sentence vector, else one from ``encoder``."""
    ws = Workspace(spark, tables_dir)
    return tx.embed_corpus(ws.items, ws.latest_vectors, encoder)


def svd_block(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """TF-IDF projected on its top-k right singular vectors."""
    return tx.svd_block(Workspace(spark, tables_dir).tfidf(), k)


# ---- reference SQL (DuckDB) for tests ---------------------------------------------

_TERM_STAGES = with_stages(CLEAN_CATALOG, DETAILS, ITEMS, TERMS)

CORPUS_TERMS_SQL = _TERM_STAGES + "SELECT movie_id, position, term FROM term_rows"

CORPUS_NGRAMS_SQL = _TERM_STAGES + """
, ks AS (SELECT unnest(range(1, 5)) AS k)
SELECT movie_id, CAST(k AS INTEGER) AS k, CAST(s - 1 AS INTEGER) AS start,
       array_to_string(terms[s:s + k - 1], ' ') AS ngram
FROM doc_terms, ks, LATERAL (SELECT unnest(range(1, len(terms) - k + 2)) AS s) u
WHERE len(terms) >= k"""

TFIDF_BLOCK_SQL = _TERM_STAGES + """
, vocab AS (SELECT d.term, ln((1 + n.n) / (1 + d.df)) + 1 AS idf FROM dfreq d, n_docs n
            WHERE d.df >= 3),
w AS (SELECT tf.movie_id, tf.term, tf.tf * v.idf AS w FROM tf JOIN vocab v USING (term))
SELECT movie_id, term, w / sqrt(sum(w * w) OVER (PARTITION BY movie_id)) AS value FROM w"""

NGRAM_TFIDF_BLOCK_SQL = f"""
WITH grams AS ({CORPUS_NGRAMS_SQL}),
counts AS (SELECT movie_id, ngram, count(*) AS tf FROM grams GROUP BY ALL),
kept AS (SELECT ngram, count(*) AS df FROM counts GROUP BY ngram HAVING count(*) >= 3),
docs AS ({_TERM_STAGES} SELECT n FROM n_docs),
w AS (SELECT movie_id, ngram, tf * (ln((1 + n) / (1 + df)) + 1) AS w FROM counts JOIN kept USING (ngram), docs)
SELECT movie_id, ngram, w / sqrt(sum(w * w) OVER (PARTITION BY movie_id)) AS value FROM w"""

VOCABULARY_SWEEP_SQL = _TERM_STAGES + """
SELECT CAST(m AS INTEGER) AS min_df, count(d.term) AS terms
FROM range(1, 20) t(m) LEFT JOIN dfreq d ON d.df >= t.m GROUP BY m"""

FREQUENT_TERMS_SQL = _TERM_STAGES + """
SELECT term, occurrences, df, occurrences > 500 AS above FROM dfreq WHERE df >= 3"""
