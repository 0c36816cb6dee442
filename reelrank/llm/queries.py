"""The corpus operators applied to whole tables: each function takes (spark, tables_dir)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm.alignment import align_tokenizers
from reelrank.llm.language_id import identify_languages
from reelrank.llm.mixing import mix_sources
from reelrank.llm.near_vectors import near_vectors
from reelrank.llm.ngram_model import score_texts
from reelrank.llm.packing import pack_documents
from reelrank.llm.quality import judge_quality
from reelrank.llm.recipes import exact_duplicates
from reelrank.llm.secrets import PLAIN_RULES, find_secrets
from reelrank.llm.simhash import near_duplicates

TOKENIZER = "word_bpe_49k.json"
BYTE_LEVEL_TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"


def read(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{table}.parquet")


def held_out(folds: int, doc_id: Column | None = None) -> Column:
    """A fixed share of the documents, by a checksum of the id, kept from training."""
    key = F.col("doc_id") if doc_id is None else doc_id
    return F.coalesce(F.crc32(key.cast("string")) % folds == 2, F.lit(False))


def tokenizer_path(name: str = TOKENIZER) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Embeddings with cosine 0.9 or more: links, components and which vectors stay."""
    return near_vectors(read(spark, tables_dir, "embeddings"), 0.9)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three of four documents."""
    docs = read(spark, tables_dir, "documents")
    return identify_languages(docs, ~held_out(4)).select(
        "doc_id", held_out(4).alias("held_out"), "lang_pred", "score", "ambiguous")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents whose SimHash fingerprints of 3-word shingles differ in at most 3 bits."""
    return near_duplicates(read(spark, tables_dir, "documents"), shingle_words=3, max_bits=3)


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each document enters a mix of 1.5 times the corpus with weighted sources."""
    return mix_sources(read(spark, tables_dir, "documents"), weights=(5, 2, 1), share=1.5, cap=2.0)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pieces of all documents in training sequences of 2048 tokens."""
    return pack_documents(read(spark, tables_dir, "documents"), tokenizer_path(), 2048)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents read like proper text, by rules of thumb and the scorer they train."""
    return judge_quality(read(spark, tables_dir, "documents"))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability and perplexity of every document, learned from six of seven documents."""
    docs = read(spark, tables_dir, "documents")
    return score_texts(docs, ~held_out(7)).withColumn("held_out", held_out(7))


def exact_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents with equal texts, A-Z lower-cased, and the one that stays."""
    return exact_duplicates(read(spark, tables_dir, "documents"))


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer line up in every document."""
    return align_tokenizers(read(spark, tables_dir, "documents"), tokenizer_path(BYTE_LEVEL_TOKENIZER),
                            tokenizer_path(PIECE_TOKENIZER))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: how many of each plain kind, a digest of those, and where all of them are."""
    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    plain = [rule.kind for rule in PLAIN_RULES]
    return find_secrets(read(spark, tables_dir, "documents")).select(
        "doc_id", *[number(kind).alias(f"n_{kind}") for kind in plain],
        F.sha2(listed(F.filter("spans", lambda s: s["kind"].isin(plain))), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"))
