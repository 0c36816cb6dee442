"""Shared stages of the pipeline over one folder of raw tables.

A :class:`Workspace` builds each stage once per job (catalog, parsed
payloads, item table, clean and prepared ratings, credits, vectors,
features, profiles) and hands the same lazy DataFrame to every step that
needs it. Stages that several actions reuse are persisted.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.operators import features as feat
from reelrank.operators.catalog import CatalogRules, prepare_catalog
from reelrank.operators.people import catalog_credits, top_quantile_people
from reelrank.operators.ratings import prepare_ratings
from reelrank.operators.scoring import user_profiles
from reelrank.operators.vectors import PCAModel, fit_pca, latest_sentence_vectors
from reelrank.session import cut_lineage
from reelrank.sources.catalog import ingest_catalog
from reelrank.sources.payloads import extract_credits, parse_detail_payloads
from reelrank.sources.ratings import ingest_ratings
from reelrank.sources.tables import Tables


def persist(df: DataFrame) -> DataFrame:
    """Materialise a shared stage once and give later steps a short plan to build on.

    The stage is checkpointed: a lost executor re-reads it instead of
    recomputing the pipeline, and every later plan stays small.
    """
    return cut_lineage(df)


class Workspace:
    """Lazily built, shared stages over the raw tables in ``tables_dir``."""

    def __init__(self, spark: SparkSession, tables_dir: str,
                 rules: CatalogRules = CatalogRules(), people_q: float = 0.99,
                 embedding_k: int = 5):
        self.spark = spark
        self.tables = Tables(spark, tables_dir)
        self.rules = rules
        self.people_q = people_q
        self.embedding_k = embedding_k
        self._blocks: dict = {}
        self._stats: dict = {}
        self._spaces: dict = {}
        self._profiles: dict = {}
        self._extra_blocks: list = []

    # ---- catalog side -------------------------------------------------
    @cached_property
    def ingested_catalog(self):
        return ingest_catalog(self.tables.movies, self.tables.links)

    @property
    def catalog(self) -> DataFrame:
        return self.ingested_catalog.catalog

    @cached_property
    def parsed_details(self):
        return parse_detail_payloads(self.tables.movie_details)

    @cached_property
    def details(self) -> DataFrame:
        return persist(self.parsed_details.details)

    @cached_property
    def items(self) -> DataFrame:
        """The item table (prepare_catalog), persisted: nearly every job reads it."""
        return persist(prepare_catalog(self.catalog, self.details, self.rules))

    @cached_property
    def credits(self) -> DataFrame:
        return extract_credits(self.tables.movie_credits).credits

    @cached_property
    def item_credits(self) -> DataFrame:
        """Credit rows of catalog films, persisted: the cast and director blocks share it."""
        return persist(catalog_credits(self.credits, self.items))

    @cached_property
    def kept_people(self) -> DataFrame:
        return persist(top_quantile_people(self.item_credits, self.people_q))

    # ---- vectors ------------------------------------------------------
    @cached_property
    def latest_vectors(self) -> DataFrame:
        return latest_sentence_vectors(self.tables.sentence_vectors)

    @cached_property
    def item_vectors(self) -> DataFrame:
        """Latest sentence vectors of catalog movies."""
        return persist(self.latest_vectors.join(self.items.select("movie_id"), "movie_id",
                                                "left_semi"))

    @cached_property
    def pca(self) -> PCAModel:
        return fit_pca(self.item_vectors)

    def pca_values(self, k: int) -> DataFrame:
        key = ("pca", k)
        if key not in self._blocks:
            self._blocks[key] = persist(self.pca.project(self.item_vectors, k))
        return self._blocks[key]

    # ---- ratings side -------------------------------------------------
    @cached_property
    def clean_ratings(self) -> DataFrame:
        return persist(ingest_ratings(self.tables.ratings).ratings)

    @cached_property
    def prepared_result(self):
        # ratings of other movies are left out before the log is shuffled
        own = self.tables.ratings.join(F.broadcast(self.items.select("movie_id")), "movie_id", "left_semi")
        return prepare_ratings(ingest_ratings(own).ratings, self.items)

    @cached_property
    def prepared(self) -> DataFrame:
        return persist(self.prepared_result.ratings)

    # ---- features -----------------------------------------------------
    def blocks(self, names=("metadata", "genres", "cast", "directors", "embedding"),
               embedding_k: int | None = None, random_dims: int = 3, random_seed: int = 7):
        k = embedding_k or self.embedding_k
        out = []
        for name in names:
            key = (name, k if name == "embedding" else None)
            if key in self._blocks:
                out.append(self._blocks[key])
                continue
            if name == "metadata":
                out.append(feat.metadata_block(self.items))
            elif name == "genres":
                out.append(feat.genre_block(self.items))
            elif name == "cast":
                out.append(feat.people_block(
                    "cast", self.items, self.item_credits.where(F.col("role") == "cast"),
                    self.kept_people.where(F.col("role") == "cast")))
            elif name == "directors":
                out.append(feat.people_block(
                    "directors", self.items, self.item_credits.where(F.col("role") == "director"),
                    self.kept_people.where(F.col("role") == "director")))
            elif name == "embedding":
                out.append(feat.long_vector_block("embedding", self.pca_values(k)))
            elif name == "random":
                out.append(feat.random_block(self.items, random_dims, random_seed))
            else:
                raise ValueError(f"unknown block {name!r}")
            # statistics and vectors both read a block: build its cells once
            b = out[-1]
            out[-1] = feat.Block(b.name, b.kind, persist(b.cells), persist(b.members))
            self._blocks[key] = out[-1]
        return out

    def feature_space(self, weights=None, scaling: str = "zscore", blocks=None,
                      embedding_k: int | None = None, extra_blocks=()) -> feat.FeatureSpace:
        """Scaled, weighted item vectors; built once per distinct configuration.

        Blocks without a weight are built only if ``blocks`` names them.
        """
        weights = dict(weights or feat.TUNED_WEIGHTS)
        names = blocks or [b for b in feat.BLOCK_ORDER if weights.get(b)]
        k = embedding_k or self.embedding_k
        key = (tuple(sorted(weights.items())), scaling, tuple(names), k,
               tuple(id(b) for b in extra_blocks))
        self._extra_blocks.extend(extra_blocks)  # kept, so that their ids stay theirs
        if key not in self._spaces:
            parts = self.blocks(names, embedding_k) + list(extra_blocks)
            # weightings and scalings of the same blocks share their statistics
            known = tuple(id(b) for b in parts)
            if known not in self._stats:
                self._stats[known] = persist(feat.feature_statistics(parts))
            space = feat.build_feature_space(self.items, parts, weights, scaling, self._stats[known])
            space.vectors = persist(space.vectors)
            self._spaces[key] = space
        return self._spaces[key]

    @cached_property
    def hybrid(self) -> feat.FeatureSpace:
        """The tuned hybrid: z-scored blocks with the tuned weights."""
        return self.feature_space()

    def profiles(self, space: feat.FeatureSpace, scale: str = "ternary") -> DataFrame:
        """(user_id, vec): taste profiles of every prepared user on one rating scale."""
        key = (id(space), scale)
        if key not in self._profiles:
            r = self.prepared.select("user_id", "movie_id", F.col(scale).alias("r"))
            # holding the space keeps its id from being given to another one
            self._profiles[key] = space, persist(user_profiles(r, space.vectors))
        return self._profiles[key][1]

    # ---- text ---------------------------------------------------------
    @cached_property
    def doc_terms(self) -> DataFrame:
        """Kept terms of each item's overview (lower-cased, stop words removed)."""
        from reelrank.operators.text import document_terms
        return persist(document_terms(self.items, self.tables.stop_words))

    def tfidf(self, min_df: int | float = 3, max_df: int | float = 1.0) -> DataFrame:
        from reelrank.operators.text import tfidf_block
        return tfidf_block(self.doc_terms, min_df, max_df)

    # ---- evaluation inputs --------------------------------------------
    @cached_property
    def folds(self) -> DataFrame:
        from reelrank.operators.evaluation import stratified_folds
        return persist(stratified_folds(self.prepared))

    @cached_property
    def split(self) -> DataFrame:
        from reelrank.operators.evaluation import given_k_split
        return persist(given_k_split(self.prepared))

    @cached_property
    def popularity(self) -> DataFrame:
        from reelrank.operators.ratings import item_log_popularity
        return persist(item_log_popularity(ingest_ratings(self.tables.ratings).ratings))
