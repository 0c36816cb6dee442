"""Item feature blocks, their scaling and weighting, and sparse item vectors.

A block is a set of *cells* (movie_id, feature, x) plus its *members*
(items in the block). Two kinds of block differ in what an absent cell of
a member means:

* ``indicator`` (genres, cast, directors): an absent cell is a real 0, so it
  takes part in the statistics and z-scores to a negative value;
* ``measure`` (metadata, embedding, random): an absent cell is missing; it is
  left out of the statistics and ends at 0.

Non-members end at 0 for every feature of the block. Statistics stay in a
table with a row per feature, so a block may have any number of them; only
sums per block reach the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.functions.hashing import standard_normal
from reelrank.functions.quantiles import global_rank
from reelrank.operators.sparse import BLOCK_BITS, TOTAL, block_of, cells_of, empty, sign

INDICATOR = "indicator"
MEASURE = "measure"
SCALINGS = ("zscore", "minmax", "none")
BLOCK_ORDER = ("metadata", "genres", "cast", "directors", "embedding", "random")

# The best weights found for the hybrid model: metadata, genres, cast,
# directors and the 5-component text embedding.
TUNED_WEIGHTS = {"metadata": 1.0, "genres": 1.0, "cast": 0.4, "directors": 0.0,
                 "embedding": 0.6}


@dataclass
class Block:
    name: str
    kind: str
    cells: DataFrame     # movie_id long, feature string, x double (non-null)
    members: DataFrame   # movie_id long


def metadata_block(items: DataFrame, measures: Sequence[str] = ("budget", "revenue", "runtime")
                   ) -> Block:
    """Numeric measures of every item; null cells are missing."""
    cells = (items.select("movie_id", *[F.col(m).cast("double") for m in measures])
             .unpivot("movie_id", list(measures), "feature", "x")
             .where(F.col("x").isNotNull()))
    return Block("metadata", MEASURE, cells, items.select("movie_id"))


def genre_block(items: DataFrame) -> Block:
    """1 per catalog genre of the item; members are items with a genre."""
    cells = (items.select("movie_id", F.explode("genres").alias("feature")).distinct()
             .withColumn("x", F.lit(1.0)))
    return Block("genres", INDICATOR, cells, cells.select("movie_id").distinct())


def people_block(name: str, items: DataFrame, credits: DataFrame, kept: DataFrame) -> Block:
    """1 per kept person credited on the item; members are items with a kept person.

    ``credits`` has (tmdb_id, person_id); ``kept`` lists the person_ids.
    """
    cells = (items.select("movie_id", "tmdb_id")
             .join(credits.select("tmdb_id", "person_id"), "tmdb_id")
             .join(kept.select("person_id").distinct(), "person_id", "left_semi")
             .select("movie_id", F.col("person_id").cast("string").alias("feature"))
             .distinct().withColumn("x", F.lit(1.0)))
    return Block(name, INDICATOR, cells, cells.select("movie_id").distinct())


def long_vector_block(name: str, values: DataFrame, feature_col: str = "component",
                      value_col: str = "value") -> Block:
    """A block from (movie_id, component, value) rows; members are items with a row."""
    cells = values.select("movie_id", F.col(feature_col).cast("string").alias("feature"),
                          F.col(value_col).cast("double").alias("x"))
    return Block(name, MEASURE, cells, values.select("movie_id").distinct())


def random_values(items: DataFrame, dims: int = 3, seed: int = 7) -> DataFrame:
    """Standard-normal control values per item and dim, fixed by (seed, movie_id, dim)."""
    return (items.select("movie_id", F.explode(F.sequence(F.lit(0), F.lit(dims - 1))).alias("dim"))
            .select("movie_id", F.col("dim").cast("int"),
                    standard_normal(seed, "movie_id", "dim").alias("value")))


def random_block(items: DataFrame, dims: int = 3, seed: int = 7) -> Block:
    return long_vector_block("random", random_values(items, dims, seed), "dim", "value")


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def feature_statistics(blocks: Sequence[Block]) -> DataFrame:
    """(block_no, block, kind, feature, j, n, mean, sd, min, max): a row per feature of the blocks.

    ``j`` numbers the features and names their block in its upper bits. The
    absent cells of an indicator block's members count as zeros. Several
    weightings and scalings of the same blocks share one such table.
    """
    cells = _union([b.cells.select(F.lit(i).alias("block_no"), "feature", "x") for i, b in enumerate(blocks)])
    sizes = (_union([b.members.select(F.lit(i).alias("block_no"), "movie_id") for i, b in enumerate(blocks)])
             .groupBy("block_no").agg(F.countDistinct("movie_id").alias("members")))
    names = F.array(*[F.struct(F.lit(b.name).alias("block"), F.lit(b.kind).alias("kind")) for b in blocks])
    x, n = F.col("x"), F.col("members")
    rows = (cells.groupBy("block_no", "feature")
            .agg(F.count("*").alias("k"), F.avg("x").alias("avg"), F.stddev_samp("x").alias("some_sd"),
                 F.sum("x").alias("s1"), F.sum(x * x).alias("s2"), F.min("x").alias("low"), F.max("x").alias("high"))
            .join(F.broadcast(sizes), "block_no")  # one row per block
            .select("*", F.get(names, F.col("block_no")).alias("_name")).select("*", "_name.*"))
    zeros = (F.col("kind") == INDICATOR) & (F.col("k") < n)
    spread = F.greatest(F.try_divide(F.col("s2") - F.col("s1") * F.col("s1") / n, n - 1), F.lit(0.0))

    def of_kind(indicator: Column, measure: str) -> Column:
        return F.when(F.col("kind") == INDICATOR, indicator).otherwise(F.col(measure))

    rows = rows.select(
        "block_no", "block", "kind", "feature", of_kind(n, "k").alias("n"),
        of_kind(F.col("s1") / n, "avg").alias("mean"), of_kind(F.when(n > 1, F.sqrt(spread)), "some_sd").alias("sd"),
        F.when(zeros, F.least("low", F.lit(0.0))).otherwise(F.col("low")).alias("min"),
        F.when(zeros, F.greatest("high", F.lit(0.0))).otherwise(F.col("high")).alias("max"))
    return (global_rank(rows, [F.col("block_no"), F.col("feature")], "_rank")
            .withColumn("j", F.shiftleft(F.col("block_no").cast("long"), BLOCK_BITS) + F.col("_rank")).drop("_rank"))


def _scaled(stats: DataFrame, weights: Sequence[float], scaling: str) -> DataFrame:
    """Features that aren't 0 everywhere: a value x becomes factor * (x - centre), an absent one ``offset``."""
    width, centre = {"zscore": (F.col("sd"), F.col("mean")), "minmax": (F.col("max") - F.col("min"), F.col("min")),
                     "none": (F.when(F.greatest(F.abs("min"), F.abs("max")) > 0, F.lit(1.0)), F.lit(0.0))}[scaling]
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), F.col("block_no"))
    return (stats.withColumns({"factor": F.try_divide(weight, width), "centre": centre}).where("factor > 0")
            .withColumn("offset", F.when(F.col("kind") == INDICATOR, -F.col("factor") * F.col("centre")).otherwise(0.0))
            .select("block_no", "block", "kind", "feature", "j", "factor", "centre", "offset"))


@dataclass
class FeatureSpace:
    """Scaled, weighted features of the items; ``vectors`` has a sparse (movie_id, vec) for every item."""
    blocks: list[Block]
    stats: DataFrame
    scales: DataFrame
    lengths: dict[int, float]   # per block number: length of the vector of its offsets
    vectors: DataFrame

    @cached_property
    def d(self) -> int:
        return self.scales.count()

    def values(self, rows: DataFrame, *keys: str) -> DataFrame:
        """(keys..., block, feature, value): all non-zero values of vectors of this space or of their sums.

        The result has a row per vector and feature of the blocks it belongs
        to. Blocks are few, so where their features are too many to be
        broadcast, the adaptive skew join splits them.
        """
        cells = cells_of(rows, *keys).where(F.col("j") != TOTAL).withColumn("block_no", block_of(F.col("j")).cast("int"))
        own = (F.col("j") < 0) | (F.col("j") == F.shiftleft(F.col("block_no").cast("long"), BLOCK_BITS))
        stored = cells.where(~own).select(*keys, "j", "v")
        length = F.get(F.array(*[F.lit(self.lengths.get(i, 0.0)) for i in range(len(self.blocks))]), F.col("block_no"))
        members = (cells.where(own).groupBy(*keys, "block_no")
                   .agg(F.sum(sign(F.col("j")) * F.col("v")).alias("times")).withColumn("times", F.col("times") / length))
        absent = (members.join(self.scales.where("offset <> 0").select("block_no", "j", "offset"), "block_no")
                  .select(*keys, "j", (F.col("times") * F.col("offset")).alias("v")))
        return (stored.unionByName(absent).groupBy(*keys, "j").agg(F.sum("v").alias("value"))
                .where(F.abs("value") > 1e-12).join(self.scales.select("j", "block", "feature"), "j")
                .select(*keys, "block", "feature", "value"))

    def long(self) -> DataFrame:
        """(movie_id, block, feature, value) for every non-zero value."""
        return self.values(self.vectors, "movie_id")


def build_feature_space(items: DataFrame, blocks: Sequence[Block], weights: Mapping[str, float],
                        scaling: str = "zscore", stats: DataFrame | None = None) -> FeatureSpace:
    """Scale, fill and weight the blocks into one sparse vector per item.

    Standardising an indicator block turns its absent features into small
    negative numbers, the same for every member. Instead of storing them, each
    member gets two more features. With o the vector of these numbers and b the
    product of o with what a member does store, they are |o| + b/|o| and b/|o|.
    The second counts negatively in every inner product, and products then
    equal those of the full vectors.

    A block without a weight is an error; a spare weight is ignored.
    ``stats`` are the :func:`feature_statistics` of the same blocks.
    """
    if not blocks:
        raise ValueError("no feature blocks")
    if scaling not in SCALINGS:
        raise ValueError(f"scaling must be one of {SCALINGS}")
    if missing := [b.name for b in blocks if b.name not in weights]:
        raise ValueError(f"no weight for blocks {missing}")
    stats = feature_statistics(blocks) if stats is None else stats
    scales = _scaled(stats, [weights[b.name] for b in blocks], scaling)
    sums = scales.groupBy("block_no").agg(F.count("*").alias("d"), F.sum("offset").alias("total"), F.sqrt(
        F.sum(F.col("offset") * F.col("offset"))).alias("length")).collect()  # one row per block
    lengths = {r.block_no: r.length for r in sums if r.length > 0}
    width = sum(r.d for r in sums)
    used = [(i, b) for i, b in enumerate(blocks) if weights[b.name]]
    none = F.lit(None).cast("double")
    cells = [b.cells.select(F.lit(i).alias("block_no"), "movie_id", "feature", "x") for i, b in used]
    rows = [_union(cells).join(scales, ["block_no", "feature"]).select(
        "movie_id", "block_no", "j", (F.col("factor") * (F.col("x") - F.col("centre")) - F.col("offset")).alias("v"),
        "offset").where("v <> 0")] if cells else []
    rows += [b.members.select("movie_id", F.lit(i).alias("block_no"), none.cast("long").alias("j"), none.alias("v"),
                              none.alias("offset")).distinct() for i, b in used if i in lengths]
    if not rows:
        return FeatureSpace(list(blocks), stats, scales, lengths, items.select("movie_id").distinct()
                            .withColumn("vec", empty()))

    def of_block(numbers: Mapping[int, float]) -> Column:
        return F.get(F.array(*[F.lit(float(numbers.get(i, 0.0))) for i in range(len(blocks))]), F.col("block_no"))

    length, start = of_block(lengths), F.shiftleft(F.col("block_no").cast("long"), BLOCK_BITS)
    shift = F.coalesce(F.col("product"), F.lit(0.0)) / length
    extra = F.when(length > 0, F.array(F.struct(start.alias("j"), (length + shift).alias("v")),
                                       F.struct((-1 - start).alias("j"), shift.alias("v"))))
    per_block = (_union(rows).groupBy("movie_id", "block_no").agg(
        F.collect_list(F.when(F.col("j").isNotNull(), F.struct("j", "v"))).alias("stored"),
        F.sum(F.col("v") * F.col("offset")).alias("product"), F.coalesce(F.sum("v"), F.lit(0.0)).alias("total"))
        .select("movie_id", F.concat("stored", F.coalesce(extra, F.array().cast("array<struct<j:bigint,v:double>>")))
                .alias("cells"), (F.col("total") + of_block({r.block_no: r.total for r in sums})).alias("total")))
    mean = F.struct(F.lit(TOTAL).alias("j"), (F.sum("total") / F.sqrt(F.lit(float(width)))).alias("v"))
    packed = (per_block.groupBy("movie_id").agg(F.flatten(F.collect_list("cells")).alias("cells"), mean.alias("mean"))
              .select("movie_id", F.sort_array(F.concat(F.array("mean"), "cells")).alias("cells"))
              .select("movie_id", F.struct(F.col("cells.j").alias("j"), F.col("cells.v").alias("v")).alias("vec")))
    vectors = (items.select("movie_id").distinct().join(packed, "movie_id", "left")
               .select("movie_id", F.coalesce("vec", empty()).alias("vec")))
    return FeatureSpace(list(blocks), stats, scales, lengths, vectors)


def write_feature_space(space: FeatureSpace, path: str) -> None:
    """Write the feature table, the per-feature statistics and block membership."""
    members = _union([b.members.select("movie_id", F.lit(b.name).alias("block")).distinct() for b in space.blocks])
    space.long().write.mode("overwrite").parquet(f"{path}/features")
    space.stats.drop("block_no", "j").write.mode("overwrite").parquet(f"{path}/feature_stats")
    members.write.mode("overwrite").parquet(f"{path}/block_membership")
