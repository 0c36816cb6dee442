"""Mix the sources of a corpus to target weights by entropy balancing.

Each document gets a rate, the expected number of its copies in the mix.
Rates stay as close to one as they can, in relative entropy, while every
source's words add up to its target. The solution tilts rates exponentially
in the document's size, with one dual variable per source, found by Newton
steps on counts of equal documents. Rates are then rounded into copies.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.functions.hashing import hash_order
from reelrank.session import cut_lineage

WORD = r"[^\x20\x09-\x0D]+"
TOLERANCE = 1e-6
MAX_STEPS = 200
SHARE_ROWS = 10_000
ROUNDING_TRIALS = 16


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, cap: float) -> DataFrame:
    """(source, source_no, source_size, target) per source, from (source, source_size).

    Sources in code-point order, null last, take ``weights`` in turn. They
    divide ``share`` of all words by weight; a target stops at ``cap`` times
    its source's size and the excess goes to the others. A source is capped
    exactly if its cap per weight lies below the level that the words and
    weights left after all smaller caps allow. One row per source, so the
    windows here are small.
    """
    order = Window.orderBy(F.col("source").isNull(), "source")
    numbered = sizes.withColumn("source_no", F.row_number().over(order))
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    weighed = (numbered.withColumn("weight", F.get(cycle, (F.col("source_no") - 1) % len(weights)))
               .withColumn("most", F.lit(cap) * F.col("source_size"))
               .withColumn("ratio", F.col("most") / F.col("weight")))
    before = Window.orderBy("ratio", "source_no").rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    left = F.lit(share) * F.sum("source_size").over(every) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    open_weight = F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    levelled = weighed.withColumn("level", left / open_weight)
    first_open = F.min(F.when(F.col("ratio") > F.col("level"), F.struct("ratio", "source_no", "level"))).over(every)
    return (levelled.withColumn("final", first_open["level"])
            .select("source", "source_no", "source_size",
                    F.when(F.col("ratio") <= F.col("level"), F.col("most"))
                    .otherwise(F.col("weight") * F.col("final")).alias("target")))


def _rate(tilt: Column, cap: float) -> Column:
    """Rate between 0 and ``cap`` under an exponential tilt; no tilt gives one."""
    return F.lit(cap) / (1 + F.lit(cap - 1) * F.exp(-tilt))


def balance(counts: DataFrame, targets: DataFrame, cap: float) -> DataFrame:
    """(source_no, dual, scale): the dual variable of each source that is below its cap.

    ``counts`` holds (source_no, size, n). Every step sums the words reached
    and their slope per source in Spark, then takes a Newton step, or halves
    the bracket when Newton would leave it.
    """
    scale = counts.groupBy("source_no").agg(
        F.try_divide(F.sum(F.col("size") * F.col("size") * F.col("n")), F.sum(F.col("size") * F.col("n")))
        .alias("scale"))
    state = cut_lineage(
        targets.where((F.col("source_size") > 0) & (F.col("target") < F.lit(cap) * F.col("source_size")))
        .join(scale, "source_no")
        .select("source_no", "target", "scale", F.lit(0.0).alias("dual"),
                F.lit(-math.inf).alias("low"), F.lit(math.inf).alias("high"), F.lit(False).alias("done")))
    for _ in range(MAX_STEPS):
        if not state.where("not done").limit(1).count():
            break
        x = F.col("size") / F.col("scale")
        rate = _rate(F.col("dual") * x, cap)
        words = F.col("size") * F.col("n")
        sums = (counts.join(state.where("not done").select("source_no", "dual", "scale"), "source_no")
                .groupBy("source_no").agg(F.sum(words * rate).alias("reached"),
                                          F.sum(words * x * rate * (1 - rate / cap)).alias("slope")))
        gap = F.col("reached") - F.col("target")
        low = F.when(gap < 0, F.col("dual")).otherwise(F.col("low"))
        high = F.when(gap > 0, F.col("dual")).otherwise(F.col("high"))
        step = F.greatest(F.lit(-8.0), F.least(F.lit(8.0), -gap / F.greatest("slope", F.lit(1e-300))))
        newton = F.col("dual") + step
        moved = F.when((newton > low) & (newton < high), newton).otherwise((low + high) / 2)
        done = F.col("done") | (F.abs(gap) <= TOLERANCE * F.col("target"))
        state = cut_lineage(state.join(sums, "source_no", "left").select(
            "source_no", "target", "scale",
            F.when(done, F.col("dual")).otherwise(moved).alias("dual"),
            F.when(F.col("done"), F.col("low")).otherwise(low).alias("low"),
            F.when(F.col("done"), F.col("high")).otherwise(high).alias("high"), done.alias("done")))
    return state.select("source_no", "dual", "scale")


def _nudged(groups: DataFrame, targets: DataFrame, most: int) -> DataFrame:
    """Give one document of each source a copy more or less where that brings its target closer."""
    gaps = (groups.groupBy("source_no").agg(F.sum(F.col("given") * F.col("size")).alias("words"))
            .join(targets, "source_no").select("source_no", (F.col("words") - F.col("target")).alias("gap")))
    change = F.explode(F.array(F.lit(0), F.lit(1), F.lit(-1)))
    moves = (groups.select("*", change.alias("change"))
             .where((F.col("given") + F.col("change")).between(0, most * F.col("members")))
             .join(gaps, "source_no").groupBy("source_no")
             .agg(F.min(F.struct(F.abs(F.col("gap") + F.col("change") * F.col("size")), F.abs("change"),
                                 "size", "part", "change")).alias("move")))
    here = (F.col("move.size") == F.col("size")) & (F.col("move.part") == F.col("part"))
    return groups.join(moves, "source_no").withColumn(
        "given", F.col("given") + F.when(here, F.col("move.change")).otherwise(0)).drop("move")


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5,
                cap: float = 2.0, seed: int = 11) -> DataFrame:
    """One row per document: doc_id, size, source_size, target, taken and copies.

    Size is the number of words; a null text has none. ``copies`` (0 up to
    ``cap`` rounded up) says how often the mix holds the document, ``taken``
    is copies times size. A null source is a source of its own. Documents
    without words keep one copy and take nothing. Repeated rows are separate
    documents. The same input gives the same mix in every run. Other columns
    are ignored.

    Rates are rounded along the documents' sizes, so what one rounding adds
    the next of about the same size takes back; one more copy is then added
    or taken away where that helps. A source misses its target by less than
    one document.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sized = cut_lineage(docs.select("doc_id", "source", size.alias("size")))
    targets = cut_lineage(source_targets(
        sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, cap))
    known = sized.join(targets.withColumnRenamed("source", "source_name"),
                       F.col("source").eqNullSafe(F.col("source_name"))).drop("source", "source_name")
    counts = cut_lineage(known.groupBy("source_no", "size").agg(F.count("*").alias("n")))
    duals = balance(counts, targets, cap)

    # equal documents share a rate; shares of bounded size let a group of any size be ranked
    spread = hash_order(seed, "doc_id")
    shares = counts.select("source_no", "size", F.ceil(F.col("n") / SHARE_ROWS).alias("parts"))
    placed = (known.join(shares, ["source_no", "size"])
              .withColumn("part", F.pmod(spread, F.col("parts"))).drop("parts"))
    rate = F.when(F.col("size") == 0, F.lit(1.0)).otherwise(
        F.coalesce(_rate(F.col("dual") * F.col("size") / F.col("scale"), cap), F.lit(cap)))
    groups = (placed.groupBy("source_no", "size", "part").agg(F.count("*").alias("members"))
              .join(duals, "source_no", "left").withColumn("wanted", F.col("members") * rate))
    upto = Window.partitionBy("source_no").orderBy("size", "part").rowsBetween(Window.unboundedPreceding, 0)
    starts = F.array(*[F.lit((k + 0.5) / ROUNDING_TRIALS) for k in range(ROUNDING_TRIALS)])
    groups = cut_lineage(groups.withColumn("end", F.round(F.sum("wanted").over(upto), 6)))
    start = F.coalesce(F.lag("end").over(Window.partitionBy("source_no").orderBy("size", "part")), F.lit(0.0))
    tried = groups.withColumn("start", start).withColumn("tries", F.transform(
        starts, lambda u: (F.floor(F.col("end") + u) - F.floor(F.col("start") + u))))
    misses = (tried.select("source_no", F.posexplode("tries").alias("trial", "copies"), "size")
              .groupBy("source_no", "trial").agg(F.sum(F.col("copies") * F.col("size")).alias("words"))
              .join(targets, "source_no")
              .groupBy("source_no").agg(F.min_by("trial", F.struct(
                  F.abs(F.col("words") - F.col("target")), "trial")).alias("trial")))
    chosen = (tried.join(misses, "source_no")
              .select("source_no", "size", "part", "members", F.get("tries", "trial").alias("given")))
    chosen = cut_lineage(_nudged(chosen, targets, math.ceil(cap)))
    turn = F.row_number().over(Window.partitionBy("source_no", "size", "part").orderBy(spread, "doc_id"))
    each = F.floor(F.col("given") / F.col("members"))
    copies = each + (F.col("turn") <= F.col("given") - each * F.col("members")).cast("long")
    return (placed.withColumn("turn", turn).join(chosen, ["source_no", "size", "part"])
            .withColumn("copies", copies)
            .select("doc_id", "size", "source_size", "target",
                    (F.col("copies") * F.col("size")).alias("taken"), "copies"))
