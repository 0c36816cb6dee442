"""Exact, linearly interpolated quantiles and global ranks without a single task.

Spark's exact ``percentile`` keeps every distinct value of a group in one
task. That is right for bounded domains (rating values, counts, minutes),
so :func:`grouped_quantile` feeds it a (value, frequency) table. For large
unbounded columns :func:`exact_quantile` narrows the answer with a few
distributed histogram passes and only ever collects a bounded number of
values. :func:`global_rank` numbers rows in a total order with a range
shuffle, never a single-partition window.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.session import materialise


def interpolate_sorted(values: Sequence[float], q: float) -> float | None:
    """Linear interpolation between closest ranks (the common default)."""
    n = len(values)
    if n == 0:
        return None
    h = q * (n - 1)
    lo = math.floor(h)
    hi = min(lo + 1, n - 1)
    return values[lo] + (h - lo) * (values[hi] - values[lo])


def grouped_quantile(df: DataFrame, group_cols: Sequence[str], value: str, q: float,
                     name: str, weight: Column | None = None) -> DataFrame:
    """Per group, the interpolated ``q`` quantile of ``value``.

    Rows are first reduced to (group, value, frequency) with a partial
    aggregation, so the work per group is bounded by its distinct values.
    ``weight`` repeats each row that many times (an integral column).
    """
    w = weight if weight is not None else F.lit(1)
    freq = (df.groupBy(*group_cols, value)
            .agg(F.sum(w).cast("long").alias("_freq")))
    return (freq.groupBy(*group_cols)
            .agg(F.expr(f"percentile(`{value}`, {float(q)}, _freq)").alias(name)))


def sorted_quantiles(df: DataFrame, group: str, value: str, qs: Sequence[float]) -> DataFrame:
    """(group, q0, q1, ...): interpolated quantiles of few groups with any number of distinct values.

    Values with their frequencies are range-sorted, so a group spreads over
    many tasks; running totals then tell which values hold the wanted ranks.
    Null values are left out. The groups must be few: a row for each group and
    partition is broadcast.
    """
    freq = df.where(F.col(value).isNotNull()).groupBy(group, value).agg(F.count("*").alias("_f"))
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sliced = materialise(freq.repartitionByRange(parts, group, value)
                         .withColumn("_slice", F.spark_partition_id()))
    sizes = sliced.groupBy(group, "_slice").agg(F.sum("_f").alias("_size"))
    whole = Window.partitionBy(group)
    before = whole.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(group, "_slice", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_before"),
                           (F.sum("_size").over(whole) - 1).alias("_last"))
    running = F.sum("_f").over(Window.partitionBy(group, "_slice").orderBy(value))
    placed = (sliced.withColumn("_upto", running).join(F.broadcast(offsets), [group, "_slice"])
              .withColumn("_upto", F.col("_upto") + F.col("_before")))

    def at(rank: Column) -> Column:
        return F.max(F.when((rank < F.col("_upto")) & (rank >= F.col("_upto") - F.col("_f")), F.col(value)))

    found = []
    for i, q in enumerate(qs):
        h = F.lit(float(q)) * F.col("_last")
        found += [at(F.floor(h)).alias(f"_low{i}"), at(F.ceil(h)).alias(f"_high{i}"),
                  F.max(h - F.floor(h)).alias(f"_share{i}")]
    return placed.groupBy(group).agg(*found).select(group, *[
        (F.col(f"_low{i}") + F.col(f"_share{i}") * (F.col(f"_high{i}") - F.col(f"_low{i}"))).alias(f"q{i}")
        for i in range(len(qs))])


def exact_quantile(df: DataFrame, col: str, q: float, buckets: int = 4096,
                   max_collect: int = 200_000) -> float | None:
    """The interpolated ``q`` quantile of a (possibly huge) numeric column.

    Each pass histograms the current value range into equal-width buckets
    with a distributed aggregation; the buckets holding the two ranks that
    the interpolation needs become the next range. Once the range holds few
    values they are collected, sorted and interpolated. Ties are handled:
    a range whose minimum equals its maximum needs no further pass.
    """
    vals = df.select(F.col(col).cast("double").alias("x")).where(F.col("x").isNotNull())
    stats = vals.agg(F.count("*").alias("n"), F.min("x").alias("lo"),
                     F.max("x").alias("hi")).first()
    n = stats["n"]
    if not n:
        return None
    h = q * (n - 1)
    ranks = sorted({math.floor(h), min(math.floor(h) + 1, n - 1)})
    found: dict[int, float] = {}
    for rank in ranks:
        found[rank] = value_at_rank(vals, rank, stats["lo"], stats["hi"], 0, buckets,
                                    max_collect)
    lo_rank = math.floor(h)
    hi_rank = min(lo_rank + 1, n - 1)
    return found[lo_rank] + (h - lo_rank) * (found[hi_rank] - found[lo_rank])


def value_at_rank(vals: DataFrame, rank: int, lo: float, hi: float, below: int,
                  buckets: int = 4096, max_collect: int = 200_000) -> float:
    """Value at 0-based ``rank`` among values in [lo, hi], ``below`` values < lo.

    Bucket numbers are monotone in the value, so each bucket is a contiguous
    run of the sorted values and its own minimum and maximum bound it exactly.
    """
    while True:
        if lo == hi:
            return lo
        window = vals.where((F.col("x") >= lo) & (F.col("x") <= hi))
        inside = window.count()
        if inside <= max_collect:
            xs = sorted(r["x"] for r in window.collect())
            return xs[rank - below]
        width = (hi - lo) / buckets
        b = F.least(F.floor((F.col("x") - F.lit(lo)) / F.lit(width)), F.lit(buckets - 1))
        counts = sorted((int(r["b"]), int(r["c"]), r["mn"], r["mx"]) for r in
                        window.groupBy(b.cast("int").alias("b"))
                        .agg(F.count("*").alias("c"), F.min("x").alias("mn"),
                             F.max("x").alias("mx")).collect())
        acc = below
        for _, c, mn, mx in counts:
            if acc + c > rank:
                below, lo, hi = acc, mn, mx
                break
            acc += c


def global_rank(df: DataFrame, order: Sequence[Column], rank_col: str = "rank",
                partitions: int | None = None) -> DataFrame:
    """Number rows 1..n in the total ``order`` (which must be unique).

    Rows are range-partitioned on the order, so each task holds one slice;
    per-slice counts give each slice its offset. The partition assignment
    is materialised so both uses see the same slices.
    """
    spark = df.sparkSession
    p = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sliced = materialise(df.repartitionByRange(p, *order)
                         .withColumn("_slice", F.spark_partition_id()))
    local = sliced.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_slice").orderBy(*order)))
    sizes = sliced.groupBy("_slice").agg(F.count("*").alias("_size"))
    # one row per slice: bounded by the partition count
    offsets = sizes.withColumn(
        "_offset",
        F.sum("_size").over(Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)))
    return (local.join(F.broadcast(offsets.select("_slice", "_offset")), "_slice")
            .withColumn(rank_col, (F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_local")).cast("long"))
            .drop("_slice", "_local", "_offset"))


def rank_within(df: DataFrame, key: str, order: Sequence[Column], rank_col: str = "rank"
                ) -> DataFrame:
    """Number each key's rows 1..n in ``order`` without putting a key in one task.

    Rows are numbered globally by (key, order) with :func:`global_rank`,
    which range-partitions, so a key holding a third of all rows is split
    across many slices; a key's rank is its global number minus the key's
    first global number, found by a grouped min that combines map-side.
    """
    numbered = global_rank(df, [F.col(key)] + list(order), "_g")
    first = numbered.groupBy(key).agg(F.min("_g").alias("_first"))
    return (numbered.join(first, key)
            .withColumn(rank_col, (F.col("_g") - F.col("_first") + 1).cast("int"))
            .drop("_g", "_first"))
