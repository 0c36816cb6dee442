"""Profiling tables: the numbers behind the exploratory charts of the pipeline.

Every job here is one or two aggregations. Quantiles run on (value,
frequency) tables so that a group's work is bounded by its distinct
values; scalars such as a histogram's range are one-row aggregates
cross-joined (broadcast) back, never loops on the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelrank.functions.quantiles import sorted_quantiles
from reelrank.functions.scalars import attach_scalars
from reelrank.functions.text import is_blank


def null_profile(df: DataFrame, skip: Sequence[str] = ("tmdb_id",)) -> DataFrame:
    """Per column: null count, blank-string count (strings only) and row count.

    One pass: a single aggregate of ``count_if`` terms, then ``stack`` turns
    the one wide row into one row per column.
    """
    cols = [f for f in df.schema.fields if f.name not in skip]
    aggs = [F.count("*").alias("_rows")]
    for i, f in enumerate(cols):
        aggs.append(F.count_if(F.col(f.name).isNull()).alias(f"_n{i}"))
        if isinstance(f.dataType, T.StringType):
            aggs.append(F.count_if(is_blank(F.col(f.name))).alias(f"_b{i}"))
        else:
            aggs.append(F.lit(0).cast("long").alias(f"_b{i}"))
    wide = df.agg(*aggs)
    pairs = ", ".join(f"'{f.name}', _n{i}, _b{i}" for i, f in enumerate(cols))
    return wide.select(F.expr(f"stack({len(cols)}, {pairs}) as (column_name, nulls, blanks)"),
                       F.col("_rows").alias("rows")).select(
        "column_name", F.col("nulls").cast("long"), F.col("blanks").cast("long"),
        F.col("rows").cast("long"))


def describe_measures(details: DataFrame,
                      measures: Sequence[str] = ("budget", "revenue", "runtime", "popularity"),
                      zero_as_null: bool = True,
                      zero_cols: Sequence[str] = ("budget", "revenue", "runtime")) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max per measure.

    A measure without values has n = 0 and nulls. Quartiles are exact and
    linearly interpolated; a measure's values are sorted over many tasks.
    """
    cols = []
    for m in measures:
        c = F.col(m).cast("double")
        if zero_as_null and m in zero_cols:
            c = F.nullif(c, F.lit(0.0))
        cols.append(c.alias(m))
    long = (details.select(*cols).unpivot([], list(measures), "measure", "x")
            .where(F.col("x").isNotNull()))
    moments = long.groupBy("measure").agg(
        F.count("*").alias("n"), F.avg("x").alias("mean"), F.stddev_samp("x").alias("sd"),
        F.min("x").alias("min"), F.max("x").alias("max"))
    quart = sorted_quantiles(long, "measure", "x", (0.25, 0.5, 0.75))
    named = details.sparkSession.createDataFrame([(m,) for m in measures], "measure string")
    return named.join(moments.join(quart, "measure"), "measure", "left").select(
        "measure", F.coalesce("n", F.lit(0)).cast("long").alias("n"), "mean", "sd", "min",
        F.col("q0").alias("q25"), F.col("q1").alias("q50"), F.col("q2").alias("q75"),
        "max")


def bin_of(x: Column, lo: Column, hi: Column, bins: int) -> Column:
    """0-based equal-width bin of x in [lo, hi]; the last bin is closed; null outside.

    A zero-width range puts every value in bin 0.
    """
    w = (hi - lo) / F.lit(float(bins))
    b = F.when(w > 0, F.floor((x - lo) / w)).otherwise(F.lit(0))
    b = F.least(b, F.lit(bins - 1))
    return F.when((x >= lo) & (x <= hi), b.cast("int"))


def histogram(df: DataFrame, value: str, bins: int = 50, lo: float | None = None,
              hi: float | None = None, by: str | None = None) -> DataFrame:
    """Equal-width histogram of ``value`` per series ``by`` (or one series).

    The default range is the column's minimum and maximum, from a one-row
    aggregate joined back as a broadcast scalar.
    """
    base = df.select(F.col(value).cast("double").alias("x"),
                     (F.col(by) if by else F.lit("all")).alias("series"))
    if lo is None or hi is None:
        rng = base.agg(F.min("x").alias("_lo"), F.max("x").alias("_hi"))
        if lo is not None:
            rng = rng.withColumn("_lo", F.lit(float(lo)))
        if hi is not None:
            rng = rng.withColumn("_hi", F.lit(float(hi)))
    else:
        rng = df.sparkSession.range(1).select(F.lit(float(lo)).alias("_lo"),
                                              F.lit(float(hi)).alias("_hi"))
    with_rng = attach_scalars(base, rng)
    binned = with_rng.select("series", "_lo", "_hi",
                             bin_of(F.col("x"), F.col("_lo"), F.col("_hi"), bins).alias("bin"))
    counts = (binned.where(F.col("bin").isNotNull())
              .groupBy("series", "bin", "_lo", "_hi").agg(F.count("*").alias("count")))
    totals = binned.groupBy("series").agg(F.count("*").alias("_total"))
    w = (F.col("_hi") - F.col("_lo")) / F.lit(float(bins))
    return counts.join(totals, "series").select(
        "series", "bin",
        (F.col("_lo") + F.col("bin") * w).alias("lo"),
        (F.col("_lo") + (F.col("bin") + 1) * w).alias("hi"),
        F.col("count").cast("long"),
        (F.col("count") / F.col("_total")).alias("share"))


def rating_histogram(clean: DataFrame, sampled_users: DataFrame, bins: int = 50,
                     lo: float | None = None, hi: float | None = None) -> DataFrame:
    """Ratings histogram of all users beside that of a user sample.

    Both series share one range: the minimum and maximum over all ratings
    unless given.
    """
    all_rows = clean.select("rating", F.lit("all").alias("series"))
    sample_rows = (clean.join(sampled_users.select("user_id"), "user_id", "left_semi")
                   .select("rating", F.lit("sample").alias("series")))
    # the sample is a subset, so the range over both series is the range over all rows
    return histogram(all_rows.unionByName(sample_rows), "rating", bins, lo, hi, "series")


def runtime_box_stats(items: DataFrame) -> DataFrame:
    """Box-plot figures of runtime per main genre (first listed, 'none' if empty)."""
    rows = items.where(F.col("runtime").isNotNull()).select(
        F.coalesce(F.get(F.col("genres"), 0), F.lit("none")).alias("grp"),
        F.col("runtime").cast("double").alias("x"))
    freq = rows.groupBy("grp", "x").agg(F.count("*").alias("f"))
    stats = freq.groupBy("grp").agg(
        F.sum("f").alias("n"),
        F.expr("percentile(x, array(0.25, 0.5, 0.75), f)").alias("q"))
    stats = stats.select("grp", "n", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"),
                         F.col("q")[2].alias("q3"))
    iqr = F.col("q3") - F.col("q1")
    fence_lo = F.col("q1") - 1.5 * iqr
    fence_hi = F.col("q3") + 1.5 * iqr
    # one row per main genre: bounded by the genre vocabulary
    joined = freq.join(F.broadcast(stats), "grp")
    return joined.groupBy("grp", "n", "q1", "median", "q3").agg(
        F.min(F.when(F.col("x") >= fence_lo, F.col("x"))).alias("whisker_lo"),
        F.max(F.when(F.col("x") <= fence_hi, F.col("x"))).alias("whisker_hi"),
        F.sum(F.when((F.col("x") < fence_lo) | (F.col("x") > fence_hi), F.col("f"))
              .otherwise(0)).alias("outliers")).select(
        "grp", F.col("n").cast("long"), "q1", "median", "q3", "whisker_lo", "whisker_hi",
        F.col("outliers").cast("long"))


def budget_revenue_grid(details: DataFrame, bins: int = 20) -> DataFrame:
    """Counts of films on an equal-width budget x revenue grid (each axis its own range)."""
    rows = details.where((F.col("budget").isNotNull()) & (F.col("revenue").isNotNull())
                         & (F.col("budget") != 0) & (F.col("revenue") != 0)) \
        .select(F.col("budget").cast("double").alias("b"), F.col("revenue").cast("double").alias("r"))
    rng = rows.agg(F.min("b").alias("blo"), F.max("b").alias("bhi"),
                   F.min("r").alias("rlo"), F.max("r").alias("rhi"))
    cells = attach_scalars(rows, rng).select(
        bin_of(F.col("b"), F.col("blo"), F.col("bhi"), bins).alias("budget_bin"),
        bin_of(F.col("r"), F.col("rlo"), F.col("rhi"), bins).alias("revenue_bin"))
    return cells.groupBy("budget_bin", "revenue_bin").agg(F.count("*").alias("count"))


def rating_density_curve(clean: DataFrame, points: int = 200) -> DataFrame:
    """Gaussian kernel density of per-user rating counts on ``points`` grid points.

    Bandwidth by Scott's rule, h = s n^(-1/5). The grid and bandwidth come
    from a one-row aggregate. Each task then adds up the kernels of its
    own (count, users) frequency rows on the whole grid with NumPy and
    emits ``points`` partial sums, which a grouped sum combines.
    """
    per_user = clean.groupBy("user_id").agg(F.count("*").cast("double").alias("x"))
    freq = per_user.groupBy("x").agg(F.count("*").alias("f"))
    stats = per_user.agg(F.count("*").alias("n"), F.stddev_samp("x").alias("s"),
                         F.min("x").alias("mn"), F.max("x").alias("mx"))
    withs = attach_scalars(freq, stats)
    inv_sqrt_2pi = 1.0 / math.sqrt(2 * math.pi)

    def partial(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            n, s, mn, mx = (float(pdf[c].iloc[0]) if pdf[c].iloc[0] is not None else float("nan")
                            for c in ("n", "s", "mn", "mx"))
            grid = np.linspace(mn, mx, points)
            h = s * n ** -0.2
            x = pdf["x"].to_numpy(float)
            f = pdf["f"].to_numpy(float)
            if not (h > 0):
                dens = np.full(points, np.nan)
            else:
                u = (grid[:, None] - x[None, :]) / h
                dens = (np.exp(-0.5 * u * u) * f[None, :]).sum(1) * inv_sqrt_2pi / (n * h)
            yield pd.DataFrame({"g": np.arange(points, dtype=np.int32), "x": grid, "d": dens})

    parts = withs.mapInPandas(partial, "g int, x double, d double")
    return parts.groupBy("g").agg(F.first("x").alias("x"), F.sum("d").alias("density"))


def count_chain(df: DataFrame, steps: Sequence[tuple[str, Column]], chain: str,
                weight: Column | None = None) -> DataFrame:
    """Rows remaining after each cumulative step, in one aggregate.

    ``weight`` counts each input row that many times (for pre-aggregated
    rows); the result has (chain, step, name, removed, remaining).
    """
    w = weight if weight is not None else F.lit(1)
    aggs = [F.sum(w).alias("_s0")]
    acc = F.lit(True)
    for i, (_, test) in enumerate(steps, start=1):
        acc = acc & F.coalesce(test, F.lit(False))
        aggs.append(F.sum(F.when(acc, w).otherwise(0)).alias(f"_s{i}"))
    wide = df.agg(*aggs)
    parts = ", ".join(f"{i}, '{name}', _s{i - 1}, _s{i}"
                      for i, (name, _) in enumerate(steps, start=1))
    return wide.select(F.expr(f"stack({len(steps)}, {parts}) as (step, name, before, after)")) \
        .select(F.lit(chain).alias("chain"), F.col("step").cast("int"), "name",
                (F.col("before") - F.col("after")).cast("long").alias("removed"),
                F.coalesce(F.col("after"), F.lit(0)).cast("long").alias("remaining"))
