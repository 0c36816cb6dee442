"""Bring rows that share a key together in groups of bounded size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GROUP = ("band", "cell", "tile_a", "tile_b")


def pair_groups(rows: DataFrame, spread: Sequence[str], cells: int, limit: int) -> DataFrame:
    """Add the columns ``GROUP`` and ``tile`` so that any two rows with equal (band, key) meet.

    Many small keys share a cell, so a group is worth a Python call. A key
    with more than ``limit`` rows is cut into tiles by a hash of ``spread``
    and every pair of tiles becomes a group of its own: two rows from
    different tiles meet in exactly one group, two rows of one tile in the
    group where ``tile_a = tile_b`` (and again in others, where ``tile``
    tells which side a row is on). No group therefore grows with a hot key.
    """
    hot = (rows.groupBy("band", "key").count().where(F.col("count") > limit)
           .select("band", "key", F.ceil(F.col("count") / limit).cast("int").alias("tiles")))
    tile = F.pmod(F.xxhash64(*spread), F.coalesce("tiles", F.lit(1))).cast("int")
    partners = F.sequence(F.lit(0), F.coalesce("tiles", F.lit(1)) - 1)
    return (rows.join(hot, ["band", "key"], "left")
            .withColumn("tile", tile)
            .withColumn("partner", F.explode(partners))
            .withColumn("cell", F.when(F.col("tiles").isNull(), F.pmod("key", F.lit(cells)))
                        .otherwise(-1 - F.col("key")))
            .withColumn("tile_a", F.least("tile", "partner"))
            .withColumn("tile_b", F.greatest("tile", "partner"))
            .drop("tiles", "partner"))
