"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.session import cut_lineage


def _nearest(links: DataFrame) -> DataFrame:
    """Each node's smallest neighbour; the grouped min combines before the shuffle."""
    return links.groupBy("src").agg(F.min("dst").alias("low"))


def _large_star(links: DataFrame) -> DataFrame:
    """Hang every larger neighbour of a node on the smallest node around it."""
    both = links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    return (both.join(_nearest(both), "src").where(F.col("dst") > F.col("src"))
            .select(F.col("dst").alias("src"), F.least("src", "low").alias("dst")))


def _small_star(links: DataFrame) -> DataFrame:
    """Hang a node and its smaller neighbours on the smallest of them."""
    low = _nearest(links)
    others = links.join(low, "src").where(F.col("dst") != F.col("low"))
    return (others.select(F.col("dst").alias("src"), F.col("low").alias("dst"))
            .unionByName(low.select("src", F.col("low").alias("dst"))))


def component_of_links(links: DataFrame) -> DataFrame:
    """(id, component) for every node of ``links`` (src, dst): the smallest id it can reach.

    Alternates the large-star and small-star steps until the links no longer
    change. Each round at least halves the distance to the smallest node, so
    a chain of n nodes takes about log n rounds. Rounds are checkpointed: a
    lost executor repeats one round at most. Links with a null end and links
    of a node to itself are ignored; nodes without links have no row.
    """
    links = cut_lineage(links.where("src != dst")
                        .select(F.greatest("src", "dst").alias("src"),
                                F.least("src", "dst").alias("dst")).distinct())
    mark = None
    while True:
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("src", "dst"))).first()
        if now == mark or not now[0]:
            break
        mark = now
        links = cut_lineage(_small_star(_large_star(links)).distinct())
    roots = links.select(F.col("dst").alias("id"), F.col("dst").alias("component")).distinct()
    return links.select(F.col("src").alias("id"), F.col("dst").alias("component")).unionByName(roots)
