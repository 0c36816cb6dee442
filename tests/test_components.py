"""Connected components and density clusters on long chains."""

from __future__ import annotations

from reelrank.functions.components import component_of_links


def test_chain_hub_and_repeated_links(spark):
    links = [(i, i + 1) for i in range(1000)] + [(5000, i) for i in range(4000, 4100)] + [(5000, 4000), (7, 7), (None, 1)]
    got = {r.id: r.component for r in component_of_links(
        spark.createDataFrame(links, "src long, dst long")).collect()}
    assert got == {**{i: 0 for i in range(1001)}, **{i: 4000 for i in [*range(4000, 4100), 5000]}}
