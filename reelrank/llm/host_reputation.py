"""Filter URLs by rules and by the reputation of their hosts.

The share of bad pages on a host is estimated by empirical Bayes. Few pages
say little about a host, so its figure is drawn to that of its registered
domain, which is drawn to that of its suffix, and that to the overall share.
How strongly follows from how much hosts of one domain differ in the data.
A host is blocked when even the lower bound of its share is too high.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.functions.scalars import attach_scalars
from reelrank.session import cut_lineage

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
ALLOW, BLOCK = "allow", "block"
#: Suffixes of several labels under which owners register their domains; pass a fuller list where it matters.
SUFFIXES = tuple(f"{kind}.{country}" for country, kinds in {
    "uk": "co org me ltd plc net sch ac gov nhs police", "au": "com net org edu gov asn id",
    "nz": "co net org ac govt geek school", "za": "co net org ac gov web", "jp": "co ne or ac go ad ed gr lg",
    "kr": "co ne or ac go re pe", "in": "co net org ac gov edu firm gen ind res", "il": "co org net ac gov muni",
    "id": "co or ac go web sch my", "th": "co or ac go in net", "br": "com net org gov edu blog art",
    "ar": "com net org gob edu", "mx": "com net org gob edu", "co": "com net org gov edu", "pe": "com net org gob edu",
    "tr": "com net org gov edu gen web", "cn": "com net org gov edu ac", "tw": "com net org gov edu idv",
    "hk": "com net org gov edu idv", "sg": "com net org gov edu per", "my": "com net org gov edu name",
    "ph": "com net org gov edu", "vn": "com net org gov edu", "ua": "com net org gov edu in",
    "pl": "com net org gov edu", "eg": "com net org gov edu", "sa": "com net org gov edu",
    "pk": "com net org gov edu", "ng": "com net org gov edu", "ke": "co or ac go ne"}.items() for kind in kinds.split())


class Rule(NamedTuple):
    """A verdict for a host, its subdomains and all paths that start with ``path``."""

    verdict: str
    host: str
    path: str


def host_of(url: Column) -> Column:
    """The host: after the first ``://`` up to ``/``, ``?`` or ``#``, A-Z lower-cased; else empty."""
    host = F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``; empty without a host part."""
    return F.coalesce(F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substr(url, at + 3))


def longest_rule(rules: Sequence[Rule], host: Column, path: Column) -> Column:
    """The longest rule (name, verdict) that fits, null if none does.

    The rules become part of the plan: meant for the hundreds of rules that
    people write, not for block lists of millions of hosts.
    """
    fitting = None
    for rule in sorted(rules, key=lambda r: (-len(r.host + r.path), r)):
        fits = ((host == rule.host) | F.endswith(host, F.lit("." + rule.host))) & F.startswith(
            path, F.lit(rule.path))
        value = F.struct(F.lit(rule.host + rule.path).alias("name"), F.lit(rule.verdict).alias("verdict"))
        fitting = F.when(fits, value) if fitting is None else fitting.when(fits, value)
    return fitting if fitting is not None else F.lit(None).cast("struct<name:string,verdict:string>")


def _pull(level: DataFrame) -> DataFrame:
    """Pages that the parent's share counts for, by the method of moments (one row per child).

    ``level`` has n, bad and the parent's share. Children that differ no more
    than chance allows are drawn in fully; the result is kept between 1 and
    10,000 pages.
    """
    p = F.col("prior")
    chance = p * (1 - p)
    between = F.sum(F.col("n") * F.pow(F.col("bad") / F.col("n") - p, 2)) - F.sum(chance)
    room = F.sum(chance * (F.col("n") - 1))
    alike = F.greatest(F.lit(1e-4), F.least(F.lit(0.5), F.coalesce(between / F.nullif(room, F.lit(0.0)), F.lit(0.0))))
    return level.where("n > 0").agg(((1 - alike) / alike).alias("pull"))


def last_labels(host: Column, suffixes: Sequence[str], more: int = 0) -> Column:
    """The longest of ``suffixes`` that a host ends in, else its last label, with ``more`` labels before it."""
    by_length: dict[int, list[str]] = {}
    for suffix in suffixes:
        by_length.setdefault(suffix.count(".") + 1, []).append(suffix)
    fitting = [F.when(F.substring_index(host, ".", -n).isin(by_length[n]), F.substring_index(host, ".", -n - more))
               for n in sorted(by_length, reverse=True)]
    return F.coalesce(*fitting, F.substring_index(host, ".", -1 - more))


def reputations(hosts: DataFrame, sure: float, suffixes: Sequence[str] = SUFFIXES) -> DataFrame:
    """(host, bad_share, at_least) from hosts with counts ``n`` and ``bad`` of labelled pages.

    ``at_least`` lies ``sure`` posterior standard deviations below the share.
    """
    placed = hosts.select("host", "n", "bad", last_labels(F.col("host"), suffixes).alias("suffix"),
                          last_labels(F.col("host"), suffixes, 1).alias("domain"))
    overall = hosts.agg(((F.sum("bad") + 1) / (F.sum("n") + 2)).alias("prior"))
    suffixes = placed.groupBy("suffix").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    suffixes = _shrunk(attach_scalars(suffixes, overall), ["suffix"])
    domains = placed.groupBy("suffix", "domain").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    domains = _shrunk(domains.join(suffixes.select("suffix", F.col("share").alias("prior")), "suffix"),
                      ["domain"])
    found = _shrunk(placed.join(domains.select("domain", F.col("share").alias("prior")), "domain"), ["host"])
    deviation = F.sqrt(F.col("share") * (1 - F.col("share")) / (F.col("weight") + 1))
    return found.select("host", F.col("share").alias("bad_share"),
                        F.greatest(F.lit(0.0), F.col("share") - sure * deviation).alias("at_least"))


def _shrunk(level: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Posterior share and weight of each child of a level, with the prior of its parent."""
    weight = F.col("n") + F.coalesce("pull", F.lit(1.0))
    return (attach_scalars(level, _pull(level))
            .select(*keys, ((F.col("bad") + F.coalesce("pull", F.lit(1.0)) * F.col("prior")) / weight).alias("share"),
                    weight.alias("weight")))


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules: Sequence[Rule] = (),
               worst_share: float = 0.5, sure: float = 2.0, suffixes: Sequence[str] = SUFFIXES) -> DataFrame:
    """One row per page: page_id, host, path, rule, verdict, bad_share and at_least.

    ``outcomes`` says of some pages whether they were bad (page_id, bad 0 or
    1); unlabelled pages and null outcomes do not count. The longest fitting
    rule decides; where none fits, a page is blocked if the lower bound of
    its host's bad share exceeds ``worst_share``. Hosts share evidence within
    their registered domain, one label before the longest of ``suffixes`` (in
    lower case) that fits, or before the last label. Urls that are null or lack
    ``://`` share the empty host and path. Repeated pages each get a row, and
    repeated outcomes count as one, bad if any is. Other columns are ignored.
    """
    seen = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    labelled = outcomes.groupBy("page_id").agg(F.max("bad").alias("bad")).where("bad is not null")
    # several levels read the counts: keep them instead of scanning the pages for each
    counts = cut_lineage(seen.select("page_id", "host").join(labelled, "page_id", "left").groupBy("host")
                         .agg(F.count("bad").alias("n"), F.coalesce(F.sum("bad"), F.lit(0)).alias("bad")))
    rule = longest_rule(rules, F.col("host"), F.col("path"))
    earned = F.when(F.col("at_least") > worst_share, BLOCK).otherwise(ALLOW)
    return (seen.join(reputations(counts, sure, suffixes), "host").withColumn("fit", rule)
            .select("page_id", "host", "path", F.col("fit.name").alias("rule"),
                    F.coalesce("fit.verdict", earned).alias("verdict"), "bad_share", "at_least"))
