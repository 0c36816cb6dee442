"""Text quality from heuristics that disagree.

Several rules of thumb each call a text good or bad, or abstain. How often
each is right is estimated from their agreements alone, by expectation
maximisation over the vote patterns. The posterior labels then train a
linear scorer on hashed n-grams, which also judges texts on which the rules
are silent.
"""

from __future__ import annotations

import operator
import re

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.hashed_ngrams import class_frequencies, mean_weight
from reelrank.session import cut_lineage

GOOD, BAD, SILENT = "+", "-", "0"
SCORE_STEPS = 200
_WITHOUT_LETTERS = re.compile(rb"(?<!\S)[^A-Za-z\x80-\xff\s]+(?!\S)")
_PLAIN_MARKS = b" \t\n\r\x0b\x0c.,;:'\"()?!+=@_/-"
_IS_SYMBOL = np.array([c < 128 and not chr(c).isalnum() and c not in _PLAIN_MARKS for c in range(256)])
_CAPITALS, _SMALL, _LEADING = slice(65, 91), slice(97, 123), slice(192, 256)

#: Each rule: the share it looks at, then good up to the first bound and bad from the second.
RULES = {
    "symbols_per_word": (0.05, 0.3),
    "capitals_per_letter": (0.2, 0.6),
    "loud_marks_per_word": (0.1, 0.4),
    "repeated_lines": (0.2, 0.5),
    "repeated_words": (0.05, 0.2),
    "words_without_letters": (0.25, 0.5),
    "words_per_sentence": (60.0, 200.0),
}


def measures(text: str) -> list[float]:
    """The figures that ``RULES`` judge, in their order.

    Characters are counted as UTF-8 bytes, which is many times faster than
    by character class; all characters beyond ASCII count as small letters.
    """
    data = _raw(text)
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    counts, n = np.bincount(np.frombuffer(data, dtype=np.uint8), minlength=256), max(1, len(words))
    capitals = counts[_CAPITALS].sum()
    loud = counts[ord("!")] + counts[ord("?")]
    return [counts[_IS_SYMBOL].sum() / n,
            capitals / max(1, capitals + counts[_SMALL].sum() + counts[_LEADING].sum()),
            loud / n,
            1 - len(set(lines)) / max(1, len(lines)),
            sum(map(operator.eq, words, words[1:])) / n,
            len(_WITHOUT_LETTERS.findall(data)) / n,
            len(words) / max(1, loud + counts[ord(".")])]


def votes(text: str | None) -> str:
    """One sign per rule; a text without a word gets only bad votes."""
    if not text or not text.strip():
        return BAD * len(RULES)
    return "".join(GOOD if m <= good else BAD if m >= bad else SILENT
                   for m, (good, bad) in zip(measures(text), RULES.values()))


def posteriors(patterns: dict[str, int], slips: float = 0.005, rounds: int = 200) -> dict[str, float]:
    """Probability that a text with each vote pattern is good.

    Expectation maximisation with a rate of good, bad and silent votes per
    rule and class. It starts from texts with a bad vote being bad, which
    also settles which class is which. A rule may call at most ``slips`` of
    the good texts bad, or one kind of bad text could pass for the whole
    class and the other kinds for good. The number of patterns depends only on
    the number of rules.
    """
    if not patterns:
        return {}
    keys = sorted(patterns)
    n = np.array([patterns[k] for k in keys], dtype=float)
    cast = np.array([[[v == s for s in (GOOD, BAD, SILENT)] for v in k] for k in keys], dtype=float)
    good = np.array([0.1 if BAD in k else 0.9 for k in keys])
    for _ in range(rounds):
        logs = []
        for share, most in ((good, slips), (1 - good, 1.0)):
            mass = share * n
            rates = np.einsum("p,prs->rs", mass, cast) + 0.5
            rates /= rates.sum(axis=1, keepdims=True)
            rates[:, 1] = np.minimum(rates[:, 1], most)
            logs.append(np.log(mass.sum() + 0.5) + np.einsum("prs,rs->p", cast, np.log(rates)))
        new = 1 / (1 + np.exp(np.clip(logs[1] - logs[0], -500, 500)))
        settled = np.abs(new - good).max() < 1e-9
        good = new
        if settled:
            break
    return dict(zip(keys, good.tolist()))


def _raw(text: str) -> bytes:
    return text.encode("utf-8", "surrogatepass")


def judge_quality(docs: DataFrame, doubt: float = 0.05) -> DataFrame:
    """One row per document: doc_id, votes, posterior, score and kept.

    ``votes`` has one sign per rule (+ good, - bad, 0 silent), ``posterior``
    is the probability of a good text given the votes, ``score`` the linear
    scorer's mean log odds. Where the votes leave more than ``doubt`` either
    way, the scorer decides: a text is kept when its score reaches the cut at
    which scorer and posteriors agree best over the whole corpus.
    Null and empty texts have score 0 and are not kept. Repeated rows each
    get a row; other columns are ignored.
    """
    @F.pandas_udf("string")
    def vote(texts: pd.Series) -> pd.Series:
        return texts.map(votes, na_action=None)

    voted = docs.select("doc_id", "text", vote("text").alias("votes"))
    patterns = {r["votes"]: r["count"] for r in voted.groupBy("votes").count().collect()}
    good = posteriors(patterns)
    named = [F.lit(x) for pair in good.items() for x in pair]
    posterior = F.create_map(*named)[F.col("votes")] if named else F.lit(None).cast("double")
    labelled = voted.withColumn("posterior", posterior)
    table = class_frequencies(labelled.withColumn("rest", 1 - F.col("posterior")),
                              ["posterior", "rest"], _raw)
    weights = np.log(table[0] / table[1]).astype(np.float32)[:, None]

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([float(mean_weight(_raw(t or ""), weights)[0]) for t in texts], dtype=float)

    scored = cut_lineage(labelled.select("doc_id", "votes", "posterior", score("text").alias("score"),
                                         (F.length(F.trim("text")) > 0).alias("filled")))
    cut = best_cut(scored.where("filled"))
    good_enough = (F.when(F.col("posterior") > 1 - doubt, True).when(F.col("posterior") < doubt, False)
                   .otherwise(F.col("score") >= cut))
    return scored.select("doc_id", "votes", "posterior", "score",
                         (F.coalesce("filled", F.lit(False)) & good_enough).alias("kept"))


def best_cut(scored: DataFrame) -> float:
    """The score from which texts count as good, by least expected error over all rows."""
    low, high = scored.agg(F.min("score"), F.max("score")).first()
    if low is None or low == high:
        return low or 0.0
    width = (high - low) / SCORE_STEPS
    steps = (scored.groupBy(F.floor((F.col("score") - low) / width).alias("step"))
             .agg(F.sum("posterior").alias("good"), F.count("*").alias("n")).toPandas())
    steps = steps.set_index("step").reindex(range(SCORE_STEPS + 1), fill_value=0)
    good = steps["good"].to_numpy(dtype=float)
    bad = steps["n"].to_numpy(dtype=float) - good
    lost = np.concatenate(([0], np.cumsum(good)))
    passed = np.concatenate((np.cumsum(bad[::-1])[::-1], [0]))
    return low + width * int(np.argmin(lost + passed))
