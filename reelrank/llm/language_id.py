"""Language of a text by error-correcting output codes.

Every language has a codeword of +1 and -1. For each code position one
binary n-gram classifier tells the languages with +1 from those with -1.
A text gets the language whose codeword loses least against the classifier
outputs, each weighted by how well that classifier did on that language.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.functions.hashing import unit_uniform
from reelrank.llm.hashed_ngrams import class_frequencies, mean_weight

UNDETERMINED = "und"
EXHAUSTIVE_UP_TO = 6
TUNING_DOCS = 4000
SHARPNESS = 8.0
_LETTER = regex.compile(r"\p{L}")


def codewords(classes: int, seed: int = 5) -> np.ndarray:
    """A +1/-1 codeword per class (classes x positions), far apart and without constant columns.

    Few classes get every possible split; more get the best of 50 random
    codes of ten positions per doubling of the classes.
    """
    if classes < 2:
        return np.ones((classes, 1))
    if classes <= EXHAUSTIVE_UP_TO:
        rest = list(itertools.product((1.0, -1.0), repeat=classes - 1))[1:]
        return np.array([(1.0, *r) for r in rest]).T
    rng, length = np.random.default_rng(seed), int(np.ceil(10 * np.log2(classes)))
    best, reach = None, -1.0
    for _ in range(50):
        code = rng.choice([-1.0, 1.0], size=(classes, length))
        code = code[:, np.abs(code.sum(axis=0)) < classes]
        far = length - np.max(code @ code.T - np.eye(classes) * 4 * length)
        if far > reach:
            best, reach = code, far
    return best


def folded(text: str) -> bytes:
    return text.lower().encode("utf-8", "surrogatepass")


class LanguageModel:
    """Codewords, the weights of the binary classifiers and the weights of their losses."""

    def __init__(self, languages: list[str], frequencies: np.ndarray):
        self.languages = languages
        self.code = codewords(len(languages))
        plus = np.maximum(self.code, 0).T
        minus = np.maximum(-self.code, 0).T
        self.weights = np.log(_mix(plus, frequencies) / _mix(minus, frequencies)).T.astype(np.float32, order="C")
        self.trust = np.full(self.code.shape, 1.0 / self.code.shape[1])

    def trust_by(self, right: np.ndarray) -> None:
        """Weight each loss by the share of a language's texts that the classifier got right."""
        over = np.maximum(right - 0.5, 0.01)
        self.trust = over / over.sum(axis=1, keepdims=True)

    def margins(self, text: str) -> np.ndarray:
        return mean_weight(folded(text), self.weights)

    def decode(self, text: str | None) -> tuple[str, float, bool]:
        """(language, score, ambiguous); ties go to the first language in code-point order."""
        if not self.languages or not text or not _LETTER.search(text):
            return UNDETERMINED, 0.0, False
        losses = (self.trust * np.logaddexp(0, -SHARPNESS * self.code * self.margins(text))).sum(axis=1)
        odds = np.exp(losses.min() - losses)
        share = np.sort(odds / odds.sum())
        return (self.languages[int(np.argmin(losses))], float(share[-1]),
                len(share) > 1 and bool(share[-1] - share[-2] < 0.05))


def _mix(members: np.ndarray, frequencies: np.ndarray) -> np.ndarray:
    """Mean frequencies of each row's member classes; even if it has none."""
    count = members.sum(axis=1, keepdims=True)
    even = np.full(frequencies.shape[1], 1.0 / frequencies.shape[1])
    return np.where(count > 0, members @ frequencies / np.maximum(count, 1), even)


def train(labelled: DataFrame, tuning_docs: int = TUNING_DOCS) -> LanguageModel:
    """Learn from the texts (``text``) with a non-null ``lang``.

    N-grams are counted over all of them. The trust in each classifier comes
    from about ``tuning_docs`` texts drawn by a hash of the text.
    """
    labelled = labelled.select("text", "lang").where("text is not null and lang is not null")
    sizes = labelled.groupBy("lang").count().collect()  # one row per language
    languages = sorted(r["lang"] for r in sizes)
    if not languages:
        return LanguageModel([], np.zeros((0, 1)))
    shares = [f"is_{k}" for k in range(len(languages))]
    marked = labelled.select("text", *[(F.col("lang") == name).cast("int").alias(share)
                                       for name, share in zip(languages, shares)])
    model = LanguageModel(languages, class_frequencies(marked, shares, folded))

    def check(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            right = np.zeros(model.code.shape)
            seen = np.zeros(len(languages), dtype=int)
            for text, lang in zip(batch["text"], batch["lang"]):
                k = languages.index(lang)
                right[k] += model.margins(text) * model.code[k] > 0
                seen[k] += 1
            yield pd.DataFrame({"k": range(len(seen)), "seen": seen, "right": list(right)})

    drawn = labelled.where(unit_uniform(3, "text") < min(1.0, tuning_docs / sum(r["count"] for r in sizes)))
    tallies = drawn.mapInPandas(check, "k int, seen long, right array<double>").toPandas()
    right, seen = np.ones(model.code.shape), np.ones((len(languages), 1))
    for k, n, hits in tallies.itertuples(index=False):
        right[k] += hits
        seen[k] += n
    model.trust_by(right / seen)
    return model


def identify_languages(docs: DataFrame, learn_from: Column) -> DataFrame:
    """One row per document: doc_id, lang_pred, score and ambiguous.

    Learns from the rows where ``learn_from`` holds and ``lang`` is not null;
    a prediction sees only the text. Null texts and texts without a letter
    get ``und`` with score 0, as does everything if there is nothing to
    learn from. ``score`` is the winner's share of the decoding odds (0 to
    1), ``ambiguous`` marks texts whose two nearest codewords are about as
    close. Repeated rows each get a row; other columns are ignored.
    """
    model = train(docs.where(learn_from))

    @F.pandas_udf("lang_pred string, score double, ambiguous boolean")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.decode(t) for t in texts],
                            columns=["lang_pred", "score", "ambiguous"])

    return docs.select("doc_id", predict("text").alias("p")).select("doc_id", "p.*")
