"""Small documents for the corpus operators."""

from __future__ import annotations

import pytest

DOC_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Build ``documents`` from texts, or from (doc_id, text, lang, source)."""

    def build(rows, start=0):
        full = [(r if isinstance(r, tuple) else (i, r, "en", "web")) for i, r in enumerate(rows, start)]
        return spark.createDataFrame([(*r, len(r[1] or "")) for r in full], DOC_SCHEMA)

    return build


@pytest.fixture(scope="session")
def words():
    """Invented words, made up for the tests."""
    import random
    rng = random.Random(4)
    return ["".join(rng.choice("abcdefghiklmnoprstuvw") for _ in range(rng.randint(2, 9))) for _ in range(900)]
