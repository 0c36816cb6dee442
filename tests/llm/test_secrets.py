"""The secret scan against plain expressions over whole texts. All credentials are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
import zlib

from reelrank.llm.secrets import BASE58, BASE62, find_secrets

ASSIGN = re.compile(r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")


def by_hand(text):
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    return [(("assign", "access", "hex")[kind], start, end) for start, kind, end in sorted(found)]


def spans(docs):
    return {r.doc_id: [tuple(s) for s in r.spans] for r in find_secrets(docs).collect()}


def test_plain_rules_equal_expressions_over_the_whole_text(spark, make_docs):
    rng = random.Random(3)
    bits = ["password", "PassWd", "secret", "ſecret", "toKen", "toKen", "api_key", "APIKEY", "=", ": ", " = ", '"', "'",
            "abcdefgh", "x1/+_.=-", "AKIA", "AKIA0123456789AB", "akia", "0a" * 16, "0123456789abcdef", "F", "é", "İ",
            " ", "\n", "ab12", "deadbeef" * 4]
    texts = ["".join(rng.choices(bits, k=rng.randint(1, 14))) for _ in range(3000)]
    texts += [None, "", "İ" * 40 + " token=abcdefgh", "f" * 300_000 + "g token: " + "a" * 300_000]
    found = spans(make_docs(texts))
    assert found == {i: by_hand(t or "") for i, t in enumerate(texts)}
    assert sum(map(len, found.values())) > 500


def in_base(number, letters, width=0):
    out = ""
    while number or len(out) < width:
        number, digit = divmod(number, len(letters))
        out = letters[digit] + out
    return out


def test_tokens_need_a_right_checksum(make_docs):
    body = "zQWBuTSOoRi4A9spHcVY5ncnsDkxkJ"
    good = body + in_base(zlib.crc32(body.encode()), BASE62, 6)
    key = b"\x80" + bytes(range(1, 33))
    wallet = in_base(int.from_bytes(key + hashlib.sha256(hashlib.sha256(key).digest()).digest()[:4], "big"), BASE58)
    texts = [f"use ghp_{good} here", f"use ghp_{good[:-1]}0 here", f"npm_{good}", f"npm_{good}x",
             f"key {wallet}.", f"key {wallet[:-1]}1.", f"key x{wallet}."]
    found = spans(make_docs(texts))
    assert good.endswith("0mLq17") and len(wallet) == 51
    assert found == {0: [("code_host", 4, 44)], 1: [], 2: [("registry", 0, 40)], 3: [],
                     4: [("wallet", 4, 55)], 5: [], 6: []}


def test_rows_that_repeat_and_empty_tables(make_docs, spark):
    docs = make_docs([(1, "token=abcdefgh", "en", "web")] * 2 + [(None, "token=abcdefgh", None, None)])
    assert [r.doc_id for r in find_secrets(docs.withColumn("spans", docs.lang)).orderBy("doc_id").collect()] == [None, 1, 1]
    assert find_secrets(docs.limit(0)).count() == 0
