"""Find secrets in texts: one automaton looks for keywords, regular expressions only where it hits.

An Aho-Corasick automaton passes over a text once and names every place where
a rule could match. The rule's expression is tried there and nowhere else.
Tokens that carry a checksum of their own are reported only if it is right.
"""

from __future__ import annotations

import hashlib
import re
import string
import zlib
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import product

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HEX = "0123456789abcdef"
BASE58 = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"
BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


@dataclass(frozen=True)
class Rule:
    """What a kind of secret looks like.

    Every match of ``pattern`` begins with one of ``keywords``, in either case
    of letters; no keyword lies within another. Matches that ``accepts``
    refuses are not reported, but what they cover is not searched again.
    """

    kind: str
    keywords: tuple[str, ...]
    pattern: str
    accepts: Callable[[re.Match], bool]


def crc_matches(match: re.Match) -> bool:
    """Whether the last six characters are the CRC-32 of the thirty before them, in base 62."""
    body, digits, left = match[1], "", zlib.crc32(match[1][:-6].encode())
    for _ in range(6):
        left, digit = divmod(left, 62)
        digits = BASE62[digit] + digits
    return body[-6:] == digits


def base58_matches(match: re.Match) -> bool:
    """Whether the number written in base 58 ends with the checksum of its other bytes."""
    number = 0
    for letter in match[0]:
        number = number * 58 + BASE58.index(letter)
    data = number.to_bytes((number.bit_length() + 7) // 8, "big")
    return hashlib.sha256(hashlib.sha256(data[:-4]).digest()).digest()[:4] == data[-4:]


#: Credentials that only their looks give away.
PLAIN_RULES = (
    Rule("assign", ("password", "passwd", "secret", "token", "apikey", "api_key"),
         r"""(?i:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""",
         lambda m: len(m[2]) >= 8),
    Rule("access", ("akia",), r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 16),
    Rule("hex", tuple(map("".join, product(HEX, repeat=4))), r"[0-9a-f]+", lambda m: len(m[0]) >= 32),
)
#: Tokens of code hosts and package registries, and private keys of wallets, which hold a checksum.
CHECKED_RULES = (
    Rule("code_host", ("gho_", "ghp_", "ghr_", "ghs_", "ghu_"), r"gh[oprsu]_([0-9A-Za-z]{36})(?![0-9A-Za-z])",
         crc_matches),
    Rule("registry", ("npm_",), r"npm_([0-9A-Za-z]{36})(?![0-9A-Za-z])", crc_matches),
    Rule("wallet", ("xprv", "5h", "5j", "5k", "kw", "kx", "ky", "kz", "l1", "l2", "l3", "l4", "l5"),
         rf"(?<![0-9A-Za-z])(?:xprv[{BASE58}]{{107}}|5[HJK][{BASE58}]{{49}}|[KL][{BASE58}]{{51}})(?![0-9A-Za-z])",
         base58_matches),
)
RULES = PLAIN_RULES + CHECKED_RULES


class Scanner:
    """The automaton of all keywords and the compiled expressions of some rules."""

    def __init__(self, rules: Sequence[Rule]):
        self.rules = rules
        self.patterns = [re.compile(rule.pattern, re.ASCII) for rule in rules]
        uses: dict[str, list[tuple[int, int]]] = {}
        for number, rule in enumerate(rules):
            for word in rule.keywords:
                uses.setdefault(word.translate(_LOWER), []).append((number, len(word)))
        self.automaton = ahocorasick.Automaton()
        for word, wanted in uses.items():
            self.automaton.add_word(word, wanted)
        self.automaton.make_automaton()

    def spans(self, text: str) -> list[tuple[int, int, int]]:
        """(start, rule number, end) of every secret, in order."""
        lowered = text.lower()
        if len(lowered) != len(text):  # some letters become two in lower case
            lowered = text.translate(_LOWER)
        found, ends = [], [0] * len(self.rules)
        for last, wanted in self.automaton.iter(lowered):
            for number, length in wanted:
                start = last - length + 1
                match = self.patterns[number].match(text, start) if start >= ends[number] else None
                if match:
                    ends[number] = match.end()
                    if self.rules[number].accepts(match):
                        found.append((start, number, match.end()))
        return sorted(found)


def find_secrets(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """One row per document: doc_id and spans, an array of (kind, start, end).

    Positions count code points, ``end`` is exclusive. Matches of one rule do
    not overlap, those of different rules may. Spans are sorted by start, then
    in the order of ``rules``. Null and empty texts have no spans. Texts are
    read whole, however long. Repeated rows each get a row; other columns are
    ignored.
    """
    scanners: list[Scanner] = []

    @F.pandas_udf("array<struct<kind:string,start:int,end:int>>")
    def scan(texts: pd.Series) -> pd.Series:
        if not scanners:
            scanners.append(Scanner(rules))
        return pd.Series([[{"kind": rules[number].kind, "start": start, "end": end}
                           for start, number, end in scanners[0].spans(text or "")] for text in texts],
                         dtype=object)

    return docs.select("doc_id", scan("text").alias("spans"))
