"""URL rules as wildcard patterns that one bit-parallel automaton matches all at once.

Every character of every pattern is a bit. The bits of the places that the patterns have reached so
far form a row of 64-bit words per URL; a step shifts it by one and keeps the bits whose character is
the URL's next one (Shift-And). A ``*`` lets a place stay where it is. Patterns may run across words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcheck.llm.storage import corpus_table


class Rule(NamedTuple):
    """A verdict for a host, its subdomains and the paths that begin with the rule's."""

    place: str
    verdict: str

    @property
    def pattern(self) -> str:
        """The rule over canonical URLs: a dot, the host and the path."""
        return f"*.{self.place}**"


RULES = (
    Rule("com/", "allow"),
    Rule("example.com/en/", "block"),
    Rule("www.example.com/en/", "allow"),
    Rule("net/es/", "block"),
    Rule("net/fr/", "block"),
)


class WildcardAutomaton:
    """Matches whole byte strings against patterns with ``*`` (any bytes but /) and ``**`` (any bytes)."""

    def __init__(self, patterns: list[str]):
        steps: list[tuple[int, bool]] = []  # (byte to read, first of its pattern)
        stay: list[tuple[int, bool]] = []  # (place, over slashes too)
        self.ends = []
        for pattern in patterns:
            steps.append((-1, True))  # the place before a pattern's first character
            parts = pattern.replace("**", "\0").encode()
            for byte in parts:
                if byte in b"*\0":
                    stay.append((len(steps) - 1, byte == 0))
                else:
                    steps.append((byte, False))
            self.ends.append(len(steps) - 1)
        words = len(steps) // 64 + 1
        self.reads = np.zeros((256, words), np.uint64)
        self.stays = np.zeros((256, words), np.uint64)
        self.start = np.zeros(words, np.uint64)
        for place, (byte, first) in enumerate(steps):
            bit = np.uint64(1) << np.uint64(place % 64)
            if first:
                self.start[place // 64] |= bit
            else:
                self.reads[byte, place // 64] |= bit
        for place, slashes in stay:
            self.stays[:, place // 64] |= np.uint64(1) << np.uint64(place % 64)
            if not slashes:
                self.stays[ord("/"), place // 64] &= ~(np.uint64(1) << np.uint64(place % 64))

    def match(self, texts: list[bytes]) -> np.ndarray:
        """For each text and pattern, whether the pattern fits the whole text."""
        sizes = np.array([len(t) for t in texts], np.int64)
        order = np.argsort(-sizes, kind="stable")
        begin = (np.cumsum(sizes) - sizes)[order]
        joined = np.frombuffer(b"".join(texts), np.uint8)
        now = np.tile(self.start, (len(texts), 1))
        longest_first = -sizes[order]
        for at in range(int(sizes.max(initial=0))):
            live = int(np.searchsorted(longest_first, -at))  # texts that still have a byte here
            byte, state = joined[begin[:live] + at], now[:live]
            moved = state << np.uint64(1)
            moved[:, 1:] |= state[:, :-1] >> np.uint64(63)
            now[:live] = moved & self.reads[byte] | state & self.stays[byte]
        found = np.empty((len(texts), len(self.ends)), bool)
        for k, end in enumerate(self.ends):
            found[order, k] = now[:, end // 64] >> np.uint64(end % 64) & np.uint64(1) > 0
        return found


@lru_cache(maxsize=8)
def _automaton(rules: tuple[Rule, ...]) -> WildcardAutomaton:
    return WildcardAutomaton([r.pattern for r in rules])


def host_and_path(url: Column) -> tuple[Column, Column]:
    """A URL's host, A-Z lower-cased, and its path; both empty for null and where ``://`` is missing."""
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    parts = r"(?s)\A.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(url, parts, 1), capitals, capitals.lower()), F.regexp_extract(url, parts, 2)


def judge_urls(pages: DataFrame, rules: tuple[Rule, ...] = RULES, default: str = "allow") -> DataFrame:
    """``pages`` (url) with host, path, rule and verdict, which replace columns of those names.

    Of the rules that fit a URL the longest decides, of equally long ones the first. Where none
    fits, the rule is null and the verdict is ``default``.
    """
    order = sorted(range(len(rules)), key=lambda k: -len(rules[k].place))

    def longest(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for host, path in batches:
            texts = ["." + h + p for h, p in zip(host, path, strict=True)]
            fits = _automaton(rules).match([t.encode("utf-8", "replace") for t in texts])[:, order]
            first = np.where(fits.any(1), np.array(order)[fits.argmax(1)], -1)
            yield pd.Series(first, dtype="int32")

    host, path = host_and_path(F.col("url"))
    found = F.pandas_udf(longest, "int")
    judged = pages.withColumns({"host": host, "path": path}).withColumn("rule", found("host", "path"))
    place = F.get(F.array(*[F.lit(r.place) for r in rules]), F.col("rule"))
    verdict = F.get(F.array(*[F.lit(r.verdict) for r in rules]), F.col("rule"))
    return judged.withColumns({"rule": place, "verdict": F.coalesce(verdict, F.lit(default))})


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page."""
    return judge_urls(corpus_table(spark, tables_dir, "pages")).select("page_id", "host", "path", "rule", "verdict")
