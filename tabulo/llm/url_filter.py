"""URL filtering by host rules and a weighted vocabulary.

A URL is judged by the longest rule that fits its host and path. Where none fits, an
Aho-Corasick automaton finds the vocabulary's terms in one scan of the whole URL. A term
counts only between boundaries (no letter or digit on either side), so ``bet`` is not found
in ``alphabet``. One strict term, or several different soft terms, reject the URL.

Defined cases: a URL that is null or has no ``://`` has an empty host and path, fits no rule
and is judged by its terms alone (null has none and is allowed). Rows are judged one by one,
so repeated rows and tables of any size or with other columns behave alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulo.llm.common import UPPER, read_table

TO_LOWER = str.maketrans(UPPER, UPPER.lower())

# Terms that reject a URL alone.
STRICT_TERMS = (
    "adult", "casino", "camgirls", "escort", "hentai", "malware", "phishing", "porn", "porno", "pornography",
    "sexcam", "spam", "viagra", "warez", "xxx",
)
# Terms that reject a URL when several different ones meet.
SOFT_TERMS = (
    "ads", "bets", "betting", "bonus", "cheap", "cracked", "free", "gambling", "hot", "jackpot", "keygen", "nude",
    "pills", "poker", "replica", "sex", "singles", "slots", "torrent", "track", "tracker", "win",
)
SOFT_LIMIT = 2


@dataclass(frozen=True)
class Rule:
    """Allow or block a host with all its subdomains, below a path."""

    host: str
    path: str
    verdict: str

    @property
    def text(self) -> str:
        return self.host + self.path


RULES = (
    Rule("org", "/", "allow"),
    Rule("example.org", "/es/", "block"),
    Rule("example.org", "/en/1", "block"),
    Rule("com", "/fr/", "allow"),
    Rule("com", "/de/", "block"),
)


@dataclass(frozen=True)
class UrlPolicy:
    rules: tuple[Rule, ...] = RULES
    strict: tuple[str, ...] = STRICT_TERMS
    soft: tuple[str, ...] = SOFT_TERMS
    soft_limit: int = SOFT_LIMIT


def split_url(url: str | None) -> tuple[str, str]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://``."""
    _, mark, rest = (url or "").partition("://")
    if not mark:
        return "", ""
    end = min((i for i in map(rest.find, "/?#") if i >= 0), default=len(rest))
    path = rest[end:].partition("?")[0].partition("#")[0]
    return rest[:end].translate(TO_LOWER), path


class UrlJudge:
    """A policy compiled for scanning: rules by host and the terms' automaton."""

    def __init__(self, policy: UrlPolicy):
        self.soft_limit = policy.soft_limit
        self.by_host: dict[str, list[Rule]] = {}
        for rule in policy.rules:
            self.by_host.setdefault(rule.host, []).append(rule)
        self.terms = ahocorasick.Automaton()
        for is_strict, terms in ((False, policy.soft), (True, policy.strict)):
            for term in terms:
                self.terms.add_word(term, (term, is_strict))
        if len(self.terms):
            self.terms.make_automaton()

    def rule(self, host: str, path: str) -> Rule | None:
        fitting, suffix = [], host
        while suffix:
            fitting += [r for r in self.by_host.get(suffix, ()) if path.startswith(r.path)]
            suffix = suffix.partition(".")[2]
        return max(fitting, key=lambda r: len(r.text), default=None)

    def hits(self, url: str) -> tuple[int, int]:
        """Numbers of different strict and soft terms between boundaries."""
        text, found = url.lower(), set()
        for last, (term, is_strict) in self.terms.iter(text) if len(self.terms) else ():
            first = last - len(term) + 1
            if not (first and text[first - 1].isalnum()) and not text[last + 1 : last + 2].isalnum():
                found.add((term, is_strict))
        strict = sum(is_strict for _, is_strict in found)
        return strict, len(found) - strict

    def judge(self, url: str | None) -> tuple:
        host, path = split_url(url)
        rule = self.rule(host, path)
        strict, soft = self.hits(url or "")
        rejected = strict > 0 or soft >= self.soft_limit
        verdict = rule.verdict if rule else "block" if rejected else "allow"
        return host, path, rule.text if rule else None, verdict, strict, soft


@lru_cache(maxsize=8)
def _judge(policy: UrlPolicy) -> UrlJudge:
    return UrlJudge(policy)


JUDGED = "host string, path string, rule string, verdict string, strict_terms int, soft_terms int"


def judge_urls(pages: DataFrame, policy: UrlPolicy = UrlPolicy()) -> DataFrame:
    """Per page: ``page_id``, ``host``, ``path``, the ``rule`` that decided (null if none), the
    ``verdict`` (allow or block) and the numbers of different terms found."""

    @F.pandas_udf(JUDGED)
    def judged(urls: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        judge = _judge(policy).judge
        for batch in urls:
            rows = [judge(url if isinstance(url, str) else None) for url in batch]
            yield pd.DataFrame(rows, columns=["host", "path", "rule", "verdict", "strict_terms", "soft_terms"])

    return pages.select("page_id", judged("url").alias("judged")).select("page_id", "judged.*")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by its URL."""
    return judge_urls(read_table(spark, data_dir, "pages"))
