"""URL filters: allow and block rules found through their rarest token.

A rule names a host, which covers its subdomains, and the start of a path. Each
rule is filed under the one of its whole tokens (host labels and path segments)
that the fewest rules share. The tokens of a URL fetch the rules filed under
them, and only those run their regular expression, so the time per URL follows
the few rules it resembles, not the length of the rule list.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    """``verdict`` for the URLs of ``host`` and its subdomains below ``path``."""

    verdict: str
    host: str
    path: str


# The crawl's own rules: .org pages are wanted except two sections of one site,
# and of .com pages the French sections but not the German ones.
CRAWL_RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)
DEFAULT_VERDICT = "allow"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, A-Z lower-cased."""
    host = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    return F.translate(F.coalesce(host, F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


class RuleIndex:
    """Rules by their rarest whole token, longest first within a token."""

    def __init__(self, rules: Iterable[Rule]):
        rules = list(rules)
        tokens = {rule: self.whole_tokens(rule) for rule in rules}
        shared = Counter(token for found in tokens.values() for token in found)
        self.by_token: dict[str | None, list] = defaultdict(list)
        for rule, found in tokens.items():
            key = min(found, key=lambda t: (shared[t], -len(t), t), default=None)
            pattern = re.compile(rf"(?:[^/]*\.)?{re.escape(rule.host + rule.path)}")
            self.by_token[key].append((pattern, rule.host + rule.path, rule.verdict))
        self.by_token = dict(self.by_token)

    @staticmethod
    def whole_tokens(rule: Rule) -> set[str]:
        """Tokens any fitting URL has too; the path's last piece may be cut short."""
        return {t for t in (*rule.host.split("."), *rule.path.split("/")[:-1]) if t}

    def judge(self, host: str, path: str) -> tuple[str, str] | None:
        """(rule, verdict) of the longest rule that fits; equal lengths by text."""
        best = None
        for token in {None, *host.split("."), *path.split("/")}:
            for pattern, text, verdict in self.by_token.get(token, ()):
                if pattern.match(host + path):
                    found = (len(text), text, verdict)
                    best = max(best, found) if best else found
        return best and best[1:]


def judge_urls(pages: DataFrame, url: str = "url", rules: Iterable[Rule] = CRAWL_RULES,
               default: str = DEFAULT_VERDICT) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` of every URL.

    The longest fitting rule decides. URLs that no rule fits, null ones included,
    have a null rule and the ``default`` verdict. Like-named columns are replaced.
    """
    index = RuleIndex(rules)

    @F.pandas_udf("rule string, verdict string")
    def judge(parts: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for hosts, paths in parts:
            yield pd.DataFrame([index.judge(h, p) or (None, default)
                                for h, p in zip(hosts, paths)], columns=["rule", "verdict"])

    host, path = url_host(F.col(url)), url_path(F.col(url))
    found = pages.withColumn("judged_", judge(host, path))
    return (found.withColumns({"host": host, "path": path, "rule": F.col("judged_.rule"),
                               "verdict": F.col("judged_.verdict")}).drop("judged_"))


def crawl_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every crawled page."""
    pages = spark.read.parquet(f"{tables}/pages.parquet").select("page_id", "url")
    return judge_urls(pages).select("page_id", "host", "path", "rule", "verdict")
