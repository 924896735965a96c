"""Judging page addresses by host rules and a weighted vocabulary.

One automaton finds all vocabulary terms of an address in a single pass.  A
term counts only between letters' borders, so `bet` is not found in `better`.
One strict term, or several different soft ones, block the address.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldgate.sources.tables import read_table

#: one of these blocks an address
STRICT_TERMS = ("casino", "porn", "xxx", "viagra", "cialis", "escort", "jackpot", "malware", "phishing", "warez", "spam")
#: these block an address only together
SOFT_TERMS = (
    "ad", "adult", "ads", "bet", "bets", "betting", "bonus", "cheap", "click", "crack", "deal", "deals", "farm",
    "free", "hot", "loan", "loans", "pill", "pills", "poker", "prize", "promo", "sex", "track", "tracker", "win", "winner",
)


@dataclass(frozen=True)
class HostRule:
    """Allows or blocks a host with its subdomains, below a path."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class UrlVocabulary:
    """Terms in lower case and how many different soft ones block."""

    strict: tuple[str, ...] = STRICT_TERMS
    soft: tuple[str, ...] = SOFT_TERMS
    soft_limit: int = 2

    def automaton(self) -> ahocorasick.Automaton:
        terms = ahocorasick.Automaton()
        for term in {*self.soft, *self.strict}:
            terms.add_word(term, (term, term in self.strict))
        terms.make_automaton()
        return terms


def blocked_terms(url: str, terms: ahocorasick.Automaton) -> tuple[set[str], set[str]]:
    """The strict and the soft terms that stand in an address as words of their own."""
    text = url.lower()
    strict, soft = set(), set()
    for end, (term, is_strict) in terms.iter(text):
        start = end + 1 - len(term)
        if not text[start - 1 : start].isalpha() and not text[end + 1 : end + 2].isalpha():
            (strict if is_strict else soft).add(term)
    return strict, soft


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The lower-cased host and the path of an address; both empty without `://`."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.regexp_extract(rest, r"(?s)^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(host, capitals, capitals.lower()), path


def judge_urls(pages: DataFrame, rules: list[HostRule], out_col: str, vocabulary: UrlVocabulary | None = None, url_col: str = "url") -> DataFrame:
    """Add a struct of `host`, `path`, the `rule` that decided (else NULL), `verdict` and the vocabulary `terms` found.

    The longest fitting rule decides; the vocabulary judges what no rule fits.
    A missing address has no terms and is allowed.  All other columns stay,
    whatever their names, and a table without rows stays so.
    """
    words = vocabulary or UrlVocabulary()

    @F.pandas_udf("strict array<string>, soft array<string>")
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        terms = words.automaton()
        for urls in batches:
            found = [blocked_terms(u or "", terms) for u in urls]
            yield pd.DataFrame({"strict": [sorted(s) for s, _ in found], "soft": [sorted(s) for _, s in found]})

    host, path = host_and_path(F.col(url_col))
    parted = pages.withColumn(out_col, F.struct(host.alias("host"), path.alias("path"), find(F.col(url_col)).alias("terms")))
    part = F.col(f"`{out_col}`")
    rule, ruled = F.lit(None).cast("string"), F.lit(None).cast("string")
    for r in sorted(rules, key=lambda r: (len(r.host) + len(r.path), len(r.host))):  # the longest is asked first
        fits = ((part["host"] == r.host) | part["host"].endswith("." + r.host)) & part["path"].startswith(r.path)
        rule, ruled = F.when(fits, r.host + r.path).otherwise(rule), F.when(fits, r.verdict).otherwise(ruled)
    bad = (F.size(part["terms"]["strict"]) > 0) | (F.size(part["terms"]["soft"]) >= words.soft_limit)
    verdict = F.coalesce(ruled, F.when(bad, "block").otherwise("allow"))
    return parted.withColumn(out_col, F.struct(part["host"].alias("host"), part["path"].alias("path"), rule.alias("rule"), verdict.alias("verdict"), part["terms"].alias("terms")))


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The verdict on every page's address, under one site's host rules."""
    rules = [HostRule("block", "net", "/"), HostRule("allow", "example.net", "/en/"), HostRule("block", "example.com", "/de/"), HostRule("allow", "org", "/fr/")]
    judged = judge_urls(read_table(spark, sf_dir, "pages").select("page_id", "url"), rules, "judged")
    return judged.select("page_id", "judged.*")
