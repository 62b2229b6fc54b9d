"""Judging page addresses: rules for hosts and paths, then a weighted vocabulary.

One Aho-Corasick automaton finds every listed term in an address. A term counts
where it stands alone between characters other than letters and digits. One
strict term blocks the page, and so do several different soft ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airlake.llm.common import scan

# Host and path prefix of each rule, with its verdict.
RULES = (
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
)

STRICT_TERMS = ("porn", "porno", "xxx", "sex", "nude", "nudes", "hentai", "escort", "escorts", "casino", "viagra", "cialis", "torrent", "warez", "malware", "phishing", "spam")
SOFT_TERMS = (
    "adult", "ads", "banner", "bet", "bets", "betting", "bonus", "cheap", "click", "coupon", "crack", "dating", "deals", "download", "farm", "free", "gambling",
    "girls", "hot", "jackpot", "keygen", "live", "loan", "loans", "offer", "payday", "pharmacy", "pills", "poker", "popup", "prize", "promo", "serial", "singles",
    "slots", "track", "tracker", "tracking", "win", "winner",
)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z in lower case, and path; both empty for null or without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url))).otherwise("")
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), upper, upper.lower()), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def fitting_rule(host: Column, path: Column, rules: tuple[tuple[str, str], ...]) -> tuple[Column, Column]:
    """The longest rule that fits host and path, and its verdict; null if none does.

    A rule fits its host and all subdomains, if the path starts with its path.
    """
    rule = verdict = F.lit(None).cast("string")
    for text, says in sorted(rules, key=lambda r: len(r[0])):
        domain, _, rest = text.partition("/")
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(f"/{rest}")
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, says).otherwise(verdict)
    return rule, verdict


def build_automaton(strict: tuple[str, ...], soft: tuple[str, ...]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for term in {*strict, *soft}:
        automaton.add_word(term, (term, term in strict))
    automaton.make_automaton()
    return automaton


def count_terms(url: str | None, automaton: ahocorasick.Automaton) -> tuple[int, int]:
    """Number of different strict and of different soft terms that stand alone."""
    text, found = (url or "").lower(), set()
    for last, (term, strict) in automaton.iter(text):
        first = last - len(term) + 1
        if not (first and text[first - 1].isalnum()) and not text[last + 1 : last + 2].isalnum():
            found.add((term, strict))
    strict = sum(s for _, s in found)
    return strict, len(found) - strict


def judge_urls(
    pages: DataFrame, id_col: str = "page_id", url_col: str = "url", rules: tuple[tuple[str, str], ...] = RULES,
    strict: tuple[str, ...] = STRICT_TERMS, soft: tuple[str, ...] = SOFT_TERMS, most_soft: int = 1,
) -> DataFrame:
    """Host, path, rule, term counts and verdict (``allow`` or ``block``) of every row.

    The longest fitting rule decides. Without one, an address is blocked if it
    holds a strict term or over ``most_soft`` different soft ones. A null or
    empty address fits no rule and holds no term, so it is allowed.
    """
    kind = pages.schema[id_col].dataType.simpleString()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = build_automaton(strict, soft)
        for batch in batches:
            counts = [count_terms(u, automaton) for u in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, *(pa.array([c[i] for c in counts], pa.int64()) for i in (0, 1))], ["key", "url", "n_strict", "n_soft"]
            )

    rows = pages.select(F.col(id_col).alias("key"), F.col(url_col).alias("url"))
    counted = rows.mapInArrow(count, f"key {kind}, url string, n_strict long, n_soft long")
    host, path = host_and_path(F.col("url"))
    rule, verdict = fitting_rule(F.col("host"), F.col("path"), rules)
    by_terms = F.when((F.col("n_strict") > 0) | (F.col("n_soft") > most_soft), "block").otherwise("allow")
    return counted.withColumns({"host": host, "path": path}).select(
        F.col("key").alias(id_col), "host", "path", rule.alias("rule"), F.coalesce(verdict, by_terms).alias("verdict"), "n_strict", "n_soft"
    )


def url_filter_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict on every page's address."""
    return judge_urls(scan(spark, data_dir, "pages"))
