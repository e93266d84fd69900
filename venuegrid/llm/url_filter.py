"""URL filter: pattern rules found through their rarest literal token.

A rule is a site rule (``example.net/en/``: that host, its subdomains, and paths
that start so) or a text pattern with ``*`` for any text. Every rule is filed
under one literal word that a matching address must hold as a whole word, the
one that is rarest in the addresses at hand; an address then runs only the
regular expressions filed under its own words.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuegrid.llm.frames import table, with_arrow_columns

WORD = re.compile(r"[A-Za-z0-9]+")


class Rule(NamedTuple):
    verdict: str
    """``allow`` or ``block``."""
    text: str
    """A site with its path, or a pattern."""
    site: bool


SITE_RULES = (
    Rule("block", "net/", True),
    Rule("allow", "example.net/en/", True),
    Rule("block", "example.com/de/", True),
    Rule("allow", "org/fr/", True),
)
"""Site rules of the page filter; of those that fit, the longest decides."""

PATTERN_RULES = tuple(
    Rule("block", p, False)
    for p in (
        "-track.", ".track.", "/track/", "-ads.", "ads-", ".ads.", "/ads/", "/adserver/", "/banner/", "/popup/",
        "/click/", "-pills.", "-casino.", "/casino/", ".casino.", "-porn.", ".porn.", "/porn/", "-loans.", "-betting.",
    )
)
"""Address patterns of advertising, tracking and spam, for pages that no site rule covers."""


def expression(rule: Rule) -> str:
    """The regular expression of a rule, for a lower-cased host followed by the path."""
    body = ".*".join(re.escape(part) for part in rule.text.split("*"))
    return rf"(?s)\A(?:[^/?#]*\.)?{body}" if rule.site else rf"(?s){body}"


def whole_words(rule: Rule) -> list[str]:
    """Literal words of a rule that every matching address holds with a boundary on both sides."""
    found = []
    for m in WORD.finditer(rule.text):
        left = rule.text[m.start() - 1] != "*" if m.start() else rule.site
        right = m.end() < len(rule.text) and rule.text[m.end()] != "*"
        if left and right:
            found.append(m[0])
    return found


def split_url(url: F.Column) -> tuple[F.Column, F.Column]:
    """Host (A-Z lower-cased) and path of an address; both empty without ``://``."""
    place = F.coalesce(F.instr(url, "://"), F.lit(0))
    rest = F.when(place > 0, F.substring(url, place + 3, F.length(url))).otherwise(F.lit(""))
    host = F.regexp_extract(rest, r"\A[^/?#]*", 0)
    path = F.regexp_extract(rest, r"\A[^/?#]*([^?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def word_counts(df: DataFrame, address: str, words: Sequence[str]) -> dict[str, int]:
    """How many addresses hold each of the rules' words."""
    held = F.array_intersect(F.split(address, "[^A-Za-z0-9]+"), F.array(*[F.lit(w) for w in words]))
    rows = df.select(F.explode(held).alias("word")).groupBy("word").count().collect()
    return {r["word"]: r["count"] for r in rows}


def judge(df: DataFrame, url: str = "url", rules: Sequence[Rule] = SITE_RULES + PATTERN_RULES) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``pattern`` and ``verdict`` to each row.

    ``rule`` is the longest site rule that fits. Without one, a block pattern
    that matches blocks unless an allow pattern matches too, and ``pattern``
    names it; all else is allowed. A null address, or one without ``://``, has
    an empty host and path and is allowed. Added columns replace old ones of the same name.
    """
    host, path = split_url(F.col(url))
    df = df.withColumns({"host": host, "path": path, "_address": F.concat(host, path)})
    words = {r: whole_words(r) for r in rules}
    distinct = sorted({w for found in words.values() for w in found})
    seen = word_counts(df, "_address", distinct) if distinct else {}
    filed: dict[str, list] = {}
    for r in sorted(rules, key=lambda r: (not r.site, -len(r.text) if r.site else r.verdict)):
        key = min(words[r], key=lambda w: (seen.get(w, 0), w), default="")
        filed.setdefault(key, []).append((not r.site, -len(r.text) if r.site else 0, r.verdict, r.text, expression(r)))

    def verdicts(addresses: pa.Array):
        tests = {k: [(*r[:4], re.compile(r[4])) for r in v] for k, v in filed.items()}
        rule, pattern, verdict = [], [], []
        for a in addresses.to_pylist():
            fetched = [r for w in {"", *WORD.findall(a)} for r in tests.get(w, ())]
            best = min((r[:4] for r in fetched if r[4].search(a)), default=(True, 0, "allow", None))
            rule.append(None if best[0] else best[3])
            pattern.append(best[3] if best[0] else None)
            verdict.append(best[2])
        return [pa.array(rule, pa.string()), pa.array(pattern, pa.string()), pa.array(verdict, pa.string())]

    return with_arrow_columns(
        df, "_address", "rule string, pattern string, verdict string", verdicts, drop=("_address",)
    )


def judge_pages(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The verdict on the address of every page."""
    pages = table(spark, raw_dir, "pages").select("page_id", "url")
    return judge(pages).select("page_id", "host", "path", "rule", "verdict", "pattern")
