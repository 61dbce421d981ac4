"""URL filtering by host rules and by pattern rules.

Host rules (``allow``/``block`` host and path prefix) decide first.  Other URLs
are judged by pattern rules, indexed by their rarest literal token: a URL's
tokens fetch the few rules that could match, and only those run their regular
expressions.  Rules are given in code or read from a table or text file of rules.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.workspace import table_path


@dataclass(frozen=True)
class HostRule:
    """``target`` is a host and path prefix such as ``example.com/en/``."""

    verdict: str
    target: str


HOST_RULES = (
    HostRule("allow", "com/"),
    HostRule("block", "example.com/en/"),
    HostRule("allow", "www.example.com/en/"),
    HostRule("block", "net/es/"),
    HostRule("block", "net/fr/"),
)

# ``^`` is a separator (anything but a letter or digit, or an end of the URL),
# ``*`` any text.  ``@@`` before a pattern makes it an exception: URLs that it
# matches are not blocked by patterns.
BLOCK_PATTERNS = (
    "^adult^", "^casino^", "^bets^", "^spam^", "://ads^", "://track^", "^porn^", "^popup^*^ad^", "^affiliate^*^click^",
)

# Rules are held in memory by every task; a longer list is refused.
MAX_PATTERNS = 200_000
_EXCEPTION = "@@"

_TOKEN = re.compile(r"[a-z0-9]+")
_ANY = ""  # index entry of rules without a literal token


def literal_tokens(pattern: str) -> list[str]:
    """Tokens that any URL matching ``pattern`` holds whole: letter-digit runs
    with a non-alphanumeric literal or a separator on both sides."""
    return [
        m[0]
        for m in _TOKEN.finditer(pattern)
        if 0 < m.start() and m.end() < len(pattern) and "*" not in (pattern[m.start() - 1], pattern[m.end()])
    ]


@lru_cache(maxsize=1 << 16)
def compiled(pattern: str) -> re.Pattern[str]:
    parts = {"^": "(?:^|$|[^a-z0-9])", "*": ".*"}
    return re.compile("".join(parts.get(c, re.escape(c)) for c in pattern), re.DOTALL)


def read_patterns(rules: DataFrame, column: str = "value") -> list[str]:
    """Distinct patterns of a table, or of a text file read with
    ``spark.read.text``, in lower case and ascending order.  Nulls, blank lines
    and comments (``!`` or ``#`` first) are left out."""
    lines = rules.select(F.lower(F.trim(F.col(column))).alias("line")).filter("line <> '' and left(line, 1) not in ('!', '#')")
    found = [r["line"] for r in lines.distinct().limit(MAX_PATTERNS + 1).collect()]
    if len(found) > MAX_PATTERNS:
        raise ValueError(f"more than {MAX_PATTERNS} patterns")
    return sorted(found)


def index_rules(patterns: Iterable[str], counts: dict[str, int]) -> dict[str, list[str]]:
    """Patterns by their literal token with the smallest count (ties: by name)."""
    index = defaultdict(list)
    for pattern in patterns:
        tokens = literal_tokens(pattern)
        index[min(tokens, key=lambda t: (counts.get(t, 0), t)) if tokens else _ANY].append(pattern)
    return dict(index)


def matches(url: str, index: dict[str, list[str]]) -> bool:
    """True if a rule fetched by one of the URL's tokens matches it."""
    url = url.lower()
    return any(compiled(p).search(url) for t in {_ANY, *_TOKEN.findall(url)} if t in index for p in index[t])


def token_counts(urls: DataFrame, url: str, tokens: Sequence[str]) -> dict[str, int]:
    """How often each of ``tokens`` occurs in the URLs of the whole table."""
    words = urls.select(F.explode(F.split(F.lower(F.col(url)), "[^a-z0-9]+")).alias("token"))
    listed = urls.sparkSession.createDataFrame([(t,) for t in tokens], "token string")
    found = words.join(listed, "token", "left_semi").groupBy("token").count()
    return {r["token"]: r["count"] for r in found.collect()}  # at most len(tokens) rows


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty for a null URL or one
    without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.regexp_replace(url, r"(?s)^.*?://", "")).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(host, upper, upper.lower()), path


def host_rule(host: Column, path: Column, rules: Sequence[HostRule]) -> tuple[Column, Column]:
    """(target, verdict) of the longest rule that fits, null where none does."""
    target = verdict = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.target)):
        rule_host, slash, rule_path = rule.target.partition("/")
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(slash + rule_path)
        target = F.when(fits, rule.target).otherwise(target)
        verdict = F.when(fits, rule.verdict).otherwise(verdict)
    return target, verdict


def judge(
    pages: DataFrame, url: str = "url", rules: Sequence[HostRule] = HOST_RULES, patterns: Sequence[str] = BLOCK_PATTERNS
) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` (columns of
    these names are replaced).  URLs without a fitting host rule are blocked if
    a pattern and no exception matches, and else allowed; null URLs are allowed.
    Repeated rows and other columns pass; an empty table stays empty."""
    blocks = [p for p in patterns if not p.startswith(_EXCEPTION)]
    exceptions = [p.removeprefix(_EXCEPTION) for p in patterns if p.startswith(_EXCEPTION)]
    counts = token_counts(pages, url, sorted({t for p in blocks + exceptions for t in literal_tokens(p)}))
    blocking, excepting = index_rules(blocks, counts), index_rules(exceptions, counts)

    @F.pandas_udf("boolean")
    def blocked(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for urls in batches:
            yield pd.Series([u is not None and matches(u, blocking) and not matches(u, excepting) for u in urls], dtype=bool)

    host, path = host_and_path(F.col(url))
    parts = pages.withColumns({"host": host, "path": path})
    target, verdict = host_rule(F.col("host"), F.col("path"), rules)
    by_pattern = F.when(blocked(F.col(url)), "block").otherwise("allow")
    return parts.withColumns({"rule": target, "verdict": F.coalesce(verdict, by_pattern)})


def run_url_filter(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Judge every page's URL."""
    pages = spark.read.parquet(table_path(sf_dir, "pages")).select("page_id", "url")
    return judge(pages).select("page_id", "host", "path", "rule", "verdict")
