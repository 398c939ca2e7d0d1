"""URL filtering with allowlists and blocklists that may be too large for a linear scan.

Each rule is indexed by one literal token that a matching URL must contain, choosing the least frequent
in the input URLs. A URL's tokens are looked up in this inverted index to find a few candidate rules,
and only their regexes are evaluated.
"""

import re
import string
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from itertools import batched
from typing import Literal, NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    coalesce,
    col,
    concat,
    explode,
    least,
    lit,
    regexp_extract,
    regexp_extract_all,
    struct,
    translate,
    when,
)

from rowtide.functions.columns import spare_name
from rowtide.llm.columns import make_text_udf, whole_text, with_struct_fields
from rowtide.storage import materialize

Verdict = Literal["allow", "block"]

_TOKEN_PATTERN = re.compile(r"[A-Za-z0-9]+")
_SEPARATOR_PATTERN = r"(?:[^A-Za-z0-9]|\A|\Z)"
_MATCH_TYPE = "struct<rank: long, name: string, verdict: string, is_site: boolean>"


class UrlRule(NamedTuple):
    """A regex over a URL's host and path, with the whole lowercase tokens that every match must contain."""

    name: str
    verdict: Verdict
    is_site: bool
    regex: str
    tokens: tuple[str, ...]


def site_rule(verdict: Verdict, site: str) -> UrlRule:
    """A rule such as ``example.com/en/``, for that host and its subdomains and the paths that start so."""
    host, slash, path = site.partition("/")
    host = host.encode().lower().decode()
    regex = rf"\A(?:[^/]*\.)?{re.escape(host)}" + (
        re.escape(slash + path) or r"(?:/|\Z)"
    )
    return UrlRule(site, verdict, True, regex, _extract_whole_tokens(f"^{host}/{path}"))


def pattern_rule(verdict: Verdict, pattern: str) -> UrlRule:
    """Build a case-insensitive rule matching anywhere in the host and path, such as ``^casino^`` or ``/ads/*.gif``.

    ``*`` matches any text. ``^`` matches one non-alphanumeric character, or the start or end of the string.
    """
    first, *rest = (
        _SEPARATOR_PATTERN.join(map(re.escape, part.split("^")))
        for part in pattern.split("*")
    )
    # Atomic groups take each part's first occurrence, avoiding backtracking across wildcards without losing matches.
    regex = "(?ais)" + first + "".join(f"(?>.*?{part})" for part in rest)
    return UrlRule(pattern, verdict, False, regex, _extract_whole_tokens(pattern))


def filter_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    url: str = "url",
    default: Verdict = "allow",
    rules_per_pass: int = 500_000,
) -> DataFrame:
    """Add ``host``, ``path``, ``verdict``, and the highest-priority matching site ``rule`` or ``pattern``, if any.

    The host runs from the first ``://`` to ``/``, ``?``, ``#`` or the end, with A-Z lowercased, and
    the path from there to ``?``, ``#`` or the end. Both are empty for a null URL or one without ``://``.
    Precedence is site rules before patterns, then longest rule, then ``block`` before ``allow``, then name.
    Unmatched URLs get the ``default`` verdict.

    At most ``rules_per_pass`` rules are broadcast at once. Longer lists take extra passes, with the same result.
    """
    ranked_rules = sorted(
        set(rules),
        key=lambda rule: (
            not rule.is_site,
            -len(rule.name),
            rule.verdict != "block",
            rule,
        ),
    )
    host, path = _extract_host_and_path(whole_text(url))
    best_match_col = spare_name("best")
    urls = pages.select(concat(host, path).alias("url"))
    pages = pages.withColumn(best_match_col, lit(None).cast(_MATCH_TYPE))
    for pass_idx, rule_batch in enumerate(
        batched(enumerate(ranked_rules), rules_per_pass)
    ):
        match_udf = _build_matcher(urls, rule_batch)
        pages = (materialize(pages) if pass_idx else pages).withColumn(
            best_match_col, least(best_match_col, match_udf(concat(host, path)))
        )

    best_match = col(best_match_col)
    result_struct = struct(
        host.alias("host"),
        path.alias("path"),
        when(best_match["is_site"], best_match["name"]).alias("rule"),
        coalesce(best_match["verdict"], lit(default)).alias("verdict"),
        when(~best_match["is_site"], best_match["name"]).alias("pattern"),
    )
    return with_struct_fields(pages, result_struct).drop(best_match_col)


def index_rules(
    urls: DataFrame, ranked_rules: Sequence[tuple[int, UrlRule]]
) -> dict[str, list[tuple]]:
    """Index each (rank, rule) by its token that occurs in the fewest URLs, breaking ties by fewest rules.

    Rules without a whole token are indexed under the empty string, which is looked up for every URL.
    """
    rule_frequency = Counter(token for _, rule in ranked_rules for token in rule.tokens)
    rule_tokens = urls.sparkSession.createDataFrame(
        pa.table({"token": pa.array(list(rule_frequency), pa.string())})
    )
    url_tokens = array_distinct(
        regexp_extract_all(_lower_ascii(col("url")), lit(_TOKEN_PATTERN.pattern), 0)
    )
    counts = (
        urls.select(explode(url_tokens).alias("token"))
        .join(broadcast(rule_tokens), "token")
        .groupBy("token")
        .count()
    )
    url_frequency = Counter(dict(counts.collect()))
    index = defaultdict(list)
    for rank, rule in ranked_rules:
        rarest_token = min(
            rule.tokens,
            key=lambda token: (url_frequency[token], rule_frequency[token], token),
            default="",
        )
        index[rarest_token].append(
            (rank, rule.name, rule.verdict, rule.is_site, rule.regex)
        )
    return dict(index)


class _RuleIndex:
    """Task-local rule index. Regexes are compiled on first use and cached."""

    def __init__(self, index: dict[str, list[tuple]]) -> None:
        self._index = index
        self._compiled: dict[str, re.Pattern] = {}

    def best_match(self, url: str) -> tuple | None:
        for *match, regex in sorted(self._candidates(url)):
            if regex not in self._compiled:
                self._compiled[regex] = re.compile(regex)
            if self._compiled[regex].search(url):
                return tuple(match)
        return None

    def _candidates(self, url: str) -> Iterator[tuple]:
        for token in {"", *map(str.lower, _TOKEN_PATTERN.findall(url))}:
            yield from self._index.get(token, ())


def _build_matcher(urls: DataFrame, ranked_rules: Sequence[tuple[int, UrlRule]]):
    broadcast_index = urls.sparkSession.sparkContext.broadcast(
        index_rules(urls, ranked_rules)
    )
    return make_text_udf(
        lambda: _RuleIndex(broadcast_index.value).best_match, _MATCH_TYPE
    )


def _extract_whole_tokens(pattern: str) -> tuple[str, ...]:
    """Extract index keys, skipping tokens next to a wildcard or an unanchored end since they may be partial."""
    return tuple(
        sorted(
            {
                token.lower()
                for token in re.findall(
                    r"(?<=[^*A-Za-z0-9])[A-Za-z0-9]++(?=[^*])", pattern
                )
            }
        )
    )


def _extract_host_and_path(url: Column) -> tuple[Column, Column]:
    pattern = r"://([^/?#]*)([^?#]*)"
    return _lower_ascii(regexp_extract(url, pattern, 1)), regexp_extract(
        url, pattern, 2
    )


def _lower_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
