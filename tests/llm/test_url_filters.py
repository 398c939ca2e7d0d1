import random
import re

import pytest

from rowtide.llm.queries import SITE_RULES
from rowtide.llm.url_filters import filter_urls, index_rules, pattern_rule, site_rule
from tests.llm.corpus import collect_sorted
from tests.support.spark import make_df

EXPECTED_URL_RESULTS = {
    "https://WWW.Example.com/en/a?x#y": (
        "www.example.com",
        "/en/a",
        "www.example.com/en/",
        "allow",
    ),
    "http://m.example.com/en/": ("m.example.com", "/en/", "example.com/en/", "block"),
    "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
    "http://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
    "http://casino.com/": ("casino.com", "/", "com/", "allow"),
    "http://casino.com?next=/en/": ("casino.com", "", None, "block"),
    "http://a.org/my-Casino": ("a.org", "/my-Casino", None, "block"),
    "http://a.org/casinos/x.net/es/": ("a.org", "/casinos/x.net/es/", None, "allow"),
    "ftp://net/fr/a://b\nc": ("net", "/fr/a://b\nc", "net/fr/", "block"),
    "http://Ä.net:80/es/": ("Ä.net:80", "/es/", None, "allow"),
    "http://a.net/es/"
    + "x/" * 50_000: ("a.net", "/es/" + "x/" * 50_000, "net/es/", "block"),
    "example.com/en/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def make_pages_df(spark, urls):
    return make_df(spark, "page_id long, url string", enumerate(urls)).coalesce(2)


def test_site_rules_match_subdomains_and_override_patterns(spark):
    rows = collect_sorted(
        filter_urls(
            make_pages_df(spark, EXPECTED_URL_RESULTS),
            [*SITE_RULES, pattern_rule("block", "^casino^")],
        ),
        "page_id",
    )
    assert [(row.host, row.path, row.rule, row.verdict) for row in rows] == list(
        EXPECTED_URL_RESULTS.values()
    )


@pytest.mark.parametrize("rules_per_pass", [1000, 70])
def test_indexed_rule_lookup_matches_brute_force(spark, rules_per_pass):
    rng = random.Random(7)

    def random_string(tokens: str, n_tokens: int) -> str:
        return "".join(rng.choices(tokens.split(), k=n_tokens))

    def rule_matches(rule, host: str, path: str) -> bool:
        if rule.is_site:
            rule_host, slash, rule_path = rule.name.partition("/")
            return f".{host}".endswith(f".{rule_host}") and path.startswith(
                slash + rule_path
            )
        regex = (
            re.escape(rule.name).replace(r"\*", ".*").replace(r"\^", "(^|$|[^a-z0-9])")
        )
        return bool(re.search(regex, host + path, re.IGNORECASE))

    verdicts = ["allow", "block"]
    rules = [
        pattern_rule(
            rng.choice(verdicts), random_string("a b Ab 1 . / - * ^", rng.randint(3, 7))
        )
        for _ in range(120)
    ]
    rules += [
        site_rule(
            rng.choice(verdicts),
            random_string("a b. 1", 2) + random_string("/ /a b", 2),
        )
        for _ in range(40)
    ]
    urls = [
        f"x://{random_string('a b. 1 -', 4)}/{random_string('a b AB / . -', rng.randrange(8))}"
        for _ in range(400)
    ]
    for row in filter_urls(
        make_pages_df(spark, urls),
        rules,
        default="block",
        rules_per_pass=rules_per_pass,
    ).collect():
        matches = [rule for rule in rules if rule_matches(rule, row.host, row.path)]
        best = min(
            matches,
            key=lambda r: (not r.is_site, -len(r.name), r.verdict != "block", r.name),
            default=None,
        )
        assert (row.rule or row.pattern, row.verdict) == (
            (best.name, best.verdict) if best else (None, "block")
        )


def test_rules_are_indexed_by_rarest_complete_token(spark):
    pages_df = make_pages_df(
        spark, ["shop.example.com/en/", "news.example.com/en/", "news.example.com/de/"]
    )
    rules = [
        site_rule("block", "shop.example.com/en/"),
        site_rule("block", "news.example.com/d"),
    ]
    rules.append(pattern_rule("block", "ad*s"))
    assert list(index_rules(pages_df, list(enumerate(rules)))) == ["shop", "news", ""]


def test_default_verdict_applies_without_rules(spark):
    assert {
        row.verdict
        for row in filter_urls(make_pages_df(spark, EXPECTED_URL_RESULTS), []).collect()
    } == {"allow"}
