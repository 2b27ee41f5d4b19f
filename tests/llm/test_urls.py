"""Test URL classification against a brute-force check of every rule on every URL. The URLs are synthetic."""

import random
import re

import pytest

from fieldmetrics.llm import queries, urls
from tests.llm.rows import table
from tests.support import get_physical_plan, values

PAGES = "page_id bigint, url string"
RULES = "rule string, verdict string"
PATTERNS = {
    "^casino^": "block",
    "||m.": "block",
    "a*ino": "allow",
    "1+": "block",
    "/en/*?x=": "block",
    "am": "block",
}


def reference_classify_url(url: str | None, site_rules: dict[str, str]) -> tuple:
    host, path, query = re.match(
        r"([^/?#]*)([^?#]*)([^#]*)", (url or "").partition("://")[2]
    ).groups()
    host = host.encode().lower().decode()

    def matches_site(rule: str) -> bool:
        domain, slash, path_prefix = rule.partition("/")
        return f".{host}".endswith(f".{domain}") and path.startswith(
            slash + path_prefix
        )

    def matches_pattern(rule: str) -> bool:
        body = "".join(
            {"*": ".*", "^": r"([\W_]|\A|\Z)"}.get(c) or re.escape(c)
            for c in rule.removeprefix("||")
        )
        label_offsets = [0, *(dot.end() for dot in re.finditer(r"\.", host))]
        regex = re.compile(body, re.ASCII | re.DOTALL | re.IGNORECASE)
        address = host + path + query
        return (
            any(regex.match(address, start) for start in label_offsets)
            if rule[0] == "|"
            else bool(regex.search(address))
        )

    site = max(filter(matches_site, site_rules), key=len, default=None)
    pattern = (
        None
        if site
        else max(
            filter(matches_pattern, PATTERNS),
            key=lambda rule: (len(rule), rule),
            default=None,
        )
    )
    return (
        host,
        path,
        site,
        site_rules.get(site) or PATTERNS.get(pattern, "allow"),
        pattern,
    )


@pytest.mark.usefixtures("either_join")
def test_indexed_classification_matches_brute_force(spark):
    rng = random.Random(5)
    hosts = [
        "example.org",
        "M.Example.ORG",
        "notexample.org",
        "org",
        "org.net",
        "a.com",
    ]
    hosts += ["casino-x.net", "É.com:80", ""]
    paths = [
        "",
        "/",
        "/es/",
        "/ES/",
        "/en/1",
        "/en/17",
        "/en/21",
        "/de/x",
        "/x.com/de/",
        "/casinos",
        "/1+1",
        "/a\nino",
    ]
    suffixes = ["", "?x=1", "#/fr/", "?u=http://example.org/es/", "?CASINO"]
    page_urls = [
        f"https://{host}{path}{rng.choice(suffixes)}"
        for host in hosts
        for path in paths
        for _ in range(2)
    ]
    page_urls += [
        None,
        "",
        "example.org/es/",
        "://",
        "http://b.net/" + "x/" * 100_000 + "casino",
    ]
    site_rules = queries.SITE_RULES | {"org.net": "block"}
    rules_df = urls.compile_site_rules(
        table(
            spark,
            RULES,
            [*site_rules.items(), ("org/", "allow"), (None, "block"), ("", "block")],
        )
    )
    rules_df = rules_df.unionByName(
        urls.compile_pattern_rules(table(spark, RULES, PATTERNS.items()))
    )
    classified_df = urls.classify_urls(
        table(spark, PAGES, [*enumerate(page_urls), (0, page_urls[0])]), rules_df
    )
    assert values(classified_df.orderBy("page_id").drop("page_id")) == [
        reference_classify_url(url, site_rules) for url in page_urls
    ]
    assert not re.search(
        "Python|NestedLoop|Cartesian", get_physical_plan(classified_df)
    )


def test_indexes_rule_by_rarest_complete_token(spark):
    site_rules_df = urls.compile_site_rules(
        table(spark, RULES, [("example.org/en/1", "block")])
    )
    rules_df = site_rules_df.unionByName(
        urls.compile_pattern_rules(table(spark, RULES, [("ad*er", "block")]))
    )
    tokens_df = table(
        spark, "token string", [("example",)] * 3 + [("org",)] * 2 + [("en",)]
    )
    assert dict(values(urls.index_rules(rules_df, tokens_df), "rule", "token")) == {
        "example.org/en/1": "en",
        "ad*er": "",
    }


def test_blocks_on_tied_rules_and_handles_empty_tables(spark):
    pages_df = table(spark, PAGES, [(None, "http://a.org/")])
    tied_rules = [("org/", "allow"), ("org/", "block")]
    for rules, verdict in ((tied_rules, "block"), ([], "allow")):
        assert values(
            urls.classify_urls(
                pages_df, urls.compile_site_rules(table(spark, RULES, rules))
            ),
            "verdict",
        ) == [verdict]
    assert urls.classify_urls(
        table(spark, PAGES, []),
        urls.compile_site_rules(table(spark, RULES, tied_rules)),
    ).isEmpty()
