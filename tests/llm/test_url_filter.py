import random
import re
from collections import Counter

import pytest

from tests.llm.corpus import preserves_conflicting_columns, table, with_clashing_columns
from wakeline.llm.bloom_cascade import build_cascade
from wakeline.llm.queries import URL_RULES
from wakeline.llm.url_filter import UrlRule, classify_urls

PAGES_SCHEMA = "page_id long, url string"
LONG_HOST = "x." * 50_000 + "bad.io"

# Synthetic URLs mapped to their expected (host, path, matching rule, verdict).
CASES = {
    None: ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    "bad.io/no-scheme": ("", "", None, "allow"),
    "HTTP://WWW.Example.NET/en/a?b=/de/#c": (
        "www.example.net",
        "/en/a",
        "example.net/en/",
        "allow",
    ),
    "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
    "http://example.net": ("example.net", "", None, "allow"),
    "http://example.net?x=/en/": ("example.net", "", None, "allow"),
    "http://notexample.net/en/": ("notexample.net", "/en/", "net/", "block"),
    "http://example.net:80/": ("example.net:80", "/", None, "allow"),
    "http://planet/": ("planet", "/", None, "allow"),
    "a://example.com/de/\n://b": (
        "example.com",
        "/de/\n://b",
        "example.com/de/",
        "block",
    ),
    "http://bad.org/fr/": ("bad.org", "/fr/", "org/fr/", "allow"),
    "http://a.b.bad.org/en/": ("a.b.bad.org", "/en/", None, "block"),
    "http://notbad.org/": ("notbad.org", "/", None, "allow"),
    "http://me@BAD.io.:8080#top": ("me@bad.io.:8080", "", None, "block"),
    "http://É.io/": ("É.io", "/", None, "allow"),
    f"http://{LONG_HOST}/": (LONG_HOST, "/", None, "block"),
}
BLOCKLIST_ROWS = [
    ("bad.org",),
    ("Bad.IO",),
    ("bad.org",),
    (None,),
    ("",),
    ("unseen.example",),
]


def test_rules_take_precedence_over_blocklist(spark, either_scale):
    urls = [*CASES, "http://a.b.bad.org/en/"]
    pages_df = with_clashing_columns(
        table(spark, [(None, url) for url in urls], PAGES_SCHEMA), "host"
    )
    rows = classify_urls(
        pages_df, table(spark, BLOCKLIST_ROWS, "domain string"), URL_RULES
    ).collect()
    actual = Counter(
        (row.url, row.host, row.path, row.rule, row.verdict) for row in rows
    )
    assert actual == Counter((url, *CASES[url]) for url in urls)
    assert preserves_conflicting_columns(rows)


def test_bloom_cascade_eliminates_first_level_false_positives(spark):
    universe = [f"host{i}.example" for i in range(30_000)]
    blocklist = {*universe[::7], "outside.example"}
    cascade = build_cascade(
        *[table(spark, zip(keys), "key string") for keys in (blocklist, universe)],
        max_bytes=1 << 20,
    )
    assert cascade.holds(universe).tolist() == [key in blocklist for key in universe]
    assert (
        cascade.levels[0].holds(universe).sum() > len(blocklist)
        and len(cascade.levels) >= 3
    )
    assert sum(level.words.nbytes for level in cascade.levels) < 2 * len(blocklist)


def test_classification_plan_has_no_join_or_shuffle(spark):
    result_df = classify_urls(
        table(spark, [(1, "http://bad.org/")], PAGES_SCHEMA),
        table(spark, BLOCKLIST_ROWS, "domain string"),
    )
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and "Exchange" not in plan


def test_tied_rules_block_and_empty_blocklist_allows(spark):
    pages = [(1, "http://a.io/"), (2, "http://b.io/")]
    rules = [UrlRule("allow", "a.io"), UrlRule("block", "A.io")]
    result_df = classify_urls(
        table(spark, pages, PAGES_SCHEMA), table(spark, [], "domain string"), rules
    )
    assert sorted((row.page_id, row.verdict) for row in result_df.collect()) == [
        (1, "block"),
        (2, "allow"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        classify_urls(
            table(spark, [], PAGES_SCHEMA),
            table(spark, BLOCKLIST_ROWS, "domain string"),
            URL_RULES,
        ).collect()
        == []
    )


def test_rejects_unknown_verdict():
    with pytest.raises(ValueError):
        UrlRule("maybe", "example.org")


def reference_verdict(url: str, blocklist: set[str]) -> tuple:
    host, path = re.match("([^/?#]*)([^?#]*)", url.partition("://")[2]).groups()
    host = re.sub("[A-Z]", lambda match: match[0].lower(), host)
    matching_rules = [
        rule
        for rule in URL_RULES
        if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
    ]
    if rule := max(
        matching_rules, key=lambda rule: len(rule.host + rule.path), default=None
    ):
        return host, path, rule.host + rule.path, rule.verdict
    labels = host.rpartition("@")[2].partition(":")[0].removesuffix(".").split(".")
    is_blocklisted = any(
        ".".join(labels[start:]) in blocklist for start in range(len(labels))
    )
    return host, path, None, "block" if is_blocklisted else "allow"


def test_verdicts_match_reference_on_random_urls(spark):
    rng = random.Random(1)
    tlds = ["com", "net", "org", "ORG", "io"]
    sites = ["example", "Example", *[f"site{i}" for i in range(30)]]
    blocklist = {
        f"{rng.choice(['', 'www.'])}{site}.{rng.choice(tlds)}".lower()
        for site in sites * 2
    }
    url_parts = [
        ["https://", "ftp://me@", "", "a://b://"],
        ["", "www.", "a.www.", "x"],
        [f"{site}.{tld}" for site in [*sites, *["example"] * 10] for tld in tlds],
        ["", "", "", ".", ":80"],
        ["", "/", "/en/a", "/de/", "/fr/?q=/de/", "/EN/", "#/en/"],
    ]
    urls = ["".join(map(rng.choice, url_parts)) for _ in range(5000)]
    result_df = classify_urls(
        table(spark, enumerate(urls), PAGES_SCHEMA),
        table(spark, zip(blocklist), "domain string"),
        URL_RULES,
    )
    assert [row[2:6] for row in sorted(result_df.collect())] == [
        reference_verdict(url, blocklist) for url in urls
    ]
