"""Test URL rule matching and propagation across aliases. All sites and pages are synthetic."""

import pytest

from routeloom.llm.queries import URL_RULES
from routeloom.llm.url_filter import RULE_SCHEMA, apply_url_rules, extract_page_links
from tests.llm.support import table, with_colliding_columns
from tests.support.comparing import collect_sorted_tuples


@pytest.fixture
def judge(spark):
    def evaluate_urls(urls, links=(), rules=URL_RULES):
        pages = with_colliding_columns(
            table(spark, enumerate(urls), "page_id long, url string"), "host", "Verdict"
        )
        verdicts_df = apply_url_rules(
            pages,
            table(spark, rules, RULE_SCHEMA),
            table(spark, links, "one string, other string"),
        )
        return [
            row[1:]
            for row in collect_sorted_tuples(
                verdicts_df, "page_id", "host", "path", "rule", "verdict"
            )
        ]

    return evaluate_urls


def test_longest_matching_rule_takes_precedence(judge):
    expected = {
        "http://A.Example.NET/en/x?q#f": (
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://example.net/en": ("example.net", "/en", "net/", "block"),
        "http://notexample.net/en/": ("notexample.net", "/en/", "net/", "block"),
        "http://example.net?to=/en/": ("example.net", "", None, "allow"),
        "http://example.internet/": ("example.internet", "/", None, "allow"),
        "x://É.org/fr/\n://b": ("É.org", "/fr/\n://b", "org/fr/", "allow"),
        "example.net/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
        f"http://{'a.' * 100_000}net/": (f"{'a.' * 100_000}net", "/", "net/", "block"),
    }
    assert judge([*expected, *expected]) == [*expected.values()] * 2


def test_allow_takes_precedence_when_rules_tie(judge):
    rules = [
        ("a.test", "/", "block"),
        ("A.test", "/", "allow"),
        (None, None, "block"),
        ("b.test", None, "block"),
    ]
    results = judge(["http://a.test/", "http://b.test", None], rules=rules)
    assert [row[3] for row in results] == ["allow", "block", "allow"]


def test_block_propagates_to_aliases_unless_one_is_explicitly_allowed(judge):
    chain = [f"http://hop{i}.test/" for i in range(9)]
    links = [
        *zip(chain, chain[1:]),
        (chain[-1], chain[0]),
        ("https://HOP4.test#top", "http://uncrawled.example.net/"),
        ("http://mixed.test/", "http://example.com/de/1"),
        ("http://mixed.test/", "http://example.org/fr/1"),
        ("http://free.test/", "http://also-free.test/"),
        ("nonsense", "http://example.com/de/2"),
        (None, "http://example.com/de/2"),
    ]
    expected = dict.fromkeys(chain, "block") | {
        "http://hop1.test/?other=page": "allow",
        "http://mixed.test/": "allow",
        "http://example.com/de/1": "block",
        "http://free.test/": "allow",
        "nonsense": "allow",
    }
    assert [row[3] for row in judge(expected, links)] == list(expected.values())


def test_extracts_links_from_markup_only(spark):
    targets_by_html = {
        "<LINK HREF='../c?a=1&amp;b=2' REL='alternate Canonical'>": [
            "http://a.test/c?a=1&b=2"
        ],
        '<meta content="0; URL=\'//b.test/\'" http-equiv="Refresh">': [
            "http://b.test/"
        ],
        '<base href="http://c.test/d/"><link rel=canonical href=e><![broken[': [
            "http://c.test/d/e"
        ],
        '<!-- <link rel="canonical" href="/x"> --><script>"<link rel=canonical href=/y>"</script>': [],
        '<meta http-equiv="refresh" content="30"><link rel="canonical" href="http://[">': [],
        "<p>filler</p>" * 50_000
        + '<link rel="canonical" href="/last">': ["http://a.test/last"],
        '<a title="<link rel=canonical href=/x>"><textarea><link rel=canonical href=/y></textarea>': [],
        '<![broken[> 1 < 2 <p title=it\'s><link title=">" rel=canonical href=/after>': [
            "http://a.test/after"
        ],
        '<link rel=canonical href=e><base href="/first/"><base href="/second/">'
        * 2: ["http://a.test/first/e"],
        "canonical" + '<link rel="' * 50_000 + "<script <!--" * 50_000: [],
        None: [],
    }
    rows = [
        *(("http://a.test/b/page", html) for html in targets_by_html),
        (None, '<link rel="canonical" href="/z">'),
    ]
    actual = collect_sorted_tuples(
        extract_page_links(table(spark, rows, "url string, html string")), "target"
    )
    assert actual == sorted(
        (target,) for targets in targets_by_html.values() for target in targets
    )


def test_allows_all_urls_when_rules_are_empty(judge):
    assert judge(["http://a.net/"], rules=[]) == [("a.net", "/", None, "allow")]
