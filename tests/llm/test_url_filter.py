"""Tests for URL rules and block propagation to aliases. All pages and sites are synthetic."""

from urllib.parse import urljoin

from ringrank.llm import urls
from ringrank.llm.corpus import read_table
from ringrank.llm.queries import URL_RULES, url_verdicts
from ringrank.llm.url_filter import filter_urls, create_rule_table
from ringrank.sources.literals import create_literal_df
from tests.llm.corpora import collect_sorted_rows, with_conflicting_columns
from tests.support import collect_by_key, sample_folder

PAGE_SCHEMA = "page_id bigint, url string, html string"
BLOCKED_URL = "http://bad.net/x?a=1&b=2"


def by_the_rules(url):
    host_and_path = (url or "").partition("://")[2].partition("?")[0].partition("#")[0]
    host, slash, path = host_and_path.partition("/")
    host, path = host.encode().lower().decode(), slash + path
    matching_rules = [
        (len(domain + prefix), domain + prefix, verdict)
        for verdict, domain, prefix in URL_RULES
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    return host, path, *max(matching_rules, default=(0, None, "allow"))[1:]


def canonical_link_html(target):
    return f'<html><head><LINK href="{target.replace("&", "&amp;")}" rel=canonical></head></html>'


def meta_refresh_html(target):
    return f"<meta http-equiv='Refresh' content='0; URL={target}'>"


def run_url_filter(spark, rows, rules=URL_RULES, redirects=None):
    pages_df = with_conflicting_columns(create_literal_df(spark, rows, PAGE_SCHEMA))
    return filter_urls(pages_df, create_rule_table(spark, rules), redirects)


def test_parses_edge_case_urls_and_applies_longest_matching_rule(spark):
    edge_cases = [
        None,
        "",
        "a.net/x",
        "://",
        "http://net",
        "http://net/",
        "http://internet/",
        "x://.net/",
    ]
    edge_cases += [
        "http://A.Example.NET/en/É?x#y",
        "http://É.example.net/EN/",
        "http://example.net/en",
    ]
    edge_cases += [
        "http://a.net:80/",
        "http://a.net./",
        "http://a.org?/fr/",
        "http://a.org/fr/#/",
    ]
    edge_cases += [
        "http://badexample.com/de/",
        "http://a.io/?u=http://b.net/",
        "?://example.com/de/\nx",
    ]
    edge_cases += ["a://\n", "http://" + "a." * 20_000 + "net/" + "p" * 50_000]
    result_df = run_url_filter(
        spark, [(page_id, url, None) for page_id, url in enumerate(edge_cases)]
    )
    expected = dict(enumerate(map(by_the_rules, edge_cases)))
    parsed = collect_by_key(result_df, "page_id", "host", "path", "rule")
    assert parsed == {page_id: row[:3] for page_id, row in expected.items()}
    matched_verdicts = collect_by_key(
        result_df.filter("rule IS NOT NULL"), "page_id", "verdict"
    )
    assert matched_verdicts == {
        page_id: row[3] for page_id, row in expected.items() if row[2]
    }


def test_url_verdicts_query_matches_reference_implementation(spark):
    folder = sample_folder("sf0.01")
    page_urls = collect_by_key(read_table(spark, folder, "pages"), "page_id", "url")
    actual = collect_by_key(
        url_verdicts(spark, folder), "page_id", "host", "path", "rule", "verdict"
    )
    assert actual == {page_id: by_the_rules(url) for page_id, url in page_urls.items()}


def test_blocks_propagate_to_aliases_unless_explicitly_allowed(spark):
    blocked_by_alias = {
        "https://a.io/direct": canonical_link_html(BLOCKED_URL),
        "https://a.io/deep/relative": meta_refresh_html("../direct#top"),
        "http://A.io:80/direct": None,
        "https://b.io/named-by-a-blocked-page": "",
        "https://c.io/through-an-allowed-page": canonical_link_html(
            "//good.org/fr/page"
        ),
        "https://d.io/by-the-crawler": None,
        "https://e.io/late-in-a-long-page": "<p>text</p>" * 50_000
        + canonical_link_html(BLOCKED_URL),
        **{
            f"https://hop.io/{n}": meta_refresh_html(
                str(n + 1) if n < 40 else BLOCKED_URL
            )
            for n in range(41)
        },
        **{f"https://fan.io/{n}": canonical_link_html(BLOCKED_URL) for n in range(100)},
    }
    allowed = {
        "https://good.org/fr/page": canonical_link_html(BLOCKED_URL),
        "https://f.io/1": canonical_link_html("2"),
        "https://f.io/2": canonical_link_html("1"),
        "https://f.io/self": canonical_link_html("#"),
        "https://f.io/other-query": canonical_link_html("http://A.io/direct?q"),
        "https://f.io/link": f'<a href="{BLOCKED_URL}"></a><link rel="stylesheet" href="{BLOCKED_URL}">',
        "https://f.io/hidden": f"<!-- {canonical_link_html(BLOCKED_URL)} --><script>{meta_refresh_html(BLOCKED_URL)}</script>",
        "no-host": canonical_link_html(BLOCKED_URL),
        None: canonical_link_html(BLOCKED_URL),
    }
    blocked_by_rule = {
        "https://spam.net/": canonical_link_html("https://b.io/named-by-a-blocked-page")
    }
    pages = [*blocked_by_alias.items(), *blocked_by_rule.items(), *allowed.items()]
    redirect_rows = [
        ("https://d.io/by-the-crawler", BLOCKED_URL),
        (None, BLOCKED_URL),
        ("https://f.io/1", None),
    ]
    redirects = create_literal_df(spark, redirect_rows, "url string, target string")
    actual = run_url_filter(
        spark, [(n, *page) for n, page in enumerate(pages)], redirects=redirects
    )
    actual = collect_by_key(actual, "page_id", "verdict", "blocked_alias")
    assert {
        pages[n][0] for n, (verdict, _) in actual.items() if verdict == "allow"
    } == set(allowed)
    assert len(actual) == len(pages) and actual[0] == ("block", BLOCKED_URL)


def test_ties_resolve_to_allow_and_every_row_gets_a_verdict(spark):
    rules = [("block", "a.io", "/"), ("allow", "a.io", "/")]
    rules += [("block", None, "/"), (None, "io", "/")]
    rows = [
        (1, "http://a.io/", None),
        (1, "http://a.io/", None),
        (None, "http://b.io/", None),
    ]
    actual = collect_sorted_rows(
        run_url_filter(spark, rows, rules), "page_id", "rule", "verdict"
    )
    assert actual == [
        (None, None, "allow"),
        (1, "a.io/", "allow"),
        (1, "a.io/", "allow"),
    ]


def test_relative_url_resolution_matches_urljoin(spark):
    links = [
        "g",
        "./g",
        "g/",
        "/g",
        "//h/g",
        "?y",
        "g?y#s",
        ".",
        "..",
        "../g",
        "../../../g",
    ]
    bases = ["https://a/b/c/d?q", "https://a/b/", "https://a"]
    pairs = [(base, link) for base in bases for link in links]
    links_df = create_literal_df(spark, pairs, "base string, link string")
    actual = links_df.selectExpr(urls.resolve("base", "link")).collect()
    assert [url for (url,) in actual] == [urljoin(*pair) for pair in pairs]


def test_handles_empty_input(spark):
    assert run_url_filter(spark, [], rules=[]).isEmpty()
