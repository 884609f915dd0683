"""Tests for URL rule matching and propagation to aliases. All URLs are synthetic."""

import random

from panelcast.llm.queries import URL_RULES
from panelcast.llm.url_filter import RULE_SCHEMA, evaluate_urls
from panelcast.operators.relational import extend, create_local_dataframe
from tests.llm import brute_force
from tests.llm.support import listed, sort_rows


def run_url_filter(spark, pages, rules=URL_RULES, redirects=None):
    pages_df = create_local_dataframe(
        spark, pages, "page_id bigint, url string, html string"
    )
    conflicting_cols_df = extend(
        pages_df, host="1", rule="2", verdict="3", address="4", targets="5"
    )
    if redirects is not None:
        redirects = create_local_dataframe(
            spark, redirects, "url string, target string"
        )
    return evaluate_urls(
        conflicting_cols_df,
        create_local_dataframe(spark, rules, RULE_SCHEMA),
        redirects,
    )


def make_canonical_link_html(target: str) -> str:
    return f'<head><link rel="canonical" href="{target}"></head>'


def test_longest_matching_rule_takes_precedence(spark):
    long_host = "a." * 20_000 + "net"
    cases = {
        "https://A.Example.NET/en/1?x=/": (
            "a.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        "https://example.net/EN/1": ("example.net", "/EN/1", "net/", "block"),
        "https://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "http://example.com/de/#://org/fr/": (
            "example.com",
            "/de/",
            "example.com/de/",
            "block",
        ),
        "http://example.com/de": ("example.com", "/de", None, "allow"),
        "http://internet/": ("internet", "/", None, "allow"),
        "http://É.net?q": ("É.net", "", None, "allow"),
        "ftp://tie.io/a": ("tie.io", "/a", "tie.io/", "allow"),
        f"http://{long_host}/": (long_host, "/", "net/", "block"),
        "example.net/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    edge_case_rules = [("block", "tie.io", "/"), ("allow", "TIE.io", "/")]
    edge_case_rules += [("block", None, "/"), (None, "io", "")]
    pages = [(page_id, url, None) for page_id, url in enumerate(cases)]
    pages += [pages[1], (None, pages[1][1], "")]
    result_df = run_url_filter(spark, pages, [*URL_RULES, *URL_RULES, *edge_case_rules])
    expected = sort_rows((page_id, *cases[url]) for page_id, url, _ in pages)
    assert listed(result_df, "page_id", "host", "path", "rule", "verdict") == expected


def test_block_propagates_to_aliases_unless_explicitly_allowed(spark):
    meta_refresh_html = "<META content='0; URL=//b.io/x/y' HTTP-EQUIV=Refresh>"
    pages = [
        (1, "https://spam.net/offer", ""),
        (
            2,
            "https://a.io/1",
            make_canonical_link_html("http://SPAM.net:80/offer?utm_source=feed#top"),
        ),
        (3, "https://b.io/x/y", "<link href='https://a.io/1' rel=canonical />"),
        (4, "https://c.io/", meta_refresh_html),
        (5, "https://b.io/x/z/page", make_canonical_link_html("../y")),
        (6, "https://short.io/q", None),
        (
            7,
            "https://site.org/fr/copy",
            make_canonical_link_html("https://spam.net/offer"),
        ),
        (
            8,
            "https://d.io/behind",
            make_canonical_link_html("https://site.org/fr/copy"),
        ),
        (
            9,
            "https://e.io/uncrawled",
            make_canonical_link_html("https://elsewhere.net/"),
        ),
        (
            10,
            "https://f.io/",
            f"<!-- {make_canonical_link_html('https://spam.net/offer')} -->",
        ),
        (
            11,
            "https://f.io/a",
            f"<script>'{make_canonical_link_html('https://spam.net/offer')}'</script>",
        ),
        (12, "https://f.io/b", '<link rel="stylesheet" href="https://spam.net/offer">'),
        (13, "https://g.io/2", make_canonical_link_html("/1")),
        (14, "https://a.io/1?page=2", "<!--" * 20_000),
        (15, None, make_canonical_link_html("https://spam.net/offer")),
    ]
    redirects = [
        ("https://short.io/q", "https://hop.io/"),
        ("https://hop.io", "//c.io"),
        (None, None),
    ]
    results = {
        row.page_id: row
        for row in run_url_filter(spark, pages, redirects=redirects).collect()
    }
    assert {page_id for page_id in results if results[page_id].verdict == "block"} == {
        1,
        2,
        3,
        4,
        5,
        6,
        8,
        9,
    }
    assert {
        page_id for page_id in results if results[page_id].inherited_rule == "net/"
    } == {2, 3, 4, 5, 6, 8, 9}
    assert {results[page_id].alias_group for page_id in range(1, 9)} == {"a.io/1"}
    assert (results[7].rule, results[13].alias_group) == ("org/fr/", "g.io/1")


def test_verdicts_on_random_alias_graph_match_brute_force(spark):
    rng = random.Random(0)
    actions = {"a.io/": None, "spam.net/": "block", "example.net/en/": "allow"}
    sites = rng.choices(list(actions), [12, 1, 2], k=300)
    urls = [f"https://{site}{n}" for n, site in enumerate(sites)]
    links = {n: rng.randrange(300) for n in rng.sample(range(250), 70)}
    redirects = [(rng.randrange(300), rng.randrange(300)) for _ in range(70)]
    pages = [
        (n, urls[n], make_canonical_link_html(urls[links[n]]) if n in links else "")
        for n in range(250)
    ]
    result_df = run_url_filter(
        spark, pages, redirects=[(urls[src], urls[dst]) for src, dst in redirects]
    )

    components = brute_force.find_connected_components(
        [*links.items(), *redirects, *zip(range(300), range(300))]
    )
    blocked = {components[n] for n in components if actions[sites[n]] == "block"}
    inherited = ["block" if components[n] in blocked else "allow" for n in range(250)]
    expected = [(n, actions[sites[n]] or inherited[n]) for n in range(250)]
    assert {actions[sites[n]] for n in range(250) if components[n] in blocked} == set(
        actions.values()
    )
    assert listed(result_df, "page_id", "verdict") == sort_rows(expected)


def test_empty_rule_set_allows_all_urls(spark):
    assert listed(
        run_url_filter(spark, [(1, "https://spam.net/", "")], []), "verdict"
    ) == [("allow",)]
