import random

import numpy as np
import pytest

from starloom.llm.jobs import URL_RULES
from starloom.llm.url_filter import UrlRule, classify_urls, propagate_trust
from starloom.session import create_small_df
from tests.llm.texts import sort_rows, collect_sorted_rows, with_clashing_columns


# All URLs and pages in this module are synthetic.
def make_pages_df(spark, rows):
    return create_small_df(spark, rows, "page_id bigint, url string, html string")


def make_html_with_links(*hosts: str) -> str:
    return "".join(
        f'<p><A class="x" HREF = "https://{host}/page">link</a>' for host in hosts
    )


def test_applies_longest_matching_rule(spark):
    cases = [
        ("https://Other.COM/x?y", "other.com", "/x", "com/", "allow"),
        (
            "http://a.example.com/en/1#top",
            "a.example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        (
            "http://m.www.example.com/en/",
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("http://b.example.com/EN/", "b.example.com", "/EN/", "com/", "allow"),
        ("ftp://net/fr/", "net", "/fr/", "net/fr/", "block"),
        ("http://c.net/es", "c.net", "/es", None, "allow"),
        ("http://É.com?next=http://d.net/es/", "É.com", "", None, "allow"),
        ("http://e.com:80/a\nb", "e.com:80", "/a\nb", None, "allow"),
        ("example.com/en/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages_df = with_clashing_columns(
        make_pages_df(spark, [(None, url, None) for url, *_ in cases * 2]),
        "host",
        "rule",
        "fit",
    )
    result_df = classify_urls(pages_df, URL_RULES)
    assert collect_sorted_rows(
        result_df, "host", "path", "rule", "verdict"
    ) == sort_rows(case[1:] for case in cases * 2)


def test_classifies_unmatched_hosts_by_their_links(spark):
    html_by_host = {
        "school.org": make_html_with_links("library.org", "library.org", "school.org"),
        "library.org": make_html_with_links("bad.org"),
        "partner.org": "<a " * 50_000 + make_html_with_links("BAD.org"),
        "friend.org": "<a href=//partner.org>",
        "bad.org": make_html_with_links("victim.org"),
        "victim.org": '<a href="/home" data-href="http://bad.org"><img src="http://bad.org/x">',
        "best-casino.org": "",
        "roads.org": "",
        "fan.org": make_html_with_links("uncrawled.org"),
    }
    pages_df = make_pages_df(
        spark,
        [
            (i, f"http://{host}/", html)
            for i, (host, html) in enumerate(html_by_host.items())
        ],
    )
    rules = [
        UrlRule("allow", "school.org"),
        UrlRule("allow", "bad.org"),
        UrlRule("block", "bad.org"),
    ]
    seeds_df = create_small_df(
        spark,
        [("Uncrawled.org", "block"), ("uncrawled.org", "allow")],
        "host string, verdict string",
    )
    verdicts = dict(
        collect_sorted_rows(
            classify_urls(pages_df, rules, seeds_df, steps=3), "host", "verdict"
        )
    )
    blocked_hosts = {
        "bad.org",
        "partner.org",
        "friend.org",
        "best-casino.org",
        "fan.org",
    }
    assert verdicts == {
        host: "block" if host in blocked_hosts else "allow" for host in html_by_host
    }


@pytest.mark.parametrize("count", [13, 1_000])
def test_blocks_hosts_linking_to_blocked_host_with_high_in_degree(spark, count):
    blocked_sites = {
        f"fan{i}.org": make_html_with_links("casino.org") for i in range(count)
    }
    blocked_sites |= {"casino.org": "", "friend.org": make_html_with_links("fan0.org")}
    allowed_sites = {
        f"reader{i}.org": make_html_with_links("library.org") for i in range(50)
    }
    allowed_sites |= {"library.org": make_html_with_links("casino.org")}
    html_by_host = blocked_sites | allowed_sites
    pages_df = make_pages_df(
        spark,
        [
            (i, f"http://{host}/", html)
            for i, (host, html) in enumerate(html_by_host.items())
        ],
    )
    verdicts = dict(
        collect_sorted_rows(
            classify_urls(pages_df, [UrlRule("allow", "library.org")]),
            "host",
            "verdict",
        )
    )
    assert list(verdicts.values()).count("block") == len(blocked_sites)
    assert verdicts == {
        host: "block" if host in blocked_sites else "allow" for host in html_by_host
    }


def test_scores_match_matrix_powers(spark):
    rng = random.Random(0)
    links = [
        (rng.randrange(90), rng.choice([0, rng.randrange(90)])) for _ in range(400)
    ]
    seeds = {"allow": [1, 2, 3], "block": [0, 4]}
    adjacency = np.zeros((90, 90))
    adjacency[tuple(zip(*links))] = 1
    np.fill_diagonal(adjacency, 0)
    expected = []
    for edges, seed_hosts in zip((adjacency, adjacency.T), seeds.values()):
        transition = 0.85 * edges / edges.sum(axis=1, keepdims=True).clip(min=1)
        expected.append(
            sum(
                0.15 * np.linalg.matrix_power(transition, power)[seed_hosts].sum(axis=0)
                for power in range(6)
            )
        )

    scores_df = propagate_trust(
        create_small_df(
            spark,
            [(str(a), str(b)) for a, b in links] + [(None, "1")],
            "host string, target string",
        ),
        create_small_df(
            spark,
            [(str(h), v) for v, hosts in seeds.items() for h in hosts],
            "host string, verdict string",
        ),
        steps=5,
    )
    actual = np.zeros((2, 90))
    for row in scores_df.collect():
        actual[:, int(row.host)] = row.trust, row.distrust
    assert actual == pytest.approx(np.array(expected))
