"""Test URL rules, and check trust and distrust scores against power iteration. All hosts are fictitious."""

import re

import numpy as np
import pytest

from ardoise.llm.link_graph import TOLERANCE, build_host_edges, propagate_trust
from ardoise.llm.queries import URL_RULES
from ardoise.llm.url_filter import Rule, classify_urls
from tests.compare import collect_sorted_tuples
from tests.llm.corpora import with_conflicting_columns

PAGE_SCHEMA = "page_id bigint, url string, html string"


def make_page_with_links(host, *targets):
    return f"https://{host}/page", "".join(
        f'<a href="https://{target}/">link</a>' for target in targets
    )


def test_longest_matching_rule_takes_precedence(spark, capsys):
    expected = {
        "http://A.Example.NET/en/x?y#z": (
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
        "ftp://net/": ("net", "/", "net/", "block"),
        "http://a.net?to=b://c/": ("a.net", "", None, "block"),
        "http://a.net:80/": ("a.net:80", "/", None, "allow"),
        "http://internet/": ("internet", "/", None, "allow"),
        "https://É.example.com/de/a\nb": (
            "É.example.com",
            "/de/a\nb",
            "example.com/de/",
            "block",
        ),
        "https://example.com/de": ("example.com", "/de", None, "allow"),
        "https://x.org/fr/#a/b": ("x.org", "/fr/", "org/fr/", "allow"),
        "://" + "x" * 100_000: ("x" * 100_000, "", None, "allow"),
        **dict.fromkeys([None, "", "example.net/en/"], ("", "", None, "allow")),
    }
    pages = spark.createDataFrame(
        [(page_id, url, None) for page_id, url in enumerate(expected)] * 2, PAGE_SCHEMA
    )
    classified_df = classify_urls(
        with_conflicting_columns(pages, "host path rule verdict source trust"),
        URL_RULES,
        steps=1,
    )
    actual = collect_sorted_tuples(
        classified_df, "page_id", "host", "path", "rule", "verdict"
    )
    assert actual == [
        (page_id, *values)
        for page_id, values in enumerate(expected.values())
        for _ in range(2)
    ]

    classified_df.explain()
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", capsys.readouterr().out
    )


def test_blocks_hosts_linking_to_blocked_hosts_unless_trust_is_higher(spark):
    crawl = [
        make_page_with_links("good.test", "news.test"),
        make_page_with_links("news.test", "bad.test"),
        make_page_with_links("farm.test", "bad.test"),
        make_page_with_links("feeder.test", "farm.test"),
        make_page_with_links("bad.test", "victim.test"),
        make_page_with_links("victim.test"),
        make_page_with_links("fan.test", "listed.test"),
    ]
    pages = spark.createDataFrame([(None, *page) for page in crawl], PAGE_SCHEMA)
    seeds = spark.createDataFrame(
        [("listed.test", False)], "host string, trusted boolean"
    )
    classified_df = classify_urls(
        pages,
        [Rule("allow", "good.test", "/"), Rule("block", "bad.test", "/")],
        seeds,
        steps=3,
    )
    blocked = collect_sorted_tuples(
        classified_df.where("verdict = 'block'"), "host", "rule"
    )
    assert blocked == [
        ("bad.test", "bad.test/"),
        ("fan.test", None),
        ("farm.test", None),
        ("feeder.test", None),
    ]


def test_builds_edges_from_anchors_and_parent_domains(spark):
    html = (
        '<A class=x HREF = "HTTP://B.test/x"> <a href=//c.test> <a href=\'https://b.test?q\'> <a href="/own">'
        '<link href="http://style.test"> <a data-href="http://no.test"> <a href="http://www.a.test/">'
    )
    crawl = [
        ("http://www.a.test/", "<a " * 50_000 + html),
        ("http://10.0.0.1/", ""),
        (None, html),
    ]
    edges = build_host_edges(
        spark.createDataFrame([(1, *page) for page in crawl], PAGE_SCHEMA)
    )
    assert collect_sorted_tuples(edges) == [
        ("a.test", "www.a.test"),
        *(("www.a.test", f"{host}.test") for host in "abc"),
    ]


def test_scores_match_power_iteration(spark):
    adjacency = np.random.default_rng(0).random((40, 40)) < 0.06
    adjacency[1:, 0] = True
    edges = [
        (str(source), str(target)) for source, target in np.argwhere(adjacency)
    ] * 2 + [(None, "1")]
    seeds = [
        ("1", True),
        ("2", True),
        ("2", True),
        ("0", False),
        (None, False),
        ("3", None),
    ]
    graph = spark.createDataFrame(edges, "source string, target string")
    scored_df = propagate_trust(
        graph, spark.createDataFrame(seeds, "host string, trusted boolean"), steps=4
    )
    rows_by_host = {int(row.host): row for row in scored_df.collect()}

    for column, matrix, seed_nodes in (
        ("trust", adjacency, [1, 2]),
        ("distrust", adjacency.T, [0]),
    ):
        scores = restart = 0.15 * np.isin(np.arange(40), seed_nodes)
        for _ in range(4):
            scores = (
                restart + 0.85 * (scores / np.maximum(matrix.sum(axis=1), 1)) @ matrix
            )
        assert [
            rows_by_host[host][column] if host in rows_by_host else 0
            for host in range(40)
        ] == pytest.approx(scores, abs=1e-11)


def test_distrust_propagates_to_end_of_long_chain(spark):
    pages = spark.createDataFrame(
        [
            (hop, *make_page_with_links(f"h{hop}.test", f"h{hop - 1}.test"))
            for hop in range(1, 19)
        ],
        PAGE_SCHEMA,
    )
    actual = collect_sorted_tuples(
        classify_urls(pages, [Rule("block", "h0.test", "/")]),
        "page_id",
        "verdict",
        "distrust",
    )
    assert actual == [
        (hop, "block" if hop <= 16 else "allow", pytest.approx(0.15 * 0.85**hop))
        for hop in range(1, 19)
    ]


@pytest.mark.parametrize(
    ("edges", "damping"),
    [("01 10 02 20 03 30", 0.85), ("01 12 20 23", 0.4)],
    ids=["site", "ring with a dead end"],
)
def test_scores_converge_to_closed_form_solution(spark, edges, damping):
    graph = spark.createDataFrame(
        list(map(tuple, edges.split())), "source string, target string"
    )
    seeds = spark.createDataFrame(
        [("1", True), ("3", False)], "host string, trusted boolean"
    )
    rows = sorted(propagate_trust(graph, seeds, damping).collect())

    adjacency = np.array(
        [[f"{source}{target}" in edges for target in range(4)] for source in range(4)]
    )
    for column, matrix, seed_node in (
        ("trust", adjacency, 1),
        ("distrust", adjacency.T, 3),
    ):
        damped_transition = damping * matrix.T / np.maximum(matrix.sum(axis=1), 1)
        expected = np.linalg.solve(
            np.eye(4) - damped_transition, (1 - damping) * np.eye(4)[seed_node]
        )
        assert np.abs(expected - [row[column] for row in rows]).sum() <= TOLERANCE


def test_no_pages_and_no_rules(spark):
    assert classify_urls(spark.createDataFrame([], PAGE_SCHEMA), [], steps=1).isEmpty()
