"""Test URL rules and link-graph trust propagation. All hosts and pages are synthetic."""

import random

import numpy as np
import pytest

from recordflow import settings
from recordflow.llm import link_graph
from recordflow.llm.jobs import URL_RULES, url_verdicts
from recordflow.llm.link_graph import propagate_trust
from recordflow.llm.urls import (
    extract_host_links,
    classify_urls,
    select_seeds_by_hostname,
)
from tests.llm.corpus import table
from tests.support import (
    collect_dicts,
    make_dataframe,
    sort_rows,
    collect_sorted_rows,
    capture_staged_plans,
    read_table_rows,
)

SEEDS_SCHEMA = "host string, trusted boolean"


def page(page_id, host, *linked_hosts):
    return (
        page_id,
        f"http://{host}/",
        "".join(f'<a href="//{target}/x">x</a>' for target in linked_hosts),
    )


def test_longest_matching_rule_takes_precedence(spark):
    cases = [
        (
            "http://A.Example.ORG/es/1?x#y",
            "a.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        (
            "https://example.org/en/10",
            "example.org",
            "/en/10",
            "example.org/en/1",
            "block",
        ),
        ("https://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("https://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        ("http://example.org?/es/", "example.org", "", None, "allow"),
        ("http://example.com:80/de/", "example.com:80", "/de/", None, "allow"),
        ("ftp://É.com/de/\n?u=http://a.org/", "É.com", "/de/\n", "com/de/", "block"),
        ("http://bad.com/fr/", "bad.com", "/fr/", "com/fr/", "allow"),
        ("http://bad.com/en/", "bad.com", "/en/", None, "block"),
        ("http://" + "a." * 50_000, "a." * 50_000, "", None, "allow"),
        ("example.org/es/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    indexed_cases = [*enumerate(cases), (0, cases[0]), (None, cases[1])]
    pages_df = table(spark, "pages", [(n, case[0], None) for n, case in indexed_cases])
    classified_df = classify_urls(
        pages_df,
        make_dataframe(spark, SEEDS_SCHEMA, [("bad.com", False)]),
        URL_RULES,
        rounds=1,
    )
    actual = collect_sorted_rows(
        classified_df, "page_id", "host", "path", "rule", "verdict"
    )
    assert actual == sort_rows((n, *case[1:]) for n, case in indexed_cases)


def test_extracts_edges_from_hyperlinks_and_parent_domains(spark):
    html = (
        "<A class=x HREF='HTTPS://One.net/a'>1</A><a href=//two.net>2</a><a href='/own'>3</a>"
        "<a data-href='http://no.net'>4</a><img src='http://no.net/i'><a href='mailto:x@no.net'>"
    )
    links_df = extract_host_links(
        table(spark, "pages", [(1, "http://m.site.org/", html), (2, None, html)])
    )
    assert collect_sorted_rows(links_df) == [
        ("m.site.org", "one.net"),
        ("m.site.org", "site.org"),
        ("m.site.org", "two.net"),
        ("site.org", "m.site.org"),
    ]


@pytest.mark.parametrize("large, rounds", [(False, 12), (True, 3)])
def test_scores_match_personalized_pagerank(spark, request, large, rounds):
    if large:
        request.getfixturevalue("as_if_large")
    rng = random.Random(3)
    links = [
        (rng.randrange(40), rng.choice([0, rng.randrange(40)])) for _ in range(200)
    ]
    seeds = [(1, True), (2, True), (2, True), (0, False), (2, False)]
    adjacency = np.zeros((40, 40))
    adjacency[tuple(zip(*links))] = 1
    np.fill_diagonal(adjacency, 0)
    expected = []
    for trusted, matrix in ((True, adjacency), (False, adjacency.T)):
        seed_scores = scores = np.array(
            [float((host, trusted) in seeds) for host in range(40)]
        )
        for _ in range(rounds):
            scores = (
                0.15 * seed_scores
                + 0.85 * (scores / np.maximum(matrix.sum(axis=1), 1)) @ matrix
            )
        expected.append(scores)

    link_rows = [
        *((str(host), str(target)) for host, target in links),
        (None, "1"),
        ("1", None),
    ]
    seeds_df = make_dataframe(
        spark,
        SEEDS_SCHEMA,
        [*((str(host), trusted) for host, trusted in seeds), ("5", None)],
    )
    links_df = make_dataframe(spark, "host string, target string", link_rows)
    scores = propagate_trust(links_df, seeds_df, rounds=rounds)
    actual = np.zeros((2, 40))
    for host, trust, distrust in collect_sorted_rows(scores):
        actual[:, int(host)] = trust, distrust
    assert np.allclose(actual, expected)


def test_scores_that_fit_one_broadcast_are_not_broadcast_every_iteration(
    spark, configure, monkeypatch
):
    configure(settings.BROADCAST_BYTES.name, 200)
    plans = capture_staged_plans(monkeypatch, link_graph)
    links_df = make_dataframe(spark, "host string, target string", [("a", "b")])
    scores_df = propagate_trust(
        links_df, make_dataframe(spark, SEEDS_SCHEMA, [("a", True)]), rounds=2
    )
    assert dict(collect_sorted_rows(scores_df, "host", "trust")) == pytest.approx(
        {"a": 0.15, "b": 0.85 * 0.15}
    )
    assert "Join" in plans[-1] and "Broadcast" not in plans[-1]


def test_distrust_propagates_to_hosts_linking_to_blocked_hosts(spark):
    pages = [
        page(1, "big-casino.org", "victim.com"),
        page(2, "farm.com", "big-casino.org"),
        page(3, "victim.com"),
        page(4, "school.edu", "news.com"),
        page(5, "news.com", "pills.com"),
        page(6, "pills.com"),
        page(7, "spills.com"),
    ]
    pages_df = table(spark, "pages", pages)
    seeds_df = select_seeds_by_hostname(pages_df, ["edu", "org"], ["casino", "pills"])
    blocked_df = classify_urls(pages_df, seeds_df, rounds=4).filter("verdict = 'block'")
    assert collect_sorted_rows(blocked_df, "host") == [
        ("big-casino.org",),
        ("farm.com",),
        ("pills.com",),
    ]


def test_classifies_all_sample_pages_without_python_udfs(spark, sample_data, capsys):
    classified_df = url_verdicts(spark, sample_data)
    classified_df.explain()
    assert not {"Python", "Arrow"} & set(
        capsys.readouterr().out.replace("Eval", " ").split()
    )
    rows = collect_dicts(classified_df)
    assert len(rows) == len(read_table_rows(sample_data, "pages"))
    # In the sample data, only low-reputation hosts have a hyphen in their name.
    assert all(
        (r["verdict"] == "block") == ("-" in r["host"])
        for r in rows
        if r["rule"] is None
    )


def test_empty_input_returns_no_verdicts(spark):
    pages_df = table(spark, "pages", [])
    assert (
        classify_urls(
            pages_df, select_seeds_by_hostname(pages_df, [], []), rounds=1
        ).collect()
        == []
    )
