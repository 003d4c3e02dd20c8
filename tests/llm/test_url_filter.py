"""Tests for URL filtering. All hosts and pages are synthetic."""

from random import Random

import numpy as np
import pytest

from rowsteward.llm.queries import URL_RULES
from rowsteward.llm.url_filter import classify_urls, propagate_trust
from tests.llm.samples import add_conflicting_columns
from tests.support import to_multiset, create_dataframe, index_by_key

PAGES_SCHEMA = "page_id bigint, url string, html string"


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "https://A.Example.COM/en/X?q=/#": (
            "a.example.com",
            "/en/X",
            "example.com/en/",
            "block",
        ),
        "http://m.www.example.com/en/": (
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://badexample.com/en/a": ("badexample.com", "/en/a", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://example.com?x=/en/": ("example.com", "", None, "allow"),
        "x://net/fr/a\nb://c.com/": ("net", "/fr/a\nb://c.com/", "net/fr/", "block"),
        "http://É.net:80/es/": ("É.net:80", "/es/", None, "allow"),
        f"http://a.org/{'p' * 100_000}": ("a.org", f"/{'p' * 100_000}", None, "allow"),
        **dict.fromkeys(["example.com/en/", "", None], ("", "", None, "allow")),
    }
    pages = create_dataframe(
        spark, PAGES_SCHEMA, [(n, url, None) for n, url in enumerate(cases)] * 2
    )
    classified = classify_urls(
        add_conflicting_columns(pages, "host", "verdict"), URL_RULES
    ).drop("trust", "distrust")
    assert to_multiset(classified) == {
        (n, *expected): 2 for n, expected in enumerate(cases.values())
    }


def test_distrust_propagates_to_linking_hosts_unless_outweighed_by_trust(spark):
    html_by_host = {
        "spam.bad": '<a href="https://victim.org/">',
        "victim.org": '<a href="/local"> <img src="http://spam.bad/x">'
        + "<a " * 20_000,
        "farm.org": "<A class=x HREF='//SPAM.bad/x'>" * 3,
        "feeder.org": "<a href=http://farm.org>",
        "good.com": '<a href="http://reporter.org">',
        "reporter.org": '<a href="http://listed.org">',
        "listed.org": "",
    }
    pages = create_dataframe(
        spark,
        PAGES_SCHEMA,
        [(None, f"http://{host}/", html) for host, html in html_by_host.items()],
    )
    seeds = create_dataframe(
        spark, "host string, verdict string", [("Listed.org", "block"), (None, "block")]
    )
    classified = classify_urls(pages, {"com/": "allow", "bad": "block"}, seeds)
    verdicts = index_by_key(classified, "host", "verdict")
    blocked = {"spam.bad", "farm.org", "feeder.org", "listed.org"}
    assert verdicts == {
        host: "block" if host in blocked else "allow" for host in html_by_host
    }


def test_scores_match_exact_pagerank_solution(spark):
    rng, damping, num_hosts = Random(0), 0.2, 12
    links = {(rng.randrange(num_hosts), rng.randrange(num_hosts)) for _ in range(30)}
    seed_masses = create_dataframe(
        spark,
        "verdict string, host int, mass double",
        [("allow", 0, 1), ("block", 5, 1)],
    )
    scores = propagate_trust(
        create_dataframe(spark, "source int, target int", links),
        seed_masses,
        damping,
        tolerance=1e-3,
    )
    scores_by_host = index_by_key(scores, "host", "trust", "distrust")
    forward_adjacency = np.array(
        [[(a, b) in links for a in range(num_hosts)] for b in range(num_hosts)], float
    )
    for score_index, (adjacency, seed_host) in enumerate(
        [(forward_adjacency, 0), (forward_adjacency.T, 5)]
    ):
        transition_matrix = adjacency / np.maximum(adjacency.sum(axis=0), 1)
        expected = np.linalg.solve(
            np.eye(num_hosts) - damping * transition_matrix,
            np.eye(num_hosts)[seed_host],
        )
        actual = [scores_by_host.get(n, (0, 0))[score_index] for n in range(num_hosts)]
        assert actual == pytest.approx(expected, abs=1e-3)


def test_small_contributions_accumulate_after_high_fan_out(spark):
    link_farm = range(2, 2002)
    links = [*((0, host) for host in link_farm), *((host, 1) for host in link_farm)]
    seed_masses = create_dataframe(
        spark, "verdict string, host int, mass double", [("block", 1, 1)]
    )
    scores = propagate_trust(
        create_dataframe(spark, "source int, target int", links),
        seed_masses,
        damping=0.8,
    )
    assert index_by_key(scores, "host", "distrust")[0] == pytest.approx(0.8**2)


def test_empty_input_produces_no_verdicts(spark):
    assert classify_urls(create_dataframe(spark, PAGES_SCHEMA, []), {}).collect() == []
