"""Test URL rules on handwritten cases, and host scores against the exact PageRank solution. All hosts are fictional."""

import re
from collections import Counter
from urllib.parse import urlsplit

import numpy as np
import pytest

from fulmen.llm.queries import URL_RULES, url_verdicts
from fulmen.llm.url_filter import (
    ALLOW,
    BLOCK,
    PropagationConfig,
    UrlRule,
    host_scores,
    classify_urls,
)
from tests.llm.corpus import with_conflicting_columns
from tests.samples import frame, rows_of

PAGES_SCHEMA = "page_id long, url string, html string"
SEEDS_SCHEMA = "host string, trust double, distrust double"


def test_parses_urls_and_applies_longest_matching_rule(spark):
    cases = {
        "https://WWW.Example.ORG/es/x?a=/b#c": (
            "www.example.org",
            "/es/x",
            "example.org/es/",
            BLOCK,
        ),
        "http://example.org/en/17": (
            "example.org",
            "/en/17",
            "example.org/en/1",
            BLOCK,
        ),
        "http://example.org/en/71": ("example.org", "/en/71", "org/", ALLOW),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", ALLOW),
        "http://a.org?x=/es/": ("a.org", "", None, ALLOW),
        "x://Ü.com/DE/#://b.com/de/": ("Ü.com", "/DE/", None, ALLOW),
        "://com/de/\n1": ("com", "/de/\n1", "com/de/", BLOCK),
        "http://tie.net/ab": ("tie.net", "/ab", "net/ab", BLOCK),
        "a.com/de/": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    pages = [(page_id, url, None) for page_id, url in enumerate(cases)]
    rules = [*URL_RULES, UrlRule(ALLOW, "net", "/ab"), UrlRule(BLOCK, "net", "/ab")]
    actual = rows_of(
        classify_urls(
            with_conflicting_columns(
                frame(spark, PAGES_SCHEMA, [(None, None, ""), *pages, pages[-1]])
            ),
            rules,
        )
    )
    assert [row[1:5] for row in actual] == [cases[None], *cases.values(), cases[None]]


def test_blocks_hosts_linking_to_blocked_hosts_unless_linked_from_trusted_hosts(spark):
    def make_links(*hosts: str) -> str:
        return "".join(
            f'<a class="x" HREF = "https://{host}/p">link</a>' for host in hosts
        )

    ignored_links = f'<!-- {make_links("bad.com")} --><script>{make_links("bad.com")}</script><a rel=nofollow href="//bad.com">'
    sites = {
        "bad.com/de/": "",
        "good.org/": make_links("vouched.net") + "x" * 2_000_000,
        "farm.net/": make_links("BAD.com", "bad.com", "farm.net"),
        "feeder.net/": make_links("farm.net"),
        "vouched.net/": make_links("bad.com"),
        "careful.net/": ignored_links + '<a href="/bad.com">',
    }
    pages_df = frame(
        spark,
        PAGES_SCHEMA,
        [(0, f"http://{address}", html) for address, html in sites.items()],
    )
    verdicts_df = classify_urls(pages_df, URL_RULES)
    assert rows_of(verdicts_df.where("verdict = 'block'"), "host") == [
        ("bad.com",),
        ("farm.net",),
        ("feeder.net",),
    ]


@pytest.mark.parametrize(
    "spread", [PropagationConfig(damping=0.3, tolerance=1e-3), PropagationConfig()]
)
def test_host_scores_match_personalised_pagerank_solution(spark, spread):
    rng, n = np.random.default_rng(0), 30
    adjacency = (rng.random((n, n)) < 0.08) & ~np.eye(n, dtype=bool)
    weights = rng.random((n, 2)) * (rng.random((n, 2)) < 0.3)
    links_df = frame(
        spark,
        "source string, target string",
        [tuple(map(str, pair)) for pair in np.argwhere(adjacency)] * 2,
    )
    seeds_df = frame(
        spark,
        SEEDS_SCHEMA,
        [(str(host), *row) for host, row in enumerate(weights)] + [(None, 1.0, None)],
    )

    actual = np.zeros((n, 2))
    for host, *scores in host_scores(links_df, seeds_df, spread).collect():
        actual[int(host)] = scores
    for signal, edges in enumerate((adjacency, adjacency.T)):
        damped_transition = (
            spread.damping * edges / np.maximum(edges.sum(axis=1, keepdims=True), 1)
        )
        expected = np.linalg.solve(
            np.eye(n) - damped_transition.T, (1 - spread.damping) * weights[:, signal]
        )
        np.testing.assert_allclose(actual[:, signal], expected, atol=spread.tolerance)


def test_pagerank_iterations_do_not_shuffle_edges(spark, many_tasks, plans_run):
    links_df = frame(spark, "source string, target string", [("a", "b"), ("b", "a")])
    host_scores(
        links_df,
        frame(spark, SEEDS_SCHEMA, [("a", 1.0, 0.0)]),
        PropagationConfig(damping=0.5, tolerance=0.2),
    )
    iteration_plans = [
        plan for plan in plans_run() if "InMemoryTableScan" in plan and "Union" in plan
    ]
    assert len(iteration_plans) == 3
    for plan in iteration_plans:
        edge_side_plan = plan[: plan.index("InMemoryTableScan")].rpartition("Join")[2]
        assert "Exchange" not in edge_side_plan


def test_job_classifies_all_pages_without_python_udfs(
    spark, sample_dir, corpus_database, plans_run
):
    rule_matches = []
    for page_id, url in corpus_database.sql(
        "SELECT page_id, url FROM pages ORDER BY ALL"
    ).fetchall():
        host, path = urlsplit(url).netloc.lower(), urlsplit(url).path
        matching_rules = [
            rule
            for rule in URL_RULES
            if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
        ]
        rule = max(matching_rules, key=lambda rule: len(rule.name), default=None)
        rule_matches.append(
            (page_id, host, path, rule and rule.name, rule and rule.verdict)
        )
    page_counts = Counter(row[1] for row in rule_matches)
    verdict_counts = Counter((row[1], row[4]) for row in rule_matches)

    # The sample has no cross-host links, so each host's scores depend only on its own seed weights.
    def get_reputation_verdict(host: str) -> str:
        trust, distrust = (
            0.15 * verdict_counts[host, verdict] / page_counts[host]
            for verdict in (ALLOW, BLOCK)
        )
        return BLOCK if distrust >= 0.01 and distrust > 2 * trust else ALLOW

    actual = rows_of(url_verdicts(spark, sample_dir))
    assert [row[:5] for row in actual] == [
        (*row[:4], row[4] or get_reputation_verdict(row[1])) for row in rule_matches
    ]
    assert not re.search("Python|Arrow|Pandas", "".join(plans_run()))
