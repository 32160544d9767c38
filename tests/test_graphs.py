import random
import re
from collections import Counter

import pytest

from hitlake.operators import content, graphs, investigations
from hitlake.plans import security, usage
from hitlake.session import create_local_df
from tests.support.brute_force import group_rows, matching_uri_rules
from tests.support.frames import assert_rows_equal, make_log_df, make_request, read_rows


def reference_components(groups) -> dict:
    """Map each node to the set of nodes in its connected component, merging groups that overlap."""
    components: dict = {}
    for group in groups:
        merged = set(group).union(*(components.get(node, ()) for node in group))
        components.update(dict.fromkeys(merged, merged))
    return components


def reference_pagerank(links: Counter, iterations: int):
    pages = {page for link in links for page in link}
    out_degree, in_degree = (
        Counter(link[endpoint] for link in links.elements()) for endpoint in (0, 1)
    )
    scores = dict.fromkeys(pages, 1 / len(pages))
    for _ in range(iterations):
        contributions = dict.fromkeys(
            pages,
            sum(scores[page] for page in pages if not out_degree[page]) / len(pages),
        )
        for (source, target), count in links.items():
            contributions[target] += scores[source] * count / out_degree[source]
        scores = {
            page: 0.15 / len(pages) + 0.85 * contributions[page] for page in pages
        }
    return [(page, in_degree[page], out_degree[page], scores[page]) for page in pages]


def test_attack_campaigns(spark, data_dir):
    log_rows = read_rows(data_dir, "access_log")
    attacks = [
        row
        for row in log_rows
        if row["remote_addr"] is not None and matching_uri_rules(row["request_uri"])
    ]
    clients_per_uri = [
        {row["remote_addr"] for row in rows}
        for rows in group_rows(attacks, "request_uri").values()
    ]
    attack_counts = Counter(row["remote_addr"] for row in attacks)
    expected = [
        (client, min(component), len(component), attack_counts[client])
        for client, component in reference_components(clients_per_uri).items()
    ]
    assert_rows_equal(security.attack_campaigns(spark, data_dir), expected)


def test_connected_components_handles_long_chains_and_hubs(spark, large_scale_plans):
    shuffled_nodes = random.Random(5).sample(range(1000, 1100), 100)
    edges = [
        *zip(range(100), range(1, 101), strict=True),
        *zip(shuffled_nodes, shuffled_nodes[1:], strict=False),
        (7000, 7000),
    ]
    edges += [(2250, leaf) for leaf in range(2000, 2500)]
    expected = [
        (node, min(component))
        for node, component in reference_components(edges).items()
        if node != min(component)
    ]
    assert_rows_equal(
        graphs.connected_components(create_local_df(spark, edges, "a int, b int")),
        expected,
    )


def test_page_importance(spark, data_dir):
    links: Counter = Counter()
    for row in read_rows(data_dir, "access_log"):
        referer_match = re.match("https?://([^?#]*)", row["http_referer"] or "")
        if (
            referer_match
            and row["status"] == 200
            and None not in (row["host"], row["request_uri"])
        ):
            target = re.match("[^?#]*", row["host"] + row["request_uri"])[0]
            links.update(
                [(referer_match[1], target)] if referer_match[1] != target else []
            )
    result_df = usage.page_importance(spark, data_dir)
    assert_rows_equal(result_df, reference_pagerank(links, 20))
    assert result_df.groupBy().sum("score").first()[0] == pytest.approx(1)


def test_salting_hubs_preserves_pagerank_scores(spark, large_scale_plans):
    links = Counter({("home", f"p{page}"): 1 + page % 3 for page in range(200)})
    links.update((f"p{page}", "home") for page in range(0, 200, 2))
    rows = [(*link, count) for link, count in links.items()]
    links_df = create_local_df(spark, rows, "source string, target string, count long")
    assert_rows_equal(
        graphs.page_rank(links_df, iterations=6), reference_pagerank(links, 6)
    )


def test_log_without_links_or_attacks_returns_empty_results(spark):
    log_df = make_log_df(spark, [make_request(remote_addr="a", request_uri="/")])
    assert_rows_equal(content.page_importance(log_df, iterations=2), [])
    assert_rows_equal(investigations.attack_campaigns(log_df), [])
