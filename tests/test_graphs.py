"""Test connected components and PageRank against brute-force reference implementations."""

import random
from collections import Counter
from itertools import pairwise

import pytest

from quayline.operators import graphs
from quayline.plans.sessions import page_importance
from quayline.plans.users import link_users
from tests.support import assert_same_rows, query_fact_rows, frame, sorted_rows


def reference_connected_components(edges):
    """Map each node to its connected component by merging overlapping sets."""
    components = {}
    for nodes in edges:
        merged = frozenset().union(*(components.get(node, {node}) for node in nodes))
        components.update(dict.fromkeys(merged, merged))
    return components


def reference_page_rank(edges, iterations=20, damping=0.85):
    pages = {page for edge in edges for page in edge[:2]}
    out_weights = Counter()
    for source, _, weight in edges:
        out_weights[source] += weight
    scores = dict.fromkeys(pages, 1 / len(pages))
    for _ in range(iterations):
        contribs = dict.fromkeys(
            pages, sum(scores[page] for page in pages - out_weights.keys()) / len(pages)
        )
        for source, target, weight in edges:
            contribs[target] += scores[source] * weight / out_weights[source]
        scores = {
            page: (1 - damping) / len(pages) + damping * contrib
            for page, contrib in contribs.items()
        }
    return scores.items()


def test_linked_users(spark, data_dir):
    components = reference_connected_components(
        users for (users,) in query_fact_rows(data_dir, "users_per_session")
    )
    assert sorted_rows(link_users(spark, data_dir)) == sorted_rows(
        (user, min(component), len(component)) for user, component in components.items()
    )


def test_contraction_alone_resolves_chains_and_stars(spark, monkeypatch, as_if_large):
    monkeypatch.setattr(graphs, "LAST_STEP_EDGES", 0)
    edges = [
        *pairwise(range(60)),
        *((100, leaf) for leaf in range(101, 130)),
        (-5, 2**63 - 1),
        (200, 200),
        (1, 0),
    ]
    actual = sorted_rows(
        graphs.connected_components(frame(spark, edges, "source bigint, target bigint"))
    )
    components = {
        label: frozenset(node for node, node_label in actual if node_label == label)
        for _, label in actual
    }
    assert len(actual) == len(reference_connected_components(edges))
    assert {
        node: components[label] for node, label in actual
    } == reference_connected_components(edges)


def test_page_importance(spark, data_dir):
    actual = sorted_rows(page_importance(spark, data_dir))
    assert_same_rows(
        actual, reference_page_rank(query_fact_rows(data_dir, "page_links"))
    )
    assert sum(score for _, score in actual) == pytest.approx(1)


def test_page_rank_with_skew_and_dangling_nodes(spark, as_if_large):
    rng = random.Random(8)
    pairs = {
        (rng.choice(["", "", "hub", str(rng.randrange(15))]), str(rng.randrange(30)))
        for _ in range(120)
    }
    edges = [(source, target, rng.randrange(1, 9)) for source, target in sorted(pairs)]
    ranks_df = graphs.page_rank(
        frame(spark, edges, "source string, target string, weight bigint"), 6, 0.7
    )
    assert_same_rows(ranks_df, reference_page_rank(edges, 6, 0.7))
