"""Test sequence mining and graph jobs against brute-force reference implementations."""

import random
from itertools import pairwise

import numpy as np
import pytest

from clickloom.operators import absorption
from clickloom.operators.components import connected_components
from clickloom.operators.graph import page_rank, shortest_paths
from clickloom.operators.sequences import funnel_depths, compact_session_sequences
from clickloom.plans.funnel.journeys import frequent_page_sequences
from clickloom.plans.funnel.ordering import page_order_probability
from tests import brute_force
from tests.support import assert_rows, make_df, collect_sorted_rows

EDGE_SCHEMA = "source long, target long, weight long"
VISIT_SCHEMA = "session_id string, second long, page_id long, copies long"
PRODUCT_CLICKS = "FROM rows WHERE kind = 'click' AND click_product_id <> -1"


def random_visits(pages: int) -> tuple[list[tuple], dict[str, list[int]]]:
    """Generate multi-hour sessions and return their visit rows and each session's page sequence."""
    rng = random.Random(1)
    visits, paths = [], {}
    for session_id, length in enumerate([600, *range(1, 40)]):
        steps = sorted(
            {(900 * rng.randrange(40), rng.randint(1, pages)) for _ in range(length)}
        )
        session_visits = [
            (str(session_id), *step, rng.choice((1, 1, 2, 9))) for step in steps
        ]
        paths[str(session_id)] = [
            page for *_, page, count in session_visits for _ in range(count)
        ]
        visits += session_visits
    return visits, paths


def test_frequent_page_sequences(spark, source):
    paths = [[page for page, _ in rows] for rows in brute_force.sessions(source)]
    support_counts = brute_force.frequent_sequences(
        paths, max(5, -(-len(paths) // 50)), 4
    )
    expected = [
        ("-".join(map(str, pages)), len(pages), count, count / len(paths))
        for pages, count in support_counts.items()
        if len(pages) > 1
    ]
    assert_rows(frequent_page_sequences(spark, source), expected)


def test_compaction_shortens_sessions_and_preserves_subsequences(spark):
    visits, paths = random_visits(pages=5)
    compacted = dict(
        collect_sorted_rows(
            compact_session_sequences(make_df(spark, VISIT_SCHEMA, visits), 4)
        )
    )
    assert len(compacted["0"]) < len(paths["0"]) / 10
    for session_id, path in paths.items():
        expected = brute_force.frequent_sequences([path], 1, 4)
        assert (
            brute_force.frequent_sequences([list(compacted[session_id])], 1, 4)
            == expected
        )


def test_funnel_depths_handle_repeated_pages_and_multi_hour_sessions(spark):
    funnel = [3, 3, 1, 2, 1, 3]
    visits, paths = random_visits(pages=3)

    def compute_depth(path: list[int]) -> int:
        remaining_pages = iter(path)
        return sum(page in remaining_pages for page in funnel)

    expected = [(session_id, compute_depth(path)) for session_id, path in paths.items()]
    assert_rows(funnel_depths(make_df(spark, VISIT_SCHEMA, visits), funnel), expected)


def test_page_order_probability(spark, source):
    assert_rows(
        page_order_probability(spark, source), brute_force.order_probabilities(source)
    )


@pytest.mark.parametrize("stalled", [absorption._STALLED, 0])
def test_absorption_probabilities_match_dense_solver(spark, monkeypatch, stalled):
    monkeypatch.setattr(absorption, "_STALLED", stalled)
    transitions = [(state, (state + 1) % 6, False, 1) for state in range(6)]
    exits = [
        (state, None, success, 30 + 9 * state * success)
        for state in range(6)
        for success in (True, False)
    ]
    schema = "state long, target long, succeeds boolean, weight long"
    success_weights = 30 + 9 * np.arange(6)
    exact = np.linalg.solve(
        np.diag(success_weights + 31) - np.roll(np.eye(6), 1, axis=1), success_weights
    )
    expected = zip(range(6), (success_weights + 31).tolist(), exact.tolist())
    assert_rows(
        absorption.absorption_probabilities(
            make_df(spark, schema, transitions + exits)
        ),
        expected,
    )


def test_page_rank_with_dangling_nodes_spider_trap_and_salted_hub(spark, salting):
    edges = [(0, leaf, leaf) for leaf in range(1, 9)]
    edges += [(1, 0, 1), (2, 20, 1), (20, 21, 1), (21, 20, 1)]
    scores = dict(collect_sorted_rows(page_rank(make_df(spark, EDGE_SCHEMA, edges))))
    assert scores == pytest.approx(brute_force.page_rank(edges), rel=1e-3)


def test_shortest_paths_respect_edge_direction_on_long_chain(spark):
    edges = [(node, node + 1, 1) for node in range(20)] + [(20, 3, 1), (99, 0, 1)]
    paths_df = shortest_paths(
        make_df(spark, EDGE_SCHEMA, edges), make_df(spark, "node long", [(0,)])
    )
    assert_rows(
        paths_df, [(node, node, node - 1 if node else None) for node in range(21)]
    )


def test_connected_components_of_shuffled_chain_and_salted_star(spark, salting):
    chain = random.Random(2).sample(range(200), 200)
    edges = [*pairwise(chain), *((999, leaf) for leaf in range(500, 540)), (7000, 7000)]
    components_df = connected_components(
        make_df(spark, "a long, b long", edges), "a", "b"
    )
    star_labels = [(node, 500) for node in (*range(500, 540), 999)]
    assert_rows(components_df, [(node, 0) for node in chain] + star_labels)
