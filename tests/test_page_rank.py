"""PageRank shuffles little data, and its result doesn't depend on the graph's layout."""

from itertools import combinations

import pytest
from clickloom.operators.graph import page_rank
from tests import brute_force
from tests.support import assert_rows, make_df, collect_sorted_rows, count_shuffled_rows

EDGE_SCHEMA = "source long, target long, weight long"


def assert_page_rank_matches(spark, edges: list[tuple[int, int, int]]) -> None:
    scores = dict(collect_sorted_rows(page_rank(make_df(spark, EDGE_SCHEMA, edges))))
    assert scores == pytest.approx(brute_force.page_rank(edges), rel=1e-3)


def test_iterations_do_not_reshuffle_edges(spark, tmp_path):
    edges = [
        (source, target, 1 + target % 3)
        for source, target in combinations(range(200), 2)
    ]
    shuffled = count_shuffled_rows(
        spark, tmp_path, lambda: assert_page_rank_matches(spark, edges)
    )
    assert len(edges) <= shuffled < 2 * len(edges)


def test_empty_graph_returns_no_scores(spark):
    assert_rows(page_rank(make_df(spark, EDGE_SCHEMA, [])), [])
