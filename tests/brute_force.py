"""Brute-force reference implementations for jobs without a SQL specification."""

from collections import Counter, defaultdict
from datetime import timedelta
from itertools import groupby

import numpy as np

from tests.support import collect_sorted_rows, query_specification


def sessions(source: str) -> list[list[tuple[int, bool]]]:
    """Return each session's actions in time order as ``(page_id, is_order)`` pairs."""
    query = "SELECT session_id, acted_at, page_id, kind = 'order' FROM rows"
    rows = sorted(
        collect_sorted_rows(query_specification(source, "session_actions", query))
    )
    return [
        [row[2:] for row in group] for _, group in groupby(rows, lambda row: row[0])
    ]


def frequent_sequences(
    paths: list[list], min_count: int, max_length: int
) -> dict[tuple, int]:
    """Return the support count of each subsequence found in at least ``min_count`` paths."""
    support = {}

    def extend_prefix(prefix: tuple, suffixes: list[list]) -> None:
        for item, count in Counter(
            item for seq in suffixes for item in set(seq)
        ).items():
            if count >= min_count:
                support[(*prefix, item)] = count
                if len(prefix) + 1 < max_length:
                    projected = [
                        seq[seq.index(item) + 1 :] for seq in suffixes if item in seq
                    ]
                    extend_prefix((*prefix, item), projected)

    extend_prefix((), paths)
    return support


def order_probabilities(source: str) -> list[tuple[int, int, float]]:
    outcomes = defaultdict(Counter)
    for rows in sessions(source):
        for (page, is_order), next_row in zip(rows, [*rows[1:], ("leave",)]):
            outcomes[page]["order" if is_order else next_row[0]] += 1
            if is_order:
                break
    pages = sorted(outcomes)
    counts = np.array(
        [[outcomes[page][target] for target in (*pages, "order")] for page in pages]
    )
    transition_probs = counts / [[outcomes[page].total()] for page in pages]
    order_probs = np.linalg.solve(
        np.eye(len(pages)) - transition_probs[:, :-1], transition_probs[:, -1]
    )
    return [
        (page, outcomes[page].total(), float(prob))
        for page, prob in zip(pages, order_probs)
    ]


def page_rank(edges: list[tuple[int, int, int]]) -> dict[int, float]:
    nodes = sorted({node for edge in edges for node in edge[:2]})
    node_index = {node: i for i, node in enumerate(nodes)}
    transitions = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        transitions[node_index[source], node_index[target]] = weight
    transitions[transitions.sum(axis=1) == 0] = 1
    transitions /= transitions.sum(axis=1, keepdims=True)
    teleport = np.full(len(nodes), 0.15 / len(nodes))
    return dict(
        zip(nodes, np.linalg.solve(np.eye(len(nodes)) - 0.85 * transitions.T, teleport))
    )


def shortest_paths(edges: list[tuple], start: int) -> dict[int, tuple[int, int | None]]:
    visited, frontier, distance = {start: (0, None)}, {start}, 0
    while frontier:
        distance += 1
        out_edges = [
            edge[:2] for edge in edges if edge[0] in frontier and edge[1] not in visited
        ]
        for source, target in sorted(out_edges):
            visited.setdefault(target, (distance, source))
        frontier = {target for _, target in out_edges}
    return visited


def modularity(edges: list[tuple[int, int, int]], community_by_node: dict) -> float:
    total_weight = sum(weight for *_, weight in edges)
    internal_weight, volumes = 0, Counter()
    for source, target, weight in edges:
        internal_weight += weight * (
            community_by_node[source] == community_by_node[target]
        )
        volumes[community_by_node[source]] += weight
        volumes[community_by_node[target]] += weight
    return internal_weight / total_weight - sum(
        (volume / (2 * total_weight)) ** 2 for volume in volumes.values()
    )


def _clicks_by_arrival(source: str) -> list[tuple]:
    query = "SELECT received_at, record_id, day, user_id, ad_id FROM rows"
    return sorted(collect_sorted_rows(query_specification(source, "ad_clicks", query)))


def guard(
    source: str, initial_blacklist: set[str], initial_counts: dict[str, int]
) -> tuple[dict, dict]:
    """Replay the click log in five-second micro-batches and return the blacklist and counters."""
    blacklist = dict.fromkeys(initial_blacklist)
    counters = {}

    def get_batch_start(click: tuple):
        return click[0].replace(second=click[0].second // 5 * 5, microsecond=0)

    for batch_start, batch in groupby(_clicks_by_arrival(source), get_batch_start):
        for key in [click[2:] for click in batch if click[3] not in blacklist]:
            counters[key] = (
                counters.get(key, initial_counts.get("_".join(map(str, key)), 0)) + 1
            )
            if counters[key] >= 100:
                blacklist[key[1]] = batch_start
    return blacklist, counters


def expiring_bans(source: str, threshold: int = 100) -> list[tuple]:
    counters = Counter()
    latest_bans = {}
    bans = []
    blocked_counts = Counter()
    for received_at, record_id, day, user_id, ad_id in _clicks_by_arrival(source):
        if user_id in latest_bans and received_at < latest_bans[user_id][-1]:
            blocked_counts[latest_bans[user_id]] += 1
            continue
        counters[day, user_id, ad_id] += 1
        if counters[day, user_id, ad_id] >= threshold:
            latest_bans[user_id] = (
                record_id,
                user_id,
                ad_id,
                received_at,
                received_at + timedelta(hours=24),
            )
            bans.append(latest_bans[user_id])
    return [(*ban, blocked_counts[ban]) for ban in bans]
