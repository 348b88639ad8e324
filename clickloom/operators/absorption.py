"""Absorption probabilities of a Markov chain defined by a transition table.

The probabilities solve a sparse linear system with one equation per state, using restarted GMRES
(Saad and Schultz, 1986). Spark builds a few Krylov vectors by propagating the residual along the
transitions, with one join and aggregation per step. Only their inner products are collected to the
driver, which finds the linear combination that minimizes the residual.
"""

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.operators.joins import find_hot_keys, salted_join
from clickloom.workspace import materialize, materialize_with_metrics

_STEPS_PER_PASS = 7
_FLOWS = [f"flow_{step}" for step in range(_STEPS_PER_PASS + 1)]

# GMRES has stalled if at least this fraction of the residual norm remains after a pass.
_STALLED = 0.99


def _propagate_residual(
    edges: DataFrame, probs: DataFrame, hot: list[int]
) -> DataFrame:
    """Add one Krylov vector column per step by propagating the residual ``flow_0``."""
    for prev_col, next_col in zip(_FLOWS, _FLOWS[1:]):
        value_cols = [c for c in probs.columns if c != "state"]
        probs = (
            salted_join(
                edges, probs.withColumnRenamed("state", "target"), ["target"], hot=hot
            )
            .groupBy("state")
            .agg(
                *(
                    F.max(F.when(F.col("share") == 0, F.col(c))).alias(c)
                    for c in value_cols
                ),
                F.sum(F.col("share") * F.col(prev_col)).alias(next_col),
            )
        )
    return probs


def _min_residual_weights(gram: np.ndarray) -> list[float] | None:
    """Return the Krylov vector weights that minimize the residual, or None if GMRES has stalled."""
    diff = np.eye(len(_FLOWS), _STEPS_PER_PASS) - np.eye(
        len(_FLOWS), _STEPS_PER_PASS, -1
    )
    weights = np.linalg.lstsq(diff.T @ gram @ diff, diff.T @ gram[0], rcond=1e-12)[0]
    residual = np.eye(len(_FLOWS))[0] - diff @ weights
    return (
        weights.tolist()
        if residual @ gram @ residual < _STALLED**2 * gram[0, 0]
        else None
    )


def absorption_probabilities(
    transitions: DataFrame, tolerance: float = 1e-13
) -> DataFrame:
    """Compute the total ``weight`` and the ``success`` probability of each ``state``.

    A row ``(state, target, succeeds, weight)`` is a transition to ``target`` or, if that is null,
    to an absorbing success or failure state. Absorption must be reachable from every state. Each
    probability's error is at most ``tolerance`` times the expected number of steps to absorption.
    """
    transitions = materialize(transitions)
    weight = F.col("weight")
    is_self_loop = F.col("target").eqNullSafe(F.col("state"))
    is_success = F.col("target").isNull() & F.col("succeeds")
    # Self-loops don't affect the outcome, so exclude them from the transition probabilities.
    states = materialize(
        transitions.groupBy("state").agg(
            F.sum(weight).alias("weight"),
            F.sum(F.when(~is_self_loop, weight)).alias("leaving"),
            F.sum(F.when(is_success, weight).otherwise(0)).alias("winning"),
        )
    )
    outgoing = transitions.filter(
        F.col("target").isNotNull() & ~is_self_loop & (weight > 0)
    )
    transition_probs = salted_join(outgoing, states.drop("weight"), ["state"]).select(
        "state", "target", (weight / F.col("leaving")).alias("share")
    )
    # Zero-probability self-loops carry each state's existing values through the join.
    edges = materialize(
        transition_probs.union(states.select("state", "state", F.lit(0.0)))
    )
    hot_keys = find_hot_keys(edges, ["target"])

    probs = states.selectExpr(
        "state", "weight", "0D AS success", "winning / leaving AS flow_0"
    )
    index_pairs = list(combinations_with_replacement(range(len(_FLOWS)), 2))
    stalled = False
    while True:
        krylov_vectors, metrics = materialize_with_metrics(
            _propagate_residual(edges, probs, hot_keys),
            **{
                f"{i}_{j}": F.sum(F.col(_FLOWS[i]) * F.col(_FLOWS[j]))
                for i, j in index_pairs
            },
        )
        gram = np.zeros((len(_FLOWS), len(_FLOWS)))
        for i, j in index_pairs:
            gram[i, j] = gram[j, i] = metrics[f"{i}_{j}"] or 0
        # After a stall, fall back to the Neumann series, which is slower but always converges.
        weights = None if stalled else _min_residual_weights(gram)
        stalled = weights is None
        terms = list(zip(weights or [1.0] * _STEPS_PER_PASS, _FLOWS, _FLOWS[1:]))
        correction = sum(w * F.col(col) for w, col, _ in terms)
        residual_reduction = sum(
            w * (F.col(col) - F.col(next_col)) for w, col, next_col in terms
        )
        probs = krylov_vectors.select(
            "state",
            "weight",
            (F.col("success") + correction).alias("success"),
            (F.col("flow_0") - residual_reduction).alias("flow_0"),
        )
        if probs.filter(F.abs("flow_0") > tolerance).isEmpty():
            clamped_prob = F.least(F.greatest("success", F.lit(0.0)), F.lit(1.0))
            return probs.select("state", "weight", clamped_prob.alias("success"))
