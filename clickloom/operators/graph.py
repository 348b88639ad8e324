"""PageRank and shortest paths over distinct, directed ``(source, target, weight)`` edges."""

from functools import reduce
from itertools import count

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.operators.blocks import Arrays, Block, BlockedGraph, in_blocks
from clickloom.operators.joins import find_hot_keys, salted_join
from clickloom.workspace import materialize, materialize_with_metrics

# Number of iterations chained in one query plan before the result is materialized.
_STEPS_PER_PASS = 6

# Number of BFS level tables to accumulate before compacting them into one.
_LEVELS_PER_TABLE = 16


def _compute_inflows(block: Block) -> Arrays:
    """Sum each node's incoming contributions in a block, keeping its ``outflow`` and ``rate``."""
    arcs, nodes = block
    idx = np.flatnonzero(np.bincount(arcs["node"]))
    return {
        "node": nodes["node"][idx],
        "inflow": np.bincount(
            arcs["node"], arcs["weight"] * nodes["rate"][arcs["other"]]
        )[idx],
        "outflow": np.bincount(arcs["node"], arcs["outflow"])[idx],
        "rate": nodes["rate"][idx],
    }


def _page_rank_step(
    graph: BlockedGraph,
    scores: DataFrame,
    has_hubs: bool,
    teleport: float,
    damping: float,
) -> DataFrame:
    """Run one PageRank iteration, returning each node's new ``score`` and its ``previous`` one."""
    divisor = F.when(F.col("outflow") == 0, 1).otherwise(F.col("outflow"))
    rates = scores.select("node", (F.col("score") / divisor).alias("rate"))
    schema = (
        f"node {dict(rates.dtypes)['node']}, inflow double, outflow double, rate double"
    )
    contributions = graph.gather(rates, _compute_inflows, schema)
    if has_hubs:
        sums = (F.sum(name).alias(name) for name in ("inflow", "outflow"))
        contributions = contributions.groupBy("node").agg(
            *sums, F.max("rate").alias("rate")
        )
    return contributions.select(
        "node",
        "outflow",
        (teleport + damping * F.col("inflow")).alias("score"),
        (F.col("rate") * divisor).alias("previous"),
    )


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute each ``node``'s PageRank ``score`` with a relative error of at most ``tolerance``.

    The random walk follows a weighted edge with probability ``damping``. Otherwise, and always from
    a dangling node, it teleports to a random node. Convergence criterion: if no score changes by
    more than a fraction e of the teleport term, every score has a relative error of at most e.

    Edges are partitioned into blocks once. Each iteration shuffles only the scores.
    """
    if not 0 <= damping < 1:
        raise ValueError(
            "The scores have a limit only for a damping from 0 to below 1."
        )
    edges, edge_metrics = materialize_with_metrics(
        edges.dropna(subset=["source", "target"]), edges=F.count("*")
    )
    endpoints = F.array(
        F.struct(F.col("source").alias("node"), "weight"),
        F.struct(F.col("target").alias("node"), F.lit(0).alias("weight")),
    )
    is_dangling = F.col("outflow") == 0
    nodes, metrics = materialize_with_metrics(
        edges.select(F.inline(endpoints))
        .groupBy("node")
        .agg(F.sum("weight").alias("outflow")),
        total=F.count("*"),
        stuck=F.count_if(is_dangling),
    )
    num_nodes = metrics["total"]
    # Zero-weight self-loops retain nodes with no incoming edges and carry each node's outflow.
    loops = nodes.withColumn("other", F.col("node"))
    incoming = edges.select("target", "source", "weight").toDF(
        "node", "other", "weight"
    )
    arcs = incoming.unionByName(loops, allowMissingColumns=True).fillna(
        0, ["weight", "outflow"]
    )
    hubs = find_hot_keys(incoming, ["node"])

    scores = nodes.withColumn("score", F.lit(1.0))
    with in_blocks(arcs, edge_metrics["edges"] + num_nodes, hubs) as graph:
        while num_nodes:
            teleport = (
                (1 - damping) * metrics["total"] + damping * metrics["stuck"]
            ) / num_nodes
            for _ in range(_STEPS_PER_PASS):
                scores = _page_rank_step(graph, scores, bool(hubs), teleport, damping)
            scores, metrics = materialize_with_metrics(
                scores,
                total=F.sum("score"),
                stuck=F.sum(F.when(is_dangling, F.col("score")).otherwise(0.0)),
                change=F.max(F.abs(F.col("score") - F.col("previous"))),
            )
            # Normalizing the scores to sum to 1 may double their error.
            if metrics["change"] <= teleport * tolerance / (2 + tolerance):
                break
    total_score = scores.agg(F.sum("score")).scalar()
    return scores.select("node", (F.col("score") / total_score).alias("score"))


def shortest_paths(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Compute each reachable ``node``'s ``distance`` in edges from the nearest of ``sources``.

    ``via`` is the node's smallest predecessor on a shortest path. Runs a breadth-first search
    until the frontier is empty.
    """
    edges = materialize(edges.select("source", "target"))
    hot = find_hot_keys(edges, ["source"])
    null_predecessor = F.lit(None).cast(edges.schema["source"].dataType)
    level = sources.select("node", null_predecessor.alias("via"))
    levels: list[DataFrame] = []
    for distance in count():
        frontier, metrics = materialize_with_metrics(
            level.select("node", F.lit(distance).alias("distance"), "via"),
            nodes=F.count("*"),
        )
        levels.append(frontier)
        visited = reduce(DataFrame.unionByName, levels)
        if not metrics["nodes"]:
            return visited
        if len(levels) == _LEVELS_PER_TABLE:
            visited = materialize(visited)
            levels = [visited]
        level = (
            salted_join(
                edges,
                frontier.select(F.col("node").alias("source")),
                ["source"],
                hot=hot,
            )
            .groupBy(F.col("target").alias("node"))
            .agg(F.min("source").alias("via"))
            .join(visited, "node", "left_anti")
        )
