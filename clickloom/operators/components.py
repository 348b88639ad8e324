"""Connected components of an undirected graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.operators import joins
from clickloom.operators.joins import salted_join
from clickloom.workspace import materialize, materialize_with_metrics


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    forward = F.struct(F.col("high").alias("node"), F.col("low").alias("other"))
    reverse = F.struct(F.col("low").alias("node"), F.col("high").alias("other"))
    return edges.select(F.inline(F.array(forward, reverse)))


def connected_components(raw_edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return ``(node, component)`` for each non-isolated node, using the minimum id as the label.

    Alternates large-star and small-star steps (Kiveris et al., 2014) until every component is a
    star rooted at its minimum node. This takes about log n iterations even on long chains, and the
    number of edges never grows.
    """
    edges = raw_edges.filter(F.col(src_col) != F.col(dst_col)).select(
        F.greatest(src_col, dst_col).alias("high"),
        F.least(src_col, dst_col).alias("low"),
    )
    while True:
        edges = materialize(edges.distinct())
        arcs = _symmetrize_edges(edges)
        nodes, metrics = materialize_with_metrics(
            arcs.groupBy("node").agg(
                F.least("node", F.min("other")).alias("component"),
                F.count("*").alias("degree"),
            ),
            unsettled=F.count_if(
                (F.col("component") < F.col("node")) & (F.col("degree") > 1)
            ),
            hubs=F.count_if(F.col("degree") > joins.HOT_ROWS),
        )
        if not metrics["unsettled"]:
            return nodes.select("node", "component")

        # A node's degree bounds its rows in both joins, so only look for hot keys if hubs exist.
        hot = None if metrics["hubs"] else []

        # Large-star: connect each node's larger neighbours to the minimum of its neighbourhood.
        larger = salted_join(
            arcs.filter(F.col("other") > F.col("node")), nodes, ["node"], hot=hot
        )
        edges = larger.select(
            F.col("other").alias("high"), F.col("component").alias("low")
        )
        edges = edges.distinct()

        # Small-star: connect each node and its smaller neighbours to its minimum neighbour.
        min_neighbours = edges.groupBy("high").agg(F.min("low").alias("lowest"))
        new_high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
            F.col("low")
        )
        edges = salted_join(edges, min_neighbours, ["high"], hot=hot).select(
            new_high.alias("high"), F.col("lowest").alias("low")
        )
