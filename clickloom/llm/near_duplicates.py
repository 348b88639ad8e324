"""Near-duplicate detection with HyperMinHash.

Documents with identical shingle sets are deduplicated into one node, and nodes that match on a band
of their registers share an LSH bucket. To avoid enumerating all pairs in a bucket, its members are
first compared with one center node, which connects a cluster of near-duplicates in linear time.
Pairwise comparison is limited to members that remain in different components and pass an exact
prefix filter. Each comparison estimates similarity from the registers, then verifies it against the
full shingle sets.
"""

import math
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickloom.llm.bloom import broadcast_bloom_filter
from clickloom.llm.corpus import join_by_key, row_key, text_or_empty
from clickloom.llm.hyperminhash import BUCKETS, choose_band_width
from clickloom.llm.shingles import (
    keep_confirmed,
    keep_promising,
    list_shingles,
    sketch_texts,
    spell_out_sets,
)
from clickloom.operators import joins
from clickloom.operators.components import connected_components
from clickloom.operators.joins import salted_join
from clickloom.workspace import materialize, materialize_with_metrics

# Discard a pair if its estimate is more than this many standard errors below the threshold.
_ESTIMATE_MARGIN = 5

# Approximate number of nodes per tile when partitioning the nodes that contain a passage.
_TILE = 256


def _prefix_other_columns(df: DataFrame) -> DataFrame:
    return df.toDF(*(f"other_{name}" for name in df.columns))


def _links(pairs: DataFrame, sets: DataFrame, min_percent: int) -> DataFrame:
    """Return ``(key, other_key)`` for the ``(node, other_node)`` pairs that meet the threshold."""
    pairs, metrics = materialize_with_metrics(pairs, count=F.count("*"))
    hot = (
        joins.find_hot_keys(pairs, ["other_node"])
        if metrics["count"] > joins.HOT_ROWS
        else []
    )

    def join_both_sides(df: DataFrame, *columns: str) -> DataFrame:
        left_sets = sets.select("node", *columns)
        # Few nodes appear on the right side of a pair, so only shuffle their sets.
        right_nodes = df.select("other_node").distinct()
        right_sets = _prefix_other_columns(left_sets).join(
            right_nodes, "other_node", "left_semi"
        )
        with_left_sets = df.join(left_sets, "node")
        return salted_join(
            with_left_sets, right_sets, ["other_node"], hot=hot, salt_by=["node"]
        )

    threshold = min_percent / 100
    std_error = math.sqrt(threshold * (1 - threshold) / BUCKETS)
    candidates = join_both_sides(pairs, "size", "registers").mapInArrow(
        partial(keep_promising, threshold - _ESTIMATE_MARGIN * std_error),
        "node long, other_node long",
    )
    with_shingles = join_both_sides(materialize(candidates), "key", "shingles")
    return with_shingles.mapInArrow(
        partial(keep_confirmed, min_percent), with_shingles["key", "other_key"].schema
    )


def _find_bucket_members(
    unique_sketches: DataFrame,
) -> tuple[DataFrame, int, list[int]]:
    """Return the nodes that share a bucket, their count, and the hot bucket keys.

    Each node has its shared ``buckets``, the subset with more than two members (``crowded``), and a
    ``centrality``: the sum of its shared bucket sizes, highest for the original of many copies.
    """
    memberships = unique_sketches.select(
        F.xxhash64("key").alias("node"), F.explode("buckets").alias("bucket")
    )
    bucket_size = F.col("count")
    shared_buckets = materialize(
        memberships.groupBy("bucket").count().filter(bucket_size > 1)
    )
    hot_buckets = (
        shared_buckets.filter(bucket_size > joins.HOT_ROWS)
        .orderBy(bucket_size.desc())
        .limit(joins.MAX_HOT_KEYS)
    )
    hot = [key for [key] in hot_buckets.select(F.xxhash64("bucket")).collect()]
    members, metrics = materialize_with_metrics(
        salted_join(memberships, shared_buckets, ["bucket"], hot=hot)
        .groupBy("node")
        .agg(
            F.collect_list("bucket").alias("buckets"),
            F.collect_list(F.when(bucket_size > 2, F.col("bucket"))).alias("crowded"),
            F.sum(bucket_size).alias("centrality"),
        ),
        nodes=F.count("*"),
    )
    return members, metrics["nodes"], hot


def _pair_with_bucket_centers(members: DataFrame, hot: list[int]) -> DataFrame:
    """Pair each member with the most central node of each of its buckets."""
    memberships = members.select(
        "node", "centrality", F.explode("buckets").alias("bucket")
    )
    center = F.max(F.struct("centrality", "node"))["node"].alias("other_node")
    pairs = salted_join(
        memberships, memberships.groupBy("bucket").agg(center), ["bucket"], hot=hot
    )
    return (
        pairs.filter(F.col("node") != F.col("other_node"))
        .select("node", "other_node")
        .distinct()
    )


def _find_rare_passages(
    sets: DataFrame, components: DataFrame, min_percent: int, hot: list[int] | None
) -> DataFrame:
    """Return each node's passages that could be the rarest one shared by a matching pair.

    Only nodes in buckets with more than two members are considered. A ``passage`` is the set of
    shingles that occur in exactly the same nodes. ``common`` is an upper bound on a pair's overlap:
    the shingles in their rarest shared passage and in all more frequent ones. This is the
    positional prefix filter of Xiao et al. (2008), which has no false negatives.
    """
    candidate_sets = sets.filter(F.size("crowded") > 0)
    node_shingles = candidate_sets.select("node", "shingles").mapInArrow(
        list_shingles, "node long, shingle long"
    )
    shared_shingles = (
        node_shingles.groupBy("shingle")
        .agg(F.count("*").alias("holders"), F.bit_xor("node").alias("passage"))
        .filter(F.col("holders") > 1)
    )
    frequency_window = Window.partitionBy("node").orderBy(F.desc("holders"), "passage")
    return (
        salted_join(node_shingles, shared_shingles, ["shingle"], hot=hot)
        .groupBy("node", "holders", "passage")
        .count()
        .select(
            "node", "passage", F.sum("count").over(frequency_window).alias("common")
        )
        .join(candidate_sets.select("node", "key", "size", "crowded"), "node")
        .filter(100 * F.col("common") >= min_percent * F.col("size"))
        .join(
            components.select(F.xxhash64("key").alias("node"), "component"),
            "node",
            "left",
        )
        .withColumn("component", F.coalesce("component", "key"))
        .drop("key")
    )


def _find_remaining_pairs(
    passages: DataFrame, min_percent: int, hot: list[int] | None
) -> DataFrame:
    """Return pairs that share a bucket and a rare passage and could still merge two components.

    Only nodes outside a passage's largest component probe for matches. They are replicated to every
    tile of that passage.
    """

    def meets_threshold(overlap: Column, other_size_col: str) -> Column:
        return (100 + min_percent) * overlap >= min_percent * (
            F.col("size") + F.col(other_size_col)
        )

    multi_component_passages = materialize(
        passages.groupBy("passage", "component")
        .agg(F.count("*").alias("count"), F.min("size").alias("smallest"))
        .groupBy("passage")
        .agg(
            F.max(F.struct("count", "component"))["component"].alias("largest"),
            F.min("smallest").alias("smallest"),
            F.ceil(F.sum("count") / _TILE).alias("tiles"),
            F.count("*").alias("components"),
        )
        .filter(F.col("components") > 1)
    )
    is_outside_largest = (F.col("component") != F.col("largest")).alias("outside")
    candidates = (
        salted_join(passages, multi_component_passages, ["passage"], hot=hot)
        .filter(meets_threshold(F.col("common"), "smallest"))
        .select(*passages.columns, "tiles", is_outside_largest)
    )
    all_tiles = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    probe_side = candidates.filter("outside").withColumn("tile", all_tiles)
    tiled_side = _prefix_other_columns(
        candidates.withColumn("tile", F.pmod("node", "tiles"))
    )
    join_conditions = [
        F.col("passage") == F.col("other_passage"),
        F.col("tile") == F.col("other_tile"),
        meets_threshold(F.least("common", "other_common"), "other_size"),
        ~F.col("other_outside") | (F.col("node") < F.col("other_node")),
        F.col("component") != F.col("other_component"),
        F.arrays_overlap("crowded", "other_crowded"),
    ]
    return (
        probe_side.join(tiled_side, join_conditions)
        .select("node", "other_node")
        .distinct()
    )


def _find_components(edges: DataFrame) -> DataFrame:
    return connected_components(edges, *edges.columns).toDF("key", "component")


def find_near_duplicates(
    docs: DataFrame,
    *,
    min_percent: int = 80,
    shingle_words: int = 5,
    miss_chance: float = 1e-5,
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id, kept, key)`` for each ``(doc_id, text)`` row.

    Two documents match if the Jaccard similarity of their shingle sets is at least ``min_percent``
    percent. Shingles are compared by 64-bit hash. Each connected component is labeled with its
    smallest id, and that document is marked ``kept``. LSH banding misses a pair exactly at the
    threshold with probability at most ``miss_chance``.

    * A text with fewer than ``shingle_words`` words is a single shingle. Null, empty and blank
      texts have no shingles and never match. Long texts are not truncated.
    * Rows with a null id never match and are always kept. Duplicate rows get the same result.
      Different texts with the same id are separate documents, and a component keeps only one.
    * Empty input produces empty output.
    """
    if not 0 < min_percent <= 100 or shingle_words < 1:
        raise ValueError(
            "min_percent has to be from 1 to 100, and a shingle needs a word."
        )
    texts = docs.select(row_key(), text_or_empty())
    base_schema = f"key {texts.schema['key'].dataType.simpleString()}, size long"
    sketches = materialize(
        texts.mapInArrow(
            partial(
                sketch_texts,
                shingle_words,
                choose_band_width(min_percent / 100, miss_chance),
            ),
            f"{base_schema}, digest binary, buckets array<long>",
        )
    )
    size = F.col("size")
    is_matchable = (size > 0) & F.col("key.doc_id").isNotNull()
    unique_sketches = materialize(
        sketches.filter(is_matchable)
        .groupBy("size", "digest", "buckets")
        .agg(F.min("key").alias("key"))
    )

    # Skip sets so small that one extra shingle drops the similarity below the threshold. They can
    # only match exact duplicates.
    members, n_members, hot = _find_bucket_members(
        unique_sketches.filter(100 * size >= min_percent * (size + 1))
    )
    member_filter = broadcast_bloom_filter(members, F.col("node"), n_members)
    sets = materialize(
        texts.withColumn("node", F.xxhash64("key"))
        .mapInArrow(
            partial(spell_out_sets, shingle_words, member_filter),
            f"node long, {base_schema}, registers binary, shingles binary",
        )
        .dropDuplicates(["node"])
        .join(members.select("node", "crowded"), "node")
    )
    components = _find_components(
        _links(_pair_with_bucket_centers(members, hot), sets, min_percent)
    )
    # A passage occurs in at most n_members nodes, so small inputs can skip hot key detection.
    hot = None if n_members > joins.HOT_ROWS else []
    passages = materialize(_find_rare_passages(sets, components, min_percent, hot))
    extra_edges = _links(
        _find_remaining_pairs(passages, min_percent, hot), sets, min_percent
    )
    components = _find_components(components.union(extra_edges))

    labels = unique_sketches.join(components, "key", "left").select(
        "digest", F.coalesce("component", "key").alias("component")
    )
    component = F.when(is_matchable, F.col("component")).otherwise(F.col("key"))
    return salted_join(sketches.drop("buckets"), labels, ["digest"], "left").select(
        "key.doc_id",
        size.alias("n_shingles"),
        component["doc_id"].alias("component_id"),
        (component == F.col("key")).alias("kept"),
        "key",
    )


def drop_near_duplicates(docs: DataFrame, **options: float) -> DataFrame:
    """Keep one row, with all its columns, per component found by ``find_near_duplicates``.

    If several rows share the kept id and text, an arbitrary one is retained. Only keys with rows to
    drop are joined to the texts, so the texts are not shuffled if Spark can broadcast those keys,
    and are shuffled once otherwise.
    """
    key_counts = find_near_duplicates(docs, **options).groupBy("key", "kept").count()
    duplicate_keys, metrics = materialize_with_metrics(
        key_counts.filter(~F.col("kept") | (F.col("count") > 1)),
        repeated=F.count_if("kept"),
    )
    unique_docs = join_by_key(docs, duplicate_keys, row_key(), "left_anti")
    if not metrics["repeated"]:
        return unique_docs
    exact_duplicates = join_by_key(
        docs, duplicate_keys.filter("kept"), row_key(), "left_semi"
    )
    deduplicated = exact_duplicates.select(
        row_key(), F.struct("*").alias("row")
    ).dropDuplicates(["key"])
    return unique_docs.union(deduplicated.select("row.*"))
