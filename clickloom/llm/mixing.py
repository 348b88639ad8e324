"""Mix sources to target weights by hierarchical budget allocation, using DataFrame operations.

A token budget is allocated top-down over a tree of domains, languages and sources. Each node splits
its budget among its children by weight. If a child can't fill its allocation, the shortfall is
redistributed to its siblings. It only goes to the parent's siblings once all children are at
capacity.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickloom.llm.corpus import (
    NON_WHITESPACE_PATTERN,
    row_key,
    text_or_empty,
    with_running_total,
)
from clickloom.operators.joins import salted_join
from clickloom.workspace import materialize, materialize_with_metrics

LEVELS = ("domain", "lang", "source")


@dataclass(frozen=True)
class MixConfig:
    """Configuration for a data mix.

    ``domains`` maps each source to its domain; unlisted sources use ``default_domain``.
    ``weights`` are relative among siblings and keyed by path: ``("web",)``, ``("web", "en")`` or
    ``("web", "en", "forum")``. The default weight is 1, and a weight of 0 excludes the node.
    The budget is ``tokens`` if set, otherwise the fraction ``share`` of all tokens. No document is
    used more than ``max_epochs`` times.
    """

    domains: Mapping[str, str] = field(default_factory=dict)
    weights: Mapping[tuple[str | None, ...], float] = field(default_factory=dict)
    default_domain: str = "web"
    tokens: int | None = None
    share: float = 1.0
    max_epochs: int = 1
    seed: int = 0

    def __post_init__(self):
        if (
            min(
                self.tokens or 0,
                self.share,
                self.max_epochs - 1,
                *self.weights.values(),
            )
            < 0
        ):
            raise ValueError(
                "Weights and budget can't be negative, and one epoch is the least."
            )
        if any(not 1 <= len(path) <= len(LEVELS) for path in self.weights):
            raise ValueError(f"The key of a weight is a path along {LEVELS}.")


def _lookup_or_default(
    mapping: Mapping[tuple, object], columns: Sequence[str], default: object
) -> Column:
    if not mapping:
        return F.lit(default)
    keys = (F.array(*(F.lit(part).cast("string") for part in path)) for path in mapping)
    lookup_map = F.map_from_arrays(F.array(*keys), F.lit(list(mapping.values())))
    path = F.array(*(F.col(name).cast("string") for name in columns))
    return F.coalesce(F.try_element_at(lookup_map, path), F.lit(default))


def _weight(config: MixConfig, depth: int) -> Column:
    level_weights = {
        path: float(weight)
        for path, weight in config.weights.items()
        if len(path) == depth
    }
    return _lookup_or_default(
        level_weights, [f"leaf.{level}" for level in LEVELS[:depth]], 1.0
    )


def _allocate_to_children(children: DataFrame) -> DataFrame:
    """Split each parent's ``allowance`` among its children by ``weight``, capped at ``capacity``.

    Sorting by capacity-to-weight ratio puts saturated (``dry``) children first. The others split
    the remainder, using cumulative rounding so that no tokens are lost.
    """
    capacity = F.col("capacity")
    weight = F.col("weight")
    allowance = F.col("allowance")
    parent_window = Window.partitionBy("parent")
    ordered_window = parent_window.orderBy(capacity / weight, "node")
    running_window = ordered_window.rowsBetween(Window.unboundedPreceding, 0)
    remaining_budget = allowance - F.sum(capacity).over(running_window) + capacity
    remaining_weight = (
        F.sum(weight).over(parent_window) - F.sum(weight).over(running_window) + weight
    )
    is_saturated = F.col("dry")
    unsaturated_budget = allowance - F.sum(
        F.when(is_saturated, capacity).otherwise(0)
    ).over(parent_window)
    cumulative_budget = F.round(
        unsaturated_budget
        * F.try_divide("wet_weight", F.max("wet_weight").over(parent_window))
    )
    allocation = F.col("reached") - F.lag("reached", default=0).over(ordered_window)
    return (
        children.withColumn(
            "dry", capacity * remaining_weight <= remaining_budget * weight
        )
        .withColumn(
            "wet_weight",
            F.sum(F.when(is_saturated, 0.0).otherwise(weight)).over(running_window),
        )
        .withColumn("reached", cumulative_budget.cast("long"))
        .select(
            "node",
            F.when(is_saturated, capacity)
            .otherwise(F.least(allocation, capacity))
            .alias("budget"),
        )
    )


def allocate_budgets(
    leaves: DataFrame, config: MixConfig, total_budget: int
) -> DataFrame:
    """Add a ``budget`` column to rows of ``leaf`` (domain, lang, source) and token ``supply``.

    The budgets sum to ``total_budget``, or to the total capacity if that is smaller. Leaves that
    are excluded by a zero weight or have no tokens are dropped.
    """

    def node_path(depth: int) -> Column:
        return F.slice(F.array(*(F.col("leaf")[level] for level in LEVELS)), 1, depth)

    depths = range(1, len(LEVELS) + 1)
    eligible = leaves.filter(
        F.least("supply", *(_weight(config, depth) for depth in depths)) > 0
    )
    budgets = None
    for depth in depths:
        children = eligible.groupBy(
            node_path(depth - 1).alias("parent"),
            node_path(depth).alias("node"),
            _weight(config, depth).alias("weight"),
        ).agg((F.sum("supply") * config.max_epochs).alias("capacity"))
        if budgets is None:
            children = children.withColumn("allowance", F.lit(total_budget))
        else:
            children = children.join(budgets.toDF("parent", "allowance"), "parent")
        budgets = _allocate_to_children(children)
    return (
        eligible.withColumn("node", node_path(len(LEVELS)))
        .join(budgets, "node")
        .drop("node")
    )


def _select_key_and_leaf(
    docs: DataFrame, config: MixConfig, *columns: Column
) -> DataFrame:
    """Select each row's ``key`` and ``leaf`` along with ``columns``."""
    domains = {(source,): domain for source, domain in config.domains.items()}
    leaf = F.struct(
        _lookup_or_default(domains, ["source"], config.default_domain).alias("domain"),
        *(F.col(level).cast("string").alias(level) for level in LEVELS[1:]),
    )
    return docs.select(row_key("lang", "source"), leaf.alias("leaf"), *columns)


def _sampling_hash(config: MixConfig) -> Column:
    """Return the seeded hash that orders a leaf's rows in its final, partial epoch."""
    return F.xxhash64(F.lit(config.seed), "whole_epochs", "key").alias("draw")


def _explode_epochs(in_prefix: Column) -> Column:
    """Emit one row per full epoch, plus one for the partial epoch if ``in_prefix`` is true."""
    n_epochs = F.col("whole_epochs") + F.when(in_prefix, 1).otherwise(0)
    return F.explode(F.when(n_epochs > 0, F.sequence(F.lit(0), n_epochs - 1))).alias(
        "epoch"
    )


def _rank_documents(
    docs: DataFrame, config: MixConfig, tokens: Column | None
) -> DataFrame:
    """Compute each key's ``whole_epochs`` and whether it's in the partial epoch (``in_prefix``)."""
    if tokens is None:
        tokens = F.regexp_count(text_or_empty(), F.lit(NON_WHITESPACE_PATTERN))
    has_tokens = F.col("n_tokens") > 0
    token_counts, metrics = materialize_with_metrics(
        _select_key_and_leaf(
            docs, config, F.greatest(tokens, F.lit(0)).alias("n_tokens")
        )
        .groupBy("key", "leaf")
        .agg(
            F.count_if(has_tokens).alias("copies"), F.sum("n_tokens").alias("n_tokens")
        )
        .filter(has_tokens),
        count=F.count("*"),
        tokens=F.coalesce(F.sum("n_tokens"), F.lit(0)),
    )
    total_budget = (
        round(config.share * metrics["tokens"])
        if config.tokens is None
        else config.tokens
    )
    leaves = materialize(
        token_counts.groupBy("leaf").agg(F.sum("n_tokens").alias("supply"))
    )
    budgets = materialize(allocate_budgets(leaves, config, total_budget))

    # Full epochs include every document, so only the partial epoch needs sorting.
    hashed = (
        salted_join(token_counts, budgets, ["leaf"])
        .withColumn("whole_epochs", F.expr("int(budget div supply)"))
        .select("*", _sampling_hash(config))
    )
    ordered = with_running_total(
        hashed, ["leaf"], ["draw", "key"], "n_tokens", metrics["count"]
    )
    return ordered.withColumn(
        "in_prefix", F.col("offset") < F.col("budget") % F.col("supply")
    )


def plan_mix(
    docs: DataFrame, config: MixConfig, *, tokens: Column | None = None
) -> DataFrame:
    """Sample ``(doc_id, text, lang, source)`` rows and return one row per document and ``epoch``.

    Each leaf reads its documents in epochs, each in its own seeded order, up to and including the
    document that fills its budget under ``config``. ``tokens`` is the token count of a row and
    defaults to its word count.

    * Null languages, sources and ids are treated as regular values.
    * Texts without tokens, including nulls, are never sampled. Long texts are not truncated, so a
      leaf may exceed its budget by less than one document.
    * Duplicate rows are sampled together, as one row with their count in ``copies`` and their total
      ``n_tokens``. Ties are broken by the smaller id. Empty input produces empty output.
    """
    return _rank_documents(docs, config, tokens).select(
        "key.doc_id",
        _explode_epochs(F.col("in_prefix")),
        "leaf.*",
        "n_tokens",
        "copies",
        F.col("budget").alias("leaf_budget"),
        "key",
    )


def mix_documents(
    docs: DataFrame, config: MixConfig, *, tokens: Column | None = None
) -> DataFrame:
    """Return the rows sampled by ``plan_mix`` with all their columns, once per epoch.

    The partial epoch is a prefix identified by its last row, so only one cutoff row per leaf is
    joined to the texts. This avoids shuffling them unless there are too many leaves to broadcast.
    """
    last_sampled = F.max(F.when(F.col("in_prefix"), F.struct("draw", "key"))).alias(
        "last"
    )
    cutoffs = materialize(
        _rank_documents(docs, config, tokens)
        .groupBy("leaf", "whole_epochs")
        .agg(last_sampled)
    )
    eligible = docs.filter(
        text_or_empty().rlike(NON_WHITESPACE_PATTERN) if tokens is None else tokens > 0
    )
    keyed_docs = _select_key_and_leaf(eligible, config, F.struct("*").alias("row"))
    return (
        salted_join(keyed_docs, cutoffs, ["leaf"], salt_by=["key"])
        .select(
            "row",
            _explode_epochs(F.struct(_sampling_hash(config), "key") <= F.col("last")),
        )
        .select("row.*")
    )
