"""Mix sources to target weights by allocating a token budget over a hierarchy such as domain >
language > source.

Each node splits its budget among its children by weight. A child that cannot fill its quota
contributes all its available tokens, and the shortfall is redistributed to its siblings. Any
shortfall they cannot cover propagates to the parent and is redistributed to the parent's siblings.
Each leaf then fills its quota from a prefix of its *epochs*: successive seeded shuffles of its
documents.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowrelay.llm.documents import pack_rows, unpack_rows, word_count
from rowrelay.scratch import Scratch

# Broadcast threshold for tables with one row per leaf. Larger tables use a shuffle join, where
# Spark splits the skewed partition of a hot leaf.
BROADCAST_BYTES = 16 << 20


@dataclass(frozen=True)
class MixingLevel:
    """A hierarchy level: the column that names its nodes, and their weights relative to siblings.

    Names missing from `weights`, including null, use `default`. A weight of 0 excludes a branch.
    """

    name: Column | str
    weights: Mapping[str, float] = field(default_factory=dict)
    default: float = 1.0

    def __post_init__(self):
        if not all(
            0 <= weight < math.inf for weight in (*self.weights.values(), self.default)
        ):
            raise ValueError("weights are finite and not negative")

    def column(self) -> Column:
        return (F.col(self.name) if isinstance(self.name, str) else self.name).cast(
            "string"
        )

    def weight_of(self, name: Column) -> Column:
        pairs = [
            F.lit(x)
            for key, weight in self.weights.items()
            for x in (key, float(weight))
        ]
        weight_map = F.create_map(*pairs).cast("map<string, double>")
        return F.coalesce(
            F.try_element_at(weight_map, name), F.lit(float(self.default))
        )


def mix_sources(
    docs: DataFrame,
    levels: Sequence[MixingLevel],
    budget: int | None = None,
    budget_share: float = 1.0,
    max_epochs: float = 1.0,
    seed: int = 0,
    tokens: Column | None = None,
) -> DataFrame:
    """Return one row per sampled document and `epoch`, with its `shuffle_key` in that epoch.

    The mix targets `budget` tokens or, if unset, `budget_share` of the corpus's tokens, capped at
    `max_epochs` passes over each leaf. `tokens` is the per-document token count and defaults to the
    word count. Documents are never split, so a leaf may exceed its quota by less than the size of
    its last document.

    A null name forms its own node. A null text or count is treated as zero tokens, and the row is
    still sampled by its shuffle position. Rows with the same id and text are counted separately
    but selected together. Other columns pass through unless an added column has the same name.
    The result is independent of input partitioning, and texts are never sorted or materialized.
    A leaf with no tokens produces no rows, and empty input produces an empty result.
    """
    if not levels or min(budget or 0, budget_share, max_epochs) < 0:
        raise ValueError("a mix needs a level, and no negative budget or epochs")
    tokens = (
        word_count(F.col("text")) if tokens is None else F.greatest(tokens, F.lit(0))
    )
    path = F.array(*(level.column() for level in levels)).alias("path")
    doc_hash = F.xxhash64(F.lit(seed), "doc_id", "text").alias("card")
    with Scratch(docs.sparkSession) as scratch:
        doc_stats, totals = scratch.keep_measured(
            docs.select(path, doc_hash, tokens.cast("long").alias("tokens")),
            F.expr("struct(count(*) AS rows, coalesce(sum(tokens), 0) AS tokens)"),
        )
        leaves, leaf_bytes = scratch.keep_measured(
            doc_stats.groupBy("path").agg(F.expr("sum(tokens) AS tokens")),
            F.expr(
                "coalesce(sum(octet_length(array_join(path, '')) + 16 * size(path) + 64), 0)"
            ),
        )
        maybe_broadcast = (
            F.broadcast if leaf_bytes <= BROADCAST_BYTES else lambda df: df
        )
        budget = round(budget_share * totals.tokens) if budget is None else budget
        quotas = scratch.keep(
            allocate_leaf_quotas(leaves, levels, budget, max_epochs)
            .filter("quota > 0")
            .selectExpr(
                "path", "quota div tokens AS epochs", "quota % tokens AS wanted"
            )
        )

        # Find the cutoff of the final, partial epoch in two passes of about sqrt(rows) rows each:
        # first the shuffle key range (`stretch`), then the exact key within that range.
        shift = 64 - max(1, totals.rows.bit_length() // 2)
        keyed_docs = (
            doc_stats.join(maybe_broadcast(quotas), "path")
            .withColumn("key", F.xxhash64("card", "epochs"))
            .withColumn("stretch", F.shiftright("key", shift))
        )
        cutoff_ranges = scratch.keep(_find_quota_cutoffs(keyed_docs, "stretch"))
        boundary_docs = keyed_docs.drop("wanted").join(
            maybe_broadcast(cutoff_ranges), ["path", "stretch"]
        )
        cutoff_keys = _find_quota_cutoffs(boundary_docs, "key").selectExpr(
            "path", "key AS last_key"
        )
        plan = Scratch(docs.sparkSession).keep(
            quotas.drop("wanted").join(cutoff_keys, "path", "left")
        )

    sampled = (
        pack_rows(docs, path, doc_hash)
        .join(maybe_broadcast(plan), "path")
        .withColumn(
            "uses", F.expr("epochs + if(xxhash64(card, epochs) <= last_key, 1, 0)")
        )
        .filter("uses > 0")
        .withColumn("epoch", F.expr("explode(sequence(0L, uses - 1))"))
    )
    return unpack_rows(
        sampled, epoch=F.col("epoch"), shuffle_key=F.xxhash64("card", "epoch")
    )


def allocate_leaf_quotas(
    leaves: DataFrame, levels: Sequence[MixingLevel], budget: int, max_epochs: float
) -> DataFrame:
    """Return each leaf's `path`, `tokens` and `quota`, allocating the full budget if possible."""
    weights = [
        level.weight_of(F.col("path")[depth]) for depth, level in enumerate(levels)
    ]
    supply = F.when(
        F.array_min(F.array(*weights)) > 0, F.floor(F.col("tokens") * max_epochs)
    )
    aggregates = F.sum(supply.otherwise(0)).alias("supply"), F.sum("tokens").alias(
        "tokens"
    )
    quotas = None
    for depth, weight in enumerate(weights):
        nodes = leaves.groupBy(F.slice("path", 1, depth + 1).alias("path")).agg(
            *aggregates
        )
        nodes = nodes.withColumns(
            {"weight": weight, "parent": F.slice("path", 1, depth)}
        )
        if quotas is None:
            nodes = nodes.withColumn("budget", F.lit(budget).cast("long"))
        else:
            nodes = nodes.join(
                quotas.selectExpr("path AS parent", "quota AS budget"), "parent"
            )
        quotas = _allocate_sibling_quotas(nodes)
    return quotas.select("path", "tokens", "quota")


def _allocate_sibling_quotas(nodes: DataFrame) -> DataFrame:
    """Allocate quotas by water-filling in supply/weight order, capping each node at its supply."""
    sibling_window = (
        "PARTITION BY parent ORDER BY try_divide(supply, weight), path ROWS BETWEEN"
    )
    over_preceding = f"OVER ({sibling_window} UNBOUNDED PRECEDING AND 1 PRECEDING)"
    over_running = f"OVER ({sibling_window} UNBOUNDED PRECEDING AND CURRENT ROW)"
    over_all = f"OVER ({sibling_window} UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
    remaining_budget = f"budget - coalesce(sum(supply) {over_preceding}, 0)"
    remaining_weight = (
        f"sum(weight) {over_all} - coalesce(sum(weight) {over_preceding}, 0)"
    )
    # Round the running total rather than each share so that no tokens are lost to rounding.
    share = "bigint(rint(rest * (upto / open)) - rint(rest * (before / open)))"
    return (
        nodes.selectExpr(
            "*",
            f"supply * ({remaining_weight}) <= ({remaining_budget}) * weight AS short",
        )
        .selectExpr(
            "*",
            f"budget - sum(if(short, supply, 0)) {over_all} AS rest",
            f"sum(if(short, 0, weight)) {over_all} AS open",
            f"sum(if(short, 0, weight)) {over_running} AS upto",
            f"coalesce(sum(if(short, 0, weight)) {over_preceding}, 0) AS before",
        )
        .selectExpr(
            "path", "tokens", f"if(short, supply, least(supply, {share})) AS quota"
        )
    )


def _find_quota_cutoffs(rows: DataFrame, order_col: str) -> DataFrame:
    """Find the `order_col` value at which each leaf's running token total reaches `wanted`.

    In the result, `wanted` is the number of tokens still needed from rows with that value.
    """
    window_spec = f"PARTITION BY path ORDER BY {order_col} ROWS UNBOUNDED PRECEDING"
    return (
        rows.groupBy("path", order_col, "wanted")
        .agg(F.expr("sum(tokens) AS tokens"))
        .withColumn(
            "wanted", F.expr(f"wanted - (sum(tokens) OVER ({window_spec}) - tokens)")
        )
        .filter("wanted BETWEEN 1 AND tokens")
        .drop("tokens")
    )
