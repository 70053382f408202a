"""Graph algorithms over linked rows, with an iteration count logarithmic in the longest chain.

Each iteration is checkpointed to the shared folder, which truncates the lineage and limits
recomputation after an executor failure to part of one iteration.
"""

import itertools
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowrelay.model import POSITION_COLUMNS
from rowrelay.operators.changes import each_position_once
from rowrelay.operators.ordered import after, with_running
from rowrelay.operators.skew import HotKeys, salted_join
from rowrelay.scratch import Scratch


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a `component` label to each `node` of the undirected edges (a, b).

    Each iteration contracts the graph by merging every node into the minimum of itself and its
    neighbours. The ordering alternates between node id and a reseeded hash. Ordering by id
    collapses a star centred on a low id in one step. Ordering by hash eliminates a constant
    fraction of the nodes regardless of topology (Boegeholz, Brand and Todor, "In-database
    connected component analysis").
    """
    scratch, levels = Scratch(edges.sparkSession), []
    for step in itertools.count():
        canonical = edges.filter("a != b").selectExpr(
            "least(a, b) AS a", "greatest(a, b) AS b"
        )
        edges, edge_count = scratch.keep_counted(canonical.distinct())
        if levels and not edge_count:
            break
        a_is_min = f"xxhash64(a, {step}) < xxhash64(b, {step})" if step % 2 else "true"
        endpoints = edges.selectExpr(
            "explode(array(a, b)) AS node", f"if({a_is_min}, a, b) AS best"
        )
        min_node = f"min_by(best, xxhash64(best, {step}))" if step % 2 else "min(best)"
        parents = scratch.keep(
            endpoints.groupBy("node").agg(F.expr(f"{min_node} AS component"))
        )
        levels.append((parents, 2 * edge_count))
        hot_keys = HotKeys.of(endpoints, ["node"], edge_count)
        for endpoint, other in ("ab", "ba"):
            joined = hot_keys.join(
                edges, parents.withColumnRenamed("node", endpoint), [endpoint]
            )
            edges = joined.selectExpr(f"component AS {endpoint}", other)

    labels, _ = levels.pop()
    for parents, max_nodes in reversed(levels):
        parent_labels = labels.selectExpr("node AS component", "component AS final")
        joined = salted_join(parents, parent_labels, ["component"], "left", max_nodes)
        labels = joined.selectExpr("node", "coalesce(final, component) AS component")
    return scratch.keep(labels) if levels else labels


def group_linked_rows(
    rows: DataFrame, key: str, links: Mapping[str, Column]
) -> DataFrame:
    """Group rows connected, directly or transitively, by a shared value in one of the `links`.

    `rows` must be unique by `key`. Null and empty values never match. Returns each key with its
    `group_id` (the minimum key in the group) and `group_size`.
    """
    link_structs = [
        F.struct(F.lit(n).alias("link"), col.alias("value")) for n, col in links.items()
    ]
    values = rows.select(
        F.col(key).alias("a"), F.inline(F.array(*link_structs))
    ).filter("value != ''")
    # Connect rows that share a value to their minimum key, giving one edge per row, not per pair.
    min_keys = values.groupBy("link", "value").agg(
        F.expr("min(a) AS b"), F.expr("count(*) AS rows")
    )
    members = connected_components(
        salted_join(values, min_keys.filter("rows > 1"), ["link", "value"])
    )
    groups = members.groupBy("component").agg(
        F.expr("min(node) AS group_id"), F.expr("count(*) AS group_size")
    )
    grouped = salted_join(members, groups, ["component"]).withColumnRenamed("node", key)
    return (
        rows.select(key)
        .join(grouped, key, "left")
        .selectExpr(
            key,
            f"coalesce(group_id, {key}) AS group_id",
            "coalesce(group_size, 1) AS group_size",
        )
    )


def resolve_key_chains(key_changes: DataFrame) -> DataFrame:
    """Resolve each key change from `old_id` to `new_id` to the `final_id` of its chain.

    A change's successor is the first later change from its new id. `hops` counts the changes
    traversed, including itself. Positions strictly increase along a chain, so there are no cycles.
    """
    scratch = Scratch(key_changes.sparkSession)
    position = f"struct({', '.join(POSITION_COLUMNS)})"
    deduped = each_position_once(
        key_changes.select(*POSITION_COLUMNS, "old_id", "new_id")
    )
    endpoints = deduped.selectExpr(
        "*", "stack(2, old_id, true, new_id, false) AS (id, leaves)"
    )
    next_outgoing = after("nearest", F.expr(f"if(leaves, {position}, NULL)"))
    chains = (
        with_running(endpoints, ["id"], POSITION_COLUMNS, scratch, next=next_outgoing)
        .filter("NOT leaves")
        .selectExpr(
            *POSITION_COLUMNS,
            "old_id",
            "new_id",
            "new_id AS final_id",
            "1L AS hops",
            "next",
        )
    )
    while True:
        chains, pending_count = scratch.keep_measured(chains, F.count("next"))
        if not pending_count:
            return chains.drop("next")
        # Pointer jumping: skipping to the successor's `next` doubles the distance per iteration.
        successors = chains.selectExpr(
            f"{position} AS next", "struct(final_id, hops, next) AS far"
        )
        pending = chains.filter("next IS NOT NULL")
        advanced = salted_join(
            pending, successors, ["next"], row_count=pending_count
        ).selectExpr(
            *POSITION_COLUMNS,
            "old_id",
            "new_id",
            "far.final_id",
            "hops + far.hops AS hops",
            "far.next",
        )
        chains = chains.filter("next IS NULL").unionByName(advanced)
