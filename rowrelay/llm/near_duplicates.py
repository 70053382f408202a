"""Group near-duplicate documents using MinHash LSH, exact verification and connected components.

Candidate pairs are never materialized. Documents that match in an LSH band use the first of them
as their *pivot*, and all documents with the same pivot form a *candidate group*. Each task receives
a group's texts and returns only their connectivity. A group too large for one task is split into
blocks that each include the pivot, which connects a large duplicate cluster in linear time. The
*outliers* (strays) left outside the group's largest component are then compared against every
block, so no candidate is missed. When boilerplate or a second large cluster produces many
outliers, `overlap_bounds` first prunes those that provably add no edge.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowrelay.llm import sharing
from rowrelay.llm.documents import (
    DOC_KEY_COLUMNS,
    doc_key_columns,
    pack_rows,
    repartition_small_input,
    unpack_rows,
    text_or_empty,
    join_doc_attributes,
)
from rowrelay.llm.minhash import SIGNATURE_SCHEMA, SimilarityConfig
from rowrelay.llm.overlap_bounds import (
    find_overlap_candidates,
    find_cross_component_candidates,
)
from rowrelay.llm.workers import prepare_workers, iter_rows
from rowrelay.operators.graph import connected_components
from rowrelay.operators.skew import HotKeys, salted_join
from rowrelay.scratch import Scratch, release_shuffles
from rowrelay.sources.tables import union_all

# Target shingles per block, and a per-document overhead that also bounds the documents per block.
# The weight of a very long document is capped at a quarter of a block.
BLOCK_SHINGLES, DOCUMENT_SHINGLES = 250_000, 1200
# Up to this many outlier blocks, comparing them all is cheaper than pruning them first.
FEW_STRAY_BLOCKS = 4
# Maximum number of large clusters (components bigger than a block) considered per pivot. Members
# of any others are treated as ordinary outliers.
MAX_CROWDS = 32

_NODE_BLOCK_EXPR = "pmod(xxhash64(node), blocks)"


def find_near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each input row.

    `component_id` is the smallest id in the row's connected component, and `kept` is true when it
    equals the row's own id. Null texts and texts without words match nothing. Every row is
    returned, including duplicates, and is evaluated on its own text even if its id is not unique.
    A null id is used as `component_id` only if the group has no other id. Other columns are
    ignored. Texts are compared in full regardless of length. Empty input produces an empty result.
    """
    return _assign_groups(docs, similarity).selectExpr(
        "doc_id",
        "n_shingles",
        "head.doc_id AS component_id",
        "doc_id <=> head.doc_id AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each group from `find_near_duplicate_groups`.

    All columns are preserved. Ties are broken by text hash; among rows with the same id and text,
    an arbitrary one is kept.
    """
    duplicates = _assign_groups(docs, similarity).filter(
        "doc != head.doc OR variant != head.variant"
    )
    duplicates = Scratch(docs.sparkSession).keep(duplicates.select(*DOC_KEY_COLUMNS))
    release_shuffles(docs.sparkSession)
    canonical_docs = join_doc_attributes(
        pack_rows(docs, *doc_key_columns()), duplicates, "left_anti"
    )
    return unpack_rows(canonical_docs.dropDuplicates(DOC_KEY_COLUMNS))


def _assign_groups(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each row's document key and `n_shingles`, with its group's smallest key as `head`."""
    spark = docs.sparkSession
    prepare_workers(spark)
    texts = docs.select("doc_id", *doc_key_columns(), text_or_empty().alias("text"))
    signature_udf = F.arrow_udf(
        lambda text: similarity.signatures(text), SIGNATURE_SCHEMA
    )
    signatures, row_count = Scratch(spark).keep_counted(
        repartition_small_input(texts)
        .withColumn("signature", signature_udf("text"))
        .select(
            "doc_id",
            *DOC_KEY_COLUMNS,
            "signature.*",
            F.monotonically_increasing_id().alias("node"),
        )
    )
    with Scratch(spark) as scratch:
        exact_edges = scratch.keep(_link_identical_sets(signatures, row_count, scratch))
        representatives = signatures.join(
            exact_edges.selectExpr("a AS node"), "node", "left_anti"
        )
        members = scratch.keep(_build_candidate_groups(representatives, signatures))
        release_shuffles(spark)
        candidates = scratch.keep(
            join_doc_attributes(texts.drop("doc_id"), members, "left_semi")
        )
        release_shuffles(spark)
        components = _CandidateVerifier(candidates, similarity, scratch).components(
            members, exact_edges
        )

    doc_key = F.struct(*DOC_KEY_COLUMNS, "doc_id")
    canonical_keys = (
        components.join(signatures, "node")
        .groupBy("component")
        .agg(F.min(doc_key).alias("head"))
    )
    assignments = salted_join(
        components,
        Scratch(spark).keep(canonical_keys),
        ["component"],
        row_count=row_count,
    )
    return signatures.join(assignments, "node", "left").withColumn(
        "head", F.coalesce("head", doc_key)
    )


def _link_identical_sets(signed: DataFrame, count: int, scratch: Scratch) -> DataFrame:
    """Link each node `a` to the first node `b` with the same shingle set, excluding self-loops."""
    digests = signed.filter("n_shingles > 0").selectExpr("digest", "node AS a")
    digest_groups = digests.groupBy("digest").agg(
        F.expr("min(a) AS b"), F.expr("count(*) AS copies")
    )
    duplicate_groups = scratch.keep(digest_groups.filter("copies > 1"))
    joined = salted_join(digests, duplicate_groups, ["digest"], row_count=count)
    return joined.filter("a != b").select("a", "b")


def _build_candidate_groups(representatives: DataFrame, signed: DataFrame) -> DataFrame:
    def explode_bands(df: DataFrame) -> DataFrame:
        return df.selectExpr("explode(bands) AS band", "node", "node AS pivot")

    members = sharing.filter_duplicate_keys(
        representatives, explode_bands, key="band", label="pivot"
    ).distinct()
    weight_expr = (
        f"least(n_shingles + {DOCUMENT_SHINGLES}, {BLOCK_SHINGLES // 4}) AS weight"
    )
    return members.join(
        signed.selectExpr("node", *DOC_KEY_COLUMNS, weight_expr), "node"
    )


@dataclass(frozen=True)
class _CandidateVerifier:
    """Runs exact similarity checks on the `texts` within each candidate group."""

    texts: DataFrame
    similarity: SimilarityConfig
    scratch: Scratch

    def components(self, members: DataFrame, exact_edges: DataFrame) -> DataFrame:
        """Return the `component` of each `node` that has at least one edge."""
        block_counts, max_blocks = self._blocks(members, "blocks")
        hot_pivots = HotKeys.of(members, ["pivot"])
        members = hot_pivots.join(members, block_counts, ["pivot"])
        tile_expr = f"explode(if(node = pivot, sequence(0L, blocks - 1), array({_NODE_BLOCK_EXPR}))) AS tile"
        edges = self._edges_within(
            members.selectExpr("*", "node AS component", tile_expr)
        )
        components = connected_components(edges.unionByName(exact_edges))
        if max_blocks <= 1:
            return components

        multi_block_members = self.scratch.keep(
            members.filter("blocks > 1")
            .join(components, "node", "left")
            .withColumn("component", F.coalesce("component", "node"))
        )
        tiles = self._stray_tiles(multi_block_members, hot_pivots)
        new_edges, new_edge_count = self.scratch.keep_counted(self._edges_within(tiles))
        known_edges = components.selectExpr("node AS a", "component AS b")
        return (
            connected_components(known_edges.unionByName(new_edges))
            if new_edge_count
            else components
        )

    def _stray_tiles(self, members: DataFrame, hot_pivots: HotKeys) -> DataFrame:
        """Build comparison tiles: tile i * blocks + j pairs outlier block i with member block j."""
        component_sizes = members.groupBy("pivot", "component").agg(
            F.expr("sum(weight) AS size")
        )
        largest_components = component_sizes.groupBy("pivot").agg(
            F.expr("max_by(component, (size, component)) AS core")
        )
        outliers = hot_pivots.join(
            members, self.scratch.keep(largest_components), ["pivot"]
        ).filter("component != core")
        outliers = self.scratch.keep(outliers.drop("core"))
        block_counts, max_blocks = self._blocks(outliers, "stray_blocks")
        if max_blocks > FEW_STRAY_BLOCKS:
            outliers = self._without_distant_crowds(
                outliers, members, component_sizes, hot_pivots
            )
            block_counts, max_blocks = self._blocks(outliers, "stray_blocks")
        if max_blocks > FEW_STRAY_BLOCKS:
            candidates = find_overlap_candidates(
                join_doc_attributes(self.texts, members, "semi"), self.similarity
            )
            outliers = self.scratch.keep(
                outliers.join(candidates, DOC_KEY_COLUMNS, "left_semi")
            )
            block_counts, _ = self._blocks(outliers, "stray_blocks")

        row_start = "pmod(xxhash64(node, 1), stray_blocks) * blocks"
        row_tiles = f"explode(sequence({row_start}, {row_start} + blocks - 1)) AS tile"
        column_tiles = f"explode(sequence({_NODE_BLOCK_EXPR}, stray_blocks * blocks - 1, blocks)) AS tile"
        return union_all(
            hot_pivots.join(df, block_counts, ["pivot"]).selectExpr("*", tile_expr)
            for df, tile_expr in ((outliers, row_tiles), (members, column_tiles))
        )

    def _without_distant_crowds(
        self,
        outliers: DataFrame,
        members: DataFrame,
        component_sizes: DataFrame,
        hot_pivots: HotKeys,
    ) -> DataFrame:
        """Prune large-cluster members that cannot match another large cluster with the same pivot.

        Their edges to nodes outside large clusters are still found, as those nodes remain outliers.
        """
        size_window = Window.partitionBy("pivot").orderBy(
            F.desc("size"), F.desc("component")
        )
        large_clusters, pivot_count = self.scratch.keep_counted(
            component_sizes.filter(F.col("size") > BLOCK_SHINGLES)
            .withColumn("rank", F.row_number().over(size_window))
            .filter(F.col("rank") <= MAX_CROWDS)
            .groupBy("pivot")
            .agg(F.collect_list("component").alias("crowds"))
            .filter("size(crowds) > 1")
        )
        if not pivot_count:
            return outliers
        cluster_members = hot_pivots.join(members, large_clusters, ["pivot"]).filter(
            "array_contains(crowds, component)"
        )
        comparison_targets = (
            cluster_members.withColumn(
                "rival", F.expr("explode(array_remove(crowds, component))")
            )
            .groupBy(*DOC_KEY_COLUMNS, "component")
            .agg(F.collect_set("rival").alias("rivals"))
        )
        texts = join_doc_attributes(self.texts, comparison_targets).dropDuplicates(
            DOC_KEY_COLUMNS
        )
        candidates = find_cross_component_candidates(
            texts, self.similarity, self.scratch
        )
        unmatched = cluster_members.join(candidates, DOC_KEY_COLUMNS, "left_anti")
        return self.scratch.keep(
            outliers.join(unmatched, ["pivot", "node"], "left_anti")
        )

    def _blocks(self, members: DataFrame, count_col: str) -> tuple[DataFrame, int]:
        """Return the number of blocks needed for each pivot's `members`, and the maximum count."""
        block_counts = members.groupBy("pivot").agg(
            F.ceil(F.sum("weight") / BLOCK_SHINGLES).alias(count_col)
        )
        return self.scratch.keep_measured(
            block_counts, F.expr(f"coalesce(max({count_col}), 0)")
        )

    def _edges_within(self, tiles: DataFrame) -> DataFrame:
        return (
            tiles.select("pivot", "tile", "component", *DOC_KEY_COLUMNS)
            .join(self.texts, DOC_KEY_COLUMNS)
            .selectExpr("pivot", "tile", "component", "CAST(text AS BINARY)")
            .repartition("pivot", "tile")
            .sortWithinPartitions("pivot", "tile", "component")
            .mapInArrow(
                partial(_emit_verified_edges, self.similarity), "a long, b long"
            )
        )


def _emit_verified_edges(
    similarity: SimilarityConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield edges between the components verified as connected in each tile of a partition."""

    def iter_edges() -> Iterator[tuple[int, int]]:
        for _, tile_rows in groupby(iter_rows(batches), key=lambda row: row[:2]):
            labels, texts = zip(*dict.fromkeys(row[2:] for row in tile_rows))
            for connected_labels in similarity.linked_labels(labels, texts):
                min_label = min(connected_labels)
                yield from (
                    (label, min_label)
                    for label in connected_labels
                    if label != min_label
                )

    for edge_batch in batched(iter_edges(), 100_000):
        yield pa.record_batch(
            [pa.array(endpoints, pa.int64()) for endpoints in zip(*edge_batch)],
            names=["a", "b"],
        )
