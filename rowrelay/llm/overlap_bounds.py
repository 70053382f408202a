"""Prune near-duplicate candidates using shingle counts, without pairwise comparisons.

Both filters use an upper bound on a text's overlap with other texts, so they can produce false
positives but never false negatives. Their cost is linear in the number of shingles.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowrelay.llm import sharing
from rowrelay.llm.documents import DOC_KEY_COLUMNS
from rowrelay.llm.minhash import SimilarityConfig
from rowrelay.operators.skew import salted_join
from rowrelay.scratch import Scratch


def find_overlap_candidates(
    texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the document keys of `texts` whose fraction of shared shingles meets the threshold."""

    def explode_shingles(df: DataFrame) -> DataFrame:
        hashed = df.select(*DOC_KEY_COLUMNS, _hashes(similarity))
        return hashed.selectExpr(
            *DOC_KEY_COLUMNS, "size(hashes) size", "explode(hashes) shingle"
        )

    return _filter_by_overlap(
        sharing.filter_duplicate_keys(texts, explode_shingles, "shingle"), similarity
    )


def find_cross_component_candidates(
    texts: DataFrame, similarity: SimilarityConfig, scratch: Scratch
) -> DataFrame:
    """Return the document keys of `texts` that may match a text in one of their `rivals`.

    Each text belongs to one `component`, and `rivals` lists the other components to check. The
    overlap of two texts cannot exceed either text's overlap with the other's entire component, so
    it is at most the mean of those two counts. The match condition therefore splits into one term
    per text, its *slack*. A text is pruned if its slack plus the maximum slack in the other
    component is negative.
    """
    shingle_sets = scratch.keep(
        texts.select(*DOC_KEY_COLUMNS, "component", "rivals", _hashes(similarity))
    )
    component_shingles = shingle_sets.selectExpr(
        "component AS rival", "explode(hashes) AS shingle"
    ).distinct()
    probe_shingles = shingle_sets.withColumn("rival", F.explode("rivals")).selectExpr(
        *DOC_KEY_COLUMNS,
        "component",
        "rival",
        "size(hashes) AS size",
        "explode(hashes) AS shingle",
    )
    matches = salted_join(
        probe_shingles, component_shingles, ["rival", "shingle"], "left_semi"
    ).drop("shingle")
    numerator, denominator = similarity.ratio
    slack = F.expr(f"{numerator + denominator}BD * count - {2 * numerator}BD * size")
    candidates, row_count = scratch.keep_counted(
        _filter_by_overlap(matches, similarity).withColumn("slack", slack)
    )
    max_slacks = (
        candidates.groupBy("component", "rival")
        .agg(F.max("slack").alias("greatest"))
        .selectExpr("rival AS component", "component AS rival", "greatest")
    )
    joined = salted_join(
        candidates, max_slacks, ["component", "rival"], row_count=row_count
    )
    return joined.filter("slack + greatest >= 0")


def _hashes(similarity: SimilarityConfig) -> Column:
    return F.arrow_udf(lambda text: similarity.hashes(text), "array<long>")(
        "text"
    ).alias("hashes")


def _filter_by_overlap(matches: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Count identical rows and keep those where `count` / `size` meets the similarity threshold."""
    numerator, denominator = similarity.ratio
    return (
        matches.groupBy(*matches.columns)
        .count()
        .filter(f"{denominator}BD * count >= {numerator}BD * size")
    )
