import random

import numpy as np
import pytest

from rowrelay.llm import near_duplicates, sharing
from rowrelay.llm.minhash import SimilarityConfig, compute_similarity_sketch
from rowrelay.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    conflicting_columns_preserved,
    make_documents_df,
    replace_words,
    generate_text,
)
from tests.support import rows


def hashes(seed: int, count: int) -> np.ndarray:
    return np.random.default_rng(seed).integers(2**64, size=count, dtype=np.uint64)


@pytest.mark.parametrize("count", [1, 3, 50_000])
def test_sketch_fills_all_bins_within_two_rounds_per_bin(count):
    assert (compute_similarity_sketch(hashes(0, count), 64) >> 40).max() < 128


@pytest.mark.parametrize("count", [10, 2000])
def test_sketches_estimate_jaccard_similarity(count):
    estimates = []
    for elements in (hashes(seed, count) for seed in range(100)):
        left = elements[count // 10 :]
        right = elements[: -count // 10]
        estimates.append(
            (
                compute_similarity_sketch(left, 256)
                == compute_similarity_sketch(right, 256)
            ).mean()
        )
    assert np.mean(estimates) == pytest.approx(0.8, abs=0.01)
    assert np.std(estimates) < 1.2 * (0.8 * 0.2 / 256) ** 0.5


def test_union_sketch_equals_elementwise_minimum():
    small_set = hashes(1, 2)
    large_set = hashes(2, 300)
    expected = np.minimum(
        compute_similarity_sketch(small_set, 128),
        compute_similarity_sketch(large_set, 128),
    )
    assert (
        compute_similarity_sketch(np.concatenate([small_set, large_set]), 128)
        == expected
    ).all()


def test_similarity_threshold_is_inclusive():
    texts = {n: " ".join(map(str, range(n))).encode() for n in (22, 19, 18)}
    config = SimilarityConfig(3, 0.85)
    assert config.linked_labels([1, 2], [texts[22], texts[19]]) == [{1, 2}]
    assert config.linked_labels([1, 2], [texts[22], texts[18]]) == []


@pytest.mark.parametrize("few_blocks", [0, 1000], ids=["strays_sifted", "all_strays"])
def test_groups_match_brute_force_when_clusters_span_blocks(
    spark, monkeypatch, small_tasks, few_blocks
):
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 1500)
    monkeypatch.setattr(near_duplicates, "FEW_STRAY_BLOCKS", few_blocks)
    monkeypatch.setattr(sharing, "SAMPLE_SHARE", 0.5)
    rng = random.Random(0)
    base = generate_text(1, 100)
    chain_base = generate_text(2, 80)
    long_text = generate_text(3, 30_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "two\twords",
        "É",
        "é",
        long_text,
        replace_words(long_text, 29_999),
    ]
    texts += [
        replace_words(base, *rng.sample(range(0, 100, 9), 1 + n % 4)) for n in range(70)
    ]
    texts += [replace_words(chain_base, *range(0, 5 * step, 5)) for step in range(12)]
    texts += [generate_text(4, 60)] * 40 + [
        generate_text(seed, 40) for seed in range(10, 30)
    ]
    docs = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    groups_df = find_near_duplicate_groups(
        make_documents_df(spark, docs), SimilarityConfig(3, 0.85)
    )
    assert rows(groups_df) == brute_force.near_duplicate_groups(docs, 3, 85)


@pytest.fixture
def tile_rows(monkeypatch) -> list[int]:
    """Limit blocks to about four documents and record each verification pass's input row count."""
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 6000)
    row_counts = []
    original_edges_within = near_duplicates._CandidateVerifier._edges_within

    def spy_edges_within(verifier, tiles_df):
        row_counts.append(tiles_df.count())
        return original_edges_within(verifier, tiles_df)

    monkeypatch.setattr(
        near_duplicates._CandidateVerifier, "_edges_within", spy_edges_within
    )
    return row_counts


def make_near_duplicates(text: str, count: int, position: int) -> list[str]:
    return [replace_words(text, position, mark=f"copy{n}-") for n in range(count)]


def test_prunes_comparisons_between_clusters_just_below_threshold(spark, tile_rows):
    bases = [
        f"{generate_text(0, 170)} {generate_text(seed, 30, 'de')}" for seed in (1, 2, 3)
    ]
    docs = list(
        enumerate(
            text for base in bases for text in make_near_duplicates(base, 50, 100)
        )
    )
    groups_df = find_near_duplicate_groups(make_documents_df(spark, [*docs, docs[70]]))
    assert rows(groups_df.filter("kept").select("doc_id")) == [(0,), (50,), (100,)]
    assert tile_rows[1] < tile_rows[0] / 4


@pytest.mark.parametrize("max_crowds", [2, 32])
def test_merges_clusters_connected_by_single_edge(
    spark, monkeypatch, small_tasks, tile_rows, max_crowds
):
    monkeypatch.setattr(near_duplicates, "MAX_CROWDS", max_crowds)
    bases = [
        f"{generate_text(0, 180)} {generate_text(seed, 20, 'de')}" for seed in (1, 2, 3)
    ]
    copies = [
        text
        for n, base in enumerate(bases)
        for text in make_near_duplicates(base, 30 - 4 * n, 40 * n + 20)
    ]
    docs = list(enumerate([*copies, *bases[1:], generate_text(0, 150)]))
    expected = brute_force.near_duplicate_groups(docs, 5, 80)
    assert [row[0] for row in expected if row[3]] == [0, 30, 80]
    assert rows(find_near_duplicate_groups(make_documents_df(spark, docs))) == expected


def test_avoids_all_pairs_comparison_for_templated_pages(spark, tile_rows):
    docs = [
        (n, f"{generate_text(0, 75)} {generate_text(n, 25, 'de')}") for n in range(300)
    ]
    groups_df = find_near_duplicate_groups(make_documents_df(spark, docs))
    assert groups_df.filter("kept").count() == 300
    assert tile_rows[0] > 300 and tile_rows[1:] == [0]


def test_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    a, b, c = (generate_text(seed, 200) for seed in range(3))
    data = [
        (1, a),
        (1, a),
        (2, replace_words(a, 7)),
        (2, b),
        (None, b),
        (None, c),
        (3, None),
        (4, None),
    ]
    deduplicated = drop_near_duplicates(make_documents_df(spark, data)).collect()
    assert len(deduplicated) == 5 and conflicting_columns_preserved(deduplicated)
    assert {row[:2] for row in deduplicated} == {
        (1, a),
        (2, b),
        (None, c),
        (3, None),
        (4, None),
    }


def test_groups_include_duplicate_rows_and_null_ids(spark):
    data = [(5, "a b"), (5, "a b"), (None, "A  B"), (None, "c")]
    assert rows(find_near_duplicate_groups(make_documents_df(spark, data))) == [
        (None, 1, None, True),
        (None, 1, 5, False),
        (5, 1, 5, True),
        (5, 1, 5, True),
    ]
