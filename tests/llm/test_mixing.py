import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from rowrelay.llm import mixing
from rowrelay.llm.mixing import MixingLevel, allocate_leaf_quotas, mix_sources
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    conflicting_columns_preserved,
    make_documents_df,
)
from tests.support import make_df, rows

SOURCE_DOCUMENT_SCHEMA = f"{DOCUMENT_SCHEMA}, source string"
MIX_LEVELS = [MixingLevel("domain", {"a": 3, "b": 1, "off": 0}), MixingLevel("source")]
LEAF_SIZES = {
    ("a", "few"): 10,
    ("a", "many"): 200,
    ("b", "x"): 500,
    ("b", None): 500,
    ("off", "x"): 9,
}


@pytest.mark.parametrize(
    ("budget", "max_epochs", "quotas"),
    [
        (16, 1, [6, 6, 2, 2, 0]),
        (200, 1, [10, 140, 25, 25, 0]),
        (401, 1, [10, 200, 95, 96, 0]),
        (400, 2.5, [25, 275, 50, 50, 0]),
        (10**15, 1, [10, 200, 500, 500, 0]),
    ],
    ids=["by_weight", "siblings_first", "then_ancestors", "epochs", "all_short"],
)
def test_reallocates_unfilled_quota_to_siblings_before_ancestors(
    spark, budget, max_epochs, quotas
):
    leaves_df = make_df(spark, LEAF_SIZES.items(), "path array<string>, tokens long")
    actual = allocate_leaf_quotas(leaves_df, MIX_LEVELS, budget, max_epochs).collect()
    assert {tuple(row.path): row.quota for row in actual} == dict(
        zip(LEAF_SIZES, quotas)
    )


def test_samples_each_leaf_in_epoch_and_shuffle_order(spark, monkeypatch):
    rng = random.Random(0)
    data = [
        (n, "w " * rng.randint(1, 30), "rare" if n < 20 else "hot") for n in range(600)
    ]
    docs_df = make_documents_df(spark, data, SOURCE_DOCUMENT_SCHEMA)
    levels = [MixingLevel("source")]
    all_rows = mix_sources(
        docs_df, levels, budget=10**9, max_epochs=4, seed=7
    ).collect()
    expected, tokens_by_source = [], Counter()
    for row in sorted(all_rows, key=lambda row: (row.epoch, row.shuffle_key)):
        if tokens_by_source[row.source] < 800:
            tokens_by_source[row.source] += len(row.text) // 2
            expected.append((row.doc_id, row.epoch))
    assert len(all_rows) == 2400 and conflicting_columns_preserved(all_rows)
    assert max(epoch for _, epoch in expected) >= 2

    monkeypatch.setattr(mixing, "BROADCAST_BYTES", 0)
    mixed_dfs = [
        mix_sources(docs_df.repartition(5), levels, 1600, max_epochs=4, seed=s)
        for s in (7, 8)
    ]
    same_seed, other_seed = (rows(df.select("doc_id", "epoch")) for df in mixed_dfs)
    assert same_seed == sorted(expected) != other_seed


def test_handles_null_empty_and_duplicate_rows(spark):
    data = [
        (None, "a b", None),
        (1, None, None),
        (2, "", "blank"),
        *[(3, "w " * 99_999, "x")] * 2,
    ]
    mixed_df = mix_sources(
        make_documents_df(spark, data, SOURCE_DOCUMENT_SCHEMA), [MixingLevel("source")]
    )
    assert rows(mixed_df.select("doc_id", "epoch")) == [
        (None, 0),
        (1, 0),
        (3, 0),
        (3, 0),
    ]


def test_accepts_custom_token_count_column(spark):
    docs_df = make_documents_df(
        spark, [(n, None, "x") for n in range(10)], SOURCE_DOCUMENT_SCHEMA
    )
    assert (
        mix_sources(
            docs_df, [MixingLevel("source")], budget=21, tokens=F.lit(10)
        ).count()
        == 3
    )


def test_rejects_negative_weight():
    with pytest.raises(ValueError):
        MixingLevel("source", {"x": -1})
