import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rowrelay.llm import repeats, sharing
from rowrelay.llm.arrays import lengths_to_offsets
from rowrelay.llm.repeats import find_repeats, remove_repeats
from rowrelay.llm.suffix_array import build_suffix_arrays
from tests.llm import brute_force
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    conflicting_columns_preserved,
    make_documents_df,
    replace_words,
    generate_text,
)


@settings(max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from([0, 1, 255]), max_size=40).map(bytes), min_size=1)
)
def test_suffix_arrays_match_sorted_suffixes(sequences):
    offsets = lengths_to_offsets([len(sequence) for sequence in sequences])
    expected = [
        offset + start
        for offset, sequence in zip(offsets, sequences)
        for start in sorted(range(len(sequence)), key=lambda i: sequence[i:])
    ]
    assert (
        build_suffix_arrays(
            np.frombuffer(b"".join(sequences), np.uint8), offsets
        ).tolist()
        == expected
    )


@pytest.mark.parametrize(("length", "array_bytes"), [(100, 32 << 10), (12, 300)])
def test_repeats_match_brute_force(spark, monkeypatch, length, array_bytes):
    monkeypatch.setattr(repeats, "ARRAY_BYTES", array_bytes)
    monkeypatch.setattr(sharing, "SAMPLE_SHARE", 0.5)
    rng = random.Random(0)
    passage = generate_text(1, 60, "fr")
    long_text = generate_text(2, 20_000)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        replace_words(long_text, 5, 10_000),
        passage[:45],
        passage[45:],
        "ab" * 40_000,
    ]
    texts += [
        f"{generate_text(seed, 2)} {passage} {generate_text(-seed, 3)}"
        for seed in range(150)
    ]
    texts += ["".join(rng.choices("xy", k=300)) for _ in range(5)]
    texts += [f"{n}{'0123456789' * 20}"[: length + n] for n in (0, 1, 10, 11, 12, 13)]
    texts += [
        (generate_text(n, 30, "de")[:n] * 200)[:260] for n in (1, 7, 33, 68, 69, 70, 99)
    ]
    docs = list(zip(rng.sample(range(-(2**62), 2**62, 2**44), len(texts)), texts))
    actual = find_repeats(make_documents_df(spark, docs), length).collect()
    assert conflicting_columns_preserved(actual)
    expected = brute_force.repeats(docs, length)
    assert {row.doc_id: (row.removed, row.kept) for row in actual} == expected


def test_removal_respects_utf8_boundaries_and_drops_only_emptied_documents(spark):
    passage = generate_text(1, 40)
    other_passage = generate_text(2, 40)
    data = [
        (1, f"é{passage}é"),
        (2, f"©{passage}è"),
        (3, f" {passage}\n"),
        (4, None),
        (5, " "),
    ]
    data += [(6, other_passage), (6, other_passage), (None, f"last:{other_passage}")]
    docs_df = make_documents_df(
        spark, [(*row, -1) for row in data], f"{DOCUMENT_SCHEMA}, n_chars long"
    )
    cleaned_df = remove_repeats(docs_df)
    actual = cleaned_df.orderBy("doc_id").collect()
    assert cleaned_df.dtypes == docs_df.dtypes and conflicting_columns_preserved(actual)
    assert [row[:3] for row in actual] == [
        (None, "last:", 5),
        (1, f"é{passage}é", len(passage) + 2),
        (2, "©è", 2),
        (4, None, None),
        (5, " ", 1),
        *[(6, other_passage, len(other_passage))] * 2,
    ]
