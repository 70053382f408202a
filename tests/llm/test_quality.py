import math
import random
from collections import Counter

import pytest
import regex

from rowrelay.llm.quality import TOKEN_PATTERN, fit_log_ratios, evaluate_quality
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    conflicting_columns_preserved,
    make_documents_df,
    get_query_plan,
    generate_text,
)
from tests.support import make_df, rows

COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def test_base_counts_match_brute_force(spark, capsys):
    rng = random.Random(0)
    unique_words = [f"w{n}" for n in range(99)]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "a a a a",
        "a b c\n \n \na b c\r\na b c\n#|<>",
    ]
    texts.append(generate_text(0, 60_000))
    texts += ["".join(rng.choices("ab \n$", k=200)) for _ in range(40)]
    texts += [" ".join(unique_words[:count]) for count in (49, 50)]
    texts += [" ".join(unique_words[:count] + unique_words[:20]) for count in (59, 60)]
    scored_df = evaluate_quality(
        make_documents_df(spark, [(None, text) for text in texts]), [0] * 8
    )
    actual = scored_df.collect()
    assert len(actual) == len(texts) and conflicting_columns_preserved(actual)
    for row in actual:
        assert tuple(row[name] for name in COUNT_COLUMNS) == brute_force.quality_counts(
            row.text
        )
        assert row.kept != row.base_failed
    assert not regex.search("Python|Arrow|Pandas", get_query_plan(scored_df, capsys))


def test_score_is_mean_log_ratio_of_unigrams_and_bigrams(spark):
    def ngrams(text: str) -> list:
        tokens = regex.findall(TOKEN_PATTERN, text)
        return [*tokens, *zip(tokens, [*tokens[1:], None])]

    texts = ["a b, a b " * 9000, "a $$$ c " * 9000, "c, b"]
    buckets = 1 << 14
    raw = Counter(g for text in texts for g in ngrams(text))
    trusted = Counter(ngrams(texts[0]))
    smoothed = {g: trusted[g] + buckets * raw[g] / raw.total() for g in raw}
    ratios = {
        g: smoothed[g] / (trusted.total() + buckets) * raw.total() / raw[g] for g in raw
    }
    expected = [
        sum(math.log(ratios[g]) for g in ngrams(text)) / len(ngrams(text))
        for text in texts
    ]
    docs_df = make_documents_df(spark, enumerate(texts))
    log_ratios = fit_log_ratios(
        docs_df, make_df(spark, [(0,), (0,), (None,), (9,)], "doc_id long"), buckets
    )
    scores = rows(evaluate_quality(docs_df, log_ratios).select("doc_id", "log_ratio"))
    assert [score for _, score in scores] == pytest.approx(expected, abs=1e-5)


def test_rejects_noisy_text_and_keeps_unlabelled_clean_text(spark):
    clean_docs = [(n, generate_text(n, 600)) for n in range(300)]
    noisy_docs = [
        (n, generate_text(n, 600).replace(" ", "$$$ ")) for n in range(300, 340)
    ]
    docs_df = make_documents_df(spark, clean_docs + noisy_docs)
    scored_df = evaluate_quality(
        docs_df, fit_log_ratios(docs_df, docs_df.where("doc_id < 120"))
    )
    assert rows(scored_df.where("kept").select("doc_id")) == [(n,) for n in range(300)]


def test_log_ratios_are_zero_without_trusted_documents(spark):
    docs_df = make_documents_df(spark, [(1, "some words")])
    assert fit_log_ratios(docs_df, docs_df.limit(0), buckets=4) == [0] * 4
