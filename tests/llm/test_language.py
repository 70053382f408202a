import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from rowrelay.llm.language import (
    PENALTY,
    identify_language,
    filter_by_language_score,
    train_language_model,
)
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    SYLLABLES,
    conflicting_columns_preserved,
    make_documents_df,
    generate_text,
)

LABELLED_SCHEMA = f"{DOCUMENT_SCHEMA}, lang string"
TRAINING_ROWS = [
    (n, generate_text(n, 40, language), language)
    for language in SYLLABLES
    for n in range(5)
]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(None, None, "xx"), (7, "unlabelled words", None), (8, "", "en")]
    return train_language_model(
        make_documents_df(spark, TRAINING_ROWS + invalid_rows, LABELLED_SCHEMA)
    )


def features(word: str, ngram_size: int) -> list[str]:
    if not ngram_size:
        return [word]
    padded = f" {word} " if ngram_size > 1 else word
    return [padded[i : i + ngram_size] for i in range(len(padded) - ngram_size + 1)]


def reference_costs(word: str, languages) -> list[float]:
    for ngram_size in (0, 4, 3, 2, 1):
        counts = {language: Counter() for language in languages}
        for _, text, language in TRAINING_ROWS:
            counts[language].update(
                f
                for train_word in text.split()
                for f in features(train_word, ngram_size)
            )
        if known_features := [
            f
            for f in features(word, ngram_size)
            if any(f in c for c in counts.values())
        ]:
            return [
                np.mean(
                    [
                        math.log10(c.total() / c[f]) if c[f] else PENALTY
                        for f in known_features
                    ]
                )
                for c in counts.values()
            ]


def test_scores_match_reference_ngram_backoff(model):
    texts = ["th", "Eau, OI!", "schthqu", "thingerlyowea z", "aaa", "üé yw"]
    for text, prediction in zip(texts, model.predict(pa.array(texts)).to_pylist()):
        words = [word.strip(",!") for word in text.lower().split()]
        costs = np.mean(
            [reference_costs(word, model.languages) for word in words], axis=0
        )
        likelihoods = 10 ** (-costs * math.sqrt(len(words)))
        assert prediction["lang_pred"] == model.languages[likelihoods.argmax()]
        assert prediction["score"] == pytest.approx(
            likelihoods.max() / likelihoods.sum(), abs=1e-5
        )


def test_classifies_unseen_documents_using_full_text_only(spark, model):
    data = [
        (None, generate_text(100 + n, 8, true_lang), "en", true_lang)
        for true_lang in SYLLABLES
        for n in range(30)
    ]
    data += [
        (1, f"{generate_text(0, 20_000)} {generate_text(0, 200_000, 'de')}", None, "de")
    ] * 2
    docs_df = make_documents_df(
        spark, data, f"{LABELLED_SCHEMA}, truth string"
    ).selectExpr("*", "'mine' AS Score")
    actual = identify_language(docs_df, model).collect()
    assert len(actual) == len(data) and conflicting_columns_preserved(actual)
    assert all(row.lang_pred == row.truth and 0.9 < row.score <= 1 for row in actual)


def test_texts_without_letters_are_undetermined(model):
    predictions = model.predict(
        pa.array([None, "", " 12 ... 😀", "́", "日本語"])
    ).to_pylist()
    assert [tuple(prediction.values()) for prediction in predictions] == [
        *[("und", 0)] * 4,
        ("de", 0),
    ]


def test_filter_keeps_and_relabels_only_confident_predictions(spark, model):
    data = [
        (1, generate_text(1, 9, "fr"), "en"),
        (2, "123", "en"),
        (3, None, None),
        (4, "日本語", "ja"),
    ]
    filtered = filter_by_language_score(
        make_documents_df(spark, data, LABELLED_SCHEMA), model
    ).collect()
    assert [(row.doc_id, row.lang) for row in filtered] == [
        (1, "fr")
    ] and conflicting_columns_preserved(filtered)


def test_score_stays_high_with_boilerplate_shared_across_languages(spark):
    footer = " all rights reserved" * 100
    labelled = [
        (doc_id, text + footer, language) for doc_id, text, language in TRAINING_ROWS
    ]
    model = train_language_model(make_documents_df(spark, labelled, LABELLED_SCHEMA))
    (prediction,) = model.predict(
        pa.array([generate_text(99, 15, "fr") + footer])
    ).to_pylist()
    assert prediction["lang_pred"] == "fr" and prediction["score"] > 0.9


def test_training_respects_max_entries_and_handles_empty_input(spark):
    docs_df = make_documents_df(spark, TRAINING_ROWS, LABELLED_SCHEMA)
    assert len(train_language_model(docs_df, max_entries=50).features) <= 50
    empty_model = train_language_model(docs_df.limit(0))
    assert empty_model.predict(pa.array(["word"])).to_pylist() == [
        {"lang_pred": "und", "score": 0}
    ]
