"""Identify languages from whole words, backing off to progressively shorter character n-grams.

Implements the method of Jauhiainen, Linden and Jauhiainen ("HeLI, a word-based backoff method for
language identification"). A word is a lowercased run of letters and marks. If it is in any
language's vocabulary, its cost per language is its negative log frequency in that language.
Otherwise its cost is the mean over its in-vocabulary n-grams, at the longest length that has a
match. The cost of a text is the mean cost of its words.
"""

import sys
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache, cached_property, partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowrelay.llm import arrays
from rowrelay.llm.documents import (
    pack_rows,
    repartition_small_input,
    unpack_rows,
    text_or_empty,
)
from rowrelay.llm.workers import prepare_workers, iter_batch_slices
from rowrelay.scratch import Scratch

UNDETERMINED = "und"
MAX_LANGUAGES = 512
# The cost (negative log10 probability) of a feature seen only in other languages.
PENALTY = 7.0

_WHOLE_WORD = 0
_SLICE_BYTES = 512 << 10


@dataclass(frozen=True)
class LanguageModel:
    """A cost matrix with a row per hashed word or n-gram in `features` and a column per language."""

    languages: tuple[str, ...]
    longest_ngram: int
    features: np.ndarray
    costs: np.ndarray

    @cached_property
    def _rows(self) -> pd.Index:
        return pd.Index(self.features)

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return `lang_pred` and `score` for each text; see `identify_language`."""
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        for batch_slice in (
            iter_batch_slices(texts, _SLICE_BYTES) if self.languages else ()
        ):
            words = _Words(texts[batch_slice])
            text_ids, means = _group_means(
                words.text_of_use, self._word_costs(words)[words.word_of_use]
            )
            has_letter = words.has_letter[text_ids]
            rows = text_ids[has_letter] + batch_slice.start
            means = means[has_letter]
            costs, coverage = means[:, :-1], means[:, -1]
            effective_counts = np.sqrt(
                arrays.find_runs(words.text_of_use)[1][has_letter, None]
            )
            likelihoods = 10.0 ** (
                effective_counts * (costs.min(axis=1, keepdims=True) - costs)
            )
            labels[rows] = np.array(self.languages, object)[costs.argmin(axis=1)]
            scores[rows] = coverage / likelihoods.sum(axis=1)
        columns = [pa.array(labels, pa.string()), pa.array(scores)]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score"])

    def _word_costs(self, words: "_Words") -> np.ndarray:
        """Return each distinct word's cost per language, plus a flag set if any feature matched."""
        costs = np.full(
            (len(words.starts), len(self.languages) + 1), PENALTY, np.float32
        )
        costs[:, -1] = 0
        for length in (_WHOLE_WORD, *range(self.longest_ngram, 0, -1)):
            word_ids, features = words.features(
                length, np.flatnonzero(costs[:, -1] == 0)
            )
            rows = self._rows.get_indexer(features)
            matched_ids, means = _group_means(
                word_ids[rows >= 0], self.costs[rows[rows >= 0]]
            )
            costs[matched_ids, :-1], costs[matched_ids, -1] = means, 1
        return costs


def train_language_model(
    docs: DataFrame,
    documents_per_language: int = 5_000,
    max_entries: int = 400_000,
    longest_ngram: int = 4,
) -> LanguageModel:
    """Train a model on the full `text` and the `lang` label of rows where both are non-null.

    Languages with more than `documents_per_language` rows are downsampled to about that many by
    hashing id and text. The model keeps the `max_entries` most frequent (language, feature) pairs,
    which bounds its size for any corpus. Without labelled rows, the model has no languages.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    labelled_df = docs.selectExpr("doc_id", "CAST(lang AS STRING)", "text").where(
        "lang IS NOT NULL"
    )
    doc_counts = dict(labelled_df.groupBy("lang").count().take(MAX_LANGUAGES + 1))
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    doc_count_map = F.create_map(
        *(F.lit(x) for pair in doc_counts.items() for x in pair)
    )
    bucket = F.pmod(
        F.xxhash64("doc_id", "text"),
        doc_count_map.cast("map<string, long>")[F.col("lang")],
    )
    sample_df = labelled_df.where(
        F.col("text").isNotNull() & (bucket < documents_per_language)
    )
    partial_counts_df = repartition_small_input(
        sample_df.select("lang", "text")
    ).mapInArrow(
        partial(_count_features, longest_ngram),
        "lang string, length int, feature long, uses long",
    )
    with Scratch(spark) as scratch:
        occurrence_count = F.expr("sum(uses) AS uses")
        counts_df = scratch.keep(
            partial_counts_df.groupBy("feature", "lang", "length").agg(occurrence_count)
        )
        totals_df = counts_df.groupBy("lang", "length").agg(
            F.expr("sum(uses) AS total")
        )
        entries = (
            counts_df.join(F.broadcast(totals_df), ["lang", "length"])
            .selectExpr("float(log10(total / uses)) AS cost", "feature", "lang")
            .orderBy("cost", "feature", "lang")
            .limit(max_entries)
            .toArrow()
        )
    columns, languages = pd.factorize(entries["lang"].to_numpy(), sort=True)
    rows, features = pd.factorize(entries["feature"].to_numpy())
    costs = np.full((len(features), len(languages)), PENALTY, np.float32)
    costs[rows, columns] = np.minimum(entries["cost"].to_numpy(), PENALTY)
    return LanguageModel(tuple(languages), longest_ngram, features, costs)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred`, the lowest-cost language for the full `text`, and a `score` from 0 to 1.

    The score is that language's normalized likelihood times the fraction of words with at least
    one in-vocabulary feature. Words are not independent, so n words get an effective count of
    sqrt(n). Ties are broken alphabetically by language. The result is "und" with score 0 if the
    text is null or has no letters, or if the model has no languages. Each prediction depends only
    on the row's text; other columns pass through unless they share a name with an output column.
    Duplicate rows get identical results, and empty input returns an empty DataFrame.
    """
    prepare_workers(docs.sparkSession)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    predict_udf = F.arrow_udf(
        lambda text: broadcast_model.value.predict(text),
        "lang_pred string, score double",
    )
    # The UDF is deterministic, but marking it otherwise stops a downstream filter from rerunning it.
    prediction = predict_udf.asNondeterministic()(text_or_empty()).alias("guess")
    return unpack_rows(
        pack_rows(repartition_small_input(docs), prediction),
        lang_pred=F.col("guess.lang_pred"),
        score=F.col("guess.score"),
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.4
) -> DataFrame:
    """Keep rows with a detected language scoring at least `min_score`, and store it in `lang`."""
    predictions_df = identify_language(pack_rows(docs, F.col("text")), model)
    confident_df = predictions_df.where(
        (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)
    )
    return unpack_rows(confident_df, lang=F.col("lang_pred"))


def _count_features(
    longest: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in pc.unique(batch["lang"]):
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for words in (
                _Words(texts[batch_slice])
                for batch_slice in iter_batch_slices(texts, 2 * _SLICE_BYTES)
            ):
                word_counts = np.bincount(words.word_of_use)
                for length in range(longest + 1):
                    word_ids, features = words.features(
                        length, np.arange(len(word_counts))
                    )
                    codes, unique_features = pd.factorize(features)
                    yield pa.record_batch(
                        {
                            "lang": pa.repeat(language, len(unique_features)),
                            "length": np.full(len(unique_features), length, np.int32),
                            "feature": unique_features,
                            "uses": np.bincount(codes, word_counts[word_ids]).astype(
                                np.int64
                            ),
                        }
                    )


def _group_means(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys and the mean of `values` per key. Equal keys must be contiguous."""
    starts, counts = arrays.find_runs(keys)
    return (
        keys[starts],
        np.add.reduceat(values, starts, dtype=np.float64) / counts[:, None],
    )


@cache
def _get_character_tables() -> tuple[np.ndarray, np.ndarray]:
    """Return is-letter and lowercase tables by code point. Non-word characters map to a space."""
    is_letter = arrays.for_each_code_point(pc.utf8_is_alpha)
    is_word_char = is_letter | arrays.for_each_code_point(
        lambda c: pc.match_substring_regex(c, r"\pM")
    )
    lowercase_table = np.where(
        is_word_char, np.arange(sys.maxunicode + 1), ord(" ")
    ).astype(np.uint32)
    for code_point in np.flatnonzero(
        arrays.for_each_code_point(pc.utf8_is_title)
    ).tolist():
        lowercase_table[code_point] = ord(chr(code_point).lower()[0])
    return is_letter, lowercase_table


class _Words:
    """An index of the distinct words in a text batch and their occurrences, with substring hashing."""

    def __init__(self, texts: pa.Array):
        padded = [f" {text or ''} " for text in arrays.to_list(texts)]
        offsets = arrays.lengths_to_offsets([len(text) for text in padded])
        code_points = arrays.code_points("".join(padded))
        is_letter, lowercase_table = _get_character_tables()
        self.has_letter = np.logical_or.reduceat(is_letter[code_points], offsets[:-1])
        code_points = lowercase_table[code_points]

        # A substring's polynomial hash is a difference of prefix sums, normalized by start offset.
        inverse = np.uint64(pow(int(arrays.GOLDEN_RATIO_64), -1, 1 << 64))
        self._inverse_powers = np.broadcast_to(inverse, len(code_points)).cumprod()
        terms = np.broadcast_to(arrays.GOLDEN_RATIO_64, len(code_points)).cumprod()
        terms *= code_points
        self._sums = np.zeros(len(code_points) + 1, np.uint64)
        terms.cumsum(out=self._sums[1:])

        boundaries = np.flatnonzero(np.diff(code_points == ord(" "))) + 1
        starts, ends = boundaries[::2], boundaries[1::2]
        self.text_of_use = np.arange(len(padded)).repeat(
            np.diff(starts.searchsorted(offsets))
        )
        self.word_of_use, unique_hashes = pd.factorize(
            self._hashes(starts, ends, _WHOLE_WORD)
        )
        self.starts, self.ends = np.empty((2, len(unique_hashes)), np.int64)
        self.starts[self.word_of_use], self.ends[self.word_of_use] = starts, ends

    def features(
        self, length: int, word_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the word id and hash of each n-gram of the given words, or of each whole word.

        N-grams of two or more characters include the spaces around the word.
        """
        starts = self.starts[word_ids]
        ends = self.ends[word_ids]
        if length == _WHOLE_WORD:
            return word_ids, self._hashes(starts, ends, length)
        padding = int(length > 1)
        counts = np.maximum(0, ends - starts + 2 * padding - length + 1)
        starts = arrays.concat_ranges(starts - padding, counts)
        return word_ids.repeat(counts), self._hashes(starts, starts + length, length)

    def _hashes(self, starts: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
        raw_hashes = (self._sums[ends] - self._sums[starts]) * self._inverse_powers[
            starts
        ]
        return arrays.mix64(arrays.mix64(raw_hashes) + length).view(np.int64)
