"""Score document quality by the n-gram likelihood ratio between trusted text and the raw corpus.

The features follow Xie et al. ("Data selection for language models via importance
resampling"): unigrams and bigrams of words and punctuation, hashed to a fixed number of buckets.
Only built-in Spark expressions are used, and no text is shuffled.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowrelay.llm.documents import (
    WORD_PATTERN,
    indices,
    let,
    long_array,
    pack_rows,
    repartition_small_input,
    unpack_rows,
    text_or_empty,
)

# Matches alphanumeric runs and runs of other non-whitespace characters. Case is preserved because
# it is a quality signal.
TOKEN_PATTERN = r"[\p{L}\p{M}\p{N}]+|[^\s\p{L}\p{M}\p{N}]+"
SYMBOL_PATTERN = "[#*$%&|<>]"
MIN_WORDS, MAX_REPEAT_PERCENT = 50, 50
# Log ratios are summed as fixed-point millionths so that scores are independent of summation order.
_LOG_RATIO_SCALE = 1_000_000


def fit_log_ratios(
    docs: DataFrame,
    trusted: DataFrame,
    buckets: int = 1 << 15,
    max_trusted: int = 100_000,
) -> list[int]:
    """Compute ln(trusted probability / raw probability) for each bucket, in millionths.

    The raw multinomial is fitted on all rows of `docs`. The trusted one uses rows whose `doc_id` is
    in `trusted`, limited to the `max_trusted` ids with the smallest hashes to bound the broadcast
    size. It is smoothed towards the raw distribution, so without trusted text every log ratio is 0.
    """
    trusted_ids = (
        trusted.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id")
    )
    trusted_flags = F.broadcast(
        trusted_ids.limit(max_trusted).withColumn("trusted", F.lit(True))
    )
    bucket_counts = (
        repartition_small_input(docs.select("doc_id", "text"))
        .join(trusted_flags, "doc_id", "left")
        .select("trusted", _tokens(text_or_empty()).alias("tokens"))
        .select("*", F.explode(indices(F.size("tokens"))).alias("at"))
        .select(
            "trusted",
            F.explode(F.array(*_ngram_buckets(F.col("tokens"), F.col("at"), buckets))),
        )
        .groupBy("col")
        .agg(F.count("*"), F.count("trusted"))
        .collect()
    )
    raw_total = sum(row[1] for row in bucket_counts)
    trusted_total = sum(row[2] for row in bucket_counts)
    log_ratios = [0] * buckets
    for bucket, raw_count, trusted_count in bucket_counts:
        ratio = (trusted_count * raw_total / raw_count + buckets) / (
            trusted_total + buckets
        )
        log_ratios[bucket] = round(_LOG_RATIO_SCALE * math.log(ratio))
    return log_ratios


def evaluate_quality(
    docs: DataFrame, log_ratios: Sequence[int], threshold: float = -0.25
) -> DataFrame:
    """Add the base rule metrics, `base_failed`, the `log_ratio` score and the `kept` flag.

    - `n_words`, `word_chars`: words (split on ASCII whitespace) and their total code points.
    - `n_symbols`: characters matching `SYMBOL_PATTERN`.
    - `n_dup_lines`: non-blank lines that duplicate an earlier line.
    - `n_repeat_words`: words covered by a word trigram that occurs more than once in the text.
    - `base_failed`: fewer than `MIN_WORDS` words, or over `MAX_REPEAT_PERCENT` repeated words.
    - `log_ratio`: the mean of `log_ratios` over the text's n-grams, in nats; 0 if there are none.
    - `kept`: the base rules pass and `log_ratio` is at least `threshold`. The default is negative
      to allow for good text whose rare n-grams are missing from the trusted documents.

    Null text is treated as empty, and empty text fails the base rules. Each row is evaluated
    independently on its full text, so duplicate rows get the same result. Other columns pass
    through unless an added column has the same name. Empty input produces an empty result.
    """
    text = F.coalesce(F.col("row.text"), F.lit(""))
    words = F.col("words")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    metrics = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
        "n_dup_lines": let(
            lines, lambda arr: F.size(arr) - F.size(F.array_distinct(arr))
        ),
        "n_repeat_words": let(words, _repeated_words),
    }
    words_expr = F.regexp_extract_all(text_or_empty(), F.lit(WORD_PATTERN), 0)
    scored = pack_rows(repartition_small_input(docs), words_expr.alias("words")).select(
        "row",
        *(metric.cast("long").alias(name) for name, metric in metrics.items()),
        let(_tokens(text), lambda tokens: _mean_log_ratio(tokens, log_ratios)).alias(
            "log_ratio"
        ),
    )
    is_repetitive = f"100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    base_failed = F.expr(f"n_words < {MIN_WORDS} OR {is_repetitive}")
    return unpack_rows(
        scored,
        **{name: F.col(name) for name in metrics},
        base_failed=base_failed,
        kept=~base_failed & (F.col("log_ratio") >= threshold),
        log_ratio=F.col("log_ratio"),
    )


def _tokens(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), 0)


def _ngram_buckets(tokens: Column, pos: Column, buckets: int) -> list[Column]:
    """Return the unigram and bigram hash buckets at `pos`. The last token is paired with null."""
    unigram = F.xxhash64(tokens[pos])
    bigram = F.xxhash64(F.lit(2), tokens[pos], F.get(tokens, pos + 1))
    return [
        F.pmod(feature, F.lit(buckets)).cast("int") for feature in (unigram, bigram)
    ]


def _mean_log_ratio(tokens: Column, log_ratios: Sequence[int]) -> Column:
    def sum_log_ratios(lookup: Column) -> Column:
        def accumulate(acc: Column, pos: Column) -> Column:
            unigram, bigram = _ngram_buckets(tokens, pos, len(log_ratios))
            return acc + lookup[unigram] + lookup[bigram]

        return F.aggregate(indices(F.size(tokens)), F.lit(0).cast("long"), accumulate)

    return let(long_array(log_ratios), sum_log_ratios) / (
        2.0 * _LOG_RATIO_SCALE * F.greatest(F.size(tokens), F.lit(1))
    )


def _repeated_words(words: Column) -> Column:
    """Count the words covered by repeated trigrams.

    Trigrams are sorted by a 32-bit hash to find candidates, which are then sorted by their text to
    rule out hash collisions.
    """

    def pack_hash_and_position(pos: Column) -> Column:
        return (
            F.shiftleft(F.xxhash64(words[pos], words[pos + 1], words[pos + 2]), 32)
            + pos
        )

    def resolve_trigram(entry: Column) -> Column:
        pos = entry.bitwiseAND(0xFFFFFFFF).cast("int")
        trigram = F.concat_ws(" ", words[pos], words[pos + 1], words[pos + 2])
        return F.struct(trigram.alias("window"), pos.alias("at"))

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts, lambda pos, i: F.least(pos - F.get(starts, i - 1), F.lit(3))
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    hashed_trigrams = F.transform(indices(F.size(words) - 2), pack_hash_and_position)
    candidates = _filter_duplicate_entries(
        hashed_trigrams, lambda entry: F.shiftright(entry, 32)
    )
    repeated = _filter_duplicate_entries(
        F.transform(candidates, resolve_trigram), lambda entry: entry["window"]
    )
    return let(F.sort_array(repeated["at"]), count_covered_words)


def _filter_duplicate_entries(
    entries: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the entries with a duplicate `key`, which must be a prefix of their sort key."""

    def filter_adjacent_duplicates(sorted_entries: Column) -> Column:
        return F.filter(
            sorted_entries,
            lambda entry, i: key(entry).isin(
                [key(F.get(sorted_entries, i + d)) for d in (-1, 1)]
            ),
        )

    return let(F.sort_array(entries), filter_adjacent_duplicates)
