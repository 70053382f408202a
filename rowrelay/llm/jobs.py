"""Predefined jobs for a `documents` table with columns (doc_id, text, lang, source, n_chars).

Each job takes (spark, data_dir), applies one operator to the whole table, and returns a
per-document report with digests in place of texts and token ids.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowrelay.llm.bpe import encode_texts
from rowrelay.llm.documents import text_or_empty, word_count
from rowrelay.llm.language import identify_language, train_language_model
from rowrelay.llm.minhash import SimilarityConfig
from rowrelay.llm.mixing import MixingLevel, mix_sources
from rowrelay.llm.near_duplicates import find_near_duplicate_groups
from rowrelay.llm.quality import fit_log_ratios, evaluate_quality
from rowrelay.llm.repeats import find_repeats
from rowrelay.llm.token_files import read_tokens, write_tokens
from rowrelay.scratch import Scratch
from rowrelay.sources.tables import read_table

BYTE_RANKS_FILE = "byte_bpe_50k.tiktoken"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2

# Training mix configuration. Unlisted sources default to the web domain.
DOMAIN_SOURCES = {
    "books": ("src1", "src2", "src3"),
    "news": ("src4", "src5", "src6", "src7"),
}
DOMAIN_WEIGHTS = {"web": 0.5, "books": 0.3, "news": 0.2}
LANGUAGE_WEIGHTS = {"en": 0.4, "de": 0.2, "es": 0.2, "fr": 0.2}
OTHER_LANGUAGE_WEIGHT = 0.05


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to $TOKENIZER_DIR."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"]) / name)


def build_mixing_levels() -> list[MixingLevel]:
    """Build the mixing hierarchy: weighted domains and languages, then equally weighted sources."""
    domain = F.lit("web")
    for name, sources in DOMAIN_SOURCES.items():
        domain = F.when(F.col("source").isin(*sources), name).otherwise(domain)
    return [
        MixingLevel(domain, DOMAIN_WEIGHTS),
        MixingLevel("lang", LANGUAGE_WEIGHTS, default=OTHER_LANGUAGE_WEIGHT),
        MixingLevel("source"),
    ]


def is_held_out() -> Column:
    """Flag a 20% holdout set using a checksum of the id. Null ids are always held out."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(True))


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near duplicates (three-word shingles, Jaccard >= 0.85), keeping each group's first."""
    docs = read_table(spark, data_dir, "documents")
    return find_near_duplicate_groups(
        docs, SimilarityConfig(shingle_words=3, threshold=0.85)
    )


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language using a model trained without the holdout set."""
    docs = read_table(spark, data_dir, "documents")
    model = train_language_model(docs.filter(~is_held_out()))
    predictions_df = identify_language(docs.select("doc_id", "text"), model)
    return predictions_df.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def training_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample as many words as the corpus contains, weighted by `build_mixing_levels`.

    Each document is sampled at most twice. Returns one row per sampled occurrence, with its
    domain, language, source, word count, epoch and shuffle key.
    """
    docs = read_table(spark, data_dir, "documents")
    levels = build_mixing_levels()
    return mix_sources(docs, levels, max_epochs=2).select(
        "doc_id",
        levels[0].column().alias("domain"),
        "lang",
        "source",
        word_count(F.col("text")).alias("n_tokens"),
        "epoch",
        "shuffle_key",
    )


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings, keeping the first, and report removals per document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return find_repeats(docs, length=100).select(
        "doc_id",
        F.octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        F.expr(
            "aggregate(removed, 0L, (n, span) -> n + span.end - span.start) AS n_removed"
        ),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document against those marked high-quality and non-toxic in `labels`."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    reference_df = read_table(spark, data_dir, "labels").filter(
        "quality = 1 AND toxic = 0"
    )
    return evaluate_quality(docs, fit_log_ratios(docs, reference_df)).drop("text")


def token_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token files, then read them back to report each document's offset and checksum."""
    docs = read_table(spark, data_dir, "documents")
    output_dir = Scratch(spark).new_folder().path
    write_tokens(
        docs,
        output_dir,
        get_tokenizer_path(WORD_TOKENIZER_FILE),
        END_OF_DOCUMENT_ID,
        wordwise=True,
    )
    tokens_df = read_tokens(spark, output_dir, raw=True)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def byte_pair_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document with byte-level BPE, and report digests of both results."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return encode_texts(
        docs, get_tokenizer_path(BYTE_RANKS_FILE), ["ids", "decoded"]
    ).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(CAST(ids AS ARRAY<STRING>), ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )
