"""Five-stage pipeline that turns raw documents into a tokenised training mix.

Each stage takes (spark, docs, sf_dir) and returns the input of the next stage. Results are
materialised in shared storage, so losing an executor only recomputes part of one stage. Edge cases
are documented on each operator, extra columns pass through, and empty input gives empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowrelay.llm.bpe import encode_texts
from rowrelay.llm.documents import pack_rows, unpack_rows
from rowrelay.llm.jobs import BYTE_RANKS_FILE, build_mixing_levels, get_tokenizer_path
from rowrelay.llm.language import filter_by_language_score, train_language_model
from rowrelay.llm.minhash import SimilarityConfig
from rowrelay.llm.mixing import mix_sources
from rowrelay.llm.near_duplicates import drop_near_duplicates
from rowrelay.llm.repeats import remove_repeats
from rowrelay.scratch import Scratch, release_shuffles
from rowrelay.sources.tables import read_table

# Word budget of the mix, as a fraction of the cleaned corpus. No document is repeated, so mixing
# downsamples the groups that are overrepresented relative to the target weights.
MIX_SHARE = 0.8


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Predict `lang` from the text and drop documents that match no language labelled in `docs`."""
    return filter_by_language_score(docs, train_language_model(docs))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (80% five-word shingle overlap)."""
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, threshold=0.8))


def deduplicate_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate passages of 100 bytes or more, keeping the first occurrence."""
    return remove_repeats(docs, length=100)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to fill the target quota for each domain, language and source."""
    packed_df = pack_rows(docs, *map(F.col, ("doc_id", "text", "lang", "source")))
    return unpack_rows(
        mix_sources(
            packed_df, build_mixing_levels(), budget_share=MIX_SHARE, max_epochs=1
        )
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with token `ids`, `n_tokens` and a `round_trip` decoding check."""
    encoded_df = encode_texts(
        docs, get_tokenizer_path(BYTE_RANKS_FILE), ["ids", "decoded"]
    )
    metric_columns = {
        "n_tokens": F.size("ids").cast("long"),
        "round_trip": F.expr("decoded = binary(coalesce(text, ''))"),
    }
    return encoded_df.withColumns(metric_columns).drop("text", "decoded")


STAGES = [
    ("language_id", identify_languages),
    ("minhash_near_dedup", deduplicate_documents),
    ("suffix_array_dedup", deduplicate_passages),
    ("mix_sources", mix_to_weights),
    ("byte_level_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply `STAGES` to the `documents` table in `sf_dir`."""
    docs = read_table(spark, sf_dir, "documents")
    scratch = Scratch(spark)
    for _, stage in STAGES:
        docs = scratch.keep(stage(spark, docs, sf_dir))
        release_shuffles(spark)
    return docs
