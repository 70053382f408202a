"""Helpers for building small test corpora. All text in these tests is synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

DOCUMENT_SCHEMA = "doc_id long, text string"
FULL_DOCUMENT_SCHEMA = f"{DOCUMENT_SCHEMA}, lang string, source string, n_chars long"

# Syllables used to generate text in three synthetic languages.
SYLLABLES = {
    "en": ["th", "ing", "er", "sh", "ow", "ea", "wh", "ly"],
    "fr": ["eau", "oi", "qu", "é", "ç", "eux", "ai", "è"],
    "de": ["sch", "ung", "ei", "ü", "keit", "pf", "z", "ö"],
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "Two Words",
    "nul\0byte and no ASCII\u0085space\x1f",
    "é 😀 日本語 ΟΔΟΣ İ",
    "it's 'll <|endoftext|> 12.5\n\n  x ",
    "a" * 3000,
]
# Column names that could collide with the operators' intermediate or output columns.
CONFLICTING_COLUMNS = [
    "row",
    "doc",
    "variant",
    "start",
    "end",
    "key",
    "path",
    "words",
    "node",
    "a.b c",
]


def generate_text(seed: int, num_words: int, language: str = "en") -> str:
    rng = random.Random(seed)
    word_syllables = (
        rng.choices(SYLLABLES[language], k=rng.randint(1, 4)) for _ in range(num_words)
    )
    return " ".join(map("".join, word_syllables))


def replace_words(text: str, *positions: int, mark: str = "x") -> str:
    """Return `text` with each word at `positions` replaced by `mark` followed by its index."""
    return " ".join(
        f"{mark}{n}" if n in positions else word for n, word in enumerate(text.split())
    )


def with_conflicting_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    return df.select(
        "*",
        *(F.lit("mine").alias(name) for name in (*CONFLICTING_COLUMNS, *extra_names)),
    )


def make_documents_df(
    spark: SparkSession, data, schema: str = DOCUMENT_SCHEMA
) -> DataFrame:
    """Create a DataFrame with extra columns that operators must ignore and leave unchanged."""
    return with_conflicting_columns(make_df(spark, data, schema))


def conflicting_columns_preserved(collected_rows: list) -> bool:
    return all(
        row[name] == "mine" for row in collected_rows for name in CONFLICTING_COLUMNS
    )


def get_query_plan(df: DataFrame, capsys) -> str:
    df.explain()
    return capsys.readouterr().out
