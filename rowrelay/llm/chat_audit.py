"""Parse formatted conversations and compute digests to verify that formatting is lossless."""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from rowrelay.llm.chat import CHATML, ChatTemplate
from rowrelay.llm.workers import prepare_workers
from rowrelay.scratch import Scratch

_SIZE_COLUMNS = ("n_turns", "loss_chars", "formatted_chars")
_DIGEST_COLUMNS = ("turns_sha256", "loss_sha256")


def compute_conversation_digests(
    parts: DataFrame, template: ChatTemplate = CHATML
) -> DataFrame:
    """Aggregate the `parts` returned by `format_conversations` into one row per conversation.

    `n_turns` and `turns_sha256` come from parsing the formatted text, whose length is
    `formatted_chars`. The digest covers each turn's role and text, each followed by a newline.
    `loss_chars` and `loss_sha256` are the length and digest of all unescaped text included in the
    training loss. `valid` and `first_bad_turn` cover all parts. Rows with a null `conv_id` form
    one conversation, empty input returns no rows, and other columns are ignored.

    SHA-256 is sequential, so multipart conversations are hashed incrementally in part order.
    """
    turns = F.col("turns")
    loss_text = F.col("trained")
    lines = F.transform(
        turns, lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
    )
    is_single_part = (F.col("first_turn") == 0) & F.col("is_last")
    # For multipart conversations, the digest columns carry raw text that is hashed later.
    turns_digest, loss_digest = (
        F.when(is_single_part, F.sha2(text, 256)).otherwise(text)
        for text in (F.array_join(lines, ""), loss_text)
    )
    parsed_columns = {
        "turns": template.read_turns(F.col("text")),
        "trained": template.read_trained_text(F.col("segments")),
    }
    part_stats_df, multipart_row_count = Scratch(parts.sparkSession).keep_measured(
        parts.withColumns(parsed_columns).select(
            "conv_id",
            F.size(turns).cast("long").alias("n_turns"),
            turns_digest.alias("turns_sha256"),
            F.length(loss_text).cast("long").alias("loss_chars"),
            loss_digest.alias("loss_sha256"),
            F.length("text").cast("long").alias("formatted_chars"),
            "valid",
            "first_bad_turn",
            F.when(~is_single_part, F.col("first_turn")).alias("place"),
        ),
        F.count("place"),
    )
    single_part_df = part_stats_df.where("place IS NULL").drop("place")
    if not multipart_row_count:
        return single_part_df
    prepare_workers(parts.sparkSession)
    schema = to_arrow_schema(single_part_df.schema)
    return single_part_df.unionByName(
        part_stats_df.where("place IS NOT NULL")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "place")
        .mapInArrow(
            lambda batches: _aggregate_parts(batches, schema), single_part_df.schema
        )
    )


def _aggregate_parts(
    batches: Iterable[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in batch.to_pylist())
    for conv_id, parts in groupby(rows, itemgetter("conv_id")):
        summary = dict.fromkeys(_SIZE_COLUMNS, 0) | dict(
            conv_id=conv_id, valid=True, first_bad_turn=None
        )
        hashers = {name: hashlib.sha256() for name in _DIGEST_COLUMNS}
        for part in parts:
            for name in _SIZE_COLUMNS:
                summary[name] += part[name]
            for name, hasher in hashers.items():
                hasher.update(part[name].encode())
            summary["valid"] &= part["valid"]
            if summary["first_bad_turn"] is None:
                summary["first_bad_turn"] = part["first_bad_turn"]
        summary |= {name: hasher.hexdigest() for name, hasher in hashers.items()}
        yield pa.RecordBatch.from_pylist([summary], schema)
