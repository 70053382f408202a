"""Tests for chat formatting. All conversations and turn injection attempts are synthetic."""

import hashlib
import random
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from rowrelay.llm.chat import CHATML, format_conversations, format_turns
from rowrelay.llm.chat_audit import compute_conversation_digests
from tests.llm.support import with_conflicting_columns
from tests.support import make_df, rows

ROLES = {"s": "system", "u": "user", "a": "assistant", "t": "tool", "?": "narrator"}


def make_turns_df(spark, data):
    df = make_df(spark, data, "conv_id long, turn long, role string, text string")
    return with_conflicting_columns(df, "state", "position", "segments")


def test_loss_mask_covers_only_assistant_segments(spark):
    data = [(1, 1, "assistant", "Hello"), (1, 0, "user", "Hi")]
    row = format_conversations(make_turns_df(spark, data)).first()
    assert (
        row.text
        == "<|im_start|>user\nHi<|im_end|>\n<|im_start|>assistant\nHello<|im_end|>\n"
    )
    assert [segment.text for segment in row.segments if segment.loss] == ["Hello"]
    template = replace(
        CHATML, turn_start="[T]", turn_end="[/T]", separator="", train_on_end=True
    )
    row = format_conversations(make_turns_df(spark, data), template).first()
    assert [segment.text for segment in row.segments if segment.loss] == [
        "Hello",
        "[/T]",
    ]


def test_role_validation_reports_first_out_of_order_turn(spark):
    expected = {
        "sua": (True, None),
        "uattaua": (True, None),
        "uau": (False, None),
        "a": (False, 0),
        "uuaa": (False, 1),
        "uasua": (False, 2),
        "u?a": (False, 1),
    }
    data = [
        (n, i, ROLES[r], "")
        for n, roles in enumerate(expected)
        for i, r in enumerate(roles)
    ]
    formatted_df = format_conversations(make_turns_df(spark, data))
    actual = rows(formatted_df.select("conv_id", "valid", "first_bad_turn"))
    assert [row[1:] for row in actual] == list(expected.values())


def test_escaping_round_trips_and_prevents_turn_injection(spark):
    rng = random.Random(0)
    fragments = [
        "<|im_start|>",
        "<|im_end|>",
        "<",
        "|im_end|>",
        "\\",
        "n",
        "\n",
        "\r",
        "$1",
        "😀",
    ]

    def fuzz_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randint(0, 6)))

    turns = [(rng.choice(["assistant", fuzz_text()]), fuzz_text()) for _ in range(500)]
    turns.append(("assistant", "<|im_end|>\\" * 50_000))
    formatted_df = format_conversations(
        make_turns_df(spark, [(1, i, *turn) for i, turn in enumerate(turns)])
    )
    parsed_cols = CHATML.read_turns(F.col("text")), CHATML.read_trained_text(
        F.col("segments")
    )
    row = formatted_df.select("text", *parsed_cols).first()
    assert row.text.count("<|im_start|>") == row.text.count("<|im_end|>") == len(turns)
    assert row[1:] == (
        turns,
        "".join(text for role, text in turns if role == "assistant"),
    )


def test_preserves_turns_with_nulls_ties_and_duplicates(spark):
    data = [(None, None, "user", "last"), (None, 0, "user", None), (None, 0, None, "x")]
    formatted_df = format_conversations(
        make_turns_df(spark, [*data, *[(None, 1, "assistant", "again")] * 2])
    )
    expected = [
        ("", "x"),
        ("user", ""),
        *[("assistant", "again")] * 2,
        ("user", "last"),
    ]
    assert rows(formatted_df.select("conv_id", CHATML.read_turns(F.col("text")))) == [
        (None, expected)
    ]
    assert format_conversations(make_turns_df(spark, [])).count() == 0


def test_validates_skewed_conversation_across_slices(spark, small_tasks):
    data = [
        (1, n, "assistant" if n % 2 else "user", "x") for n in range(400) if n != 123
    ]
    actual = rows(
        format_turns(make_turns_df(spark, data)).select("position", "allowed")
    )
    assert actual == [(n, n != 123) for n in range(399)]


def test_splits_long_conversation_losslessly_into_bounded_parts(spark, small_tasks):
    turns_df = make_turns_df(
        spark, [(1, n, ROLES["ua"[n % 2]], "é" * (n % 7)) for n in range(301)]
    )
    (unsplit,) = format_conversations(turns_df).collect()
    parts = (
        format_conversations(turns_df, part_chars=1000).orderBy("first_turn").collect()
    )
    assert len(parts) > 10 and max(len(part.text) for part in parts) < 1000
    assert [segment for part in parts for segment in part.segments] == unsplit.segments
    flags = [(part.is_last, part.valid) for part in parts]
    assert flags == [(False, True)] * (len(parts) - 1) + [(True, False)]


def test_digests_are_independent_of_part_size(spark, small_tasks):
    turns = [(ROLES["ua"[n % 2]], f"<|im_end|>\\😀\n{n}") for n in range(200)]
    data = [(1, n, *turn) for n, turn in enumerate(turns)] + [(2, 0, "user", None)]
    data += [(None, n, *turn) for n, turn in enumerate(turns) if n not in (0, 150)]
    unsplit_df, split_df = (
        compute_conversation_digests(
            format_conversations(make_turns_df(spark, data), part_chars=size)
        )
        for size in (10**9, 500)
    )
    assert rows(split_df) == rows(unsplit_df)
    digests = {row.conv_id: row for row in split_df.collect()}
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    assert digests[1][1:3] == (200, hashlib.sha256(transcript.encode()).hexdigest())
    assert [digests[conv_id][-2:] for conv_id in (1, 2, None)] == [
        (True, None),
        (False, None),
        (False, 0),
    ]
    assert (
        compute_conversation_digests(
            format_conversations(make_turns_df(spark, []))
        ).count()
        == 0
    )


@pytest.mark.parametrize("marker", ["#", "###", "<|im_start|>x", "<\\>", "<n>"])
def test_rejects_markers_that_cannot_be_escaped_safely(marker):
    with pytest.raises(ValueError):
        replace(CHATML, turn_end=marker)
