"""Format conversations for training: validate role order, add turn markers and build loss masks.

A template declares a finite-state machine whose state is the role of the previous turn. Each turn
is one transition, and emits text segments that each carry a loss flag.
"""

import re
from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowrelay.llm.documents import MAX_DOC_ID, text_or_empty
from rowrelay.operators.ordered import (
    TIE_BREAK,
    Timelines,
    after,
    before,
    with_tie_break,
)
from rowrelay.scratch import Scratch

# The state before the first turn.
START_STATE = None
# Fixed overhead added to each turn's character count, so empty turns also count towards part size.
TURN_CHARS = 64


@dataclass(frozen=True)
class ChatTemplate:
    """Renders each turn as `turn_start`, role, newline, text, `turn_end`, `separator`.

    `transitions` maps each state to the roles allowed next, and a complete conversation ends in one
    of the `accepting` states. Text from `trained_roles` is included in the loss, as is its end
    marker if `train_on_end` is set.

    Roles and texts are escaped by doubling backslashes and inserting one after the first character
    of either marker. This prevents turn injection, and `unescape` reverses it losslessly.
    """

    turn_start: str
    turn_end: str
    transitions: Mapping[str | None, Collection[str]]
    accepting: Collection[str]
    trained_roles: Collection[str]
    separator: str = "\n"
    train_on_end: bool = False

    def __post_init__(self):
        markers = self.turn_start, self.turn_end
        if min(map(len, markers)) < 2 or any(
            a.startswith(b) for a, b in (markers, markers[::-1])
        ):
            raise ValueError(
                "markers have two characters at least, and neither starts the other"
            )
        if set("".join(markers)) & set("\\\n") or "n" in (
            marker[1] for marker in markers
        ):
            raise ValueError(
                "markers hold no backslash or line break, and no n in second place"
            )
        other_chars = self.turn_start[1:] + self.turn_end[1:] + self.separator
        if any(marker[0] in other_chars for marker in markers):
            raise ValueError(
                "a marker's first character occurs nowhere else in the template"
            )

    def allows(self, state: Column, role: Column) -> Column:
        """Return whether `state` can transition to `role`. The start state is null."""
        is_allowed = F.lit(False)
        for from_state, next_roles in self.transitions.items():
            is_allowed |= state.eqNullSafe(from_state) & role.isin(*next_roles)
        return is_allowed

    def segments(self, role: Column, text: Column) -> Column:
        """Render a turn as an array of (text, loss) structs."""
        is_trained = role.isin(*self.trained_roles)
        escaped_role = F.replace(self.escape(role), F.lit("\n"), F.lit("\\n"))
        parts = [
            (F.concat(F.lit(self.turn_start), escaped_role, F.lit("\n")), F.lit(False)),
            (self.escape(text), is_trained),
            (F.lit(self.turn_end), is_trained & F.lit(self.train_on_end)),
            (F.lit(self.separator), F.lit(False)),
        ]
        return F.array(
            *(F.struct(part.alias("text"), loss.alias("loss")) for part, loss in parts)
        )

    def escape(self, text: Column) -> Column:
        text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
        for marker in self.turn_start, self.turn_end:
            text = F.replace(text, F.lit(marker), F.lit(f"{marker[0]}\\{marker[1:]}"))
        return text

    @staticmethod
    def unescape(text: Column) -> Column:
        def unescape_part(part: Column) -> Column:
            return F.replace(
                F.replace(part, F.lit("\\n"), F.lit("\n")), F.lit("\\"), F.lit("")
            )

        return F.array_join(F.transform(F.split(text, r"\\\\"), unescape_part), "\\")

    def read_turns(self, formatted: Column) -> Column:
        """Parse a formatted conversation back into an array of (role, text) structs."""

        def parse_turn(block: Column) -> Column:
            lines = F.split(F.substring_index(block, self.turn_end, 1), "\n", 2)
            role = self.unescape(lines[0])
            text = self.unescape(lines[1])
            return F.struct(role.alias("role"), text.alias("text"))

        blocks = F.split(formatted, re.escape(self.turn_start))
        return F.transform(F.filter(blocks, lambda _, i: i > 0), parse_turn)

    def read_trained_text(self, segments: Column) -> Column:
        """Concatenate and unescape the text of all segments included in the loss."""
        return self.unescape(
            F.array_join(F.filter(segments, lambda s: s["loss"])["text"], "")
        )


CHATML = ChatTemplate(
    turn_start="<|im_start|>",
    turn_end="<|im_end|>",
    transitions={
        START_STATE: ("system", "user"),
        "system": ("user",),
        "user": ("assistant",),
        "assistant": ("user", "tool"),
        "tool": ("assistant", "tool"),
    },
    accepting=("assistant",),
    trained_roles=("assistant",),
)


def format_turns(turns_df: DataFrame, template: ChatTemplate = CHATML) -> DataFrame:
    """Return `position`, `role`, `allowed` and `segments` for each (conv_id, turn, role, text) row.

    `position` is the zero-based index in `turn` order, and `allowed` is whether the role may follow
    the previous one. `offset` is the cumulative size of preceding turns, and `is_last` flags the
    final turn. Long conversations are distributed across tasks.

    No rows are dropped. A null role or text is treated as empty, a null turn sorts last, and rows
    with a null `conv_id` form one conversation. Ties on `turn` are broken by role, then by a hash
    of the text; duplicate rows become separate turns. Other columns are ignored.
    Text is never split or truncated. Empty input gives empty output.
    """
    role = F.coalesce(F.col("role"), F.lit(""))
    df = turns_df.select(
        "conv_id",
        F.coalesce(F.col("turn"), F.lit(MAX_DOC_ID)).alias("turn"),
        role.alias("role"),
        text_or_empty().alias("text"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
    )
    df = with_tie_break(df)
    scratch = Scratch(turns_df.sparkSession)
    order_columns = ["turn", "role", "text_hash", TIE_BREAK]
    timelines = Timelines.of(df, turns_df.count(), ["conv_id"], order_columns, scratch)
    # Only sliced timelines scan the rows twice, so only they need the tie-breakers materialised.
    windowed_df = timelines.with_running(
        scratch.keep(df) if timelines.sliced else df,
        state=before("nearest", "role"),
        position=before("sum", F.lit(1)),
        offset=before("sum", F.length("role") + F.length("text") + TURN_CHARS),
        following=after("nearest", "role"),
    )
    return windowed_df.select(
        "conv_id",
        F.expr("coalesce(position, 0) AS position"),
        "role",
        template.allows(F.col("state"), F.col("role")).alias("allowed"),
        template.segments(F.col("role"), F.col("text")).alias("segments"),
        F.coalesce("offset", F.lit(0)).alias("offset"),
        F.col("following").isNull().alias("is_last"),
    )


def format_conversations(
    turns_df: DataFrame, template: ChatTemplate = CHATML, part_chars: int = 1 << 18
) -> DataFrame:
    """Build training examples with each conversation's `segments` and their concatenated `text`.

    Each conversation is one row unless it exceeds `part_chars` characters. It is then split at turn
    boundaries into parts of roughly that size, which bounds row and task size. `first_turn` is the
    position of a part's first turn, and `is_last` flags the conversation's final part.

    `first_bad_turn` is the position of the part's first invalid transition, or null. A part is
    `valid` if it has none and, for a final part, ends in an accepting state.
    Invalid conversations are still formatted. Edge cases are handled as in `format_turns`.
    """
    if part_chars < 1:
        raise ValueError("part_chars is positive")
    sorted_turns = F.sort_array(F.collect_list(F.struct("position", "segments")))
    is_incomplete = F.col("is_last") & ~F.col("role").isin(*template.accepting)
    return (
        format_turns(turns_df, template)
        .groupBy("conv_id", F.floor(F.col("offset") / part_chars).alias("part"))
        .agg(
            F.min("position").alias("first_turn"),
            F.bool_or("is_last").alias("is_last"),
            F.flatten(sorted_turns["segments"]).alias("segments"),
            F.bool_and(F.col("allowed") & ~is_incomplete).alias("valid"),
            F.expr("min(position) FILTER (WHERE NOT allowed) AS first_bad_turn"),
        )
        .withColumn("text", F.array_join(F.col("segments.text"), ""))
        .drop("part")
    )
