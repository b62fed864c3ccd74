"""Format conversations as training text with a loss mask, and parse formatted text back into turns.

Everything is a Spark expression: the turns of a conversation are collected and sorted, a fold over that
array merges consecutive turns with the same role into a message, and the segments are concatenated.
With `CHATML`, a question followed by two answers becomes:

    <|im_start|>user
    Why?<|im_end|>
    <|im_start|>assistant
    Because.<|im_sep|>I think.<|im_end|>

Every marker begins with `<|`, which never appears in an escaped role or text. Content therefore cannot
terminate its turn or inject another, and `parse_turns` round-trips the input exactly.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_remove,
    col,
    concat,
    element_at,
    expr,
    flatten,
    get,
    length,
    lit,
    md5,
    replace,
    split,
    struct,
    substr,
    transform,
    when,
)

from cairnway.functions import named_columns
from cairnway.operators.sequences import Sequences, running_sum

_MARKER_PATTERN = r"(<\|\w+\|>)\n*"


@dataclass(frozen=True)
class ChatTemplate:
    """Markers that delimit a message, terminate its role and separate its merged turns.

    Each is a distinct `<|name|>`, optionally followed by newlines. `role_end` may also be a single newline.
    """

    start: str
    role_end: str
    separator: str
    end: str

    def __post_init__(self):
        markers = [self.start, self.separator, self.end, *({self.role_end} - {"\n"})]
        names = {
            match[1]
            for marker in markers
            if (match := re.fullmatch(_MARKER_PATTERN, marker))
        }
        if len(names) < len(markers):
            raise ValueError(
                f"Markers must be distinct and have the form <|name|>: {markers}"
            )


CHATML = ChatTemplate("<|im_start|>", "\n", "<|im_sep|>", "<|im_end|>\n")


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = CHATML,
    loss_roles: Sequence[str] = ("assistant",),
    loss_on_end: bool = False,
    part_chars: int = 2**20,
    part_turns: int = 2**10,
) -> DataFrame:
    """Format rows of `conv_id`, `turn`, `role` and `text` as `conv_id`, `part`, `text` and `loss_spans`.

    Spans are code point offsets covering each escaped text of the `loss_roles`. With `loss_on_end`, they
    also cover the end marker of those messages. Each conversation produces one row unless it exceeds
    `part_chars` characters or `part_turns` turns, in which case it is split at turn boundaries into
    well-formed parts of about that size. Part numbers increase but may have gaps. A turn is never split.

    A null role or text is treated as empty, and an empty text still counts as a turn. Rows with a null
    `conv_id` are dropped. Rows with a null `turn` sort last, ties on `turn` are broken by role and then by
    the MD5 of the text, and duplicate rows are kept. Other columns are never read. Empty input produces
    empty output.
    """
    parts = _group_turns_into_parts(turns, part_chars, part_turns)
    messages = parts.withColumn("messages", _merge_consecutive_turns(col("turns")))
    segments = flatten(
        transform(
            "messages",
            lambda message: _message_segments(
                message, template, loss_roles, loss_on_end
            ),
        )
    )
    return messages.withColumn("pieces", segments).select(
        "conv_id",
        "part",
        *named_columns(
            text=array_join("pieces.text", ""),
            loss_spans=_compute_loss_spans(col("pieces")),
        ),
    )


def parse_turns(text: str = "text", template: ChatTemplate = CHATML) -> Column:
    """Parse formatted text into an array of unescaped `role` and `text` structs, one per original turn."""

    def split_on_marker(value: Column, marker: str, limit: int = -1) -> Column:
        return split(value, rf"\Q{marker}\E", limit)

    def parse_message(role_and_body: Column) -> Column:
        role = _unescape(
            replace(role_and_body[0], lit(template.separator), lit(template.role_end))
        )
        texts = split_on_marker(role_and_body[1], template.separator)
        return transform(
            texts,
            lambda escaped: struct(*named_columns(role=role, text=_unescape(escaped))),
        )

    messages = array_remove(
        split_on_marker(replace(text, lit(template.end)), template.start), ""
    )
    return flatten(
        transform(
            transform(
                messages, lambda message: split_on_marker(message, template.role_end, 2)
            ),
            parse_message,
        )
    )


def extract_loss_text(text: str = "text", spans: str = "loss_spans") -> Column:
    """Extract the text covered by the loss mask, unescaped and concatenated without a separator."""

    def extract_span(span: Column) -> Column:
        return _unescape(substr(text, span["start"] + 1, span["end"] - span["start"]))

    return array_join(transform(spans, extract_span), "")


def _escape(text: Column) -> Column:
    """Insert a backslash after every `<` that is followed by a pipe or a backslash."""
    return replace(replace(text, lit("<\\"), lit("<\\\\")), lit("<|"), lit("<\\|"))


def _unescape(text: Column) -> Column:
    return replace(text, lit("<\\"), lit("<"))


def _group_turns_into_parts(
    turns: DataFrame, part_chars: int, part_turns: int
) -> DataFrame:
    """Collect the ordered `turns` for each `conv_id` and `part`. Only hot-key conversations are shuffled twice."""
    filled_cols = named_columns(
        role="coalesce(string(role), '')", text="coalesce(string(text), '')"
    )
    valid_turns = (
        turns.where("conv_id IS NOT NULL")
        .select("conv_id", "turn", *filled_cols)
        .withColumn("digest", md5("text"))
    )
    weight = f"greatest(length(text), {max(1, part_chars // part_turns)})"
    ordered = (
        Sequences.of(
            valid_turns, ("conv_id",), ("turn IS NULL", "turn", "role", "digest")
        )
        .scan(reach=running_sum(weight))
        .with_columns(part=f"(reach - {weight}) DIV {part_chars}")
    )
    turns_agg = expr("sort_array(collect_list(struct(reach, role, text))) AS turns")
    parts = ordered.ordinary_groups.frame.groupBy(*ordered.block_keys, "part").agg(
        turns_agg
    )
    parts = parts.select("conv_id", "part", "turns")
    return (
        parts.union(ordered.hot_groups.rows.groupBy("conv_id", "part").agg(turns_agg))
        if ordered.is_cut
        else parts
    )


def _merge_consecutive_turns(turns: Column) -> Column:
    """Merge consecutive turns with the same role into messages with `role` and `texts` fields.

    Spark copies the accumulator at every step of a fold, so it holds only the end offset of each message.
    """

    def update_offsets(offsets: Column, turn: Column) -> Column:
        last_end = element_at(offsets, -1)
        is_same_role = get(turns, last_end - 1)["role"] == turn["role"]
        return array_append(
            when(is_same_role, array_remove(offsets, last_end)).otherwise(offsets),
            last_end + 1,
        )

    def build_message(start: Column, end: Column) -> Column:
        return struct(
            *named_columns(
                role=turns[start]["role"],
                texts=F.slice(turns, start + 1, end - start)["text"],
            )
        )

    def build_messages(offsets: Column) -> Column:
        return transform(
            array_remove(offsets, 0), lambda end, i: build_message(offsets[i], end)
        )

    return aggregate(turns, array(lit(0)), update_offsets, build_messages)


def _message_segments(
    message: Column,
    template: ChatTemplate,
    loss_roles: Sequence[str],
    loss_on_end: bool,
) -> Column:
    """Render a message as an array of markers and escaped texts, with `learned` set on those in the loss mask."""

    def build_segment(text: Column, in_loss_mask: Column | bool = False) -> Column:
        return struct(*named_columns(text=text, learned=lit(in_loss_mask)))

    role = replace(
        _escape(message["role"]), lit(template.role_end), lit(template.separator)
    )
    header = concat(lit(template.start), role, lit(template.role_end))
    is_loss_role = message["role"].isin(*loss_roles)

    def render_turn(text: Column, index: Column) -> Column:
        marker = when(index == 0, header).otherwise(template.separator)
        return array(build_segment(marker), build_segment(_escape(text), is_loss_role))

    body = flatten(transform(message["texts"], render_turn))
    return array_append(
        body, build_segment(lit(template.end), is_loss_role & loss_on_end)
    )


def _compute_loss_spans(segments: Column) -> Column:
    def add_segment(acc: Column, segment: Column) -> Column:
        end = acc["reached"] + length(segment["text"])
        with_span = array_append(
            acc["spans"], struct(*named_columns(start=acc["reached"], end=end))
        )
        return struct(
            *named_columns(
                reached=end,
                spans=when(segment["learned"], with_span).otherwise(acc["spans"]),
            )
        )

    initial_state = expr(
        "struct(0 AS reached, CAST(array() AS array<struct<start: int, end: int>>) AS spans)"
    )
    return aggregate(segments, initial_state, add_segment, lambda acc: acc["spans"])
