"""Conversations formatted as training text with a loss mask, by built-in expressions only."""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    floor,
    lit,
    replace,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    try_element_at,
    when,
)

from tillworth.llm.columns import with_columns_evaluated_once

TURNS_PER_SEGMENT = 1024


@dataclass(frozen=True)
class ChatTemplate:
    r"""A message is `opening`, the role, each of its turns' texts after a `separator`, and `closing`.

    Inside a role or text, a backslash and the three markers are written `\0` to `\3`. So no content can
    pose as a marker, and the original can be restored.
    """

    opening: str = "<turn>"
    separator: str = "<text>"
    closing: str = "</turn>"

    def __post_init__(self) -> None:
        markers = self.control_strings[1:]
        if not all(re.fullmatch(r"[^\\0-3]+", marker) for marker in markers):
            raise ValueError(
                "a marker must not be empty, nor hold a backslash or the digits 0 to 3"
            )
        for (left_number, left), (right_number, right) in product(
            enumerate(markers), repeat=2
        ):
            overlap = any(right.startswith(left[cut:]) for cut in range(1, len(left)))
            if overlap or (left_number != right_number and left in right):
                raise ValueError(f"the markers {left!r} and {right!r} can overlap")

    @property
    def control_strings(self) -> tuple[str, ...]:
        """What is escaped, in the order of the escape codes."""
        return "\\", self.opening, self.separator, self.closing

    def escape(self, text: Column) -> Column:
        """The text without control strings."""
        for code, control in enumerate(self.control_strings):
            text = replace(text, lit(control), lit(f"\\{code}"))
        return text

    def unescape(self, text: Column) -> Column:
        """The inverse of `escape`."""
        for code, control in reversed(list(enumerate(self.control_strings))):
            text = replace(text, lit(f"\\{code}"), lit(control))
        return text


DEFAULT_TEMPLATE = ChatTemplate()


def _merge_adjacent_turns(turns: Column) -> Column:
    """Fold sorted turns into messages, each of them a role and the texts of its adjacent turns."""

    def add(messages: Column, turn: Column) -> Column:
        last = try_element_at(messages, lit(-1))
        goes_on = last["role"].eqNullSafe(turn["role"])
        texts = when(goes_on, array_append(last["texts"], turn["text"])).otherwise(
            array(turn["text"])
        )
        earlier = F.slice(messages, 1, size(messages) - goes_on.cast("int"))
        return array_append(
            earlier, struct(turn["role"].alias("role"), texts.alias("texts"))
        )

    return aggregate(
        turns, array().cast("array<struct<role: string, texts: array<string>>>"), add
    )


def _render_message_parts(
    message: Column, template: ChatTemplate, trained_roles: Sequence[str]
) -> Column:
    """A message's markup and texts in order, each with whether it lies under the loss mask."""

    def piece(text: Column, trained: Column | bool = False) -> Column:
        return struct(text.alias("text"), lit(trained).alias("trained"))

    trained = template.unescape(message["role"]).isin(list(trained_roles))
    texts = transform(
        message["texts"],
        lambda text: array(piece(lit(template.separator)), piece(text, trained)),
    )
    header = piece(concat(lit(template.opening), message["role"]))
    return concat(array(header), flatten(texts), array(piece(lit(template.closing))))


def _loss_spans(pieces: Column) -> Column:
    def state(position: Column, spans: Column) -> Column:
        return struct(position.alias("position"), spans.alias("spans"))

    def add(so_far: Column, piece: Column) -> Column:
        length = F.length(piece["text"])
        spans = so_far["spans"]
        span = struct(so_far["position"].alias("start"), length.alias("length"))
        extended = when(piece["trained"], array_append(spans, span)).otherwise(spans)
        return state(so_far["position"] + length, extended)

    no_spans = array().cast("array<struct<start: int, length: int>>")
    return aggregate(pieces, state(lit(0), no_spans), add, lambda done: done["spans"])


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = DEFAULT_TEMPLATE,
    trained_roles: Sequence[str] = ("assistant",),
    turns_per_segment: int = TURNS_PER_SEGMENT,
) -> DataFrame:
    """Format rows of `conv_id`, `turn`, `role` and `text` into `conv_id`, `segment`, `text` and `loss_spans`.

    Adjacent turns of one role share a message. `loss_spans` gives the zero-based character `start` and the
    `length` of every text of a trained role. So that no task gathers an endless conversation, each range of
    `turns_per_segment` turn numbers is a row of its own; in `segment` order they make up the conversation.

    A null role or text is empty, a null turn comes last, and rows without a `conv_id` are one conversation.
    Equal turn numbers are ordered by role and text, repeated rows all appear, and other columns are ignored.
    No text is truncated, and no rows give no rows.
    """
    number = coalesce(col("turn").cast("long"), lit(2**63 - 1))
    role, text = (coalesce(col(name), lit("")).alias(name) for name in ("role", "text"))
    segments = turns.groupBy(
        "conv_id", floor(number / turns_per_segment).alias("segment")
    ).agg(
        sort_array(collect_list(struct(number.alias("turn"), role, text))).alias(
            "turns"
        )
    )
    escaped = transform(
        "turns",
        lambda turn: struct(
            *(template.escape(turn[name]).alias(name) for name in ("role", "text"))
        ),
    )
    pieces = flatten(
        transform(
            _merge_adjacent_turns(escaped),
            lambda message: _render_message_parts(message, template, trained_roles),
        )
    )
    return with_columns_evaluated_once(segments, pieces=pieces).select(
        "conv_id",
        "segment",
        array_join("pieces.text", "").alias("text"),
        _loss_spans(col("pieces")).alias("loss_spans"),
    )


def parse_turns(text: Column, template: ChatTemplate = DEFAULT_TEMPLATE) -> Column:
    """The `role` and `text` of each original turn, read back from formatted text."""

    def turns_of(fields: Column) -> Column:
        role = template.unescape(
            substring(fields[0], len(template.opening) + 1, F.length(fields[0]))
        )
        texts = F.slice(fields, 2, size(fields))
        return transform(
            texts,
            lambda own: struct(
                role.alias("role"), template.unescape(own).alias("text")
            ),
        )

    messages = array_remove(split(text, rf"\Q{template.closing}\E"), "")
    fields = transform(
        messages, lambda message: split(message, rf"\Q{template.separator}\E")
    )
    return flatten(transform(fields, turns_of))


def extract_loss_text(
    text: Column, loss_spans: Column, template: ChatTemplate = DEFAULT_TEMPLATE
) -> Column:
    """All that lies under the loss mask, unescaped and end to end."""
    masked = transform(
        loss_spans, lambda span: substring(text, span["start"] + 1, span["length"])
    )
    return template.unescape(array_join(masked, ""))
