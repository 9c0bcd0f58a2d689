"""Format conversations with any chat template and compute the span of each turn.

A template is treated as a black-box function from turns to text. Rendering incrementally shows what each
turn appends and whether the template modifies earlier output. Rendering a turn with two different
placeholders locates its text within the surrounding markup.
"""

import hashlib
from bisect import bisect_left
from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from itertools import accumulate, batched, groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    isnull,
    lit,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgersieve.llm.chat_templates import (
    Turn,
    instruct_template,
    parse_turns,
    unescape,
)
from ledgersieve.llm.frames import broadcast_if_small, sanitize_text
from ledgersieve.operators.ordering import OrderedGroups
from ledgersieve.operators.staging import stage

Template = Callable[[Sequence[Turn]], str]

# Number of turns from the previous part to render as context (one exchange).
_CONTEXT_TURNS = 2
_ROWS_PER_BATCH = 256

_PARTS_SCHEMA = """
    conv_id bigint, part bigint, text string, rewrites_history boolean,
    spans array<struct<role string, start bigint, end bigint, text_start bigint, text_end bigint, in_loss boolean>>"""
_DIGESTS_SCHEMA = """
    conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string,
    formatted_chars bigint, rewrites_history boolean"""


class Span(NamedTuple):
    """Code point offsets of a turn, with and without its markup."""

    start: int
    end: int
    text_start: int
    text_end: int


class Rendering(NamedTuple):
    """A formatted conversation."""

    text: str
    spans: list[Span]
    rewrites_history: bool


def locate_turns(template: Template, turns: Sequence[Turn]) -> Rendering:
    """Render the turns and find their spans.

    If the template rewrites history, offsets from partial renderings are unreliable. Each text is then located in
    the full rendering, and a turn ends where its text ends. Text that the template drops gets an empty span.
    """
    text, ends, rewrites_history = "", [], False
    for num_turns in range(1, len(turns) + 1):
        previous_text, text = text, template(turns[:num_turns])
        rewrites_history |= not text.startswith(previous_text)
        ends.append(len(text))

    if rewrites_history:
        text_spans = [
            _locate_text(template, turns, index, len(text))
            for index in range(len(turns))
        ]
        ends = [
            *accumulate(
                (text_span[1] if text_span else 0 for text_span in text_spans[:-1]), max
            ),
            len(text),
        ]
    else:
        text_spans = [
            _locate_text(template, turns[: index + 1], index, end)
            for index, end in enumerate(ends)
        ]
    spans = [
        Span(start, end, *(text_span or (end, end)))
        for start, end, text_span in zip([0, *ends], ends, text_spans)
    ]
    return Rendering(text, spans, rewrites_history)


def _locate_text(
    template: Template, turns: Sequence[Turn], index: int, rendered_length: int
) -> tuple[int, int] | None:
    """Return the offsets of one turn's text in the rendered output, or ``None`` if the template drops it."""
    first, second = (
        template(
            [*turns[:index], Turn(turns[index].role, placeholder), *turns[index + 1 :]]
        )
        for placeholder in "ab"
    )
    if first == second:
        return None
    start = min(_common_prefix_length(first, second), rendered_length)
    return start, max(
        start, rendered_length - _common_prefix_length(first[::-1], second[::-1])
    )


def _common_prefix_length(first: str, second: str) -> int:
    return bisect_left(
        range(len(first)),
        True,
        key=lambda index: not second.startswith(first[: index + 1]),
    )


def format_conversations(
    turns: DataFrame,
    template: Template = instruct_template,
    *,
    loss_roles: Collection[str] = ("assistant",),
    turns_per_part: int = 128,
) -> DataFrame:
    """Apply a chat template to rows of ``conv_id``, ``turn``, ``role`` and ``text``. Other columns are dropped.

    Each output row has the ``text`` of one ``part`` of a conversation, the ``spans`` of its turns with the loss
    mask, and ``rewrites_history``. Conversations longer than ``turns_per_part`` turns are split into parts for
    separate tasks and flagged with ``is_split``. Concatenating the parts reproduces the full rendering as long
    as the template depends on at most two previous turns.

    Null roles and texts become empty strings, and rows with a null id form one conversation. Rows are sorted
    by turn (nulls last), then by role and text. Duplicate rows are kept.
    """

    def render_parts(parts: Iterable[dict]) -> Iterator[tuple]:
        for part in parts:
            part_turns = [Turn(turn["role"], turn["text"]) for turn in part["turns"]]
            text, spans, rewrites_history = locate_turns(template, part_turns)
            num_context_turns = (
                min(_CONTEXT_TURNS, turns_per_part) if part["part"] else 0
            )
            base_offset = spans[num_context_turns].start
            part_spans = [
                (
                    turn.role,
                    *(offset - base_offset for offset in span),
                    turn.role in loss_roles,
                )
                for turn, span in zip(
                    part_turns[num_context_turns:], spans[num_context_turns:]
                )
            ]
            yield part["conv_id"], part["part"], text[
                base_offset:
            ], rewrites_history, part_spans

    sort_keys = ["is_unnumbered", "turn", "role", "text"]

    def group_and_render(rows: DataFrame, is_split: bool) -> DataFrame:
        sorted_turns = sort_array(collect_list(struct(*sort_keys))).alias("turns")
        parts = rows.groupBy("conversation.conv_id", "part").agg(sorted_turns)
        return _map_rows(parts, render_parts, _PARTS_SCHEMA).withColumn(
            "is_split", lit(is_split)
        )

    rows = turns.select(
        # Wrap the id in a struct to make the join key null-safe.
        struct(col("conv_id").cast("bigint").alias("conv_id")).alias("conversation"),
        isnull("turn").alias("is_unnumbered"),
        "turn",
        sanitize_text("role").alias("role"),
        sanitize_text("text").alias("text"),
    )
    long_conversations = stage(
        rows.groupBy("conversation").count().where(col("count") > turns_per_part)
    )
    if not (num_long_conversations := long_conversations.count()):
        return group_and_render(rows.withColumn("part", lit(0)), False)

    long_conversations = broadcast_if_small(long_conversations, num_long_conversations)
    numbered_rows = OrderedGroups(
        rows.join(long_conversations, "conversation"), ["conversation"], sort_keys
    ).numbered("place", start=0)
    last_part_expr = f"least(place + {min(_CONTEXT_TURNS, turns_per_part)}, count - 1) div {turns_per_part}"
    split_rows = numbered_rows.withColumn(
        "part", expr(f"explode(sequence(place div {turns_per_part}, {last_part_expr}))")
    )
    unsplit_rows = rows.join(
        long_conversations, "conversation", "left_anti"
    ).withColumn("part", lit(0))
    return group_and_render(unsplit_rows, False).unionByName(
        group_and_render(split_rows, True)
    )


def audit_conversations(parts: DataFrame) -> DataFrame:
    """Compute one audit row per conversation, using only the output formatted with ``instruct_template``.

    ``turns_sha256`` hashes the newline-terminated role and text of each turn, as parsed from the
    formatted text. ``loss_chars`` and ``loss_sha256`` cover the unescaped text included in the loss.
    """

    def compute_digests(rows: Iterable[dict]) -> Iterator[tuple]:
        for conv_id, conversation_parts in groupby(rows, itemgetter("conv_id")):
            turns_hash = hashlib.sha256()
            loss_hash = hashlib.sha256()
            num_turns = 0
            loss_chars = 0
            formatted_chars = 0
            rewrites_history = False
            for part in conversation_parts:
                text, loss_spans = part["text"], [
                    span for span in part["spans"] if span["in_loss"]
                ]
                serialized_turns = [
                    f"{turn.role}\n{turn.text}\n" for turn in parse_turns(text)
                ]
                loss_text = "".join(
                    unescape(text[span["text_start"] : span["text_end"]])
                    for span in loss_spans
                )
                turns_hash.update("".join(serialized_turns).encode())
                loss_hash.update(loss_text.encode())
                num_turns = num_turns + len(serialized_turns)
                loss_chars = loss_chars + len(loss_text)
                formatted_chars = formatted_chars + len(text)
                rewrites_history |= part["rewrites_history"]
            yield conv_id, num_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), formatted_chars, rewrites_history

    # Hashing is sequential, so one task streams all parts of a conversation, keeping only a few in memory.
    colocated_parts = (
        parts.where("is_split")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    return _map_rows(
        parts.where("NOT is_split"), compute_digests, _DIGESTS_SCHEMA
    ).union(_map_rows(colocated_parts, compute_digests, _DIGESTS_SCHEMA))


def _map_rows(
    df: DataFrame,
    partition_func: Callable[[Iterable[dict]], Iterator[tuple]],
    schema: str,
) -> DataFrame:
    """Stream the rows of each partition through ``partition_func``."""
    row_type = pa.struct(to_arrow_schema(StructType.fromDDL(schema)))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch.slice(offset, _ROWS_PER_BATCH)
            for batch in batches
            for offset in range(0, len(batch), _ROWS_PER_BATCH)
        )
        for results in batched(
            partition_func(row for chunk in chunks for row in chunk.to_pylist()),
            _ROWS_PER_BATCH,
        ):
            yield pa.RecordBatch.from_struct_array(pa.array(results, row_type))

    return df.mapInArrow(process_batches, schema)
