"""Chat formatting with perspective rotation. Only DataFrame functions are used.

A multi-party conversation provides training data for every speaker. It is rendered once per
participant, with that speaker as the assistant and the others as named users, and only the
assistant's content is included in the loss mask.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_except,
    array_join,
    array_min,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count_distinct,
    explode,
    floor,
    length,
    lit,
    pmod,
    regexp_replace,
    replace,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from adtally.llm.columns import null_to_empty, with_lookup

TURNS_PER_SAMPLE = 1024
UNKNOWN_SPEAKER = "unknown"


@dataclass(frozen=True)
class ChatTemplate:
    """Message format: ``start``, role, name (users only), newline, content, ``end``, newline."""

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"

    def header(self, message: Column) -> Column:
        """Render the header that precedes the message content."""
        name = concat(lit("name="), message["name"])
        return concat(lit(self.start), concat_ws(" ", message["role"], name), lit("\n"))

    def render(self, message: Column) -> Column:
        """Render a complete message."""
        return concat(self.header(message), message["content"], lit(f"{self.end}\n"))

    def defuse(self, text: Column) -> Column:
        """Escape special tokens in input text by inserting a space, so they aren't parsed as delimiters."""
        for token in (self.start, self.end):
            text = replace(text, lit(token), lit(f"{token[0]} {token[1:]}"))
        return text


def render_per_participant(
    conversations: DataFrame,
    *,
    template: ChatTemplate = ChatTemplate(),
    system_roles: Sequence[str] = ("system",),
    turns_per_sample: int = TURNS_PER_SAMPLE,
) -> DataFrame:
    """Render each conversation once per participant.

    The input needs ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. ``role``
    identifies the speaker. ``system_roles`` don't count as participants, so a conversation with only
    system turns produces no rows. Empty input produces empty output.

    Turns are deduplicated and sorted by turn number, speaker and text. Null text is treated as empty,
    a null role becomes the speaker ``unknown``, a null turn number sorts before turn 0, and a null
    ``conv_id`` is a valid grouping key. Text is never truncated.

    To bound task memory, a new sample starts at every multiple of ``turns_per_sample``. If more
    distinct rows than that share a turn number, they are hashed into separate samples. Every turn
    belongs to exactly one sample.

    Returns:
        One row per sample and ``speaker``, with ``conv_id``; the sample's ``first_turn`` and
        ``n_turns``; its ``messages`` (role, name, content, trained); the rendered ``text``; and
        ``loss_spans``, the zero-based [``start``, ``end``) code point ranges that cover the
        speaker's content and end tokens.
    """
    turns = conversations.select(
        "conv_id",
        col("turn").cast("bigint").alias("turn"),
        coalesce("role", lit(UNKNOWN_SPEAKER)).alias("speaker"),
        null_to_empty("text").alias("text"),
    )
    samples = (
        _assign_samples(turns, turns_per_sample)
        .groupBy("conv_id", "sample")
        .agg(sort_array(collect_set(struct("turn", "speaker", "text"))).alias("turns"))
    )
    participants = array_except(
        "turns.speaker", lit(list(system_roles)).cast("array<string>")
    )
    speaker_samples = samples.withColumn("speaker", explode(participants)).withColumn(
        "messages",
        transform("turns", lambda turn: _build_message(turn, template, system_roles)),
    )
    return speaker_samples.select(
        "conv_id",
        "speaker",
        array_min("turns.turn").alias("first_turn"),
        size("turns").cast("bigint").alias("n_turns"),
        "messages",
        array_join(transform("messages", template.render), "").alias("text"),
        _compute_loss_spans(col("messages"), template).alias("loss_spans"),
    )


def _assign_samples(turns: DataFrame, turns_per_sample: int) -> DataFrame:
    turn_key = struct("conv_id", "turn")
    content_hash = xxhash64("speaker", "text")
    row_counts = turns.groupBy(turn_key.alias("number")).agg(
        count_distinct(content_hash).alias("rows")
    )
    skewed_keys = row_counts.filter(col("rows") > turns_per_sample)
    bucket_counts = skewed_keys.select("number", ceil(col("rows") / turns_per_sample))

    def build_sample_key(num_buckets: Column) -> dict[str, Column]:
        chunk_index = floor(coalesce("turn", lit(0)) / turns_per_sample)
        skewed_turn = when(num_buckets.isNotNull(), col("turn"))
        return {
            "sample": array(chunk_index, skewed_turn, pmod(content_hash, num_buckets))
        }

    return with_lookup(turns, turn_key, bucket_counts, build_sample_key)


def _build_message(
    turn: Column, template: ChatTemplate, system_roles: Sequence[str]
) -> Column:
    is_assistant = turn["speaker"] == col("speaker")
    is_system = turn["speaker"].isin(list(system_roles))
    name = regexp_replace(template.defuse(turn["speaker"]), r"\s", "_")
    return struct(
        when(is_assistant, "assistant")
        .when(is_system, "system")
        .otherwise("user")
        .alias("role"),
        when(~is_assistant & ~is_system, name).alias("name"),
        template.defuse(turn["text"]).alias("content"),
        is_assistant.alias("trained"),
    )


def _compute_loss_spans(messages: Column, template: ChatTemplate) -> Column:
    def accumulate_spans(acc: Column, message: Column) -> Column:
        start = acc["at"] + length(template.header(message))
        end = start + length(message["content"]) + len(template.end)
        appended_spans = array_append(
            acc["spans"], struct(start.alias("start"), end.alias("end"))
        )
        spans = when(message["trained"], appended_spans).otherwise(acc["spans"])
        return struct((end + 1).alias("at"), spans.alias("spans"))

    empty_spans = array().cast("array<struct<start: bigint, end: bigint>>")
    initial = struct(lit(0).cast("bigint").alias("at"), empty_spans.alias("spans"))
    return aggregate(messages, initial, accumulate_spans, lambda acc: acc["spans"])
