"""Chat templating for training on every side of a dialogue, using only DataFrame functions."""

from dataclasses import dataclass
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_distinct,
    array_join,
    array_remove,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    explode_outer,
    length,
    lit,
    octet_length,
    regexp_replace,
    replace,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from monthwise.functions.binding import let
from monthwise.llm.expressions import prefix_scan
from monthwise.llm.tables import materialize, with_exclusive_prefix_sum
from monthwise.operators.skew import salted_join

# Estimated bytes a message adds to a segment, excluding its text and speaker name.
MESSAGE_OVERHEAD = 32


@dataclass(frozen=True)
class ChatTemplate:
    """Message format: ``opening``, role header, newline, text, ``closing``, newline."""

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"
    system_speaker: str = "system"
    unknown_speaker: str = "unknown"


def render_per_participant(
    turns_df: DataFrame,
    speaker_col: str = "role",
    template: ChatTemplate = ChatTemplate(),
    segment_bytes: int = 1 << 20,
) -> DataFrame:
    """Render each dialogue once per participant, with that participant as the assistant.

    ``turns_df`` must have ``conv_id``, ``turn``, ``text`` and the ``speaker_col`` column. Other
    participants become named users, and system messages keep their role. The result has one row
    per ``conv_id``, ``segment`` and ``perspective``, with the rendered ``text``, a ``message_mask``
    that is true for the participant's own messages, and ``loss_spans``: the code point ranges (end
    exclusive) of those messages' texts and closing tokens.

    Every perspective includes every message. Dialogues larger than ``segment_bytes`` are split
    into multiple rows at message boundaries; concatenating them in ``segment`` order gives the
    full rendering. Span offsets are relative to the start of each row.

    Messages are ordered by turn (nulls last), then by speaker and text. Duplicate rows are dropped.
    Null text is treated as empty, a null speaker becomes the unknown speaker, and rows with a null
    ``conv_id`` form one dialogue. A system-only dialogue is rendered once, with a null perspective
    and no loss spans. Special tokens in a text or name are escaped with a space to prevent message
    injection. Messages are never split or truncated, and empty input returns no rows. Other
    columns are ignored.
    """
    messages_df = turns_df.select(
        # Wrap the id in a struct to make the join key null-safe.
        struct("conv_id").alias("dialogue"),
        struct(
            col("turn").isNull().alias("unnumbered"),
            "turn",
            coalesce(
                col(speaker_col).cast("string"), lit(template.unknown_speaker)
            ).alias("by"),
            coalesce("text", lit("")).alias("text"),
        ).alias("message"),
    )
    perspectives_df = _segments_per_participant(
        messages_df, template.system_speaker, segment_bytes
    )
    rendered_df = perspectives_df.withColumn(
        "parts", transform("messages", lambda m: _part(m, template))
    )
    spans = col("loss_spans")
    return rendered_df.withColumn("loss_spans", let(col("parts"), _loss_spans)).select(
        "dialogue.conv_id",
        "segment",
        "perspective",
        array_join(
            transform("parts", lambda part: concat(part.head, part.body, lit("\n"))), ""
        ).alias("text"),
        col("parts.own").alias("message_mask"),
        spans,
        aggregate(
            spans, lit(0).cast("long"), lambda acc, s: acc + s.end - s.start
        ).alias("loss_chars"),
    )


def _segments_per_participant(
    messages_df: DataFrame, system_speaker: str, segment_bytes: int
) -> DataFrame:
    """Return one ``(dialogue, segment, messages, perspective)`` row per segment and participant.

    Only oversized dialogues need the distributed sort and the participant join.
    """

    def collect_segments(df: DataFrame, segment_id: Column) -> DataFrame:
        sorted_messages = sort_array(collect_set("message")).alias("messages")
        return df.groupBy("dialogue", segment_id.alias("segment")).agg(sorted_messages)

    def collect_single_segment(df: DataFrame) -> DataFrame:
        speakers = explode_outer(
            array_remove(array_distinct("messages.by"), system_speaker)
        )
        return collect_segments(df, lit(0).cast("long")).withColumn(
            "perspective", speakers
        )

    message_bytes = (
        octet_length("message.text") + octet_length("message.by") + MESSAGE_OVERHEAD
    )
    sizes_df = messages_df.groupBy("dialogue").agg(F.sum(message_bytes).alias("size"))
    oversized_ids = materialize(
        sizes_df.filter(col("size") > segment_bytes).select("dialogue")
    )
    if oversized_ids.isEmpty():
        return collect_single_segment(messages_df)

    small_df, oversized_df = (
        salted_join(
            messages_df, oversized_ids, ["dialogue"], spread_by=["message"], how=how
        )
        for how in ("left_anti", "left_semi")
    )
    offsets_df = with_exclusive_prefix_sum(
        oversized_df.distinct(), ["dialogue"], ["message"], message_bytes, "offset"
    )
    segment_id = call_function("div", col("offset"), lit(segment_bytes))
    segments_df = materialize(collect_segments(offsets_df, segment_id))
    speakers_df = segments_df.select(
        "dialogue", explode("messages.by").alias("perspective")
    )
    participants_df = speakers_df.filter(
        col("perspective") != system_speaker
    ).distinct()
    # Segment rows are large, so assign only a few to each task.
    perspectives_df = salted_join(
        segments_df, participants_df, ["dialogue"], ["segment"], "left", rows_per_salt=8
    )
    return collect_single_segment(small_df).unionByName(perspectives_df)


def _part(message: Column, template: ChatTemplate) -> Column:
    """Render a message from the row's perspective as a ``(head, body, own)`` struct."""
    is_assistant = message.by.eqNullSafe(col("perspective"))
    name = _sanitize_special_tokens(regexp_replace(message.by, r"\s", "_"), template)
    role_header = (
        when(is_assistant, "assistant")
        .when(message.by == template.system_speaker, "system")
        .otherwise(concat(lit("user name="), name))
    )
    return struct(
        concat(lit(template.opening), role_header, lit("\n")).alias("head"),
        concat(
            _sanitize_special_tokens(message.text, template), lit(template.closing)
        ).alias("body"),
        is_assistant.alias("own"),
    )


def _sanitize_special_tokens(text: Column, template: ChatTemplate) -> Column:
    for token in (template.opening, template.closing):
        text = replace(text, lit(token), lit(f"{token[:1]} {token[1:]}"))
    return text


def _loss_spans(parts: Column) -> Column:
    def build_span(part: Column, next_start: Column) -> Column:
        end = next_start - 1
        bounds = struct((end - length(part.body)).alias("start"), end.alias("end"))
        return when(part.own, bounds)

    lengths = transform(parts, lambda part: length(part.head) + length(part.body) + 1)
    return array_compact(zip_with(parts, prefix_scan(lengths, add), build_span))
