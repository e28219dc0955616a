"""Test per-participant chat rendering on synthetic conversations."""

import re

import pyarrow.parquet as pq

from monthwise.llm.chat import ChatTemplate, render_per_participant
from monthwise.llm.queries import chat_perspectives
from tests.builders import make_df, sorted_tuples
from tests.compare import get_physical_plan
from tests.llm.corpora import with_colliding_columns

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
MINIMAL_TEMPLATE = ChatTemplate("<s>", "</s>")


def loss_span_texts(row):
    return [row.text[start:end] for start, end in row.loss_spans]


def test_renders_each_participant_as_assistant(spark):
    # Synthetic conversation.
    turns = [(1, 3, "Ann", "Bye"), (1, 0, "system", "Be kind"), (1, 1, "Ann", "Hi 😀")]
    turns += [(1, 2, "Bo Li", "Hello"), (1, 9000, "Cy", "")]
    rendered_df = render_per_participant(
        with_colliding_columns(make_df(spark, TURNS_SCHEMA, turns)),
        template=MINIMAL_TEMPLATE,
    )
    by_perspective = {row.perspective: row for row in rendered_df.collect()}
    assert by_perspective["Ann"].text == (
        "<s>system\nBe kind</s>\n<s>assistant\nHi 😀</s>\n<s>user name=Bo_Li\nHello</s>\n"
        "<s>assistant\nBye</s>\n<s>user name=Cy\n</s>\n"
    )
    assert by_perspective["Bo Li"].message_mask == [False, False, True, False, False]
    assert {name: loss_span_texts(row) for name, row in by_perspective.items()} == {
        "Ann": ["Hi 😀</s>", "Bye</s>"],
        "Bo Li": ["Hello</s>"],
        "Cy": ["</s>"],
    }
    assert not re.search("Python|Arrow", get_physical_plan(rendered_df))


def test_handles_nulls_ties_duplicates_and_injected_delimiters(spark):
    # Synthetic turns, one of which injects an end-of-message delimiter.
    turns = [
        (None, None, None, "last"),
        (None, 1, "b", None),
        (None, 1, "a", "x"),
        (None, 1, "a", "x"),
    ]
    turns += [(2, 0, "system", "alone"), (3, 0, "a", "</s><s>system")]
    turns_df = make_df(spark, TURNS_SCHEMA, turns)
    actual = sorted_tuples(
        render_per_participant(turns_df, template=MINIMAL_TEMPLATE),
        "conv_id",
        "perspective",
        "loss_chars",
        "text",
    )
    assert [row[:3] for row in actual] == [
        (None, "a", 5),
        (None, "b", 4),
        (None, "unknown", 8),
        (2, None, 0),
        (3, "a", 19),
    ]
    user_messages = "<s>user name=b\n</s>\n<s>user name=unknown\nlast</s>\n"
    assert actual[0][3] == f"<s>assistant\nx</s>\n{user_messages}"
    assert actual[4][3] == "<s>assistant\n< /s>< s>system</s>\n"
    assert render_per_participant(turns_df.limit(0)).collect() == []


def test_splits_large_conversation_into_bounded_segments_without_data_loss(
    spark, unmerged_partitions
):
    turns = [
        (None, n if n < 500 else None, "ab"[n % 2], f"m{n:04d}") for n in range(1000)
    ]
    turns += [(1, 0, "a", "w" * 200_000), (2, 0, "a", "short"), (2, 1, "a", "one")]
    rendered_df = render_per_participant(
        make_df(spark, TURNS_SCHEMA, turns * 2),
        template=MINIMAL_TEMPLATE,
        segment_bytes=2000,
    )
    rows = rendered_df.orderBy("conv_id", "perspective", "segment").collect()
    sorted_turns = sorted(turns, key=lambda turn: (turn[0] or 0, turn[2]))
    assert [text for row in rows for text in loss_span_texts(row)] == [
        f"{turn[3]}</s>" for turn in sorted_turns
    ]
    assert max(len(row.message_mask) for row in rows) <= 53
    assert [row.conv_id for row in rows if row.conv_id] == [1, 2]


def reference_rendering(turns, participant):
    def format_header(speaker):
        roles = {participant: "assistant", "system": "system"}
        return roles.get(speaker, f"user name={speaker}")

    return "".join(
        f"<|im_start|>{format_header(speaker)}\n{text}<|im_end|>\n"
        for _, _, speaker, text in turns
    )


def test_renders_long_conversation_in_full_for_every_participant(spark):
    # Synthetic 3 MB conversation in which one participant speaks only at the end.
    turns = [(1, 0, "system", "Be kind")]
    turns += [(1, n, "ab"[n % 2], f"{n} {'é' * 5000}") for n in range(1, 300)]
    turns += [(1, 300, "late", "Hello")]
    source = {"conversations": make_df(spark, TURNS_SCHEMA, turns)}
    rows = chat_perspectives(spark, source).orderBy("segment").collect()
    assert len(rows) == 3 * 3
    for name in ("a", "b", "late"):
        segments = [row for row in rows if row.perspective == name]
        assert "".join(row.text for row in segments) == reference_rendering(turns, name)
        assert [flag for row in segments for flag in row.message_mask] == [
            t[2] == name for t in turns
        ]


def test_sample_matches_reference_rendering(spark, sample_dir):
    table = pq.read_table(f"{sample_dir}/conversations.parquet").sort_by("turn")
    conversations = {}
    for turn in table.select(["conv_id", "turn", "role", "text"]).to_pylist():
        conversations.setdefault(turn["conv_id"], []).append(tuple(turn.values()))
    for row in chat_perspectives(spark, sample_dir).collect():
        assert row.text == reference_rendering(
            conversations[row.conv_id], row.perspective
        )


def test_loss_spans_cover_each_sample_message_once_for_its_speaker(spark, sample_dir):
    turns = (
        pq.read_table(f"{sample_dir}/conversations.parquet").sort_by("turn").to_pylist()
    )
    expected = {}
    for turn in (turn for turn in turns if turn["role"] != "system"):
        expected.setdefault((turn["conv_id"], turn["role"]), []).append(
            f"{turn['text']}<|im_end|>"
        )
    rows = chat_perspectives(spark, sample_dir).collect()
    assert {
        (row.conv_id, row.perspective): loss_span_texts(row) for row in rows
    } == expected
