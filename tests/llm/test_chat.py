"""Tests for chat formatting. All conversations are synthetic."""

import random

import pytest
from pyspark.sql.functions import col, lit

from landfall.llm.chat import (
    resolve_final_messages,
    format_conversations,
    merge_conversation_parts,
)
from landfall.llm.chat_template import (
    CONTROL_STRINGS,
    escape,
    extract_masked_text,
    parse_turns,
)
from tests.support import assert_same_rows, create_df, get_physical_plan, collect_rows

EVENT_SCHEMA = "conv_id long, seq long, message_id long, turn long, kind string, role string, text string"

EVENT_ROWS = [
    (1, 0, 10, 0, "message", "user", "Helo"),
    (1, 1, 11, 1, "message", "assistant", None),
    (1, 2, 11, 1, "delta", None, "What"),
    (1, 3, 10, 0, "edit", None, "Hello"),
    (1, 4, 11, 1, "regenerate", None, None),
    (1, 6, 11, 1, "delta", None, " </s>"),
    (1, 5, 11, 1, "delta", None, "Hi 😀"),
    (1, 5, 11, 1, "delta", None, "Hi 😀"),
    (1, 7, 11, 1, "rating", None, "good"),
    (1, 8, 11, 1, None, None, "lost"),
]


def collect_chats(chats_df):
    formatted = col("formatted")
    turns = parse_turns(formatted)
    loss_text = extract_masked_text(formatted, col("loss_spans"))
    return {
        conv_id: ([(turn["role"], turn["text"]) for turn in turns], loss_text)
        for conv_id, turns, loss_text in collect_rows(
            chats_df.select("conv_id", turns, loss_text)
        )
    }


def test_event_log_is_resolved_and_formatted_in_one_shuffle(spark):
    events_df = create_df(spark, EVENT_SCHEMA, EVENT_ROWS).withColumns(
        {"part": lit("x"), "change": lit("y")}
    )
    chats_df = merge_conversation_parts(format_conversations(events_df))
    expected_text = "<s><|user|>\nHello</s>\n<|assistant|>\nHi 😀 <\\/s></s>\n"
    assert collect_rows(chats_df) == [(1, expected_text, [{"start": 36, "end": 46}])]
    plan = get_physical_plan(merge_conversation_parts(format_conversations(events_df)))
    assert plan.count("Exchange") == 1 and "Python" not in plan and "Arrow" not in plan


@pytest.mark.parametrize("events_per_fold", [1, 3, 4096])
def test_chunked_fold_matches_sequential_replay(spark, events_per_fold):
    rng, events, expected = random.Random(1), [], {}
    for seq in range(400):
        message_id = rng.randrange(12)
        kind = rng.choice(["delta"] * 8 + ["message", "edit", "regenerate"])
        events.append(
            (message_id % 3, seq, message_id, message_id, kind, "user", f"{seq},")
        )
        expected[message_id] = (
            expected.get(message_id, "") if kind == "delta" else ""
        ) + f"{seq},"
    rng.shuffle(events)
    messages_df = resolve_final_messages(
        create_df(spark, EVENT_SCHEMA, events + events[:50]), events_per_fold
    )
    assert_same_rows(messages_df.select("message_id", "text"), expected.items())


def test_arbitrary_roles_and_text_round_trip_including_long_conversations(
    spark, as_if_large
):
    rng = random.Random(2)
    fragments = [*CONTROL_STRINGS, *"<>|\\[]/s\né$", "INST]", "\\\\"]

    def random_text():
        return "".join(rng.choices(fragments, k=rng.randrange(9)))

    conversations = {
        conv_id: [
            (rng.choice(["assistant", random_text()]), random_text())
            for _ in range(num_turns)
        ]
        for conv_id, num_turns in enumerate([900, *[3] * 200])
    }
    conversations[1].append(("assistant", "long </s> " * 50_000))
    events = [
        (conv_id, turn, turn, turn, "message", role, text)
        for conv_id, turns in conversations.items()
        for turn, (role, text) in enumerate(turns)
    ]
    events_df = create_df(spark, EVENT_SCHEMA, events)
    parts_df = format_conversations(events_df, turns_per_part=100)
    assert (
        "Union" in get_physical_plan(parts_df)
        and parts_df.where("conv_id = 0").count() == 9
    )
    assert collect_chats(merge_conversation_parts(parts_df)) == {
        conv_id: (turns, "".join(text for role, text in turns if role == "assistant"))
        for conv_id, turns in conversations.items()
    }
    for (text,) in collect_rows(events_df.select(escape(col("text")))):
        assert not any(control in text for control in CONTROL_STRINGS)


def test_nulls_and_ties_follow_documented_ordering(spark):
    events = [
        (None, None, None, None, "message", None, "no turn"),
        (None, 1, 2, 0, "message", "user", "b"),
        (None, 1, 3, 0, "message", "user", "a"),
        (None, 1, 3, 0, "delta", "user", "2"),
        (None, 1, 3, 0, "delta", "user", "1"),
        (None, None, 3, 0, "delta", "user", "replaced"),
        (None, 2, 4, 1, "delta", "assistant", None),
    ]
    chats_df = merge_conversation_parts(
        format_conversations(create_df(spark, EVENT_SCHEMA, events))
    )
    expected_turns = [
        ("user", "a12"),
        ("user", "b"),
        ("assistant", ""),
        ("", "no turn"),
    ]
    assert collect_chats(chats_df) == {None: (expected_turns, "")}


def test_empty_event_log(spark):
    assert merge_conversation_parts(
        format_conversations(create_df(spark, EVENT_SCHEMA, []))
    ).isEmpty()
