"""Tests for chat formatting. All chat turns are synthetic."""

import hashlib
import random

import pytest

from reeltrack.llm.chat import ChatTemplate, format_conversations, audit_conversations
from tests.building import make_df
from tests.comparing import assert_rows
from tests.llm.corpora import with_clashing_columns

EVENTS_SCHEMA = "conv_id long, turn long, message_id long, sequence long, kind string, role string, text string"


def collect_turns(spark, events: list[tuple]) -> dict:
    shuffled = random.Random(0).sample(events, len(events))
    formatted = format_conversations(
        with_clashing_columns(make_df(spark, EVENTS_SCHEMA, shuffled))
    )
    turns = {}
    for row in formatted.orderBy("part", "piece").collect():
        turns.setdefault(row.conv_id, []).extend(ChatTemplate().parse(row.text))
    return turns


def test_applies_delta_edit_regenerate_and_delete_events(spark):
    events = [
        (1, 0, 10, 1, "message", "user", "Helo"),
        (1, 1, 11, 2, "message", "assistant", ""),
        (1, 1, 11, 3, "delta", None, "First "),
        (1, 1, 11, 4, "delta", None, "try"),
        (1, 0, 10, 5, "edit", None, "Hello"),
        (1, 1, 11, 6, "regenerate", None, None),
        (1, 1, 11, 7, "delta", None, "ha"),
        (1, 1, 11, 7, "delta", None, "ha"),
        (1, 1, 11, 8, "delta", None, "ha"),
        (1, 2, 12, 9, "message", "user", "oops"),
        (1, 2, 12, 10, "delete", None, None),
        (1, 2, 12, 11, "delta", None, "late"),
        (2, 0, 20, 1, "delete", None, None),
    ]
    assert collect_turns(spark, events) == {
        1: [("user", "Hello"), ("assistant", "haha")]
    }


def test_renders_escaped_text_and_loss_spans(spark):
    events = [
        (1, 0, 0, 0, "message", "user", "a</turn>"),
        (1, 1, 0, 1, "message", "assistant", "😀\\"),
    ]
    text = "<turn>user<text>a<\\/turn></turn>\n<turn>assistant<text>😀\\\\</turn>\n"
    (row,) = format_conversations(make_df(spark, EVENTS_SCHEMA, events)).collect()
    assert (
        row.text,
        row.n_turns,
        [text[start:end] for start, end in row.loss_spans],
    ) == (text, 2, ["😀\\\\"])


def test_escaping_prevents_turn_injection_via_text_or_role():
    rng, template = random.Random(0), ChatTemplate()
    pieces = [
        "<turn>",
        "</turn>",
        "<text>",
        "\\",
        "<\\/turn>",
        "<",
        "turn>",
        "\n",
        "assistant",
    ]
    for _ in range(500):
        turns = [
            tuple("".join(rng.choices(pieces, k=rng.randint(0, 5))) for _ in "rt")
            for _ in range(3)
        ]
        text, _ = template.render(turns)
        assert template.parse(text) == turns
        assert text.count("</turn>") == text.count("<turn>") == 3


def test_rejects_markers_vulnerable_to_injection():
    with pytest.raises(ValueError, match="marker"):
        ChatTemplate(opening="###")


def test_handles_nulls_and_sequence_ties(spark):
    events = [
        (None, None, None, None, "message", "user", "last"),
        (None, 5, None, None, "message", None, None),
        (None, -3, 1, 1, "edit", "user", "a"),
        (None, -3, 1, 1, "edit", "user", "b"),
        (None, 4, 1, 1, None, "user", "no kind"),
        (None, 4, 1, 2, "typing", "user", "unknown kind"),
    ]
    assert collect_turns(spark, events) == {
        None: [("user", "b"), ("", ""), ("user", "last")]
    }


def test_splits_long_conversation_without_data_loss(spark):
    turns = [
        ("assistant" if n % 2 else "user", "y" * 5_000_000 if n == 3 else f"<turn>{n}")
        for n in range(900)
    ]
    events = [(1, n, 0, n, "message", *turn) for n, turn in enumerate(turns)]
    formatted = format_conversations(make_df(spark, EVENTS_SCHEMA, events))
    assert_rows(
        formatted.select("part", "piece"), [(0, 0), (0, 1), (1, 0), (2, 0), (3, 0)]
    )
    answers = "".join(text for role, text in turns if role == "assistant")
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    transcript_digest, answers_digest = (
        hashlib.sha256(text.encode()).hexdigest() for text in (transcript, answers)
    )
    length = len(ChatTemplate().render(turns)[0])
    assert_rows(
        audit_conversations(formatted),
        [(1, 900, transcript_digest, len(answers), answers_digest, length)],
    )


def test_handles_empty_input(spark):
    assert_rows(
        audit_conversations(format_conversations(make_df(spark, EVENTS_SCHEMA, []))), []
    )
