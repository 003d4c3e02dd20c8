"""Tests for chat event replay and formatting. All conversations are synthetic."""

from random import Random

import pytest
from pyspark.sql import functions as F

from rowsteward.errors import RowstewardError
from rowsteward.llm.chat import Template, turns_to_events, replay_events, format_chats
from tests.llm.samples import EDGE_CASE_TEXTS, generate_text, add_conflicting_columns
from tests.support import to_multiset, create_dataframe

EVENTS_SCHEMA = "conv_id int, turn int, message_id string, seq int, kind string, role string, text string"
TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
TEMPLATE = Template()


def collect_sorted_parts(formatted_df):
    text = F.col("formatted")
    turns = TEMPLATE.read_turns(text)
    loss = TEMPLATE.read_loss_text(text, F.col("loss_spans"))
    rows = formatted_df.withColumns({"turns": turns, "loss": loss}).collect()
    return sorted(rows, key=lambda row: row.part)


def test_replay_handles_out_of_order_and_duplicate_events(spark):
    rng, events, messages = Random(0), [], {}
    for seq in range(600):
        key = rng.choice([1, 2, None]), rng.randrange(20), rng.choice("ab")
        kind = rng.choice(
            ["message", "edit", "regenerate", "delete", "typing", *["delta"] * 5]
        )
        role = rng.choice(["user", "assistant", None])
        text = rng.choice(["x", f"{seq} ", None])
        events.append((*key, seq, kind, role, text))
        if kind != "typing":
            message = messages.setdefault(
                key, {"opened": seq, "role": "", "text": "", "gone": False}
            )
            message["role"] = message["role"] or role or ""
            if kind != "delta":
                message |= {"text": "", "gone": kind == "delete"}
            message["text"] += text or ""
    delivered = rng.sample(events + events[::3], 800)
    replayed = replay_events(
        add_conflicting_columns(
            create_dataframe(spark, EVENTS_SCHEMA, delivered), "event", "part", "reset"
        )
    )
    assert to_multiset(replayed.drop("part")) == to_multiset(
        (conv_id, turn, message["opened"], message["role"], message["text"])
        for (conv_id, turn, _), message in messages.items()
        if not message["gone"]
    )


def test_regenerated_response_is_rendered_with_loss_span(spark):
    events = [
        (1, 0, "q", 1, "message", "user", "Helo"),
        (1, 1, "a", 2, "message", "assistant", "What"),
        (1, 0, "q", 3, "edit", None, "Héllo </s>"),
        (1, 1, "a", 4, "regenerate", None, None),
        (1, 1, "a", 6, "delta", None, "é!"),
        (1, 1, "a", 5, "delta", None, "Ol"),
    ]
    (row,) = format_chats(create_dataframe(spark, EVENTS_SCHEMA, events)).collect()
    assert row.formatted == (
        r"<|turn|>user<|text|>Héllo <\/s><|end|><|turn|>assistant<|text|>Olé!<|end|>"
    )
    assert row.loss_spans == [(63, 4, 64, 5)]


def test_adversarial_texts_and_roles_round_trip_across_parts(spark):
    fragments = [*TEMPLATE.controls, "\\", "\\\\", "<", "|>", "<|end", "$1", "\n", "é"]
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 50_000),
        *(generate_text(seed, 3, fragments) for seed in range(200)),
    ]
    roles = ["assistant", "user", None, "<|text|>assistant"]
    rows = [(7, turn, roles[turn % 4], text) for turn, text in enumerate(texts)]
    parts = collect_sorted_parts(
        format_chats(
            turns_to_events(create_dataframe(spark, TURNS_SCHEMA, rows)), part_turns=50
        )
    )

    assert len(parts) == 5
    turns = [(role or "", text or "") for _, _, role, text in rows]
    assert [turn for part in parts for turn in part.turns] == turns
    assert "".join(part.loss for part in parts) == "".join(
        text for _, text in turns[::4]
    )
    for part in parts:
        assert part.formatted.count(TEMPLATE.turn_end) == len(part.turns)
        assert not any(token in part.formatted for token in TEMPLATE.reserved)
        for start, length, byte_start, byte_length in part.loss_spans:
            span_bytes = part.formatted.encode()[byte_start : byte_start + byte_length]
            assert part.formatted[start : start + length] == span_bytes.decode()


def test_keeps_duplicate_and_tied_turns_and_sorts_nulls_last(spark):
    rows = [
        (None, None, "user", "z"),
        (None, 0, "user", "b"),
        *[(None, 0, "user", "a")] * 2,
    ]
    parts = collect_sorted_parts(
        format_chats(turns_to_events(create_dataframe(spark, TURNS_SCHEMA, rows)))
    )
    assert [turn.text for part in parts for turn in part.turns] == ["a", "a", "b", "z"]


def test_empty_event_log_returns_no_conversations(spark):
    assert format_chats(create_dataframe(spark, EVENTS_SCHEMA, [])).collect() == []


def test_rejects_unescapable_control_token():
    with pytest.raises(RowstewardError):
        Template(turn_end="\n")
