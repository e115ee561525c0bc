"""Test chat layout normalization and chat template round trips. All chat turns are synthetic."""

import hashlib
import json
import random

import pytest

from matchflow.llm.chat_layouts import LAYOUTS, ChatLayout, normalize_turns
from matchflow.llm.chat_templates import (
    INSTRUCTION_TEMPLATE,
    TAGGED_TEMPLATE,
    ChatTemplate,
    digest_conversations,
    format_conversations,
)
from tests.builders import make_df
from tests.compare import assert_rows_equal

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
TURN_COLUMNS = ("conv_id", "layout", "turn", "role", "text")


def test_normalizes_mixed_json_layouts_to_canonical_turns(spark):
    exchange = [("user", "Q"), ("assistant", "A")]
    cases = [
        (
            "messages",
            {
                "messages": [
                    {"role": "user", "content": "Q"},
                    {"role": "assistant", "content": "A"},
                ]
            },
            exchange,
        ),
        (
            "messages",
            {"system": "S", "messages": [{"role": "tool"}], "stars": 5},
            [("system", "S"), ("tool", "")],
        ),
        (
            "speakers",
            {
                "conversations": [
                    {"from": "human", "value": "Q"},
                    {"from": "gpt", "value": "A"},
                ]
            },
            exchange,
        ),
        ("instruction", {"output": "A", "input": "", "instruction": "Q"}, exchange),
        (
            "instruction",
            {"instruction": "Do", "input": "it", "output": ""},
            [("user", "Do\n\nit"), ("assistant", "")],
        ),
        (
            "instruction_with_context",
            {"instruction": "Q", "context": None, "response": "A"},
            exchange,
        ),
        ("completion", {"prompt": "Q", "completion": "A"}, exchange),
        (
            "question",
            {"question": "Q", "context": "C", "answer": 42},
            [("user", "C\n\nQ"), ("assistant", "42")],
        ),
    ]
    unmatched_bodies = ['{"prompt": "Q", "output": "A"}', '{"other": 1}', "cut {", None]
    bodies = [json.dumps(record) for _, record, _ in cases] + unmatched_bodies
    turns_df = normalize_turns(
        make_df(spark, "conv_id long, body string", enumerate(bodies)), "body"
    )
    expected = [
        (n, layout, turn, *message)
        for n, (layout, _, messages) in enumerate(cases)
        for turn, message in enumerate(messages)
    ]
    expected += [(n, None, None, None, None) for n in range(len(cases), len(bodies))]
    assert_rows_equal(turns_df.select(*TURN_COLUMNS), expected)


def test_supports_typed_columns_and_custom_layouts(spark):
    ask, reply = "ticket.ask", "ticket.reply"
    ticket_layout = ChatLayout(
        "ticket",
        required=(ask, reply),
        optional=(),
        turns=(("user", ask), ("assistant", reply)),
    )
    schema = "conv_id long, ticket struct<ask string, reply string>, messages array<struct<role string>>, layout int"
    rows = [(1, {"ask": "Q", "reply": "A"}, None, 0), (2, None, [{"role": "bot"}], 0)]
    expected = [
        (1, "ticket", 0, "user", "Q"),
        (1, "ticket", 1, "assistant", "A"),
        (2, "messages", 0, "assistant", ""),
    ]
    assert_rows_equal(
        normalize_turns(
            make_df(spark, schema, rows), layouts=(*LAYOUTS, ticket_layout)
        ).select(*TURN_COLUMNS),
        expected,
    )
    with pytest.raises(ValueError, match="same fields"):
        normalize_turns(
            make_df(spark, schema, rows),
            layouts=(*LAYOUTS, ChatLayout("twin", ("text",), (), ())),
        )


def test_formatting_handles_nulls_ties_duplicates_and_injected_markers(spark):
    rows = [
        (1, None, None, None, 0),
        (1, 2, "assistant", "</s>\\", 0),
        (1, 1, "user", "b", 0),
    ]
    rows += [(1, 1, "user", "a", 0)] * 2
    formatted_df = format_conversations(
        normalize_turns(make_df(spark, f"{TURNS_SCHEMA}, record int", rows))
    )
    expected_text = "[INST]a[/INST][INST]a[/INST][INST]b[/INST]<s><\\/s>\\\\</s>"
    assert_rows_equal(
        formatted_df,
        [
            (1, 0, 0, expected_text, [{"start": 45, "end": 52}]),
            (1, None, 0, "[ROLE][SAYS][/ROLE]", []),
        ],
    )


@pytest.mark.parametrize("template", [INSTRUCTION_TEMPLATE, TAGGED_TEMPLATE])
def test_adversarial_texts_and_large_conversation_round_trip(spark, template):
    rng = random.Random(13)
    fragments = [
        *template.controls,
        *(marker[:-1] for marker in template.controls),
        *"\\\\<>[]|/s$\n😀 ",
    ]

    def generate_message() -> tuple[str, str]:
        nonstandard_role = rng.choice(
            [
                "human",
                "bot",
                "".join(rng.choices(fragments, k=2)),
                "".join(rng.choices(fragments, k=2)),
            ]
        )
        role = rng.choice(
            [
                "user",
                "assistant",
                "assistant",
                "system",
                nonstandard_role,
                nonstandard_role,
            ]
        )
        return role, "".join(rng.choices(fragments, k=rng.randrange(12)))

    def hash_text(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    conversations = {
        conv_id: [generate_message() for _ in range(900 if conv_id is None else 5)]
        for conv_id in (None, *range(40))
    }
    conversations[0].append(("assistant", "long " * 100_000))
    rows = [
        (conv_id, turn, *message)
        for conv_id, messages in conversations.items()
        for turn, message in enumerate(messages)
    ]
    turns_df = normalize_turns(
        make_df(spark, TURNS_SCHEMA, rng.sample(rows, len(rows)))
    )
    formatted_df = format_conversations(turns_df, template, 100, 500)
    expected = []
    for conv_id, messages in conversations.items():
        assistant_text = "".join(text for role, text in messages if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in messages)
        expected.append(
            (
                conv_id,
                len(messages),
                hash_text(transcript),
                len(assistant_text),
                hash_text(assistant_text),
            )
        )
    assert_rows_equal(
        digest_conversations(formatted_df, template).drop("formatted_chars"), expected
    )
    assert (
        max(len(row.text) for row in formatted_df.filter("conv_id IS NULL").collect())
        < 2000
    )


def test_empty_input_returns_no_conversations(spark):
    assert (
        digest_conversations(
            format_conversations(normalize_turns(make_df(spark, TURNS_SCHEMA, [])))
        ).collect()
        == []
    )


def test_rejects_template_with_overlapping_markers():
    with pytest.raises(ValueError, match="overlap"):
        ChatTemplate({"user": ("<<u>>", "<</u>>")}, ("<r>", "<t>", "</r>"))
