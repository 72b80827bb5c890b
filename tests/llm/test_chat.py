"""Round-trip tests for chat formatting. All chat turns are synthetic."""

from __future__ import annotations

import re
from hashlib import sha256
from itertools import product
from random import Random

import pytest

from flatlake.frames import create_small_df
from flatlake.llm import chat
from flatlake.llm.chat import (
    ChatTemplate,
    RoleStateMachine,
    digest_conversations,
    format_conversations,
    parse_conversations,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.support.compare import count_row_occurrences

SPECIAL_TOKEN_TEMPLATE = ChatTemplate(
    labels={"user": "user", "assistant": "assistant"},
    turn_start="<|start|>",
    separator="\n",
    turn_end="<|end|>",
    controls=("<|start|>", "<|end|>"),
    escape="~",
)


def create_conversations_df(spark, conversations):
    rows = [
        (conv_id, pos, *turn)
        for conv_id, turns in enumerate(conversations)
        for pos, turn in enumerate(turns)
    ]
    return create_turns_df(spark, Random(0).sample(rows, len(rows)))


def create_turns_df(spark, rows):
    return with_conflicting_columns(
        create_small_df(
            spark, rows, "conv_id bigint, turn bigint, role string, text string"
        )
    )


@pytest.fixture(params=["whole", "in parts"])
def either_size(request, monkeypatch):
    if request.param == "in parts":
        monkeypatch.setattr(chat, "WHOLE_TURNS", 2)
        monkeypatch.setattr(chat, "TURNS_PER_PART", 2)


@pytest.mark.parametrize("train_on_turn_end", [False, True])
def test_loss_mask_includes_only_assistant_content(spark, train_on_turn_end):
    turns_df = create_conversations_df(
        spark, [[("user", "Hi ###"), ("assistant", "a\\b</turn>")]]
    )
    (row,) = format_conversations(
        turns_df, ChatTemplate(train_on_turn_end=train_on_turn_end)
    ).collect()
    assert list(map(tuple, row.segments)) == [
        ("### User: ", False),
        ("Hi \\0", False),
        ("</turn>\n", False),
        ("### Assistant: ", False),
        ("a\\eb\\1", True),
        ("</turn>\n", train_on_turn_end),
    ]


@pytest.mark.parametrize("template", [ChatTemplate(), SPECIAL_TOKEN_TEMPLATE])
def test_texts_and_roles_containing_markers_round_trip(spark, template):
    rng = Random(1)
    markers = [
        template.turn_start,
        template.turn_end,
        template.separator,
        template.escape,
        *template.controls,
    ]
    fragments = [
        *markers,
        *(marker[:2] for marker in markers),
        *(marker[2:] for marker in markers),
        *"er012\n",
        "Assistant",
    ]

    def generate_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randrange(8)))

    conversations = [
        [
            (
                rng.choice(["user", "assistant", generate_adversarial_text()]),
                generate_adversarial_text(),
            )
            for _ in range(5)
        ]
        for _ in range(200)
    ]
    rows = parse_conversations(
        format_conversations(create_conversations_df(spark, conversations), template),
        template,
    ).collect()
    assert len(rows) == len(conversations)
    for row in rows:
        assert list(map(tuple, row.turns)) == conversations[row.conv_id]
        assert row.loss_text == "".join(
            text for role, text in conversations[row.conv_id] if role == "assistant"
        )
        assert not any(
            control in segment.text
            for segment in row.segments[1::3]
            for control in template.controls
        )


def test_role_state_machine_matches_reference_regex(spark, either_size):
    role_names = {"s": "system", "u": "user", "a": "assistant", "t": "tool"}
    sequences = [
        "".join(roles)
        for length in range(1, 6)
        for roles in product(role_names, repeat=length)
    ]
    formatted_df = format_conversations(
        create_conversations_df(
            spark,
            [[(role_names[role], "") for role in sequence] for sequence in sequences],
        )
    )

    def validate_with_regex(sequence):
        n_accepted = re.match("s?(ua)*u?", sequence).end()
        return bool(re.fullmatch("s?(ua)+", sequence)), (
            None if n_accepted == len(sequence) else n_accepted
        )

    expected = {
        (conv_id, *validate_with_regex(sequence))
        for conv_id, sequence in enumerate(sequences)
    }
    assert (
        set(
            count_row_occurrences(
                formatted_df, "conv_id", "is_valid", "first_violation"
            )
        )
        == expected
    )


def test_template_supports_custom_role_order(spark):
    role_order = RoleStateMachine(
        {"idle": {"user": "busy"}, "busy": {"tool": "busy", "assistant": "done"}},
        "idle",
        ["done"],
    )
    turns_df = create_conversations_df(
        spark, [[("user", ""), ("tool", ""), ("tool", ""), ("assistant", "")]]
    )
    assert (
        format_conversations(turns_df, ChatTemplate(order=role_order)).first().is_valid
    )


def test_handles_nulls_ties_duplicates_and_long_texts(spark, either_size):
    rows = [
        (None, None, "user", "last"),
        (None, 1, "user", "b"),
        (None, 1, None, "a"),
        (None, 1, "user", "b"),
    ]
    rows += [(7, pos, "assistant", text) for pos, text in enumerate(EDGE_CASE_TEXTS)]
    digests = {
        row.conv_id: row
        for row in digest_conversations(
            format_conversations(create_turns_df(spark, rows))
        ).collect()
    }
    loss_text = "".join(text or "" for text in EDGE_CASE_TEXTS)
    assert (
        digests[None].turns_sha256
        == sha256(b"\na\nuser\nb\nuser\nb\nuser\nlast\n").hexdigest()
    )
    assert (digests[None].n_turns, digests[None].loss_sha256) == (
        4,
        sha256(b"").hexdigest(),
    )
    assert (digests[7].loss_chars, digests[7].loss_sha256) == (
        len(loss_text),
        sha256(loss_text.encode()).hexdigest(),
    )


def test_large_conversation_is_split_into_bounded_parts(spark, monkeypatch):
    monkeypatch.setattr(chat, "WHOLE_BYTES", 1000)
    parts = format_conversations(
        create_conversations_df(spark, [[("user", "q"), ("assistant", "a")] * 1000])
    ).collect()
    assert all(
        part.is_valid and len(part.segments) <= 3 * chat.TURNS_PER_PART
        for part in parts
    )
    assert sum(len(part.segments) for part in parts) == 3 * 2000


def test_empty_input_returns_no_digests(spark):
    assert digest_conversations(
        format_conversations(create_turns_df(spark, []))
    ).isEmpty()


@pytest.mark.parametrize(
    "flaw",
    [
        {"turn_end": "\n"},
        {"escape": "#"},
        {"controls": ("</turn>", "1.")},
        {"labels": {"a": "X", "b": "X"}},
    ],
)
def test_rejects_ambiguous_template(flaw):
    with pytest.raises(ValueError):
        ChatTemplate(**flaw)
