"""Tests for chat templates: turn order, loss masks and parsing. All turns are synthetic."""

import random
import re
from itertools import product

import pytest
from pyspark.sql import functions as F

from gridtally.llm import chat
from tests.llm.corpus import (
    generate_text,
    make_df_from_rows,
    uses_python,
    with_conflicting_columns,
)

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
BRACKET_TEMPLATE = chat.ChatTemplate("[T]", "=>", "[/T]", separator="", escape="\\")


def test_turn_order_state_machine_matches_reference_regex(spark):
    roles = {"s": "system", "u": "user", "a": "assistant", "t": "tool", "x": "narrator"}
    orders = ["".join(order) for n in range(1, 6) for order in product(roles, repeat=n)]
    orders += ["ua" * 3000, "ua" * 3000 + "a"]
    rows = [
        (c, n - 1, roles[r])
        for c, order in enumerate(orders)
        for n, r in enumerate(order)
    ]
    actual = sorted(
        chat.validate_turn_order(
            make_df_from_rows(spark, TURNS_SCHEMA, rows), stretch=3
        ).collect()
    )
    expected = [bool(re.fullmatch("s?ua((u|t+)a)*", order)) for order in orders]
    assert [row.valid for row in actual] == expected
    assert tuple(actual[-1])[2:] == (chat.REJECTED, 5999)
    assert tuple(actual[orders.index("uau")])[2:] == ("asked", None)


def test_formats_single_exchange_with_segments_and_loss_flags(spark):
    turns = make_df_from_rows(
        spark, TURNS_SCHEMA, [(1, 1, "assistant", "Hi"), (1, 0, "user", "a<|im_end|>")]
    )
    formatted = chat.format_conversations(turns, chat.ChatTemplate(train_on_end=True))
    row = formatted.first()
    assert (
        row.text
        == "<|im_start|>user\na␛2;<|im_end|>\n<|im_start|>assistant\nHi<|im_end|>\n"
    )
    assert [segment.text for segment in row.segments if segment.loss] == [
        "Hi",
        "<|im_end|>",
    ]
    assert row.valid and not uses_python(formatted)


@pytest.mark.parametrize("template", [chat.ChatTemplate(), BRACKET_TEMPLATE])
def test_adversarial_and_very_long_turns_round_trip(spark, template):
    rng = random.Random(0)
    parts = [
        *template.role_controls,
        template.escape,
        *"0; 1; 4; <| im_end|> [ T] 😀".split(),
    ]

    def make_fuzz_text():
        return "".join(rng.choices(parts, k=rng.randrange(8)))

    turns = [
        (rng.choice(["assistant", make_fuzz_text()]), make_fuzz_text())
        for _ in range(800)
    ]
    conversations = [turns[start : start + 4] for start in range(0, len(turns), 4)]
    conversations.append([("assistant", generate_text(0, 100_000))])
    rows = [
        (c, n, *turn)
        for c, turns in enumerate(conversations)
        for n, turn in enumerate(turns)
    ]
    formatted = chat.format_conversations(
        make_df_from_rows(spark, TURNS_SCHEMA, rows[::-1]), template
    )
    parsed_cols = chat.parse_turns(F.col("text"), template), chat.extract_loss_text(
        F.col("segments"), template
    )
    for conv_id, text, turns, loss_text in formatted.select(
        "conv_id", "text", *parsed_cols
    ).collect():
        assert list(map(tuple, turns)) == conversations[conv_id]
        assert loss_text == "".join(
            content for role, content in conversations[conv_id] if role == "assistant"
        )
        assert (
            text.count(template.turn_start)
            == text.count(template.turn_end)
            == len(turns)
        )


def test_formats_and_validates_turns_with_nulls_ties_and_duplicates(spark):
    rows = [(None, 0, "user", None), (None, 1, "assistant", "")]
    rows += [(1, None, "assistant", "last"), (1, 5, "user", "first")]
    rows += [
        (2, 0, "user", "b"),
        (2, 0, "user", "a"),
        (2, 0, "user", "a"),
        (3, 0, None, "who"),
    ]
    formatted = chat.format_conversations(
        with_conflicting_columns(make_df_from_rows(spark, TURNS_SCHEMA, rows))
    )
    actual = formatted.select(
        "conv_id", "valid", chat.parse_turns(F.col("text"))
    ).collect()
    assert {
        conv_id: (valid, list(map(tuple, turns))) for conv_id, valid, turns in actual
    } == {
        None: (True, [("user", ""), ("assistant", "")]),
        1: (False, [("user", "first"), ("assistant", "last")]),
        2: (False, [("user", "a"), ("user", "a"), ("user", "b")]),
        3: (False, [("", "who")]),
    }
    assert (
        chat.format_conversations(make_df_from_rows(spark, TURNS_SCHEMA, [])).collect()
        == []
    )


@pytest.mark.parametrize(
    "change", [{"turn_end": "###"}, {"escape": "|"}, {"reserved": ("1;",)}]
)
def test_rejects_template_that_cannot_round_trip(change):
    with pytest.raises(ValueError):
        chat.ChatTemplate(**change)
