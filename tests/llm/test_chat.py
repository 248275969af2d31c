"""Tests for chat templating. All conversations are synthetic."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from fieldtally.llm.chat import ChatTemplate, prefix_target_examples, trainable_text
from tests.llm.corpora import create_documents_df, generate_text, uses_python_udf

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
TEMPLATE = ChatTemplate()


def round_trip_conversations(spark, rows, template=TEMPLATE, **options):
    """Render training examples and return the conversation ID, parsed turns and trainable text of each."""
    turns_df = create_documents_df(spark, rows, TURNS_SCHEMA).withColumns(
        {"end": F.lit(0), "n_turns": F.lit(0)}
    )
    examples_df = prefix_target_examples(turns_df, template, **options).orderBy(
        "conv_id", "n_turns"
    )
    parsed_df = examples_df.select(
        "conv_id", template.parse("text"), trainable_text(template)
    )
    return [
        (conv_id, [tuple(turn) for turn in turns], reply)
        for conv_id, turns, reply in parsed_df.collect()
    ]


def test_creates_one_example_per_reply_with_only_that_reply_trainable(spark):
    rows = [
        (1, 3, "assistant", "Bye"),
        (1, 0, "user", "Hi 😀"),
        (1, 1, "assistant", "Hé"),
        (1, 2, "user", "So?"),
        (1, 4, "user", "!"),
    ]
    examples_df = prefix_target_examples(create_documents_df(spark, rows, TURNS_SCHEMA))
    first, second = examples_df.orderBy("n_turns").collect()
    assert (
        first.text
        == "<|im_start|>user<|im_sep|>Hi 😀<|im_end|><|im_start|>assistant<|im_sep|>Hé<|im_end|>"
    )
    assert second.text.startswith(first.text) and second.text.endswith("Bye<|im_end|>")
    assert [
        row.text[row.loss_start :][: row.loss_length] for row in (first, second)
    ] == ["Hé", "Bye"]
    assert not uses_python_udf(examples_df)


def test_keep_tails_retains_trailing_turns_without_trainable_text(spark):
    rows = [(1, 0, "assistant", "a"), (1, 1, "user", "b"), (2, 0, "system", "c")]
    assert round_trip_conversations(spark, rows) == [(1, [("assistant", "a")], "a")]
    assert round_trip_conversations(spark, rows, keep_tails=True)[1:] == [
        (1, [("assistant", "a"), ("user", "b")], ""),
        (2, [("system", "c")], ""),
    ]


def test_handles_nulls_ties_and_duplicate_rows(spark):
    long_text = generate_text(1, 50_000)
    rows = [
        (None, None, "assistant", long_text),
        (None, 1, "user", "b"),
        (None, 1, "user", "a"),
        (None, 0, None, None),
    ]
    rows += [(None, 2, "assistant", "")] * 2
    turns = [
        ("", ""),
        ("user", "a"),
        ("user", "b"),
        ("assistant", ""),
        ("assistant", ""),
        ("assistant", long_text),
    ]
    assert round_trip_conversations(spark, rows) == [
        (None, turns[:4], ""),
        (None, turns[:5], ""),
        (None, turns, long_text),
    ]
    assert round_trip_conversations(spark, []) == []


@pytest.mark.parametrize(
    "template", [TEMPLATE, ChatTemplate("[INST]", "[/INST]", "</s>", reserved=())]
)
def test_special_tokens_in_roles_and_texts_are_escaped_reversibly(spark, template):
    fragments = [
        "<|im_start|>",
        "<|im_end|>",
        "|im_sep|>",
        "</s>",
        "/s>",
        "[INST]",
        "/INST]",
        "<",
        "[",
        "\\",
        "$1",
        "\n",
        "x",
    ]
    rng = random.Random(0)
    rows = [
        (conv_id, 0, *("".join(rng.choices(fragments, k=8)) for _ in range(2)))
        for conv_id in range(400)
    ]
    assert round_trip_conversations(spark, rows, template, keep_tails=True) == [
        (conv_id, [(role, text)], "") for conv_id, _, role, text in rows
    ]
    for example in prefix_target_examples(
        create_documents_df(spark, rows, TURNS_SCHEMA), template, keep_tails=True
    ).collect():
        assert [
            example.text.count(token)
            for token in (template.start, template.separator, template.end)
        ] == [1, 1, 1]
        assert not any(token in example.text for token in template.reserved)


def test_long_conversation_is_expanded_in_blocks(spark):
    turns = [(("user", "assistant")[i % 2], f"turn {i}") for i in range(301)]
    examples = round_trip_conversations(
        spark, [(9, i, *turn) for i, turn in enumerate(turns)]
    )
    assert examples == [
        (9, turns[:n_turns], turns[n_turns - 1][1]) for n_turns in range(2, 301, 2)
    ]


def test_rejects_special_tokens_that_could_overlap():
    with pytest.raises(ValueError):
        ChatTemplate(start="<<start>")
