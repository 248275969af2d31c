from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from fieldtally.llm.repeats import RepeatSettings, remove_repeats, with_repeated_spans
from tests.llm.corpora import (
    collect_row_counts,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
)


def reference_spans(
    rows: list[tuple], window: int
) -> list[tuple[tuple[int, int], ...]]:
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        hash(text[start : start + window])
        for text in texts
        for start in range(len(text) - window + 1)
    )
    spans = []
    for text in texts:
        repeat_mask = bytearray(len(text))
        for start in range(len(text) - window + 1):
            if counts[hash(text[start : start + window])] > 1:
                repeat_mask[start : start + window] = b"x" * window
        spans.append(tuple(match.span() for match in re.finditer(b"x+", repeat_mask)))
    return spans


def assert_spans_match_reference(
    spark, rows: list[tuple], settings: RepeatSettings
) -> None:
    docs_df = create_documents_df(spark, rows)
    result_df = with_repeated_spans(docs_df, settings)
    actual = Counter(
        (row.doc_id, row.text, tuple(map(tuple, row.spans)))
        for row in result_df.collect()
    )
    assert result_df.columns == docs_df.columns
    assert actual == Counter(
        (*row, spans)
        for row, spans in zip(rows, reference_spans(rows, settings.window))
    )


def test_spans_match_reference_for_shared_passages_duplicates_periodic_texts_and_edge_cases(
    spark,
):
    passage = "".join(random.Random(0).choices("abcdefgh ", k=700))
    texts = [
        f"{generate_text(seed, seed)}<{passage[seed : 3 * seed + 150]}>{generate_text(-seed - 999, 60)}"
        for seed in range(20, 90)
    ]
    texts += [
        "q" * 200,
        "r" * 201,
        "st" * 100 + "s",
        "uv" * 101,
        "w" * 5000,
        generate_text(100, 80) * 2,
        "漢字" * 300,
    ]
    texts += [
        generate_text(101, 90)[:prefix_length] + suffix
        for prefix_length in (150, 190)
        for suffix in "12"
    ] + ["y" * 150, "y" * 150]
    assert_spans_match_reference(
        spark, [*make_edge_case_rows(), *enumerate(texts, 100)], RepeatSettings()
    )


@pytest.mark.parametrize(
    "settings",
    [RepeatSettings(3, 10**6, 1), RepeatSettings(14, 10**6, 9), RepeatSettings(30, 3)],
)
def test_spans_match_reference_for_random_texts_over_small_alphabets(
    strained_spark, settings
):
    rng = random.Random(settings.window)
    alphabet = {
        3: "abcdefghijklmnopqrstuvwxyzé\0",
        14: "ab",
        30: ["aaaaa", "abab", "é", "\0\0\0\0\0\0"],
    }[settings.window]
    rows = [
        (doc_id, "".join(rng.choices(alphabet, k=rng.randint(0, 60))))
        for doc_id in range(120)
    ]
    assert_spans_match_reference(strained_spark, rows, settings)


def test_removal_respects_utf8_boundaries_and_drops_emptied_rows(spark):
    passage = generate_text(1, 80)
    rows = [
        (1, f"first é{passage}è end"),
        (2, f"second ©{passage}ê"),
        (3, passage),
        (4, None),
        (5, ""),
        (None, "clean"),
    ]
    docs_df = create_documents_df(spark, rows)
    cleaned_df = remove_repeats(docs_df)
    assert cleaned_df.columns == docs_df.columns
    assert collect_row_counts(cleaned_df, "doc_id", "text") == Counter(
        [(1, "first  end"), (2, "second "), *rows[3:]]
    )


def test_handles_empty_input_and_rejects_invalid_window(spark):
    assert remove_repeats(create_documents_df(spark, [])).collect() == []
    with pytest.raises(ValueError):
        RepeatSettings(window=256)
