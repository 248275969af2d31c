"""Tests for the generic merge, reshape and validation operators."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from fieldtally.operators import merge, reshape, validation
from fieldtally.operators.questions import QuestionResolver, union_form_tables
from tests.support import minutes_from_now, create_df, collect_sorted_rows, submissions


@pytest.fixture
def stored(spark):
    return create_df(spark, "id int, a int, b int", [(1, 1, 2), (2, 5, 6)])


@pytest.fixture
def incoming(spark):
    return create_df(spark, "id int, a int, `c.d` int", [(1, None, 3), (3, 7, 8)])


@pytest.fixture
def marks(spark):
    rows = [("x", 1), ("x", 1), ("x", None), ("y", 1), ("y", 5), ("z", None)]
    return create_df(spark, "team string, mark int", rows)


def test_upsert_overwrites_batch_columns_even_with_null(stored, incoming):
    assert collect_sorted_rows(merge.upsert(stored, incoming, ["id"])) == [
        (1, None, 2, 3),
        (2, 5, 6, None),
        (3, 7, None, 8),
    ]


def test_upsert_does_not_update_insert_only_columns(stored, incoming):
    assert collect_sorted_rows(
        merge.upsert(stored, incoming, ["id"], insert_only=["a"]), "id", "a"
    ) == [(1, 1), (2, 5), (3, 7)]


def test_insert_missing_keeps_and_replace_rows_overwrites_existing_rows(
    stored, incoming
):
    assert collect_sorted_rows(
        merge.insert_missing(stored, incoming, ["id"]), "id", "b"
    ) == [(1, 2), (2, 6), (3, None)]
    assert collect_sorted_rows(
        merge.replace_rows(stored, incoming, ["id"]), "id", "b"
    ) == [(1, None), (2, 6), (3, None)]


def test_get_new_rows_avoids_shuffling_large_table_for_small_batch(spark, capsys):
    new_rows_df = merge.get_new_rows(
        spark.range(10_000_000), create_df(spark, "id long", [(5,), (-5,)]), ["id"]
    )
    assert collect_sorted_rows(new_rows_df) == [-5]
    new_rows_df.explain()
    assert "LeftSemi, BuildRight" in capsys.readouterr().out


@pytest.mark.parametrize(("wanted", "files"), [([5, 31, 99], [0, 3]), ([99], [])])
def test_file_pruning_keeps_only_files_with_matching_keys(
    strained_spark, tmp_path, wanted, files
):
    table_path = str(tmp_path / "ten rows a file")
    strained_spark.range(0, 40, numPartitions=4).write.parquet(table_path)
    batch_df = create_df(strained_spark, "id long", [(key,) for key in wanted])
    pruned_df = merge.prune_files_by_keys(
        strained_spark.read.parquet(table_path), batch_df, ["id"], min_bytes=0
    )
    assert collect_sorted_rows(pruned_df) == [
        key for key in range(40) if key // 10 in files
    ]


def test_deduplication_returns_one_row_per_key(marks):
    latest_df = merge.get_latest_rows(marks, ["team"], ["mark"], F.count("*"))
    assert collect_sorted_rows(latest_df) == [("x", 1, 3), ("y", 5, 2), ("z", None, 1)]
    assert collect_sorted_rows(merge.get_earliest_rows(marks, ["team"], ["mark"])) == [
        ("x", None),
        ("y", 1),
        ("z", None),
    ]
    assert collect_sorted_rows(
        reshape.top_n_per_key(marks, ["team"], [F.desc("mark")])
    ) == [("x", 1), ("y", 5), ("z", None)]


def test_union_keeps_first_column_casing_and_type_unless_overridden(spark):
    source_dfs = {
        "one": create_df(spark, "Id int, n int, x int", [(1, 2, 0)]),
        "two": create_df(spark, "ID string, m int", [("3", 4)]),
    }
    union_df = reshape.union_relations(source_dfs, exclude=["X"], types={"N": "string"})
    assert union_df.dtypes == [
        ("source", "string"),
        ("Id", "int"),
        ("n", "string"),
        ("m", "int"),
    ]
    assert collect_sorted_rows(union_df) == [("one", 1, "2", None), ("two", 3, None, 4)]
    assert reshape.union_relations(source_dfs, include=["id"]).columns == [
        "source",
        "Id",
    ]


def test_pivot_supports_custom_comparison_and_aggregate(marks):
    options = {
        "matches": lambda mark, threshold: mark >= threshold,
        "aggregate": F.bool_or,
        "prefix": "min_",
    }
    pivoted_df = reshape.pivot(marks, ["team"], "mark", [1, 5], **options)
    assert collect_sorted_rows(pivoted_df, "team", "min_1", "min_5") == [
        ("x", True, False),
        ("y", True, True),
        ("z", None, None),
    ]


def test_unpivot_keeps_nulls(incoming):
    assert collect_sorted_rows(reshape.unpivot(incoming.limit(1), ["id"])) == [
        (1, "a", None),
        (1, "c.d", "3"),
    ]
    assert reshape.unpivot(incoming.select("id"), ["id"]).isEmpty()


def test_date_spine_excludes_end_date(strained_spark):
    months_df = reshape.date_spine(
        strained_spark, date(2026, 1, 31), date(2026, 4, 30), "month"
    )
    assert collect_sorted_rows(months_df) == [
        date(2026, 1, 31),
        date(2026, 2, 28),
        date(2026, 3, 31),
    ]
    assert (
        reshape.date_spine(
            strained_spark, datetime(2026, 9, 27), datetime(2026, 9, 28), "hour"
        ).count()
        == 24
    )
    assert reshape.date_spine(
        strained_spark, date(2026, 2, 1), date(2026, 1, 1)
    ).isEmpty()


def test_column_values_are_ranked_by_descending_frequency(marks):
    assert collect_sorted_rows(reshape.count_value_frequencies(marks, "mark")) == [
        (1, 3, 1),
        (5, 1, 2),
    ]


def test_empty_strings_become_null_and_excluded_columns_are_dropped(spark):
    df = create_df(
        spark, "Phone string, a string, b string, n int", [("1", "", " ", 0)]
    )
    cleaned_df = reshape.select_except(
        reshape.blanks_to_null(df), ["PHONE"], prefix="q_"
    )
    assert (cleaned_df.columns, collect_sorted_rows(cleaned_df)) == (
        ["q_a", "q_b", "q_n"],
        [(None, " ", 0)],
    )


def test_question_names_are_not_parsed_as_sql(spark):
    names = ["q_${x}", "q_${y}", "a`b.c"]
    df = create_df(
        spark, "form_id string, a string, b string, c string", [("f", None, "2", "3")]
    ).toDF("form_id", *names)
    resolver = QuestionResolver(df)
    columns = (
        resolver[names[2]],
        resolver.first_asked(names),
        resolver.asks_any(names[:1]),
    )
    assert collect_sorted_rows(resolver.with_layout(names).select(*columns)) == [
        ("3", "2", False)
    ]


def test_question_counts_as_asked_if_any_row_in_form_is_non_null(spark):
    resolver = QuestionResolver(
        submissions(
            spark, {"A": "", "b": "1"}, {"b": " 2 "}, {"form_id": "g", "b": "3"}
        )
    )
    names = ["absent", "a", "B"]
    columns = resolver.first_asked(names), resolver.first_answered(names)
    result_df = resolver.with_layout(names).select("submission_uuid", *columns)
    assert collect_sorted_rows(result_df) == [
        ("u0", "", "1"),
        ("u1", None, "2"),
        ("u2", "3", "3"),
    ]


def test_union_form_tables_casts_answers_to_string(spark):
    tables = {
        "f": create_df(spark, "KEY string, Age int", [("k", 7)]),
        "g": create_df(spark, "submission_uuid string", [("u",)]),
    }
    assert collect_sorted_rows(union_form_tables(tables)) == [
        ("f", "k", None, None, "7"),
        ("g", "u", None, None, None),
    ]


def test_nulls_pass_all_rules_except_not_null(spark):
    df = create_df(
        spark,
        "id int, n int, text string",
        [(1, 1, " "), (2, 5, "ok"), (3, None, None)],
    )
    rules = [
        validation.not_null("filled", "n"),
        validation.accepted_values("listed", "n", [1]),
        validation.not_accepted_values("denied", "text", ["ok"]),
        validation.accepted_range("above", "n", low=1, inclusive=False),
        validation.accepted_range("up_to", "n", high=5),
        validation.not_empty_string("blank", "text"),
        validation.not_empty_string("empty", "text", trim=False),
        validation.ValidationRule("own_id", "n", lambda n: n == F.col("id")),
    ]
    expected_violations = [
        (1, "above"),
        (1, "blank"),
        (2, "denied"),
        (2, "listed"),
        (2, "own_id"),
        (3, "filled"),
    ]
    assert (
        collect_sorted_rows(
            validation.find_violations(df, rules, ["id"]), "id", "rule_name"
        )
        == expected_violations
    )


def test_unique_ignores_nulls_but_unique_combination_counts_them(marks):
    assert collect_sorted_rows(validation.unique(marks, "mark")) == [(1, 3)]
    assert collect_sorted_rows(validation.unique_combination(marks, ["mark"])) == [
        (None, 2),
        (1, 3),
    ]


def test_column_checks_are_evaluated_per_group(marks):
    assert collect_sorted_rows(
        validation.at_least_one(marks, "mark", ["team"]), "team"
    ) == ["z"]
    assert collect_sorted_rows(validation.not_constant(marks, "mark", ["team"])) == [
        ("x", 1)
    ]
    assert collect_sorted_rows(
        validation.not_null_proportion(marks, "mark", 0.5, 0.9, ["team"]), "team"
    ) == ["y", "z"]
    assert collect_sorted_rows(
        validation.recency(marks, "mark", F.lit(5), ["team"])
    ) == [("x", 1)]


def test_empty_table_fails_at_least_one_but_passes_recency(marks):
    assert validation.at_least_one(marks.limit(0), "mark").count() == 1
    assert validation.recency(marks.limit(0), "mark", F.lit(5)).isEmpty()


def test_table_comparisons_count_missing_groups_as_zero(spark, marks):
    other_df = create_df(
        spark,
        "team string, mark int",
        [("x", 1), ("x", None), ("y", 1), ("y", 5), ("w", 9)],
    )
    assert collect_sorted_rows(
        validation.equal_rowcount(marks, other_df, ["team"]), "team"
    ) == ["w", "x", "z"]
    violations_df = validation.fewer_rows_than(marks, other_df, ["team"])
    assert collect_sorted_rows(violations_df, "team", "excess") == [
        ("x", 1),
        ("y", 1),
        ("z", 1),
    ]
    assert collect_sorted_rows(
        validation.cardinality_equality(marks, other_df, ["mark"])
    ) == [(None, 2, 1), (1, 3, 2), (9, 0, 1)]
    assert collect_sorted_rows(
        validation.equality(marks, other_df, ["team", "mark"])
    ) == [("w", 9, "right"), ("z", None, "left")]
    assert collect_sorted_rows(validation.relationships(other_df, marks, ["mark"])) == [
        (9, 1)
    ]


@pytest.mark.parametrize(
    ("gaps", "allow_empty", "expected"),
    [
        ("allowed", False, [(5, "overlap"), (6, "bad_range")]),
        ("not_allowed", True, [(2, "gap"), (5, "overlap")]),
        ("required", True, [(0, "no_gap"), (5, "overlap")]),
    ],
)
def test_ranges_must_not_overlap(spark, gaps, allow_empty, expected):
    ranges_df = create_df(spark, "low int, high int", [(0, 2), (2, 4), (5, 7), (6, 6)])
    violations_df = validation.mutually_exclusive_ranges(
        ranges_df, "low", "high", gaps=gaps, allow_empty=allow_empty
    )
    assert collect_sorted_rows(violations_df, "low", "problem") == expected


def test_sequential_values_supports_interval_step(spark):
    timestamps_df = create_df(
        spark,
        "tick timestamp",
        [(minutes_from_now(minute),) for minute in (0, 5, 15, 20)],
    )
    assert collect_sorted_rows(
        validation.sequential_values(timestamps_df, "tick", F.lit(timedelta(minutes=5)))
    ) == [(minutes_from_now(15), minutes_from_now(5))]
