"""Generic data quality tests. Each test returns its failures, so an empty result means it passed.

Row-level tests are `ValidationRule`s, and `find_violations` evaluates any number of them in a single scan.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldtally.functions.text import named
from fieldtally.operators.ordering import with_next, with_previous


@dataclass(frozen=True)
class ValidationRule:
    """A row-level constraint on a column. A row fails only if `holds` evaluates to false; a null result passes."""

    name: str
    column: str
    holds: Callable[[Column], Column]


def not_null(name: str, column: str) -> ValidationRule:
    """Require a non-null value."""
    return ValidationRule(name, column, lambda value: value.isNotNull())


def accepted_values(
    name: str, column: str, values: Collection[object]
) -> ValidationRule:
    """Require the value to be in `values`."""
    return ValidationRule(name, column, lambda value: value.isin(*values))


def not_accepted_values(
    name: str, column: str, values: Collection[object]
) -> ValidationRule:
    """Require the value not to be in `values`."""
    return ValidationRule(name, column, lambda value: ~value.isin(*values))


def not_empty_string(name: str, column: str, trim: bool = True) -> ValidationRule:
    """Require a non-empty string. With `trim`, strings containing only spaces also fail."""
    return ValidationRule(
        name, column, lambda value: (F.trim(value) if trim else value) != ""
    )


def accepted_range(
    name: str,
    column: str,
    low: object = None,
    high: object = None,
    inclusive: bool = True,
    read: Callable[[Column], Column] = lambda value: value,
) -> ValidationRule:
    """Require the value, parsed with `read`, to be between `low` and `high`. None leaves that side unbounded."""

    def is_in_range(raw_value: Column) -> Column:
        value = read(raw_value)
        return value.between(low, high) if inclusive else (value > low) & (value < high)

    return ValidationRule(name, column, is_in_range)


def find_violations(
    df: DataFrame, rules: Sequence[ValidationRule], keep_columns: Sequence[Column | str]
) -> DataFrame:
    """Return one row per input row and failed rule, with `keep_columns`, `rule_name` and the `value` as a string."""
    rule_results = (
        F.struct(
            F.when(~rule.holds(named(rule.column)), rule.name).alias("rule_name"),
            named(rule.column).cast("string").alias("value"),
        )
        for rule in rules
    )
    return df.select(*keep_columns, F.inline(F.array(*rule_results))).filter(
        F.col("rule_name").isNotNull()
    )


def unique_combination(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return duplicate combinations of `columns` with their `row_count`. Nulls are treated as equal."""
    return (
        df.groupBy(*columns)
        .agg(F.count("*").alias("row_count"))
        .filter(F.col("row_count") > 1)
    )


def unique(df: DataFrame, column: str) -> DataFrame:
    """Return duplicate non-null values with their `row_count`."""
    return unique_combination(df.filter(F.col(column).isNotNull()), [column])


def at_least_one(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Return groups with no non-null values in `column`."""
    return (
        df.groupBy(*by)
        .agg(F.count(column).alias("filled_count"))
        .filter(F.col("filled_count") == 0)
    )


def not_constant(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Return groups with exactly one distinct non-null value, along with that `value`."""
    constant_value = F.when(F.min(column) == F.max(column), F.min(column))
    return (
        df.groupBy(*by)
        .agg(constant_value.alias("value"))
        .filter(F.col("value").isNotNull())
    )


def not_null_proportion(
    df: DataFrame,
    column: str,
    at_least: float,
    at_most: float = 1.0,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return groups whose proportion of non-null values (`filled_share`) is out of bounds."""
    proportions = df.groupBy(*by).agg(
        F.try_divide(F.count(column), F.count("*")).alias("filled_share")
    )
    return proportions.filter(~F.col("filled_share").between(at_least, at_most))


def recency(
    df: DataFrame, column: str, cutoff: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Return groups whose `latest` value is before `cutoff`. Groups with no non-null values pass."""
    return (
        df.groupBy(*by)
        .agg(F.max(column).alias("latest"))
        .filter(F.col("latest") < cutoff)
    )


def relationships(
    child: DataFrame, parent: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return non-null `child` keys missing from `parent`, with their `row_count`. Filter or rename inputs first."""
    counts = compare_counts(child.dropna(subset=list(keys)), parent, keys)
    return counts.filter(F.col("right_rows") == 0).select(
        *keys, F.col("left_rows").alias("row_count")
    )


def compare_counts(
    left: DataFrame, right: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Count `left_rows` and `right_rows` per group in either input, in one pre-aggregated shuffle. Null keys match."""
    combined = left.select(*by, F.lit(True).alias("_left")).union(
        right.select(*by, F.lit(False))
    )
    return combined.groupBy(*by).agg(
        F.count_if("_left").alias("left_rows"),
        F.count_if(~F.col("_left")).alias("right_rows"),
    )


def equal_rowcount(
    left: DataFrame, right: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return groups whose row counts differ, with the absolute `row_difference`."""
    difference = F.abs(F.col("left_rows") - F.col("right_rows"))
    return (
        compare_counts(left, right, by)
        .withColumn("row_difference", difference)
        .filter(difference > 0)
    )


def row_excess(left_rows: Column, right_rows: Column) -> Column:
    """Return 0 if `left_rows` is less than `right_rows`, 1 if they are equal, and their difference otherwise."""
    return F.when(left_rows < right_rows, 0).otherwise(
        F.greatest(left_rows - right_rows, F.lit(1))
    )


def fewer_rows_than(
    left: DataFrame, right: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return groups where `left` has at least as many rows as `right`, with the `excess`."""
    excess = row_excess(F.col("left_rows"), F.col("right_rows"))
    return (
        compare_counts(left, right, by).withColumn("excess", excess).filter(excess > 0)
    )


def cardinality_equality(
    left: DataFrame, right: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return values whose counts differ between the inputs, with `left_rows` and `right_rows`."""
    return equal_rowcount(left, right, columns).drop("row_difference")


def equality(
    left: DataFrame,
    right: DataFrame,
    columns: Sequence[str],
    sides: tuple[str, str] = ("left", "right"),
) -> DataFrame:
    """Return the symmetric difference of the inputs, ignoring duplicates. `only_in` names each row's side."""
    only_in = F.when(F.col("right_rows") == 0, sides[0]).when(
        F.col("left_rows") == 0, sides[1]
    )
    return (
        compare_counts(left, right, columns)
        .select(*columns, only_in.alias("only_in"))
        .dropna(subset="only_in")
    )


def mutually_exclusive_ranges(
    df: DataFrame,
    start: str,
    end: str,
    by: Sequence[str] = (),
    tie_breakers: Sequence[str] = (),
    gaps: Literal["allowed", "not_allowed", "required"] = "allowed",
    allow_empty: bool = False,
) -> DataFrame:
    """Return ranges that are invalid or conflict with the next range in their group, with `next_start` and `problem`.

    `problem` is `bad_range`, `next_unknown` (the next range has a null start), `overlap`, or, depending on
    `gaps`, `gap` or `no_gap`.
    """
    if gaps not in ("allowed", "not_allowed", "required"):
        raise ValueError(f"gaps must be allowed, not_allowed or required, not {gaps!r}")
    low = F.col(start)
    high = F.col(end)
    next_low = F.col("next")[start]
    is_valid_range = low <= high if allow_empty else low < high
    problem = (
        F.when(~is_valid_range.eqNullSafe(True), "bad_range")
        .when(F.col("next").isNotNull() & next_low.isNull(), "next_unknown")
        .when(high > next_low, "overlap")
    )
    if gaps == "not_allowed":
        problem = problem.when(high < next_low, "gap")
    elif gaps == "required":
        problem = problem.when(high == next_low, "no_gap")
    ranges = with_next(
        df, by, [low.asc_nulls_last(), high.asc_nulls_last(), *tie_breakers], [start]
    )
    return (
        ranges.withColumns({"next_start": next_low, "problem": problem})
        .drop("next")
        .dropna(subset="problem")
    )


def sequential_values(
    df: DataFrame,
    column: str,
    step: Column | int = 1,
    by: Sequence[str] = (),
    tie_breakers: Sequence[str] = (),
) -> DataFrame:
    """Return rows whose value is not `previous_value` + `step`. `step` is a number (days for dates) or an interval."""
    lagged = with_previous(df, by, [F.asc_nulls_last(column), *tie_breakers], [column])
    lagged = lagged.withColumn("previous_value", F.col("previous")[column]).drop(
        "previous"
    )
    return lagged.filter(F.col(column) != F.col("previous_value") + step)
