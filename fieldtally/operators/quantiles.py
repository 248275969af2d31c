"""Exact, interpolated percentiles. Unlike Spark's `percentile`, these never collect a whole group in one task."""

from __future__ import annotations

import sys
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldtally.operators.joins import join_lookup
from fieldtally.operators.ordering import with_running_total
from fieldtally.session import materialize


def exact_percentile(
    df: DataFrame, by: Sequence[str], value_col: str, fraction: float, output_col: str
) -> DataFrame:
    """Return one row per group, with the percentile of its non-null values in `output_col`."""
    histogram = df.filter(F.col(value_col).isNotNull()).groupBy(*by, value_col).count()
    cumulative_counts = with_running_total(histogram, by, [value_col], "count")
    return _interpolate(cumulative_counts, by, value_col, fraction, output_col)


def running_percentile(
    df: DataFrame,
    by: Sequence[str],
    period_col: str,
    value_col: str,
    fraction: float,
    output_col: str,
) -> DataFrame:
    """Return one row per group and period (e.g. day), with the cumulative percentile through that period.

    A group's n values are sorted once and split into about sqrt(n) blocks. Block counts identify the block containing
    each period's percentile, and only that block is searched, which avoids scanning the full history per period.
    """
    histogram = (
        df.dropna(subset=[period_col, value_col])
        .groupBy(*by, value_col, period_col)
        .count()
    )
    block_histogram = materialize(
        with_running_total(histogram, by, [value_col, period_col], "count").select(
            *by,
            value_col,
            period_col,
            "count",
            F.floor(F.sqrt("running_total")).alias("block"),
        )
    )
    period_steps = materialize(
        block_histogram.select(*by, period_col)
        .distinct()
        .withColumn(
            "step", F.row_number().over(Window.partitionBy(*by).orderBy(period_col))
        )
        .withColumn("last_step", F.max("step").over(Window.partitionBy(*by)))
    )
    target_blocks = materialize(
        _block_counts_by_step(block_histogram, period_steps, by, period_col)
        .filter(_contains_percentile(fraction))
        .join(
            period_steps.select(*by, "step", F.col(period_col).alias("through")),
            [*by, "step"],
        )
        .select(
            *by,
            "block",
            "through",
            "group_total",
            (F.col("running_total") - F.col("count")).alias("before"),
        )
    )
    block_window = Window.partitionBy(*by, "through", "block").orderBy(
        value_col, period_col
    )
    cumulative_counts = (
        join_lookup(block_histogram, target_blocks, [*by, "block"])
        .filter(F.col(period_col) <= F.col("through"))
        .withColumn(
            "running_total", F.col("before") + F.sum("count").over(block_window)
        )
    )
    return _interpolate(
        cumulative_counts, [*by, "through"], value_col, fraction, output_col
    ).withColumnRenamed("through", period_col)


def _block_counts_by_step(
    block_histogram: DataFrame,
    period_steps: DataFrame,
    by: Sequence[str],
    period_col: str,
) -> DataFrame:
    """Return each block's cumulative value count at each step, with running totals across blocks."""
    period_counts = join_lookup(
        block_histogram.groupBy(*by, "block", period_col).agg(
            F.sum("count").alias("arrived")
        ),
        period_steps,
        [*by, period_col],
    )
    block_window = Window.partitionBy(*by, "block").orderBy("step")
    valid_until = F.coalesce(F.lead("step").over(block_window) - 1, "last_step")
    counts = period_counts.withColumns(
        {"count": F.sum("arrived").over(block_window), "until": valid_until}
    ).select(
        *by, "block", "count", F.explode(F.sequence("step", "until")).alias("step")
    )
    step_window = Window.partitionBy(*by, "step")
    return counts.withColumns(
        {
            "running_total": F.sum("count").over(step_window.orderBy("block")),
            "group_total": F.sum("count").over(step_window),
        }
    )


def _percentile_position(fraction: float) -> tuple[Column, Column, int]:
    """Return the percentile's 0-based position among `group_total` values as (integer part, remainder, divisor)."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"a percentile is a fraction from 0 to 1, not {fraction}")
    ratio = Fraction(fraction).limit_denominator(10_000)
    scaled = (F.col("group_total") - 1) * ratio.numerator
    return (
        F.call_function("div", scaled, F.lit(ratio.denominator)),
        scaled % ratio.denominator,
        ratio.denominator,
    )


def _contains_percentile(fraction: float) -> Column:
    """Return whether the `count` sorted values ending at `running_total` include either interpolation bound."""
    lower_index, remainder, _ = _percentile_position(fraction)
    start_index = F.col("running_total") - F.col("count")
    return (F.col("running_total") > lower_index) & (
        start_index <= lower_index + (remainder > 0).cast("int")
    )


def _interpolate(
    cumulative_counts: DataFrame,
    by: Sequence[str],
    value_col: str,
    fraction: float,
    output_col: str,
) -> DataFrame:
    _, remainder, divisor = _percentile_position(fraction)
    low = F.min(value_col)
    high = F.max(value_col)
    high_weight = F.max(remainder)
    interpolated = (low * (divisor - high_weight) + high * high_weight) / divisor
    # Clamp to (low, high]: when the bounds are very close, floating-point rounding could fall outside that range.
    clamped = F.least(
        F.greatest(interpolated, low + F.abs(low) * sys.float_info.epsilon), high
    )
    bounding_rows = cumulative_counts.filter(_contains_percentile(fraction))
    return bounding_rows.groupBy(*by).agg(
        F.when(low == high, low).otherwise(clamped).alias(output_col)
    )
