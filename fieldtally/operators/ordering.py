"""Running totals, lag/lead and ranks within groups that are too large for one task.

A standard window sorts each group in a single task. These operators first range-partition the rows evenly by
group and sort order, so a large group spans many partitions. Windows then run within each partition, and a small
table with one or two rows per partition carries results across partition boundaries.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldtally.functions.numbers import safe_add
from fieldtally.operators.joins import join_lookup
from fieldtally.session import materialize

SortOrder = Sequence[Column | str]

_PARTITION_ID_COL = "_slice"
_POSITION_COL = "_place"
_CARRY_COL = "_carried"


def with_running_total(
    df: DataFrame, by: Sequence[str], order: SortOrder, weight: Column | str
) -> DataFrame:
    """Add `running_total`, the sum of `weight` up to and including each row of its group, and `group_total`."""
    partitioned = _range_partition(df, by, order)
    group_window = Window.partitionBy(*by).orderBy(_PARTITION_ID_COL)
    preceding_sum = F.sum("subtotal").over(
        group_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    following_sum = F.sum("subtotal").over(
        group_window.rowsBetween(1, Window.unboundedFollowing)
    )
    carry = F.when(
        F.coalesce(preceding_sum, following_sum).isNotNull(),
        F.struct(preceding_sum.alias("before"), following_sum.alias("after")),
    )
    subtotals = partitioned.groupBy(_PARTITION_ID_COL, *by).agg(
        F.sum(weight).alias("subtotal")
    )

    local_window = Window.partitionBy(_PARTITION_ID_COL, *by).orderBy(_POSITION_COL)
    local_running_total = F.sum(weight).over(
        local_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local_total = F.sum(weight).over(
        local_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    totals = partitioned.withColumns(
        {"running_total": local_running_total, "group_total": local_total}
    )
    return (
        _with_partition_carry(totals, subtotals.withColumn(_CARRY_COL, carry), by)
        .withColumns(
            {
                "running_total": safe_add(f"{_CARRY_COL}.before", "running_total"),
                "group_total": safe_add(
                    f"{_CARRY_COL}.before", "group_total", f"{_CARRY_COL}.after"
                ),
            }
        )
        .drop(_CARRY_COL)
    )


def with_row_number(
    df: DataFrame, by: Sequence[str], order: SortOrder, output_col: str
) -> DataFrame:
    """Add a 1-based row number within each group, as a long."""
    return (
        with_running_total(df, by, order, F.lit(1))
        .withColumnRenamed("running_total", output_col)
        .drop("group_total")
    )


def with_previous(
    df: DataFrame, by: Sequence[str], order: SortOrder, columns: Sequence[str]
) -> DataFrame:
    """Add a `previous` struct with `columns` from the preceding row, or null for a group's first row."""
    return _with_adjacent_row(df, by, order, columns, "previous", F.lag, F.max_by)


def with_next(
    df: DataFrame, by: Sequence[str], order: SortOrder, columns: Sequence[str]
) -> DataFrame:
    """Add a `next` struct with `columns` from the following row, or null for a group's last row."""
    return _with_adjacent_row(df, by, order, columns, "next", F.lead, F.min_by)


def with_rank(
    df: DataFrame, by: Sequence[str], measure: str, output_col: str
) -> DataFrame:
    """Rank the rows of each group by a non-null count or score, descending. Ties share a rank and leave gaps.

    Only the histogram of the measure is sorted. Counts that sum to n have at most sqrt(2n) distinct values.
    """
    materialized = materialize(df)
    higher_values_window = (
        Window.partitionBy(*by)
        .orderBy(F.desc(measure))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    rank = F.zeroifnull(F.sum("count").over(higher_values_window)) + 1
    ranks = (
        materialized.groupBy(*by, measure)
        .count()
        .select(*by, measure, rank.alias(output_col))
    )
    return join_lookup(materialized, ranks, [*by, measure]).select(
        *df.columns, output_col
    )


def _range_partition(df: DataFrame, by: Sequence[str], order: SortOrder) -> DataFrame:
    """Range-partition and sort `df`. Range bounds are sampled, so materialize to keep them stable across reads."""
    sorted_df = df.repartitionByRange(*by, *order).sortWithinPartitions(*by, *order)
    return materialize(
        sorted_df.withColumns(
            {
                _PARTITION_ID_COL: F.spark_partition_id(),
                _POSITION_COL: F.monotonically_increasing_id(),
            }
        )
    )


def _with_partition_carry(
    df: DataFrame, carry_df: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Join each row to the values carried over from its group's other partitions.

    Only a partition's first and last groups can cross its boundaries, so at most two rows per partition are broadcast.
    """
    join_key = F.struct(_PARTITION_ID_COL, *by).alias("_part")
    carry_lookup = carry_df.filter(F.col(_CARRY_COL).isNotNull()).select(
        join_key, _CARRY_COL
    )
    return (
        df.select("*", join_key)
        .join(F.broadcast(carry_lookup), "_part", "left")
        .drop("_part", _PARTITION_ID_COL, _POSITION_COL)
    )


def _with_adjacent_row(
    df: DataFrame,
    by: Sequence[str],
    order: SortOrder,
    columns: Sequence[str],
    output_col: str,
    offset_fn: Callable[[Column], Column],
    boundary_agg: Callable[[str, str], Column],
) -> DataFrame:
    partitioned = _range_partition(df, by, order)
    adjacent_row = offset_fn(F.struct(*columns))
    boundary_rows = partitioned.groupBy(_PARTITION_ID_COL, *by).agg(
        *(boundary_agg(column, _POSITION_COL).alias(column) for column in columns)
    )
    carry_df = boundary_rows.withColumn(
        _CARRY_COL,
        adjacent_row.over(Window.partitionBy(*by).orderBy(_PARTITION_ID_COL)),
    )
    local_result = partitioned.withColumn(
        output_col,
        adjacent_row.over(
            Window.partitionBy(_PARTITION_ID_COL, *by).orderBy(_POSITION_COL)
        ),
    )
    return (
        _with_partition_carry(local_result, carry_df, by)
        .withColumn(output_col, F.coalesce(output_col, _CARRY_COL))
        .drop(_CARRY_COL)
    )
