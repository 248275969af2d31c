"""Operators for reshaping DataFrames: unions, pivots, top-N filters and column selection."""

from __future__ import annotations

import operator
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from datetime import date, datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from fieldtally.functions.text import empty_to_null, named
from fieldtally.operators.ordering import with_row_number

GRAIN_COLUMNS = ("grain", "member")


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def cross_join_totals(*totals: DataFrame) -> DataFrame:
    """Combine the columns of several single-row DataFrames into one row."""
    unioned = union_by_name(totals)
    return unioned.agg(*(F.max(name).alias(name) for name in unioned.columns))


def explode_grains(df: DataFrame, **member_columns: str) -> DataFrame:
    """Repeat each row once per grain, so that grouping by `GRAIN_COLUMNS` aggregates at every grain in one pass.

    `project="form_id"` defines a grain named project whose members are the form IDs. The grain `all`, whose only
    member is the empty string, is always added.
    """
    grains = {
        **{grain: F.col(column) for grain, column in member_columns.items()},
        "all": F.lit(""),
    }
    pairs = (
        F.struct(F.lit(grain).alias("grain"), member.alias("member"))
        for grain, member in grains.items()
    )
    return df.select(F.inline(F.array(*pairs)), "*")


def with_computed_columns(df: DataFrame, **columns: Column) -> DataFrame:
    """Add or replace columns with expensive expressions, such as parsers, evaluating each once per row.

    After a plain projection, the optimizer inlines the whole expression into every filter that uses its result.
    Wrapping the expressions in a generator prevents this.
    """
    passthrough_cols = df.drop(*columns).columns
    computed = F.inline(
        F.array(F.struct(*(value.alias(name) for name, value in columns.items())))
    )
    return df.select(*map(named, passthrough_cols), computed)


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], count: int = 1
) -> DataFrame:
    """Return the first `count` rows per key, allowing mixed sort directions. The default deduplicates by key.

    Spark also applies the row number limit before the shuffle, so each task shuffles at most `count` rows per hot key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return (
        df.withColumn("_place", row_number)
        .filter(F.col("_place") <= count)
        .drop("_place")
    )


def top_n_rows(df: DataFrame, order: Sequence[Column | str], count: int) -> DataFrame:
    """Return the first `count` rows overall, with a 1-based row number in `place`."""
    return (
        df.orderBy(*order)
        .limit(count)
        .select(F.row_number().over(Window.orderBy(*order)).alias("place"), "*")
    )


def union_relations(
    dfs: Mapping[str, DataFrame],
    source_column: str = "source",
    include: Collection[str] = (),
    exclude: Collection[str] = (),
    types: Mapping[str, str] | None = None,
) -> DataFrame:
    """Union DataFrames with different schemas, tagging each row with its source name.

    Columns match case-insensitively. Each keeps the casing and type of its first occurrence, unless `types`
    overrides the type.
    """
    included = {name.lower() for name in include}
    excluded = {name.lower() for name in (*exclude, source_column)}
    overrides = {name.lower(): data_type for name, data_type in (types or {}).items()}
    first_seen: dict[str, StructField] = {}

    def align_schema(source: str, df: DataFrame) -> DataFrame:
        columns = []
        for field in df.schema:
            name = field.name.lower()
            if name not in excluded and (not included or name in included):
                target_field = first_seen.setdefault(name, field)
                columns.append(
                    named(field.name)
                    .cast(overrides.get(name, target_field.dataType))
                    .alias(target_field.name)
                )
        return df.select(F.lit(source).alias(source_column), *columns)

    return union_by_name(align_schema(source, df) for source, df in dfs.items())


def pivot(
    df: DataFrame,
    by: Sequence[str],
    column: str,
    values: Sequence[str],
    *extra_aggs: Column,
    matches: Callable[[Column, str], Column] = operator.eq,
    aggregate: Callable[[Column], Column] = F.count_if,
    prefix: str = "",
    suffix: str = "",
) -> DataFrame:
    """Pivot to one column per value, aggregating whether `column` matches it. Unlike in `GroupedData.pivot`, a row
    may match several values."""
    pivot_aggs = (
        aggregate(matches(named(column), value)).alias(f"{prefix}{value}{suffix}")
        for value in values
    )
    return df.groupBy(*by).agg(*extra_aggs, *pivot_aggs)


def unpivot(
    df: DataFrame,
    keep: Sequence[str],
    name: str = "field_name",
    value: str = "value",
    cast_to: str = "string",
) -> DataFrame:
    """Unpivot every column not in `keep` into name/value rows, preserving null values."""
    value_cols = [
        named(column).cast(cast_to).alias(column)
        for column in df.columns
        if column not in keep
    ]
    if not value_cols:
        return df.select(
            *keep, F.lit("").alias(name), F.lit(None).cast(cast_to).alias(value)
        ).limit(0)
    return df.unpivot(list(keep), value_cols, name, value)


def collect_distinct_names(df: DataFrame, array_col: Column | str) -> list[str]:
    """Collect the sorted distinct names in an array column, for use in building a table schema."""
    return sorted(
        row.name
        for row in df.select(F.explode(array_col).alias("name")).distinct().collect()
    )


def expand_map_column(df: DataFrame, map_col: str) -> DataFrame:
    """Replace `map_col` with one column per map key, using null where a row lacks the key."""
    map_keys = collect_distinct_names(df, F.map_keys(map_col))
    passthrough_cols = df.drop(map_col).columns
    return df.select(
        *map(named, passthrough_cols), *map(F.col(map_col).getItem, map_keys)
    ).toDF(*passthrough_cols, *map_keys)


def date_spine(
    spark: SparkSession, start: date, end: date, unit: str = "day", name: str = "period"
) -> DataFrame:
    """Return one row per `unit` in [`start`, `end`), as `timestamp_ntz` if `start` is a datetime, else as `date`."""
    start_ts, end_ts = (
        F.lit(bound.isoformat()).cast("timestamp_ntz") for bound in (start, end)
    )
    steps = F.sequence(
        F.lit(0), F.greatest(F.timestamp_diff(unit, start_ts, end_ts), F.lit(0))
    )
    periods = spark.range(1).select(F.explode(steps).alias("step"))
    periods = periods.select(
        F.timestamp_add(unit, "step", start_ts).alias(name)
    ).filter(F.col(name) < end_ts)
    return (
        periods
        if isinstance(start, datetime)
        else periods.select(F.col(name).cast("date"))
    )


def count_value_frequencies(
    df: DataFrame, column: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return the `frequency` of each non-null value per group, numbered in `place` by descending frequency."""
    counts = (
        df.filter(named(column).isNotNull())
        .groupBy(*by, named(column))
        .agg(F.count("*").alias("frequency"))
    )
    return with_row_number(counts, by, [F.desc("frequency"), named(column)], "place")


def blanks_to_null(df: DataFrame, keep: Collection[str] = ()) -> DataFrame:
    """Replace empty strings with null in every string column not in `keep`, without trimming."""
    string_cols = (
        name
        for name, data_type in df.dtypes
        if data_type == "string" and name not in keep
    )
    return df.withColumns({name: empty_to_null(named(name)) for name in string_cols})


def select_except(
    df: DataFrame, exclude: Collection[str], prefix: str = "", suffix: str = ""
) -> DataFrame:
    """Drop the `exclude` columns, matched case-insensitively, and optionally add a prefix or suffix to the rest."""
    excluded = {name.lower() for name in exclude}
    selected_df = df.drop(*(name for name in df.columns if name.lower() in excluded))
    return selected_df.toDF(
        *(f"{prefix}{name}{suffix}" for name in selected_df.columns)
    )
