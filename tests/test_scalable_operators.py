"""Compare the scalable join and window operators with their standard equivalents on skewed data."""

from __future__ import annotations

from random import Random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from fieldtally.operators.claims import find_rejected_claimants
from fieldtally.operators.components import connected_components
from fieldtally.operators.joins import (
    BROADCAST_BYTES_SETTING,
    join_lookup,
    fits_broadcast,
)
from fieldtally.operators.ordering import (
    with_next,
    with_previous,
    with_rank,
    with_row_number,
    with_running_total,
)
from fieldtally.operators.quantiles import exact_percentile, running_percentile
from fieldtally.session import materialize
from tests.support import assert_same_rows, create_df, collect_sorted_rows


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = Random(3)
    groups = ["hot"] * 6 + ["a", "b", None]
    return [
        (n, rng.choice([*groups, f"lone{n}"]), rng.choice([None, *range(30)]), n % 7)
        for n in range(300)
    ]


@pytest.fixture(scope="module")
def skewed(strained_spark, rows):
    return create_df(
        strained_spark, "id long, team string, amount long, day int", rows
    ).repartition(8, "id")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_standard_join(strained_spark, skewed, how):
    lookup = create_df(
        strained_spark,
        "team string, label int",
        [("hot", 1), ("hot", 2), ("a", 3), (None, 4), ("z", 5)],
    )
    assert_same_rows(
        join_lookup(skewed, lookup, ["team"], how), skewed.join(lookup, "team", how)
    )


def test_salted_join_distributes_hot_key_across_partitions(strained_spark, skewed):
    joined = join_lookup(
        skewed, create_df(strained_spark, "team string", [("hot",)]), ["team"]
    )
    rows_per_partition = collect_sorted_rows(
        joined.select(F.spark_partition_id().alias("task")).groupBy("task").count(),
        "count",
    )
    assert max(rows_per_partition) < 0.7 * sum(rows_per_partition)


def test_broadcast_size_check_includes_string_length(spark):
    session = spark.newSession()
    session.conf.set(BROADCAST_BYTES_SETTING, "5000")
    assert fits_broadcast(session.range(100).select(F.struct(F.repeat(F.lit("x"), 10))))
    assert not fits_broadcast(
        session.range(100).select(F.struct(F.repeat(F.lit("x"), 100)))
    )


@pytest.mark.parametrize(
    "prepare", [lambda df: df, materialize], ids=["lazy", "checkpointed"]
)
def test_large_lookup_exploded_from_one_row_is_not_broadcast(spark, capsys, prepare):
    session = spark.newSession()
    session.conf.set(BROADCAST_BYTES_SETTING, "5000")
    lookup = prepare(
        session.range(1).select(F.explode(F.sequence("id", F.lit(9_999))).alias("id"))
    )
    joined = join_lookup(session.range(9_990, 10_010), lookup, ["id"], "left_semi")
    assert not fits_broadcast(lookup)
    assert len(joined.collect()) == 10
    joined.explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_running_totals_accumulate_across_partitions(skewed):
    window = Window.partitionBy("team")
    expected = skewed.withColumns(
        {
            "running_total": F.sum("day").over(window.orderBy(F.desc("id"))),
            "group_total": F.sum("day").over(window),
        }
    )
    assert_same_rows(
        with_running_total(skewed, ["team"], [F.desc("id")], "day"), expected
    )


def test_row_numbers_are_global_without_group_keys(skewed):
    assert collect_sorted_rows(
        with_row_number(skewed, [], ["id"], "number"), "id", "number"
    ) == [(n, n + 1) for n in range(300)]


@pytest.mark.parametrize(
    ("operator", "shift", "name"),
    [(with_previous, F.lag, "previous"), (with_next, F.lead, "next")],
)
def test_previous_and_next_match_lag_and_lead_across_partitions(
    skewed, operator, shift, name
):
    expected = skewed.withColumn(
        name,
        shift(F.struct("amount")).over(Window.partitionBy("team").orderBy("day", "id")),
    )
    assert_same_rows(operator(skewed, ["team"], ["day", "id"], ["amount"]), expected)


def test_rank_matches_window_rank_with_ties_and_gaps(skewed):
    non_null_df = skewed.dropna()
    expected = non_null_df.withColumn(
        "rank", F.rank().over(Window.partitionBy("team").orderBy(F.desc("amount")))
    )
    assert_same_rows(with_rank(non_null_df, ["team"], "amount", "rank"), expected)


@pytest.mark.parametrize("fraction", [0, 0.1, 0.975, 1])
def test_exact_percentiles_match_numpy(skewed, rows, fraction):
    amounts = [(team, amount) for _, team, amount, _ in rows if amount is not None]
    expected = {
        team: np.quantile(
            [value for row_team, value in amounts if row_team == team], fraction
        )
        for team, _ in amounts
    }
    assert dict(
        collect_sorted_rows(
            exact_percentile(skewed, ["team"], "amount", fraction, "at")
        )
    ) == pytest.approx(expected)


def test_exact_percentile_rejects_out_of_range_fraction(skewed):
    with pytest.raises(ValueError, match="fraction"):
        exact_percentile(skewed, ["team"], "amount", 10, "at")


def test_running_percentiles_match_numpy_on_every_prefix(skewed, rows):
    non_null_rows = [
        (team, amount, day)
        for _, team, amount, day in rows
        if None not in (team, amount)
    ]
    expected = {
        (team, day): np.quantile(
            [
                value
                for row_team, value, row_day in non_null_rows
                if row_team == team and row_day <= day
            ],
            0.3,
        )
        for team, _, day in non_null_rows
    }
    actual = running_percentile(skewed.dropna(), ["team"], "day", "amount", 0.3, "at")
    assert {
        (team, day): value for team, day, value in collect_sorted_rows(actual)
    } == pytest.approx(expected)


def test_connected_components_handles_long_chains_and_star_graphs(spark):
    chain = Random(5).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((1000, leaf) for leaf in range(1001, 1200)),
        (2000, 2001),
        (2001, 2000),
        (9, 9),
    ]
    labels = connected_components(create_df(spark, "left long, right long", edges))
    components = collect_sorted_rows(
        labels.groupBy("component").agg(
            F.sort_array(F.collect_list("node")).alias("nodes")
        )
    )
    assert [nodes for _, nodes in components] == [
        list(range(300)),
        list(range(1000, 1200)),
        [2000, 2001],
    ]
    assert all(label in nodes for label, nodes in components)


@pytest.mark.parametrize("head_claims", [25, 1000])
def test_rejected_claimant_does_not_block_later_claimants(spark, head_claims):
    claims = [
        (claimant, claimant, key)
        for claimant in range(30)
        for key in (claimant, claimant + 1)
    ]
    rejected = find_rejected_claimants(
        create_df(spark, "claimant long, turn long, key long", claims), head_claims
    )
    assert collect_sorted_rows(rejected) == list(range(1, 30, 2))
