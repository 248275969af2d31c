"""Dashboard measures. Each measure function aggregates one star schema table by the given `group_cols`.

Leave `group_cols` empty for the grand total, filter the table first with `apply_slicers`, or use `explode_grains`
and group by `GRAIN_COLUMNS` to compute multiple grouping sets in a single pass.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldtally.functions.numbers import rounded_ratio
from fieldtally.functions.text import map_text_values
from fieldtally.operators.joins import join_lookup
from fieldtally.operators.ordering import with_row_number
from fieldtally.reports import bands
from fieldtally.reports.progress import STATUS_COUNT_COLUMNS, states_behind_quota
from fieldtally.session import materialize

# Dashboard sort order for quota statuses, and the sort position for groups with mixed statuses.
QUOTA_STATUS_SORT = {
    "behind": 1,
    "not_started": 2,
    "on_track": 3,
    "met": 4,
    "no_quota": 5,
}
MIXED_STATUS_SORT = 9


def apply_slicers(
    fact: DataFrame,
    form_ids: Collection[str] | None = None,
    state_keys: Collection[str] | None = None,
) -> DataFrame:
    """Filter a fact table by form IDs and state keys. The state filter is ignored if the table has no `state_key`."""
    if form_ids is not None:
        fact = fact.filter(F.col("form_id").isin(list(form_ids)))
    if state_keys is not None and "state_key" in fact.columns:
        fact = fact.filter(F.col("state_key").isin(list(state_keys)))
    return fact


def quota_measures(quota: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Aggregate target, achieved and remaining submissions. Rates are ratios of sums, expressed as fractions."""
    target = F.sum("quota_target")
    achieved = F.sum("achieved_submissions")
    percentage = (
        rounded_ratio(achieved * 100, target, 1).cast("decimal(20,1)").cast("string")
    )
    label = F.concat(
        F.coalesce(F.concat(percentage, F.lit("%")), F.lit("")),
        F.lit(" of quota achieved"),
    )
    sort_key = map_text_values("quota_status", QUOTA_STATUS_SORT)
    return quota.groupBy(*group_cols).agg(
        target.alias("total_quota"),
        *(
            F.sum(name).alias(name)
            for name in (
                "achieved_submissions",
                *STATUS_COUNT_COLUMNS,
                "remaining_to_quota",
            )
        ),
        states_behind_quota(),
        F.try_divide(achieved, target).alias("achievement_rate"),
        F.try_divide(F.sum("approved_submissions"), achieved).alias("approval_rate"),
        label.alias("completion_label"),
        F.when(F.min(sort_key) == F.max(sort_key), F.min(sort_key))
        .otherwise(MIXED_STATUS_SORT)
        .alias("quota_status_sort"),
    )


def quota_gap_rank(quota: DataFrame) -> DataFrame:
    """Dense-rank states by remaining quota across all projects and waves."""
    state_totals = materialize(
        quota.groupBy("state_name").agg(
            F.sum("remaining_to_quota").alias("remaining_to_quota")
        )
    )
    gaps = state_totals.withColumn("gap", F.zeroifnull("remaining_to_quota"))
    ranks = with_row_number(
        gaps.select("gap").distinct(), [], [F.desc("gap")], "quota_gap_rank"
    )
    return join_lookup(gaps, ranks, ["gap"]).drop("gap")


def project_measures(projects: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Aggregate project and flag counts. The flagged rate is an unweighted mean across projects."""
    return projects.groupBy(*group_cols).agg(
        F.count("*").alias("active_projects"),
        F.count_if(F.col("total_submissions") > 0).alias("loaded_projects"),
        *(
            F.sum(name).alias(name)
            for name in ("total_qc_flags", "critical_qc_flags", "high_qc_flags")
        ),
        F.avg("flagged_submission_rate_pct").alias("avg_flagged_rate_pct"),
    )


def daily_measures(daily: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Sum the total, approved and rejected counts for submissions that have a date."""
    count_cols = ("total_submissions", "approved_submissions", "rejected_submissions")
    return daily.groupBy(*group_cols).agg(
        *(F.sum(name).alias(name) for name in count_cols)
    )


def duplicate_measures(
    duplicates: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Aggregate duplicates. Identical masked references count as one respondent, and an enumerator list as one enumerator."""
    return duplicates.groupBy(*group_cols).agg(
        F.sum("duplicate_count").alias("duplicate_count"),
        F.count_distinct("respondent_reference").alias("duplicated_respondents"),
        F.count_if(F.col("duplicate_severity") == "critical").alias("critical_groups"),
        F.count_distinct("enumerator_names").alias("enumerators_with_duplicates"),
    )


def enumerator_measures(
    scorecard: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Aggregate field team size and quality. Team size is the number of distinct enumerator display names."""
    return scorecard.groupBy(*group_cols).agg(
        F.count_distinct("enumerator_name").alias("enumerator_count"),
        F.count_if(bands.needs_review("quality_score")).alias(
            "enumerators_needing_review"
        ),
        F.avg("quality_score").alias("avg_quality_score"),
        F.avg("flag_rate").alias("avg_flag_rate"),
    )


def regional_measures(regional: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Count states with submissions and states needing review. The approval rate is an unweighted mean across states."""
    return regional.groupBy(*group_cols).agg(
        F.count_distinct("state_name").alias("states_with_submissions"),
        (F.avg("approval_rate_pct") / 100).alias("avg_state_approval_rate"),
        F.count_if(bands.needs_review("approval_rate_pct")).alias(
            "states_needing_review"
        ),
    )


def sync_measures(health: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Count SLA breaches and failed syncs, and compute the mean time since the last successful sync."""
    return health.groupBy(*group_cols).agg(
        F.count_if("is_sla_breached").alias("sla_breaches"),
        F.count_if(F.col("health_status") == "failed").alias("failed_syncs"),
        F.avg("minutes_since_last_success").alias("avg_minutes_since_sync"),
    )


def risk_measures(risks: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute the maximum risk score and its label, and count projects that are high risk or need attention."""
    max_risk_score = F.max("operational_risk_score")
    return risks.groupBy(*group_cols).agg(
        max_risk_score.alias("max_risk_score"),
        F.count_if(bands.is_high_risk("operational_risk_band")).alias(
            "high_risk_projects"
        ),
        F.count_if(F.col("operational_risk_band") != "healthy").alias(
            "projects_needing_attention"
        ),
        F.initcap(bands.assign_band(max_risk_score, bands.RISK_BANDS)).alias(
            "risk_label"
        ),
    )
