"""Run the seven quality checks and convert their findings to flag log entries."""

from __future__ import annotations

import operator
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import cached_property, partial, reduce
from itertools import accumulate
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldtally.functions.numbers import total
from fieldtally.functions.times import timestamp_literal
from fieldtally.operators.joins import join_lookup
from fieldtally.operators.questions import QuestionResolver
from fieldtally.operators.reshape import union_by_name
from fieldtally.quality.answers import flag_outliers, flag_rejections
from fieldtally.quality.locations import (
    flag_clustered_enumerators,
    flag_out_of_region,
    flag_wrong_location,
)
from fieldtally.quality.phones import flag_duplicate_phones
from fieldtally.quality.speed import flag_speeders
from fieldtally.session import (
    run_concurrently,
    create_empty_df,
    materialize,
    repartition_small_scan,
    materialize_as_parquet,
)
from fieldtally.settings import FIELD_NAMES, THRESHOLDS, FieldNames, Thresholds
from fieldtally.sources.schemas import SUBMISSION_KEY

OUTLIER_FLAG_TYPE = "statistical_outlier"

# Size of the id range that `monotonically_increasing_id` reserves for each partition.
_IDS_PER_PARTITION = 2**33
_FINDING_SCHEMA = (
    "form_id string, submission_uuid string, flag_type string, field string, severity string, flag_count bigint, "
    "detail string"
)


@dataclass(frozen=True)
class Check:
    """A quality check with its required questions (one from each group in `needs`) and `lookup` table, if any.

    `find` returns the submission key and any detail columns. By default, a finding is one flag on the whole
    submission. If set, `weight` names the column with the flag count and `field` the column with the flagged field.
    """

    flag_type: str
    severity: str
    find: Callable[[DataFrame], DataFrame]
    needs: Sequence[Sequence[str]]
    lookup: Literal["boundaries", "frame"] | None = None
    weight: str | None = None
    field: str | None = None


class QualityChecks:
    """Run quality checks on the full submission history of `forms` (registry rows, usually the active ones)."""

    def __init__(
        self,
        submissions: DataFrame,
        forms: DataFrame,
        boundaries: DataFrame,
        locations: DataFrame,
        thresholds: Thresholds = THRESHOLDS,
        names: FieldNames = FIELD_NAMES,
    ):
        self._submissions = submissions
        self._forms = forms.select("form_id", "client_schema")
        self._boundaries = boundaries
        self._locations = locations
        self._names = names
        self._checks = _build_standard_checks(
            forms, boundaries, locations, thresholds, names
        )
        self._questions = QuestionResolver(submissions)
        required_questions = (
            name for check in self._checks for group in check.needs for name in group
        )
        self._layout = materialize(
            self._questions.layout(required_questions).join(
                self._forms, "form_id", "left_semi"
            )
        )

    @cached_property
    def rows(self) -> DataFrame:
        """The forms' submissions, pruned to the columns used by checks and scores, parsed once and materialized."""
        names = self._names
        coordinates = (names.latitude, names.longitude)
        text_columns = (
            "review_status",
            names.checked_phone,
            names.region,
            *coordinates,
            *names.respondent_id,
            *names.enumerator,
        )
        submissions = repartition_small_scan(self._submissions, "submission_uuid")
        questions = QuestionResolver(
            join_lookup(submissions, self._layout, ["form_id"], bounded_by=self._forms)
        )
        return materialize_as_parquet(
            questions.narrowed(
                text_columns,
                [*coordinates, names.duration, *names.measures],
                [names.checked_date],
            )
        )

    def coverage(self) -> DataFrame:
        """Return each check's status per form: `runs`, or skipped due to `missing_columns` or `missing_lookup`."""
        sample_frames = self._locations.select(
            "form_id", "client_schema", F.lit(True).alias("frame")
        ).distinct()
        forms = (
            self._forms.join(self._layout, "form_id", "left")
            .join(sample_frames, ["form_id", "client_schema"], "left")
            .withColumn("boundaries", F.lit(not self._boundaries.isEmpty()))
        )
        return forms.select(
            "form_id", F.inline(F.array(*map(self._verdict, self._checks)))
        )

    def findings(self, flag_types: Collection[str] | None = None) -> DataFrame:
        """Run the checks in `flag_types` (all by default) and return their findings with a JSON `detail` column."""
        spark = self._submissions.sparkSession
        submissions = self.rows
        selected_checks = [
            check
            for check in self._checks
            if flag_types is None or check.flag_type in flag_types
        ]
        results = run_concurrently(
            spark,
            {
                check.flag_type: partial(_run_check, check, submissions)
                for check in selected_checks
            },
        )
        return join_lookup(
            union_by_name([create_empty_df(spark, _FINDING_SCHEMA), *results.values()]),
            self._forms,
            ["form_id"],
        )

    def _verdict(self, check: Check) -> Column:
        has_columns = reduce(operator.and_, map(self._questions.asks_any, check.needs))
        has_lookup = F.col(check.lookup) if check.lookup else F.lit(True)
        status = (
            F.when(has_columns & has_lookup, "runs")
            .when(has_columns, "missing_lookup")
            .otherwise("missing_columns")
        )
        return F.struct(
            F.lit(check.flag_type).alias("flag_type"), status.alias("status")
        )


def get_new_findings(findings: DataFrame, flags: DataFrame) -> DataFrame:
    """Return findings not yet in `flags`, matching across forms on submission UUID, flag type and outlier field."""
    join_key = ["submission_uuid", "flag_type", "field"]
    field = F.when(
        F.col("flag_type") == OUTLIER_FLAG_TYPE, F.get_json_object("detail", "$.field")
    ).otherwise("")
    return findings.join(
        flags.withColumn("field", field).select(*join_key).distinct(),
        join_key,
        "left_anti",
    )


def to_log_entries(findings: DataFrame, flags: DataFrame, as_of: datetime) -> DataFrame:
    """Convert materialized findings to rows to append to the `flags` log, with ids continuing from its highest id.

    Ids only need to be unique, so no sort is required: each partition is offset by the row counts of earlier ones.
    """
    last_id = flags.agg(F.max("flag_id")).first()[0] or 0
    with_partition_id = findings.withColumn("partition", F.spark_partition_id())
    row_counts = dict(with_partition_id.groupBy("partition").count().collect())
    start_ids = accumulate(
        (
            row_counts.get(partition, 0)
            for partition in range(max(row_counts, default=0))
        ),
        initial=last_id + 1,
    )
    start_id = F.lit(list(start_ids))[F.col("partition")]
    row_offset = F.monotonically_increasing_id() % _IDS_PER_PARTITION
    return with_partition_id.withColumns(
        {"flag_id": start_id + row_offset, "flagged_at": timestamp_literal(as_of)}
    )


def count_flags(condition: Column | None = None) -> Column:
    """Return an aggregate expression that sums `flag_count` over log rows, treating null as one flag."""
    weight = F.coalesce("flag_count", F.lit(1))
    return total(weight if condition is None else F.when(condition, weight))


def _build_standard_checks(
    forms: DataFrame,
    boundaries: DataFrame,
    locations: DataFrame,
    thresholds: Thresholds,
    names: FieldNames,
) -> list[Check]:
    coordinates = [[names.latitude], [names.longitude]]
    cluster_thresholds = (
        thresholds.cluster_min_located,
        thresholds.cluster_radius_metres,
    )
    return [
        Check(
            "duplicate_phone",
            "critical",
            lambda df: flag_duplicate_phones(df, thresholds.ignored_phones, names),
            needs=[[names.checked_phone], [names.checked_date]],
            weight="match_count" if thresholds.flag_per_phone_match else None,
        ),
        Check(
            "speed_violation",
            "high",
            lambda df: flag_speeders(df, thresholds.speed_percentile, names),
            needs=[[names.duration]],
        ),
        Check(
            "gps_out_of_region",
            "high",
            lambda df: flag_out_of_region(df, boundaries, names),
            needs=[*coordinates, [names.region]],
            lookup="boundaries",
        ),
        Check(
            "gps_wrong_field_location",
            "critical",
            lambda df: flag_wrong_location(df, locations, forms, names).drop(
                "client_schema"
            ),
            needs=[*coordinates, names.respondent_id],
            lookup="frame",
        ),
        Check(
            "gps_enumerator_clustering",
            "critical",
            lambda df: flag_clustered_enumerators(df, *cluster_thresholds, names),
            needs=[*coordinates, names.enumerator],
        ),
        Check(
            OUTLIER_FLAG_TYPE,
            "medium",
            lambda df: flag_outliers(df, thresholds.outlier_z, names),
            needs=[names.measures],
            field="field",
        ),
        Check(
            "console_rejected",
            "high",
            lambda df: flag_rejections(df, thresholds.rejections_in_any_case, names),
            needs=[["review_status"]],
        ),
    ]


def _run_check(check: Check, submissions: DataFrame) -> DataFrame:
    findings = check.find(submissions)
    detail_columns = findings.drop(*SUBMISSION_KEY).columns
    return findings.select(
        *SUBMISSION_KEY,
        F.lit(check.flag_type).alias("flag_type"),
        (F.col(check.field) if check.field else F.lit("")).alias("field"),
        F.lit(check.severity).alias("severity"),
        (F.col(check.weight) if check.weight else F.lit(1)).alias("flag_count"),
        F.to_json(F.struct(*detail_columns), {"ignoreNullFields": "false"}).alias(
            "detail"
        ),
    )
