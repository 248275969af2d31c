"""Report dependency graph: the source tables and upstream reports that each report is built from."""

from __future__ import annotations

from collections.abc import Collection, Iterable
from datetime import datetime
from functools import cached_property, partial
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldtally.ingest.registry import active_forms
from fieldtally.operators.joins import join_lookup
from fieldtally.operators.questions import ROW_COUNT_COL, QuestionResolver
from fieldtally.quality import scores
from fieldtally.reports import health, progress, respondents, responses, star
from fieldtally.reports.harmonize import harmonize
from fieldtally.session import (
    run_concurrently,
    materialize,
    repartition_small_scan,
    materialize_as_parquet,
)
from fieldtally.settings import FIELD_NAMES, FieldNames
from fieldtally.sources.submissions import filter_by_forms, read_submissions
from fieldtally.sources.warehouse import Warehouse


class _locked_cached_property(cached_property):
    """A thread-safe cached property that is computed only once under concurrent access."""

    def __get__(self, instance, owner=None):
        if instance is None:
            return self
        with vars(instance).setdefault(f"_{self.attrname}_lock", Lock()):
            return super().__get__(instance, owner)


class Reports:
    """Expose a warehouse's reporting and star schema tables at `as_of`, each as an attribute of the same name.

    Tables are built lazily, along with only their dependencies. With `shared`, common intermediate DataFrames
    are materialized once and reused, which is faster when reading more than one table.

    With `only_forms`, tables are filtered to those forms. `sync_health` and `executive_overview` still cover all
    forms because they depend on the report time; the latter reuses its stored counts for the other forms.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        as_of: datetime,
        names: FieldNames = FIELD_NAMES,
        shared: bool = False,
        only_forms: Collection[str] | None = None,
    ):
        self.as_of = as_of
        self.warehouse = warehouse
        self._names = names
        self._shared = shared
        self._only_forms = only_forms

    def tables(self, names: Iterable[str]) -> dict[str, DataFrame]:
        """Build the given tables concurrently and return them keyed by name."""
        return run_concurrently(
            self.warehouse.spark, {name: partial(getattr, self, name) for name in names}
        )

    def _read(self, table_name: str) -> DataFrame:
        return filter_by_forms(self.warehouse.read(table_name), self._only_forms)

    def _keep(self, df: DataFrame) -> DataFrame:
        return materialize(df) if self._shared else df

    @_locked_cached_property
    def forms(self) -> DataFrame:
        return active_forms(self.warehouse.read("registered_forms"))

    @_locked_cached_property
    def submissions(self) -> DataFrame:
        return read_submissions(self.warehouse, self._only_forms)

    @_locked_cached_property
    def _layout(self) -> DataFrame:
        """Row count and question layout per form, computed in a single scan and reused by all shared tables."""
        return materialize_as_parquet(
            QuestionResolver(self.submissions).counted_layout(
                [*self._names.questions(), *responses.BRAND_SCORE_FIELDS]
            )
        )

    @_locked_cached_property
    def _laid_out(self) -> DataFrame:
        return (
            join_lookup(self.submissions, self._layout, ["form_id"])
            if self._shared
            else self.submissions
        )

    @_locked_cached_property
    def _volumes(self) -> DataFrame:
        row_counts = (
            self._layout
            if self._shared
            else QuestionResolver(self.submissions).counted_layout([])
        )
        return row_counts.select(
            "form_id", F.col(ROW_COUNT_COL).alias("total_submissions")
        )

    @_locked_cached_property
    def harmonized(self) -> DataFrame:
        harmonize_args = self.forms, self.warehouse.read("gps_boundaries"), self._names
        if not self._shared:
            return harmonize(self.submissions, *harmonize_args)
        submissions_with_layout = join_lookup(
            repartition_small_scan(self.submissions, "submission_uuid"),
            self._layout,
            ["form_id"],
        )
        return materialize_as_parquet(
            harmonize(submissions_with_layout, *harmonize_args)
        )

    @_locked_cached_property
    def state_totals(self) -> DataFrame:
        return self._keep(progress.state_totals(self.harmonized))

    @_locked_cached_property
    def state_approval(self) -> DataFrame:
        return progress.state_approval(self.state_totals)

    @_locked_cached_property
    def enumerator_scores(self) -> DataFrame:
        scored_enumerators = scores.score_enumerators(
            self._laid_out, self.forms, self._read("qc_flags"), self._names
        )
        return self._keep(scores.with_flag_rate(scored_enumerators))

    # Reporting tables

    @_locked_cached_property
    def response_facts(self) -> DataFrame:
        return responses.response_facts(self.submissions, self._names)

    @_locked_cached_property
    def daily_response_stats(self) -> DataFrame:
        return responses.daily_response_stats(self.response_facts)

    @_locked_cached_property
    def brand_tracker(self) -> DataFrame:
        return responses.brand_tracker(self._laid_out, names=self._names)

    @_locked_cached_property
    def project_daily_submissions(self) -> DataFrame:
        return progress.project_daily_submissions(self.harmonized)

    @_locked_cached_property
    def achievements_by_interviewer(self) -> DataFrame:
        return progress.achievements_by_interviewer(self.harmonized)

    @_locked_cached_property
    def quota_vs_achievement(self) -> DataFrame:
        return progress.quota_vs_achievement(
            self.state_totals, self._read("state_quotas")
        )

    @_locked_cached_property
    def regional_performance(self) -> DataFrame:
        return progress.regional_performance(self.state_approval)

    @_locked_cached_property
    def duplicate_respondents(self) -> DataFrame:
        return respondents.duplicate_respondents(self.harmonized)

    @_locked_cached_property
    def enumerator_scorecard(self) -> DataFrame:
        return scores.enumerator_scorecard(self.enumerator_scores)

    @_locked_cached_property
    def qc_flag_summary(self) -> DataFrame:
        return health.qc_flag_summary(self._read("qc_flags"))

    @_locked_cached_property
    def sync_health(self) -> DataFrame:
        return health.sync_health(
            self.forms, self.warehouse.read("sync_state"), self.as_of
        )

    @_locked_cached_property
    def executive_overview(self) -> DataFrame:
        read = self.warehouse.read
        freshness = health.sync_health(
            self.forms, read("sync_state"), self.as_of, agreed_limits=True
        )
        flags = scores.filter_current_client_flags(read("qc_flags"), self.forms)
        form_counts = health.compute_form_counts(
            self._volumes, filter_by_forms(flags, self._only_forms), self.as_of
        )
        if self._only_forms is not None:
            unchanged_forms = read("executive_overview").filter(
                ~F.col("form_id").isin(list(self._only_forms))
            )
            form_counts = form_counts.unionByName(
                health.refresh_form_counts(unchanged_forms, flags, self.as_of)
            )
        return health.executive_overview(
            freshness, form_counts, read("form_versions"), self.as_of
        )

    # Star schema

    @_locked_cached_property
    def dim_project(self) -> DataFrame:
        return self._keep(star.dim_project(self.executive_overview))

    @_locked_cached_property
    def dim_state(self) -> DataFrame:
        return star.dim_state(self.quota_vs_achievement)

    @_locked_cached_property
    def dim_enumerator(self) -> DataFrame:
        active_form_submissions = join_lookup(
            self.submissions, self.forms.select("form_id"), ["form_id"], "left_semi"
        )
        return self._keep(star.dim_enumerator(active_form_submissions, self._names))

    @_locked_cached_property
    def fact_state_quota(self) -> DataFrame:
        return star.with_dimension_keys(self.quota_vs_achievement)

    @_locked_cached_property
    def fact_project_daily(self) -> DataFrame:
        return star.with_dimension_keys(self.project_daily_submissions)

    @_locked_cached_property
    def fact_qc_summary(self) -> DataFrame:
        return star.with_dimension_keys(self.qc_flag_summary)

    @_locked_cached_property
    def fact_regional_performance(self) -> DataFrame:
        return star.with_dimension_keys(self.regional_performance)

    @_locked_cached_property
    def fact_sync_health(self) -> DataFrame:
        return star.with_dimension_keys(self.sync_health)

    @_locked_cached_property
    def fact_enumerator_scorecard(self) -> DataFrame:
        return star.fact_enumerator_scorecard(
            self.enumerator_scorecard, self.dim_enumerator
        )

    @_locked_cached_property
    def fact_duplicates(self) -> DataFrame:
        return self._keep(star.fact_duplicates(self.duplicate_respondents))

    @_locked_cached_property
    def project_risk_summary(self) -> DataFrame:
        inputs = self.tables(
            [
                "dim_project",
                "quota_vs_achievement",
                "fact_duplicates",
                "enumerator_scores",
                "state_approval",
            ]
        )
        return self._keep(star.project_risk_summary(*inputs.values(), self.sync_health))

    @_locked_cached_property
    def kpi_snapshot(self) -> DataFrame:
        return star.kpi_snapshot(
            self.quota_vs_achievement, self.project_risk_summary, self.as_of
        )
