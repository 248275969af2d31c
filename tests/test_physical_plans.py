"""Physical plan tests: scans are pruned and submissions are not shuffled unnecessarily."""

from __future__ import annotations

import re

import pytest

from fieldtally.operators.reshape import top_n_per_key
from fieldtally.plans.load import get_new_pull_deliveries, sync_pulls
from fieldtally.queries import get_all_queries
from fieldtally.sources.submissions import read_submissions
from fieldtally.sources.warehouse import Changes, Warehouse
from tests.support import make_batch, create_df, collect_sorted_rows, write_tables


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def query(spark, data_dir):
    return lambda name: get_all_queries()[name](spark, str(data_dir / "sf0.001"))


def find_submission_scans(plan: str) -> list[str]:
    return [
        node
        for node in plan.split("\n\n")
        if re.search(r"Location: .*/submission", node)
    ]


@pytest.mark.parametrize(
    ("name", "answers"),
    [
        ("flag_out_of_region", {"latitude", "longitude", "region"}),
        (
            "project_daily_submissions",
            {"submissiondate", "submission_date", "starttime", "endtime"},
        ),
        ("quota_measures", {"state", "sta", "reg", "region", "lga", "ward"}),
        ("daily_response_stats", {"submissiondate", "starttime", "endtime"}),
        ("executive_overview", set()),
    ],
)
def test_unused_answer_columns_are_pruned(query, plan_of, name, answers):
    scans = find_submission_scans(plan_of(query(name)))
    columns = set(re.findall(r"(\w+):string", " ".join(scans)))
    assert (
        scans and columns - {"form_id", "submission_uuid", "review_status"} == answers
    )


@pytest.mark.parametrize(
    "name", ["response_facts", "flag_out_of_region", "flag_speeders", "answers_long"]
)
def test_row_level_queries_do_not_shuffle(query, plan_of, name):
    assert not re.search(r"\bExchange\b", plan_of(query(name)))


@pytest.mark.parametrize(
    ("name", "feeds"),
    [
        ("latest_feed_records", 2),
        ("payload_field_profile", 1),
        ("incremental_slice", 1),
        ("harmonized_submissions", 0),
    ],
)
def test_python_udf_runs_once_per_feed_and_never_on_answers(
    query, plan_of, name, feeds
):
    assert (
        re.findall(r"\) (\w*EvalPython)", plan_of(query(name)))
        == ["ArrowEvalPython"] * feeds
    )


def test_top_n_applies_partial_limit_before_shuffle(spark, plan_of):
    df = spark.range(100).selectExpr("id % 2 AS key", "id")
    assert re.search(
        r"row_number\(\), 2, Partial",
        plan_of(top_n_per_key(df, ["key"], ["id"], count=2)),
    )


def test_already_loaded_batches_are_filtered_before_parsing(spark, data_dir, plan_of):
    warehouse = Warehouse.scratch(spark, str(data_dir / "sf0.001"))
    warehouse.commit(
        Changes(append={"deliveries": create_df(spark, "deliveries", [("pull", 1)])})
    )
    operators_in_order = plan_of(
        get_new_pull_deliveries(warehouse, warehouse.read("pull_batches"))
    ).partition("\n\n")[2]
    assert operators_in_order.index("LeftAnti") < operators_in_order.index(
        "ArrowEvalPython"
    )


def test_form_filter_is_pushed_down_to_seed_and_loaded_scans(spark, data_dir, plan_of):
    warehouse = Warehouse.scratch(spark, str(data_dir / "sf0.001"))
    sync_pulls(
        warehouse, create_df(spark, "pull_batches", [make_batch(1, 0, [{"KEY": "a"}])])
    )
    seed_scan, loaded_scan = find_submission_scans(
        plan_of(read_submissions(warehouse, ["water_access"]))
    )
    assert "EqualTo(form_id,water_access)" in seed_scan and re.search(
        r"PartitionFilters: .*= water_access", loaded_scan
    )


def count_executed_scans(spark, location: str) -> int:
    """Count the executed scans of a location using Spark's SQL status store."""
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty(120_000)
    status_store = spark._jsparkSession.sharedState().statusStore()
    converters = spark._jvm.scala.jdk.javaapi.CollectionConverters
    accumulator_ids = set()
    for execution in converters.asJava(status_store.executionsList()):
        if location in (execution.physicalPlanDescription() or ""):
            for node in converters.asJava(
                status_store.planGraph(execution.executionId()).allNodes()
            ):
                if node.name().startswith("Scan") and location in node.desc():
                    accumulator_ids.add(node.metrics().head().accumulatorId())
    return len(accumulator_ids)


@pytest.mark.parametrize(
    ("name", "most"),
    [
        ("quality_control_run", 2),
        ("project_risk_summary", 3),
        ("kpi_snapshot", 3),
        ("portfolio_measures", 3),
        ("report_build", 6),
    ],
)
def test_jobs_reuse_submission_scans(spark, data_dir, tmp_path, name, most):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    (tmp_path / "tables").symlink_to(data_dir / "sf0.001")
    get_all_queries()[name](session, str(tmp_path / "tables")).collect()
    assert (
        0
        < count_executed_scans(session, f"{tmp_path}/tables/submissions.parquet")
        <= most
    )


def test_load_scans_existing_submissions_and_record_writes_once(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    seed_rows = [
        {"form_id": "f", "submission_uuid": key, "age": "30", "ward": None}
        for key in ("a", "a", "b", None)
    ]
    warehouse = Warehouse(
        session,
        str(tmp_path / "warehouse"),
        write_tables(tmp_path / "seed", submissions=seed_rows),
    )
    sync_pulls(
        warehouse,
        create_df(
            session,
            "pull_batches",
            [make_batch(1, 10, [{"KEY": "b", "age": None}, {"KEY": None}])],
        ),
    )
    assert count_executed_scans(session, f"{tmp_path}/seed/submissions.parquet") == 1

    late_batch = make_batch(
        2,
        0,
        [{"KEY": "a", "age": 1, "ward": ""}, {"KEY": "b", "age": 2, "ward": "north"}],
    )
    sync_pulls(warehouse, create_df(session, "pull_batches", [late_batch]))
    assert (
        count_executed_scans(session, f"{tmp_path}/warehouse/tables/record_writes") == 1
    )
    rows = collect_sorted_rows(
        read_submissions(warehouse), "submission_uuid", "age", "ward"
    )
    assert rows == [
        (None, "30", None),
        ("a", "1", ""),
        ("a", "1", ""),
        ("b", None, "north"),
    ]
