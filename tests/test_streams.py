"""Streaming results match batch results regardless of micro-batch boundaries and restarts."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from fieldtally.ingest.form_tables import with_answer_list
from fieldtally.ingest.uploads import DELIMITED_EXTENSIONS
from fieldtally.operators.merge import get_matching_rows
from fieldtally.queries.snapshot import SAMPLE_SECRET
from fieldtally.queries.sql import load_sql
from fieldtally.sources.landing import stream_table
from fieldtally.sources.schemas import SUBMISSION_KEY
from fieldtally.sources.submissions import read_submissions
from fieldtally.sources.warehouse import Changes, Warehouse
from fieldtally.streaming import ingestion, monitors
from fieldtally.streaming.runner import run_stream
from tests import by_hand
from tests.awkward import write_edge_case_tables
from tests.by_hand import fetch_rows
from tests.support import (
    NOW,
    assert_same_rows,
    minutes_from_now,
    make_batch,
    connect_duckdb,
    form,
    make_request,
    collect_sorted_rows,
    write_table,
    write_tables,
)


class CrashAfterCommitWarehouse(Warehouse):
    """Simulate a crash right after the first commit, before Spark checkpoints the micro-batch as complete."""

    def commit(self, *changes) -> None:
        super().commit(*changes)
        raise RuntimeError("stopped")


@pytest.fixture(scope="module")
def seed(spark, tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("seed"), seed=2)


@pytest.fixture
def db(seed):
    with connect_duckdb(seed) as connection:
        yield connection


@pytest.fixture
def interrupted(spark, seed, tmp_path):
    """Return a runner that streams half of a shuffled table, crashes, then restarts with the other half added."""

    def run(table: str, job) -> Warehouse:
        rows = pq.read_table(f"{seed}/{table}.parquet")
        source_dir = tmp_path / f"{table}.parquet"
        source_dir.mkdir()
        pq.write_table(rows.slice(0, len(rows) // 2), source_dir / "first.parquet")
        with pytest.raises(StreamingQueryException, match="stopped"):
            job(
                CrashAfterCommitWarehouse(spark, str(tmp_path / "warehouse"), seed),
                stream_table(spark, str(tmp_path), table),
            )
        pq.write_table(rows.slice(len(rows) // 2), source_dir / "second.parquet")
        warehouse = Warehouse(spark, str(tmp_path / "warehouse"), seed)
        job(warehouse, stream_table(spark, str(tmp_path), table, files_per_batch=1))
        return warehouse

    return run


def test_each_push_gets_one_receipt_and_is_routed_exactly_once(interrupted, db):
    warehouse = interrupted(
        "push_requests",
        lambda *args: ingestion.stream_push_intake(*args, SAMPLE_SECRET),
    )
    receipts = fetch_rows(db, load_sql("push_intake_stream"))
    assert_same_rows(warehouse.read("push_receipts"), receipts)
    for table, outcomes in {
        "raw_archive": ["accepted"],
        "dead_letters": ["malformed", "missing_key"],
    }.items():
        expected = sorted(
            receipt["request_id"]
            for receipt in receipts
            if receipt["outcome"] in outcomes
        )
        assert (
            expected
            and collect_sorted_rows(warehouse.read(table), "source_id") == expected
        )


def test_pushes_are_applied_in_received_order(interrupted, db):
    warehouse = interrupted(
        "push_requests", lambda *args: ingestion.stream_push_load(*args, SAMPLE_SECRET)
    )
    expected = fetch_rows(
        db, f"SELECT * EXCLUDE (writes) FROM ({load_sql('push_load_stream')})"
    )
    upserted_df = get_matching_rows(
        read_submissions(warehouse), warehouse.read("record_writes"), SUBMISSION_KEY
    )
    assert_same_rows(with_answer_list(upserted_df), expected)
    cursors = dict(
        collect_sorted_rows(
            warehouse.read("sync_state"), "form_id", "last_successful_sync"
        )
    )
    latest_received_at = db.execute(
        f"SELECT form_id, max(received_at) FROM ({load_sql('push_records')}) GROUP BY ALL"
    ).fetchall()
    assert latest_received_at and dict(latest_received_at).items() <= cursors.items()


def test_landed_files_are_not_loaded_twice(interrupted, db):
    warehouse = interrupted(
        "landed_files",
        lambda *args: ingestion.stream_uploads(*args, DELIMITED_EXTENSIONS),
    )
    assert_same_rows(warehouse.read("upload_files"), by_hand.file_drop_stream(db))
    expected_row_ids = sorted(
        (row["table_name"], row["file_row_id"]) for row in by_hand.upload_table_rows(db)
    )
    assert (
        collect_sorted_rows(warehouse.read("upload_rows"), "table_name", "file_row_id")
        == expected_row_ids
    )
    assert warehouse.read("audit_log").count() == warehouse.read("upload_files").count()


def test_corrections_update_daily_counts(interrupted, db):
    warehouse = interrupted("pull_batches", monitors.stream_daily_status)
    assert_same_rows(
        warehouse.read("daily_status"), fetch_rows(db, load_sql("daily_status_stream"))
    )


def test_duplicate_phones_are_detected_across_micro_batches(interrupted, db):
    warehouse = interrupted("submissions", monitors.stream_phone_alerts)
    assert_same_rows(
        warehouse.read("phone_alerts"),
        fetch_rows(db, load_sql("duplicate_phone_stream")),
    )


def test_micro_batch_is_retried_on_commit_conflict(spark, seed, tmp_path):
    warehouse, other_writer = (Warehouse(spark, str(tmp_path), seed) for _ in range(2))

    def append_sizes(batch_df) -> None:
        if not other_writer.has("rival"):
            other_writer.commit(Changes(replace={"rival": spark.range(1)}))
        warehouse.commit(Changes(append={"sizes": batch_df}))

    run_stream(
        warehouse, "sizes", stream_table(spark, seed, "size_history"), append_sizes
    )
    assert (
        warehouse.has("rival")
        and warehouse.read("sizes").count() == warehouse.read("size_history").count()
    )


def test_quality_checks_run_on_restart_after_post_load_crash(spark, tmp_path: Path):
    unchanged_row = {
        "form_id": "quiet",
        "submission_uuid": "c",
        "review_status": "rejected",
    }
    seed = write_tables(
        tmp_path / "seed",
        registered_forms=[form("f"), form("quiet")],
        submissions=[unchanged_row],
    )
    pull_batch = make_batch(
        1,
        0,
        [
            {"KEY": "a", "review_status": "approved"},
            {"KEY": "b", "review_status": "approved"},
        ],
    )
    write_table(tmp_path / "pull_batches.parquet", "pull_batches", [pull_batch])
    push_request = make_request(1, 5, {"KEY": "a", "review_status": "rejected"})
    write_table(tmp_path / "push_requests.parquet", "push_requests", [push_request])

    def run(warehouse: Warehouse) -> Warehouse:
        feeds = (
            stream_table(spark, str(tmp_path), table)
            for table in ("pull_batches", "push_requests")
        )
        ingestion.stream_quality_control(
            warehouse, *feeds, SAMPLE_SECRET, clock=lambda: NOW
        )
        return warehouse

    with pytest.raises(StreamingQueryException, match="stopped"):
        run(CrashAfterCommitWarehouse(spark, str(tmp_path / "warehouse"), seed))
    warehouse = run(Warehouse(spark, str(tmp_path / "warehouse")))
    assert collect_sorted_rows(
        warehouse.read("qc_flags"), "submission_uuid", "flag_type"
    ) == [("a", "console_rejected")]
    overview = collect_sorted_rows(
        warehouse.read("executive_overview"),
        "form_id",
        "total_submissions",
        "total_qc_flags",
    )
    assert overview == [("f", 2, 1), ("quiet", 1, 0)]
