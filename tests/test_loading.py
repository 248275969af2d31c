"""Tests for the output, idempotency and failure recovery of loads and imports.

The malformed payloads and the credentials are synthetic test data.
"""

from __future__ import annotations

import json
from collections import Counter
from decimal import Decimal
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from fieldtally.analysis.extract import analyst_extract
from fieldtally.analysis.tabulations import answers_long
from fieldtally.ingest import feeds
from fieldtally.ingest.drift import (
    latest_versions,
    schema_fingerprints,
    schema_mismatches,
)
from fieldtally.ingest.form_tables import with_answer_list
from fieldtally.ingest.repeats import build_child_table
from fieldtally.ingest.uploads import upload_table
from fieldtally.plans import imports, load
from fieldtally.plans.load import replay_dead_letters, sync_pulls, sync_status
from fieldtally.plans.maintenance import compact, prepare_for_scans
from fieldtally.quality.audits import check_column_completeness
from fieldtally.queries.snapshot import SAMPLE_SECRET
from fieldtally.reports.harmonize import build_form_table
from fieldtally.settings import FieldNames
from fieldtally.sources.submissions import read_submissions
from fieldtally.sources.warehouse import Warehouse
from tests.support import (
    minutes_from_now,
    make_batch,
    form,
    create_df,
    make_request,
    collect_sorted_rows,
    make_xlsx,
    write_tables,
)

STORED_SUBMISSIONS = [
    {
        "form_id": "f",
        "submission_uuid": "a",
        "review_status": "approved",
        "Age": "30",
        "ward": "north",
    },
    {
        "form_id": "f",
        "submission_uuid": "untouched",
        "review_status": "rejected",
        "Age": "50",
    },
]
FIRST_RUN_BATCHES = [
    make_batch(
        1,
        10,
        [
            {
                "KEY": "a",
                "age": 31,
                "review_status": "rejected",
                "kids": [{"name": "Al"}, 5],
            },
            "stray",
        ],
    ),
    make_batch(
        2, 30, [{"KEY": "a", "age": None}, {"KEY": "b", "age": "007", "q1.x": "new"}]
    ),
    make_batch(3, 40, '[{"KEY": "cut off'),
    make_batch(4, 40, [{"KEY": "c"}], form_id="../g"),
]
LATE_BATCHES = [
    make_batch(
        5,
        20,
        [
            {
                "KEY": "a",
                "age": 99,
                "roof": "tin",
                "kids": [{"name": "edited"}, {"name": "Bo", "age": 3}],
            }
        ],
    )
]


def collect_answers(warehouse: Warehouse) -> list[tuple]:
    return collect_sorted_rows(
        with_answer_list(read_submissions(warehouse)),
        "submission_uuid",
        "review_status",
        "answers",
    )


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory) -> Warehouse:
    """Return a warehouse after two loads: first form `f` only, then all forms including a late-arriving batch."""
    base_dir = tmp_path_factory.mktemp("loaded")
    seed_dir = write_tables(
        base_dir / "seed", submissions=STORED_SUBMISSIONS, registered_forms=[form("f")]
    )
    warehouse = Warehouse(spark, str(base_dir / "warehouse"), seed_dir)
    sync_pulls(
        warehouse, create_df(spark, "pull_batches", FIRST_RUN_BATCHES), forms=["f"]
    )
    assert collect_sorted_rows(warehouse.read("deliveries"), "source_id") == [1, 2, 3]
    sync_pulls(
        warehouse, create_df(spark, "pull_batches", FIRST_RUN_BATCHES + LATE_BATCHES)
    )
    return warehouse


def test_batches_with_colliding_ids_are_each_loaded_and_archived_once(spark, tmp_path):
    batches = [
        make_batch(1, 10, [{"KEY": "a"}]),
        make_batch(1, 20, [{"KEY": "b"}]),
        make_batch(1, 10, [{"KEY": "c"}], form_id="g"),
    ]
    warehouse = Warehouse(spark, str(tmp_path))
    for count in (1, 3):
        sync_pulls(warehouse, create_df(spark, "pull_batches", batches[:count]))
    assert collect_sorted_rows(read_submissions(warehouse), "submission_uuid") == [
        "a",
        "b",
        "c",
    ]
    assert (
        warehouse.read("raw_archive").count()
        == warehouse.read("deliveries").count()
        == 3
    )


def test_late_batch_is_merged_in_timestamp_order(loaded):
    assert collect_answers(loaded) == [
        ("a", "unknown", ["roof=tin", "ward=north"]),
        ("b", "unknown", ["Age=007", "q1.x=new"]),
        ("c", "unknown", []),
        ("untouched", "rejected", ["Age=50"]),
    ]


def test_questions_without_dedicated_columns_are_unpivoted_audited_and_extracted(
    loaded,
):
    submissions_df = read_submissions(loaded)
    roof_answers = collect_sorted_rows(
        answers_long(submissions_df).filter("field_name = 'roof'"),
        "submission_uuid",
        "value",
    )
    assert roof_answers == [("a", "tin"), ("b", None), ("untouched", None)]
    assert ("roof", 3, 1) in collect_sorted_rows(
        check_column_completeness(submissions_df),
        "column_name",
        "row_count",
        "filled_count",
    )
    extract = analyst_extract(submissions_df, FieldNames(phone=("Q1.X",))).filter(
        "submission_uuid IN ('a', 'b')"
    )
    assert collect_sorted_rows(extract, "other_answers") == [[], [("roof", "tin")]]


def test_failed_or_late_run_does_not_move_cursor(loaded):
    assert collect_sorted_rows(loaded.read("sync_state")) == [
        ("../g", minutes_from_now(40), "success", minutes_from_now(40)),
        ("f", minutes_from_now(30), "failed", minutes_from_now(40)),
    ]


def test_child_tables_keep_first_write_and_add_new_columns(loaded):
    child_df = build_child_table(loaded.read("repeat_items"), "f", "kids")
    assert child_df.columns == ["_parent_uuid", "_repeat_index", "age", "name"]
    assert collect_sorted_rows(child_df) == [("a", 0, None, "Al"), ("a", 1, "3", "Bo")]


def test_latest_schema_includes_columns_from_late_batch(loaded):
    latest_manifests = dict(
        collect_sorted_rows(
            latest_versions(loaded.read("form_versions")), "form_id", "column_manifest"
        )
    )
    assert latest_manifests["f"] == [
        "KEY",
        "age",
        "kids",
        "q1.x",
        "review_status",
        "roof",
    ]
    audit_rows = collect_sorted_rows(loaded.read("audit_log"), "source_id", "detail")
    added_columns = {
        batch_id: json.loads(detail)["added_columns"] for batch_id, detail in audit_rows
    }
    assert len(audit_rows) == 2 and added_columns == {2: ["q1.x"], 5: ["roof"]}


def test_payloads_are_archived_or_quarantined_unchanged(loaded):
    bodies = {row[0]: row[-1].encode() for row in FIRST_RUN_BATCHES + LATE_BATCHES}
    dead_letters = collect_sorted_rows(
        loaded.read("dead_letters"), "reason", "status", "payload"
    )
    assert dead_letters == [("malformed", "pending", bodies.pop(3))]
    assert (
        dict(collect_sorted_rows(loaded.read("raw_archive"), "source_id", "payload"))
        == bodies
    )
    partitions = {
        path.parts[-4:-1]
        for path in Path(loaded.root / "tables/raw_archive").rglob("*.parquet")
    }
    assert partitions == {
        ("client_folder=acme", "form_folder=f", "month=2026-04"),
        ("client_folder=unregistered", "form_folder=___g", "month=2026-04"),
    }


def test_reloading_same_batches_writes_nothing(spark, loaded):
    part_counts = loaded.part_counts()
    sync_pulls(
        loaded, create_df(spark, "pull_batches", FIRST_RUN_BATCHES + LATE_BATCHES)
    )
    assert loaded.part_counts() == part_counts


def test_compaction_preserves_rows(loaded):
    rows_before = collect_answers(loaded), collect_sorted_rows(
        loaded.read("raw_archive")
    )
    assert "submissions" in compact(loaded, max_parts=1)
    assert (
        collect_answers(loaded),
        collect_sorted_rows(loaded.read("raw_archive")),
    ) == rows_before
    assert (
        set(loaded.part_counts().values()) == {1} and compact(loaded, max_parts=1) == []
    )


def count_stored_rows(warehouse: Warehouse) -> int:
    return sum(
        pq.read_metadata(file).num_rows
        for file in Path(warehouse.root.path).rglob("*.parquet")
    )


def test_rows_written_do_not_grow_across_equal_sized_loads(spark, tmp_path):
    warehouse = Warehouse(
        spark,
        str(tmp_path / "warehouse"),
        write_tables(tmp_path / "seed", submissions=STORED_SUBMISSIONS),
    )
    row_counts = [0]
    for batch_id in range(10):
        body = [{"KEY": "a", "age": batch_id}, {"KEY": f"new {batch_id}"}]
        sync_pulls(
            warehouse,
            create_df(spark, "pull_batches", [make_batch(batch_id, batch_id, body)]),
        )
        row_counts.append(count_stored_rows(warehouse))
    assert row_counts[10] - row_counts[9] <= row_counts[1]
    assert (
        collect_answers(warehouse)[0] == ("a", "unknown", ["Age=9", "ward=north"])
        and len(collect_answers(warehouse)) == 12
    )


def test_only_forms_with_high_superseded_ratio_are_rewritten(strained_spark, tmp_path):
    warehouse = Warehouse(strained_spark, str(tmp_path))

    def load_batches(run_number: int, **keys_by_form: str) -> None:
        bodies = {
            form_id: [{"KEY": key, "n": run_number} for key in keys]
            for form_id, keys in keys_by_form.items()
        }
        batches = [
            make_batch(10 * run_number + index, run_number, bodies[form_id], form_id)
            for index, form_id in enumerate(keys_by_form)
        ]
        sync_pulls(warehouse, create_df(strained_spark, "pull_batches", batches))

    def get_file_paths(*form_ids: str) -> list[str]:
        paths_df = warehouse.scan(
            "submissions", lambda df: df.select("form_id", "_metadata.file_path")
        )
        return collect_sorted_rows(
            paths_df.filter(paths_df.form_id.isin(*form_ids)), "file_path"
        )

    load_batches(1, quiet="ab", little="abcdefghij", much="ab")
    unchanged_form_files = get_file_paths("quiet")
    load_batches(2, little="a", much="a")
    answers_before = collect_answers(warehouse)
    uncompacted_files = get_file_paths("little")
    prepare_for_scans(warehouse)
    assert (
        collect_answers(warehouse),
        get_file_paths("quiet"),
        get_file_paths("little"),
    ) == (answers_before, unchanged_form_files, uncompacted_files)
    assert len(get_file_paths("much")) == 2 and collect_sorted_rows(
        warehouse.read("superseded"), "form_id"
    ) == ["little"]


def test_load_error_is_isolated_to_one_form_and_can_be_replayed(
    spark, strained_spark, tmp_path
):
    # This session raises an error on a record whose field names differ only in case.
    warehouse = Warehouse(strained_spark, str(tmp_path))
    batches = [
        make_batch(1, 1, [{"KEY": "a", "Age": 1, "age": 2}]),
        make_batch(2, 0, "["),
        make_batch(3, 2, [{"KEY": "b"}], "g"),
    ]
    assert list(
        sync_pulls(warehouse, create_df(strained_spark, "pull_batches", batches))
    ) == ["f"]
    assert collect_sorted_rows(sync_status(warehouse)) == [
        ("f", 0, 2, 0, "failed", None),
        ("g", 1, 0, 0, "success", minutes_from_now(2)),
    ]
    assert (
        "DUPLICATED_MAP_KEY"
        in replay_dead_letters(warehouse, minutes_from_now(10))["f"]
    )

    warehouse = Warehouse(spark, str(tmp_path))
    for minute in (20, 30):
        assert replay_dead_letters(warehouse, minutes_from_now(minute)) == {}
    assert collect_answers(warehouse) == [
        ("a", "unknown", ["age=2"]),
        ("b", "unknown", []),
    ]
    assert collect_sorted_rows(sync_status(warehouse))[0] == (
        "f",
        1,
        1,
        1,
        "success",
        minutes_from_now(1),
    )
    dead_letters = collect_sorted_rows(
        warehouse.read("dead_letters"), "reason", "status", "retry_count", "retried_at"
    )
    assert dead_letters == [
        ("load_error", "replayed", 2, minutes_from_now(20)),
        ("malformed", "pending", 0, None),
    ]


class FailingWarehouse(Warehouse):
    """Warehouse that records all write attempts and fails any containing the form ID that `down` maps to that table."""

    def __init__(self, spark, base_dir: Path, **failing_form_by_table: str):
        super().__init__(
            spark,
            str(base_dir / "warehouse"),
            write_tables(base_dir / "seed", submissions=STORED_SUBMISSIONS),
        )
        self.down, self.writes = failing_form_by_table, []

    def write(self, name, df, *args):
        self.writes.append(name)
        if name in self.down and self.down[name] in collect_sorted_rows(df, "form_id"):
            raise OSError(f"{name} is down")
        return super().write(name, df, *args)


def test_failing_forms_are_isolated_without_rerunning_merge_or_other_steps(
    spark, tmp_path
):
    warehouse = FailingWarehouse(spark, tmp_path, submissions="f")
    body = [
        {"KEY": "a", "age": 1},
        {"KEY": None},
        None,
        {"KEY": "a", "age": None, "roof": ""},
    ]
    batches = [
        make_batch(batch_id, 1, body, form_id)
        for batch_id, form_id in enumerate(["f", "../g", "___g"])
    ]
    batches += [make_batch(3, 0, None), make_batch(4, 0, [], "h")]
    with patch.object(load, "apply_writes", wraps=load.apply_writes) as merge_spy:
        assert sync_pulls(warehouse, create_df(spark, "pull_batches", batches)) == {
            "f": "submissions is down"
        }
    write_counts = Counter(warehouse.writes)
    assert (
        merge_spy.call_count,
        write_counts["record_writes"],
        write_counts["raw_archive"],
        write_counts["repeat_items"],
    ) == (1, 2, 1, 1)
    assert collect_sorted_rows(sync_status(warehouse)) == [
        ("../g", 1, 0, 0, "success", minutes_from_now(1)),
        ("___g", 1, 0, 0, "success", minutes_from_now(1)),
        ("f", 2, 2, 0, "failed", None),
        ("h", 0, 0, 0, "success_no_data", None),
    ]
    assert set(collect_sorted_rows(warehouse.read("record_writes"), "form_id")) == {
        "../g",
        "___g",
    }
    assert collect_answers(warehouse)[0] == ("a", "approved", ["Age=30", "ward=north"])

    warehouse.down = {}
    assert replay_dead_letters(warehouse, minutes_from_now(10)) == {}
    assert collect_answers(warehouse) == [
        *[("a", "unknown", ["roof="])] * 2,
        ("a", "unknown", ["roof=", "ward=north"]),
        ("untouched", "rejected", ["Age=50"]),
    ]


def test_submissions_are_unchanged_when_forms_fail_in_different_steps(spark, tmp_path):
    warehouse = FailingWarehouse(spark, tmp_path, superseded="f", raw_archive="g")
    answers_before = collect_answers(warehouse)
    batches = create_df(
        spark,
        "pull_batches",
        [make_batch(1, 1, [{"KEY": "a"}]), make_batch(2, 1, [{"KEY": "b"}], "g")],
    )
    assert sync_pulls(warehouse, batches) == {
        "f": "superseded is down",
        "g": "raw_archive is down",
    }
    assert collect_answers(warehouse) == answers_before
    assert collect_sorted_rows(warehouse.read("dead_letters"), "form_id", "reason") == [
        ("f", "load_error"),
        ("g", "load_error"),
    ]


@pytest.mark.parametrize(
    ("expected", "failures"),
    [
        (
            "equal",
            [
                ("record_count", "g", None, 0, 1),
                ("status_count", "g", "approved", 0, 1),
            ],
        ),
        ("pull_ahead", [("pull_ahead", "f", None, 1, 1)]),
    ],
)
def test_feed_reconciliation_checks_only_the_expected_relation(
    spark, expected, failures
):
    body = [{"KEY": "a", "review_status": "approved"}]
    pull_deliveries = feeds.parse_pull_deliveries(
        create_df(
            spark, "pull_batches", [make_batch(1, 0, body), make_batch(2, 0, body, "g")]
        )
    )
    registry = create_df(spark, "registered_forms", [form("f")])
    push_deliveries = feeds.parse_push_deliveries(
        create_df(spark, "push_requests", [make_request(1, 0, body)]),
        registry,
        SAMPLE_SECRET,
    )
    assert (
        collect_sorted_rows(
            feeds.reconcile_feeds(pull_deliveries, push_deliveries, expected)
        )
        == failures
    )


@pytest.mark.parametrize(
    ("overlap", "statuses", "expected"),
    [
        (10, "Approved, x", ["edge"]),
        (10, "*", ["edge", "undated"]),
        (11, ["all"], ["edge", "old", "undated"]),
        (0, "", ["undated"]),
    ],
)
def test_incremental_filter_applies_overlap_window_and_statuses(
    spark, overlap, statuses, expected
):
    body = [
        {
            "KEY": "edge",
            "SubmissionDate": "Mar 31, 2026 11:50:00 PM",
            "review_status": " APPROVED",
        },
        {
            "KEY": "old",
            "SubmissionDate": "?",
            "submission_date": "2026-03-31 23:49:59",
            "review_status": "approved",
        },
        {"KEY": "undated"},
    ]
    deliveries = feeds.parse_pull_deliveries(
        create_df(spark, "pull_batches", [make_batch(1, 0, body)])
    )
    cursors = create_df(
        spark,
        "sync_state",
        [("f", minutes_from_now(0), "success", minutes_from_now(0))],
    )
    incremental_df = feeds.incremental_slice(deliveries, cursors, overlap, statuses)
    assert collect_sorted_rows(incremental_df, "submission_uuid") == expected


def test_strict_schema_check_flags_missing_and_extra_fields(spark):
    bodies = [
        [{"age": 1, "KEY": "a"}],
        [{"KEY": "a"}],
        [{"KEY": "a", "age": 1}, {"state": None}],
    ]
    batches = create_df(
        spark,
        "pull_batches",
        [make_batch(batch_id, 0, body) for batch_id, body in enumerate(bodies)],
    )
    versions = create_df(
        spark,
        "form_versions",
        [("f", "d98f26d81dadf772", ["KEY", "age"], minutes_from_now(0))],
    )
    mismatches = schema_mismatches(
        schema_fingerprints(feeds.parse_pull_deliveries(batches)), versions
    )
    assert collect_sorted_rows(mismatches, "source_id", "column_manifest") == [
        (1, ["KEY"]),
        (2, ["KEY", "age", "state"]),
    ]


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    seed_dir = write_tables(
        tmp_path / "seed",
        registered_forms=[form("f", coded_states=True, max_lag_minutes=600)],
    )
    return Warehouse(spark, str(tmp_path / "warehouse"), seed_dir)


def create_landed_files_df(
    spark, folder: str, contents: dict[int, bytes], file_name: str = "file.csv"
):
    return create_df(
        spark,
        "landed_files",
        [
            (file_id, folder, file_name, minutes_from_now(file_id), content)
            for file_id, content in contents.items()
        ],
    )


def test_quota_file_with_invalid_row_is_rejected_with_row_number(spark, warehouse):
    header = b"form_id,state_name,quota_target\n"
    rows = {1: b"f,A,1", 2: b"f,A,2", 3: b"f,A,3\ng,A,3\nf,,3", 4: b'"', 5: b"f,A,-1"}
    contents = {file_id: header + text for file_id, text in rows.items()}
    for _ in range(2):
        rejected_df = imports.import_quotas(
            warehouse, create_landed_files_df(spark, "quotas", contents)
        )
        quotas = collect_sorted_rows(warehouse.read("state_quotas"))
        assert quotas == [
            (
                "f",
                "client_acme",
                "A",
                "default",
                2,
                True,
                None,
                minutes_from_now(1),
                minutes_from_now(2),
            )
        ]
    expected_rejections = [
        (3, 2, "missing_client_schema"),
        (4, None, "unreadable"),
        (5, 1, "bad_quota_target"),
    ]
    for df in (rejected_df, warehouse.read("rejected_files")):
        assert (
            collect_sorted_rows(df, "file_id", "row_no", "reason")
            == expected_rejections
        )


def test_registry_sync_updates_freshness_rules_and_new_form_table_is_empty(
    spark, warehouse
):
    content = b'{"f": {"active": false}, "New Form": "Acme & Co."}'
    imports.sync_registry(
        warehouse, create_landed_files_df(spark, "registry", {1: content})
    )
    registry = warehouse.read("registered_forms")
    forms = collect_sorted_rows(
        registry, "form_id", "table_name", "client", "coded_states", "registered_at"
    )
    assert forms == [
        ("New Form", "new_form", "acme_co", False, minutes_from_now(1)),
        ("f", "f", "client_f", True, minutes_from_now(0)),
    ]
    assert collect_sorted_rows(warehouse.read("freshness_rules")) == [
        ("New Form", 1440, 1800)
    ]
    assert build_form_table(read_submissions(warehouse), "New Form").isEmpty()


def test_load_frames_rejects_files_with_duplicate_keys(spark, warehouse):
    header = b"a,b,c,d,e,f,g\n"
    row_template = b"%s,f,client_acme,1.0000005,2,,200\n"
    contents = {
        1: header + row_template % b"r1",
        2: header + row_template % b"r2" + row_template % b"r1",
        3: header + row_template % b"r2",
    }
    imports.load_frames(
        warehouse, create_landed_files_df(spark, "frames", {1: contents[1]})
    )
    results = imports.load_frames(
        warehouse, create_landed_files_df(spark, "frames", contents)
    )
    assert collect_sorted_rows(results) == [(2, "duplicate_key", 0), (3, "loaded", 1)]
    locations = collect_sorted_rows(
        warehouse.read("respondent_locations"),
        "respondent_id",
        "expected_lat",
        "created_at",
    )
    assert locations == [
        ("r1", Decimal("1.000001"), minutes_from_now(1)),
        ("r2", Decimal("1.000001"), minutes_from_now(3)),
    ]


def test_upload_tables_continue_row_ids_and_merge_schemas_across_files(
    spark, warehouse
):
    imports.load_uploads(
        warehouse,
        create_landed_files_df(
            spark, "uploads", {1: b"a,b,b\n1,,3", 2: b"narrow\n1"}, "Call Log.csv"
        ),
    )
    imports.load_uploads(
        warehouse,
        create_landed_files_df(
            spark, "uploads", {3: make_xlsx([["a", "c"], [4, "x"]])}, "CALL LOG.xlsx"
        ),
    )
    call_log_df = upload_table(warehouse.read("upload_rows"), "call_log")
    assert call_log_df.columns == ["_file_row_id", "a", "b", "b.1", "c"]
    assert collect_sorted_rows(call_log_df) == [
        (1, "1", "", "3", None),
        (2, "4", None, None, "x"),
    ]
    assert collect_sorted_rows(
        warehouse.read("failed_uploads"), "error", "content"
    ) == [("too_few_columns", b"narrow\n1")]
    assert collect_sorted_rows(warehouse.read("raw_archive"), "source_id") == [1, 3]
    assert collect_sorted_rows(warehouse.read("audit_log"), "source_id") == [1, 2, 3]
