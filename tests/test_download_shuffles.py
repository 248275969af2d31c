"""Tests that batches without repeat items are filtered out before the shuffle that builds the child tables.

The malformed payloads are synthetic test data.
"""

from __future__ import annotations

from fieldtally.ingest.feeds import parse_pull_deliveries
from fieldtally.ingest.repeats import (
    item_listing,
    prefilter_repeat_deliveries,
    repeat_items,
)
from fieldtally.queries.feeds import repeat_group_tables
from tests.support import make_batch, create_df, collect_sorted_rows, write_tables


def count_shuffle_records(spark, job_group: str) -> int:
    """Return the number of shuffle records written by a job group, according to Spark's stage metrics."""
    sc = spark.sparkContext
    sc._jsc.sc().listenerBus().waitUntilEmpty(120_000)
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return sum(
        status_store.lastStageAttempt(stage_id).shuffleWriteRecords()
        for stage_id in stage_ids
    )


def test_batches_without_repeat_groups_are_filtered_before_shuffle(spark, tmp_path):
    flat_batches = [
        make_batch(batch_id, 0, [{"KEY": "a", "kids": []}])
        for batch_id in range(1, 100)
    ]
    input_dir = write_tables(
        tmp_path,
        pull_batches=[
            *flat_batches,
            make_batch(100, 1, [{"KEY": "a", "kids": [{"name": "Al"}]}]),
        ],
    )
    session = spark.newSession()
    session.sparkContext.setJobGroup(input_dir, "child tables")
    try:
        assert collect_sorted_rows(repeat_group_tables(session, input_dir)) == [
            ("f", "kids", "a", 0, 100, ["name=Al"])
        ]
    finally:
        session.sparkContext._jsc.clearJobGroup()
    assert 0 < count_shuffle_records(spark, input_dir) < 10


def test_prefilter_preserves_repeat_items_regardless_of_json_formatting(spark):
    bodies = [
        '[{"KEY":"tight","kids":[{}]}]',
        '[ {"KEY": "loose", "kids" \r\n:\t\n [\r\n\t {"n": null} ] } ]',
        '[{"KEY": "mixed", "pets": [ ], "kids": [null, "]", [], {"n": 1}]}]',
        '[{"KEY": "escaped", "kids\\u003a": [{"n": "é"}]}, {"KEY": null, "kids": [{}]}]',
        '[{"KEY": "text", "kids": ": [{}]"}]',
        '[{"KEY": "cut off", "kids": [{}',
        "[]",
        "",
        None,
    ]
    batches = [make_batch(batch_id, 0, body) for batch_id, body in enumerate(bodies)]
    deliveries = parse_pull_deliveries(
        create_df(
            spark,
            "pull_batches",
            [*batches, *batches, make_batch(9, -1, bodies[0], "f", None)],
        )
    )
    items = item_listing(repeat_items(prefilter_repeat_deliveries(deliveries)))
    assert collect_sorted_rows(items) == collect_sorted_rows(
        item_listing(repeat_items(deliveries))
    )
    assert collect_sorted_rows(items, "parent_uuid", "repeat_index") == [
        ("escaped", 0),
        ("loose", 0),
        ("mixed", 3),
        ("tight", 0),
    ]
