"""Tests that payload parsing uses bounded Python worker memory regardless of partition size. The batches are synthetic."""

from __future__ import annotations

import weakref

import pytest

from fieldtally.ingest import feeds
from fieldtally.ingest.drift import schema_fingerprints
from fieldtally.plans.load import (
    load_deliveries,
    get_new_pull_deliveries,
    replay_dead_letters,
    sync_status,
)
from fieldtally.sources import payloads
from fieldtally.sources.warehouse import Warehouse
from tests.support import NOW, make_batch, form, collect_sorted_rows, write_tables

MAX_BUFFERED_BYTES = 2_000_000
DOWNLOADS_PER_CORE = 40


@pytest.fixture
def watched_parser(monkeypatch):
    """Patch the parser to fail the task when the total payload size of in-memory documents exceeds `MAX_BUFFERED_BYTES`."""
    original_parse = payloads.parse_document
    buffered_sizes = []

    class Document(dict):
        """Dict subclass that supports weak references, unlike a plain dict, so deallocation can be tracked."""

    def parse_with_memory_limit(payload):
        document = Document(original_parse(payload))
        size = len(payload or b"")
        buffered_sizes.append(size)
        weakref.finalize(document, buffered_sizes.remove, size)
        if sum(buffered_sizes) > MAX_BUFFERED_BYTES:
            raise MemoryError(f"{len(buffered_sizes)} parsed payloads are held at once")
        return document

    monkeypatch.setattr(payloads, "parse_document", parse_with_memory_limit)


@pytest.fixture
def ids(spark) -> range:
    return range(DOWNLOADS_PER_CORE * spark.sparkContext.defaultParallelism)


@pytest.fixture
def warehouse(spark, tmp_path, ids) -> Warehouse:
    """Return a warehouse seeded with single-record batches, each padded with whitespace to 100 kB."""
    record_template = '{{"KEY": "k{}", "review_status": "{}", "q{}": 1}}'
    bodies = (
        record_template.format(
            batch_id, ("approved", "pending")[batch_id % 2], batch_id % 3
        )
        for batch_id in ids
    )
    batches = [
        make_batch(batch_id, batch_id, f"[{body:100000}]")
        for batch_id, body in enumerate(bodies)
    ]
    seed_dir = write_tables(
        tmp_path / "seed", pull_batches=batches, registered_forms=[form("f")]
    )
    return Warehouse(spark, str(tmp_path / "warehouse"), seed_dir)


@pytest.mark.parametrize(
    "portions",
    [
        [],
        [[None, b""]],
        [[b"ab", None, b"cd"], [b"e"]],
        [[b"abcde"], [b"f"], [b"ghijk"], [None, b"l"]],
    ],
)
def test_chunk_by_size_keeps_payloads_intact_and_in_order(portions):
    assert (
        list(
            payloads.chunk_by_size(
                (payload for chunk in portions for payload in chunk), 4
            )
        )
        == portions
    )


def test_backlog_is_dead_lettered_and_replayed_in_bounded_memory(
    watched_parser, warehouse, ids
):
    count_columns = "total_submissions", "pending_letters", "replayed_letters"
    load_deliveries(
        warehouse,
        feeds.mark_deliveries_failed(
            get_new_pull_deliveries(warehouse, warehouse.read("pull_batches")),
            {"f": "down"},
        ),
    )
    assert collect_sorted_rows(sync_status(warehouse), *count_columns) == [
        (0, len(ids), 0)
    ]
    assert replay_dead_letters(warehouse, NOW) == {}
    assert collect_sorted_rows(sync_status(warehouse), *count_columns) == [
        (len(ids), 0, len(ids))
    ]


def test_incremental_records_are_filtered_in_bounded_memory(
    watched_parser, warehouse, ids
):
    deliveries = feeds.parse_pull_deliveries(warehouse.read("pull_batches"))
    incremental_df = feeds.incremental_slice(
        deliveries, warehouse.read("sync_state"), statuses=["approved"]
    )
    assert sorted(
        collect_sorted_rows(incremental_df, "source_id", "submission_uuid")
    ) == [(batch_id, f"k{batch_id}") for batch_id in ids[::2]]


def test_schemas_are_fingerprinted_in_bounded_memory(watched_parser, warehouse, ids):
    fingerprints = schema_fingerprints(
        feeds.parse_pull_deliveries(warehouse.read("pull_batches"))
    )
    expected = [
        (batch_id, ["KEY", f"q{batch_id % 3}", "review_status"]) for batch_id in ids
    ]
    assert (
        sorted(collect_sorted_rows(fingerprints, "source_id", "column_manifest"))
        == expected
    )
