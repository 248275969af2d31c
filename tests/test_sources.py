"""Tests for file decoding, landing folder reads and warehouse commits. The malformed files are synthetic."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from functools import partial
from pathlib import Path
from threading import Barrier
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from fieldtally.ingest.feeds import RECORD_ORDER, parse_pull_deliveries, explode_records
from fieldtally.operators.merge import get_latest_rows
from fieldtally.session import get_shared_folder
from fieldtally.sources.decoders import decode
from fieldtally.sources.folders import Folder
from fieldtally.sources.landing import read_exports, read_files
from fieldtally.sources.warehouse import Changes, CommitConflict, Warehouse
from tests.support import create_df, collect_sorted_rows, make_xlsx, write_tables


def test_delimited_values_are_preserved_as_strings():
    content = b'\xef\xbb\xbfa,b\r\n007,NA\r\n\r\n"x\ny","say ""hi"""\n1'
    assert decode(content, "csv") == {
        "header": ["a", "b"],
        "rows": [["007", "NA"], ["x\ny", 'say "hi"'], ["1", ""]],
    }
    assert decode(b"a\tb\n1,2\t" + b"x" * 200_000, "tsv")["rows"] == [
        ["1,2", "x" * 200_000]
    ]
    assert decode(b"", "csv") == {"header": [], "rows": []}


@pytest.mark.parametrize(
    ("content", "extension"),
    [
        (b'a,b\n1,"2\n', "csv"),
        (b"a,b\n1,2,3", "csv"),
        (b"a,b\n\xff,2", "csv"),
        (b"PK", "xlsx"),
    ],
)
def test_malformed_files_are_reported_as_unreadable(content, extension):
    assert decode(content, extension) == {"error": "unreadable"}


def test_all_workbook_cell_types_decode_to_strings():
    styles = (
        '<styleSheet><numFmts><numFmt numFmtId="164" formatCode="0 &quot;days&quot;"/></numFmts>'
        '<cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/></cellXfs></styleSheet>'
    )
    expected_by_cell = {
        12.0: "12",
        0.5: "0.5",
        None: "",
        ('t="b"', "<v>1</v>"): "True",
        ('t="str"', "<f>A1</f><v>result</v>"): "result",
        ('t="inlineStr"', "<is><r><t>a_x000D_</t></r><r><t>b</t></r></is>"): "a\rb",
        ('s="1"', "<v>46113.5</v>"): "2026-04-01 12:00:00",
        ('s="2"', "<v>3</v>"): "3",
    }
    decoded = decode(
        make_xlsx([list("abcdefgh"), list(expected_by_cell)], styles), "xlsx"
    )
    assert decoded == {
        "header": list("abcdefgh"),
        "rows": [list(expected_by_cell.values())],
    }


def test_workbook_cells_beyond_header_are_ignored():
    assert decode(make_xlsx([["a"], ["1", "stray"], [None, "stray"]]), "xlsx") == {
        "header": ["a"],
        "rows": [["1"]],
    }


@pytest.mark.parametrize("blank", [None, [], [None, ""]])
def test_blank_workbook_row_representations_decode_identically(blank):
    decoded = decode(make_xlsx([["a", "b"], [1, 2], blank, [3], blank]), "xlsx")
    assert decoded["rows"] == [["1", "2"], ["", ""], ["3", ""]]


def test_read_files_ignores_subfolders(spark, tmp_path):
    (tmp_path / "done").mkdir()
    (tmp_path / "done" / "old.csv").write_text("a")
    (tmp_path / "Back Checks.csv").write_text("b")
    files = read_files(spark, str(tmp_path), "uploads")
    assert collect_sorted_rows(files, "folder", "file_name", "content") == [
        ("uploads", "Back Checks.csv", b"b")
    ]


def test_read_exports_supports_json_and_jsonl_and_isolates_malformed_lines(
    spark, tmp_path
):
    folder = tmp_path / "a+b c"
    folder.mkdir()
    (folder / "monday.json").write_text('[{"KEY": "a"}, {"KEY": "b"}]')
    (folder / "tuesday.jsonl").write_text(
        '{"KEY": "c"}\r\n\n{"KEY": \n{"KEY": "d"}\n{"KEY": "d"}'
    )
    (folder / "notes.txt").write_text("ignored")
    deliveries = parse_pull_deliveries(read_exports(spark, str(tmp_path)))
    assert collect_sorted_rows(deliveries, "outcome") == ["accepted"] * 3 + [
        "malformed"
    ]
    assert collect_sorted_rows(
        explode_records(deliveries), "form_id", "submission_uuid"
    ) == [("a+b c", key) for key in "abcd"]


def test_deduplication_keeps_last_line_regardless_of_file_splits(spark, tmp_path):
    (tmp_path / "f").mkdir()
    lines = (
        f'{{"KEY": "{key}", "n": {number}}}\n'
        for number in (*range(40), 7)
        for key in "abc"
    )
    (tmp_path / "f" / "all.jsonl").write_text("".join(lines))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "300")
    batches = read_exports(session, str(tmp_path))
    assert collect_sorted_rows(batches) == collect_sorted_rows(
        read_exports(spark, str(tmp_path))
    )
    latest_df = get_latest_rows(
        explode_records(parse_pull_deliveries(batches)),
        ["submission_uuid"],
        RECORD_ORDER,
    )
    assert collect_sorted_rows(latest_df, "submission_uuid", "record.texts.n") == [
        (key, "7") for key in "abc"
    ]


def test_exactly_one_concurrent_writer_creates_file(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    barrier = Barrier(8)

    def try_create_file(name: str, writer_id: int) -> bool:
        barrier.wait()
        with suppress(FileExistsError):
            folder.create_text(name, str(writer_id))
            return True
        return False

    with ThreadPoolExecutor(8) as pool:
        for name in (f"commits/{number}" for number in range(25)):
            outcomes = list(pool.map(partial(try_create_file, name), range(8)))
            assert sum(outcomes) == 1 and folder.read_text(name) == str(
                outcomes.index(True)
            )


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    seed = write_tables(tmp_path / "seed", frame_files=[(1, "loaded", 1)])
    return Warehouse(spark, str(tmp_path / "warehouse"), seed)


def create_frame_files_df(spark, *file_ids: int):
    return create_df(
        spark, "frame_files", [(file_id, "loaded", 1) for file_id in file_ids]
    )


def test_appends_extend_seed_and_persist_after_reopening(spark, warehouse):
    warehouse.commit(
        warehouse.additions(frame_files=create_frame_files_df(spark, 1, 2))
    )
    warehouse.commit(
        warehouse.additions(frame_files=create_frame_files_df(spark, 2, 3))
    )
    assert collect_sorted_rows(
        Warehouse(spark, warehouse.root.path).read("frame_files"), "file_id"
    ) == [1, 2, 3]


def test_existing_readers_keep_snapshot_after_table_is_replaced(spark, warehouse):
    warehouse.commit(Changes(replace={"frame_files": create_frame_files_df(spark, 2)}))
    snapshot_df = warehouse.read("frame_files")
    warehouse.commit(Changes(replace={"frame_files": create_frame_files_df(spark, 3)}))
    assert (
        collect_sorted_rows(snapshot_df, "file_id"),
        collect_sorted_rows(warehouse.read("frame_files"), "file_id"),
    ) == ([2], [3])
    (unused_folder,) = warehouse.unused_folders()
    assert collect_sorted_rows(spark.read.parquet(unused_folder), "file_id") == [2]


def test_partial_overwrite_keeps_other_forms_and_marks_fully_replaced_folders_unused(
    spark, warehouse
):
    for form_ids, value in (("fgh", 1), ("fg", 2), ("f", 3), ("g", 4)):
        df = create_df(
            spark, "form_id string, n int", [(form_id, value) for form_id in form_ids]
        )
        warehouse.commit(
            Changes(
                replace={"report": df}, forms=None if value == 1 else list(form_ids)
            )
        )
    assert collect_sorted_rows(
        Warehouse(spark, warehouse.root.path).read("report")
    ) == [("f", 3), ("g", 4), ("h", 1)]
    assert [
        collect_sorted_rows(spark.read.parquet(folder), "n")
        for folder in warehouse.unused_folders()
    ] == [[2, 2]]


def test_compaction_skips_large_folders(spark, warehouse):
    for row_count in (1, 200_000, 1, 1):
        warehouse.commit(
            Changes(append={"numbers": spark.range(row_count).coalesce(1)})
        )
    warehouse.merge_small_parts("numbers")
    assert warehouse.read("numbers").count() == 200_003 and warehouse.part_counts() == {
        "numbers": 2
    }
    assert spark.read.parquet(*warehouse.unused_folders()).count() == 3


def test_failed_commit_leaves_all_tables_unchanged(spark, warehouse):
    failing_df = spark.range(1).select(
        F.raise_error("disk full").cast("int").alias("n")
    )
    with pytest.raises(Exception, match="disk full"):
        warehouse.commit(
            Changes(
                append={"frame_files": create_frame_files_df(spark, 2)},
                replace={"report": failing_df},
            )
        )
    for reader in (
        warehouse,
        Warehouse(
            spark, warehouse.root.path, str(Path(warehouse.root.path).parent / "seed")
        ),
    ):
        assert collect_sorted_rows(reader.read("frame_files"), "file_id") == [
            1
        ] and not reader.has("report")


def test_stale_writer_raises_commit_conflict_until_refreshed(spark, warehouse):
    other_writer = Warehouse(spark, warehouse.root.path)
    warehouse.commit(Changes(append={"frame_files": create_frame_files_df(spark, 2)}))
    with pytest.raises(CommitConflict):
        other_writer.commit(
            Changes(append={"frame_files": create_frame_files_df(spark, 3)})
        )
    other_writer.refresh()
    other_writer.commit(
        Changes(append={"frame_files": create_frame_files_df(spark, 3)})
    )
    assert collect_sorted_rows(other_writer.read("frame_files"), "file_id") == [1, 2, 3]


def test_declared_tables_start_empty_and_unknown_tables_raise(warehouse):
    assert warehouse.read("submissions").isEmpty()
    with pytest.raises(LookupError):
        warehouse.read("no_such_report")


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="spark://host:7077", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
