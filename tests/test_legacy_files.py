"""Tests for decoding legacy Excel (.xls) and SPSS (.sav) files, using hand-built and deliberately truncated inputs."""

from __future__ import annotations

from struct import pack, unpack_from

import pyarrow.parquet as pq
import pytest

from fieldtally.queries.files import legacy_binary_uploads
from fieldtally.sources.decoders import decode


def make_biff_record(record_type: int, struct_format: str = "", *values) -> bytes:
    data = pack(f"<{struct_format}", *values)
    return pack("<HH", record_type, len(data)) + data


def make_xls(*cells: bytes) -> bytes:
    """Build an XLS file with shared strings `id`, `né` and `a漢字`. The last changes character width in a CONTINUE record."""
    shared_strings = make_biff_record(
        0xFC, "IIHB2sHB2sHB1s", 3, 3, 2, 0, b"id", 2, 0, b"n\xe9", 3, 0, b"a"
    )
    shared_strings += make_biff_record(
        0x3C, "B4s", 1, "漢字".encode("utf-16-le")
    ) + make_biff_record(0x0A)
    workbook = (
        make_biff_record(0x85, "I", 8 + len(shared_strings))
        + shared_strings
        + b"".join(cells)
        + make_biff_record(0x0A)
    ).ljust(4096, b"\0")
    header = pack(
        "<8s22xH16xI16xi4x109i",
        bytes.fromhex("d0cf11e0a1b11ae1"),
        9,
        1,
        -2,
        0,
        *[-1] * 108,
    )
    allocation_table = pack("<128i", -3, -2, *range(3, 10), -2, *[-1] * 118)
    return (
        header
        + allocation_table
        + pack("<128x64s52xII260x", "Workbook".encode("utf-16-le"), 2, len(workbook))
        + workbook
    )


def make_sav(is_compressed: bool) -> bytes:
    """Build a SAV file with a numeric variable (with a label, value labels and a long name) and a 10-byte string variable."""
    dictionary = pack("<4s60xi4xi4xid84x", b"$FL2", 2, is_compressed, 3, 100)
    dictionary += pack("<iiii8x8si8s", 2, 0, 1, 0, b"SCORE   ", 5, b"label")
    dictionary += pack("<iiii8x8siiii8x8x", 2, 10, 0, 0, b"ID      ", 2, -1, 0, 0)
    dictionary += pack("<iidB15siii", 3, 1, 7, 8, b"labelled", 4, 1, 1)
    dictionary += pack("<iiii17sii", 7, 13, 1, 17, b"SCORE=Total_score", 999, 0)
    system_missing = -1.7976931348623157e308
    text = "007 né ok".encode().ljust(16)
    if is_compressed:
        return dictionary + pack(
            "<8Bd16sB7x", 107, 254, 254, 253, 253, 253, 255, 254, 1.5, text, 254
        )
    return dictionary + pack(
        "<d16sd16sd16s", 7, b" " * 16, 1.5, text, system_missing, b" " * 16
    )


HEADER = make_biff_record(0xFD, "HH2xI", 0, 0, 0), make_biff_record(
    0xFD, "HH2xI", 0, 1, 1
)


def test_xls_cells_are_decoded_as_strings():
    first_row = (
        make_biff_record(0xFD, "HH2xI", 1, 0, 2),
        make_biff_record(0x203, "HH2xd", 1, 1, 12.0),
        make_biff_record(0x203, "HH2xd", 1, 2, 99),
    )
    second_row = make_biff_record(0x201, "HH2x", 2, 0), make_biff_record(
        0x27E, "HH2xi", 2, 1, -125 << 2 | 3
    )
    third_row = make_biff_record(0xBD, "HH2xi2xiH", 3, 0, 7 << 2 | 2, 0x3FE00000, 1)
    expected_rows = [["a漢字", "12"], ["", "-1.25"], ["7", "0.5"]]
    assert decode(make_xls(*HEADER, *first_row, *second_row, third_row), "xls") == {
        "header": ["id", "né"],
        "rows": expected_rows,
    }


@pytest.mark.parametrize("is_compressed", [False, True])
def test_sav_cases_are_decoded_as_strings(is_compressed):
    expected_rows = [["7", ""], ["1.5", "007 né ok"], ["", ""]]
    assert decode(make_sav(is_compressed), "sav") == {
        "header": ["Total_score", "ID"],
        "rows": expected_rows,
    }


def test_unsupported_or_truncated_files_are_reported_as_unreadable():
    invalid_files = [
        (make_xls(*HEADER, make_biff_record(0x06, "22x")), "xls"),
        (b"a,b\n1,2", "xls"),
        (b"a,b\n1,2", "sav"),
    ]
    for content, extension in (
        (make_xls(*HEADER), "xls"),
        (make_sav(False), "sav"),
        (make_sav(True)[:-7], "sav"),
    ):
        invalid_files += [(content[:size], extension) for size in range(len(content))]
    assert all(decode(*file) == {"error": "unreadable"} for file in invalid_files)


def test_sample_uploads_all_have_a_status_and_sav_row_counts_match_headers(
    spark, data_dir
):
    files = pq.read_table(data_dir / "sf0.01" / "legacy_files.parquet").to_pylist()
    uploads = {
        file["file_id"]: file["content"]
        for file in files
        if file["folder"] == "uploads"
        and file["file_name"].lower().endswith((".xls", ".sav"))
    }
    results = legacy_binary_uploads(spark, str(data_dir / "sf0.01")).collect()
    loaded_row_counts = {
        row.file_id: row.row_count for row in results if row.status == "success"
    }
    assert sorted(row.file_id for row in results) == sorted(uploads) and len(
        loaded_row_counts
    ) > 0.75 * len(uploads)
    for file_id, row_count in loaded_row_counts.items():
        assert not uploads[file_id].startswith(b"$FL2") or (row_count,) == unpack_from(
            "<i", uploads[file_id], 80
        )
