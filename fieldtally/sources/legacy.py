"""Read cell values from two legacy binary formats, per their published specs: Excel 97 workbooks and SPSS system files.

Content that cannot be read exactly, such as a formula or a truncated file, raises an error to avoid silent data loss.
"""

from __future__ import annotations

import io
import struct
import sys
from collections import defaultdict
from collections.abc import Iterator

Rows = list[list[str]]

# The compound file signature, the lowest sector ID treated as a sentinel, and the BIFF8 record types.
_COMPOUND_FILE_SIGNATURE = bytes.fromhex("d0cf11e0a1b11ae1")
_NO_SECTOR = 0xFFFFFFFA
_END = 0x0A
_CONTINUE = 0x3C
_SHEET = 0x85
_STRINGS = 0xFC
_SHARED_TEXT = 0xFD
_NUMBER = 0x203
_SHORT_NUMBER = 0x27E
_SHORT_NUMBERS = 0xBD
_UNSUPPORTED_RECORD_TYPES = {
    0x06: "a formula",
    0x2F: "a password",
    0x204: "an unshared text",
    0x205: "a truth or error value",
}
# The SPSS compression opcodes that do not encode small integers, and the system-missing value.
_PADDING = 0
_NO_MORE_DATA = 252
_VERBATIM = 253
_SPACES = 254
_NO_NUMBER = 255
_SYSTEM_MISSING_VALUE = -sys.float_info.max
# The SPSS extension record subtypes used by this reader.
_LONG_NAMES, _LONG_TEXTS, _ENCODING = 13, 14, 20


def read_xls(content: bytes) -> Rows:
    """Read the first worksheet. Number formats are not applied, so dates are returned as serial numbers."""
    workbook = _read_workbook_stream(content)
    global_records = _read_records(workbook, 0)
    shared_strings = next(
        (
            _parse_shared_strings(parts)
            for record_type, parts in global_records
            if record_type == _STRINGS
        ),
        [],
    )
    sheet_offset = next(
        int.from_bytes(data[:4], "little")
        for record_type, (data, *_) in global_records
        if record_type == _SHEET
    )

    cells: dict[int, dict[int, str]] = defaultdict(dict)
    for record_type, (data, *_) in _read_records(workbook, sheet_offset):
        if record_type in (_SHARED_TEXT, _NUMBER):
            row, column, value = struct.unpack(
                "<HH2xI" if record_type == _SHARED_TEXT else "<HH2xd", data
            )
            cells[row][column] = (
                shared_strings[value]
                if record_type == _SHARED_TEXT
                else _format_number(value)
            )
        elif record_type in (_SHORT_NUMBER, _SHORT_NUMBERS):
            row, first_column = struct.unpack_from("<HH", data)
            for column, offset in enumerate(range(6, len(data) - 3, 6), first_column):
                cells[row][column] = _format_number(
                    _decode_rk_number(*struct.unpack_from("<i", data, offset))
                )
    rows = [cells[row] for row in range(max(cells, default=-1) + 1)]
    return [
        [row.get(column, "") for column in range(max(row, default=-1) + 1)]
        for row in rows
    ]


def read_sav(content: bytes) -> Rows:
    """Read an SPSS system file as a header of variable names followed by one row per case.

    Value labels are not applied. System-missing values are returned as empty strings.
    """
    file = io.BytesIO(content)
    signature, layout_code, compression, case_count, bias = _read_struct(
        file, "<4s60xi4xi4xid84x"
    )
    if (
        signature != b"$FL2"
        or layout_code not in (2, 3)
        or compression > 1
        or case_count < 0
    ):
        raise ValueError(
            "not a little-endian system file that states its number of cases"
        )
    widths, extensions = _read_sav_dictionary(file)
    encoding = extensions.get(_ENCODING, b"utf-8").decode()
    long_names = dict(
        pair.split(b"=", 1)
        for pair in extensions.get(_LONG_NAMES, b"").split(b"\t")
        if pair
    )
    if _LONG_TEXTS in extensions or not widths:
        raise ValueError("a file needs variables, and none of over 255 bytes")
    blocks = (
        _decompress_bytecode(file, bias)
        if compression
        else iter(lambda: _read_struct(file, "8s")[0], None)
    )

    def read_value(width: int) -> str:
        if width:
            return (
                b"".join([next(blocks) for _ in range(0, width, 8)])[:width]
                .decode(encoding)
                .rstrip(" ")
            )
        (number,) = struct.unpack("<d", next(blocks))
        return "" if number == _SYSTEM_MISSING_VALUE else _format_number(number)

    header = [long_names.get(name, name).decode(encoding) for name in widths]
    return [
        header,
        *([read_value(width) for width in widths.values()] for _ in range(case_count)),
    ]


def _read_workbook_stream(content: bytes) -> bytes:
    if not content.startswith(_COMPOUND_FILE_SIGNATURE):
        raise ValueError("not a compound file")
    sector_shift, directory_sector, difat_sector, *fat_sectors = struct.unpack_from(
        "<30xH16xI16xI4x109I", content
    )
    sector_struct = struct.Struct(f"<{(1 << sector_shift) // 4}I")
    while difat_sector < _NO_SECTOR and len(fat_sectors) < len(content) >> sector_shift:
        *difat_entries, difat_sector = sector_struct.unpack_from(
            content, difat_sector + 1 << sector_shift
        )
        fat_sectors += difat_entries
    fat = [
        entry
        for sector in fat_sectors
        if sector < _NO_SECTOR
        for entry in sector_struct.unpack_from(content, sector + 1 << sector_shift)
    ]

    def read_sector_chain(sector: int) -> bytes:
        sectors = {}
        while sector < _NO_SECTOR and sector not in sectors:
            sectors[sector], sector = (
                content[sector + 1 << sector_shift : sector + 2 << sector_shift],
                fat[sector],
            )
        return b"".join(sectors.values())

    entries = struct.iter_unpack("<64s52xII4x", read_sector_chain(directory_sector))
    start_sector, size = next(
        location
        for name, *location in entries
        if name.decode("utf-16-le").startswith("Workbook\0")
    )
    return _read_struct(io.BytesIO(read_sector_chain(start_sector)), f"{size}s")[0]


def _read_records(workbook: bytes, start: int) -> list[tuple[int, list[bytes]]]:
    """Return the type and data of each BIFF record, including its CONTINUE records, up to the end of the substream."""
    file, records = io.BytesIO(workbook[start:]), []
    while True:
        record_type, size = _read_struct(file, "<HH")
        if record_type in _UNSUPPORTED_RECORD_TYPES:
            raise ValueError(
                f"the workbook has {_UNSUPPORTED_RECORD_TYPES[record_type]}"
            )
        if record_type == _END:
            return records
        if record_type != _CONTINUE:
            records.append((record_type, []))
        records[-1][1].append(file.read(size))


def _parse_shared_strings(parts: list[bytes]) -> list[str]:
    """Parse the shared string table.

    A string may continue in the next part, which then starts with its own flag for one- or two-byte characters.
    """
    streams = map(io.BytesIO, parts)
    stream, strings = next(streams), []
    for _ in range(*_read_struct(stream, "<4xI")):
        stream = stream if stream.tell() < len(stream.getbuffer()) else next(streams)
        (length,), utf16_bytes = _read_struct(stream, "<H"), b""
        while True:
            (is_wide,) = _read_struct(stream, "B")
            if is_wide > 1:
                raise ValueError("the workbook has partly formatted text")
            remaining = length - len(utf16_bytes) // 2
            utf16_bytes += (
                stream.read(2 * remaining)
                if is_wide
                else stream.read(remaining).decode("latin-1").encode("utf-16-le")
            )
            if len(utf16_bytes) == 2 * length:
                break
            stream = next(streams)
        strings.append(utf16_bytes.decode("utf-16-le"))
    return strings


def _decode_rk_number(bits: int) -> float:
    """Decode an RK number, whose upper 30 bits hold an integer or a truncated double.

    Bit 1 marks an integer, and bit 0 marks a value that must be divided by 100.
    """
    number = (
        bits >> 2
        if bits & 2
        else struct.unpack("<d", struct.pack("<4xi", bits & ~3))[0]
    )
    return number / (100 if bits & 1 else 1)


def _read_sav_dictionary(file: io.BytesIO) -> tuple[dict[bytes, int], dict[int, bytes]]:
    """Return the variable widths by name (0 for numeric variables) and the extension records by subtype."""
    widths, extensions = {}, {}
    while True:
        match _read_struct(file, "<ii"):
            case 999, _:
                return widths, extensions
            case 2, width:
                has_label, missing_value_count, name = _read_struct(file, "<ii8x8s")
                label_size = _read_struct(file, "<i")[0] if has_label else 0
                file.read(label_size + -label_size % 4 + 8 * abs(missing_value_count))
                if width >= 0:
                    widths[name.rstrip()] = width
            case 3, label_count:
                for _ in range(label_count):
                    file.read(_read_struct(file, "8xB")[0] | 7)
            case (4 | 6) as record_type, count:
                file.read(count * (4 if record_type == 4 else 80))
            case 7, subtype:
                size, count = _read_struct(file, "<ii")
                extensions[subtype] = file.read(size * count)
            case record_type, _:
                raise ValueError(f"no dictionary record has the type {record_type}")


def _decompress_bytecode(file: io.BytesIO, bias: float) -> Iterator[bytes]:
    constant_blocks = {
        _SPACES: b" " * 8,
        _NO_NUMBER: struct.pack("<d", _SYSTEM_MISSING_VALUE),
    }
    while opcodes := file.read(8):
        for opcode in opcodes:
            if opcode == _VERBATIM:
                yield from _read_struct(file, "8s")
            elif opcode not in (_PADDING, _NO_MORE_DATA):
                yield constant_blocks.get(opcode) or struct.pack("<d", opcode - bias)


def _read_struct(file: io.BytesIO, fmt: str) -> tuple:
    return struct.unpack(fmt, file.read(struct.calcsize(fmt)))


def _format_number(number: float) -> str:
    return str(int(number) if number.is_integer() else number)
