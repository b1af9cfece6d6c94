"""Build XLSB workbooks for tests. Strings and floats are stored inline; use the helpers for other cell types."""

from __future__ import annotations

import io
import struct
import zipfile
from collections.abc import Sequence
from typing import NamedTuple


class Cell(NamedTuple):
    kind: int
    payload: bytes


class SharedString(str):
    """A string stored in the workbook's shared string table."""


BLANK_CELL = Cell(1, b"")
ERROR_CELL = Cell(3, b"\x07")
_EMPTY_FORMULA = bytes(10)


def _encode_wide_string(text: str) -> bytes:
    encoded = text.encode("utf-16-le")
    return struct.pack("<I", len(encoded) // 2) + encoded


def _encode_varint(number: int) -> bytes:
    return (
        bytes([number])
        if number < 128
        else bytes([number % 128 + 128]) + _encode_varint(number // 128)
    )


def _encode_record(record_type: int, payload: bytes = b"") -> bytes:
    return _encode_varint(record_type) + _encode_varint(len(payload)) + payload


def make_rk_cell(number: int | float, hundredths: bool = False) -> Cell:
    bits = (
        number * 4 + 2
        if isinstance(number, int)
        else struct.unpack("<ii", struct.pack("<d", number))[1]
    )
    return Cell(2, struct.pack("<i", bits + hundredths))


def make_rich_text_cell(text: str) -> Cell:
    return Cell(62, b"\x00" + _encode_wide_string(text))


def _make_value_cell(value: str | float | bool) -> Cell:
    if isinstance(value, bool):
        return Cell(4, bytes([value]))
    return (
        Cell(6, _encode_wide_string(value))
        if isinstance(value, str)
        else Cell(5, struct.pack("<d", value))
    )


def make_formula_cell(value: str | float | bool | Cell) -> Cell:
    cached_result = value if isinstance(value, Cell) else _make_value_cell(value)
    return Cell(
        {6: 8, 5: 9, 4: 10, 3: 11}[cached_result.kind],
        cached_result.payload + _EMPTY_FORMULA,
    )


def _encode_sheet(rows: Sequence[Sequence], shared_strings: dict[str, int]) -> bytes:
    records = [_encode_record(129), _encode_record(145)]
    for row_index, row in enumerate(rows):
        records.append(_encode_record(0, struct.pack("<I", row_index) + bytes(13)))
        for column_index, value in enumerate(row):
            if isinstance(value, SharedString):
                value = Cell(
                    7,
                    struct.pack(
                        "<I", shared_strings.setdefault(value, len(shared_strings))
                    ),
                )
            if value is not None:
                cell = value if isinstance(value, Cell) else _make_value_cell(value)
                records.append(
                    _encode_record(
                        cell.kind, struct.pack("<II", column_index, 0) + cell.payload
                    )
                )
    return b"".join([*records, _encode_record(146), _encode_record(130)])


def _build_relationships_xml(*relationships: tuple[str, str, str]) -> str:
    elements = "".join(
        f'<Relationship Id="{rel_id}" Type="http://example.invalid/relationships/{rel_type}" Target="{target}"/>'
        for rel_id, rel_type, target in relationships
    )
    return f'<Relationships xmlns="http://example.invalid/relationships">{elements}</Relationships>'


def build_workbook(
    *sheets: Sequence[Sequence],
    cut_sheet_by: int = 0,
    method: int = zipfile.ZIP_DEFLATED,
) -> bytes:
    """Build an XLSB file from sheets in tab order. Sheets are stored in reverse, so the first tab is the last sheet part."""
    shared_strings: dict[str, int] = {}
    sheet_numbers = range(len(sheets), 0, -1)
    sheet_streams = {
        f"xl/worksheets/sheet{n}.bin": _encode_sheet(rows, shared_strings)
        for n, rows in zip(sheet_numbers, sheets)
    }
    parts = {
        "_rels/.rels": _build_relationships_xml(
            ("rId1", "officeDocument", "xl/workbook.bin")
        ),
        "xl/workbook.bin": b"".join(
            _encode_record(
                156,
                bytes(8)
                + _encode_wide_string(f"rId{n}")
                + _encode_wide_string(f"Tab {n}"),
            )
            for n in sheet_numbers
        ),
        "xl/_rels/workbook.bin.rels": _build_relationships_xml(
            *(
                (f"rId{n}", "worksheet", f"worksheets/sheet{n}.bin")
                for n in sheet_numbers
            ),
            ("rId99", "sharedStrings", "/xl/sharedStrings.bin"),
        ),
        **{
            name: stream[: len(stream) - cut_sheet_by]
            for name, stream in sorted(sheet_streams.items())
        },
        "xl/sharedStrings.bin": b"".join(
            _encode_record(19, b"\x00" + _encode_wide_string(text))
            for text in shared_strings
        ),
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, part in parts.items():
            archive.writestr(zipfile.ZipInfo(name), part, method)
    return buffer.getvalue()
