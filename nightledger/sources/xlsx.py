"""Per-file XLSX decoder that extracts raw cell values from the first sheet.

This module is serialized with tasks and runs on executors, so it imports nothing from the package.
"""

import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from xml.etree.ElementTree import Element, ParseError, iterparse

import pyarrow as pa

SHEET_ROW_TYPE = pa.struct(
    [
        ("row_no", pa.int32()),
        ("cells", pa.list_(pa.string())),
        ("is_number", pa.list_(pa.bool_())),
        ("problem", pa.string()),
    ]
)

_BATCH_ROWS = 10_000
_ESCAPED_CHARACTER = re.compile("_x((?![dD][89a-fA-F])[0-9a-fA-F]{4})_")
_CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ParseError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)


def decode_batches(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Decode each file's ``content`` into sheet rows, or a single error row if it is unreadable."""
    for batch in batches:
        files = batch.drop_columns("content")
        file_indices = []
        rows = []
        for index, content in enumerate(batch.column("content")):
            try:
                decoded = [
                    (*row, None)
                    for row in _iter_data_rows(content.as_py() or b"", width)
                ]
            except _CORRUPT_FILE_ERRORS as error:
                decoded = [(None, None, None, f"{type(error).__name__}: {error}")]
            file_indices += [index] * len(decoded)
            rows += decoded
            if len(rows) >= _BATCH_ROWS or (rows and index == batch.num_rows - 1):
                columns = [
                    *files.take(file_indices).columns,
                    *pa.array(rows, SHEET_ROW_TYPE).flatten(),
                ]
                yield pa.record_batch(
                    columns, names=[*files.schema.names, *SHEET_ROW_TYPE.names]
                )
                file_indices, rows = [], []


def _iter_data_rows(
    content: bytes, width: int
) -> Iterator[tuple[int, list[str | None], list[bool]]]:
    """Yield the rows below the header that have a value in their first ``width`` columns."""
    with zipfile.ZipFile(io.BytesIO(content)) as package:
        sheet, shared_strings = _first_sheet(package)
        row_no = 0
        for row in _iter_elements(package, sheet, "row"):
            row_no = int(row.get("r", row_no + 1))
            cells, is_number, column = [None] * width, [False] * width, -1
            for cell in row.iterfind("{*}c"):
                column = (
                    _column_index(cell.attrib["r"])
                    if "r" in cell.attrib
                    else column + 1
                )
                if column < width:
                    cells[column] = _cell_text(cell, shared_strings) or None
                    is_number[column] = cell.get("t", "n") == "n"
            if row_no > 1 and any(cells):
                yield row_no, cells, is_number


def _first_sheet(package: zipfile.ZipFile) -> tuple[str, list[str]]:
    """Return the part name of the first sheet in workbook order, and the shared strings table."""
    workbook = _links(package, "").get("officeDocument", "xl/workbook.xml")
    relationships = _links(package, workbook)
    sheet_ids = [
        value
        for sheet in _iter_elements(package, workbook, "sheet")
        for name, value in sheet.attrib.items()
        if name.endswith("}id")
    ]
    strings_part = relationships.get("sharedStrings", "xl/sharedStrings.xml")
    items = (
        _iter_elements(package, strings_part, "si")
        if strings_part in package.namelist()
        else ()
    )
    return relationships[sheet_ids[0]], [_rich_text(item) for item in items]


def _links(package: zipfile.ZipFile, part: str) -> dict[str, str]:
    """Return the relationship targets of ``part``, keyed by both relationship ID and type."""
    folder, name = posixpath.split(part)
    rels_path = posixpath.join(folder, "_rels", f"{name}.rels")
    if rels_path not in package.namelist():
        return {}
    targets = {}
    for rel in _iter_elements(package, rels_path, "Relationship"):
        target = posixpath.normpath(
            posixpath.join(folder, rel.attrib["Target"])
        ).lstrip("/")
        targets[rel.attrib["Id"]] = targets[posixpath.basename(rel.get("Type", ""))] = (
            target
        )
    return targets


def _iter_elements(package: zipfile.ZipFile, part: str, tag: str) -> Iterator[Element]:
    with package.open(part) as stream:
        for _, element in iterparse(stream):
            if element.tag.rpartition("}")[2] == tag:
                yield element
                element.clear()


def _cell_text(cell: Element, shared: list[str]) -> str | None:
    if cell.get("t") == "inlineStr":
        return "".join(_rich_text(item) for item in cell.iterfind("{*}is"))
    value = cell.findtext("{*}v")
    return shared[int(value)] if value and cell.get("t") == "s" else value


def _rich_text(item: Element) -> str:
    runs = [*item.iterfind("{*}t"), *item.iterfind("{*}r/{*}t")]
    text = "".join(run.text or "" for run in runs)
    return _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)


def _column_index(address: str) -> int:
    number = 0
    for letter in address.rstrip("0123456789").upper():
        number = number * 26 + ord(letter) - ord("A") + 1
    return number - 1
