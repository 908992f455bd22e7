"""Executor-side parsing of individual XLSX workbooks. The format limits a sheet to 1,048,576 rows."""

import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator, Sequence
from xml.etree import ElementTree

import pyarrow as pa

DECODED_SCHEMA = (
    "object_key string, batch_date date, problem string, row_id bigint, "
    "cells array<struct<text:string,is_number:boolean>>"
)

_CELLS_TYPE = pa.list_(pa.struct([("text", pa.string()), ("is_number", pa.bool_())]))

# Errors raised by the ZIP and XML readers on truncated, corrupt, encrypted or incomplete files.
_CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    SyntaxError,
    LookupError,
    ValueError,
    EOFError,
    OSError,
    RuntimeError,
)

ROWS_PER_BATCH = 5000

Cell = tuple[str, bool]


def decode_workbooks(
    headers: Sequence[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one batch per workbook: a status row (`row_id` 0) with its `problem`, then its rows if readable."""
    for batch in batches:
        for key, batch_date, content in zip(
            batch["object_key"], batch["batch_date"], batch["content"]
        ):
            try:
                rows, problem = list(read_sheet(content.as_py(), headers)), None
            except _CORRUPT_FILE_ERRORS as error:
                rows, problem = [], f"is not a readable workbook: {error}"
            row_ids, cells = zip((0, None), *rows)
            metadata = [
                pa.repeat(value, len(row_ids))
                for value in (key, batch_date, pa.scalar(problem, pa.string()))
            ]
            yield pa.record_batch(
                [
                    *metadata,
                    pa.array(row_ids, pa.int64()),
                    pa.array(cells, _CELLS_TYPE),
                ],
                names=["object_key", "batch_date", "problem", "row_id", "cells"],
            )


def decode_together(
    headers: Sequence[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Like `decode_workbooks`, but combine small batches to reduce the overhead of returning them to Spark."""
    buffer, row_count = [], 0
    for batch in decode_workbooks(headers, batches):
        buffer.append(batch)
        row_count += len(batch)
        if row_count >= ROWS_PER_BATCH:
            yield pa.concat_batches(buffer)
            buffer, row_count = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def read_sheet(
    content: bytes, headers: Sequence[str]
) -> Iterator[tuple[int, list[Cell | None]]]:
    """Yield each row's number and cells under `headers` from the first sheet, skipping rows with no such cells."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        sheet, shared_strings = _find_first_sheet(archive)
        rows = _iter_rows(archive, sheet, shared_strings)
        row_number, header_cells = next(rows, (0, {}))
        columns = (
            {text: column for column, (text, _) in reversed(header_cells.items())}
            if row_number == 1
            else {}
        )
        missing = [header for header in headers if header not in columns]
        if missing:
            raise ValueError(f"no column {', '.join(missing)}")
        for row_number, cells in rows:
            selected_cells = [cells.get(columns[header]) for header in headers]
            if any(selected_cells):
                yield row_number, selected_cells


def _find_first_sheet(archive: zipfile.ZipFile) -> tuple[str, list[str]]:
    """Return the archive path of the first sheet, regardless of its name, and the shared strings table."""
    members, shared_strings = {}, []
    for relationship in _iter_elements(
        archive, "xl/_rels/workbook.xml.rels", "Relationship"
    ):
        member = posixpath.normpath(
            posixpath.join("/xl", relationship.attrib["Target"])
        ).lstrip("/")
        members[relationship.attrib["Id"]] = member
        if relationship.attrib["Type"].endswith("/sharedStrings"):
            shared_strings = [
                _extract_text(item) for item in _iter_elements(archive, member, "si")
            ]
    for sheet in _iter_elements(archive, "xl/workbook.xml", "sheet"):
        attributes = {
            name.rpartition("}")[2]: value for name, value in sheet.attrib.items()
        }
        return members[attributes["id"]], shared_strings
    raise ValueError("no sheet")


def _iter_rows(
    archive: zipfile.ZipFile, sheet: str, shared_strings: list[str]
) -> Iterator[tuple[int, dict[int, Cell]]]:
    """Yield each row's number and cells. A row or cell without an explicit reference follows the previous one."""
    row_number, column_cache = 0, {}
    for row in _iter_elements(archive, sheet, "row"):
        row_number = int(row.get("r", row_number + 1))
        column = 0
        cells = {}
        for cell in _find_children(row, "c"):
            letters = cell.get("r", "").rstrip("0123456789")
            if letters not in column_cache:
                column_cache[letters] = _column_number(letters)
            column = column_cache[letters] or column + 1
            if inline_strings := _find_children(cell, "is"):
                cells[column] = (_extract_text(inline_strings[0]), False)
            elif (values := _find_children(cell, "v")) and (value := values[0].text):
                cell_type = cell.get("t", "n")
                cells[column] = (
                    shared_strings[int(value)] if cell_type == "s" else value,
                    cell_type == "n",
                )
        yield row_number, cells


def _iter_elements(
    archive: zipfile.ZipFile, member: str, tag: str
) -> Iterator[ElementTree.Element]:
    with archive.open(member) as stream:
        for _, element in ElementTree.iterparse(stream):
            if element.tag.rpartition("}")[2] == tag:
                yield element
                element.clear()


def _find_children(parent: ElementTree.Element, tag: str) -> list[ElementTree.Element]:
    """Return the children matching `tag` in any namespace. Searching with {*}tag is several times slower."""
    return [child for child in parent if child.tag.rpartition("}")[2] == tag]


def _column_number(letters: str) -> int:
    return sum(
        (ord(letter) - ord("A") + 1) * 26**power
        for power, letter in enumerate(reversed(letters))
    )


def _extract_text(item: ElementTree.Element) -> str:
    """Return the plain text or concatenated rich text runs, with _xHHHH_ escapes decoded."""
    parts = _find_children(item, "t")
    if len(parts) < len(item):
        parts += [
            part
            for run in _find_children(item, "r")
            for part in _find_children(run, "t")
        ]
    text = "".join([part.text or "" for part in parts])
    if "_x" not in text:
        return text
    text = re.sub("_x([0-9A-Fa-f]{4})_", lambda match: chr(int(match[1], 16)), text)
    return text.encode("utf-16-le", "surrogatepass").decode("utf-16-le", "replace")
