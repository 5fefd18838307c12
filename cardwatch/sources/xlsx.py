"""Parse the first sheet of an Office Open XML workbook into raw cells inside a Spark task.

This module imports nothing from the rest of the package, so it can be serialized with the task.
All type casting is left to Spark.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
from collections.abc import Iterator, Sequence
from itertools import islice
from xml.etree import ElementTree

import pyarrow as pa

UNREADABLE_ROW, HEADER_ROW = 0, 1

RAW_ROWS = pa.schema(
    [
        ("file_path", pa.string()),
        ("sheet_row", pa.int32()),
        ("date1904", pa.bool_()),
        ("kinds", pa.string()),
        ("cells", pa.list_(pa.string())),
    ]
)

_ROWS_PER_BATCH = 5_000
_BYTES_PER_READ = 2**14
_KINDS = {"s": "t", "str": "t", "inlineStr": "t", "n": "n"}
_NO_CELL = ("o", None)
_ESCAPE = re.compile(r"_x(?![Dd][89A-Fa-f])([0-9A-Fa-f]{4})_")

Cells = dict[int, tuple[str, str]]


def unpack(
    files: Iterator[pa.RecordBatch], columns: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Parse (file_path, content) rows into ``RAW_ROWS`` batches, with cells in ``columns`` order.

    A readable file yields its header, with nulls for missing columns, followed by its non-empty
    rows if no column is missing. An unreadable file yields only an ``UNREADABLE_ROW``. Corruption
    may surface in the last byte, so each sheet is fully buffered (the format allows 2**20 rows).
    """
    for batch in files:
        for path, content in zip(batch["file_path"].to_pylist(), batch["content"]):
            try:
                parsed = list(
                    _to_record_batches(_read_raw_rows(path, content.as_py(), columns))
                )
            except MemoryError:
                raise
            except Exception:
                # Catch broadly because each zip codec raises its own exception types.
                parsed = list(
                    _to_record_batches(iter([(path, UNREADABLE_ROW, None, None, None)]))
                )
            yield from parsed


def _to_record_batches(rows: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(rows, _ROWS_PER_BATCH)):
        yield pa.record_batch([list(column) for column in zip(*chunk)], schema=RAW_ROWS)


def _read_raw_rows(
    path: str, content: bytes, columns: Sequence[str]
) -> Iterator[tuple]:
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        date1904, rows = _read_first_sheet(archive)
        row_num, cells = next(rows, (None, {}))
        header = cells if row_num == HEADER_ROW else {}
        first_col_by_name = {
            name: col_num for col_num, (_, name) in sorted(header.items(), reverse=True)
        }
        matched_columns = [
            name if name in first_col_by_name else None for name in columns
        ]
        yield path, HEADER_ROW, date1904, None, matched_columns
        if None in matched_columns:
            return
        col_nums = [first_col_by_name[name] for name in columns]
        for row_num, cells in rows:
            kinds, values = zip(*[cells.get(col_num, _NO_CELL) for col_num in col_nums])
            yield path, row_num, date1904, "".join(kinds), values


def _read_first_sheet(
    archive: zipfile.ZipFile,
) -> tuple[bool, Iterator[tuple[int, Cells]]]:
    """Return the date1904 flag and the rows of the first sheet in workbook (not archive) order."""
    workbook_part = _read_relationships(archive, "")["officeDocument"]
    parts = _read_relationships(archive, workbook_part)
    workbook = ElementTree.fromstring(archive.read(workbook_part))
    date1904 = any(
        node.get("date1904") in ("1", "true")
        for node in workbook.iterfind("{*}workbookPr")
    )
    sheet_attrs = {
        _local_name(name): value
        for name, value in workbook.findall("{*}sheets/{*}sheet")[0].items()
    }
    strings_part = parts.get("sharedStrings")
    shared = (
        list(map(_parse_rich_text, _iter_children(archive, strings_part, "{*}sst")))
        if strings_part
        else []
    )
    return date1904, _rows(
        _iter_children(archive, parts[sheet_attrs["id"]], "*/{*}sheetData"), shared
    )


def _read_relationships(archive: zipfile.ZipFile, part: str) -> dict[str, str]:
    """Return the target paths of a part's relationships, keyed by both ID and type."""
    folder, name = posixpath.split(part)
    relationships = ElementTree.fromstring(
        archive.read(posixpath.join(folder, "_rels", f"{name}.rels"))
    )
    return {
        key: posixpath.normpath(posixpath.join(folder, rel.attrib["Target"])).lstrip(
            "/"
        )
        for rel in relationships
        for key in (rel.attrib["Id"], posixpath.basename(rel.attrib["Type"]))
    }


def _iter_children(
    archive: zipfile.ZipFile, part: str, path: str
) -> Iterator[ElementTree.Element]:
    """Yield an element's children as they are parsed, then discard them to save memory."""
    builder = ElementTree.TreeBuilder()
    document = builder.start("document", {})
    parser = ElementTree.XMLParser(target=builder)
    with archive.open(part) as xml:
        while chunk := xml.read(_BYTES_PER_READ):
            parser.feed(chunk)
            for parent in document.iterfind(path):
                yield from parent[:-1]
                del parent[:-1]
    parser.close()
    yield from document.iterfind(f"{path}/*")


def _rows(
    nodes: Iterator[ElementTree.Element], shared: list[str]
) -> Iterator[tuple[int, Cells]]:
    """Yield non-empty rows and cells. A missing row or cell reference means the next position."""
    row_num, col_num_cache = 0, {}
    for row in nodes:
        row_num = int(row.get("r", row_num + 1))
        col_num = 0
        cells = {}
        value_tag, inline_tag = (
            row.tag.removesuffix("row") + name for name in ("v", "is")
        )
        for cell in row:
            letters = cell.get("r", "").rstrip("0123456789")
            cell_type = cell.get("t", "n")
            if letters not in col_num_cache:
                col_num_cache[letters] = _column_number(letters)
            col_num = col_num_cache[letters] or col_num + 1
            if cell_type == "inlineStr":
                value = "".join(map(_parse_rich_text, cell.findall(inline_tag)))
            elif (value := cell.findtext(value_tag)) and cell_type == "s":
                value = shared[int(value)]
            if value:
                cells[col_num] = (_KINDS.get(cell_type, "o"), value)
        if cells:
            yield row_num, cells


def _parse_rich_text(item: ElementTree.Element) -> str:
    """Return a string item's text, concatenating rich text runs and ignoring phonetic hints."""
    if len(item) == 1 and len(item[0]) == 0:
        text = item[0].text or ""
    else:
        text = "".join(
            node.text or "" for node in item.findall("{*}t") + item.findall("{*}r/{*}t")
        )
    return (
        _ESCAPE.sub(lambda match: chr(int(match[1], 16)), text)
        if "_x" in text
        else text
    )


def _column_number(letters: str) -> int:
    number = 0
    for letter in letters:
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


def _local_name(name: str) -> str:
    return name.rpartition("}")[2]
