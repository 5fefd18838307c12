"""Build small Office Open XML workbooks in the format variants that spreadsheet programs write."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from decimal import Decimal
from string import ascii_uppercase
from xml.sax.saxutils import escape

from cardwatch.functions.file_names import PREFIXES
from cardwatch.schemas import BLACKLIST_SHEET, TRANSACTION_SHEET, Table
from tests.support.tables import Record, at

_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_DOCUMENT_RELS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_PACKAGE_RELS_NS = "http://schemas.openxmlformats.org/package/2006/relationships"
_COLUMN_LETTERS = [first + second for first in ("", "A") for second in ascii_uppercase]


@dataclass(frozen=True)
class RawCell:
    """A cell's type and inner XML, written to the worksheet verbatim."""

    kind: str
    xml: str


def make_workbook(
    rows: Iterable[Sequence[object]],
    *,
    shared: bool = True,
    date1904: bool = False,
    addressed: bool = True,
) -> bytes:
    """Build a workbook with the rows in its first sheet, stored after a dummy sheet in the archive."""
    shared_strings: dict[str, int] = {}

    def encode_cell(value: object) -> RawCell:
        if isinstance(value, str):
            text = f'<t xml:space="preserve">{escape(value, {chr(13): "_x000D_"})}</t>'
            if not shared:
                return RawCell("inlineStr", f"<is>{text}</is>")
            return RawCell(
                "s", f"<v>{shared_strings.setdefault(text, len(shared_strings))}</v>"
            )
        if isinstance(value, date):
            epoch = datetime(1904, 1, 1) if date1904 else datetime(1899, 12, 30)
            serial = (datetime.fromisoformat(value.isoformat()) - epoch) / timedelta(
                days=1
            )
            return RawCell("n", f"<v>{serial:.15g}</v>")
        if isinstance(value, int | float | Decimal):
            return RawCell("n", f"<v>{value}</v>")
        return value or RawCell("n", "")

    def render_row(row_number: int, values: Sequence[object]) -> str:
        cells = [
            f'<c{render_ref_attribute(f"{letters}{row_number}")} t="{cell.kind}">{cell.xml}</c>'
            for letters, cell in zip(_COLUMN_LETTERS, map(encode_cell, values))
            if cell.xml or not addressed
        ]
        return f"<row{render_ref_attribute(row_number)}>{''.join(cells)}</row>"

    def render_ref_attribute(reference: object) -> str:
        return f' r="{reference}"' if addressed else ""

    def render_sheet(rows_xml: str) -> str:
        return f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>{rows_xml}</sheetData></worksheet>'

    rows_xml = "".join(
        render_row(row_number, values)
        for row_number, values in enumerate(rows, start=1)
    )
    shared_strings_xml = "".join(f"<si>{text}</si>" for text in shared_strings)
    return archive(
        {
            "_rels/.rels": _make_relationships_xml(
                ("officeDocument", "xl/workbook.xml")
            ),
            "xl/workbook.xml": f"""<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_DOCUMENT_RELS_NS}">
                <workbookPr date1904="{int(date1904)}"/>
                <sheets><sheet name="data" r:id="link1"/><sheet name="notes" r:id="link0"/></sheets>
            </workbook>""",
            "xl/_rels/workbook.xml.rels": _make_relationships_xml(
                ("worksheet", "worksheets/sheet1.xml"),
                ("worksheet", "/xl/worksheets/sheet2.xml"),
                ("sharedStrings", "sharedStrings.xml"),
            ),
            "xl/worksheets/sheet1.xml": render_sheet(render_row(1, [1])),
            "xl/worksheets/sheet2.xml": render_sheet(rows_xml),
            "xl/sharedStrings.xml": f'<sst xmlns="{_SPREADSHEET_NS}">{shared_strings_xml}</sst>',
        }
    )


def archive(parts: Mapping[str, str | bytes]) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as zip_file:
        for name, content in parts.items():
            zip_file.writestr(name, content)
    return buffer.getvalue()


def make_sheet_workbook(sheet: Table, rows: Iterable[Record], **options: bool) -> bytes:
    values = ([row.get(name) for name in sheet.columns] for row in rows)
    return make_workbook([sheet.columns, *values], **options)


def make_workbook_pair(
    office: str,
    batch_date: date,
    transaction_rows: Iterable[Record] = (),
    blacklist_rows: Iterable[Record] = (),
) -> dict[str, bytes]:
    """Build an office's daily transaction and blacklist workbooks, in that order, keyed by path."""
    return {
        f"{office}/{PREFIXES[sheet.name]}{batch_date:%d%m%Y}.xlsx": make_sheet_workbook(
            sheet, rows
        )
        for sheet, rows in (
            (TRANSACTION_SHEET, transaction_rows),
            (BLACKLIST_SHEET, blacklist_rows),
        )
    }


def make_landing_rows(files: Mapping[str, bytes]) -> list[Record]:
    return [
        {"file_path": path, "modified_at": at("05:00"), "content": content}
        for path, content in files.items()
    ]


def _make_relationships_xml(*targets: tuple[str, str]) -> str:
    relationships = (
        f'<Relationship Id="link{index}" Type="{_DOCUMENT_RELS_NS}/{rel_type}" Target="{target}"/>'
        for index, (rel_type, target) in enumerate(targets)
    )
    return f'<Relationships xmlns="{_PACKAGE_RELS_NS}">{"".join(relationships)}</Relationships>'
