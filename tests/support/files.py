"""Helpers for building the input files and tables used in job tests."""

import csv
import io
import zipfile
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq

from comarca.sources.schemas import TABLE_SCHEMAS

_MAIN_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_SHEET_TEMPLATE = f"<worksheet {_MAIN_XMLNS}><sheetData>{{}}</sheetData></worksheet>"
_RELATIONSHIPS_NAMESPACE = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def make_arrow_table(name: str, records: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the named input table's schema; missing fields are null."""
    fields = (
        field.split() for field in TABLE_SCHEMAS[name].replace("`", "").split(", ")
    )
    schema = pa.schema(
        (column, _ARROW_TYPES[data_type]) for column, data_type in fields
    )
    return pa.Table.from_pylist(list(records), schema)


def write_tables(directory: Path, **tables: Iterable[Mapping]) -> str:
    """Write all input tables to a directory as Parquet; omitted tables are written empty."""
    directory.mkdir(parents=True, exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), directory / f"{name}.parquet"
        )
    return str(directory)


def read_folder_contents(directory: Path) -> dict[Path, bytes]:
    """Return the bytes of every file under a directory, keyed by path."""
    return {path: path.read_bytes() for path in directory.rglob("*") if path.is_file()}


def add_row_ids(
    source_file: str, records: Iterable[Mapping], first: int = 1
) -> list[dict]:
    """Add ``source_file`` and a sequential ``row_no`` to each record."""
    return [
        {"source_file": source_file, "row_no": row_no, **record}
        for row_no, record in enumerate(records, first)
    ]


def csv_bytes(
    records: Iterable[Sequence[str | None]], line_terminator: str = "\r\n"
) -> bytes:
    """Serialize records as UTF-8 CSV."""
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_terminator).writerows(records)
    return buffer.getvalue().encode()


def read_csv_folder(directory: Path) -> tuple[list[str], list[list[str]]]:
    """Read CSV part files and return their shared header and their records in file order."""
    parts = [
        list(csv.reader(io.StringIO(part.read_bytes().decode(), newline="")))
        for part in sorted(directory.glob("part-*"))
    ]
    assert all(part[0] == parts[0][0] for part in parts)
    return parts[0][0], [record for part in parts for record in part[1:]]


def workbook_bytes(rows: Mapping[int, Sequence[str | None]]) -> bytes:
    """Build a workbook whose first sheet holds ``rows``, keyed by row number, as inline strings."""
    return workbook_from_xml(
        "".join(
            f'<row r="{row_no}">{"".join(_iter_cell_xml(row_no, cells))}</row>'
            for row_no, cells in sorted(rows.items())
        )
    )


def workbook_from_xml(rows_xml: str, shared_strings: str = "") -> bytes:
    """Build a workbook with the given row XML on its first sheet.

    That sheet is stored as ``sheet2.xml``; the usual ``sheet1.xml`` holds a notes sheet instead.
    """
    notes_xml = f'<row r="20">{"".join(_iter_cell_xml(20, ["note", "note"]))}</row>'
    sheets = '<sheet name="Data" sheetId="2" r:id="b"/><sheet name="Notes" sheetId="1" r:id="a"/>'
    parts = {
        "_rels/.rels": _links(w=("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": (
            f'<workbook {_MAIN_XMLNS} xmlns:r="{_RELATIONSHIPS_NAMESPACE}"><sheets>{sheets}</sheets></workbook>'
        ),
        "xl/_rels/workbook.xml.rels": _links(
            a=("worksheet", "worksheets/sheet1.xml"),
            b=("worksheet", "/xl/worksheets/sheet2.xml"),
            s=("sharedStrings", "sharedStrings.xml"),
        ),
        "xl/worksheets/sheet1.xml": _SHEET_TEMPLATE.format(notes_xml),
        "xl/worksheets/sheet2.xml": _SHEET_TEMPLATE.format(rows_xml),
        "xl/sharedStrings.xml": f"<sst {_MAIN_XMLNS}>{shared_strings}</sst>",
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, xml in parts.items():
            archive.writestr(name, xml)
    return buffer.getvalue()


def _iter_cell_xml(row_no: int, cells: Sequence[str | None]) -> Iterable[str]:
    for index, cell in enumerate(cells):
        if cell is not None:
            text = escape(cell, {"\r": "&#13;"})
            yield f'<c r="{chr(ord("A") + index)}{row_no}" t="inlineStr"><is><t>{text}</t></is></c>'


def _links(**targets: tuple[str, str]) -> str:
    relationships = (
        f'<Relationship Id="{rel_id}" Type="{_RELATIONSHIPS_NAMESPACE}/{rel_type}" Target="{target}"/>'
        for rel_id, (rel_type, target) in targets.items()
    )
    namespace = "http://schemas.openxmlformats.org/package/2006/relationships"
    return (
        f'<Relationships xmlns="{namespace}">{"".join(relationships)}</Relationships>'
    )
