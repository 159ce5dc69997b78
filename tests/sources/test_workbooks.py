"""Tests for XLSX workbook parsing. The corrupt files are synthetic."""

import pytest

from comarca.sources.tables import create_literal_df
from comarca.sources.workbooks import decode_workbooks
from comarca.sources.xlsx import iter_first_sheet_rows
from tests.support.files import workbook_bytes, workbook_from_xml


def decode(spark, content, columns, skip_rows):
    files = create_literal_df(
        spark, [("f.xlsx", content)], "file_name string, content binary"
    )
    return decode_workbooks(files, columns, skip_rows).drop("source_file").collect()


def test_parses_all_cell_types():
    shared_strings = (
        '<si><t xml:space="preserve"> a &amp; b </t></si><si><t/></si>'
        "<si><r><rPr><b/></rPr><t>bo</t></r><r><t>ld</t></r><rPh><t>hint</t></rPh></si>"
    )
    rows = (
        '<row r="2"><c r="A2" t="s"><v>0</v></c><c r="C2" t="s"><v>1</v></c><c t="s"><v>2</v></c>'
        '<c r="E2" s="1"/><c r="AB2"><f>1+1</f><v>2.50</v></c></row>'
        '<row><c t="inlineStr"><is><t>x_x000D_y</t></is></c><c t="b"><v>1</v></c></row>'
    )
    assert list(iter_first_sheet_rows(workbook_from_xml(rows, shared_strings))) == [
        (2, {0: " a & b ", 2: "", 3: "bold", 27: "2.50"}),
        (3, {0: "x\ry", 1: "1"}),
    ]


def test_parses_sheet_and_shared_strings_across_chunks():
    shared_strings = "".join(f"<si><t>ñ{n}</t></si>" for n in range(9_000))
    rows = "".join(
        f'<row><c t="s"><v>{n}</v></c><c><v>{n}</v></c></row>' for n in range(9_000)
    )
    expected = [(n + 1, {0: f"ñ{n}", 1: str(n)}) for n in range(9_000)]
    assert (
        list(iter_first_sheet_rows(workbook_from_xml(rows, shared_strings))) == expected
    )


def test_maps_cells_to_columns_by_header(spark):
    sheet = {
        1: ["A"],
        2: ["?", "B", "A", "B"],
        3: ["1", "2", "3", "4"],
        4: [],
        9: ["only unknown"],
    }
    assert decode(
        spark, workbook_bytes(sheet), {"a": "A", "b": "B", "c": "C"}, skip_rows=1
    ) == [
        (3, "3", "2", None, None),
        (9, None, None, None, None),
    ]


def test_maps_cells_to_columns_by_position(spark):
    sheet = {
        1: ["banner"],
        2: [None, "b", "beyond"],
        3: [None, None, "beyond"],
        5: [""],
    }
    assert decode(spark, workbook_bytes(sheet), ["a", "b"], skip_rows=1) == [
        (2, None, "b", None),
        (5, "", None, None),
    ]


@pytest.mark.parametrize(
    "content",
    [
        b"",
        workbook_bytes({1: ["a"]})[:-30],
        workbook_from_xml("<row><c><v>1</v></c></row>" * 20_000 + "<row>"),
        workbook_from_xml('<row><c t="s"><v>5</v></c></row>'),
        workbook_from_xml('<row><c t="s"><v>-1</v></c></row>', "<si><t>a</t></si>"),
        workbook_from_xml(f'<row r="{10**30}"><c><v>1</v></c></row>'),
    ],
    ids=[
        "empty",
        "truncated",
        "breaks after many rows",
        "missing shared string",
        "negative shared string",
        "absurd row number",
    ],
)
def test_corrupt_workbook_returns_single_error_row(spark, content):
    (row,) = decode(spark, content, ["a"], skip_rows=0)
    assert row.row_no is None
    assert row.reason.startswith("unreadable workbook")
