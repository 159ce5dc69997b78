"""Read stored cell values from a workbook's first sheet. Runs on executors, one file at a time."""

import io
import posixpath
import re
import string
import zipfile
import zlib
from collections.abc import Iterator
from functools import cache
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

# Exceptions raised when reading a corrupt, encrypted or non-XLSX file.
READ_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)

_CHUNK_BYTES = 32_768
_ESCAPED_CHARACTER = re.compile(r"_x(00[01][0-9A-F]|005F)_")


def iter_first_sheet_rows(content: bytes) -> Iterator[tuple[int, dict[int, str]]]:
    """Yield each row's 1-based number and its values, keyed by 0-based column index."""
    column_index = cache(_column_index)
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        sheet_part, strings_parts = _find_parts(archive)
        shared_strings = [
            _text(item)
            for part in strings_parts
            for item in _iter_children(archive, part, "{*}sst")
        ]
        row_no = 0
        for row in _iter_children(archive, sheet_part, "*/{*}sheetData"):
            row_no = int(row.get("r", row_no + 1))
            values, column = {}, -1
            for cell in row:
                cell_ref = cell.get("r")
                column = (
                    column_index(cell_ref.rstrip(string.digits))
                    if cell_ref
                    else column + 1
                )
                value = _value(cell, shared_strings)
                if value is not None:
                    values[column] = value
            yield row_no, values


def _find_parts(archive: zipfile.ZipFile) -> tuple[str, list[str]]:
    """Return the archive paths of the first sheet (in workbook order) and the shared strings."""
    workbook = dict(_links(archive, "").values())["officeDocument"]
    rels = _links(archive, workbook)
    sheet = ElementTree.fromstring(archive.read(workbook)).findall(
        "{*}sheets/{*}sheet"
    )[0]
    rel_id = {_local_name(name): value for name, value in sheet.items()}["id"]
    return rels[rel_id][1], [
        part for kind, part in rels.values() if kind == "sharedStrings"
    ]


def _links(archive: zipfile.ZipFile, part: str) -> dict[str, tuple[str, str]]:
    folder, name = posixpath.split(part)
    rels = ElementTree.fromstring(
        archive.read(posixpath.join(folder, "_rels", f"{name}.rels"))
    )
    return {
        rel.attrib["Id"]: (
            posixpath.basename(rel.attrib["Type"]),
            posixpath.normpath(posixpath.join(folder, rel.attrib["Target"])).lstrip(
                "/"
            ),
        )
        for rel in rels
    }


def _iter_children(
    archive: zipfile.ZipFile, part: str, parent_path: str
) -> Iterator[Element]:
    """Stream the children of an element in an XML part, holding only a few in memory at a time."""
    builder = ElementTree.TreeBuilder()
    document = builder.start("document", {})
    parser = ElementTree.XMLParser(target=builder)
    with archive.open(part) as stream:
        while chunk := stream.read(_CHUNK_BYTES):
            parser.feed(chunk)
            for parent in document.findall(parent_path):
                # Hold back the last child, which may continue in the next chunk.
                yield from parent[:-1]
                del parent[:-1]
    parser.close()
    yield from document.findall(f"{parent_path}/*")


def _value(cell: Element, shared_strings: list[str]) -> str | None:
    cell_type = cell.get("t")
    for child in cell:
        if child.tag.endswith("}v"):
            if child.text is None:
                return "" if cell_type == "str" else None
            return (
                _get_shared_string(shared_strings, int(child.text))
                if cell_type == "s"
                else child.text
            )
        if child.tag.endswith("}is"):
            return _text(child)
    return None


def _get_shared_string(shared_strings: list[str], index: int) -> str:
    if not 0 <= index < len(shared_strings):
        raise IndexError(f"no shared string {index}")
    return shared_strings[index]


def _text(item: Element) -> str:
    """Concatenate plain text and rich text runs, ignoring phonetic hints."""
    text = ""
    for child in item:
        if child.tag.endswith("}t"):
            text += child.text or ""
        elif child.tag.endswith("}r"):
            text += child.findtext("{*}t", "")
    if "_x" not in text:
        return text
    return _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)


def _column_index(letters: str) -> int:
    index = 0
    for letter in letters:
        index = index * 26 + ord(letter) - ord("A") + 1
    return index - 1


def _local_name(name: str) -> str:
    return name.rpartition("}")[2]
