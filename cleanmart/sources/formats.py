"""Streaming parsers that read a single input file inside a Spark task.

Validation needs the raw text values and a file-level validity check. Spark's built-in readers
provide neither: they apply one column order to a whole directory, silently replace invalid UTF-8,
normalize numbers (`2.50` becomes `2.5`) and accept documents with a malformed ending. Files are
therefore parsed in chunks with Python's standard library, so memory does not grow with file size.

Each `*_records` function yields the values of the `names` columns per record, adds the columns
present in the file to `found`, and raises one of `DECODE_ERRORS` if the file is malformed.
"""

import csv
import io
import json
import posixpath
import re
import zlib
from collections.abc import Iterator, Sequence
from itertools import chain
from operator import itemgetter
from typing import BinaryIO
from xml.etree import ElementTree
from zipfile import BadZipFile, ZipFile

Record = Sequence[str | None]

DECODE_ERRORS = (
    BadZipFile,
    EOFError,
    LookupError,
    RuntimeError,
    SyntaxError,
    ValueError,
    csv.Error,
    zlib.error,
)

CHUNK_SIZE = 1 << 16

# A quoted field longer than this many characters is treated as unterminated.
MAX_FIELD_LENGTH = 1 << 27

# The CSV parser treats a lone CR as a line ending. Mask it with a surrogate, never valid in UTF-8.
_LONE_CR, _HIDDEN_CR, _END_MARK = re.compile(r"\r(?!\n|\Z)"), "\ud800", "\ud801"

_JSON_SPACE = re.compile(r"[ \t\r\n]*")
_WORKBOOK_LINKS = "_rels/workbook.xml.rels"


def delimited_records(
    file: BinaryIO, names: Sequence[str], found: set[str], separator: str = ","
) -> Iterator[Record]:
    """Parse delimited UTF-8 text with a header and LF or CRLF line endings, skipping empty lines.

    A field that starts with a double quote may contain separators, line breaks and doubled quotes,
    and must have a closing quote. Quotes anywhere else are treated as literal characters.
    """
    text, n_masked = io.TextIOWrapper(file, "utf-8-sig", newline="\n"), 0

    def iter_lines() -> Iterator[str]:
        nonlocal n_masked
        while chunk := text.read(CHUNK_SIZE):
            chunk, n_lone_cr = _LONE_CR.subn(_HIDDEN_CR, chunk + text.readline())
            n_masked += n_lone_cr
            yield from io.StringIO(chunk)
        yield _END_MARK

    csv.field_size_limit(MAX_FIELD_LENGTH)
    rows = filter(None, csv.reader(iter_lines(), delimiter=separator))
    header = next(rows)
    found.update(header)
    get_fields = itemgetter(
        *(header.index(name) if name in header else -1 for name in names), -1
    )
    padding, raw_row = [None] * len(header), header
    for raw_row in rows:
        if not raw_row[-1].endswith(_END_MARK):
            row = (
                [field.replace(_HIDDEN_CR, "\r") for field in raw_row]
                if n_masked
                else raw_row
            )
            yield get_fields(row + padding)[:-1]
    if raw_row != [_END_MARK]:
        raise ValueError("a quote is never closed")


def json_records(
    file: BinaryIO, names: Sequence[str], found: set[str]
) -> Iterator[Record]:
    """Parse a single JSON array of objects. Non-null, non-string values keep their source text."""

    def reject_constant(constant: str) -> None:
        raise ValueError(f"{constant} is not JSON")

    decoder = json.JSONDecoder(
        parse_int=str, parse_float=str, parse_constant=reject_constant
    )
    for record, raw_json in _json_objects(
        io.TextIOWrapper(file, "utf-8-sig", newline=""), decoder
    ):
        found.update(record.keys() & names)
        if not all(isinstance(record.get(name), str | None) for name in names):
            record = _parse_raw_object(raw_json, decoder)
        yield list(map(record.get, names))


def xml_records(
    file: BinaryIO, names: Sequence[str], found: set[str], row_tag: str
) -> Iterator[Record]:
    """Parse each `row_tag` element directly under the root as a record, ignoring namespaces."""
    for row in _iter_children(file, "*"):
        if _local_name(row) == row_tag:
            record = {_local_name(child): child.text for child in reversed(row)}
            found.update(record.keys() & names)
            yield list(map(record.get, names))


def workbook_records(
    file: BinaryIO, names: Sequence[str], found: set[str]
) -> Iterator[Record]:
    """Yield the non-empty rows below the header of an XLSX workbook's first sheet.

    Cells reference the workbook's shared strings by index, so that table is held in memory.
    """
    archive = ZipFile(file)
    if any(entry.header_offset < 0 for entry in archive.infolist()):
        raise BadZipFile("the start is missing")

    def open_part(target: str) -> BinaryIO:
        return archive.open(
            posixpath.normpath(posixpath.join("/xl", target)).lstrip("/")
        )

    rels = {
        rel.get("Id"): rel.attrib
        for rel in _iter_children(open_part(_WORKBOOK_LINKS), "*")
    }
    first_sheet = list(_iter_children(open_part("workbook.xml"), "*/{*}sheets"))[0]
    (rel_id,) = (value for key, value in first_sheet.items() if key.endswith("}id"))
    tables = (
        rel["Target"] for rel in rels.values() if rel["Type"].endswith("/sharedStrings")
    )
    shared_strings = [
        _rich_text(item)
        for table in tables
        for item in _iter_children(open_part(table), "*")
    ]

    sheet_rows = _iter_children(open_part(rels[rel_id]["Target"]), "*/{*}sheetData")
    rows = (_parse_cells(row, shared_strings) for row in sheet_rows)
    column_by_name = {name: column for column, name in reversed(next(rows, {}).items())}
    found.update(column_by_name)
    for cells in rows:
        if any(cells.values()):
            yield [cells.get(column_by_name.get(name)) for name in names]


def _json_objects(
    text: io.TextIOBase, decoder: json.JSONDecoder
) -> Iterator[tuple[dict, str]]:
    """Yield each object in a JSON array along with its source text."""
    buffer, pos = "", 0

    def fill_buffer() -> bool:
        nonlocal buffer, pos
        chunk = text.read(max(CHUNK_SIZE, len(buffer) - pos))
        buffer, pos = buffer[pos:] + chunk, 0
        return bool(chunk)

    def peek() -> str:
        """Skip whitespace and return the next character, or an empty string at EOF."""
        nonlocal pos
        while (pos := _JSON_SPACE.match(buffer, pos).end()) == len(
            buffer
        ) and fill_buffer():
            pass
        return buffer[pos : pos + 1]

    def consume(token: str) -> None:
        nonlocal pos
        if peek() != token:
            raise ValueError("not one JSON array")
        pos += 1

    def parse_object() -> tuple[dict, str]:
        nonlocal pos
        while peek() == "{":
            try:
                start = pos
                record, pos = decoder.raw_decode(buffer, start)
                return record, buffer[start:pos]
            except json.JSONDecodeError as error:
                is_truncated = (
                    error.msg.startswith("Unterminated") or error.pos > len(buffer) - 16
                )
                if not (is_truncated and fill_buffer()):
                    raise
        raise ValueError("not an array of objects")

    consume("[")
    if peek() != "]":
        yield parse_object()
    while peek() == ",":
        consume(",")
        yield parse_object()
    consume("]")
    consume("")


def _parse_raw_object(raw_json: str, decoder: json.JSONDecoder) -> dict:
    """Parse a valid JSON object, keeping booleans and nested values as source text."""
    separators = re.compile(r"[\s,:]*")
    record = {}
    end = 1
    while raw_json[pos := separators.match(raw_json, end).end()] != "}":
        name, end = decoder.raw_decode(raw_json, pos)
        start = separators.match(raw_json, end).end()
        value, end = decoder.raw_decode(raw_json, start)
        record[name] = value if isinstance(value, str | None) else raw_json[start:end]
    return record


def _iter_children(file: BinaryIO, path: str) -> Iterator[ElementTree.Element]:
    """Yield the children of the element at `path`, removing them from the tree once parsed."""
    builder = ElementTree.TreeBuilder()
    document = builder.start("document", {})
    parser = ElementTree.XMLParser(target=builder)
    while chunk := file.read(CHUNK_SIZE):
        parser.feed(chunk)
        for parent in document.findall(path):
            yield from parent[:-1]
            del parent[:-1]
    parser.close()
    yield from chain.from_iterable(document.findall(path))


def _local_name(element: ElementTree.Element) -> str:
    return element.tag.rpartition("}")[2]


def _parse_cells(
    row: ElementTree.Element, shared_strings: list[str]
) -> dict[int, str | None]:
    """Map column numbers to cell text. A cell without a reference takes the next column."""
    namespace = row.tag.removesuffix("row")
    cells = {}
    column = 0
    for cell in row.findall(f"{namespace}c"):
        explicit_column = 0
        for letter in cell.get("r", "").rstrip("0123456789"):
            explicit_column = explicit_column * 26 + ord(letter) - ord("A") + 1
        column = explicit_column or column + 1

        cell_type = cell.get("t")
        value = cell.findtext(f"{namespace}v")
        if cell_type == "inlineStr":
            value = "".join(map(_rich_text, cell.findall(f"{namespace}is")))
        elif cell_type == "s" and value:
            value = shared_strings[int(value)]
        elif cell_type == "b" and value:
            value = "true" if value in ("1", "true") else "false"
        cells[column] = value
    return cells


def _rich_text(item: ElementTree.Element) -> str:
    """Concatenate a string's plain text and rich text runs, excluding phonetic hints."""
    ns = item.tag.removesuffix(_local_name(item))
    return "".join(
        run.findtext(f"{ns}t", "") for run in (item, *item.findall(f"{ns}r"))
    )
