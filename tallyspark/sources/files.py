"""Per-file decoding helpers used inside Spark tasks: text encodings, CSV, XLSX.

These run on executors, one landed file at a time, and return plain Python
rows; the Spark jobs in ``ingest`` distribute the files, isolate failures and
write the results.  Spark has no workbook source and its CSV reader cannot
pick an encoding per file or fail one file without failing the job, which is
why this small amount of Python exists.
"""

from __future__ import annotations

import csv
import io
import re
import zipfile
import xml.etree.ElementTree as ET
from collections.abc import Iterable, Iterator
from decimal import Decimal

# Encodings tried in order; the first that decodes the whole file wins.
ENCODINGS = ("utf-8-sig", "cp1258", "latin-1")

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "p": "http://schemas.openxmlformats.org/package/2006/relationships"}
_REL_ID = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"
_CELL_REF = re.compile(r"^([A-Z]+)([0-9]+)$")


class FileError(Exception):
    """A landed file that cannot be loaded; the message goes to the audit log."""


def decode_text(raw: bytes) -> str:
    """Decode with the first of UTF-8 (BOM removed), Windows-1258, Latin-1 that fits."""
    for encoding in ENCODINGS:
        try:
            return raw.decode(encoding)
        except UnicodeDecodeError:
            continue
    raise FileError("undecodable file")


def parse_csv(text: str) -> tuple[list[str], Iterator[list[str | None]]]:
    """Header and a lazy iterator of the data rows of comma-separated text.

    Double quotes, doubled quotes and quoted newlines follow the usual CSV
    rules.  Empty cells are None; blank lines are skipped.  A row with more
    cells than the header raises while iterating.
    """
    csv.field_size_limit((1 << 31) - 1)  # Python's own limit would fail files with a long cell
    reader = csv.reader(io.StringIO(text, newline=""), delimiter=",", quotechar='"',
                        doublequote=True, strict=False)
    header = None
    for record in reader:
        if record:
            header = record
            break
    if header is None:
        raise FileError("empty file")

    def rows() -> Iterator[list[str | None]]:
        for line, record in enumerate(reader, start=2):
            if not record:
                continue
            if len(record) > len(header):
                raise FileError(f"record {line} has {len(record)} cells, header has "
                                f"{len(header)}")
            yield [cell if cell != "" else None for cell in record]

    return header, rows()


def number_text(value: str) -> str:
    """A numeric cell as the shortest decimal text, without exponent or trailing '.0'."""
    text = format(Decimal(repr(float(value))), "f")
    return text.removesuffix(".0")


def _column_index(letters: str) -> int:
    index = 0
    for ch in letters:
        index = index * 26 + (ord(ch) - 64)
    return index - 1


def _text_of(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{{{_NS['m']}}}t"))


def _sheet_rows(xml: bytes, shared: list[str]) -> list[list[str | None]]:
    root = ET.fromstring(xml)
    rows: list[list[str | None]] = []
    for row in root.iter(f"{{{_NS['m']}}}row"):
        cells: dict[int, str | None] = {}
        position = 0
        for cell in row.findall("m:c", _NS):
            ref = cell.get("r")
            match = _CELL_REF.match(ref) if ref else None
            col = _column_index(match.group(1)) if match else position
            position = col + 1
            kind = cell.get("t", "n")
            v = cell.find("m:v", _NS)
            if kind == "inlineStr":
                node = cell.find("m:is", _NS)
                value = _text_of(node) if node is not None else None
            elif v is None or v.text is None:
                value = None
            elif kind == "s":
                value = shared[int(v.text)]
            elif kind == "b":
                value = "True" if v.text.strip() == "1" else "False"
            elif kind in ("str", "e"):
                value = v.text
            else:
                value = number_text(v.text)
            cells[col] = value if value != "" else None
        if not any(value is not None for value in cells.values()):
            continue  # formatted or emptied cells only
        width = max(cells) + 1
        rows.append([cells.get(i) for i in range(width)])
    return rows


def read_workbook(raw: bytes) -> list[tuple[str, list[list[str | None]]]]:
    """Every sheet of an XLSX/XLSM workbook, in workbook order, as rows of text."""
    try:
        book = zipfile.ZipFile(io.BytesIO(raw))
        names = set(book.namelist())
        workbook = ET.fromstring(book.read("xl/workbook.xml"))
        rels = ET.fromstring(book.read("xl/_rels/workbook.xml.rels"))
        targets = {r.get("Id"): r.get("Target") for r in rels.findall("p:Relationship", _NS)}
        shared: list[str] = []
        if "xl/sharedStrings.xml" in names:
            sst = ET.fromstring(book.read("xl/sharedStrings.xml"))
            shared = [_text_of(si) for si in sst.findall("m:si", _NS)]
        sheets = []
        for sheet in workbook.iter(f"{{{_NS['m']}}}sheet"):
            target = targets[sheet.get(_REL_ID)]
            part = target.lstrip("/") if target.startswith("/") else "xl/" + target
            sheets.append((sheet.get("name"), _sheet_rows(book.read(part), shared)))
    except FileError:
        raise
    except Exception as exc:  # any defect of the zip or its XML
        raise FileError(f"unreadable workbook: {type(exc).__name__}: {exc}") from exc
    return sheets


def align(header: list[str | None], rows: Iterable[list[str | None]], columns: list[str],
          fixed: dict[str, str] | None = None) -> Iterator[list[str | None]]:
    """Map rows to ``columns`` by header name; missing columns become None.

    The header is checked at once: a header cell outside ``columns`` is an
    error.  Rows are mapped lazily.  ``fixed`` sets a column to a constant,
    replacing any sheet column of that name.
    """
    fixed = fixed or {}
    position = {}
    for i, name in enumerate(header):
        if name is None or name == "":
            raise FileError(f"blank header in column {i + 1}")
        if name not in columns:
            raise FileError(f"unknown column '{name}'")
        if name in position:
            raise FileError(f"repeated column '{name}'")
        position[name] = i
    picks = [(fixed.get(name), position.get(name), name in fixed) for name in columns]

    def mapped() -> Iterator[list[str | None]]:
        for row in rows:
            yield [value if is_fixed else (row[i] if i is not None and i < len(row) else None)
                   for value, i, is_fixed in picks]

    return mapped()
