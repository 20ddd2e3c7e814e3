"""The parts of .xlsx files that the jobs need: cells in, one-sheet workbooks out.

A workbook is a zip archive of XML parts. Both directions stream: a sheet is read row by
row, and written while its rows arrive, so a sheet of a million rows needs no more memory
than its shared texts.
"""

from __future__ import annotations

import io
import re
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from posixpath import dirname, join, normpath
from typing import IO
from xml.etree import ElementTree as ET
from xml.parsers import expat

OFFICE = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PACKAGE = "http://schemas.openxmlformats.org/package/2006"
MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
TYPES = "application/vnd.openxmlformats-officedocument.spreadsheetml"
HEADER = '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
# How XML 1.0 workbooks spell characters that XML can't hold.
ESCAPED = re.compile(r"_x([0-9A-Fa-f]{4})_")
UNWRITABLE = re.compile(r"[\x00-\x08\x0b\x0c\x0e-\x1f\ufffe\uffff]|_(?=x[0-9A-Fa-f]{4}_)")
MARKUP = str.maketrans({"&": "&amp;", "<": "&lt;", ">": "&gt;", "\r": "&#13;"})


class UnreadableWorkbook(ValueError):
    """The bytes are no complete workbook; the message says why."""


def _name(element: ET.Element) -> str:
    """A tag without its namespace, which differs between file versions."""
    return element.tag.rpartition("}")[2]


def _attribute(element: ET.Element, name: str) -> str | None:
    return next((v for k, v in element.attrib.items() if k.rpartition("}")[2] == name), None)


def _relations(archive: zipfile.ZipFile, part: str) -> dict[str, tuple[str, str]]:
    """id -> (kind, part) of what a part refers to."""
    folder = dirname(part)
    root = ET.fromstring(archive.read(join(folder, "_rels", part[len(folder) :].lstrip("/") + ".rels")))
    return {
        r.get("Id"): (r.get("Type", "").rpartition("/")[2], normpath(join("/", folder, r.get("Target", ""))).lstrip("/"))
        for r in root
    }


def _sheets(archive: zipfile.ZipFile) -> tuple[list[tuple[str, str | None]], str | None]:
    """((name, part) of each sheet in workbook order, part of the shared texts). Sheets
    that hold a chart only have no part."""
    book = next(part for kind, part in _relations(archive, "").values() if kind == "officeDocument")
    parts = _relations(archive, book)
    found = []
    for sheet in ET.fromstring(archive.read(book)).iter():
        if _name(sheet) == "sheet":
            kind, part = parts[_attribute(sheet, "id")]
            found.append((sheet.get("name", ""), part if kind == "worksheet" else None))
    return found, next((part for kind, part in parts.values() if kind == "sharedStrings"), None)


def sheet_names(content: bytes) -> list[str]:
    """Names of a workbook's sheets in its own order.

    All parts are read to their end, so a file that was cut off or damaged is found here.
    Raises UnreadableWorkbook.
    """
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            found, texts = _sheets(archive)
            for part in {texts, *(part for _, part in found)} - {None}:
                with archive.open(part) as file:
                    expat.ParserCreate().ParseFile(file)
            return [name for name, _ in found]
    except zipfile.BadZipFile:
        encrypted = content.startswith(b"\xd0\xcf\x11\xe0\xa1\xb1\x1a\xe1")
        raise UnreadableWorkbook("encrypted or not .xlsx" if encrypted else "no complete zip archive") from None
    except (KeyError, StopIteration) as error:
        raise UnreadableWorkbook(f"a part is missing: {error}") from None
    except (ET.ParseError, expat.ExpatError, EOFError, OSError, RuntimeError, ValueError, zlib.error) as error:
        raise UnreadableWorkbook(f"damaged: {error}") from None


def _text(item: ET.Element) -> str:
    """A text with its formatting runs joined, without phonetic hints."""
    parts = []
    for child in item:
        if _name(child) == "t":
            parts.append(child.text or "")
        elif _name(child) == "r":
            parts += [t.text or "" for t in child if _name(t) == "t"]
    return _unescaped("".join(parts))


def _unescaped(text: str) -> str:
    return ESCAPED.sub(lambda m: chr(int(m[1], 16)), text)


def _elements(part: IO[bytes], name: str) -> Iterator[ET.Element]:
    """Elements of one name, each forgotten after its turn."""
    parents = []
    for event, element in ET.iterparse(part, ("start", "end")):
        if event == "start":
            parents.append(element)
            continue
        parents.pop()
        if _name(element) == name:
            yield element
            if parents:
                parents[-1].clear()


@lru_cache(maxsize=1 << 15)
def column_number(reference: str) -> int:
    """1 for A1, 27 for AA1."""
    number = 0
    for letter in reference.upper():
        if not "A" <= letter <= "Z":
            break
        number = number * 26 + ord(letter) - 64
    return number


def cells(content: bytes, sheet_no: int) -> Iterator[tuple[int, int, str, str | None]]:
    """(row, column, type, value) of each cell of one sheet that holds a value or a formula.

    Types are those the file states, `n` where it states none. Texts come as they are,
    other values unchanged; a formula gives its stored result or None. `sheet_no` counts
    from 1. Raises UnreadableWorkbook where a shared text is missing.
    """
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        found, shared = _sheets(archive)
        texts = []
        if shared:
            with archive.open(shared) as part:
                texts = [_text(item) for item in _elements(part, "si")]
        if found[sheet_no - 1][1]:
            with archive.open(found[sheet_no - 1][1]) as part:
                yield from _sheet_cells(part, texts)


def _sheet_cells(sheet: IO[bytes], texts: list[str]) -> Iterator[tuple[int, int, str, str | None]]:
    """Cells straight from the parser's events, as building elements for each of a sheet's
    millions of cells takes several times longer."""
    found, path, inside = [], [], {}
    row_no = column = 0
    kind, into = "n", None

    def start(tag: str, attributes: dict[str, str]) -> None:
        nonlocal row_no, column, kind, into
        name, into = tag.rpartition(":")[2], None
        if not path and name != "row":
            return
        path.append(name)
        depth = len(path)
        if depth == 1:
            row_no, column = int(attributes.get("r") or row_no + 1), 0
        elif path[1] != "c":
            return
        elif depth == 2:
            column = column_number(attributes.get("r", "").rstrip("0123456789")) or column + 1
            kind = attributes.get("t", "n")
            inside.clear()
        elif depth == 3:
            inside[name] = []
            into = inside[name] if name == "v" else None
        elif name == "t" and path[2:-1] in (["is"], ["is", "r"]):
            into = inside["is"]

    def characters(data: str) -> None:
        if into is not None:
            into.append(data)

    def end(tag: str) -> None:
        nonlocal into
        into = None
        if len(path) == 2 and path[1] == "c":
            value = "".join(inside.get("v", ()))
            if kind == "inlineStr" and "is" in inside:
                found.append((row_no, column, kind, _unescaped("".join(inside["is"]))))
            elif value and kind == "s":
                try:
                    found.append((row_no, column, kind, texts[int(value)]))
                except (IndexError, ValueError):
                    raise UnreadableWorkbook(f"no shared text {value}") from None
            elif value or (kind == "str" and "v" in inside):
                found.append((row_no, column, kind, value))
            elif "f" in inside:
                found.append((row_no, column, kind, None))
        if path:
            path.pop()

    parser = expat.ParserCreate()
    parser.buffer_text = True
    parser.StartElementHandler, parser.CharacterDataHandler, parser.EndElementHandler = start, characters, end
    while data := sheet.read(1 << 16):
        parser.Parse(data)
        yield from found
        found.clear()
    parser.Parse(b"", True)
    yield from found


def column_letters(number: int) -> str:
    letters = ""
    while number:
        number, rest = divmod(number - 1, 26)
        letters = chr(65 + rest) + letters
    return letters


def written_text(text: str) -> str:
    """A text as it stands in a part; `_text` reads it back unchanged."""
    return UNWRITABLE.sub(lambda m: f"_x{ord(m[0]):04X}_", text).translate(MARKUP)


def write_workbook(file, rows: Iterable[list], sheet_name: str = "Sheet1") -> int:
    """Write rows of texts, numbers and None as a workbook of one sheet to a binary file;
    return their number. None leaves a cell out."""
    parts = {
        "[Content_Types].xml": f'<Types xmlns="{PACKAGE}/content-types"><Default Extension="rels" '
        'ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
        f'<Override PartName="/xl/workbook.xml" ContentType="{TYPES}.sheet.main+xml"/>'
        f'<Override PartName="/xl/worksheets/sheet1.xml" ContentType="{TYPES}.worksheet+xml"/></Types>',
        "_rels/.rels": f'<Relationships xmlns="{PACKAGE}/relationships"><Relationship Id="rId1" '
        f'Type="{OFFICE}/officeDocument" Target="xl/workbook.xml"/></Relationships>',
        "xl/workbook.xml": f'<workbook xmlns="{MAIN}" xmlns:r="{OFFICE}"><sheets>'
        f'<sheet name="{written_text(sheet_name)}" sheetId="1" r:id="rId1"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": f'<Relationships xmlns="{PACKAGE}/relationships"><Relationship Id="rId1" '
        f'Type="{OFFICE}/worksheet" Target="worksheets/sheet1.xml"/></Relationships>',
    }
    count, letters = 0, {}
    with zipfile.ZipFile(file, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in parts.items():
            archive.writestr(name, HEADER + text)
        with archive.open("xl/worksheets/sheet1.xml", "w", force_zip64=True) as sheet:
            sheet.write(f'{HEADER}<worksheet xmlns="{MAIN}"><sheetData>'.encode())
            for count, row in enumerate(rows, 1):
                line = [f'<row r="{count}">']
                for column, value in enumerate(row, 1):
                    if value is None:
                        continue
                    at = f"{letters.setdefault(column, column_letters(column))}{count}"
                    if isinstance(value, str):
                        text = written_text(value)
                        line.append(f'<c r="{at}" t="inlineStr"><is><t xml:space="preserve">{text}</t></is></c>')
                    else:
                        line.append(f'<c r="{at}"><v>{value}</v></c>')
                sheet.write(("".join(line) + "</row>").encode())
            sheet.write(b"</sheetData></worksheet>")
    return count
