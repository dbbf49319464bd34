"""Workbook files (.xlsx) read into a positional cell grid, in parallel across files.

A workbook is a zip of XML parts.  Each file is one task: the sheet list comes
from ``xl/workbook.xml`` and its relationships, text from the shared-string
table or inline strings, and each ``<c r="B7">`` cell lands at row 6, position
1.  Numbers are kept as written (dates stay spreadsheet serials), and a row's
cells stop at its last non-empty cell.  Only values are read; formatting,
formulas and legacy ``.xls`` files are out of scope.
"""

from __future__ import annotations

import io
import re
import zipfile
import xml.etree.ElementTree as ET
from typing import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ..session import ship_package

MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"
XLSX_GLOB = "*.[xX][lL][sS][xX]"

GRID_SCHEMA = T.StructType([T.StructField("file_name", T.StringType()), T.StructField("sheet_name", T.StringType()),
                            T.StructField("row_no", T.IntegerType()),
                            T.StructField("cells", T.ArrayType(T.StringType(), True))])

_REF = re.compile(r"^([A-Z]+)(\d+)$")


def column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{MAIN}t"))


def shared_strings(zf: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in zf.namelist():
        return []
    root = ET.fromstring(zf.read("xl/sharedStrings.xml"))
    return [_text(si) for si in root.iter(f"{MAIN}si")]


def sheet_parts(zf: zipfile.ZipFile) -> list[tuple[str, str]]:
    """(sheet name, part path) in workbook order."""
    book = ET.fromstring(zf.read("xl/workbook.xml"))
    rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    targets = {r.get("Id"): r.get("Target") for r in rels.iter(f"{PKG_REL}Relationship")}
    out = []
    for sheet in book.iter(f"{MAIN}sheet"):
        target = targets.get(sheet.get(f"{REL}id"), "")
        target = target.lstrip("/")
        path = target if target.startswith("xl/") else f"xl/{target}"
        out.append((sheet.get("name"), path))
    return out


def sheet_rows(zf: zipfile.ZipFile, part: str, strings: list[str]) -> Iterator[tuple[int, list]]:
    """(0-based row number, cells) for every row with at least one value."""
    with zf.open(part) as fh:
        for _, elem in ET.iterparse(fh, events=("end",)):
            if elem.tag != f"{MAIN}row":
                continue
            cells: dict[int, str] = {}
            next_col = 0
            for c in elem.iter(f"{MAIN}c"):
                ref = _REF.match(c.get("r") or "")
                col = column_index(ref.group(1)) if ref else next_col
                next_col = col + 1
                kind = c.get("t")
                if kind == "inlineStr":
                    is_node = c.find(f"{MAIN}is")
                    value = _text(is_node) if is_node is not None else None
                else:
                    v = c.find(f"{MAIN}v")
                    value = v.text if v is not None else None
                    if kind == "s" and value is not None:
                        value = strings[int(value)]
                if value is not None:
                    cells[col] = value
            row_attr = elem.get("r")
            elem.clear()
            if not cells:
                continue
            width = max(cells) + 1
            yield int(row_attr) - 1, [cells.get(i) for i in range(width)]


def parse_workbook(name: str, content: bytes) -> Iterator[tuple]:
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        strings = shared_strings(zf)
        for sheet, part in sheet_parts(zf):
            for row_no, cells in sheet_rows(zf, part, strings):
                yield name, sheet, row_no, cells


def _parse_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        out = []
        for path, content in zip(pdf["path"], pdf["content"]):
            out.extend(parse_workbook(path, bytes(content)))
            if len(out) >= 10_000:
                yield pd.DataFrame(out, columns=[f.name for f in GRID_SCHEMA.fields])
                out = []
        if out:
            yield pd.DataFrame(out, columns=[f.name for f in GRID_SCHEMA.fields])


def read_workbooks(spark: SparkSession, path: str, recursive: bool = True) -> DataFrame:
    """Cell grid ``(file_name, sheet_name, row_no, cells)`` of every .xlsx file (any case) under ``path``."""
    ship_package(spark)
    files = (spark.read.format("binaryFile").option("pathGlobFilter", XLSX_GLOB)
             .option("recursiveFileLookup", str(recursive).lower()).load(path).select("path", "content"))
    return files.mapInPandas(_parse_batches, GRID_SCHEMA)
