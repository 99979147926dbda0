"""Reading the first sheet of many spreadsheet workbooks (``.xlsx``) in parallel.

Each workbook is one row of Spark's ``binaryFile`` source and is decoded on
an executor as a stream of rows, however long its sheet is: the first sheet is found
through the workbook's relationships, shared strings and inline strings are
resolved, missing cells are NULL, and numbers are returned as text (whole
numbers without a decimal point, so a day serial such as 45352 stays
recognisable). Every column comes back as text with the workbook's base name
in ``source_file``; typing is left to the caller.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
from collections.abc import Iterator, Sequence
from itertools import islice
from typing import IO
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


NS = {
    "m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
    "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
    "rel": "http://schemas.openxmlformats.org/package/2006/relationships",
}
_REF = re.compile(r"([A-Z]+)")


def _column_index(ref: str) -> int:
    letters = _REF.match(ref).group(1)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _number_text(v: str) -> str:
    x = float(v)
    return str(int(x)) if x.is_integer() and abs(x) < 1e15 else repr(x)


def _first_sheet_path(zf: zipfile.ZipFile) -> str:
    wb = ET.fromstring(zf.read("xl/workbook.xml"))
    sheet = wb.find("m:sheets/m:sheet", NS)
    rid = sheet.get(f"{{{NS['r']}}}id")
    rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.findall("rel:Relationship", NS):
        if rel.get("Id") == rid:
            target = rel.get("Target")
            return target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
    raise ValueError("workbook has no first sheet")


def _elements(stream: IO[bytes], parent: str, child: str) -> Iterator[ET.Element]:
    """The ``child`` elements of ``parent`` one by one; each is forgotten once the next is asked for."""
    holder = None
    for event, element in ET.iterparse(stream, ("start", "end")):
        if event == "start" and element.tag == f"{{{NS['m']}}}{parent}":
            holder = element
        elif event == "end" and element.tag == f"{{{NS['m']}}}{child}" and holder is not None:
            yield element
            holder.clear()


def _all_text(element: ET.Element) -> str:
    return "".join(t.text or "" for t in element.iter(f"{{{NS['m']}}}t"))


def sheet_rows(content: bytes) -> Iterator[list[str | None]]:
    """The rows of the first sheet as lists of text (NULL for empty cells), read as they are asked for.

    Only the packed file, its shared strings and the current row are held.
    """
    with zipfile.ZipFile(io.BytesIO(content)) as workbook:
        shared: list[str] = []
        if "xl/sharedStrings.xml" in workbook.namelist():
            with workbook.open("xl/sharedStrings.xml") as strings:
                shared = [_all_text(item) for item in _elements(strings, "sst", "si")]
        with workbook.open(_first_sheet_path(workbook)) as sheet:
            for row in _elements(sheet, "sheetData", "row"):
                values: dict[int, str | None] = {}
                for place, cell in enumerate(row.findall("m:c", NS)):
                    ref = cell.get("r")
                    values[_column_index(ref) if ref else place] = _cell_text(cell, shared)
                yield [values.get(i) for i in range(max(values, default=-1) + 1)]


def _cell_text(cell: ET.Element, shared: list[str]) -> str | None:
    kind, value = cell.get("t", "n"), cell.findtext("m:v", None, NS)
    if kind == "inlineStr":
        return _all_text(cell)
    if not value:
        return None
    if kind == "s":
        return shared[int(value)]
    if kind == "n":
        return _number_text(value)
    if kind == "b":
        return "TRUE" if value == "1" else "FALSE"
    return value


def _decode(columns: Sequence[str], rows_at_once: int = 10_000):
    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"], strict=True):
                rows = sheet_rows(bytes(content))
                header = next(rows, [])
                where = [header.index(name) if name in header else len(header) for name in columns]
                filled = (row for row in rows if any(value is not None for value in row))
                while some := list(islice(filled, rows_at_once)):
                    data = [[row[i] if i < min(len(row), len(header)) else None for i in where] for row in some]
                    yield pd.DataFrame(data, columns=list(columns), dtype=object).assign(source_file=posixpath.basename(path))

    return decode


def _headers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        heads = [[h for h in next(sheet_rows(bytes(content)), []) if h is not None] for content in batch["content"]]
        yield pd.DataFrame({"path": batch["path"], "header": heads})


def scan_workbooks(
    spark: SparkSession, folder: str, columns: Sequence[str] | None = None, extension: str = "xlsx"
) -> DataFrame:
    """First sheet of every ``.xlsx`` file directly in ``folder``, columns matched by header name.

    Without ``columns``, a first pass reads the header rows and the result has
    every header seen, in first-seen order by path. Workbooks are decoded in parallel,
    one task handling a share of the files, row by row.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*.{extension}")
        .option("recursiveFileLookup", "false")
        .load(folder)
        .select("path", "content")
    )
    if columns is None:
        heads = files.mapInPandas(_headers, "path string, header array<string>")
        names = heads.select("path", F.posexplode("header").alias("place", "name")).groupBy("name")
        first = names.agg(F.min(F.struct("path", "place")).alias("first")).orderBy("first")
        columns = [r["name"] for r in first.collect()]
    schema = T.StructType([T.StructField(c, T.StringType()) for c in [*columns, "source_file"]])
    return files.mapInPandas(_decode(list(columns)), schema)
