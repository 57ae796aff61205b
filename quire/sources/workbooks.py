"""Spreadsheet workbooks (``.xlsx``): one named worksheet of every workbook
in a folder becomes sheet rows.

Workbooks are zip files of XML parts; each file is opened by one task as a
seekable file and its worksheet parsed incrementally with the standard
library in ``mapInPandas``.
The output is long (``sheet, row_no, column, value``) so workbooks with
different headers can share one DataFrame; ``pivot_rows`` turns it wide.
"""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Sequence
from xml.etree import ElementTree as ET

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships"}
_REL_NS = "{http://schemas.openxmlformats.org/package/2006/relationships}"


def _column_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _sheet_part(zf: zipfile.ZipFile, worksheet: str | None) -> str | None:
    book = ET.fromstring(zf.read("xl/workbook.xml"))
    rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    targets = {r.get("Id"): r.get("Target") for r in rels.iter(f"{_REL_NS}Relationship")}
    for sheet in book.iter(f"{{{_NS['m']}}}sheet"):
        if worksheet is None or sheet.get("name") == worksheet:
            target = targets[sheet.get(f"{{{_NS['r']}}}id")]
            return target.lstrip("/") if target.startswith("/") else "xl/" + target
    return None


def iter_workbook_rows(fileobj, worksheet: str | None):
    """Cell text of one worksheet as rows of strings (first row = header),
    produced one row at a time: the worksheet part is parsed incrementally
    and each row element is released once read. Only the shared-string
    table is held whole, as the format requires."""
    m = f"{{{_NS['m']}}}"
    with zipfile.ZipFile(fileobj) as zf:
        shared: list[str] = []
        if "xl/sharedStrings.xml" in zf.namelist():
            with zf.open("xl/sharedStrings.xml") as part:
                for _, si in ET.iterparse(part):
                    if si.tag == m + "si":
                        shared.append("".join(t.text or "" for t in si.iter(m + "t")))
                        si.clear()
        part_name = _sheet_part(zf, worksheet)
        if part_name is None:
            return
        with zf.open(part_name) as part:
            for _, row in ET.iterparse(part):
                if row.tag != m + "row":
                    continue
                cells: dict[int, str] = {}
                for c in row.iter(m + "c"):
                    kind = c.get("t")
                    if kind == "inlineStr":
                        text = "".join(t.text or "" for t in c.iter(m + "t"))
                    else:
                        v = c.find("m:v", _NS)
                        text = "" if v is None or v.text is None else v.text
                        if kind == "s" and text != "":
                            text = shared[int(text)]
                    cells[_column_index(c.get("r"))] = text
                row.clear()
                width = max(cells) + 1 if cells else 0
                yield [cells.get(i, "") for i in range(width)]


def parse_workbook(data: bytes, worksheet: str | None) -> list[list[str]]:
    """All rows of one worksheet of a workbook held in memory."""
    return list(iter_workbook_rows(io.BytesIO(data), worksheet))


# Cells per output batch of the workbook reader.
CELLS_PER_BATCH = 200_000


def read_workbooks(spark: SparkSession, paths: Sequence[str], worksheet: str | None = None) -> DataFrame:
    """Long rows ``sheet, row_no, column, value`` for the named worksheet of
    every workbook (the first worksheet when ``worksheet`` is None). The
    listing reads no bytes; each task opens its workbooks as seekable files
    and emits cells in bounded batches."""
    def parse(batches):
        import pandas as pd
        from quire.session import python_filesystem
        columns = ["sheet", "row_no", "column", "value"]
        for pdf in batches:
            out = []
            for path in pdf["path"]:
                filesystem, local = python_filesystem(path)
                with filesystem.open_input_file(local) as f:
                    rows = iter_workbook_rows(f, worksheet)
                    header = next(rows, None)
                    if header is None:
                        continue
                    for i, row in enumerate(rows, start=1):
                        if not any(cell != "" for cell in row):
                            continue
                        for j, name in enumerate(header):
                            out.append((path, i, name, row[j] if j < len(row) else ""))
                        if len(out) >= CELLS_PER_BATCH:
                            yield pd.DataFrame(out, columns=columns)
                            out = []
            if out:
                yield pd.DataFrame(out, columns=columns)
    files = spark.read.format("binaryFile").load(list(paths)).select("path")
    return files.mapInPandas(parse, "sheet string, row_no long, column string, value string")


def pivot_rows(long_rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Wide sheet rows with the given columns (missing cells NULL)."""
    return (long_rows.groupBy("sheet", "row_no").pivot("column", list(columns))
            .agg(F.first("value")))
