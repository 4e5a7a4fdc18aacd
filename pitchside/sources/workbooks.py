"""Reading evaluator workbooks (XLSX) into one table.

Spark has no XLSX source.  Workbooks are read as binary files and decoded in
Arrow batches with ``mapInPandas``, one workbook per row, so a folder of
workbooks is decoded in parallel across tasks.  The decoder reads the sheet
list, shared and inline strings, numbers and sparse cells from the workbook's
XML parts with the standard library.
"""

from __future__ import annotations

import io
import posixpath
import re
import xml.etree.ElementTree as ET
import zipfile

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from pitchside.functions.text import clean_names
from pitchside.session import ship_python_code

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"
_PKG_REL = "http://schemas.openxmlformats.org/package/2006/relationships"

# Columns of an evaluation sheet, by cleaned header name.
EVALUATION_FIELDS = ("player_first_name", "player_last_name", "rating", "evaluator", "comments")

WORKBOOK_ROWS = T.StructType(
    [
        T.StructField("workbook", T.StringType()),
        T.StructField("sheet", T.StringType()),
        T.StructField("sheet_row", T.IntegerType()),
        T.StructField("player_first_name", T.StringType()),
        T.StructField("player_last_name", T.StringType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("evaluator", T.StringType()),
        T.StructField("comments", T.StringType()),
    ]
)


def _column_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n


def _text(node) -> str:
    return "".join(t.text or "" for t in node.iter("{%s}t" % _NS["m"]))


def sheet_names(book: zipfile.ZipFile) -> list[tuple[str, str]]:
    """(sheet name, part path) in workbook order."""
    wb = ET.fromstring(book.read("xl/workbook.xml"))
    rels = ET.fromstring(book.read("xl/_rels/workbook.xml.rels"))
    targets = {r.get("Id"): r.get("Target") for r in rels.iter("{%s}Relationship" % _PKG_REL)}
    out = []
    for s in wb.iter("{%s}sheet" % _NS["m"]):
        target = targets[s.get(_REL)]
        part = target.lstrip("/") if target.startswith("/") else posixpath.normpath(
            posixpath.join("xl", target)
        )
        out.append((s.get("name"), part))
    return out


def read_sheet(book: zipfile.ZipFile, part: str) -> dict[int, dict[int, object]]:
    """Cell values by row number and column number (1-based)."""
    shared: list[str] = []
    if "xl/sharedStrings.xml" in book.namelist():
        sst = ET.fromstring(book.read("xl/sharedStrings.xml"))
        shared = [_text(si) for si in sst.iter("{%s}si" % _NS["m"])]
    rows: dict[int, dict[int, object]] = {}
    root = ET.fromstring(book.read(part))
    for row in root.iter("{%s}row" % _NS["m"]):
        r = int(row.get("r"))
        cells = rows.setdefault(r, {})
        for c in row.iter("{%s}c" % _NS["m"]):
            kind = c.get("t", "n")
            v = c.find("m:v", _NS)
            if kind == "inlineStr":
                value = _text(c)
            elif v is None or v.text is None:
                value = None
            elif kind == "s":
                value = shared[int(v.text)]
            elif kind in ("str", "e"):
                value = v.text
            elif kind == "b":
                value = v.text == "1"
            else:
                value = float(v.text)
            cells[_column_index(c.get("r"))] = value
    return rows


def _clean_text(value) -> str | None:
    if value is None:
        return None
    if isinstance(value, float):
        text = repr(value)[:-2] if value.is_integer() else repr(value)
    else:
        text = str(value)
    text = text.strip()
    return text or None


def _as_double(value) -> float | None:
    if value is None or isinstance(value, bool):
        return None
    if isinstance(value, float):
        return value
    try:
        return float(str(value).strip())
    except ValueError:
        return None


def decode_workbook(
    content: bytes, workbook: str, sheet: str | None, all_sheets: bool = False
) -> list[tuple]:
    """Rows of one workbook's chosen sheet: the first one, or the one named
    ``sheet``; with ``all_sheets`` every sheet, each row ending with the
    sheet's 1-based position."""
    with zipfile.ZipFile(io.BytesIO(content)) as book:
        sheets = sheet_names(book)
        if all_sheets:
            out = []
            for index, (name, part) in enumerate(sheets, start=1):
                rows = _sheet_rows(read_sheet(book, part), workbook, name)
                out.extend(r + (index,) for r in rows)
            return out
        if not sheets:
            return []
        if sheet is None:
            chosen = sheets[0]
        else:
            named = [s for s in sheets if s[0] == sheet]
            if not named:
                return []
            chosen = named[0]
        cells = read_sheet(book, chosen[1])
    return _sheet_rows(cells, workbook, chosen[0])


def _sheet_rows(cells: dict, workbook: str, sheet_name: str) -> list[tuple]:
    header = cells.get(1, {})
    positions = sorted(header)
    names = clean_names([str(header[p]) if header[p] is not None else "" for p in positions])
    column_of = dict(zip(names, positions))
    out = []
    for r in sorted(cells):
        if r == 1:
            continue
        row = cells[r]
        values = {f: row.get(column_of[f]) if f in column_of else None for f in EVALUATION_FIELDS}
        out.append(
            (
                workbook,
                sheet_name,
                r,
                _clean_text(values["player_first_name"]),
                _clean_text(values["player_last_name"]),
                _as_double(values["rating"]),
                _clean_text(values["evaluator"]),
                _clean_text(values["comments"]),
            )
        )
    return out


def _relative(path: str, base: str) -> str:
    marker = base.split("://", 1)[-1].lstrip("/")
    idx = path.find(marker)
    return path[idx + len(marker):].lstrip("/") if idx >= 0 else path


def _workbook_files(spark: SparkSession, root: str) -> DataFrame:
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.xlsx")
        .option("recursiveFileLookup", "true")
        .load(root)
        .select("path", "content")
    )


def read_evaluation_workbooks(
    spark: SparkSession, root: str, sheet: str | None = None
) -> DataFrame:
    """Rows of every ``*.xlsx`` under ``root``: each workbook's first sheet
    (``sheet=None``) or the sheet with that name; workbooks lacking it add nothing.

    ``workbook`` is the file path relative to ``root``.  Text is trimmed and
    empty text is null; ratings are doubles.  ``sheet="first"`` is the same as
    ``None``.
    """
    if sheet == "first":
        sheet = None
    ship_python_code()
    files = _workbook_files(spark, root)
    base = root.rstrip("/")

    def decode(batches):
        for pdf in batches:
            rows = []
            for path, content in zip(pdf["path"], pdf["content"]):
                rows.extend(decode_workbook(bytes(content), _relative(path, base), sheet))
            yield pd.DataFrame(rows, columns=WORKBOOK_ROWS.fieldNames(), dtype=object)

    return files.mapInPandas(decode, WORKBOOK_ROWS)


ALL_SHEET_ROWS = T.StructType(WORKBOOK_ROWS.fields + [T.StructField("sheet_index", T.IntegerType())])

# Evaluation workbooks are exported as CLUB/evaluations_SEASON_N_TOKEN.xlsx.
_CLUB = r"^([^/]+)/"
_SEASON = r"evaluations_([0-9]{4})_"


def evaluations_from_workbooks(spark: SparkSession, root: str) -> DataFrame:
    """Every sheet of every workbook under ``root`` as an evaluations table
    (the declared evaluations schema), with club and season taken from the
    workbook's path and the sheet's position as sheet_index."""
    from pyspark.sql import functions as F

    from pitchside.sources.tables import EVALUATIONS

    ship_python_code()
    files = _workbook_files(spark, root)
    base = root.rstrip("/")

    def decode(batches):
        for pdf in batches:
            rows = []
            for path, content in zip(pdf["path"], pdf["content"]):
                rows.extend(
                    decode_workbook(bytes(content), _relative(path, base), None, all_sheets=True)
                )
            yield pd.DataFrame(rows, columns=ALL_SHEET_ROWS.fieldNames(), dtype=object)

    rows = files.mapInPandas(decode, ALL_SHEET_ROWS).withColumns(
        {
            "club": F.regexp_extract("workbook", _CLUB, 1),
            "season_year": F.regexp_extract("workbook", _SEASON, 1).cast("int"),
        }
    )
    return rows.select(*EVALUATIONS.fieldNames())
