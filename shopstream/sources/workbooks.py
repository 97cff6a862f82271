"""Workbook (xlsx) ingest: the first sheet of every file as raw cells.

A workbook is a zip of XML parts. The executors open each file's bytes with
``zipfile`` and ``xml.etree`` inside ``mapInArrow``: the first sheet in
workbook order is found through the workbook relationships, shared strings
are resolved, and each cell is reported with its kind (text, number,
date-formatted number, boolean, error), the text stored in the file and the
text a pandas CSV export would write for it. Typing and validation happen
afterwards in Spark expressions. Work is spread by file, one workbook per
task at most.

Sheets are read row by row, so memory does not grow with them: shared strings
and finished rows lie in unnamed scratch files of the task once they exceed
``IN_MEMORY`` bytes. Rows leave the task only after the whole sheet has been
read. A workbook that cannot be read gives one row with ``row_pos`` -1 and the
reason, and none of its cells.
"""

from __future__ import annotations

import datetime as dt
import math
import re
import zipfile
import zlib
from array import array
from collections.abc import Iterator
from itertools import islice
from tempfile import SpooledTemporaryFile
from typing import IO
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from shopstream.schema import SALES_FIELDS
from shopstream.session import ship_package

#: Bytes of shared strings, and of finished rows, that a task holds in memory.
IN_MEMORY = 16 << 20
#: Sheet rows that leave a task together.
ROWS_PER_BATCH = 5000

COLUMNS = "ABCDEFGH"

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG = "{http://schemas.openxmlformats.org/package/2006/relationships}"

# Built-in number formats that show dates or times (ECMA-376 numbering).
BUILTIN_DATE_FORMATS = {14, 15, 16, 17, 18, 19, 20, 21, 22, 27, 28, 29, 30, 31, 32, 33, 34, 35, 36, 45, 46, 47, 50, 51, 52, 53, 54, 55, 56, 57, 58}

EXCEL_EPOCH = dt.datetime(1899, 12, 30)


CELLS = pa.schema(
    [("path", pa.string()), ("sheet_row", pa.int32()), ("row_pos", pa.int32()), ("line_number", pa.int64())]
    + [(f"{c}_{part}", pa.string()) for c in COLUMNS for part in ("kind", "raw", "text")]
)
UNREADABLE = (zipfile.BadZipFile, zlib.error, ElementTree.ParseError, EOFError, LookupError, ValueError, RuntimeError)


def cell_schema() -> str:
    cols = ", ".join(f"{c}_kind string, {c}_raw string, {c}_text string" for c in COLUMNS)
    return f"path string, sheet_row int, row_pos int, line_number long, {cols}"


def _is_date_format(code: str) -> bool:
    stripped = re.sub(r'"[^"]*"|\[[^\]]*\]|\\.', "", code)
    return bool(re.search(r"[dmyhs]", stripped, re.IGNORECASE))


def _text_of(node) -> str:
    """Text of a string item: its plain text or its rich-text runs; phonetic
    runs are left out."""
    parts = []
    for child in node:
        if child.tag == _MAIN + "t":
            parts.append(child.text or "")
        elif child.tag == _MAIN + "r":
            t = child.find(_MAIN + "t")
            if t is not None:
                parts.append(t.text or "")
    return "".join(parts)


def _shortest(value: float) -> str:
    """The shortest decimal that reads back to the same double; whole numbers
    without a fraction."""
    if math.isfinite(value) and value == int(value) and abs(value) < 1e16:
        return str(int(value))
    return repr(value)


def _date_text(value: float) -> str | None:
    try:
        seconds = math.floor(value * 86400 + 0.5)
        return (EXCEL_EPOCH + dt.timedelta(seconds=seconds)).strftime("%Y-%m-%d %H:%M:%S")
    except (OverflowError, ValueError):
        return None


def _column_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref)
    if letters is None:
        raise ValueError(f"cell reference {ref}")
    n = 0
    for ch in letters.group(0):
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _elements(part: IO[bytes], tag: str) -> Iterator[ElementTree.Element]:
    """Every element of that name once it is complete; earlier ones are let go."""
    parents = []
    for event, node in ElementTree.iterparse(part, ("start", "end")):
        if event == "start":
            parents.append(node)
            continue
        parents.pop()
        if node.tag == tag:
            yield node
            if parents:
                parents[-1].clear()


class SharedStrings:
    """The texts that a workbook's cells refer to by number."""

    def __init__(self, part: IO[bytes] | None = None):
        self._texts = SpooledTemporaryFile(IN_MEMORY)
        self._ends = array("q", [0])
        for item in _elements(part, _MAIN + "si") if part else ():
            self._ends.append(self._ends[-1] + self._texts.write(_text_of(item).encode()))

    def __len__(self) -> int:
        return len(self._ends) - 1

    def __getitem__(self, index: int) -> str:
        self._texts.seek(self._ends[index])
        return self._texts.read(self._ends[index + 1] - self._ends[index]).decode()


def _first_sheet_part(book: zipfile.ZipFile) -> str:
    first = ElementTree.fromstring(book.read("xl/workbook.xml")).find(f"{_MAIN}sheets/{_MAIN}sheet")
    if first is None:
        raise ValueError("no sheet")
    links = ElementTree.fromstring(book.read("xl/_rels/workbook.xml.rels")).iter(_PKG + "Relationship")
    target = {link.get("Id"): link.get("Target") for link in links}[first.get(_REL + "id")]
    return target.lstrip("/") if target.startswith("/") else "xl/" + target


def _date_styles(styles: ElementTree.Element) -> set[int]:
    """Numbers of the cell styles that show a date or time."""
    custom = {int(n.get("numFmtId")): n.get("formatCode", "") for n in styles.iter(_MAIN + "numFmt")}
    formats = [int(xf.get("numFmtId", "0")) for xf in styles.iterfind(f"{_MAIN}cellXfs/{_MAIN}xf")]
    return {i for i, f in enumerate(formats) if f in BUILTIN_DATE_FORMATS or (f in custom and _is_date_format(custom[f]))}


def parse_first_sheet(path: str, content: pa.Buffer) -> Iterator[dict]:
    """Yield one dict per sheet row that holds at least one cell.

    ``row_pos`` counts all rows of the sheet; ``line_number`` those with cells
    after the header, which has number 0.
    """
    with zipfile.ZipFile(pa.BufferReader(content)) as book:
        names = set(book.namelist())
        shared = SharedStrings(book.open("xl/sharedStrings.xml") if "xl/sharedStrings.xml" in names else None)
        date_styles = _date_styles(ElementTree.fromstring(book.read("xl/styles.xml"))) if "xl/styles.xml" in names else set()
        line = 0
        for pos, row in enumerate(_elements(book.open(_first_sheet_part(book)), _MAIN + "row")):
            cells = _row_cells(row, shared, date_styles)
            if cells:
                line += pos > 0
                yield {"path": path, "sheet_row": int(row.get("r", pos + 1)), "row_pos": pos, "line_number": line, **cells}


def _row_cells(row: ElementTree.Element, shared: SharedStrings, date_styles: set[int]) -> dict[str, str | None]:
    out = {}
    col = -1
    for c in row.iter(_MAIN + "c"):
        # A cell without a reference follows the previous one.
        col = _column_index(c.get("r")) if c.get("r") else col + 1
        if col >= len(COLUMNS):
            continue
        kind, raw, text = _cell(c, shared, date_styles)
        if kind is not None:
            letter = COLUMNS[col]
            out[f"{letter}_kind"], out[f"{letter}_raw"], out[f"{letter}_text"] = kind, raw, text
    return out


def _cell(c, shared: SharedStrings, date_styles: set[int]):
    t = c.get("t", "n")
    v = c.find(_MAIN + "v")
    if t == "inlineStr":
        node = c.find(_MAIN + "is")
        if node is None:
            return None, None, None
        text = _text_of(node)
        return "text", text, text
    if v is None or v.text is None:
        return None, None, None
    raw = v.text
    if t == "s":
        index = int(raw)
        if not 0 <= index < len(shared):
            return "error", raw, raw
        text = shared[index]
        return "text", text, text
    if t == "str":
        return "text", raw, raw
    if t == "b":
        return "bool", raw, "True" if raw == "1" else "False"
    if t == "e":
        return "error", raw, raw
    try:
        number = float(raw)
    except ValueError:
        return "text", raw, raw
    if int(c.get("s", "0")) in date_styles:
        return "date", raw, _date_text(number)
    return "number", raw, _shortest(number)


def _parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            with SpooledTemporaryFile(IN_MEMORY) as held:
                try:
                    rows = parse_first_sheet(path, content.as_buffer() or pa.py_buffer(b""))
                    with pa.ipc.new_stream(held, CELLS) as finished:
                        while part := list(islice(rows, ROWS_PER_BATCH)):
                            finished.write_batch(pa.RecordBatch.from_pylist(part, CELLS))
                except UNREADABLE as err:
                    reason = {"path": path, "sheet_row": 0, "row_pos": -1, "A_kind": "file", "A_raw": f"{type(err).__name__}: {err}"}
                    yield pa.RecordBatch.from_pylist([reason], CELLS)
                    continue
                held.seek(0)
                yield from pa.ipc.open_stream(held)


def read_sheet_files(spark: SparkSession, path: str) -> DataFrame:
    """Workbook files as (path, modificationTime, length, content) rows, as
    ``spark.read.format('binaryFile')`` gives them."""
    return spark.read.parquet(path)


def sheet_cells(files: DataFrame) -> DataFrame:
    """Raw cells of each workbook's first sheet, one row per sheet row.

    Each file is parsed on its own; files are spread over tasks one by one.
    """
    spark = files.sparkSession
    ship_package(spark)
    n = max(1, files.rdd.getNumPartitions())
    spread = files.select("path", "content").repartition(max(n, spark.sparkContext.defaultParallelism), "path")
    return spread.mapInArrow(_parse_files, cell_schema())


FIELD_COLUMN = dict(zip(SALES_FIELDS, COLUMNS))
