"""Workbook ingest: typed rows agree with the CSV conversion of the same sheet."""

import datetime as dt
import zipfile
from io import BytesIO

import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shopstream.operators import records as rec
from shopstream.plans import workbook_jobs as wj
from shopstream.schema import SALES_FIELDS
from shopstream.sources import workbooks


def test_converted_lines_decode_to_the_typed_rows(spark, data_root):
    tables = f"{data_root}/odd"
    typed = wj.workbook_rows(spark, tables)
    position = F.row_number().over(Window.partitionBy("path").orderBy("sheet_row"))
    numbered = typed.withColumn("line_number", position.cast("long"))
    lines = wj.workbook_to_indexed_csv(spark, tables).where(F.col("line_number") > 0)
    decoded = rec.decode_text_column(lines, F.col("line"), F.lit(True), ["path", "line_number"])
    assert numbered.count() == lines.count()
    # Rows whose cells all fit their fields decode from the CSV line to the same values.
    errors = wj.workbook_cell_errors(spark, tables).select("path", "sheet_row").distinct()
    clean = numbered.join(errors, ["path", "sheet_row"], "left_anti")
    assert clean.count() > 0
    ok = decoded.where(F.col("cause").isNull()).select("path", "line_number", *[F.col(f).alias(f"_{f}") for f in SALES_FIELDS])
    joined = clean.join(ok, ["path", "line_number"])
    assert joined.count() == clean.count()
    for f in SALES_FIELDS:
        assert joined.where(~F.col(f).eqNullSafe(F.col(f"_{f}"))).count() == 0, f


def test_header_line_and_first_rows(spark, data_root):
    tables = f"{data_root}/sf0.001"
    lines = wj.workbook_to_indexed_csv(spark, tables).orderBy("path", "line_number").collect()
    assert lines[0].line == ",InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country"
    assert lines[1].line.startswith("0,")
    rows = wj.workbook_rows(spark, tables)
    assert rows.count() == len(lines) - 1


def test_unreadable_workbook_is_reported_not_fatal(spark, data_root):
    good = spark.read.parquet(f"{data_root}/sf0.001/sheet_files.parquet")
    # A made-up broken file next to the real ones.
    broken = spark.createDataFrame(
        [("file:/landing/broken.xlsx", dt.datetime(2026, 1, 1), 3, bytearray(b"not"))], good.schema
    )
    cells = workbooks.sheet_cells(good.unionByName(broken))
    marks = cells.where(F.col("row_pos") == -1).collect()
    assert [r.path for r in marks] == ["file:/landing/broken.xlsx"]
    assert cells.where(F.col("row_pos") > 0).count() == wj.workbook_rows(spark, f"{data_root}/sf0.001").count()


def test_a_date_number_beyond_the_calendar_is_no_date(spark):
    rows = spark.createDataFrame([(20250106093000.0,), (45663.5,), (-1e300,)], "v double")
    assert [str(r[0]) for r in rows.select(wj._serial_date(F.col("v"))).collect()] == ["None", "2025-01-06 12:00:00", "None"]


def workbook(rows, texts=(), end="</sheetData></worksheet>"):
    """A made-up workbook whose sheet holds the given row elements."""
    main = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    office = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    package = "http://schemas.openxmlformats.org/package/2006/relationships"
    parts = {
        "xl/workbook.xml": f'<workbook {main} xmlns:r="{office}"><sheets><sheet name="s" r:id="x"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": f'<Relationships xmlns="{package}"><Relationship Id="x" Target="sheet.xml"/></Relationships>',
        "xl/sharedStrings.xml": f"<sst {main}>" + "".join(f"<si><t>{t}</t></si>" for t in texts) + "</sst>",
        "xl/sheet.xml": f"<worksheet {main}><sheetData>" + "".join(rows) + end,
    }
    file = BytesIO()
    with zipfile.ZipFile(file, "w", zipfile.ZIP_DEFLATED) as book:
        for name, part in parts.items():
            book.writestr(name, part)
    return file.getvalue()


def files(spark, contents):
    rows = [(f"{i}.xlsx", dt.datetime(2026, 1, 1), 0, content) for i, content in enumerate(contents)]
    return spark.createDataFrame(rows, "path string, modificationTime timestamp, length long, content binary")


@pytest.mark.parametrize("in_memory", [1000, 1 << 24])
def test_rows_and_texts_pass_through_scratch_files(monkeypatch, in_memory):
    monkeypatch.setattr(workbooks, "IN_MEMORY", in_memory)
    monkeypatch.setattr(workbooks, "ROWS_PER_BATCH", 300)
    texts = [f"é{i}" for i in range(700)]
    rows = [f'<row><c t="s"><v>{(i * 37) % 700}</v></c><c><v>{i}.50</v></c></row>' + "<row/>" * (i % 2) for i in range(1000)]
    batch = pa.RecordBatch.from_pylist([{"path": "a", "content": workbook(rows, texts)}])
    got = pa.Table.from_batches(workbooks._parse_files([batch])).to_pylist()
    assert [(r["A_text"], r["B_text"]) for r in got] == [(texts[(i * 37) % 700], f"{i}.5") for i in range(1000)]
    assert [r["line_number"] for r in got] == list(range(1000))
    assert [r["row_pos"] for r in got] == [i + i // 2 for i in range(1000)]


def test_a_workbook_broken_at_its_end_gives_none_of_its_rows(spark):
    rows = ["<row><c><v>1</v></c></row>"] * 20_000
    cells = workbooks.sheet_cells(files(spark, [workbook(rows, end=""), workbook(rows[:3]), None, b""])).collect()
    assert sorted((r.path, r.row_pos) for r in cells) == [("0.xlsx", -1), ("1.xlsx", 0), ("1.xlsx", 1), ("1.xlsx", 2), ("2.xlsx", -1), ("3.xlsx", -1)]


def test_only_quantities_that_are_not_whole_are_errors(spark, tmp_path):
    values = ["7", "3000000000", "1e300", "2.5"]
    rows = ["<row/>"] + [f'<row r="{i}"><c r="A1"><v>1</v></c><c r="B1"><v>1</v></c><c r="D1"><v>{v}</v></c><c r="H1"><v>1</v></c></row>' for i, v in enumerate(values, 2)]
    files(spark, [workbook(rows)]).write.parquet(str(tmp_path / "sheet_files.parquet"))
    assert [tuple(r) for r in wj.workbook_cell_errors(spark, str(tmp_path)).collect()] == [("0.xlsx", 5, "Quantity", "2.5")]
    lines = wj.workbook_lines(spark, str(tmp_path)).orderBy("line_number").collect()
    assert [(r.line_number, r.line) for r in lines][:2] == [(1, "0,1,1,,7,,,,1"), (2, "1,1,1,,3000000000,,,,1")]
