"""Jobs over workbook files: typed rows, cell validation, CSV conversion and
the home segmentation with one workbook per batch."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.functions.encode import csv_text
from shopstream.operators.indexing import dense_index
from shopstream.plans.export_jobs import write_exports_by_file
from shopstream.plans.segmentation import segment_batches
from shopstream.schema import HOME_COUNTRY, SALES_FIELDS
from shopstream.session import new_run_dir
from shopstream.sources.feed import table_path
from shopstream.sources.workbooks import COLUMNS, FIELD_COLUMN, read_sheet_files, sheet_cells

ROW_KEY = ["path", "sheet_row"]
DATE_TEXT = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"


def _kind(field: str) -> Column:
    return F.col(f"{FIELD_COLUMN[field]}_kind")


def _raw(field: str) -> Column:
    return F.col(f"{FIELD_COLUMN[field]}_raw")


def _is_number(field: str) -> Column:
    return _kind(field).isin("number", "date")


def _number(field: str) -> Column:
    return F.when(_is_number(field), _raw(field).try_cast("double"))


def _identifier(field: str) -> Column:
    """Text as stored; a number cell as its integer digits."""
    digits = F.regexp_extract(_raw(field).try_cast("decimal(38,10)").cast("string"), r"^(-?\d+)", 1)
    return F.when(_kind(field) == "text", _raw(field)).when(_is_number(field), F.nullif(digits, F.lit("")))


def _whole_quantity() -> Column:
    value = _number("Quantity")
    return F.when(value == F.floor(value), value.try_cast("int"))


def _serial_date(value: Column) -> Column:
    """Days since 1899-12-30 as a date; NULL outside the years 1 to 9999."""
    value = F.when(value.between(-693_593, 2_958_465), value)
    seconds = F.floor(value * F.lit(86400.0) + F.lit(0.5)).cast("long")
    days = F.floor(seconds / F.lit(86400)).cast("int")
    rest = (seconds - days.cast("long") * F.lit(86400)).cast("int")
    base = F.lit("1899-12-30 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("SECOND", rest, F.timestamp_add("DAY", days, base))


def _invoice_date() -> Column:
    text = _raw("InvoiceDate")
    parsed = F.when(text.rlike(DATE_TEXT), text.try_cast("timestamp_ntz"))
    return F.when(_is_number("InvoiceDate"), _serial_date(_number("InvoiceDate"))).when(
        _kind("InvoiceDate") == "text", parsed
    )


def _unit_price() -> Column:
    price = F.round(_raw("UnitPrice").try_cast("decimal(38,10)"), 2)
    return F.when(_is_number("UnitPrice") & (F.abs(price) < F.lit(100000000)), price.cast("decimal(10,2)"))


def _plain_text(field: str) -> Column:
    return F.when(_kind(field).isNotNull(), F.col(f"{FIELD_COLUMN[field]}_text"))


def typed_rows(cells: DataFrame) -> DataFrame:
    """Data rows (header dropped) with the eight typed sales fields."""
    data = cells.where(F.col("row_pos") > 0)
    return data.select(
        *ROW_KEY,
        _identifier("InvoiceNo").alias("InvoiceNo"),
        _identifier("StockCode").alias("StockCode"),
        _plain_text("Description").alias("Description"),
        _whole_quantity().alias("Quantity"),
        _invoice_date().alias("InvoiceDate"),
        _unit_price().alias("UnitPrice"),
        _identifier("CustomerID").alias("CustomerID"),
        _plain_text("Country").alias("Country"),
    )


def workbook_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sheet_cells(read_sheet_files(spark, table_path(tables_dir, "sheet_files")))


def workbook_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed sales rows of every workbook's first sheet."""
    return typed_rows(workbook_cells(spark, tables_dir))


def workbook_cell_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every data cell whose content does not fit its field; a workbook that
    cannot be read at all is listed once with field ``file``."""
    cells = workbook_cells(spark, tables_dir)
    unreadable = cells.where(F.col("row_pos") == -1).select(
        *ROW_KEY, F.lit("file").alias("field"), F.col("A_raw").alias("cell_text")
    )
    data = cells.where(F.col("row_pos") > 0)
    whole = _number("Quantity") % 1 == 0  # also beyond the range of the typed column
    date_text_ok = _raw("InvoiceDate").rlike(DATE_TEXT) & _raw("InvoiceDate").try_cast("timestamp_ntz").isNotNull()
    checks = [
        ("Quantity", _kind("Quantity").isNotNull() & ~F.coalesce(whole, F.lit(False))),
        ("InvoiceDate", _kind("InvoiceDate").isNotNull() & ~_is_number("InvoiceDate") & ~F.coalesce(date_text_ok, F.lit(False))),
        ("UnitPrice", _kind("UnitPrice").isNotNull() & ~_is_number("UnitPrice")),
        ("InvoiceNo", _kind("InvoiceNo").isNull()),
        ("StockCode", _kind("StockCode").isNull()),
        ("Country", _kind("Country").isNull()),
    ]
    failures = F.filter(
        F.array(*[F.when(cond, F.struct(F.lit(name).alias("field"), _raw(name).alias("cell_text"))) for name, cond in checks]),
        lambda x: x.isNotNull(),
    )
    listed = data.select(*ROW_KEY, F.explode(failures).alias("_f")).select(*ROW_KEY, "_f.field", "_f.cell_text")
    return listed.unionByName(unreadable)


def _customer_text() -> Column:
    """Column G as a float column is written: whole numbers end in '.0'."""
    text = F.col("G_text")
    return F.when(_kind("CustomerID") == "number", F.when(text.contains("."), text).otherwise(F.concat(text, F.lit(".0")))).otherwise(text)


def workbook_to_indexed_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write one indexed CSV export per workbook to the shared folder and
    return their lines."""
    lines = workbook_lines(spark, tables_dir)
    write_exports_by_file(lines, new_run_dir(spark, "workbook-exports"))
    return lines


def workbook_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each workbook's first sheet as the lines of an indexed CSV export."""
    return export_lines(workbook_cells(spark, tables_dir))


def export_lines(cells: DataFrame) -> DataFrame:
    """``path, line_number, line``: the header and the numbered data rows of every sheet."""
    texts = [csv_text(F.col(f"{c}_text")) for c in COLUMNS]
    header = F.concat_ws(",", F.lit(""), *texts)
    fields = [csv_text(_customer_text()) if c == FIELD_COLUMN["CustomerID"] else text for c, text in zip(COLUMNS, texts)]
    data = F.concat_ws(",", (F.col("line_number") - 1).cast("string"), *fields)
    return cells.where(F.col("row_pos") >= 0).select("path", "line_number", F.when(F.col("row_pos") == 0, header).otherwise(data).alias("line"))


def segment_workbooks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The home segmentation with one workbook per batch, in path order."""
    files = read_sheet_files(spark, table_path(tables_dir, "sheet_files"))
    paths = dense_index(files.select("path"), ["path"], "batch_id")
    n_files = paths.count()
    rows = typed_rows(sheet_cells(files)).join(paths, "path")
    home = rows.where(F.col("Description").isNotNull() & (F.col("Country") == F.lit(HOME_COUNTRY)))
    labelled = segment_batches(home, 0, n_files).labelled
    return labelled.select("batch_id", *ROW_KEY, *SALES_FIELDS[:-1], "prediction")
