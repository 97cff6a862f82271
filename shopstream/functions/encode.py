"""Column expressions that write typed sales fields as CSV text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def csv_text(text: Column) -> Column:
    """A text field: quoted, with inner quotes doubled, when it holds a comma,
    a double quote, CR or LF; NULL as an empty field."""
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.coalesce(F.when(text.rlike('[,"\\r\\n]'), quoted).otherwise(text), F.lit(""))


def encode_fields() -> list[Column]:
    """The eight sales fields in wire order and format: integer digits,
    'yyyy-MM-dd HH:mm:ss' dates, prices with two decimals."""
    return [
        csv_text(F.col("InvoiceNo")),
        csv_text(F.col("StockCode")),
        csv_text(F.col("Description")),
        F.coalesce(F.col("Quantity").cast("string"), F.lit("")),
        F.coalesce(F.substring(F.col("InvoiceDate").cast("timestamp_ntz").cast("string"), 1, 19), F.lit("")),
        F.coalesce(F.col("UnitPrice").cast("decimal(10,2)").cast("string"), F.lit("")),
        csv_text(F.col("CustomerID")),
        csv_text(F.col("Country")),
    ]
