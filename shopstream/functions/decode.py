"""Column expressions that turn sales-line text into typed fields.

Two decodings exist:

* ``strict``: the text must be exactly one CSV record of nine fields (row
  number, then the eight sales fields) with double-quote quoting. A field that
  breaks its type rule makes the whole line malformed; the first failing rule
  is reported as the cause.
* ``positional``: the decoding of the system being replaced. The text is split
  on every comma, quotes ignored, and each token is cast leniently to NULL.

Everything is built from JVM-side functions (regular expressions, ``try_cast``)
so decoding stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# One CSV field: quoted (a doubled quote inside is a quote) or unquoted without
# commas and quotes. Possessive quantifiers keep matching linear on long text.
CSV_FIELD = r'(?:"(?:[^"]++|"")*+"|[^,"]*+)'
CSV_RECORD_9 = r"^" + CSV_FIELD + r"(?:," + CSV_FIELD + r"){8}\z"
# Each field preceded by a comma; the text gets a leading comma, so no match
# is empty and an empty first field is not skipped.
CSV_FIELD_AT = r",(" + CSV_FIELD + r")"

QUANTITY_RULE = r"^([+-]?\d++)(?:\.\d++)?\z"
DATE_RULE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"
PRICE_RULE = r"^([+-]?)0*(\d+)(?:\.(\d{1,3})\d*+)?\z"

# Causes of a malformed line, in the order they are checked.
CAUSES = ["null_value", "not_utf8", "field_count", "quantity", "invoice_date", "unit_price"]


def feed_text(value: Column) -> Column:
    """Record bytes as text with invalid UTF-8 replaced by U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


def strip_line_end(text: Column) -> Column:
    """Remove one trailing LF or CRLF."""
    return F.regexp_replace(text, r"\r?\n\z", "")


def csv_raw_fields(text: Column) -> Column:
    """The nine raw fields of a well-formed record, still quoted; NULL when
    ``text`` is not one record of exactly nine fields."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(CSV_FIELD_AT), 1)
    return F.when(text.rlike(CSV_RECORD_9), raw)


def unquote(field: Column) -> Column:
    """A raw field as text: quotes removed, doubled quotes undone, empty as NULL."""
    inner = F.regexp_replace(field.substr(F.lit(2), F.length(field) - 2), '""', '"')
    return F.nullif(F.when(field.startswith('"'), inner).otherwise(field), F.lit(""))


def strict_quantity(raw: Column) -> Column:
    return F.regexp_extract(raw, QUANTITY_RULE, 1).try_cast("int")


def strict_date(raw: Column) -> Column:
    return F.when(raw.rlike(DATE_RULE), raw.try_cast("timestamp_ntz"))


def strict_price(raw: Column) -> Column:
    """Decimal text rounded half-up to cents; NULL beyond decimal(10,2).

    Half-up rounding to two places depends only on the first three fraction
    digits, so the text is cut there before the exact decimal cast.
    """
    sign = F.regexp_extract(raw, PRICE_RULE, 1)
    whole = F.regexp_extract(raw, PRICE_RULE, 2)
    frac = F.regexp_extract(raw, PRICE_RULE, 3)
    text = F.concat(sign, whole, F.lit("."), frac, F.lit("0"))
    rounded = F.round(text.try_cast("decimal(38,4)"), 2)
    return F.when(
        raw.rlike(PRICE_RULE) & (F.abs(rounded) < F.lit(100000000)),
        rounded.cast("decimal(10,2)"),
    )


def strict_customer(raw: Column) -> Column:
    return F.regexp_replace(raw, r"\.0\z", "")


def decode_strict(raw: dict[str, Column], bad_shape: Column, value_text: Column, utf8_ok: Column) -> dict[str, Column]:
    """Typed sales fields plus ``_cause`` (NULL when the line decodes).

    ``raw`` maps each sales field to its unquoted text (NULL when empty),
    ``bad_shape`` tells that the text is not one record of nine fields,
    ``value_text`` is the raw line and ``utf8_ok`` whether its bytes were
    valid UTF-8.
    """
    quantity = strict_quantity(raw["Quantity"])
    date = strict_date(raw["InvoiceDate"])
    price = strict_price(raw["UnitPrice"])
    cause = (
        F.when(value_text.isNull(), F.lit("null_value"))
        .when(~utf8_ok, F.lit("not_utf8"))
        .when(bad_shape, F.lit("field_count"))
        .when(raw["Quantity"].isNotNull() & quantity.isNull(), F.lit("quantity"))
        .when(raw["InvoiceDate"].isNotNull() & date.isNull(), F.lit("invoice_date"))
        .when(raw["UnitPrice"].isNotNull() & price.isNull(), F.lit("unit_price"))
    )
    return {
        "InvoiceNo": raw["InvoiceNo"],
        "StockCode": raw["StockCode"],
        "Description": raw["Description"],
        "Quantity": quantity,
        "InvoiceDate": date,
        "UnitPrice": price,
        "CustomerID": strict_customer(raw["CustomerID"]),
        "Country": raw["Country"],
        "_cause": cause,
    }


# Lenient integer: optional surrounding white space and sign, digits, and an
# optional fraction that is dropped.
LENIENT_INT = r"^\s*([+-]?\d+)(?:\.\d*)?\s*\z"
LENIENT_DATE = r"^\d{4}-\d{2}-\d{2}(?: \d{2}:\d{2}:\d{2})?\z"
LENIENT_FLOAT = r"^[+-]?(?:\d+(?:\.\d*)?|\.\d+)\z"


def lenient_int(token: Column) -> Column:
    return F.regexp_extract(token, LENIENT_INT, 1).try_cast("int")


def decode_positional(text: Column) -> dict[str, Column]:
    """Fields of the comma-split decoding; ``_has_description`` tells whether
    token 3 exists."""
    tokens = F.split(text, ",", -1)

    def tok(i: int) -> Column:
        return F.get(tokens, i)

    date = tok(5)
    price = tok(6)
    return {
        "InvoiceNo": lenient_int(tok(1)),
        "StockCode": lenient_int(tok(2)),
        "Description": tok(3),
        "Quantity": lenient_int(tok(4)),
        "InvoiceDate": F.when(date.rlike(LENIENT_DATE), date.try_cast("timestamp_ntz")),
        "UnitPrice": F.when(price.rlike(LENIENT_FLOAT), price.try_cast("float")),
        "CustomerID": lenient_int(tok(7)),
        "Country": F.regexp_replace(tok(8), "\n", ""),
        "_has_description": F.size(tokens) >= 4,
    }
