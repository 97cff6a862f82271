"""Decode broker records and classify each one for routing.

Every distinct record ends in exactly one of five states:

* ``malformed``: the value does not decode (see ``functions.decode``);
* ``filtered``: decoded, but without a Description (the required field);
* ``unroutable``: decoded with a Description but without a Country;
* ``home``: Country is exactly the home country;
* ``other``: any other Country text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstream.functions.decode import (
    csv_raw_fields,
    decode_positional,
    decode_strict,
    feed_text,
    strip_line_end,
    unquote,
)
from shopstream.schema import HOME_COUNTRY, SALES_FIELDS, SERVING_LIMITS

KEY = ["src_partition", "src_offset"]


def state_of(cause: Column, description: Column, country: Column, home: str = HOME_COUNTRY) -> Column:
    return (
        F.when(cause.isNotNull(), F.lit("malformed"))
        .when(description.isNull(), F.lit("filtered"))
        .when(country.isNull(), F.lit("unroutable"))
        .when(country == F.lit(home), F.lit("home"))
        .otherwise(F.lit("other"))
    )


def _materialize(df: DataFrame, cols: list[str], made: list[Column]) -> DataFrame:
    """Evaluate ``made`` once per row: a one-element generator is a plan
    boundary the optimizer does not inline into later projections."""
    return df.select(*cols, F.inline(F.array(F.struct(*made))))


def decode_text_column(
    df: DataFrame, text: Column, utf8_ok: Column, keep: list[str | Column], home: str = HOME_COUNTRY
) -> DataFrame:
    """Add the eight typed fields, ``cause`` and ``state`` to ``keep``.

    The record is split once, its fields are unquoted once, and the typed
    fields read those columns, so no regular expression runs twice per row.
    """
    base = df.select(*keep, text.alias("_text"), utf8_ok.alias("_utf8"))
    kept = base.columns[: len(keep)]
    split = _materialize(
        base, [*kept, "_text", "_utf8"], [csv_raw_fields(strip_line_end(F.when(F.col("_utf8"), F.col("_text")))).alias("_fields")]
    )
    raw_names = [f"_r_{f}" for f in SALES_FIELDS]
    unquoted = _materialize(
        split,
        [*kept, "_text", "_utf8", F.col("_fields").isNull().alias("_bad_shape")],
        [unquote(F.get(F.col("_fields"), i + 1)).alias(n) for i, n in enumerate(raw_names)],
    )
    raw = {f: F.col(n) for f, n in zip(SALES_FIELDS, raw_names)}
    cols = decode_strict(raw, F.col("_bad_shape"), F.col("_text"), F.col("_utf8"))
    decoded = _materialize(unquoted, kept, [*[cols[f].alias(f) for f in SALES_FIELDS], cols["_cause"].alias("cause")])
    return decoded.withColumn("state", state_of(F.col("cause"), F.col("Description"), F.col("Country"), home))


def decode_records(records: DataFrame, keep: list[str | Column] = (), home: str = HOME_COUNTRY) -> DataFrame:
    """Strictly decode broker records.

    Output: ``src_partition, src_offset``, the eight sales fields (of a
    malformed record, those that could be read), ``cause`` and ``state``, plus
    the ``keep`` columns.
    """
    text = F.col("value").cast("string")
    base = [F.col("partition").alias("src_partition"), F.col("offset").alias("src_offset"), *keep]
    return decode_text_column(records, text, F.is_valid_utf8(text), base, home)


def sales_rows(decoded: DataFrame) -> DataFrame:
    """The decodable records, typed, without the bookkeeping columns."""
    return decoded.where(F.col("cause").isNull()).drop("cause", "state")


def clean_sales(decoded: DataFrame) -> DataFrame:
    """Decoded records that carry a Description."""
    return decoded.where(F.col("state").isin("unroutable", "home", "other")).drop("cause", "state")


def route_home(decoded: DataFrame) -> DataFrame:
    """Home-market rows, Country dropped."""
    return decoded.where(F.col("state") == "home").drop("cause", "state", "Country")


def route_other(decoded: DataFrame) -> DataFrame:
    """Rows of every other market, Country kept."""
    return decoded.where(F.col("state") == "other").drop("cause", "state")


def rejects(decoded: DataFrame, keep: list[str] = ()) -> DataFrame:
    """The quarantine: malformed and unroutable records with their raw text.

    ``decoded`` must keep the record ``value`` column.
    """
    return decoded.where(F.col("state").isin("malformed", "unroutable")).select(
        *keep,
        *KEY,
        feed_text(F.col("value")).alias("value"),
        F.when(F.col("state") == "malformed", F.lit("malformed")).otherwise(F.lit("unroutable")).alias("reason"),
    )


def decode_records_positional(records: DataFrame, keep: list[str | Column] = ()) -> DataFrame:
    """The comma-split decoding of the replaced system; rows without a token 3
    are dropped, as are NULL values."""
    text = feed_text(F.col("value"))
    cols = decode_positional(text)
    out = records.where(F.col("value").isNotNull()).select(
        F.col("partition").alias("src_partition"),
        F.col("offset").alias("src_offset"),
        *keep,
        *[cols[f].alias(f) for f in SALES_FIELDS],
        cols["_has_description"].alias("_has_description"),
    )
    return out.where("_has_description").drop("_has_description")


def serving_rules(route: Column, with_country: bool = True) -> list[tuple[str, Column]]:
    """The serving tables' declared limits as (rule, broken) pairs; only the
    other-market table has a Country column."""
    rules = [
        ("invoice_null", F.col("InvoiceNo").isNull()),
        ("invoice_long", F.length("InvoiceNo") > SERVING_LIMITS["InvoiceNo"]),
        ("stock_null", F.col("StockCode").isNull()),
        ("stock_long", F.length("StockCode") > SERVING_LIMITS["StockCode"]),
        ("description_long", F.length("Description") > SERVING_LIMITS["Description"]),
        ("customer_long", F.length("CustomerID") > SERVING_LIMITS["CustomerID"]),
    ]
    if with_country:
        rules.append(("country_long", (route == "other") & (F.length("Country") > SERVING_LIMITS["Country"])))
    return rules


def broken_rules(route: Column, with_country: bool = True) -> Column:
    """Array of the serving rules a row breaks (empty when it fits)."""
    return F.filter(
        F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in serving_rules(route, with_country)]),
        lambda x: x.isNotNull(),
    )


def attach_labels(rows: DataFrame, labels: DataFrame, key: list[str] = KEY) -> DataFrame:
    """Join rows to labels computed elsewhere on the record key."""
    return rows.join(labels, key, "inner")
