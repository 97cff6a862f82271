"""Repair of quarantined records whose description holds unquoted commas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.functions.decode import decode_strict, strip_line_end
from shopstream.operators import records as rec
from shopstream.plans.feed_reports import decoded_feed
from shopstream.schema import HOME_COUNTRY, SALES_FIELDS


def repair(rejects: DataFrame) -> DataFrame:
    """Add the typed sales fields and ``route`` to quarantined records.

    ``rejects`` are those of ``operators.records`` with the record's own
    bytes in ``raw``. With more than nine parts between commas, the first three and the
    last five are the fields around the description, and all parts between
    belong to it. ``route`` is NULL where that gives no valid line.
    """
    text = F.col("raw").cast("string")
    parts = F.split(strip_line_end(text), ",", -1)
    fits = (F.col("reason") == "malformed") & F.is_valid_utf8(text) & (F.size(parts) > 9)
    split = rejects.withColumn("_parts", F.when(fits, parts))
    size = F.size("_parts")
    raw = {"InvoiceNo": F.get("_parts", 1), "StockCode": F.get("_parts", 2)}
    raw["Description"] = F.array_join(F.slice("_parts", 4, F.greatest(size - 8, F.lit(0))), ",")
    for i, name in enumerate(SALES_FIELDS[3:]):
        raw[name] = F.get("_parts", size - 5 + i)
    raw = {name: F.nullif(part, F.lit("")) for name, part in raw.items()}
    fields = decode_strict(raw, F.col("_parts").isNull(), text, F.is_valid_utf8(text))
    route = F.when(fields["_cause"].isNull() & (fields["Country"] == HOME_COUNTRY), "home").when(
        fields["_cause"].isNull() & fields["Country"].isNotNull(), "other"
    )
    return split.select(*rejects.columns, *[fields[f].alias(f) for f in SALES_FIELDS], route.alias("route"))


def _repaired_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    decoded = decoded_feed(spark, tables_dir, keep=["value", F.col("value").alias("raw")])
    return repair(rec.rejects(decoded, keep=["raw"]))


def recover_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined feed records that can be repaired, with their route."""
    return _repaired_feed(spark, tables_dir).where(F.col("route").isNotNull()).select(*rec.KEY, *SALES_FIELDS, "route")


def remaining_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quarantine without the records that ``recover_rejects`` hands back."""
    return _repaired_feed(spark, tables_dir).where(F.col("route").isNull()).select(*rec.KEY, "value", "reason")
