"""Jobs over the landed sales topic: decoding, routing, quarantine and reports.

Every job takes a session and the folder holding the tables and returns a
DataFrame. Repeated landed rows are collapsed first; a line the producer
resent at a new offset is a separate record everywhere.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopstream.operators import records as rec
from shopstream.operators.batches import assign_batches
from shopstream.operators.reports import revenue, running_max_before
from shopstream.plans.feed_sql import DECODED_FEED, REVENUE, SALES_COLUMNS
from shopstream.schema import HOME_COUNTRY, SALES_FIELDS
from shopstream.sources.feed import distinct_records, envelope_columns as envelope, read_feed

KEY = rec.KEY
# Columns the decoder needs from a broker record.
DECODE_COLUMNS = ["topic", "partition", "offset", "value"]


def decoded_feed(spark: SparkSession, tables_dir: str, keep: list[str | Column] = ()) -> DataFrame:
    """Every distinct record, strictly decoded and classified."""
    return rec.decode_records(distinct_records(read_feed(spark, tables_dir), DECODE_COLUMNS), keep=list(keep))


def _with_description(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("state").isin("unroutable", "home", "other"))


def _routed(decoded: DataFrame) -> DataFrame:
    """Rows with a Description and a Country."""
    return decoded.where(F.col("state").isin("home", "other"))


def _route_name() -> Column:
    return F.when(F.col("Country") == F.lit(HOME_COUNTRY), F.lit("home")).otherwise(F.lit("other"))


# --- decoding and routing -------------------------------------------------

def decode_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed sales lines of every record that decodes."""
    return rec.sales_rows(decoded_feed(spark, tables_dir)).select(*KEY, *SALES_FIELDS)


DECODE_FEED_SQL = DECODED_FEED + f"SELECT src_partition, src_offset, {SALES_COLUMNS} FROM decoded WHERE cause IS NULL"


def decode_feed_positional(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The replaced system's comma-split decoding, for comparison."""
    return rec.decode_records_positional(distinct_records(read_feed(spark, tables_dir), DECODE_COLUMNS)).select(*KEY, *SALES_FIELDS)


def reject_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quarantine: malformed and unroutable records with their text."""
    return rec.rejects(decoded_feed(spark, tables_dir, keep=["value"]))


REJECT_FEED_SQL = DECODED_FEED + """
SELECT src_partition, src_offset,
       CASE WHEN value IS NULL THEN NULL ELSE decode(value) END AS value_text, state AS reason
FROM decoded WHERE state IN ('malformed', 'unroutable')
"""


def envelope_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed records projected onto the decoder's five envelope columns."""
    return envelope(read_feed(spark, tables_dir))


def dedup_landed_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed dump without its repeated rows."""
    return distinct_records(read_feed(spark, tables_dir))


DEDUP_LANDED_MESSAGES_SQL = "SELECT DISTINCT * FROM feed_messages"


def clean_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded lines that carry a Description."""
    return rec.clean_sales(decoded_feed(spark, tables_dir)).select(*KEY, *SALES_FIELDS)


CLEAN_SALES_SQL = DECODED_FEED + f"SELECT src_partition, src_offset, {SALES_COLUMNS} FROM decoded WHERE state IN ('unroutable', 'home', 'other')"


def route_home(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Home-market lines; Country is dropped."""
    return rec.route_home(decoded_feed(spark, tables_dir)).select(*KEY, *SALES_FIELDS[:-1])


ROUTE_HOME_SQL = DECODED_FEED + """
SELECT src_partition, src_offset, InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID
FROM decoded WHERE state = 'home'
"""


def route_other(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of every other market, Country kept."""
    return rec.route_other(decoded_feed(spark, tables_dir)).select(*KEY, *SALES_FIELDS)


ROUTE_OTHER_SQL = DECODED_FEED + f"SELECT src_partition, src_offset, {SALES_COLUMNS} FROM decoded WHERE state = 'other'"


def feed_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The micro-batch of every distinct record: its 15-second window."""
    records = distinct_records(read_feed(spark, tables_dir), ["partition", "offset", "timestamp"])
    return assign_batches(records).select(
        F.col("partition").alias("src_partition"), F.col("offset").alias("src_offset"), "batch_id", "batch_start"
    )


FEED_BATCHES_SQL = """
WITH records AS (SELECT DISTINCT "partition", "offset", timestamp FROM feed_messages),
w AS (
  SELECT *, make_timestamp((epoch_us(timestamp) - (epoch_us(timestamp) % 15000000))) AS batch_start FROM records
)
SELECT "partition" AS src_partition, "offset" AS src_offset,
       CAST(dense_rank() OVER (ORDER BY batch_start) - 1 AS BIGINT) AS batch_id, batch_start
FROM w
"""


def route_accounting(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch, how every distinct record was handled; the states add up."""
    records = assign_batches(distinct_records(read_feed(spark, tables_dir), [*DECODE_COLUMNS, "timestamp"]))
    decoded = rec.decode_records(records, keep=["batch_id"])
    counts = [F.sum(F.when(F.col("state") == s, 1).otherwise(0)).cast("long").alias(s) for s in
              ["malformed", "filtered", "unroutable", "home", "other"]]
    return decoded.groupBy("batch_id").agg(F.count(F.lit(1)).alias("records"), *counts)


ROUTE_ACCOUNTING_SQL = DECODED_FEED + """
, batches AS (
  SELECT src_partition, src_offset, state,
         dense_rank() OVER (ORDER BY epoch_us(timestamp) - (epoch_us(timestamp) % 15000000)) - 1 AS batch_id
  FROM decoded
)
SELECT CAST(batch_id AS BIGINT) AS batch_id, count(*) AS records,
       count(*) FILTER (WHERE state = 'malformed') AS malformed,
       count(*) FILTER (WHERE state = 'filtered') AS filtered,
       count(*) FILTER (WHERE state = 'unroutable') AS unroutable,
       count(*) FILTER (WHERE state = 'home') AS home,
       count(*) FILTER (WHERE state = 'other') AS other
FROM batches GROUP BY batch_id
"""


def invalid_field_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Malformed records per first failing cause, with the smallest example."""
    decoded = decoded_feed(spark, tables_dir, keep=["value"])
    example = F.when(
        ~F.col("cause").isin("null_value", "not_utf8"),
        F.regexp_replace(F.col("value").cast("string"), r"\r?\n\z", ""),
    )
    return (
        decoded.where(F.col("cause").isNotNull())
        .groupBy("cause")
        .agg(F.count(F.lit(1)).alias("records"), F.min(example).alias("example"))
    )


INVALID_FIELD_PROFILE_SQL = DECODED_FEED + """
SELECT cause, count(*) AS records,
       min(CASE WHEN cause NOT IN ('null_value', 'not_utf8') THEN regexp_replace(decode(value), '\\r?\\n$', '') END) AS example
FROM decoded WHERE cause IS NOT NULL GROUP BY cause
"""


def redelivered_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Producer resends: one partition, same bytes and timestamp, several offsets."""
    records = distinct_records(read_feed(spark, tables_dir), [*DECODE_COLUMNS, "timestamp"]).where(F.col("value").isNotNull())
    return (
        records.groupBy("partition", "value", "timestamp")
        .agg(F.min("offset").alias("first_offset"), F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
        .select("partition", "first_offset", "copies", F.make_valid_utf8(F.col("value").cast("string")).alias("value"), "timestamp")
    )


REDELIVERED_RECORDS_SQL = """
WITH records AS (SELECT DISTINCT "partition", "offset", value, timestamp FROM feed_messages WHERE value IS NOT NULL)
SELECT "partition", min("offset") AS first_offset, count(*) AS copies, decode(value) AS value, timestamp
FROM records GROUP BY "partition", value, timestamp HAVING count(*) >= 2
"""


def partition_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consumption per topic partition: offsets seen, gaps, repeats, time range."""
    feed = read_feed(spark, tables_dir)
    per_offset = feed.groupBy("topic", "partition", "offset").agg(
        F.count(F.lit(1)).alias("_landed"), F.min("timestamp").alias("_ts0"), F.max("timestamp").alias("_ts1")
    )
    return (
        per_offset.groupBy("topic", "partition")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.min("offset").alias("min_offset"),
            F.max("offset").alias("max_offset"),
            F.sum("_landed").alias("_landed"),
            F.min("_ts0").alias("first_ts"),
            F.max("_ts1").alias("last_ts"),
        )
        .select(
            "topic", "partition", "records", "min_offset", "max_offset",
            (F.col("max_offset") - F.col("min_offset") + 1 - F.col("records")).alias("missing"),
            (F.col("_landed") - F.col("records")).alias("repeated"),
            "first_ts", "last_ts",
        )
    )


PARTITION_PROGRESS_SQL = """
SELECT topic, "partition", count(DISTINCT "offset") AS records, min("offset") AS min_offset, max("offset") AS max_offset,
       max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS missing,
       count(*) - count(DISTINCT "offset") AS repeated, min(timestamp) AS first_ts, max(timestamp) AS last_ts
FROM feed_messages GROUP BY topic, "partition"
"""


# --- sales reports --------------------------------------------------------

def sales_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, invoices, customers, quantity and revenue per exact Country text."""
    rows = _routed(decoded_feed(spark, tables_dir))
    return rows.groupBy("Country").agg(
        F.count(F.lit(1)).alias("lines"),
        F.countDistinct("InvoiceNo").alias("invoices"),
        F.countDistinct("CustomerID").alias("customers"),
        F.sum("Quantity").alias("quantity"),
        revenue().alias("revenue"),
    )


SALES_BY_COUNTRY_SQL = DECODED_FEED + f"""
SELECT Country, count(*) AS lines, count(DISTINCT InvoiceNo) AS invoices, count(DISTINCT CustomerID) AS customers,
       sum(Quantity) AS quantity, {REVENUE} AS revenue
FROM decoded WHERE state IN ('home', 'other') GROUP BY Country
"""


def invoice_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per invoice: lines, customer, date, quantity, value, cancellation."""
    rows = _with_description(decoded_feed(spark, tables_dir))
    return rows.groupBy("InvoiceNo").agg(
        F.count(F.lit(1)).alias("lines"),
        F.min("CustomerID").alias("customer"),
        F.min("InvoiceDate").alias("invoice_date"),
        F.sum("Quantity").alias("quantity"),
        revenue().alias("value"),
    ).withColumn("cancelled", F.col("InvoiceNo").startswith("C"))


INVOICE_TOTALS_SQL = DECODED_FEED + f"""
SELECT InvoiceNo, count(*) AS lines, min(CustomerID) AS customer, min(InvoiceDate) AS invoice_date,
       sum(Quantity) AS quantity, {REVENUE} AS value, starts_with(InvoiceNo, 'C') AS cancelled
FROM decoded WHERE state IN ('unroutable', 'home', 'other') GROUP BY InvoiceNo
"""


def cancellation_rate_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each country's invoices that are cancellations."""
    rows = _routed(decoded_feed(spark, tables_dir))
    return rows.groupBy("Country").agg(
        F.countDistinct("InvoiceNo").alias("invoices"),
        F.countDistinct(F.when(F.col("InvoiceNo").startswith("C"), F.col("InvoiceNo"))).alias("cancelled"),
    ).withColumn("rate", F.try_divide(F.col("cancelled").cast("double"), F.col("invoices").cast("double")))


CANCELLATION_RATE_BY_COUNTRY_SQL = DECODED_FEED + """
SELECT Country, count(DISTINCT InvoiceNo) AS invoices,
       count(DISTINCT CASE WHEN starts_with(InvoiceNo, 'C') THEN InvoiceNo END) AS cancelled,
       count(DISTINCT CASE WHEN starts_with(InvoiceNo, 'C') THEN InvoiceNo END) / count(DISTINCT InvoiceNo) AS rate
FROM decoded WHERE state IN ('home', 'other') GROUP BY Country
"""


def customer_rfm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recency, frequency and monetary value per customer."""
    return recency_frequency_monetary(_with_description(decoded_feed(spark, tables_dir)))


def recency_frequency_monetary(lines: DataFrame) -> DataFrame:
    """The three measures of every customer of the given sales lines."""
    rows = lines.where(F.col("CustomerID").isNotNull() & F.col("InvoiceDate").isNotNull())
    per_customer = rows.groupBy("CustomerID").agg(
        F.max("InvoiceDate").alias("_last"),
        F.countDistinct(F.when(~F.col("InvoiceNo").startswith("C"), F.col("InvoiceNo"))).alias("frequency"),
        revenue().alias("monetary"),
    )
    # The reference date is the latest date of all these rows: a scalar
    # subquery over the (much smaller) per-customer table.
    as_of = per_customer.agg(F.max("_last")).scalar()
    return per_customer.select(
        "CustomerID",
        F.timestamp_diff("DAY", F.col("_last"), as_of).cast("int").alias("recency_days"),
        "frequency",
        "monetary",
    )


CUSTOMER_RFM_SQL = DECODED_FEED + f"""
, rows AS (SELECT * FROM decoded WHERE state IN ('unroutable', 'home', 'other') AND CustomerID IS NOT NULL AND InvoiceDate IS NOT NULL)
SELECT CustomerID,
       CAST(floor(epoch((SELECT max(InvoiceDate) FROM rows) - max(InvoiceDate)) / 86400) AS INTEGER) AS recency_days,
       count(DISTINCT CASE WHEN NOT starts_with(InvoiceNo, 'C') THEN InvoiceNo END) AS frequency,
       {REVENUE} AS monetary
FROM rows GROUP BY CustomerID
"""


def top_products_home(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten home-market stock codes with the highest revenue."""
    rows = rec.route_home(decoded_feed(spark, tables_dir)).where(F.col("StockCode").isNotNull())
    per_code = rows.groupBy("StockCode").agg(
        revenue().alias("revenue"), F.count(F.lit(1)).alias("lines"), F.sum("Quantity").alias("quantity")
    )
    top = per_code.orderBy(F.col("revenue").desc(), F.col("StockCode").asc()).limit(10)
    rank = F.row_number().over(Window.orderBy(F.col("revenue").desc(), F.col("StockCode").asc()))
    return top.select(rank.cast("int").alias("rank"), "StockCode", "revenue", "lines", "quantity")


TOP_PRODUCTS_HOME_SQL = DECODED_FEED + f"""
, per_code AS (
  SELECT StockCode, {REVENUE} AS revenue, count(*) AS lines, sum(Quantity) AS quantity
  FROM decoded WHERE state = 'home' AND StockCode IS NOT NULL GROUP BY StockCode
)
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, StockCode) AS INTEGER) AS rank, StockCode, revenue, lines, quantity
FROM per_code ORDER BY revenue DESC, StockCode LIMIT 10
"""


def daily_revenue_by_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines and revenue per invoice day and route."""
    rows = _routed(decoded_feed(spark, tables_dir)).where(F.col("InvoiceDate").isNotNull())
    return (
        rows.select(F.to_date("InvoiceDate").alias("day"), _route_name().alias("route"), "Quantity", "UnitPrice")
        .groupBy("day", "route")
        .agg(F.count(F.lit(1)).alias("lines"), revenue().alias("revenue"))
    )


DAILY_REVENUE_BY_ROUTE_SQL = DECODED_FEED + f"""
SELECT CAST(InvoiceDate AS DATE) AS day, CASE WHEN state = 'home' THEN 'home' ELSE 'other' END AS route,
       count(*) AS lines, {REVENUE} AS revenue
FROM decoded WHERE state IN ('home', 'other') AND InvoiceDate IS NOT NULL GROUP BY ALL
"""


def approx_distinct_customers_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct customers per country from HyperLogLog++ sketches (1% error)."""
    rows = _routed(decoded_feed(spark, tables_dir)).where(F.col("CustomerID").isNotNull())
    return rows.groupBy("Country").agg(F.approx_count_distinct("CustomerID", rsd=0.01).alias("customers"))


def approx_price_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile unit price per route."""
    rows = _routed(decoded_feed(spark, tables_dir)).where(F.col("UnitPrice").isNotNull())
    q = F.percentile_approx("UnitPrice", [0.5, 0.9, 0.99], 10000)
    return (
        rows.withColumn("route", _route_name())
        .groupBy("route")
        .agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
        .select("route", "rows", *[F.col("_q")[i].cast("decimal(10,2)").alias(n) for i, n in enumerate(["p50", "p90", "p99"])])
    )


def heavy_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers holding at least 1% of all decoded lines (the hot keys)."""
    rows = rec.sales_rows(decoded_feed(spark, tables_dir)).where(F.col("CustomerID").isNotNull())
    per_customer = rows.groupBy("CustomerID").agg(F.count(F.lit(1)).alias("lines"))
    total = per_customer.agg(F.sum("lines")).scalar()
    return per_customer.where(F.col("lines") >= total * F.lit(0.01))


HEAVY_CUSTOMERS_SQL = DECODED_FEED + """
, rows AS (SELECT * FROM decoded WHERE cause IS NULL AND CustomerID IS NOT NULL)
SELECT CustomerID, count(*) AS lines FROM rows GROUP BY CustomerID
HAVING count(*) >= 0.01 * (SELECT count(*) FROM rows)
"""


def stock_price_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product: distinct prices, cheapest and dearest price, lines."""
    rows = _with_description(decoded_feed(spark, tables_dir)).where(
        F.col("StockCode").isNotNull()
        & F.col("UnitPrice").isNotNull()
        & ~F.coalesce(F.col("InvoiceNo").startswith("C"), F.lit(False))
    )
    return rows.groupBy("StockCode").agg(
        F.countDistinct("UnitPrice").alias("prices"),
        F.min("UnitPrice").alias("min_price"),
        F.max("UnitPrice").alias("max_price"),
        F.count(F.lit(1)).alias("lines"),
    )


STOCK_PRICE_RANGE_SQL = DECODED_FEED + """
SELECT StockCode, count(DISTINCT UnitPrice) AS prices, min(UnitPrice) AS min_price, max(UnitPrice) AS max_price, count(*) AS lines
FROM decoded WHERE state IN ('unroutable', 'home', 'other') AND StockCode IS NOT NULL AND UnitPrice IS NOT NULL
  AND NOT coalesce(starts_with(InvoiceNo, 'C'), false)
GROUP BY StockCode
"""


def _most_frequent(group: str, value: str, rows: DataFrame) -> DataFrame:
    """Per group: distinct values, the most frequent value (ties to the
    smallest text) and the row count, from a two-level aggregation."""
    per_value = rows.groupBy(group, value).agg(F.count(F.lit(1)).alias("_c"))
    best = F.min(F.struct((-F.col("_c")).alias("_neg"), F.col(value).alias("_v")))["_v"]
    return per_value.groupBy(group).agg(
        F.count(F.lit(1)).alias("_distinct"), best.alias("_best"), F.sum("_c").alias("_rows")
    )


def description_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stock codes sold under more than one description text."""
    rows = rec.sales_rows(decoded_feed(spark, tables_dir)).where(
        F.col("StockCode").isNotNull() & F.col("Description").isNotNull()
    )
    return _most_frequent("StockCode", "Description", rows).where(F.col("_distinct") >= 2).select(
        "StockCode", F.col("_distinct").alias("variants"), F.col("_best").alias("canonical"), F.col("_rows").alias("lines")
    )


DESCRIPTION_VARIANTS_SQL = DECODED_FEED + """
, per AS (SELECT StockCode, Description, count(*) AS c FROM decoded
          WHERE cause IS NULL AND StockCode IS NOT NULL AND Description IS NOT NULL GROUP BY ALL)
SELECT StockCode, count(*) AS variants, arg_min(Description, (-c, Description)) AS canonical, sum(c)::BIGINT AS lines
FROM per GROUP BY StockCode HAVING count(*) >= 2
"""


#: Runs of Unicode white space, no-break spaces included.
WHITE_SPACE = r"[\t-\r\x85\p{Z}]+"


def country_spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Country texts that miss the home route only by case or white space."""
    rows = _routed(decoded_feed(spark, tables_dir))
    folded = F.lower(F.trim(F.regexp_replace(F.col("Country"), WHITE_SPACE, " ")))
    return (
        rows.where((folded == F.lit(HOME_COUNTRY.lower())) & (F.col("Country") != F.lit(HOME_COUNTRY)))
        .groupBy(F.col("Country").alias("country"))
        .agg(F.count(F.lit(1)).alias("lines"))
    )


COUNTRY_SPELLING_VARIANTS_SQL = DECODED_FEED + """
SELECT Country AS country, count(*) AS lines FROM decoded
WHERE state IN ('home', 'other') AND Country <> 'United Kingdom'
  AND lower(trim(regexp_replace(Country, '[\\t-\\r\\x85\\p{Z}]+', ' ', 'g'))) = 'united kingdom'
GROUP BY Country
"""


def customer_country_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers whose lines carry more than one Country text."""
    rows = rec.sales_rows(decoded_feed(spark, tables_dir)).where(
        F.col("CustomerID").isNotNull() & F.col("Country").isNotNull()
    )
    per_value = rows.groupBy("CustomerID", "Country").agg(F.count(F.lit(1)).alias("_c"))
    best = F.min(F.struct((-F.col("_c")).alias("_neg"), F.col("Country").alias("_v")))["_v"]
    return (
        per_value.groupBy("CustomerID")
        .agg(
            F.count(F.lit(1)).alias("countries"),
            best.alias("main_country"),
            F.sum("_c").alias("lines"),
            F.sum(F.when(F.col("Country") == F.lit(HOME_COUNTRY), F.col("_c")).otherwise(0)).alias("home_lines"),
        )
        .where(F.col("countries") >= 2)
    )


CUSTOMER_COUNTRY_CONFLICTS_SQL = DECODED_FEED + """
, per AS (SELECT CustomerID, Country, count(*) AS c FROM decoded
          WHERE cause IS NULL AND CustomerID IS NOT NULL AND Country IS NOT NULL GROUP BY ALL)
SELECT CustomerID, count(*) AS countries, arg_min(Country, (-c, Country)) AS main_country, sum(c)::BIGINT AS lines,
       sum(CASE WHEN Country = 'United Kingdom' THEN c ELSE 0 END)::BIGINT AS home_lines
FROM per GROUP BY CustomerID HAVING count(*) >= 2
"""


def late_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines dated over an hour before a date already seen earlier in their
    topic partition."""
    rows = rec.sales_rows(decoded_feed(spark, tables_dir)).where(F.col("InvoiceDate").isNotNull())
    with_prior = running_max_before(rows, "src_partition", "src_offset", "InvoiceDate", "prior_max")
    # Both dates have no zone, so neither does their difference.
    lag = F.timestamp_diff("SECOND", F.col("InvoiceDate"), F.col("prior_max"))
    return with_prior.where(lag > 3600).select(*KEY, "InvoiceNo", "InvoiceDate", "prior_max", lag.alias("lag_seconds"))


LATE_LINES_SQL = DECODED_FEED + """
, rows AS (
  SELECT src_partition, src_offset, InvoiceNo, InvoiceDate,
         max(InvoiceDate) OVER (PARTITION BY src_partition ORDER BY src_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
  FROM decoded WHERE cause IS NULL AND InvoiceDate IS NOT NULL
)
SELECT src_partition, src_offset, InvoiceNo, InvoiceDate, prior_max,
       CAST(floor(epoch(prior_max - InvoiceDate)) AS BIGINT) AS lag_seconds
FROM rows WHERE prior_max - InvoiceDate > INTERVAL 1 HOUR
"""


def serving_contract_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Routed rows breaking the serving tables' declared column limits."""
    rows = _routed(decoded_feed(spark, tables_dir)).withColumn("route", _route_name())
    return rows.select(*KEY, "route", F.explode(rec.broken_rules(F.col("route"))).alias("rule"))


SERVING_CONTRACT_VIOLATIONS_SQL = DECODED_FEED + """
, r AS (SELECT *, CASE WHEN state = 'home' THEN 'home' ELSE 'other' END AS route FROM decoded WHERE state IN ('home', 'other'))
SELECT src_partition, src_offset, route, 'invoice_null' AS rule FROM r WHERE InvoiceNo IS NULL
UNION ALL SELECT src_partition, src_offset, route, 'invoice_long' FROM r WHERE length(InvoiceNo) > 30
UNION ALL SELECT src_partition, src_offset, route, 'stock_null' FROM r WHERE StockCode IS NULL
UNION ALL SELECT src_partition, src_offset, route, 'stock_long' FROM r WHERE length(StockCode) > 30
UNION ALL SELECT src_partition, src_offset, route, 'description_long' FROM r WHERE length(Description) > 1000
UNION ALL SELECT src_partition, src_offset, route, 'customer_long' FROM r WHERE length(CustomerID) > 30
UNION ALL SELECT src_partition, src_offset, route, 'country_long' FROM r WHERE route = 'other' AND length(Country) > 1000
"""
