"""DuckDB SQL that states what the feed jobs return, used to test them.

``DECODED_FEED`` is a chain of common table expressions ending in
``decoded``: one row per distinct broker record with the strictly decoded
fields, ``cause`` and ``state``, written independently of the Spark code.
"""

from __future__ import annotations

_FIELD = '"(?:[^"]|"")*"|[^,"]*'
_RECORD = "^(?:" + _FIELD + ")(?:,(?:" + _FIELD + ")){8}$"


def _unquote(i: int) -> str:
    f = f"f[{i}]"
    return (
        f"CASE WHEN {f} = '' THEN NULL "
        f"WHEN starts_with({f}, '\"') THEN nullif(replace({f}[2:-2], '\"\"', '\"'), '') "
        f"ELSE {f} END"
    )


def decoded_sql(texts: str) -> str:
    """The decoding CTE chain over ``texts``, a CTE list that ends in
    ``texts(src_partition, src_offset, value, timestamp, txt)``."""
    return texts + _DECODE_STEPS


_FEED_TEXTS = """
WITH records AS (
  SELECT DISTINCT ON (topic, "partition", "offset") * FROM feed_messages
),
texts AS (
  SELECT "partition" AS src_partition, "offset" AS src_offset, value, timestamp,
         try(decode(value)) AS txt
  FROM records
),"""

_DECODE_STEPS = f"""
lines AS (
  SELECT *, regexp_replace(txt, '\\r?\\n$', '') AS line FROM texts
),
split_lines AS (
  SELECT *,
         CASE WHEN regexp_matches(line, '{_RECORD}')
              THEN regexp_extract_all(',' || line, ',({_FIELD})', 1) END AS f
  FROM lines
),
raw AS (
  SELECT src_partition, src_offset, value, timestamp, txt, f,
         {_unquote(2)} AS r_invoice, {_unquote(3)} AS r_stock, {_unquote(4)} AS r_desc,
         {_unquote(5)} AS r_qty, {_unquote(6)} AS r_date, {_unquote(7)} AS r_price,
         {_unquote(8)} AS r_customer, {_unquote(9)} AS r_country
  FROM split_lines
),
typed AS (
  SELECT *,
         TRY_CAST(regexp_extract(r_qty, '^([+-]?[0-9]+)(\\.[0-9]+)?$', 1) AS INTEGER) AS t_qty,
         CASE WHEN regexp_matches(r_date, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}$')
              THEN TRY_CAST(r_date AS TIMESTAMP) END AS t_date,
         CASE WHEN regexp_matches(r_price, '^[+-]?[0-9]+(\\.[0-9]+)?$')
              THEN round(TRY_CAST(regexp_extract(r_price, '^([+-]?[0-9]+(\\.[0-9]{{1,3}})?)', 1) AS DECIMAL(38,3)), 2)
         END AS t_price0
  FROM raw
),
judged AS (
  SELECT *,
         CASE WHEN abs(t_price0) < 100000000 THEN CAST(t_price0 AS DECIMAL(10,2)) END AS t_price,
         CASE
           WHEN value IS NULL THEN 'null_value'
           WHEN txt IS NULL THEN 'not_utf8'
           WHEN f IS NULL THEN 'field_count'
           WHEN r_qty IS NOT NULL AND t_qty IS NULL THEN 'quantity'
           WHEN r_date IS NOT NULL AND t_date IS NULL THEN 'invoice_date'
           WHEN r_price IS NOT NULL AND (t_price0 IS NULL OR abs(t_price0) >= 100000000) THEN 'unit_price'
         END AS cause
  FROM typed
),
decoded AS (
  SELECT src_partition, src_offset, value, timestamp, cause,
         CASE WHEN cause IS NULL THEN r_invoice END AS InvoiceNo,
         CASE WHEN cause IS NULL THEN r_stock END AS StockCode,
         CASE WHEN cause IS NULL THEN r_desc END AS Description,
         CASE WHEN cause IS NULL THEN t_qty END AS Quantity,
         CASE WHEN cause IS NULL THEN t_date END AS InvoiceDate,
         CASE WHEN cause IS NULL THEN t_price END AS UnitPrice,
         CASE WHEN cause IS NULL THEN regexp_replace(r_customer, '\\.0$', '') END AS CustomerID,
         CASE WHEN cause IS NULL THEN r_country END AS Country,
         CASE
           WHEN cause IS NOT NULL THEN 'malformed'
           WHEN r_desc IS NULL THEN 'filtered'
           WHEN r_country IS NULL THEN 'unroutable'
           WHEN r_country = 'United Kingdom' THEN 'home'
           ELSE 'other'
         END AS state
  FROM judged
)
"""

DECODED_FEED = decoded_sql(_FEED_TEXTS)

# Export lines through the same decoding: data lines only, keyed by path and
# line number in place of partition and offset.
DECODED_EXPORTS = decoded_sql("""
WITH texts AS (
  SELECT path AS src_partition, line_number AS src_offset, encode(line) AS value,
         NULL::TIMESTAMP AS timestamp, line AS txt
  FROM export_lines WHERE line_number > 0 AND line <> ''
),""")

SALES_COLUMNS = "InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country"
REVENUE = "CAST(coalesce(sum(Quantity * UnitPrice), 0) AS DECIMAL(38,2))"
