"""Products that are bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopstream.operators.records import clean_sales
from shopstream.plans.feed_reports import decoded_feed
from shopstream.plans.feed_sql import DECODED_FEED

#: Companions listed for each product.
COMPANIONS = 5


def companions(lines: DataFrame, top: int = COMPANIONS) -> DataFrame:
    """The ``top`` products most often on one invoice with each product.

    ``lines`` has ``InvoiceNo`` and ``StockCode``; repeated lines change
    nothing. Ties go to the smaller code. An invoice is held as the sorted set of
    its codes, never larger than the catalogue. Each pair is counted once, and
    before it is shuffled; both directions follow from the counts.
    """
    invoices = lines.groupBy("InvoiceNo").agg(F.sort_array(F.collect_set("StockCode")).alias("codes"))
    pairs = (
        invoices.select("codes", F.posexplode("codes").alias("place", "code"))
        .select("code", F.explode(F.slice("codes", F.col("place") + 2, F.size("codes"))).alias("later"))
        .groupBy("code", "later")
        .agg(F.count(F.lit(1)).alias("invoices"))
    )
    directions = F.array(
        F.struct(F.col("code").alias("StockCode"), F.col("later").alias("companion")),
        F.struct(F.col("later").alias("StockCode"), F.col("code").alias("companion")),
    )
    both = pairs.select("invoices", F.inline(directions))
    best_first = Window.partitionBy("StockCode").orderBy(F.desc("invoices"), "companion")
    ranked = both.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= top)
    sold = lines.groupBy("StockCode").agg(F.countDistinct("InvoiceNo").alias("sold"))
    return ranked.join(sold, "StockCode").select(
        "StockCode", "rank", "companion", "invoices", (F.col("invoices") / F.col("sold")).alias("share")
    )


def bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every product, the products most often bought with it: the basis
    of recommendations and bundles. Cancellations don't count."""
    lines = clean_sales(decoded_feed(spark, tables_dir)).where(F.col("StockCode").isNotNull())
    return companions(lines.where(~F.col("InvoiceNo").startswith("C")).select("InvoiceNo", "StockCode"))


BOUGHT_TOGETHER_SQL = DECODED_FEED + f"""
, held AS (
  SELECT DISTINCT InvoiceNo, StockCode FROM decoded
  WHERE NOT starts_with(InvoiceNo, 'C') AND StockCode IS NOT NULL AND Description IS NOT NULL
),
sold AS (SELECT StockCode, count(*) AS n FROM held GROUP BY StockCode),
pairs AS (
  SELECT a.StockCode, b.StockCode AS companion, count(*) AS invoices
  FROM held a JOIN held b ON a.InvoiceNo = b.InvoiceNo AND a.StockCode <> b.StockCode GROUP BY ALL
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY StockCode ORDER BY invoices DESC, companion) AS rank FROM pairs)
SELECT StockCode, CAST(rank AS INTEGER) AS rank, companion, invoices, invoices / n AS share
FROM ranked JOIN sold USING (StockCode) WHERE rank <= {COMPANIONS}
"""
