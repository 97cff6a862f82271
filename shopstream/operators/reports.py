"""Aggregation helpers shared by the sales reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def revenue(quantity: str = "Quantity", price: str = "UnitPrice") -> Column:
    """Exact sum of quantity times price over rows where both are present; 0
    when there are none."""
    return F.coalesce(F.sum(F.col(quantity) * F.col(price)), F.lit(0)).cast("decimal(38,2)")


def running_max_before(
    df: DataFrame,
    group: str,
    order: str,
    value: str,
    out: str,
    chunk: int = 100_000,
) -> DataFrame:
    """Add ``out``: the maximum of ``value`` over earlier rows (smaller
    ``order``) of the same ``group``.

    One group may hold a large share of all rows, so it is cut into chunks of
    ``chunk`` consecutive ``order`` values. Within a chunk the running maximum
    is a window of bounded size; the maxima of earlier chunks come from a
    second window over one row per chunk.
    """
    piece = F.floor(F.col(order) / F.lit(chunk))
    chunked = df.withColumn("_chunk", piece)
    inside = Window.partitionBy(group, "_chunk").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    local = chunked.withColumn("_local", F.max(value).over(inside))
    chunk_max = chunked.groupBy(group, "_chunk").agg(F.max(value).alias("_cmax"))
    earlier = Window.partitionBy(group).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    prefix = chunk_max.select(group, "_chunk", F.max("_cmax").over(earlier).alias("_prefix"))
    return (
        local.join(prefix, [group, "_chunk"], "left")
        .withColumn(out, F.greatest(F.col("_local"), F.col("_prefix")))
        .drop("_chunk", "_local", "_prefix")
    )
