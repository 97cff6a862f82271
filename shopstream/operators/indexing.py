"""Dense row numbering without a one-partition window.

``row_number()`` over an unpartitioned window sends every row to one task.
Instead the rows are range-partitioned on the order columns and sorted within
each partition; each row's position inside its partition comes from
``monotonically_increasing_id`` (partition id in the upper bits, position in
the lower 33), and a running total of partition sizes, a table with one row
per partition, turns positions into a global index. The ranged data is
checkpointed first so that both passes see the same partitions even after
an executor is lost or adaptive execution re-plans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.session import shared_root

_POSITION_BITS = 33


def dense_index(df: DataFrame, order_cols: list[str], index_col: str = "row_index", partitions: int | None = None) -> DataFrame:
    """Add ``index_col``: 0 to n-1 in ascending ``order_cols`` order.

    Rows must be unique on ``order_cols`` for the index to be deterministic.
    """
    spark: SparkSession = df.sparkSession
    shared_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(n, *order_cols)
        .sortWithinPartitions(*order_cols)
        .withColumn("_rid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    part = F.shiftright(F.col("_rid"), _POSITION_BITS)
    sizes = ranged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a bounded table, so it is broadcast.
    starts = sizes.select(
        "_part",
        (F.sum("_n").over(_all_rows_window()) - F.col("_n")).alias("_start"),
    )
    position = F.col("_rid") - F.shiftleft(part, _POSITION_BITS)
    return (
        ranged.join(F.broadcast(starts), part == F.col("_part"))
        .withColumn(index_col, F.col("_start") + position)
        .drop("_rid", "_part", "_start")
    )


def _all_rows_window():
    from pyspark.sql import Window

    return Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, Window.currentRow)


def dense_index_by_buckets(
    df: DataFrame,
    order_col: str,
    index_col: str,
    bucket_size: int = 4096,
    group_cols: list[str] = (),
) -> DataFrame:
    """Dense 0-based numbering in (``group_cols``, ``order_col``) order for
    rows unique on those columns, where ``order_col`` is an integer.

    Rows fall into buckets of ``bucket_size`` consecutive ``order_col``
    values, so no bucket holds more than ``bucket_size`` rows: each is ranked
    by a window of bounded size, and a running total over the (few) bucket
    counts shifts the ranks into one sequence. The bucket follows from the
    value itself, so recomputation after a lost executor gives the same index.
    """
    from pyspark.sql import Window

    group_cols = list(group_cols)
    keyed = df.withColumn("_bucket", F.floor(F.col(order_col) / F.lit(bucket_size)))
    parts = [*group_cols, "_bucket"]
    inside = F.row_number().over(Window.partitionBy(*parts).orderBy(order_col)) - 1
    sizes = keyed.groupBy(*parts).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy(*parts).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # One row per bucket.
    starts = sizes.select(*parts, (F.sum("_n").over(before) - F.col("_n")).alias("_start"))
    return (
        keyed.withColumn("_pos", inside)
        .join(starts, parts)
        .withColumn(index_col, (F.col("_start") + F.col("_pos")).cast("long"))
        .drop("_bucket", "_pos", "_start")
    )
