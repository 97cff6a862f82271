"""Streaming jobs over the sales topic, run to the end of the landed data.

Each job starts the segmentation stream on the landed topic under a fresh
folder of the shared root (``spark.checkpoint.dir``), waits until everything
available is consumed, and returns a serving table.
"""

from __future__ import annotations

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.operators import records as rec
from shopstream.plans.feed_sql import DECODED_FEED, REVENUE, SALES_COLUMNS
from shopstream.schema import BATCH_SECONDS, SALES_FIELDS
from shopstream.session import new_run_dir
from shopstream.sources.feed import read_feed, stream_feed, stream_files
from shopstream.streaming.segmentation import HOME_COLUMNS, NOT_NULL, OTHER_COLUMNS, SegmentationStream
from shopstream.streaming.sinks import read_in_ranges

SERVING_HOME_COLUMNS = [*rec.KEY, *SALES_FIELDS[:-1], "prediction"]


def run_segmentation(spark: SparkSession, tables_dir: str, name: str, **options) -> SegmentationStream:
    job = SegmentationStream(spark, new_run_dir(spark, name), **options)
    job.run_to_end(stream_feed(spark, tables_dir))
    return job


def as_declared(table: DataFrame, columns: list[str]) -> DataFrame:
    """Columns of a serving table; the sales topic numbers its partitions by INT."""
    return table.select(*[F.col(c).cast("int").alias(c) if c == "src_partition" else F.col(c) for c in columns])


def segment_sales_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The home table after streaming the whole topic: labelled UK lines."""
    return as_declared(run_segmentation(spark, tables_dir, "segment-sales").table("home"), HOME_COLUMNS)


def route_other_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The other-market table after streaming the whole topic."""
    return as_declared(run_segmentation(spark, tables_dir, "route-other").table("other"), OTHER_COLUMNS)


class StopRequested(RuntimeError):
    """Ends a run on purpose."""


class InterruptedStream(SegmentationStream):
    """A run that stops before its micro-batch ``epoch`` writes ``table``."""

    def __init__(self, spark: SparkSession, root: str, epoch: int, table: str, **options):
        super().__init__(spark, root, **options)
        self.stop = epoch, table

    def _write(self, table: str, step: int, rows: DataFrame) -> None:
        if self.stop == (self.ledger.manifest().epoch + 1, table):
            raise StopRequested(f"stopped before writing {table}")
        super()._write(table, step, rows)


def run_until_stop(job: InterruptedStream, source: DataFrame) -> None:
    """Run a job to its stop; fails if it ends otherwise."""
    try:
        job.run_to_end(source)
    except StreamingQueryException as failure:
        if StopRequested.__name__ not in str(failure):
            raise
    else:
        raise RuntimeError("the stream ended before its stop")


def restart_after_stop(spark: SparkSession, tables_dir: str, share: float = 0.75) -> DataFrame:
    """Land the topic in two parts, cut between two batches after a ``share`` of its
    time. Stop the stream while it writes the second one's tables, start it again on
    the same state, and return the home table."""
    root = new_run_dir(spark, "restart")
    feed = read_feed(spark, tables_dir)
    first, last = feed.agg(F.min(F.unix_seconds("timestamp")), F.max(F.unix_seconds("timestamp"))).first()
    cut = BATCH_SECONDS * int((first + share * (last - first)) // BATCH_SECONDS) if first is not None else 0
    early = F.unix_seconds("timestamp") < cut
    landing = f"{root}/landing"
    feed.where(early).write.parquet(f"{landing}/part=0")
    if first is None:
        return segment_sales_stream(spark, tables_dir)
    before = SegmentationStream(spark, root)
    before.run_to_end(stream_files(spark, landing))
    feed.where(~early).write.parquet(f"{landing}/part=1")
    run_until_stop(InterruptedStream(spark, root, before.ledger.manifest().epoch + 1, "records"), stream_files(spark, landing))
    again = SegmentationStream(spark, root)
    again.run_to_end(stream_files(spark, landing))
    return as_declared(again.table("home"), HOME_COLUMNS)


def serving_snapshot_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The replaced system's write mode: the tables hold the newest batch only."""
    job = run_segmentation(spark, tables_dir, "snapshot")
    return as_declared(job.table("home").where(F.col("batch_id") == job.ledger.manifest().batches - 1), HOME_COLUMNS)


def jdbc_upsert_home(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The home table as a relational table holds it: one row per key, and rows
    without invoice or product number among the rejects."""
    return as_declared(run_segmentation(spark, tables_dir, "merge", limits=NOT_NULL).table("home"), SERVING_HOME_COLUMNS)


def serving_read_home(spark: SparkSession, tables_dir: str, ranges: int = 4) -> DataFrame:
    """The keyed home table read back as parallel ranges of src_offset."""
    job = run_segmentation(spark, tables_dir, "serving-read", limits=NOT_NULL)
    return as_declared(read_in_ranges(job.table("home"), "src_offset", ranges), SERVING_HOME_COLUMNS)


def stream_decoded_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every decodable record appended once, with its batch."""
    return as_declared(run_segmentation(spark, tables_dir, "decoded-sales", segment=False).table("sales"), OTHER_COLUMNS)


def stream_daily_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily revenue per route from the stream, lines over seven days late dropped."""
    from shopstream.streaming.revenue import DailyRevenueStream

    job = DailyRevenueStream(spark, new_run_dir(spark, "daily-revenue"))
    job.run_to_end(stream_feed(spark, tables_dir))
    return job.totals().select("day", "route", "lines", "revenue")


_BATCHED = """
, batched AS (
  SELECT *, dense_rank() OVER (ORDER BY epoch_us(timestamp) - (epoch_us(timestamp) % 15000000)) - 1 AS batch_id,
         epoch_us(timestamp) - (epoch_us(timestamp) % 15000000) AS ws
  FROM decoded
)
"""

STREAM_DAILY_REVENUE_SQL = DECODED_FEED + _BATCHED + f"""
, rows AS (
  SELECT ws, InvoiceDate, CASE WHEN state = 'home' THEN 'home' ELSE 'other' END AS route, Quantity, UnitPrice
  FROM batched WHERE state IN ('home', 'other') AND InvoiceDate IS NOT NULL
),
bm AS (SELECT ws, max(InvoiceDate) AS bmax FROM rows GROUP BY ws),
wm AS (
  SELECT ws, max(bmax) OVER (ORDER BY ws ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 7 DAY AS wm FROM bm
)
SELECT CAST(InvoiceDate AS DATE) AS day, route, count(*) AS lines, {REVENUE} AS revenue
FROM rows JOIN wm USING (ws) WHERE wm IS NULL OR InvoiceDate >= wm GROUP BY ALL
"""

ROUTE_OTHER_STREAM_SQL = DECODED_FEED + _BATCHED + f"""
SELECT CAST(batch_id AS BIGINT) AS batch_id, src_partition, src_offset, {SALES_COLUMNS} FROM batched WHERE state = 'other'
"""

STREAM_DECODED_SALES_SQL = DECODED_FEED + _BATCHED + f"""
SELECT CAST(batch_id AS BIGINT) AS batch_id, src_partition, src_offset, {SALES_COLUMNS} FROM batched WHERE cause IS NULL
"""
