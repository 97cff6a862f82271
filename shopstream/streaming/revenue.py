"""Streaming daily revenue per route with a seven-day lateness rule.

The watermark of a batch is the latest invoice date of the routed rows in earlier
batches minus the allowed lateness; rows older than that are dropped. A record may
arrive after those of later batches, and then changes their watermarks. So the stored
running totals are kept per batch and invoice date, each micro-batch only adds to
them, and the rule is applied when they are read. The result depends on the records
that have arrived, not on their order or on restarts.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopstream.operators import records as rec
from shopstream.operators.batches import window_start
from shopstream.operators.reports import running_max_before
from shopstream.schema import BATCH_SECONDS, RECORD_KEY
from shopstream.sources.feed import STREAM_COLUMNS
from shopstream.streaming.ledger import Ledger

#: Here a step's number takes the place of ``batch_id``: steps only add rows.
TABLES = {
    "totals": "batch_id long, window long, route string, InvoiceDate timestamp_ntz, lines long, revenue decimal(38,2)",
    "counted": "batch_id long, topic string, partition long, offset long, window long",
}


class DailyRevenueStream:
    def __init__(self, spark: SparkSession, root: str, lateness: dt.timedelta = dt.timedelta(days=7), batch_seconds: int = BATCH_SECONDS):
        self.spark, self.root = spark, root.rstrip("/")
        self.lateness, self.batch_seconds = lateness, batch_seconds
        self.ledger = Ledger(spark, f"{self.root}/tables", TABLES)

    def start(self, source: DataFrame, trigger: dict | None = None) -> StreamingQuery:
        self.ledger.declare()
        writer = source.writeStream.foreachBatch(self.process).option("checkpointLocation", f"{self.root}/_checkpoint")
        return writer.trigger(**(trigger or {"availableNow": True})).start()

    def run_to_end(self, source: DataFrame) -> None:
        self.start(source).awaitTermination()

    def process(self, batch: DataFrame, epoch_id: int) -> None:
        known = self.ledger.manifest()
        if epoch_id <= known.epoch:
            return
        window = F.floor(F.unix_seconds(window_start(F.col("timestamp"), self.batch_seconds)) / self.batch_seconds)
        new = batch.select(*STREAM_COLUMNS).withColumn("window", window).where("window is not null").drop("timestamp").distinct()
        if known.batches:
            # Copies of a record have equal timestamps, so only these windows can hold them.
            first = new.agg(F.min("window")).first()[0]
            counted = self.ledger.read("counted").where(F.col("window") >= F.lit(first))
            new = new.join(counted.select(*RECORD_KEY), RECORD_KEY, "left_anti")
        new = new.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            step, number = self.ledger.next_step(), F.lit(known.batches)
            rows = rec.decode_records(new, keep=["window"]).where(F.col("state").isin("home", "other") & F.col("InvoiceDate").isNotNull())
            totals = rows.groupBy("window", F.col("state").alias("route"), "InvoiceDate").agg(
                F.count(F.lit(1)).alias("lines"), F.sum(F.col("Quantity") * F.col("UnitPrice")).alias("revenue")
            )
            self.ledger.write("totals", step, totals.withColumn("batch_id", number))
            self.ledger.write("counted", step, new.withColumn("batch_id", number))
            self.ledger.publish(epoch_id, step, known.batches, known.batches + 1)
        finally:
            new.unpersist()

    def totals(self) -> DataFrame:
        """``day, route, lines, revenue`` of the rows that were not too late."""
        rows = self.ledger.read("totals")
        latest = rows.groupBy("window").agg(F.max("InvoiceDate").alias("latest")).withColumn("stream", F.lit(0))
        seen = running_max_before(latest, "stream", "window", "latest", "seen").select("window", (F.col("seen") - F.lit(self.lateness)).alias("mark"))
        kept = rows.join(seen, "window").where(F.col("mark").isNull() | (F.col("InvoiceDate") >= F.col("mark")))
        return kept.groupBy(F.to_date("InvoiceDate").alias("day"), "route").agg(
            F.sum("lines").alias("lines"), F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(38,2)").alias("revenue")
        )
