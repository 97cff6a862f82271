"""Loading landed records into serving tables that enforce their declaration.

The home and the other-market table share one key space: topic, partition and
offset. The first record that fits stores its key; later ones never change it and are
refused as a repeat (equal bytes) or because the key is taken. Files are loaded in
the order of their paths, and a file loaded before is left out when it comes again.
Every routed record is logged with its outcome, in the same step as the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopstream.functions.decode import feed_text
from shopstream.operators import records as rec
from shopstream.schema import RECORD_KEY, SALES_FIELDS, SALES_TYPES
from shopstream.streaming.ledger import Ledger

KEY = ["topic", *rec.KEY]
#: One table holds all rows by where they went; here ``batch_id`` is the number of the step.
TABLES = {
    "records": "batch_id long, path string, topic string, src_partition long, src_offset long, "
    + ", ".join(f"{f} {t.simpleString()}" for f, t in SALES_TYPES.items())
    + ", route string, outcome string, digest string, value string, target string"
}


class ServingLoad:
    """Loads a stream of landed records with the ``path`` of their file."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.ledger = Ledger(spark, f"{self.root}/tables", TABLES, {"records": ["target"]}, {"records": KEY})

    def start(self, source: DataFrame, trigger: dict | None = None) -> StreamingQuery:
        self.ledger.declare()
        writer = source.writeStream.foreachBatch(self.process).option("checkpointLocation", f"{self.root}/_checkpoint")
        return writer.trigger(**(trigger or {"availableNow": True})).start()

    def run_to_end(self, source: DataFrame) -> None:
        self.start(source).awaitTermination()

    def table(self, name: str) -> DataFrame:
        """``home``, ``other``, ``rejects`` (refused by a table) or ``quarantine`` (on no route)."""
        return self.ledger.read("records").where(F.col("target") == name)

    def log(self) -> DataFrame:
        """``path, topic, src_partition, src_offset, route, outcome`` of every routed record."""
        return self.ledger.read("records").where("route is not null").select("path", *KEY, "route", "outcome")

    def process(self, batch: DataFrame, epoch_id: int) -> None:
        known = self.ledger.manifest()
        if epoch_id <= known.epoch:
            return
        new = batch.select("path", *RECORD_KEY, "value").distinct()
        if known.batches:
            loaded = self.ledger.read("records").select("path").distinct()
            new = new.join(loaded, "path", "left_anti")
        rows = rec.decode_records(new, keep=["path", "topic", "value"]).where(F.col("state") != "filtered")
        routed = F.col("state").isin("home", "other")
        rule = F.get(rec.broken_rules(F.col("state")), F.lit(0))
        rows = rows.withColumn("route", F.when(routed, F.col("state"))).withColumn("outcome", F.when(routed, rule).otherwise(F.col("state")))
        rows = rows.withColumn("digest", F.sha2("value", 256)).withColumn("fits", F.col("outcome").isNull())
        # The first record that fits, of those in this step, would store the key.
        landings = Window.partitionBy(*KEY, "fits").orderBy("path", "digest")
        rows = rows.withColumn("_landing", F.row_number().over(landings)).withColumn("_owner", F.first("digest").over(landings))
        if known.batches:
            low, high = batch.agg(F.min("offset"), F.max("offset")).first()  # reach the scan of the stored records
            stored = self.ledger.read("records").where(F.col("target").isin("home", "other") & F.col("src_offset").between(low, high))
            rows = rows.join(stored.select(*KEY, F.col("digest").alias("_stored")), KEY, "left")
        else:
            rows = rows.withColumn("_stored", F.lit(None).cast("string"))
        first = F.col("_stored").isNull() & (F.col("_landing") == 1)
        same = F.coalesce("_stored", "_owner") == F.col("digest")
        outcome = F.when(~F.col("fits"), F.col("outcome")).when(first, F.lit("stored")).when(same, F.lit("repeat")).otherwise(F.lit("key_taken"))
        rows = rows.withColumn("outcome", outcome)
        target = F.when(F.col("route").isNull(), F.lit("quarantine")).when(F.col("outcome") == "stored", F.col("route")).otherwise(F.lit("rejects"))
        rows = rows.withColumn("target", target).withColumn("batch_id", F.lit(known.batches))
        step = self.ledger.next_step()
        text = F.when(F.col("target").isin("rejects", "quarantine"), feed_text(F.col("value")))
        self.ledger.write("records", step, rows.withColumn("value", text).select("batch_id", "path", *KEY, *SALES_FIELDS, "route", "outcome", "digest", "value", "target"))
        self.ledger.publish(epoch_id, step, known.batches, known.batches + 1)
