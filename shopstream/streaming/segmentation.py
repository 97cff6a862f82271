"""The segmentation stream: decode, route, segment and serve the sales topic.

A Structured Streaming query whose ``foreachBatch`` handler absorbs each
micro-batch of broker records:

1. every record gets the model batch it belongs to: the 15-second window of its
   timestamp, the file it was landed in, or the micro-batch itself;
2. records served before are dropped, the others decoded;
3. the model is solved from the first batch that got records on, from the stored
   version before that batch;
4. these batches' rows are labelled and written with the model and a count of what
   became of every record, and all tables are published together (see ``ledger``).

A record that arrives late therefore reopens its batch: that batch, and the later
ones, whose models follow from it, are solved again. The tables depend only on the
records that have arrived, not on their order, on micro-batches, or on stops. Records
usually arrive for the newest batches, and then only these are written again.

Batches are numbered in order without gaps. A record landed several times belongs to
the earliest of these batches. Records without timestamp form a batch before all others.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopstream.functions.decode import feed_text
from shopstream.operators import kmeans as km
from shopstream.operators import records as rec
from shopstream.operators.batches import MAX_BROADCAST_WINDOWS, window_start
from shopstream.operators.indexing import dense_index
from shopstream.schema import BATCH_SECONDS, HOME_COUNTRY, KMEANS_DECAY, KMEANS_FEATURES, RECORD_KEY, SALES_FIELDS, SALES_TYPES
from shopstream.streaming.ledger import Ledger

HOME_COLUMNS = ["batch_id", *rec.KEY, *SALES_FIELDS[:-1], "prediction"]
OTHER_COLUMNS = ["batch_id", *rec.KEY, *SALES_FIELDS]
REJECT_COLUMNS = ["batch_id", *rec.KEY, "value", "reason"]

FIELDS = ", ".join(f"{f} {t.simpleString()}" for f, t in SALES_TYPES.items())
TABLES = {
    "records": "topic string, src_partition long, src_offset long, batch string, batch_id long, "
    f"{FIELDS}, prediction int, state string, reason string, value string, route string",
    "model": "batch_id long, cluster_id int, center array<double>, weight double, points long, split boolean",
    "batches": "batch_id long, batch string, lines long, malformed long, filtered long, unroutable long, home long, other long, labelled long",
}
KEYS = {"records": ["topic", *rec.KEY], "model": ["batch_id", "cluster_id"], "batches": ["batch_id"]}

#: Rules a relational table with a key enforces at least.
NOT_NULL = ("invoice_null", "stock_null")
ALL_LIMITS = (*NOT_NULL, "invoice_long", "stock_long", "description_long", "customer_long", "country_long")


class SegmentationStream:
    """Runs the segmentation over a stream of broker records.

    ``batching`` says what a model batch is: ``window`` (15 seconds of the
    records' timestamps), ``file`` (the file named in a column ``path``, in order
    of the paths) or ``epoch`` (each micro-batch, for a live topic).

    ``limits`` lists the rules of the serving tables that are enforced: a row that
    breaks one goes to the rejects with the rule as its reason. It still counts as
    a home line for the model. Without ``segment`` rows get no label.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        *,
        features: list[str] = KMEANS_FEATURES,
        decay: float = KMEANS_DECAY,
        time_unit: str = "batches",
        init: km.KMeansModel | None = None,
        home_country: str = HOME_COUNTRY,
        batch_seconds: int = BATCH_SECONDS,
        batching: str = "window",
        limits: tuple[str, ...] = (),
        segment: bool = True,
    ):
        if batching not in ("window", "file", "epoch"):
            raise ValueError(f"unknown batching {batching}")
        if time_unit not in ("batches", "points"):
            raise ValueError(f"unknown time unit {time_unit}")
        missing = [f for f in features if f not in SALES_FIELDS]
        if missing:
            raise ValueError(f"feature columns missing from the input: {missing}")
        self.spark, self.root, self.batching, self.segment = spark, root.rstrip("/"), batching, segment
        self.features, self.decay, self.time_unit = list(features), decay, time_unit
        self.init = init or km.seed_model(dim=len(features))
        self.home_country, self.batch_seconds, self.limits = home_country, batch_seconds, limits
        self.ledger = Ledger(spark, f"{self.root}/tables", TABLES, {"records": ["route"]}, KEYS)

    # --- running ------------------------------------------------------------
    def start(self, source: DataFrame, trigger: dict | None = None, query_name: str | None = None) -> StreamingQuery:
        """Start the query on a stream of broker records; the tables exist from then on."""
        self.ledger.declare()
        writer = source.writeStream.foreachBatch(self.process).option("checkpointLocation", f"{self.root}/_checkpoint")
        if query_name:
            writer = writer.queryName(query_name)
        return writer.trigger(**(trigger or {"availableNow": True})).start()

    def run_to_end(self, source: DataFrame) -> None:
        """Consume everything available, then stop (backfills and tests)."""
        self.start(source).awaitTermination()

    # --- tables -------------------------------------------------------------
    def table(self, name: str) -> DataFrame:
        """``home``, ``other``, ``rejects``, ``sales`` (all that decodes), ``model``
        or ``batches`` (what became of every batch's records)."""
        if name in ("model", "batches"):
            return self.ledger.read(name)
        rows = self.ledger.read("records")
        if name == "sales":
            return rows.where(F.col("state") != "malformed")
        if name not in ("home", "other", "rejects"):
            raise ValueError(f"unknown table {name}")
        return rows.where(F.col("route") == name)

    def latest_model(self) -> km.KMeansModel:
        """The newest stored model (the seed before any batch), for labelling other data with it."""
        return self._model_before(self.ledger.manifest().batches)

    def _model_before(self, batch_id: int) -> km.KMeansModel:
        return km.latest_version(self.ledger.read("model").where(F.col("batch_id") == batch_id - 1)) or self.init

    # --- the micro-batch handler ----------------------------------------------
    def process(self, batch: DataFrame, epoch_id: int) -> None:
        """Absorb a micro-batch, unless it was published before."""
        if epoch_id > self.ledger.manifest().epoch:
            self.absorb(batch.withColumn("batch", self._batch_of(epoch_id)), epoch_id)

    def _batch_of(self, epoch_id: int) -> Column:
        """The batch of a record, as text that sorts like the batches."""
        if self.batching == "file":
            return F.col("path")
        if self.batching == "epoch":
            return F.lit(f"{epoch_id:020d}")
        seconds = F.unix_seconds(window_start(F.col("timestamp"), self.batch_seconds))
        utc = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)
        return F.coalesce(utc.cast("string"), F.lit(""))

    def absorb(self, records: DataFrame, epoch_id: int, batches: DataFrame | None = None) -> None:
        """Add records (broker records with their ``batch``) to the tables.

        ``batches`` names the batches (``batch``) that exist, when some may have no record.
        """
        known = self.ledger.manifest()
        names = (batches if batches is not None else records).select("batch").distinct()
        decoded = self._decoded(self._new(records, known.batches > 0)).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            first = 0
            if known.batches:
                stored = self.ledger.read("batches")
                unseen = names.join(stored.select("batch"), "batch", "left_anti")
                start = decoded.select("batch").unionByName(unseen).agg(F.min("batch")).first()[0]
                first = known.batches if start is None else stored.where(F.col("batch") < start).count()
                names = names.where(F.col("batch") >= F.lit(start)).unionByName(stored.where(F.col("batch_id") >= first).select("batch")).distinct()
                if start is None:
                    names = names.limit(0)
            numbered = dense_index(names, ["batch"], "_i", partitions=8).select("batch", (F.col("_i") + first).alias("batch_id"))
            self._serve(decoded, numbered, first, numbered.count(), known.batches > first, epoch_id)
        finally:
            decoded.unpersist()

    def _new(self, records: DataFrame, any_known: bool) -> DataFrame:
        """Distinct records that no batch, or only a later one, holds so far."""
        new = records.select(*RECORD_KEY, "value", "batch").distinct()
        if self.batching != "window":  # else copies have equal timestamps, thus equal batches
            landings = Window.partitionBy(*RECORD_KEY).orderBy("batch", "value")
            new = new.withColumn("_landing", F.row_number().over(landings)).where(F.col("_landing") == 1).drop("_landing")
        if not any_known:
            return new.withColumn("moved", F.lit(False))
        low, high = records.agg(F.min("offset"), F.max("offset")).first()  # reach the scan of the stored records
        served = self.ledger.read("records").where(F.col("src_offset").between(low, high))
        served = served.select("topic", F.col("src_partition").alias("partition"), F.col("src_offset").alias("offset"), F.col("batch").alias("_served"))
        new = new.join(served, RECORD_KEY, "left").where(F.col("_served").isNull() | (F.col("_served") > F.col("batch")))
        return new.withColumn("moved", F.col("_served").isNotNull()).drop("_served")

    def _decoded(self, records: DataFrame) -> DataFrame:
        """Typed rows with their state, reason of rejection and route."""
        rows = rec.decode_records(records, keep=["topic", "batch", "moved", "value"], home=self.home_country)
        broken = F.filter(rec.broken_rules(F.col("state")), lambda rule: rule.isin(*self.limits)) if self.limits else F.array()
        served = F.col("state").isin("home", "other")
        reason = F.when(F.col("state").isin("malformed", "unroutable"), F.col("state")).when(served, F.get(broken, F.lit(0)))
        rows = rows.withColumn("reason", reason).withColumn("route", F.when(F.col("reason").isNotNull(), F.lit("rejects")).otherwise(F.col("state")))
        return rows.withColumn("value", F.when(F.col("route") == "rejects", feed_text(F.col("value")))).drop("cause")

    def _serve(self, new: DataFrame, numbered: DataFrame, first: int, n_batches: int, reopened: bool, epoch_id: int) -> None:
        """Solve, label, write and publish the ``numbered`` batches, the ``first`` on."""
        columns = [c for c in new.columns if c != "moved"]
        rows = new.select(*columns)
        if reopened:
            moved = new.where("moved").select("topic", *rec.KEY)
            old = self.ledger.read("records").where(F.col("batch_id") >= first).join(moved, ["topic", *rec.KEY], "left_anti")
            rows = rows.unionByName(old.select(*columns))
        rows = rows.join(F.broadcast(numbered) if n_batches <= MAX_BROADCAST_WINDOWS else numbered, "batch")
        step = self.ledger.next_step()
        label = F.lit(None).cast("int")
        if self.segment and n_batches:
            points = km.training_points(rows.where(F.col("state") == "home"), self.features)
            for results in km.solve_in_chunks(points, self.features, first, n_batches, self._model_before(first), self.decay, self.time_unit):
                self.ledger.write("model", step, km.history_frame(self.spark, results), mode="append")
            models = km.models_of(self.ledger.unpublished("model", step), self.init.k, self.init.dim)
            rows = km.label_with_models(rows, self.features, models, self.init.k, self.init.dim)
            label = F.when(F.col("state") == "home", F.col("prediction"))
        else:
            self.ledger.write("model", step, self.spark.createDataFrame([], TABLES["model"]))
        self._write("records", step, rows.withColumn("prediction", label))
        self._write("batches", step, self._accounts(self.ledger.unpublished("records", step), numbered))
        self.ledger.publish(epoch_id, step, first, first + n_batches)

    def _write(self, table: str, step: int, rows: DataFrame) -> None:
        self.ledger.write(table, step, rows)

    @staticmethod
    def _accounts(rows: DataFrame, numbered: DataFrame) -> DataFrame:
        """How many records of every batch went where."""
        states = ["malformed", "filtered", "unroutable", "home", "other"]
        counts = rows.groupBy("batch_id").agg(
            F.count(F.lit(1)).alias("lines"), *[F.count_if(F.col("state") == s).alias(s) for s in states], F.count("prediction").alias("labelled")
        )
        return numbered.join(counts, "batch_id", "left").fillna(0, ["lines", *states, "labelled"])
