"""Jobs over files that arrive over time: landed broker records, and workbooks on their way to the serving tables."""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.operators import records as rec
from shopstream.plans.export_jobs import read_export_lines, write_exports_by_file
from shopstream.plans.feed_sql import decoded_sql
from shopstream.plans.workbook_jobs import export_lines
from shopstream.schema import LANDED_SCHEMA, SALES_FIELDS
from shopstream.session import new_run_dir
from shopstream.sources.feed import lines_to_messages, stream_table, table_path
from shopstream.sources.workbooks import sheet_cells
from shopstream.streaming.segmentation import SegmentationStream
from shopstream.streaming.serving import ServingLoad

FILE_HOME_COLUMNS = ["batch_id", "topic", *rec.KEY, *SALES_FIELDS[:-1], "prediction"]


def feed_file_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The home table of the web shop's topic, segmented with one landed file per model batch."""
    job = SegmentationStream(spark, new_run_dir(spark, "landed-files"), batching="file")
    job.run_to_end(stream_table(spark, tables_dir, "landed_files", LANDED_SCHEMA))
    return job.table("home").select(*FILE_HOME_COLUMNS)


def web_serving_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What became of every routed record of the web shop's landed files on their way into the serving tables."""
    job = ServingLoad(spark, new_run_dir(spark, "web-serving"))
    job.run_to_end(stream_table(spark, tables_dir, "landed_files", LANDED_SCHEMA))
    return job.log()


# Outcome of every routed record: the first rule it breaks, else whether its key was free.
WEB_SERVING_LOAD_SQL = decoded_sql("""
WITH texts AS (
  SELECT DISTINCT {'path': path, 'topic': topic, 'number': "partition"} AS src_partition, "offset" AS src_offset, value,
         NULL::TIMESTAMP AS timestamp, try(decode(value)) AS txt
  FROM landed_files
),""") + """
, judged_rows AS (
  SELECT src_partition.path AS path, src_partition.topic AS topic, src_partition.number AS src_partition, src_offset, state AS route, value,
         CASE WHEN InvoiceNo IS NULL THEN 'invoice_null' WHEN length(InvoiceNo) > 30 THEN 'invoice_long'
              WHEN StockCode IS NULL THEN 'stock_null' WHEN length(StockCode) > 30 THEN 'stock_long'
              WHEN length(Description) > 1000 THEN 'description_long' WHEN length(CustomerID) > 30 THEN 'customer_long'
              WHEN state = 'other' AND length(Country) > 1000 THEN 'country_long' END AS rule
  FROM decoded WHERE state IN ('home', 'other')
),
landings AS (
  SELECT *, row_number() OVER w AS landing, first_value(value) OVER w AS stored FROM judged_rows
  WINDOW w AS (PARTITION BY topic, src_partition, src_offset, rule IS NULL ORDER BY path)
)
SELECT path, topic, src_partition, src_offset, route,
       coalesce(rule, CASE WHEN landing = 1 THEN 'stored' WHEN value = stored THEN 'repeat' ELSE 'key_taken' END) AS outcome
FROM landings
"""


class ExportStream(SegmentationStream):
    """Serves indexed CSV exports (``path, line_number, line``): the data lines of
    each, in order, are the messages of one model batch and form a topic partition of
    their own, named by its path."""

    def __init__(self, spark: SparkSession, root: str, **options):
        super().__init__(spark, root, batching="file", **options)

    def process(self, batch: DataFrame, epoch_id: int) -> None:
        if epoch_id > self.ledger.manifest().epoch:
            self.absorb_exports(batch, batch, epoch_id)

    def absorb_exports(self, lines: DataFrame, files: DataFrame, epoch_id: int) -> None:
        data = lines.where((F.col("line_number") > 0) & (F.col("line") != ""))
        messages = lines_to_messages(data).select(
            F.col("path").alias("topic"), F.lit(0).alias("partition"), F.col("line_number").alias("offset"), "value", F.col("path").alias("batch")
        )
        self.absorb(messages, epoch_id, files.select(F.col("path").alias("batch")))


def segment_export_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The home segmentation as a stream of export files, one file per model batch in path order."""
    job = ExportStream(spark, new_run_dir(spark, "export-files"))
    job.run_to_end(stream_table(spark, tables_dir, "export_lines", read_export_lines(spark, tables_dir).schema))
    names = [F.col("topic").alias("path"), F.col("src_offset").alias("line_number")]
    return job.table("home").select("batch_id", *names, *SALES_FIELDS[:-1], "prediction")


class WorkbookStream(ExportStream):
    """Serves workbooks, each written as an indexed CSV export first."""

    def process(self, batch: DataFrame, epoch_id: int) -> None:
        if epoch_id <= self.ledger.manifest().epoch:
            return
        lines = export_lines(sheet_cells(batch)).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            write_exports_by_file(lines, f"{self.root}/exports/{uuid.uuid4().hex}")
            self.absorb_exports(lines, batch, epoch_id)
        finally:
            lines.unpersist()


def workbooks_to_serving(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Take all workbooks through exports and messages to the serving tables, and
    account for every line."""
    job = WorkbookStream(spark, new_run_dir(spark, "workbook-serving"))
    schema = spark.read.parquet(table_path(tables_dir, "sheet_files")).schema
    job.run_to_end(stream_table(spark, tables_dir, "sheet_files", schema))
    return job.table("batches").select(F.col("batch").alias("path"), "lines", "malformed", "filtered", "unroutable", "home", "other", "labelled")
