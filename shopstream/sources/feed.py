"""The sales topic: landed broker records, live Kafka streams, and replays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopstream.functions.decode import feed_text
from shopstream.schema import FEED_SCHEMA, RECORD_KEY


# Files a stream takes up in one micro-batch.
FILES_PER_TRIGGER = 1000

# Columns the streaming jobs use from a broker record.
STREAM_COLUMNS = ["topic", "partition", "offset", "value", "timestamp"]


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed broker records of the sales topic (one Parquet table)."""
    return spark.read.schema(FEED_SCHEMA).parquet(table_path(tables_dir, "feed_messages"))


def stream_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed topic as a stream with the broker record schema."""
    return stream_table(spark, tables_dir, "feed_messages", FEED_SCHEMA)


def stream_table(spark: SparkSession, tables_dir: str, name: str, schema: T.StructType) -> DataFrame:
    """A Parquet table as a file stream.

    The path is given as a one-file glob so the file source accepts a single
    Parquet file as well as a folder of landed files.
    """
    path = table_path(tables_dir, name)
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", FILES_PER_TRIGGER).parquet(path[:-1] + "[" + path[-1] + "]")


def stream_files(spark: SparkSession, folder: str, files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """Broker records landed as Parquet files under a folder, with the ``path`` of
    their file, a bounded number of files at a time."""
    reader = spark.readStream.schema(FEED_SCHEMA).option("maxFilesPerTrigger", files_per_trigger)
    return reader.option("recursiveFileLookup", True).parquet(folder).withColumn("path", F.col("_metadata.file_path"))


def kafka_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    starting_offsets: str = "earliest",
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """Live sales topic through Spark's Kafka source (needs the connector jar)."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    return reader.load()


def distinct_records(feed: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per broker record.

    The dump's repeated rows are exact copies, so removing duplicate rows
    keeps one row per (topic, partition, offset). A hash aggregation on the
    columns themselves combines copies map-side; keeping "any one value" per
    key instead would need a sort, because binary values cannot live in a
    hash aggregation buffer. ``columns`` (which must include the record key)
    narrows the rows first.
    """
    if columns is not None:
        missing = [c for c in RECORD_KEY if c not in columns]
        feed = feed.select(*columns, *missing)
    return feed.distinct()


def envelope_columns(feed: DataFrame) -> DataFrame:
    """The five envelope columns the decoder starts from."""
    return feed.select(
        F.concat(F.col("topic"), F.lit(":"), F.col("partition").cast("string")).alias("topic_partition"),
        F.col("offset"),
        feed_text(F.col("value")).alias("value"),
        F.col("timestamp"),
        F.col("timestampType"),
    )


def lines_to_messages(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Keyless messages for the sales topic: each line's UTF-8 bytes plus LF."""
    return lines.withColumn("key", F.lit(None).cast("binary")).withColumn(
        "value", F.encode(F.concat(F.col(line_col), F.lit("\n")), "UTF-8")
    )


def publish_to_kafka(messages: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Write keyless messages to a topic through Spark's Kafka sink, each to the
    topic partition that a ``partition`` column names, if there is one."""
    (
        messages.select("key", "value", *[c for c in messages.columns if c == "partition"])
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .save()
    )


def read_line_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Raw lines of CSV export files, each file's header line dropped.

    The first path in ``paths`` that exists is read (a folder or a glob of
    files). Lines are read whole: the separator is a control character and
    quoting is off, so a line is never split; empty lines are skipped.
    """
    from shopstream.streaming.sinks import path_exists

    for path in paths:
        if path_exists(spark, path):
            return (
                spark.read.schema("value STRING")
                .option("header", True)
                .option("sep", "\u0001")
                .option("quote", "")
                .option("escape", "")
                .option("comment", "")
                .csv(path)
            )
    raise FileNotFoundError(f"none of the paths exists: {paths}")
