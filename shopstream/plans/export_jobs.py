"""Jobs over CSV export files (landed as one row per text line) and the
encoding of decoded rows back into wire lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.functions.encode import encode_fields
from shopstream.operators import kmeans as km
from shopstream.operators import records as rec
from shopstream.operators.indexing import dense_index
from shopstream.plans.feed_reports import decode_feed
from shopstream.plans.feed_sql import DECODED_EXPORTS, DECODED_FEED, SALES_COLUMNS
from shopstream.plans.segment_reports import segment_feed
from shopstream.schema import EXPORT_HEADER, HOME_COUNTRY, KMEANS_FEATURES, SALES_FIELDS
from shopstream.session import new_run_dir, shared_root
from shopstream.sources.feed import lines_to_messages, table_path

LINE_KEY = ["path", "line_number"]


def read_export_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "export_lines"))


def decoded_export_lines(lines: DataFrame) -> DataFrame:
    """Data lines (header and empty lines skipped), strictly decoded."""
    data = lines.where((F.col("line_number") > 0) & (F.col("line") != ""))
    return rec.decode_text_column(data, F.col("line"), F.lit(True), [*LINE_KEY, "line"])


def decode_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed sales rows of every export line that decodes."""
    decoded = decoded_export_lines(read_export_lines(spark, tables_dir))
    return decoded.where(F.col("cause").isNull()).select(*LINE_KEY, *SALES_FIELDS)


DECODE_EXPORTS_SQL = DECODED_EXPORTS + f"""
SELECT src_partition AS path, src_offset AS line_number, {SALES_COLUMNS} FROM decoded WHERE cause IS NULL
"""


def export_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quarantine of the export decoding: lines that do not decode."""
    decoded = decoded_export_lines(read_export_lines(spark, tables_dir))
    return decoded.where(F.col("cause").isNotNull()).select(*LINE_KEY, "line", F.col("cause").alias("reason"))


def replay_messages(lines: DataFrame, topic_partitions: int = 1) -> DataFrame:
    """Data lines as messages in the order to send them.

    A topic keeps order only within a partition and for one producer, so all
    lines of a file go to one ``partition`` of the topic and, sorted, through
    one task; different files go in parallel.
    """
    data = lines.where(F.col("line_number") > 0)
    target = F.pmod(F.xxhash64("path"), F.lit(topic_partitions)).cast("int")
    return lines_to_messages(data.withColumn("partition", target)).repartition("path").sortWithinPartitions(*LINE_KEY)


def replay_exports_to_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One keyless message per data line of every file, header skipped.

    ``sources.feed.publish_to_kafka`` sends ``replay_messages`` to a topic. Rows that
    are only returned need no task per file, so ranges of lines share a large one.
    """
    messages = lines_to_messages(read_export_lines(spark, tables_dir).where(F.col("line_number") > 0).withColumn("partition", F.lit(0)))
    return messages.repartitionByRange(*LINE_KEY).sortWithinPartitions(*LINE_KEY).select(*LINE_KEY, F.col("value").cast("string").alias("value"))


REPLAY_EXPORTS_TO_TOPIC_SQL = "SELECT path, line_number, line || chr(10) AS value FROM export_lines WHERE line_number > 0"


def line_hashes() -> list[Column]:
    """Sums of two independent hashes over a file's numbered lines."""
    hashes = [F.xxhash64("line_number", "line"), F.hash("line", "line_number")]
    return [F.sum(h.cast("decimal(38,0)")) for h in hashes]


def equal_files(lines: DataFrame, fingerprint: list[Column] | None = None) -> DataFrame:
    """(path, original, lines) of files that equal another file line by line.

    Files with equal line counts and fingerprints are candidates, and every
    candidate's lines are compared with those of the first file of its group.
    Those that differ after all are grouped again without it, so the
    fingerprint affects the speed and never the result. No pairs are formed.
    """
    shared_root(lines.sparkSession)
    prints = lines.groupBy("path").agg(F.count(F.lit(1)).alias("lines"), F.array(*(fingerprint or line_hashes())).alias("_print"))
    rest, found = prints.checkpoint(), None
    while True:
        groups = rest.groupBy("lines", "_print").agg(F.min("path").alias("original"), F.count(F.lit(1)).alias("_files"))
        pairs = rest.join(groups.where(F.col("_files") > 1), ["lines", "_print"]).checkpoint()
        first = lines.select(F.col("path").alias("_path"), F.col("line_number").alias("_number"), F.col("line").alias("_line"))
        same_line = (F.col("original") == F.col("_path")) & F.col("line_number").eqNullSafe(F.col("_number")) & F.col("line").eqNullSafe(F.col("_line"))
        copies = pairs.where(F.col("path") != F.col("original")).select("path", "original")
        differing = lines.join(copies, "path").join(first, same_line, "left_anti").select("path").distinct().checkpoint()
        equal = pairs.join(differing, "path", "left_anti").select("path", "original", "lines")
        found = equal if found is None else found.unionByName(equal)
        if differing.isEmpty():
            break
        rest = rest.join(differing, "path", "left_semi").checkpoint()
    shared = found.groupBy("original").agg(F.count(F.lit(1)).alias("_files")).where(F.col("_files") > 1)
    return found.join(shared, "original", "left_semi").select("path", "original", "lines")


def duplicate_export_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export files that need not be loaded, as another file has the same lines."""
    return equal_files(read_export_lines(spark, tables_dir))


DUPLICATE_EXPORT_FILES_SQL = """
WITH f AS (
  SELECT path, count(*) AS lines, string_agg(line_number || ':' || line, chr(10) ORDER BY line_number) AS body
  FROM export_lines GROUP BY path
),
g AS (SELECT body, lines, min(path) AS original, count(*) AS files FROM f GROUP BY body, lines)
SELECT f.path, g.original, f.lines FROM f JOIN g USING (body, lines) WHERE g.files > 1
"""


def label_with_stored_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Home export lines labelled with the latest stored version of the feed's model."""
    store = new_run_dir(spark, "model")
    segment_feed(spark, tables_dir).history.write.parquet(store)
    return label_exports(spark, tables_dir, spark.read.parquet(store))


def label_exports(spark: SparkSession, tables_dir: str, versions: DataFrame) -> DataFrame:
    """Home export lines labelled with the newest of the stored model ``versions``."""
    latest = km.latest_version(versions) or km.seed_model()
    rows = decode_exports(spark, tables_dir).where(
        F.col("Description").isNotNull() & (F.col("Country") == F.lit(HOME_COUNTRY))
    )
    label = km.nearest_centre(km.feature_doubles(KMEANS_FEATURES), km.literal_centres(latest))
    return rows.select(*LINE_KEY, label.cast("int").alias("cluster_id"))


def _ranked_feed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dense_index(decode_feed(spark, tables_dir), rec.KEY, "row_index")


def row_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every decoded record's 0-based position in (src_partition, src_offset)
    order, numbered without a one-partition window."""
    return _ranked_feed_rows(spark, tables_dir).select(*rec.KEY, "row_index")


ROW_INDEX_SQL = DECODED_FEED + """
SELECT src_partition, src_offset, row_number() OVER (ORDER BY src_partition, src_offset) - 1 AS row_index
FROM decoded WHERE cause IS NULL
"""


def encode_line(index: Column) -> Column:
    """An indexed CSV line: the index, then the eight fields."""
    return F.concat_ws(",", index.cast("string"), *encode_fields())


def encode_sales_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded rows back as wire lines that decode to the same fields."""
    ranked = _ranked_feed_rows(spark, tables_dir)
    return ranked.select(*rec.KEY, F.concat(encode_line(F.col("row_index")), F.lit("\n")).alias("line"))


def _quoted(col: str) -> str:
    return (
        f"coalesce(CASE WHEN regexp_matches({col}, '[,\"\\r\\n]') "
        f"THEN '\"' || replace({col}, '\"', '\"\"') || '\"' ELSE {col} END, '')"
    )


_ENCODED_ROWS = DECODED_FEED + f"""
, ranked AS (
  SELECT *, row_number() OVER (ORDER BY src_partition, src_offset) - 1 AS idx FROM decoded WHERE cause IS NULL
),
encoded AS (
  SELECT src_partition, src_offset, idx,
         CAST(idx AS VARCHAR) || ',' || {_quoted("InvoiceNo")} || ',' || {_quoted("StockCode")} || ','
         || {_quoted("Description")} || ',' || coalesce(CAST(Quantity AS VARCHAR), '') || ','
         || coalesce(strftime(InvoiceDate, '%Y-%m-%d %H:%M:%S'), '') || ',' || coalesce(CAST(UnitPrice AS VARCHAR), '') || ','
         || {_quoted("CustomerID")} || ',' || {_quoted("Country")} AS body
  FROM ranked
)
"""

ENCODE_SALES_LINES_SQL = _ENCODED_ROWS + "SELECT src_partition, src_offset, body || chr(10) AS line FROM encoded"

CSV_EXPORT_INDEXED_SQL = _ENCODED_ROWS + """
SELECT 0::BIGINT AS line_number, ',InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country' AS line
UNION ALL SELECT idx + 1, body FROM encoded
"""


def indexed_export_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All decoded rows as the lines of one indexed export, header first."""
    ranked = _ranked_feed_rows(spark, tables_dir)
    body = ranked.select((F.col("row_index") + 1).alias("line_number"), encode_line(F.col("row_index")).alias("line"))
    header = spark.createDataFrame([(0, EXPORT_HEADER)], "line_number long, line string")
    return header.unionByName(body)


def csv_export_indexed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the indexed export to the shared folder and return its lines."""
    lines = indexed_export_lines(spark, tables_dir)
    write_indexed_export(lines, new_run_dir(spark, "indexed-export"))
    return lines


def write_indexed_export(lines: DataFrame, path: str) -> None:
    """Write export lines as ordered text parts in a new folder: part 0 starts
    with the header and concatenating the parts in name order gives the file."""
    ordered = lines.repartitionByRange("line_number").sortWithinPartitions("line_number")
    ordered.select("line").write.text(path)


def write_exports_by_file(lines: DataFrame, path: str) -> None:
    """Write the lines of many exports to a new folder, each export as ordered
    text parts in a folder of its own named by its ``path``."""
    named = lines.withColumn("path", F.coalesce("path", F.lit("")))
    ordered = named.repartitionByRange(*LINE_KEY).sortWithinPartitions(*LINE_KEY)
    ordered.select("path", "line").write.partitionBy("path").text(path)
