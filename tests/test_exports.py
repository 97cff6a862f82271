"""Export-file jobs against DuckDB SQL and brute force."""

from shopstream.plans import export_jobs as ej
from tests.compare import assert_same, duck, spark_rows

DECODE_EXPORTS_SQL_TAIL = None


def test_replay_sends_every_data_line(spark, data_root):
    tables = f"{data_root}/odd"
    sql = "SELECT path, line_number, line || chr(10) FROM export_lines WHERE line_number > 0"
    assert_same(ej.replay_exports_to_topic(spark, tables), duck(tables), sql)


def test_duplicate_files_by_brute_force(spark, data_root):
    for folder in ["sf0.01", "odd"]:
        tables = f"{data_root}/{folder}"
        con = duck(tables)
        files = {}
        for path, n, line in con.sql("SELECT path, line_number, line FROM export_lines").fetchall():
            files.setdefault(path, {})[n] = line
        want = set()
        for p, content in files.items():
            same = sorted(q for q, other in files.items() if other == content)
            if len(same) > 1:
                want.add((p, same[0], len(content)))
        got = set(spark_rows(ej.duplicate_export_files(spark, tables)))
        assert got == want


def test_decode_exports_matches_feed_rules(spark, data_root):
    """An export line decodes exactly like a feed value with the same text."""
    from pyspark.sql import functions as F

    from shopstream.operators import records as rec

    tables = f"{data_root}/odd"
    lines = ej.read_export_lines(spark, tables).where((F.col("line_number") > 0) & (F.col("line") != ""))
    as_feed = lines.select(
        F.lit(0).alias("partition"), F.col("line_number").alias("offset"), F.encode(F.col("line"), "UTF-8").alias("value"), "path"
    )
    via_feed = rec.decode_records(as_feed, keep=["path"]).where(F.col("cause").isNull())
    got = ej.decode_exports(spark, tables)
    cols = ["path", "InvoiceNo", "StockCode", "Description", "Quantity", "InvoiceDate", "UnitPrice", "CustomerID", "Country"]
    assert got.select(*cols).exceptAll(via_feed.select(*cols)).count() == 0
    assert via_feed.select(*cols).exceptAll(got.select(*cols)).count() == 0


def test_export_jobs_match_sql(spark, data_root):
    from shopstream.plans import segment_reports as sr

    for folder in ["sf0.001", "odd"]:
        tables = f"{data_root}/{folder}"
        con = duck(tables)
        assert_same(ej.decode_exports(spark, tables), con, ej.DECODE_EXPORTS_SQL)
        assert_same(ej.replay_exports_to_topic(spark, tables), con, ej.REPLAY_EXPORTS_TO_TOPIC_SQL)
        assert_same(ej.duplicate_export_files(spark, tables), con, ej.DUPLICATE_EXPORT_FILES_SQL)
        assert_same(ej.encode_sales_lines(spark, tables), con, ej.ENCODE_SALES_LINES_SQL)
        assert_same(ej.csv_export_indexed(spark, tables), con, ej.CSV_EXPORT_INDEXED_SQL)
        assert_same(sr.kmeans_assign_seed(spark, tables), con, sr.KMEANS_ASSIGN_SEED_SQL)


def test_line_files_drop_each_header_and_fall_back(spark, tmp_path):
    from shopstream.sources.feed import read_line_files

    folder = tmp_path / "exports"
    folder.mkdir()
    # Made-up export files for the test.
    (folder / "a.csv").write_text(',InvoiceNo,StockCode\n0,1,"X, Y"\n1,2,Z\n')
    (folder / "b.csv").write_text(',InvoiceNo,StockCode\n0,3,W\n')
    lines = read_line_files(spark, [str(tmp_path / "missing"), str(folder)])
    assert sorted(r.value for r in lines.collect()) == ['0,1,"X, Y"', "0,3,W", "1,2,Z"]


def test_serving_limits_keep_breaches_out(spark, data_root):
    """Rows over a declared limit go to the quarantine, not the serving tables."""
    from pyspark.sql import functions as F

    from shopstream.plans import feed_reports as fr
    from shopstream.session import new_run_dir
    from shopstream.sources.feed import stream_feed
    from shopstream.streaming.segmentation import ALL_LIMITS, SegmentationStream

    tables = f"{data_root}/odd"
    job = SegmentationStream(spark, new_run_dir(spark, "limits"), limits=ALL_LIMITS)
    job.run_to_end(stream_feed(spark, tables))
    breaches = fr.serving_contract_violations(spark, tables).select("src_partition", "src_offset").distinct()
    served = job.table("home").select("src_partition", "src_offset").unionByName(
        job.table("other").select("src_partition", "src_offset")
    )
    assert served.join(breaches, ["src_partition", "src_offset"]).count() == 0
    rules = job.table("rejects").where(~F.col("reason").isin("malformed", "unroutable", "late"))
    assert rules.select("src_partition", "src_offset").distinct().count() == breaches.count()


def test_dates_do_not_depend_on_the_session_zone(spark):
    """01:30 on the day clocks go forward exists as a date without zone."""
    from shopstream.functions.encode import encode_fields

    row = spark.sql(
        "SELECT '1' InvoiceNo, 'a' StockCode, 'b' Description, 1 Quantity, timestamp_ntz'2025-03-30 01:30:00' InvoiceDate, "
        "1.5BD UnitPrice, '2' CustomerID, 'c' Country"
    )
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Europe/London")
        assert row.select(encode_fields()[4]).first()[0] == "2025-03-30 01:30:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_replayed_lines_of_one_file_share_tasks(spark, tmp_path):
    lines = spark.range(2000).selectExpr("'a.csv' AS path", "id AS line_number", "concat('line ', id) AS line")
    lines.write.parquet(str(tmp_path / "export_lines.parquet"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        parts = ej.replay_exports_to_topic(spark, str(tmp_path)).rdd.glom().map(len).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sum(parts) == 1999 and max(parts) < 1999
