"""Streaming jobs: equal to the batch plan, to SQL, and across restarts."""

import datetime as dt
import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from shopstream.plans import segment_reports as sr
from shopstream.plans import stream_jobs as sj
from shopstream.schema import FEED_SCHEMA
from shopstream.session import new_run_dir
from shopstream.sources.feed import read_feed, stream_feed, stream_files
from shopstream.streaming.revenue import DailyRevenueStream
from shopstream.streaming.segmentation import HOME_COLUMNS, NOT_NULL, OTHER_COLUMNS, REJECT_COLUMNS, SegmentationStream
from tests.compare import assert_same, duck, spark_rows


@pytest.mark.parametrize(
    "job,sql",
    [
        (sj.stream_daily_revenue, sj.STREAM_DAILY_REVENUE_SQL),
        (sj.route_other_stream, sj.ROUTE_OTHER_STREAM_SQL),
        (sj.stream_decoded_sales, sj.STREAM_DECODED_SALES_SQL),
    ],
    ids=["stream_daily_revenue", "route_other_stream", "stream_decoded_sales"],
)
def test_stream_matches_sql(spark, data_root, job, sql):
    tables = f"{data_root}/odd"
    assert_same(job(spark, tables), duck(tables), sql)


def test_stream_equals_batch_plan_and_survives_a_restart(spark, data_root):
    tables = f"{data_root}/odd"
    batch = spark_rows(sr.segment_sales(spark, tables), places=9)
    assert spark_rows(sj.segment_sales_stream(spark, tables), places=9) == batch
    assert spark_rows(sj.restart_after_stop(spark, tables), places=9) == batch


def test_a_topic_of_several_files_lands_in_several_files(spark, tmp_path):
    """Made-up lines, one every five seconds."""
    start = dt.datetime(2026, 3, 2, 9)
    lines = [f"{i},{i},A,Mug,{i % 7},2025-01-06 10:00:00,{i % 5}.5,,United Kingdom\n" for i in range(80)]
    rows = [(None, bytearray(v, "utf-8"), "t", 0, i, start + dt.timedelta(seconds=5 * i), 0) for i, v in enumerate(lines)]
    spark.createDataFrame(rows, FEED_SCHEMA).repartition(4).write.parquet(str(tmp_path / "feed_messages.parquet"))
    folder = Path(spark.conf.get("spark.checkpoint.dir"))
    before = set(folder.glob("restart-*"))
    found = spark_rows(sj.restart_after_stop(spark, str(tmp_path)), places=9)
    assert found == spark_rows(sr.segment_sales(spark, str(tmp_path)), places=9) and len(found) == 80
    (root,) = set(folder.glob("restart-*")) - before
    assert len(list(root.glob("landing/part=0/*.parquet"))) > 1


def test_snapshot_holds_only_the_last_batch(spark, data_root):
    tables = f"{data_root}/sf0.001"
    snap = sj.serving_snapshot_load(spark, tables)
    full = sr.segment_sales(spark, tables)
    last = full.agg(F.max("batch_id")).first()[0]
    assert spark_rows(snap) == spark_rows(full.where(F.col("batch_id") == last))


def test_merge_and_range_read_keep_one_row_per_key(spark, data_root):
    tables = f"{data_root}/sf0.001"
    full = sr.segment_sales(spark, tables).drop("batch_id")
    merged = sj.jdbc_upsert_home(spark, tables)
    assert spark_rows(merged) == spark_rows(full)
    assert spark_rows(sj.serving_read_home(spark, tables)) == spark_rows(full)


def test_epoch_batching_makes_each_micro_batch_one_batch(spark, data_root):
    tables = f"{data_root}/sf0.001"
    job = SegmentationStream(spark, new_run_dir(spark, "epochs"), batching="epoch")
    job.run_to_end(stream_feed(spark, tables))
    home = job.table("home")
    assert home.select("batch_id").distinct().collect()[0][0] == 0
    assert home.count() == sr.segment_sales(spark, tables).count()
    model = job.table("model")
    assert model.select("batch_id").distinct().count() == 1
    assert model.agg(F.sum("points")).first()[0] == home.where(F.col("prediction").isNotNull()).count()


def test_latest_stored_model_is_the_last_batch(spark, data_root):
    tables = f"{data_root}/sf0.001"
    job = SegmentationStream(spark, new_run_dir(spark, "latest"))
    assert job.latest_model() == job.init
    job.run_to_end(stream_feed(spark, tables))
    assert job.latest_model() == sr.segment_feed(spark, tables).results[-1].model


TABLES = {"home": HOME_COLUMNS, "other": OTHER_COLUMNS, "rejects": REJECT_COLUMNS, "model": None, "batches": None}


def _tables(job):
    return {name: spark_rows(job.table(name).select(*(columns or ["*"])), 9) for name, columns in TABLES.items()}


def _land(parts, folder):
    """Write each part as a file; the file source takes them in this order."""
    folder.mkdir()
    for i, part in enumerate(parts):
        staged = folder.parent / f"{folder.name}-{i}"
        part.coalesce(1).write.parquet(str(staged))
        landed = folder / f"{i:02d}.parquet"
        landed.write_bytes(next(staged.glob("*.parquet")).read_bytes())
        os.utime(landed, (1_700_000_000 + 60 * i, 1_700_000_000 + 60 * i))
    return str(folder)


@pytest.fixture(scope="module")
def whole(spark, data_root):
    job = SegmentationStream(spark, new_run_dir(spark, "whole"))
    job.run_to_end(stream_feed(spark, f"{data_root}/sf0.001"))
    return _tables(job)


def test_one_file_per_partition_newest_first_equals_one_file(spark, data_root, tmp_path, whole):
    """Every file reopens windows of those before; the last one brings known records again."""
    tables = f"{data_root}/sf0.001"
    feed = read_feed(spark, tables)
    numbers = sorted((r[0] for r in feed.select("partition").distinct().collect()), reverse=True)
    parts = [feed.where(F.col("partition") == n) for n in numbers]
    folder = _land([*parts, parts[0]], tmp_path / "partitions")
    job = SegmentationStream(spark, new_run_dir(spark, "partitions"))
    job.run_to_end(stream_files(spark, folder, 1))
    assert _tables(job) == whole

    sums = DailyRevenueStream(spark, new_run_dir(spark, "partition-sums"))
    sums.run_to_end(stream_files(spark, folder, 1))
    assert_same(sums.totals(), duck(tables), sj.STREAM_DAILY_REVENUE_SQL)


@pytest.mark.parametrize("table", ["records", "batches"])
def test_a_stop_inside_a_window_changes_nothing(spark, data_root, tmp_path, whole, table):
    """Stopped between two writes, readers see the state before; a later run completes it."""
    feed = read_feed(spark, f"{data_root}/sf0.001")
    low, high = [v.timestamp() for v in feed.agg(F.min("timestamp"), F.max("timestamp")).first()]
    early = F.unix_micros("timestamp") / 1e6 < low - low % 15 + 15 * int((high - low) / 30) + 7.3
    folder, root = _land([feed.where(early), feed.where(~early)], tmp_path / "cut"), new_run_dir(spark, "cut")
    first = sj.InterruptedStream(spark, root, 1, table)
    sj.run_until_stop(first, stream_files(spark, folder, 1))
    served = sum(first.table(name).count() for name in ("home", "other"))
    assert served == sum(r["home"] + r["other"] for r in first.table("batches").collect()) < len(whole["home"]) + len(whole["other"])
    again = SegmentationStream(spark, root)
    again.run_to_end(stream_files(spark, folder, 1))
    assert _tables(again) == whole


def test_rows_that_a_keyed_table_cannot_hold_are_rejected(spark, tmp_path):
    """Made-up lines, one without an invoice number."""
    lines = ["0,1,A,Mug,2,2025-01-06 10:00:00,1.5,,United Kingdom\n", "1,,A,Mug,2,2025-01-06 10:00:00,1.5,,United Kingdom\n"]
    rows = [(None, bytearray(v, "utf-8"), "t", 0, i, dt.datetime(2026, 3, 2, 9), 0) for i, v in enumerate(lines)]
    spark.createDataFrame(rows, FEED_SCHEMA).write.parquet(str(tmp_path / "feed_messages.parquet"))
    job = sj.run_segmentation(spark, str(tmp_path), "keyed", limits=NOT_NULL)
    assert [r.src_offset for r in job.table("home").collect()] == [0]
    assert [(r.src_offset, r.reason) for r in job.table("rejects").collect()] == [(1, "invoice_null")]
    assert [r.src_offset for r in sj.jdbc_upsert_home(spark, str(tmp_path)).collect()] == [0]
