"""Jobs over files that arrive over time: equal whatever arrives together, and after stops."""

import pytest
from pyspark.sql import functions as F

from shopstream.operators import records as rec
from shopstream.plans import landing_jobs as lj
from shopstream.plans.export_jobs import read_export_lines
from shopstream.plans.stream_jobs import InterruptedStream, run_until_stop
from shopstream.plans.workbook_jobs import workbook_lines
from shopstream.schema import LANDED_SCHEMA, RECORD_KEY
from shopstream.session import new_run_dir
from shopstream.streaming.serving import ServingLoad
from tests.compare import assert_same, duck, spark_rows


def _arrivals(spark, rows, folder, shares):
    """Land the rows of each share of the paths together; yields a new stream after every arrival."""
    paths = sorted(r[0] for r in rows.select("path").distinct().collect())
    for i, share in enumerate(shares):
        rows.where(F.col("path").isin(share(paths))).coalesce(1).write.mode("append").parquet(str(folder))
        yield spark.readStream.schema(rows.schema).parquet(str(folder))


def test_serving_load_matches_sql_and_stores_a_key_once(spark, data_root, tmp_path):
    tables = f"{data_root}/odd"
    assert_same(lj.web_serving_load(spark, tables), duck(tables), lj.WEB_SERVING_LOAD_SQL)
    landed = spark.read.schema(LANDED_SCHEMA).parquet(f"{tables}/landed_files.parquet")
    root = new_run_dir(spark, "loads")
    for source in _arrivals(spark, landed, tmp_path / "landing", [lambda p: p[:5], lambda p: p[5:], lambda p: p[:7]]):
        job = ServingLoad(spark, root)
        job.run_to_end(source)
    assert_same(job.log(), duck(tables), lj.WEB_SERVING_LOAD_SQL)
    stored = job.table("home").unionByName(job.table("other"))
    assert stored.count() == stored.select(*RECORD_KEY[:1], *rec.KEY).distinct().count() == job.log().where("outcome = 'stored'").count()


@pytest.mark.parametrize("arrivals", [1, 2])
def test_workbook_chain_accounts_for_every_line(spark, data_root, tmp_path, arrivals):
    sheets = spark.read.parquet(f"{data_root}/sf0.001/sheet_files.parquet")
    sheets = sheets.select(F.explode(F.array(F.lit("a.xlsx"), F.lit("b.xlsx"))).alias("path"), "modificationTime", "length", "content")
    sheets.write.parquet(str(tmp_path / "sheet_files.parquet"))
    lines = workbook_lines(spark, str(tmp_path)).where("line_number > 0")
    decoded = rec.decode_text_column(lines, F.col("line"), F.lit(True), ["path"])
    states = ["malformed", "filtered", "unroutable", "home", "other"]
    trained = (F.col("state") == "home") & F.col("Quantity").isNotNull() & F.col("UnitPrice").isNotNull()
    wanted = decoded.groupBy("path").agg(F.count(F.lit(1)), *[F.count_if(F.col("state") == s) for s in states], F.count_if(trained))
    if arrivals == 1:
        assert spark_rows(lj.workbooks_to_serving(spark, str(tmp_path))) == spark_rows(wanted)
        return
    root = new_run_dir(spark, "workbooks")
    for source in _arrivals(spark, sheets, tmp_path / "landing", [lambda p: p[1:], lambda p: p[:1]]):
        job = lj.WorkbookStream(spark, root)
        job.run_to_end(source)
    assert spark_rows(job.table("batches").select("batch", "lines", *states, "labelled")) == spark_rows(wanted)
    assert job.table("home").count() == sum(r[0] for r in job.table("batches").select("home").collect())
