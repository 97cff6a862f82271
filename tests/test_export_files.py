"""Written export files, replay order, equal files and stored models."""

import os
from urllib.parse import unquote

from pyspark.sql import functions as F

from shopstream.operators import kmeans as km
from shopstream.plans import export_jobs as ej
from shopstream.plans import segment_reports as sr
from shopstream.plans import workbook_jobs as wj
from shopstream.schema import EXPORT_HEADER
from shopstream.streaming.sinks import newest_rows, overwrite_partitions


def _text(folder) -> str:
    parts = sorted(p for p in os.listdir(folder) if p.startswith("part-"))
    return "".join(open(os.path.join(folder, p), newline="").read() for p in parts)


def test_indexed_export_is_written_in_order(spark, data_root, tmp_path):
    lines = ej.indexed_export_lines(spark, f"{data_root}/odd")
    ej.write_indexed_export(lines, str(tmp_path / "export"))
    want = [r.line for r in lines.orderBy("line_number").collect()]
    assert want[0] == EXPORT_HEADER and len(want) > 10
    assert _text(tmp_path / "export") == "".join(line + "\n" for line in want)


def test_every_workbook_gets_its_own_export(spark, data_root, tmp_path):
    lines = wj.workbook_lines(spark, f"{data_root}/sf0.001")
    ej.write_exports_by_file(lines, str(tmp_path / "books"))
    want = {}
    for r in lines.orderBy("path", "line_number").collect():
        want[r.path] = want.get(r.path, "") + r.line + "\n"
    folders = [f for f in os.listdir(tmp_path / "books") if f.startswith("path=")]
    assert {unquote(f[5:]): _text(tmp_path / "books" / f) for f in folders} == want


def test_replay_keeps_each_file_in_one_place_and_in_order(spark):
    # Made-up export lines, given in reverse.
    rows = [(f"f{i % 7}", n, f"line {n}") for n in reversed(range(60)) for i in range(7)]
    messages = ej.replay_messages(spark.createDataFrame(rows, "path string, line_number long, line string"), 3)
    sent = messages.select("path", "line_number", "partition", "value", F.spark_partition_id().alias("task")).collect()
    assert len(sent) == 7 * 59
    for i in range(7):
        mine = [r for r in sent if r.path == f"f{i}"]
        assert [r.line_number for r in mine] == list(range(1, 60))
        assert len({(r.task, r.partition) for r in mine}) == 1
        assert bytes(mine[0].value) == b"line 1\n"


def test_equal_files_do_not_depend_on_the_fingerprint(spark):
    # Made-up files: a = c = e, b = d, f alone, g has no text in one line.
    files = {"a": ["h", "1"], "b": ["h", "2"], "c": ["h", "1"], "d": ["h", "2"], "e": ["h", "1"], "f": ["h", "3"], "g": ["h", None]}
    rows = [(p, n, line) for p, lines in files.items() for n, line in enumerate(lines)]
    lines = spark.createDataFrame(rows, "path string, line_number long, line string")
    want = {("a", "a", 2), ("c", "a", 2), ("e", "a", 2), ("b", "b", 2), ("d", "b", 2)}
    for fingerprint in [None, [F.sum(F.lit(0))]]:
        assert sorted(map(tuple, ej.equal_files(lines, fingerprint).collect())) == sorted(want)
    assert ej.equal_files(lines.limit(0)).count() == 0


def test_exports_are_labelled_with_the_newest_stored_model(spark, data_root, tmp_path):
    tables = f"{data_root}/sf0.001"
    history = sr.segment_feed(spark, tables).history
    history.write.parquet(str(tmp_path / "model"))
    stored = spark.read.parquet(str(tmp_path / "model"))
    files = sorted(os.listdir(tmp_path / "model"))
    got = ej.label_exports(spark, tables, stored).join(ej.decode_exports(spark, tables), ["path", "line_number"]).collect()
    centres = km.latest_version(stored).centres
    assert got
    for r in got:
        if r.Quantity is None or r.UnitPrice is None:
            assert r.cluster_id is None
            continue
        far = [(r.Quantity - c[0]) ** 2 + (float(r.UnitPrice) - c[1]) ** 2 for c in centres]
        assert r.cluster_id == far.index(min(far))
    assert sorted(os.listdir(tmp_path / "model")) == files


def test_keyed_table_shows_the_newest_row_and_keeps_the_others(spark, tmp_path):
    path = str(tmp_path / "keyed")

    def merge(version, rows):
        overwrite_partitions(spark.createDataFrame(rows, "k long, v string").withColumn("version", F.lit(version)), path, ["version"])

    merge(1, [(1, "a"), (2, "b")])
    merge(2, [(2, "c"), (3, "d")])
    merge(2, [(2, "c"), (3, "d")])
    shown = newest_rows(spark.read.parquet(path), ["k"], ["version"])
    assert sorted((r.k, r.v) for r in shown.collect()) == [(1, "a"), (2, "c"), (3, "d")]
    assert spark.read.parquet(path).where("version = 1").count() == 2
