"""Baskets, customer segments, repaired rejects, migration and point-time models."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopstream.operators import kmeans as km
from shopstream.operators import records as rec
from shopstream.plans import baskets, customer_segments, migration, recovery
from shopstream.plans import feed_reports as fr
from shopstream.plans import segment_reports as sr
from tests.compare import assert_same, duck

both_folders = pytest.mark.parametrize("folder", ["sf0.001", "odd"])


@both_folders
def test_companions_match_sql(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    assert_same(baskets.bought_together(spark, tables), duck(tables), baskets.BOUGHT_TOGETHER_SQL)


def nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((points[:, None] - centres[None]) ** 2).sum(axis=2).argmin(axis=1)


@both_folders
def test_customer_segments_match_plain_kmeans(spark, data_root, folder):
    rows = customer_segments.segment_customers(spark, f"{data_root}/{folder}").collect()
    rows.sort(key=lambda r: (r.monetary, r.CustomerID))
    values = np.array([[r.recency_days, r.frequency, float(r.monetary)] for r in rows])
    deviation = values.std(axis=0)
    points = (values - values.mean(axis=0)) / np.where(deviation == 0, 1, deviation)
    centres = points[[(2 * j + 1) * len(points) // 10 for j in range(5)]].copy()
    label = None
    for _ in range(100):
        before, label = label, nearest(points, centres)
        if before is not None and (before == label).all():
            break
        for j in set(label):
            centres[j] = points[label == j].mean(axis=0)
    assert [r.segment for r in rows] == label.tolist()


def test_customers_without_rows_have_no_segments(spark):
    empty = spark.createDataFrame([], "CustomerID string, recency_days int, frequency bigint, monetary decimal(38,2)")
    assert customer_segments.cluster_customers(empty).collect() == []


@both_folders
def test_quarantine_splits_into_repaired_and_remaining(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    repaired = {(r.src_partition, r.src_offset): r for r in recovery.recover_rejects(spark, tables).collect()}
    remaining = {(r.src_partition, r.src_offset) for r in recovery.remaining_rejects(spark, tables).collect()}
    rejects = {(r.src_partition, r.src_offset): r for r in fr.reject_feed(spark, tables).collect()}
    assert repaired and not repaired.keys() & remaining
    assert repaired.keys() | remaining == rejects.keys()
    for key, row in repaired.items():
        parts = rejects[key].value.removesuffix("\n").removesuffix("\r").split(",")
        assert len(parts) > 9 and row.Description == ",".join(parts[3:-5])
        assert row.Country == parts[-1] and row.route == ("home" if parts[-1] == "United Kingdom" else "other")
        assert (row.InvoiceNo or "", row.StockCode or "") == (parts[1], parts[2])


def test_repair_keeps_quotes_and_refuses_bad_fields(spark):
    """The lines are made up for the test."""
    lines = [
        '1,536365,84012C,MUG, 3" TALL, RED,6,2025-03-01 08:26:00,2.55,17850.0,France\r\n',
        "2,536365,84012C,MUG, RED,many,2025-03-01 08:26:00,2.55,17850.0,France\n",
        "3,536365,84012C,MUG, RED,6,2025-03-01 08:26:00,2.55,17850.0,\n",
        "4,536365\n",
    ]
    rejects = spark.createDataFrame([(i, t.encode(), "malformed") for i, t in enumerate(lines)] + [(9, None, "malformed")], "n int, raw binary, reason string")
    rows = {r.n: r for r in recovery.repair(rejects).collect()}
    assert (rows[0].Description, rows[0].CustomerID, rows[0].route) == ('MUG, 3" TALL, RED', "17850", "other")
    assert [n for n, r in rows.items() if r.route] == [0]


def test_migration_accounts_for_every_record(spark, data_root):
    tables = f"{data_root}/sf0.001"
    got = {(r.old_route, r.new_route): (r.records, r.relabelled) for r in migration.migration_diff(spark, tables).collect()}
    value = {(r[0], r[1]): r[2] for r in fr.read_feed(spark, tables).select("partition", "offset", "value").collect()}
    new = {(r.src_partition, r.src_offset): r.route for job, route in ((fr.route_home, "home"), (fr.route_other, "other"))
           for r in job(spark, tables).select(*rec.KEY, F.lit(route).alias("route")).collect()}
    counts = Counter()
    for key, raw in value.items():
        parts = (raw or b"").decode("utf-8", "replace").split(",")
        country = parts[8].replace("\n", "") if len(parts) > 8 else None
        old = "none" if country is None else "home" if country == "United Kingdom" else "other"
        counts[old, new.get(key, "none")] += 1
    assert {pair: n for pair, (n, _) in got.items()} == counts
    labels = [{(r.src_partition, r.src_offset): r.prediction for r in job(spark, tables).collect()} for job in (sr.segment_sales_legacy, sr.segment_sales)]
    changed = sum(labels[0][key] != labels[1][key] for key in labels[0].keys() & labels[1].keys())
    assert {pair: n for pair, (_, n) in got.items() if n} == ({("home", "home"): changed} if changed else {})


def test_point_time_model_matches_sequential_updates(spark, data_root):
    tables = f"{data_root}/sf0.001"
    batches = defaultdict(list)
    for r in sr.segment_sales(spark, tables).collect():
        if r.Quantity is not None and r.UnitPrice is not None:
            batches[r.batch_id].append((float(r.Quantity), float(r.UnitPrice)))
    history = defaultdict(dict)
    for r in sr.kmeans_points_time_unit(spark, tables).collect():
        history[r.batch_id][r.cluster_id] = r
    centres, weights = np.array(km.seed_model().centres), np.ones(5)
    for batch in sorted(history):
        points = np.array(batches[batch]).reshape(-1, 2)
        label = nearest(points, centres)
        weights = weights * 0.9 ** (len(points) / 1000)
        for j in set(label.tolist()):
            mine = points[label == j]
            weights[j] += len(mine)
            centres[j] += (mine.mean(axis=0) - centres[j]) * len(mine) / weights[j]
        for j in range(5):
            row = history[batch][j]
            assert row.points == (label == j).sum()
            assert np.allclose([row.x, row.y, row.weight], [*centres[j], weights[j]], rtol=1e-9)
