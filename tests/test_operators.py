"""Operators checked against brute force on small made-up rows and the odd tables."""

import random

from pyspark.sql import functions as F

from shopstream.operators.indexing import dense_index
from shopstream.operators.reports import running_max_before
from shopstream.plans import feed_reports as fr


def test_running_max_crosses_chunks(spark):
    rng = random.Random(3)
    rows = [(rng.choice([0, 1, 2]), o, rng.choice([None, rng.randint(0, 50)])) for o in range(300)]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "g int, o long, v int")
    got = {(r.g, r.o): r.m for r in running_max_before(df, "g", "o", "v", "m", chunk=7).collect()}
    for g, o, _ in rows:
        earlier = [v for gg, oo, v in rows if gg == g and oo < o and v is not None]
        assert got[(g, o)] == (max(earlier) if earlier else None)


def test_dense_index_is_dense_and_ordered(spark):
    rng = random.Random(5)
    keys = rng.sample(range(10_000), 700)
    df = spark.createDataFrame([(k, k % 3) for k in keys], "k long, g int")
    got = sorted((r.k, r.i) for r in dense_index(df, ["g", "k"], "i", partitions=5).collect())
    want = {k: i for i, (g, k) in enumerate(sorted((k % 3, k) for k in keys))}
    assert all(i == want[k] for k, i in got)


def test_approximate_counts_stay_within_bounds(spark, data_root):
    tables = f"{data_root}/sf0.01"
    rows = fr._routed(fr.decoded_feed(spark, tables)).where(F.col("CustomerID").isNotNull())
    exact = {r.Country: r.n for r in rows.groupBy("Country").agg(F.countDistinct("CustomerID").alias("n")).collect()}
    approx = {r.Country: r.customers for r in fr.approx_distinct_customers_by_country(spark, tables).collect()}
    assert set(exact) == set(approx)
    assert all(abs(approx[c] - exact[c]) <= 0.1 * exact[c] for c in exact)
    assert sum(abs(approx[c] - exact[c]) <= 0.05 * exact[c] for c in exact) >= 0.95 * len(exact)


def test_price_quantiles_are_close_in_rank(spark, data_root):
    import math

    tables = f"{data_root}/sf0.01"
    rows = fr._routed(fr.decoded_feed(spark, tables)).where(F.col("UnitPrice").isNotNull())
    route = F.when(F.col("Country") == "United Kingdom", "home").otherwise("other")
    prices = {}
    for r in rows.select(route.alias("route"), "UnitPrice").collect():
        prices.setdefault(r.route, []).append(r.UnitPrice)
    for r in fr.approx_price_quantiles(spark, tables).collect():
        values = sorted(prices[r.route])
        n = len(values)
        assert r.rows == n
        for q, got in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(x - target) for x in ranks) <= 0.01 * n


def test_heavy_customers_by_brute_force(spark, data_root):
    tables = f"{data_root}/odd"
    rows = [r.CustomerID for r in fr.decode_feed(spark, tables).collect() if r.CustomerID is not None]
    n = len(rows)
    counts = {}
    for c in rows:
        counts[c] = counts.get(c, 0) + 1
    got = {r.CustomerID: r.lines for r in fr.heavy_customers(spark, tables).collect()}
    assert {c for c, k in counts.items() if k >= 0.01 * n} <= set(got)
    assert all(counts[c] >= 0.009 * n and abs(got[c] - counts[c]) <= 0.001 * n for c in got)


def test_bucketed_index_matches_sorting(spark):
    from shopstream.operators.indexing import dense_index_by_buckets

    rng = random.Random(11)
    rows = [(g, o) for g in range(3) for o in rng.sample(range(100_000), 400)]
    df = spark.createDataFrame(rows, "g int, o long")
    got = {(r.g, r.o): r.i for r in dense_index_by_buckets(df, "o", "i", bucket_size=97, group_cols=["g"]).collect()}
    assert got == {key: i for i, key in enumerate(sorted(rows))}


def test_read_ranges_hold_similar_numbers_of_rows_and_all_of_them(spark):
    from shopstream.streaming.sinks import range_predicates, read_in_ranges

    skewed = spark.range(1000).selectExpr("CASE WHEN id < 990 THEN id ELSE id * 1000000 END AS k").unionByName(spark.sql("SELECT CAST(NULL AS BIGINT) AS k"))
    assert read_in_ranges(skewed, "k", 4).count() == read_in_ranges(skewed, "k", 1).count() == 1001
    bounds = [int(b) for b in skewed.selectExpr("percentile_approx(k, array(0.25, 0.5, 0.75), 10000)").first()[0]]
    sizes = [skewed.where(p).count() for p in range_predicates("k", bounds)]
    assert sum(sizes) == 1000 and max(sizes) < 260
    assert read_in_ranges(skewed.where("k is null"), "k", 4).count() == 1
