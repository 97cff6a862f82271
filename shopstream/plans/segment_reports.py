"""Segmentation of home-market sales lines and the reports built on it.

``segment_feed`` runs the decaying k-means over the feed's micro-batches in
batch mode: the same rows, models and labels as the streaming job, without
its serving writes. The reports describe the segments it finds.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.operators import kmeans as km
from shopstream.operators import records as rec
from shopstream.operators.batches import assign_batches, number_windows
from shopstream.operators.reports import revenue
from shopstream.plans.feed_reports import DECODE_COLUMNS
from shopstream.plans.feed_sql import DECODED_FEED
from shopstream.plans.segmentation import Segmentation, segment_batches
from shopstream.schema import HOME_COUNTRY, KMEANS_DECAY, KMEANS_FEATURES, SALES_FIELDS
from shopstream.sources.feed import distinct_records, read_feed

HOME_COLUMNS = ["batch_id", *rec.KEY, *SALES_FIELDS[:-1], "prediction"]


def batched_records(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, int]:
    """Distinct records with their batch, and the number of batches."""
    feed = read_feed(spark, tables_dir)
    records = distinct_records(feed, [*DECODE_COLUMNS, "timestamp"])
    windows = number_windows(feed)  # copies lie in the same windows
    n_batches = windows.count()
    return assign_batches(records, windows=windows, n_windows=n_batches), n_batches


def segment_feed(
    spark: SparkSession,
    tables_dir: str,
    positional: bool = False,
    decay: float = KMEANS_DECAY,
    time_unit: str = "batches",
) -> Segmentation:
    """Label every home record of the feed with the model after its batch."""
    records, n_batches = batched_records(spark, tables_dir)
    if positional:
        decoded = rec.decode_records_positional(records, keep=["batch_id"])
        home = decoded.where(F.col("Description").isNotNull() & (F.col("Country") == F.lit(HOME_COUNTRY)))
    else:
        home = rec.route_home(rec.decode_records(records, keep=["batch_id"]))
    return segment_batches(home, 0, n_batches, decay=decay, time_unit=time_unit)


def home_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Home rows of the whole feed with both features present."""
    home = rec.route_home(rec.decode_records(distinct_records(read_feed(spark, tables_dir), DECODE_COLUMNS)))
    return home.where(F.col("Quantity").isNotNull() & F.col("UnitPrice").isNotNull())


def segment_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled home rows, batch mode."""
    return segment_feed(spark, tables_dir).labelled.select(*HOME_COLUMNS)


def kmeans_model_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five centres and weights after every micro-batch."""
    history = segment_feed(spark, tables_dir).history
    return history.select(
        "batch_id", "cluster_id", F.col("center")[0].alias("x"), F.col("center")[1].alias("y"), "weight", "points", "split"
    )


def kmeans_points_time_unit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The model after every micro-batch when weights decay per 1,000 training
    points instead of per batch, so batch size does not decide how fast it forgets."""
    history = segment_feed(spark, tables_dir, decay=KMEANS_DECAY ** (1 / 1000), time_unit="points").history
    return history.select("batch_id", "cluster_id", F.col("center")[0].alias("x"), F.col("center")[1].alias("y"), "weight", "points")


def kmeans_assign_seed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every home line labelled with its nearest seed centre."""
    home = rec.route_home(rec.decode_records(distinct_records(read_feed(spark, tables_dir), DECODE_COLUMNS)))
    label = km.nearest_centre(km.feature_doubles(KMEANS_FEATURES), km.literal_centres(km.seed_model()))
    return home.select(*rec.KEY, label.cast("int").alias("cluster_id"))


def _seed_label_sql() -> str:
    seed = km.seed_model()
    dist = [
        f"(CAST(Quantity AS DOUBLE) - ({c[0]!r})::DOUBLE) * (CAST(Quantity AS DOUBLE) - ({c[0]!r})::DOUBLE)"
        f" + (CAST(UnitPrice AS DOUBLE) - ({c[1]!r})::DOUBLE) * (CAST(UnitPrice AS DOUBLE) - ({c[1]!r})::DOUBLE)"
        for c in seed.centres
    ]
    cases = []
    for j in range(len(dist) - 1):
        beats = " AND ".join(f"d{j} <= d{i}" for i in range(j + 1, len(dist)))
        cases.append(f"WHEN {beats} THEN {j}")
    picks = " ".join(cases)
    cols = ", ".join(f"{d} AS d{j}" for j, d in enumerate(dist))
    return DECODED_FEED + f"""
, home AS (SELECT src_partition, src_offset, Quantity, UnitPrice, {cols} FROM decoded WHERE state = 'home')
SELECT src_partition, src_offset,
       CASE WHEN Quantity IS NULL OR UnitPrice IS NULL THEN NULL ELSE CAST(CASE {picks} ELSE {len(dist) - 1} END AS INTEGER) END AS cluster_id
FROM home
"""


def kmeans_update(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One decayed update of the seed model with all home points as one batch."""
    points = home_points(spark, tables_dir).withColumn("batch_id", F.lit(0))
    seed = km.seed_model()
    stats = km.batch_statistics(km.training_points(points, KMEANS_FEATURES), KMEANS_FEATURES, {0: seed})
    st = stats.get(0) or km.BatchStats([0] * seed.k, [[0.0] * seed.dim for _ in range(seed.k)])
    counts = st.counts
    model, _ = km.apply_update(seed, counts, st.float_sums(), KMEANS_DECAY)
    rows = [(j, model.centres[j][0], model.centres[j][1], model.weights[j], counts[j]) for j in range(model.k)]
    return spark.createDataFrame(rows, "cluster_id int, x double, y double, weight double, points bigint")


def kmeans_offline_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch k-means from the seed centres over all home points, to convergence."""
    points = home_points(spark, tables_dir).groupBy(*KMEANS_FEATURES).agg(F.count(F.lit(1)).alias("_n"))
    points = points.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model, counts, rounds = km.lloyd_fit(km.right_sized(points), KMEANS_FEATURES, km.seed_model())
    finally:
        points.unpersist()
    rows = [(j, model.centres[j][0], model.centres[j][1], counts[j], rounds) for j in range(model.k)]
    return spark.createDataFrame(rows, "cluster_id int, x double, y double, points bigint, rounds int")


def cluster_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, customers, typical quantity and price, and revenue per segment."""
    rows = segment_feed(spark, tables_dir).labelled.where(F.col("prediction").isNotNull())
    return rows.groupBy(F.col("prediction").alias("cluster_id")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.countDistinct("CustomerID").alias("customers"),
        F.avg("Quantity").alias("mean_quantity"),
        F.avg(F.col("UnitPrice").cast("double")).alias("mean_price"),
        revenue().alias("revenue"),
    )


def cluster_sizes_per_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled home lines and revenue per micro-batch and segment."""
    rows = segment_feed(spark, tables_dir).labelled
    return rows.groupBy("batch_id", F.col("prediction").alias("cluster_id")).agg(
        F.count(F.lit(1)).alias("lines"), revenue().alias("revenue")
    )


def cluster_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each centre moved and how its weight changed in each batch."""
    seg = segment_feed(spark, tables_dir)
    seed = km.seed_model()
    rows = []
    previous = seed
    for r in seg.results:
        for j in range(r.model.k):
            shift = sum((a - b) ** 2 for a, b in zip(r.model.centres[j], previous.centres[j])) ** 0.5
            rows.append((r.batch_id, j, shift, r.model.weights[j] - previous.weights[j]))
        previous = r.model
    return spark.createDataFrame(rows, "batch_id bigint, cluster_id int, shift double, weight_change double")


def customer_dominant_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each home customer's most frequent segment and its share of their lines."""
    rows = segment_feed(spark, tables_dir).labelled.where(
        F.col("CustomerID").isNotNull() & F.col("prediction").isNotNull()
    )
    per = rows.groupBy("CustomerID", "prediction").agg(F.count(F.lit(1)).alias("_c"))
    best = F.min(F.struct((-F.col("_c")).alias("_neg"), F.col("prediction").alias("_p")))
    return (
        per.groupBy("CustomerID")
        .agg(best.alias("_best"), F.sum("_c").alias("lines"))
        .select(
            "CustomerID",
            F.col("_best._p").alias("cluster_id"),
            "lines",
            (-F.col("_best._neg") / F.col("lines")).alias("share"),
        )
    )


def kmeans_batch_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Within-cluster squared error of each batch's training points."""
    seg = segment_feed(spark, tables_dir)
    after = km.models_frame(spark, {r.batch_id: r.model for r in seg.results})
    k, dim = seg.results[0].model.k, seg.results[0].model.dim
    feats = km.feature_doubles(KMEANS_FEATURES)
    centres = km.centre_refs(k, dim)
    nearest = F.array_min(F.array(*[km.squared_distance(feats, c) for c in centres]))
    points = seg.labelled.where(F.col("Quantity").isNotNull() & F.col("UnitPrice").isNotNull())
    return (
        points.select("batch_id", "Quantity", "UnitPrice")
        .join(after, "batch_id")
        .groupBy("batch_id")
        .agg(F.count(F.lit(1)).alias("points"), F.sum(nearest).alias("cost"))
    )


def segment_sales_legacy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The segmentation with the replaced system's comma-split decoding."""
    labelled = segment_feed(spark, tables_dir, positional=True).labelled
    return labelled.select(*HOME_COLUMNS)


# Nearest seed centre of every home line, ties to the lower id.
KMEANS_ASSIGN_SEED_SQL = _seed_label_sql()


def kmeans_batch_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch and centre: the training points assigned before the update
    and their vector sum, the statistics each update consumes."""
    results = segment_feed(spark, tables_dir).results
    rows = [
        (r.batch_id, j, r.counts[j], float(r.sums[j][0]), float(r.sums[j][1]))
        for r in results
        for j in range(r.model.k)
        if r.counts[j]
    ]
    return spark.createDataFrame(rows, "batch_id bigint, cluster_id int, points bigint, sum_quantity double, sum_price double")


def kmeans_dying_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batches in which a negligible cluster took over half of the heaviest
    one: the split pair and their common weight afterwards."""
    results = segment_feed(spark, tables_dir).results
    rows = [(r.batch_id, r.split[0], r.split[1], r.model.weights[r.split[0]]) for r in results if r.split]
    return spark.createDataFrame(rows, "batch_id bigint, light_id int, heavy_id int, weight double")
