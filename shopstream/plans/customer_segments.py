"""Segments of the home-market customers themselves."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.operators import kmeans as km
from shopstream.operators import records as rec
from shopstream.operators.indexing import dense_index
from shopstream.plans.feed_reports import decoded_feed, recency_frequency_monetary

MEASURES = ["recency_days", "frequency", "monetary"]


def standardised(customers: DataFrame, columns: list[str]) -> DataFrame:
    """Add ``z_<column>``: distance from the mean in population standard
    deviations, 0 for all rows if they are equal."""
    values = [F.col(c).cast("double") for c in columns]
    moments = customers.agg(*[f(v) for v in values for f in (F.avg, F.stddev_pop)]).first()
    scaled = {
        f"z_{c}": (v - F.lit(mean)) / F.lit(deviation) if deviation else F.lit(0.0)
        for c, v, mean, deviation in zip(columns, values, moments[::2], moments[1::2])
    }
    return customers.withColumns(scaled)


def cluster_customers(customers: DataFrame, k: int = 5) -> DataFrame:
    """Add ``segment`` to customers with the three measures.

    k-means to convergence over the standardised measures. The centres start
    at the customers in the middle of each k-th of all, by monetary value.
    """
    features = [f"z_{c}" for c in MEASURES]
    ordered = standardised(dense_index(customers, ["monetary", "CustomerID"], "position"), MEASURES)
    points = ordered.persist(StorageLevel.MEMORY_AND_DISK)
    n = points.count()
    if not n:
        return customers.withColumn("segment", F.lit(None).cast("int"))
    places = [(2 * j + 1) * n // (2 * k) for j in range(k)]
    start = {r["position"]: tuple(r[f] for f in features) for r in points.where(F.col("position").isin(places)).collect()}
    init = km.KMeansModel(tuple(start[p] for p in places), (1.0,) * k)
    weighted = points.groupBy(*features).agg(F.count(F.lit(1)).alias("_n")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = km.last_assigning_model(km.right_sized(weighted), features, init)
    finally:
        weighted.unpersist()
        points.unpersist()
    segment = km.nearest_centre(km.feature_doubles(features), km.literal_centres(model))
    return ordered.select(*customers.columns, segment.cast("int").alias("segment"))


def segment_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Home-market customers in five segments by recency, frequency and monetary value."""
    return cluster_customers(recency_frequency_monetary(rec.route_home(decoded_feed(spark, tables_dir))))
