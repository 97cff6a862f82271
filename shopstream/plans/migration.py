"""What changes when the comma-split decoding is replaced by the strict one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.functions.decode import decode_positional, feed_text
from shopstream.operators import records as rec
from shopstream.plans.segment_reports import batched_records
from shopstream.plans.segmentation import segment_batches
from shopstream.schema import HOME_COUNTRY, KMEANS_FEATURES
from shopstream.session import new_run_dir


def _old_route(fields: dict[str, Column]) -> Column:
    country = F.when(fields["_has_description"], fields["Country"])
    return F.when(country == HOME_COUNTRY, "home").when(country.isNotNull(), "other").otherwise("none")


def _decoded_both_ways(records: DataFrame) -> DataFrame:
    """Batch and both routes of every record, with the features of its home lines."""
    fields = decode_positional(feed_text(F.col("value")))
    old = [_old_route(fields).alias("old_route"), *[fields[f].alias(f"old_{f}") for f in KMEANS_FEATURES]]
    rows = rec.decode_records(records, keep=["batch_id", *old])
    rows = rows.withColumn("new_route", F.when(F.col("state").isin("home", "other"), F.col("state")).otherwise("none"))
    features = [
        F.when(F.col(f"{name}_route") == "home", F.col(column)).alias(f"{name}_{f}")
        for f in KMEANS_FEATURES
        for name, column in (("old", f"old_{f}"), ("new", f))
    ]
    return rows.select("batch_id", "old_route", "new_route", *features)


def migration_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records by their route under the old and the new decoding, and how many
    home records change segment.

    Records are decoded once; both models learn from the few numbers that are kept of each."""
    records, n_batches = batched_records(spark, tables_dir)
    decoded, path = _decoded_both_ways(records), new_run_dir(spark, "migration")
    decoded.write.parquet(path)
    rows = spark.read.schema(decoded.schema).parquet(path)
    for name in ("old", "new"):
        features = [f"{name}_{f}" for f in KMEANS_FEATURES]
        rows = segment_batches(rows, 0, n_batches, features=features).labelled.withColumnRenamed("prediction", name)
    both_home = (F.col("old_route") == "home") & (F.col("new_route") == "home")
    return rows.groupBy("old_route", "new_route").agg(
        F.count(F.lit(1)).alias("records"), F.count_if(both_home & ~F.col("old").eqNullSafe(F.col("new"))).alias("relabelled")
    )
