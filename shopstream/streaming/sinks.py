"""Idempotent writes for micro-batch jobs.

Spark may run a micro-batch again after a failure, so every write here can be
repeated without adding rows: it replaces the partitions it owns, the whole
table, or the rows of a key in a relational table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def overwrite_partitions(df: DataFrame, path: str, partition_cols: list[str]) -> None:
    """Write ``df``, replacing exactly the partitions it holds rows for."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(path)
    )


def replace_table(df: DataFrame, path: str) -> None:
    """Empty the table, then fill it with ``df`` (same columns every time)."""
    df.write.mode("overwrite").parquet(path)


def newest_rows(table: DataFrame, key: list[str], version: list[str]) -> DataFrame:
    """One row per ``key``: the one with the highest ``version``.

    A keyed table keeps every merged batch as a version of its own, written
    with :func:`overwrite_partitions`. A merge therefore never rewrites rows of
    earlier batches, and a failure while writing can only affect the batch
    that is written again. Filters on the key reach the scan.
    """
    newest = Window.partitionBy(*key).orderBy(*[F.col(v).desc() for v in version])
    return table.withColumn("_age", F.row_number().over(newest)).where(F.col("_age") == 1).drop("_age")


def jdbc_merge(
    batch: DataFrame,
    url: str,
    table: str,
    key: list[str],
    properties: dict[str, str],
    dialect: str = "ansi",
) -> None:
    """Merge a batch into a relational table keyed on ``key``.

    The batch goes to a staging table (replaced each time, keeping its
    declared types through ``truncate``), then one statement merges it on the
    database side. ``dialect`` is ``ansi`` for ``MERGE`` or ``mysql`` for
    ``INSERT ... ON DUPLICATE KEY UPDATE`` (MySQL, MariaDB).
    """
    staging = f"{table}_staging"
    (
        batch.write.mode("overwrite")
        .option("truncate", "true")
        .jdbc(url, staging, properties=properties)
    )
    cols = batch.columns
    if dialect == "mysql":
        sets = ", ".join(f"{c} = VALUES({c})" for c in cols if c not in key)
        sql = f"INSERT INTO {table} ({', '.join(cols)}) SELECT {', '.join(cols)} FROM {staging} ON DUPLICATE KEY UPDATE {sets}"
    else:
        on = " AND ".join(f"t.{c} = s.{c}" for c in key)
        sets = ", ".join(f"{c} = s.{c}" for c in cols if c not in key)
        values = ", ".join(f"s.{c}" for c in cols)
        sql = (
            f"MERGE INTO {table} t USING {staging} s ON {on} "
            f"WHEN MATCHED THEN UPDATE SET {sets} "
            f"WHEN NOT MATCHED THEN INSERT ({', '.join(cols)}) VALUES ({values})"
        )
    execute_jdbc(batch.sparkSession, url, properties, sql)


def jdbc_snapshot(df: DataFrame, url: str, table: str, properties: dict[str, str]) -> None:
    """Empty a relational table and fill it with ``df``, keeping the table's
    declared column types and key (truncate instead of drop and create)."""
    df.write.mode("overwrite").option("truncate", "true").jdbc(url, table, properties=properties)


def execute_jdbc(spark: SparkSession, url: str, properties: dict[str, str], sql: str) -> None:
    """Run one statement on the database through the JVM's JDBC driver."""
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        props.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        stmt = conn.createStatement()
        stmt.executeUpdate(sql)
        stmt.close()
    finally:
        conn.close()


def range_predicates(column: str, bounds: list[int]) -> list[str]:
    """Half-open ranges of ``column`` between neighbouring ``bounds``; the first and
    last are open-ended, so together they cover every value exactly once."""
    edges = [None, *sorted(set(bounds)), None]
    ranges = []
    for low, high in zip(edges, edges[1:]):
        limits = [f"{column} >= {low}"] * (low is not None) + [f"{column} < {high}"] * (high is not None)
        ranges.append(" AND ".join(limits) or f"{column} IS NOT NULL")
    return ranges


def read_in_ranges(table: DataFrame, column: str, parts: int) -> DataFrame:
    """Read a table as several scans of disjoint ranges of ``column``.

    The ranges are cut at quantiles, so they hold about equally many rows however
    the values are spread. Rows whose ``column`` is NULL come in one more range of
    their own. For a JDBC table pass the same predicates to
    ``spark.read.jdbc(predicates=...)``.
    """
    shares = [i / parts for i in range(1, parts)]
    bounds = table.agg(F.percentile_approx(column, shares, 10_000)).first()[0] if shares else []
    if bounds is None:
        return table
    out = table.where(F.col(column).isNull())
    for part in range_predicates(column, [int(b) for b in bounds]):
        out = out.unionByName(table.where(part))
    return out
