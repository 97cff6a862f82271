"""Micro-batch assignment: a fixed, replayable stand-in for the trigger.

A record belongs to the 15-second window of its broker timestamp, aligned to
the Unix epoch. Only windows holding records are batches, and they are
numbered 0, 1, 2, ... in time order without gaps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstream.operators.indexing import dense_index_by_buckets
from shopstream.schema import BATCH_SECONDS


def window_start(ts: Column, seconds: int = BATCH_SECONDS) -> Column:
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(seconds * 1_000_000)))


def number_windows(records: DataFrame, ts_col: str = "timestamp", seconds: int = BATCH_SECONDS) -> DataFrame:
    """Table of (batch_start, batch_id) for every window holding a record,
    checkpointed: it is small, and both its count and the join read it."""
    from shopstream.session import shared_root

    shared_root(records.sparkSession)
    starts = records.select(window_start(F.col(ts_col), seconds).alias("batch_start")).distinct()
    return window_numbers(starts, seconds).checkpoint(eager=True)


def window_numbers(starts: DataFrame, seconds: int = BATCH_SECONDS, offset: int = 0) -> DataFrame:
    """Number distinct window starts densely in time order from ``offset``.

    A window start is a whole multiple of the window length, so its ordinal
    is an integer and the numbering works in bounded buckets.
    """
    ordinal = F.floor(F.unix_micros(F.col("batch_start")) / F.lit(seconds * 1_000_000)).cast("long")
    numbered = dense_index_by_buckets(starts.withColumn("_w", ordinal), "_w", "_i")
    return numbered.select("batch_start", (F.col("_i") + F.lit(offset)).cast("long").alias("batch_id"))


# Window tables up to this many rows (16 bytes each) are broadcast.
MAX_BROADCAST_WINDOWS = 2_000_000


def assign_batches(
    records: DataFrame,
    ts_col: str = "timestamp",
    seconds: int = BATCH_SECONDS,
    windows: DataFrame | None = None,
    n_windows: int | None = None,
) -> DataFrame:
    """Add ``batch_start`` and ``batch_id`` to every record.

    The window table has one row per non-empty window, so its size follows
    the time span, not the data. It is counted, and broadcast when the count
    is below ``MAX_BROADCAST_WINDOWS``; a longer span joins by shuffle, where
    adaptive execution splits a hot window.
    """
    if windows is None:
        windows = number_windows(records, ts_col, seconds)
    if n_windows is None:
        n_windows = windows.count()
    with_start = records.withColumn("batch_start", window_start(F.col(ts_col), seconds))
    side = F.broadcast(windows) if n_windows <= MAX_BROADCAST_WINDOWS else windows
    return with_start.join(side, "batch_start")
