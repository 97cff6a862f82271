"""Helpers shared by the corpus operations."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.session import new_run_dir, ship_package

#: Bytes of text that a numpy step works on at once; its arrays take up to 30 times as much.
PIECE_BYTES = 1 << 20

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file, by default in the folder TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it from there.

    Later steps neither repeat the work nor depend on the executors that did
    it. The folder is new and goes when the application ends.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, name)
    df.write.parquet(path)
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(target)
    return spark.read.schema(df.schema).parquet(path)


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; all-ASCII texts take the faster built-in."""
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def with_workers(spark: SparkSession) -> SparkSession:
    """Make this package importable in the session's Python workers."""
    ship_package(spark)
    return spark


def utf8_pieces(texts: pa.Array, limit: int = PIECE_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Split an Arrow text column into runs of whole rows of about ``limit`` bytes.

    Yields the bytes of each run and its row offsets (one more than rows). A
    null counts as empty text. A row above the limit comes alone.
    """
    column = texts.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer else np.empty(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
        last = min(max(last, first + 1), len(column))
        yield data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def text_parts(text: str, characters: int = 1 << 20) -> Iterator[str]:
    """A long text in parts of about so many characters, cut at spaces, which are left out."""
    start = 0
    while 0 <= (end := text.find(" ", start + characters)):
        yield text[start:end]
        start = end + 1
    yield text[start:]
