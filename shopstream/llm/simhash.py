"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits; two documents link when few bits differ. To find
links without comparing all pairs, a fingerprint is embedded as 32 counts, the
set bits of each two-bit segment. The Manhattan distance between two such
vectors never exceeds the number of differing bits, so documents that link at
``d`` bits lie within ``d`` of each other on the grid of counts. Cut into
``d + 3`` groups of segments, at least three groups then agree exactly: they
name a grid cell, and only fingerprints sharing a cell are compared, bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopstream.llm.common import stored, with_workers
from shopstream.llm.components import connected_components

#: Distinct fingerprints of one cell that a task compares; fuller cells are split into blocks.
BLOCK = 4096


def fingerprint_bytes(text: bytes, shingle: int) -> int:
    """Fingerprint of one text as a signed 64-bit number."""
    words = text.lower().split()  # bytes: A-Z, and space with \t to \r
    if not words:
        return 0
    joined = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(b" ".join(s), 42) for s in joined], np.uint64)
    ones = np.zeros(64, np.int64)
    for part in range(0, len(hashes), 1 << 15):
        ones += np.unpackbits(hashes[part : part + (1 << 15)].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(">i8")[0])


def fingerprint(text: Column | str, shingle: int = 3) -> Column:
    """64-bit SimHash over shingles of ``shingle`` words (XXH64, seed 42).

    A-Z counts as lower case and words end at ASCII white space. A text of
    fewer words is one shingle; null, empty and blank texts have fingerprint 0.
    """

    @F.arrow_udf(T.LongType())
    def compute(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint_bytes(t.as_buffer().to_pybytes() if t.is_valid else b"", shingle) for t in texts], pa.int64())

    return compute(text)


def _cell_masks(max_bits: int) -> list[int]:
    groups = np.array_split(np.arange(32), max_bits + 3)
    masks = [sum(3 << int(2 * s) for s in g) for g in groups]
    chosen = [sum(c) for c in combinations(masks, 3)]
    return [m - (1 << 64) if m >> 63 else m for m in chosen]


def _settle(label: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the labels of linked positions until each link agrees."""
    while True:
        a, b = label[left], label[right]
        apart = a != b
        if not apart.any():
            return label
        left, right = left[apart], right[apart]
        high, low = np.maximum(a, b)[apart], np.minimum(a, b)[apart]
        np.minimum.at(label, high, low)
        while True:
            flat = label[label]
            if np.array_equal(flat, label):
                break
            label = flat


def link_sorted(cell: np.ndarray, prints: np.ndarray, max_bits: int) -> np.ndarray:
    """Label positions so that linked fingerprints of one cell share a label.

    Cells are contiguous. Distances are taken between positions 1 apart, 2
    apart and so on, for all cells at once.
    """
    count = len(prints)
    label = np.arange(count)
    left = np.arange(count)
    pending, size, apart = [], 0, 1
    while True:
        left = left[left + apart < count]
        left = left[cell[left + apart] == cell[left]]
        if not len(left):
            break
        near = left[np.bitwise_count(prints[left] ^ prints[left + apart]) <= max_bits]
        if len(near):
            pending.append((near, near + apart))
            size += len(near)
        if size > 1 << 20:
            label = _settle(label, *(np.concatenate(p) for p in zip(*pending)))
            pending, size = [], 0
        apart += 1
    return _settle(label, *(np.concatenate(p) for p in zip(*pending))) if pending else label


def links(prints: DataFrame, max_bits: int = 3, block: int = BLOCK) -> DataFrame:
    """Edges ``a, b`` that connect all fingerprints (column ``print``, distinct)
    linked directly or through others of their cell; a spanning set, not every pair."""
    spark = with_workers(prints.sparkSession)
    low = F.col("print").bitwiseAND(F.lit(0x5555555555555555))
    high = F.shiftrightunsigned("print", 1).bitwiseAND(F.lit(0x5555555555555555))
    packed = F.shiftleft(low.bitwiseAND(high), 1).bitwiseOR(low.bitwiseXOR(high))  # 0, 1 or 2 in every two bits
    masks = F.array(*(F.lit(m) for m in _cell_masks(max_bits)))
    cells = (
        prints.select("print", packed.alias("counts"), F.posexplode(masks).alias("grid", "mask"))
        .select("print", F.xxhash64("grid", F.col("counts").bitwiseAND(F.col("mask"))).alias("cell"))
    )
    full = cells.groupBy("cell").count().where(F.col("count") > block)
    full = stored(full.select("cell", F.ceil(F.col("count") / block).cast("int").alias("blocks")), "full-cells")
    own = F.pmod(F.xxhash64("print"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.coalesce("blocks", F.lit(1)) - 1))
    placed = (
        cells.join(full, "cell", "left")
        .select("cell", "print", F.coalesce(own, F.lit(0)).alias("own"), other.alias("other"))
        .select(F.xxhash64("cell", F.least("own", "other"), F.greatest("own", "other")).alias("cell"), "print")
    )
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def connect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held_cell, held = np.empty(0, np.int64), np.empty(0, np.int64)
        for batch in _with_end(batches):
            if batch is not None:
                held_cell = np.concatenate([held_cell, batch["cell"].to_numpy()])
                held = np.concatenate([held, batch["print"].to_numpy()])
            if not len(held):
                continue
            ready = len(held) if batch is None else int(np.searchsorted(held_cell, held_cell[-1]))
            if ready:
                label = link_sorted(held_cell[:ready], held[:ready], max_bits)
                linked = np.flatnonzero(label != np.arange(ready))
                yield pa.RecordBatch.from_arrays([pa.array(held[linked]), pa.array(held[label[linked]])], ["a", "b"])
            held_cell, held = held_cell[ready:], held[ready:]

    return placed.repartition(tasks, "cell").sortWithinPartitions("cell").mapInArrow(connect, "a long, b long").distinct()


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def near_duplicates(documents: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """Return ``doc_id, print, root, component_id`` for every row of ``documents``.

    ``component_id`` is the smallest id reachable over links of at most
    ``max_bits`` differing bits, the document's own included. Rows without id
    link like others but lend no id. Repeated rows appear as often as given.
    ``root`` names the group by its least fingerprint.
    """
    with_workers(documents.sparkSession)
    prints = stored(documents.select("doc_id", fingerprint("text", shingle).alias("print")), "fingerprints")
    least = prints.groupBy("print").agg(F.min("doc_id").alias("first_id"))
    rooted = connected_components(links(least.select("print"), max_bits))
    member = least.join(rooted, least["print"] == rooted["node"], "left").select(
        "print", "first_id", F.coalesce("root", "print").alias("root")
    )
    member = stored(member, "members")
    component = member.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return prints.join(member.join(component, "root").select("print", "root", "component_id"), "print").select(
        "doc_id", "print", "root", "component_id"
    )


def keep_one_of_each(documents: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """Keep one document of each group of near duplicates, with all its columns.

    The smallest id stays. Where several rows have that id, or a group has no
    id at all, one of its rows stays."""
    groups = stored(near_duplicates(documents, shingle, max_bits), "near-duplicates")
    shared = groups.groupBy(F.col("doc_id").alias("shared_id")).agg(F.count("*").alias("n")).where("n > 1 or shared_id is null")
    shared = stored(shared.select("shared_id"), "shared-ids")
    beaten = stored(groups.where("doc_id <> component_id").select(F.col("doc_id").alias("beaten_id")).distinct(), "beaten")
    several = documents["doc_id"].eqNullSafe(shared["shared_id"])
    alone = documents.join(shared, several, "left_anti")
    alone = alone.join(beaten, alone["doc_id"] == beaten["beaten_id"], "left_anti")
    if shared.isEmpty():
        return alone
    ranked = documents.join(shared, several, "left_semi").select(F.struct("*").alias("row"), fingerprint("text", shingle).alias("own"))
    winner = groups.groupBy(F.col("print").alias("own_print")).agg(F.min("root").alias("root"), F.min("component_id").alias("first_id"))
    chosen = ranked.join(winner, F.col("own") == F.col("own_print")).where(F.col("row.doc_id").eqNullSafe(F.col("first_id")))
    return alone.unionByName(chosen.dropDuplicates(["root"]).select("row.*"))
