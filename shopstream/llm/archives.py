"""Web pages written to WARC archives and read back.

Pages are sorted by id into ranges whose borders follow from the pages alone; a
task writes its range to one or more files, each closed once its compressed size
passes the limit. Every record is
its own gzip member with newly made headers and SHA-256 digests. Of pages with
equal payloads the first is stored and the others refer to it.

A task writes under a temporary name that holds its attempt; names without it
appear by renaming, and a manifest written last lists them. Readers follow the
manifest only, so files of lost or repeated attempts never count. File names,
dates and record ids derive from the content, so the same pages in the same
number of ranges give the same files, byte by byte.

A null page is an empty payload. Rows that repeat a page id are all written;
the smallest (id, url) holds a shared payload.
"""

from __future__ import annotations

import io
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.llm.common import stored, with_workers

#: Payloads below this many bytes are always stored.
LEAST_SHARED = 100
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
SHARD = "shard string, temporary string, records long, compressed_bytes long"
RECORD = "page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, payload binary"


def _filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder named with or without a scheme."""
    if uri.startswith("file:"):
        uri = "/" + uri[5:].lstrip("/")
    return fs.FileSystem.from_uri(uri) if "://" in uri else (fs.LocalFileSystem(), uri)


def mark_repeats(pages: DataFrame) -> DataFrame:
    """Add ``payload``, its size and digest, ``record_type`` and ``refers_to``."""
    html = F.coalesce("html", F.lit("")).cast("binary")
    sized = pages.select("page_id", "url", html.alias("payload")).select(
        "*", F.octet_length("payload").cast("long").alias("payload_bytes"), F.sha2("payload", 256).alias("payload_digest")
    )
    place = F.struct(F.col("page_id").isNull().alias("unnamed"), F.col("page_id"), F.coalesce("url", F.lit("")))
    first = (
        sized.where(F.col("payload_bytes") >= LEAST_SHARED)
        .groupBy("payload_digest")
        .agg(F.min(place).alias("first"), F.count("*").alias("copies"))
        .where("copies > 1")
        .select(F.col("payload_digest").alias("shared_digest"), "first")
    )
    first = stored(first, "shared-payloads")
    repeats = F.col("first").isNotNull() & (F.col("first") != place)
    return sized.join(first, F.col("payload_digest") == F.col("shared_digest"), "left").select(
        "page_id",
        "url",
        "payload_bytes",
        "payload_digest",
        F.when(repeats, "revisit").otherwise("response").alias("record_type"),
        F.when(repeats, F.col("first.page_id")).alias("refers_to"),
        F.when(~repeats | F.col("first").isNull(), F.col("payload")).alias("payload"),
    )


def range_number(pages: DataFrame, ranges: int, sample: int = 100) -> Column:
    """Number of the range, in order of (id, url), that a page falls into.

    The borders divide the ``sample`` places per range with the smallest hashes, which
    are the same in every run; Spark's own range borders are not. Every page gets a range.
    """
    place = F.struct(F.col("page_id").isNull().alias("unnamed"), F.coalesce("page_id", F.lit(0)).alias("id"), F.coalesce("url", F.lit("")).alias("url"))
    places = pages.select(place.alias("place")).distinct()
    drawn = sorted(tuple(r.place) for r in places.orderBy(F.xxhash64("place"), "place").limit(sample * ranges).collect())
    borders = sorted({drawn[len(drawn) * i // ranges] for i in range(1, ranges)}) if drawn else []
    if not borders:
        return F.lit(0)
    upper = F.array(*(F.struct(F.lit(a).alias("unnamed"), F.lit(b).cast("long").alias("id"), F.lit(c).alias("url")) for a, b, c in borders))
    return F.size(F.filter(upper, lambda border: border <= place))


def _record_id(page_id: int | None) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}')}>"


def record_bytes(row: dict) -> bytes:
    """One record, uncompressed: WARC headers, HTTP headers, and the payload unless it revisits."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['payload_bytes']}\r\n\r\n".encode()
    block = http + (row["payload"] or b"")
    url = "".join(c if c > " " else "%%%02X" % ord(c) for c in row["url"] or "")
    lines = [
        "WARC/1.1",
        f"WARC-Type: {row['record_type']}",
        f"WARC-Record-ID: {_record_id(row['page_id'])}",
        "WARC-Date: 1970-01-01T00:00:00Z",
        f"WARC-Target-URI: {url}",
        f"WARC-Payload-Digest: sha256:{row['payload_digest']}",
        f"X-Page-ID: {'' if row['page_id'] is None else row['page_id']}",
    ]
    if row["record_type"] == "revisit":
        lines += [
            f"WARC-Profile: {PROFILE}",
            f"WARC-Refers-To: {_record_id(row['refers_to'])}",
            f"X-Refers-To-Page-ID: {row['refers_to']}",
        ]
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _member(record: bytes, level: int) -> bytes:
    packer = zlib.compressobj(level, zlib.DEFLATED, 31)  # gzip header without a time
    return packer.compress(record) + packer.flush()


def write_archives(pages: DataFrame, folder: str, max_bytes: int = 256 << 20, level: int = 4) -> DataFrame:
    """Write pages (``page_id, url, html``) as WARC files under the new ``folder``.

    Returns the manifest: one row per file with its records and compressed size.
    """
    spark = with_workers(pages.sparkSession)
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        context = TaskContext.get()
        target, root = _filesystem(folder)
        target.create_dir(root, recursive=True)
        done, sink, records, size = [], None, 0, 0

        def close() -> None:
            sink.close()
            done.append({"shard": name, "temporary": name + attempt, "records": records, "compressed_bytes": size})

        attempt = f".{context.taskAttemptId()}.tmp"
        for batch in batches:
            for row in batch.to_pylist():
                if sink is not None and size >= max_bytes:
                    close()
                    sink = None
                if sink is None:
                    name = f"pages-{context.partitionId():05d}-{len(done):05d}.warc.gz"
                    sink, records, size = target.open_output_stream(f"{root}/{name}{attempt}"), 0, 0
                member = _member(record_bytes(row), level)
                sink.write(member)
                records, size = records + 1, size + len(member)
        if sink is not None:
            close()
        yield pa.RecordBatch.from_pylist(done, pa.schema([("shard", pa.string()), ("temporary", pa.string()), ("records", pa.int64()), ("compressed_bytes", pa.int64())]))

    def publish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        target, root = _filesystem(folder)
        for batch in batches:
            for row in batch.to_pylist():
                # A repeated attempt finds the file already under its own name.
                if target.get_file_info(f"{root}/{row['temporary']}").type != fs.FileType.NotFound:
                    target.move(f"{root}/{row['temporary']}", f"{root}/{row['shard']}")
            yield batch

    ranged = mark_repeats(pages).repartitionById(tasks, range_number(pages, tasks))
    ordered = ranged.sortWithinPartitions(F.col("page_id").asc_nulls_last(), "url", "payload_digest", "record_type")
    written = stored(ordered.mapInArrow(write, SHARD), "shards")
    written.mapInArrow(publish, SHARD).select("shard", "records", "compressed_bytes").write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


def _headers(stream: io.BufferedIOBase) -> dict[str, str] | None:
    """Header lines up to the empty one, or None at the end of the file."""
    first = stream.readline()
    if not first:
        return None
    fields = {}
    while (line := stream.readline()) not in (b"\r\n", b""):
        name, _, value = line.decode().partition(":")
        fields[name.lower()] = value.strip()
    return fields


def parse_records(stream: io.BufferedIOBase) -> Iterator[dict]:
    """Records of an uncompressed WARC stream."""
    while (warc := _headers(stream)) is not None:
        block = io.BytesIO(stream.read(int(warc["content-length"])))
        stream.read(4)
        http = _headers(block)
        revisit = warc["warc-type"] == "revisit"
        yield {
            "page_id": int(warc["x-page-id"]) if warc["x-page-id"] else None,
            "url": warc["warc-target-uri"],
            "record_type": warc["warc-type"],
            "refers_to": int(warc["x-refers-to-page-id"]) if revisit else None,
            "payload_digest": warc["warc-payload-digest"].removeprefix("sha256:"),
            "payload_bytes": int(http["content-length"]),
            "payload": None if revisit else block.read(),
        }


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Records of the archives that the manifest in ``folder`` lists, files in parallel."""
    with_workers(spark)
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import gzip

        source, root = _filesystem(folder)
        for batch in batches:
            for name in batch["shard"].to_pylist():
                with source.open_input_stream(f"{root}/{name}", compression=None) as raw, gzip.GzipFile(fileobj=raw) as stream:
                    part, size = [], 0
                    for record in parse_records(io.BufferedReader(stream)):
                        part.append(record)
                        size += len(record["payload"] or b"")
                        if size > 8 << 20:
                            yield pa.RecordBatch.from_pylist(part, schema)
                            part, size = [], 0
                    yield pa.RecordBatch.from_pylist(part, schema)

    shards = spark.read.parquet(f"{folder}/manifest").select("shard")
    return shards.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "shard").mapInArrow(read, RECORD)


def verified(records: DataFrame) -> Column:
    """Whether a stored payload has the size and digest its record states."""
    return F.col("payload").isNull() | (
        (F.octet_length("payload") == F.col("payload_bytes")) & (F.sha2("payload", 256) == F.col("payload_digest"))
    )
