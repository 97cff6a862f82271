"""The corpus operations applied to the tables of a folder.

Each job takes a session and the folder that holds ``documents``, ``pages``,
``embeddings``, ``benchmark`` and ``labels`` as Parquet.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.llm import archives, neighbours, packing, passages, phrases, pieces, quality, simhash, surrogates, transducer, url_rules
from shopstream.llm.common import table, tokenizer_file
from shopstream.session import new_run_dir

#: Texts with more tokens exceed a model's window.
TOKEN_LIMIT = 1024
#: Documents scoring below are rejected.
LEAST_QUALITY = 0.3


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold benchmark passages, exactly or reworded, and how much of them?"""
    return phrases.contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"), near=True).drop("text_key")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives, read these back and list their records."""
    target = new_run_dir(spark, "archives")
    archives.write_archives(table(spark, folder, "pages"), target)
    records = archives.read_archives(spark, target)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", archives.verified(records).alias("verified"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    vectors = table(spark, folder, "embeddings")
    return neighbours.nearest(vectors, vectors.where(F.col("vec_id") % 20 == 0))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, and whether it exceeds a model's window."""
    documents = table(spark, folder, "documents")
    counted = documents.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        transducer.token_count(documents, "text", tokenizer_file("byte_bpe_50k.json")).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def encode_pieces(documents: DataFrame) -> DataFrame:
    """``doc_id, piece_ids, n_pieces, restored`` of every document."""
    encoded = documents.select("doc_id", pieces.encoded(documents, tokenizer_file("piece_bpe_32k.model")).alias("pieces"))
    return encoded.select("doc_id", F.col("pieces.ids").alias("piece_ids"), F.size("pieces.ids").alias("n_pieces"), "pieces.restored")


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as vocabulary pieces, ready for training."""
    return encode_pieces(table(spark, folder, "documents"))


def replaced_personal_data(spark: SparkSession, folder: str, key: bytes | None = None) -> DataFrame:
    """Every document with stand-ins for personal data, and what was replaced.

    Without a secret ``key`` of the caller's, one is made and forgotten: nobody can
    undo the change, and another run gives other stand-ins."""
    documents = table(spark, folder, "documents")
    replaced = documents.select("doc_id", surrogates.with_surrogates(documents, key or secrets.token_bytes(32)).alias("clean"))
    return replaced.select("doc_id", "clean.text", "clean.entities")


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by its address."""
    return url_rules.judge(table(spark, folder, "pages"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of every document and the group of near duplicates it is in."""
    groups = simhash.near_duplicates(table(spark, folder, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def removed_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of every document without passages of earlier documents."""
    cut = passages.remove_repeated_passages(table(spark, folder, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def held_out(doc_id: str = "doc_id"):
    """One document in five, never learnt from."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def learnt_quality(spark: SparkSession, folder: str) -> quality.LineCrf:
    return quality.fit_line_crf(table(spark, folder, "documents"), table(spark, folder, "labels").where(~held_out()))


def scored_quality(spark: SparkSession, folder: str) -> DataFrame:
    """How good is every document's text?"""
    score = quality.quality_score(learnt_quality(spark, folder), "text")
    scored = table(spark, folder, "documents").select("doc_id", held_out().alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= LEAST_QUALITY).cast("int"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens: where every piece lies."""
    pieces = packing.packed(table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
