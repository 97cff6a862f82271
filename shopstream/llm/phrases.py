"""Benchmark text inside training documents, found with a positional index.

``build_index`` stores where every benchmark word occurs in the documents. A
phrase is looked up from its rarest words: shifted by the word's place in the
phrase, their positions must name the same start. Starts that survive are
compared with the phrase word by word. Everything is DataFrame expressions.

Words are runs of ASCII letters and digits and of all non-ASCII characters,
with A-Z as lower case. Null and empty texts have no words. A document is a
row: repeated rows are judged alike and each keeps its result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopstream.llm.common import ascii_lower, stored

BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Stands in the index behind a document's last word, so its position is the document's length.
END = ""


def words(text: Column | str) -> Column:
    text = F.col(text) if isinstance(text, str) else text
    return F.array_remove(F.split(F.coalesce(ascii_lower(text), F.lit("")), BETWEEN_WORDS), "")


def _document_key() -> list[Column]:
    return [F.col("doc_id"), F.xxhash64("text").alias("text_key")]


def benchmark_words(items: DataFrame) -> DataFrame:
    """``item, item_id, item_words`` of every item that has words; ``item`` numbers
    the pair of id and words."""
    split = items.select("item_id", words("text").alias("item_words")).where(F.size("item_words") > 0).distinct()
    return split.select(F.xxhash64("item_id", "item_words").alias("item"), "item_id", "item_words")


def build_index(documents: DataFrame, items: DataFrame) -> DataFrame:
    """Postings ``doc_id, text_key, word, position`` of the words that occur in ``items``.

    Every document also has a posting of END. Other words can't take part in a
    match, so they are left out.
    """
    vocabulary = stored(
        items.select(F.explode("item_words").alias("word")).union(items.sparkSession.createDataFrame([(END,)], "word string")).distinct(),
        "vocabulary",
    )
    split = documents.select(*_document_key(), F.array_append(words("text"), F.lit(END)).alias("words"))
    tokens = split.select("doc_id", "text_key", F.posexplode_outer("words").alias("position", "word"))
    return stored(tokens.join(vocabulary, "word").select("doc_id", "text_key", "word", "position"), "postings")


def _anchors(items: DataFrame, index: DataFrame, window: int, rarest: int = 2, exact: bool = True) -> DataFrame:
    """For each item, the places of the ``rarest`` words of each of its windows.

    A window with a word that no document has can't occur exactly and is left
    out; without ``exact`` only that word is."""
    frequency = index.where(F.col("word") != END).groupBy("word").agg(F.count("*").alias("frequency"))
    places = items.select("item", "item_words", F.posexplode("item_words").alias("place", "word")).join(frequency, "word", "left")
    width = F.least(F.lit(window), F.size("item_words"))
    spread = places.select(
        "item",
        F.least(F.lit(rarest), F.size("item_words")).alias("needed"),
        "word",
        "place",
        F.coalesce("frequency", F.lit(0)).alias("frequency"),
        F.explode(
            F.sequence(F.greatest(F.lit(0), F.col("place") - width + 1), F.least(F.col("place"), F.size("item_words") - width))
        ).alias("start"),
    )
    if not exact:
        spread = spread.where("frequency > 0")
    per_window = Window.partitionBy("item", "start")
    ranked = spread.select(
        "*",
        F.min("frequency").over(per_window).alias("rarest"),
        F.row_number().over(per_window.orderBy("frequency", "place")).alias("rank"),
    )
    return ranked.where((F.col("rarest") > 0) & (F.col("rank") <= rarest)).select("item", "needed", "word", "place").distinct()


def phrase_matches(documents: DataFrame, items: DataFrame, index: DataFrame, window: int = 13) -> DataFrame:
    """Exact occurrences of item windows: ``doc_id, text_key, item_id, start, length``.

    A window is ``window`` consecutive words of an item, or the whole of a
    shorter item. ``start`` is the position of its first word in the document.
    """
    anchors = stored(_anchors(items, index, window), "anchors")
    aligned = (
        index.join(anchors, "word")
        .groupBy("doc_id", "text_key", "item", "needed", (F.col("position") - F.col("place")).alias("offset"))
        .agg(F.count("*").alias("anchors"))
        .where(F.col("anchors") >= F.col("needed"))
    )
    candidates = stored(aligned.select(F.col("doc_id").alias("id"), F.col("text_key").alias("key"), "item", "offset"), "candidates")
    # Only the texts of candidates move; their keys alone are few and short.
    wanted = stored(candidates.select(F.col("key").alias("wanted")).distinct(), "candidate-texts")
    keyed = documents.select(*_document_key(), "text")
    texts = keyed.join(wanted, keyed["text_key"] == wanted["wanted"], "left_semi")
    offsets = candidates.groupBy("id", "key", "item").agg(F.collect_set("offset").alias("offsets"))
    found = texts.join(offsets, F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("key") == F.col("text_key"))).join(items, "item")
    length = F.least(F.lit(window), F.size("item_words"))
    return (
        found.select("doc_id", "text_key", "item_id", "item_words", length.alias("length"), "offsets", words("text").alias("words"))
        .select("*", F.explode("offsets").alias("offset"))
        .select("*", F.explode(F.sequence(F.lit(0), F.size("item_words") - F.col("length"))).alias("place"))
        .withColumn("start", F.col("offset") + F.col("place"))
        .where((F.col("start") >= 0) & (F.col("start") + F.col("length") <= F.size("words")))
        .where(F.slice("words", F.col("start") + 1, F.col("length")) == F.slice("item_words", F.col("place") + 1, F.col("length")))
        .select("doc_id", "text_key", "item_id", "start", "length")
        .distinct()
    )


def proximity_matches(items: DataFrame, index: DataFrame, window: int = 13, slack: int = 3) -> DataFrame:
    """Documents where the two rarest words of an item window stand within
    ``slack`` words of their distance in the item: ``doc_id, text_key, item_id``.

    Finds reworded passages that exact matching misses.
    """
    anchors = stored(_anchors(items, index, window, exact=False), "anchors")
    near = index.join(anchors, "word").join(items.select("item", "item_id"), "item").select(
        "doc_id", "text_key", "item_id", "place", (F.col("position") - F.col("place")).alias("offset")
    )
    by_offset = Window.partitionBy("doc_id", "text_key", "item_id").orderBy("offset", "place")
    gap = F.col("offset") - F.lag("offset").over(by_offset)
    other = F.col("place") != F.lag("place").over(by_offset)
    return near.withColumn("close", other & (gap <= slack)).where("close").select("doc_id", "text_key", "item_id").distinct()


def reworded_items(items: DataFrame, index: DataFrame, matches: DataFrame, window: int = 13) -> DataFrame:
    """``doc_id, text_key, n_near``: how many items a document holds reworded, but nowhere exactly."""
    pair = ["doc_id", "text_key", "item_id"]
    near = proximity_matches(items, index, window).select(*pair, F.lit(False).alias("exact"))
    found = near.union(matches.select(*pair, F.lit(True))).groupBy(*pair).agg(F.max("exact").alias("exact"))
    return found.where("not exact").groupBy("doc_id", "text_key").agg(F.count("*").alias("n_near"))


def without_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that ``contamination`` does not flag, all columns kept."""
    flagged = contamination(documents, benchmark).where("contaminated").select(F.col("doc_id").alias("flagged_id"), F.col("text_key").alias("flagged_text")).distinct()
    flagged = stored(flagged, "contaminated")
    same = documents["doc_id"].eqNullSafe(flagged["flagged_id"]) & (F.xxhash64(documents["text"]) == flagged["flagged_text"])
    return documents.join(flagged, same, "left_anti")


def contamination(documents: DataFrame, benchmark: DataFrame, window: int = 13, share: int = 20, near: bool = False) -> DataFrame:
    """Judge every document by the words that lie inside benchmark windows.

    Returns ``doc_id, text_key, n_words, n_hit, n_items, items_sha256,
    contaminated`` for every row, where contaminated means that at least one in
    ``share`` words was hit. With ``near``, a further column ``n_near`` counts the
    items that are only reworded; these do not make a document contaminated.
    """
    items = stored(benchmark_words(benchmark), "items")
    index = build_index(documents, items)
    matches = stored(phrase_matches(documents, items, index, window), "matches")
    ends = F.col("start") + F.col("length")
    so_far = Window.partitionBy("doc_id", "text_key").orderBy("start", "length").rowsBetween(Window.unboundedPreceding, -1)
    fresh = F.greatest(F.lit(0), ends - F.greatest("start", F.coalesce(F.max(ends).over(so_far), F.lit(0))))
    hits = (
        matches.select("doc_id", "text_key", "start", "length").distinct()
        .withColumn("fresh", fresh)
        .groupBy("doc_id", "text_key").agg(F.sum("fresh").alias("n_hit"), F.lit(0).cast("long").alias("n_items"), F.lit(None).cast("string").alias("ids"))
    )
    listed = F.sort_array(F.collect_set(F.col("item_id").cast("string")))
    found = matches.groupBy("doc_id", "text_key").agg(
        F.lit(0).cast("long").alias("n_hit"), F.countDistinct("item_id").alias("n_items"), F.array_join(listed, ",").alias("ids")
    )
    sizes = index.where(F.col("word") == END).select("doc_id", "text_key", F.col("position").cast("long").alias("n_words"), F.lit(1).alias("copies"))
    parts = (
        sizes.select("*", F.lit(0).cast("long").alias("n_hit"), F.lit(0).cast("long").alias("n_items"), F.lit(None).cast("string").alias("ids"))
        .unionByName(hits.withColumns({"n_words": F.lit(0).cast("long"), "copies": F.lit(0)}))
        .unionByName(found.withColumns({"n_words": F.lit(0).cast("long"), "copies": F.lit(0)}))
    )
    further = []
    if near:
        parts = parts.unionByName(reworded_items(items, index, matches, window), allowMissingColumns=True)
        further = [F.coalesce(F.sum("n_near"), F.lit(0)).alias("n_near")]
    return (
        parts.groupBy("doc_id", "text_key")
        .agg(F.max("n_words").alias("n_words"), F.sum("copies").cast("int").alias("copies"), F.sum("n_hit").alias("n_hit"), F.sum("n_items").alias("n_items"), F.max("ids").alias("ids"), *further)
        .select(
            "doc_id",
            "text_key",
            "n_words",
            "n_hit",
            "n_items",
            F.sha2(F.coalesce("ids", F.lit("")), 256).alias("items_sha256"),
            ((F.col("n_hit") > 0) & (share * F.col("n_hit") >= F.col("n_words"))).alias("contaminated"),
            *(["n_near"] if near else []),
            F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"),
        )
        .drop("copy")
    )
