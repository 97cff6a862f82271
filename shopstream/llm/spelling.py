"""Spelling variants: frequent words that differ by one character from others.

If two words differ by one inserted, deleted or replaced character, one half of
either word lies unchanged at the same end of the other. So each word is looked
up in two FM-indexes over the delimited vocabulary, one for each reading
direction: a half is matched exactly from its end of the word, then the match is
extended across the other half with one error. Matches are intervals of suffix
ranks, and one step extends all words' intervals by a character at once.

Words share an index only with words that begin, or end, with the same
characters. A vocabulary of any size is thus dealt over many indexes of bounded
size; where one beginning is too frequent for one index, its words go to several
and are looked up in each.

Null texts hold no words, and repeated rows count each time. An empty table
gives no rows; columns other than the text are ignored.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.llm.common import LOWER, UPPER, stored, text_parts, with_workers

#: A word: letters of Western European languages (the range also holds two signs).
LETTERS = "[A-Za-zÀ-ÿ]+"
#: Distinct words a task counts before it hands them on.
COUNTED = 1 << 18


@dataclass(frozen=True)
class Spelling:
    """Least length and occurrences of a word, how many times more frequent its
    form is, and the words of one index."""

    least_length: int = 6
    least_count: int = 5
    ratio: int = 5
    index_words: int = 1 << 14


def word_counts(documents: DataFrame) -> DataFrame:
    """``word, n``: runs of letters in all texts, A-Z lower-cased, and their occurrences."""
    with_workers(documents.sparkSession)
    letters, lower = re.compile(LETTERS), bytes.maketrans(UPPER.encode(), LOWER.encode())

    def rows(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(counts, pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for batch in batches:
            for text in batch["text"]:
                for part in text_parts(text.as_py() or ""):
                    counts.update(letters.findall(part.encode().translate(lower).decode()))
                if len(counts) > COUNTED:
                    yield rows(counts)
                    counts = Counter()
        yield rows(counts)

    return documents.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


class WordIndex:
    """FM-index over distinct words, each between delimiters, read from their ends."""

    END, DELIMITER, FIRST = 0, 1, 2

    def __init__(self, words: list[str]):
        codes = _codes("\0" + "\0".join(words) + "\0")
        self.alphabet = np.unique(codes)
        text = np.append(np.searchsorted(self.alphabet, codes) + self.DELIMITER, self.END)
        self.size = len(text)
        self.suffixes = _suffix_order(text)
        before = text[self.suffixes - 1].astype(np.int64)
        self._steps = np.sort(before * self.size + np.arange(self.size))
        self._starts = np.flatnonzero(text == self.DELIMITER)

    def symbols(self, codes: np.ndarray) -> np.ndarray:
        """Symbols of characters; those no word has become the end mark, which nothing precedes in a word."""
        at = np.minimum(np.searchsorted(self.alphabet, codes), len(self.alphabet) - 1)
        return np.where(self.alphabet[at] == codes, at + self.DELIMITER, self.END)

    def extend(self, symbol: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank intervals of the matches with one more symbol before them."""
        base = symbol * self.size
        return np.searchsorted(self._steps, base + low), np.searchsorted(self._steps, base + high)

    def words_at(self, ranks: np.ndarray) -> np.ndarray:
        """Numbers of the words that the suffixes of these ranks start with."""
        return np.searchsorted(self._starts, self.suffixes[ranks])


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.int64)


def _suffix_order(text: np.ndarray) -> np.ndarray:
    """Suffix array by doubling the compared length; the last symbol occurs once."""
    rank, length, size = text.astype(np.int64), 1, len(text)
    while True:
        key = rank * (size + 1)
        key[:-length] += rank[length:] + 1
        order = np.argsort(key, kind="stable")
        ordered = key[order]
        rank = np.empty(size, np.int64)
        rank[order] = np.cumsum(np.append(0, ordered[1:] != ordered[:-1]))
        if rank[order[-1]] == size - 1:
            return order
        length *= 2


def matches_with_one_error(index: WordIndex, words: list[str], exact: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a word's number and that of an indexed word one error away.

    The last ``exact`` characters of a word match as they are. ``own`` tells
    whether the word itself is indexed; it is no match.
    """
    lengths = np.array([len(w) for w in words], np.int64)
    ends = np.cumsum(lengths)
    flat = index.symbols(_codes("".join(words)))
    letters = np.arange(index.FIRST, len(index.alphabet) + index.DELIMITER)

    def states(word, low, high, keep=True):
        keep = (high > low) & keep
        return word[keep], low[keep], high[keep]

    def joined(*parts):
        return tuple(np.concatenate(x) for x in zip(*parts))

    word = np.arange(len(words))
    right = states(word, *index.extend(np.full(len(words), index.DELIMITER), np.zeros(len(words), np.int64), np.full(len(words), index.size)))
    none = right[0][:0], right[1][:0], right[2][:0]
    wrong, found, done = none, [], 0  # ``done`` characters of every word are matched
    while len(right[0]) or len(wrong[0]):
        word, low, high = right
        more = high - low > own[word]  # others than the word itself
        word, low, high = word[more], low[more], high[more]
        open_ = exact[word] <= done
        begun = word[open_], low[open_], high[open_]
        each = np.repeat(begun[0], len(letters)), np.tile(letters, len(begun[0]))
        grown = index.extend(each[1], np.repeat(begun[1], len(letters)), np.repeat(begun[2], len(letters)))
        wrong = joined(wrong, states(each[0], *grown))  # inserted

        left = lengths[wrong[0]] > done
        ended = tuple(x[~left] for x in wrong)
        found.append(states(ended[0], *index.extend(np.full(len(ended[0]), index.DELIMITER), ended[1], ended[2])))
        wrong = tuple(x[left] for x in wrong)
        wrong = states(wrong[0], *index.extend(flat[ends[wrong[0]] - 1 - done], wrong[1], wrong[2]))

        left = lengths[each[0]] > done
        at = np.where(left, ends[each[0]] - 1 - done, 0)
        replaced = states(each[0], *grown, left & (flat[at] != each[1]))
        deleted = states(*begun, lengths[begun[0]] > done)
        wrong = joined(wrong, replaced, deleted)

        left = lengths[word] > done
        word, low, high = word[left], low[left], high[left]
        right = states(word, *index.extend(flat[ends[word] - 1 - done], low, high))
        done += 1
    word, low, _ = joined(none, *found)  # distinct words: one suffix each
    pairs = np.unique(np.stack([word, index.words_at(low)]), axis=1)
    return pairs[0], pairs[1]


def _look_up(index: pa.Table, asked: pa.Table) -> pa.Table:
    """Near words of the ``asked`` ones among the ``index``; ``side`` 0 holds words
    with equal beginnings, 1 with equal endings."""
    names, kinds = ["word", "near", "near_n"], [pa.string(), pa.string(), pa.int64()]
    if not index.num_rows or not asked.num_rows:
        return pa.table([pa.array([], k) for k in kinds], names)
    words, queries = index["word"].to_pylist(), asked["word"].to_pylist()
    reading = -1 if asked["side"][0].as_py() == 0 else 1
    half = np.array([len(w) // 2 for w in queries], np.int64)
    exact = half if reading == -1 else np.array([len(w) for w in queries], np.int64) - half
    held = set(words)
    own = np.array([w in held for w in queries], np.int64)
    word, near = matches_with_one_error(WordIndex([w[::reading] for w in words]), [w[::reading] for w in queries], exact, own)
    pairs = [(queries[w], words[v], v) for w, v in zip(word.tolist(), near.tolist()) if queries[w] != words[v]]
    if reading == 1:  # an equal first half was found on the other side
        pairs = [p for p in pairs if not p[1].startswith(p[0][: len(p[0]) // 2])]
    found = [p[0] for p in pairs], [p[1] for p in pairs], index["n"].take(pa.array([p[2] for p in pairs], pa.int64())).combine_chunks()
    return pa.table([pa.array(found[0], kinds[0]), pa.array(found[1], kinds[1]), found[2]], names)


def near_words(words: DataFrame, spelling: Spelling = Spelling()) -> DataFrame:
    """``word, near, near_n``: all pairs of ``words`` (``word, n``; distinct) one error apart, both ways."""
    with_workers(words.sparkSession)
    indexes = 1 + words.count() // spelling.index_words
    end = spelling.least_length // 2
    sides = F.array(
        F.struct(F.lit(0).alias("side"), F.expr(f"left(word, {end})").alias("end")),
        F.struct(F.lit(1).alias("side"), F.expr(f"right(word, {end})").alias("end")),
    )
    entries = words.select("word", "n", F.inline(sides)).withColumn("shelf", F.pmod(F.xxhash64("side", "end"), F.lit(indexes))).drop("end")
    sizes = entries.groupBy("side", "shelf").agg(F.ceil(F.count(F.lit(1)) / (4 * spelling.index_words)).alias("parts"))
    entries = entries.join(sizes, ["side", "shelf"])
    key = ["side", "shelf", "part"]
    index = entries.select("word", "n", "side", "shelf", F.pmod(F.xxhash64("word"), F.col("parts")).alias("part"))
    both = [F.col(c).alias(c) for c in ("word", "side", "shelf")]  # columns of their own, as both tables meet again
    asked = entries.select(*both, F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"))
    tasks = 2 * indexes  # a search takes far longer than its input's size suggests
    index, asked = index.repartition(tasks, *key), asked.repartition(tasks, *key)
    return index.groupBy(*key).cogroup(asked.groupBy(*key)).applyInArrow(_look_up, "word string, near string, near_n long")


def spelling_variants(documents: DataFrame, spelling: Spelling = Spelling()) -> DataFrame:
    """Frequent words of all texts with the form they are probably a variant of.

    Returns ``word, n, n_near`` (words one error away), ``form`` (the most
    frequent of these, ties to the first in code-point order, if it is ``ratio``
    times as frequent as the word), ``form_n`` and ``root`` (where following
    forms ends; the word itself if it has none).
    """
    frequent = (F.length("word") >= spelling.least_length) & (F.col("n") >= spelling.least_count)
    words = stored(word_counts(documents).where(frequent), "words")
    nearest = near_words(words, spelling).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    )
    is_form = -F.col("best.less") >= spelling.ratio * F.col("n")
    found = words.join(nearest, "word", "left").select(
        "word",
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, F.col("best.near")).alias("form"),
        F.when(is_form, -F.col("best.less")).alias("form_n"),
    )
    found = stored(found, "near-words")
    # Counts grow by the ratio with every form, which bounds the steps to a root; each round doubles those taken.
    steps = math.log(max(2, found.agg(F.max("n")).first()[0] or 2), spelling.ratio)
    to_root = found.where("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(steps + 1))):
        further = to_root.select(F.col("word").alias("root"), F.col("root").alias("next"))
        to_root = to_root.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
    return found.join(to_root, "word", "left").withColumn("root", F.coalesce("root", "word"))
