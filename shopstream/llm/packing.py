"""Packing of documents into training sequences of equal attention cost.

A sequence of ``n`` tokens costs ``linear * n`` for the layers that see each
token alone, and ``quadratic`` times the squared length of every document in it
for attention. Documents are assigned in descending order of length to the
sequence of lowest cost that still has room for them; what fits nowhere whole is
cut to fill the remaining gaps. Documents longer than a sequence first give up
whole sequences.

Each task packs what it reads, in lots of a bounded number of tokens, so tokens
never move between executors and a repeated task gives the same sequences. A lot
fills all its sequences: the tokens beyond the last full one go to sequences of
power-of-two lengths, which need no padding either.

Nulls: a null text is an empty one, and an empty document still has its end
token. Rows with equal ids are packed each on their own. An empty table gives no
rows, and further columns are left out.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from shopstream.llm.common import text_parts, with_workers

#: Characters of words that stay encoded, and of runs within them.
KEPT_CHARACTERS = 1 << 23

PIECES = "start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


@dataclass(frozen=True)
class Packing:
    """Sequence length, the token that ends a document, the two cost factors, and the tokens of a lot."""

    window: int = 2048
    end_token: int = 1
    linear: float = 1.0
    quadratic: float = 1.0 / 2048
    lot_tokens: int = 1 << 22


#: Letters that normal forms leave alone, and ASCII punctuation but the apostrophe, which can belong to the letters after it.
_LETTERS = re.compile(r"([!-&(-/:-@\[-`{-~]*)([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")
#: How a tokenizer splits words that makes every run of letters, or of punctuation, one unit.
_BY_RUNS = r"[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


class _Runs(dict):
    """Ids of lower-case letters or punctuation that the model encodes as one unit."""

    def __init__(self, tokenizer):
        from tokenizers.pre_tokenizers import ByteLevel

        self._tokenize, self._bytes = tokenizer.model.tokenize, ByteLevel(add_prefix_space=False, use_regex=False)
        self._characters = 0

    def __missing__(self, run: str) -> bytes:
        if self._characters > KEPT_CHARACTERS:
            self.clear()
            self._characters = 0
        self._characters += len(run)
        written = run if run.isascii() else self._bytes.pre_tokenize_str(run)[0][0]
        self[run] = found = array("I", [token.id for token in self._tokenize(written)]).tobytes()
        return found


class WordEncoder(dict):
    """Token ids of texts, each distinct word encoded once.

    Only for tokenizers that never join characters across white space: a text's
    ids are then those of its words in order. Ids are little-endian 32-bit.

    Where the tokenizer also ignores case and takes runs of letters on their own,
    words that differ in case or in the punctuation around them share their letters' ids.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._characters = 0
        rules = json.loads(self._tokenizer.to_str())
        changes = (rules["normalizer"] or {}).get("normalizers", [])
        splits = (rules["pre_tokenizer"] or {}).get("pretokenizers", [])
        by_runs = len(splits) == 2 and splits[0].get("pattern", {}).get("Regex", "").endswith(_BY_RUNS) and splits[1]["type"] == "ByteLevel"
        self._runs = _Runs(self._tokenizer) if by_runs and {"type": "Lowercase"} in changes else None
        self._added = re.compile("|".join(re.escape(token["content"]) for token in rules["added_tokens"]) or "(?!)")

    def encode(self, text: str | None) -> bytes:
        return b"".join(self._encode(part) for part in text_parts(text or ""))

    def _encode(self, text: str) -> bytes:
        if self._characters > KEPT_CHARACTERS:
            self.clear()
            self._characters = 0
        return b"".join(map(self.__getitem__, text.replace("\n", " ").replace("\t", " ").replace("\r", " ").split(" ")))

    def __missing__(self, word: str) -> bytes:
        self._characters += len(word)
        match = self._runs is not None and _LETTERS.fullmatch(word)
        if match and not self._added.search(word):
            before, letters, after = match.groups()
            ids = self._runs[before] + self._runs[letters.lower()] + self._runs[after]
        else:
            ids = np.array(self._tokenizer.encode_batch_fast([word], add_special_tokens=False)[0].ids, "<u4").tobytes()
        self[word] = ids
        return ids


@cache
def word_encoder(path: str) -> WordEncoder:
    """One encoder for all tasks of a worker, as they share most words."""
    return WordEncoder(path)


def assign(lengths: np.ndarray, packing: Packing) -> Iterator[tuple[int, int, int, int, int]]:
    """Place documents of at most a window's tokens: document, start, length, sequence, offset of every piece."""
    full, rest = divmod(int(lengths.sum()), packing.window)
    powers = [1 << bit for bit in range(packing.window.bit_length()) if rest >> bit & 1]
    room = np.array([packing.window] * full + powers[::-1], np.int64)
    size, cost = room.copy(), np.zeros(len(room))
    left_over = []

    def place(document: int, start: int, length: int, sequence: int):
        piece = (document, start, length, sequence, int(size[sequence] - room[sequence]))
        room[sequence] -= length
        cost[sequence] += packing.linear * length + packing.quadratic * length**2
        return piece

    for document in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[document])
        sequence = int(np.where(room >= length, cost, np.inf).argmin()) if len(room) else 0
        if length and room[sequence] >= length:
            yield place(document, 0, length, sequence)
        elif length:
            left_over.append((document, length))
    for document, length in left_over:
        start = 0
        while start < length:
            sequence = int(room.argmax())
            part = min(length - start, int(room[sequence]))
            yield place(document, start, part, sequence)
            start += part


def packed(documents: DataFrame, tokenizer: str, packing: Packing = Packing()) -> DataFrame:
    """Pack all ``documents`` (``doc_id, text``) with the tokenizer file given.

    Returns one row per piece: ``doc_id``, its ``start`` in the document and its
    ``length``, ``doc_tokens`` (the document's tokens, end token included),
    ``sequence_id``, its ``offset`` there, and its ``ids`` as little-endian 32-bit
    integers.
    """
    with_workers(documents.sparkSession)
    kind = documents.schema["doc_id"].dataType.simpleString()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        end = np.array([packing.end_token], "<u4").tobytes()
        next_sequence = TaskContext.get().partitionId() << 33
        lot: list[tuple[object, int, int, bytes]] = []  # document id, start, document's tokens, ids
        pieces: list[tuple] = []
        waiting = 0

        def rows(found: list[tuple]) -> pa.RecordBatch:
            names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]
            types = [id_type, *[pa.int64()] * 5, pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(column, t) for column, t in zip(zip(*found), types)], names)

        def close_lot() -> Iterator[tuple]:
            last = next_sequence - 1
            for document, start, length, sequence, offset in assign(np.array([len(x[3]) // 4 for x in lot], np.int64), packing):
                doc_id, before, tokens, ids = lot[document]
                last = max(last, next_sequence + sequence)
                yield doc_id, before + start, length, tokens, next_sequence + sequence, offset, ids[4 * start : 4 * (start + length)]
            lot.clear()
            return last + 1

        for batch in batches:
            id_type = batch.schema.field("doc_id").type
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                doc_id, ids = doc_id.as_py(), encoder.encode(text.as_py()) + end
                tokens, start = len(ids) // 4, 0
                while tokens - start >= packing.window:
                    piece = ids[4 * start : 4 * (start + packing.window)]
                    pieces.append((doc_id, start, packing.window, tokens, next_sequence, 0, piece))
                    start, next_sequence = start + packing.window, next_sequence + 1
                    if len(pieces) >= 1024:
                        yield rows(pieces)
                        pieces = []
                if start < tokens:
                    lot.append((doc_id, start, tokens, ids[4 * start :]))
                    waiting += tokens - start
                if waiting >= packing.lot_tokens:
                    next_sequence = yield from _in_batches(close_lot(), rows)
                    waiting = 0
        if pieces:
            yield rows(pieces)
        if lot:
            yield from _in_batches(close_lot(), rows)

    return documents.select("doc_id", "text").mapInArrow(pack, f"doc_id {kind}, {PIECES}")


def _in_batches(found: Iterator[tuple], rows, size: int = 4096):
    """Yield ``rows`` of up to ``size`` items each; returns what the generator ``found`` returns."""
    held = []
    while True:
        try:
            held.append(next(found))
        except StopIteration as end:
            if held:
                yield rows(held)
            return end.value
        if len(held) == size:
            yield rows(held)
            held = []
