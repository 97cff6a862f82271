"""Text to vocabulary pieces and back, by the unigram model.

Spaces become the marker U+2581 and a text starts with one. Of all ways to cut
it into pieces, the one with the highest sum of log scores is taken (Viterbi).
The pieces stand in a double-array trie, walked for all words of a batch at
once. A character without a piece is written as its UTF-8 bytes. Decoding joins
the pieces, turns byte runs back into characters and markers into spaces.

Null and empty texts have no pieces. Decoding gives back any text except that
a marker in the text itself comes back as a space.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopstream.llm.common import with_workers

MARK = "▁"
#: Words whose pieces a task keeps; a full table starts anew.
KEPT_WORDS = 300_000
#: Words beyond this many bytes are cut one by one, shorter ones together.
LONG_WORD = 64
#: So many short words are cut together; the arrays for one take up to about 2 KB.
WORDS_TOGETHER = 8192
#: How far an unknown character scores below the worst piece.
UNKNOWN_PENALTY = 10.0


@dataclass(frozen=True)
class PieceTrie:
    """Double-array trie: from node ``s``, byte ``b`` leads to ``base[s] + b`` if
    ``check`` there is ``s``; ``piece`` is the id that ends at a node, or -1."""

    base: np.ndarray
    check: np.ndarray
    piece: np.ndarray
    score: np.ndarray
    byte_ids: np.ndarray
    unknown: float
    #: What each id decodes to, end to end, and where each begins.
    written: np.ndarray
    begins: np.ndarray


def build_trie(pieces: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    children: list[dict[int, int]] = [{}]
    ends = [-1]
    for text, number in pieces.items():
        node = 0
        for byte in text:
            if byte not in children[node]:
                children[node][byte] = len(children)
                children.append({})
                ends.append(-1)
            node = children[node][byte]
        ends[node] = number
    size = 8 * len(children) + 1024
    base, check, piece = np.zeros(size, np.int32), np.full(size, -1, np.int32), np.full(size, -1, np.int32)
    taken = bytearray(size)
    taken[0] = 1
    # Where to look next for room, by number of children; places passed over stay free for smaller nodes.
    free, waiting = [1] * 257, [(0, 0)]
    while waiting:
        node, slot = waiting.pop()
        piece[slot] = ends[node]
        if not children[node]:
            continue
        first, width = min(children[node]), len(children[node])
        at = max(free[width], first + 1)
        while any(taken[at - first + b] for b in children[node]):
            at += 1
        free[width] = at
        base[slot] = at - first
        for byte, child in children[node].items():
            taken[at - first + byte] = 1
            check[at - first + byte] = slot
            waiting.append((child, at - first + byte))
    used = len(taken) - next(i for i, t in enumerate(reversed(taken)) if t)
    return base[:used], check[:used], piece[:used]


def load_pieces(path: str) -> PieceTrie:
    """Read the vocabulary of a SentencePiece model file.

    A unigram model's own log scores are used. A merge model only ranks its
    pieces; there a piece's score is the log of its share under Zipf's law.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    count = model.get_piece_size()
    plain = [i for i in range(count) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
    score = np.array([model.get_score(i) for i in range(count)])
    if np.all(score[plain] == np.round(score[plain])):
        order = np.argsort(-score[plain], kind="stable")
        rank = np.empty(len(plain))
        rank[order] = np.arange(1, len(plain) + 1)
        score[plain] = -np.log(rank + 1) - np.log(np.log(len(plain) + 1))
    bytes_ = {int(model.id_to_piece(i)[1:-1], 16): i for i in range(count) if model.is_byte(i)}
    base, check, piece = build_trie({model.id_to_piece(i).encode(): i for i in plain})
    written = [b""] * count
    for byte, i in bytes_.items():
        written[i] = bytes([byte])
    for i in plain:
        written[i] = model.id_to_piece(i).replace(MARK, " ").encode()
    byte_ids = np.array([bytes_.get(b, model.unk_id()) for b in range(256)])
    begins = np.cumsum([0, *map(len, written)])
    return PieceTrie(
        base, check, piece, score, byte_ids, float(score[plain].min()) - UNKNOWN_PENALTY, np.frombuffer(b"".join(written), np.uint8), begins
    )


def _cut_one(word: bytes, trie: PieceTrie) -> np.ndarray:
    """Viterbi over one word of any length."""
    count = len(word)
    best, back, how = [-np.inf] * (count + 1), [0] * (count + 1), [-1] * (count + 1)
    best[0] = 0.0
    base, check, piece, score = trie.base, trie.check, trie.piece, trie.score
    for start in range(count):
        here = best[start]
        if here == -np.inf:
            continue
        width = 1 + (word[start] >= 0xC0) + (word[start] >= 0xE0) + (word[start] >= 0xF0)
        node, known = 0, False
        for end in range(start, count):
            step = base[node] + word[end]
            if step >= len(check) or check[step] != node:
                break
            node = step
            if piece[node] >= 0:
                known |= end + 1 - start == width
                if here + score[piece[node]] > best[end + 1]:
                    best[end + 1], back[end + 1], how[end + 1] = here + score[piece[node]], start, piece[node]
        if not known and here + trie.unknown > best[start + width]:
            best[start + width], back[start + width], how[start + width] = here + trie.unknown, start, -1
    out: list[np.ndarray] = []
    end = count
    while end:
        start = back[end]
        out.append(trie.byte_ids[list(word[start:end])] if how[end] < 0 else np.array([how[end]]))
        end = start
    return np.concatenate(out[::-1]) if out else np.empty(0, np.int64)


def _cut_many(words: list[bytes], trie: PieceTrie) -> list[bytes]:
    """Viterbi over short words together: step n extends every word's n-th byte."""
    data = np.frombuffer(b"".join(words), np.uint8)
    length = np.array([len(w) for w in words])
    first = np.cumsum(length) - length
    place = np.arange(len(data)) - np.repeat(first, length)
    limit = np.repeat(first + length, length)
    width = 1 + (data >= 0xC0).astype(int) + (data >= 0xE0) + (data >= 0xF0)
    start = np.flatnonzero((data & 0xC0) != 0x80)
    node, opened = np.zeros(len(start), np.int64), start
    known = np.zeros(len(data), bool)
    edges = []
    for depth in range(LONG_WORD):
        inside = start + depth < limit[start]
        start, node = start[inside], node[inside]
        step = trie.base[node] + data[start + depth]
        going = (step < len(trie.check)) & (trie.check[np.minimum(step, len(trie.check) - 1)] == node)
        start, node = start[going], step[going]
        if not len(start):
            break
        done = trie.piece[node] >= 0
        ends = start[done]
        edges.append((ends, np.full(len(ends), depth + 1), trie.piece[node[done]]))
        known[ends[width[ends] == depth + 1]] = True
    missing = opened[~known[opened]]
    edges.append((missing, width[missing], np.full(len(missing), -1)))
    start, span, number = (np.concatenate(part) for part in zip(*edges))
    gain = np.where(number < 0, trie.unknown, trie.score[number])
    group = (place[start] * (LONG_WORD + 1) + span).astype(np.uint16)  # 16 bits sort in linear time
    order = np.argsort(group, kind="stable")
    start, span, number, gain, group = start[order], span[order], number[order], gain[order], group[order]
    # Ends of a word are numbered like its bytes, one further: slot 0 of each word is its begin.
    slot = start + np.repeat(np.arange(len(words)), length)[start]
    best = np.full(len(data) + len(words), -np.inf)
    best[first + np.arange(len(words))] = 0
    back, how = np.zeros(len(best), np.int64), np.full(len(best), -1)
    borders = [0, *(np.flatnonzero(group[1:] != group[:-1]) + 1).tolist(), len(group)]
    for part in map(slice, borders[:-1], borders[1:]):  # one edge per word: no two share an end
        total = best[slot[part]] + gain[part]
        target = slot[part] + span[part]
        better = total > best[target]
        best[target[better]] = total[better]
        back[target[better]] = span[part][better]
        how[target[better]] = number[part][better]
    word = np.arange(len(words))
    begin = first + word
    at = begin + length
    found = []
    while len(word):
        byte = at - word - back[at]
        found.append((word, byte, back[at], how[at]))
        at = at - back[at]
        more = at > begin
        word, begin, at = word[more], begin[more], at[more]
    word, byte, span, number = (np.concatenate(part) for part in zip(*found))
    order = np.argsort(byte, kind="stable")
    word, byte, span, number = word[order], byte[order], span[order], number[order]
    repeat = np.where(number < 0, span, 1)
    source = np.repeat(byte, repeat) + np.arange(repeat.sum()) - np.repeat(np.cumsum(repeat) - repeat, repeat)
    ids = np.where(np.repeat(number, repeat) < 0, trie.byte_ids[data[source]], np.repeat(number, repeat)).astype(np.int32)
    cuts = np.cumsum(np.bincount(np.repeat(word, repeat), minlength=len(words)))
    raw = ids.tobytes()
    return [raw[4 * a : 4 * b] for a, b in zip([0, *cuts[:-1].tolist()], cuts.tolist())]


#: Words with the spaces before them. Pieces hold markers only at their begin, so none spans two words.
_WORD = re.compile(MARK + "*[^" + MARK + "]+|" + MARK + "+")


def encode(texts: list[str], trie: PieceTrie, kept: dict[str, bytes]) -> list[bytes]:
    """Piece ids of each text as 32-bit numbers; ``kept`` remembers words."""
    split = [_WORD.findall(MARK + t.replace(" ", MARK)) if t else [] for t in texts]
    fresh = list(dict.fromkeys(w for words in split for w in words if w not in kept))
    if len(kept) + len(fresh) > KEPT_WORDS:
        kept.clear()
        fresh = list(dict.fromkeys(w for words in split for w in words))
    for begin in range(0, len(fresh), WORDS_TOGETHER):
        some = fresh[begin : begin + WORDS_TOGETHER]
        raw = [w.encode() for w in some]
        short = [i for i, w in enumerate(raw) if len(w) <= LONG_WORD]
        if short:
            kept.update(zip((some[i] for i in short), _cut_many([raw[i] for i in short], trie)))
        for i, w in enumerate(raw):
            if len(w) > LONG_WORD:
                kept[some[i]] = _cut_one(w, trie).astype(np.int32).tobytes()
    return [b"".join([kept[w] for w in words]) for words in split]


def decode(ids: np.ndarray, trie: PieceTrie) -> bytes:
    """UTF-8 text of a sequence of piece ids."""
    begin = trie.begins[ids]
    size = trie.begins[ids + 1] - begin
    source = np.arange(size.sum()) + np.repeat(begin - np.cumsum(size) + size, size)
    return trie.written[source].tobytes()[1:]


def _batches(texts: pa.Array, limit: int = 1 << 20):
    part, size = [], 0
    for scalar in texts:
        part.append(scalar.as_py() or "")
        size += len(part[-1])
        if size > limit:
            yield part
            part, size = [], 0
    yield part


def encoded(documents: DataFrame, path: str, text: str = "text") -> Column:
    """Struct ``ids, restored`` of a text column under the model file at ``path``:
    its piece ids, and whether decoding them gives the text back."""
    spark = with_workers(documents.sparkSession)
    trie = spark.sparkContext.broadcast(load_pieces(path))  # one vocabulary
    result = T.StructType([T.StructField("ids", T.ArrayType(T.IntegerType())), T.StructField("restored", T.BooleanType())])

    @F.arrow_udf(result)
    def encode_column(texts: pa.Array) -> pa.Array:
        kept = _KEPT.setdefault(path, {})
        done = []
        for batch in _batches(texts):
            parts = encode(batch, trie.value, kept)
            restored = [decode(np.frombuffer(p, np.int32), trie.value) == t.encode() for p, t in zip(parts, batch)]
            offsets = np.cumsum([0, *(len(p) // 4 for p in parts)]).astype(np.int32)
            ids = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(parts), np.int32)))
            done.append(pa.StructArray.from_arrays([ids, pa.array(restored, pa.bool_())], ["ids", "restored"]))
        return pa.concat_arrays(done)

    return encode_column(text)


def decoded(documents: DataFrame, path: str, ids: str = "piece_ids") -> Column:
    """Text of a column of piece ids; null for null."""
    spark = with_workers(documents.sparkSession)
    trie = spark.sparkContext.broadcast(load_pieces(path))

    @F.arrow_udf(T.StringType())
    def decode_column(columns: pa.Array) -> pa.Array:
        texts = (decode(np.array(c.as_py(), np.int64), trie.value).decode("utf-8", "replace") if c.is_valid else None for c in columns)
        return pa.array(list(texts), pa.string())

    return decode_column(ids)


_KEPT: dict[str, dict[str, bytes]] = {}
