"""Token counts of whole texts from a compiled finite-state tokenizer.

A byte-pair encoding splits text into words and merges each word's bytes into
tokens. Which token ends at a byte depends only on the tokens ending at the
few earlier bytes where a token may still begin, so the encoding is a
deterministic transducer: its states are those recent endings, and each
transition carries the number of tokens by which the count changes. States and
transitions are compiled when first met and then only looked up.

Long texts are cut into chunks. A chunk's map from any state before it to the
state after it is kept as the text up to its first sure word border, the count
between its first and last sure borders, and the text after; such maps compose
associatively, so chunks can be counted apart and joined in any grouping.
"""

from __future__ import annotations

from functools import reduce

import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopstream.llm.common import with_workers

#: How byte-level vocabularies of this family split text into words.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Between these a word always ends, whatever stands before or after: a space between two letters.
SURE_BORDER = regex.compile(r"(?<=\p{L})(?= \p{L})")
CHUNK = 1 << 18
#: Words whose count, and transitions, that a task keeps; a full table starts anew.
KEPT_WORDS, KEPT_MOVES = 150_000, 500_000


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    rest = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(rest)) for b in range(256)]


class Transducer:
    """Counts the tokens a ``tokenizers`` byte-level BPE file gives a text."""

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        self._model = tokenizer.model
        self._symbols = byte_symbols()
        special = sorted((t.content for t in tokenizer.get_added_tokens_decoder().values()), key=len, reverse=True)
        self._special = regex.compile("|".join(map(regex.escape, special))) if special else None
        self._split = regex.compile(SPLIT)
        # Trie of all tokens: children by symbol, and the token ending there.
        self._children: list[dict[str, int]] = [{}]
        self._token: list[str | None] = [None]
        for token in tokenizer.get_vocab(with_added_tokens=False):
            node = 0
            for symbol in token:
                node = self._children[node].setdefault(symbol, len(self._children))
                if node == len(self._token):
                    self._children.append({})
                    self._token.append(None)
            self._token[node] = token
        self._adjacent: dict[tuple[str | None, str], bool] = {}
        self._words: dict[str, int] = {}
        self._forget()

    def _forget(self) -> None:
        start = ((0, None, 0),)
        self._states, self._number = [start], {start: 0}
        self._moves: dict[int, tuple[int, int]] = {}

    def _may_follow(self, before: str | None, token: str) -> bool:
        """Whether the encoding keeps these two tokens side by side."""
        known = self._adjacent.get((before, token))
        if known is None:
            pair = [token] if before is None else [before, token]
            known = [t.value for t in self._model.tokenize("".join(pair))] == pair
            self._adjacent[before, token] = known
        return known

    def _compile(self, state: int, byte: int) -> tuple[int, int]:
        """Work out one transition: the next state and the change of the count.

        A state lists, for every place where a token may have begun, the trie
        node reached since, the token that ended there, and the tokens since.
        """
        symbol = self._symbols[byte]
        moved = [(self._children[node].get(symbol), before, since) for node, before, since in self._states[state]]
        moved = [m for m in moved if m[0] is not None]
        last, change = next(
            (self._token[node], 1 - since)
            for node, before, since in moved
            if self._token[node] is not None and self._may_follow(before, self._token[node])
        )
        following = tuple(
            (node, before, since + change) for node, before, since in moved if self._children[node]
        ) + ((0, last, 0),)
        number = self._number.setdefault(following, len(self._states))
        if number == len(self._states):
            self._states.append(following)
        self._moves[state << 8 | byte] = number, change
        return number, change

    def count_word(self, word: str) -> int:
        if len(self._moves) >= KEPT_MOVES:
            self._forget()
        state = total = 0
        moves = self._moves
        for byte in word.encode():
            move = moves.get(state << 8 | byte) or self._compile(state, byte)
            state = move[0]
            total += move[1]
        return total

    def _count_plain(self, text: str) -> int:
        known, total = self._words, 0
        for word in self._split.findall(text):
            count = known.get(word)
            if count is None:
                if len(known) >= KEPT_WORDS:
                    known.clear()
                count = known[word] = self.count_word(word)
            total += count
        return total

    def chunk_map(self, text: str) -> tuple[str, int | None, str]:
        """Text before the first sure border, tokens up to the last, text after.

        The count is None if the chunk has no sure border."""
        first = SURE_BORDER.search(text)
        if first is None:
            return text, None, ""
        last = first.start()
        at = len(text)
        while at > last:  # search backwards in growing windows
            at = max(last, at - 4096)
            found = [m.start() for m in SURE_BORDER.finditer(text, at)]
            if found:
                last = found[-1]
                break
        return text[: first.start()], self._count_plain(text[first.start() : last]), text[last:]

    def compose(self, one: tuple[str, int | None, str], two: tuple[str, int | None, str]) -> tuple[str, int | None, str]:
        """The map of two neighbouring chunks taken together."""
        if one[1] is None and two[1] is None:
            return self.chunk_map(one[0] + two[0])
        if one[1] is None:
            head = self.chunk_map(one[0] + two[0])
            return (head[0], two[1], two[2]) if head[1] is None else (head[0], head[1] + self._count_plain(head[2]) + two[1], two[2])
        if two[1] is None:
            tail = self.chunk_map(one[2] + two[0])
            return (one[0], one[1], tail[0]) if tail[1] is None else (one[0], one[1] + self._count_plain(tail[0]) + tail[1], tail[2])
        return one[0], one[1] + self._count_plain(one[2] + two[0]) + two[1], two[2]

    def count(self, text: str, chunk: int = CHUNK) -> int:
        """Tokens of a text; a special token's own text counts as one token."""
        parts = self._special.split(text) if self._special and self._special.search(text) else [text]
        total = len(parts) - 1
        for part in parts:
            if len(part) <= chunk:
                total += self._count_plain(part)
            else:
                maps = (self.chunk_map(part[i : i + chunk]) for i in range(0, len(part), chunk))
                head, middle, tail = reduce(self.compose, maps)
                total += self._count_plain(head) + (middle or 0) + self._count_plain(tail)
        return total


_LOADED: dict[str, Transducer] = {}


def token_count(df: DataFrame, text: str, path: str) -> Column:
    """Tokens in column ``text`` under the tokenizer file at ``path``.

    The file is sent to the executors. Null and empty texts have no tokens."""
    spark = with_workers(df.sparkSession)
    spark.sparkContext.addFile(path)
    name = path.rpartition("/")[2]

    @F.arrow_udf(T.LongType())
    def count(texts: pa.Array) -> pa.Array:
        if name not in _LOADED:
            _LOADED[name] = Transducer(SparkFiles.get(name))
        tokens = _LOADED[name]
        return pa.array([tokens.count(t.as_py() or "") for t in texts], pa.int64())

    return count(text)
