"""Document quality from a conditional random field over lines.

A linear-chain CRF labels every line good or bad. A line's evidence is a few
ratios of its own text and of the lines before and after it; the chain adds
how strongly neighbouring lines agree. Forward-backward gives each line's
probability of being good, and the mean weighted by line length, calibrated on
labelled documents, is the document's score.

Null and empty texts count as one empty line and get the score the model gives
such a line. Repeated rows get equal scores.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopstream.llm.common import utf8_pieces, with_workers

#: Ratios per line: upper case, marks such as # or *, exclamation, bars, digits,
#: words that repeat the word before, long words, and line length.
RATIOS = 8
#: Chains are cut into windows of this many lines while learning, never while scoring.
WINDOW = 32

_OTHER, _UPPER, _MARK, _EXCLAIM, _BAR, _DIGIT, _SPACE = range(7)
_KIND = np.zeros(256, np.uint8)
for _chars, _kind in (
    (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", _UPPER),
    (b"#$%&*<>{}[]\\^~=_@", _MARK),
    (b"!", _EXCLAIM),
    (b"|", _BAR),
    (b"0123456789", _DIGIT),
    (b" \t\r\v\f\n", _SPACE),
):
    _KIND[list(_chars)] = _kind
_random = np.random.default_rng(5)
_BYTE_WEIGHT, _PLACE_WEIGHT = _random.random(256) + 0.5, _random.random(64) + 0.5


def line_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return every line's ratios, every line's length, and the first line of each text."""
    breaks = np.flatnonzero(data == 10)
    owner = np.searchsorted(offsets, breaks, "right") - 1
    texts = len(offsets) - 1
    doc = np.concatenate([np.arange(texts), owner])
    start = np.concatenate([offsets[:-1], breaks + 1])
    order = np.lexsort((start, doc))
    doc, start = doc[order], start[order]
    end = np.append(start[1:], 0)
    last = np.append(doc[1:] != doc[:-1], True)
    end[last] = offsets[1:][doc[last]]  # the line break counts as the last byte of its line
    length = end - start
    lines = len(start)
    line = np.repeat(np.arange(lines), length)
    kind = _KIND[data]
    counts = np.bincount(line * 8 + kind, minlength=lines * 8).reshape(lines, 8)

    solid = kind != _SPACE
    opens = solid.copy()
    opens[1:] &= ~solid[:-1] | (line[1:] != line[:-1])
    first = np.flatnonzero(opens)
    word = np.cumsum(opens)[solid] - 1
    at = np.flatnonzero(solid)
    place = at - first[word] if len(first) else at
    code = np.bincount(word, _BYTE_WEIGHT[data[at]] * _PLACE_WEIGHT[place & 63], minlength=len(first))
    word_line = line[first]
    again = np.zeros(len(first))
    again[1:] = (code[1:] == code[:-1]) & (word_line[1:] == word_line[:-1])
    words = np.maximum(np.bincount(word_line, minlength=lines), 1)
    repeats = np.bincount(word_line, again, minlength=lines)

    size = np.maximum(length, 1)
    ratios = np.empty((lines, RATIOS), np.float32)
    for i, k in enumerate((_UPPER, _MARK, _EXCLAIM, _BAR, _DIGIT)):
        ratios[:, i] = np.minimum(counts[:, k] / size * 5, 1)
    ratios[:, 5] = repeats / words
    ratios[:, 6] = np.minimum((length - counts[:, _SPACE]) / words / 20, 1)
    ratios[:, 7] = np.log1p(length) / 10
    return ratios, length, np.searchsorted(doc, np.arange(texts))


def with_neighbours(ratios: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Add a constant and the ratios of the line before and after within the text."""
    lines = len(ratios)
    before, after = np.zeros_like(ratios), np.zeros_like(ratios)
    before[1:], after[:-1] = ratios[:-1], ratios[1:]
    before[first] = 0
    after[np.append(first[1:], lines) - 1] = 0
    return np.hstack([np.ones((lines, 1), np.float32), ratios, before, after])


@dataclass(frozen=True)
class LineCrf:
    """Weights of the evidence for "good", how much staying bad or good is
    favoured over switching, and the calibration of the document score."""

    weights: np.ndarray
    stay_bad: float
    stay_good: float
    slope: float = 1.0
    shift: float = 0.0


def _carry(odds: np.ndarray, crf: LineCrf) -> np.ndarray:
    return np.logaddexp(odds + crf.stay_good, 0) - np.logaddexp(odds, crf.stay_bad)


def messages(evidence: np.ndarray, first: np.ndarray, crf: LineCrf) -> tuple[np.ndarray, np.ndarray]:
    """Forward and backward log odds of every line, all chains advancing together."""
    count = np.append(first[1:], len(evidence)) - first
    longest = np.argsort(-count, kind="stable")
    head, count = first[longest], count[longest]
    alive = np.searchsorted(-count, -np.arange(1, count[0] + 1), "right") if len(count) else []
    forward, backward = evidence.astype(np.float64), np.zeros(len(evidence))
    tail = head + count - 1
    for step, n in enumerate(alive[1:], 1):
        i = head[:n] + step
        forward[i] += _carry(forward[i - 1], crf)
        j = tail[:n] - step
        backward[j] = _carry(evidence[j + 1] + backward[j + 1], crf)
    return forward, backward


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def good_share(ratios: np.ndarray, length: np.ndarray, first: np.ndarray, crf: LineCrf) -> np.ndarray:
    """Share of each text, by length, that lies in good lines."""
    forward, backward = messages(with_neighbours(ratios, first) @ crf.weights, first, crf)
    weight = length + 1.0
    return np.add.reduceat(_sigmoid(forward + backward) * weight, first) / np.add.reduceat(weight, first)


def _log_odds(share: np.ndarray) -> np.ndarray:
    share = np.clip(share, 1e-3, 1 - 1e-3)
    return np.log(share / (1 - share))


def _learn(x: np.ndarray, first: np.ndarray, label: np.ndarray, steps: int = 250) -> LineCrf:
    """Maximise the conditional likelihood of the line labels (Adam, L2 penalty)."""
    count = np.append(first[1:], len(x)) - first
    y = np.repeat(label, count).astype(np.float64)
    inner = np.ones(len(x), bool)
    inner[first] = False
    later = np.flatnonzero(inner)
    params = np.zeros(x.shape[1] + 2)
    mean, spread = np.zeros_like(params), np.zeros_like(params)
    for step in range(1, steps + 1):
        crf = LineCrf(params[:-2], params[-2], params[-1])
        evidence = x @ crf.weights
        forward, backward = messages(evidence, first, crf)
        ahead, behind = evidence[later] + backward[later], forward[later - 1]
        both = np.stack([np.full(len(later), crf.stay_bad), behind, ahead, behind + ahead + crf.stay_good])
        both = np.exp(both - both.max(axis=0))
        both /= both.sum(axis=0)
        gradient = np.concatenate([
            x.T @ (y - _sigmoid(forward + backward)),
            [np.sum((1 - y[later]) - both[0]), np.sum(y[later] - both[3])],
        ]) / len(x) - 1e-4 * params
        mean = 0.9 * mean + 0.1 * gradient
        spread = 0.99 * spread + 0.01 * gradient**2
        params = params + 0.15 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-9)
        params[-2:] = np.clip(params[-2:], 0, 3)
    return LineCrf(params[:-2], params[-2], params[-1])


def _calibrate(share: np.ndarray, label: np.ndarray) -> tuple[float, float]:
    """Logistic regression of the label on the log odds of the good share (Newton steps)."""
    x = np.stack([_log_odds(share), np.ones(len(share))], axis=1)
    w = np.array([1.0, 0.0])
    for _ in range(30):
        p = _sigmoid(x @ w)
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * len(x) / 1000 * np.eye(2) + 1e-6 * np.eye(2)
        w = w + np.clip(np.linalg.solve(hessian, x.T @ (label - p) - 1e-3 * w), -1, 1)
    return float(w[0]), float(w[1])


@F.arrow_udf(T.BinaryType())
def _packed_ratios(texts: pa.Array) -> pa.Array:
    out = []
    for data, offsets in utf8_pieces(texts):
        ratios, length, first = line_features(data, offsets)
        rows = np.hstack([ratios, length[:, None].astype(np.float32)])
        out += [rows[begin:end].tobytes() for begin, end in zip(first, np.append(first[1:], len(rows)))]
    return pa.array(out, pa.binary())


def fit_line_crf(documents: DataFrame, labels: DataFrame, max_documents: int = 6000) -> LineCrf:
    """Learn from labelled documents (``labels``: doc_id, quality 0 or 1).

    At most ``max_documents`` labelled rows take part, chosen by a hash of
    their id, with their whole texts; rows without id or label take none. Every line starts from its
    document's label. With labels of one kind only, or none, every document
    scores as that kind (good if there is none).
    """
    with_workers(documents.sparkSession)
    chosen = (
        labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull())
        .select(F.col("doc_id").alias("labelled_id"), F.col("quality").alias("good"))
        .orderBy(F.xxhash64("labelled_id"), "labelled_id", "good")
        .limit(max_documents)
    )
    rows = (
        documents.select("doc_id", "text")
        .join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled_id"))  # at most max_documents rows
        .select("doc_id", "good", _packed_ratios("text").alias("ratios"))
        .toArrow()
        .sort_by([("doc_id", "ascending"), ("good", "ascending")])
    )
    label = rows["good"].to_numpy().astype(np.float64)
    if not len(label) or label.min() == label.max():
        kind = 1.0 if not len(label) else float(label[0])
        return LineCrf(np.zeros(1 + 3 * RATIOS), 0.0, 0.0, 0.0, 4.0 if kind else -4.0)
    parts = [np.frombuffer(b, np.float32).reshape(-1, RATIOS + 1) for b in rows["ratios"].to_pylist()]
    count = np.array([len(p) for p in parts])
    stacked = np.concatenate(parts)
    ratios, length = stacked[:, :-1], stacked[:, -1]
    first = np.cumsum(count) - count
    cuts = np.concatenate([np.arange(a, a + n, WINDOW) for a, n in zip(first, count)])
    owner = np.repeat(np.arange(len(count)), -(-count // WINDOW))
    crf = _learn(with_neighbours(ratios, first), cuts, label[owner])
    slope, shift = _calibrate(good_share(ratios, length, first, crf), label)
    return LineCrf(crf.weights, crf.stay_bad, crf.stay_good, slope, shift)


def quality_score(crf: LineCrf, text: Column | str) -> Column:
    """Score between 0 and 1 of each text; higher means more likely good."""

    @F.arrow_udf(T.DoubleType())
    def score(texts: pa.Array) -> pa.Array:
        parts = [
            _sigmoid(crf.slope * _log_odds(good_share(*line_features(data, offsets), crf)) + crf.shift)
            for data, offsets in utf8_pieces(texts)
        ]
        return pa.array(np.concatenate(parts) if parts else [], pa.float64())

    return score(text)


def line_marginals(text: str, crf: LineCrf) -> list[tuple[str, float]]:
    """Every line of one text with its probability of being good."""
    data = np.frombuffer(text.encode(), np.uint8)
    ratios, _, first = line_features(data, np.array([0, len(data)]))
    forward, backward = messages(with_neighbours(ratios, first) @ crf.weights, first, crf)
    return list(zip(text.split("\n"), _sigmoid(forward + backward).tolist()))
