"""Packing, spelling variants and hard negatives against plain versions, on small made-up rows."""

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from shopstream.llm.negatives import Mining, OneBitCodes, hard_negatives
from shopstream.llm.packing import Packing, WordEncoder, packed
from shopstream.llm.spelling import Spelling, spelling_variants


@pytest.fixture(scope="module")
def tokenizer():
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return path, tokenizers.Tokenizer.from_file(path)


def test_packing_keeps_every_token_and_pads_nothing(spark, tokenizer):
    path, plain = tokenizer
    chance = random.Random(3)
    texts = [None, "", "   ", "a\tb\n\nc", "<|endoftext|> Straße's 12,5", "word " * 9000, "x" * 5000]
    texts += [" ".join(chance.choices(["red", "Mug!", "über", "10"], k=chance.randint(1, 900))) for _ in range(60)]
    rows = [(i // 2 * 2, t, i) for i, t in enumerate(texts)]  # some ids come twice
    frame = spark.createDataFrame(rows, "doc_id long, text string, sequence_id int").repartition(3)
    window, pieces = 512, packed(frame, path, Packing(window=512, lot_tokens=5000)).collect()

    sequences, ids = defaultdict(list), defaultdict(list)
    for p in pieces:
        sequences[p.sequence_id].append((p.offset, p.length))
        assert len(p.ids) == 4 * p.length > 0
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= window and end & (end - 1) == 0
    wanted = Counter()
    for doc_id, text, _ in rows:
        tokens = [*plain.encode(text or "", add_special_tokens=False).ids, 1]
        wanted.update((doc_id, len(tokens), i, t) for i, t in enumerate(tokens))
    for p in pieces:
        ids[p.doc_id] += [(p.doc_id, p.doc_tokens, p.start + i, t) for i, t in enumerate(np.frombuffer(p.ids, "<u4").tolist())]
    assert Counter(x for found in ids.values() for x in found) == wanted
    assert packed(frame.limit(0), path).count() == 0


def test_words_share_the_ids_of_their_letters(tokenizer):
    path, plain = tokenizer
    encoder = WordEncoder(path)
    encoder.encode("reading (reading")
    known = len(encoder._runs)
    assert encoder.encode("Reading READING( (reading") and len(encoder._runs) == known
    # Made-up words in which letters, marks and punctuation meet.
    for text in ["Don't 'tis x''s", "CAFÉ, cafe\u0301. e\u0301", "a×b ªº İI ÿ! Straße--", "<|endoftext|>(a) |>b", "a\u00a0b\x0bc 12,5a", "µm \u2014ab\u2014, _x_ \x00y"]:
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids


def one_error_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


@pytest.mark.parametrize("index_words", [1 << 14, 4])
def test_spelling_variants_equal_comparing_all_pairs(spark, index_words):
    chance = random.Random(5)
    words = {"".join(chance.choices("abé", k=chance.randint(5, 8))): chance.choice([1, 5, 6, 30, 200]) for _ in range(250)}
    words |= {"aaaaaa": 700, "aaaaaaa": 20, "z" * 300: 5, "z" * 299: 25}
    texts = [" ".join([word.upper() if word.isascii() else word] * n) for word, n in words.items()]
    frame = spark.createDataFrame([(t, 1) for t in [*texts, None, "", "12 -"]], "text string, n int")
    found = {r.word: r for r in spelling_variants(frame, Spelling(index_words=index_words)).collect()}

    frequent = {w: n for w, n in words.items() if len(w) >= 6 and n >= 5}
    assert found.keys() == frequent.keys()
    form = {}
    for word, n in frequent.items():
        near = [v for v in frequent if one_error_apart(word, v)]
        best = min(near, key=lambda v: (-frequent[v], v), default=None)
        form[word] = best if best and frequent[best] >= 5 * n else None
        row = found[word]
        assert (row.n, row.n_near, row.form, row.form_n) == (n, len(near), form[word], frequent.get(form[word]))
    for word in frequent:
        root = word
        while form[root]:
            root = form[root]
        assert found[word].root == root
    assert spelling_variants(frame.limit(0)).count() == 0


def test_code_intervals_hold_the_score_and_are_narrow():
    vectors = np.random.default_rng(2).integers(-90, 90, (500, 70))
    vectors[3] = 0
    low, high = OneBitCodes(vectors, Mining()).intervals(vectors[:40])
    score = vectors[:40] @ vectors.T
    assert (low <= score).all() and (score <= high).all()
    assert np.median(high - low) < 0.2 * np.median(np.diag(score))


def test_hard_negatives_equal_scoring_all_rows(spark):
    random_rows = np.random.default_rng(4).normal(size=(400, 12)) / 3
    random_rows[100:240] = random_rows[7]  # many copies of one vector
    rows = [(i, [float(x) for x in v], int(i * 7 % 3)) for i, v in enumerate(random_rows)]
    odd = [(900, None, 1), (901, [1.0] * 12, None), (902, [float("nan")] * 12, 1), (903, [None] * 12, 1), (904, [1.0], 1), (None, [1.0] * 12, 1)]
    frame = spark.createDataFrame([(*r, 0) for r in [*rows, *odd, rows[5]]], "vec_id long, embedding array<double>, label int, rank int")
    asked = frame.where("vec_id % 20 = 0 or vec_id is null")
    found = sorted(map(tuple, hard_negatives(frame, asked).collect()))

    whole = np.floor(256 * random_rows).astype(int)
    label, wanted = np.array([r[2] for r in rows]), []
    for a in range(0, 400, 20):
        score = whole @ whole[a]
        order = [i for i in np.lexsort((np.arange(400), -score)) if i != a]
        for p in [i for i in order if label[i] == label[a]][:5]:
            fits = [i for i in order if label[i] != label[a] and 80 * score[p] <= 100 * score[i] <= 100 * score[p]]
            wanted += [(a, p, rank, i, score[p], score[i]) for rank, i in enumerate(fits[:5], 1)]
    assert found == sorted(wanted) and found
    assert hard_negatives(frame.limit(0), asked.limit(0)).count() == 0
