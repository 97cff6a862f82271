"""Corpus operations on documents, against brute force on small made-up rows."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopstream.llm import passages, phrases, simhash

SCHEMA = "doc_id long, text string, lang string, source string, word string, position int, text_key long, key long"


def documents(spark, texts):
    """Rows with further columns whose names the operations use themselves."""
    return spark.createDataFrame([(i, t, None, "s", "x", 1, 2, 3) for i, t in texts], SCHEMA)


def odd_texts():
    rng = random.Random(4)
    vocabulary = ["the", "of", "Étude", "rare", "x1", "中文", "end", "and", "B"]
    base = [" ".join(rng.choice(vocabulary) for _ in range(rng.randint(0, 60))) for _ in range(40)]
    texts = [*base, *base[:10], *(t + " tail" for t in base[:15]), "x" + base[3] * 2, "", None, "  ", "a" * 300, "a" * 120, "the " * 900]
    rows = list(enumerate(texts))
    return [*rows, rows[2], rows[-5], (None, base[1]), (None, None)]


def brute_contamination(rows, items):
    low = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")

    def split(text):
        return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (text or "").translate(low))

    windows = defaultdict(set)
    for item, text in items:
        words = split(text)
        size = min(13, len(words))
        for k in range(len(words) - size + 1 if words else 0):
            windows[tuple(words[k : k + size])].add(item)
    out = Counter()
    for doc, text in rows:
        words, hit, found = split(text), set(), set()
        for window, ids in windows.items():
            for s in range(len(words) - len(window) + 1):
                if tuple(words[s : s + len(window)]) == window:
                    found |= ids
                    hit.update(range(s, s + len(window)))
        digest = hashlib.sha256(",".join(sorted(map(str, found))).encode()).hexdigest()
        out[doc, len(words), len(hit), len(found), digest, bool(hit) and 20 * len(hit) >= len(words)] += 1
    return out


def test_contamination_equals_brute_force(spark):
    rows = odd_texts()
    items = [(1, rows[0][1]), (2, rows[1][1]), (10, "rare X1"), (3, None), (4, "!?"), (5, rows[5][1] + " the the"), (5, "of the of"), (2, rows[1][1])]
    got = phrases.contamination(documents(spark, rows), spark.createDataFrame(items, "item_id long, text string")).drop("text_key")
    assert Counter(map(tuple, got.collect())) == brute_contamination(rows, items)


def test_proximity_finds_a_reworded_passage(spark):
    item = "alpha the of and gamma the of and end"
    texts = [(1, "so alpha the quite of and gamma it was"), (2, "alpha " + "the " * 30 + "gamma"), (3, "nothing")]
    items = phrases.benchmark_words(spark.createDataFrame([(7, item)], "item_id long, text string"))
    index = phrases.build_index(documents(spark, texts), items)
    assert {r.doc_id for r in phrases.proximity_matches(items, index).collect()} == {1}


def test_reworded_items_are_counted_beside_exact_ones(spark):
    item = "alpha the of beta the of"
    reworded = (1, "alpha the quite of beta")
    texts = [reworded, reworded, (2, f"so {item}"), (3, "the of " * 20), (4, None), (None, "beta x alpha")]
    rows = documents(spark, texts)
    items = spark.createDataFrame([(7, item), (8, "other words"), (None, "beta alpha the of the of")], "item_id long, text string")
    got = phrases.contamination(rows, items, near=True)
    assert sorted((r.doc_id or 0, r.n_items, r.n_near, r.contaminated) for r in got.collect()) == [
        (0, 0, 1, False), (1, 0, 1, False), (1, 0, 1, False), (2, 1, 0, True), (3, 0, 0, False), (4, 0, 0, False)
    ]
    assert got.drop("n_near").exceptAll(phrases.contamination(rows, items)).isEmpty()


def test_near_duplicates_equal_brute_force(spark):
    rows = odd_texts()
    got = simhash.near_duplicates(documents(spark, rows)).collect()
    prints = [simhash.fingerprint_bytes((t or "").encode(), 3) for _, t in rows]
    group = list(range(len(rows)))
    for _ in rows:
        for i in range(len(rows)):
            for j in range(i):
                if ((prints[i] ^ prints[j]) & (1 << 64) - 1).bit_count() <= 3:
                    group[i] = group[j] = min(group[i], group[j])
    least = {g: min((d for (d, _), h in zip(rows, group) if h == g and d is not None), default=None) for g in group}
    want = Counter((d, p, least[g]) for (d, _), p, g in zip(rows, prints, group))
    assert Counter((r.doc_id, r["print"], r.component_id) for r in got) == want
    kept = simhash.keep_one_of_each(documents(spark, rows))
    assert kept.columns == documents(spark, rows).columns
    assert Counter(r.doc_id for r in kept.collect()) == Counter(set(least.values()))


@pytest.mark.parametrize("block", [20, 4096])
def test_links_join_crowded_cells(spark, block):
    """Many fingerprints close to few bases, with cells split into blocks or not."""
    rng = random.Random(1)
    prints = {rng.getrandbits(62) for _ in range(20)}
    for base in list(prints)[:2]:
        prints |= {base ^ sum({1 << rng.randrange(16) for _ in range(4)}) for _ in range(150)}
    found = simhash.connected_components(simhash.links(spark.createDataFrame([(p,) for p in prints], "print long"), 3, block))
    root = {r.node: r.root for r in found.collect()}
    want = {p: p for p in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            near = min(want[b] for b in prints if (a ^ b).bit_count() <= 3)
            if near < want[a]:
                want[a], changed = near, True
    assert {p: root.get(p, p) for p in prints} == want


@pytest.mark.parametrize("frequent", [passages.FREQUENT, 2, 40])
def test_passages_equal_brute_force(spark, monkeypatch, frequent):
    monkeypatch.setattr(passages, "FREQUENT", frequent)
    monkeypatch.setattr(passages, "TEXT_GROUP", 4 << 10)
    rows = odd_texts()
    size, first, want = passages.LENGTH, {}, Counter()
    for doc, text in rows:
        data = (text or "").encode()
        for s in range(len(data) - size + 1):
            first[data[s : s + size]] = min(first.get(data[s : s + size], 1 << 63), (1 << 63) - 1 if doc is None else doc)
    for doc, text in rows:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for s in range(len(data) - size + 1):
            if first[data[s : s + size]] < ((1 << 63) - 1 if doc is None else doc):
                gone[s : s + size] = b"\1" * size
        spans = len(re.findall(b"\1+", bytes(gone)))
        want[doc, len(data), sum(gone), spans, bytes(b for b, g in zip(data, gone) if not g)] += 1
    got = passages.remove_repeated_passages(documents(spark, rows)).collect()
    assert Counter((*r[:4], bytes(r.kept)) for r in got) == want


def test_empty_tables_give_empty_results(spark):
    none, items = documents(spark, []), spark.createDataFrame([], "item_id long, text string")
    assert phrases.contamination(none, items).isEmpty()
    assert simhash.keep_one_of_each(none).isEmpty()
    assert passages.remove_repeated_passages(none).isEmpty()
    assert phrases.contamination(documents(spark, [(1, "a b")]), items).first().n_words == 2


def test_equal_strings_meet_as_one():
    data = np.frombuffer(b"a" * 4000, np.uint8)
    text, at, _, first, last = passages.anchors(data, np.array([0, 2000, 4000]))
    owner = np.array([5, 3])[text]
    _, columns, starts, links = passages.deal_out(data, at, first, last, owner, owner, np.array([0, 2000])[text])
    size = 2000 - passages.LENGTH + 1
    assert list(columns["owner"]) == [3] and len(links) == size - 1
    assert np.count_nonzero(starts[owner == 5]) == size and not starts[owner == 3].any()
