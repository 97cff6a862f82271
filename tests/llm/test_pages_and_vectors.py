"""Archives, URL rules and nearest vectors on small made-up rows."""

import hashlib
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopstream.llm import archives, neighbours, url_rules
from shopstream.session import new_run_dir


def test_archives_give_pages_back(spark):
    long = "<p>é</p>" * 30
    rows = [(5, "http://a/5", long), (2, "http://a/2", long), (9, None, long), (1, "u", "short"), (3, "u", "short"), (4, "x y", None), (None, "n", long), (6, "big", "z" * 300_000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    folder = new_run_dir(spark, "archives")
    manifest = archives.write_archives(pages, folder, max_bytes=200)
    assert manifest.agg(F.sum("records")).first()[0] == len(rows)
    back = archives.read_archives(spark, folder)
    assert back.where(~archives.verified(back)).isEmpty()
    got = {r.page_id: r for r in back.collect()}
    for page, _, html in rows:
        data = (html or "").encode()
        assert (got[page].payload_bytes, got[page].payload_digest) == (len(data), hashlib.sha256(data).hexdigest())
        copy = html == long and page != 2
        assert (got[page].record_type, got[page].refers_to) == (("revisit", 2) if copy else ("response", None))
    again = new_run_dir(spark, "archives")
    assert archives.write_archives(pages, again, max_bytes=200).exceptAll(manifest).isEmpty()


def test_the_same_pages_give_the_same_archives(spark, tmp_path):
    rows = [(i * i % 7919 if i % 9 else None, f"http://a/{i}", "x" * (i % 300)) for i in range(3000)]
    written = []
    for parts in (3, 11):
        folder = tmp_path / str(parts)
        pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(parts)
        manifest = archives.write_archives(pages, str(folder), max_bytes=20_000)
        sizes = Counter()
        for r in manifest.collect():
            sizes[r.shard.rsplit("-", 1)[0]] += r.records
        assert len(sizes) == 8 and max(sizes.values()) < 3000 / 8 * 2
        written.append({f.name: f.read_bytes() for f in folder.glob("*.warc.gz")})
    assert written[0] == written[1]


def test_archives_of_no_pages(spark):
    folder = new_run_dir(spark, "archives")
    archives.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), folder)
    assert archives.read_archives(spark, folder).isEmpty()


def test_urls_follow_the_longest_rule_then_mined_ones(spark):
    rows = [
        ("http://EXAMPLE.com/en/1?x=/de/", "example.com", "/en/1", "example.com/en/", "block"),
        ("https://www.example.com/en/1", "www.example.com", "/en/1", "www.example.com/en/", "allow"),
        ("https://other.com/x#top", "other.com", "/x", "com/", "allow"),
        ("http://notexample.com", "notexample.com", "", None, None),
        ("http://a.net/es/1", "a.net", "/es/1", "net/es/", "block"),
        ("http://b.org/es/2", "b.org", "/es/2", None, "block"),
        ("no scheme", "", "", None, None),
        (None, "", "", None, None),
    ]
    pages = spark.createDataFrame([(i, r[0], "t") for i, r in enumerate(rows)], "page_id long, url string, tokens string")
    got = {r.page_id: r for r in url_rules.judge(pages, least_pages=1).collect()}
    for i, (_, host, path, rule, verdict) in enumerate(rows):
        assert (got[i].host, got[i].path, got[i].rule) == (host, path, rule)
        assert verdict in (None, got[i].verdict) and got[i].verdict in ("allow", "block")
    assert url_rules.judge(pages.where("false")).isEmpty()


def test_mined_rules_equal_brute_force(spark):
    rng = random.Random(2)
    names = "abcdef"
    # "a" always blocks, "b" mostly; the others carry no signal.
    made = [sorted(rng.sample(names, rng.randint(1, 4))) for _ in range(400)]
    labelled = [(t, "block" if "a" in t or ("b" in t and rng.random() < 0.9) or rng.random() < 0.5 else "allow") for t in made]

    def sets(tokens):
        return [c for n in range(1, len(tokens) + 1) for c in combinations(tokens, n)]

    held, agreed, share = Counter(), Counter(), Counter(v for _, v in labelled)
    for tokens, verdict in labelled:
        held.update(sets(tokens))
        agreed.update((c, verdict) for c in sets(tokens))
    sure = {}
    for (combination, verdict), pages in agreed.items():
        confidence, base = pages / held[combination], share[verdict] / 400
        if pages >= 20 and (confidence - base) / (1 - base) >= 0.5:
            sure[combination] = (confidence, -len(combination), pages / 400, verdict)
    want = {tuple(t): max(found)[3] for t in made if (found := [sure[c] for c in sets(t) if c in sure])}
    rules = url_rules.mine_rules(spark.createDataFrame(labelled, "tokens array<string>, verdict string"))
    kept = {tuple(r.antecedent) for r in rules.collect()}
    assert ("a",) in kept and not any("a" in c and len(c) > 1 for c in kept) and kept <= set(sure)
    baskets = spark.createDataFrame([(t,) for t in made], "tokens array<string>").distinct()
    assert {tuple(r.tokens): r.mined for r in url_rules.surest_rule(baskets, rules).collect()} == want


def test_nearest_vectors_reach_the_recall_and_take_odd_rows(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(1500, 24)) * rng.uniform(0.5, 1.5, (1500, 1))
    vectors[700:1000] = vectors[700]  # a third of a cluster are copies
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    odd = [(2000, None), (2001, [0.0] * 24), (2002, [float("nan")] * 24), (2003, [1.0]), (2004, [None] * 24), (2005, [float("inf")] * 24), (None, rows[0][1])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = neighbours.nearest(table, table.where("vec_id % 20 = 0")).toPandas()
    hits = 0
    for query in range(0, 1500, 20):
        score = vectors @ vectors[query]
        score[query] = -np.inf
        best = np.lexsort((np.arange(1500), -score))[:20]
        own = found[found.query_id == query].sort_values("rank")
        assert list(own["rank"]) == list(range(1, 21)) and np.allclose(own.score, score[own.vec_id])
        hits += len(set(best) & set(own.vec_id))
    assert hits / (75 * 20) >= 0.9
    assert neighbours.nearest(table.where("false"), table).isEmpty()
    assert neighbours.nearest(table.where("vec_id < 4"), table.where("vec_id = 0")).count() == 3


@pytest.mark.parametrize("size, longest", [(21, 1.0), (1500, 1e6), (1500, 1e200)])
def test_every_query_gets_a_full_result(spark, size, longest):
    vectors = np.random.default_rng(4).normal(size=(size, 24))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors[7] *= longest
    table = spark.createDataFrame([(i, [float(x) for x in v]) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = neighbours.nearest(table, table.where("vec_id % 20 = 0")).toPandas()
    hits = 0
    for query in range(0, size, 20):
        score = vectors @ vectors[query]
        score[query] = -np.inf
        own = set(found[found.query_id == query].vec_id)
        assert len(own) == 20
        hits += len(own & set(np.argsort(-score)[:20]))
    assert hits / (20 * len(range(0, size, 20))) >= (1 if size == 21 else 0.9)
