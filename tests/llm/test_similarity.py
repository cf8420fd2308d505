"""Searches and the similarity join against brute force."""

import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from marketlab.llm import components, exact_search, ngram_join, vector_index
from marketlab.llm.vectors import packed_vectors


def vectors(spark, n=700):
    r = np.random.default_rng(2)
    rows = [(i, [float(x) for x in np.round(8 * r.normal(size=8)) / 8]) for i in range(n)]
    rows += [(n + i, rows[3][1]) for i in range(60)]  # equal vectors, which tie
    rows += [(-1, None), (-2, [1.0, None] * 4), (-3, [float("nan")] * 8), (None, [1.0] * 8), rows[5]]
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>"), dict(rows[: n + 60])


def brute(known, every, k):
    ids = np.array(sorted(known))
    v = np.array([known[i] for i in ids])
    out = {}
    for q in ids[ids % every == 0]:
        score = v @ np.array(known[q])
        out[int(q)] = sorted(((-round(s, 9), int(i)) for s, i in zip(score, ids) if i != q))[:k]
    return out


def test_exact_search(spark):
    df, known = vectors(spark)
    whole = {i: np.floor(1024 * np.array(v)) for i, v in known.items()}
    packed = packed_vectors(df, "vec_id", "embedding", exact_search.whole_steps)
    got = {}
    for r in exact_search.search_exact(packed, F.col("vec_id") % 10 == 0, 7, shard=20).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((-r.score, r.vec_id))
    assert got == brute(whole, 10, 7)
    assert exact_search.search_exact(packed.limit(0), F.col("vec_id") % 10 == 0, 7).count() == 0


def test_products_beyond_doubles_stay_exact():
    a = np.array([[float(1 << 40), 1.0]])
    assert exact_search.exact_products(a, a)[0, 0] == (1 << 80) + 1


def test_index_search(spark):
    df, known = vectors(spark)
    packed = packed_vectors(df, "vec_id", "embedding", zeros=False)
    search = lambda share: {q: [(-round(r.score, 9), r.vec_id) for r in rows] for q, rows in grouped(vector_index.search_index(packed, F.col("vec_id") % 10 == 0, 7, share).orderBy("query_id", "rank").collect()).items()}
    want = brute(known, 10, 7)
    assert search(1.0) == want
    some = search(0.5)
    assert sum(len(set(some[q]) & set(want[q])) for q in want) >= 0.9 * 7 * len(want)
    assert vector_index.search_index(packed.limit(0), F.col("vec_id") % 10 == 0, 7).count() == 0


def grouped(rows):
    out = {}
    for r in rows:
        out.setdefault(r.query_id, []).append(r)
    return out


def test_connected_components(spark):
    r = random.Random(1)
    links = [(i, i + 1) for i in range(40)] + [(100, x) for x in range(101, 130)] + [(r.randrange(200, 300), r.randrange(200, 300)) for _ in range(60)]
    a, b = map(np.array, zip(*links))
    roots = components.component_roots(300, a, b)
    got = dict(components.connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {int(x): int(roots[x]) for pair in links if pair[0] != pair[1] for x in pair}
    assert {got[x] for x in range(41)} == {0}


def test_similarity_join_equals_brute_force(spark, monkeypatch):
    """Texts made up for the test: near copies with some words changed, exact copies, and odd rows."""
    r = random.Random(4)
    word = lambda: "".join(r.choice("abcdefgh") for _ in range(6))
    texts = []
    for _ in range(25):
        base = [word() for _ in range(80)]
        for _ in range(r.randrange(1, 12)):
            copy = list(base)
            for _ in range(r.randrange(4)):
                copy[r.randrange(80)] = word()
            texts.append(" ".join(copy))
    texts += texts[:30] + [None, "", "...", "two words", "Two, words!"]
    monkeypatch.setattr(ngram_join, "BLOCK", 3)  # families are cut into blocks
    monkeypatch.setattr(ngram_join, "PAIRED", 4)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: r for r in ngram_join.similarity_classes(docs).collect()}
    sets = [set(ngram_join.ngram_hashes(t).tolist()) for t in texts]
    links = [(i, j) for j in range(len(sets)) for i in range(j) if sets[i] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])]
    count = Counter(x for pair in links for x in pair)
    roots = components.component_roots(len(texts), *map(np.array, zip(*links)))
    assert {i: (r.class_id, r.links) for i, r in rows.items()} == {i: (int(roots[i]), count[i]) for i in range(len(texts))}
    kept = ngram_join.keep_one_per_class(docs.union(docs.limit(3)))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(roots.tolist()))
    assert ngram_join.similarity_classes(docs.limit(0)).count() == 0


def test_hopeless_pairs_are_dropped_and_others_kept():
    r = np.random.default_rng(0)
    a = r.integers(0, 256, (200, 80), np.uint8)
    b = np.where(r.random((200, 80)) < np.repeat([0.85, 0.3], 100)[:, None], a, r.integers(0, 256, (200, 80), np.uint8))
    left = ngram_join.promising_pairs(np.concatenate([a, b]), np.arange(200), np.arange(200) + 200, 0.8)
    assert left.tolist() == list(range(100))
