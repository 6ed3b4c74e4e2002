"""Ranked search against scores of all documents, over invented texts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from channelmix.llm import lexical_search
from channelmix.llm.lexical_search import search


def words(text):
    low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", low)


def brute_force(docs, queries, k):
    counts = [(d, Counter(words(t))) for d, t in docs if d is not None]
    size = sum(bool(c) for _, c in counts)
    length = sum(c.total() for _, c in counts)
    having = Counter(w for _, c in counts for w in c)
    out = []
    for item, text in set(queries):
        scores = []
        for d, c in counts:
            norm = 25 + (75 * c.total() * size) // length
            each = (math.floor(1000 * math.log((2 * size + 2) / (2 * having[w] + 1))) * ((10**9 * c[w]) // (1000 * c[w] + 8 * norm)) for w in words(text) if c[w])
            scores.append((-sum(each), d))
        out += [(item, rank, d, -s) for rank, (s, d) in enumerate(sorted(scores)[:k], 1) if s]
    return sorted(out, key=str)


def made_up_rows(rng):
    common, rare = [f"c{i}" for i in range(12)], [f"r{i}" for i in range(900)]
    docs = [(i, " ".join(rng.choices(common, k=rng.randrange(30)) + rng.choices(rare, k=rng.randrange(12)))) for i in range(700)]
    docs += [(2000 + i, docs[i % 5][1].upper()) for i in range(60)]  # ties
    docs += [(1, None), (2, ""), (3, "... !"), (None, "r1 r2"), (4, "r1 r2"), (4, "r1 r2"), (5, "é-É r3_r3"), (6, "r5 " * 60_000)]
    queries = [(i, " ".join(rng.choices(common, k=3) + rng.choices(rare, k=5))) for i in range(40)]
    queries += [(50, None), (51, ""), (52, "unheard"), (53, "c1"), (54, "r3 r3, É"), (54, "r3 r3, É"), (None, "r5"), (55, " ".join(rare))]
    return docs, queries


def test_search_equals_brute_force(spark, monkeypatch):
    docs, queries = made_up_rows(random.Random(12))
    table = spark.createDataFrame([(d, t, 1) for d, t in docs], "doc_id long, text string, score int").repartition(3)
    items = spark.createDataFrame([(i, t, 1) for i, t in queries], "item_id int, text string, doc_id int")
    expected = brute_force(docs, queries, 5)
    assert sorted((tuple(r) for r in search(table, items, 5).collect()), key=str) == expected
    # Small groups of documents and blocks of queries give the same.
    monkeypatch.setattr(lexical_search, "BLOCK_QUERIES", 20)
    monkeypatch.setattr(lexical_search, "CELLS", 30_000)
    monkeypatch.setattr(lexical_search, "SEED_DOCS", 1)
    assert sorted((tuple(r) for r in search(table, items, 5).collect()), key=str) == expected


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert search(docs.limit(0), items).collect() == []
    assert search(docs, items.limit(0)).collect() == []
    assert len(search(docs, items).collect()) == 1
