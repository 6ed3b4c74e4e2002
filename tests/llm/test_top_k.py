"""Exact neighbours against sorting all scores."""

from __future__ import annotations

import math
import random

from channelmix.llm.top_k import nearest


def brute_force(rows, k):
    ok = [(i, [math.floor(256 * x) for x in v]) for i, v in rows if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for q, a in ok:
        if q % 7 == 0:
            scored = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in ok if i != q and len(a) == len(b))
            out += [(q, r, i, -s) for r, (s, i) in enumerate(scored[:k], 1)]
    return sorted(out)


def test_neighbours_equal_brute_force(spark):
    rng = random.Random(9)
    rows = [(i, [rng.gauss(0, 0.4) for _ in range(6)]) for i in range(300)]
    rows += [(i, [0.5] * 6) for i in range(300, 420)]  # a very common vector: ties
    rows += [(420, None), (427, [None] * 6), (434, [float("nan")] * 6), (441, [float("inf")] + [0.0] * 5), (448, [0.0] * 6), (455, [1.0, 2.0]), (456, [1.0, -2.0]), (None, [9.0] * 6)]
    rng.shuffle(rows)
    table = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<float>, score int").repartition(4)
    as_float = [(r.vec_id, r.embedding) for r in table.collect()]
    got = sorted(tuple(r) for r in nearest(table, "vec_id % 7 = 0").collect())
    assert got == brute_force(as_float, 5)


def test_few_rows_and_none(spark):
    table = spark.createDataFrame([(0, [1.0]), (1, [2.0])], "vec_id long, embedding array<float>")
    assert [tuple(r) for r in nearest(table, "vec_id = 0").collect()] == [(0, 1, 1, 131072)]
    assert nearest(table, "vec_id = 5").collect() == []
    assert nearest(table.limit(0), "vec_id = 0").collect() == []
