"""Quality scores on held-out made-up texts, clean and spoiled."""

from __future__ import annotations

import random

from channelmix.llm import quality


def text(rng, good):
    words = ["".join(rng.choices("abdeinorst", k=rng.randrange(2, 9))) for _ in range(rng.randrange(5, 60))]
    if good:
        return " ".join(words).capitalize() + "."
    return rng.choice([lambda: "!! ".join(words).upper(), lambda: " | ".join(words), lambda: " ".join(w for w in words for _ in range(9))])()


def test_held_out_accuracy_and_odd_rows(spark):
    rng = random.Random(2)
    rows = [(i, text(rng, i % 3 > 0), int(i % 3 > 0)) for i in range(900)]
    schema = "doc_id long, text string, quality int"
    learn = spark.createDataFrame([*rows[:600], (-1, None, 1), (-2, "unknown", None)], schema)
    weights = quality.train(learn, learn.drop("text"))
    odd = [(2000, None, None), (2001, "", None), (2002, "word " * 100_000, None), (2003, rows[0][1], None), (2003, rows[0][1], None)]
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rows[600:] + odd], "doc_id long, text string, score string")
    scores = quality.score(docs, weights).collect()
    assert [r.doc_id for r in scores] == [i for i, _, _ in rows[600:] + odd]
    assert all(0 <= r.score <= 1 for r in scores)
    right = [(r.score >= 0.5) == bool(want) for r, (_, _, want) in zip(scores, rows[600:], strict=False)]
    assert sum(right) >= 0.97 * len(right)
    assert scores[-1].score == scores[-2].score and scores[-4].score == scores[-5].score


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string, quality int")
    weights = quality.train(none, none)
    assert quality.score(none, weights).collect() == []
    assert quality.score(spark.createDataFrame([(1, "a b")], "doc_id long, text string"), weights).first().score == 0.5
