"""The classifier chain on held-out texts with made-up insults."""

from __future__ import annotations

import random
import tracemalloc

import pyarrow as pa
from pyspark.sql import functions as F

from channelmix.llm import queries, toxicity

#: Invented insults; "grobl" takes endings.
INSULTS, STEM = ["fribble", "zonker", "mupwit"], "grobl"


def text(rng, insult, threat):
    words = ["".join(rng.choices("abdeinorst", k=rng.randrange(2, 9))) for _ in range(rng.randrange(20, 90))]
    for mark, extra in ((insult, rng.choice([*INSULTS, STEM + rng.choice("aeiou") + "t"])), (threat, "watchit")):
        if mark:
            words[rng.randrange(len(words))] = extra + ","
    return " ".join(words)


def test_held_out_accuracy_and_odd_rows(spark):
    rng = random.Random(4)
    # A threat only comes with an insult.
    rows = [(i, text(rng, i % 4 == 0, i % 8 == 0), int(i % 4 == 0), int(i % 8 == 0)) for i in range(2400)]
    learn = [*rows[:1600], (-1, None, 0, None), (-2, "", None, 0), (-3, "abc", None, None), (-4, "abc", 7, 7)]
    known = spark.createDataFrame(learn, "doc_id long, text string, insult int, threat int")
    chain = toxicity.train(known, known.drop("text"), ["insult", "threat"])
    odd = [(9000, None), (9001, ""), (9002, "word " * 100_000), (9003, "Zonker"), (9003, "Zonker")]
    docs = spark.createDataFrame([(r[0], r[1], "x") for r in rows[1600:] + odd], "doc_id long, text string, p_insult string")
    scores = toxicity.score(docs, chain).collect()
    assert len(scores) == 800 + len(odd)
    for name, k in (("insult", 2), ("threat", 3)):
        limit = chain.thresholds[k - 2]
        right = [(s[f"p_{name}"] >= limit) == bool(r[k]) for s, r in zip(scores, rows[1600:], strict=False)]
        assert sum(right) >= 0.98 * len(right)
    assert all(s.p_insult < chain.thresholds[0] for s in scores[800:803])
    kept = toxicity.without(docs, chain, "insult")
    assert kept.columns == docs.columns
    assert [r.doc_id for r in kept.collect()] == [s.doc_id for s in scores if s.p_insult < chain.thresholds[0]]
    assert scores[803] == scores[804] and scores[803].p_insult >= chain.thresholds[0]


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string, toxic int")
    chain = toxicity.train(none, none, ["toxic"])
    assert toxicity.score(none, chain).collect() == []
    assert toxicity.score(spark.createDataFrame([(1, "a")], "doc_id long, text string"), chain).first().p_toxic == 0.5


def test_toxic_documents_are_found_at_every_size(spark, data_root):
    for folder, share in (("sf0.001", 0.5), ("sf0.01", 0.9)):
        source = str(data_root / folder)
        labels = spark.read.parquet(f"{source}/labels.parquet").withColumnRenamed("toxic", "label")
        langs = spark.read.parquet(f"{source}/documents.parquet").select("doc_id", "lang")
        found = queries.toxic_documents(spark, source).join(labels, "doc_id").join(langs, "doc_id")
        counts = found.where("lang is not null").groupBy("lang").agg(
            F.count_if(F.expr("label = 1")).alias("bad"), F.count_if(F.expr("label = 1 and toxic")).alias("caught"), F.count_if(F.expr("label = 0 and toxic")).alias("wrong"), F.count("*").alias("all"),
        )
        for r in counts.collect():
            assert r.caught >= share * r.bad and r.wrong <= 0.01 * r.all, (folder, r)


def test_texts_move_once_to_their_labels(spark):
    # One row comes twice.
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (2, "c d"), (3, "e f")], "doc_id long, text string").withColumn("_text_key", F.xxhash64("text"))
    examples = spark.createDataFrame([(1, "a b"), (2, "c d")], "doc_id long, text string").select("doc_id", F.xxhash64("text").alias("_text_key"), F.lit(1).alias("label0"))
    found = toxicity._labelled_texts(docs, examples, "doc_id")
    assert sorted((r.text, r.label0) for r in found.collect()) == [("a b", 1), ("c d", 1)]
    # One exchange for each side of the join, none after it.
    plan = found._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1]
    assert plan.count("Exchange hashpartitioning") == 2, plan


def test_hashing_a_batch_takes_little_memory():
    # Made-up words, 8 MB of text.
    rng = random.Random(5)
    words = ["".join(rng.choices("abdeinorst", k=rng.randrange(2, 9))) for _ in range(5000)]
    texts = pa.array([" ".join(rng.choices(words, k=400)) for _ in range(3500)])
    tracemalloc.start()
    try:
        for _ in toxicity.features(texts):
            pass
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert most < 60e6
