"""Periodic runs against a search over all periods and starts."""

from __future__ import annotations

import random
import re

from channelmix.llm.periodic_runs import find_runs


def brute_force(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 4 + 1):
        equal = [a == b for a, b in zip(words, words[period:], strict=False)] + [False]
        start = 0
        for i, same in enumerate(equal):
            if not same:
                if i - start + period >= max(6, 4 * period):
                    found.setdefault((start, i - start + period), period)
                start = i + 1
    runs = sorted((start, length, period) for (start, length), period in found.items())
    drop = {i for start, length, period in runs for i in range(start + period, start + length)}
    return runs, " ".join(w for i, w in enumerate(words) if i not in drop)


def made_up_texts():
    """Invented texts of repeated blocks over small and large vocabularies, and odd ones."""
    rng = random.Random(11)
    texts = [None, "", " \n\t", "one two", "word " * 2000, "Word word " * 7, "é b " * 6]
    for _ in range(600):
        words, vocabulary = [], [f"w{i}" for i in range(rng.choice([1, 2, 3, 500]))]
        while len(words) < rng.choice([5, 30, 120]):
            words += rng.choices(vocabulary, k=rng.randrange(1, 8)) * rng.choice([1, 1, 2, 4, 5, 9])
        texts.append(rng.choice([" ", "\n ", "\t"]).join(words))
    return texts


def test_runs_equal_brute_force(spark):
    texts = made_up_texts()
    rows = [(i if i % 50 else None, t, "x") for i, t in enumerate(texts)] + [(7, texts[4], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string").repartition(3)
    got = sorted(((r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in find_runs(docs).collect()), key=str)
    assert got == sorted(((i, *brute_force(t)) for i, t, _ in rows), key=str)


def test_a_long_text_with_one_word_has_one_run(spark):
    docs = spark.createDataFrame([(1, "word " * 300_000)], "doc_id long, text string")
    row = find_runs(docs).first()
    assert [tuple(r) for r in row.runs] == [(0, 300_000, 1)] and row.collapsed == "word"


def test_empty_table(spark):
    assert find_runs(spark.createDataFrame([], "doc_id long, text string")).collect() == []
