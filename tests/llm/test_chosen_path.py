"""The chosen-path join against a brute-force comparison of all pairs."""

from __future__ import annotations

import random

from channelmix.llm import chosen_path
from channelmix.llm.chosen_path import near_duplicates
from near_copies import brute_force, made_up_rows


def groups(spark, rows):
    docs = spark.createDataFrame([(d, t, "x", 1) for d, t in rows], "doc_id long, text string, kept string, n int").repartition(5)
    found = near_duplicates(docs).collect()
    assert all(r.kept == (r.doc_id is not None and r.doc_id == r.component_id) for r in found)
    return sorted((tuple(r)[:3] for r in found), key=str)


def test_groups_equal_brute_force(spark):
    rows = made_up_rows()
    assert groups(spark, rows) == brute_force(rows, 4, 80)


def test_large_nodes_branch_until_they_are_small_or_done(spark, monkeypatch):
    """Many near copies of one text, and pages that share over half of their words but are no copies."""
    rng = random.Random(13)
    words = [f"w{i}" for i in range(4000)]
    base, template, rows = rng.choices(words, k=120), rng.choices(words, k=70), []
    for i in range(150):
        copy = list(base)
        for _ in range(rng.randrange(5)):
            copy[rng.randrange(len(copy))] = rng.choice(words)
        rows.append((i, " ".join(copy)))
        rows.append((1000 + i, " ".join(template + rng.choices(words, k=40))))
    expected = brute_force(rows, 4, 80)
    monkeypatch.setattr(chosen_path, "SMALL_NODE", 32)
    assert groups(spark, rows) == expected
    # Nodes that branching doesn't make smaller are compared in full.
    monkeypatch.setattr(chosen_path, "WORTHWHILE", 0)
    assert groups(spark, rows) == expected


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []
