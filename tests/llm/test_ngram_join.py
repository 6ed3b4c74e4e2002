"""The shingle join against a brute-force comparison of all pairs."""

from __future__ import annotations

from channelmix.llm.ngram_join import jaccard_components
from near_copies import brute_force, made_up_rows


def test_components_equal_brute_force(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame([(d, t, "x", 1) for d, t in rows], "doc_id long, text string, component_id string, n int").repartition(5)
    got = sorted((tuple(r) for r in jaccard_components(docs).collect()), key=str)
    assert got == brute_force(rows, 5, 75)


def test_empty_table(spark):
    assert jaccard_components(spark.createDataFrame([], "doc_id long, text string")).collect() == []
