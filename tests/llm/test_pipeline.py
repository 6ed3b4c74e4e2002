"""The corpus pipeline and the jobs over whole tables, on the small tables."""

from __future__ import annotations

import pytest

import corpus_pipeline
from channelmix.llm import queries


def test_each_stage_keeps_clean_documents_only(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    counts = [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, small)
        assert after.columns == docs.columns
        docs = after.cache()
        counts.append(docs.count())
    assert counts == sorted(counts, reverse=True) and counts[-1] > counts[0] / 2
    encoded = corpus_pipeline.encode(spark, docs, small)
    assert encoded.count() == counts[-1]


def test_one_row_of_each_group_stays_whatever_its_id(spark, small):
    """Made-up texts with repeated and null ids, and two texts under one id."""
    words = [f"w{i}" for i in range(80)]
    text, near, other = " ".join(words), " ".join([*words[:-2], "x", "y"]), " ".join(reversed(words))
    rows = [(1, text), (1, text), (None, text), (None, near), (2, near), (2, other), (3, None), (3, None), (4, ""), (4, "one"), (None, "two")]
    docs = spark.createDataFrame([(d, t, "en", "s", 1) for d, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    kept = corpus_pipeline.drop_near_copies(spark, docs, small)
    texts = [r.text for r in kept.collect()]
    assert kept.columns == docs.columns
    assert sorted(t for t in texts if t not in (text, near) and t) == sorted([other, "one", "two"])
    assert sum(t in (text, near) for t in texts) == 1 and texts.count(None) == 2 and texts.count("") == 1


def test_stages_take_empty_and_odd_tables(spark, small, odd):
    empty = spark.read.parquet(f"{small}/documents.parquet").limit(0)
    strange = spark.read.parquet(f"{odd}/documents.parquet").limit(100)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, small).collect() == []
        assert stage(spark, strange, odd).count() <= 100


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_jobs_return_a_row_for_every_row(spark, folder, request):
    source = request.getfixturevalue(folder)
    documents = spark.read.parquet(f"{source}/documents.parquet").count()
    pages = spark.read.parquet(f"{source}/pages.parquet").count()
    for job in (queries.document_languages, queries.document_quality, queries.document_tokens, queries.near_duplicates, queries.toxic_documents):
        assert job(spark, source).count() == documents
    for job in (queries.page_archive, queries.url_verdicts):
        assert job(spark, source).count() == pages
    assert queries.benchmark_leaks(spark, source).count() > 0
    assert queries.license_notices(spark, source).count() > 0
    assert queries.nearest_vectors(spark, source).count() > 0
