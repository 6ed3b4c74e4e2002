"""A training corpus from raw documents: filter, deduplicate, decontaminate and encode.

Each stage reads what the stage before wrote, so a failed run can go on from the last
written stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from channelmix.llm import bpe, decontamination, language_id, ngram_join, queries, toxicity
from channelmix.llm.components import sent_if_small
from channelmix.sources.tables import TableStore, new_version_id


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity chain doesn't reject. It learns from the labelled documents among docs.

    A null or empty text has nothing toxic and stays. Every row is judged on its own text, so
    null and repeated ids make no difference; an empty table stays empty.
    """
    chain = queries.toxicity_chain(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return toxicity.without(docs, chain, "toxic")


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a main language: most of their letters belong to it.

    Null texts and texts without letters have none and go. Every row is judged on its own text.
    """
    return language_id.with_main_language(docs, language_id.train(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Exactly one row of each group of near copies.

    Rows are told apart by their text, not by their id, so null and repeated ids make no
    difference. Null and blank texts are copies of nothing and stay.
    """
    store = TableStore.shared(spark, "_work", f"near-copies-{new_version_id()}")
    key = F.xxhash64("text")
    groups = ngram_join.jaccard_components(docs.select(key.alias("doc_id"), "text"))
    texts = groups.where("n_shingles > 0").groupBy("doc_id").agg(F.min("component_id").alias("component"), F.count("*").alias("copies"))
    texts = store.replace("texts", texts.where("doc_id <> component or copies > 1").select(F.col("doc_id").alias("_text_key"), (F.col("doc_id") == F.col("component")).alias("_stays")))
    marked = docs.withColumn("_text_key", key).join(sent_if_small(texts), "_text_key", "left")
    # Equal texts of which one stays meet in a shuffle; all other rows pass.
    copied = marked.where("_stays").dropDuplicates(["_text_key"])
    return marked.where("_stays is null").unionByName(copied).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no benchmark item.

    Rows that share an id with a document that contains one go with it; rows without an id stay.
    """
    leaks = decontamination.find_items(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, ready for training. A null text has no tokens; every row is encoded."""
    found = bpe.encode_documents(docs, queries.tokenizer_path())
    return found.select("doc_id", "n_tokens", F.col("ids").alias("token_ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("language", keep_known_languages),
    ("near_copies", drop_near_copies),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in sf_dir; returns the encoded corpus."""
    store = TableStore.shared(spark, "_work", f"corpus-{new_version_id()}")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = store.replace(name, stage(spark, docs, sf_dir))
    return docs
