"""The corpus operators over whole tables of a source folder, each as one job.

Jobs that learn from labels hold out every document whose id has remainder 1 in crc32
modulo 3, so that results can be judged on documents never learned from.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from channelmix.llm import bpe, chosen_path, decontamination, language_id, lexical_search, licenses, ngram_join, quality, top_k, toxicity, url_filter, warc
from channelmix.sources.tables import new_version_id, shared_folder

HELD_OUT = "crc32(cast(doc_id as string)) % 3 = 1"

#: Hosts and paths whose verdict is known.
URL_RULES = [
    url_filter.Rule("allow", "com/"), url_filter.Rule("block", "example.com/en/"), url_filter.Rule("allow", "www.example.com/en/"),
    url_filter.Rule("block", "net/es/"), url_filter.Rule("block", "net/fr/"),
]


def _read(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{table}.parquet")


def tokenizer_path() -> str:
    """The tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def toxicity_chain(docs: DataFrame, labels: DataFrame) -> toxicity.Chain:
    """A chain that judges junk first, so that its noise doesn't count as toxic."""
    categories = labels.select("doc_id", (1 - F.col("quality")).alias("junk"), "toxic")
    return toxicity.train(docs, categories, ["junk", "toxic"])


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every document, learned from labelled documents outside the held-out third."""
    docs = _read(spark, source_dir, "documents")
    model = language_id.train(docs.where(f"not ({HELD_OUT})"))
    found = language_id.identify(docs, model, spans=False)
    return found.select("doc_id", F.expr(HELD_OUT).alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """A quality score for every document, learned from labels outside the held-out third."""
    docs = _read(spark, source_dir, "documents")
    weights = quality.train(docs, _read(spark, source_dir, "labels").where(f"not ({HELD_OUT})"))
    found = quality.score(docs, weights)
    return found.select("doc_id", F.expr(HELD_OUT).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token count and digests of the token ids and the decoded text of every document."""
    return bpe.encode_documents(_read(spark, source_dir, "documents"), tokenizer_path(), ids=False)


def page_archive(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write every page to WARC files in the shared folder and report what they hold."""
    folder = f"{shared_folder(spark)}/_work/warc-{new_version_id()}"
    warc.write_archive(_read(spark, source_dir, "pages"), folder)
    return warc.read_archive(spark, folder).select(
        F.col("id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast("long").alias("refers_to"), "url"
    )


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return ngram_join.jaccard_components(_read(spark, source_dir, "documents"))


def kept_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The group of near-duplicates of each document, and whether it is the one to keep."""
    return chosen_path.near_duplicates(_read(spark, source_dir, "documents"))


def license_notices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every licence notice in every document."""
    return licenses.scan(_read(spark, source_dir, "documents"))


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    return top_k.nearest(_read(spark, source_dir, "embeddings"), "vec_id % 50 = 0")


def toxic_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each document is toxic, with the probabilities of the whole chain."""
    docs = _read(spark, source_dir, "documents")
    chain = toxicity_chain(docs, _read(spark, source_dir, "labels"))
    found = toxicity.score(docs, chain)
    return found.select("doc_id", (F.col("p_toxic") >= chain.thresholds[1]).alias("toxic"), "p_toxic", "p_junk")


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents that contain a benchmark item, perhaps with other numbers or names."""
    return decontamination.find_items(_read(spark, source_dir, "documents"), _read(spark, source_dir, "benchmark"))


def benchmark_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return lexical_search.search(_read(spark, source_dir, "documents"), _read(spark, source_dir, "benchmark"))


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Allow or block every page by rules, else by trees learned from the pages that the rules judge."""
    pages = _read(spark, source_dir, "pages").select("page_id", "url")
    judged = url_filter.with_parts(pages).withColumn("blocked", (url_filter.matching_rule(URL_RULES, "verdict") == "block").cast("int"))
    return url_filter.judge(pages, URL_RULES, url_filter.train(judged)).drop("by_rule")
