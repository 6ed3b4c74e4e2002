"""Readers for the landed inputs: API pages, search-stream batches and the order export.

Each reader declares its schema. Parquet is the landing format; the API responses can
also be landed as JSON lines with the same shape.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from channelmix import schemas


def _path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_meta_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed Meta Insights pages of a source folder."""
    return spark.read.schema(schemas.META_PAGE).parquet(_path(source_dir, schemas.META_PAGES))


def read_google_batches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed Google Ads search-stream batches of a source folder."""
    return spark.read.schema(schemas.GOOGLE_BATCH).parquet(_path(source_dir, schemas.GOOGLE_BATCHES))


def read_order_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines of the store's order export files, as text, of a source folder."""
    return spark.read.schema(schemas.ORDER_EXPORT).parquet(_path(source_dir, schemas.SHOP_ORDERS))


def read_meta_pages_json(spark: SparkSession, path: str) -> DataFrame:
    """Meta Insights pages landed as JSON lines, one response page per line."""
    return spark.read.schema(schemas.META_PAGE).option("mode", "FAILFAST").json(path)


def read_google_batches_json(spark: SparkSession, path: str) -> DataFrame:
    """Google Ads batches landed as JSON lines, one batch per line."""
    return spark.read.schema(schemas.GOOGLE_BATCH).option("mode", "FAILFAST").json(path)
