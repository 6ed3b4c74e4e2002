"""Streaming landing of Meta pages into an append-only raw record table, exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from channelmix import schemas
from channelmix.plans.jobs import warehouse
from channelmix.sources import TableStore
from channelmix.sources.meta import meta_records_with_fetch
from channelmix.streaming.common import landed_stream, run_available


def stream_land_meta_records(
    spark: SparkSession,
    source_dir: str,
    store: TableStore | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Appends every record of each arriving page, with its page_id and fetched_at.

    A page seen twice is dropped by page_id (state holds one small entry per page), and
    the Parquet file sink commits each micro-batch through its metadata log, so a restart
    or a retried write adds nothing. Readers must read the table through Spark, which
    honours that log.
    """
    store = store or warehouse(spark, source_dir).child("streams", "meta_records-v1")
    pages = landed_stream(spark, source_dir, schemas.META_PAGES, schemas.META_PAGE, max_files_per_trigger)
    records = meta_records_with_fetch(pages.dropDuplicates(["page_id"])).select(
        "page_id", "fetched_at", *schemas.META_RAW_COLUMNS
    )
    table = f"{store.root}/records"
    writer = records.writeStream.outputMode("append").format("parquet").option("path", table)
    run_available(writer, f"{store.root}/_checkpoint")
    return spark.read.schema(records.schema).parquet(table)
