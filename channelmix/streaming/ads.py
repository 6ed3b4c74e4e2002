"""Streaming over arriving ad pages and batches: current spend per day and channel.

Only the most recently fetched record of a campaign-day counts, whatever order pages
arrive in. State keeps that record per campaign-day. Each micro-batch logs the campaign-days
whose record it changed, so its work follows what arrived, not what was ever seen. The log is
compacted into snapshots, and the newest record of each campaign-day is summed when it is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from channelmix import schemas
from channelmix.functions import strict_date
from channelmix.operators.aggregates import ad_spend_by_channel_day
from channelmix.plans.jobs import warehouse
from channelmix.sources import TableStore
from channelmix.sources.google import MEASURE_FIELDS as GOOGLE_MEASURES
from channelmix.sources.google import google_records, raw_google_columns
from channelmix.sources.meta import MEASURE_FIELDS as META_MEASURES
from channelmix.sources.meta import meta_records, raw_meta_columns
from channelmix.streaming.common import ChangeLog, landed_stream, run_available

MEASURES = ("spend", "impressions", "clicks", "platform_conversions", "platform_conversion_value")


def ad_record_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Arriving Meta and Google records in one shape, with the instant they were fetched.

    Campaign names are not read: only measures are kept per campaign-day.
    """
    meta_pages = landed_stream(spark, folder, schemas.META_PAGES, schemas.META_PAGE, max_files_per_trigger)
    meta = meta_records(meta_pages, META_MEASURES).select(
        "fetched_at", *raw_meta_columns(F.col("r"), fields=META_MEASURES)
    ).select(
        F.lit("meta").alias("channel"),
        "campaign_id",
        strict_date(F.col("date_start"), "date_start").alias("date_day"),
        "fetched_at",
        F.col("spend").alias("spend"),
        "impressions",
        "clicks",
        F.col("purchases").alias("platform_conversions"),
        F.col("purchase_value").alias("platform_conversion_value"),
    )
    batches = landed_stream(spark, folder, schemas.GOOGLE_BATCHES, schemas.GOOGLE_BATCH, max_files_per_trigger)
    google = google_records(batches, GOOGLE_MEASURES).select(
        "fetched_at", *raw_google_columns(F.col("r"), GOOGLE_MEASURES)
    ).select(
        F.lit("google").alias("channel"),
        "campaign_id",
        strict_date(F.col("segments_date"), "segments_date").alias("date_day"),
        "fetched_at",
        (F.col("cost_micros").cast("double") / F.lit(1_000_000.0)).alias("spend"),
        "impressions",
        "clicks",
        F.col("conversions").alias("platform_conversions"),
        F.col("conversions_value").alias("platform_conversion_value"),
    )
    return meta.unionByName(google)


def current_campaign_days(changes: DataFrame) -> DataFrame:
    """Newest logged record of each campaign-day."""
    latest = changes.groupBy("channel", "campaign_id", "date_day").agg(F.max_by(F.struct(*MEASURES), "batch").alias("r"))
    return latest.select("channel", "campaign_id", "date_day", "r.*")


def stream_ad_spend_by_channel_day(
    spark: SparkSession,
    source_dir: str,
    store: TableStore | None = None,
    max_files_per_trigger: int | None = None,
    compact_every: int = 16,
) -> DataFrame:
    """Current spend and platform claims per day and channel, restatements replacing figures.

    Runs until the landed files are consumed. The log of changed campaign-days is compacted
    into a snapshot every `compact_every` batches.
    """
    store = store or warehouse(spark, source_dir).child("streams", "ad_spend_by_channel_day-v2")
    log = ChangeLog(store)
    current = (
        ad_record_stream(spark, source_dir, max_files_per_trigger)
        .groupBy("channel", "campaign_id", "date_day")
        .agg(F.max(F.struct("fetched_at", *MEASURES)).alias("latest"))
    )

    def append(batch: DataFrame, batch_id: int) -> None:
        log.append(batch.select("channel", "campaign_id", "date_day", *[f"latest.{m}" for m in MEASURES]), batch_id)

    run_available(current.writeStream.outputMode("update").foreachBatch(append), f"{store.root}/_checkpoint")
    log.compact(current_campaign_days(log.read()), compact_every)
    return ad_spend_by_channel_day(current_campaign_days(log.read())).select("date_day", "channel", *MEASURES)
