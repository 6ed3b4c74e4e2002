"""Staging: typed, channel-tagged ad rows and orders, one output row per input row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from channelmix.functions import CHANNEL_ALIASES, grain_key, normalize_utm, strict_date, utm_channel
from channelmix.schemas import AD_SPEND_COLUMNS


def stage_meta(raw_meta: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Raw Meta rows with a typed day, channel meta, the platform conversion columns and those in `keep`."""
    day = strict_date(F.col("date_start"), "date_start")
    return raw_meta.select(
        grain_key(day, F.col("campaign_id")).alias("campaign_day_id"),
        day.alias("date_day"),
        F.lit("meta").alias("channel"),
        "campaign_id",
        "campaign_name",
        F.col("spend").cast("double").alias("spend"),
        F.col("impressions").cast("bigint").alias("impressions"),
        F.col("clicks").cast("bigint").alias("clicks"),
        F.col("purchases").cast("double").alias("platform_conversions"),
        F.col("purchase_value").cast("double").alias("platform_conversion_value"),
        *keep,
    )


def stage_google(raw_google: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Raw Google rows with a typed day, channel google, spend converted from micros and the columns in `keep`."""
    day = strict_date(F.col("segments_date"), "segments_date")
    return raw_google.select(
        grain_key(day, F.col("campaign_id")).alias("campaign_day_id"),
        day.alias("date_day"),
        F.lit("google").alias("channel"),
        "campaign_id",
        "campaign_name",
        (F.col("cost_micros").cast("double") / F.lit(1_000_000.0)).alias("spend"),
        F.col("impressions").cast("bigint").alias("impressions"),
        F.col("clicks").cast("bigint").alias("clicks"),
        F.col("conversions").cast("double").alias("platform_conversions"),
        F.col("conversions_value").cast("double").alias("platform_conversion_value"),
        *keep,
    )


def union_ad_spend(*staged: DataFrame) -> DataFrame:
    """UNION ALL of staged ad platforms over the ten shared columns; duplicates kept."""
    frames = [s.select(*AD_SPEND_COLUMNS) for s in staged]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def stage_orders(
    raw_orders: DataFrame, aliases: dict[str, tuple[str, ...]] = CHANNEL_ALIASES, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Raw orders with a typed date, the normalized UTM source and its channel.

    No deduplication and no filter: every export row stays. Columns named in `keep` pass
    through after the staged ones.
    """
    normalized = raw_orders.select(
        "order_id",
        "customer_id",
        strict_date(F.col("order_date"), "order_date").alias("order_date"),
        F.col("revenue").cast("double").alias("revenue"),
        normalize_utm(F.col("utm_source")).alias("utm_source"),
        *keep,
    )
    staged = normalized.withColumn("channel", utm_channel(F.col("utm_source"), aliases))
    return staged.select("order_id", "customer_id", "order_date", "revenue", "utm_source", "channel", *keep)


def utm_source_channels(raw_orders: DataFrame, aliases: dict[str, tuple[str, ...]] = CHANNEL_ALIASES) -> DataFrame:
    """Audit of every distinct raw UTM source: its normalized value, channel and row count.

    Counting happens before normalizing, so the expensive regex runs once per distinct
    source instead of once per order.
    """
    counts = raw_orders.groupBy("utm_source").agg(F.count(F.lit(1)).alias("order_rows"))
    normalized = counts.select("utm_source", normalize_utm(F.col("utm_source")).alias("normalized"), "order_rows")
    return normalized.select(
        "utm_source", "normalized", utm_channel(F.col("normalized"), aliases).alias("channel"), "order_rows"
    )


def ad_window_rows(raw_meta: DataFrame, raw_google: DataFrame) -> DataFrame:
    """channel, date_day, campaign_id and spend of raw ad rows of both platforms."""
    meta = raw_meta.select(
        F.lit("meta").alias("channel"),
        strict_date(F.col("date_start"), "date_start").alias("date_day"),
        "campaign_id",
        F.col("spend").cast("double").alias("spend"),
    )
    google = raw_google.select(
        F.lit("google").alias("channel"),
        strict_date(F.col("segments_date"), "segments_date").alias("date_day"),
        "campaign_id",
        (F.col("cost_micros").cast("double") / F.lit(1_000_000.0)).alias("spend"),
    )
    return meta.unionByName(google)
