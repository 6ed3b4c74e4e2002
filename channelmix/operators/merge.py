"""Current state from landed history: the latest version of each order and campaign-day.

Each merge is an aggregation by key that keeps the maximum of a struct led by the
version stamp (exported_at or fetched_at), so Spark combines versions map-side and no
key's history has to fit one task. Versions are counted by identity (a file's instant,
a page and position), so merging the same input twice gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from channelmix.functions import EXACT, exact, safe_divide, strict_date
from channelmix.schemas import GOOGLE_RAW_COLUMNS, META_RAW_COLUMNS, ORDER_COLUMNS
from channelmix.sources.google import RESULT_FIELDS, google_records, raw_google_columns
from channelmix.sources.meta import RECORD_FIELDS, meta_records, raw_meta_columns
from channelmix.sources.orders import parse_order_export

LATEST_ORDER_COLUMNS = (*ORDER_COLUMNS, "export_file", "exported_at", "versions")
LATEST_META_COLUMNS = (*META_RAW_COLUMNS, "fetched_at", "versions")
LATEST_GOOGLE_COLUMNS = (*GOOGLE_RAW_COLUMNS, "fetched_at", "versions")


def order_versions(export_lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Parsed export rows with the file and instant they were exported in, and the columns in `keep`."""
    return parse_order_export(export_lines, keep=("export_file", "exported_at", *keep))


def latest_orders(order_rows: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per order_id: the most recently exported version, and how many exports held it.

    `order_rows` are parsed export rows with export_file and exported_at. Rows sharing
    order_id and exported_at are identical, so the winner is fixed. Columns named in `keep`
    come from the winner too.
    """
    payload = ("customer_id", "order_date", "revenue", "utm_source", "export_file", *keep)
    merged = order_rows.groupBy("order_id").agg(
        F.max(F.struct("exported_at", *payload)).alias("w"),
        F.count_distinct("exported_at").cast("bigint").alias("versions"),
    )
    return merged.select(
        "order_id",
        *[F.col(f"w.{c}").alias(c) for c in ("customer_id", "order_date", "revenue", "utm_source")],
        F.col("w.export_file").alias("export_file"),
        F.col("w.exported_at").alias("exported_at"),
        "versions",
        *[F.col(f"w.{c}").alias(c) for c in keep],
    )


def meta_record_versions(pages: DataFrame, fields: tuple[str, ...] = RECORD_FIELDS) -> DataFrame:
    """Every parsed Meta record with the page, position and fetch instant it came in.

    `fields` narrows the record fields read; a left-out campaign name is NULL.
    """
    return meta_records(pages, fields).select(
        "page_id", "position", "fetched_at", *raw_meta_columns(F.col("r"), fields=fields)
    )


def latest_meta_ad_days(records: DataFrame) -> DataFrame:
    """One row per (campaign_id, date_start): the record on the most recently fetched page.

    `records` come from `meta_record_versions`. A restatement replaces, never adds.
    """
    payload = [c for c in META_RAW_COLUMNS if c not in ("campaign_id", "date_start")]
    merged = records.groupBy("campaign_id", "date_start").agg(
        F.max(F.struct("fetched_at", *payload)).alias("w"),
        F.count_distinct("page_id", "position").cast("bigint").alias("versions"),
    )
    return merged.select(
        *[F.col(c) if c in ("campaign_id", "date_start") else F.col(f"w.{c}").alias(c) for c in META_RAW_COLUMNS],
        F.col("w.fetched_at").alias("fetched_at"),
        "versions",
    )


def google_result_versions(batches: DataFrame, fields: tuple[tuple[str, str], ...] = RESULT_FIELDS) -> DataFrame:
    """Every parsed Google result with the batch, position and fetch instant it came in.

    `fields` narrows the result fields read; a left-out campaign name is NULL.
    """
    return google_records(batches, fields).select(
        "batch_id", "position", "fetched_at", *raw_google_columns(F.col("r"), fields)
    )


def latest_google_ad_days(results: DataFrame) -> DataFrame:
    """One row per (campaign_id, segments_date): the result in the most recently fetched batch."""
    payload = [c for c in GOOGLE_RAW_COLUMNS if c not in ("campaign_id", "segments_date")]
    merged = results.groupBy("campaign_id", "segments_date").agg(
        F.max(F.struct("fetched_at", *payload)).alias("w"),
        F.count_distinct("batch_id", "position").cast("bigint").alias("versions"),
    )
    return merged.select(
        *[
            F.col(c) if c in ("campaign_id", "segments_date") else F.col(f"w.{c}").alias(c)
            for c in GOOGLE_RAW_COLUMNS
        ],
        F.col("w.fetched_at").alias("fetched_at"),
        "versions",
    )


def ad_restatements(meta_records: DataFrame, google_results: DataFrame) -> DataFrame:
    """Campaign-days whose figures were fetched more than once: first and latest spend.

    Shows how far platform-reported spend moves after the fact. `meta_records` and
    `google_results` come from `meta_record_versions` and `google_result_versions`;
    records of one campaign-day fetched at one instant are identical, so first and latest
    are fixed. An aggregation by key, combined map-side.
    """
    meta = meta_records.select(
        F.lit("meta").alias("channel"), "campaign_id", F.col("date_start").alias("day"), "fetched_at",
        F.col("spend").cast(EXACT).alias("spend"),
    )
    google = google_results.select(
        F.lit("google").alias("channel"), "campaign_id", F.col("segments_date").alias("day"), "fetched_at",
        (F.col("cost_micros").cast("decimal(20,0)") / F.lit(1_000_000)).cast(EXACT).alias("spend"),
    )
    per_day = meta.unionByName(google).groupBy("channel", "campaign_id", "day").agg(
        F.count_distinct("fetched_at").cast("bigint").alias("fetches"),
        F.min(F.struct("fetched_at", "spend")).alias("first"),
        F.max(F.struct("fetched_at", "spend")).alias("latest"),
    )
    return per_day.where(F.col("fetches") > 1).select(
        "channel",
        "campaign_id",
        strict_date(F.col("day"), "day").alias("date_day"),
        "fetches",
        F.col("first.fetched_at").alias("first_fetched_at"),
        F.col("latest.fetched_at").alias("latest_fetched_at"),
        F.col("first.spend").cast("double").alias("first_spend"),
        F.col("latest.spend").cast("double").alias("latest_spend"),
        (F.col("latest.spend") - F.col("first.spend")).cast("double").alias("spend_change"),
    )


def restatement_impact(ads: DataFrame) -> DataFrame:
    """Spend and platform ROAS per day and channel, as first reported and after restatements.

    `ads` are staged rows of every landed record, with its fetched_at. A campaign-day's
    records of one fetch instant are identical, so repeats change nothing.
    """
    report = F.struct("fetched_at", exact("spend").alias("spend"), exact("platform_conversion_value").alias("value"))
    per_campaign = ads.groupBy("date_day", "channel", "campaign_id").agg(F.min(report).alias("first"), F.max(report).alias("current"))
    changed = (F.col("first.spend") != F.col("current.spend")) | (F.col("first.value") != F.col("current.value"))
    sums = per_campaign.groupBy("date_day", "channel").agg(
        F.count(F.lit(1)).alias("campaign_days"),
        F.count_if(changed).alias("restated_campaign_days"),
        F.sum("first.spend").cast("double").alias("first_spend"),
        F.sum("current.spend").cast("double").alias("current_spend"),
        F.sum("first.value").cast("double").alias("first_conversion_value"),
        F.sum("current.value").cast("double").alias("current_conversion_value"),
    )
    return sums.withColumns({
        "first_roas": safe_divide("first_conversion_value", "first_spend"),
        "current_roas": safe_divide("current_conversion_value", "current_spend"),
    })


def order_restatements(order_rows: DataFrame) -> DataFrame:
    """Orders exported more than once: revenue in the first and in the latest export.

    Restatements and returns show up as changed revenue; exact repeats as no change.
    """
    per_order = order_rows.groupBy("order_id").agg(
        F.count_distinct("exported_at").cast("bigint").alias("exports"),
        F.min(F.struct("exported_at", exact("revenue").alias("revenue"))).alias("first"),
        F.max(F.struct("exported_at", exact("revenue").alias("revenue"))).alias("latest"),
    )
    return per_order.where(F.col("exports") > 1).select(
        "order_id",
        "exports",
        F.col("first.exported_at").alias("first_exported_at"),
        F.col("latest.exported_at").alias("latest_exported_at"),
        F.col("first.revenue").cast("double").alias("first_revenue"),
        F.col("latest.revenue").cast("double").alias("latest_revenue"),
        (F.col("latest.revenue") - F.col("first.revenue")).cast("double").alias("revenue_change"),
    )
