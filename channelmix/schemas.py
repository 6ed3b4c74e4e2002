"""Declared schemas of the landed inputs and the column contracts of the raw tables.

Landed data is always read with these schemas, never inferred, so a drifting source
fails loudly instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _strings(*names: str) -> list[StructField]:
    return [StructField(n, StringType()) for n in names]


ACTION = StructType(_strings("action_type", "value"))

META_RECORD = StructType(
    _strings("date_start", "date_stop", "campaign_id", "campaign_name", "spend", "impressions", "clicks")
    + [StructField("actions", ArrayType(ACTION)), StructField("action_values", ArrayType(ACTION))]
)

# One landed Meta Insights response page.
META_PAGE = StructType(
    [
        StructField("page_id", LongType()),
        StructField("account_id", StringType()),
        StructField("fetched_at", TimestampType()),
        StructField("window_start", StringType()),
        StructField("window_end", StringType()),
        StructField("page_number", IntegerType()),
        StructField("data", ArrayType(META_RECORD)),
        StructField("next_cursor", StringType()),
    ]
)

GOOGLE_RESULT = StructType(
    [
        StructField("segments", StructType(_strings("date"))),
        StructField("campaign", StructType(_strings("id", "name"))),
        StructField(
            "metrics",
            StructType(_strings("cost_micros", "impressions", "clicks", "conversions", "conversions_value")),
        ),
    ]
)

# One landed Google Ads search-stream batch.
GOOGLE_BATCH = StructType(
    [
        StructField("batch_id", LongType()),
        StructField("customer_account", StringType()),
        StructField("fetched_at", TimestampType()),
        StructField("window_start", StringType()),
        StructField("window_end", StringType()),
        StructField("batch_number", IntegerType()),
        StructField("results", ArrayType(GOOGLE_RESULT)),
    ]
)

# One line of the store's order export, all text as written, plus the file it came in.
ORDER_EXPORT = StructType(
    _strings(
        "order_id", "customer_id", "order_date", "revenue", "utm_source", "utm_medium",
        "utm_campaign", "landing_page", "currency", "export_file",
    )
    + [StructField("exported_at", TimestampType())]
)

# Column contracts of the three raw tables, in output order.
META_RAW_COLUMNS = (
    "date_start", "campaign_id", "campaign_name", "spend", "impressions", "clicks",
    "purchases", "purchase_value",
)
GOOGLE_RAW_COLUMNS = (
    "segments_date", "campaign_id", "campaign_name", "cost_micros", "impressions", "clicks",
    "conversions", "conversions_value",
)
ORDER_COLUMNS = ("order_id", "customer_id", "order_date", "revenue", "utm_source")

# Column order shared by both staged ad models and their union.
AD_SPEND_COLUMNS = (
    "campaign_day_id", "date_day", "channel", "campaign_id", "campaign_name", "spend",
    "impressions", "clicks", "platform_conversions", "platform_conversion_value",
)

# Landed table names inside a source folder.
META_PAGES = "meta_insight_pages"
GOOGLE_BATCHES = "google_ads_batches"
SHOP_ORDERS = "shop_orders"
