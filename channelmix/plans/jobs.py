"""One job per query: each takes a Spark session and a landed source folder.

A source folder holds `meta_insight_pages`, `google_ads_batches` and `shop_orders` as
Parquet. Jobs that write tables write them to `warehouse(spark, source_dir)` unless a
store is given; each returns the rows it produced as a DataFrame.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from channelmix.operators import aggregates, marts, merge, quality, reports, sequencing, staging
from channelmix.operators.quality import CoverageInput
from channelmix.plans.models import Models
from channelmix.sources import TableStore, enforce_contract, resolve_window
from channelmix.sources import meta_action_values as _meta_action_values
from channelmix.sources.google import MEASURE_FIELDS as GOOGLE_MEASURES
from channelmix.sources.meta import MEASURE_FIELDS as META_MEASURES


def warehouse(spark: SparkSession, source_dir: str) -> TableStore:
    """The default store for tables built from one source folder, in the shared folder."""
    tail = source_dir.rstrip("/").rsplit("/", 1)[-1] or "root"
    tag = hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:10]
    return TableStore.shared(spark, "channelmix", f"{tail}-{tag}")


# Sources and raw extracts.
def flatten_meta_insights(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw Meta rows: one per landed record, metrics parsed, purchases from the first `purchase` entry."""
    return Models(spark, source_dir).raw_meta


def meta_action_values(spark: SparkSession, source_dir: str, action_type: str = "purchase") -> DataFrame:
    """Count and value of one action type per Meta record, keyed by page and position."""
    return _meta_action_values(Models(spark, source_dir).meta_pages, action_type)


def flatten_google_results(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw Google rows: one per landed result, cost kept in micros, absent metrics 0."""
    return Models(spark, source_dir).raw_google


def enforce_orders_contract(spark: SparkSession, source_dir: str) -> DataFrame:
    """The export's five contract columns in order, as text; fails naming missing columns."""
    return enforce_contract(Models(spark, source_dir).order_export)


def ad_date_window(
    spark: SparkSession, source_dir: str, start: str | None = None, end: str | None = None
) -> DataFrame:
    """Raw ad rows of both platforms inside the day window (default: the 365 days ending yesterday)."""
    return Models(spark, source_dir).ad_rows_in_window(start, end)


def utm_source_channels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every distinct raw UTM source with its normalized value, channel and order rows."""
    return staging.utm_source_channels(Models(spark, source_dir).raw_orders)


# Staging and intermediate models.
def stage_meta_ads(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged Meta rows: typed day, channel meta, platform conversions, day-and-campaign key."""
    return Models(spark, source_dir).stage_meta_ads


def stage_google_ads(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged Google rows: typed day, channel google, spend from micros, day-and-campaign key."""
    return Models(spark, source_dir).stage_google_ads


def stage_shop_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged orders: typed date, normalized UTM source and its channel; every row kept."""
    return Models(spark, source_dir).stage_shop_orders


def union_ad_spend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged Meta and Google rows stacked over the ten shared columns, duplicates kept."""
    return Models(spark, source_dir).union_ad_spend


def customer_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every order with its sequence number, first-touch channel, cohort month and age."""
    return Models(spark, source_dir).customer_orders


def customer_acquisition(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per customer: first order, acquisition channel, cohort, orders and revenue."""
    return sequencing.customer_acquisition(Models(spark, source_dir).stage_shop_orders)


def ad_spend_by_channel_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Spend, impressions, clicks and platform conversions per day and channel."""
    return aggregates.ad_spend_by_channel_day(Models(spark, source_dir).ad_measures)


def orders_by_channel_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders, revenue, new customers and their revenue per order day and own channel."""
    return aggregates.orders_by_channel_day(Models(spark, source_dir).stage_shop_orders)


def cohort_sizes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct customers per first-order month and acquisition channel."""
    return aggregates.cohort_sizes(Models(spark, source_dir).stage_shop_orders)


def cohort_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact active customers and revenue per cohort month, channel and month age."""
    return aggregates.cohort_revenue(Models(spark, source_dir).stage_shop_orders)


def approx_cohort_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """HLL-estimated active customers and exact revenue per cohort, channel and age."""
    return aggregates.approx_cohort_activity(Models(spark, source_dir).stage_shop_orders)


# Marts, written as tables.
def channel_daily(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Builds the channel daily mart, writes it as the channel_daily table and returns it."""
    store = store or warehouse(spark, source_dir).child("analytics")
    return store.replace("channel_daily", Models(spark, source_dir).channel_daily)


def blended_daily(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Builds the blended daily mart, writes it as the blended_daily table and returns it."""
    store = store or warehouse(spark, source_dir).child("analytics")
    return store.replace("blended_daily", Models(spark, source_dir).blended_daily)


def cohort_ltv(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Builds the cohort LTV mart, writes it as the cohort_ltv table and returns it."""
    store = store or warehouse(spark, source_dir).child("analytics")
    return store.replace("cohort_ltv", Models(spark, source_dir).cohort_ltv)


# Reports.
def monthly_mer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly spend, revenue and MER from the blended daily mart, sorted by month."""
    return reports.monthly_mer(Models(spark, source_dir).blended_daily)


def roas_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    """Platform-claimed against first-party ROAS for meta and google over all days."""
    return reports.roas_comparison(Models(spark, source_dir).channel_daily)


def ltv_curve(spark: SparkSession, source_dir: str, max_age: int = 6) -> DataFrame:
    """Size-weighted cumulative LTV per acquisition channel and age up to max_age."""
    return reports.ltv_curve(Models(spark, source_dir).cohort_ltv, max_age)


# Current-state merges and marts over them.
def latest_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """One current row per order: its most recently exported version."""
    return Models(spark, source_dir).latest_orders


def latest_meta_ad_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """One current row per Meta campaign-day: the record on the latest-fetched page."""
    return Models(spark, source_dir).latest_meta


def latest_google_ad_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """One current row per Google campaign-day: the result in the latest-fetched batch."""
    return Models(spark, source_dir).latest_google


def ad_restatements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Campaign-days fetched more than once, with first-reported and latest spend."""
    m = Models(spark, source_dir)
    return merge.ad_restatements(
        merge.meta_record_versions(m.meta_pages, META_MEASURES),
        merge.google_result_versions(m.google_batches, GOOGLE_MEASURES),
    )


def order_restatements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders exported more than once, with first and latest revenue."""
    return merge.order_restatements(merge.order_versions(Models(spark, source_dir).order_export))


def channel_daily_current(spark: SparkSession, source_dir: str) -> DataFrame:
    """The channel daily mart over current data: latest restatements and order versions."""
    return Models(spark, source_dir, current=True).channel_daily


def cohort_ltv_current(spark: SparkSession, source_dir: str) -> DataFrame:
    """The cohort LTV mart over each order's latest exported version."""
    return Models(spark, source_dir, current=True).cohort_ltv


def cohort_ltv_by_first_campaign(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cohort LTV over current orders by the UTM campaign of each customer's first order."""
    keep = ("utm_campaign",)
    latest = merge.latest_orders(merge.order_versions(Models(spark, source_dir).order_export, keep), keep)
    return marts.cohort_ltv_by_first_campaign(staging.stage_orders(latest, keep=keep))


def cohort_payback(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ad spend, CAC, LTV so far and months to payback per first-order month and channel, over current data."""
    m = Models(spark, source_dir, current=True)
    return marts.cohort_payback(m.channel_daily, m.cohort_ltv)


def campaign_daily_current(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Builds the campaign mart over the latest restatements, writes it as campaign_daily and returns it."""
    store = store or warehouse(spark, source_dir).child("analytics")
    return store.replace("campaign_daily", marts.campaign_daily(Models(spark, source_dir, current=True).union_ad_spend))


def restatement_impact_by_channel_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ad spend and platform ROAS per day and channel, as first reported and after restatements."""
    m, keep = Models(spark, source_dir), ("fetched_at",)
    meta = staging.stage_meta(merge.meta_record_versions(m.meta_pages, META_MEASURES), keep)
    google = staging.stage_google(merge.google_result_versions(m.google_batches, GOOGLE_MEASURES), keep)
    return merge.restatement_impact(meta.unionByName(google))


# Quality checks.
def check_campaign_days_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    """Campaign-days that occur more than once in either staged ad model."""
    m = Models(spark, source_dir)
    return quality.check_campaign_days_unique(
        {"stage_meta_ads": m.stage_meta_measures, "stage_google_ads": m.stage_google_measures}
    )


def check_order_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeated order IDs and counts of staged orders lacking an order or customer ID."""
    return quality.check_order_keys(Models(spark, source_dir).stage_shop_orders)


def check_mart_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL or repeated grain keys in the three marts."""
    m = Models(spark, source_dir)
    return quality.check_mart_keys(m.channel_daily, m.blended_daily, m.cohort_ltv)


def check_unmapped_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Normalized UTM sources that no alias maps (channel other), with row counts."""
    return quality.check_unmapped_sources(Models(spark, source_dir).stage_shop_orders)


def check_no_negative_spend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Channel-days whose summed spend is negative."""
    return quality.check_no_negative_spend(Models(spark, source_dir).channel_daily)


def check_revenue_reconciles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Both revenue totals when staged orders and the channel mart differ by more than 0.01."""
    m = Models(spark, source_dir)
    return quality.check_revenue_reconciles(m.stage_shop_orders, m.channel_daily)


def check_ltv_non_decreasing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cohort rows whose cumulative LTV falls below the previous existing age."""
    return quality.check_ltv_non_decreasing(Models(spark, source_dir).cohort_ltv)


def requested_window(spark: SparkSession, source_dir: str) -> tuple[dt.date, dt.date]:
    """The span of days the landed ad fetches asked for: earliest start to latest end."""
    m = Models(spark, source_dir)
    spans = (
        m.meta_pages.select("window_start", "window_end")
        .unionByName(m.google_batches.select("window_start", "window_end"))
        .agg(F.min("window_start").alias("s"), F.max("window_end").alias("e"))
        .first()
    )
    if spans["s"] is None or spans["e"] is None:
        return resolve_window()
    return dt.date.fromisoformat(spans["s"]), dt.date.fromisoformat(spans["e"])


def check_date_coverage(
    spark: SparkSession,
    source_dir: str,
    start: str | dt.date | None = None,
    end: str | dt.date | None = None,
) -> DataFrame:
    """Date coverage of the staged models; the window defaults to the span the fetches requested."""
    if start is None or end is None:
        s, e = requested_window(spark, source_dir)
        start = start or s
        end = end or e
    start = start if isinstance(start, dt.date) else dt.date.fromisoformat(start)
    end = end if isinstance(end, dt.date) else dt.date.fromisoformat(end)
    m = Models(spark, source_dir)
    return quality.check_date_coverage(
        {
            "stage_meta_ads": CoverageInput(m.stage_meta_measures, "date_day", True),
            "stage_google_ads": CoverageInput(m.stage_google_measures, "date_day", True),
            "stage_shop_orders": CoverageInput(m.stage_shop_orders, "order_date", False),
        },
        start,
        end,
    )


def quality_report(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """All 22 data tests over the models built from a source folder, whatever fails.

    Each landed table is parsed once: the staged rows are written with the columns that marts
    and tests read, the marts are built from them and written, and the tests read both back.
    """
    store = store or warehouse(spark, source_dir).child("quality")
    m = Models(spark, source_dir)
    frames = {name: store.replace(name, df.drop("campaign_name")) for name, df in (
        ("stage_meta_ads", m.stage_meta_measures), ("stage_google_ads", m.stage_google_measures), ("stage_shop_orders", m.stage_shop_orders.drop("utm_source")),
    )}
    ads = frames["stage_meta_ads"].unionByName(frames["stage_google_ads"])
    frames["channel_daily"] = store.replace("channel_daily", marts.channel_daily(ads, frames["stage_shop_orders"]))
    frames["blended_daily"] = store.replace("blended_daily", marts.blended_daily(frames["channel_daily"]))
    frames["cohort_ltv"] = store.replace("cohort_ltv", marts.cohort_ltv(frames["stage_shop_orders"]))
    return quality.quality_report(frames)
