"""Model graph over one source folder: landed inputs to raw, staged, intermediate and marts.

`Models` builds each model lazily, once, as a DataFrame; Catalyst plans every query that
uses it end to end, pruning landed columns and pushing filters into the scans.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from channelmix.operators import marts, merge, sequencing, staging
from channelmix.sources.google import MEASURE_FIELDS as GOOGLE_MEASURES
from channelmix.sources.google import google_measures
from channelmix.sources.meta import MEASURE_FIELDS as META_MEASURES
from channelmix.sources.meta import meta_measures
from channelmix.sources import (
    date_window,
    flatten_google_results,
    flatten_meta_insights,
    parse_order_export,
    read_google_batches,
    read_meta_pages,
    read_order_export,
)


class Models:
    """Every model of the pipeline over one landed source folder.

    With `current=True` the ads are each campaign-day's latest restatement and the orders
    each order's latest exported version; otherwise every landed row counts.
    """

    def __init__(self, spark: SparkSession, source_dir: str, current: bool = False):
        self.spark = spark
        self.source_dir = source_dir
        self.current = current

    # Landed inputs.
    @cached_property
    def meta_pages(self) -> DataFrame:
        return read_meta_pages(self.spark, self.source_dir)

    @cached_property
    def google_batches(self) -> DataFrame:
        return read_google_batches(self.spark, self.source_dir)

    @cached_property
    def order_export(self) -> DataFrame:
        return read_order_export(self.spark, self.source_dir)

    # Raw extracts.
    @cached_property
    def raw_meta(self) -> DataFrame:
        if self.current:
            return self.latest_meta.select(*merge.META_RAW_COLUMNS)
        return flatten_meta_insights(self.meta_pages)

    @cached_property
    def raw_google(self) -> DataFrame:
        if self.current:
            return self.latest_google.select(*merge.GOOGLE_RAW_COLUMNS)
        return flatten_google_results(self.google_batches)

    @cached_property
    def raw_orders(self) -> DataFrame:
        if self.current:
            return self.latest_orders.select(*merge.ORDER_COLUMNS)
        return parse_order_export(self.order_export)

    # Current state.
    @cached_property
    def latest_orders(self) -> DataFrame:
        return merge.latest_orders(merge.order_versions(self.order_export))

    @cached_property
    def latest_meta(self) -> DataFrame:
        return merge.latest_meta_ad_days(merge.meta_record_versions(self.meta_pages))

    @cached_property
    def latest_google(self) -> DataFrame:
        return merge.latest_google_ad_days(merge.google_result_versions(self.google_batches))

    # Staging and intermediate.
    @cached_property
    def stage_meta_ads(self) -> DataFrame:
        return staging.stage_meta(self.raw_meta)

    @cached_property
    def stage_google_ads(self) -> DataFrame:
        return staging.stage_google(self.raw_google)

    @cached_property
    def stage_shop_orders(self) -> DataFrame:
        return staging.stage_orders(self.raw_orders)

    @cached_property
    def union_ad_spend(self) -> DataFrame:
        return staging.union_ad_spend(self.stage_meta_ads, self.stage_google_ads)

    @cached_property
    def customer_orders(self) -> DataFrame:
        return sequencing.customer_orders(self.stage_shop_orders)

    @cached_property
    def ad_measures(self) -> DataFrame:
        """Staged ad rows for jobs that only sum measures per day and channel.

        Landed records are read without the campaign name, which no such job needs.
        """
        if self.current:
            meta = merge.latest_meta_ad_days(merge.meta_record_versions(self.meta_pages, META_MEASURES))
            google = merge.latest_google_ad_days(merge.google_result_versions(self.google_batches, GOOGLE_MEASURES))
            return staging.union_ad_spend(
                staging.stage_meta(meta.select(*merge.META_RAW_COLUMNS)),
                staging.stage_google(google.select(*merge.GOOGLE_RAW_COLUMNS)),
            )
        return staging.union_ad_spend(self.stage_meta_measures, self.stage_google_measures)

    @cached_property
    def stage_meta_measures(self) -> DataFrame:
        """Staged Meta rows with a NULL campaign name, for checks and sums that never read it."""
        if self.current:
            return self.stage_meta_ads
        return staging.stage_meta(meta_measures(self.meta_pages))

    @cached_property
    def stage_google_measures(self) -> DataFrame:
        """Staged Google rows with a NULL campaign name, for checks and sums that never read it."""
        if self.current:
            return self.stage_google_ads
        return staging.stage_google(google_measures(self.google_batches))

    # Marts.
    @cached_property
    def channel_daily(self) -> DataFrame:
        return marts.channel_daily(self.ad_measures, self.stage_shop_orders)

    @cached_property
    def blended_daily(self) -> DataFrame:
        return marts.blended_daily(self.channel_daily)

    @cached_property
    def cohort_ltv(self) -> DataFrame:
        return marts.cohort_ltv(self.stage_shop_orders)

    def ad_rows_in_window(self, start: str | dt.date | None = None, end: str | dt.date | None = None) -> DataFrame:
        """Raw ad rows of both platforms inside the inclusive day window."""
        meta = date_window(self.raw_meta, "date_start", start, end)
        google = date_window(self.raw_google, "segments_date", start, end)
        return staging.ad_window_rows(meta, google)
