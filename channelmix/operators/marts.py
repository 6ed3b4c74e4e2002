"""The marts: daily figures by channel, campaign and in total, and cohort lifetime value."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from channelmix.functions import EXACT, PAID_CHANNELS, exact, exact_sum, grain_key, normalize_utm, null_token_to_null, safe_divide
from channelmix.operators.aggregates import (
    AD_MEASURES,
    ORDER_MEASURES,
    cohort_revenue_sums,
    order_day_rows,
    to_output,
)

_DECIMALS = {"spend", "platform_conversions", "platform_conversion_value", "revenue", "new_customer_revenue"}

CHANNEL_DAILY_COLUMNS = (
    "channel_day_id", "date_day", "channel", *AD_MEASURES, *ORDER_MEASURES,
    "ctr", "cpc", "platform_roas", "attributed_roas", "cac",
)


def join_spend_orders(ad_rows: DataFrame, order_rows: DataFrame) -> DataFrame:
    """Ad and order measures side by side per (date_day, channel), either side optional.

    Each side's measures are zero-filled on the other side's rows and one sum per key
    folds both: the zero-filled full outer join of the two sides' totals, computed by a
    single aggregation (combined map-side) instead of two aggregations and a sort-merge
    join. Inputs may be detail rows or per-key totals.
    """
    zero_dec, zero_int = F.lit(0).cast(EXACT), F.lit(0).cast("bigint")

    def widen(df: DataFrame, have: tuple[str, ...]) -> DataFrame:
        cols = [F.col("date_day"), F.col("channel")]
        for m in (*AD_MEASURES, *ORDER_MEASURES):
            if m in have:
                cols.append((exact(m) if m in _DECIMALS else F.col(m).cast("bigint")).alias(m))
            else:
                cols.append((zero_dec if m in _DECIMALS else zero_int).alias(m))
        return df.select(*cols)

    return (
        widen(ad_rows, AD_MEASURES)
        .unionByName(widen(order_rows, ORDER_MEASURES))
        .groupBy("date_day", "channel")
        .agg(*[F.sum(m).alias(m) for m in (*AD_MEASURES, *ORDER_MEASURES)])
    )


def channel_kpis(df: DataFrame) -> DataFrame:
    """ctr, cpc, platform_roas, attributed_roas and cac; NULL when a denominator is 0."""
    return df.withColumns(
        {
            "ctr": safe_divide("clicks", "impressions"),
            "cpc": safe_divide("spend", "clicks"),
            "platform_roas": safe_divide("platform_conversion_value", "spend"),
            "attributed_roas": safe_divide("revenue", "spend"),
            "cac": safe_divide("spend", "new_customers"),
        }
    )


def channel_daily(ads: DataFrame, staged_orders: DataFrame, first_rows: DataFrame | None = None) -> DataFrame:
    """Spend, platform claims, store orders, new customers and five KPIs per day and channel.

    Revenue is credited to each order's own channel; new customers are first orders.
    `first_rows` may give the customers' first orders (a `first` struct per customer).
    """
    joined = join_spend_orders(ads, order_day_rows(staged_orders, first_rows))
    out = to_output(joined, (*AD_MEASURES, *ORDER_MEASURES))
    out = out.withColumn("channel_day_id", grain_key("date_day", "channel"))
    return channel_kpis(out).select(*CHANNEL_DAILY_COLUMNS)


def totals_by_day(channel_daily_df: DataFrame, paid_channels: tuple[str, ...] = PAID_CHANNELS) -> DataFrame:
    """Per day: exact spend and revenue sums (DECIMAL), orders, new and paid new customers."""
    return channel_daily_df.groupBy("date_day").agg(
        exact_sum("spend").alias("total_spend"),
        exact_sum("revenue").alias("total_revenue"),
        F.sum("orders").cast("bigint").alias("total_orders"),
        F.sum("new_customers").cast("bigint").alias("new_customers"),
        F.sum(F.when(F.col("channel").isin(*paid_channels), F.col("new_customers")).otherwise(F.lit(0)))
        .cast("bigint")
        .alias("paid_new_customers"),
    )


def blended_daily(channel_daily_df: DataFrame, paid_channels: tuple[str, ...] = PAID_CHANNELS) -> DataFrame:
    """Daily totals across channels with MER and blended CAC, both ratios of sums.

    Blended CAC divides by all new customers, paid or not.
    """
    day = totals_by_day(channel_daily_df, paid_channels)
    return day.select(
        "date_day",
        F.col("total_spend").cast("double").alias("total_spend"),
        F.col("total_revenue").cast("double").alias("total_revenue"),
        "total_orders",
        "new_customers",
        "paid_new_customers",
        safe_divide("total_revenue", "total_spend").alias("mer"),
        safe_divide("total_spend", "new_customers").alias("blended_cac"),
    )


def with_cohort_sizes(cohorts: DataFrame) -> DataFrame:
    """Cohort rows with their cohort's size, which is the number of customers active at age 0.

    Every customer's first order has age 0, so no join with a size table is needed.
    """
    cohort = Window.partitionBy("cohort_month", "acquisition_channel")
    at_start = F.max(F.when(F.col("months_since_first_order") == 0, F.col("active_customers"))).over(cohort)
    # Customers with no dated order form a cohort without a month, whose only row has no age.
    return cohorts.withColumn("cohort_size", F.coalesce(at_start, "active_customers"))


def cumulative_revenue(cohorts: DataFrame) -> DataFrame:
    """Adds the running revenue of each cohort and channel in age order (rows up to this one)."""
    cohort = Window.partitionBy("cohort_month", "acquisition_channel").orderBy("months_since_first_order")
    return cohorts.withColumn(
        "cumulative_revenue",
        F.sum("revenue").over(cohort.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
    )


def cohort_kpis(df: DataFrame) -> DataFrame:
    """retention_rate and cumulative_ltv_per_customer; NULL when the cohort size is 0."""
    return df.withColumns(
        {
            "retention_rate": safe_divide("active_customers", "cohort_size"),
            "cumulative_ltv_per_customer": safe_divide("cumulative_revenue", "cohort_size"),
        }
    )


def cohort_ltv(staged_orders: DataFrame, firsts: DataFrame | None = None) -> DataFrame:
    """Retention and cumulative revenue per customer by cohort month, channel and age.

    Sparse: an age without orders has no row. `firsts` may give each customer's
    first_order_date, acquisition_channel and cohort_month when they are kept.
    """
    return cohort_mart(cohort_revenue_sums(staged_orders, firsts))


def cohort_mart(sums: DataFrame) -> DataFrame:
    """The cohort mart from active customers and revenue per cohort, channel and age."""
    out = cumulative_revenue(with_cohort_sizes(sums)).select(
        grain_key("cohort_month", "acquisition_channel", "months_since_first_order").alias("cohort_key"),
        "cohort_month",
        "acquisition_channel",
        "months_since_first_order",
        "cohort_size",
        "active_customers",
        F.col("revenue").cast("double").alias("revenue"),
        F.col("cumulative_revenue").cast("double").alias("cumulative_revenue"),
    )
    return cohort_kpis(out)


def cohort_ltv_by_first_campaign(staged_orders: DataFrame) -> DataFrame:
    """Cohort LTV with the UTM campaign of each customer's first order in place of the channel.

    `staged_orders` also hold utm_campaign as captured. Orders without a campaign count as
    one campaign, NULL.
    """
    campaign = F.nullif(normalize_utm(null_token_to_null("utm_campaign")), F.lit(""))
    cohorts = cohort_ltv(staged_orders.withColumn("channel", campaign))
    return cohorts.drop("cohort_key").withColumnRenamed("acquisition_channel", "first_campaign")


def campaign_daily(ads: DataFrame) -> DataFrame:
    """Spend, clicks and platform conversions with their ratios per campaign and day.

    `ads` hold one staged row per campaign-day. All days of a campaign carry its current
    name, the one on the latest day that has any, so a rename never splits a campaign.
    """
    campaign = Window.partitionBy("channel", "campaign_id")
    named = F.when(F.col("campaign_name").isNotNull(), F.struct("date_day", "campaign_name"))
    current = ads.withColumn("campaign_name", F.max(named).over(campaign)["campaign_name"])
    return current.select(
        "date_day", "channel", "campaign_id", "campaign_name", *[F.coalesce(m, F.lit(0)).alias(m) for m in AD_MEASURES],
        safe_divide("clicks", "impressions").alias("ctr"),
        safe_divide("spend", "clicks").alias("cpc"),
        safe_divide("platform_conversion_value", "spend").alias("platform_roas"),
    )


def cohort_payback(channel_daily_df: DataFrame, cohort_ltv_df: DataFrame) -> DataFrame:
    """Acquisition cost of each month and channel against the value of the customers it brought.

    A month and channel has a row when it has a cohort or spent money. payback_months is the
    first age at which the cohort's revenue covered the spend, whatever was refunded later.
    """
    spent = (
        channel_daily_df.groupBy(F.trunc("date_day", "month").alias("cohort_month"), F.col("channel").alias("acquisition_channel"))
        .agg(exact_sum("spend").cast("double").alias("spend"))
        .where("spend <> 0")
    )
    age = F.col("months_since_first_order")
    covered = F.col("cumulative_revenue") >= F.col("spend")
    out = (
        cohort_ltv_df.join(spent, ["cohort_month", "acquisition_channel"], "full")
        .groupBy("cohort_month", "acquisition_channel")
        .agg(
            F.coalesce(F.max("spend"), F.lit(0.0)).alias("spend"),
            F.coalesce(F.max("cohort_size"), F.lit(0)).cast("bigint").alias("new_customers"),
            # Orders without a date have no age; they come first in the running revenue.
            F.coalesce(F.max_by("cumulative_revenue", F.coalesce(age, F.lit(-1))), F.lit(0.0)).alias("revenue"),
            F.min(F.when(covered, age)).cast("bigint").alias("payback_months"),
        )
    )
    ratios = out.withColumn("cac", safe_divide("spend", "new_customers")).withColumn("ltv", safe_divide("revenue", "new_customers"))
    return ratios.select(
        "cohort_month", "acquisition_channel", "spend", "new_customers", "revenue", "cac", "ltv",
        safe_divide("ltv", "cac").alias("ltv_to_cac"), "payback_months",
    )


def grand_total(df: DataFrame, col: str) -> DataFrame:
    """Ungrouped exact sum of a column: one row, NULL on empty input."""
    return df.agg(exact_sum(col).alias(col))
