"""Chart datasets over the marts: monthly MER, ROAS comparison and LTV curves.

Every ratio divides exact sums; none averages ratios.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from channelmix.functions import PAID_CHANNELS, exact_sum, month_start, safe_divide


def monthly_mer(blended: DataFrame) -> DataFrame:
    """Month, spend, revenue and MER (revenue / spend), sorted by month."""
    return (
        blended.groupBy(month_start("date_day").alias("month"))
        .agg(exact_sum("total_spend").alias("spend"), exact_sum("total_revenue").alias("revenue"))
        .select(
            "month",
            F.col("spend").cast("double").alias("spend"),
            F.col("revenue").cast("double").alias("revenue"),
            safe_divide("revenue", "spend").alias("mer"),
        )
        .orderBy("month")
    )


def roas_comparison(channel_daily_df: DataFrame, channels: tuple[str, ...] = PAID_CHANNELS) -> DataFrame:
    """Platform-reported against first-party ROAS per paid channel over all days."""
    return (
        channel_daily_df.where(F.col("channel").isin(*channels))
        .groupBy("channel")
        .agg(
            exact_sum("spend").alias("spend"),
            exact_sum("platform_conversion_value").alias("claimed"),
            exact_sum("revenue").alias("revenue"),
        )
        .select(
            "channel",
            safe_divide("claimed", "spend").alias("platform_roas"),
            safe_divide("revenue", "spend").alias("attributed_roas"),
        )
        .orderBy("channel")
    )


def ltv_curve(cohort_ltv_df: DataFrame, max_age: int = 6) -> DataFrame:
    """Size-weighted cumulative LTV per acquisition channel and age up to max_age.

    Only cohorts with a row at an age count for that age, so a curve can fall.
    """
    return (
        cohort_ltv_df.where(F.col("months_since_first_order") <= max_age)
        .groupBy("acquisition_channel", "months_since_first_order")
        .agg(exact_sum("cumulative_revenue").alias("revenue"), F.sum("cohort_size").alias("size"))
        .select(
            "acquisition_channel",
            "months_since_first_order",
            safe_divide("revenue", "size").alias("ltv"),
        )
        .orderBy("acquisition_channel", "months_since_first_order")
    )
