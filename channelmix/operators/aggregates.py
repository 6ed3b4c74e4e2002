"""Daily and cohort aggregations.

Money and conversions are summed exactly as DECIMAL and reported as DOUBLE, so results
do not depend on partition counts or arrival order. Every aggregation here is a plain
groupBy that Spark combines map-side before its shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from channelmix.functions import EXACT, exact, exact_sum, month_age, month_start
from channelmix.operators.sequencing import customer_firsts, customer_key, first_order_struct, first_orders

AD_MEASURES = ("spend", "impressions", "clicks", "platform_conversions", "platform_conversion_value")
ORDER_MEASURES = ("orders", "revenue", "new_customers", "new_customer_revenue")
_DECIMAL_MEASURES = {"spend", "platform_conversions", "platform_conversion_value", "revenue", "new_customer_revenue"}


def to_output(df: DataFrame, measures: tuple[str, ...]) -> DataFrame:
    """Exact decimal measures as DOUBLE, counts as BIGINT."""
    return df.withColumns(
        {m: F.col(m).cast("double" if m in _DECIMAL_MEASURES else "bigint") for m in measures}
    )


def ad_day_sums(ads: DataFrame) -> DataFrame:
    """Per (date_day, channel): exact sums of the ad measures, kept as DECIMAL."""
    return ads.groupBy("date_day", "channel").agg(
        exact_sum("spend").alias("spend"),
        F.sum("impressions").alias("impressions"),
        F.sum("clicks").alias("clicks"),
        exact_sum("platform_conversions").alias("platform_conversions"),
        exact_sum("platform_conversion_value").alias("platform_conversion_value"),
    )


def ad_spend_by_channel_day(ads: DataFrame) -> DataFrame:
    """Spend, impressions, clicks and platform conversions per day and channel."""
    return to_output(ad_day_sums(ads), AD_MEASURES)


def order_day_rows(staged_orders: DataFrame, firsts: DataFrame | None = None) -> DataFrame:
    """Order measures as rows to be summed per (date_day, channel): one row per order
    (orders, revenue) and one per customer's first order (new_customers and its revenue).

    First orders come from a per-customer aggregation instead of ranking every order.
    `firsts` may give them (a `first` struct per customer) when they are kept.
    """
    zero = F.lit(0).cast(EXACT)
    every = staged_orders.select(
        F.col("order_date").alias("date_day"),
        "channel",
        F.lit(1).cast("bigint").alias("orders"),
        exact("revenue").alias("revenue"),
        F.lit(0).cast("bigint").alias("new_customers"),
        zero.alias("new_customer_revenue"),
    )
    first_rows = (firsts if firsts is not None else first_orders(staged_orders)).select(
        F.col("first.order_date").alias("date_day"),
        F.col("first.channel").alias("channel"),
        F.lit(0).cast("bigint").alias("orders"),
        zero.alias("revenue"),
        F.lit(1).cast("bigint").alias("new_customers"),
        exact("first.revenue").alias("new_customer_revenue"),
    )
    return every.unionByName(first_rows)


def order_day_sums(staged_orders: DataFrame, firsts: DataFrame | None = None) -> DataFrame:
    """Per (order day, the order's own channel): orders, revenue, first orders and their revenue.

    Folded by a union and one aggregation, never a join.
    """
    return (
        order_day_rows(staged_orders, firsts)
        .groupBy("date_day", "channel")
        .agg(*[F.sum(m).alias(m) for m in ORDER_MEASURES])
    )


def orders_by_channel_day(staged_orders: DataFrame) -> DataFrame:
    """Orders, revenue, new customers and their revenue per order day and own channel."""
    return to_output(order_day_sums(staged_orders), ORDER_MEASURES)


def cohort_sizes(staged_orders: DataFrame, firsts: DataFrame | None = None) -> DataFrame:
    """Distinct customers per first-order month and acquisition channel.

    Each customer group has exactly one first order, so counting non-NULL customer IDs
    among first orders is the exact distinct count without a distinct aggregation.
    """
    return (
        (firsts if firsts is not None else customer_firsts(staged_orders))
        .groupBy("cohort_month", "acquisition_channel")
        .agg(F.count("customer_id").cast("bigint").alias("cohort_size"))
    )


def customer_months(staged_orders: DataFrame, firsts: DataFrame | None = None) -> DataFrame:
    """Revenue per customer and order month, with the customer's cohort and age.

    Orders are first folded per customer-month, each with its earliest order, so even a hot
    customer has at most one row per month when its first order is looked up. `firsts` may
    give each customer's first order when they are kept.
    """
    if firsts is None:
        monthly = staged_orders.groupBy("customer_id", month_start("order_date").alias("order_month")).agg(
            exact_sum("revenue").alias("revenue"), first_order_struct().alias("first")
        )
        customer = Window.partitionBy("customer_id")
        dated = F.min(F.when(F.col("order_month").isNotNull(), F.col("first"))).over(customer)
        return monthly.withColumn("first", F.coalesce(dated, F.min("first").over(customer))).select(
            "customer_id",
            month_start("first.order_date").alias("cohort_month"),
            F.col("first.channel").alias("acquisition_channel"),
            month_age("order_month", "first.order_date").alias("months_since_first_order"),
            "revenue",
        )
    monthly = (
        customer_key(staged_orders)
        .groupBy("_ck", "_cn", month_start("order_date").alias("order_month"))
        .agg(exact_sum("revenue").alias("revenue"))
    )
    return monthly.join(customer_key(firsts), ["_ck", "_cn"]).select(
        "customer_id",
        "cohort_month",
        "acquisition_channel",
        month_age("order_month", "first_order_date").alias("months_since_first_order"),
        "revenue",
    )


def cohort_revenue_sums(staged_orders: DataFrame, firsts: DataFrame | None = None) -> DataFrame:
    """Per cohort, channel and age: exact active customers and DECIMAL revenue."""
    return sum_customer_months(customer_months(staged_orders, firsts))


def sum_customer_months(months: DataFrame) -> DataFrame:
    """Active customers and DECIMAL revenue per cohort, channel and age, from rows as `customer_months` gives them.

    A customer has one row per month and one age per month, so counting non-NULL IDs
    among customer-months is the exact distinct count.
    """
    return (
        months.groupBy("cohort_month", "acquisition_channel", "months_since_first_order")
        .agg(
            F.count("customer_id").cast("bigint").alias("active_customers"),
            F.sum("revenue").alias("revenue"),
        )
    )


def cohort_revenue(staged_orders: DataFrame) -> DataFrame:
    """Distinct active customers and revenue per cohort month, channel and month age."""
    return to_output(cohort_revenue_sums(staged_orders), ("revenue",))


def approx_cohort_activity(staged_orders: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct active customers per cohort, channel and age; exact revenue.

    Uses HLL sketches (lgConfigK 14: about 0.8% relative standard error). Sketches are
    duplicate-insensitive, and the same aggregation can keep `hll_sketch_agg` outputs
    to merge with `hll_union_agg` as history grows.
    """
    return (
        customer_months(staged_orders)
        .groupBy("cohort_month", "acquisition_channel", "months_since_first_order")
        .agg(
            F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", lg_config_k))
            .cast("double")
            .alias("active_customers_approx"),
            F.sum("revenue").cast("double").alias("revenue"),
        )
    )
