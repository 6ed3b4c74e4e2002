"""Data-quality checks. Each check returns its violating rows; an empty result passes.

`quality_report` runs the 22 data tests of the build and reports one failure count per
test. All counts come back in one Spark job; checks on the same model share its scan.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from channelmix.functions import CHANNELS, exact_sum


def check_unique(df: DataFrame, *cols: str) -> DataFrame:
    """Key values that occur more than once, with their count n; NULL keys are ignored."""
    return (
        df.where(_all_not_null(cols))
        .groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
    )


def _all_not_null(cols: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows where the column is NULL."""
    return df.where(F.col(col).isNull())


def check_accepted_values(df: DataFrame, col: str, values: Sequence[str]) -> DataFrame:
    """Values outside the accepted list, with their count n; NULL passes."""
    return (
        df.where(F.col(col).isNotNull() & ~F.col(col).isin(*values))
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias("n"))
    )


def check_no_negative_spend(channel_daily_df: DataFrame) -> DataFrame:
    """Channel-days whose summed spend is below 0."""
    return channel_daily_df.where(F.col("spend") < 0).select("channel_day_id", "spend")


def check_revenue_reconciles(staged_orders: DataFrame, channel_daily_df: DataFrame, tol: float = 0.01) -> DataFrame:
    """One row with both revenue totals when they differ by more than tol.

    Both totals come from one aggregation over a tagged union, without a join. A NULL
    total (an empty table) never fails.
    """
    tagged = staged_orders.select(F.lit(True).alias("_staged"), "revenue").unionByName(
        channel_daily_df.select(F.lit(False).alias("_staged"), "revenue")
    )
    totals = tagged.agg(
        exact_sum(F.when(F.col("_staged"), F.col("revenue"))).alias("staging_revenue"),
        exact_sum(F.when(~F.col("_staged"), F.col("revenue"))).alias("mart_revenue"),
    )
    return totals.where(F.abs(F.col("staging_revenue") - F.col("mart_revenue")) > F.lit(tol)).select(
        F.col("staging_revenue").cast("double").alias("staging_revenue"),
        F.col("mart_revenue").cast("double").alias("mart_revenue"),
    )


def previous_ltv(cohort_ltv_df: DataFrame) -> DataFrame:
    """Adds the cumulative LTV of the cohort's previous existing age; NULL on the first."""
    cohort = Window.partitionBy("cohort_month", "acquisition_channel").orderBy("months_since_first_order")
    return cohort_ltv_df.withColumn("previous_ltv", F.lag("cumulative_ltv_per_customer").over(cohort))


def check_ltv_non_decreasing(cohort_ltv_df: DataFrame, tol: float = 0.0001) -> DataFrame:
    """Cohort rows whose cumulative LTV falls more than tol below the previous existing age."""
    with_prev = previous_ltv(cohort_ltv_df)
    return with_prev.where(F.col("cumulative_ltv_per_customer") < F.col("previous_ltv") - F.lit(tol)).select(
        "cohort_key", "months_since_first_order", "cumulative_ltv_per_customer", "previous_ltv"
    )


@dataclass(frozen=True)
class CoverageInput:
    """A model to check for date coverage: its rows, date column and whether every day is required."""

    df: DataFrame
    date_col: str
    every_day: bool


def check_date_coverage(models: Mapping[str, CoverageInput], start: dt.date, end: dt.date) -> DataFrame:
    """One summary row per model with a day outside [start, end], or, where every day is
    required, fewer distinct days than the window holds."""
    window_days = (end - start).days + 1
    rows = []
    for name, m in models.items():
        d = F.col(m.date_col)
        summary = m.df.agg(
            F.min(d).alias("min_day"),
            F.max(d).alias("max_day"),
            F.count_distinct(d).cast("bigint").alias("distinct_days"),
        ).select(F.lit(name).alias("model"), "min_day", "max_day", "distinct_days",
                 F.lit(window_days).cast("bigint").alias("window_days"))
        outside = (F.col("min_day") < F.lit(start)) | (F.col("max_day") > F.lit(end))
        fails = outside | (F.col("distinct_days") < F.col("window_days")) if m.every_day else outside
        rows.append(summary.where(F.coalesce(fails, F.lit(False))))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def check_campaign_days_unique(staged: Mapping[str, DataFrame]) -> DataFrame:
    """Per staged ad model, campaign_day_id values that occur more than once, with n."""
    parts = [
        check_unique(df, "campaign_day_id").select(F.lit(name).alias("model"), "campaign_day_id", "n")
        for name, df in staged.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_order_keys(staged_orders: DataFrame) -> DataFrame:
    """Repeated order IDs with their count, plus counts of rows lacking an order or customer ID."""
    dupes = check_unique(staged_orders, "order_id").select(
        F.lit("duplicate_order_id").alias("issue"), "order_id", "n"
    )
    nulls = staged_orders.agg(
        F.count(F.when(F.col("order_id").isNull(), F.lit(1))).alias("null_order_id"),
        F.count(F.when(F.col("customer_id").isNull(), F.lit(1))).alias("null_customer_id"),
    )
    null_rows = nulls.select(
        F.explode(
            F.array(
                F.struct(F.lit("null_order_id").alias("issue"), F.col("null_order_id").alias("n")),
                F.struct(F.lit("null_customer_id").alias("issue"), F.col("null_customer_id").alias("n")),
            )
        ).alias("x")
    ).select(F.col("x.issue").alias("issue"), F.lit(None).cast("string").alias("order_id"), F.col("x.n").alias("n"))
    return dupes.unionByName(null_rows.where(F.col("n") > 0))


def key_issues(df: DataFrame, model: str, key: Column) -> DataFrame:
    """Key values of a model that are NULL or occur more than once, with their count n."""
    counted = df.groupBy(key.alias("key_value")).agg(F.count(F.lit(1)).alias("n"))
    return counted.where(F.col("key_value").isNull() | (F.col("n") > 1)).select(
        F.lit(model).alias("model"), "key_value", "n"
    )


def check_mart_keys(channel_daily_df: DataFrame, blended_daily_df: DataFrame, cohort_ltv_df: DataFrame) -> DataFrame:
    """NULL or repeated grain keys in the three marts."""
    return (
        key_issues(channel_daily_df, "channel_daily", F.col("channel_day_id"))
        .unionByName(key_issues(blended_daily_df, "blended_daily", F.col("date_day").cast("string")))
        .unionByName(key_issues(cohort_ltv_df, "cohort_ltv", F.col("cohort_key")))
    )


def check_unmapped_sources(
    staged_orders: DataFrame, accepted: Sequence[str] = ("meta", "google", "email", "organic")
) -> DataFrame:
    """Normalized UTM sources whose channel is outside the accepted list, with row counts.

    Leave `other` out of the list to find sources that no alias maps.
    """
    return (
        staged_orders.where(~F.col("channel").isin(*accepted))
        .groupBy("utm_source")
        .agg(F.count(F.lit(1)).alias("n"))
    )


# The 22 data tests of a build: (check, model, column). Custom tests have no column.
DATA_TESTS: tuple[tuple[str, str, str | None], ...] = (
    ("unique", "stage_meta_ads", "campaign_day_id"),
    ("not_null", "stage_meta_ads", "campaign_day_id"),
    ("not_null", "stage_meta_ads", "date_day"),
    ("not_null", "stage_meta_ads", "spend"),
    ("unique", "stage_google_ads", "campaign_day_id"),
    ("not_null", "stage_google_ads", "campaign_day_id"),
    ("not_null", "stage_google_ads", "date_day"),
    ("not_null", "stage_google_ads", "spend"),
    ("unique", "stage_shop_orders", "order_id"),
    ("not_null", "stage_shop_orders", "order_id"),
    ("not_null", "stage_shop_orders", "customer_id"),
    ("accepted_values", "stage_shop_orders", "channel"),
    ("unique", "channel_daily", "channel_day_id"),
    ("not_null", "channel_daily", "channel_day_id"),
    ("accepted_values", "channel_daily", "channel"),
    ("unique", "blended_daily", "date_day"),
    ("not_null", "blended_daily", "date_day"),
    ("unique", "cohort_ltv", "cohort_key"),
    ("not_null", "cohort_ltv", "cohort_key"),
    ("no_negative_spend", "channel_daily", None),
    ("revenue_reconciles", "channel_daily", None),
    ("ltv_non_decreasing", "cohort_ltv", None),
)

# Models each test reads besides its own.
TEST_READS = {("revenue_reconciles", "channel_daily"): ("stage_shop_orders",)}


def _count_rows(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).cast("bigint").alias("failures"))


def test_failures(
    check: str,
    model: str,
    column: str | None,
    models: Mapping[str, DataFrame],
    accepted_channels: Sequence[str] = CHANNELS,
) -> DataFrame:
    """One row with the failure count of one data test."""
    df = models[model]
    if check == "unique":
        failing = check_unique(df, column)
    elif check == "not_null":
        failing = check_not_null(df, column)
    elif check == "accepted_values":
        failing = check_accepted_values(df, column, accepted_channels)
    elif check == "no_negative_spend":
        failing = check_no_negative_spend(df)
    elif check == "revenue_reconciles":
        failing = check_revenue_reconciles(models["stage_shop_orders"], df)
    elif check == "ltv_non_decreasing":
        failing = check_ltv_non_decreasing(df)
    else:
        raise ValueError(f"unknown data test {check}")
    return _count_rows(failing)


def _as_rows(counts: DataFrame, check_of: Mapping[str, tuple[str, str]], model: str) -> DataFrame:
    """Turns one row of named counts into (check, model, column_name, failures) rows."""
    return counts.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(check).alias("check"),
                        F.lit(column).alias("column_name"),
                        F.col(name).cast("bigint").alias("failures"),
                    )
                    for name, (check, column) in check_of.items()
                ]
            )
        ).alias("x")
    ).select("x.check", F.lit(model).alias("model"), "x.column_name", "x.failures")


def _key_and_null_counts(df: DataFrame, model: str, key: str | None, not_null: Sequence[str]) -> DataFrame:
    """unique (on key) and not_null failure counts of one model from one aggregation.

    With a key, rows are grouped by it once; each group carries its row count and its
    NULL counts, so repeated keys, NULL keys and NULLs elsewhere come from the same pass.
    """
    if key is None:
        counts = df.agg(*[F.count(F.when(F.col(c).isNull(), F.lit(1))).alias(f"nn_{c}") for c in not_null])
        return _as_rows(counts, {f"nn_{c}": ("not_null", c) for c in not_null}, model)
    others = [c for c in not_null if c != key]
    grouped = df.groupBy(key).agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.count(F.when(F.col(c).isNull(), F.lit(1))).alias(f"_nn_{c}") for c in others],
    )
    counts = grouped.agg(
        F.count(F.when(F.col(key).isNotNull() & (F.col("_n") > 1), F.lit(1))).alias("uq"),
        F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("_n"))), F.lit(0)).alias(f"nn_{key}"),
        *[F.coalesce(F.sum(f"_nn_{c}"), F.lit(0)).alias(f"nn_{c}") for c in others],
    )
    check_of = {"uq": ("unique", key)}
    check_of.update({f"nn_{c}": ("not_null", c) for c in not_null})
    return _as_rows(counts, check_of, model)


def quality_report(
    models: Mapping[str, DataFrame],
    tests: Sequence[tuple[str, str, str | None]] = DATA_TESTS,
) -> DataFrame:
    """check, model, column_name, failures and passed for each data test, in test order.

    A model's unique test and its not_null tests share one aggregation; the other tests
    add one small aggregation each. All counts come back in one Spark job.
    """
    parts: list[DataFrame] = []
    for model in dict.fromkeys(m for _, m, _ in tests):
        mine = [t for t in tests if t[1] == model]
        uniques = [c for check, _, c in mine if check == "unique"]
        not_null = [c for check, _, c in mine if check == "not_null"]
        key = uniques[0] if len(uniques) == 1 else None
        if key is not None or not_null:
            parts.append(_key_and_null_counts(models[model], model, key, not_null))
        for check, _, column in mine:
            if check == "not_null" or (check == "unique" and column == key):
                continue
            parts.append(
                test_failures(check, model, column, models).select(
                    F.lit(check).alias("check"),
                    F.lit(model).alias("model"),
                    F.lit(column).cast("string").alias("column_name"),
                    "failures",
                )
            )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("passed", F.col("failures") == 0)
