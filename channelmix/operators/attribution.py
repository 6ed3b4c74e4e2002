"""Multi-touch attribution: credit for each conversion over the channels touched before it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from channelmix.functions import exact_sum


def _next_conversion(instants: DataFrame) -> DataFrame:
    """Adds `converted_at`, the user's first conversion at or after each instant.

    A user's history is split by day, so one very active user spreads over many tasks; only
    one row for each of their days meets in one place.
    """
    later_first = Window.partitionBy("user_id", "day").orderBy(F.desc("ts"))
    conversion = F.when(F.col("value").isNotNull(), F.col("ts"))
    same_day = instants.withColumn("same_day", F.min(conversion).over(later_first.rowsBetween(Window.unboundedPreceding, 0)))
    days = instants.groupBy("user_id", "day").agg(F.min(conversion).alias("first"))
    after = Window.partitionBy("user_id").orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("user_id", "day", F.min("first").over(after).alias("later_day"))
    return same_day.join(days, ["user_id", "day"]).withColumn("converted_at", F.coalesce("same_day", "later_day"))


def multi_touch_attribution(touches: DataFrame, channels: Sequence[str]) -> DataFrame:
    """Linear, first-touch and last-touch credit per conversion day and channel.

    `touches` hold user_id, ts, channel (one of `channels`) and value, which is NULL unless
    the touch is a conversion. Conversions of one user at one instant are one, with their
    values summed. A conversion's path is the user's touches after the conversion before it,
    up to and including its own instant; touches at one instant share first or last credit.
    """
    counts = F.array(*[F.count_if(F.col("channel") == c) for c in channels])
    instants = touches.where("user_id is not null and ts is not null").groupBy("user_id", "ts").agg(
        counts.alias("counts"), exact_sum("value").alias("value")
    )
    instants = _next_conversion(instants.withColumn("day", F.col("ts").cast("date")))
    paths = instants.where("converted_at is not null").groupBy("user_id", "converted_at").agg(
        F.array(*[F.sum(F.col("counts")[k]) for k in range(len(channels))]).alias("linear"),
        F.min_by("counts", "ts").alias("first_touch"),
        F.max_by("counts", "ts").alias("last_touch"),
        F.sum("value").cast("double").alias("value"),  # only the path's last instant has one
    )

    def credit(kind: str, k: int) -> F.Column:
        touched = F.aggregate(kind, F.lit(0).cast("bigint"), lambda total, n: total + n)
        return (F.col("value") * F.col(kind)[k] / touched).alias(f"{kind}_value")

    kinds = ("linear", "first_touch", "last_touch")
    shares = F.array(*[
        F.struct(F.lit(c).alias("channel"), F.col("linear")[k].alias("touches"), *[credit(kind, k) for kind in kinds])
        for k, c in enumerate(channels)
    ])
    credited = paths.select(F.col("converted_at").cast("date").alias("date_day"), F.inline(shares)).where("touches > 0")
    return credited.groupBy("date_day", "channel").agg(
        *[exact_sum(f"{kind}_value").cast("double").alias(f"{kind}_value") for kind in kinds]
    )
