"""Google Ads search-stream batches to raw campaign-day rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from channelmix.functions import metric, required, with_required

# Raw column name and the path of its field inside a result.
RESULT_FIELDS = (
    ("segments_date", "segments.date"),
    ("campaign_id", "campaign.id"),
    ("campaign_name", "campaign.name"),
    ("cost_micros", "metrics.cost_micros"),
    ("impressions", "metrics.impressions"),
    ("clicks", "metrics.clicks"),
    ("conversions", "metrics.conversions"),
    ("conversions_value", "metrics.conversions_value"),
)
# The same without the campaign name, for jobs that only sum measures per day.
MEASURE_FIELDS = tuple(f for f in RESULT_FIELDS if f[0] != "campaign_name")


def google_records(batches: DataFrame, fields: tuple[tuple[str, str], ...] = RESULT_FIELDS) -> DataFrame:
    """One row per result of every batch, with batch_id, position (1-based) and fetched_at.

    The result array is narrowed to the named fields before the explode, so the Parquet
    scan reads just those nested columns; `r` is a flat struct of them.
    """
    narrowed = F.arrays_zip(*[F.col(f"results.{path}").alias(name) for name, path in fields])
    return batches.select("batch_id", "fetched_at", F.posexplode(narrowed).alias("pos", "r")).select(
        "batch_id", "fetched_at", (F.col("pos") + 1).cast("int").alias("position"), "r"
    )


def raw_google_columns(r: F.Column, fields: tuple[tuple[str, str], ...] = RESULT_FIELDS) -> list[F.Column]:
    """The eight raw Google columns of a flat result struct; cost stays in micros.

    A field left out of `fields` is NULL. The date, which every job reads, also checks the
    campaign id.
    """
    name = r["campaign_name"] if any(f[0] == "campaign_name" for f in fields) else F.lit(None).cast("string")
    return [
        with_required(required(r["segments_date"], "segments.date"), r["campaign_id"], "campaign.id").alias("segments_date"),
        required(r["campaign_id"], "campaign.id").cast("string").alias("campaign_id"),
        name.alias("campaign_name"),
        metric(r["cost_micros"], "bigint").alias("cost_micros"),
        metric(r["impressions"], "bigint").alias("impressions"),
        metric(r["clicks"], "bigint").alias("clicks"),
        metric(r["conversions"], "double").alias("conversions"),
        metric(r["conversions_value"], "double").alias("conversions_value"),
    ]


def flatten_google_results(batches: DataFrame) -> DataFrame:
    """Raw Google rows: one per result of every batch, repeats and restatements kept.

    The API omits zero metrics, so an absent metric is 0. A result without a date or a
    campaign id fails the job.
    """
    return google_records(batches).select(*raw_google_columns(F.col("r")))


def google_measures(batches: DataFrame) -> DataFrame:
    """Raw Google rows without the campaign name (NULL), read without that nested column."""
    return google_records(batches, MEASURE_FIELDS).select(*raw_google_columns(F.col("r"), MEASURE_FIELDS))


def google_results_with_fetch(batches: DataFrame) -> DataFrame:
    """Raw Google rows with the batch_id and fetched_at of the batch that carried them."""
    return google_records(batches).select("batch_id", "fetched_at", *raw_google_columns(F.col("r")))
