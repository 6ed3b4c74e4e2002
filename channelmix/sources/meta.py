"""Meta Insights pages to raw campaign-day rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from channelmix.functions import action_value, metric, required, with_required


# Record fields that the raw Meta columns are built from.
RECORD_FIELDS = (
    "date_start", "campaign_id", "campaign_name", "spend", "impressions", "clicks", "actions", "action_values",
)
# The same without the campaign name, for jobs that only sum measures per day.
MEASURE_FIELDS = tuple(f for f in RECORD_FIELDS if f != "campaign_name")


def meta_records(pages: DataFrame, fields: tuple[str, ...] = RECORD_FIELDS) -> DataFrame:
    """One row per record of every page, with its page_id, position (1-based) and fetched_at.

    Only the named record fields are kept: the page array is narrowed field by field
    before the explode, so the Parquet scan reads just those nested columns. posexplode
    runs inside the scan stage, so the page rows never shuffle.
    """
    narrowed = F.arrays_zip(*[F.col(f"data.{f}").alias(f) for f in fields])
    return pages.select(
        "page_id",
        "fetched_at",
        F.posexplode(narrowed).alias("pos", "r"),
    ).select("page_id", "fetched_at", (F.col("pos") + 1).cast("int").alias("position"), "r")


def raw_meta_columns(
    r: F.Column, action_type: str = "purchase", fields: tuple[str, ...] = RECORD_FIELDS
) -> list[F.Column]:
    """The eight raw Meta columns of a record struct; a field left out of `fields` is NULL.

    The date, which every job reads, also checks the campaign ID.
    """
    name = r["campaign_name"] if "campaign_name" in fields else F.lit(None).cast("string")
    return [
        with_required(required(r["date_start"], "date_start"), r["campaign_id"], "campaign_id").alias("date_start"),
        required(r["campaign_id"], "campaign_id").alias("campaign_id"),
        name.alias("campaign_name"),
        metric(r["spend"], "double").alias("spend"),
        metric(r["impressions"], "bigint").alias("impressions"),
        metric(r["clicks"], "bigint").alias("clicks"),
        action_value(r["actions"], action_type).alias("purchases"),
        action_value(r["action_values"], action_type).alias("purchase_value"),
    ]


def flatten_meta_insights(pages: DataFrame) -> DataFrame:
    """Raw Meta rows: one per record of every page, repeats and restatements kept.

    Absent metrics are 0; purchases and their value come from the first `purchase` entry.
    A record without date_start or campaign_id fails the job.
    """
    return meta_records(pages).select(*raw_meta_columns(F.col("r")))


def meta_measures(pages: DataFrame) -> DataFrame:
    """Raw Meta rows without the campaign name (NULL), read without that nested column.

    For jobs that only sum measures per day; missing dates or campaign IDs still fail.
    """
    return meta_records(pages, MEASURE_FIELDS).select(*raw_meta_columns(F.col("r"), fields=MEASURE_FIELDS))


def meta_action_values(pages: DataFrame, action_type: str = "purchase") -> DataFrame:
    """Count and value of one action type per record, from the first matching entry only."""
    return meta_records(pages, ("actions", "action_values")).select(
        "page_id",
        "position",
        action_value(F.col("r.actions"), action_type).alias("count_value"),
        action_value(F.col("r.action_values"), action_type).alias("value_total"),
    )


def meta_records_with_fetch(pages: DataFrame) -> DataFrame:
    """Raw Meta rows with the page_id and fetched_at of the page that carried them."""
    return meta_records(pages).select("page_id", "fetched_at", *raw_meta_columns(F.col("r")))
