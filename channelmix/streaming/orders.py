"""Streaming over arriving order export files: daily channel totals and customer acquisition.

No watermark drops anything: an order can be exported months after it was placed, so
state keeps every key. For daily totals that is one entry per day and channel; for
customers it is one entry per customer, which belongs in a RocksDB state store
(`spark.sql.streaming.stateStore.providerClass`) at scale.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from channelmix import schemas
from channelmix.functions import exact_sum
from channelmix.operators.sequencing import first_order_struct
from channelmix.operators.staging import stage_orders
from channelmix.plans.jobs import warehouse
from channelmix.sources import TableStore, parse_order_export
from channelmix.streaming.common import ChangeLog, landed_stream, run_available, versioned_sink


def staged_order_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Arriving export rows, parsed and mapped exactly as the batch staging does."""
    lines = landed_stream(spark, folder, schemas.SHOP_ORDERS, schemas.ORDER_EXPORT, max_files_per_trigger)
    return stage_orders(parse_order_export(lines))


def stream_orders_by_channel_day(
    spark: SparkSession,
    source_dir: str,
    store: TableStore | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Order count and revenue per order day and own channel, kept current as files arrive.

    Runs until the landed files are consumed and returns the current totals.
    """
    store = store or warehouse(spark, source_dir).child("streams", "orders_by_channel_day-v1")
    totals = staged_order_stream(spark, source_dir, max_files_per_trigger).groupBy(
        F.col("order_date").alias("date_day"), "channel"
    ).agg(F.count(F.lit(1)).cast("bigint").alias("orders"), exact_sum("revenue").alias("revenue"))

    def shape(batch: DataFrame) -> DataFrame:
        return batch.select("date_day", "channel", "orders", F.col("revenue").cast("double").alias("revenue"))

    writer = totals.writeStream.outputMode("complete").foreachBatch(versioned_sink(store, "totals", shape))
    run_available(writer, f"{store.root}/_checkpoint")
    return store.read("totals")


def stream_customer_acquisition(
    spark: SparkSession,
    source_dir: str,
    store: TableStore | None = None,
    max_files_per_trigger: int | None = None,
    compact_every: int = 16,
) -> DataFrame:
    """Each customer's first order date, first-touch channel, order count and lifetime revenue.

    State is one aggregate per customer; a late order dated before the current first
    order replaces it. Each micro-batch appends the customers it changed to a change log;
    the current table is each customer's newest logged row, and the log is compacted into
    a snapshot every `compact_every` batches.
    """
    store = store or warehouse(spark, source_dir).child("streams", "customer_acquisition-v1")
    log = ChangeLog(store)
    per_customer = staged_order_stream(spark, source_dir, max_files_per_trigger).groupBy("customer_id").agg(
        first_order_struct().alias("first"),
        F.count(F.lit(1)).cast("bigint").alias("orders"),
        exact_sum("revenue").alias("lifetime_revenue"),
    )

    def append(batch: DataFrame, batch_id: int) -> None:
        log.append(
            batch.select(
                "customer_id",
                F.col("first.order_date").alias("first_order_date"),
                F.col("first.channel").alias("acquisition_channel"),
                "orders",
                F.col("lifetime_revenue").cast("double").alias("lifetime_revenue"),
            ),
            batch_id,
        )

    writer = per_customer.writeStream.outputMode("update").foreachBatch(append)
    run_available(writer, f"{store.root}/_checkpoint")
    log.compact(current_customers(log.read()), compact_every)
    return current_customers(log.read())


def current_customers(changes: DataFrame) -> DataFrame:
    """Newest logged row per customer, NULL customer included."""
    latest = changes.groupBy("customer_id").agg(
        F.max_by(F.struct("first_order_date", "acquisition_channel", "orders", "lifetime_revenue"), "batch").alias(
            "c"
        )
    )
    return latest.select(
        "customer_id",
        "c.first_order_date",
        "c.acquisition_channel",
        "c.orders",
        "c.lifetime_revenue",
    )

