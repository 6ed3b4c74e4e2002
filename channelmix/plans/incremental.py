"""Incremental refresh of the current marts as increments of landed data arrive.

State lives in three month-partitioned tables and one by customer:

* `meta` and `google` hold each campaign-day's latest fetch;
* `orders` holds an order's latest export for every month that it was ever dated in, and
  marks the one that counts. Its order, month and customer columns are the index that finds
  the earlier version of a corrected order, whatever date or customer it had;
* `customer_months` holds what each customer spent in each month, that month's first order
  and the date and channel of the customer's first order of all. It lies in partitions by a
  hash of the customer.

Export files that were merged before, with the same rows, are left out of an increment: `files`
holds a count and a checksum of each.

An increment finds the earlier versions of its orders. Their months and customers are
affected beside those that it brings itself: they lose what the corrected order gave them.
The affected months and customers are computed again from the tables, and only their
partitions are replaced: each table is a row of versions, of which every one holds the partitions
that its increment wrote, and readers take the newest of each partition. So rows are written
once, and a write that stops part-way changes nothing. The two marts are small (days times channels, cohort months times
channels times ages). They are written as whole new versions with the affected months
computed again, one version for each increment.

Affected sets are journaled before any state changes, so a refresh that stops part-way and is
run again with the same increment finishes the same way. Merges keep the latest version, so
delivering an increment again, or increments in another order, gives the same tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from channelmix.functions import EXACT, exact, month_age, month_start
from channelmix.operators import marts, merge, staging
from channelmix.operators.aggregates import sum_customer_months
from channelmix.operators.sequencing import ORDER_KEY, customer_key
from channelmix.schemas import GOOGLE_RAW_COLUMNS, META_RAW_COLUMNS, ORDER_COLUMNS
from channelmix.sources import TableStore
from channelmix.sources.tables import new_version_id

RAW_META_DDL = (
    "date_start string, campaign_id string, campaign_name string, spend double, impressions bigint, "
    "clicks bigint, purchases double, purchase_value double"
)
RAW_ORDERS_DDL = "order_id string, customer_id string, order_date string, revenue double, utm_source string"
#: The month of rows without a date.
NO_MONTH = "none"

# Partition column and keys of the tables of current rows.
CURRENT_TABLES = {
    "orders": ("order_month", ["order_id"]),
    "meta": ("day_month", ["campaign_id", "date_start"]),
    "google": ("day_month", ["campaign_id", "segments_date"]),
    "customer_months": ("cbucket", ["first_month", "_ck"]),
}
MARTS = ("channel_daily", "cohort_ltv")
# Marks a run's rows as moved into their table, and a journal as no longer needed.
PUBLISHED = "_PUBLISHED"
FINISHED = "_FINISHED"
# Order and customer IDs are mostly digits, which this codec packs far better than the default one.
CODEC = "zstd"


def _month(day: Column | str) -> Column:
    """The month of a date or of its ISO text."""
    return F.coalesce(F.substring((F.col(day) if isinstance(day, str) else day).cast("string"), 1, 7), F.lit(NO_MONTH))


class IncrementalMarts:
    """Current tables and marts under one store, refreshed one increment at a time."""

    def __init__(self, store: TableStore, buckets: int = 64):
        self.store = store
        self.buckets = buckets
        self.spark = store.spark
        self.root = store.root
        self.marts = store.child("marts")
        self.current = store.child("current")
        self._done: list[str] = []
        if any(self.store.exists(f"{self.current.table_path(name)}/_SUCCESS") for name in CURRENT_TABLES):
            raise ValueError(f"{self.root} holds current tables without versions; deliver the landed data to a new store")

    # Current tables.
    def _partitions(self, name: str) -> tuple[list[str], list[str]]:
        """Folders of a table's partitions: the newest of each, and those that were replaced."""
        newest: dict[str, str] = {}
        replaced = []
        for version in self.current.committed_versions(name):
            for part in self.store.folder_names(version):
                if part in newest:
                    replaced.append(newest[part])
                newest[part] = f"{version}/{part}"
        return list(newest.values()), replaced

    def replaced_partitions(self) -> list[str]:
        """Folders of current rows that newer ones replaced; nothing reads them any more."""
        return [path for name in CURRENT_TABLES for path in self._partitions(name)[1]]

    def _read(self, name: str) -> DataFrame | None:
        newest, _ = self._partitions(name)
        if not newest:
            return None
        return self.spark.read.option("basePath", self.current.table_path(name)).parquet(*newest).drop("v")

    def _read_parts(self, name: str, parts: list) -> DataFrame | None:
        df = self._read(name)
        return None if df is None else df.where(F.col(CURRENT_TABLES[name][0]).isin(*parts))

    def _replace_partitions(self, name: str, rows: DataFrame, run: str) -> None:
        """Replaces the partitions present in rows; they are written aside in full first."""
        writer = rows.write.mode("errorifexists").option("compression", CODEC).partitionBy(CURRENT_TABLES[name][0])
        # The table's version gets its commit marker only after the move.
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{self.root}/_work/{run}/{name}")
        self._publish(name, run)

    def _publish(self, name: str, run: str) -> None:
        """Moves a run's partitions into their table as its newest version."""
        aside = f"{self.root}/_work/{run}/{name}"
        self.current.publish(run, name, aside)
        self.store.mark(f"{aside}/{PUBLISHED}")

    def _read_files(self) -> DataFrame | None:
        path = self.current.table_path("files")
        return self.spark.read.parquet(path) if self.store.exists(path) else None

    # Merges of current rows.
    def _merge_ads(self, name: str, incoming: DataFrame, columns: tuple[str, ...], months: list[str], run: str) -> None:
        """Keeps the latest fetch of each campaign-day."""
        if not months:
            return
        part, keys = CURRENT_TABLES[name]
        payload = [c for c in columns if c not in keys]
        stored = self._read_parts(name, months)
        every = incoming if stored is None else stored.unionByName(incoming)
        latest = every.groupBy(part, *keys).agg(F.max(F.struct("fetched_at", *payload)).alias("w"))
        self._replace_partitions(name, latest.select(*keys, "w.*", part), run)

    def _merge_orders(self, incoming: DataFrame, months: list[str], run: str) -> None:
        """Keeps an order's latest export for each month and marks the latest of all as current.

        Months hold every stored version of the incoming orders, so only for these the mark is
        set anew. A month that an order has left still has its row, so its partition is replaced.
        All rows of an order are brought together once, for its months and for the mark.
        """
        payload = ("customer_id", "order_date", "revenue", "utm_source")
        incoming = incoming.withColumn("current", F.lit(None).cast("boolean"))
        stored = self._read_parts("orders", months)
        every = incoming if stored is None else stored.select(*incoming.columns).unionByName(incoming)
        each = every.repartition("order_id").groupBy("order_id", "order_month").agg(
            F.max(F.struct("exported_at", *payload)).alias("v"), F.max("current").alias("current"), F.max(F.col("current").isNull()).alias("came")
        )
        order = Window.partitionBy("order_id")
        current = F.when(F.max("came").over(order), F.col("v") == F.max("v").over(order)).otherwise(F.col("current"))
        rows = each.select("order_id", "v.*", current.alias("current"), "order_month")
        # The write needs rows by month; orders in a row pack better.
        self._replace_partitions("orders", rows.sortWithinPartitions("order_month", "order_id"), run)

    def _incoming(self, pages: DataFrame, batches: DataFrame, export: DataFrame):
        orders = merge.order_versions(export).select(*ORDER_COLUMNS, "exported_at", _month("order_date").alias("order_month"))
        meta = merge.meta_record_versions(pages).select(*META_RAW_COLUMNS, "fetched_at", _month("date_start").alias("day_month"))
        google = merge.google_result_versions(batches).select(*GOOGLE_RAW_COLUMNS, "fetched_at", _month("segments_date").alias("day_month"))
        return orders, meta, google

    def _new_files(self, export: DataFrame, run: str) -> DataFrame:
        """Lines of the export files that were not merged before with the same lines."""
        file = ["export_file", "exported_at"]
        aside = f"{self.root}/_work/{run}/files"
        checksum = F.sum(F.xxhash64(*export.columns).cast("decimal(20,0)"))
        export.groupBy(*file).agg(F.count(F.lit(1)).alias("lines"), checksum.alias("checksum")).write.parquet(aside)
        files, seen = self.spark.read.parquet(aside), self._read_files()
        if seen is None:
            return export

        def same(a: DataFrame, b: DataFrame, columns: list[str]) -> Column:
            return reduce(lambda x, y: x & y, [a[c].eqNullSafe(b[c]) for c in columns])

        new = files.join(seen, same(files, seen, files.columns), "left_anti")
        return export.join(F.broadcast(new), same(export, new, file), "left_semi")

    def _journal(self, increment_id: str, orders: DataFrame, meta: DataFrame, google: DataFrame) -> DataFrame:
        """Affected customers, and affected months of each table, recorded before any state changes.

        Rows have a kind (customer, orders, meta, google or cohort) and either a customer or a month.
        """
        path = f"{self.root}/_journal/{increment_id}"
        if self.store.exists(f"{path}/_SUCCESS") and not self.store.exists(f"{path}/{FINISHED}"):
            return self.spark.read.parquet(path)
        versions = orders.select("order_id", "order_month", "customer_id")
        stored = self._read("orders")
        if stored is not None:
            came = orders.select(F.col("order_id").alias("came")).distinct()
            earlier = stored.join(came, F.col("order_id").eqNullSafe(F.col("came")), "left_semi")
            versions = versions.unionByName(earlier.select(*versions.columns))
        customers = customer_key(versions).select("_ck", "_cn").distinct()
        months = {"orders": versions.select("order_month"), "meta": meta.select("day_month"), "google": google.select("day_month")}
        known = self._read("customer_months")
        if known is not None:
            months["cohort"] = known.join(customers, ["_ck", "_cn"], "left_semi").select("first_month")
        rows = [df.toDF("month").distinct().select(F.lit(kind).alias("kind"), "month") for kind, df in months.items()]
        rows.append(customers.select(F.lit("customer").alias("kind"), "_ck", "_cn"))
        reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), rows).write.mode("overwrite").parquet(self.store.will_write(path))
        return self.spark.read.parquet(path)

    def apply(self, increment_id: str, pages: DataFrame, batches: DataFrame, export: DataFrame) -> None:
        """Merges one increment into the current tables and writes a new version of both marts."""
        run = new_version_id()
        self.store.will_write(f"{self.root}/_work/{run}")
        orders, meta, google = self._incoming(pages, batches, self._new_files(export, run))
        journal = self._journal(increment_id, orders, meta, google)
        months: dict[str, list[str]] = {kind: [] for kind in ("orders", "meta", "google", "cohort")}
        for r in journal.where("kind <> 'customer'").select("kind", "month").collect():  # bounded by the calendar
            months[r.kind].append(r.month)

        self._merge_ads("meta", meta, META_RAW_COLUMNS, months["meta"], run)
        self._merge_ads("google", google, GOOGLE_RAW_COLUMNS, months["google"], run)
        cohorts = set(months["cohort"])
        if months["orders"]:
            self._merge_orders(orders, months["orders"], run)
            cohorts |= self._update_customers(journal.where("kind = 'customer'").select("_ck", "_cn"), months["orders"], run)

        self._refresh_channel_daily(sorted({*months["orders"], *months["meta"], *months["google"], *cohorts}))
        self._refresh_cohort_ltv(sorted(cohorts))
        self.spark.read.parquet(f"{self.root}/_work/{run}/files").write.mode("append").parquet(self.current.table_path("files"))
        self.store.mark(f"{self.root}/_journal/{increment_id}/{FINISHED}")
        self._done += [f"{self.root}/_journal/{increment_id}", f"{self.root}/_work/{run}"]
        for path in self.replaced_partitions():
            self.store.remove(path)

    def _staged_orders(self, months: list[str]) -> DataFrame:
        """Orders that count, dated in the given months."""
        orders = self._read_parts("orders", months)
        if orders is None:
            return staging.stage_orders(self.spark.createDataFrame([], RAW_ORDERS_DDL))
        return staging.stage_orders(orders.where("current").select(*ORDER_COLUMNS))

    def _update_customers(self, touched: DataFrame, months: list[str], run: str) -> set[str]:
        """Computes the given months of the touched customers' buckets again, and first orders; returns the cohorts that touched customers are in now.

        The months' orders are complete, so they replace these months of everyone in a bucket.
        Orders are summed by customer and month before the rows of a bucket are brought together,
        so a customer with a large share of all orders doesn't load one task.
        """
        bucket = F.pmod(F.xxhash64("_ck", "_cn"), F.lit(self.buckets)).cast("int")
        buckets = sorted(r[0] for r in touched.select(bucket).distinct().collect())
        columns = ["cbucket", "_ck", "_cn", "month", "revenue", "month_first"]
        rows = customer_key(self._staged_orders(months)).withColumns(
            {"cbucket": bucket, "month": _month("order_date"), "month_first": F.struct(*ORDER_KEY), "revenue": exact("revenue")}
        ).select(*columns).where(F.col("cbucket").isin(*buckets))
        rows = rows.groupBy("cbucket", "_ck", "_cn", "month").agg(F.sum("revenue").cast(EXACT).alias("revenue"), F.min("month_first").alias("month_first"))
        known = self._read_parts("customer_months", buckets)
        if known is not None:
            rows = rows.unionByName(known.where(F.col("_ck").isNotNull() & ~F.col("month").isin(*months)).select(*columns))
        # A row without a customer for each bucket, so that a bucket is replaced even when nobody is left in it.
        anchors = self.spark.createDataFrame([(b,) for b in buckets], "cbucket int")
        rows = rows.unionByName(anchors, allowMissingColumns=True).repartition("cbucket")
        customer = Window.partitionBy("cbucket", "_ck", "_cn")
        dated = F.min(F.when(F.col("month") != NO_MONTH, F.col("month_first"))).over(customer)
        rows = rows.withColumn("first", F.coalesce(dated, F.min("month_first").over(customer)))
        first_month = F.when(F.col("_ck").isNotNull(), _month("first.order_date"))
        rows = rows.select(*columns, F.col("first.order_date").alias("first_date"), F.col("first.channel").alias("first_channel"), first_month.alias("first_month"))
        self._replace_partitions("customer_months", rows, run)
        now = self._read_parts("customer_months", buckets).join(touched, ["_ck", "_cn"], "left_semi")
        return {r[0] for r in now.select("first_month").distinct().collect()}

    # Marts.
    def _refresh_channel_daily(self, months: list[str]) -> None:
        meta, google = self._read_parts("meta", months), self._read_parts("google", months)
        ad_frames = [staging.stage_meta(self.spark.createDataFrame([], RAW_META_DDL) if meta is None else meta.select(*META_RAW_COLUMNS))]
        if google is not None:
            ad_frames.append(staging.stage_google(google.select(*GOOGLE_RAW_COLUMNS)))
        customers = self._read("customer_months")
        firsts = None
        if customers is not None:
            # One row for each customer: that of the month with the first order.
            firsts = customers.where(F.col("first_month").isin(*months) & (F.col("month") == F.col("first_month"))).select(F.col("month_first").alias("first"))
        fresh = marts.channel_daily(staging.union_ad_spend(*ad_frames), self._staged_orders(months), firsts)
        self._replace_mart("channel_daily", fresh, _month("date_day"), months)

    def _refresh_cohort_ltv(self, months: list[str]) -> None:
        customers = self._read("customer_months")
        if customers is None:
            fresh = marts.cohort_ltv(self._staged_orders([]))
        else:
            rows = customers.where(F.col("first_month").isin(*months)).select(
                F.when(~F.col("_cn"), F.col("_ck")).alias("customer_id"),
                month_start("first_date").alias("cohort_month"),
                F.col("first_channel").alias("acquisition_channel"),
                month_age("month_first.order_date", "first_date").alias("months_since_first_order"),
                "revenue",
            )
            fresh = marts.cohort_mart(sum_customer_months(rows))
        self._replace_mart("cohort_ltv", fresh, _month("cohort_month"), months)

    def _replace_mart(self, name: str, fresh: DataFrame, month: Column, months: list[str]) -> None:
        if self.marts.has(name):
            fresh = self.marts.read(name).where(~month.isin(*months)).unionByName(fresh)
        self.marts.replace(name, fresh)

    def channel_daily(self) -> DataFrame:
        return self.marts.read("channel_daily")

    def cohort_ltv(self) -> DataFrame:
        return self.marts.read("cohort_ltv")

    def prune(self, keep: int = 2) -> list[str]:
        """Removes old mart versions and the work files of finished increments; returns what was removed.

        The newest keep versions of each mart stay, as does everything that a stopped increment
        needs to go on. Only what this object wrote is removed; folders that an earlier process
        left are for the storage's own retention rules.
        """
        if keep < 1:
            raise ValueError("the newest version of a mart must be kept")
        old = [path for name in MARTS for path in self.marts.committed_versions(name)[:-keep]]
        removed = [path for path in [*old, *self._done] if self.store.remove(path)]
        self._done = []
        return removed
