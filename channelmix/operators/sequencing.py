"""Customer sequencing and first-touch attribution, built to survive hot customers.

A customer is a group of equal customer_id values; all orders without a customer form
one group too. A guest-checkout account or the NULL group can hold a large share of all
orders, so nothing here sends one customer's whole history to one task:

* per-customer facts (first order, counts, revenue) are aggregations, which Spark
  combines map-side before the shuffle;
* the order number is a distributed rank over range partitions of the order key, with
  customers that cross a partition boundary patched from a table of at most two rows
  per partition (see `customer_orders`).

Orders tied on (order_date, order_id) are further ordered by revenue and channel, so a
recomputed partition always ranks the same way; rows equal in all of these are
interchangeable in the output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from channelmix.functions import exact_sum, month_age, month_start
from channelmix.sources.tables import TableStore, new_version_id

# Order of a customer's orders: date, then order ID in code-point order, then tie-breakers.
ORDER_KEY = ("order_date", "order_id", "revenue", "channel")


def customer_key(df: DataFrame) -> DataFrame:
    """Adds a non-NULL join key (_ck, _cn) that keeps the NULL customer group apart from ''."""
    return df.withColumns(
        {"_ck": F.coalesce(F.col("customer_id"), F.lit("")), "_cn": F.col("customer_id").isNull()}
    )


def first_order_struct() -> Column:
    """The customer's first order by ORDER_KEY, as a struct of those fields.

    An order without a date is the first one only of a customer who has no dated order.
    """
    order = F.struct(*[F.col(c) for c in ORDER_KEY])
    return F.coalesce(F.min(F.when(F.col("order_date").isNotNull(), order)), F.min(order))


def first_orders(staged_orders: DataFrame) -> DataFrame:
    """One row per customer group: its first order and lifetime totals.

    Columns: customer_id, first (struct of ORDER_KEY), orders, lifetime_revenue (DECIMAL),
    last_order_date. A plain aggregation, so hot customers are combined map-side.
    """
    return staged_orders.groupBy("customer_id").agg(
        first_order_struct().alias("first"),
        F.count(F.lit(1)).alias("orders"),
        exact_sum("revenue").alias("lifetime_revenue"),
        F.max("order_date").alias("last_order_date"),
    )


def cohort_age(df: DataFrame) -> DataFrame:
    """Adds cohort_month (first day of the first order's month) and the age in calendar
    months: 12 x year difference + month difference, so January 31 to February 1 is 1."""
    return df.withColumns(
        {
            "cohort_month": month_start("first_order_date"),
            "months_since_first_order": month_age("order_date", "first_order_date"),
        }
    )


def firsts_from(first_orders_df: DataFrame) -> DataFrame:
    """customer_id, first_order_date, acquisition_channel and cohort_month of first orders."""
    return first_orders_df.select(
        "customer_id",
        F.col("first.order_date").alias("first_order_date"),
        F.col("first.channel").alias("acquisition_channel"),
        month_start(F.col("first.order_date")).alias("cohort_month"),
    )


def customer_firsts(staged_orders: DataFrame) -> DataFrame:
    """Per customer group: first_order_date, acquisition_channel and cohort_month."""
    return firsts_from(first_orders(staged_orders))


def customer_acquisition(staged_orders: DataFrame) -> DataFrame:
    """One row per customer group with first touch, order count and lifetime revenue."""
    return first_orders(staged_orders).select(
        "customer_id",
        F.col("first.order_date").alias("first_order_date"),
        F.col("first.channel").alias("acquisition_channel"),
        month_start(F.col("first.order_date")).alias("cohort_month"),
        F.col("orders").cast("bigint").alias("orders"),
        F.col("lifetime_revenue").cast("double").alias("lifetime_revenue"),
        "last_order_date",
    )


# Identical orders are exploded back to one row each; copies beyond this many per row are
# generated in chunks on other tasks, so no task expands one huge group of copies.
COPIES_PER_CHUNK = 10_000

_RANK_KEY = ("_ck", "_cn", "order_date", "order_id", "revenue", "channel")
_SCAN_SCHEMA = (
    "_ck string, _cn boolean, order_date date, order_id string, revenue double, channel string, "
    "_copies bigint, _pid int, _before bigint, _first_date date, _first_channel string, "
    "_edges array<struct<_ck: string, _cn: boolean, _total: bigint, _first_date: date, _first_channel: string>>"
)


def _scan_sorted_partition():
    """Per-partition scan over rows sorted by customer and order key.

    Emits every row with the copies of its customer's earlier rows in this partition and
    the customer's first row here, then one more row that only holds the edges: the first and
    the last customer of the partition (the only ones that can continue in a neighbour). State
    is carried across Arrow batches, so a partition never has to fit in one batch.
    Self-contained so that it ships to Python workers by value.
    """

    def scan(batches):
        import pandas as pd
        from pyspark import TaskContext

        pid = TaskContext.get().partitionId()
        prev = None  # (ck, cn) of the group running at the end of the last batch
        run_total, run_first = 0, (None, None)  # that group's copies so far and its first row
        head, head_open = None, False  # the partition's first group: [ck, cn, total, date, channel]
        for pdf in batches:
            if pdf.empty:
                continue
            ck, cn, copies = pdf["_ck"], pdf["_cn"].astype(bool), pdf["_copies"].astype("int64")
            new_group = (ck != ck.shift()) | (cn != cn.shift())
            continues = prev is not None and (ck.iloc[0], bool(cn.iloc[0])) == prev
            new_group.iloc[0] = not continues
            gid = new_group.cumsum()
            first_gid, last_gid = gid.iloc[0], gid.iloc[-1]
            before = copies.groupby(gid).cumsum() - copies
            first_date = pdf["order_date"].groupby(gid).transform("first")
            first_channel = pdf["channel"].groupby(gid).transform("first")
            if continues:
                carried = gid == first_gid
                before = before.where(~carried, before + run_total)
                first_date = first_date.where(~carried, run_first[0])
                first_channel = first_channel.where(~carried, run_first[1])
            yield pdf.assign(_pid=pid, _before=before, _first_date=first_date, _first_channel=first_channel, _edges=None)
            totals = copies.groupby(gid).sum()
            groups_started = int(new_group.sum())
            if head is None:
                head = [ck.iloc[0], bool(cn.iloc[0]), int(totals.loc[first_gid]), first_date.iloc[0],
                        first_channel.iloc[0]]
                head_open = groups_started == 1
            elif head_open:
                head[2] += int(totals.loc[first_gid])
                head_open = groups_started == 0
            if continues and last_gid == first_gid:
                run_total += int(totals.loc[last_gid])
            else:
                run_total = int(totals.loc[last_gid])
                run_first = (first_date.iloc[-1], first_channel.iloc[-1])
            prev = (ck.iloc[-1], bool(cn.iloc[-1]))
        if head is None:
            return
        edges = [head]
        if prev != (head[0], head[1]):
            edges.append([prev[0], prev[1], run_total, run_first[0], run_first[1]])
        names = ("_ck", "_cn", "_total", "_first_date", "_first_channel")
        last = {c: [None] for c in ("_ck", "_cn", "order_date", "order_id", "revenue", "channel", "_copies", "_before", "_first_date", "_first_channel")}
        yield pd.DataFrame(last | {"_pid": [pid], "_edges": [[dict(zip(names, e)) for e in edges]]})

    return scan


def customer_orders(staged_orders: DataFrame, partitions: int | None = None, store: TableStore | None = None) -> DataFrame:
    """Each order with its sequence number, first-touch channel, cohort and age in months.

    A distributed rank that no hot customer, hot day or group of copies can pin to one
    task:

    1. identical orders collapse to one row with a copy count (combined map-side);
    2. the distinct rows are range-partitioned on (customer, order key), so a customer
       with a large share of all orders spreads over many partitions, and each sorted
       partition is scanned once for running counts within each customer;
    3. only the first and last customer of a partition can continue into a neighbour, so
       the edge table has at most two rows per partition: a bound that is broadcast to
       give those customers their offset and their first order;
    4. copies explode back to one row each, large groups in chunks on other tasks.

    The scanned partitions are written once, so the rows and the edge table come from the
    same partitioning even if a task is retried. Edges lie in a column of their own that is
    null on all other rows, so finding them reads next to nothing.
    """
    spark = staged_orders.sparkSession
    store = store or TableStore.shared(spark, "_work", f"order-sequence-{new_version_id()}")
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    by_rank = [F.asc_nulls_last(c) if c == "order_date" else F.asc(c) for c in _RANK_KEY]
    distinct = (
        customer_key(staged_orders)
        .groupBy(*_RANK_KEY)
        .agg(F.count(F.lit(1)).alias("_copies"))
    )
    scanned = (
        distinct.repartitionByRange(n, *by_rank)
        .sortWithinPartitions(*by_rank)
        .mapInPandas(_scan_sorted_partition(), _SCAN_SCHEMA)
    )
    scanned = store.replace("scanned", scanned)
    rows = scanned.where(F.col("_edges").isNull()).drop("_edges")
    edges = scanned.where(F.col("_edges").isNotNull()).select("_pid", F.inline("_edges"))
    customer = Window.partitionBy("_ck", "_cn").orderBy("_pid")
    whole = customer.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    spans = edges.select(
        "_ck", "_cn", "_pid",
        F.coalesce(F.sum("_total").over(customer.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        .alias("_offset"),
        F.first("_first_date").over(whole).alias("_cust_first_date"),
        F.first("_first_channel").over(whole).alias("_cust_first_channel"),
    )
    joined = rows.join(F.broadcast(spans), ["_ck", "_cn", "_pid"], "left").select(
        F.when(F.col("_cn"), F.lit(None).cast("string")).otherwise(F.col("_ck")).alias("customer_id"),
        "order_id", "order_date", "revenue", "channel", "_copies",
        (F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_before")).alias("_base"),
        F.coalesce("_cust_first_date", "_first_date").alias("first_order_date"),
        F.coalesce("_cust_first_channel", "_first_channel").alias("acquisition_channel"),
    )
    small = joined.where(F.col("_copies") <= COPIES_PER_CHUNK).select(
        "*", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("_copies"))).alias("_k")
    )
    chunk = F.lit(COPIES_PER_CHUNK).cast("bigint")
    large = (
        joined.where(F.col("_copies") > COPIES_PER_CHUNK)
        .select(
            "*",
            F.explode(F.sequence(F.lit(0).cast("bigint"), F.expr(f"(_copies - 1) div {COPIES_PER_CHUNK}"))).alias("_j"),
        )
        .repartition("order_id", "_j")
        .select(
            *joined.columns,
            F.explode(
                F.sequence(F.col("_j") * chunk + 1, F.least((F.col("_j") + 1) * chunk, F.col("_copies")))
            ).alias("_k"),
        )
    )
    order_number = (F.col("_base") + F.col("_k")).cast("bigint")
    sequenced = small.unionByName(large).select(
        "order_id",
        "customer_id",
        "order_date",
        "revenue",
        "channel",
        order_number.alias("order_number"),
        "first_order_date",
        "acquisition_channel",
        (order_number == 1).alias("is_first_order"),
    )
    return cohort_age(sequenced)
