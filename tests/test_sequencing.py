"""Customer sequencing checked against a brute-force sort of the same small rows."""

from __future__ import annotations

import datetime as dt
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from channelmix.operators import aggregates, sequencing

CHANNELS = ("meta", "google", "email", "organic", "other")


def made_up_orders(seed: int = 7) -> list[tuple]:
    """Invented orders: one hot customer on many days, the NULL group, an empty-string ID,
    same-day ties on order_id with different revenue, exact repeats and refunds."""
    rng = random.Random(seed)
    rows = []
    day0 = dt.date(2025, 12, 1)
    for i in range(600):
        rows.append((f"O{rng.randrange(10**6):07d}", "C_HOT", day0 + dt.timedelta(days=rng.randrange(90)),
                     round(rng.uniform(-20, 200), 2), rng.choice(CHANNELS)))
    for i in range(200):
        cust = rng.choice(["C1", "C2", "C3", "", None, None])
        rows.append((f"{rng.randrange(1000):011d}", cust, day0 + dt.timedelta(days=rng.randrange(60)),
                     float(rng.randrange(0, 90)), rng.choice(CHANNELS)))
    # Same day and order ID, different revenue: the tie is broken on revenue, then channel.
    rows += [("O5", "C9", day0, 30.0, "meta"), ("O5", "C9", day0, 10.0, "google"), ("O5", "C9", day0, 10.0, "email")]
    rows += rows[:40]  # exact repeats
    return rows


def brute_force(rows: list[tuple]) -> pd.DataFrame:
    df = pd.DataFrame(rows, columns=["order_id", "customer_id", "order_date", "revenue", "channel"])
    df["_group"] = df["customer_id"].map(lambda c: ("null",) if c is None else ("id", c))
    df = df.sort_values(["_group", "order_date", "order_id", "revenue", "channel"], kind="mergesort")
    df["order_number"] = df.groupby("_group").cumcount() + 1
    first = df[df["order_number"] == 1].set_index("_group")
    df["first_order_date"] = df["_group"].map(first["order_date"])
    df["acquisition_channel"] = df["_group"].map(first["channel"])
    return df


def test_order_numbers_match_a_full_sort(spark):
    rows = made_up_orders()
    staged = spark.createDataFrame(
        rows, "order_id string, customer_id string, order_date date, revenue double, channel string"
    )
    got = sequencing.customer_orders(staged.repartition(7)).collect()
    want = brute_force(rows)
    key = ("order_id", "customer_id", "order_date", "revenue", "channel", "order_number", "first_order_date",
           "acquisition_channel")
    got_rows = sorted((tuple(r[k] for k in key) for r in got), key=repr)
    want_rows = sorted((tuple(r[k] for k in key) for _, r in want.iterrows()), key=repr)
    assert len(got_rows) == len(rows)
    assert got_rows == want_rows
    # Each customer group has exactly one first order; NULL and '' are different groups.
    firsts = [r for r in got if r["is_first_order"]]
    assert len(firsts) == len({("null",) if r[1] is None else ("id", r[1]) for r in rows})


@pytest.mark.parametrize("batch_rows,chunk", [(7, 3), (1, 2), (50, 1)])
def test_small_batches_and_chunks_give_the_same_sequence(spark, monkeypatch, batch_rows, chunk):
    """Carrying a customer across Arrow batches and exploding copies in chunks changes nothing."""
    rows = made_up_orders(3)
    rows += [rows[5]] * 9  # a larger group of identical copies
    staged = spark.createDataFrame(
        rows, "order_id string, customer_id string, order_date date, revenue double, channel string"
    )
    monkeypatch.setattr(sequencing, "COPIES_PER_CHUNK", chunk)
    previous = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(batch_rows))
    try:
        got = sequencing.customer_orders(staged, partitions=5).collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", previous)
    key = ("order_id", "customer_id", "order_date", "revenue", "channel", "order_number", "first_order_date",
           "acquisition_channel")
    want = brute_force(rows)
    assert sorted((tuple(r[k] for k in key) for r in got), key=repr) == sorted(
        (tuple(r[k] for k in key) for _, r in want.iterrows()), key=repr)


def test_per_customer_facts_agree_with_the_sequence(spark):
    rows = made_up_orders(11)
    staged = spark.createDataFrame(
        rows, "order_id string, customer_id string, order_date date, revenue double, channel string"
    )
    seq = sequencing.customer_orders(staged).where("is_first_order").select(
        "customer_id", "first_order_date", "acquisition_channel")
    acq = sequencing.customer_acquisition(staged).select("customer_id", "first_order_date", "acquisition_channel")
    assert sorted(map(tuple, seq.collect()), key=repr) == sorted(map(tuple, acq.collect()), key=repr)
    totals = sequencing.customer_acquisition(staged).agg(F.sum("orders"), F.sum("lifetime_revenue")).first()
    assert totals[0] == len(rows)
    assert totals[1] == pytest.approx(sum(r[3] for r in rows))


def test_approximate_activity_is_within_ten_percent(spark, data_root):
    from channelmix.plans.models import Models

    staged = Models(spark, str(data_root / "sf0.01")).stage_shop_orders
    exact = aggregates.cohort_revenue(staged)
    approx = aggregates.approx_cohort_activity(staged)
    joined = exact.join(approx, ["cohort_month", "acquisition_channel", "months_since_first_order"])
    assert joined.count() == exact.count() == approx.count()
    worst = joined.select(
        F.max(F.abs(F.col("active_customers_approx") - F.col("active_customers"))
              / F.greatest(F.col("active_customers"), F.lit(1))).alias("err"),
        F.max(F.abs(exact["revenue"] - approx["revenue"])).alias("rev"),
    ).first()
    assert worst["err"] <= 0.10
    assert worst["rev"] <= 1e-6
