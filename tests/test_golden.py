"""A hand-built case whose every mart and report value is worked out by hand.

Two Meta campaigns and one Google campaign over three days; four customers whose orders
exercise same-day ties on the order ID as text, a month boundary, every channel branch
and a cohort with a missing age.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from channelmix.operators import marts, reports, sequencing
from golden_case import build

D = dt.date


@pytest.fixture(scope="module")
def golden(spark):
    return build(spark)


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def approx(v):
    return None if v is None else pytest.approx(v, rel=1e-6)


def test_customer_sequence(golden):
    got = rows(
        sequencing.customer_orders(golden["orders"]),
        "order_id", "channel", "order_number", "acquisition_channel", "cohort_month", "months_since_first_order",
    )
    assert got == sorted(
        [
            ("O10", "meta", 1, "meta", D(2026, 1, 1), 0),
            ("O9", "google", 2, "meta", D(2026, 1, 1), 0),
            ("O11", "email", 3, "meta", D(2026, 1, 1), 1),
            ("O12", "meta", 1, "meta", D(2026, 1, 1), 0),
            ("O13", "organic", 2, "meta", D(2026, 1, 1), 3),
            ("O14", "other", 1, "other", D(2026, 2, 1), 0),
            ("O15", "meta", 1, "meta", D(2026, 2, 1), 0),
        ]
    )


def test_channel_daily(golden):
    cols = (
        "channel_day_id", "spend", "impressions", "clicks", "platform_conversions", "platform_conversion_value",
        "orders", "revenue", "new_customers", "new_customer_revenue", "ctr", "cpc", "platform_roas",
        "attributed_roas", "cac",
    )
    expected = [
        ("2026-01-31|google", 50, 1000, 25, 1.5, 75, 1, 40, 0, 0, 0.025, 2, 1.5, 0.8, None),
        ("2026-01-31|meta", 120, 12000, 60, 4, 240, 2, 80, 2, 80, 0.005, 2, 2, 0.666667, 60),
        ("2026-02-01|email", 0, 0, 0, 0, 0, 1, 30, 0, 0, None, None, None, None, None),
        ("2026-02-01|meta", 0, 0, 0, 0, 0, 0, 0, 0, 0, None, None, None, None, None),
        ("2026-02-01|other", 0, 0, 0, 0, 0, 1, 80, 1, 80, None, None, None, None, 0),
        ("2026-02-02|meta", 0, 0, 0, 0, 0, 1, 210, 1, 210, None, None, None, None, 0),
        ("2026-04-15|organic", 0, 0, 0, 0, 0, 1, 10, 0, 0, None, None, None, None, None),
    ]
    got = rows(golden["channel_daily"], *cols)
    assert len(got) == len(expected)
    for g, e in zip(got, expected):
        assert g == tuple(approx(v) if isinstance(v, float) else v for v in e)


def test_blended_daily(golden):
    got = rows(
        golden["blended_daily"],
        "date_day", "total_spend", "total_revenue", "total_orders", "new_customers", "paid_new_customers", "mer",
        "blended_cac",
    )
    assert got == [
        (D(2026, 1, 31), 170, 120, 3, 2, 2, approx(0.705882), 85),
        (D(2026, 2, 1), 0, 110, 2, 1, 0, None, 0),
        (D(2026, 2, 2), 0, 210, 1, 1, 1, None, 0),
        (D(2026, 4, 15), 0, 10, 1, 0, 0, None, None),
    ]


def test_cohort_ltv_has_no_row_for_a_missing_age(golden):
    got = rows(
        golden["cohort_ltv"],
        "cohort_key", "cohort_size", "active_customers", "revenue", "cumulative_revenue", "retention_rate",
        "cumulative_ltv_per_customer",
    )
    assert got == [
        ("2026-01-01|meta|0", 2, 2, 120, 120, 1, 60),
        ("2026-01-01|meta|1", 2, 1, 30, 150, 0.5, 75),
        ("2026-01-01|meta|3", 2, 1, 10, 160, 0.5, 80),
        ("2026-02-01|meta|0", 1, 1, 210, 210, 1, 210),
        ("2026-02-01|other|0", 1, 1, 80, 80, 1, 80),
    ]


def test_reports(golden):
    assert rows(reports.monthly_mer(golden["blended_daily"]), "month", "spend", "revenue", "mer") == [
        (D(2026, 1, 1), 170, 120, approx(0.705882)),
        (D(2026, 2, 1), 0, 320, None),
        (D(2026, 4, 1), 0, 10, None),
    ]
    assert rows(reports.roas_comparison(golden["channel_daily"]), "channel", "platform_roas", "attributed_roas") == [
        ("google", 1.5, 0.8),
        ("meta", 2, approx(2.416667)),
    ]
    # The meta curve falls from 110 to 75: only cohorts with a row at an age count.
    curve = reports.ltv_curve(golden["cohort_ltv"])
    assert rows(curve, "acquisition_channel", "months_since_first_order", "ltv") == [
        ("meta", 0, 110),
        ("meta", 1, 75),
        ("meta", 3, 80),
        ("other", 0, 80),
    ]


def test_reports_are_sorted(golden):
    months = [r["month"] for r in reports.monthly_mer(golden["blended_daily"]).collect()]
    assert months == sorted(months)
    curve = [(r[0], r[1]) for r in reports.ltv_curve(golden["cohort_ltv"]).collect()]
    assert curve == sorted(curve)


def test_invariants(golden):
    orders_total = golden["orders"].agg(F.sum("revenue")).first()[0]
    for mart in ("channel_daily", "cohort_ltv"):
        assert golden[mart].agg(F.sum("revenue")).first()[0] == pytest.approx(orders_total)
    assert golden["blended_daily"].agg(F.sum("total_revenue")).first()[0] == pytest.approx(orders_total)
    customers = golden["orders"].select("customer_id").distinct().count()
    assert golden["channel_daily"].agg(F.sum("new_customers")).first()[0] == customers
    age0 = golden["cohort_ltv"].where("months_since_first_order = 0 and cohort_size > 0")
    assert {r["retention_rate"] for r in age0.collect()} == {1.0}


def test_results_ignore_partitioning(golden):
    again = marts.channel_daily(golden["ads"].repartition(7), golden["orders"].repartition(5, "order_id"))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, golden["channel_daily"].collect()))
