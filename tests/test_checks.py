"""Each data check passes on the golden case and fires on a corrupted copy of it."""

from __future__ import annotations

import datetime as dt

import pytest

from channelmix.operators import quality
from channelmix.operators.quality import CoverageInput
from golden_case import META, ORDERS, build


def test_all_22_tests_pass_on_the_golden_case(spark):
    report = quality.quality_report(build(spark)).collect()
    assert len(report) == 22
    assert [(r["check"], r["model"], r["column_name"]) for r in report if not r["passed"]] == []


def test_repeated_campaign_day_is_found(spark):
    g = build(spark, meta=[*META, META[0]])
    got = quality.check_campaign_days_unique({"stage_meta_ads": g["stage_meta_ads"]}).collect()
    assert [(r["campaign_day_id"], r["n"]) for r in got] == [("2026-01-31|1", 2)]


def test_null_customer_is_found(spark):
    orders = [o if o[0] != "O14" else ("O14", None, *o[2:]) for o in ORDERS]
    g = build(spark, orders=orders)
    assert quality.check_not_null(g["orders"], "customer_id").count() == 1
    keys = {(r["issue"], r["n"]) for r in quality.check_order_keys(g["orders"]).collect()}
    assert keys == {("null_customer_id", 1)}


def test_duplicate_order_id_is_found(spark):
    g = build(spark, orders=[*ORDERS, ORDERS[0]])
    got = quality.check_order_keys(g["orders"]).collect()
    assert [(r["issue"], r["order_id"], r["n"]) for r in got] == [("duplicate_order_id", "O9", 2)]


def test_other_channel_fails_when_left_out_of_the_list(spark):
    g = build(spark)
    got = quality.check_accepted_values(g["orders"], "channel", ("meta", "google", "email", "organic")).collect()
    assert [(r["channel"], r["n"]) for r in got] == [("other", 1)]
    assert [(r["utm_source"], r["n"]) for r in quality.check_unmapped_sources(g["orders"]).collect()] == [
        ("tiktok", 1)]


def test_negative_spend_is_found(spark):
    meta = [m if m[0] != "2026-02-01" else (*m[:3], -5.0, *m[4:]) for m in META]
    got = quality.check_no_negative_spend(build(spark, meta=meta)["channel_daily"]).collect()
    assert [(r["channel_day_id"], r["spend"]) for r in got] == [("2026-02-01|meta", -5.0)]


def test_revenue_that_misses_the_mart_is_found(spark):
    g = build(spark)
    mart = g["channel_daily"].where("channel != 'organic'")
    got = quality.check_revenue_reconciles(g["orders"], mart).collect()
    assert [(r["staging_revenue"], r["mart_revenue"]) for r in got] == [(450.0, 440.0)]
    empty = g["channel_daily"].where("false")
    assert quality.check_revenue_reconciles(g["orders"], empty).count() == 0


def test_refund_that_lowers_ltv_is_found(spark):
    orders = [o if o[0] != "O13" else (*o[:3], -10.0, o[4]) for o in ORDERS]
    got = quality.check_ltv_non_decreasing(build(spark, orders=orders)["cohort_ltv"]).collect()
    assert [(r["cohort_key"], r["cumulative_ltv_per_customer"], r["previous_ltv"]) for r in got] == [
        ("2026-01-01|meta|3", 70.0, 75.0)]


def test_missing_day_in_window_is_found(spark):
    g = build(spark)
    models = {"stage_meta_ads": CoverageInput(g["stage_meta_ads"], "date_day", True)}
    got = quality.check_date_coverage(models, dt.date(2026, 1, 31), dt.date(2026, 2, 2)).collect()
    assert [(r["model"], r["distinct_days"], r["window_days"]) for r in got] == [("stage_meta_ads", 2, 3)]
    full = quality.check_date_coverage(models, dt.date(2026, 1, 31), dt.date(2026, 2, 1))
    assert full.count() == 0


def test_orders_outside_window_fail_but_gaps_do_not(spark):
    g = build(spark)
    models = {"stage_shop_orders": CoverageInput(g["orders"], "order_date", False)}
    assert quality.check_date_coverage(models, dt.date(2026, 1, 1), dt.date(2026, 12, 31)).count() == 0
    assert quality.check_date_coverage(models, dt.date(2026, 2, 1), dt.date(2026, 12, 31)).count() == 1


def test_mart_keys_find_a_channel_joined_twice(spark):
    g = build(spark)
    doubled = g["channel_daily"].unionByName(g["channel_daily"].where("channel = 'email'"))
    got = quality.check_mart_keys(doubled, g["blended_daily"], g["cohort_ltv"]).collect()
    assert [(r["model"], r["key_value"], r["n"]) for r in got] == [("channel_daily", "2026-02-01|email", 2)]


@pytest.mark.parametrize("check", ["unique", "not_null"])
def test_report_counts_failures_per_test(spark, check):
    g = build(spark, meta=[*META, META[0], (None, "9", "X", 1.0, 1, 1, 0.0, 0.0)])
    report = {(r["check"], r["model"], r["column_name"]): r["failures"] for r in quality.quality_report(g).collect()}
    assert report[(check, "stage_meta_ads", "campaign_day_id")] == 1
