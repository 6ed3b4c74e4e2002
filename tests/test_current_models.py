"""Jobs over merged current data: campaign mart, restatements, cohorts by campaign and the tested build."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from channelmix.operators import aggregates, marts, merge, sequencing, staging
from channelmix.plans import build, jobs
from channelmix.plans.models import Models
from channelmix.sources import TableStore
from compare import rows_match

# All campaigns, customers, orders and amounts here are made up for the tests.
ADS = "date_day date, channel string, campaign_id string, campaign_name string, spend double, impressions bigint, clicks bigint, \
platform_conversions double, platform_conversion_value double"


def _sums(df, measures, keys=("date_day", "channel")):
    return {tuple(r[k] for k in keys): [r[m] or 0 for m in measures] for r in df.groupBy(*keys).agg(*[F.sum(m).alias(m) for m in measures]).collect()}


def test_cohorts_agree_with_a_join_on_first_orders(spark, odd, small):
    for folder in (odd, small):
        staged = Models(spark, folder).stage_shop_orders
        joined = marts.cohort_ltv(staged, sequencing.customer_firsts(staged))
        assert rows_match(*([tuple(r) for r in df.collect()] for df in (marts.cohort_ltv(staged), joined)))[0]
        sizes = {(r["cohort_month"], r["acquisition_channel"]): r["cohort_size"] for r in aggregates.cohort_sizes(staged).collect()}
        assert {(r["cohort_month"], r["acquisition_channel"]): r["cohort_size"] for r in joined.collect()} == sizes


def test_a_renamed_campaign_has_its_current_name_on_all_days(spark):
    ads = spark.createDataFrame([
        ("2026-01-01", "meta", "1", "Old", 10.0, 100, 5, 1.0, 20.0), ("2026-01-02", "meta", "1", "New", 0.0, 0, 0, 0.0, 0.0),
        ("2026-01-03", "meta", "1", None, None, None, None, None, None), ("2026-01-01", "google", "1", None, 4.0, 10, 0, 0.0, 0.0),
    ], ADS.replace("date_day date", "date_day string")).withColumn("date_day", F.col("date_day").cast("date"))
    got = {(r["channel"], r["date_day"].day): r for r in marts.campaign_daily(ads).collect()}
    assert [got["meta", d]["campaign_name"] for d in (1, 2, 3)] == ["New"] * 3
    assert got["google", 1]["campaign_name"] is None
    assert (got["meta", 1]["ctr"], got["meta", 1]["cpc"], got["meta", 1]["platform_roas"]) == (0.05, 2.0, 2.0)
    assert got["meta", 3]["spend"] == 0 and got["meta", 3]["ctr"] is None


def test_restatements_keep_first_and_last_report(spark):
    day = [("2026-01-01", "meta", "1", t, s, v) for t, s, v in ((1, 10.0, 30.0), (1, 10.0, 30.0), (3, 12.0, 24.0), (2, 99.0, 99.0))]
    same = [("2026-01-01", "meta", "2", t, 5.0, 0.0) for t in (1, 2)]
    free = [("2026-01-01", "google", "1", 1, 0.0, 7.0)]
    ads = spark.createDataFrame(day + same + free, "date_day string, channel string, campaign_id string, fetched_at int, spend double, platform_conversion_value double")
    got = {r["channel"]: tuple(r)[2:] for r in merge.restatement_impact(ads).collect()}
    assert got == {"meta": (2, 1, 15.0, 17.0, 30.0, 24.0, 2.0, 24.0 / 17.0), "google": (1, 0, 0.0, 0.0, 7.0, 7.0, None, None)}


def test_cohorts_by_first_campaign_ignore_later_campaigns(spark):
    orders = spark.createDataFrame([
        ("O1", "C1", "2026-01-05", 10.0, "meta", " Spring "), ("O2", "C1", "2026-02-05", 5.0, "meta", "other"),
        ("O3", "C2", "2026-01-09", 20.0, "meta", "spring"), ("O4", "C3", "2026-01-09", 7.0, "meta", "NULL"), ("O5", "C4", "2026-01-10", 1.0, "meta", " "),
    ], "order_id string, customer_id string, order_date string, revenue double, utm_source string, utm_campaign string")
    got = marts.cohort_ltv_by_first_campaign(staging.stage_orders(orders, keep=("utm_campaign",)))
    found = {(r["first_campaign"], r["months_since_first_order"]): (r["cohort_size"], r["active_customers"], r["cumulative_revenue"]) for r in got.collect()}
    assert found == {("spring", 0): (2, 2, 30.0), ("spring", 1): (2, 1, 35.0), (None, 0): (2, 2, 8.0)}


def test_current_marts_agree_with_one_another(spark, odd, tmp_path):
    channel = jobs.channel_daily_current(spark, odd)
    measures = ["spend", "impressions", "clicks", "platform_conversions", "platform_conversion_value"]
    want = {k: v for k, v in _sums(channel, measures).items() if any(v)}
    campaigns = jobs.campaign_daily_current(spark, odd, TableStore(spark, str(tmp_path / "marts")))
    got = {k: v for k, v in _sums(campaigns, measures).items() if any(v)}
    assert got.keys() == want.keys() and all(got[k] == pytest.approx(want[k]) for k in want)
    impact = _sums(jobs.restatement_impact_by_channel_day(spark, odd), ["current_spend"])
    assert all(impact[k][0] == pytest.approx(want[k][0]) for k in want)
    month = ("cohort_month", "months_since_first_order")
    by_campaign = _sums(jobs.cohort_ltv_by_first_campaign(spark, odd), ["revenue"], month)
    by_channel = _sums(jobs.cohort_ltv_current(spark, odd), ["revenue"], month)
    assert by_campaign.keys() == by_channel.keys() and all(by_campaign[k] == pytest.approx(by_channel[k]) for k in by_channel)


def test_the_build_over_current_data_writes_the_marts(spark, odd, tmp_path):
    store = TableStore(spark, str(tmp_path / "wh"))
    got = {(r["check"], r["model"], r["column_name"]): r["status"] for r in build.build_and_test_current(spark, odd, store).collect()}
    assert len(got) == 22
    assert got["unique", "stage_meta_ads", "campaign_day_id"] == got["unique", "stage_shop_orders", "order_id"] == "pass"
    assert got["not_null", "stage_shop_orders", "customer_id"] in ("pass", "warn")
    assert "fail" not in got.values() and "skipped" not in got.values()
    assert all(store.child("analytics").has(name) for name in build.MART_TABLES)
    strict = build.build_and_test_current(spark, odd, TableStore(spark, str(tmp_path / "strict")), warn_only=()).collect()
    assert {r["status"] for r in strict if r["model"] == "channel_daily"} == {"skipped"}


def test_payback_is_the_first_age_that_covers_the_spend(spark):
    spend = spark.createDataFrame(
        [("2026-01-03", "meta", 30.0), ("2026-01-20", "meta", 20.0), ("2026-02-01", "google", 8.0), ("2026-01-03", "email", 0.0), ("2026-03-01", "other", 0.0)],
        "date_day string, channel string, spend double",
    ).withColumn("date_day", F.col("date_day").cast("date"))
    cohorts = spark.createDataFrame([
        ("2026-01-01", "meta", 0, 5, 40.0), ("2026-01-01", "meta", 2, 5, 60.0), ("2026-01-01", "meta", 3, 5, 45.0), ("2026-01-01", "email", 0, 2, 10.0),
        (None, "email", None, 1, 3.0),
    ], "cohort_month string, acquisition_channel string, months_since_first_order bigint, cohort_size bigint, cumulative_revenue double")
    got = marts.cohort_payback(spend, cohorts.withColumn("cohort_month", F.col("cohort_month").cast("date")))
    assert {(str(r[0]), r[1]): tuple(r)[2:] for r in got.collect()} == {
        ("2026-01-01", "meta"): (50.0, 5, 45.0, 10.0, 9.0, 0.9, 2),
        ("2026-01-01", "email"): (0.0, 2, 10.0, 0.0, 5.0, None, None),
        ("None", "email"): (0.0, 1, 3.0, 0.0, 3.0, None, None),
        ("2026-02-01", "google"): (8.0, 0, 0.0, None, None, None, None),
    }


def test_reports_are_published_only_after_the_tests_pass(spark, odd, tmp_path):
    store = TableStore(spark, str(tmp_path / "wh"))
    figures = build.refresh_current(spark, odd, store)
    rows = {(r["report"], r["item"], r["metric"]): r["value"] for r in figures.collect()}
    assert len(rows) == figures.count() and {k[0] for k in rows} == {"monthly_mer", "roas_comparison", "ltv_curve"}
    revenue = sum(v for (report, _, metric), v in rows.items() if (report, metric) == ("monthly_mer", "revenue"))
    assert revenue == pytest.approx(jobs.latest_orders(spark, odd).agg(F.sum("revenue")).first()[0])
    before = store.child("reports").current_path("monthly_mer")
    with pytest.raises(RuntimeError, match="not_null on stage_shop_orders.customer_id"):
        build.refresh_current(spark, odd, store, warn_only=())
    assert store.child("reports").current_path("monthly_mer") == before

    # Costs and cohorts account for every unit of spend and revenue.
    payback = jobs.cohort_payback(spark, odd).agg(F.sum("spend"), F.sum("revenue")).first()
    total = jobs.channel_daily_current(spark, odd).agg(F.sum("spend"), F.sum("revenue")).first()
    assert tuple(payback) == pytest.approx(tuple(total))
