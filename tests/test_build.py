"""Load, build and refresh over landed copies of the golden case."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from channelmix.plans import build, jobs
from channelmix.sources import TableStore
from golden_case import META, ORDERS, land

WINDOW = {"start": "2026-01-01", "end": "2026-12-31"}


@pytest.fixture()
def landed(spark, tmp_path):
    return land(spark, str(tmp_path / "landed"))


def test_loading_twice_changes_only_the_load_stamp(spark, landed, tmp_path):
    store = TableStore(spark, str(tmp_path / "raw"))
    first = {r["table_name"]: r["row_count"] for r in build.load_raw_tables(spark, landed, store=store, **WINDOW).collect()}
    assert first == {"meta_ads_daily": 3, "google_ads_daily": 1, "orders": 7}
    before = {n: store.read(n).drop("_loaded_at").collect() for n in build.RAW_TABLES}
    second = {r["table_name"]: r["row_count"] for r in build.load_raw_tables(spark, landed, store=store, **WINDOW).collect()}
    assert second == first
    for name in build.RAW_TABLES:
        assert sorted(store.read(name).drop("_loaded_at").collect()) == sorted(before[name])
        assert store.read(name).select(F.countDistinct("_loaded_at")).first()[0] == 1
        assert len(store.committed_versions(name)) == 2


def test_ads_are_windowed_and_orders_are_not(spark, landed, tmp_path):
    store = TableStore(spark, str(tmp_path / "raw"))
    counts = {r["table_name"]: r["row_count"]
              for r in build.load_raw_tables(spark, landed, start="2026-02-01", end="2026-02-28", store=store).collect()}
    assert counts == {"meta_ads_daily": 1, "google_ads_daily": 0, "orders": 7}


def test_a_bad_record_fails_before_any_table_is_replaced(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "raw"))
    good = land(spark, str(tmp_path / "good"))
    build.load_raw_tables(spark, good, store=store, **WINDOW).collect()
    bad = land(spark, str(tmp_path / "bad"), meta=[*META, (None, "3", "C", 1.0, 1, 1, 0.0, 0.0)])
    with pytest.raises(PySparkException, match="date_start"):
        build.load_raw_tables(spark, bad, store=store, **WINDOW).collect()
    for name in build.RAW_TABLES:
        assert len(store.committed_versions(name)) == 1


def test_build_writes_marts_when_staging_passes(spark, landed, tmp_path):
    store = TableStore(spark, str(tmp_path / "wh"))
    result = build.build_and_test_models(spark, landed, store=store, **WINDOW).collect()
    assert len(result) == 22
    assert {r["status"] for r in result} == {"pass"}
    marts = store.child("analytics")
    assert marts.read("channel_daily").count() == 7
    assert marts.read("cohort_ltv").count() == 5
    assert marts.read("blended_daily").agg(F.sum("total_revenue")).first()[0] == pytest.approx(450.0)


def test_a_duplicate_order_skips_every_mart(spark, tmp_path):
    landed = land(spark, str(tmp_path / "landed"), orders=[*ORDERS, ORDERS[0]])
    store = TableStore(spark, str(tmp_path / "wh"))
    result = build.build_and_test_models(spark, landed, store=store, **WINDOW).collect()
    status = {(r["check"], r["model"], r["column_name"]): (r["status"], r["failures"]) for r in result}
    assert status[("unique", "stage_shop_orders", "order_id")] == ("fail", 1)
    assert {s for (c, m, col), (s, f) in status.items() if m in build.MART_TABLES} == {"skipped"}
    assert not store.child("analytics").has("channel_daily")


def test_refresh_runs_the_reports_after_a_clean_build(spark, landed, tmp_path):
    store = TableStore(spark, str(tmp_path / "wh"))
    steps = build.refresh_all(spark, landed, store=store, **WINDOW).collect()
    reports = {r["name"]: (r["status"], r["rows"]) for r in steps if r["stage"] == "report"}
    assert reports == {"monthly_mer": ("written", 3), "roas_comparison": ("written", 2), "ltv_curve": ("written", 4)}
    mer = store.child("reports").read("monthly_mer").orderBy("month").collect()
    assert [r["revenue"] for r in mer] == [120.0, 320.0, 10.0]


def test_marketing_report_stacks_the_three_datasets(spark, landed, tmp_path):
    out = build.marketing_report(spark, landed, store=TableStore(spark, str(tmp_path / "wh")))
    assert {r["dataset"]: r["count"] for r in out.groupBy("dataset").count().collect()} == {
        "monthly_mer": 3, "roas_comparison": 2, "ltv_curve": 4}


def test_materialized_marts_equal_the_lazy_ones(spark, landed, tmp_path):
    store = TableStore(spark, str(tmp_path / "raw"))
    build.load_raw_tables(spark, landed, store=store, **WINDOW).collect()
    raw = {n: store.read(n).drop("_loaded_at") for n in build.RAW_TABLES}
    written = build.materialize_marts(raw, TableStore(spark, str(tmp_path / "marts")))
    lazy = jobs.Models(spark, landed)
    for name in build.MART_TABLES:
        assert sorted(map(tuple, written[name].collect())) == sorted(map(tuple, getattr(lazy, name).collect()))
