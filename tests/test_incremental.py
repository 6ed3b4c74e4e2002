"""Incremental marts equal a full rebuild, whatever order the increments arrive in."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from channelmix import schemas
from channelmix.operators import marts as mart_models
from channelmix.operators import merge, staging
from channelmix.plans.incremental import IncrementalMarts
from channelmix.plans.models import Models
from channelmix.sources import TableStore
from compare import rows_match


def cut(models: Models, parts: int = 3):
    """The three landed tables cut at common arrival instants."""
    stamps = (
        models.meta_pages.select(F.col("fetched_at").alias("t"))
        .unionByName(models.google_batches.select(F.col("fetched_at").alias("t")))
        .unionByName(models.order_export.select(F.col("exported_at").alias("t")))
    )
    bounds = stamps.agg(F.percentile_approx("t", [i / parts for i in range(1, parts)])).first()[0]
    edges = [None, *bounds, None]
    out = []
    for lo, hi in zip(edges, edges[1:]):
        def keep(df, col, lo=lo, hi=hi):
            cond = F.lit(True)
            if lo is not None:
                cond = cond & (F.col(col) > F.lit(lo))
            if hi is not None:
                cond = cond & (F.col(col) <= F.lit(hi))
            return df.where(cond)

        out.append((keep(models.meta_pages, "fetched_at"), keep(models.google_batches, "fetched_at"),
                    keep(models.order_export, "exported_at")))
    return out


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_increments_in_any_order_match_a_rebuild(spark, small, tmp_path):
    models = Models(spark, small)
    parts = cut(models)
    want = Models(spark, small, current=True)
    for label, order in (("forward", parts), ("reverse", parts[::-1])):
        marts = IncrementalMarts(TableStore(spark, str(tmp_path / label)))
        for i, (pages, batches, export) in enumerate(order):
            marts.apply(f"{label}-{i}", pages, batches, export)
        got = marts.channel_daily().select(*want.channel_daily.columns)
        ok, msg = rows_match(rows(got), rows(want.channel_daily))
        assert ok, f"{label} channel_daily: {msg}"
        got = marts.cohort_ltv().select(*want.cohort_ltv.columns)
        ok, msg = rows_match(rows(got), rows(want.cohort_ltv))
        assert ok, f"{label} cohort_ltv: {msg}"


def test_redelivery_and_a_rerun_change_nothing(spark, small, tmp_path):
    models = Models(spark, small)
    parts = cut(models, 2)
    marts = IncrementalMarts(TableStore(spark, str(tmp_path / "state")))
    marts.apply("first", *parts[0])
    marts.apply("second", *parts[1])
    before = rows(marts.channel_daily())
    marts.apply("first-again", *parts[0])
    marts.apply("second", *parts[1])
    ok, msg = rows_match(rows(marts.channel_daily()), before)
    assert ok, msg


def test_an_increment_without_orders_then_one_without_ads(spark, small, tmp_path):
    models = Models(spark, small)
    marts = IncrementalMarts(TableStore(spark, str(tmp_path / "state")))
    marts.apply("ads", models.meta_pages, models.google_batches, models.order_export.where("false"))
    marts.apply("orders", models.meta_pages.where("false"), models.google_batches.where("false"), models.order_export)
    want = Models(spark, small, current=True)
    got = marts.channel_daily().select(*want.channel_daily.columns)
    ok, msg = rows_match(rows(got), rows(want.channel_daily))
    assert ok, msg
    ok, msg = rows_match(rows(marts.cohort_ltv().select(*want.cohort_ltv.columns)), rows(want.cohort_ltv))
    assert ok, msg


def exported(spark, day, *orders):
    """Made-up export rows (order, customer, date, revenue, source) of one file."""
    at = dt.datetime(2026, 6, day)
    rows = [{"order_id": o, "customer_id": c, "order_date": d, "revenue": r, "utm_source": s, "export_file": f"{day}.csv", "exported_at": at} for o, c, d, r, s in orders]
    return spark.createDataFrame(rows, schemas.ORDER_EXPORT)


def test_corrected_orders_match_a_rebuild(spark, small, tmp_path):
    """Later exports move orders to other days, months and customers, in any order of delivery."""
    none = Models(spark, small)
    exports = [
        exported(spark, 1, ("1", "A", "2026-01-05", "10", "fb"), ("2", "A", "2026-02-05", "20", "google"), ("3", "B", "2026-01-07", "5", "ig"), ("4", "C", "2026-03-01", "1", None)),
        # Another month, another day of the month, another customer; customer C loses its only order.
        exported(spark, 2, ("1", "A", "2026-03-05", "10", "fb"), ("3", "B", "2026-01-09", "5", "ig"), ("4", "B", "2026-03-01", "1", None)),
        exported(spark, 3, ("2", None, "2026-02-05", "20", "google"), ("5", "C", "2026-02-01", "7", "email")),
    ]
    for label, turn in (("forward", [0, 1, 0, 2]), ("reverse", [2, 1, 0, 1])):
        marts = IncrementalMarts(TableStore(spark, str(tmp_path / label)))
        seen = None
        for i in turn:
            marts.apply(f"export-{i}", none.meta_pages.where("false"), none.google_batches.where("false"), exports[i])
            seen = exports[i] if seen is None else seen.unionByName(exports[i])
            staged = staging.stage_orders(merge.latest_orders(merge.order_versions(seen)))
            no_ads = staging.stage_meta(merge.latest_meta_ad_days(merge.meta_record_versions(none.meta_pages.where("false"))))
            for got, want in ((marts.channel_daily(), mart_models.channel_daily(no_ads, staged)), (marts.cohort_ltv(), mart_models.cohort_ltv(staged))):
                ok, msg = rows_match(rows(got.select(want.columns)), rows(want))
                assert ok, f"{label}, after export {i}: {msg}"


def test_pruning_keeps_the_newest_versions_and_later_increments_right(spark, small, tmp_path):
    models = Models(spark, small)
    parts = cut(models, 3)
    marts = IncrementalMarts(TableStore(spark, str(tmp_path / "state")))
    for i in range(2):
        marts.apply(f"part-{i}", *parts[i])
    before = rows(marts.channel_daily())
    assert len(marts.prune(keep=1)) == 6 and marts.prune(keep=1) == []
    assert rows_match(rows(marts.channel_daily()), before)[0]
    assert marts.store.folder_names(f"{marts.root}/_work") == marts.store.folder_names(f"{marts.root}/_journal") == []
    marts.apply("part-2", *parts[2])
    want = Models(spark, small, current=True)
    ok, msg = rows_match(rows(marts.channel_daily().select(want.channel_daily.columns)), rows(want.channel_daily))
    assert ok, msg
    # What another process wrote stays.
    assert IncrementalMarts(TableStore(spark, str(tmp_path / "state"))).prune(keep=1) == []
    with pytest.raises(ValueError):
        marts.prune(keep=0)


def test_a_redelivered_export_is_not_merged_again(spark, small, tmp_path):
    none = Models(spark, small)
    ads = none.meta_pages.where("false"), none.google_batches.where("false")
    export = exported(spark, 1, ("1", "A", "2026-01-05", "10", "fb"), ("2", "B", "2026-02-05", "20", "google"))
    marts = IncrementalMarts(TableStore(spark, str(tmp_path / "state")))
    marts.apply("first", *ads, export)
    before = rows(marts.channel_daily())
    marts.apply("again", *ads, export)
    first, again = (marts.store.folder_names(f"{marts.root}/_work/{run}") for run in marts.store.folder_names(f"{marts.root}/_work"))
    assert first == ["customer_months", "files", "orders"] and again == ["files"]
    assert sorted(rows(marts.channel_daily())) == sorted(before)


def test_current_rows_are_stored_once(spark, small, tmp_path):
    """Neither the work folder nor a replaced partition keeps a second copy of them."""
    none = Models(spark, small)
    ads = none.meta_pages.where("false"), none.google_batches.where("false")
    marts = IncrementalMarts(TableStore(spark, str(tmp_path / "state")))
    marts.apply("first", *ads, exported(spark, 1, ("1", "A", "2026-01-05", "10", "fb"), ("2", "A", "2026-02-05", "20", "google")))
    marts.apply("second", *ads, exported(spark, 2, ("3", "A", "2026-02-07", "5", "ig")))
    for table, size in (("orders", 3), ("customer_months", 2)):
        files = [str(f) for f in (tmp_path / "state").rglob("*.parquet") if table in f.parts]
        stored = spark.read.parquet(*files)
        assert stored.where("revenue is not null").count() == size
