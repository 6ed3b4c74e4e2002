"""A refresh stopped inside a write loses nothing; unusual files and values keep their meaning."""

from __future__ import annotations

import datetime as dt
import shutil

import pytest
from pyspark.sql import functions as F

from channelmix.functions import exact_sum
from channelmix.operators import marts
from channelmix.operators.sequencing import customer_acquisition, customer_orders
from channelmix.plans.incremental import CURRENT_TABLES, IncrementalMarts
from channelmix.plans.models import Models
from channelmix.sources import TableStore, read_orders_csv
from compare import rows_match
from test_incremental import cut, rows


class Stopped(RuntimeError):
    """The stop made up for the test."""


@pytest.mark.parametrize("table", ["orders", "customer_months"])
def test_a_stop_while_partitions_are_replaced_loses_nothing(spark, small, tmp_path, monkeypatch, table):
    models = Models(spark, small)
    first, second = cut(models, 2)
    marts_ = IncrementalMarts(TableStore(spark, str(tmp_path / "state")))
    marts_.apply("first", *first)
    publish = IncrementalMarts._publish

    def stop(self, name, run):
        if name == table:
            # As a replace that has removed the old partitions but not yet moved the new ones.
            part = CURRENT_TABLES[name][0]
            for row in spark.read.parquet(f"{self.root}/_work/{run}/{name}").select(part).distinct().collect():
                shutil.rmtree(f"{tmp_path}/state/current/{name}/{part}={row[0]}", ignore_errors=True)
            raise Stopped
        publish(self, name, run)

    monkeypatch.setattr(IncrementalMarts, "_publish", stop)
    with pytest.raises(Stopped):
        marts_.apply("second", *second)
    monkeypatch.setattr(IncrementalMarts, "_publish", publish)
    marts_.apply("second", *second)
    want = Models(spark, small, current=True).channel_daily
    ok, msg = rows_match(rows(marts_.channel_daily().select(want.columns)), rows(want))
    assert ok, msg


def test_quoted_cells_many_columns_and_bad_values(spark, tmp_path):
    extra = ",".join(f"x{i}" for i in range(70))
    text = f'{extra},utm_source,revenue,order_date,customer_id,order_id\n' + "," * 70
    (tmp_path / "a.csv").write_text(text + '"the ""big, bold"" \\ sale",5.5,2026-01-05 10:00,C1,001\n')
    (tmp_path / "b.csv").write_text("order_id,customer_id,order_date,revenue,utm_source\n2,,2026-01-06,1,ig\n")
    got = sorted(tuple(r) for r in read_orders_csv(spark, str(tmp_path / "*.csv")).collect())
    assert got == [("001", "C1", "2026-01-05", 5.5, 'the "big, bold" \\ sale'), ("2", None, "2026-01-06", 1.0, "ig")]
    for bad in ("3,C,2026-1-5 10:00,1,x", "3,C,2026-01-05,12.5d,x"):
        (tmp_path / "c.csv").write_text(f"order_id,customer_id,order_date,revenue,utm_source\n{bad}\n")
        with pytest.raises(Exception, match="is not"):
            read_orders_csv(spark, str(tmp_path / "c.csv")).collect()


def test_sums_keep_small_and_large_digits(spark):
    for values, total in (([0.3333333333] * 3, 0.9999999999), ([2.5e15, 1.0], 2.5e15 + 1)):
        table = spark.createDataFrame([(v,) for v in values], "x double")
        assert table.agg(exact_sum("x").cast("double")).first()[0] == pytest.approx(total, rel=1e-12)


def test_undated_orders_neither_come_first_nor_lose_revenue(spark):
    day = dt.date
    staged = spark.createDataFrame(
        [("1", "A", None, 5.0, "meta"), ("2", "A", day(2026, 1, 3), 7.0, "google"), ("3", "A", day(2026, 2, 3), 8.0, "meta"), ("4", "B", None, 9.0, "email")],
        "order_id string, customer_id string, order_date date, revenue double, channel string",
    )
    found = {r.customer_id: (r.first_order_date, r.acquisition_channel) for r in customer_acquisition(staged).collect()}
    assert found == {"A": (day(2026, 1, 3), "google"), "B": (None, "email")}
    for partitions in (1, 3):
        ranked = customer_orders(staged, partitions).where("customer_id = 'A'").orderBy("order_number")
        assert [(r.order_id, r.first_order_date) for r in ranked.collect()] == [(x, day(2026, 1, 3)) for x in "231"]
    assert marts.cohort_ltv(staged).agg(F.sum("revenue")).first()[0] == 29.0
