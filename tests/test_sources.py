"""Landed pages, batches and export files to raw rows: parsing, defaults and failures."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from channelmix import schemas
from channelmix.functions import normalize_utm, utm_channel
from channelmix.sources import (
    ContractError,
    date_window,
    enforce_contract,
    flatten_google_results,
    flatten_meta_insights,
    meta_action_values,
    read_orders_csv,
    resolve_window,
)

# Pages, batches and export files below are made up for the tests.
FETCHED = dt.datetime(2026, 2, 3, 4, 5, 6)


def record(date="2026-01-31", campaign="1", spend="100.00", actions=None, values=None, name="A"):
    return {
        "date_start": date, "date_stop": date, "campaign_id": campaign, "campaign_name": name, "spend": spend,
        "impressions": "10", "clicks": "2", "actions": actions, "action_values": values,
    }


def pages(spark, *records):
    row = {"page_id": 1, "account_id": "act_000000000000001", "fetched_at": FETCHED,
           "window_start": "2026-01-01", "window_end": "2026-01-31", "page_number": 1,
           "data": list(records), "next_cursor": None}
    return spark.createDataFrame([row], schemas.META_PAGE)


def act(*pairs):
    return [{"action_type": t, "value": v} for t, v in pairs]


def test_action_lookup_takes_the_first_match_only(spark):
    p = pages(
        spark,
        record(actions=act(("add_to_cart", "11"), ("purchase", "2"), ("purchase", "9")), values=act(("omni_purchase", "70.10"), ("purchase", "61.25"))),
        record(actions=act(("purchase", "6")), values=act()),
        record(actions=None),
        record(actions=act(("omni_purchase", "5"))),
        record(actions=act(("purchase", None), ("purchase", "4"))),
    )
    got = [(r["count_value"], r["value_total"]) for r in meta_action_values(p).orderBy("position").collect()]
    assert got == [(2.0, 61.25), (6.0, 0.0), (0.0, 0.0), (0.0, 0.0), (0.0, 0.0)]
    lead = meta_action_values(p, "lead").collect()
    assert {r["count_value"] for r in lead} == {0.0}


def test_meta_absent_metrics_are_zero_and_names_stay(spark):
    rec = record(spend=None, name=None)
    rec["impressions"] = None
    row = flatten_meta_insights(pages(spark, rec)).first()
    assert (row["spend"], row["impressions"], row["clicks"], row["campaign_name"]) == (0.0, 0, 2, None)


@pytest.mark.parametrize("field", ["date_start", "campaign_id"])
def test_meta_record_without_required_field_fails(spark, field):
    rec = record()
    rec[field] = None
    with pytest.raises(PySparkException, match=field):
        flatten_meta_insights(pages(spark, rec)).collect()


def batches(spark, *results):
    row = {"batch_id": 7, "customer_account": "123-456-7890", "fetched_at": FETCHED, "window_start": "2026-01-01",
           "window_end": "2026-01-31", "batch_number": 1, "results": list(results)}
    return spark.createDataFrame([row], schemas.GOOGLE_BATCH)


def result(date="2026-01-31", campaign="12345678901", metrics=None):
    return {"segments": {"date": date}, "campaign": {"id": campaign, "name": "G"},
            "metrics": metrics or {"cost_micros": "1500000", "impressions": None, "clicks": "3",
                                   "conversions": "0.5", "conversions_value": None}}


def test_google_absent_metrics_are_zero_and_cost_stays_in_micros(spark):
    row = flatten_google_results(batches(spark, result())).first()
    assert (row["cost_micros"], row["impressions"], row["clicks"], row["conversions"], row["conversions_value"]) == (
        1_500_000, 0, 3, 0.5, 0.0)


def test_google_result_without_date_fails(spark):
    with pytest.raises(PySparkException, match="segments.date"):
        flatten_google_results(batches(spark, result(date=None))).collect()


def test_enforce_contract_lists_missing_columns_sorted(spark):
    df = spark.createDataFrame([("O1", "C1", "x")], "order_id string, customer_id string, utm_source string")
    with pytest.raises(ContractError, match="missing columns: order_date, revenue"):
        enforce_contract(df)
    full = spark.createDataFrame(
        [("x", "O1", "C1", "2026-01-01", "1", "fb")],
        "extra string, order_id string, customer_id string, order_date string, revenue string, utm_source string",
    )
    assert enforce_contract(full).columns == list(schemas.ORDER_COLUMNS)


def test_default_window_is_365_days_ending_yesterday():
    start, end = resolve_window(today=dt.date(2027, 1, 10))
    assert (start, end) == (dt.date(2026, 1, 10), dt.date(2027, 1, 9))
    assert resolve_window(end="2026-12-31") == (dt.date(2026, 1, 1), dt.date(2026, 12, 31))


def test_date_window_is_inclusive(spark):
    df = spark.createDataFrame([(d,) for d in ("2025-12-31", "2026-01-01", "2026-12-31", "2027-01-01")], "d string")
    assert [r["d"] for r in date_window(df, "d", end="2026-12-31").orderBy("d").collect()] == [
        "2026-01-01", "2026-12-31"]


def test_utm_mapping(spark):
    # Made-up UTM values for the test: padding with Unicode spaces, a tab, look-alike letters.
    values = ["fb ", "\tfb", " FB ", "　Instagram", "ｆａｃｅｂｏｏｋ", "none", "(direct)", "", "  ",
              None, "Direct", "YouTube ", "e-mail"]
    df = spark.createDataFrame([(v,) for v in values], "u string")
    got = df.select("u", normalize_utm("u").alias("n")).select("u", utm_channel(F.col("n")).alias("c")).collect()
    assert [r["c"] for r in got] == ["meta", "other", "meta", "meta", "other", "other", "other", "organic",
                                     "organic", "organic", "organic", "google", "other"]


def write_csv(path, header, lines):
    path.write_text("\n".join([",".join(header), *[",".join(line) for line in lines]]) + "\n", encoding="utf-8")


def test_csv_binds_by_header_per_file(spark, tmp_path):
    # Made-up export files: different column orders and an extra column per file.
    write_csv(tmp_path / "a.csv", ["order_id", "customer_id", "order_date", "revenue", "utm_source"],
              [["007", "C1", "2026-01-05T23:30:00-05:00", "54.90", "N/A"], ["O2", "C2", "2026-01-06", "60", " fb "]])
    write_csv(tmp_path / "b.csv", ["utm_source", "landing_page", "revenue", "order_date", "customer_id", "order_id"],
              [["google", "https://example.com/x", "-10.5", "2026-01-07 10:00:00", "NA", "O3"]])
    got = sorted(tuple(r) for r in read_orders_csv(spark, str(tmp_path)).collect())
    assert got == [
        ("007", "C1", "2026-01-05", 54.9, None),
        ("O2", "C2", "2026-01-06", 60.0, " fb "),
        ("O3", None, "2026-01-07", -10.5, "google"),
    ]


def test_csv_missing_path_fails(spark, tmp_path):
    with pytest.raises(PySparkException):
        read_orders_csv(spark, str(tmp_path / "absent")).collect()


@pytest.mark.parametrize("cell,column", [("2026-13-40", "order_date"), ("abc", "revenue")])
def test_csv_unparsable_cell_fails(spark, tmp_path, cell, column):
    line = ["O1", "C1", "2026-01-05", "1.0", "fb"]
    line[2 if column == "order_date" else 3] = cell
    write_csv(tmp_path / "a.csv", ["order_id", "customer_id", "order_date", "revenue", "utm_source"], [line])
    with pytest.raises(PySparkException, match=column):
        read_orders_csv(spark, str(tmp_path)).collect()


def test_csv_file_without_a_required_column_fails(spark, tmp_path):
    # Made-up export files: the second one lost its revenue column.
    write_csv(tmp_path / "a.csv", ["order_id", "customer_id", "order_date", "revenue", "utm_source"],
              [["O1", "C1", "2026-01-05", "1.0", "fb"]])
    write_csv(tmp_path / "b.csv", ["order_id", "customer_id", "order_date", "utm_source"],
              [["O2", "C2", "2026-01-06", "google"]])
    with pytest.raises(ContractError, match="without a complete header"):
        read_orders_csv(spark, str(tmp_path)).collect()


def test_large_csv_is_split_unless_a_quoted_cell_spans_lines(spark, tmp_path):
    # Made-up exports over the size of one task; one of them has line breaks inside quotes.
    header = ["order_id", "customer_id", "order_date", "revenue", "utm_source"]
    lines = [[f"O{i}", "C1", "2026-01-05", "1.5", '"a ""b"""'] for i in range(3000)]
    write_csv(tmp_path / "plain.csv", header, lines)
    write_csv(tmp_path / "broken.csv", header, [[*line[:4], '"two\nlines"'] for line in lines])
    (tmp_path / "empty.csv").write_text("")
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000b")
    try:
        plain, broken = (read_orders_csv(spark, str(tmp_path / name)) for name in ("plain.csv", "broken.csv"))
        assert plain.rdd.getNumPartitions() > 3 and broken.rdd.getNumPartitions() == 1
        assert sorted(r.order_id for r in plain.collect()) == sorted(line[0] for line in lines)
        assert {r.utm_source for r in plain.collect()} == {'a "b"'}
        assert broken.where("utm_source = 'two\nlines'").count() == len(lines)
        assert read_orders_csv(spark, str(tmp_path)).count() == 2 * len(lines)
        assert read_orders_csv(spark, str(tmp_path / "plain.csv"), quoted_breaks=True).rdd.getNumPartitions() == 1
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
