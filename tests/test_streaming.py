"""Streaming jobs over files landing one by one, stopped and restarted part-way.

Each test lands a table's rows as several Parquet files in arrival order, runs the stream
on the first files, lands the rest, runs it again from the same checkpoint, and compares
the final result with the batch job over the whole table.
"""

from __future__ import annotations

from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq

from channelmix import schemas
from channelmix.operators import aggregates, sequencing
from channelmix.plans.models import Models
from channelmix.sources import TableStore, meta_records_with_fetch
from channelmix.streaming import ads, landing, orders
from compare import rows_match


def land(source: str, table: str, stamp: str, folder: Path, parts: int) -> list[Path]:
    """Writes the table's rows as `parts` files in order of their arrival stamp."""
    data = pq.read_table(f"{source}/{table}.parquet")
    data = data.take(pc.sort_indices(data, sort_keys=[(stamp, "ascending")]))
    step = -(-data.num_rows // parts)
    files = []
    for i in range(parts):
        path = folder / f"{table}-{i:03d}.parquet"
        files.append(path)
        chunk = data.slice(i * step, step)
        if chunk.num_rows:
            pq.write_table(chunk, path)
    return files


def staged_files(source, table, stamp, tmp_path, parts=4):
    """All files written to a staging folder; returns (landing folder, file list)."""
    staging_dir = tmp_path / "incoming"
    staging_dir.mkdir()
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    return landing_dir, land(source, table, stamp, staging_dir, parts)


def move_in(files, landing_dir):
    for f in files:
        if f.exists():
            f.rename(landing_dir / f.name)


def land_as_folder(source, table, stamp, folder, parts=2) -> Path:
    """Writes the table as one folder `<table>.parquet` of part files whose names don't hold the table's."""
    into = folder / f"{table}.parquet"
    into.mkdir(parents=True)
    for i, f in enumerate(land(source, table, stamp, into, parts)):
        f.rename(into / f"part-{i:05d}.parquet")
    return into


def as_rows(df, cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


def test_orders_by_day_survives_a_restart(spark, small, tmp_path):
    landing_dir, files = staged_files(small, schemas.SHOP_ORDERS, "exported_at", tmp_path)
    store = TableStore(spark, str(tmp_path / "state"))
    move_in(files[:2], landing_dir)
    orders.stream_orders_by_channel_day(spark, str(landing_dir), store, max_files_per_trigger=1)
    move_in(files[2:], landing_dir)
    got = orders.stream_orders_by_channel_day(spark, str(landing_dir), store, max_files_per_trigger=1)
    want = aggregates.orders_by_channel_day(Models(spark, small).stage_shop_orders)
    cols = ("date_day", "channel", "orders", "revenue")
    ok, msg = rows_match(as_rows(got, cols), as_rows(want, cols))
    assert ok, msg
    again = orders.stream_orders_by_channel_day(spark, str(landing_dir), store)
    assert sorted(as_rows(again, cols)) == sorted(as_rows(got, cols))


def test_customer_acquisition_takes_late_first_orders(spark, small, tmp_path):
    landing_dir, files = staged_files(small, schemas.SHOP_ORDERS, "exported_at", tmp_path, parts=3)
    store = TableStore(spark, str(tmp_path / "state"))
    move_in(files[:1], landing_dir)
    orders.stream_customer_acquisition(spark, str(landing_dir), store, max_files_per_trigger=1)
    move_in(files[1:], landing_dir)
    got = orders.stream_customer_acquisition(spark, str(landing_dir), store, max_files_per_trigger=1)
    want = sequencing.customer_acquisition(Models(spark, small).stage_shop_orders)
    cols = ("customer_id", "first_order_date", "acquisition_channel", "orders", "lifetime_revenue")
    ok, msg = rows_match(as_rows(got, cols), as_rows(want, cols))
    assert ok, msg


def test_customer_log_compaction_keeps_the_result(spark, small, tmp_path):
    landing_dir, files = staged_files(small, schemas.SHOP_ORDERS, "exported_at", tmp_path, parts=4)
    store = TableStore(spark, str(tmp_path / "state"))
    move_in(files[:3], landing_dir)
    orders.stream_customer_acquisition(spark, str(landing_dir), store, max_files_per_trigger=1, compact_every=2)
    assert store.child("snapshots").has("current")
    move_in(files[3:], landing_dir)
    got = orders.stream_customer_acquisition(spark, str(landing_dir), store, max_files_per_trigger=1,
                                             compact_every=2)
    want = sequencing.customer_acquisition(Models(spark, small).stage_shop_orders)
    cols = ("customer_id", "first_order_date", "acquisition_channel", "orders", "lifetime_revenue")
    ok, msg = rows_match(as_rows(got, cols), as_rows(want, cols))
    assert ok, msg


def test_ad_spend_keeps_only_the_latest_restatement(spark, small, tmp_path):
    store = TableStore(spark, str(tmp_path / "state"))
    incoming = tmp_path / "incoming"
    incoming.mkdir()
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    meta_files = land(small, schemas.META_PAGES, "fetched_at", incoming, 2)
    google_files = land(small, schemas.GOOGLE_BATCHES, "fetched_at", incoming, 2)
    move_in([meta_files[0], google_files[0]], landing_dir)
    ads.stream_ad_spend_by_channel_day(spark, str(landing_dir), store, compact_every=1)
    move_in([meta_files[1], google_files[1]], landing_dir)
    got = ads.stream_ad_spend_by_channel_day(spark, str(landing_dir), store)
    want = aggregates.ad_spend_by_channel_day(Models(spark, small, current=True).union_ad_spend)
    cols = ("date_day", "channel", "spend", "impressions", "clicks", "platform_conversions",
            "platform_conversion_value")
    ok, msg = rows_match(as_rows(got, cols), as_rows(want, cols))
    assert ok, msg


def test_landing_is_exactly_once(spark, small, tmp_path):
    landing_dir, files = staged_files(small, schemas.META_PAGES, "fetched_at", tmp_path, parts=3)
    store = TableStore(spark, str(tmp_path / "state"))
    move_in(files[:2], landing_dir)
    landing.stream_land_meta_records(spark, str(landing_dir), store, max_files_per_trigger=1)
    move_in(files[2:], landing_dir)
    # The first file lands a second time under another name: its pages must not be added again.
    first_again = pq.read_table(landing_dir / files[0].name)
    pq.write_table(first_again, landing_dir / f"{schemas.META_PAGES}-again.parquet")
    got = landing.stream_land_meta_records(spark, str(landing_dir), store, max_files_per_trigger=1)
    want = meta_records_with_fetch(Models(spark, small).meta_pages)
    cols = ("page_id", "fetched_at", *schemas.META_RAW_COLUMNS)
    ok, msg = rows_match(as_rows(got, cols), as_rows(want, cols))
    assert ok, msg


def test_ad_spend_reads_tables_that_are_folders_of_part_files(spark, small, tmp_path):
    landing_dir = tmp_path / "landing"
    for table in (schemas.META_PAGES, schemas.GOOGLE_BATCHES):
        land_as_folder(small, table, "fetched_at", landing_dir)
    got = ads.stream_ad_spend_by_channel_day(spark, str(landing_dir), TableStore(spark, str(tmp_path / "state")))
    want = aggregates.ad_spend_by_channel_day(Models(spark, small, current=True).union_ad_spend)
    cols = ("date_day", "channel", *ads.MEASURES)
    ok, msg = rows_match(as_rows(got, cols), as_rows(want, cols))
    assert ok, msg


def test_customer_acquisition_reads_a_folder_that_gains_part_files(spark, small, tmp_path):
    landing_dir, incoming = tmp_path / "landing", tmp_path / "incoming"
    table = land_as_folder(small, schemas.SHOP_ORDERS, "exported_at", landing_dir, parts=3)
    incoming.mkdir()
    late = (table / "part-00002.parquet").rename(incoming / "part-00002.parquet")
    store = TableStore(spark, str(tmp_path / "state"))
    orders.stream_customer_acquisition(spark, str(landing_dir), store)
    late.rename(table / late.name)
    got = orders.stream_customer_acquisition(spark, str(landing_dir), store)
    want = sequencing.customer_acquisition(Models(spark, small).stage_shop_orders)
    cols = ("customer_id", "first_order_date", "acquisition_channel", "orders", "lifetime_revenue")
    ok, msg = rows_match(as_rows(got, cols), as_rows(want, cols))
    assert ok, msg


def test_orders_by_day_reads_a_folder_of_part_files(spark, small, tmp_path):
    landing_dir = tmp_path / "landing"
    land_as_folder(small, schemas.SHOP_ORDERS, "exported_at", landing_dir)
    got = orders.stream_orders_by_channel_day(spark, str(landing_dir), TableStore(spark, str(tmp_path / "state")))
    want = aggregates.orders_by_channel_day(Models(spark, small).stage_shop_orders)
    cols = ("date_day", "channel", "orders", "revenue")
    ok, msg = rows_match(as_rows(got, cols), as_rows(want, cols))
    assert ok, msg
