"""Whole-table replacement: readers see only complete, committed versions."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from channelmix.sources import TableStore


def test_newest_committed_version_wins(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.replace("t", spark.createDataFrame([(1,)], "x int"))
    store.replace("t", spark.createDataFrame([(2,), (3,)], "x int"))
    assert sorted(r["x"] for r in store.read("t").collect()) == [2, 3]
    assert len(store.committed_versions("t")) == 2


def test_a_write_that_died_is_never_read(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.replace("t", spark.createDataFrame([(1,)], "x int"))
    # A newer version folder without its commit marker, as a write that died leaves it.
    dead = tmp_path / "t" / "v=99990101T000000000000Z-deadbeef"
    dead.mkdir()
    pq.write_table(pa.table({"x": [7, 8]}), dead / "part-00000.parquet")
    assert [r["x"] for r in store.read("t").collect()] == [1]
    assert len(store.committed_versions("t")) == 1


def test_staged_writes_are_invisible_until_published(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    staged = store.stage("run1", "t", spark.createDataFrame([(5,)], "x int"))
    assert not store.has("t")
    store.publish("run1", "t", staged)
    assert [r["x"] for r in store.read("t").collect()] == [5]
    again = store.stage("run1b", "t", spark.createDataFrame([(6,)], "x int"))
    with pytest.raises(FileExistsError):
        store.publish("run1", "t", again)


def test_reading_a_missing_table_fails_clearly(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no committed version"):
        TableStore(spark, str(tmp_path)).read("absent")
