"""Shared pieces of the streaming jobs: landed-file streams, checkpoints and sinks.

A landed table arrives in one folder as Parquet files whose names match the table
(`<table>*.parquet`), or in folders of that name that hold part files; a stream picks up
the files of both, oldest first. Each job keeps its checkpoint
and its output under one folder, so stopping and restarting a job resumes where it left
off: Spark replays an unfinished micro-batch with the same id and the same state, and the
sinks below write per batch id, so a replay replaces its own output instead of adding.
The default folders carry a plan version (`-v1`); a change to a stateful plan takes a new
version, since old state cannot be read by a different plan.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from channelmix.sources import TableStore


def landed_stream(
    spark: SparkSession,
    folder: str,
    table: str,
    schema: StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A stream of the Parquet files of one landed table in a folder, oldest first.

    The pattern is part of the path, not a filter on file names, so that part files count
    whatever they are called.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{folder.rstrip('/')}/{table}*.parquet")


def batch_version(batch_id: int) -> str:
    """Version id of a micro-batch's output; sorts in batch order."""
    return f"b{batch_id:020d}"


def run_available(writer, checkpoint: str) -> StreamingQuery:
    """Processes everything available now, then stops; returns the finished query."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def versioned_sink(store: TableStore, name: str, shape: Callable[[DataFrame], DataFrame]) -> Callable:
    """foreachBatch function writing each batch's complete result as version `batch_version(id)`.

    For complete-mode aggregations: the newest committed version is the whole result.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        store.write_version(name, shape(batch), version=batch_version(batch_id))

    return write


class ChangeLog:
    """Append-only log of keyed updates, one folder per micro-batch, with snapshots.

    An update-mode aggregation emits the new value of every key it changed; the current
    value of a key is its row from the newest batch. A replayed batch rewrites its own
    folder, so the log never holds a batch twice. `compact` writes the current view as a
    snapshot tagged with the last batch it covers; reads then take that snapshot and only
    the log folders after it, so read cost stays bounded as the log grows.
    """

    def __init__(self, store: TableStore):
        self.store = store
        self.spark = store.spark
        self.root = f"{store.root}/changes"
        self.snapshots = store.child("snapshots")

    def append(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{self.root}/batch={batch_id}")

    def _snapshot_batch(self) -> int | None:
        if not self.snapshots.has("current"):
            return None
        return int(self.snapshots.current_path("current").rsplit("=b", 1)[-1])

    def batches(self) -> list[int]:
        """Batch ids present in the log."""
        if not self.store.exists(self.root):
            return []
        found = []
        for status in self.store._fs.listStatus(self.store._Path(self.root)):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith("batch="):
                found.append(int(name.split("=", 1)[1]))
        return sorted(found)

    def read(self) -> DataFrame:
        """The latest snapshot and every logged update after it, with their `batch` number."""
        log = self.spark.read.option("basePath", self.root).parquet(f"{self.root}/batch=*")
        upto = self._snapshot_batch()
        if upto is None:
            return log
        snapshot = self.spark.read.parquet(self.snapshots.current_path("current"))
        return snapshot.unionByName(log.where(F.col("batch") > F.lit(upto)))

    def compact(self, current: DataFrame, every: int) -> None:
        """Snapshots the current view once `every` batches have been logged since the last."""
        batches = self.batches()
        if not batches:
            return
        upto = self._snapshot_batch()
        newer = [b for b in batches if upto is None or b > upto]
        if len(newer) < every:
            return
        last = batches[-1]
        self.snapshots.write_version("current", current.withColumn("batch", F.lit(last)), version=batch_version(last))
