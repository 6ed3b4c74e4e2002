"""Named Parquet tables under one root folder, each replaced as a whole.

A replace writes a complete new version folder next to the old ones; the version counts
only once Spark's committer has written its `_SUCCESS` marker. Readers always take the
newest committed version, so a reader never sees rows of two runs in one table, and a
write that dies part-way leaves an uncommitted folder that nobody reads. Earlier versions
stay in place for rollback until they are removed.

File system calls go through Hadoop's FileSystem API, so the root can be any URI the
cluster can reach (HDFS, object stores, or a local folder in tests).
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

VERSION_PREFIX = "v="
SUCCESS = "_SUCCESS"


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder for written intermediate tables: `spark.checkpoint.dir`.

    Raises when the session names none, rather than guessing a machine-local folder.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for written tables")
    return folder.rstrip("/")


def new_version_id() -> str:
    """Sortable by time, unique across concurrent writers."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


class TableStore:
    """A folder of named tables with whole-table replacement."""

    def __init__(self, spark: SparkSession, root: str, written: set[str] | None = None):
        self.spark = spark
        # Folders that this store and its children wrote; only these can be removed.
        self._written = set() if written is None else written
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    @classmethod
    def shared(cls, spark: SparkSession, *parts: str) -> TableStore:
        """A store inside the session's shared folder."""
        return cls(spark, "/".join([shared_folder(spark), *parts]))

    def child(self, *parts: str) -> TableStore:
        return TableStore(self.spark, "/".join([self.root, *parts]), self._written)

    def table_path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def committed_versions(self, name: str) -> list[str]:
        """Committed version folders of a table, oldest first."""
        found = [p for p in self._version_folders(name) if self._fs.exists(self._Path(p, SUCCESS))]
        return [p.toString() for p in sorted(found, key=lambda p: p.getName())]

    def exists(self, path: str) -> bool:
        """Whether a file or folder exists, for paths under any file system."""
        return bool(self._fs.exists(self._Path(path)))

    def folder_names(self, path: str) -> list[str]:
        """Names of the folders in a folder, sorted; none when it does not exist."""
        folder = self._Path(path)
        found = self._fs.listStatus(folder) if self._fs.exists(folder) else []
        return sorted(status.getPath().getName() for status in found if status.isDirectory())

    def mark(self, path: str) -> None:
        """Writes an empty marker file."""
        self._fs.create(self._Path(path), True).close()

    def will_write(self, path: str) -> str:
        """Notes a folder that the caller is about to write, so that `remove` accepts it later."""
        if not self.exists(path):
            self._written.add(self._plain(path))
        return path

    def _plain(self, path: str) -> str:
        return self._fs.makeQualified(self._Path(path)).toString()

    def remove(self, path: str) -> bool:
        """Removes a folder if this store or one of its children wrote it, or the folder that it lies in, since it was opened; says whether it did."""
        path = self._plain(path)
        if path not in self._written and path.rpartition("/")[0] not in self._written:
            return False
        self._written.discard(path)
        return bool(self._fs.delete(self._Path(path), True))

    def has(self, name: str) -> bool:
        try:
            self.current_path(name)
        except FileNotFoundError:
            return False
        return True

    def _version_folders(self, name: str) -> list:
        folder = self._Path(self.table_path(name))
        if not self._fs.exists(folder):
            return []
        return [
            status.getPath()
            for status in self._fs.listStatus(folder)
            if status.isDirectory() and status.getPath().getName().startswith(VERSION_PREFIX)
        ]

    def current_path(self, name: str) -> str:
        """The newest committed version: markers are checked newest first, so the cost does
        not grow with the number of old versions."""
        for path in sorted(self._version_folders(name), key=lambda p: p.getName(), reverse=True):
            if self._fs.exists(self._Path(path, SUCCESS)):
                return path.toString()
        raise FileNotFoundError(f"table {name} has no committed version under {self.root}")

    def read(self, name: str) -> DataFrame:
        """The newest committed version of a table."""
        return self.spark.read.parquet(self.current_path(name))

    def write_version(
        self,
        name: str,
        df: DataFrame,
        version: str | None = None,
        partition_by: Sequence[str] = (),
    ) -> str:
        """Write df as a new version of the table and return its folder once committed.

        Passing the same version id again rewrites that one version, so a retried
        write of the same run replaces its own attempt instead of adding rows.
        """
        path = self.will_write(f"{self.table_path(name)}/{VERSION_PREFIX}{version or new_version_id()}")
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return path

    def replace(
        self,
        name: str,
        df: DataFrame,
        version: str | None = None,
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Replace a table as a whole and return the rows just written."""
        return self.spark.read.parquet(self.write_version(name, df, version, partition_by))

    def stage(self, run_id: str, name: str, df: DataFrame) -> str:
        """Write df to this run's private staging folder, invisible to readers.

        The staged folder gets no commit marker; `publish` writes it after the move.
        """
        path = f"{self.root}/_staging/{run_id}/{name}"
        df.write.mode("overwrite").option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(path)
        return path

    def publish(self, run_id: str, name: str, staged_path: str) -> str:
        """Make a staged write the newest version of a table.

        The staged folder was written by this run; it is moved into the table's folder
        under the run's version id, then marked committed.
        """
        target = f"{self.table_path(name)}/{VERSION_PREFIX}{run_id}"
        target_path = self._Path(target)
        self._fs.mkdirs(target_path.getParent())
        if self._fs.exists(target_path):
            raise FileExistsError(f"version {run_id} of {name} already exists")
        self.will_write(target)
        if not self._fs.rename(self._Path(staged_path), target_path):
            raise OSError(f"could not publish {staged_path} as {target}")
        # The marker comes last, so even where a rename copies file by file (object
        # stores) no reader takes the version before all of its files are in place.
        self._fs.create(self._Path(target_path, SUCCESS), True).close()
        return target
