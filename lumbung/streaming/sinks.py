"""Streaming sinks built on ``foreachBatch`` that stay correct across restarts.

Every micro-batch is written to a folder named after its batch id with
overwrite semantics, so a batch replayed after a failure replaces its own
output instead of adding to it.

* ``TablePublisher`` (complete mode): each batch holds the whole result; it
  is written as a new version and the named catalog table is re-pointed to
  it, so readers always see one complete version.
* ``ChangeWriter`` (update mode): each batch holds only the keys that changed
  and becomes one partition of the stored table; ``read_upserted`` takes the
  latest row per key with one grouped aggregate.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from pyarrow import fs

from lumbung.operators.keyed import latest_by_key
from lumbung.sources.files import filesystem_for

BATCH_COLUMN = "batch_id"
CHECKPOINT_WRITER = "spark.sql.streaming.checkpointFileManagerClass"
PLAIN_RENAME_WRITER = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"


def run(writer: DataStreamWriter, checkpoint: str, available_now: bool = True, interval: str | None = None) -> StreamingQuery:
    """Start a streaming write with a checkpoint.

    ``available_now`` processes everything present and stops (a catch-up or
    scheduled run); otherwise the query keeps running, triggering every
    ``interval`` when given.
    """
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif interval:
        writer = writer.trigger(processingTime=interval)
    return writer.start()


@contextmanager
def quick_local_checkpoints(spark: SparkSession, checkpoint: str) -> Iterator[None]:
    """Streams that start and end within this block write a ``file:`` checkpoint with plain renames.

    By default Spark looks for symbolic links before each rename, which on a
    local or mounted folder starts several processes per batch.  Other stores,
    and a writer that the session names itself, stay as they are.
    """
    if not checkpoint.startswith("file:") or spark.conf.get(CHECKPOINT_WRITER, None):
        yield
        return
    spark.conf.set(CHECKPOINT_WRITER, PLAIN_RENAME_WRITER)
    try:
        yield
    finally:
        spark.conf.unset(CHECKPOINT_WRITER)


class TablePublisher:
    """``foreachBatch`` function that republishes a complete result as catalog table ``name``.

    Each batch's result becomes a new version folder and the table is
    re-pointed to it.  Versions this publisher wrote itself are removed once
    ``keep`` newer ones exist, so a long-running stream does not accumulate
    a folder per batch while readers of the previous version can finish.
    """

    def __init__(self, name: str, folder: str, keep: int = 2):
        self.name = name
        self.folder = folder.rstrip("/")
        self.keep = max(keep, 2)
        self.written: list[str] = []

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        version = self.version(batch_id)
        batch.write.mode("overwrite").parquet(version)
        self._point_to(batch.sparkSession, version)
        if version not in self.written:
            self.written.append(version)
        while len(self.written) > self.keep:
            old = self.written.pop(0)
            filesystem, path = filesystem_for(old)
            filesystem.delete_dir(path)

    def version(self, batch_id: int) -> str:
        """The folder of the result that batch ``batch_id`` published."""
        return f"{self.folder}/{BATCH_COLUMN}={batch_id}"

    def restore(self, spark: SparkSession) -> None:
        """Point the table to the newest complete version, which another process may have written."""
        newest = newest_complete(self.folder, f"{BATCH_COLUMN}=")
        if newest is not None:
            self._point_to(spark, self.version(newest))

    def _point_to(self, spark: SparkSession, version: str) -> None:
        if spark.catalog.tableExists(self.name):
            spark.sql(f"ALTER TABLE {self.name} SET LOCATION '{version}'")
            spark.sql(f"REFRESH TABLE {self.name}")
        else:
            spark.sql(f"CREATE TABLE {self.name} USING parquet LOCATION '{version}'")


class ChangeWriter:
    """``foreachBatch`` function that stores each batch of changed keys as the partition of its batch id."""

    def __init__(self, folder: str):
        self.folder = folder.rstrip("/")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{self.folder}/{BATCH_COLUMN}={batch_id}")


def newest_complete(folder: str, prefix: str, below: int | None = None) -> int | None:
    """Highest number, ``below`` the given one, of the ``<prefix><number>`` folders that finished writing."""
    filesystem, root = filesystem_for(folder)
    try:
        entries = filesystem.get_file_info(fs.FileSelector(root, allow_not_found=True))
    except (OSError, ValueError):
        return None
    done = []
    for entry in entries:
        name = entry.base_name
        if entry.type == fs.FileType.Directory and name.startswith(prefix):
            marker = filesystem.get_file_info(f"{entry.path}/_SUCCESS")
            if marker.type == fs.FileType.File:
                done.append(int(name[len(prefix):]))
    return max((number for number in done if below is None or number < below), default=None)


def read_upserted(spark: SparkSession, folder: str, keys: Sequence[str], schema: str) -> DataFrame:
    """The keyed table behind stored changes: for each key, its row from the latest batch.

    While no batch has been written yet the table is empty.
    """
    try:
        changes = spark.read.schema(f"{schema}, {BATCH_COLUMN} BIGINT").parquet(folder)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc):
            return spark.createDataFrame([], schema)
        raise
    return latest_by_key(changes, keys, [BATCH_COLUMN]).drop(BATCH_COLUMN)


def read_table_or_empty(spark: SparkSession, name: str, schema: str) -> DataFrame:
    """Catalog table ``name``, or no rows with ``schema`` while it does not exist yet.

    The table is refreshed first: the streaming query re-points it from its
    own session, and this session may still hold the old file listing.
    """
    if spark.catalog.tableExists(name):
        spark.catalog.refreshTable(name)
        return spark.table(name)
    return spark.createDataFrame([], schema)
