"""Helpers for starting streaming queries with exactly-once output."""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from storetide.session import default_settings
from storetide.sources.folders import (
    iter_child_names,
    make_folder,
    read_small_file,
    scheme_of,
)
from storetide.sources.keyed_table import KeyedTable

# Called with the batch ID and the batch DataFrame.
BatchWriter = Callable[[int, DataFrame], object]

_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"

_DEFAULTS = {
    # State grows with the number of devices, so keep it off-heap and use changelog checkpointing.
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Merge sessions locally so a hot MAC shuffles a few sessions instead of every sighting.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}

# Renames are already atomic on a local file system, and the default manager spawns a shell command for each one.
_PLAIN_FILE_DEFAULTS = {
    "spark.sql.streaming.checkpointFileManagerClass": f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
}


def get_checkpoint_path(table_path: str) -> str:
    """Return the checkpoint location (offsets and state) of the stream that writes a table."""
    return f"{table_path}.checkpoint"


def get_last_batch_id(spark: SparkSession, table_path: str) -> int:
    """Return the last batch ID committed by the stream that writes a table, or -1 if there is none."""
    commits = iter_child_names(spark, f"{get_checkpoint_path(table_path)}/commits")
    return max((int(name) for name in commits if name.isdigit()), default=-1)


def read_watermark(spark: SparkSession, table_path: str, batch_id: int) -> float:
    """Read a batch's state eviction watermark, in epoch seconds, from a table's checkpoint; 0 before the first batch."""
    if batch_id < 0:
        return 0
    _, metadata, *_ = read_small_file(
        spark, f"{get_checkpoint_path(table_path)}/offsets/{batch_id}"
    ).splitlines()
    return json.loads(metadata)["batchWatermarkMs"] / 1000


def start_append_stream(
    df: DataFrame, path: str, every: str | None, partition_by: Sequence[str] = ()
) -> StreamingQuery:
    """Start writing an append-mode stream to a Parquet table."""
    writer = (
        df.writeStream.format("parquet").option("path", path).partitionBy(*partition_by)
    )
    return _start_query(df.sparkSession, writer, path, every)


def make_batch_folder_writer(spark: SparkSession, path: str) -> BatchWriter:
    """Return a writer that appends one folder per batch to a Parquet table. A replayed batch overwrites its folder."""
    make_folder(spark, path)
    return lambda batch_id, batch: batch.write.mode("overwrite").parquet(
        f"{path}/batch={batch_id}"
    )


def make_idempotent_writer(table: KeyedTable, write_batch: BatchWriter) -> BatchWriter:
    """Wrap ``write_batch`` to skip committed batches. It must commit to ``table`` with the batch ID as the version."""

    def write_once(batch_id: int, batch: DataFrame) -> None:
        committed_version = table.version()
        if committed_version is None or committed_version < batch_id:
            write_batch(batch_id, batch)
        elif committed_version == batch_id:
            # This batch was committed before a restart, but must still be evaluated to advance the streaming state.
            batch.write.format("noop").mode("append").save()
        else:
            raise RuntimeError(
                f"{table.path} is at batch {committed_version}, but its checkpoint is at {batch_id}"
            )

    return write_once


def start_foreach_batch(
    df: DataFrame, write_batch: BatchWriter, path: str, every: str | None, mode: str
) -> StreamingQuery:
    """Start a stream that passes each batch to ``write_batch``, using the checkpoint of the table at ``path``."""
    writer = df.writeStream.outputMode(mode).foreachBatch(
        lambda batch, batch_id: write_batch(batch_id, batch)
    )
    return _start_query(df.sparkSession, writer, path, every, mode == "append")


def start_table_updates(
    table: KeyedTable, df: DataFrame, write_batch: BatchWriter, every: str | None
) -> StreamingQuery:
    """Keep ``table`` up to date from an update-mode stream; see ``make_idempotent_writer``."""
    return start_foreach_batch(
        df, make_idempotent_writer(table, write_batch), table.path, every, "update"
    )


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    running = list(queries)
    try:
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in queries:
            query.stop()


def _start_query(
    spark: SparkSession,
    writer: DataStreamWriter,
    path: str,
    every: str | None,
    emits_on_watermark: bool = True,
) -> StreamingQuery:
    settings = {
        **_DEFAULTS,
        "spark.sql.streaming.noDataMicroBatches.enabled": str(
            emits_on_watermark
        ).lower(),
    }
    if scheme_of(spark, path) == "file":
        settings |= _PLAIN_FILE_DEFAULTS
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    # A query copies the session's settings when it starts, so they can be restored afterwards.
    with default_settings(spark, settings):
        return writer.option("checkpointLocation", get_checkpoint_path(path)).start()
