"""Shared sources, sinks and query startup for the streaming jobs.

After a restart, Spark replays the uncommitted micro-batch with the same batch ID and rows.
All sinks here are idempotent, so no data is lost or duplicated.
"""

import math
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pricewright.session import (
    SHUFFLE_PARTITIONS,
    get_fixed_partition_count,
    session_options,
)
from pricewright.sources.scratch import scratch_folder
from pricewright.sources.tables import file_stream_options, table_path, write_table

REPLAY_BATCHES = 3
_REPLAY_ROWS_PER_FILE = 25_000
# Duplicate events can arrive arbitrarily late, so a watermark cannot safely evict seen event IDs.
# RocksDB keeps that state on disk, and changelog checkpointing makes each commit incremental.
_STATE_OPTIONS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def replay_table(
    spark: SparkSession, data_dir: str, name: str, n_batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Replay a stored table as a stream of micro-batches, splitting it first if it has too few files."""
    folder = table_path(data_dir, name)
    source_df = spark.read.parquet(folder)
    n_files = len(source_df.inputFiles())
    if n_files < max(n_batches, 2):
        folder = scratch_folder(spark, "replay")
        rows_per_file = min(
            math.ceil(source_df.count() / n_batches), _REPLAY_ROWS_PER_FILE
        )
        source_df.write.option("maxRecordsPerFile", rows_per_file).parquet(folder)
        n_files = len(spark.read.schema(source_df.schema).parquet(folder).inputFiles())
    reader = spark.readStream.options(
        **file_stream_options(math.ceil(n_files / n_batches))
    )
    return reader.schema(source_df.schema).parquet(folder)


def deduplicate_events(events_df: DataFrame) -> DataFrame:
    """Deduplicate events by ``event_id``, within and across micro-batches.

    This shuffles every row, so drop unneeded rows and columns first.
    """
    return events_df.dropDuplicates(["event_id"])


def start_stream(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    output_dir: str,
    output_mode: str = "append",
    interval: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that checkpoints under ``output_dir``, alongside its output tables.

    With a trigger ``interval`` such as ``"1 minute"``, the query runs indefinitely. Otherwise, it
    processes all available data and stops.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(write_batch)
        .trigger(**trigger)
    )
    options = {
        **_STATE_OPTIONS,
        SHUFFLE_PARTITIONS: str(get_fixed_partition_count(stream_df.sparkSession)),
    }
    with session_options(stream_df.sparkSession, options):
        return writer.option("checkpointLocation", f"{output_dir}/progress").start()


def append_to_tables(
    output_dir: str, build_outputs: Callable[[DataFrame], Mapping[str, DataFrame]]
) -> Callable[[DataFrame, int], None]:
    """Return a ``foreachBatch`` sink that appends each DataFrame from ``build_outputs`` to its named table.

    Each micro-batch writes its own ``batch_id`` partition in every table and overwrites it on retry.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            for name, output_df in build_outputs(batch_df).items():
                write_table(output_df, f"{output_dir}/{name}/batch_id={batch_id}")
        finally:
            batch_df.unpersist()

    return write_batch


def read_appended(spark: SparkSession, path: str) -> DataFrame:
    """Read a table written by ``append_to_tables``, dropping the ``batch_id`` partition column."""
    return spark.read.parquet(path).drop("batch_id")
