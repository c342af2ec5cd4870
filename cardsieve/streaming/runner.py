"""Streaming table reader and sinks that keep exactly-once semantics when a micro-batch is replayed."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from cardsieve.session import run_concurrently, get_task_slots
from cardsieve.sources import files
from cardsieve.sources.output import OutputStore
from cardsieve.sources.tables import get_table_path
from cardsieve.sources.versions import VersionedTable

# Input bytes per task slot in a micro-batch. A backlog is split into batches that commit independently.
BATCH_BYTES_PER_SLOT = 1 << 30
# Maximum directory depth to search for partition columns that belong to the table's schema.
PARTITION_LEVELS = 4

_STORE = "spark.sql.streaming.stateStore"
# Use RocksDB because the state for all distinct payments does not fit on the heap. Session settings take precedence.
_STATE_ON_DISK = {
    f"{_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STORE}.rocksdb.trackTotalNumberOfRows": "false",
}


def read_table_stream(
    spark: SparkSession, folder: str, name: str, schema: str
) -> DataFrame:
    """Read a Parquet table as a stream. Supports a single file, a flat directory, or a partitioned directory."""
    reader = spark.readStream.schema(schema).option(
        "maxBytesPerTrigger", BATCH_BYTES_PER_SLOT * get_task_slots(spark)
    )
    path = get_table_path(folder, name)
    column_names = ",".join(StructType.fromDDL(schema).names)
    if any(
        files.glob_paths(spark, f"{path}/{'*=*/' * depth}{{{column_names}}}=*")
        for depth in range(PARTITION_LEVELS)
    ):
        return reader.parquet(path).select(*StructType.fromDDL(schema).names)
    # The schema has no partition columns, so skip partition discovery, even for directories added after startup.
    # A streaming source requires a directory or a glob. Using the name as a glob also matches single-file tables.
    return reader.option("recursiveFileLookup", True).parquet(
        get_table_path(folder, f"{{{name}}}")
    )


def append_stream(
    rows: DataFrame, output: OutputStore, name: str, every: str | None
) -> DataFrame:
    """Append a stream to a table through Spark's file sink, and return the table."""
    path = get_table_path(output.folder, name)
    _run_query(
        rows.writeStream.format("parquet").option("path", path), output, name, every
    )
    return output.spark.read.schema(rows.schema).parquet(path)


def append_stream_views(
    rows: DataFrame,
    output: OutputStore,
    views: Mapping[str, Callable[[DataFrame], DataFrame]],
    every: str | None,
) -> DataFrame:
    """Append each view of a stream to its own table, and return the first table.

    Each micro-batch is computed once and written to its own partition, which is overwritten on replay.
    """

    def write_view(name: str, batch_df: DataFrame, batch_id: int) -> None:
        output.partition(name, views[name](batch_df), "batch_no", batch_id)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            run_concurrently(
                batch_df.sparkSession,
                *(partial(write_view, name, batch_df, batch_id) for name in views),
            )
        finally:
            batch_df.unpersist()

    main_table = next(iter(views))
    _run_query(rows.writeStream.foreachBatch(write_batch), output, main_table, every)
    output_paths = files.glob_paths(
        output.spark, get_table_path(output.folder, main_table)
    )
    return (
        output.spark.read.schema(views[main_table](rows).schema)
        .parquet(*output_paths)
        .drop("batch_no")
    )


def write_stream_snapshots(
    summary_df: DataFrame, output: OutputStore, name: str, every: str | None
) -> DataFrame:
    """Write a snapshot of a small streaming aggregate after each micro-batch, and return the latest snapshot."""
    table = VersionedTable(output.spark, output.path(name), summary_df.schema)
    writer = summary_df.writeStream.outputMode("complete").foreachBatch(
        lambda batch_df, _: table.add_snapshot(batch_df)
    )
    _run_query(writer, output, name, every)
    return table.read()


def _run_query(
    writer: DataStreamWriter, output: OutputStore, name: str, every: str | None
) -> None:
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    with _use_default_conf(output.spark, _STATE_ON_DISK):
        query = writer.option(
            "checkpointLocation", output.path(f"progress/{name}")
        ).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def _use_default_conf(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs. A streaming query retains the values it started with."""
    missing_settings = {
        key: value
        for key, value in settings.items()
        if spark.conf.get(key, None) is None
    }
    for key, value in missing_settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in missing_settings:
            spark.conf.unset(key)
