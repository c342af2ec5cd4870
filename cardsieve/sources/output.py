"""Output storage for a job's tables and reports."""

import logging
import uuid
from collections.abc import Callable
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession

from cardsieve.sources import files
from cardsieve.sources.tables import read_table
from cardsieve.sources.workspace import make_temp_path

log = logging.getLogger(__name__)


class OutputStore:
    """Store named outputs under ``folder``, which defaults to a new path in the shared checkpoint directory.

    Outputs are written to ``_staging`` and published only when complete, so a failed run cannot corrupt existing data.
    Nothing is deleted: overwritten outputs are archived in ``_replaced`` until their owner expires them.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = folder.rstrip("/") if folder else make_temp_path(spark, "output")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def table(self, name: str, df: DataFrame) -> DataFrame:
        """Write a Parquet table and read it back, so downstream actions do not recompute it."""
        self._write(f"{name}.parquet", df.write.parquet)
        return read_table(self.spark, self.folder, name, df.schema)

    def partition(
        self, name: str, df: DataFrame, partition_col: str, value: int
    ) -> None:
        """Overwrite a single table partition with ``df``, which must not contain ``partition_col``."""
        self._write(f"{name}.parquet/{partition_col}={value}", df.write.parquet)

    def partitions(self, name: str, df: DataFrame, partition_col: str) -> DataFrame:
        """Overwrite only the table partitions present in ``df`` and return the newly written rows."""
        staging_path = self._staging_path()
        table = f"{name}.parquet"
        df.write.partitionBy(partition_col).parquet(staging_path)
        staged_partitions = files.glob_paths(
            self.spark, f"{staging_path}/{partition_col}=*"
        )
        published_paths = [
            self._publish(path, f"{table}/{path.rpartition('/')[2]}")
            for path in staged_partitions
        ]
        if not published_paths:
            return df.limit(0)
        reader = self.spark.read.schema(df.schema).option("basePath", self.path(table))
        return reader.parquet(*published_paths).select(df.columns)

    def csv(self, name: str, df: DataFrame) -> None:
        self._write(f"{name}.csv", df.write.option("header", True).csv)

    def sheet(self, name: str, summary: DataFrame, *sort_cols: Column | str) -> None:
        """Write a small, human-readable summary as a single sorted CSV file."""
        self.csv(name, summary.repartition(1).sortWithinPartitions(*sort_cols))

    def json_lines(self, name: str, df: DataFrame) -> None:
        self._write(f"{name}.jsonl", df.write.json)

    def record(self, name: str, content: Any) -> None:
        """Log a small record and write it to a JSON file at full precision."""
        log.info("%s: %s", name, content)
        self._write(
            f"{name}.json", lambda path: files.write_json(self.spark, path, content)
        )

    def read_record(self, name: str) -> Any:
        return files.read_json(self.spark, self.path(f"{name}.json"))

    def has_record(self, name: str) -> bool:
        return files.exists(self.spark, self.path(f"{name}.json"))

    def _staging_path(self) -> str:
        return self.path(f"_staging/{uuid.uuid4().hex}")

    def _write(self, name: str, write_fn: Callable[[str], None]) -> None:
        staging_path = self._staging_path()
        write_fn(staging_path)
        self._publish(staging_path, name)

    def _publish(self, staging_path: str, name: str) -> str:
        target = self.path(name)
        if files.exists(self.spark, target):
            files.move_path(
                self.spark,
                target,
                self.path(f"_replaced/{datetime.now(UTC):%Y%m%dT%H%M%S.%f}/{name}"),
            )
        files.move_path(self.spark, staging_path, target)
        self.spark.catalog.refreshByPath(target)
        log.info("wrote %s", target)
        return target
