"""A table that commits each write as a new version, so readers never see a partial write."""

from collections import defaultdict
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cardsieve.sources import files

# Number of superseded versions to retain for in-flight readers.
RETENTION_CONF_KEY = "spark.cardsieve.versions.retained"
DEFAULT_RETAINED_VERSIONS = 100


class VersionedTable:
    """A table stored as numbered Parquet directories, each holding a snapshot or an incremental append.

    With a ``bucket`` expression, a snapshot replaces only the buckets it contains rows for.
    A version is committed once Spark writes its ``_SUCCESS`` marker; uncommitted versions are ignored.
    Only one writer at a time is supported. It expires only the superseded versions it wrote itself;
    versions from earlier runs must be cleaned up by their owner.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str,
        bucket: str | None = None,
    ):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.schema = schema
        self.bucket = bucket
        self._written: list[str] = []

    def add_snapshot(self, df: DataFrame) -> None:
        self._add(df, "snapshot")
        self._expire()

    def add_increment(self, df: DataFrame) -> None:
        self._add(df, "increment")

    def live_parts(self) -> dict[str, list[str]]:
        """Map each bucket to the version names of its latest snapshot and subsequent increments."""
        committed = {
            path.split("/")[-2]
            for path in files.glob_paths(self.spark, f"{self.folder}/*/_SUCCESS")
        }
        parts = [(version, "") for version in sorted(committed)]
        if self.bucket:
            parts = [
                path.split("/")[-2:]
                for path in files.glob_paths(self.spark, f"{self.folder}/*/bucket=*")
            ]
        live_by_bucket = defaultdict(list)
        for version, bucket in parts:
            if version in committed:
                live_by_bucket[bucket] = (
                    [version]
                    if version.endswith("snapshot")
                    else [*live_by_bucket[bucket], version]
                )
        return live_by_bucket

    def live_versions(self) -> list[str]:
        return sorted(
            {version for versions in self.live_parts().values() for version in versions}
        )

    def read(self, parts: Iterable[tuple[str, list[str]]] | None = None) -> DataFrame:
        """Read the given ``(bucket, versions)`` pairs, or all ``live_parts`` by default."""
        parts = self.live_parts().items() if parts is None else parts
        paths = [
            f"{self.folder}/{version}/{bucket}"
            for bucket, versions in parts
            for version in versions
        ]
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _add(self, df: DataFrame, kind: str) -> None:
        names = [
            path.rpartition("/")[2]
            for path in files.glob_paths(self.spark, f"{self.folder}/[0-9]*-*")
        ]
        version = f"{1 + max((int(name.partition('-')[0]) for name in names), default=0):010d}-{kind}"
        writer = df.write
        if self.bucket:
            writer = df.selectExpr("*", f"{self.bucket} as bucket").write.partitionBy(
                "bucket"
            )
        writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        ).parquet(f"{self.folder}/{version}")
        self._written.append(version)

    def _expire(self) -> None:
        num_retained = int(
            self.spark.conf.get(RETENTION_CONF_KEY, str(DEFAULT_RETAINED_VERSIONS))
        )
        live_versions = self.live_versions()
        superseded = [
            version
            for version in reversed(self._written)
            if version not in live_versions
        ]
        for version in superseded[num_retained:]:
            fs, hadoop_path = files.resolve_hadoop_path(
                self.spark, f"{self.folder}/{version}"
            )
            fs.delete(hadoop_path, True)
            self._written.remove(version)
