"""Versioned model storage in three plain Parquet tables that any engine can read.

``saved_scaler`` has one row per feature, ``saved_models`` one per model and ``model_nodes`` one per tree node.

Each save writes all three tables to a new directory under ``versions``, then writes a commit marker. Readers use the
latest committed version, so they never mix tables across versions. An unversioned folder may hold the tables directly.
Only one writer at a time is supported, and older versions may be expired.
"""

from collections.abc import Sequence
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsieve.operators.features import Scaler
from cardsieve.operators.scoring import NODE_SCHEMA, Model
from cardsieve.schema import FEATURE_COLUMNS
from cardsieve.session import run_concurrently
from cardsieve.sources import files
from cardsieve.sources.output import OutputStore
from cardsieve.sources.tables import create_literal_table, read_table, get_table_path

# Models are shipped to every task. Their size depends on tree depth and count, not on data volume.
MAX_MODELS = 1_000
MAX_NODES = 4_000_000

_SCHEMAS = {
    "saved_scaler": "feature string, center double, spread double",
    # A model saved without its own centers and spreads falls back to the shared scaler.
    "saved_models": """
        model_name string, kind string, intercept double, weights array<double>,
        centers array<double>, spreads array<double>, threshold double""",
    "model_nodes": """
        node_id bigint, model_name string, tree_no int, node_no int, feature string, split_at double,
        left_no int, right_no int, leaf_value double, cover double, gain double""",
}


def build_model_catalog(spark: SparkSession, models: Sequence[Model]) -> DataFrame:
    rows = [
        (
            m.name,
            m.kind,
            m.intercept,
            m.weights,
            m.scaler.centers,
            m.scaler.spreads,
            m.threshold,
        )
        for m in models
    ]
    return create_literal_table(spark, rows, _SCHEMAS["saved_models"])


def build_model_nodes(spark: SparkSession, models: Sequence[Model]) -> DataFrame:
    node_tables = [
        model.nodes.append_column("model_name", pa.repeat(model.name, len(model.nodes)))
        for model in models
    ]
    nodes = spark.createDataFrame(pa.concat_tables(node_tables).combine_chunks())
    return nodes.selectExpr("xxhash64(model_name, tree_no, node_no) as node_id", "*")


class ModelFolder:
    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def current(self) -> "ModelFolder":
        """Return a folder pinned to the latest committed version, or ``self`` if there is none."""
        commit_markers = files.glob_paths(
            self.spark, f"{self.folder}/versions/*/complete.json"
        )
        return (
            ModelFolder(self.spark, commit_markers[-1].rpartition("/")[0])
            if commit_markers
            else self
        )

    def catalog(self) -> DataFrame:
        return self.current()._read("saved_models")

    def nodes(self) -> DataFrame:
        """Return the tree nodes, or an empty DataFrame if the table is missing, as linear models do not need it."""
        return self.current()._read_if_any("model_nodes")

    def scaler(self) -> Scaler:
        return self.current()._scaler()

    def has_model(self, name: str) -> bool:
        return (
            not self.current()
            ._read_if_any("saved_models")
            .filter(F.col("model_name") == name)
            .isEmpty()
        )

    def model(self, name: str) -> Model:
        return self.models([name])[0]

    def models(self, names: Sequence[str] | None = None) -> list[Model]:
        """Load the named models in the given order, or all models sorted by name if none are specified."""
        version = self.current()
        name_filter = F.col("model_name").isin(list(names)) if names else F.lit(True)
        entries, nodes, shared_scaler = run_concurrently(
            self.spark,
            lambda: version._read("saved_models")
            .filter(name_filter)
            .take(MAX_MODELS + 1),
            lambda: version._read_if_any("model_nodes")
            .filter(name_filter)
            .limit(MAX_NODES + 1)
            .toArrow(),
            version._scaler,
        )
        if len(entries) > MAX_MODELS or len(nodes) > MAX_NODES:
            raise ValueError(
                f"at most {MAX_MODELS} models with {MAX_NODES} nodes can be loaded at once; name fewer"
            )
        models_by_name = {
            entry.model_name: Model(
                name=entry.model_name,
                kind=entry.kind,
                scaler=(
                    Scaler(tuple(entry.centers), tuple(entry.spreads))
                    if entry.centers
                    else shared_scaler
                ),
                intercept=entry.intercept,
                weights=tuple(entry.weights),
                nodes=nodes.filter(pc.field("model_name") == entry.model_name).select(
                    NODE_SCHEMA.names
                ),
                threshold=entry.threshold,
            )
            for entry in entries
        }
        if missing := [name for name in names or () if name not in models_by_name]:
            raise LookupError(
                f"no saved model named {', '.join(missing)} in {self.folder}"
            )
        return [models_by_name[name] for name in names or sorted(models_by_name)]

    def save_scaler(self, scaler: Scaler) -> None:
        self._add_version(scaler, ())

    def save(self, *models: Model) -> None:
        """Upsert models by name and set the first model's scaler as the shared scaler.

        Each model is stored with its own scaler and threshold, so the other models' predictions are unaffected.
        """
        self._add_version(models[0].scaler, models)

    def _add_version(self, scaler: Scaler, models: Sequence[Model]) -> None:
        previous = self.current()
        is_retained = ~F.col("model_name").isin([model.name for model in models])
        catalog, nodes = (
            previous._read_if_any(name).filter(is_retained)
            for name in ("saved_models", "model_nodes")
        )
        if (
            previous._has("saved_models")
            and not catalog.filter("centers is null").isEmpty()
        ):
            shared_stats = vars(previous._scaler())
            catalog = catalog.withColumns(
                {
                    name: F.coalesce(name, F.lit(list(values)))
                    for name, values in shared_stats.items()
                }
            )
        scaler_rows = zip(FEATURE_COLUMNS, scaler.centers, scaler.spreads)
        tables = {
            "saved_scaler": create_literal_table(
                self.spark, scaler_rows, _SCHEMAS["saved_scaler"]
            ),
            "saved_models": catalog.unionByName(
                build_model_catalog(self.spark, models)
            ),
            "model_nodes": (
                nodes.unionByName(build_model_nodes(self.spark, models))
                if models
                else nodes
            ),
        }
        version_paths = files.glob_paths(self.spark, f"{self.folder}/versions/[0-9]*")
        next_version = 1 + max(
            (int(path.rpartition("/")[2]) for path in version_paths), default=0
        )
        store = OutputStore(self.spark, f"{self.folder}/versions/{next_version:010d}")
        run_concurrently(
            self.spark,
            *(
                partial(store.table, name, df.coalesce(1))
                for name, df in tables.items()
            ),
        )
        store.record("complete", {"saved": [model.name for model in models]})

    def _scaler(self) -> Scaler:
        scaler_df = self._read("saved_scaler").filter(f"feature in {FEATURE_COLUMNS}")
        return Scaler.from_rows(scaler_df.take(len(FEATURE_COLUMNS)))

    def _has(self, table: str) -> bool:
        return files.exists(self.spark, get_table_path(self.folder, table))

    def _read(self, table: str) -> DataFrame:
        if not self._has(table):
            raise FileNotFoundError(
                f"the model folder {self.folder} has no {table} table"
            )
        return read_table(self.spark, self.folder, table, _SCHEMAS[table])

    def _read_if_any(self, table: str) -> DataFrame:
        return (
            self._read(table)
            if self._has(table)
            else create_literal_table(self.spark, [], _SCHEMAS[table])
        )
