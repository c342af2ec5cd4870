"""Test helpers for reading and comparing job results."""

import json
import math
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from cardsieve.plans.shared_sql import HISTORY_CTES, HOLDOUT_CTES, build_query
from cardsieve.schema import FEATURE_COLUMNS
from tests.samples import INCREMENTAL_TABLES, MODEL_TABLES


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query with the Parquet tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for name in INCREMENTAL_TABLES + MODEL_TABLES:
            path = Path(data_dir, f"{name}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return connection.sql(sql).to_arrow_table()


def read_payment_features(data_dir: str, cte_name: str) -> pd.DataFrame:
    """Return history or holdout payments (or a ``_complete``/``_clean`` subset) with features, indexed by txn_id."""
    table = run_sql(
        data_dir,
        build_query(
            HISTORY_CTES, HOLDOUT_CTES, f"select * from {cte_name} order by txn_id"
        ),
    )
    return table.to_pandas().set_index("txn_id")


def apply_saved_scaler(model_dir: str, payments: pd.DataFrame) -> pd.DataFrame:
    scaler = (
        read_parquet_output(model_dir, "saved_scaler")
        .set_index("feature")
        .loc[list(FEATURE_COLUMNS)]
    )
    return (payments[list(FEATURE_COLUMNS)] - scaler.center) / scaler.spread


def frame(df: DataFrame, *index_cols: str) -> pd.DataFrame:
    """Convert a Spark DataFrame to pandas, indexed and sorted by ``index_cols`` if given."""
    pdf = df.toArrow().to_pandas()
    return pdf.set_index(list(index_cols)).sort_index() if index_cols else pdf


@contextmanager
def shuffled_rows(spark: SparkSession) -> Iterator[list[int]]:
    """Count shuffle write records for the jobs run in the block, appending the total to the yielded list on exit."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    total = []
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield total
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    stage_ids = {
        sid
        for job_id in tracker.getJobIdsForGroup(job_group_id)
        for sid in tracker.getJobInfo(job_id).stageIds
    }
    total.append(
        sum(
            store.lastStageAttempt(sid).shuffleWriteRecords()
            for sid in stage_ids
            if tracker.getStageInfo(sid)
        )
    )


def compute_average_precision(labels, scores) -> float:
    """Compute average precision by definition: the mean precision using each fraud's score as the threshold."""
    labels, scores = np.asarray(labels), np.asarray(scores)
    return float(
        np.mean(
            [labels[scores >= threshold].mean() for threshold in scores[labels == 1]]
        )
    )


def _to_sorted_rows(table: pa.Table) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        exact_keys = [
            (value is None, value)
            for value, field in zip(row, table.schema)
            if field.type != pa.float64()
        ]
        return exact_keys + [
            f"{value + 0.0:.6g}" if isinstance(value, float) else "" for value in row
        ]

    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and within floating-point tolerance."""
    assert actual.schema.names == expected.schema.names, (
        actual.schema.names,
        expected.schema.names,
    )
    assert actual.schema.types == expected.schema.types, (
        actual.schema.types,
        expected.schema.types,
    )
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    for actual_row, expected_row in zip(
        _to_sorted_rows(actual), _to_sorted_rows(expected)
    ):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def read_json_output(output_dir: str, name: str):
    return json.loads(Path(output_dir, f"{name}.json").read_text())


def read_csv_output(output_dir: str, name: str) -> pd.DataFrame:
    part_files = sorted(Path(output_dir, f"{name}.csv").glob("*.csv"))
    return pd.concat(
        [pd.read_csv(path, float_precision="round_trip") for path in part_files],
        ignore_index=True,
    )


def read_parquet_output(output_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{output_dir}/{name}.parquet")
