"""Tests for job I/O: CSV imports, outputs, model storage and the shared directory."""

import json
from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from cardsieve.plans import duplicates, exploration, ingestion, profiling, scaling
from cardsieve.schema import CSV_HEADER, FEATURE_COLUMNS
from cardsieve.sources import workspace
from cardsieve.sources.model_folder import ModelFolder
from cardsieve.sources.output import OutputStore
from cardsieve.sources.tables import (
    normalize_payments,
    filter_complete_payments,
    read_table,
)
from cardsieve.sources.versions import RETENTION_CONF_KEY, VersionedTable
from tests import samples
from tests.support import (
    frame,
    read_payment_features,
    read_json_output,
    read_csv_output,
    read_parquet_output,
)


def test_import_preserves_line_order_across_file_splits(spark, tmp_path, out):
    raw_lines = [
        ",".join(CSV_HEADER),
        *map(samples.csv_line, samples.make_payments(200, 9)),
        "",
        "a line with a return\r",
    ]
    for name in ("monday.csv", "tuesday.csv"):
        (tmp_path / name).write_bytes("\n".join(raw_lines).encode())
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    lines = frame(
        ingestion.import_csv_files(session, f"{tmp_path}/*.csv", out=out),
        "file_name",
        "line_no",
    )
    assert list(lines.line_text) == 2 * raw_lines
    assert list(lines.index.get_level_values("line_no")) == 2 * list(
        range(1, len(raw_lines) + 1)
    )
    assert lines.line_id.is_unique


def test_ingestion_is_idempotent(spark, awkward, out):
    for _ in range(2):
        lines = frame(ingestion.ingest_transaction_csv(spark, awkward, out=out))
    quarantine = read_parquet_output(out, "quarantine")
    assert sorted(read_parquet_output(out, "card_txns").txn_id) == sorted(
        lines.line_id[lines.status == "good"]
    )
    assert sorted(quarantine.line_id) == sorted(lines.line_id[lines.status == "bad"])
    assert set(quarantine.reason) == {
        "not_a_number",
        "wrong_field_count",
        "unknown_class",
    }
    assert quarantine.line_text.notna().all()
    assert sorted(read_parquet_output(out, "unexpected_headers").file_name) == [
        "second",
        "third",
    ]


def test_previous_output_is_preserved_on_failure_and_archived_on_overwrite(spark, out):
    store = OutputStore(spark, out)
    store.table("numbers", spark.range(3))
    with pytest.raises(PySparkException, match="stopped"):
        store.table(
            "numbers",
            spark.range(9).selectExpr("if(id = 8, raise_error('stopped'), id) as id"),
        )
    assert len(read_parquet_output(out, "numbers")) == 3
    for version in (1, 2):
        store.record("note", version)
    assert read_json_output(out, "note") == 2
    assert [
        json.loads(path.read_text()) for path in Path(out).glob("_replaced/*/note.json")
    ] == [1]


def test_reports_write_chart_data_tables(spark, awkward, out):
    profiling.data_understanding_report(spark, awkward, out=out)
    exploration.exploratory_report(spark, awkward, out=out)
    expected_row_counts = {
        "first_duplicates": 10,
        "amount_box_stats": 3,
        "class_histograms": 2 * 2 * 50,
        "box_stats": 7 * 2,
        "correlation_matrix": 31 * 31,
        "input_ranking": 30,
    }
    assert {
        name: len(read_csv_output(out, name)) for name in expected_row_counts
    } == expected_row_counts
    assert read_json_output(out, "column_types")["amount"] == "double"


def test_build_feature_tables_saves_scaler_and_reconciles_row_counts(
    spark, awkward, out
):
    scaling.build_feature_tables(spark, awkward, out=out)
    train = read_parquet_output(out, "train_features")
    split_stats = read_json_output(out, "sides")
    assert (
        tuple(train.columns[3:])
        == tuple(read_parquet_output(out, "test_features").columns[3:])
        == FEATURE_COLUMNS
    )
    assert list(train[list(FEATURE_COLUMNS)].median()) == pytest.approx(
        [0] * 30, abs=1e-9
    )
    medians = read_payment_features(awkward, "history_clean")[
        list(FEATURE_COLUMNS)
    ].median()
    assert ModelFolder(spark, out).scaler().centers == pytest.approx(tuple(medians))
    total_rows = split_stats.pop("rows_not_usable") + sum(
        stats["rows_kept"] + stats["copies_dropped"] for stats in split_stats.values()
    )
    assert total_rows == len(read_payment_features(awkward, "history")) + len(
        read_payment_features(awkward, "holdout")
    )


def test_deduplication_reports_row_counts(spark, awkward, out):
    n_distinct = duplicates.drop_duplicate_rows(spark, awkward, out=out).count()
    n_duplicates = len(read_payment_features(awkward, "history")) - n_distinct
    assert read_json_output(out, "deduplication") == {
        "rows_kept": n_distinct,
        "rows_dropped": n_duplicates,
    }


def test_save_upserts_model_by_name(spark, tables):
    model_folder = ModelFolder(spark, tables())
    linear, tree = model_folder.models(["logistic_regression", "decision_tree"])
    new_model = replace(
        tree, name="random_forest", scaler=replace(tree.scaler, spreads=(2.0,) * 30)
    )
    model_folder.save(new_model)
    updated, unchanged = model_folder.models([new_model.name, linear.name])
    assert (updated.scaler, updated.nodes.num_rows) == (
        new_model.scaler,
        tree.nodes.num_rows,
    )
    assert (unchanged.scaler, unchanged.weights) == (linear.scaler, linear.weights)
    assert (model_folder.scaler(), model_folder.catalog().count()) == (
        new_model.scaler,
        5,
    )


@pytest.mark.parametrize(
    "last", [*(f"{name}.parquet" for name in samples.MODEL_TABLES), "complete.json"]
)
def test_model_save_is_atomic_when_interrupted(spark, tables, monkeypatch, last):
    def get_model_state(model) -> tuple:
        return (
            model.scaler,
            model.intercept,
            model.threshold,
            model.trees.leaf_value.tolist(),
        )

    def publish_then_fail(store, staged, name):
        original_publish(store, staged, name)
        if name == last:
            raise InterruptedError

    model_folder = ModelFolder(spark, tables())
    original_publish = OutputStore._publish
    old, other = model_folder.models(["best_model", "boosted_trees"])
    new = replace(
        other,
        name=old.name,
        scaler=replace(old.scaler, spreads=(2.0,) * 30),
        intercept=1.0,
        threshold=0.9,
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(OutputStore, "_publish", publish_then_fail)
        model_folder.save(new)
    assert get_model_state(model_folder.model(old.name)) == get_model_state(
        new if last == "complete.json" else old
    )
    model_folder.save(replace(new, threshold=None))
    assert get_model_state(model_folder.model(old.name)) == get_model_state(
        replace(new, threshold=None)
    )


def test_writer_expires_only_its_own_superseded_versions(spark, out):
    session = spark.newSession()
    session.conf.set(RETENTION_CONF_KEY, 1)
    VersionedTable(session, out, "id bigint").add_snapshot(session.range(1))
    table = VersionedTable(session, out, "id bigint")
    for n_rows in (2, 3, 4, 5):
        table.add_snapshot(session.range(n_rows))
    assert [int(path.name[:10]) for path in sorted(Path(out).iterdir())] == [1, 4, 5]
    assert table.read().count() == 5


def test_snapshot_overwrites_only_matching_buckets(spark, out):
    table = VersionedTable(spark, out, "id bigint", bucket="id div 10")
    table.add_increment(spark.range(5, 25, 5))
    table.add_snapshot(spark.range(11, 12))
    assert sorted(frame(table.read()).id) == [5, 11, 20]


def test_input_columns_are_required_and_label_is_optional(spark, small):
    holdout_df = read_table(spark, small, "holdout_txns")
    assert (
        frame(filter_complete_payments(holdout_df.drop("is_fraud", "merchant_id")))
        .is_fraud.isna()
        .all()
    )
    with pytest.raises(ValueError, match="absent: v5"):
        filter_complete_payments(holdout_df.drop("v5"))
    with pytest.raises(ValueError, match="numeric: amount"):
        normalize_payments(
            holdout_df.withColumn("amount", holdout_df.amount.cast("string"))
        )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    def mock_cluster_session(conf: dict):
        sc = SimpleNamespace(
            master="yarn",
            getCheckpointDir=lambda: None,
            setCheckpointDir=lambda _: None,
        )
        return SimpleNamespace(conf=conf, sparkContext=sc)

    assert (
        workspace.shared_folder(
            mock_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.shared_folder(mock_cluster_session({}))
