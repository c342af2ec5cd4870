"""Check that splits, folds and samples are exactly sized, unbiased and independent of partitioning and row order."""

import math

import pandas as pd
import pytest
from cardsieve.plans.imbalance import random_undersample
from cardsieve.plans.ingestion_sql import INGEST_TRANSACTION_CSV
from tests.support import frame, read_payment_features, read_parquet_output


def make_labelled_ids(spark, n_legit: int, n_fraud: int, n_partitions: int = 3):
    return spark.range(0, n_legit + n_fraud, 1, n_partitions).selectExpr(
        "id as txn_id", f"int(id >= {n_legit}) as is_fraud"
    )


def assert_stratified(pdf: pd.DataFrame) -> None:
    test = pdf[pdf.side == "test"]
    assert set(pdf.side) <= {"train", "test"}
    assert len(test) == math.ceil(len(pdf) / 5)
    assert test.is_fraud.sum() == math.floor(
        len(test) * pdf.is_fraud.sum() / max(len(pdf), 1) + 0.5
    )


def test_undersampled_table_contains_selected_rows(spark, awkward, out):
    result = frame(random_undersample(spark, awkward, out=out), "txn_id")
    assert list(result.index) == list(
        read_payment_features(awkward, "history_clean").index
    )
    assert result.kept.sum() == 2 * result.is_fraud.sum()
    assert sorted(read_parquet_output(out, "balanced_txns").txn_id) == list(
        result.index[result.kept]
    )
