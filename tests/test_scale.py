"""Tests for query plan properties that only matter at scale: skew handling, pruning and codegen method size."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.catalog import discover_jobs
from cardsieve.operators import copies, joins, metrics
from cardsieve.plans.datasets import split_history
from cardsieve.sources.output import OutputStore
from cardsieve.sources.tables import read_payments
from tests import samples


def get_max_partition_fraction(df: DataFrame) -> float:
    partition_sizes = [
        count for _, count in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def get_query_plan(df: DataFrame, capsys, mode: str = "formatted") -> str:
    df.explain(mode)
    return capsys.readouterr().out


def test_skew_aware_join_does_not_shuffle_hot_key(rigid, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_VALUES", 1_000)
    skewed_df = rigid.range(0, 900_000, 1, 8).selectExpr("if(id % 3 = 0, 7, id) as key")
    joined_df = joins.skew_aware_join(
        skewed_df,
        rigid.range(450_000).selectExpr("id as key", "1 as found"),
        ["key"],
        "left",
    )
    assert tuple(joined_df.selectExpr("count(*)", "count(found)").first()) == (
        900_000,
        600_000,
    )
    assert get_max_partition_fraction(joined_df) < 0.1


def test_skew_aware_join_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError, match="same type"):
        joins.skew_aware_join(
            spark.range(3), spark.range(3).selectExpr("int(id) as id"), ["id"]
        )


def test_single_model_score_curve_is_balanced_across_partitions(rigid):
    clustered_score_exprs = (
        "'m' as model",
        "0.5 + id * 1e-12 as score",
        "int(id % 99 = 0) as is_fraud",
    )
    scores_df = rigid.range(200_000).selectExpr(*clustered_score_exprs)
    assert (
        get_max_partition_fraction(metrics.build_score_curve(scores_df, ["model"]))
        < 0.3
    )


def test_nulls_in_different_columns_produce_different_row_hashes(spark, tables):
    (payment,) = samples.make_payments(1, 0)
    pairs = [(1.0, None), (None, 1.0), (0.0, 1.0), (1.0, 0.0), (None, None), (1.0, 1.0)]
    rows = [
        payment | {"txn_id": txn_id, "v1": v1, "v2": v2}
        for txn_id, (v1, v2) in enumerate(pairs)
    ]
    assert copies.get_deduplicated_ids(
        read_payments(spark, tables(card_txns=rows))
    ).count() == len(pairs)


def test_split_class_counts_use_column_pruning_and_predicate_pushdown(
    rigid, small, out, capsys
):
    train_df, _ = split_history(rigid, small, OutputStore(rigid, out), 0.2, 42)
    plan = get_query_plan(train_df.groupBy("is_fraud").count(), capsys)
    assert "ReadSchema: struct<is_fraud:int,side:string>" in plan
    assert "EqualTo(side,train)" in plan


@pytest.mark.parametrize("name", ["engineer_features", "apply_saved_scaler"])
def test_row_wise_jobs_do_not_shuffle(rigid, small, capsys, name):
    assert "Exchange" not in get_query_plan(discover_jobs()[name](rigid, small), capsys)


@pytest.mark.parametrize(
    "name", ["apply_saved_scaler", "conflicting_labels", "merchant_alert_summary"]
)
def test_codegen_methods_stay_below_jit_size_limit(rigid, small, capsys, name):
    method_sizes = re.findall(
        r"maxMethodCodeSize:(\d+)",
        get_query_plan(discover_jobs()[name](rigid, small), capsys, "codegen"),
    )
    assert max(map(int, method_sizes)) < 8_000
