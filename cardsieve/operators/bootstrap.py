"""Average precision on stratified bootstrap resamples, using the same resamples for every model.

Precision only contributes where recall increases. Each model's scores are therefore grouped into recall steps, each
ending at the score of a fraud row, and a resample is reduced to its legit and fraud counts per step.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.kernels.arrays import matrix_to_list_array, list_array_to_matrix
from cardsieve.kernels.resampling import draw_bootstrap_counts, sum_by_key
from cardsieve.operators.joins import skew_aware_join
from cardsieve.operators.ordering import prefix_sums, running_totals
from cardsieve.session import shuffle_width
from cardsieve.sources.workspace import materialize_to_parquet

# Each class is resampled in blocks of ROWS_PER_BLOCK rows; counts are pre-aggregated over BLOCKS_PER_SUM blocks.
ROWS_PER_BLOCK = 2_048
BLOCKS_PER_SUM = 2_048
STEPS_PER_BUCKET = 65_536


def bootstrap_pr_auc(
    scores: DataFrame, curve: DataFrame, num_resamples: int, seed: int
) -> DataFrame:
    """Compute ``pr_auc`` per ``model_name`` and ``resample``.

    ``scores`` has one row per ``txn_id`` and model, and ``curve`` is its score curve. Both should be materialized.
    """
    steps = curve.filter("tp - frauds < total_tp").selectExpr(
        "model_name", "score", "tp - frauds as step"
    )
    payments = materialize_to_parquet(
        scores.selectExpr("txn_id", "is_fraud", "1 as one").distinct()
    )
    block_positions = prefix_sums(
        payments, ["is_fraud"], ["txn_id"], {"rank": "one"}
    ).selectExpr(
        "txn_id",
        "total_rank as size",
        f"(rank - 1) div {ROWS_PER_BLOCK} as lot",
        f"(rank - 1) % {ROWS_PER_BLOCK} as seat",
    )
    block_counts = _resample_blocks(
        skew_aware_join(scores, steps, ["model_name", "score"]).join(
            block_positions, "txn_id"
        ),
        num_resamples,
        seed,
    )
    keys = ["model_name", "resample"]
    count_exprs = ("sum(is_fraud * draws) as frauds", "sum(draws) as flagged")
    step_counts = materialize_to_parquet(
        _sum_blocks(block_counts, num_resamples)
        .groupBy(*keys, "step")
        .agg(*map(F.expr, count_exprs))
    )
    bucketed = step_counts.selectExpr("*", f"step div {STEPS_PER_BUCKET} as band")
    cumulative = running_totals(
        bucketed, keys, "band", F.col("step"), {"tp": "frauds", "alerts": "flagged"}
    )
    # Decimal sums are order-independent, so results are reproducible and equivalent models tie exactly.
    pr_auc_expr = "double(sum(cast(frauds * (tp / alerts) as decimal(38, 20)))) / sum(frauds) as pr_auc"
    return cumulative.filter("frauds > 0").groupBy(*keys).agg(F.expr(pr_auc_expr))


def _resample_blocks(scores: DataFrame, num_resamples: int, seed: int) -> DataFrame:
    """Return each resample's counts (``draws``) per class, block (``lot``), model and step."""

    def resample_block(block: pa.Table) -> pa.Table:
        label, class_size, block_id = (
            block[name][0].as_py() for name in ("is_fraud", "size", "lot")
        )
        counts = draw_bootstrap_counts(
            [seed, label], class_size, block_id, ROWS_PER_BLOCK, num_resamples
        )[block["seat"].to_numpy()]
        models = block["model_name"].combine_chunks().dictionary_encode()
        keys, sums = sum_by_key(
            block["step"].to_numpy() * len(models.dictionary)
            + models.indices.to_numpy(),
            counts,
        )
        steps, model_indices = np.divmod(keys, len(models.dictionary))
        key_columns = {
            "is_fraud": np.full(len(keys), label),
            "lot": np.full(len(keys), block_id),
            "step": steps,
        }
        return pa.table(
            {
                **key_columns,
                "model_name": models.dictionary.take(model_indices),
                "draws": matrix_to_list_array(sums),
            }
        )

    schema = "is_fraud bigint, lot bigint, step bigint, model_name string, draws array<bigint>"
    return _repartition_and_group(scores, ["is_fraud", "lot"]).applyInArrow(
        resample_block, schema
    )


def _sum_blocks(block_counts: DataFrame, num_resamples: int) -> DataFrame:
    """Pre-aggregate the count arrays across blocks, then explode them into one row per resample."""
    keys = ["is_fraud", "lot", "model_name", "step"]

    def sum_counts(group: pa.Table) -> pa.Table:
        total = list_array_to_matrix(group["draws"], num_resamples).sum(
            axis=0, keepdims=True
        )
        return (
            group.select(keys)
            .slice(0, 1)
            .append_column("draws", matrix_to_list_array(total))
        )

    grouped = _repartition_and_group(
        block_counts.withColumn("lot", F.expr(f"lot div {BLOCKS_PER_SUM}")), keys
    )
    return grouped.applyInArrow(sum_counts, block_counts.schema).select(
        *keys, F.posexplode("draws").alias("resample", "draws")
    )


def _repartition_and_group(df: DataFrame, keys: Sequence[str]):
    """Group with a fixed partition count to use all cores; AQE coalesces by byte size, which understates the work."""
    return df.repartition(shuffle_width(df.sparkSession), *keys).groupBy(*keys)
