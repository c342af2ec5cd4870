"""Ranking for small summary tables, and running totals over groups too large for one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardsieve.sources.workspace import materialize_to_parquet


def rank_by(
    value_expr: str, tiebreaker: str, partition_by: Sequence[str] = ()
) -> Column:
    """Rank from 1 by ``value_expr`` descending with nulls last, then by ``tiebreaker``.

    Intended for small tables with one row per feature or model.
    """
    return F.row_number().over(
        Window.partitionBy(*partition_by).orderBy(
            F.expr(value_expr).desc_nulls_last(), tiebreaker
        )
    )


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    bucket_column: str,
    order_by: Column,
    sums: Mapping[str, str],
) -> DataFrame:
    """Add running sums within each group of ``keys``, ordered by ``bucket_column`` and then ``order_by``.

    ``sums`` maps each output column to its source column; ``total_<output column>`` holds the group total.
    Each bucket of a group is summed independently and then offset by the totals of the preceding buckets,
    so no window partition holds more than one bucket or one row per bucket.
    """
    bucket_hash = F.xxhash64(*keys, bucket_column)
    bucket_key = F.struct(*keys, bucket_column)
    group_window = Window.partitionBy(*keys).orderBy(bucket_column)
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    bucket_sums = df.groupBy(*keys, bucket_column).agg(
        *(F.sum(source).alias(name) for name, source in sums.items())
    )
    offsets = bucket_sums.select(
        bucket_hash.alias("offset_slot"),
        bucket_key.alias("offset_of"),
        *(
            F.coalesce(F.sum(name).over(preceding_window), F.lit(0)).alias(
                f"offset_{name}"
            )
            for name in sums
        ),
        *(F.sum(name).over(full_window).alias(f"total_{name}") for name in sums),
    )
    # A leading hash key lets the window and the join share a shuffle and a sort. ``between`` rules out collisions.
    running_window = (
        Window.partitionBy("slot", *keys, bucket_column)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    repartitioned = df.withColumn("slot", bucket_hash).repartition("slot")
    local_sums = repartitioned.withColumns(
        {name: F.sum(source).over(running_window) for name, source in sums.items()}
    )
    join_condition = (F.col("slot") == F.col("offset_slot")) & bucket_key.between(
        F.col("offset_of"), F.col("offset_of")
    )
    global_sum_exprs = (f"{name} + offset_{name} as {name}" for name in sums)
    return local_sums.join(offsets, join_condition).selectExpr(
        *df.columns, *global_sum_exprs, *(f"total_{name}" for name in sums)
    )


def prefix_sums(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], sums: Mapping[str, str]
) -> DataFrame:
    """Compute ``running_totals`` per group of ``keys`` by ascending ``order_by``, for input without a bucket column.

    The rows are range-partitioned, so a large group spans many tasks. Sampling the bounds reads ``df`` a second time.
    """
    bucketed = materialize_to_parquet(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "band", F.spark_partition_id()
        )
    )
    return running_totals(bucketed, keys, "band", F.struct(*order_by), sums).drop(
        "band"
    )
