"""SMOTE (Chawla et al., 2002): oversample the minority class by interpolating between its rows and their neighbours."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.functions.draws import draw, seeded_uniform
from cardsieve.functions.payments import FEATURE_ARRAY
from cardsieve.operators.joins import skew_aware_join
from cardsieve.operators.neighbour_descent import approximate_neighbours
from cardsieve.operators.neighbours import nearest_neighbours
from cardsieve.operators.ordering import running_totals
from cardsieve.schema import FEATURE_COLUMNS, SEED
from cardsieve.session import shuffle_width
from cardsieve.sources.workspace import materialize

ROWS_PER_TASK = 1_000_000


def to_points(scaled_df: DataFrame) -> DataFrame:
    """Convert scaled features to the materialized (``txn_id``, ``point``) rows that the neighbour search expects."""
    return materialize(scaled_df.selectExpr("txn_id", f"{FEATURE_ARRAY} as point"))


def generate_synthetic_samples(
    points: DataFrame, num_samples: int, seed: int = SEED, recall: float = 1.0
) -> DataFrame:
    """Generate ``num_samples`` rows of ``synthetic_no``, ``base_txn_id``, ``neighbour_txn_id``, ``gap`` and features.

    Every point has the same number of neighbours, so sampling a numbered (point, neighbour) segment is
    equivalent to sampling a point and then a neighbour. The result is empty if there are fewer than two points.
    A ``recall`` below 1 uses approximate nearest neighbours.
    """
    spark = points.sparkSession
    segments = materialize(
        _build_numbered_segments(points if num_samples > 0 else points.limit(0), recall)
    )
    num_segments = segments.count()
    num_partitions = max(shuffle_width(spark), num_samples // ROWS_PER_TASK)
    samples = spark.range(1, max(num_samples, 0) + 1, 1, num_partitions).select(
        F.col("id").alias("synthetic_no"),
        (F.pmod(draw("segment", seed, "id"), F.lit(max(num_segments, 1))) + 1).alias(
            "segment_no"
        ),
        seeded_uniform("gap", seed, "id").alias("gap"),
    )
    interpolated = (
        f"base[{i}] + gap * (tip[{i}] - base[{i}]) as {name}"
        for i, name in enumerate(FEATURE_COLUMNS)
    )
    sampled_segments = skew_aware_join(
        samples, segments, ["segment_no"], table_rows=num_segments
    )
    return sampled_segments.selectExpr(
        "synthetic_no", "base_txn_id", "neighbour_txn_id", "gap", *interpolated
    )


def _build_numbered_segments(points: DataFrame, recall: float) -> DataFrame:
    pairs = materialize(
        approximate_neighbours(points, recall=recall)
        if recall < 1
        else nearest_neighbours(points)
    )
    bucketed = pairs.selectExpr(
        "*", "shiftright(xxhash64(txn_id), 50) as band", "1 as one"
    )
    numbered = running_totals(
        bucketed, [], "band", F.struct("txn_id", "neighbour_no"), {"segment_no": "one"}
    )
    neighbour_points = points.selectExpr("txn_id as neighbour_txn_id", "point as tip")
    # The join key can be skewed, as one point can be the neighbour of many others.
    segments = skew_aware_join(numbered, neighbour_points, ["neighbour_txn_id"]).join(
        points, "txn_id"
    )
    return segments.selectExpr(
        "segment_no",
        "txn_id as base_txn_id",
        "neighbour_txn_id",
        "point as base",
        "tip",
    )
