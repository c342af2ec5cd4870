"""Approximate nearest neighbours by NN-Descent (Dong et al., 2011), at a near-constant cost per point.

The initial graph comes from comparing points within small groups formed by random hyperplane hashing. Each iteration
then compares every point's neighbours and reverse neighbours with each other, since a neighbour's neighbour is
likely to be close. An exact search for a few hundred sampled probe points estimates recall to decide when to stop.

The input has a unique ``txn_id`` and a ``point`` (array of double), and is read several times.
"""

import logging
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.functions.draws import draw
from cardsieve.kernels.arrays import matrix_to_list_array, list_array_to_matrix
from cardsieve.kernels.distances import find_nearest_pairs
from cardsieve.operators.neighbours import (
    CANDIDATES_SCHEMA,
    DEFAULT_NEIGHBOURS,
    select_k_nearest,
    nearest_neighbours,
    empty_neighbours,
)
from cardsieve.operators.ordering import prefix_sums
from cardsieve.schema import SEED
from cardsieve.session import shuffle_width
from cardsieve.sources.workspace import materialize

log = logging.getLogger(__name__)

NUM_PROBES = 500
# Number of random orderings of the points, each of which is split into initial groups.
NUM_ORDERINGS = 4
# Multiples of k: the candidates kept per point between iterations, and the initial group size.
CANDIDATES_PER_NEIGHBOUR = 4
GROUP_SIZE_PER_NEIGHBOUR = 6
# If an iteration closes less than this fraction of the gap to the target recall, keep 50% more candidates per point.
STALL_THRESHOLD = 0.25
# Fall back to exact search if the target recall is not reached within this many iterations.
MAX_ITERATIONS = 12


def approximate_neighbours(
    points: DataFrame, k: int = DEFAULT_NEIGHBOURS, recall: float = 0.95
) -> DataFrame:
    """Approximate ``nearest_neighbours``, finding roughly a ``recall`` fraction of the true neighbours."""
    num_points = points.count()
    if num_points < 2:
        return empty_neighbours(points)
    probes = points.orderBy(draw("probes", SEED)).limit(NUM_PROBES).toArrow()
    true_radii = _exact_radii(points, probes, k)
    max_candidates = CANDIDATES_PER_NEIGHBOUR * k
    members = _group_by_hyperplanes(
        points, probes, num_points, GROUP_SIZE_PER_NEIGHBOUR * k
    ).join(points, "txn_id")
    graph = materialize(
        select_k_nearest(
            _find_neighbours_in_groups(
                members.withColumn("radius", F.lit(math.inf)), max_candidates
            ).distinct(),
            max_candidates,
        )
    )
    current_recall = _estimate_recall(graph, k, true_radii)
    iterations = 0
    while current_recall < recall and iterations < MAX_ITERATIONS:
        graph = materialize(_refine_graph(graph, points, max_candidates))
        iterations = iterations + 1
        previous_recall = current_recall
        current_recall = _estimate_recall(graph, k, true_radii)
        if current_recall - previous_recall < STALL_THRESHOLD * (
            recall - previous_recall
        ):
            max_candidates += max_candidates // 2
    if current_recall < recall:
        log.warning(
            "recall %.3f after %d sweeps; searching exactly instead",
            current_recall,
            iterations,
        )
        return nearest_neighbours(points, k)
    log.info("recall %.3f after %d sweeps", current_recall, iterations)
    return graph.filter(f"neighbour_no <= {k}")


def _exact_radii(points: DataFrame, probes: pa.Table, k: int) -> dict[int, float]:
    """Return each probe's distance to its k-th nearest neighbour. The probes are sent to every partition."""
    ids = probes["txn_id"].to_numpy()
    matrix = list_array_to_matrix(probes["point"], len(probes["point"][0]))

    def search_partition(batches):
        for batch in filter(len, batches):
            points_and_ids = (
                list_array_to_matrix(batch["point"], matrix.shape[1]),
                batch["txn_id"].to_numpy(),
            )
            query_indices, *neighbour_columns = find_nearest_pairs(
                matrix, ids, np.full(len(ids), np.inf), *points_and_ids, k
            )
            yield pa.record_batch(
                [ids[query_indices], *neighbour_columns],
                ["txn_id", "neighbour_txn_id", "distance"],
            )

    return dict(
        select_k_nearest(points.mapInArrow(search_partition, CANDIDATES_SCHEMA), k)
        .groupBy("txn_id")
        .max("distance")
        .collect()
    )


def _estimate_recall(graph: DataFrame, k: int, true_radii: dict[int, float]) -> float:
    pairs = (
        graph.filter(f"neighbour_no <= {k} and txn_id in {tuple(true_radii)}")
        .select("txn_id", "distance")
        .collect()
    )
    return sum(distance <= true_radii[txn_id] for txn_id, distance in pairs) / len(
        pairs
    )


def _group_by_hyperplanes(
    points: DataFrame, probes: pa.Table, num_points: int, group_size: int
) -> DataFrame:
    """Sort the points by 64-bit hyperplane hashes and split each ordering into groups of about ``group_size``.

    Each hyperplane bisects two probes. Splitting by rank keeps the groups balanced regardless of point density;
    the last group also takes the remainder.
    """
    matrix = list_array_to_matrix(probes["point"], len(probes["point"][0]))
    first, second = matrix[
        np.random.default_rng(SEED).integers(len(matrix), size=(2, 64 * NUM_ORDERINGS))
    ]
    normals = first - second
    offsets = ((first - second) * (first + second) / 2).sum(axis=1)

    @F.arrow_udf("array<bigint>")
    def hash_points(point: pa.Array) -> pa.Array:
        is_above = list_array_to_matrix(point, normals.shape[1]) @ normals.T > offsets
        return matrix_to_list_array(
            np.packbits(is_above, axis=1).view(">i8").astype(np.int64)
        )

    hashed = points.select(
        "txn_id",
        F.posexplode(hash_points("point")).alias("ordering", "sides"),
        F.lit(1).alias("one"),
    )
    ranked = prefix_sums(
        materialize(hashed), ["ordering"], ["sides", "txn_id"], {"rank": "one"}
    )
    group_index = (
        f"least((rank - 1) div {group_size}, {max(num_points // group_size - 1, 0)})"
    )
    return ranked.selectExpr(
        "txn_id", f"{group_index} * {NUM_ORDERINGS} + ordering as group_no"
    )


def _refine_graph(
    graph: DataFrame, points: DataFrame, max_candidates: int
) -> DataFrame:
    """Run one NN-Descent iteration, comparing each point's neighbours and reverse neighbours with each other.

    A hub's reverse neighbours are salted across several groups, and its own neighbours are replicated to each.
    """
    forward_edges = graph.selectExpr(
        "txn_id as pivot", "neighbour_txn_id as txn_id", "false as admires"
    )
    edges = forward_edges.union(graph.selectExpr("neighbour_txn_id", "txn_id", "true"))
    salt_counts = materialize(
        edges.groupBy("pivot").agg(
            F.expr(f"1 + count_if(admires) div {2 * max_candidates} as circles")
        )
    )
    salt_expr = "explode(if(admires, array(pmod(xxhash64(txn_id, pivot), circles)), sequence(0, circles - 1))) as circle"
    salted_edges = edges.join(salt_counts, "pivot").selectExpr(
        "txn_id", "pivot", salt_expr
    )
    members = salted_edges.selectExpr("txn_id", "xxhash64(pivot, circle) as group_no")
    radii = graph.filter(f"neighbour_no = {max_candidates}").selectExpr(
        "txn_id", "distance as radius"
    )
    # AQE can split the skewed join partition of a hub point only if this side is materialized.
    points_with_radius = materialize(
        points.join(radii, "txn_id", "left").fillna(math.inf, "radius")
    )
    candidates = _find_neighbours_in_groups(
        members.join(points_with_radius, "txn_id"), max_candidates
    ).union(graph.drop("neighbour_no"))
    return select_k_nearest(candidates.distinct(), max_candidates)


def _find_neighbours_in_groups(members: DataFrame, max_candidates: int) -> DataFrame:
    """For each group member, find up to ``max_candidates`` nearest other members within its ``radius``."""

    def search_group(group: pa.Table) -> pa.Table:
        ids, unique_indices = np.unique(group["txn_id"].to_numpy(), return_index=True)
        matrix = list_array_to_matrix(group["point"], len(group["point"][0]))[
            unique_indices
        ]
        query_indices, *neighbour_columns = find_nearest_pairs(
            matrix,
            ids,
            group["radius"].to_numpy()[unique_indices],
            matrix,
            ids,
            max_candidates,
        )
        return pa.table(
            [ids[query_indices], *neighbour_columns],
            ["txn_id", "neighbour_txn_id", "distance"],
        )

    repartitioned = members.repartition(shuffle_width(members.sparkSession), "group_no")
    return repartitioned.groupBy("group_no").applyInArrow(
        search_group, CANDIDATES_SCHEMA
    )
