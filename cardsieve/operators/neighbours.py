"""Exact k-nearest-neighbour search without a cross join. A point is never its own neighbour.

Points are partitioned into Voronoi cells around a bounded number of centroids. Each point first searches its own
cell to get a radius, then only the other cells within that radius (Lu et al., 2012). Large cells are split
into blocks, and each block returns at most k candidates per query rather than all pairs.

How many cells can be pruned depends on the data: points spread uniformly over thirty dimensions must search
nearly all of them, making the cost quadratic in the number of points. ``neighbour_descent`` avoids this.

The input has a unique ``txn_id`` and a ``point`` (array of double), and is read several times.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardsieve.functions.draws import seeded_uniform
from cardsieve.functions.numeric import array_of
from cardsieve.kernels.arrays import list_array_to_matrix
from cardsieve.kernels.distances import (
    fit_centroids,
    find_cells_within_radius,
    find_nearest_pairs,
    find_nearest_centroid,
)
from cardsieve.schema import SEED
from cardsieve.session import shuffle_width
from cardsieve.sources.workspace import materialize

DEFAULT_NEIGHBOURS = 5

POINTS_PER_CELL = 16_384
MIN_CELLS = 4
MAX_CELLS = 512
# Number of points sampled per cell to fit the centroids.
SAMPLE_PER_CELL = 64
# Approximate number of queries and points compared in each cogroup.
QUERIES_PER_SHARD = 32_768
POINTS_PER_BLOCK = 32_768
# Fraction of queries sampled to estimate how many query shards each cell needs.
PROBE_SHARE = 0.002

CANDIDATES_SCHEMA = "txn_id bigint, neighbour_txn_id bigint, distance double"


def nearest_neighbours(points: DataFrame, k: int = DEFAULT_NEIGHBOURS) -> DataFrame:
    """Find each point's k nearest neighbours, breaking ties by lower id.

    Returns ``txn_id``, ``neighbour_no``, ``neighbour_txn_id`` and the Euclidean ``distance``.
    """
    count = points.count()
    if count < 2:
        return empty_neighbours(points)
    index = _CellIndex(points, count, k)
    local_neighbours = materialize(select_k_nearest(index.search_own(), k))
    radii = local_neighbours.filter(f"neighbour_no = {k}").selectExpr(
        "txn_id", "distance as radius"
    )
    queries = index.members.join(radii, "txn_id", "left").fillna(math.inf, "radius")
    return select_k_nearest(
        local_neighbours.drop("neighbour_no").union(index.search_others(queries)), k
    )


def select_k_nearest(candidates: DataFrame, k: int) -> DataFrame:
    distance_window = Window.partitionBy("txn_id").orderBy(
        "distance", "neighbour_txn_id"
    )
    rank = F.row_number().over(distance_window).alias("neighbour_no")
    return candidates.select("txn_id", rank, "neighbour_txn_id", "distance").filter(
        f"neighbour_no <= {k}"
    )


def empty_neighbours(points: DataFrame) -> DataFrame:
    return points.limit(0).selectExpr(
        "txn_id", "0 as neighbour_no", "txn_id as neighbour_txn_id", "0D as distance"
    )


class _CellIndex:
    """Spatial index that assigns each point to the ``cell`` of its nearest centroid."""

    def __init__(self, points: DataFrame, count: int, k: int):
        self.k = k
        num_cells = min(max(math.ceil(count / POINTS_PER_CELL), MIN_CELLS), MAX_CELLS)
        with_sample_key = points.withColumn(
            "draw", seeded_uniform("centres", SEED) * count
        )
        sample = (
            with_sample_key.filter(f"draw < {num_cells * SAMPLE_PER_CELL}")
            .toArrow()
            .sort_by("draw")["point"]
        )
        self.centres = centroids = fit_centroids(
            list_array_to_matrix(sample, len(sample[0])), num_cells
        )

        @F.arrow_udf("bigint")
        def assign_cell(point: pa.Array) -> pa.Array:
            return pa.array(
                find_nearest_centroid(
                    list_array_to_matrix(point, centroids.shape[1]), centroids
                )
            )

        self.members = materialize(
            points.select("txn_id", "point", assign_cell("point").alias("cell"))
        )
        self.sizes = self._rows_per_cell(self.members)

    def search_own(self) -> DataFrame:
        return self._search(
            self.members.selectExpr("*", "double('inf') as radius"), self.sizes
        )

    def search_others(self, queries: DataFrame) -> DataFrame:
        """Find candidates in the other cells within each query's radius."""
        centroids = self.centres

        @F.arrow_udf("array<bigint>")
        def find_cells_to_search(
            point: pa.Array, cell: pa.Array, radius: pa.Array
        ) -> pa.Array:
            matrix = list_array_to_matrix(point, centroids.shape[1])
            query_indices, cells = find_cells_within_radius(
                matrix, cell.to_numpy(), radius.to_numpy(), centroids
            )
            return pa.ListArray.from_arrays(
                np.searchsorted(query_indices, np.arange(len(point) + 1)), cells
            )

        cell_queries = queries.withColumn(
            "cell", F.explode(find_cells_to_search("point", "cell", "radius"))
        )
        if self.sizes.sum() <= QUERIES_PER_SHARD:
            return self._search(cell_queries, np.full(len(centroids), self.sizes.sum()))
        sample = cell_queries.filter(seeded_uniform("lanes", SEED) < PROBE_SHARE)
        return self._search(cell_queries, self._rows_per_cell(sample) / PROBE_SHARE)

    def _rows_per_cell(self, df: DataFrame) -> np.ndarray:
        counts = dict(df.groupBy("cell").count().collect())
        return np.array([counts.get(cell, 0) for cell in range(len(self.centres))])

    def _search(self, queries: DataFrame, queries_per_cell: np.ndarray) -> DataFrame:
        """Cogroup each query shard (``lane``) of a cell with each block of its points, to bound the group size."""
        k, num_dims = self.k, self.centres.shape[1]
        shards_per_cell = np.ceil(
            np.maximum(queries_per_cell, 1) / QUERIES_PER_SHARD
        ).astype(int)
        blocks_per_cell = np.ceil(np.maximum(self.sizes, 1) / POINTS_PER_BLOCK).astype(
            int
        )

        def find_candidates(query_shard: pa.Table, members: pa.Table) -> pa.Table:
            query_ids = query_shard["txn_id"].to_numpy()
            query_indices = np.empty(0, np.int64)
            neighbour_ids = query_indices
            distances = np.empty(0)
            if query_shard.num_rows and members.num_rows:
                query_matrix = list_array_to_matrix(query_shard["point"], num_dims)
                member_matrix = list_array_to_matrix(members["point"], num_dims)
                radii = query_shard["radius"].to_numpy()
                member_ids = members["txn_id"].to_numpy()
                query_indices, neighbour_ids, distances = find_nearest_pairs(
                    query_matrix, query_ids, radii, member_matrix, member_ids, k
                )
            return pa.table(
                {
                    "txn_id": query_ids[query_indices],
                    "neighbour_txn_id": neighbour_ids,
                    "distance": distances,
                }
            )

        # Set the partition count from the number of comparisons; AQE would coalesce partitions by byte size.
        estimated_tasks = math.ceil(
            (queries_per_cell * self.sizes).sum()
            / (QUERIES_PER_SHARD * POINTS_PER_BLOCK)
        )
        num_partitions = min(
            max(estimated_tasks, shuffle_width(queries.sparkSession)), 200_000
        )

        def group_by_salted_cell(df: DataFrame, shard: Column, block: Column):
            salted = df.toDF(*df.columns).select(
                "*", shard.alias("lane"), block.alias("block")
            )
            return salted.repartition(num_partitions, "cell", "lane", "block").groupBy(
                "cell", "lane", "block"
            )

        query_groups = group_by_salted_cell(
            queries, _assign_salt(shards_per_cell), _explode_salts(blocks_per_cell)
        )
        member_groups = group_by_salted_cell(
            self.members, _explode_salts(shards_per_cell), _assign_salt(blocks_per_cell)
        )
        return query_groups.cogroup(member_groups).applyInArrow(
            find_candidates, CANDIDATES_SCHEMA
        )


def _assign_salt(salts_per_cell: np.ndarray) -> Column:
    return F.expr(f"int(pmod(xxhash64(txn_id), {array_of(salts_per_cell)}[int(cell)]))")


def _explode_salts(salts_per_cell: np.ndarray) -> Column:
    return F.explode(F.expr(f"sequence(0, {array_of(salts_per_cell)}[int(cell)] - 1)"))
