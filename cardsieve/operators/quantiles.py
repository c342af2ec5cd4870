"""Exact quantiles for many groups at once, without sorting or collecting a large group.

Spark's ``percentile`` holds all distinct values of a group in one task. Here a first scan builds a coarse histogram
per group to locate the few grid cells that contain the target ranks, and a second scan sorts only the values in those
cells. If there are still too many values, intermediate scans narrow the ranges. Every scan aggregates map-side.

A group consists of the finite ``value``s that share the same ``keys``.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardsieve.functions.numeric import double_literal, round_to_leading_bits
from cardsieve.operators.joins import skew_aware_join
from cardsieve.sources.workspace import materialize

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# Maximum number of values sorted in one task, and the number of buckets a larger span is split into instead.
SORTABLE_VALUES = 250_000
PIECES = 16_384

# The grid has 64 cells per power of two, so a group's value range need not be known in advance.
_GRID_BITS = 7
_EXTENT = ("count(*) as size", "min(value) as low", "max(value) as high")

# Replicates each row once per group it belongs to and adds the keys that identify those groups.
Regroup = Callable[[DataFrame], DataFrame]


def unpivot_columns(
    rows: DataFrame, columns: Sequence[str], name: str, keep_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` to one row per non-null value: ``keep_columns``, the column's ``name`` and its ``value``."""
    return rows.unpivot(list(keep_columns), list(columns), name, "value").filter(
        "value is not null"
    )


def aggregate_coarse_cells(
    values: DataFrame, keys: Sequence[str], *extra_aggs: str
) -> DataFrame:
    """Compute ``size``, ``low``, ``high`` and ``extra_aggs``, grouped by grid ``cell`` and all non-value columns."""
    group_columns = [name for name in values.columns if name != "value"]
    return values.groupBy(*group_columns, _cell_key(values, keys)).agg(
        *map(F.expr, (*_EXTENT, *extra_aggs))
    )


def exact_quantiles(
    values: DataFrame,
    keys: Sequence[str],
    quantiles: Mapping[str, float] = QUARTILES,
    regroup: Regroup | None = None,
    cells: DataFrame | None = None,
) -> DataFrame:
    """Return each group's count ``n`` and each named quantile p, linearly interpolated at position p * (n - 1).

    For overlapping groups, such as the training sets of several folds, ``regroup`` is applied to the aggregated counts,
    so each value is still read only once per scan. Pass ``cells`` from ``aggregate_coarse_cells`` to skip the first scan.
    """
    values = values if regroup else values.select(*keys, "value")
    cells = aggregate_coarse_cells(values, keys) if cells is None else cells
    if regroup:
        merge_aggs = ("sum(size) as size", "min(low) as low", "max(high) as high")
        cells = regroup(cells).groupBy(*keys, "cell").agg(*map(F.expr, merge_aggs))
    n = F.sum("size").over(Window.partitionBy(*keys)).alias("n")
    cells = cells.select(*keys, "cell", n, F.expr("0L as below"), "size", "low", "high")

    # A span is a group's range from ``low`` to ``high``. It contains ``size`` values, and ``below`` values precede it.
    spans = _select_quantile_spans(cells, keys, quantiles.values())
    converged = False
    while not converged:
        spans = materialize(spans)
        resolved = spans.filter("low = high")
        unresolved = spans.filter("low < high")
        count, max_span_size = unresolved.selectExpr(
            "count(*)", "coalesce(max(size), 0)"
        ).first()
        if count:
            buckets = _pieces(
                _filter_to_spans(values, keys, unresolved, count, regroup), keys
            )
            spans = resolved.unionByName(
                _select_quantile_spans(buckets, keys, quantiles.values())
            )
        converged = max_span_size <= SORTABLE_VALUES
    return spans.groupBy(*keys, "n").agg(
        *(
            F.expr(f"{_interpolate_quantile(p)} as {name}")
            for name, p in quantiles.items()
        )
    )


def _cell_key(values: DataFrame, keys: Sequence[str]) -> Column:
    """Hash the group keys and grid cell into one numeric key for fast grouping and joins. Unique within a group."""
    available_keys = [key for key in keys if key in values.columns]
    return F.xxhash64(
        *available_keys, F.expr(round_to_leading_bits("value", _GRID_BITS))
    ).alias("cell")


def _quantile_position(share: float) -> str:
    return f"({double_literal(share)} * (n - 1))"


def _select_quantile_spans(
    buckets: DataFrame, keys: Sequence[str], quantiles: Iterable[float]
) -> DataFrame:
    """Convert buckets into spans and keep those needed to interpolate a quantile."""
    window = (
        Window.partitionBy(*keys, "below")
        .orderBy("low")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    spans = buckets.withColumn(
        "below", F.col("below") + F.sum("size").over(window) - F.col("size")
    )
    return spans.filter(
        " or ".join(
            f"({pos} > below - 1 and {pos} < below + size)"
            for pos in map(_quantile_position, quantiles)
        )
    )


def _filter_to_spans(
    values: DataFrame,
    keys: Sequence[str],
    spans: DataFrame,
    count: int,
    regroup: Regroup | None,
) -> DataFrame:
    """Return the values that fall within a span, joined with that span's columns."""
    spans = spans.withColumnsRenamed({key: f"span_{key}" for key in keys})
    joined = skew_aware_join(
        values.select("*", _cell_key(values, keys)), spans, ["cell"], table_rows=count
    )
    same_group = " and ".join(["true", *(f"{key} <=> span_{key}" for key in keys)])
    # The ``if`` stops Spark from adding the group keys to the join key, so they are only checked on the few matches.
    return (regroup(joined) if regroup else joined).filter(
        f"if({same_group}, value between low and high, false)"
    )


def _pieces(span_values: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Bucket each span by distinct value if it is small enough to sort, else into ``PIECES`` equal-width buckets."""
    bucket_expr = f"if(size <= {SORTABLE_VALUES}, value, floor((value - low) / (high - low) * {PIECES})) as piece"
    return (
        span_values.groupBy(*keys, "cell", "n", "below", F.expr(bucket_expr))
        .agg(*map(F.expr, _EXTENT))
        .drop("piece")
    )


def _interpolate_quantile(share: float) -> str:
    """Build the SQL aggregate that interpolates a quantile from single-valued spans. Halving avoids overflow."""
    position = _quantile_position(share)
    lower, upper = (
        f"max(if({rank} >= below and {rank} < below + size, low, null))"
        for rank in (f"floor{position}", f"ceil{position}")
    )
    return f"{lower} + ({upper} / 2 - {lower} / 2) * ({position} - floor{position}) * 2"
