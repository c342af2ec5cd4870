"""Distribution statistics per series: summaries, outlier bounds, box plots and histograms.

A series is all ``value``s with the same non-null ``keys``, in the long format of ``quantiles.unpivot_columns``.
Keys must not be null.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardsieve.operators.joins import skew_aware_join
from cardsieve.operators.quantiles import (
    Regroup,
    aggregate_coarse_cells,
    exact_quantiles,
)
from cardsieve.sources.workspace import materialize

SUBSETS = ("all", "legit", "fraud")
BOX_COLUMNS = ("n", "q1", "median", "q3", "whisker_low", "whisker_high", "n_fliers")

# Compare with a tolerance of 1e-9 so floating-point error in a bound does not create false outliers.
_IS_BELOW = "lower_bound - value > 1e-9"
_IS_ABOVE = "value - upper_bound > 1e-9"
_BOUNDS = (
    "q1 - 1.5D * (q3 - q1) as lower_bound",
    "q3 + 1.5D * (q3 - q1) as upper_bound",
)


def by_subset(rows: DataFrame) -> DataFrame:
    """Emit each row with ``subset`` 'all' and, if it is labelled, again with 'legit' or 'fraud'."""
    subsets = "case is_fraud when 0 then array('all', 'legit') when 1 then array('all', 'fraud') else array('all') end"
    return rows.selectExpr("*", f"explode({subsets}) as subset")


def count_missing_values(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``column_name``, ``missing_count`` and the table's ``n_rows`` for each column that contains nulls."""
    counts = rows.selectExpr(
        "count(*) as n_rows",
        *(f"count(*) - count({name}) as {name}" for name in columns),
    )
    return counts.unpivot(
        "n_rows", list(columns), "column_name", "missing_count"
    ).filter("missing_count > 0")


def describe(
    values: DataFrame, keys: Sequence[str], regroup: Regroup | None = None
) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min, max and exact quartiles of each series.

    The moments are pooled from the cell aggregates already needed for the quartiles, which avoids an extra scan.
    """
    values = values if regroup else values.select(*keys, "value")
    cells = materialize(
        aggregate_coarse_cells(
            values, keys, "avg(value) as cell_mean", "var_pop(value) as cell_variance"
        )
    )
    series_window = Window.partitionBy(*keys)
    mean = F.sum(F.col("size") * F.col("cell_mean")).over(series_window) / F.sum(
        "size"
    ).over(series_window)
    variance = (
        "sum(size * (cell_variance + pow(cell_mean - mean, 2))) / (sum(size) - 1)"
    )
    aggregates = (
        "max(mean) as mean",
        f"case when min(low) < max(high) then sqrt({variance}) when sum(size) > 1 then 0D end as std",
        "min(low) as min_value",
        "max(high) as max_value",
    )
    cells_with_mean = (regroup(cells) if regroup else cells).withColumn("mean", mean)
    moments = cells_with_mean.groupBy(*keys).agg(*map(F.expr, aggregates))
    summary = moments.join(
        exact_quantiles(values, keys, regroup=regroup, cells=cells), list(keys)
    )
    return summary.select(
        *keys, "n", "mean", "std", "min_value", "q1", "median", "q3", "max_value"
    )


def outliers(values: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows more than 1.5 IQR outside their series' quartiles, with the lower and upper bounds."""
    bounds = materialize(
        exact_quantiles(values, keys, {"q1": 0.25, "q3": 0.75}).selectExpr(
            *keys, *_BOUNDS
        )
    )
    return skew_aware_join(values, bounds, keys).filter(f"{_IS_BELOW} or {_IS_ABOVE}")


def box_statistics(
    values: DataFrame, keys: Sequence[str], quartiles: DataFrame | None = None
) -> DataFrame:
    """Compute quartiles, outlier bounds and counts, and whiskers (the most extreme in-bounds values) per series."""
    quartiles = (
        materialize(exact_quantiles(values, keys)) if quartiles is None else quartiles
    )
    bounds = quartiles.selectExpr(*keys, "n", "q1", "median", "q3", *_BOUNDS)
    aggregates = (
        f"count_if({_IS_BELOW}) as n_below",
        f"count_if({_IS_ABOVE}) as n_above",
        f"min(if({_IS_BELOW}, q1, least(value, q1))) as whisker_low",
        f"max(if({_IS_ABOVE}, q3, greatest(value, q3))) as whisker_high",
    )
    tail_stats = (
        skew_aware_join(values, bounds, keys)
        .groupBy(*keys)
        .agg(*map(F.expr, aggregates))
    )
    return bounds.join(tail_stats, list(keys)).selectExpr(
        "*", "n_below + n_above as n_fliers"
    )


def density_histograms(values: DataFrame, keys: Sequence[str], bins: int) -> DataFrame:
    """Compute an equal-width histogram over each series' range, including empty bins, normalized to unit area.

    The last bin includes the maximum. The range of a constant series is widened by 0.5 on each side.
    """
    range_exprs = ("count(*) as total", "min(value) as low", "max(value) as high")
    ranges = materialize(values.groupBy(*keys).agg(*map(F.expr, range_exprs)))
    bin_expr = f"if(low = high, {bins // 2}, int(least({bins - 1}, floor({bins} * (value - low) / (high - low)))))"
    counts = (
        skew_aware_join(values, ranges, keys)
        .groupBy(*keys, F.expr(f"{bin_expr} as bin_no"))
        .count()
    )
    all_bins = ranges.selectExpr(
        *keys,
        "total",
        "if(low = high, low - 0.5D, low) as origin",
        f"if(low = high, 1D, high - low) / {bins} as width",
        f"explode(sequence(0, {bins - 1})) as bin_no",
    )
    return all_bins.join(counts, [*keys, "bin_no"], "left").selectExpr(
        *keys,
        "bin_no",
        "origin + bin_no * width as bin_start",
        "origin + bin_no * width + width as bin_end",
        "coalesce(count, 0) as n",
        "try_divide(coalesce(count, 0), total * width) as density",
    )
