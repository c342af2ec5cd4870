"""Feature relevance statistics: class separation, label correlation and pairwise correlation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardsieve.functions.numeric import pearson_corr, sample_std
from cardsieve.kernels import moments
from cardsieve.operators.quantiles import unpivot_columns
from cardsieve.sources.tables import create_literal_table


def compute_class_separation(payments: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute class statistics per ``column_name`` with non-null values, in one streaming-compatible aggregation.

    ``separation`` is the distance between the class means in standard deviations of all rows, including unlabelled
    ones. ``label_corr`` is the correlation with the label. Undefined statistics are null.
    """
    aggregates = (
        "count_if(is_fraud = 0) as n_legit",
        "count_if(is_fraud = 1) as n_fraud",
        "avg(if(is_fraud = 0, value, null)) as mean_legit",
        "avg(if(is_fraud = 1, value, null)) as mean_fraud",
        f"{sample_std('value')} as std",
        f"{pearson_corr('labelled_value', 'is_fraud')} as label_corr",
    )
    return (
        unpivot_columns(payments, columns, "column_name", ["is_fraud"])
        .selectExpr("*", "if(is_fraud is null, null, value) as labelled_value")
        .groupBy("column_name")
        .agg(*map(F.expr, aggregates))
        .selectExpr("*", "try_divide(abs(mean_fraud - mean_legit), std) as separation")
    )


def pairwise_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of every ordered pair of columns over the rows where both are non-null.

    Each task reduces its rows to one set of centred moments per pair with a few matrix products,
    whereas SQL would update hundreds of aggregates per row. Spark then merges the partial moments.
    """
    numeric_df = df.selectExpr(*(f"double({name}) as {name}" for name in columns))
    partial_moments = numeric_df.mapInArrow(moments.of_column_pairs, moments.SCHEMA)
    pair_window = Window.partitionBy("a", "b")

    def mean_offset(mean_col: str):
        return F.col(mean_col) - F.sum(F.col("n") * F.col(mean_col)).over(
            pair_window
        ) / F.sum("n").over(pair_window)

    corr_expr = """
        if(min(low_a) < max(high_a) and min(low_b) < max(high_b),
           try_divide(sum(product + n * offset_a * offset_b),
                      sqrt(sum(square_a + n * offset_a * offset_a)) * sqrt(sum(square_b + n * offset_b * offset_b))),
           null)"""
    correlations = (
        partial_moments.withColumns(
            {"offset_a": mean_offset("mean_a"), "offset_b": mean_offset("mean_b")}
        )
        .groupBy("a", "b")
        .agg(F.sum("n").alias("n"), F.expr(f"nanvl({corr_expr}, null) as corr"))
    )
    pairs = [
        (x, y, min(a, b), max(a, b))
        for a, x in enumerate(columns)
        for b, y in enumerate(columns)
    ]
    matrix = create_literal_table(
        df.sparkSession, pairs, "column_a string, column_b string, a bigint, b bigint"
    )
    return matrix.join(correlations, ["a", "b"], "left").selectExpr(
        "column_a",
        "column_b",
        "coalesce(n, 0) as n_rows",
        "if(a = b or abs(corr) > 1, sign(corr), corr) as corr",
    )
