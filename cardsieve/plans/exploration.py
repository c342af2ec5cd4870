"""Exploratory analysis jobs that identify which features distinguish fraud from legit payments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsieve.functions.payments import IS_LABELLED
from cardsieve.operators.distributions import BOX_COLUMNS, box_statistics
from cardsieve.operators.ordering import rank_by
from cardsieve.operators.quantiles import unpivot_columns
from cardsieve.operators.relevance import (
    compute_class_separation,
    pairwise_correlations,
)
from cardsieve.plans.profiling import class_histograms
from cardsieve.schema import PCA_COLUMNS, DATA_COLUMNS, INPUT_COLUMNS
from cardsieve.session import run_concurrently
from cardsieve.sources.output import OutputStore
from cardsieve.sources.tables import create_literal_table, read_payments
from cardsieve.sources.workspace import materialize

BOXED_COMPONENTS = 6


def _select_top_features(class_stats: DataFrame, metric: str, limit: int) -> DataFrame:
    ranked = class_stats.filter(f"{metric} is not null").withColumn(
        "rank", rank_by(metric, "column_name")
    )
    return ranked.filter(F.col("rank") <= limit)


def _box_stats_by_class(payments: DataFrame, columns: list[str]) -> DataFrame:
    values = unpivot_columns(
        payments.filter(IS_LABELLED), columns, "feature", ["is_fraud"]
    )
    return box_statistics(values, ["feature", "is_fraud"]).select(
        "feature", "is_fraud", *BOX_COLUMNS
    )


def top_separating_features(
    spark: SparkSession, data: str, *, limit: int = 10
) -> DataFrame:
    """Rank the PCA components by the distance between the two class means, in standard deviations."""
    top_features = _select_top_features(
        compute_class_separation(read_payments(spark, data), PCA_COLUMNS),
        "separation",
        limit,
    )
    return top_features.selectExpr("column_name as feature", "separation", "rank")


def top_label_correlations(
    spark: SparkSession, data: str, *, limit: int = 10
) -> DataFrame:
    """Rank the input columns by absolute correlation with the label."""
    top_features = _select_top_features(
        compute_class_separation(read_payments(spark, data), INPUT_COLUMNS),
        "abs(label_corr)",
        limit,
    )
    return top_features.selectExpr("column_name", "label_corr as corr", "rank")


def top_feature_box_stats(
    spark: SparkSession, data: str, *, limit: int = BOXED_COMPONENTS
) -> DataFrame:
    """Compute box plot statistics per class for the best-separating PCA components, rereading only those columns."""
    top_features = (
        top_separating_features(spark, data, limit=limit)
        .select("feature", "rank")
        .collect()
    )
    # With no top features, any column works as a placeholder because the join returns no rows.
    box_stats = _box_stats_by_class(
        read_payments(spark, data), [row.feature for row in top_features] or ["amount"]
    )
    ranks = create_literal_table(spark, top_features, "feature string, rank int")
    return box_stats.join(ranks, "feature").select(
        "feature", "is_fraud", "rank", *BOX_COLUMNS
    )


def correlation_matrix(spark: SparkSession, data: str) -> DataFrame:
    """Correlate every pair of data columns, including the label, over the rows where both are non-null."""
    return pairwise_correlations(read_payments(spark, data), DATA_COLUMNS)


def exploratory_report(
    spark: SparkSession, data: str, *, out: str | None = None
) -> DataFrame:
    """Rank the input columns by class separation and label correlation, and flag those in the top ten of both.

    Also writes the data for the standard charts: histograms, box plot statistics and the correlation matrix.
    """
    output = OutputStore(spark, out)
    payments = read_payments(spark, data)

    def rank_inputs() -> DataFrame:
        class_stats = create_literal_table(
            spark, zip(INPUT_COLUMNS), "column_name string"
        ).join(compute_class_separation(payments, INPUT_COLUMNS), "column_name", "left")
        class_stats = class_stats.withColumn(
            "separation", F.expr(f"if(column_name in {PCA_COLUMNS}, separation, null)")
        )
        ranks = {
            name: F.when(F.expr(metric).isNotNull(), rank_by(metric, "column_name"))
            for name, metric in (
                ("separation_rank", "separation"),
                ("corr_rank", "abs(label_corr)"),
            )
        }
        ranking = class_stats.withColumns(ranks).selectExpr(
            *("column_name", "mean_legit", "mean_fraud", "std"),
            *("separation", "separation_rank", "label_corr", "corr_rank"),
            "coalesce(separation_rank <= 10 and corr_rank <= 10, false) as in_both_top_ten",
        )
        ranking = materialize(ranking)
        output.sheet(
            "input_ranking", ranking, F.asc_nulls_last("corr_rank"), "column_name"
        )
        top_features = [
            row.column_name
            for row in ranking.filter(
                f"separation_rank <= {BOXED_COMPONENTS}"
            ).collect()
        ]
        output.sheet(
            "box_stats",
            _box_stats_by_class(payments, ["amount", *top_features]),
            "feature",
            "is_fraud",
        )
        return ranking

    ranking, _, _ = run_concurrently(
        spark,
        rank_inputs,
        lambda: output.sheet(
            "class_histograms",
            class_histograms(spark, data),
            "variable",
            "is_fraud",
            "bin_no",
        ),
        lambda: output.sheet(
            "correlation_matrix",
            correlation_matrix(spark, data),
            "column_a",
            "column_b",
        ),
    )
    return ranking
