"""Profiling jobs for a payment table: missing values, distributions, outliers and hourly patterns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsieve.functions.payments import AMOUNT_LOG, IS_LABELLED, TIME_HOUR
from cardsieve.operators import copies
from cardsieve.operators.distributions import (
    BOX_COLUMNS,
    SUBSETS,
    box_statistics,
    by_subset,
    density_histograms,
    describe,
    count_missing_values,
    outliers,
)
from cardsieve.operators.ordering import rank_by
from cardsieve.operators.quantiles import unpivot_columns
from cardsieve.schema import DATA_COLUMNS, INPUT_COLUMNS
from cardsieve.session import run_concurrently
from cardsieve.sources.output import OutputStore
from cardsieve.sources.tables import (
    HISTORY_TABLE,
    normalize_payments,
    create_literal_table,
    read_payments,
    read_table,
)
from cardsieve.sources.workspace import materialize


def _amounts_by_subset(payments: DataFrame) -> DataFrame:
    return by_subset(payments.filter("amount is not null")).selectExpr(
        "subset", "amount as value"
    )


def missing_values_by_column(spark: SparkSession, data: str) -> DataFrame:
    """Rank the data columns that have missing values by descending missing count."""
    return count_missing_values(read_payments(spark, data), DATA_COLUMNS).select(
        "column_name",
        "missing_count",
        F.expr("100D * missing_count / n_rows as missing_pct"),
        rank_by("missing_count", "column_name").alias("rank"),
    )


def describe_columns_by_class(spark: SparkSession, data: str) -> DataFrame:
    """Compute summary statistics with exact quartiles for each input column, overall and per class."""
    keys = ["column_name", "subset"]
    unpivoted = unpivot_columns(
        read_payments(spark, data), INPUT_COLUMNS, "column_name", ["is_fraud"]
    )
    key_pairs = [(name, subset) for name in INPUT_COLUMNS for subset in SUBSETS]
    all_groups = create_literal_table(
        spark, key_pairs, "column_name string, subset string"
    )
    return all_groups.join(
        describe(unpivoted, keys, regroup=by_subset), keys, "left"
    ).fillna(0, "n")


def iqr_outliers_by_column(spark: SparkSession, data: str) -> DataFrame:
    """Count outliers in each input column using the 1.5 IQR rule. They are real payments, so none is removed."""
    payments = read_payments(spark, data)
    box_stats = box_statistics(
        unpivot_columns(payments, INPUT_COLUMNS, "column_name"), ["column_name"]
    )
    return (
        create_literal_table(spark, zip(INPUT_COLUMNS), "column_name string")
        .join(box_stats, "column_name", "left")
        .fillna(0, ["n_below", "n_above"])
        .select(
            "column_name",
            "q1",
            "q3",
            "lower_bound",
            "upper_bound",
            "n_below",
            "n_above",
        )
        .selectExpr(
            "*",
            f"try_divide(100D * (n_below + n_above), {payments.count()}L) as outlier_pct",
        )
    )


def merchant_amount_outliers(spark: SparkSession, data: str) -> DataFrame:
    """Return the payments whose amount is an outlier for their merchant."""
    amounts = (
        read_payments(spark, data)
        .filter("merchant_id is not null and amount is not null")
        .selectExpr("txn_id", "merchant_id", "amount as value", "is_fraud")
    )
    amount_outliers = outliers(amounts, ["merchant_id"])
    return amount_outliers.selectExpr(
        "txn_id",
        "merchant_id",
        "value as amount",
        "is_fraud",
        "lower_bound",
        "upper_bound",
    )


def amount_box_stats(spark: SparkSession, data: str) -> DataFrame:
    """Compute box plot statistics for the amount, overall and per class."""
    return box_statistics(
        _amounts_by_subset(read_payments(spark, data)), ["subset"]
    ).select("subset", *BOX_COLUMNS)


def approx_amount_quantiles(
    spark: SparkSession, data: str, *, rank_error: float = 0.002
) -> DataFrame:
    """Estimate the quartiles and the 99th percentile of the amount per merchant and class, in one scan."""
    quantiles = {"q1": 0.25, "median": 0.5, "q3": 0.75, "p99": 0.99}
    amounts = read_payments(spark, data).filter(f"{IS_LABELLED} and amount is not null")
    summary = amounts.groupBy("merchant_id", "is_fraud").agg(
        F.count("*").alias("n"),
        F.min("amount").alias("min_amount"),
        F.max("amount").alias("max_amount"),
        F.percentile_approx(
            "amount", list(quantiles.values()), round(2 / rank_error)
        ).alias("estimates"),
    )
    quantile_exprs = (f"estimates[{i}] as {name}" for i, name in enumerate(quantiles))
    return summary.selectExpr(
        "merchant_id", "is_fraud", "n", "min_amount", *quantile_exprs, "max_amount"
    )


def class_histograms(spark: SparkSession, data: str, *, bins: int = 50) -> DataFrame:
    """Compute per-class histograms of log amount and time, as densities so the minority class stays visible."""
    labelled = (
        read_payments(spark, data)
        .filter(IS_LABELLED)
        .selectExpr("*", f"{AMOUNT_LOG} as amount_log")
    )
    unpivoted = unpivot_columns(
        labelled, ["amount_log", "time_s"], "variable", ["is_fraud"]
    )
    return density_histograms(unpivoted, ["variable", "is_fraud"], bins)


def hourly_fraud_profile(spark: SparkSession, data: str) -> DataFrame:
    """Compute the fraud rate and the lift relative to legitimate traffic for each hour of the day."""
    counts = (
        read_payments(spark, data)
        .filter(f"{IS_LABELLED} and time_s is not null")
        .groupBy(F.expr(f"int(floor({TIME_HOUR})) as hour_of_day"))
        .agg(
            F.expr("count_if(is_fraud = 0) as n_legit"),
            F.expr("count_if(is_fraud = 1) as n_fraud"),
        )
    )
    hourly_counts = (
        create_literal_table(spark, zip(range(24)), "hour_of_day int")
        .join(counts, "hour_of_day", "left")
        .fillna(0)
    )
    return hourly_counts.selectExpr(
        "*",
        "try_divide(n_legit, sum(n_legit) over ()) as legit_share",
        "try_divide(n_fraud, sum(n_fraud) over ()) as fraud_share",
        "try_divide(n_fraud, n_legit + n_fraud) as fraud_rate",
    ).selectExpr("*", "try_divide(fraud_share, legit_share) as lift")


def data_understanding_report(
    spark: SparkSession, data: str, *, out: str | None = None
) -> DataFrame:
    """Report a table's shape, missing values, duplicates, class balance, and amount distribution and outliers.

    Also writes the column types, the first ten duplicate rows and box plot statistics for the amount.
    """
    output = OutputStore(spark, out)
    raw_payments = read_table(spark, data, HISTORY_TABLE)
    payments = normalize_payments(raw_payments)

    def count_duplicates() -> int:
        duplicate_groups = copies.find_duplicate_groups_with_time(payments)
        output.sheet(
            "first_duplicates",
            copies.first_duplicates(payments, duplicate_groups, 10),
            "position",
        )
        return duplicate_groups.selectExpr("coalesce(sum(copy_count - 1), 0)").first()[
            0
        ]

    def summarize_amounts() -> dict[str, dict]:
        amounts = _amounts_by_subset(payments)
        summary = materialize(describe(amounts, ["subset"]))
        box_stats = materialize(box_statistics(amounts, ["subset"], summary))
        output.sheet(
            "amount_box_stats", box_stats.select("subset", *BOX_COLUMNS), "subset"
        )
        return {
            row.subset: row.asDict()
            for row in summary.join(box_stats, "subset").collect()
        }

    count_exprs = (
        "count(*)",
        "count_if(is_fraud = 0)",
        "count_if(is_fraud = 1)",
        *(f"count({name})" for name in DATA_COLUMNS),
    )
    (
        (row_count, legit_count, fraud_count, *non_null_counts),
        duplicate_count,
        amount_stats,
    ) = run_concurrently(
        spark,
        payments.selectExpr(*count_exprs).first,
        count_duplicates,
        summarize_amounts,
    )

    def to_percent(count: int, total: int) -> float | None:
        return 100 * count / total if total else None

    def get_amount_summary(subset: str) -> dict:
        subset_stats = amount_stats.get(subset, {"n": 0})
        metrics = {
            name: subset_stats.get(name)
            for name in ("mean", "std", "q1", "median", "q3")
        }
        return {
            "count": subset_stats["n"],
            "min": subset_stats.get("min_value"),
            "max": subset_stats.get("max_value"),
            **metrics,
        }

    overall_stats = amount_stats.get("all", {"n_fliers": 0})
    sections = {
        "shape": {"rows": row_count, "columns": len(DATA_COLUMNS)},
        "missing": {
            name: row_count - count
            for name, count in zip(DATA_COLUMNS, non_null_counts)
            if count < row_count
        },
        "duplicates": {
            "count": duplicate_count,
            "percent": to_percent(duplicate_count, row_count),
        },
        "class": {
            "count_0": legit_count,
            "count_1": fraud_count,
            "percent_0": to_percent(legit_count, legit_count + fraud_count),
            "percent_1": to_percent(fraud_count, legit_count + fraud_count),
        },
        "amount": get_amount_summary("all"),
        "amount_0": get_amount_summary("legit"),
        "amount_1": get_amount_summary("fraud"),
        "outliers": {
            "lower": overall_stats.get("lower_bound"),
            "upper": overall_stats.get("upper_bound"),
            "count": overall_stats["n_fliers"],
            "percent": to_percent(overall_stats["n_fliers"], row_count),
        },
    }
    output.record("data_report", sections)
    output.record("column_types", dict(raw_payments.dtypes))
    report_rows = [
        (section, item, value)
        for section, items in sections.items()
        for item, value in items.items()
    ]
    return create_literal_table(
        spark, report_rows, "section string, item string, value double"
    )
