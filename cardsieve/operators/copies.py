"""Find duplicates: payments equal in all 31 data columns, regardless of id. Null equals null and -0.0 equals 0.0.

When full rows are needed, payments are grouped by their values. When ids and counts are enough, only
a ``fingerprint`` of the values is shuffled. Every aggregation combines map-side, so even a heavily
duplicated payment is shuffled only once per task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardsieve.functions.payments import FINGERPRINT_COLUMNS, IS_LABELLED, fingerprint
from cardsieve.operators.joins import skew_aware_join
from cardsieve.schema import DATA_COLUMNS, INPUT_COLUMNS
from cardsieve.sources.workspace import materialize


def deduplicate_payments(
    payments: DataFrame, group_by: Sequence[str] = ()
) -> DataFrame:
    """Keep the row with the lowest ``txn_id`` in each duplicate group, adding the group size as ``copy_count``."""
    other_columns = [
        name
        for name in payments.columns
        if name not in ("txn_id", *DATA_COLUMNS, *group_by)
    ]
    groups = payments.groupBy(
        F.expr(f"struct({', '.join(DATA_COLUMNS)}) as content"), *group_by
    ).agg(
        F.min("txn_id").alias("txn_id"),
        *(F.min_by(name, "txn_id").alias(name) for name in other_columns),
        F.count("*").alias("copy_count"),
    )
    return groups.select("txn_id", *group_by, *other_columns, "content.*", "copy_count")


def compute_fingerprints(payments: DataFrame, *extra_columns: str) -> DataFrame:
    """Return each payment's ``txn_id``, ``is_fraud``, ``extra_columns`` and fingerprint."""
    return payments.selectExpr("txn_id", "is_fraud", *extra_columns, *fingerprint())


def get_deduplicated_ids(payments: DataFrame) -> DataFrame:
    """Return ``txn_id`` and ``is_fraud`` for the rows that ``deduplicate_payments`` keeps."""
    groups = (
        compute_fingerprints(payments)
        .groupBy(*FINGERPRINT_COLUMNS, "is_fraud")
        .agg(F.min("txn_id").alias("txn_id"))
    )
    return groups.select("txn_id", "is_fraud")


def find_duplicate_groups(fingerprints: DataFrame, *extra_aggregates: str) -> DataFrame:
    """Return ``first_txn_id``, ``copy_count`` and any ``extra_aggregates`` for each duplicated fingerprint."""
    aggregates = (
        "min(txn_id) as first_txn_id",
        "count(*) as copy_count",
        *extra_aggregates,
    )
    return materialize(
        fingerprints.groupBy(*FINGERPRINT_COLUMNS)
        .agg(*map(F.expr, aggregates))
        .filter("copy_count > 1")
    )


def join_duplicate_groups(
    fingerprints: DataFrame, *extra_aggregates: str, how: str = "inner"
) -> DataFrame:
    """Join each row of ``fingerprints`` to its duplicate group's aggregates. A left join also keeps unique rows."""
    fingerprints = materialize(fingerprints)
    return skew_aware_join(
        fingerprints,
        find_duplicate_groups(fingerprints, *extra_aggregates),
        FINGERPRINT_COLUMNS,
        how,
    ).drop(*FINGERPRINT_COLUMNS)


def find_duplicate_groups_with_time(payments: DataFrame) -> DataFrame:
    """Return the output of ``find_duplicate_groups`` with each group's ``time_s``."""
    return find_duplicate_groups(
        compute_fingerprints(payments, "time_s"), "min(time_s) as time_s"
    )


def first_duplicates(payments: DataFrame, groups: DataFrame, limit: int) -> DataFrame:
    """Return the first ``limit`` duplicate rows, sorted by value with nulls last and numbered by ``position``.

    ``groups`` is the output of ``find_duplicate_groups_with_time``.
    """
    # Time is the leading sort key, so only payments at the times of the earliest groups can qualify.
    times = [
        row.time_s for row in groups.orderBy(F.asc_nulls_last("time_s")).take(limit)
    ]
    time_filter = F.col("time_s").isin(times) | (
        F.col("time_s").isNull() & F.lit(None in times)
    )
    candidates = materialize(
        payments.filter(time_filter).selectExpr("*", *fingerprint())
    )
    sort_keys = [*map(F.asc_nulls_last, DATA_COLUMNS), "txn_id"]
    duplicates = (
        skew_aware_join(
            candidates,
            groups.filter(time_filter).select(*FINGERPRINT_COLUMNS),
            FINGERPRINT_COLUMNS,
            "semi",
        )
        .orderBy(*sort_keys)
        .limit(limit)
    )
    return duplicates.select(
        F.row_number().over(Window.orderBy(*sort_keys)).alias("position"),
        "txn_id",
        *DATA_COLUMNS,
    )


def find_label_conflicts(payments: DataFrame) -> DataFrame:
    """Return one row per group of identical inputs labelled as both legit and fraud."""
    fingerprints = payments.filter(IS_LABELLED).selectExpr(
        "txn_id", "is_fraud", *fingerprint(INPUT_COLUMNS)
    )
    groups = fingerprints.groupBy(*FINGERPRINT_COLUMNS).agg(
        F.expr("min(txn_id) as first_txn_id"),
        F.expr("min(if(is_fraud = 1, txn_id, null)) as first_fraud_txn_id"),
        F.expr("count_if(is_fraud = 0) as n_legit"),
        F.expr("count_if(is_fraud = 1) as n_fraud"),
    )
    return groups.filter("n_legit > 0 and n_fraud > 0").drop(*FINGERPRINT_COLUMNS)


def find_leaked_rows(train: DataFrame, test: DataFrame) -> DataFrame:
    """Return the id and label of test rows duplicated in train, with ``train_copies`` and ``first_train_txn_id``."""
    train_groups = compute_fingerprints(train).groupBy(*FINGERPRINT_COLUMNS)
    train_groups = train_groups.agg(
        F.count("*").alias("train_copies"), F.min("txn_id").alias("first_train_txn_id")
    )
    test_fingerprints = materialize(compute_fingerprints(test))
    leaked_groups = materialize(
        train_groups.join(
            test_fingerprints.select(*FINGERPRINT_COLUMNS).distinct(),
            list(FINGERPRINT_COLUMNS),
        )
    )
    return skew_aware_join(test_fingerprints, leaked_groups, FINGERPRINT_COLUMNS).drop(
        *FINGERPRINT_COLUMNS
    )
