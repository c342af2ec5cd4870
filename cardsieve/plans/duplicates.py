"""Jobs that detect and remove duplicate payments."""

from pyspark.sql import DataFrame, SparkSession

from cardsieve.operators import copies
from cardsieve.sources.output import OutputStore
from cardsieve.sources.tables import HOLDOUT_TABLE, read_payments


def duplicate_rows(spark: SparkSession, data: str) -> DataFrame:
    """List every duplicated payment with the lowest id and the size of its duplicate group."""
    return copies.join_duplicate_groups(
        copies.compute_fingerprints(read_payments(spark, data))
    ).drop("is_fraud")


def first_duplicate_rows(
    spark: SparkSession, data: str, *, limit: int = 10
) -> DataFrame:
    """Return the first ``limit`` duplicated payments, ordered by column values, for manual inspection."""
    payments = read_payments(spark, data)
    return copies.first_duplicates(
        payments, copies.find_duplicate_groups_with_time(payments), limit
    )


def drop_duplicate_rows(
    spark: SparkSession, data: str, *, out: str | None = None
) -> DataFrame:
    """Write the deduplicated payments to ``distinct_txns`` and report how many rows were dropped."""
    output = OutputStore(spark, out)
    deduplicated = output.table(
        "distinct_txns", copies.deduplicate_payments(read_payments(spark, data))
    )
    counts = deduplicated.selectExpr(
        "count(*) as rows_kept", "coalesce(sum(copy_count - 1), 0) as rows_dropped"
    )
    output.record("deduplication", counts.first().asDict())
    return deduplicated


def conflicting_labels(spark: SparkSession, data: str) -> DataFrame:
    """Find payments labelled both legit and fraud, which deduplication leaves in the training data."""
    return copies.find_label_conflicts(read_payments(spark, data))


def train_test_leak_check(spark: SparkSession, data: str) -> DataFrame:
    """Detect data leakage by finding holdout payments that also appear in the training history."""
    return copies.find_leaked_rows(
        read_payments(spark, data), read_payments(spark, data, HOLDOUT_TABLE)
    )
