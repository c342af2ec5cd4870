"""Check that streaming jobs match batch results despite out-of-order input and restarts."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from cardsieve.plans.duplicates_sql import DROP_DUPLICATE_ROWS
from cardsieve.schema import DATA_COLUMNS
from cardsieve.sources.output import OutputStore
from cardsieve.sources.tables import read_table
from cardsieve.streaming import jobs, jobs_sql, runner
from tests.support import assert_same_rows, frame, read_parquet_output, run_sql


def deliver_files_incrementally(
    source_dir: str, table: str, landing_dir: Path, parts: int = 3
):
    """Randomly split a table into ``parts`` files in ``landing_dir``, yielding the directory after each write."""
    rows = pq.read_table(f"{source_dir}/{table}.parquet")
    permutation = random.Random(7).sample(range(len(rows)), len(rows))
    (landing_dir / f"{table}.parquet").mkdir(parents=True)
    for part in range(parts):
        pq.write_table(
            rows.take(permutation[part::parts]),
            landing_dir / f"{table}.parquet" / f"part-{part}.parquet",
        )
        yield str(landing_dir)


@pytest.mark.parametrize(
    ("name", "table", "needs_model"),
    [
        ("stream_csv_ingest", "csv_lines", False),
        ("score_requests_stream", "score_requests", True),
        ("stream_hourly_alerts", "score_requests", True),
        ("stream_live_metrics", "holdout_txns", True),
        ("stream_feature_separation", "card_txns", False),
    ],
)
def test_rows_are_processed_exactly_once_across_restarts(
    spark, awkward, tmp_path, out, name, table, needs_model
):
    options = {"out": out, "models": awkward} if needs_model else {"out": out}
    for landing_dir in deliver_files_incrementally(awkward, table, tmp_path / "inbox"):
        getattr(jobs, name)(spark, landing_dir, **options)
    rerun_df = getattr(jobs, name)(spark, str(tmp_path / "inbox"), **options)
    assert_same_rows(
        rerun_df.toArrow(), run_sql(awkward, getattr(jobs_sql, name.upper()))
    )


def test_drops_late_arriving_duplicates(spark, awkward, tmp_path, out):
    for landing_dir in deliver_files_incrementally(
        awkward, "card_txns", tmp_path / "inbox"
    ):
        deduplicated_df = jobs.stream_drop_duplicates(spark, landing_dir, out=out)
    assert_same_rows(
        deduplicated_df.drop("txn_id").toArrow(),
        run_sql(awkward, DROP_DUPLICATE_ROWS).select(DATA_COLUMNS),
    )


def test_batch_retry_after_write_is_idempotent(
    spark, awkward, tmp_path, out, monkeypatch
):
    write_partition = OutputStore.partition

    def write_then_fail(store, name, df, by, batch_no):
        write_partition(store, name, df, by, batch_no)
        if batch_no == 1:
            raise InterruptedError("stopped")

    *_, landing_dir = deliver_files_incrementally(
        awkward, "csv_lines", tmp_path / "inbox"
    )
    monkeypatch.setattr(runner, "BATCH_BYTES_PER_SLOT", 1)
    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
        patch.setattr(OutputStore, "partition", write_then_fail)
        jobs.stream_csv_ingest(spark, landing_dir, out=out)
    ingest_counts = jobs.stream_csv_ingest(spark, landing_dir, out=out).toArrow()
    assert_same_rows(ingest_counts, run_sql(awkward, jobs_sql.STREAM_CSV_INGEST))
    for table, count_col in (("card_txns", "n_good"), ("quarantine", "n_bad")):
        assert len(read_parquet_output(out, table)) == sum(
            ingest_counts[count_col].to_pylist()
        )


def test_downstream_streams_consume_ingest_stream_output(spark, awkward, tmp_path, out):
    ingested_dir = str(tmp_path / "ingested")
    for landing_dir in deliver_files_incrementally(
        awkward, "csv_lines", tmp_path / "inbox", parts=2
    ):
        jobs.stream_csv_ingest(spark, landing_dir, out=ingested_dir)
        deduplicated_df = jobs.stream_drop_duplicates(spark, ingested_dir, out=out)
        separation = frame(
            jobs.stream_feature_separation(spark, ingested_dir, out=out), "feature"
        )
    payments = read_parquet_output(ingested_dir, "card_txns")
    assert (
        deduplicated_df.count() == len(payments.drop_duplicates(list(DATA_COLUMNS))) > 0
    )
    assert separation.mean_fraud["v1"] == pytest.approx(
        payments.v1[payments.is_fraud == 1].mean()
    )


@pytest.mark.parametrize("by", [["day"], ["day", "merchant_id"]])
def test_scoring_stream_reads_requests_partitioned_by_date_and_data_columns(
    spark, awkward, tmp_path, by
):
    requests_df = read_table(spark, awkward, "score_requests").selectExpr(
        "*", "date(received_at) as day"
    )
    requests_df.write.partitionBy(*by).parquet(f"{tmp_path}/score_requests.parquet")
    responses_df = jobs.score_requests_stream(spark, str(tmp_path), models=awkward)
    assert_same_rows(
        responses_df.toArrow(), run_sql(awkward, jobs_sql.SCORE_REQUESTS_STREAM)
    )
