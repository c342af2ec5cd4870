"""Streaming jobs that ingest, deduplicate, score and monitor payments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsieve.functions.numeric import double_literal
from cardsieve.functions.payments import DAY_NO, FINGERPRINT_COLUMNS, fingerprint
from cardsieve.operators.decisions import (
    ANSWER,
    answer_requests,
    without_accepted_payloads,
)
from cardsieve.operators.features import select_features
from cardsieve.operators.metrics import confusion
from cardsieve.operators.relevance import compute_class_separation
from cardsieve.operators.scoring import probability
from cardsieve.schema import PCA_COLUMNS, DATA_COLUMNS, SERVICE_MODEL
from cardsieve.sources import csv_exports
from cardsieve.sources.model_folder import ModelFolder
from cardsieve.sources.output import OutputStore
from cardsieve.sources.requests import REQUEST_SCHEMA, REQUESTS, rejections
from cardsieve.sources.tables import (
    HISTORY_TABLE,
    HOLDOUT_TABLE,
    PAYMENT_SCHEMA,
    normalize_payments,
    filter_trainable_payments,
)
from cardsieve.streaming.deduplication import deduplicate_stream
from cardsieve.streaming.runner import (
    append_stream,
    append_stream_views,
    read_table_stream,
    write_stream_snapshots,
)


def _read_history_stream(spark: SparkSession, data: str) -> DataFrame:
    return normalize_payments(
        read_table_stream(spark, data, HISTORY_TABLE, PAYMENT_SCHEMA)
    )


def _count_lines_by_file(parsed: DataFrame) -> DataFrame:
    has_nulls = " or ".join(f"{name} is null" for name in DATA_COLUMNS)
    agg_exprs = (
        "count(*) as n_lines",
        *(
            f"count_if(status = '{status}') as n_{status}"
            for status in ("header", "blank", "good", "bad")
        ),
        f"count_if(status = 'good' and ({has_nulls})) as n_with_missing",
        "count_if(is_fraud = 1) as n_fraud",
    )
    return parsed.groupBy("file_name").agg(*map(F.expr, agg_exprs))


def stream_csv_ingest(
    spark: SparkSession, data: str, *, out: str | None = None, every: str | None = None
) -> DataFrame:
    """Append incoming CSV lines to ``card_txns`` or ``quarantine`` and return line counts per file."""
    parsed = csv_exports.parse_lines(
        read_table_stream(spark, data, csv_exports.LINES, csv_exports.LINE_SCHEMA)
    )
    views = {
        "file_tallies": _count_lines_by_file,
        HISTORY_TABLE: csv_exports.good_payments,
        "quarantine": csv_exports.bad_lines,
    }
    line_counts = append_stream_views(parsed, OutputStore(spark, out), views, every)
    return line_counts.groupBy("file_name").agg(
        *(F.sum(name).alias(name) for name in line_counts.columns[1:])
    )


def stream_drop_duplicates(
    spark: SparkSession, data: str, *, out: str | None = None, every: str | None = None
) -> DataFrame:
    """Deduplicate payments by fingerprint and append them to ``distinct_txns``. State persists across restarts."""
    payments = _read_history_stream(spark, data).selectExpr(
        "txn_id", *DATA_COLUMNS, *fingerprint()
    )
    new_payments = deduplicate_stream(payments, FINGERPRINT_COLUMNS).drop(
        *FINGERPRINT_COLUMNS
    )
    return append_stream(new_payments, OutputStore(spark, out), "distinct_txns", every)


def score_requests_stream(
    spark: SparkSession,
    data: str,
    *,
    models: str | None = None,
    out: str | None = None,
    model: str = SERVICE_MODEL,
    threshold: float | None = None,
    every: str | None = None,
) -> DataFrame:
    """Append exactly one response per delivery to ``answers``. Invalid requests also go to ``rejected_requests``."""
    saved_model = ModelFolder(spark, models or data).model(model)
    responses = answer_requests(
        read_table_stream(spark, data, REQUESTS, REQUEST_SCHEMA), saved_model, threshold
    )
    views = {
        "answers": lambda batch: batch.select(
            "request_id", "merchant_id", "received_at", *ANSWER
        ),
        "rejected_requests": rejections,
    }
    return append_stream_views(
        without_accepted_payloads(responses), OutputStore(spark, out), views, every
    )


def stream_hourly_alerts(
    spark: SparkSession,
    data: str,
    *,
    models: str | None = None,
    out: str | None = None,
    model: str = SERVICE_MODEL,
    threshold: float | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update ``hourly_alerts`` with request, rejection and alert counts by hour sent. Exact duplicates count once."""
    saved_model = ModelFolder(spark, models or data).model(model)
    responses = answer_requests(
        read_table_stream(spark, data, REQUESTS, REQUEST_SCHEMA), saved_model, threshold
    )
    # Payloads can be arbitrarily large, so keep only their SHA-256 digests in the state store.
    dedup_keys = ["request_id", "merchant_id", "sent_at", "received_at", "digest"]
    with_digest = responses.withColumn("digest", F.expr("unhex(sha2(payload, 256))"))
    # date_trunc would convert through the session time zone and shift hours that fall in a daylight saving gap.
    hour_expr = "make_timestamp_ntz(year(moment), month(moment), day(moment), hour(moment), 0, 0)"
    agg_exprs = (
        "count(*) as n_requests",
        "count_if(prediction is null) as n_rejected",
        "count_if(prediction = 1) as n_alerts",
        "sum(if(prediction = 1, amount, 0)) as alert_amount",
    )
    hourly_alerts = (
        deduplicate_stream(
            with_digest.select(*dedup_keys, "prediction", "amount"), dedup_keys
        )
        .selectExpr("*", "coalesce(sent_at, received_at) as moment")
        .groupBy(F.expr(f"{hour_expr} as hour_start"))
        .agg(*map(F.expr, agg_exprs))
    )
    return write_stream_snapshots(
        hourly_alerts, OutputStore(spark, out), "hourly_alerts", every
    )


def stream_live_metrics(
    spark: SparkSession,
    data: str,
    *,
    models: str | None = None,
    out: str | None = None,
    model: str = SERVICE_MODEL,
    threshold: float | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update ``live_metrics`` with the model's daily precision and recall as labelled holdout payments arrive."""
    saved_model = ModelFolder(spark, models or data).model(model)
    payments = filter_trainable_payments(
        read_table_stream(spark, data, HOLDOUT_TABLE, PAYMENT_SCHEMA)
    )
    scores = select_features(payments, f"{DAY_NO} as day_no").withColumn(
        "score", probability(saved_model)
    )
    daily_metrics = confusion(
        scores,
        ["day_no"],
        f"score >= {double_literal(saved_model.flags_from(threshold))}",
    ).drop("accuracy")
    return write_stream_snapshots(
        daily_metrics, OutputStore(spark, out), "live_metrics", every
    )


def stream_feature_separation(
    spark: SparkSession, data: str, *, out: str | None = None, every: str | None = None
) -> DataFrame:
    """Update ``feature_separation`` with the class means and class separation of each PCA component."""
    class_stats = compute_class_separation(
        _read_history_stream(spark, data), PCA_COLUMNS
    )
    separation = class_stats.withColumnRenamed("column_name", "feature").drop(
        "label_corr"
    )
    return write_stream_snapshots(
        separation, OutputStore(spark, out), "feature_separation", every
    )
