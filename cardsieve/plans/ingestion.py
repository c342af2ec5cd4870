"""Ingestion jobs that load raw files into tables."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsieve.schema import CSV_HEADER, DATA_COLUMNS
from cardsieve.session import run_concurrently
from cardsieve.sources import csv_exports, named_columns
from cardsieve.sources.output import OutputStore
from cardsieve.sources.requests import REQUESTS
from cardsieve.sources.tables import HISTORY_TABLE, create_literal_table
from cardsieve.sources.workspace import materialize_to_parquet

log = logging.getLogger(__name__)


def import_csv_files(
    spark: SparkSession, data: str, *, out: str | None = None
) -> DataFrame:
    """Load the CSV files at the path ``data`` into the ``csv_lines`` table used by downstream jobs, one row per line.

    Columns are matched by name and put in the standard order; ``Class`` is optional. Files missing a required column
    are listed in ``refused_files``. Their lines go to ``refused_lines``, as do lines whose fields cannot be reordered.
    """
    output = OutputStore(spark, out)
    lines = csv_exports.number_lines(spark, data)
    reordered = named_columns.reorder_csv_fields(lines, report_layouts(lines, output))
    output.table("refused_lines", csv_exports.bad_lines(reordered))
    return output.table(
        csv_exports.LINES, reordered.filter("reason is null").drop("reason")
    )


def report_layouts(lines: DataFrame, output: OutputStore) -> DataFrame:
    """Return each file's column layout, and write rejected files and their missing columns to ``refused_files``."""
    layouts = named_columns.infer_file_layouts(lines)
    if rejected_count := output.table(
        "refused_files", named_columns.refused_files(layouts)
    ).count():
        log.warning(
            "%d files lack required columns; see refused_files in %s",
            rejected_count,
            output.folder,
        )
    return layouts


def import_json_records(
    spark: SparkSession, data: str, *, out: str | None = None
) -> DataFrame:
    """Load the JSON Lines payment records at the path ``data`` into the ``score_requests`` table."""
    requests = csv_exports.number_lines(spark, data).selectExpr(
        "line_id as request_id",
        "bigint(null) as merchant_id",
        "cast(null as timestamp_ntz) as sent_at",
        "localtimestamp() as received_at",
        "line_text as payload",
        "file_name",
        "line_no",
    )
    return OutputStore(spark, out).table(REQUESTS, requests)


def ingest_transaction_csv(
    spark: SparkSession, data: str, *, out: str | None = None
) -> DataFrame:
    """Parse CSV lines into a typed payment table, quarantining malformed lines instead of failing.

    Writes ``card_txns``, ``quarantine`` and ``unexpected_headers``, and returns every data line with its status.
    """
    output = OutputStore(spark, out)
    lines = csv_exports.read_lines(spark, data)
    parsed = materialize_to_parquet(csv_exports.data_lines(lines))
    _, _, bad_header_count = run_concurrently(
        spark,
        lambda: output.table(HISTORY_TABLE, csv_exports.good_payments(parsed)),
        lambda: output.table("quarantine", csv_exports.bad_lines(parsed)),
        lambda: output.table(
            "unexpected_headers", csv_exports.unexpected_headers(lines)
        ).count(),
    )
    if bad_header_count:
        log.warning(
            "%d files do not have the expected header; see unexpected_headers in %s",
            bad_header_count,
            output.folder,
        )
    return parsed.select("line_id", "file_name", "line_no", "status", *DATA_COLUMNS)


def csv_column_type_audit(spark: SparkSession, data: str) -> DataFrame:
    """Count each CSV column's missing, integer, decimal and text fields, and report the type a reader would infer."""
    field_types = ("missing", "integer", "decimal", "text")
    fields = csv_exports.field_kinds(csv_exports.read_lines(spark, data))
    counts = fields.groupBy("position").agg(
        *(F.count_if(F.col("kind") == kind).alias(kind) for kind in field_types)
    )
    columns = create_literal_table(
        spark, enumerate(CSV_HEADER, 1), "position int, column_name string"
    )
    inferred_type_expr = """
        case when n_text > 0 then 'text'
             when n_integer > 0 and n_missing + n_decimal = 0 then 'integer'
             else 'double' end"""
    return (
        columns.join(counts, "position", "left")
        .selectExpr(
            "position",
            "column_name",
            *(f"coalesce(`{kind}`, 0) as n_{kind}" for kind in field_types),
        )
        .selectExpr("*", f"{inferred_type_expr} as inferred_type")
    )
