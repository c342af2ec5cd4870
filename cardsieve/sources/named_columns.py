"""Header-based CSV parsing that allows any column order, extra columns and an optional ``Class`` column.

Column names must match exactly, and a duplicate name resolves to its first occurrence. If a file has several rows
with ``line_no = 1``, the one with the lowest ``line_id`` is used as the header.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.functions.numeric import array_of
from cardsieve.functions.payments import IS_COMPLETE
from cardsieve.operators.joins import skew_aware_join
from cardsieve.schema import CSV_HEADER, INPUT_COLUMNS, RECORD_KEYS
from cardsieve.sources.csv_exports import (
    IS_BLANK,
    header_names,
    number_or_null,
    unwrapped,
)
from cardsieve.sources.tables import repartition_for_parsing
from cardsieve.sources.workspace import materialize_to_parquet

_STANDARD_NAMES = array_of(map(repr, CSV_HEADER))


def infer_file_layouts(lines: DataFrame) -> DataFrame:
    """Infer the column layout of each ``file_name`` from its header.

    ``width`` is the column count, ``places`` holds the indices of the 31 standard columns (-1 if missing),
    and ``lacking`` lists the missing input columns.
    """
    headers = lines.groupBy("file_name").agg(
        F.expr("min_by(line_text, if(line_no = 1, line_id, null)) as header")
    )
    parsed_headers = headers.selectExpr(
        "file_name", f"coalesce({header_names('header')}, array()) as names"
    )
    return materialize_to_parquet(
        parsed_headers.selectExpr(
            "file_name",
            "size(names) as width",
            f"transform({_STANDARD_NAMES}, name -> int(array_position(names, name)) - 1) as places",
            f"array_except({array_of(map(repr, RECORD_KEYS))}, names) as lacking",
        )
    )


def refused_files(layouts: DataFrame) -> DataFrame:
    return layouts.filter("size(lacking) > 0").select("file_name", "lacking")


def reorder_csv_fields(lines: DataFrame, layouts: DataFrame) -> DataFrame:
    """Rewrite each line as the 31 standard fields in order, or set a rejection ``reason``.

    A missing ``Class`` becomes an empty field. Blank lines and files already in the standard order are unchanged.
    """
    is_standard = (
        f"width = {len(CSV_HEADER)} and places = sequence(0, {len(CSV_HEADER) - 1})"
    )
    is_passthrough = f"({is_standard} or {IS_BLANK} and size(lacking) = 0)"
    text_expr = f"""
        case when {is_passthrough} or reason is not null then line_text when line_no = 1 then '{",".join(CSV_HEADER)}'
             else array_join(fields, ',', '') end"""
    return _with_standard_fields(lines, layouts).selectExpr(
        "line_id",
        "file_name",
        "line_no",
        f"{text_expr} as line_text",
        f"if({is_passthrough}, null, reason) as reason",
    )


def parse_payments_by_header(lines: DataFrame, layouts: DataFrame) -> DataFrame:
    """Parse each non-header, non-blank line into the 31 data columns, or set a rejection ``reason``."""
    numbers_expr = f"transform(transform(fields, piece -> {unwrapped('piece')}), field -> {number_or_null('field')})"
    data_lines = repartition_for_parsing(
        lines.filter(f"line_no != 1 and not {IS_BLANK}")
    )
    parsed = _with_standard_fields(data_lines, layouts).selectExpr(
        *lines.columns, "reason", f"{numbers_expr} as numbers"
    )
    input_exprs = [
        f"numbers[{index}] as {name}" for index, name in enumerate(INPUT_COLUMNS)
    ]
    reason_expr = f"coalesce(reason, if({IS_COMPLETE}, null, 'unusable_value'))"
    validated = parsed.selectExpr("*", *input_exprs).selectExpr(
        *lines.columns,
        f"{reason_expr} as reason",
        f"if({reason_expr} is null, numbers, null) as numbers",
    )
    label_expr = f"case numbers[{len(INPUT_COLUMNS)}] when 0 then 0 when 1 then 1 end as is_fraud"
    return validated.selectExpr(*lines.columns, "reason", *input_exprs, label_expr)


def _with_standard_fields(lines: DataFrame, layouts: DataFrame) -> DataFrame:
    """Add the raw ``fields`` in standard order, and a ``reason`` if the header or field count is invalid."""
    reason_expr = "case when size(lacking) > 0 then 'bad_header' when size(pieces) != width then 'wrong_field_count' end"
    return (
        skew_aware_join(lines, layouts, ["file_name"])
        .selectExpr("*", "split(line_text, ',', width + 1) as pieces")
        .selectExpr(
            "*",
            "transform(places, place -> get(pieces, place)) as fields",
            f"{reason_expr} as reason",
        )
    )
