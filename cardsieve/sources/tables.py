"""Parquet table readers. Missing values are normalized here, so downstream steps only need to handle null."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import NumericType, StructType

from cardsieve.functions.numeric import finite_or_null, is_finite
from cardsieve.functions.payments import IS_COMPLETE, IS_LABELLED
from cardsieve.schema import DATA_COLUMNS, INPUT_COLUMNS
from cardsieve.session import get_task_slots
from cardsieve.sources import files

HISTORY_TABLE = "card_txns"
HOLDOUT_TABLE = "holdout_txns"
PAYMENT_SCHEMA = ", ".join(
    [
        "txn_id bigint",
        "merchant_id bigint",
        *(f"{n} double" for n in INPUT_COLUMNS),
        "is_fraud int",
    ]
)
# A Parquet file up to this size usually has a single row group, so it cannot be split across tasks.
UNSPLIT_FILE_BYTES = 128 << 20


def get_table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, folder: str, name: str, schema: StructType | str | None = None
) -> DataFrame:
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(get_table_path(folder, name))


def repartition_for_parsing(df: DataFrame) -> DataFrame:
    """Repartition before expensive per-row work if the input files are too few and small to use all task slots."""
    spark, paths = df.sparkSession, df.inputFiles()
    slots = get_task_slots(spark)
    is_small = 0 < len(paths) <= slots / 4 and all(
        files.size(spark, path) <= UNSPLIT_FILE_BYTES for path in paths
    )
    return df.repartition(slots) if is_small else df


def create_literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame whose rows are embedded in the query plan, such as the 24 hours of a profile."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )


def require_numeric(df: DataFrame, columns: Sequence[str]) -> None:
    """Fail fast if a required column is missing or non-numeric."""
    types = {field.name: field.dataType for field in df.schema}
    if missing := [name for name in columns if name not in types]:
        raise ValueError(f"required columns are absent: {', '.join(missing)}")
    if non_numeric := [
        name for name in columns if not isinstance(types[name], NumericType)
    ]:
        raise ValueError(f"columns must be numeric: {', '.join(non_numeric)}")


def normalize_payments(df: DataFrame, *, needs_label: bool = True) -> DataFrame:
    """Validate the payment schema and replace NaN, infinities and labels other than 0 or 1 with null."""
    require_numeric(df, ("txn_id", *(DATA_COLUMNS if needs_label else INPUT_COLUMNS)))
    return _select_standard_columns(
        df, [f"{finite_or_null(f'double({name})')} as {name}" for name in INPUT_COLUMNS]
    )


def filter_complete_payments(df: DataFrame) -> DataFrame:
    """Validate the payment schema and keep rows with complete inputs for scoring. The label column is optional."""
    require_numeric(df, ("txn_id", *INPUT_COLUMNS))
    # Each redundant alias would double the constraints that Spark infers for a value derived from all inputs.
    types = dict(df.dtypes)
    input_exprs = [
        name if types[name] == "double" else f"double({name}) as {name}"
        for name in INPUT_COLUMNS
    ]
    return _select_standard_columns(df.where(IS_COMPLETE), input_exprs)


def filter_trainable_payments(df: DataFrame) -> DataFrame:
    """Validate the payment schema and keep complete, labelled rows for training."""
    require_numeric(df, ("txn_id", *DATA_COLUMNS))
    return filter_complete_payments(df.where(IS_LABELLED))


def _select_standard_columns(df: DataFrame, input_exprs: Sequence[str]) -> DataFrame:
    merchant_expr = "merchant_id" if "merchant_id" in df.columns else "null"
    label_expr = (
        f"if({IS_LABELLED}, is_fraud, null)" if "is_fraud" in df.columns else "null"
    )
    id_exprs = ("bigint(txn_id) as txn_id", f"bigint({merchant_expr}) as merchant_id")
    return df.selectExpr(*id_exprs, *input_exprs, f"int({label_expr}) as is_fraud")


def read_payments(
    spark: SparkSession,
    folder: str,
    name: str = HISTORY_TABLE,
    *,
    needs_label: bool = True,
) -> DataFrame:
    return normalize_payments(read_table(spark, folder, name), needs_label=needs_label)


def read_trainable_payments(
    spark: SparkSession, folder: str, name: str = HISTORY_TABLE
) -> DataFrame:
    return filter_trainable_payments(read_table(spark, folder, name))


def read_logged_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Read the score log entries that have a model name, a valid label and a finite score."""
    scores = read_table(spark, folder, "logged_scores")
    require_numeric(scores, ("txn_id", "is_fraud", "score"))
    valid_scores = scores.where(
        f"model_name is not null and {IS_LABELLED} and {is_finite('score')}"
    )
    return valid_scores.selectExpr(
        "bigint(txn_id) as txn_id",
        "model_name",
        "int(is_fraud) as is_fraud",
        "double(score) as score",
    )
