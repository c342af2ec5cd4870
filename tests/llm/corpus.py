"""Synthetic documents and helpers for the corpus tests."""

import random
import re
import string

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

COLUMNS = {
    "doc_id": pa.int64(),
    "text": pa.string(),
    "lang": pa.string(),
    "source": pa.string(),
    "n_chars": pa.int64(),
}
# Column names that the operators also use internally, included to catch name collisions.
COLLIDING_COLUMNS = "key row words lines kept size count score label host fingerprint spans first a.b".split()
SCHEMA = pa.schema(COLUMNS | dict.fromkeys(COLLIDING_COLUMNS, pa.string()))

_SYLLABLES = "ba ke li mo nu ra se ti vo zu dé fü".split()
_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def split_words(text: str | None, lower: bool = False) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_TO_LOWER if lower else {})
    )


def document(doc_id: int | None, text: str | None, source: str | None = "web") -> dict:
    record = {
        "doc_id": doc_id,
        "text": text,
        "lang": None,
        "source": source,
        "n_chars": text and len(text) or None,
    }
    return record | dict.fromkeys(COLLIDING_COLUMNS, f"extra {doc_id}")


def make_edge_case_documents() -> list[dict]:
    """Build documents with nulls in every column, empty and very long texts, unusual characters, and duplicate IDs, texts and rows."""
    texts = [None, "", " \t\r\n\x0b\x0c", "one", "Two WORDS", "É é İ \N{KELVIN SIGN} ß"]
    texts += [
        "\x00 \x1c \x85 x\xa0y",
        "😀 漢字",
        "same " * 70,
        generate_text(1, 30_000),
        "x" * 50_000,
    ]
    texts += [
        "a\n\na\r\na\n \n \nb\n",
        generate_text(2, 80),
        generate_text(2, 80).upper(),
    ]
    rows = [
        document(-1 - i, text, ("web", None, "Zine", "")[i % 4])
        for i, text in enumerate(texts)
    ]
    duplicate_row = document(2**62, generate_text(3, 90))
    null_id_rows = [document(None, generate_text(seed, 60), None) for seed in (3, 4)]
    return [
        *rows,
        duplicate_row,
        duplicate_row,
        document(2**62, generate_text(5, 70)),
        *null_id_rows,
        document(None, None, None),
    ]


def table(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(pa.Table.from_pylist(rows, SCHEMA)).coalesce(3)


def write_corpus(folder, documents: list[dict], **extra_tables: pa.Table) -> str:
    for name, arrow_table in {
        "documents": pa.Table.from_pylist(documents, SCHEMA),
        **extra_tables,
    }.items():
        pq.write_table(arrow_table, f"{folder}/{name}.parquet")
    return str(folder)


def read_input_rows(folder: str, name: str = "documents") -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def collect_records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def to_sorted_tuples(rows: DataFrame | list[dict], *columns: str) -> list[tuple]:
    """Return rows as sorted tuples for order-independent comparison."""
    records = collect_records(rows) if isinstance(rows, DataFrame) else rows
    return sorted(
        (tuple(row[column] for column in columns or row) for row in records), key=repr
    )
