"""DataFrame helpers shared by the corpus operators.

Operators compute results on narrow tables and join them back on ``row_key``. When a join key may be skewed, both
sides are read directly from storage, because only then can adaptive query execution split the skewed partition.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    return F.coalesce(F.col("text"), F.lit(""))


def word_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(WORD_PATTERN)).cast("long")


def ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def row_key(*extra_columns: str) -> Column:
    """Build a non-null join key that distinguishes rows sharing a ``doc_id`` by their text and ``extra_columns``."""
    digest = F.xxhash64(F.isnull("text"), "text", *extra_columns)
    return F.struct("doc_id", digest.alias("digest")).alias("key")


def to_keyed_rows(docs: DataFrame, *extra_columns: str) -> DataFrame:
    """Return ``key`` and ``row`` columns. Nesting the input in ``row`` avoids name collisions with operator columns."""
    return docs.select(row_key(*extra_columns), F.struct("*").alias("row"))


def is_held_out(modulus: int) -> Column:
    """Flag rows where the CRC-32 of the ``doc_id`` string is divisible by ``modulus``. Null IDs are always held out."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % modulus == 0, F.lit(True)
    )
