"""A skew-aware join that keeps partitions balanced when one key accounts for a large fraction of the rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.schema import FEATURE_COLUMNS

# Maximum number of values to broadcast: about 32 MB of numeric data.
BROADCAST_VALUES = 4_000_000
# Keys with more rows than this are treated as hot and bypass the shuffle.
HOT_KEY_ROWS = 100_000
MAX_HOT_KEYS = 1_000
PROBE_SHARE = 0.002


def skew_aware_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    table_rows: int | None = None,
) -> DataFrame:
    """Join possibly skewed ``rows`` to a lookup ``table`` with a few rows per key (inner, left or semi).

    The table is counted unless ``table_rows`` is given, so it should be stored or materialized. A small table is
    broadcast in full. For a large table, hot keys use a broadcast join and the remaining keys a shuffle join.
    """
    values_per_row = sum(
        len(FEATURE_COLUMNS) if dtype.startswith("array") else 1
        for _, dtype in table.dtypes
    )
    if (
        table.count() if table_rows is None else table_rows
    ) * values_per_row <= BROADCAST_VALUES:
        return _join_on_key_hash(rows, F.broadcast(table), keys, how)
    hot_hashes = _find_hot_key_hashes(rows, keys)
    if not hot_hashes:
        return _join_on_key_hash(rows, table, keys, how)
    is_hot = F.xxhash64(*keys).isin(hot_hashes)
    hot_joined = _join_on_key_hash(
        rows.filter(is_hot), F.broadcast(table.filter(is_hot)), keys, how
    )
    return hot_joined.unionByName(
        _join_on_key_hash(rows.filter(~is_hot), table, keys, how)
    )


def _join_on_key_hash(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on a hash of the keys, which is several times faster in Spark than string or composite join keys.

    ``between`` guards against hash collisions by comparing the keys without making them part of the join key.
    """
    if mismatched_keys := [
        key for key in keys if rows.schema[key].dataType != table.schema[key].dataType
    ]:
        raise TypeError(
            f"keys must have the same type on both sides to hash alike: {', '.join(mismatched_keys)}"
        )
    key_aliases = {key: f"table_{key}" for key in keys}
    keys_equal = F.expr(
        " and ".join(
            f"{key} between {alias} and {alias}" for key, alias in key_aliases.items()
        )
    )
    join_condition = (
        F.xxhash64(*keys) == F.xxhash64(*key_aliases.values())
    ) & keys_equal
    return rows.join(table.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def _find_hot_key_hashes(rows: DataFrame, keys: Sequence[str]) -> list[int]:
    """Estimate the hot key hashes from a sample. The estimate affects only the join strategy, never the result."""
    sample = rows.select(F.xxhash64(*keys).alias("key_hash")).sample(
        PROBE_SHARE, seed=0
    )
    hot_key_counts = (
        sample.groupBy("key_hash")
        .count()
        .filter(F.col("count") > HOT_KEY_ROWS * PROBE_SHARE)
    )
    return [
        row.key_hash
        for row in hot_key_counts.orderBy(F.desc("count")).take(MAX_HOT_KEYS)
    ]
