"""Row-level predicates and derived columns for payments."""

from collections.abc import Sequence

from cardsieve.functions.numeric import array_of, finite_or_null, is_finite
from cardsieve.schema import DATA_COLUMNS, FEATURE_COLUMNS, INPUT_COLUMNS

IS_LABELLED = "is_fraud in (0, 1)"
# A row can be scored if every input is finite and log1p(amount) is defined.
IS_COMPLETE = " and ".join([*map(is_finite, INPUT_COLUMNS), "amount > -1"])

# Log-transform the long-tailed amount. Use hour of day because absolute time does not generalize to other weeks.
AMOUNT_LOG = "log1p(amount)"
TIME_HOUR = "pmod(time_s, 86400D) / 3600"
DAY_NO = f"floor({finite_or_null('time_s')} / 86400)"

FEATURE_ARRAY = array_of(FEATURE_COLUMNS)

FINGERPRINT_COLUMNS = ("print_a", "print_b")


def fingerprint(columns: Sequence[str] = DATA_COLUMNS) -> list[str]:
    """Build the two ``FINGERPRINT_COLUMNS`` expressions: a 128-bit row hash, one sixteenth the size of the row.

    Nulls compare equal, as do -0.0 and 0.0. Rows that differ in a single value never collide, and the probability
    of any collision among a trillion distinct rows is about 1e-15.

    If the DataFrame still has its value columns, materialize it before filtering by fingerprint. Otherwise Spark's
    optimizer infers a constraint for every combination of the 31 aliased columns and never finishes.
    """
    # xxhash64 skips nulls, so replace them with NaN to make the hash depend on which column is null.
    values = array_of(f"coalesce(double({name}), double('nan'))" for name in columns)
    return [
        f"xxhash64({seed}, {values}) as {alias}"
        for seed, alias in enumerate(FINGERPRINT_COLUMNS)
    ]
