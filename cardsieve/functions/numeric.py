"""Numeric SQL expressions that are safe on dirty data, with or without ANSI mode."""

from collections.abc import Iterable


def is_finite(value: str) -> str:
    """Check that the value is neither NaN nor infinite. Spark orders NaN above infinity."""
    return f"abs({value}) < double('inf')"


def finite_or_null(value: str) -> str:
    """Replace NaN and infinite values with null."""
    return f"if({is_finite(value)}, {value}, null)"


def ratio_or_zero(numerator: str, denominator: str) -> str:
    """Divide two counts, returning 0 if the denominator is 0 or either count is null."""
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def double_literal(value: float) -> str:
    """Format a number as a SQL double literal without losing precision."""
    return f"double('{float(value)!r}')"


def array_of(items: Iterable) -> str:
    return f"array({', '.join(map(str, items))})"


def round_to_leading_bits(value: str, bits: int) -> str:
    """Build a non-decreasing bucket key, equal for values that round to the same leading ``bits``.

    Uses Veltkamp splitting. The value is scaled down first so that the product cannot overflow.
    """
    scaled = f"({value} * {double_literal(2.0**-53)})"
    product = f"({scaled} * {double_literal(2 ** (53 - bits) + 1)})"
    return f"({product} - ({product} - {scaled}))"


def is_non_constant(value: str) -> str:
    """Check that a group's values are not all equal. Avoids variance, which is rarely exactly 0 in floating point."""
    return f"min({value}) < max({value})"


def sample_std(value: str) -> str:
    """Compute a group's sample standard deviation: exactly 0 if constant, null for fewer than two values."""
    return f"case when {is_non_constant(value)} then stddev_samp({value}) when count({value}) > 1 then 0D end"


def pearson_corr(x: str, y: str) -> str:
    """Compute a group's Pearson correlation, or null if either input is constant. Both must have the same null rows."""
    correlation = f"try_divide(covar_pop({x}, {y}), stddev_pop({x}) * stddev_pop({y}))"
    return f"if({is_non_constant(x)} and {is_non_constant(y)}, {correlation}, null)"
