"""Expressions and rules for comparing values within a tolerance.

Floating-point numbers are subtracted with no added epsilon, so 1.00 and 1.01 differ by more than 0.01 as
doubles. Integers and decimals are subtracted exactly and never overflow, regardless of the session's ANSI mode.
"""

import math
from collections.abc import Callable
from datetime import timedelta
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, floor, lit, pmod, try_subtract
from pyspark.sql.types import (
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    NumericType,
)

DEFAULT_TOLERANCE = 0.01
MAX_PRECISION = 38

Tolerance = float | Decimal
Rule = Callable[[Column, Column, DataType], Column]
"""A match predicate over the expected value, the actual value and their data type. Never evaluates to null."""


def parse_tolerance(tolerance: Tolerance) -> Decimal:
    """Validate a tolerance and convert it to `Decimal` via its string form, so that 0.01 stays exact."""
    if not math.isfinite(tolerance) or tolerance < 0:
        raise ValueError(
            f"A tolerance must be finite and not negative, got {tolerance}"
        )
    return Decimal(str(tolerance))


def is_floating(data_type: DataType) -> bool:
    """Return whether the type is floating-point and can therefore represent NaN and infinities."""
    return isinstance(data_type, (FloatType, DoubleType))


def is_finite(value: Column, data_type: DataType) -> Column:
    """Check that `value` is not null, NaN or infinite. Never returns null."""
    if is_floating(data_type):
        return value.isNotNull() & (F.abs(value) < math.inf)
    return value.isNotNull()


def requires_exact_match(data_type: DataType, tolerance: Tolerance) -> bool:
    """Return whether the tolerance is below the smallest increment the type can represent."""
    max_diff = parse_tolerance(tolerance)
    if is_floating(data_type):
        return max_diff == 0
    return max_diff < Decimal(1).scaleb(-getattr(data_type, "scale", 0))


def difference(expected: Column, actual: Column, data_type: DataType) -> Column:
    """Compute `actual - expected`. Returns null only if an input is null or the result exceeds 38 digits."""
    if isinstance(data_type, IntegralType):
        return actual.cast("decimal(20,0)") - expected.cast("decimal(20,0)")
    return try_subtract(actual, expected)


def within_tolerance(
    expected: Column, actual: Column, data_type: DataType, tolerance: Tolerance
) -> Column:
    """Check whether two numbers differ by at most `tolerance`.

    Returns null if either is null. NaN and infinities are never within tolerance of any value, including themselves.
    """
    max_diff = parse_tolerance(tolerance)
    if is_floating(data_type):
        return F.abs(expected - actual) <= float(max_diff)
    if requires_exact_match(data_type, max_diff):
        return expected == actual
    if getattr(data_type, "precision", 0) == MAX_PRECISION:
        return _wide_decimals_within_tolerance(
            expected, actual, data_type.scale, max_diff
        )
    return F.abs(difference(expected, actual, data_type)) <= lit(max_diff)


def _wide_decimals_within_tolerance(
    expected: Column, actual: Column, scale: int, max_diff: Decimal
) -> Column:
    """Compare 38-digit decimals, whose difference can overflow or, above scale 6, lose its last digit to rounding."""
    if scale <= 6:
        return coalesce(
            F.abs(try_subtract(actual, expected)) <= lit(max_diff), expected == actual
        )
    integer_diff = (floor(actual) - floor(expected)).try_cast(
        DecimalType(max(MAX_PRECISION - 1 - scale, 1), 0)
    )
    abs_diff = F.abs(integer_diff + (pmod(actual, lit(1)) - pmod(expected, lit(1))))
    return coalesce(abs_diff <= lit(max_diff), expected == actual)


def values_match(
    expected: Column, actual: Column, data_type: DataType, tolerance: Tolerance
) -> Column:
    """Check for null-safe equality (NaN equals NaN) or a numeric difference within tolerance. Never returns null."""
    is_equal = expected.eqNullSafe(actual)
    if not isinstance(data_type, NumericType) or requires_exact_match(
        data_type, tolerance
    ):
        return is_equal
    return coalesce(
        is_equal | within_tolerance(expected, actual, data_type, tolerance), lit(False)
    )


def exact_match() -> Rule:
    """Return a rule that matches only equal values."""
    return absolute_tolerance(0)


def absolute_tolerance(tolerance: Tolerance) -> Rule:
    """Return a rule that matches values that are equal or differ by at most `tolerance`."""
    parse_tolerance(tolerance)
    return lambda expected, actual, data_type: values_match(
        expected, actual, data_type, tolerance
    )


def relative_tolerance(rel_tol: float) -> Rule:
    """Return a rule that matches equal values, or finite values within `rel_tol * abs(expected)` as doubles."""
    parse_tolerance(rel_tol)

    def rule(expected: Column, actual: Column, data_type: DataType) -> Column:
        expected_double = expected.cast("double")
        is_close = F.abs(actual.cast("double") - expected_double) <= F.abs(
            expected_double
        ) * float(rel_tol)
        return expected.eqNullSafe(actual) | (
            is_finite(expected, data_type) & is_finite(actual, data_type) & is_close
        )

    return rule


def time_tolerance(tolerance: timedelta) -> Rule:
    """Return a rule that matches dates or timestamps that are equal or differ by at most `tolerance`."""
    parse_tolerance(tolerance.total_seconds())
    return lambda expected, actual, _: coalesce(
        F.abs(actual - expected) <= lit(tolerance), expected.eqNullSafe(actual)
    )
