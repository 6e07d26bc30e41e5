"""Grid binning and range bounds for finding values within tolerance without comparing every pair."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, lit, rint, when
from pyspark.sql.types import DataType, IntegralType

from tieout.functions.tolerance import (
    Tolerance,
    parse_tolerance,
    requires_exact_match,
    is_floating,
)

# Grid cell width and search radius, in multiples of the tolerance. The radius allows for rounding errors;
# it extends into a second cell for about one value in six.
CELL_WIDTH = 16
SEARCH_RADIUS = 1.25
# Beyond this many tolerances from zero, casting a decimal to double could move it outside the search radius.
EXACT_RANGE = 2.0**48


def grid_cell(value: Column, data_type: DataType, tolerance: Tolerance) -> Column:
    """Return the coarse grid cell containing `value`. Null, NaN and the infinities each get their own cell."""
    if requires_exact_match(data_type, tolerance):
        return value
    return _cell_at(value, data_type, float(tolerance), 0.0)


def candidate_cells(value: Column, data_type: DataType, tolerance: Tolerance) -> Column:
    """Return the one or two cells that cover all values equal to or within tolerance of `value`."""
    if requires_exact_match(data_type, tolerance):
        return array(value)
    low, high = (
        _cell_at(value, data_type, float(tolerance), offset)
        for offset in (-SEARCH_RADIUS, SEARCH_RADIUS)
    )
    return when(low < high, array(low, high)).otherwise(array(low))


def fine_cell(value: Column, data_type: DataType, tolerance: Tolerance) -> Column:
    """Return the cell containing `value` in a grid whose cell width equals the tolerance."""
    if requires_exact_match(data_type, tolerance):
        return value
    return _cell_at(value, data_type, float(tolerance), 0.0, width=1)


def _cell_at(
    value: Column,
    data_type: DataType,
    tolerance: float,
    offset: float,
    width: int = CELL_WIDTH,
) -> Column:
    number = value.cast("double")
    if not is_floating(data_type):
        bound = tolerance * EXACT_RANGE
        number = (
            when(number > bound, bound).when(number < -bound, -bound).otherwise(number)
        )
    return rint((number + offset * tolerance) / (width * tolerance))


def tolerance_interval(
    value: Column, data_type: DataType, tolerance: Tolerance
) -> tuple[Column, Column, Column]:
    """Return `(lower, value, upper)` with inclusive tolerance bounds for a finite value. Floats count as doubles."""
    if requires_exact_match(data_type, tolerance):
        return value, value, value
    if is_floating(data_type):
        number = value.cast("double")
        return (
            -_max_within_tolerance(-number, float(tolerance)),
            number,
            _max_within_tolerance(number, float(tolerance)),
        )
    number = (
        value.cast("decimal(20,0)") if isinstance(data_type, IntegralType) else value
    )
    max_diff = lit(parse_tolerance(tolerance))
    return number - max_diff, number, number + max_diff


def _max_within_tolerance(value: Column, tolerance: float) -> Column:
    """Return the largest double `y` that satisfies `y - value <= tolerance` in double arithmetic.

    `value + tolerance` can be off by one or two ULPs, because both the addition and the subtraction round.
    """
    estimate = value + tolerance + math.ulp(tolerance) / 2
    next_up = estimate + _float_spacing(estimate)
    next_down = estimate - _float_spacing(estimate)
    candidates = (
        next_up + _float_spacing(next_up),
        next_up,
        estimate,
        next_down,
        next_down - _float_spacing(next_down),
    )
    return coalesce(
        *(when(candidate - value <= tolerance, candidate) for candidate in candidates)
    )


def _float_spacing(value: Column) -> Column:
    """Return the step to either adjacent double (Rump et al., Computing predecessor and successor, 2009)."""
    return F.abs(value) * math.nextafter(2.0**-53, 1.0) + math.ulp(0.0)
