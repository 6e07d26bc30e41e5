"""Helpers missing from Spark's array functions: let bindings and prefix scans (running totals within an array)."""

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    get,
    lit,
    log2,
    sequence,
    size,
    transform,
    when,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Inside lambdas, Spark otherwise re-evaluates it on every use."""
    return transform(F.array(value), lambda bound_value: body(bound_value))[0]


def prefix_scan(
    values: Column, combine: Callable[[Column, Column], Column] = operator.add
) -> Column:
    """Compute an inclusive prefix scan in log n doubling steps; appending one element at a time would be quadratic."""

    def apply_scan_step(acc: Column, exponent: Column) -> Column:
        def combine_with_preceding(value: Column, index: Column) -> Column:
            return coalesce(
                combine(get(acc, index - F.pow(lit(2), exponent).cast("int")), value),
                value,
            )

        return transform(acc, combine_with_preceding)

    def scan(array: Column) -> Column:
        return aggregate(
            sequence(lit(0), log2(size(array) + 1).cast("int")), array, apply_scan_step
        )

    return let(transform(values, lambda value: when(value.isNotNull(), value)), scan)
