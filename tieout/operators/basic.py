"""Fast initial checks on row counts and schemas. Values are not compared, so tables with different rows can pass."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tieout.operators.schema import STRICT, SchemaRules, schemas_equal
from tieout.plans.sides import side_counts, union_sides


def row_counts(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """Return one row with `n_expected`, `n_actual` and `counts_equal`, without reading any columns of either table."""
    return (
        union_sides(expected, actual, [])
        .agg(*side_counts())
        .selectExpr("*", "n_expected = n_actual AS counts_equal")
    )


def basic_check(
    expected: DataFrame, actual: DataFrame, rules: SchemaRules = STRICT
) -> DataFrame:
    """Return `row_counts` plus `schemas_equal` and `passed`, which is true if both counts and schemas match."""
    counts = row_counts(expected, actual).withColumn(
        "schemas_equal", lit(schemas_equal(expected, actual, rules))
    )
    return counts.selectExpr("*", "counts_equal AND schemas_equal AS passed")
