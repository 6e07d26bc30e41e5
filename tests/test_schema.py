import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows_equal
from tieout import (
    SchemaMismatch,
    SchemaRules,
    basic_check,
    require_same_schema,
    row_counts,
    schema_diff,
)
from tieout.operators.schema import schemas_equal


@pytest.mark.parametrize(
    ("actual", "differences"),
    [
        ("id int, name string", []),
        ("id int, Name string", [(2, "name", "name", "Name")]),
        ("id decimal(12, 2), name string", [(1, "type", "int", "decimal(12,2)")]),
        ("id int NOT NULL, name string", [(1, "nullable", "true", "false")]),
        ("id int, name string COMMENT 'x'", [(2, "metadata", "{}", '{"comment":"x"}')]),
        ("id int", [(2, "presence", "name", None)]),
        ("id int, name string, extra date", [(3, "presence", None, "extra")]),
        (
            "name string, id int",
            [
                (1, "name", "id", "name"),
                (1, "type", "int", "string"),
                (2, "name", "name", "id"),
                (2, "type", "string", "int"),
            ],
        ),
    ],
)
def test_schema_diff_reports_each_drift_type_by_position(table, actual, differences):
    dfs = table([], "id int, name string"), table([], actual)
    assert_rows_equal(schema_diff(*dfs), differences)
    assert schemas_equal(*dfs) == (not differences)


@pytest.mark.parametrize(
    ("actual", "rules"),
    [
        ("point struct<x: int> NOT NULL", SchemaRules(ignore_nullable=True)),
        ("point struct<x: int NOT NULL>", SchemaRules(ignore_nullable=True)),
        ("point struct<x: int> COMMENT 'where'", SchemaRules(ignore_metadata=True)),
        ("point struct<x: int COMMENT 'east'>", SchemaRules(ignore_metadata=True)),
    ],
)
def test_schema_rules_ignore_nullability_and_metadata_at_any_depth(
    table, actual, rules
):
    dfs = table([], "point struct<x: int>"), table([], actual)
    with pytest.raises(SchemaMismatch, match="point"):
        require_same_schema(*dfs)
    require_same_schema(*dfs, rules)


def test_schemas_equal_ignores_auto_generated_alias_metadata(spark):
    unaliased_df = spark.range(1).agg(F.sum("id"))
    aliased_df = spark.range(1).agg(F.sum("id").alias("sum(id)"))
    assert unaliased_df.schema != aliased_df.schema
    assert schemas_equal(unaliased_df, aliased_df)


def test_basic_check_ignores_values_and_compares_schemas_regardless_of_row_counts(
    table,
):
    df = table([(1,), (None,)], "x int")
    assert_rows_equal(
        basic_check(df, table([(7,), (7,)], "x int")), [(2, 2, True, True, True)]
    )
    assert_rows_equal(basic_check(df, table([], "x int")), [(2, 0, False, True, False)])
    assert_rows_equal(
        basic_check(df, table([(1, 1), (2, 2)], "x int, y int")),
        [(2, 2, True, False, False)],
    )
    assert_rows_equal(row_counts(df.limit(0), df.limit(0)), [(0, 0, True)])
