"""Infer data quality rules from a trusted table, to validate other data once that table is no longer available.

| Rule | Column types | Inferred when | Violated by |
| --- | --- | --- | --- |
| `not_null` | all | the column has no nulls | a null |
| `unique` | integers, strings | there are no duplicate values | every row with a duplicate value |
| `range` | numbers, dates, times | at least one value is finite | a finite value outside the observed min and max |
| `known_value` | strings | few rows hold a value that occurs only once | an unseen value |
| `known_shape` | strings | always | an unseen shape (character pattern) |

Only `not_null` checks nulls. No rules are inferred for an all-null column.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    collect_set,
    count,
    count_if,
    date_format,
    lit,
    regexp_replace,
    size,
    struct,
    when,
)
from pyspark.sql.types import (
    IntegralType,
    NumericType,
    StringType,
    StructField,
    TimestampType,
)

from tieout.functions.columns import (
    col,
    explode_structs,
    quote_all,
    make_struct,
    require_distinct_names,
)
from tieout.functions.times import TIME_TYPES
from tieout.functions.tolerance import is_finite
from tieout.plans.lookup import Lookup, lookup_join
from tieout.plans.scratch import (
    materialize,
    materialize_and_measure,
    small_table,
    union_all,
)

RULES_SCHEMA = "column_name string, rule string, data_type string, low string, high string, allowed string"
VIOLATED_RULES_COL = "broken_rules"
# A column is treated as categorical if at most one in this many non-null rows holds a value that occurs only once.
ROWS_PER_UNSEEN_VALUE = 100
SHAPE_SYMBOLS = {"[A-Z]+": "A", "[a-z]+": "a", "[0-9]+": "9"}


def shape(text: Column) -> Column:
    """Replace each run of uppercase letters with `A`, lowercase letters with `a` and digits with `9`."""
    for pattern, symbol in SHAPE_SYMBOLS.items():
        text = regexp_replace(text, pattern, symbol)
    return text


def learn_rules(df: DataFrame) -> DataFrame:
    """Infer rules for each top-level column and return them as a `RULES_SCHEMA` table that can be stored and edited.

    Each rule has one definition row where `allowed` is null; for a range rule, it holds `low` and `high`. Known values
    and shapes have one additional row per `allowed` entry, so the allowlist can be any size.
    """
    counts_df = materialize(
        _value_counts(df, [field.name for field in df.schema if _can_be_unique(field)])
    )
    frequency_stats_df = counts_df.groupBy("column_name").agg(
        F.max("count"), count_if(F.col("count") == 1)
    )
    frequency_stats = {name: stats for name, *stats in frequency_stats_df.collect()}
    n_rows, *range_stats = df.agg(count("*"), *map(_range_stats, df.schema)).first()

    rules = []
    for field, (n_non_null, low, high) in zip(df.schema, range_stats):
        max_frequency, n_singletons = frequency_stats.get(field.name, (0, 0))
        is_string = isinstance(field.dataType, StringType)
        rule_applies = {
            "not_null": n_non_null == n_rows,
            "unique": max_frequency == 1,
            "range": low is not None,
            "known_value": is_string
            and n_singletons * ROWS_PER_UNSEEN_VALUE <= n_non_null,
            "known_shape": is_string,
        }
        for rule in (
            rule for rule in rule_applies if rule_applies[rule] and n_non_null
        ):
            bounds = (low, high) if rule == "range" else (None, None)
            rules.append(
                (field.name, rule, field.dataType.simpleString(), *bounds, None)
            )

    def build_allowlist(rule: str, value: Column) -> DataFrame:
        rule_counts_df = counts_df.filter(
            F.col("column_name").isin(
                [name for name, rule_type, *_ in rules if rule_type == rule]
            )
        )
        return rule_counts_df.select(
            "column_name", lit(rule).alias("rule"), value.alias("allowed")
        )

    allowlist_df = build_allowlist("known_value", F.col("value")).union(
        build_allowlist("known_shape", shape(F.col("value"))).distinct()
    )
    return small_table(df.sparkSession, rules, RULES_SCHEMA).unionByName(
        allowlist_df, allowMissingColumns=True
    )


def find_rule_violations(df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Return the rows that violate any rule, including duplicate rows.

    `VIOLATED_RULES_COL` lists the `column_name` and `rule` of each violation. Uniqueness and allowlist rules are
    evaluated once per distinct value, and only the invalid values are joined back.
    """
    require_distinct_names([*df.columns, VIOLATED_RULES_COL])
    rule_definitions = sorted(rules_df.filter("allowed IS NULL").collect())
    violations_df, metrics = materialize_and_measure(
        _find_value_violations(df, rules_df, rule_definitions),
        columns=collect_set("column_name"),
    )

    annotated_df, violations_by_column = df, {}
    for index, name in enumerate(sorted(metrics["columns"])):
        grouped_violations = violations_df.filter(F.col("column_name") == name).groupBy(
            F.col("value").alias("__value")
        )
        invalid_values_df = grouped_violations.agg(
            collect_set("rule").alias(f"__broken_{index}")
        )
        annotated_df = lookup_join(
            annotated_df.withColumn("__value", col(name).cast("string")),
            invalid_values_df,
            ["__value"],
            "left",
        )
        violations_by_column[name] = F.col(f"__broken_{index}")

    def is_violated(rule: Row) -> Column:
        value = col(rule.column_name)
        if rule.rule == "not_null":
            return value.isNull()
        if rule.rule == "range":
            low, high = (
                lit(bound).cast(rule.data_type) for bound in (rule.low, rule.high)
            )
            return is_finite(
                value, df.schema[rule.column_name].dataType
            ) & ~value.between(low, high)
        return (
            array_contains(violations_by_column[rule.column_name], rule.rule)
            if rule.column_name in violations_by_column
            else lit(False)
        )

    violation_exprs = (
        when(
            is_violated(rule), make_struct(column_name=rule.column_name, rule=rule.rule)
        )
        for rule in rule_definitions
    )
    violated_rules = array_compact(
        array(*violation_exprs).cast("array<struct<column_name: string, rule: string>>")
    )
    return annotated_df.select(
        *quote_all(df.columns), violated_rules.alias(VIOLATED_RULES_COL)
    ).filter(size(VIOLATED_RULES_COL) > 0)


def violations_per_rule(invalid_df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Count `find_rule_violations` rows per `column_name` and `rule` as `n_violations`, including zero counts."""
    zero_counts_df = rules_df.filter("allowed IS NULL").selectExpr(
        "column_name", "rule", "0 AS n"
    )
    violations_df = invalid_df.selectExpr(f"inline({VIOLATED_RULES_COL})", "1 AS n")
    return (
        union_all([zero_counts_df, violations_df])
        .groupBy("column_name", "rule")
        .agg(F.sum("n").alias("n_violations"))
    )


def _can_be_unique(field: StructField) -> bool:
    return isinstance(field.dataType, (IntegralType, StringType))


def _value_counts(df: DataFrame, column_names: Sequence[str]) -> DataFrame:
    value_structs = [
        make_struct(column_name=name, value=col(name).cast("string"))
        for name in column_names
    ]
    unpivoted_df = df.select(
        explode_structs(
            value_structs
            or [make_struct(column_name="", value=lit(None).cast("string"))]
        )
    )
    return (
        unpivoted_df.filter("value IS NOT NULL").groupBy("column_name", "value").count()
    )


def _range_stats(field: StructField) -> Column:
    """Build an aggregate of the non-null count and the finite min and max, as strings that round-trip losslessly."""
    value, bounds = col(field.name), [lit(None)] * 2
    if isinstance(field.dataType, (NumericType, *TIME_TYPES)):
        bounds = [
            agg_func(when(is_finite(value, field.dataType), value))
            for agg_func in (F.min, F.max)
        ]
    if isinstance(field.dataType, TimestampType):
        bounds = [
            date_format(bound, "yyyy-MM-dd HH:mm:ss.SSSSSSXXXXX") for bound in bounds
        ]
    return struct(count(value), *(bound.cast("string") for bound in bounds))


def _find_value_violations(
    df: DataFrame, rules_df: DataFrame, rule_definitions: Sequence[Row]
) -> DataFrame:
    """Return the `column_name`, `value` and `rule` of each uniqueness or allowlist violation."""

    def get_columns_for_rules(*rule_types: str) -> list[str]:
        return sorted(
            {rule.column_name for rule in rule_definitions if rule.rule in rule_types}
        )

    counts_df = materialize(
        _value_counts(df, get_columns_for_rules("unique", "known_value", "known_shape"))
    )

    def get_values_to_check(rule: str, lookup_value: Column) -> DataFrame:
        rule_counts_df = counts_df.filter(
            F.col("column_name").isin(get_columns_for_rules(rule))
        )
        return rule_counts_df.withColumns({"rule": lit(rule), "allowed": lookup_value})

    join_keys = ["column_name", "rule", "allowed"]
    value = F.col("value")
    allowlist = Lookup(
        rules_df.filter("allowed IS NOT NULL").select(*join_keys), join_keys
    )
    unknown_df = allowlist.join(
        get_values_to_check("known_value", value).union(
            get_values_to_check("known_shape", shape(value))
        ),
        "anti",
    )
    return unknown_df.unionByName(
        get_values_to_check("unique", value).filter("count > 1")
    ).select("column_name", "value", "rule")
