"""Warehouse-wide schema checks, driven by a catalog table with one row per column.

The catalog has `table_name`, `ordinal`, `column_name`, `data_type`, `is_nullable`, `metadata` (a list of `meta_key`
and `meta_value`) and `source_table`. A table named `<name><suffix>` is the migrated copy of legacy table `<name>`.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_size,
    bool_or,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    exists,
    expr,
    isnull,
    left,
    length,
    lit,
    regexp_extract,
    sort_array,
    transform,
    translate,
    when,
)

from tieout.functions.columns import first_matching_label, make_struct
from tieout.operators.schema import GENERATED_ALIAS_KEY, field_drift
from tieout.plans.graphs import (
    label_endpoints,
    longest_paths,
    nearest_origins,
    build_iteration_lookup,
    strongly_connected_components,
)
from tieout.plans.lookup import Lookup, lookup_join
from tieout.plans.scratch import materialize
from tieout.plans.sides import ACTUAL, EXPECTED, on_side, side_counts, union_sides

# Each family is ordered from narrowest to widest: a type can hold all values of the types before it.
WIDENING_FAMILIES = {
    "integer": ("tinyint", "smallint", "int", "bigint"),
    "floating": ("float", "double"),
}
DECIMAL_TYPE = r"\Adecimal\(([0-9]{1,9}),([0-9]{1,9})\)\z"


def split_catalog(catalog: DataFrame, suffix: str) -> tuple[DataFrame, DataFrame]:
    """Split the catalog into legacy and migrated entries, stripping the suffix from migrated table names."""
    name = col("table_name")
    legacy_name = left(name, length(name) - len(suffix))
    is_migrated = name.endswith(suffix)
    return catalog.filter(~is_migrated), catalog.filter(is_migrated).withColumn(
        "table_name", legacy_name
    )


def catalog_schema_drift(catalog: DataFrame, suffix: str) -> DataFrame:
    """Return `schema_diff` for each `table_name` on both sides. Metadata is compared as sorted `key=value` entries."""
    metadata_entries = transform(
        F.filter("metadata", lambda entry: entry.meta_key != GENERATED_ALIAS_KEY),
        lambda entry: concat_ws("", entry.meta_key, lit("="), entry.meta_value),
    )
    attributes = {
        "name": col("column_name"),
        "type": col("data_type"),
        "nullable": col("is_nullable").cast("string"),
        "metadata": concat_ws(";", sort_array(array_distinct(metadata_entries))),
    }
    sides = split_catalog(catalog.withColumns(attributes), suffix)
    tables = (
        union_sides(*sides, ["table_name"]).groupBy("table_name").agg(*side_counts())
    )
    unmatched_tables = tables.filter("least(n_expected, n_actual) = 0")
    return lookup_join(
        field_drift(*sides, ["table_name", "ordinal"]),
        unmatched_tables,
        ["table_name"],
        "anti",
    )


def catalog_compatibility(catalog: DataFrame, suffix: str) -> DataFrame:
    """Check, per legacy `table_name`, whether the migrated schema can hold the legacy data.

    Columns match by name, ignoring ASCII case. Counts the legacy columns with no match (`n_dropped`) or no match that
    is at least as nullable and as wide (`n_unsafe`), and the columns only in the migrated table (`n_added`). The
    `verdict` is `no_copy`, `no_legacy`, `breaking` or `compatible`.
    """
    normalized_name = translate(
        "column_name", string.ascii_uppercase, string.ascii_lowercase
    ).alias("name")
    type_stats = (
        union_sides(
            *split_catalog(catalog, suffix),
            ["table_name", "column_name", "data_type", "is_nullable"],
        )
        .groupBy("table_name", normalized_name, "data_type")
        .agg(
            *side_counts(),
            count_if(on_side(EXPECTED) & col("is_nullable")).alias("n_nullable"),
            bool_or(on_side(ACTUAL) & col("is_nullable")).alias("takes_nulls"),
        )
        .withColumn("width", _parse_numeric_type(col("data_type")))
    )

    # Only numeric types can be widened. There are few, so the list collected per name stays small for any catalog.
    numeric_types = collect_list(
        expr(
            "if(width IS NULL, NULL, struct(width, n_expected, n_nullable, n_actual, takes_nulls))"
        )
    )
    n_unsafe_without_widening = expr(
        "CASE WHEN takes_nulls THEN 0 WHEN n_actual > 0 THEN n_nullable ELSE n_expected END"
    )
    column_stats = type_stats.groupBy("table_name", "name").agg(
        F.sum("n_expected").alias("n_legacy"),
        F.sum("n_actual").alias("n_copy"),
        F.sum(when(isnull("width"), n_unsafe_without_widening).otherwise(0)).alias(
            "n_unsafe_others"
        ),
        numeric_types.alias("numbers"),
    )

    table_stats = (
        column_stats.withColumn(
            "n_unsafe",
            col("n_unsafe_others")
            + _count_incompatible_numeric_columns(col("numbers")),
        )
        .groupBy("table_name")
        .agg(
            expr("sum(n_legacy) > 0 AS has_legacy"),
            expr("sum(n_copy) > 0 AS has_copy"),
            expr("sum(if(n_copy = 0, n_legacy, 0)) AS n_dropped"),
            expr("sum(if(n_legacy = 0, n_copy, 0)) AS n_added"),
            expr("sum(if(n_copy > 0, n_unsafe, 0)) AS n_unsafe"),
        )
    )
    verdict = first_matching_label(
        {
            "no_copy": ~col("has_copy"),
            "no_legacy": ~col("has_legacy"),
            "breaking": expr("n_dropped + n_unsafe > 0"),
        },
        otherwise="compatible",
    )
    counts = (
        expr(f"if(has_legacy AND has_copy, {name}, NULL) AS {name}")
        for name in ("n_dropped", "n_added", "n_unsafe")
    )
    return table_stats.select("table_name", *counts, verdict.alias("verdict"))


def _parse_numeric_type(data_type: Column) -> Column:
    """Parse a numeric type into its `family` and its `whole` and `fraction` widths. Return null for other types."""
    precision, scale = (
        regexp_extract(data_type, DECIMAL_TYPE, group).try_cast("int")
        for group in (1, 2)
    )
    width = when(
        scale.isNotNull(),
        make_struct(family="decimal", whole=precision - scale, fraction=scale),
    )
    for family, type_names in WIDENING_FAMILIES.items():
        for rank, type_name in enumerate(type_names):
            width = width.when(
                data_type == type_name,
                make_struct(family=family, whole=rank, fraction=0),
            )
    return width


def _count_incompatible_numeric_columns(numeric_types: Column) -> Column:
    """Count the legacy columns in `numeric_types` with no migrated column that is at least as wide and as nullable."""

    def count_incompatible(legacy: Column) -> Column:
        compatible_types = F.filter(
            numeric_types,
            lambda migrated: (migrated.n_actual > 0)
            & (migrated.width.family == legacy.width.family)
            & (migrated.width.whole >= legacy.width.whole)
            & (migrated.width.fraction >= legacy.width.fraction),
        )
        return (
            when(exists(compatible_types, lambda migrated: migrated.takes_nulls), 0)
            .when(array_size(compatible_types) > 0, legacy.n_nullable)
            .otherwise(legacy.n_expected)
        )

    return aggregate(
        numeric_types,
        lit(0).cast("bigint"),
        lambda acc, legacy: acc + count_incompatible(legacy),
    )


def lineage_impact(catalog: DataFrame, suffix: str) -> DataFrame:
    """Return legacy tables that are broken or downstream of a broken one, with `hops` from the nearest (`cause_table`).

    A table is broken if it has no migrated copy, or if the copy differs in the position, name or type of a column.
    """
    legacy, migrated = split_catalog(catalog, suffix)
    field_columns = ["table_name", "ordinal", "column_name", "data_type"]
    tables = (
        union_sides(legacy, migrated, field_columns)
        .groupBy(*field_columns)
        .agg(*side_counts())
        .groupBy(col("table_name").alias("node"))
        .agg(
            expr(
                "bool_or(n_expected > 0) AND bool_or(least(n_expected, n_actual) = 0) AS is_broken"
            )
        )
    )
    broken = Lookup(tables.filter("is_broken").select("node"), ["node"])
    # The traversal only reaches legacy tables, so edges from other sources are never followed and need no filter.
    edges = broken.join(
        legacy.selectExpr("table_name AS node", "source_table AS via"), "anti"
    )
    return nearest_origins(broken.table, edges).toDF(
        "table_name", "hops", "cause_table"
    )


def validation_waves(catalog: DataFrame, suffix: str) -> DataFrame:
    """Return the `group_name`, `group_size` and 1-based cutover `wave` for each legacy `table_name`.

    A group is a strongly connected component of the lineage graph, named after the table that sorts first. Each group
    is scheduled one wave after its last upstream group. Sources that are not legacy tables in the catalog are ignored.
    """
    legacy, _ = split_catalog(catalog, suffix)
    edges = materialize(
        legacy.selectExpr("source_table AS via", "table_name AS node").distinct()
    )
    tables = edges.select("node").distinct()
    members = build_iteration_lookup(
        strongly_connected_components(edges), ["node"]
    ).join(tables, "left")
    members = members.selectExpr("node", "nvl(component, node) AS component")
    groups = members.groupBy("component").agg(
        F.min("node").alias("group_name"), count("*").alias("group_size")
    )
    table_groups = materialize(
        build_iteration_lookup(groups, ["component"])
        .join(members, "inner")
        .drop("component")
    )

    labelled_edges = label_endpoints(
        edges, build_iteration_lookup(table_groups.drop("group_size"), ["node"])
    )
    group_edges = materialize(
        labelled_edges.selectExpr("via_label AS via", "node_label AS node")
        .filter("via != node")
        .distinct()
    )
    root_groups = (
        table_groups.filter("node = group_name")
        .select("node")
        .subtract(group_edges.select("node").distinct())
    )
    waves = longest_paths(root_groups, group_edges).selectExpr(
        "node AS group_name", "hops + 1 AS wave"
    )
    return (
        build_iteration_lookup(waves, ["group_name"])
        .join(table_groups, "inner")
        .withColumnRenamed("node", "table_name")
    )
