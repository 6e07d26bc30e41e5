"""Apply, audit and infer column mappings between tables whose schema was changed intentionally."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    count,
    explode,
    expr,
    posexplode,
    when,
)

from tieout.functions.columns import (
    col,
    first_matching_label,
    explode_structs,
    quote_all,
    make_struct,
    get_column_type,
)
from tieout.functions.conversions import Conversion, plain_text
from tieout.operators.exact import exact_diff
from tieout.plans.scratch import materialize, small_table
from tieout.plans.sides import SIDES, on_side, union_sides

WORD_BITS = 64


@dataclass(frozen=True)
class ColumnMapping:
    """A mapping from legacy column `source` to migrated column `target`, applying `convert` if the type changed."""

    source: str
    target: str
    convert: Conversion | None = None

    def value(self) -> Column:
        """Return the expected value of the migrated column, computed from the legacy row."""
        return self.convert(col(self.source)) if self.convert else col(self.source)


def mapped_diff(
    expected: DataFrame, actual: DataFrame, mappings: Sequence[ColumnMapping]
) -> DataFrame:
    """Run `exact_diff` after renaming and converting the expected columns. Unmapped columns are ignored."""
    target_columns = [mapping.target for mapping in mappings]
    converted = expected.select(*(mapping.value() for mapping in mappings)).toDF(
        *target_columns
    )
    return exact_diff(converted, actual.select(*quote_all(target_columns)))


def cast_loss_audit(
    table: DataFrame, mappings: Sequence[ColumnMapping], key: str
) -> DataFrame:
    """Count rows per converted column and cast outcome: `was_null`, `lost`, `altered` or `kept`.

    A value is `kept` if a round-trip cast preserves it. The smallest `key` of each outcome is reported as an example.
    """

    def classify_cast(mapping: ColumnMapping) -> Column:
        original = col(mapping.source)
        converted = mapping.value()
        round_tripped = converted.try_cast(get_column_type(table, mapping.source))
        label = first_matching_label(
            {
                "was_null": original.isNull(),
                "lost": converted.isNull(),
                "kept": round_tripped == original,
            },
            "altered",
        )
        return make_struct(column_name=mapping.source, outcome=label)

    return (
        table.select(
            col(key).alias("key"),
            explode_structs(
                classify_cast(mapping) for mapping in mappings if mapping.convert
            ),
        )
        .groupBy("column_name", "outcome")
        .agg(count("*").alias("n_rows"), F.min("key").alias(f"example_{key}"))
    )


def infer_column_mapping(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """Match each `expected_column` to the `actual_column` with the most similar set of values, if any overlaps.

    Values are compared as plain text. `similarity` is the Jaccard index: `n_shared` divided by the number of distinct
    values in either column.
    """
    spark = expected.sparkSession
    overlaps = materialize(_count_value_overlaps(expected, actual))

    def count_distinct_values(side: str) -> DataFrame:
        return (
            overlaps.select(explode(side).alias(side), "n")
            .groupBy(side)
            .agg(F.sum("n").alias(f"size_{side}"))
        )

    def build_column_index(side: str, table: DataFrame) -> DataFrame:
        return small_table(
            spark, enumerate(table.columns), f"{side} int, {side}_column string"
        )

    # From here on, every DataFrame has at most one row per pair of columns.
    shared_counts = (
        overlaps.withColumn("expected", explode("expected"))
        .withColumn("actual", explode("actual"))
        .groupBy(*SIDES)
        .agg(F.sum("n").alias("n_shared"))
    )
    scored_pairs = (
        shared_counts.join(broadcast(count_distinct_values("expected")), "expected")
        .join(
            broadcast(
                count_distinct_values("actual").join(
                    build_column_index("actual", actual), "actual"
                )
            ),
            "actual",
        )
        .withColumn(
            "similarity", expr("n_shared / (size_expected + size_actual - n_shared)")
        )
    )
    best_matches = scored_pairs.groupBy("expected").agg(
        expr(
            "max_by(struct(actual_column, n_shared, similarity), struct(similarity, -actual)) AS best"
        )
    )
    return (
        build_column_index("expected", expected)
        .join(best_matches, "expected", "left")
        .select("expected_column", "best.*")
        .fillna(0)
    )


def _count_value_overlaps(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """Count distinct values (`n`), grouped by the exact `expected` and `actual` column positions they occur in."""

    def unpivot_values(table: DataFrame) -> DataFrame:
        string_values = array(
            *(plain_text(col(field.name), field.dataType) for field in table.schema)
        )
        return table.select(
            posexplode(string_values).alias("position", "value")
        ).filter("value IS NOT NULL")

    n_columns = max(len(expected.columns), len(actual.columns))
    position_bit = expr(f"shiftleft(1L, position % {WORD_BITS})")
    word_conditions = [
        expr(f"position div {WORD_BITS} = {word_index}")
        for word_index in range(n_columns // WORD_BITS + 1)
    ]
    bitmasks = (
        array(
            *(
                bit_or(when(on_side(side) & in_word, position_bit))
                for in_word in word_conditions
            )
        ).alias(side)
        for side in SIDES
    )
    position_exprs = (
        f"filter(sequence(0, {n_columns - 1}), p -> getbit({side}[int(p div {WORD_BITS})], p % {WORD_BITS}) = 1) AS {side}"
        for side in SIDES
    )
    distinct_values = (
        union_sides(unpivot_values(expected), unpivot_values(actual))
        .groupBy("value")
        .agg(*bitmasks)
    )
    return (
        distinct_values.groupBy(*SIDES)
        .agg(count("*").alias("n"))
        .selectExpr(*position_exprs, "n")
    )
