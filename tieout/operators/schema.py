"""Schema comparison by field order, name, type, nullability and metadata."""

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct, when
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from tieout.functions.columns import explode_structs, quote_all, make_struct
from tieout.plans.scratch import small_table
from tieout.plans.sides import SIDES, pair_columns, differs, on_side, union_sides

ATTRIBUTES = ("name", "type", "nullable", "metadata")

# Spark sets this metadata key on columns with auto-generated names, such as an aggregate without an alias.
GENERATED_ALIAS_KEY = "__autoGeneratedAlias"


class SchemaMismatch(ValueError):
    """Raised when two tables cannot be compared because their schemas differ."""


@dataclass(frozen=True)
class SchemaRules:
    """Options for which differences a schema comparison ignores, at any nesting depth.

    Stored tables read back as nullable, so comparing one with a computed table often needs `ignore_nullable`.
    """

    ignore_nullable: bool = False
    ignore_metadata: bool = False

    def describe(self, schema: StructType) -> list[tuple[int, str, str, str, str]]:
        """Return each field's 1-based ordinal and its `ATTRIBUTES` as strings. These define schema equality."""
        return [
            (
                ordinal,
                field.name,
                self._type_text(field.dataType),
                str(field.nullable or self.ignore_nullable).lower(),
                self._metadata_text(
                    {
                        key: value
                        for key, value in field.metadata.items()
                        if key != GENERATED_ALIAS_KEY
                    }
                ),
            )
            for ordinal, field in enumerate(schema, start=1)
        ]

    def _type_text(
        self, data_type: DataType, nullable: bool = True, metadata: dict | None = None
    ) -> str:
        """Format a type like `simpleString`, adding the nested nullability (`!` for not null) and metadata it omits."""
        if isinstance(data_type, StructType):
            fields = (
                f"{f.name}:{self._type_text(f.dataType, f.nullable, f.metadata)}"
                for f in data_type
            )
            text = f"struct<{','.join(fields)}>"
        elif isinstance(data_type, ArrayType):
            text = f"array<{self._type_text(data_type.elementType, data_type.containsNull)}>"
        elif isinstance(data_type, MapType):
            value_type_text = self._type_text(
                data_type.valueType, data_type.valueContainsNull
            )
            text = f"map<{self._type_text(data_type.keyType)},{value_type_text}>"
        else:
            text = data_type.simpleString()
        if not nullable and not self.ignore_nullable:
            text += "!"
        if metadata and not self.ignore_metadata:
            text += self._metadata_text(metadata)
        return text

    def _metadata_text(self, metadata: dict) -> str:
        effective_metadata = {} if self.ignore_metadata else metadata
        return json.dumps(
            effective_metadata,
            sort_keys=True,
            separators=(",", ":"),
            ensure_ascii=False,
        )


STRICT = SchemaRules()


def schemas_equal(
    expected: DataFrame, actual: DataFrame, rules: SchemaRules = STRICT
) -> bool:
    """Return whether the two schemas match, without reading any rows."""
    return rules.describe(expected.schema) == rules.describe(actual.schema)


def require_same_schema(
    expected: DataFrame, actual: DataFrame, rules: SchemaRules = STRICT
) -> None:
    """Raise `SchemaMismatch` listing the mismatched fields if the two schemas differ."""
    mismatched_fields = set(rules.describe(expected.schema)) ^ set(
        rules.describe(actual.schema)
    )
    if mismatched_fields:
        names = dict.fromkeys(name for _, name, *_ in sorted(mismatched_fields))
        raise SchemaMismatch(f"Schemas differ in {', '.join(names)}")


def schema_diff(
    expected: DataFrame, actual: DataFrame, rules: SchemaRules = STRICT
) -> DataFrame:
    """Return one row per `ordinal` and `attribute` that differs, with both values, or no rows if the schemas match.

    Fields are compared by position rather than name, so a moved column is reported at every position it affects.
    """
    ddl_schema = "ordinal int, " + ", ".join(
        f"{attribute} string" for attribute in ATTRIBUTES
    )
    field_dfs = [
        small_table(df.sparkSession, rules.describe(df.schema), ddl_schema)
        for df in (expected, actual)
    ]
    return field_drift(*field_dfs, position=["ordinal"])


def field_drift(
    expected_fields: DataFrame, actual_fields: DataFrame, position: Sequence[str]
) -> DataFrame:
    """Compare the `ATTRIBUTES` of two tables that describe one field per row, keyed by the `position` columns.

    A position present on only one side produces a single row with attribute `presence` and that side's field name.
    """
    changed_fields_df = (
        union_sides(expected_fields, actual_fields, [*position, *ATTRIBUTES])
        .groupBy(*quote_all(position))
        .agg(
            *(
                F.min(when(on_side(side), struct(*ATTRIBUTES))).alias(f"field_{side}")
                for side in SIDES
            )
        )
        .filter(differs("field"))
    )
    expected, actual = pair_columns("field")
    comparisons = [
        make_struct(
            attribute=attribute,
            expected_value=expected[source],
            actual_value=actual[source],
        )
        for attribute, source in [("presence", "name"), *zip(ATTRIBUTES, ATTRIBUTES)]
    ]
    is_unmatched = (expected.isNull() | actual.isNull()).alias("one_sided")
    return (
        changed_fields_df.select(
            *quote_all(position), is_unmatched, explode_structs(comparisons)
        )
        .filter(
            "one_sided = (attribute = 'presence') AND expected_value IS DISTINCT FROM actual_value"
        )
        .drop("one_sided")
    )
