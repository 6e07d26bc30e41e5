import random
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from tests.support import NAN, assert_rows_equal
from tieout.functions.conversions import (
    digits_as_int,
    iso_date,
    plain_text,
    rounded_decimal,
)
from tieout.operators import catalog
from tieout.operators.conversion import (
    ColumnMapping,
    cast_loss_audit,
    infer_column_mapping,
    mapped_diff,
)
from tieout.settings import BROADCAST_BYTES, configured

CATALOG_SCHEMA = (
    "table_name string, ordinal int, column_name string, data_type string, is_nullable boolean,"
    " metadata array<struct<meta_key: string, meta_value: string>>, source_table string"
)


@pytest.mark.parametrize(
    ("convert", "data_type", "accepted", "refused"),
    [
        (
            iso_date,
            "string",
            {"2024-02-29": date(2024, 2, 29), "0001-01-01": date(1, 1, 1)},
            [
                "2025-02-29",
                "0000-01-01",
                "2025-1-01",
                " 2025-01-01",
                "2025-01-01\n",
                "2025-01-01T00",
                "",
            ],
        ),
        (
            digits_as_int,
            "string",
            {"007": 7, "999999999": 999999999},
            ["0000000001", "+1", "1 ", "1\n", "١", "1.0", ""],
        ),
        (
            rounded_decimal(4, 2),
            "decimal(9,4)",
            {Decimal("-1.005"): Decimal("-1.01")},
            [Decimal("99.995")],
        ),
    ],
)
def test_conversions_are_strict(table, convert, data_type, accepted, refused):
    cases = accepted | dict.fromkeys([*refused, None])
    assert_rows_equal(
        table(zip(cases), f"value {data_type}").select("value", convert(col("value"))),
        cases.items(),
    )


def test_formats_numbers_as_plain_text(table):
    df = table(
        [(Decimal(300), 1e7), (Decimal("-0.00000001"), 0.25), (Decimal(0), NAN)],
        "d decimal(20,10), x double",
    )
    result = df.select(
        *(plain_text(col(field.name), field.dataType) for field in df.schema)
    )
    assert_rows_equal(
        result, [("300", "10000000"), ("-0.00000001", "0.25"), ("0", "NaN")]
    )


def test_applies_column_mappings_and_audits_cast_loss(table):
    legacy_df = table(
        [(1, "7"), (2, "07"), (3, "x"), (4, None), (5, "0")], "id int, batch string"
    )
    mappings = [
        ColumnMapping("id", "id"),
        ColumnMapping("batch", "batch_no", digits_as_int),
    ]
    migrated_df = table(
        [(7, 1, "x"), (7, 2, "x"), (None, 3, "x"), (None, 4, "x")],
        "batch_no int, id int, job string",
    )
    assert_rows_equal(
        mapped_diff(legacy_df, migrated_df, mappings), [(5, 0, "expected", 1)]
    )
    assert_rows_equal(
        cast_loss_audit(legacy_df, mappings, "id"),
        [
            ("batch", "kept", 2, 1),
            ("batch", "altered", 1, 2),
            ("batch", "lost", 1, 3),
            ("batch", "was_null", 1, 4),
        ],
    )


def test_infers_column_mapping_from_values_in_wide_tables(table):
    legacy_df = table(
        [(Decimal("12.50"), "x", None), (Decimal(300), "y", None)],
        "amount decimal(9,2), lost string, void int",
    )
    padding = ", ".join(f"pad_{index} int" for index in range(70))
    migrated_df = table(
        [(*[None] * 70, text, text) for text in ("12.5", "300", "7")],
        f"{padding}, total string, twin string",
    )
    assert_rows_equal(
        infer_column_mapping(legacy_df, migrated_df),
        [("amount", "total", 2, 2 / 3), ("lost", None, 0, 0.0), ("void", None, 0, 0.0)],
    )


def make_catalog_row(
    table_name,
    ordinal=1,
    name="id",
    data_type="int",
    nullable=True,
    metadata=None,
    source=None,
) -> tuple:
    return table_name, ordinal, name, data_type, nullable, metadata, source


def test_detects_catalog_schema_drift(table):
    rows = [
        make_catalog_row(
            "same", metadata=[("b", "2"), ("a", None), ("a", ""), (None, "x"), None]
        ),
        make_catalog_row(
            "same_new",
            metadata=[("a", ""), ("__autoGeneratedAlias", "true"), ("b", "2")],
        ),
        make_catalog_row("drift", metadata=[("b", "2"), ("a", "1")]),
        make_catalog_row("drift_new", name="ID", nullable=False),
        make_catalog_row("drift_new", 2, "extra"),
        make_catalog_row("alone"),
        make_catalog_row("drift_new_new", name="other"),
    ]
    assert_rows_equal(
        catalog.catalog_schema_drift(table(rows, CATALOG_SCHEMA), "_new"),
        [
            ("drift", 1, "name", "id", "ID"),
            ("drift", 1, "nullable", "true", "false"),
            ("drift", 1, "metadata", "a=1;b=2", ""),
            ("drift", 2, "presence", None, "extra"),
        ],
    )


def test_catalog_compatibility(table):
    type_changes = [
        ("tinyint", "bigint", 0),
        ("bigint", "int", 1),
        ("float", "double", 0),
        ("int", "double", 1),
        ("decimal(12,2)", "decimal(14,4)", 0),
        ("decimal(12,2)", "decimal(12,4)", 1),
        ("date", "string", 1),
    ]
    rows = [
        make_catalog_row(f"t{i}{suffix}", data_type=case[side])
        for i, case in enumerate(type_changes)
        for side, suffix in enumerate(["", "_new"])
    ]
    rows += [
        make_catalog_row("strict", data_type="date"),
        make_catalog_row("strict_new", data_type="date", nullable=False),
    ]
    rows += [
        make_catalog_row("twins"),
        make_catalog_row("twins_new", name="ID", data_type="bigint"),
        make_catalog_row("twins_new", 2, "Id", nullable=False),
    ]
    rows += [
        make_catalog_row("accent", name="é"),
        make_catalog_row("accent_new", name="É"),
        make_catalog_row("alone"),
        make_catalog_row("stray_new"),
    ]
    assert_rows_equal(
        catalog.catalog_compatibility(table(rows, CATALOG_SCHEMA), "_new"),
        [
            *(
                (f"t{i}", 0, 0, n, "breaking" if n else "compatible")
                for i, (*_, n) in enumerate(type_changes)
            ),
            ("strict", 0, 0, 1, "breaking"),
            ("twins", 0, 0, 0, "compatible"),
            ("accent", 1, 1, 0, "breaking"),
            ("alone", None, None, None, "no_copy"),
            ("stray", None, None, None, "no_legacy"),
        ],
    )


def test_lineage_impact_propagates_only_through_legacy_tables(table):
    sources_by_table = {
        "mid": ["b", "a", "end"],
        "end": ["mid"],
        "safe": ["a_new", "stray", None],
    }
    rows = [
        make_catalog_row(name + suffix, i, source=source)
        for name, sources in sources_by_table.items()
        for i, source in enumerate(sources)
        for suffix in ("", "_new")
    ]
    rows += [
        make_catalog_row("a"),
        make_catalog_row("a_new", data_type="bigint"),
        make_catalog_row("b", source="a"),
        make_catalog_row("stray_new", source="a"),
    ]
    assert_rows_equal(
        catalog.lineage_impact(table(rows, CATALOG_SCHEMA), "_new"),
        [
            ("a", 0, "a"),
            ("b", 0, "b"),
            ("mid", 1, "a"),
            ("end", 2, "a"),
        ],
    )


def test_validation_waves_match_reference_with_long_and_nested_cycles(table):
    rng = random.Random(1)
    edges = {(f"t{rng.randrange(120)}", f"t{rng.randrange(120)}") for _ in range(150)}
    edges |= {(f"ring{n}", f"ring{(n + 1) % 90}") for n in range(90)} | {
        ("t1", "ring5"),
        ("ring7", "pair0"),
    }
    edges |= {(f"pair{n}", f"pair{n + 1}") for n in range(19)} | {
        (f"pair{n + 1}", f"pair{n}") for n in range(0, 20, 2)
    }
    names = {name for edge in edges for name in edge} | {"alone"}
    reachable = {name: {name} for name in names}
    for _ in names:
        for source, target in edges:
            reachable[source] |= reachable[target]
    components = {
        name: {other for other in reachable[name] if name in reachable[other]}
        for name in names
    }
    waves = dict.fromkeys(names, 1)
    for _ in names:
        for source, target in edges:
            waves[target] = max(
                waves[target], waves[source] + (source not in components[target])
            )

    rows = [make_catalog_row(target, source=source) for source, target in edges] + [
        make_catalog_row(name) for name in names
    ]
    rows += [
        make_catalog_row("alone", source=source)
        for source in ("alone", "dropped", "t1_new")
    ] + [make_catalog_row("t1_new")]
    assert_rows_equal(
        catalog.validation_waves(table(rows, CATALOG_SCHEMA), "_new"),
        [
            (name, min(components[name]), len(components[name]), waves[name])
            for name in names
        ],
    )


def test_validation_waves_do_not_broadcast_graph_on_every_iteration(
    spark, table, monkeypatch
):
    rows = [
        make_catalog_row(f"{n}{target}", source=f"{n}{source}")
        for n in range(200)
        for source, target in ("ab", "ba", "bc")
    ]
    original_broadcast = broadcast
    broadcast_counts = []
    monkeypatch.setattr(
        F,
        "broadcast",
        lambda df: broadcast_counts.append(df.count()) or original_broadcast(df),
    )
    with configured(spark, {BROADCAST_BYTES: 100_000}):
        assert_rows_equal(
            catalog.validation_waves(table(rows, CATALOG_SCHEMA), "_new"),
            [(f"{n}{name}", f"{n}a", 2, 1) for n in range(200) for name in "ab"]
            + [(f"{n}c", f"{n}c", 1, 2) for n in range(200)],
        )
    assert sum(broadcast_counts) < len(rows)
