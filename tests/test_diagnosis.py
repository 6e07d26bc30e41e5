from datetime import datetime, timedelta
from decimal import Decimal

import pytest

from tests.support import INF, NAN, assert_rows_equal
from tieout.functions.tolerance import (
    absolute_tolerance,
    exact_match,
    relative_tolerance,
    time_tolerance,
)
from tieout.operators import cells, nested

# A nonexistent local time, 30 minutes into the daylight saving gap in the session time zone.
DST_GAP_TIME = datetime(2025, 3, 9, 2, 30, 0, 123456)


@pytest.fixture
def changed(tables):
    """Return a factory for expected and actual DataFrames with each case's old and new `value` and its index as `id`."""

    def build_tables(cases, data_type):
        rows_by_side = (
            [(index, case[side]) for index, case in enumerate(cases)] for side in (0, 1)
        )
        return tables(*rows_by_side, f"id int, value {data_type}")

    return build_tables


def expected_outcomes(cases) -> list[tuple]:
    return [(index, *case[2:]) for index, case in enumerate(cases) if case[2:]]


def test_cell_diff_compares_native_types_for_unique_keys_only(tables):
    expected = [
        (1, 2**60, None, DST_GAP_TIME),
        (2, 1, "a", None),
        (2, 1, "a", None),
        (3, 1, "a", None),
    ]
    actual = [(1, 2**60 + 1, "", None), (2, 5, "b", None)]
    dfs = tables(expected, actual, "id int, n bigint, note string, at timestamp_ntz")
    assert_rows_equal(
        cells.cell_diff(*dfs, ["id"]),
        [
            (1, "n", None, None, 2.0**60, 2.0**60, None, None),
            (1, "note", None, "", None, None, None, None),
            (1, "at", None, None, None, None, DST_GAP_TIME, None),
        ],
    )
    assert_rows_equal(
        cells.mismatch_patterns(*dfs, "id", "at"),
        [("n,note,at", 1, 1, DST_GAP_TIME, DST_GAP_TIME)],
    )


def test_mismatch_rates_and_tolerance_sweep(changed):
    dfs = changed(
        [
            (NAN, NAN),
            (None, None),
            (1.0, None),
            (None, 1.0),
            (1.0, 1.005),
            (1.0, 1.5),
            (1.0, NAN),
            (0.0, -0.0),
        ],
        "double",
    )
    assert_rows_equal(
        cells.column_mismatch_rates(*dfs, ["id"]), [("value", 3, 1, 1, 1, 2, 0.5)]
    )
    sweep_df = cells.tolerance_sweep(
        *dfs, ["id"], ["value"], [Decimal(0), Decimal("0.01"), Decimal(1)]
    )
    failure_counts = [(Decimal(0), 8, 5), (Decimal("0.01"), 8, 4), (Decimal(1), 8, 3)]
    assert_rows_equal(
        sweep_df,
        [(measure, *row) for measure in ("value", "any") for row in failure_counts],
    )


def test_reports_return_zero_counts_for_empty_input(changed):
    dfs = changed([], "double")
    assert_rows_equal(
        cells.column_mismatch_rates(*dfs, ["id"]), [("value", 0, 0, 0, 0, 0, None)]
    )
    assert_rows_equal(
        cells.tolerance_sweep(*dfs, ["id"], ["value"], [Decimal(1)]),
        [("value", 1, 0, 0), ("any", 1, 0, 0)],
    )


@pytest.mark.parametrize(
    ("rule", "data_type", "cases"),
    [
        (
            exact_match(),
            "string",
            [("a", "a"), (None, None), ("a", "A", False), ("", None, False)],
        ),
        (absolute_tolerance(1), "int", [(1, 2), (1, 3, False), (1, None, False)]),
        (
            relative_tolerance(0.5),
            "double",
            [
                (-4.0, -2.0),
                (2.0, 4.0, False),
                (INF, INF),
                (INF, 1.0, False),
                (NAN, 1.0, False),
            ],
        ),
        (
            time_tolerance(timedelta(milliseconds=1)),
            "timestamp_ntz",
            [
                (DST_GAP_TIME, DST_GAP_TIME - timedelta(microseconds=1000)),
                (DST_GAP_TIME, DST_GAP_TIME + timedelta(microseconds=1001), False),
                (DST_GAP_TIME, DST_GAP_TIME + timedelta(hours=1), False),
                (None, DST_GAP_TIME, False),
            ],
        ),
    ],
)
def test_rule_violations(changed, rule, data_type, cases):
    assert_rows_equal(
        cells.rule_violations(*changed(cases, data_type), ["id"], {"value": rule}),
        expected_outcomes(cases),
    )


def test_nested_differences_are_reported_by_path(changed):
    base = ((1.0, "x"), ["a", None, "a"])
    cases = [
        (base, ((1.005, "x"), base[1])),
        (((NAN, None), []), ((NAN, None), [])),
        (None, (None, None), "value", "null_mismatch"),
        (base, (None, base[1]), "value.spot", "null_mismatch"),
        (base, ((1.5, "x"), base[1]), "value.spot.lat", "changed"),
        (base, ((1.0, None), base[1]), "value.spot.city", "null_mismatch"),
        (base, (base[0], [None, "a", "a"]), "value.tags", "reordered"),
        (base, (base[0], [None, None, "a"]), "value.tags", "changed"),
        ((None, []), (None, None), "value.tags", "null_mismatch"),
    ]
    dfs = changed(
        cases, "struct<spot: struct<lat: double, city: string>, tags: array<string>>"
    )
    assert_rows_equal(
        nested.nested_field_diff(*dfs, ["id"], ["value"]), expected_outcomes(cases)
    )


def test_json_is_compared_by_content(changed):
    # Synthetic test data, including malformed JSON.
    cases = [
        (
            '{"a": 30, "b": {"x": "é", "y": null}}',
            '{"b":{"y":null,"x":"\\u00e9"},"a":3e1}',
            "equivalent",
            None,
        ),
        ('{"a": 1, "a": 2}', '{"a": 2}', "equivalent", None),
        (
            '{"b": 1, "a": [1, 2], "Z": "1"}',
            '{"b": true, "a": [2, 1], "Z": 1}',
            "different",
            "Z,a,b",
        ),
        ('{"a": 9007199254740993}', '{"a": 9007199254740992.0}', "different", "a"),
        ('{"": null}', "{}", "different", ""),
        *(
            ("{}", text, "unreadable", None)
            for text in (
                None,
                "",
                "[]",
                "{} x",
                "{'a': 1}",
                '{"a": NaN}',
                '{"a": 01}',
                '{"a": 1,}',
            )
        ),
    ]
    assert_rows_equal(
        nested.json_content_diff(*changed(cases, "string"), ["id"], "value"),
        expected_outcomes(cases),
    )


def test_json_diff_handles_deep_nesting(changed):
    def nest_json(inner: str, whitespace: str = "") -> str:
        return f'{{"a":{whitespace}[' * 12_000 + inner + "]}" * 12_000

    cases = [
        (nest_json('1, "]}"'), nest_json('1.0,"\\u005d}"', " "), "equivalent", None),
        (nest_json("1"), nest_json("true"), "different", "a"),
        (nest_json("[0]"), nest_json("[[]]"), "different", "a"),
        (nest_json("{}"), nest_json("[]"), "different", "a"),
        (nest_json("1"), nest_json("[1}"), "unreadable", None),
        (nest_json("1"), nest_json("1")[:-1], "unreadable", None),
    ]
    assert_rows_equal(
        nested.json_content_diff(*changed(cases, "string"), ["id"], "value"),
        expected_outcomes(cases),
    )
