"""Compare non-warehouse sample tables against copies with known faults injected by ID."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

import tieout
from tests.support import assert_rows_equal, data_dir
from tieout.sources.csv_export import read_csv, write_csv


@pytest.fixture
def source(spark) -> tieout.FolderSource:
    return tieout.FolderSource(spark, data_dir("sf0.01"))


def inject_drift(
    df: DataFrame, key_col: str, measure_col: str, category_col: str
) -> DataFrame:
    """Inject six fault types, each affecting one in every 100 IDs.

    The faults are a missing row, a measure change within tolerance, a measure change beyond tolerance,
    a null measure, a changed category and a duplicate row.
    """
    bucket = col(key_col) % 100
    value = col(measure_col)
    changes = {
        measure_col: when(bucket == 1, value + 0.004)
        .when(bucket == 2, value + 5)
        .when(bucket != 3, value),
        category_col: when(bucket == 4, "X").otherwise(col(category_col)),
    }
    return df.filter(bucket != 0).withColumns(changes).union(df.filter(bucket == 5))


def test_detects_injected_drift_in_orders(source):
    orders = source.read("orders")
    drifted_orders = inject_drift(orders, "o_orderkey", "o_totalprice", "o_orderstatus")
    assert tieout.basic_check(orders, drifted_orders).first().passed
    assert_rows_equal(
        tieout.missing_rows(orders, drifted_orders), orders.exceptAll(drifted_orders)
    )
    assert_rows_equal(
        tieout.unexpected_rows(orders, drifted_orders, distinct=True),
        drifted_orders.subtract(orders),
    )
    assert_rows_equal(
        tieout.approx_diff(orders, drifted_orders, keys=["o_orderkey"])
        .groupBy("status")
        .count(),
        [
            ("equal", 14_250),
            ("within_tolerance", 150),
            ("mismatch", 450),
            ("only_expected", 150),
            ("only_actual", 150),
        ],
    )
    assert_rows_equal(
        tieout.approx_diff(orders, drifted_orders).groupBy("status").count(),
        [
            ("equal", 14_159),
            ("within_tolerance", 149),
            ("mismatch", 393),
            ("only_expected", 299),
            ("only_actual", 299),
        ],
    )


def test_detects_injected_drift_in_customers(source):
    customers = source.read("customer")
    flags = tieout.tolerance_flags(
        customers, inject_drift(customers, "c_custkey", "c_acctbal", "c_mktsegment")
    )
    assert_rows_equal(
        flags.groupBy("c_acctbal_equal").count(),
        [(True, 1455), (False, 15), (None, 60)],
    )


def test_approx_diff_ignores_row_order_with_many_duplicate_keys(source):
    items = source.read("lineitem")
    assert_rows_equal(
        tieout.approx_diff(items, items.repartition(5)).groupBy("status").count(),
        [("equal", items.count())],
    )


@pytest.mark.parametrize("name", ["events", "documents", "embeddings"])
def test_csv_round_trip_preserves_microseconds_long_strings_and_vectors(
    spark, source, tmp_path, name
):
    df = source.read(name)
    write_csv(df, str(tmp_path))
    assert tieout.exact_diff(df, read_csv(spark, str(tmp_path), df.schema)).isEmpty()
