"""Test that query planning stays fast when expressions are generated for wide tables."""

import time

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

import tieout
from tieout.operators import cells, changes, keys, profiles, sketches

N_COLUMNS = 120
MEASURES = [f"c{index}" for index in range(0, N_COLUMNS, 2)]
TIMEOUT_SECONDS = 60


@pytest.fixture(scope="module")
def sides(spark, tmp_path_factory):
    """Return two 50-row Parquet tables with alternating double and string columns, differing in one value."""
    folder = tmp_path_factory.mktemp("wide")
    column_exprs = (
        f"{'string' if index % 2 else 'double'}(id + {index}) AS c{index}"
        for index in range(N_COLUMNS)
    )
    expected = spark.range(50, numPartitions=1).selectExpr("id", *column_exprs)
    expected.write.parquet(f"{folder}/expected")
    expected.withColumn("c0", expr("if(id = 7, -1, c0)")).write.parquet(
        f"{folder}/actual"
    )
    return spark.read.parquet(f"{folder}/expected"), spark.read.parquet(
        f"{folder}/actual"
    )


@pytest.mark.parametrize(
    ("check", "arguments", "n_rows"),
    [
        (tieout.mismatch_sample, [], 2),
        (tieout.violations, [], 1),
        (tieout.matches, [], 49),
        (tieout.keyed_diff, [["id"]], 1),
        (tieout.validate_pair, [], 4),
        (cells.cell_diff, [["id"]], 1),
        (cells.column_mismatch_rates, [["id"]], N_COLUMNS),
        (keys.key_status, [["id"]], 50),
        (changes.repair_changeset, [["id"], MEASURES], 1),
        (profiles.column_profile_diff, [], 4 + N_COLUMNS // 2 * 9),
        (sketches.approx_distinct_diff, [], 1 + N_COLUMNS),
    ],
)
def test_check_and_downstream_join_finish_within_timeout(
    spark, sides, check, arguments, n_rows
):
    start = time.monotonic()
    result = check(*sides, *arguments)
    waived_df = spark.range(1).toDF("waived")
    assert (
        len(
            result.join(
                waived_df, F.hash(result[0]) == waived_df.waived, "anti"
            ).collect()
        )
        == n_rows
    )
    assert time.monotonic() - start < TIMEOUT_SECONDS
