"""Results must be deterministic regardless of input row order or task retries."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame

import tieout
from tests.support import assert_rows_equal
from tieout.operators.changes import repair_changeset
from tieout.settings import BROADCAST_BYTES, SLICE_ROWS, TILE_ROWS, configured


def unreliable(rows: DataFrame) -> DataFrame:
    """Randomize row order on every read and fail each task halfway through its first attempt."""

    def read_partition(batches):
        partition = pa.Table.from_batches(batches)
        permuted = partition.take(np.random.default_rng().permutation(len(partition)))
        yield from permuted[: len(partition) // 2].to_batches()
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")
        yield from permuted[len(partition) // 2 :].to_batches()

    return rows.mapInArrow(read_partition, rows.schema)


@pytest.mark.parametrize(
    ("check", "options"),
    [
        (tieout.approx_diff, {"keys": ["k"]}),
        (tieout.tolerance_flags, {"keys": ["k"], "both_sides": True}),
        (tieout.violation_counts, {"keys": ["k"], "measure": "x"}),
        (repair_changeset, {"keys": ["k"], "measures": ["x"]}),
    ],
)
def test_sampled_plans_are_deterministic_under_reordering_and_task_retries(
    spark, check, options
):
    dfs = [
        spark.range(n_rows, numPartitions=2).selectExpr(
            "if(id % 3 = 0, -1, id) AS k", f"id % {period} / 100 AS x"
        )
        for n_rows, period in ((600, 97), (500, 89))
    ]
    expected_result = check(*dfs, **options).collect()
    with configured(spark, {SLICE_ROWS: 64, TILE_ROWS: 40, BROADCAST_BYTES: 0}):
        assert_rows_equal(check(*map(unreliable, dfs), **options), expected_result)
