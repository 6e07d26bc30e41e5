"""Materialize intermediate results for reuse, and build small DataFrames from Python values."""

from collections.abc import Iterable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from tieout.session import new_scratch_path
from tieout.sources import files

_cleanup: ContextVar[ExitStack | None] = ContextVar("cleanup", default=None)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the intermediate results written by operators inside this context when it exits.

    Without a scope, they are kept until the application ends. Write or collect operator results before exiting.
    """
    with ExitStack() as cleanup:
        cleanup.callback(_cleanup.reset, _cleanup.set(cleanup))
        yield


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to shared storage as Parquet and read it back, so the result survives executor loss.

    This truncates the lineage like a checkpoint, and also gives downstream steps accurate sizes and column pruning.
    Each call writes a new directory, deleted when the enclosing `scratch_scope` exits or, without one, at shutdown.
    """
    spark = rows.sparkSession
    scratch_dir = new_scratch_path(spark, "scratch")
    rows.write.parquet(scratch_dir)
    file_system, path = files.resolve_hadoop_path(spark, scratch_dir)
    if cleanup := _cleanup.get():
        cleanup.callback(lambda: file_system.delete(path, True))
    else:
        file_system.deleteOnExit(path)
    return spark.read.schema(rows.schema).parquet(files.escape_glob(scratch_dir))


def materialize_and_measure(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `rows` and return the result along with the value of each named aggregate computed over it."""
    materialized = materialize(rows)
    return materialized, dict(
        zip(aggregates, materialized.agg(*aggregates.values()).collect()[0])
    )


def small_table(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow to avoid starting Python workers."""
    spark_schema = StructType.fromDDL(schema)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(spark_schema.names, row)) for row in rows],
        to_arrow_schema(spark_schema),
    )
    return spark.createDataFrame(arrow_table, spark_schema)


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union all `tables` by column name."""
    return reduce(DataFrame.unionByName, tables)
