"""Shared Spark session and fixtures for building small test DataFrames."""

from collections.abc import Iterator
from functools import partial

import pytest
from hypothesis import HealthCheck, settings
from pyspark.sql import SparkSession

from tieout.plans.scratch import small_table
from tieout.session import CHECKPOINT_DIR_KEY, session_builder
from tieout.settings import BROADCAST_BYTES, SLICE_ROWS, TILE_ROWS, configured

settings.register_profile(
    "spark",
    max_examples=6,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")

LARGE_TABLE_CONF = {SLICE_ROWS: 2, TILE_ROWS: 1, BROADCAST_BYTES: 0}


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = (
        session_builder("tieout-tests")
        # Retry failed tasks once to mimic cluster behaviour.
        .master("local[*,2]")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", "-XX:+UseParallelGC")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.showConsoleProgress", "false")
        # Use a time zone with daylight saving to expose unintended timestamp conversions.
        .config("spark.sql.session.timeZone", "America/New_York")
        .config(CHECKPOINT_DIR_KEY, str(tmp_path_factory.mktemp("shared")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def table(spark):
    """`table(rows, schema)` builds a DataFrame."""
    return partial(small_table, spark)


@pytest.fixture
def tables(table):
    """`tables(expected_rows, actual_rows, schema)` builds the expected and actual DataFrames."""
    return lambda expected, actual, schema="k string, x double": (
        table(expected, schema),
        table(actual, schema),
    )


@pytest.fixture(params=["small", "large"])
def both_plans(request, spark) -> Iterator[None]:
    """Run a test twice: with the default config, and with low thresholds that force the large-table query plans."""
    with configured(spark, LARGE_TABLE_CONF if request.param == "large" else {}):
        yield
