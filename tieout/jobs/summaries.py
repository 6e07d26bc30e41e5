"""Compute and store summaries independently on each system, so only the summaries need to be transferred."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from tieout.plans.sides import ACTUAL, EXPECTED
from tieout.session import run_concurrently
from tieout.sources import files
from tieout.sources.stored_table import StoredTable

Summarize = Callable[[DataFrame], DataFrame]


def store_summary(table: DataFrame, summarize: Summarize, path: str) -> DataFrame:
    """Overwrite the stored table at `path` with a summary of `table`, and return the stored result."""
    summary_table = StoredTable(table.sparkSession, path)
    summary_table.replace(summarize(table))
    return summary_table.read()


def store_summaries(
    expected: DataFrame, actual: DataFrame, summarize: Summarize, folder: str
) -> list[DataFrame]:
    """Run `store_summary` on both sides, writing to the `expected` and `actual` subfolders of `folder`."""
    sides = {EXPECTED: expected, ACTUAL: actual}
    tasks = [
        partial(store_summary, table, summarize, files.child_path(folder, side))
        for side, table in sides.items()
    ]
    return run_concurrently(expected.sparkSession, tasks)
