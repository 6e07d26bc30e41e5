"""Persist and track validation results across runs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import date_from_unix_date, lit, unix_date

from tieout.functions.columns import col, first_matching_label, quote, quote_all
from tieout.functions.times import truncate_to_day
from tieout.operators.exact import summarize_row_diff
from tieout.operators.keys import key_status
from tieout.sources.stored_table import StoredTable

STATUS_OK = "fine"


class DiscrepancyRegister:
    """Tracks every key that has mismatched in any run, to distinguish replication lag from persistent errors.

    `first_kind` and `latest_kind` hold the key's status in the first and latest runs: `missing`, `unexpected`,
    `changed` or `fine`. An entry's `state` is `resolved`, `new` or `open`.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]):
        self._table = StoredTable(spark, path)
        self._keys = keys

    def record_run(self, run_id: int, expected: DataFrame, actual: DataFrame) -> None:
        """Compare the tables and upsert the results. Run IDs must increase; repeating a run is a no-op."""
        keys = quote_all(self._keys)
        mismatches_df = key_status(expected, actual, self._keys).filter(
            "status != 'equal'"
        )
        if self._table.exists():
            entries_df = (
                mismatches_df.select(*keys, "status")
                .unionByName(
                    self.read().select(*keys, "first_kind"), allowMissingColumns=True
                )
                .groupBy(*keys)
                .agg(
                    F.max("first_kind").alias("first_kind"),
                    F.max("status").alias("latest_kind"),
                )
                .fillna(STATUS_OK, ["first_kind", "latest_kind"])
            )
        else:
            entries_df = mismatches_df.selectExpr(
                *keys, "status AS first_kind", "status AS latest_kind"
            )
        state = first_matching_label(
            {
                "resolved": F.col("latest_kind") == STATUS_OK,
                "new": F.col("first_kind") == STATUS_OK,
            },
            "open",
        )
        self._table.replace(entries_df.withColumn("state", state), version=run_id)

    def read(self) -> DataFrame:
        """Read the stored register."""
        return self._table.read()


class DailyReport:
    """Incremental report of the exact check's `n_missing` and `n_unexpected` counts per `day` of a time column."""

    def __init__(self, spark: SparkSession, path: str, time: str, day: str = "day"):
        self._table = StoredTable(spark, path)
        self._time = time
        self._day = day

    def check_all(self, expected: DataFrame, actual: DataFrame) -> None:
        """Compare the full tables and overwrite the report."""
        self._table.replace(self._check(expected, actual, rechecked=False))

    def recheck(
        self, expected: DataFrame, actual: DataFrame, touched: DataFrame
    ) -> None:
        """Recompute only the days present in `touched` and flag them as `rechecked`. Days now empty are removed."""
        # Safe to collect: at most one value per calendar day. Literal filters are pushed down, enabling file skipping.
        days = [
            day
            for (day,) in touched.select(unix_date(truncate_to_day(col(self._time))))
            .distinct()
            .collect()
        ]
        non_null_days = sorted(day for day in days if day is not None)
        min_date, max_date = (
            date_from_unix_date(lit(agg_fn(non_null_days, default=0)))
            for agg_fn in (min, max)
        )

        def filter_touched_days(
            df: DataFrame, time_column: str, include: bool = True
        ) -> DataFrame:
            day = truncate_to_day(col(time_column))
            is_touched = (
                col(time_column).isNotNull()
                & day.between(min_date, max_date)
                & unix_date(day).isin(non_null_days)
            )
            if None in days:
                is_touched |= col(time_column).isNull()
            return df.filter(is_touched if include else ~is_touched)

        rechecked_df = self._check(
            filter_touched_days(expected, self._time),
            filter_touched_days(actual, self._time),
            rechecked=True,
        )
        self._table.replace(
            filter_touched_days(self.read(), self._day, include=False).unionByName(
                rechecked_df
            )
        )

    def read(self) -> DataFrame:
        """Read the stored report."""
        return self._table.read()

    def _check(
        self, expected: DataFrame, actual: DataFrame, rechecked: bool
    ) -> DataFrame:
        daily_df = summarize_row_diff(
            expected, actual, [truncate_to_day(col(self._time)).alias(self._day)]
        )
        return daily_df.select(
            quote(self._day),
            "n_missing",
            "n_unexpected",
            lit(rechecked).alias("rechecked"),
        )
