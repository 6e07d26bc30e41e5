"""Aggregate reconciliation: compare row counts and sums between the two sides at several grains."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, count, expr, lit, row_number, when
from pyspark.sql.types import DecimalType, DoubleType

from tieout.functions.columns import (
    col,
    first_matching_label,
    explode_structs,
    quote,
    quote_all,
    make_struct,
    get_column_type,
)
from tieout.functions.digest import digests_match, with_digest
from tieout.functions.times import truncate_to_day, truncate_to_month
from tieout.functions.tolerance import (
    DEFAULT_TOLERANCE,
    MAX_PRECISION,
    Tolerance,
    values_match,
    is_floating,
)
from tieout.operators.keys import presence_rules
from tieout.plans.lookup import join_on_keys
from tieout.plans.sides import (
    IS_EXPECTED,
    SIDES,
    pair_columns,
    differs,
    on_side,
    pair_type,
    side_counts,
    side_sign,
    union_sides,
)

TOTAL_COLUMNS = ("n_expected", "n_actual", "amount_expected", "amount_actual")


def side_sums(df: DataFrame, column: str, prefix: str = "amount") -> list[Column]:
    """Build the sum expressions `<prefix>_expected` and `<prefix>_actual` for the unioned sides in `df`.

    Empty sums default to 0. Integers and decimals are summed exactly, with 38 digits of precision.
    """
    data_type = get_column_type(df, column)
    sum_type = (
        DoubleType()
        if is_floating(data_type)
        else DecimalType(MAX_PRECISION, getattr(data_type, "scale", 0))
    )
    value = col(column).cast(sum_type)
    zero = lit(0).cast(sum_type)
    return [
        coalesce(F.sum(when(on_side(side), value)), zero).alias(f"{prefix}_{side}")
        for side in SIDES
    ]


def _amounts_agree(totals: DataFrame, tolerance: Tolerance) -> Column:
    return values_match(*pair_columns("amount"), pair_type(totals, "amount"), tolerance)


def with_agreement(
    totals: DataFrame, tolerance: Tolerance = DEFAULT_TOLERANCE
) -> DataFrame:
    """Add `agrees` to a table of `TOTAL_COLUMNS`: true if the counts are equal and the amounts are within tolerance."""
    return totals.withColumn(
        "agrees", ~differs("n") & _amounts_agree(totals, tolerance)
    )


def control_totals(
    expected: DataFrame,
    actual: DataFrame,
    by: Sequence[str],
    time_col: str,
    amount_col: str,
    tolerance: Tolerance = DEFAULT_TOLERANCE,
) -> DataFrame:
    """Return `TOTAL_COLUMNS` and `agrees` per `by` group, `grain` (`day`, `month` or `all`) and `period_start`.

    The rows are aggregated once, by day; the coarser grains are rolled up from the daily totals.
    """
    unioned = union_sides(expected, actual, [*by, time_col, amount_col])
    daily_totals = unioned.groupBy(
        *quote_all(by), truncate_to_day(col(time_col)).alias("__day")
    ).agg(*side_counts(), *side_sums(unioned, amount_col))
    period_starts = {
        "day": F.col("__day"),
        "month": truncate_to_month(F.col("__day")),
        "all": lit(None).cast("date"),
    }
    totals = (
        daily_totals.select(
            "*",
            explode_structs(
                make_struct(grain=grain, period_start=start)
                for grain, start in period_starts.items()
            ),
        )
        .groupBy(*quote_all(by), "grain", "period_start")
        .agg(*(F.sum(name).alias(name) for name in TOTAL_COLUMNS))
    )
    return with_agreement(totals, tolerance)


def document_total_diff(
    expected: DataFrame,
    actual: DataFrame,
    document_keys: Sequence[str],
    line_id_col: str,
    quantity_col: str,
    amount_col: str,
    tolerance: Tolerance = DEFAULT_TOLERANCE,
) -> DataFrame:
    """Return `TOTAL_COLUMNS` and a `status` for documents (e.g. invoices) whose lines differ in id, quantity or amount.

    `status` is `totals_agree` if the totals still match, as when lines were only split or renumbered. Otherwise it is
    `totals_differ`, `missing` or `unexpected`.
    """
    line_columns = [line_id_col, quantity_col, amount_col]
    unioned = with_digest(
        union_sides(expected, actual, [*document_keys, *line_columns]), line_columns
    )
    totals = unioned.groupBy(*quote_all(document_keys)).agg(
        *side_counts(),
        *side_sums(unioned, amount_col),
        *side_sums(unioned, quantity_col, "__quantity"),
        digests_match(side_sign()).alias("__same_lines"),
    )
    totals_agree = ~differs("__quantity") & _amounts_agree(totals, tolerance)
    status = first_matching_label(
        {**presence_rules(), "totals_agree": totals_agree}, otherwise="totals_differ"
    )
    return totals.filter("NOT __same_lines").select(
        *quote_all(document_keys), *TOTAL_COLUMNS, status.alias("status")
    )


def variance_bridge(
    expected: DataFrame,
    actual: DataFrame,
    by: Sequence[str],
    keys: Sequence[str],
    amount_col: str,
    tolerance: Tolerance = DEFAULT_TOLERANCE,
) -> DataFrame:
    """Break down each `by` group's variance by `cause`, with its contribution (`effect`) and key count (`n_keys`).

    Causes are keys that are `missing` or `unexpected` in the whole table, have `moved_out` to or `moved_in` from other
    `by` groups, have `fewer_rows` or `more_rows`, or have an amount that `changed` or differs `within_tolerance`.
    The effects sum exactly to the variance, which also exposes systematic bias in differences within the tolerance.
    """
    unioned = union_sides(expected, actual, [*by, *keys, amount_col])
    totals = unioned.groupBy(*quote_all([*by, *keys])).agg(
        *side_counts(), *side_sums(unioned, amount_col)
    )
    # Each window partition has one row per `by` group, regardless of how many input rows the key has.
    key_window = Window.partitionBy(*quote_all(keys))
    has_fewer_rows = expr("n_actual < n_expected")
    has_more_rows = expr("n_actual > n_expected")
    cause = first_matching_label(
        {
            "missing": F.sum("n_actual").over(key_window) == 0,
            "unexpected": F.sum("n_expected").over(key_window) == 0,
            "moved_out": has_fewer_rows & bool_or(has_more_rows).over(key_window),
            "moved_in": has_more_rows & bool_or(has_fewer_rows).over(key_window),
            "fewer_rows": has_fewer_rows,
            "more_rows": has_more_rows,
            "within_tolerance": _amounts_agree(totals, tolerance),
        },
        otherwise="changed",
    )
    return (
        totals.withColumn("cause", cause)
        .filter(differs("amount"))
        .groupBy(*quote_all(by), "cause")
        .agg(
            count("*").alias("n_keys"),
            expr("sum(amount_actual - amount_expected) AS effect"),
        )
    )


def top_gaps(
    expected: DataFrame,
    actual: DataFrame,
    by: Sequence[str],
    entity_col: str,
    amount_col: str,
    n: int = 10,
    tolerance: Tolerance = DEFAULT_TOLERANCE,
) -> DataFrame:
    """Return each `by` group's top `n` entities by absolute variance, with their rank (`place`) and signed `gap`."""
    unioned = union_sides(expected, actual, [*by, entity_col, amount_col])
    totals = unioned.groupBy(*quote_all([*by, entity_col])).agg(
        *side_sums(unioned, amount_col)
    )
    # Spark applies the limit in every task before the shuffle, so no task has to collect an entire group.
    rank = row_number().over(
        Window.partitionBy(*quote_all(by)).orderBy(F.abs("gap").desc(), col(entity_col))
    )
    return (
        totals.filter(~_amounts_agree(totals, tolerance))
        .withColumn("gap", expr("amount_actual - amount_expected"))
        .select(
            *quote_all(by),
            rank.alias("place"),
            quote(entity_col),
            "amount_expected",
            "amount_actual",
            "gap",
        )
        .filter(F.col("place") <= n)
    )


def open_balance_diff(
    expected: DataFrame,
    actual: DataFrame,
    keys: Sequence[str],
    amount_col: str,
    tolerance: Tolerance = DEFAULT_TOLERANCE,
) -> DataFrame:
    """Return the keys whose balances (sums of signed entries) differ by more than the tolerance.

    `kind` is `reopened` if the expected balance is zero within the tolerance and the actual balance is not, `closed`
    for the reverse, and `shifted` otherwise.
    """
    unioned = union_sides(expected, actual, [*keys, amount_col])
    balances = unioned.groupBy(*quote_all(keys)).agg(
        *side_sums(unioned, amount_col, "balance")
    )
    data_type = pair_type(balances, "balance")
    expected_is_zero, actual_is_zero = (
        values_match(balance, lit(0).cast(data_type), data_type, tolerance)
        for balance in pair_columns("balance")
    )
    kind = first_matching_label(
        {
            "reopened": expected_is_zero & ~actual_is_zero,
            "closed": actual_is_zero & ~expected_is_zero,
        },
        otherwise="shifted",
    )
    return balances.filter(
        ~values_match(*pair_columns("balance"), data_type, tolerance)
    ).withColumn("kind", kind)


def running_balance_divergence(
    expected: DataFrame,
    actual: DataFrame,
    ledger_keys: Sequence[str],
    time_col: str,
    amount_col: str,
    tolerance: Tolerance = DEFAULT_TOLERANCE,
) -> DataFrame:
    """Return the ledgers whose end-of-day running balances diverge, with the first day, gap sizes and recovery status.

    Rows with a null time or amount are excluded. Rows are pre-aggregated by day, so a ledger's window partition has
    at most one row per day regardless of its volume.
    """
    unioned = union_sides(
        expected, actual, [*ledger_keys, time_col, amount_col]
    ).filter(col(time_col).isNotNull() & col(amount_col).isNotNull())
    running_window = (
        Window.partitionBy(*quote_all(ledger_keys))
        .orderBy("__day")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    balances = (
        unioned.groupBy(
            *quote_all(ledger_keys), truncate_to_day(col(time_col)).alias("__day")
        )
        .agg(*side_sums(unioned, amount_col))
        .withColumns(
            {
                f"amount_{side}": F.sum(f"amount_{side}").over(running_window)
                for side in SIDES
            }
        )
    )
    return (
        balances.withColumn("__gap", expr("amount_actual - amount_expected"))
        .withColumn("__off", ~_amounts_agree(balances, tolerance))
        .groupBy(*quote_all(ledger_keys))
        .agg(
            expr("min(if(__off, __day, NULL)) AS first_off_day"),
            expr("count_if(__off) AS n_off_days"),
            expr("max(abs(__gap)) AS largest_gap"),
            expr("max_by(__gap, __day) AS final_gap"),
            expr("NOT max_by(__off, __day) AS recovered"),
        )
        .filter("n_off_days > 0")
    )


def report_parity(
    facts: tuple[DataFrame, DataFrame],
    dimensions: tuple[DataFrame, DataFrame],
    join_key: str,
    by_dimension: Sequence[str],
    by_fact: Sequence[str],
    amount_col: str,
    tolerance: Tolerance = DEFAULT_TOLERANCE,
) -> DataFrame:
    """Compare expected and actual `TOTAL_COLUMNS` for a report that left-joins facts to a dimension.

    Duplicate dimension rows fan out their facts, as they would in the real report. Both tables are pre-aggregated,
    so a hot key contributes only a few subtotals to the join.
    """
    unioned = union_sides(*facts, [join_key, *by_fact, amount_col])
    subtotals = unioned.groupBy(IS_EXPECTED, *quote_all([join_key, *by_fact])).agg(
        *side_counts(), *side_sums(unioned, amount_col)
    )
    dimension_groups = union_sides(*dimensions, [join_key, *by_dimension]).groupBy(
        IS_EXPECTED, *quote_all([join_key, *by_dimension])
    )
    joined = subtotals.join(
        dimension_groups.agg(count("*").alias("__copies")),
        [IS_EXPECTED, join_key],
        "left",
    )
    totals = joined.groupBy(*quote_all([*by_dimension, *by_fact])).agg(
        *(
            expr(f"sum({total} * nvl(__copies, 1)) AS {total}")
            for total in TOTAL_COLUMNS
        )
    )
    return with_agreement(totals, tolerance)


def orphan_diff(
    children: tuple[DataFrame, DataFrame],
    parents: tuple[DataFrame, DataFrame],
    keys: Sequence[str],
) -> DataFrame:
    """Return the foreign keys that are orphaned on at least one side, with the number of orphaned rows on each.

    `kind` is `introduced` if only actual has orphans, `gone` if only expected does, and `inherited` if both do.
    """
    parent_counts = (
        union_sides(*parents, keys)
        .groupBy(*quote_all(keys))
        .agg(*side_counts("__parents"))
    )
    child_counts = (
        union_sides(*children, keys)
        .dropna(subset=quote_all(keys))
        .groupBy(*quote_all(keys))
        .agg(*side_counts("__children"))
    )
    orphans = join_on_keys(child_counts, parent_counts, keys, "left").selectExpr(
        *quote_all(keys),
        *(
            f"if(__parents_{side} > 0, 0, __children_{side}) AS n_orphans_{side}"
            for side in SIDES
        ),
    )
    kind = first_matching_label(
        {
            "introduced": expr("n_orphans_expected = 0"),
            "gone": expr("n_orphans_actual = 0"),
        },
        otherwise="inherited",
    )
    return orphans.filter("n_orphans_expected + n_orphans_actual > 0").withColumn(
        "kind", kind
    )
