"""Sweep-line computation of the size of a maximum bipartite matching within tolerance on a single measure.

By Hall's theorem, the number of unmatched expected rows is the maximum, over sets of disjoint value ranges, of fully
contained tolerance intervals minus actual values. The ranges are chosen by a two-state dynamic program (inside or
outside a range). Its transitions are max-plus matrices, whose product is associative, so hot groups reduce in slices.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    collect_list,
    count_if,
    floor,
    greatest,
    inline,
    lit,
    sort_array,
    struct,
    when,
)

from tieout.functions.columns import col, quote_all, make_struct, get_column_type
from tieout.functions.digest import DIGEST_COLUMNS
from tieout.functions.neighbours import tolerance_interval
from tieout.functions.tolerance import Tolerance, is_finite
from tieout.plans.running import running_totals, running_total
from tieout.plans.sides import EXPECTED, on_side
from tieout.settings import SLICE_ROWS, get_setting

EVENTS = ("opens", "closes", "points")


def compute_sweep_totals(
    df: DataFrame, keys: Sequence[str], measure: str, tolerance: Tolerance
) -> DataFrame:
    """Compute per-key `running_totals` of `__opens`, `__closes` and `__points` over the unioned sides' finite values.

    Each expected value emits open and close events for its tolerance interval; each actual value emits a point event.
    """
    value = col(measure)
    data_type = get_column_type(df, measure)
    low, point, high = tolerance_interval(value, data_type, tolerance)
    interval = array(
        make_struct(__at=low, __event="opens"), make_struct(__at=high, __event="closes")
    )
    events = when(on_side(EXPECTED), interval).otherwise(
        array(make_struct(__at=point, __event="points"))
    )
    return running_totals(
        df.filter(is_finite(value, data_type)).select(*quote_all(keys), inline(events)),
        keys,
        ["__at"],
        {f"__{event}": count_if(F.col("__event") == event) for event in EVENTS},
    )


def match_by_sweep(df: DataFrame, measure: str, tolerance: Tolerance) -> DataFrame:
    """Return the maximum matching size (`n_paired`) of finite values within tolerance, per digest of a union."""
    entry_gain = (
        running_total("__points")
        - F.col("__points")
        - running_total("__opens")
        + F.col("__opens")
    )
    exit_gain = running_total("__closes") - running_total("__points")
    zero = lit(0).cast("bigint")
    # Maximum gain per transition: outside to outside, outside to inside, inside to outside, inside to inside.
    gains = array(greatest(entry_gain + exit_gain, zero), entry_gain, exit_gain, zero)
    slice_id = floor(
        sum(running_total(f"__{event}") for event in EVENTS)
        / get_setting(df.sparkSession, SLICE_ROWS)
    )
    transitions = compute_sweep_totals(
        df, DIGEST_COLUMNS, measure, tolerance
    ).withColumns({"gains": gains, "slice": slice_id})
    slices = transitions.groupBy(*DIGEST_COLUMNS, "slice").agg(
        _ordered_matrix_product("__at").alias("gains"), F.sum("__opens").alias("n")
    )
    return slices.groupBy(*DIGEST_COLUMNS).agg(
        (F.sum("n") - _ordered_matrix_product("slice")[0]).alias("n_paired")
    )


def _ordered_matrix_product(order_by: str) -> Column:
    def max_plus_multiply(left: Column, right: Column) -> Column:
        return array(
            *(
                greatest(left[i] + right[j], left[i + 1] + right[j + 2])
                for i in (0, 2)
                for j in (0, 1)
            )
        )

    # Null represents an impossible transition.
    identity = lit([0, None, None, 0]).cast("array<bigint>")
    return aggregate(
        sort_array(collect_list(struct(order_by, "gains")))["gains"],
        identity,
        max_plus_multiply,
    )
