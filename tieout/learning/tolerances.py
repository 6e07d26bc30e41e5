"""Learn comparison tolerances from reviewer verdicts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, min_by, struct

from tieout.functions.columns import explode_structs, quote_all, make_struct
from tieout.functions.tolerance import (
    DEFAULT_TOLERANCE,
    Tolerance,
    difference,
    is_finite,
    within_tolerance,
)
from tieout.operators.causes import Segments, changed_by_segment
from tieout.operators.verdicts import deciding_verdicts
from tieout.plans.lookup import Lookup, join_on_keys
from tieout.plans.running import group_total, running_totals, running_total
from tieout.plans.scratch import materialize
from tieout.plans.sides import pair_columns, pair_type


def learned_tolerances(
    expected: DataFrame,
    actual: DataFrame,
    reviews_df: DataFrame,
    keys: Sequence[str],
    measure: str,
    by: Segments,
    default: Tolerance = DEFAULT_TOLERANCE,
) -> DataFrame:
    """Find the smallest `learned_tolerance` per segment that misclassifies the fewest reviewed changes to `measure`.

    Also returns `n_examples` and the misclassification counts for the learned tolerance (`n_errors`) and for `default`
    (`n_errors_default`). Zero and every observed absolute difference are evaluated as thresholds in a single pass.
    """
    verdicts = Lookup(deciding_verdicts(reviews_df, keys), keys)
    changes_df = changed_by_segment(
        verdicts.narrow(expected), verdicts.narrow(actual), keys, [measure], by
    )
    (expected_value, actual_value), data_type = pair_columns(measure), pair_type(
        changes_df, measure
    )
    labeled_df = join_on_keys(
        changes_df.filter(
            is_finite(expected_value, data_type) & is_finite(actual_value, data_type)
        ),
        verdicts.table,
        keys,
        "inner",
    )

    is_defect = col("is_defect")
    example = make_struct(
        __gap=F.abs(difference(expected_value, actual_value, data_type)),
        __defect=is_defect,
        __default_errs=within_tolerance(
            expected_value, actual_value, data_type, default
        )
        == is_defect,
    )
    zero_threshold = make_struct(__gap=0, __defect=None, __default_errs=None)
    thresholds_df = running_totals(
        materialize(
            labeled_df.select(
                *quote_all(by), explode_structs([example, zero_threshold])
            )
        ),
        list(by),
        ["__gap"],
        {
            "__benign": expr("count_if(NOT __defect)"),
            "__defects": count_if("__defect"),
            "__default_errors": count_if("__default_errs"),
        },
    )
    n_errors = (
        running_total("__defects") + group_total("__benign") - running_total("__benign")
    )
    return thresholds_df.groupBy(*quote_all(by)).agg(
        min_by("__gap", struct(n_errors, "__gap")).alias("learned_tolerance"),
        expr("sum(__benign + __defects) AS n_examples"),
        F.min(n_errors).alias("n_errors"),
        F.sum("__default_errors").alias("n_errors_default"),
    )
