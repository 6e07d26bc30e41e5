"""Key-level comparisons that detect missing, unexpected, duplicated, rekeyed and changed records."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    bool_or,
    count,
    count_if,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from tieout.functions.columns import (
    col,
    first_matching_label,
    other_columns,
    quote_all,
    get_column_type,
)
from tieout.functions.digest import (
    DIGEST_COLUMNS,
    digests_match,
    value_hash,
    with_digest,
)
from tieout.plans.hot_groups import group_hash
from tieout.plans.lookup import lookup_join
from tieout.plans.running import group_total, running_totals, running_total
from tieout.plans.scratch import materialize, union_all
from tieout.plans.sides import (
    ACTUAL,
    EXPECTED,
    IS_EXPECTED,
    SIDES,
    pair_columns,
    on_side,
    side_counts,
    side_sign,
    union_sides,
    union_sides_with_digest,
    with_common_types,
    pivot_sides,
)

SAMPLE_BUCKETS = 1_000_000


def presence_rules(prefix: str = "n") -> dict[str, Column]:
    """Return the conditions on `side_counts` columns that label a key present on only one side."""
    return {
        "missing": expr(f"{prefix}_actual = 0"),
        "unexpected": expr(f"{prefix}_expected = 0"),
    }


def key_status(
    expected: DataFrame, actual: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return `n_expected`, `n_actual` and `status` for each key.

    `status` is `missing`, `unexpected`, `equal` (the same multiset of rows on both sides) or `changed`.
    """
    grouped = union_sides_with_digest(expected, actual).groupBy(*quote_all(keys))
    status = first_matching_label(
        {**presence_rules(), "equal": F.col("__equal")}, otherwise="changed"
    )
    counts_df = grouped.agg(*side_counts(), digests_match(side_sign()).alias("__equal"))
    return counts_df.select(
        *quote_all(keys), "n_expected", "n_actual", status.alias("status")
    )


def sampled_key_status(
    expected: DataFrame,
    actual: DataFrame,
    keys: Sequence[str],
    fraction: float,
    seed: int = 0,
) -> DataFrame:
    """Run `key_status` on about `fraction` of the keys, sampled by hash so both sides select the same keys."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"The fraction must lie between 0 and 1, got {fraction}")
    in_sample = pmod(
        xxhash64(group_hash(keys), lit(seed)), lit(SAMPLE_BUCKETS)
    ) < round(fraction * SAMPLE_BUCKETS)
    expected, actual = with_common_types(expected, actual, keys)
    return key_status(expected.filter(in_sample), actual.filter(in_sample), keys)


def key_count_diff(
    expected: DataFrame, actual: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the keys whose row counts differ, with total and distinct row counts for each side.

    `kind` is `missing`, `unexpected`, `fewer`, `replayed` (all extra rows duplicate expected rows) or `conflicting`.
    """
    kind = first_matching_label(
        {
            **presence_rules(),
            "fewer": expr("n_actual < n_expected"),
            "replayed": F.col("__all_expected"),
        },
        otherwise="conflicting",
    )
    return (
        union_sides_with_digest(expected, actual)
        .groupBy(*quote_all(keys), *DIGEST_COLUMNS)
        .agg(*side_counts())
        .groupBy(*quote_all(keys))
        .agg(
            expr("sum(n_expected) AS n_expected"),
            expr("sum(n_actual) AS n_actual"),
            expr("count_if(n_expected > 0) AS n_distinct_expected"),
            expr("count_if(n_actual > 0) AS n_distinct_actual"),
            expr("bool_and(n_expected > 0) AS __all_expected"),
        )
        .filter("n_expected != n_actual")
        .withColumn("kind", kind)
        .drop("__all_expected")
    )


def missing_id_ranges(expected: DataFrame, actual: DataFrame, key: str) -> DataFrame:
    """Return each maximal range of ids missing from `actual`: `first_<key>`, `last_<key>`, `n_ids` and `n_rows`.

    This is a gaps-and-islands query. Only an id present on both sides ends a range, so the running count of shared
    ids identifies the range.
    """
    count_exprs = {
        "__rows": count_if(on_side(EXPECTED)),
        "__shared": (bool_or(on_side(EXPECTED)) & bool_or(on_side(ACTUAL))).cast(
            "bigint"
        ),
    }
    return (
        running_totals(union_sides(expected, actual, [key]), [], [key], count_exprs)
        .filter("__rows > 0 AND __shared = 0")
        .groupBy(running_total("__shared").alias("__run"))
        .agg(
            F.min(col(key)).alias(f"first_{key}"),
            F.max(col(key)).alias(f"last_{key}"),
            count("*").alias("n_ids"),
            F.sum("__rows").alias("n_rows"),
        )
        .drop("__run")
    )


def find_unmatched_rows(
    expected: DataFrame, actual: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the union of rows from both sides whose key is absent from the other side."""
    counts_df = (
        union_sides(expected, actual, keys)
        .groupBy(*quote_all(keys))
        .agg(*side_counts("__n"))
    )
    unmatched_keys_df = counts_df.filter("least(__n_expected, __n_actual) = 0").select(
        *quote_all(keys)
    )
    return lookup_join(
        union_sides(expected, actual, expected.columns), unmatched_keys_df, keys, "semi"
    )


def rekeyed_rows(
    expected: DataFrame, actual: DataFrame, key: str, show: Sequence[str] = ()
) -> DataFrame:
    """Map `old_<key>` to `new_<key>` for unmatched rows that are equal in every other column, and add `show` columns.

    Distinct rows with identical content are paired in id order and flagged `ambiguous` if either side has several.
    """
    content_cols = [*DIGEST_COLUMNS, *show]
    unmatched_df = with_digest(
        find_unmatched_rows(expected, actual, [key]), other_columns(expected, [key])
    )
    presence_flags = {
        f"__{side}": F.max(on_side(side).cast("bigint")) for side in SIDES
    }
    ranked_df = running_totals(
        materialize(unmatched_df.select(*quote_all([*content_cols, key]), IS_EXPECTED)),
        content_cols,
        [key],
        presence_flags,
    )
    is_expected = F.col("__expected") == 1
    rank_exprs = {
        IS_EXPECTED: is_expected,
        "__rank": when(is_expected, running_total("__expected")).otherwise(
            running_total("__actual")
        ),
        "ambiguous": greatest(group_total("__expected"), group_total("__actual")) > 1,
    }
    return (
        pivot_sides(
            ranked_df.withColumns(rank_exprs),
            [*content_cols, "__rank", "ambiguous"],
            [key],
            count("*").alias("__n"),
        )
        .filter("__n = 2")
        .select(*pair_columns(key), *quote_all(show), "ambiguous")
        .toDF(f"old_{key}", f"new_{key}", *show, "ambiguous")
    )


def latest_version_diff(
    expected: DataFrame, actual: DataFrame, keys: Sequence[str], version_col: str
) -> DataFrame:
    """Compare `expected`, which has unique keys, with the latest version of each key in `actual`.

    A null in `version_col` sorts as the oldest version. Returns `n_versions` in `actual` and a `status`: `missing`,
    `unexpected`, `ambiguous` (different rows tie for latest), `equal` or `changed`.
    """
    digest = struct(*DIGEST_COLUMNS)
    inverted_digest = struct(
        *(bitwise_not(name).alias(name) for name in DIGEST_COLUMNS)
    )

    def get_latest_digest(tie_breaker: Column) -> Column:
        sort_key = struct(
            col(version_col).alias("version"),
            tie_breaker.alias("tie"),
            digest.alias("row"),
        )
        return F.max(when(on_side(ACTUAL), sort_key))["row"]

    # Ascending and descending tie-breakers select the same row if and only if all the latest rows are equal.
    per_key_df = (
        union_sides_with_digest(expected, actual)
        .groupBy(*quote_all(keys))
        .agg(
            *side_counts("__n"),
            F.max(when(on_side(EXPECTED), digest)).alias("__wanted"),
            get_latest_digest(digest).alias("__one"),
            get_latest_digest(inverted_digest).alias("__another"),
        )
    )
    status = first_matching_label(
        {
            **presence_rules("__n"),
            "ambiguous": expr("__one != __another"),
            "equal": expr("__one = __wanted"),
        },
        otherwise="changed",
    )
    return per_key_df.select(
        *quote_all(keys),
        F.col("__n_actual").alias("n_versions"),
        status.alias("status"),
    )


def functional_dependency_violations(
    expected: DataFrame, actual: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return each key and `column_name` that has a single value in `expected` but multiple values in `actual`."""
    combined_df = union_sides(expected, actual, [*keys, *columns])

    def flag_violation(name: str) -> Column:
        hashes = (
            when(
                on_side(side), value_hash(col(name), get_column_type(combined_df, name))
            )
            for side in SIDES
        )
        constant_in_expected, constant_in_actual = (
            F.min(values) == F.max(values) for values in hashes
        )
        return when(constant_in_expected & ~constant_in_actual, name)

    per_key_df = combined_df.groupBy(*quote_all(keys)).agg(
        array(*map(flag_violation, columns)).alias("__broken")
    )
    return per_key_df.select(
        *quote_all(keys), explode("__broken").alias("column_name")
    ).filter("column_name IS NOT NULL")


def key_candidates(
    expected: DataFrame, actual: DataFrame, columns: Sequence[str], max_size: int = 2
) -> DataFrame:
    """Profile each combination of up to `max_size` of `columns` as a candidate join key.

    Returns the distinct key count per side, the shared key count, the `largest_group` size and the join cardinality
    (`n_pairs`). Each candidate reads only its own columns and is aggregated separately, so no task holds the keys of
    more than one candidate.
    """

    def profile_candidate(key_cols: Sequence[str]) -> DataFrame:
        counts_df = (
            union_sides(expected, actual, key_cols)
            .groupBy(*quote_all(key_cols))
            .agg(*side_counts("__n"))
        )
        return counts_df.agg(
            lit(",".join(key_cols)).alias("candidate"),
            expr("count_if(__n_expected > 0) AS n_keys_expected"),
            expr("count_if(__n_actual > 0) AS n_keys_actual"),
            expr("count_if(least(__n_expected, __n_actual) > 0) AS n_keys_shared"),
            expr("max(greatest(__n_expected, __n_actual)) AS largest_group"),
            expr("sum(__n_expected * __n_actual) AS n_pairs"),
        )

    candidates = [
        key_cols
        for size in range(1, max_size + 1)
        for key_cols in combinations(columns, size)
    ]
    return union_all(map(profile_candidate, candidates)).fillna(0)
