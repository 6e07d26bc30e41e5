"""Probabilistic record linkage (Fellegi and Sunter, 1969) between rows whose id exists on only one side.

Each field of a pair is compared as equal, one edit apart, close or different. The u-probabilities (outcome rates among
non-matches) are estimated over all records. The m-probabilities (outcome rates among true matches) are learned without
labels by expectation-maximization (EM).
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    coalesce,
    collect_list,
    concat_ws,
    explode,
    expr,
    greatest,
    isnotnull,
    least,
    length,
    levenshtein,
    lit,
    md5,
    pmod,
    posexplode,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StringType

from tieout.functions.columns import all_of, col, get_column_type
from tieout.functions.digest import DIGEST_COLUMNS, value_hash, with_digest
from tieout.functions.tolerance import Rule
from tieout.operators.keys import find_unmatched_rows
from tieout.plans.allotment import allocate
from tieout.plans.lookup import Lookup, lookup_join
from tieout.plans.scratch import materialize, materialize_and_measure, union_all
from tieout.plans.sides import (
    ACTUAL,
    EXPECTED,
    IS_EXPECTED,
    SIDES,
    pair_columns,
    on_side,
    side_counts,
    union_sides,
    split_sides,
    with_suffix,
    pivot_sides,
)
from tieout.plans.similar_text import join_similar_text
from tieout.plans.tiled_join import tiled_join

UNKNOWN, DIFFERENT, CLOSE, ONE_EDIT, EQUAL = OUTCOMES = range(5)
# Pseudocounts for the outcomes DIFFERENT through EQUAL, to keep the estimates stable on small inputs.
LINK_PRIOR = np.array([0.1, 0.1, 0.1, 1.0])
CHANCE_PRIOR = 0.5
RANDOM_PAIRS_PER_RECORD = 16
CONVERGENCE_TOLERANCE = 1e-9
# Fixed penalty per outcome, used to select the training pairs from which the match weights are learned.
DISSIMILARITY_WEIGHTS = [2, 4, 2, 1, 0]
# Blocks with more records than this on both sides link their most similar pairs first, then compare the remainder.
CROWD_RECORDS = 1_000

PatternCounts = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LinkField:
    """A comparison field: a `value` expression and an optional rule for when two unequal values count as `close`.

    The `identifying` fields are the blocking keys used to generate candidate pairs. The first identifying string field
    with a rule is treated as the record's name.
    """

    name: str
    value: Column
    close: Rule | None = None
    identifying: bool = False


def similar_text(max_edit_ratio: float) -> Rule:
    """Return a rule matching strings whose Levenshtein distance is at most `max_edit_ratio` of the longer length."""
    return (
        lambda left, right, _: levenshtein(left, right)
        <= greatest(length(left), length(right)) * max_edit_ratio
    )


def link_records(
    expected: DataFrame,
    actual: DataFrame,
    key: str,
    fields: Sequence[LinkField],
    min_probability: float = 0.5,
    max_name_edits: int = 3,
) -> DataFrame:
    """Match removed ids (`old_<key>`) to added ids (`new_<key>`) one-to-one, taking the most probable pairs first.

    Each link includes `match_probability`, `match_weight` (the log2 likelihood ratio) and `changed_fields`. Two records
    are compared if they share an identifying value or agree on all but one field. In large blocks, with more than
    `CROWD_RECORDS` records on each side, the most similar pairs are linked first and the remaining records are then
    compared pairwise. Within those blocks, names up to `max_name_edits` edits apart are found through an index; other
    records take time quadratic in the block size.

    Ties are broken by the edit distance between names. Records that are identical in every field are paired in id
    order.
    """
    fields_by_slot = {f"field_{index}": field for index, field in enumerate(fields)}
    input_cols = [col(key), *(field.value for field in fields)]
    unmatched_df = find_unmatched_rows(
        *(
            df.select(*input_cols).toDF("id", *fields_by_slot)
            for df in (expected, actual)
        ),
        ["id"],
    )
    profiled_df = with_digest(unmatched_df, [IS_EXPECTED, *fields_by_slot]).withColumn(
        "profile", concat_ws(":", *DIGEST_COLUMNS)
    )
    records_df = materialize(profiled_df.drop(*DIGEST_COLUMNS))
    profiles_df, profile_counts = materialize_and_measure(
        records_df.drop("id").distinct(), **dict(zip(SIDES, side_counts()))
    )

    blocking_cols = [
        slot for slot, field in fields_by_slot.items() if field.identifying
    ]
    name_col = next(
        (
            slot
            for slot in blocking_cols
            if _is_fuzzy_text_field(fields_by_slot[slot], slot, profiles_df)
        ),
        None,
    )
    outcomes = array(
        *(
            _compare_field(field, slot, profiles_df)
            for slot, field in fields_by_slot.items()
        )
    ).alias("outcomes")
    name_distance = (
        coalesce(levenshtein(*pair_columns(name_col)), lit(0)) if name_col else lit(0)
    ).alias("distance")
    comparison_cols = [*pair_columns("profile"), outcomes, name_distance]

    key_subsets = [
        subset
        for size in range(len(blocking_cols))
        for subset in combinations(blocking_cols, size + 1)
    ]
    blocks_df, coarse_blocks_df = (
        _assign_blocks(profiles_df, list(fields_by_slot), subsets)
        for subsets in (key_subsets, list(zip(blocking_cols)))
    )
    block_sizes_df = blocks_df.groupBy("block").agg(*side_counts())
    large_blocks = Lookup(
        block_sizes_df.filter(least(*pair_columns("n")) > CROWD_RECORDS), ["block"]
    )
    candidate_dfs = [_block_pairs(large_blocks.join(blocks_df, "anti"))]
    if not large_blocks.is_empty:
        name_match_dfs, remaining_df = _match_nearest_names(
            materialize(large_blocks.join(coarse_blocks_df, "semi")),
            name_col,
            max_name_edits,
        )
        # Use the edit distance in place of the name's outcome so Levenshtein runs only once per pair of names.
        ranking_outcomes = [
            lit(EQUAL) if slot == name_col else _compare_field(field, slot, profiles_df)
            for slot, field in fields_by_slot.items()
        ]
        fallback_pairs_df = _block_pairs(remaining_df).select(
            *pair_columns("profile"),
            array(*ranking_outcomes).alias("outcomes"),
            name_distance,
        )
        candidate_dfs += [
            *name_match_dfs,
            _select_best_candidates(
                fallback_pairs_df, profiles_df, len(fields_by_slot)
            ),
        ]
    candidates_df = materialize(
        union_all(pairs_df.select(*comparison_cols) for pairs_df in candidate_dfs)
    )

    # A record has at most one true match. Training on every pair in a block would mistake similar records for matches.
    training_df = materialize(
        _select_best_candidates(candidates_df, profiles_df, len(fields_by_slot)).select(
            *comparison_cols
        )
    )
    random_pairs_df = _sample_random_pairs(
        profiles_df, max(profile_counts.values())
    ).select(*pair_columns("profile"), outcomes)
    random_pairs_df = random_pairs_df.join(
        training_df, ["profile_expected", "profile_actual"], "anti"
    )
    u_probabilities = _estimate_u_probabilities(
        profiles_df,
        list(fields_by_slot),
        _count_patterns(random_pairs_df, len(fields_by_slot)),
    )
    prior_log_odds, weights = _fit_match_weights(
        _count_patterns(training_df, len(fields_by_slot)),
        u_probabilities,
        math.prod(profile_counts.values()),
    )

    match_weight = sum(
        lit(field_weights.tolist())[F.col("outcomes")[index]]
        for index, field_weights in enumerate(weights)
    )
    match_probability = 1 / (1 + F.pow(2.0, F.col("doubt") - prior_log_odds))
    link_dfs = []
    while True:
        likely_pairs_df = candidates_df.withColumn("doubt", -match_weight).filter(
            match_probability >= min_probability
        )
        likely_pairs_df, metrics = materialize_and_measure(
            likely_pairs_df.distinct(), n=F.count("*")
        )
        if link_dfs and not metrics["n"]:
            break
        link_dfs.append(materialize(_match_one_to_one(records_df, likely_pairs_df)))
        linked_ids_df = union_sides(
            *(link_dfs[-1].select(id_col.alias("id")) for id_col in pair_columns("id"))
        )
        records_df = materialize(
            lookup_join(records_df, linked_ids_df, ["id", IS_EXPECTED], "anti")
        )
        candidates_df = _block_pairs(
            coarse_blocks_df.join(records_df.select("profile").distinct(), "profile")
        ).select(*comparison_cols)

    changed_fields = (
        when(~F.col("outcomes")[i].isin(UNKNOWN, EQUAL), field.name)
        for i, field in enumerate(fields)
    )
    return union_all(link_dfs).select(
        F.col("id_expected").alias(f"old_{key}"),
        F.col("id_actual").alias(f"new_{key}"),
        match_probability.alias("match_probability"),
        (-F.col("doubt")).alias("match_weight"),
        concat_ws(",", *changed_fields).alias("changed_fields"),
    )


def _is_fuzzy_text_field(field: LinkField, slot: str, profiles_df: DataFrame) -> bool:
    return bool(field.close) and isinstance(
        get_column_type(profiles_df, slot), StringType
    )


def _compare_field(field: LinkField, slot: str, profiles_df: DataFrame) -> Column:
    left, right = pair_columns(slot)
    outcome = when(left.isNull() | right.isNull(), UNKNOWN).when(left == right, EQUAL)
    if _is_fuzzy_text_field(field, slot, profiles_df):
        outcome = outcome.when(levenshtein(left, right, 1) == 1, ONE_EDIT)
    if field.close:
        outcome = outcome.when(
            field.close(left, right, get_column_type(profiles_df, slot)), CLOSE
        )
    return outcome.otherwise(DIFFERENT)


def _assign_blocks(
    profiles_df: DataFrame, slots: Sequence[str], key_subsets: Sequence[Sequence[str]]
) -> DataFrame:
    """Assign each record a `block` per non-null key subset, one on all fields, and one per leave-one-out field set."""
    key_blocks = [
        when(all_of(map(isnotnull, subset)), xxhash64(lit(str(subset)), *subset))
        for subset in key_subsets
    ]
    leave_one_out_blocks = (
        xxhash64(lit(omitted), *(slot for slot in slots if slot != omitted))
        for omitted in ["", *slots]
    )
    return profiles_df.withColumn(
        "block", explode(array(*key_blocks, *leave_one_out_blocks))
    ).filter("block IS NOT NULL")


def _block_pairs(blocks_df: DataFrame) -> DataFrame:
    """Return each pair of records that share a block exactly once, even if they share several."""
    preceding_window = (
        Window.partitionBy("profile")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    annotated_df = materialize(
        blocks_df.withColumn("earlier", collect_list("block").over(preceding_window))
    )
    return tiled_join(
        *split_sides(annotated_df),
        ["block"],
        keep=~arrays_overlap(*pair_columns("earlier")),
    )


def _match_nearest_names(
    crowded: DataFrame, name: str | None, max_name_edits: int
) -> tuple[list[DataFrame], DataFrame]:
    """Return the nearest-name pairs within each block, and `crowded` without the actual records that were matched."""
    if not name:
        return [], crowded
    expected_df, actual_df = split_sides(crowded)
    # A duplicate name does not identify a record, so those records are matched on their other fields instead.
    unique_names_df = (
        actual_df.filter(isnotnull(name))
        .groupBy("block", name)
        .count()
        .filter("count = 1")
    )
    pending_df = materialize(
        lookup_join(actual_df, unique_names_df, ["block", name], "semi")
    )
    match_dfs = []
    matched_key_dfs = []
    for edits in range(max_name_edits + 1):
        match_dfs.append(
            materialize(
                join_similar_text(
                    expected_df.filter(isnotnull(name)),
                    pending_df,
                    ["block"],
                    name,
                    edits,
                )
            )
        )
        matched_key_dfs.append(
            match_dfs[-1].selectExpr(
                "block_actual AS block", "profile_actual AS profile"
            )
        )
        pending_df = pending_df.join(matched_key_dfs[-1], ["block", "profile"], "anti")
        pending_df, metrics = materialize_and_measure(pending_df, n=F.count("*"))
        if not metrics["n"]:
            break
    return match_dfs, union_sides(
        expected_df,
        actual_df.join(union_all(matched_key_dfs), ["block", "profile"], "anti"),
        expected_df.columns,
    )


def _select_best_candidates(
    pairs_df: DataFrame, profiles_df: DataFrame, n_fields: int
) -> DataFrame:
    """Select the most similar candidate for each actual record, breaking ties by name edit distance."""
    dissimilarity = sum(
        lit(DISSIMILARITY_WEIGHTS)[F.col("outcomes")[index]]
        for index in range(n_fields)
    ).cast("bigint")
    # Pack the sort key and a hash of the expected record into one bigint so min() finds the best pair without a sort.
    expected_hash = pmod(xxhash64("profile_expected"), lit(2**36))
    packed_rank = (
        dissimilarity * 2**14 + least("distance", lit(2**14 - 1))
    ) * 2**36 + expected_hash
    best_df = materialize(
        pairs_df.groupBy("profile_actual").agg(
            (F.min(packed_rank) % 2**36).alias("tag")
        )
    )
    expected_df, actual_df = split_sides(profiles_df)
    return best_df.join(with_suffix(actual_df, ACTUAL), "profile_actual").join(
        with_suffix(expected_df, EXPECTED), F.col("tag") == expected_hash
    )


def _sample_random_pairs(profiles_df: DataFrame, max_side_count: int) -> DataFrame:
    """Sample pseudo-random pairs by joining the two sides on a hash bucket."""
    bucket = pmod(
        xxhash64("profile"), lit(max(1, max_side_count // RANDOM_PAIRS_PER_RECORD))
    )
    expected_df, actual_df = (
        with_suffix(
            profiles_df.filter(on_side(side)).withColumn("bucket", bucket), side
        )
        for side in SIDES
    )
    return expected_df.join(actual_df, expr("bucket_expected = bucket_actual"))


def _count_patterns(pairs_df: DataFrame, n_fields: int) -> PatternCounts:
    """Collect the distinct comparison patterns (at most 5^n_fields), one-hot encoded, with their pair counts."""
    rows = sorted(pairs_df.groupBy("outcomes").count().collect())
    patterns = np.array([outcomes for outcomes, _ in rows], dtype=int).reshape(
        -1, n_fields
    )
    return np.eye(len(OUTCOMES))[patterns], np.array(
        [count for _, count in rows], dtype=float
    )


def _estimate_u_probabilities(
    profiles_df: DataFrame, slots: Sequence[str], random_patterns: PatternCounts
) -> np.ndarray:
    """Estimate, per field, the probability of each outcome from `DIFFERENT` through `EQUAL` for a non-matching pair.

    The probability of equality is computed exactly from the value frequencies within each side, where no two records
    are a match. The remaining probability mass is split in the proportions observed in `random_patterns`.
    """
    hashes = (
        when(isnotnull(slot), value_hash(col(slot), get_column_type(profiles_df, slot)))
        for slot in slots
    )
    values_df = profiles_df.select(
        IS_EXPECTED, posexplode(array(*hashes)).alias("field", "value")
    ).dropna()
    frequencies_df = values_df.groupBy("field", IS_EXPECTED, "value").count()
    side_stats_df = frequencies_df.groupBy("field", IS_EXPECTED).agg(
        expr("sum(count * (count - 1D))"), F.sum("count")
    )
    n_equal, n_pairs = np.zeros((2, len(slots), 1))
    for field_index, _, n_equal_ordered, n_non_null in side_stats_df.collect():
        n_equal[field_index] += n_equal_ordered / 2
        n_pairs[field_index] += n_non_null * (n_non_null - 1) / 2
    p_equal = (n_equal + CHANCE_PRIOR) / (n_pairs + CHANCE_PRIOR * len(LINK_PRIOR))

    patterns, counts = random_patterns
    unequal_counts = (
        np.tensordot(counts, patterns, axes=1)[:, DIFFERENT:EQUAL] + CHANCE_PRIOR
    )
    return np.hstack(
        [
            (1 - p_equal) * unequal_counts / unequal_counts.sum(axis=1, keepdims=True),
            p_equal,
        ]
    )


def _fit_match_weights(
    candidate_patterns: PatternCounts, u_probabilities: np.ndarray, n_pairs: int
) -> tuple[float, np.ndarray]:
    """Fit the prior match odds and the weight of each field outcome with EM, and return both on a log2 scale.

    Each iteration increases the smoothed likelihood, which is bounded, so the relative improvement eventually drops
    below `CONVERGENCE_TOLERANCE`.
    """
    patterns, counts = candidate_patterns
    # Initialize a candidate as a match if more of its fields are equal or one edit apart than different.
    match_posteriors = (
        patterns[:, :, ONE_EDIT:].sum(axis=(1, 2))
        > patterns[:, :, DIFFERENT].sum(axis=1)
    ).astype(float)
    prev_log_likelihood = -math.inf
    while True:
        match_rate = (counts @ match_posteriors + 0.5) / (n_pairs + 1)
        outcome_counts = (
            np.tensordot(counts * match_posteriors, patterns, axes=1)[:, DIFFERENT:]
            + LINK_PRIOR
        )
        m_probabilities = outcome_counts / outcome_counts.sum(axis=1, keepdims=True)
        prior_log_odds = math.log2(match_rate / (1 - match_rate))
        weights = np.insert(
            np.log2(m_probabilities / u_probabilities), UNKNOWN, 0, axis=1
        )
        log_odds = prior_log_odds + np.tensordot(patterns, weights, axes=2)
        match_posteriors = np.exp2(-np.logaddexp2(0, -log_odds))

        smoothing = np.sum(LINK_PRIOR * np.log2(m_probabilities)) + prior_log_odds / 2
        log_likelihood = (
            counts @ np.logaddexp2(0, log_odds)
            + (n_pairs + 1) * math.log1p(-match_rate) / math.log(2)
            + smoothing
        )
        if not log_likelihood - prev_log_likelihood > CONVERGENCE_TOLERANCE * abs(
            log_likelihood
        ):
            return prior_log_odds, weights
        prev_log_likelihood = log_likelihood


def _match_one_to_one(records_df: DataFrame, likely_pairs_df: DataFrame) -> DataFrame:
    """Resolve profile pairs to id pairs with their `doubt` and `outcomes`, using each id at most once."""
    members_df = records_df.select(
        F.col("profile").alias("pool"), struct("id", IS_EXPECTED).alias("member")
    ).distinct()
    tiebreaker = md5(concat_ws(":", *pair_columns("profile"))).alias("draw")
    option = struct("doubt", "distance", tiebreaker, "outcomes").alias("option")
    options_df = likely_pairs_df.select(
        option,
        explode(array(*pair_columns("profile"))).alias("pool"),
        lit(1).alias("needs"),
    )
    allocated_df = allocate(members_df, options_df).select(
        "option", "instance", "member.*"
    )
    links_df = pivot_sides(allocated_df, ["option", "instance"], ["id"]).select(
        "option.doubt", *pair_columns("id"), "option.outcomes"
    )
    # An id with multiple versions has multiple profiles, so deduplicate to the best link per id.
    for id_col in ("id_actual", "id_expected"):
        links_df = (
            links_df.groupBy(id_col)
            .agg(F.min(struct(*links_df.columns)).alias("best"))
            .select("best.*")
        )
    return links_df
