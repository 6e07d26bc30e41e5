import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import lit

from tests.support import NAN, assert_rows_equal, get_physical_plan
from tieout.llm.mixing import MixConfig, mix_sources, mixing_plan

DOCS_SCHEMA = "doc_id long, text string, source string"


def reference_targets(sizes: dict, weights: dict, budget: float) -> dict:
    """Allocate the budget by weight, capping each source at three times its size and redistributing the excess."""
    capped = set()
    while True:
        remaining = budget - sum(3 * sizes[source] for source in capped)
        total_weight = (
            sum(weights.get(source, 0) for source in sizes.keys() - capped) or 1
        )
        targets = {
            s: (
                3 * sizes[s]
                if s in capped
                else remaining * weights.get(s, 0) / total_weight
            )
            for s in sizes
        }
        if not (
            over_cap := {
                source for source in sizes if targets[source] > 3 * sizes[source]
            }
        ):
            return targets
        capped |= over_cap


def assert_balanced(plan: list, weights: dict) -> None:
    by_source = defaultdict(list)
    for row in plan:
        by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in rows) for source, rows in by_source.items()
    }
    for source, target in reference_targets(
        sizes, weights, sum(sizes.values())
    ).items():
        rows = by_source[source]
        assert all(
            row.source_size == sizes[source] and row.target == pytest.approx(target)
            for row in rows
        )
        assert all(
            math.floor(row.rate) <= row.copies <= math.ceil(row.rate) <= 3
            for row in rows
        )
        assert sum(row.size * row.rate for row in rows) == pytest.approx(
            target, rel=2e-6
        )
        assert (
            abs(sum(row.size * row.copies for row in rows) - target)
            <= max(row.size for row in rows) / 2 + 1e-6
        )
        tilts = [
            math.log(row.rate) / row.size
            for row in rows
            if row.size and 1e-200 < row.rate < 3
        ]
        assert tilts == pytest.approx(tilts[:1] * len(tilts), abs=1e-12)


def test_sampling_rates_meet_targets_and_output_matches_plan(table):
    rng = random.Random(1)
    sources = (
        ["hot"] * 900
        + ["even"] * 200
        + ["scarce"] * 9
        + [None] * 160
        + ["unweighted"] * 5
    )
    rows = [
        (n, "w\t" * int(rng.lognormvariate(3, 1.2)), source)
        for n, source in enumerate(sources)
    ]
    rows += [(-1, None, "wordless"), (-2, "", "hot"), (None, "w " * 30_000, "hot")]
    weights = {
        "hot": 1,
        "even": 0.6,
        "scarce": 3,
        None: 0.5,
        "wordless": 2,
        "absent": 9,
    }
    colliding_cols = ("size", "copies", "document", "a.b", "__right_0")
    docs = table(rows, DOCS_SCHEMA).withColumns(
        {name: lit("own") for name in colliding_cols}
    )
    plan = mixing_plan(docs, weights).collect()
    assert_balanced(plan, weights)

    mixed = mix_sources(docs.repartition(5), weights)
    assert mixed.columns == docs.columns and not re.search(
        "Python|Arrow", get_physical_plan(mixed)
    )
    assert Counter(row.doc_id for row in mixed.collect()) == Counter(
        {row.doc_id: row.copies for row in plan}
    )


def test_counts_duplicate_rows_and_respects_max_copies(table, both_plans):
    docs = table([(1, "a b", "s")] * 3 + [(2, "c", "t")], DOCS_SCHEMA)
    plan = mixing_plan(docs, {"s": 1, "t": 1}, MixConfig(share=10, max_copies=2))
    assert_rows_equal(
        plan, [(1, "s", 2, 6, 12.0, 2.0, 2)] * 3 + [(2, "t", 1, 1, 2.0, 2.0, 2)]
    )


def test_source_dominated_by_duplicates_meets_target(table):
    rows = [(None, "a b", "s", n) for n in range(300)] + [
        (n, "c d e", "t", 0) for n in range(100)
    ]
    docs = table(rows, f"{DOCS_SCHEMA}, turn int")
    weights = {"s": 1, "t": 2}
    assert_balanced(mixing_plan(docs, weights).collect(), weights)

    mixed = mix_sources(docs, weights).collect()
    assert Counter(row.source for row in mixed) == {"s": 150, "t": 200}
    assert_rows_equal(
        mix_sources(
            table(rows[::-1], f"{DOCS_SCHEMA}, turn int").repartition(3), weights
        ),
        mixed,
    )


def test_handles_empty_input_and_rejects_invalid_weights(table):
    assert mix_sources(table([], DOCS_SCHEMA), {}).collect() == []
    for weight in (-1, NAN):
        with pytest.raises(ValueError, match="Weights"):
            mixing_plan(table([(1, "a", "s")], DOCS_SCHEMA), {"s": weight})
