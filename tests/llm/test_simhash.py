import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tests.llm.support import (
    DOCS_SCHEMA,
    reference_components,
    reference_near_duplicates,
    plain_simhash,
    generate_text,
)
from tests.support import assert_rows_equal, get_physical_plan
from tieout.llm.components import connected_components
from tieout.llm.hamming_join import HalfRadiusBall, hamming_links
from tieout.llm.simhash import drop_near_duplicates, near_duplicates, simhash


def test_simhash_matches_reference_implementation(table):
    texts = [
        None,
        "",
        " \n",
        "One",
        "two\x0bWORDS",
        "a b c",
        "a b c d",
        "Ä ä\u00a0x \x1c y\x85z",
        generate_text(1, 250_000),
    ]
    result = (
        table(enumerate(texts), DOCS_SCHEMA)
        .select("doc_id", simhash(col("text")))
        .collect()
    )
    assert {doc_id: value % 2**64 for doc_id, value in result} == dict(
        enumerate(map(plain_simhash, texts))
    )


@pytest.mark.parametrize("radius", range(5))
def test_fingerprints_within_radius_share_a_variant(radius):
    ball = HalfRadiusBall(radius)
    rng = random.Random(radius)
    for base in (0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(10))):
        bits = rng.sample(range(64), 6)
        for flipped_bits in (
            subset for n in range(radius + 1) for subset in combinations(bits, n)
        ):
            pair = base, base ^ sum(1 << bit for bit in flipped_bits)
            assert len(
                np.intersect1d(
                    *(ball.variants(np.array([value], np.uint64))[0] for value in pair)
                )
            )


@pytest.mark.parametrize("radius", [2, 3])
def test_hamming_links_yield_same_components_as_brute_force(table, radius):
    rng, values = random.Random(5), [0, -1]
    for _ in range(900):
        base = rng.choice(values) if rng.random() < 0.9 else rng.getrandbits(64)
        flipped = base % 2**64 ^ sum(
            1 << bit for bit in rng.sample(range(64), rng.randrange(6))
        )
        values.append(flipped - 2**64 * (flipped >= 2**63))
    links = hamming_links(table(zip(values), "fingerprint long"), radius).collect()
    assert all(
        0 < ((left ^ right) % 2**64).bit_count() <= radius for left, right in links
    )
    assert reference_components(values, links) == reference_near_duplicates(
        dict(zip(values, values)), radius
    )


@pytest.mark.parametrize(
    "radius, n_crowded", [(0, 0), (1, 0), (3, 0), (3, 3000), (4, 3000)]
)
def test_variants_are_shuffled_only_for_skewed_suffixes(table, radius, n_crowded):
    rng = random.Random(7)
    bases = [rng.getrandbits(64) for _ in range(2000)] + [
        rng.getrandbits(48) << 16 for _ in range(n_crowded)
    ]
    # Neighbors differ inside the suffix, outside it or both, so links also cross into and out of the skewed bucket.
    bits = [*range(6), *range(58, 64)]
    neighbors = [
        base ^ sum(1 << bit for bit in rng.sample(bits, rng.randrange(6)))
        for base in bases
    ]
    values = np.array(bases + neighbors, np.uint64)
    signed = values.view(np.int64).tolist()
    neighbor_indices = (
        np.flatnonzero(np.bitwise_count(values ^ value) <= radius) for value in values
    )
    pairs = [
        (value, signed[index])
        for value, indices in zip(signed, neighbor_indices)
        for index in indices
    ]

    links_df = hamming_links(table(zip(signed), "fingerprint long"), radius)
    assert ("variants#" in get_physical_plan(links_df)) == bool(n_crowded)
    assert reference_components(signed, links_df.collect()) == reference_components(
        signed, pairs
    )


def test_near_duplicates_labels_null_empty_and_duplicate_rows(table):
    text = generate_text(3)
    rows = [(1, None), (2, ""), (3, text), (3, text), (None, text), (4, "x")]
    expected = [
        (1, 1, True),
        (2, 1, False),
        (3, 3, True),
        (3, 3, True),
        (None, 3, False),
        (4, 4, True),
    ]
    assert_rows_equal(
        near_duplicates(table(rows, DOCS_SCHEMA)).drop("fingerprint"), expected
    )


def test_connected_components_on_long_chain_star_and_cycle(table):
    edges = (
        [(n, n + 1) for n in range(300)]
        + [(1000, n) for n in range(1001, 1400)]
        + [(-1, -2), (-2, -3), (-3, -1)]
    )
    components_df = connected_components(
        table([*edges, (7000, 7000)], "one long, other long")
    )
    sizes_df = (
        components_df.groupBy("component")
        .agg(F.min("node"), count("*"))
        .drop("component")
    )
    assert_rows_equal(sizes_df, [(0, 301), (1000, 400), (-3, 3)])


def test_deduplication_keeps_one_document_per_group_despite_column_name_collisions(
    table, both_plans
):
    text = generate_text(2, 4000)
    rows = [
        (5, text),
        (5, text),
        (6, text.upper()),
        (7, text + " more"),
        (None, text),
        (8, None),
        (9, " "),
        (10, "x"),
    ]
    docs_df = table(rows, DOCS_SCHEMA).withColumns(
        {name: lit("own") for name in ("fingerprint", "component", "kept")}
    )
    assert_rows_equal(
        drop_near_duplicates(docs_df),
        [(*rows[index], *["own"] * 3) for index in (0, 5, 7)],
    )


def test_deduplication_keeps_one_document_per_group_with_duplicate_or_null_ids(table):
    text_a, text_b, text_c = (generate_text(seed, 4000) for seed in range(3))
    rows = [
        (1, text_a),
        (1, text_a + " more"),
        (1, text_b),
        (2, text_b + " "),
        (2, "x"),
        (None, text_a),
        (None, text_c),
    ]
    deduplicated_df = drop_near_duplicates(
        table([*rows, (None, text_c + " ")], DOCS_SCHEMA)
    )
    assert_rows_equal(
        deduplicated_df, [(1, text_a), (1, text_b), (2, "x"), (None, text_c)]
    )


def test_near_duplicates_handles_empty_input_and_rejects_invalid_settings(table):
    assert near_duplicates(table([], DOCS_SCHEMA)).collect() == []
    for settings in ({"shingle_words": 0}, {"max_distance": -1}):
        with pytest.raises(ValueError):
            near_duplicates(table([], DOCS_SCHEMA), **settings)
