import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.support import assert_rows_equal
from tieout.learning import linkage
from tieout.learning.clusters import summarize_incidents, cluster_mismatches
from tieout.learning.linkage import LinkField, link_records, similar_text
from tieout.learning.tolerances import learned_tolerances

# All review verdicts and accounts in this module are synthetic.
REVIEWS_SCHEMA = "id int, review_id int, reviewed_at timestamp_ntz, verdict string"
EARLY = datetime(2025, 5, 24, 23, 59)
CUTOFF = date(2025, 5, 25)
LATE = datetime(2025, 5, 25)


def test_learns_smallest_tolerance_that_minimizes_errors(table, tables, both_plans):
    labeled_diffs = [
        ("JPY", "0.5", "benign"),
        ("JPY", "0.7", "defect"),
        ("JPY", "0.9", "benign"),
        ("JPY", "2", "defect"),
        (None, "0.01", "defect"),
    ]
    expected = [
        (index, currency, Decimal(5))
        for index, (currency, *_) in enumerate(labeled_diffs)
    ]
    actual = [
        (index, "XXX", 5 - Decimal(diff))
        for index, (_, diff, _) in enumerate(labeled_diffs)
    ]
    reviews = table(
        [
            (index, index, EARLY, verdict)
            for index, (*_, verdict) in enumerate(labeled_diffs)
        ],
        REVIEWS_SCHEMA,
    )
    dfs = tables(expected, actual, "id int, currency string, amount decimal(9,2)")
    assert_rows_equal(
        learned_tolerances(
            *dfs, reviews, ["id"], "amount", {"currency": col("currency")}
        ),
        [("JPY", Decimal("0.5"), 4, 1, 2), (None, 0, 1, 0, 1)],
    )


def test_clusters_mismatches_by_injected_incident(tables):
    expected = [
        (index, f"depot {index % 3}", datetime(2025, 1, 1 + index // 10), 100.0)
        for index in range(110)
    ]
    rounded = [(*row[:3], 100.001) for row in expected[:50]]
    rescaled = [(*row[:3], 10_000.0) for row in expected[50:80]]
    undated = [(*row[:2], None, row[3]) for row in expected[80:100]]
    dfs = tables(
        expected,
        rounded + rescaled + undated + expected[100:],
        "id int, depot string, at timestamp_ntz, x double",
    )
    clustered_df = cluster_mismatches(*dfs, ["id"], ["depot"], "at")
    assert_rows_equal(
        summarize_incidents(clustered_df, "id", ["depot"], "at").drop("mean_severity"),
        [
            (1, 50, "x", "depot 0", datetime(2025, 1, 1), datetime(2025, 1, 5), 0),
            (2, 30, "x", "depot 0", datetime(2025, 1, 6), datetime(2025, 1, 8), 50),
            (3, 20, "at", "depot 0", datetime(2025, 1, 9), datetime(2025, 1, 10), 80),
        ],
    )
    assert_rows_equal(
        clustered_df.select("id", "cluster_id", "pattern"),
        [
            (index, 1 + (index >= 50) + (index >= 80), "x" if index < 80 else "at")
            for index in range(100)
        ],
    )


def test_unsupervised_linkage_handles_skewed_postcodes_and_duplicates(tables):
    rng = random.Random(2)

    def make_account(account_id: int) -> list:
        postcode = "00000" if rng.random() < 0.4 else str(rng.randrange(500))
        name = "".join(rng.choices("abcdefghij", k=14))
        return [
            account_id,
            name,
            postcode,
            rng.randrange(3000),
            rng.randrange(400),
            rng.choice("wxyz"),
        ]

    def rekey_with_noise(old: list) -> list:
        new = [old[0] + 1000, old[1][:-1] if rng.random() < 0.7 else old[1], *old[2:]]
        field_index = rng.randrange(2, 6)
        new[field_index] = rng.choice([None, make_account(0)[field_index]])
        return new

    expected = [make_account(i) for i in range(400)]
    new_accounts = [make_account(i) for i in range(5000, 5100)]
    actual = [*map(rekey_with_noise, expected[:200]), *new_accounts, *expected[350:]]
    duplicate_values = make_account(0)[1:]
    expected += [[i, *duplicate_values] for i in range(7000, 7200)]
    actual += [[i, *duplicate_values] for i in range(9000, 9200)]
    dfs = tables(
        expected,
        actual,
        "id int, name string, postcode string, opened int, credit int, sector string",
    )
    fields = [
        LinkField("name", col("name"), similar_text(0.2), identifying=True),
        *(
            LinkField(name, col(name), identifying=True)
            for name in ("postcode", "opened", "credit")
        ),
        LinkField("sector", col("sector")),
    ]
    result = link_records(*dfs, "id", fields)
    assert_rows_equal(
        result.filter("new_id >= 9000").select("old_id", "new_id"),
        [(7000 + n, 9000 + n) for n in range(200)],
    )
    links = result.filter("new_id < 9000").collect()
    n_correct = sum(link.new_id == link.old_id + 1000 for link in links)
    assert n_correct >= 0.98 * 200 and n_correct >= 0.98 * len(links)
    assert (
        len({link.old_id for link in links})
        == len({link.new_id for link in links})
        == len(links)
    )


@pytest.mark.parametrize("n_accounts", [5, 5000])
def test_links_accounts_with_same_address_by_name(tables, n_accounts):
    expected = [
        (i, f"trader {i * 7919 % 100_000:05d} ltd", "1 quay", 7)
        for i in range(n_accounts)
    ]
    actual = [
        (-1 - account_id, name + "x", *rest) for account_id, name, *rest in expected
    ]
    fields = [
        LinkField(name, col(name), similar_text(0.3), identifying=True)
        for name in ("name", "street")
    ]
    fields.append(LinkField("opened", col("opened"), identifying=True))
    result = link_records(
        *tables(expected, actual, "id int, name string, street string, opened int"),
        "id",
        fields,
    )
    assert_rows_equal(
        result.select("old_id", "new_id"), [(i, -1 - i) for i in range(n_accounts)]
    )


@pytest.mark.parametrize("n_accounts", [2, 5, 5000])
def test_links_accounts_with_same_address_despite_large_name_edit_distance(
    tables, n_accounts
):
    expected = [
        (i, f"trader {i * 7919 % 100_000:05d} limited", "1 quay", 7)
        for i in range(n_accounts)
    ]
    actual = [
        (-1 - account_id, name + " (moved)", *rest)
        for account_id, name, *rest in expected
    ]
    fields = [
        LinkField(name, col(name), similar_text(0.3), identifying=True)
        for name in ("name", "street")
    ]
    fields.append(LinkField("opened", col("opened"), identifying=True))
    result = link_records(
        *tables(expected, actual, "id int, name string, street string, opened int"),
        "id",
        fields,
    )
    assert_rows_equal(
        result.select("old_id", "new_id"), [(i, -1 - i) for i in range(n_accounts)]
    )


@pytest.mark.parametrize("is_crowd", [False, True])
def test_links_duplicate_names_by_other_fields_when_best_match_is_already_linked(
    tables, monkeypatch, is_crowd
):
    if is_crowd:
        monkeypatch.setattr(linkage, "CROWD_RECORDS", 1)
    sizes = [0, 1, *range(100, 1100, 100)]
    expected = [(i, "trader", size, size) for i, size in enumerate(sizes)]
    actual = [(100 + i, "trader", size + 3, size + 3) for i, size in enumerate(sizes)]
    fields = [LinkField("name", col("name"), similar_text(0.3), identifying=True)]
    fields += [
        LinkField(name, col(name), lambda left, right, _: F.abs(left - right) < 5)
        for name in ("x", "y")
    ]
    result = link_records(
        *tables(expected, actual, "id int, name string, x int, y int"), "id", fields
    )
    links = dict(result.select("old_id", "new_id").collect())
    assert {links.pop(0, None), links.pop(1, None)} == {100, 101}
    assert links == {i: 100 + i for i in range(2, len(sizes))}


def test_clustering_separates_incidents_by_magnitude_time_and_location(tables):
    rng, expected, actual = random.Random(3), [], []
    # The second depot's incident starts the day after the first depot's incident ends.
    for incident, (diff, month, depot) in enumerate(
        product((0.001, 0.01, 0.1, 1, 10), range(3), range(2))
    ):
        for i in range(20):
            timestamp = datetime(2025, 1, 1) + timedelta(
                days=30 * month + 6 * depot + i % 6, hours=rng.uniform(0, 23)
            )
            expected.append((100 * incident + i, depot, timestamp, 5.0))
            actual.append(
                (
                    100 * incident + i,
                    depot,
                    timestamp,
                    5.0 + diff * rng.uniform(0.8, 1.2),
                )
            )
    dfs = tables(expected, actual, "id int, depot int, at timestamp_ntz, x double")
    result = (
        cluster_mismatches(*dfs, ["id"], ["depot"], "at")
        .groupBy("cluster_id")
        .agg(F.min("id"), F.max("id"))
    )
    assert_rows_equal(
        result.drop("cluster_id"),
        [(100 * incident, 100 * incident + 19) for incident in range(30)],
    )
