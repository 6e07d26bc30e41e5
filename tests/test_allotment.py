import random

import pytest

from tests.support import assert_rows_equal
from tieout.plans.allotment import allocate_by_component
from tieout.settings import SLICE_ROWS, configured

MEMBERS_SCHEMA = "pool string, member int"
OPTIONS_SCHEMA = "circle string, option string, pool string, needs int"


def reference_allocation(members: list[tuple], options: list[tuple]) -> list[tuple]:
    """Greedily allocate members to options in sorted order, one option instance at a time."""
    available = {
        pool: sorted(m for pool_id, m in members if pool_id == pool)
        for _, _, pool, _ in options
    }
    allocations = []
    for option in sorted({option for _, option, _, _ in options}):
        demand, instance = {
            pool: count for _, option_id, pool, count in options if option_id == option
        }, 0
        while all(len(available[pool]) >= count for pool, count in demand.items()):
            instance += 1
            allocations += [
                (available[pool].pop(0), option, instance)
                for pool, count in demand.items()
                for _ in range(count)
            ]
    return allocations


@pytest.mark.parametrize("slice_rows", [10, 1000])
def test_allocates_options_in_priority_order_for_any_component_size(
    spark, table, slice_rows
):
    rng, members, options = random.Random(3), [], []
    for component, n_options in {"a": 9, "b": 3, "c": 1}.items():
        pools = [f"{component}{index}" for index in range(6)]
        members += [
            (rng.choice(pools[1:]), len(members) + index) for index in range(40)
        ]
        for option in range(n_options):
            options += [
                (component, f"{option}{component}", pool, rng.randint(1, 3))
                for pool in rng.sample(pools, 2)
            ]
    expected = reference_allocation(members, options)
    assert len({option for _, option, _ in expected}) > 3
    with configured(spark, {SLICE_ROWS: slice_rows}):
        assert_rows_equal(
            allocate_by_component(
                table(members, MEMBERS_SCHEMA), table(options, OPTIONS_SCHEMA)
            ),
            expected,
        )


def test_allocates_no_members_without_options(table):
    assert (
        allocate_by_component(
            table([("a", 1)], MEMBERS_SCHEMA), table([], OPTIONS_SCHEMA)
        ).collect()
        == []
    )
