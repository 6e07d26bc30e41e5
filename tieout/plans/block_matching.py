"""Maximum matching within a single block, run by each task in `tieout.plans.matching`."""

import sys
from collections import defaultdict
from itertools import cycle, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SENTINEL_RANK = 2**30
"""Sentinel distance for a point from which no spare capacity is reachable."""


def match_block(block: pa.Table) -> pa.Table:
    """Return `block` with the `matched` units of each point's `supply`, its `distance` and an `is_open` flag.

    Points with a greater `exit_distance` are matched first, as they would be harder to match in another block.
    A point is open if it is connected to one shared with another block (`is_shared`), so its match may still change.
    """
    supply = block["supply"].to_numpy()
    exit_distances = block["exit_distance"].to_numpy()
    index = _SpatialIndex(block)
    matcher = _FlowMatcher(index, supply, block["capacity"].to_numpy())
    for exit_distance in np.unique(exit_distances)[::-1]:
        matcher.place(index.order[exit_distances[index.order] == exit_distance])
    is_open = index.connected_to(block["is_shared"].to_numpy())
    results = {
        "matched": supply - matcher.unplaced,
        "distance": matcher.distances(exit_distances, is_open),
        "is_open": is_open,
    }
    return pa.table(dict(zip(block.column_names, block.columns)) | results)


class _SpatialIndex:
    """Index for looking up compatible points. Pairs are never materialized, as there may be too many."""

    def __init__(self, block: pa.Table):
        group_keys = np.column_stack(
            [field.to_numpy() for field in block["group"].flatten()]
        )
        group_ids = np.unique(group_keys, axis=0, return_inverse=True)[1].ravel()
        bounds = np.stack(
            [_encode_as_ranks(axis.flatten()) for axis in block["box"].flatten()],
            axis=1,
        )
        # Offset each group into a disjoint range on every axis so that points in different groups never match.
        low, coords, high = bounds + group_ids * (bounds.max() + 1)
        self.order = np.lexsort(coords[::-1])
        self._low = low.T[:, :, None]
        self._high = high.T[:, :, None]

        # Each point scans the candidate range on its most selective axis.
        self._sorted = [
            (points, np.ascontiguousarray(coords[:, points]))
            for points in np.argsort(coords, axis=1)
        ]
        starts, ends = (
            np.array(
                [
                    np.searchsorted(values, bound, side)
                    for values, bound in zip(np.sort(coords, axis=1), limits)
                ]
            )
            for limits, side in ((low, "left"), (high, "right"))
        )
        best_axes = (ends - starts).argmin(axis=0)
        points = np.arange(len(group_ids))
        self._stretches = np.column_stack(
            [best_axes, starts[best_axes, points], ends[best_axes, points]]
        )

    def near(self, point: int, mask: np.ndarray) -> np.ndarray:
        """Return the points set in `mask` that are compatible with `point`."""
        axis, start, end = self._stretches[point].tolist()
        points, coords = self._sorted[axis]
        points = points[start:end]
        coords = coords[:, start:end]
        neighbors = points[
            ((coords >= self._low[point]) & (coords <= self._high[point])).all(axis=0)
        ]
        return neighbors[mask[neighbors]]

    def take_near(self, point: int, mask: np.ndarray) -> list[int]:
        """Return the same points as `near` and clear them in `mask` in place."""
        neighbors = self.near(point, mask)
        mask[neighbors] = False
        return neighbors.tolist()

    def connected_to(self, seed_mask: np.ndarray) -> np.ndarray:
        """Return a mask of the points reachable from `seed_mask` through compatible points."""
        unvisited = ~seed_mask
        stack = np.flatnonzero(seed_mask).tolist()
        while stack:
            stack += self.take_near(stack.pop(), unvisited)
        return ~unvisited


def _encode_as_ranks(low_value_high: list[pa.ChunkedArray]) -> np.ndarray:
    """Encode the three columns as order-preserving dense ranks, with separate ranks for null and NaN."""
    values = pa.concat_arrays([column.combine_chunks() for column in low_value_high])
    ranks = pc.rank(values, tiebreaker="dense").to_numpy().astype(np.int64)
    ranks[values.is_null().to_numpy(zero_copy_only=False)] = 0
    return ranks.reshape(3, -1)


class _FlowMatcher:
    """Matches source supply to target capacity using augmenting paths (Pothen and Fan, 1990)."""

    def __init__(self, index: _SpatialIndex, supply: np.ndarray, capacity: np.ndarray):
        self.unplaced = supply.copy()
        self._space = index
        self._free = capacity.copy()
        self._worth_visiting = capacity > 0
        self._held: dict[int, dict[int, int]] = defaultdict(dict)

    def place(self, sources: np.ndarray) -> None:
        """Match as many units of `sources` as possible. Previously matched units stay matched."""
        # Searches within a phase share their visited state. Phases alternate between preferring low and high targets.
        for preferred_index in cycle((0, -1)):
            unvisited_targets = self._worth_visiting.copy()
            visited_sources = set()
            unmatched_before = self.unplaced.sum()
            for source in sources[self.unplaced[sources] > 0].tolist():
                while self.unplaced[source] and (
                    path := self._find_path(
                        source, unvisited_targets, visited_sources, preferred_index
                    )
                ):
                    self._push(path)
            if self.unplaced.sum() == unmatched_before:
                # Prune the targets visited by a phase that found no path; no later search can succeed through them.
                self._worth_visiting = unvisited_targets
                return

    def _find_path(
        self,
        start: int,
        unvisited_targets: np.ndarray,
        visited_sources: set[int],
        preferred_index: int,
    ) -> list[tuple[int, int]]:
        """Find an augmenting path from `start` to a target with spare capacity, or return an empty list.

        The path is a list of (source, target) edges, each of which displaces the source of the next.
        """
        predecessors: dict[int, tuple[int, int] | None] = {start: None}
        stack = [start]
        visited_sources.add(start)
        while stack:
            source = stack[-1]
            targets = self._space.near(source, unvisited_targets)
            if len(free_targets := targets[self._free[targets] > 0]):
                path = [(source, int(free_targets[0]))]
                while edge := predecessors[path[-1][0]]:
                    path.append(edge)
                return path[::-1]
            if not len(targets):
                stack.pop()
                continue
            target = int(targets[preferred_index])
            unvisited_targets[target] = False
            displaced = [
                other for other in self._held[target] if other not in visited_sources
            ]
            visited_sources.update(displaced)
            predecessors.update(dict.fromkeys(displaced, (source, target)))
            stack += displaced
        return []

    def _push(self, path: list[tuple[int, int]]) -> None:
        start, end = path[0][0], path[-1][1]
        reverse_edges = [
            (source, target) for (_, target), (source, _) in pairwise(path)
        ]
        units = int(
            min(
                self.unplaced[start],
                self._free[end],
                *(self._held[target][source] for source, target in reverse_edges),
            )
        )
        for source, target in path:
            self._held[target][source] = self._held[target].get(source, 0) + units
        for source, target in reverse_edges:
            self._held[target][source] -= units
            if not self._held[target][source]:
                del self._held[target][source]
        self.unplaced[start] -= units
        self._free[end] -= units

    def distances(self, exit_distances: np.ndarray, is_open: np.ndarray) -> np.ndarray:
        """Compute the distance of each open point.

        It is 0 if one more unit could be matched, otherwise the minimum exit distance of a unit it could displace.
        """
        targets_by_source = defaultdict(list)
        for target, sources in self._held.items():
            for source in sources:
                targets_by_source[source].append(target)
        releasable_targets = sorted(
            (exit_distances[source], list(targets))
            for source, targets in targets_by_source.items()
            if exit_distances[source] < SENTINEL_RANK
        )

        distance = np.full_like(exit_distances, SENTINEL_RANK)
        unvisited_sources = is_open.copy()
        visited_targets = set()
        for level, stack in [
            (0, np.flatnonzero(is_open & (self._free > 0)).tolist()),
            *releasable_targets,
        ]:
            while stack:
                if (target := stack.pop()) not in visited_targets:
                    visited_targets.add(target)
                    sources = self._space.take_near(target, unvisited_sources)
                    distance[sources] = level
                    stack += [
                        matched_target
                        for source in sources
                        for matched_target in targets_by_source.get(source, ())
                    ]
        return distance
