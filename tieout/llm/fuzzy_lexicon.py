"""Fuzzy lexicon matching using Levenshtein automata intersected with the lexicon's trie.

Each state is the set of trie nodes reachable from the input prefix, with the minimum edit distance to each node.
States and transitions are built lazily and cached. With a warm cache, each character costs one lookup regardless of
lexicon size, and most words are rejected after a few characters.
"""

from collections.abc import Iterable
from dataclasses import dataclass, field

STEM_WILDCARD = "*"
# Minimum term lengths that allow one and two edits, respectively.
EDIT_LENGTH_THRESHOLDS = (4, 9)
MAX_STATES = 50_000

Match = tuple[str, int]


def allowed_edits(term: str) -> int:
    """Return the maximum edit distance for `term`, based on its length excluding any stem wildcard."""
    return sum(
        len(term.removesuffix(STEM_WILDCARD)) >= length
        for length in EDIT_LENGTH_THRESHOLDS
    )


def _best_match(matches: Iterable[Match | None]) -> Match | None:
    """Return the best match within its edit limit, preferring fewer edits, then whole terms, then longer stems."""

    def sort_key(match: Match) -> tuple:
        term, edits = match
        is_stem = term.endswith(STEM_WILDCARD)
        return edits, is_stem, -len(term) * is_stem, term

    return min(
        (match for match in matches if match and match[1] <= allowed_edits(match[0])),
        key=sort_key,
        default=None,
    )


@dataclass(eq=False)
class _Node:
    children: dict[str, "_Node"] = field(default_factory=dict)
    budget: int = 0
    """The maximum edit distance allowed by any term in this node's subtree."""
    word: str | None = None
    stem: str | None = None


@dataclass(eq=False)
class _State:
    edits: dict[_Node, int]
    stem: Match | None
    """The closest stem matching a prefix of the input so far, with ties going to the longest."""
    match: Match | None
    following: dict[str, "_State"] = field(default_factory=dict)


class FuzzyLexicon:
    """A set of terms with fuzzy lookup. Terms ending in `*` are stems and are matched against word prefixes."""

    def __init__(self, terms: Iterable[str]):
        self._root = _Node(budget=len(EDIT_LENGTH_THRESHOLDS))
        for term in terms:
            node = self._root
            for char in term.removesuffix(STEM_WILDCARD):
                node = node.children.setdefault(char, _Node())
                node.budget = max(node.budget, allowed_edits(term))
            if term.endswith(STEM_WILDCARD):
                node.stem = term
            else:
                node.word = term
        self._start_afresh()

    def match(self, word: str) -> Match | None:
        """Return the closest term within its edit limit and its distance, or None. Ties favour whole terms."""
        if len(self._states) > MAX_STATES:
            self._start_afresh()
        state = self._start
        for char in word:
            state = state.following.get(char) or self._advance(state, char)
            if not state.edits:
                break
        return state.match

    def _start_afresh(self) -> None:
        self._states: dict[tuple, _State] = {}
        self._start = self._state([(self._root, 0)], None)

    def _advance(self, state: _State, char: str) -> _State:
        """Compute and cache the transition on `char`, treating it as an insertion, a match or a substitution."""
        frontier = []
        for node, edits in state.edits.items():
            frontier.append((node, edits + 1))
            frontier.extend(
                (child, edits + (edge_char != char))
                for edge_char, child in node.children.items()
            )
        state.following[char] = self._state(frontier, state.stem)
        return state.following[char]

    def _state(self, frontier: list[tuple[_Node, int]], stem: Match | None) -> _State:
        """Get or create the state for the `frontier` nodes and those reachable from them by deletions."""
        min_edits: dict[_Node, int] = {}
        while frontier:
            node, edits = frontier.pop()
            if edits < min_edits.get(node, node.budget + 1):
                min_edits[node] = edits
                frontier.extend((child, edits + 1) for child in node.children.values())
        stem = _best_match(
            [
                stem,
                *((node.stem, edits) for node, edits in min_edits.items() if node.stem),
            ]
        )
        match = _best_match(
            [
                stem,
                *((node.word, edits) for node, edits in min_edits.items() if node.word),
            ]
        )
        return self._states.setdefault(
            (frozenset(min_edits.items()), stem), _State(min_edits, stem, match)
        )
