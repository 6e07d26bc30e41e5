"""Byte-pair encoding (BPE) by backtracking through a table of each prefix's last token, without merging the text.

A token sequence is the encoding of its text if and only if every adjacent pair is the encoding of its own text. So
each prefix has one possible last token: the piece ending there that is compatible with the last token of the preceding
prefix. An Aho-Corasick automaton lists the pieces that end at each position, so encoding takes linear time.
"""

import math
from collections.abc import Mapping

import ahocorasick

from tieout.llm.memo import MemoCache

NO_MERGE_SCORE = -math.inf


class PrefixTable:
    """Tokenizer equivalent to BPE that always merges the highest-scoring adjacent pair, leftmost first on ties."""

    def __init__(self, scores: Mapping[str, float]):
        self.scores = scores
        self.automaton = ahocorasick.Automaton()
        for piece in scores:
            if len(piece) > 1:
                self.automaton.add_word(piece, piece)
        self.automaton.make_automaton()
        self.histories = MemoCache(self._history)
        self.compatible = MemoCache(self._is_compatible)

    def split(self, text: str) -> list[str]:
        """Tokenize `text` into vocabulary pieces and single characters, which may be out of vocabulary."""
        # Where no longer piece is compatible, the last token is the character itself. Index -1 is the empty prefix.
        last_tokens = [*text, ""]
        resolved_end = -1
        compatible = self.compatible
        for end, piece in self.automaton.iter(text):
            if end != resolved_end and compatible[last_tokens[end - len(piece)], piece]:
                last_tokens[end], resolved_end = piece, end
        tokens, end = [], len(text) - 1
        while end >= 0:
            tokens.append(last_tokens[end])
            end -= len(last_tokens[end])
        return tokens[::-1]

    def _history(self, piece: str) -> list[tuple[float, str, str]] | None:
        """Return the merge history of `piece` as (next merge score, first symbol, last symbol) states.

        Return None if merging its characters does not produce `piece`, in which case it can never be a token.
        """
        symbols, states = list(piece), []
        while len(symbols) > 1:
            scores = [
                self.scores.get(left + right, NO_MERGE_SCORE)
                for left, right in zip(symbols, symbols[1:])
            ]
            best_score = max(scores)
            if best_score == NO_MERGE_SCORE:
                return None
            states.append((best_score, symbols[0], symbols[-1]))
            idx = scores.index(best_score)
            symbols[idx : idx + 2] = [symbols[idx] + symbols[idx + 1]]
        return [*states, (NO_MERGE_SCORE, piece, piece)]

    def _is_compatible(self, pair: tuple[str, str]) -> bool:
        """Replay both tokens' merge histories and return False if a merge across their boundary would come first.

        An empty left token represents the start of the text.
        """
        left = self.histories[pair[0]]
        right = self.histories[pair[1]]
        if right is None or not pair[0]:
            return right is not None
        left_idx = right_idx = 0
        while True:
            left_score, _, left_edge = left[left_idx]
            right_score, right_edge, _ = right[right_idx]
            boundary_score = self.scores.get(left_edge + right_edge, NO_MERGE_SCORE)
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if left_score == right_score == NO_MERGE_SCORE:
                return True
            if left_score >= right_score:
                left_idx += 1
            else:
                right_idx += 1
