"""Tokenization and context-window scoring to detect whether a word is quoted or mentioned rather than used directly."""

import re
from collections.abc import Sequence

WINDOW = 12
OPENING_QUOTE = "«"
CLOSING_QUOTES = "\"'”“’‘»"

# Cue words in English, German, French and Spanish for reported speech, negation and second-person address.
REPORTING_CUES = frozenset(
    """said says say called calls calling wrote writes shouted quoted quote word words term phrase slur insult
    sagte sagt nannte nennt schrieb wort begriff schimpfwort
    disait traité appelé écrit mot terme insulte
    dijo llamó llamaron escribió palabra término insulto""".split()
)
NEGATION_CUES = frozenset(
    "not never isn't aren't wasn't don't kein keine niemals jamais nunca".split()
)
SECOND_PERSON_CUES = frozenset(
    "you your you're yourself bist dich dein deine toi vous espèce eres tú usted".split()
)

QUOTED_WEIGHT = 0.8
CUE_WEIGHTS = ((REPORTING_CUES, 0.6), (NEGATION_CUES, 0.5), (SECOND_PERSON_CUES, -0.4))

_OPENING_QUOTE_PATTERN = re.compile(r"""["'“„‘‚](?<!\w.)(?=\w)""")
_TOKEN = re.compile(rf"\w+(?:[*@$!']\w+)*|[{OPENING_QUOTE}{CLOSING_QUOTES}]")
_QUOTE_MARKS = frozenset(OPENING_QUOTE + CLOSING_QUOTES)


def tokens(text: bytes) -> list[str]:
    """Tokenize into lowercase words and quotation marks, keeping symbols that replace letters inside a word."""
    return _TOKEN.findall(
        _OPENING_QUOTE_PATTERN.sub(OPENING_QUOTE, text.decode(errors="replace").lower())
    )


def mention_score(before: Sequence[str], after: Sequence[str]) -> float:
    """Score a word by its context, from 0 (used directly) to 1 (only quoted or mentioned).

    `before` and `after` are ordered nearest token first. Only the nearest cue of each type counts, and its weight
    decays with distance.
    """
    quotes = [
        next((token for token in side if token in _QUOTE_MARKS), None)
        for side in (before, after)
    ]
    score = (
        QUOTED_WEIGHT
        if quotes[0] == OPENING_QUOTE and quotes[1] not in (None, OPENING_QUOTE)
        else 0.0
    )
    for cues, weight in CUE_WEIGHTS:
        distances = (
            distance
            for side in (before, after)
            for distance, token in enumerate(side)
            if token in cues
        )
        score += weight * (1 - min(distances, default=WINDOW) / WINDOW)
    return min(1.0, max(0.0, score))
