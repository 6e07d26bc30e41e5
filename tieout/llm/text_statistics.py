"""Language-agnostic document quality statistics: character composition, word and line structure, and repetition."""

import math
import string
import zlib
from collections import Counter

import numpy as np

from tieout.llm.text import iter_text_chunks

BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "blank": b" \t",
    "line_break": b"\n\r",
    "full_stop": b".",
    "pause": b",;:",
    "exclamation": b"!?",
    "bracket": b"()[]{}<>",
    "separator": b"|/\\_=-",
    "symbol": b"#$%&*+@^`~",
    "non_ascii": bytes(range(128, 256)),
}
SENTENCE_ENDS = (b".", b"!", b"?", b'"')
SHORT_WORD, LONG_WORD, SHORT_LINE = 3, 20, 30

# Maps the numerator count of each ratio to its denominator count.
RATIOS = {
    **{f"{name}_bytes": "bytes" for name in BYTE_CLASSES},
    "unusual_bytes": "bytes",
    "compressed_bytes": "bytes",
    "repeated_line_bytes": "bytes",
    "word_bytes": "words",
    "short_words": "words",
    "long_words": "words",
    "letterless_words": "words",
    "distinct_words": "words",
    "commonest_word": "words",
    "doubled_words": "words",
    "distinct_word_pairs": "words",
    "distinct_word_triples": "words",
    "lines": "words",
    "distinct_lines": "lines",
    "short_lines": "lines",
    "finished_lines": "lines",
}
STATISTICS = ("log_bytes", "log_words", *RATIOS)

_IN_CLASS = np.array(
    [np.isin(np.arange(256), list(members)) for members in BYTE_CLASSES.values()],
    np.int64,
)
_IS_LETTER = np.array([chr(byte).isalpha() or byte >= 128 for byte in range(256)])
_IS_IN_WORD = np.array([not bytes([byte]).isspace() for byte in range(256)])
_IS_UNUSUAL = _IS_IN_WORD & ~_IS_LETTER & ~np.isin(np.arange(256), list(b".,"))


def text_statistics(text: bytes) -> np.ndarray:
    """Compute the values of `STATISTICS`, all 0 for empty text. Repetition is measured within each 1 MiB chunk."""
    counts = Counter()
    for chunk in iter_text_chunks(text):
        counts.update(_byte_counts(chunk) | _word_counts(chunk) | _line_counts(chunk))
    ratios = (
        counts[numer] / counts[denom] if counts[denom] else 0
        for numer, denom in RATIOS.items()
    )
    return np.array([math.log1p(counts["bytes"]), math.log1p(counts["words"]), *ratios])


def _byte_counts(text: bytes) -> dict[str, int]:
    histogram = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    return {
        "bytes": len(text),
        **{
            f"{name}_bytes": count
            for name, count in zip(BYTE_CLASSES, (_IN_CLASS @ histogram).tolist())
        },
        "unusual_bytes": histogram[_IS_UNUSUAL].sum(),
        "compressed_bytes": len(zlib.compress(text, 1)),
    }


def _word_counts(text: bytes) -> dict[str, int]:
    words = text.lower().split()
    if not words:
        return {}
    byte_values = np.frombuffer(b" " + text + b" ", np.uint8)
    bounds = np.flatnonzero(np.diff(_IS_IN_WORD[byte_values]))
    lengths = bounds[1::2] - bounds[::2]
    first_seen = {}
    word_ids = np.fromiter(
        map(first_seen.setdefault, words, range(len(words))), np.int64, len(words)
    )
    bigram_ids = word_ids[:-1] * len(words) + word_ids[1:]
    return {
        "words": len(words),
        "word_bytes": lengths.sum(),
        "short_words": np.count_nonzero(lengths <= SHORT_WORD),
        "long_words": np.count_nonzero(lengths >= LONG_WORD),
        "letterless_words": np.count_nonzero(
            ~np.logical_or.reduceat(_IS_LETTER[byte_values], bounds[::2])
        ),
        "distinct_words": len(first_seen),
        "commonest_word": np.bincount(word_ids).max(),
        "doubled_words": np.count_nonzero(word_ids[:-1] == word_ids[1:]),
        "distinct_word_pairs": _count_distinct(bigram_ids),
        "distinct_word_triples": _count_distinct(
            bigram_ids[:-1] * len(words) + word_ids[2:]
        ),
    }


def _count_distinct(values: np.ndarray) -> int:
    return np.count_nonzero(np.diff(np.sort(values))) + 1


def _line_counts(text: bytes) -> dict[str, int]:
    lines = [line for line in map(bytes.strip, text.splitlines()) if line]
    distinct = set(lines)
    return {
        "lines": len(lines),
        "distinct_lines": len(distinct),
        "repeated_line_bytes": sum(map(len, lines)) - sum(map(len, distinct)),
        "short_lines": sum(len(line) <= SHORT_LINE for line in lines),
        "finished_lines": sum(line.endswith(SENTENCE_ENDS) for line in lines),
    }
