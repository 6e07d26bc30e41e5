"""Synthetic text generation and reference implementations shared by the corpus tests."""

import random
import re
from collections.abc import Iterable
from itertools import combinations

import xxhash

DOCS_SCHEMA = "doc_id long, text string"
SYLLABLES = "ka lo mi nu pe ra si to vu wa ben dor fal gim hol".split()
WORDS = [prefix + suffix for prefix in SYLLABLES for suffix in ["", *SYLLABLES]]


def generate_text(seed: int, n_words: int = 80) -> str:
    """Generate synthetic sentences, deterministically for a given seed."""
    rng = random.Random(seed)
    words = rng.choices(
        WORDS, [1 / (rank + 5) for rank in range(len(WORDS))], k=n_words
    )
    return " ".join(
        word + rng.choice([""] * 8 + [",", "."]) for word in words
    ).capitalize()


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def plain_simhash(text: str | None) -> int:
    """Compute the unsigned SimHash fingerprint of three-word shingles, one bit at a time."""
    words = [
        re.sub("[A-Z]+", lambda match: match.group().lower(), word)
        for word in split_words(text)
    ]
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    return int(
        "0"
        + "".join(str(int(2 * bits.count("1") > len(hashes))) for bits in zip(*hashes)),
        2,
    )


def reference_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def reference_near_duplicates(
    fingerprints: dict[int, int], radius: int = 3
) -> dict[int, int]:
    """Map each id to the smallest id in its near-duplicate cluster, using all-pairs Hamming distance."""
    pairs = combinations(fingerprints.items(), 2)
    edges = (
        (i, j)
        for (i, left), (j, right) in pairs
        if ((left ^ right) % 2**64).bit_count() <= radius
    )
    return reference_components(fingerprints, edges)
