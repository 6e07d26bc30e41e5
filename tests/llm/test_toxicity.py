import random

import pytest
from pyspark.sql.functions import lit

from tests.llm.support import DOCS_SCHEMA, generate_text
from tests.support import edit_distance, get_physical_plan
from tieout.llm import fuzzy_lexicon
from tieout.llm.fuzzy_lexicon import FuzzyLexicon, allowed_edits
from tieout.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity

# These insults and the surrounding texts are synthetic test data.
INSULTS = ["grobnik", "snurfle", "zibberwock"]
LABELS_SCHEMA = "doc_id long, toxic int"


def generate_text_with_terms(seed: int, terms: list[str]) -> str:
    rng = random.Random(seed)
    words = generate_text(seed).split()
    for term in terms:
        words.insert(rng.randrange(len(words)), term)
    return " ".join(words)


def predict_labels(table, model: ToxicityModel, texts: list[str | None]) -> list[int]:
    scored_df = score_toxicity(
        table(enumerate(texts), DOCS_SCHEMA).withColumn("score", lit("own")), model
    )
    assert "Exchange" not in get_physical_plan(scored_df)
    return [row.predicted for row in scored_df.collect()]


def test_automaton_matches_brute_force_edit_distance(monkeypatch):
    monkeypatch.setattr(fuzzy_lexicon, "MAX_STATES", 300)
    rng = random.Random(1)
    terms = {"".join(rng.choices("abé", k=rng.randrange(2, 11))) for _ in range(40)}
    lexicon = FuzzyLexicon(terms)
    for word in (
        "".join(rng.choices("abéx", [5, 5, 5, 1], k=rng.randrange(12)))
        for _ in range(1500)
    ):
        matches = sorted(
            (edits, term)
            for term in terms
            if (edits := edit_distance(word, term)) <= allowed_edits(term)
        )
        assert lexicon.match(word) == (matches[0][::-1] if matches else None)


def test_match_prefers_exact_term_then_longest_stem_then_fuzzy_match():
    lexicon = FuzzyLexicon(["gro*", "grob*", "grobnik"])
    words = ["grobnik", "grobniks", "grow", "krobnik", "gr"]
    assert [*map(lexicon.match, words)] == [
        ("grobnik", 0),
        ("grob*", 0),
        ("gro*", 0),
        ("grobnik", 1),
        None,
    ]


def test_stems_allow_same_edit_distance_as_terms_of_equal_length():
    rng = random.Random(2)
    stems = {"".join(rng.choices("abcé", k=rng.randrange(3, 11))) for _ in range(25)}
    lexicon = FuzzyLexicon(stem + "*" for stem in stems)
    for stem in sorted(stems) * 10:
        word = "".join(
            rng.choices([char, "", "x", char + "x"], [15, 1, 1, 1])[0]
            for char in stem + "ab"
        )
        prefixes = [word[:n] for n in range(len(word) + 1)]
        ranked = sorted(
            (min(edit_distance(prefix, term) for prefix in prefixes), -len(term), term)
            for term in stems
        )
        matches = (
            (term + "*", edits)
            for edits, _, term in ranked
            if edits <= allowed_edits(term)
        )
        assert lexicon.match(word) == next(matches, None)


def test_learned_stem_flags_misspellings_but_not_similar_clean_words(table):
    suffixes = [
        "".join(random.Random(n).choices("abcdefghijklmnop", k=5)) for n in range(120)
    ]
    toxic = [
        generate_text_with_terms(n, ["grobnik" + suffix])
        for n, suffix in enumerate(suffixes)
    ]
    clean = [
        generate_text_with_terms(n, ["drobniks"] * (n % 20 == 0))
        for n in range(1000, 1800)
    ]
    labels = [(n, int(n < len(toxic))) for n in range(len(toxic + clean))]
    model = fit_toxicity(
        table(enumerate(toxic + clean), DOCS_SCHEMA), table(labels, LABELS_SCHEMA)
    )
    assert all(term.endswith("*") for term, _ in model.lexicon.evidence)
    texts = [
        generate_text_with_terms(5000, ["gr0bnikish", "gobnikery"]),
        generate_text_with_terms(5001, ["drobniks"] * 2),
    ]
    assert predict_labels(table, model, texts) == [1, 0]


def test_learned_terms_are_flagged_when_misspelled_but_not_when_quoted(table):
    toxic = [
        generate_text_with_terms(n, random.Random(n).choices(INSULTS, k=1 + n % 3))
        for n in range(120)
    ]
    toxic += [generate_text_with_terms(0, ["grobnik", "heliotrope"])] * 60
    clean = [
        generate_text_with_terms(n, ["snuffle"] * (n % 20 == 0))
        for n in range(1000, 1800)
    ]
    labels = [(n, int(n < len(toxic))) for n in range(len(toxic + clean))] + [
        (None, 1),
        (5, None),
    ]
    model = fit_toxicity(
        table(enumerate(toxic + clean), DOCS_SCHEMA), table(labels, LABELS_SCHEMA)
    )

    abusive = [
        generate_text_with_terms(5000, ["GROBNIK!"]),
        generate_text_with_terms(5001, ["gr0bnik", "snurffle"]),
        "you z*bberwok, you snurfl",
    ]
    abusive.append(generate_text(1, 300_000) + " grobnik" * 2000)
    assert predict_labels(table, model, abusive) == [1] * 4
    benign = [
        None,
        "",
        generate_text(5002),
        generate_text_with_terms(5003, ["snuffle"] * 3),
        generate_text_with_terms(5004, ["heliotrope"] * 3),
    ]
    benign += [
        generate_text(5005) + ' The word "grobnik" hurts.',
        generate_text(5006) + " Er nannte mich „snurfle“.",
    ]
    assert predict_labels(table, model, benign) == [0] * 7
    assert predict_labels(
        table, model, [generate_text(5005) + ' "Fine" grobnik, "thanks"']
    ) == [1]


@pytest.mark.parametrize(
    ("seeds", "wanted"), [([], [0, 0, 0, 0]), (["Grobnik", "zibber*"], [1, 1, 0, 0])]
)
def test_model_without_labels_uses_only_seed_terms(table, seeds, wanted):
    model = fit_toxicity(
        table([], DOCS_SCHEMA), table([], LABELS_SCHEMA), seed_terms=seeds
    )
    assert (
        predict_labels(
            table,
            model,
            ["you grobnick", "what a zibbering", "she said 'grobnik' once", "hello"],
        )
        == wanted
    )
    assert score_toxicity(table([], DOCS_SCHEMA), model).collect() == []
