import math
import random
import re
from collections import Counter
from itertools import pairwise
from statistics import NormalDist
from string import ascii_letters, ascii_uppercase, digits

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tests.llm.support import DOCS_SCHEMA, generate_text
from tests.support import assert_rows_equal, get_physical_plan
from tieout.llm.randomness import (
    ENCODINGS,
    run_randomness_tests,
    infer_encoding,
    randomness_p_value,
)
from tieout.llm.secret_scan import find_secrets

# All credentials in this module are synthetic test data.
BASE62 = digits + ascii_letters


def pattern_spans(text: str | None) -> list[tuple[str, int, int]]:
    patterns = {
        "assign": (
            r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            6,
        ),
        "access": ("(AKIA[A-Z0-9]+)", 20),
        "hex": ("([0-9a-f]+)", 24),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, min_length) in patterns.items()
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def p_values(table, tokens: list[str]) -> list[float]:
    df = table(zip(tokens), "token string").withColumn(
        "encoding", infer_encoding(col("token"))
    )
    return [
        p for (p,) in df.select(randomness_p_value(df.token, df.encoding)).collect()
    ]


def test_pattern_spans_match_reference_regex_search(table):
    rng = random.Random(1)
    parts = [
        "Token",
        "api_KEY",
        "ſecret",
        "=",
        " : ",
        '"',
        " ",
        "😀\n",
        "abcde",
        "0123456789ab",
        "AKIA",
        "QWERTYUI",
    ]
    texts = [
        None,
        "",
        "token=token = abcdefgh",
        "é " * 500_000 + "passwd=hunter2 " * 20_000,
    ]
    texts += ["".join(rng.choices(parts, k=60)) for _ in range(500)] * 2
    result = find_secrets(
        table(enumerate(texts), DOCS_SCHEMA).withColumn("secrets", lit("own"))
    )
    regex_spans = F.filter("secrets", lambda span: ~span.kind.isin(*ENCODINGS))
    assert_rows_equal(
        result.select("doc_id", regex_spans), enumerate(map(pattern_spans, texts))
    )
    assert not re.search("Exchange|Python|Arrow", get_physical_plan(result))


def test_randomness_tests_match_reference_formulas(table):
    token = "9f3a11c07be2d4486a05f3c9d1e7b220"
    values = [int(symbol, 16) - 7.5 for symbol in token]
    n = len(token)
    normal = NormalDist()
    chi_squared = sum(
        (Counter(token)[symbol] - n / 16) ** 2 / (n / 16)
        for symbol in "0123456789abcdef"
    )
    uniformity = 1 - normal.cdf(
        ((chi_squared / 15) ** (1 / 3) - 1 + 2 / 135) / math.sqrt(2 / 135)
    )
    runs = abs(2 * sum(x * y < 0 for x, y in pairwise(values)) - (n - 1)) / math.sqrt(
        n - 1
    )
    serial = (
        abs(sum(x * y for x, y in pairwise(values))) / (255 / 12) / math.sqrt(n - 1)
    )
    result = table([(token,)], "token string").select(
        run_randomness_tests(col("token"), lit("base16"))
    )
    symbol_p, _, *other_p = result.first()[0]
    assert [symbol_p, *other_p] == pytest.approx(
        [uniformity, 2 * normal.cdf(-runs), 2 * normal.cdf(-serial)], rel=0.01
    )


def test_detects_random_keys_by_encoding_and_ignores_non_random_tokens(table):
    rng = random.Random(2)
    alphabets = {
        "base16": "0123456789ABCDEF",
        "base32": ascii_uppercase + "234567",
        "base62": BASE62,
    }
    keys = [
        (kind, "".join(rng.choices(alphabet, k=40)))
        for kind, alphabet in alphabets.items()
        for _ in range(100)
    ]
    benign = [
        "internationalisierungsbeauftragte",
        "AbstractSingletonProxyFactoryBean2",
        "12345678901234567890123",
    ]
    benign += [
        "/usr/local/share/applications/editor",
        "0123456789ABCDEF" * 3,
        "A1b2" * 10,
        "-" * 40,
        BASE62,
    ]
    benign += [
        generate_text(seed, 6).replace(" ", "").replace(".", "").replace(",", "")
        for seed in range(300)
    ]
    result = find_secrets(
        table(
            zip(f"é {token}." for token in [key for _, key in keys] + benign),
            "text string",
        )
    )
    spans = [row.secrets for row in result.collect()]
    assert sum(
        doc_spans == [(kind, 2, 42)] for doc_spans, (kind, _) in zip(spans, keys)
    ) >= 0.97 * len(keys)
    assert not any(spans[len(keys) :])


def test_detects_short_and_prefixed_keys_with_correct_encoding(table):
    rng = random.Random(5)
    short = ["".join(rng.choices(ascii_uppercase + "234567", k=16)) for _ in range(100)]
    prefixed = [
        "key-" + "".join(rng.choices("0123456789ABCDEF", k=40)) + "/old"
        for _ in range(100)
    ]
    benign = [
        "Durchschnittlich",
        "state-of-the-art",
        "docs/internationalization_notes",
        "2025-01-31_backup",
    ]
    result = find_secrets(
        table(zip(f"é {token}." for token in short + prefixed + benign), "text string")
    )
    spans = [row.secrets for row in result.collect()]
    assert spans[:100].count([("base32", 2, 18)]) >= 0.97 * sum(
        not key.isalpha() for key in short
    )
    assert spans[100:200].count([("base16", 6, 46)]) >= 97
    assert not any(spans[200:])


def test_threshold_increases_only_for_lengths_with_many_borderline_tokens(table):
    rng = random.Random(3)

    def generate_borderline_tokens(length: int) -> list[str]:
        tokens = ["".join(rng.choices(BASE62, k=length)) for _ in range(2000)]
        return [
            token
            for token, p in zip(tokens, p_values(table, tokens))
            if 0.01 < p < 0.03
        ]

    short_tokens = generate_borderline_tokens(20)
    long_token = generate_borderline_tokens(64)[0]
    assert 15 < len(short_tokens) < 80
    result = find_secrets(
        table(zip(short_tokens + [long_token] * 50), "text string")
    ).filter("size(secrets) > 0")
    assert_rows_equal(result.select("text"), [(long_token,)] * 50)


def test_reports_regex_matched_key_once_and_handles_empty_input(table):
    key = "".join(random.Random(4).choices(BASE62, k=32))
    result = find_secrets(table([(1, f"secret: {key} {key}")], DOCS_SCHEMA))
    assert result.first().secrets == [("assign", 0, 40), ("base62", 41, 73)]
    assert find_secrets(table([], DOCS_SCHEMA)).collect() == []
