"""Statistical tests, as Spark expressions, of whether a token could have been drawn at random from its alphabet."""

import math
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    cbrt,
    concat,
    create_map,
    exp,
    get,
    length,
    lit,
    lower,
    octet_length,
    position,
    replace,
    size,
    split,
    sqrt,
    transform,
    translate,
    try_divide,
    when,
    zip_with,
)

from tieout.functions.columns import first_matching_label
from tieout.llm.arrays import let

# Encodings ordered from the smallest alphabet to the largest. Single-case encodings require both digits and letters,
# so that a plain word or number is tested against a large alphabet, where it is clearly non-random.
ENCODINGS = {
    "base16": (r"(?=.*\d)(?=.*\D)([0-9a-f]+|[0-9A-F]+)", digits + "abcdef"),
    "base32": (r"(?=.*\d)(?=.*\D)([2-7a-z]+|[2-7A-Z]+)", "234567" + ascii_lowercase),
    "base36": (r"(?=.*\d)(?=.*\D)([0-9a-z]+|[0-9A-Z]+)", digits + ascii_lowercase),
    "base62": ("[0-9A-Za-z]+", digits + ascii_uppercase + ascii_lowercase),
    "base64": ("[0-9A-Za-z+/_-]+", digits + ascii_uppercase + ascii_lowercase + "+/"),
}
MIXED_CASE_ENCODINGS = ("base62", "base64")
# Character classes whose frequencies differ between natural text and random strings.
SYMBOL_CLASSES = (
    digits,
    "aeiou",
    "AEIOU",
    "bcdfghjklmnpqrstvwxyz",
    "BCDFGHJKLMNPQRSTVWXYZ",
    "+/",
)


def infer_encoding(token: Column) -> Column:
    """Return the name of the narrowest encoding that matches the token, or null if none does."""
    return first_matching_label(
        {
            name: token.rlike(rf"\A{pattern}\z")
            for name, (pattern, _) in ENCODINGS.items()
        }
    )


def randomness_p_value(token: Column, encoding: Column) -> Column:
    """Return the combined p-value of all tests: roughly uniform for random tokens, near 0 for words and patterns."""
    return let(
        run_randomness_tests(token, encoding),
        lambda p_values: 1 - F.pow(1 - array_min(p_values), size(p_values)),
    )


def run_randomness_tests(token: Column, encoding: Column) -> Column:
    """Return the p-values of the symbol uniformity, class uniformity, runs and serial correlation tests."""
    alphabets = create_map(
        *(
            lit(part)
            for name, (_, letters) in ENCODINGS.items()
            for part in (name, letters)
        )
    )
    normalized = when(
        encoding.isin(*MIXED_CASE_ENCODINGS), translate(token, "-_", "+/")
    ).otherwise(lower(token))

    def run_tests(symbols: Column, alphabet: Column) -> Column:
        midpoint = (length(alphabet) + 1) / 2
        centred = transform(
            split(symbols, ""), lambda symbol: position(symbol, alphabet) - midpoint
        )
        lag_products = let(
            centred,
            lambda arr: transform(
                F.slice(arr, 2, size(arr)), lambda x, i: x * get(arr, i)
            ),
        )
        uniformity = array(
            _symbol_uniformity_test(symbols, alphabet),
            _class_uniformity_test(symbols, alphabet),
        )
        return concat(
            uniformity,
            let(
                lag_products,
                lambda arr: array(
                    _runs_test(arr), _serial_correlation_test(arr, alphabet)
                ),
            ),
        )

    return let(
        normalized,
        lambda symbols: let(
            alphabets[encoding], lambda alphabet: run_tests(symbols, alphabet)
        ),
    )


def _symbol_uniformity_test(symbols: Column, alphabet: Column) -> Column:
    n = octet_length(symbols)
    k = octet_length(alphabet)
    squared_counts = transform(
        split(alphabet, ""),
        lambda symbol: (n - octet_length(replace(symbols, symbol))) ** 2,
    )
    return _chi_squared_tail(_array_sum(squared_counts) * k / n - n, k - 1)


def _class_uniformity_test(symbols: Column, alphabet: Column) -> Column:
    """Run a chi-squared test on symbol classes, which has power even for tokens too short to repeat many symbols."""

    def class_frequency(text: Column, members: str) -> Column:
        return 1 - octet_length(translate(text, members, "")) / octet_length(text)

    observed, expected = (
        array(*(class_frequency(text, members) for members in SYMBOL_CLASSES))
        for text in (symbols, alphabet)
    )
    terms = F.filter(
        zip_with(observed, expected, lambda x, y: try_divide((x - y) ** 2, y)),
        lambda x: x.isNotNull(),
    )
    return let(
        terms,
        lambda arr: _chi_squared_tail(
            _array_sum(arr) * octet_length(symbols), size(arr) - 1
        ),
    )


def _runs_test(lag_products: Column) -> Column:
    """Test whether adjacent symbols fall in different halves of the alphabet, ending a run, half of the time."""
    sign_changes = size(F.filter(lag_products, lambda product: product < 0))
    return 2 * _normal_tail(
        F.abs(2.0 * sign_changes - size(lag_products)) / sqrt(size(lag_products))
    )


def _serial_correlation_test(lag_products: Column, alphabet: Column) -> Column:
    variance = (length(alphabet) ** 2 - 1) / 12
    return 2 * _normal_tail(
        F.abs(_array_sum(lag_products)) / variance / sqrt(size(lag_products))
    )


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda total, value: total + value)


def _chi_squared_tail(statistic: Column, degrees_of_freedom: Column) -> Column:
    """Approximate the chi-squared upper tail with the Wilson-Hilferty cube-root transform, which is close to normal."""
    variance = 2 / (9 * degrees_of_freedom)
    return _normal_tail(
        (cbrt(statistic / degrees_of_freedom) - 1 + variance) / sqrt(variance)
    )


def _normal_tail(z_score: Column) -> Column:
    """Approximate the normal upper tail with the Borjesson-Sundberg formula, accurate to 0.3% for any z-score."""

    def tail(z: Column) -> Column:
        tail_prob = (
            exp(-z * z / 2)
            / math.sqrt(2 * math.pi)
            / (0.661 * F.abs(z) + 0.339 * sqrt(z * z + 5.51))
        )
        return when(z >= 0, tail_prob).otherwise(1 - tail_prob)

    return let(z_score, tail)
