"""Detect credentials in text by known patterns and randomness tests, using only built-in Spark functions.

A key with no recognizable name or prefix can still be detected because it passes the tests in the `randomness` module.
So do a few ordinary tokens, especially short ones, and a corpus has billions of tokens. The threshold is therefore
calibrated on the whole corpus, per encoding and length band. True keys have uniform p-values, so their number is
estimated as twice the count of tokens with p > 0.5. The p-value threshold is lowered as long as the estimated keys
account for nearly all tokens that pass it.

The texts are scanned twice and never shuffled.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    ceil,
    coalesce,
    concat,
    concat_ws,
    explode,
    flatten,
    floor,
    get,
    greatest,
    inline,
    length,
    lit,
    log2,
    map_from_arrays,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    split,
    sqrt,
    transform,
    when,
    zip_with,
)

from tieout.functions.columns import col, make_struct
from tieout.llm.arrays import let, prefix_scan
from tieout.llm.randomness import infer_encoding, randomness_p_value
from tieout.llm.text import null_to_empty

# Maps each kind to (regex, capture group containing the secret, minimum length of that group).
PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]{16,}", 0, 20),
    "hex": ("[0-9a-f]{24,}", 0, 24),
}
# Every token with a p-value above 0.5 is treated as a key, so short names and codes would be false positives.
MIN_KEY_LENGTH = 16
CANDIDATE_PATTERN = f"[A-Za-z0-9+/_-]{{{MIN_KEY_LENGTH},}}"
# A key attached to a prefix or a path has its own encoding, so segments are also tested separately.
SEGMENT_PATTERN = f"[A-Za-z0-9+]{{{MIN_KEY_LENGTH},}}"
BANDS_PER_DOUBLING = 2
# A token with a p-value below 0.5 ** MAX_SURPRISAL is never considered random, however few similar tokens there are.
MAX_SURPRISAL = 12
# Random tokens match this pattern even more rarely, and the randomness tests alone cannot rule out every short word.
PLAIN_WORD_PATTERN = r"\A[A-Za-z][a-z]+\z"


def find_secrets(
    docs: DataFrame, false_discovery_rate: float = 0.01, text_col: str = "text"
) -> DataFrame:
    """Add `secrets` to `docs`: an array of spans with `kind`, `start` and exclusive `end`, measured in code points.

    Spans are sorted by start, then by kind in `PATTERNS` order. Matches of a pattern are leftmost, non-overlapping
    and always reported. A random token has its encoding as its kind, and is omitted if a pattern match covers it.
    If a token is not random as a whole, its segments between `/`, `_` and `-` are tested individually. Null or empty
    text gives an empty array. Identical texts get identical spans, and duplicates do not affect the thresholds.
    """
    if not 0 <= false_discovery_rate < 1:
        raise ValueError(
            f"The false discovery rate must be at least 0 and below 1, not {false_discovery_rate}"
        )
    text = null_to_empty(col(text_col))
    tokens = docs.select(explode(_extract_all(text, CANDIDATE_PATTERN)).alias("token"))
    with_segments = array_append(
        _extract_all(F.col("token"), SEGMENT_PATTERN), F.col("token")
    )
    thresholds = _surprisal_thresholds(
        tokens.select(explode(with_segments).alias("token")), false_discovery_rate
    )
    spans = [
        *(_pattern_spans(text, order, kind) for order, kind in enumerate(PATTERNS)),
        _random_token_spans(text, thresholds),
    ]
    return docs.withColumn(
        "secrets", let(sort_array(concat(*spans)), _drop_covered_spans)
    )


def _extract_all(text: Column, pattern: str) -> Column:
    return regexp_extract_all(text, lit(pattern), 0)


def _matches_with_offsets(text: Column, pattern: str) -> Column:
    """Return the `start`, `end` and `value` of each regex match.

    Spark does not expose match offsets, so they are computed as a cumulative sum of gap and match lengths.
    """

    def add_offsets(values: Column) -> Column:
        gaps = when(
            size(values) > 0, F.slice(split(text, pattern), 1, size(values))
        ).otherwise(values)
        ends = prefix_scan(
            zip_with(gaps, values, lambda gap, value: length(gap) + length(value))
        )
        return zip_with(
            values,
            ends,
            lambda value, end: make_struct(
                start=end - length(value), end=end, value=value
            ),
        )

    return let(_extract_all(text, pattern), add_offsets)


def _make_span(match: Column, order: int, kind: Column | str) -> Column:
    return make_struct(start=match["start"], order=order, end=match["end"], kind=kind)


def _pattern_spans(text: Column, order: int, kind: str) -> Column:
    pattern, group, min_length = PATTERNS[kind]
    valid_matches = F.filter(
        _matches_with_offsets(text, pattern),
        lambda match: length(regexp_extract(match["value"], pattern, group))
        >= min_length,
    )
    return transform(valid_matches, lambda match: _make_span(match, order, kind))


def _random_token_spans(text: Column, thresholds: dict[str, int]) -> Column:
    threshold_map = map_from_arrays(
        lit(list(thresholds)).cast("array<string>"),
        lit(list(thresholds.values())).cast("array<int>"),
    )

    def is_random(match: Column) -> Column:
        return let(
            _score_token(match["value"]),
            lambda score: score["surprise"] <= threshold_map[score["stratum"]],
        )

    def find_random_parts(match: Column) -> Column:
        def to_text_offsets(segment: Column) -> Column:
            start = match["start"]
            return make_struct(
                start=start + segment["start"],
                end=start + segment["end"],
                value=segment["value"],
            )

        segments = F.filter(
            _matches_with_offsets(match["value"], SEGMENT_PATTERN),
            lambda segment: segment["value"] != match["value"],
        )
        return when(is_random(match), array(match)).otherwise(
            transform(F.filter(segments, is_random), to_text_offsets)
        )

    random_matches = flatten(
        transform(_matches_with_offsets(text, CANDIDATE_PATTERN), find_random_parts)
    )
    return transform(
        random_matches,
        lambda match: _make_span(match, len(PATTERNS), infer_encoding(match["value"])),
    )


def _score_token(token: Column) -> Column:
    """Return a token's `stratum` (encoding and length band) and `surprise` (-log2 of its p-value, rounded up)."""

    def compute_score(encoding: Column) -> Column:
        band = floor(log2(length(token) + 0.5) * BANDS_PER_DOUBLING)
        bits = ceil(
            -log2(
                greatest(
                    randomness_p_value(token, encoding), lit(0.5 ** (MAX_SURPRISAL + 1))
                )
            )
        )
        surprisal = when(token.rlike(PLAIN_WORD_PATTERN), MAX_SURPRISAL + 1).otherwise(
            greatest(bits, lit(1))
        )
        return make_struct(stratum=concat_ws(":", encoding, band), surprise=surprisal)

    return let(infer_encoding(token), compute_score)


def _surprisal_thresholds(
    tokens: DataFrame, false_discovery_rate: float
) -> dict[str, int]:
    """Return the maximum surprisal allowed in each stratum. There are at most 64 strata per encoding."""
    scored = tokens.distinct().select(inline(array(_score_token(F.col("token")))))
    histogram = (
        scored.filter(F.col("surprise") <= MAX_SURPRISAL)
        .groupBy("stratum", "surprise")
        .count()
    )
    stratum_window = Window.partitionBy("stratum")
    n_upper_half = F.sum(
        when(F.col("surprise") == 1, F.col("count")).otherwise(0)
    ).over(stratum_window)
    # Add a margin of three standard deviations, so that a handful of keys is not rejected due to sampling noise.
    n_keys = 2 * (sqrt(n_upper_half) + 1.5) ** 2
    expected_keys = n_keys * (1 - F.pow(lit(0.5), "surprise"))
    estimated_fdr = 1 - expected_keys / F.sum("count").over(
        stratum_window.orderBy("surprise")
    )
    allowed = histogram.withColumn("false_share", estimated_fdr).filter(
        F.col("false_share") <= false_discovery_rate
    )
    return dict(allowed.groupBy("stratum").agg(F.max("surprise")).collect())


def _drop_covered_spans(spans: Column) -> Column:
    def filter_spans(running_max_end: Column) -> Column:
        def should_keep(span: Column, index: Column) -> Column:
            return (span["order"] < len(PATTERNS)) | (
                span["end"] > coalesce(get(running_max_end, index - 1), lit(0))
            )

        return F.filter(spans, should_keep)

    filtered = let(prefix_scan(spans["end"], greatest), filter_spans)
    return transform(
        filtered,
        lambda span: make_struct(
            kind=span["kind"], start=span["start"], end=span["end"]
        ),
    )
