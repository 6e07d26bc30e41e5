"""Resample sources to target mixture weights by entropy balancing, using only built-in Spark functions.

Among all per-document sampling rates that meet each source's token target, entropy balancing picks those that
minimize the relative entropy from sampling every document once. The solution is an exponential tilt,

    rate = min(max_copies, exp(tilt * size)),

where a source's `tilt` is the Lagrange multiplier of its constraint. The convex dual is separable by source, so
Newton's method needs only a gradient and a curvature per source, aggregated over a size histogram at each step. Long
documents get the largest adjustments, which minimizes the documents dropped or repeated to reach the targets.

Text is never shuffled, and neither sources nor documents are collected to the driver, so both can scale freely.
"""

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    coalesce,
    count,
    count_if,
    exp,
    expr,
    floor,
    greatest,
    least,
    lit,
    log,
    monotonically_increasing_id,
    shiftrightunsigned,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tieout.functions.columns import col, make_struct
from tieout.llm.text import word_count
from tieout.plans.lookup import Lookup, join_on_keys, lookup_join
from tieout.plans.running import group_total, running_totals, running_total
from tieout.plans.scratch import materialize, materialize_and_measure, small_table

TOLERANCE = 1e-6
MAX_NEWTON_STEPS = 200

Weights = Mapping[str | None, float] | DataFrame


@dataclass(frozen=True)
class MixConfig:
    """Output size, token counting and column settings for source mixing."""

    share: float = 1.0
    """The output size, as a multiple of the corpus size."""
    max_copies: int = 3
    size: Callable[[Column], Column] = word_count
    """Returns the integer token count of a text column."""
    seed: int = 0
    id_col: str = "doc_id"
    text_col: str = "text"
    source_col: str = "source"

    def __post_init__(self) -> None:
        if not self.share >= 0 or self.max_copies < 1:
            raise ValueError(
                "A mix needs a share that is not negative, and must allow at least one copy"
            )


def mixing_plan(
    docs: DataFrame, weights: Weights, config: MixConfig = MixConfig()
) -> DataFrame:
    """Return the id, source, `size`, `source_size`, `target`, `rate` and `copies` for each row of `docs`.

    `weights` is a mapping or a DataFrame of (source, weight). Targets are proportional to weight and capped at
    `max_copies` times the source size, with the excess redistributed to other sources. `copies` is the rate rounded
    up or down so that each source is within half a document of its target. Results are deterministic regardless of
    partitioning or row order.

    Null is treated as a regular source, and null text has size 0. A source with no weight or no tokens gets no copies.
    Duplicate rows are counted separately, and only as many are rounded up as the target requires.
    """
    doc_sizes = materialize(
        docs.select(col(config.id_col).alias("id"), *_sampling_columns(config))
    )
    plan = _with_copies(
        doc_sizes, _compute_source_params(doc_sizes, weights, config), config
    )
    key_cols = F.col("id").alias(config.id_col), F.col("source").alias(
        config.source_col
    )
    return plan.select(*key_cols, "size", "source_size", "target", "rate", "copies")


def mix_sources(
    docs: DataFrame, weights: Weights, config: MixConfig = MixConfig()
) -> DataFrame:
    """Resample `docs` using the copy counts from `mixing_plan`, keeping only the input columns."""
    sources = _compute_source_params(
        materialize(docs.select(*_sampling_columns(config))), weights, config
    )
    plan = _with_copies(
        docs.select(struct("*").alias("document"), *_sampling_columns(config)),
        sources,
        config,
    )
    return plan.selectExpr("document", "explode(array_repeat(0, copies))").select(
        "document.*"
    )


def _sampling_columns(config: MixConfig) -> list[Column]:
    """Build the `source`, `size` and `draw` columns, where `draw` is a deterministic row hash scaled to (0, 1)."""
    bits = shiftrightunsigned(
        xxhash64(lit(config.seed), col(config.id_col), col(config.text_col)), 12
    )
    size = greatest(config.size(col(config.text_col)).cast("bigint"), lit(0))
    return [
        col(config.source_col).alias("source"),
        size.alias("size"),
        ((bits + 0.5) / 2**52).alias("draw"),
    ]


def _compute_source_params(
    doc_sizes: DataFrame, weights: Weights, config: MixConfig
) -> Lookup:
    """Compute the per-source target, tilt and rounding cutoff that determine each document's copy count."""
    if isinstance(weights, Mapping):
        weight_rows = ((source, float(weight)) for source, weight in weights.items())
        weights = small_table(
            doc_sizes.sparkSession, weight_rows, "source string, weight double"
        )
    histogram = materialize(doc_sizes.groupBy("source", "size").count())
    tilts = _solve_dual(
        histogram,
        _compute_targets(histogram, weights.toDF("source", "weight"), config),
        config,
    )
    params = join_on_keys(
        tilts.table,
        _rounding_cutoffs(_with_sampling_rates(doc_sizes, tilts, config)),
        ["source"],
        "left",
    )
    return Lookup(params, ["source"], n_parted=count_if(F.col("n_tied_up") > 0))


def _compute_targets(
    histogram: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Allocate targets by water-filling: equal tokens per unit of weight, capped at each source's limit."""
    tokens = F.col("count") * F.col("size")
    sizes = histogram.groupBy("source").agg(
        F.sum(tokens).alias("source_size"),
        try_divide(F.sum(tokens.cast("double") * F.col("size")), F.sum(tokens)).alias(
            "typical_size"
        ),
        ceil(sqrt(F.sum("count"))).alias("n_bins"),
    )
    weights = weights.groupBy("source").agg(
        F.sum(F.col("weight").cast("double")).alias("weight")
    )
    sources, metrics = materialize_and_measure(
        join_on_keys(sizes, weights, ["source"], "left").withColumn(
            "limit", F.col("source_size") * config.max_copies
        ),
        total=coalesce(F.sum("source_size"), lit(0)),
        n_invalid=count_if((F.col("weight") < 0) | (F.col("weight") >= math.inf)),
    )
    if metrics["n_invalid"]:
        raise ValueError("Weights must be finite and not negative")

    # Each source gives a candidate water level, assuming all preceding sources are capped. The maximum is the solution.
    weighted = sources.filter("weight > 0").withColumn(
        "full_at", F.col("limit") / F.col("weight")
    )
    cumulative = running_totals(
        weighted, [], ["full_at"], {"limit": F.sum("limit"), "weight": F.sum("weight")}
    )
    remaining_tokens = config.share * metrics["total"] - (
        running_total("limit") - F.col("limit")
    )
    remaining_weight = greatest(
        group_total("weight") - running_total("weight"), lit(0)
    ) + F.col("weight")
    level = cumulative.agg(F.max(remaining_tokens / remaining_weight)).first()[0] or 0.0
    return sources.withColumn(
        "target", least("limit", coalesce("weight", lit(0.0)) * level)
    )


def _solve_dual(histogram: DataFrame, sources: DataFrame, config: MixConfig) -> Lookup:
    """Solve for each source's `tilt` by Newton's method, falling back to bisection if a step leaves the bracket."""
    static_cols = ["source", "source_size", "target", "n_bins"]
    target = F.col("target")
    tilt = F.col("tilt")
    max_tilt = math.log(config.max_copies)
    log_ratio = coalesce(log(try_divide(target, F.col("source_size"))), lit(0.0))
    state = sources.select(
        *static_cols,
        when(target >= F.col("limit"), max_tilt)
        .otherwise(log_ratio / F.col("typical_size"))
        .alias("tilt"),
        least(log_ratio, lit(0.0)).alias("low"),
        lit(max_tilt).alias("high"),
        lit(False).alias("settled"),
    )

    tokens = F.col("count") * F.col("size") * _sampling_rate(config)
    curvature = when(_sampling_rate(config) < config.max_copies, tokens * F.col("size"))
    # Take the Newton step on the log token count, which is nearly linear in the tilt.
    residual = log(try_divide(target, F.col("taken")))
    newton = tilt + try_divide(residual * F.col("taken"), F.col("curvature"))
    low = when(F.col("taken") < target, tilt).otherwise(F.col("low"))
    high = when(F.col("taken") > target, tilt).otherwise(F.col("high"))
    converged = F.abs(F.col("taken") - target) <= TOLERANCE * target
    next_tilt = (
        when(converged, tilt)
        .when((low < newton) & (newton < high), newton)
        .otherwise((low + high) / 2)
    )

    for _ in range(MAX_NEWTON_STEPS):
        state_lookup = Lookup(state, ["source"], n_open=count_if(~F.col("settled")))
        if not state_lookup.measured["n_open"]:
            return Lookup(state_lookup.table.select(*static_cols, "tilt"), ["source"])
        per_source = state_lookup.join(histogram, "inner").groupBy(
            *static_cols, "tilt", "low", "high"
        )
        state = per_source.agg(
            F.sum(tokens).alias("taken"), F.sum(curvature).alias("curvature")
        ).select(
            *static_cols,
            next_tilt.alias("tilt"),
            low.alias("low"),
            high.alias("high"),
            converged.alias("settled"),
        )
    raise RuntimeError(
        f"Entropy balancing did not converge in {MAX_NEWTON_STEPS} steps"
    )


def _sampling_rate(config: MixConfig) -> Column:
    exponent = F.col("tilt") * F.col("size")
    is_capped = exponent >= math.log(config.max_copies)
    return (
        when(F.col("target") == 0, 0.0)
        .when(is_capped, float(config.max_copies))
        .otherwise(exp(exponent))
    )


def _with_sampling_rates(
    df: DataFrame, sources: Lookup, config: MixConfig
) -> DataFrame:
    """Add each row's sampling `rate` and `place`, its ranking key for rounding up (null for integer rates).

    Ranking follows Pareto sampling, so a row is rounded up with probability close to the fractional part of its rate.
    """
    with_rates = sources.join(df, "left").withColumn("rate", _sampling_rate(config))
    draw, fraction = F.col("draw"), F.col("rate") % 1
    rank_key = when(
        fraction > 0,
        draw * (1 - fraction) / (draw * (1 - fraction) + fraction * (1 - draw)),
    )
    return with_rates.withColumn("place", rank_key * F.col("n_bins"))


def _rounding_cutoffs(with_rates: DataFrame) -> DataFrame:
    """Find the `place` cutoff per source such that rounding up the rows below it best matches the token target.

    The search runs across bins and then within one bin, so a task sorts only about sqrt(n) of a source's n rows.
    Duplicate rows share a `place`; `n_tied_up` is the number of rows exactly at the `cutoff` to also round up.
    """
    source_window = Window.partitionBy("source")
    binned = with_rates.withColumn("bin", floor("place"))
    bins = binned.groupBy("source", "target", "bin").agg(
        F.sum(floor("rate") * F.col("size")).alias("certain"),
        F.sum("size").alias("words"),
    )
    preceding_tokens = F.sum("words").over(
        source_window.orderBy(asc_nulls_last("bin"))
    ) - F.col("words")
    deficits = bins.withColumn(
        "lacking",
        F.col("target") - F.sum("certain").over(source_window) - preceding_tokens,
    )
    cutoff_bins = (
        deficits.filter("lacking > 0 AND bin IS NOT NULL")
        .groupBy("source")
        .agg(F.max("bin").alias("bin"), F.min("lacking").alias("lacking"))
    )
    candidates = (
        lookup_join(binned, cutoff_bins, ["source", "bin"], "inner")
        .groupBy("source", "bin", "lacking", "place")
        .agg(F.sum("size").alias("words"), count("*").alias("n_rows"))
        .withColumn(
            "before",
            F.sum("words").over(source_window.orderBy("place")) - F.col("words"),
        )
        .withColumn(
            "n_wanted", expr("floor((lacking - before) / words * n_rows + 0.5)")
        )
    )
    cutoff = when(
        F.col("n_wanted") < F.col("n_rows"),
        make_struct(cutoff=F.col("place"), n_tied_up=F.col("n_wanted")),
    )
    min_cutoff = F.min(
        cutoff.otherwise(make_struct(cutoff=F.col("bin") + 1, n_tied_up=0))
    )
    return (
        candidates.groupBy("source")
        .agg(min_cutoff.alias("stop"))
        .select("source", "stop.*")
    )


def _with_copies(df: DataFrame, sources: Lookup, config: MixConfig) -> DataFrame:
    with_rates = _with_sampling_rates(df, sources, config).withColumn(
        "is_up", F.col("place") < F.col("cutoff")
    )
    if sources.measured["n_parted"]:
        is_tied = expr("(place = cutoff AND n_tied_up > 0) IS true")
        with_rates = with_rates.filter(~is_tied).unionByName(
            _break_ties(with_rates.filter(is_tied), df.columns)
        )
    return with_rates.withColumn("copies", expr("int(floor(rate)) + if(is_up, 1, 0)"))


def _break_ties(tied: DataFrame, input_cols: list[str]) -> DataFrame:
    """Round up the first `n_tied_up` rows per source. Order can vary only among rows equal in all `input_cols`."""
    order_cols = {
        "hash": xxhash64(struct(*input_cols).cast("string")),
        "row_no": monotonically_increasing_id(),
    }
    numbered = materialize(tied.withColumns(order_cols))
    sort_key = struct(*order_cols)
    ranked = running_totals(
        numbered, ["source", "n_tied_up"], [*order_cols], {"n": count("*")}
    )
    cutoffs = ranked.filter(running_total("n") == F.col("n_tied_up")).select(
        "source", sort_key.alias("last_up")
    )
    flagged = lookup_join(numbered, cutoffs, ["source"], "inner").withColumn(
        "is_up", sort_key <= F.col("last_up")
    )
    return flagged.select(*tied.columns)
