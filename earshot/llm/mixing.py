"""Resample sources to target weights using entropy balancing (Hainmueller 2012).

Each document gets a sampling rate, its expected number of copies. The rates are as close to 1 as
possible, in relative entropy, while meeting every source's target word count without exceeding
`max_copies`. The solution is an exponential tilt with one Lagrange multiplier per source:

    rate = min(max_copies, exp(tilt * size))

Upsampling and downsampling therefore mostly affect long documents, and as many documents as
possible keep exactly one copy. The multipliers minimise the convex dual, whose gradient is the
sampled word count minus the target. Sources, multipliers and Newton steps all stay in DataFrames.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from earshot.llm.corpus import document_key, packed, text_or_empty, unpack_rows
from earshot.operators.lookup import Lookup, attach, estimate_row_bytes
from earshot.operators.ordered import scan_ordered_groups, sum_preceding
from earshot.operators.reshape import union_all
from earshot.storage.workspace import stage, stage_with_metrics

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Relative tolerance on each source's target. The rounding step corrects the remaining error.
_TOLERANCE = 1e-4
_NUM_PRIORITY_BUCKETS = 256


@dataclass(frozen=True)
class MixConfig:
    """Mix settings. `budget` is a multiple of the corpus word count; `seed` controls rate rounding."""

    budget: float = 1.0
    max_copies: int = 2
    seed: int = 0

    def __post_init__(self) -> None:
        if self.budget < 0 or self.max_copies < 1:
            raise ValueError(
                "budget must not be negative, and max_copies must be at least 1"
            )


def plan_mix(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Return `doc_id`, `source`, `size`, `source_size`, `target`, `rate` and `copies` for each row.

    Sizes and targets are word counts. `weights` has `source` and `weight` columns. The budget is
    allocated by weight, and any shortfall from a source capped at `max_copies` is redistributed to
    the others by weight. Copy counts are deterministic and meet each target to within half a document.

    A null source is treated as a regular source. Sources without a finite, positive weight get no
    copies, nor do null or empty texts. Duplicate rows each count and are rounded identically.
    Texts are never truncated, other columns are ignored, and empty input gives an empty result.
    """
    doc_sizes = _compute_document_sizes(docs, config)
    return _add_copy_counts(
        doc_sizes, _solve_sampling_params(doc_sizes, weights, config), config
    ).select(
        "doc_id", "origin.source", "size", "source_size", "target", "rate", "copies"
    )


def mix_documents(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Repeat each row by its `plan_mix` copy count, preserving the input columns."""
    doc_sizes = _compute_document_sizes(docs, config)
    source_params = _solve_sampling_params(doc_sizes, weights, config)
    with_copies = _add_copy_counts(
        packed(docs, **_sampling_columns(config)), source_params, config
    )
    return unpack_rows(
        with_copies.select("row", F.explode(F.array_repeat(F.lit(0), "copies")))
    )


def _sampling_columns(config: MixConfig) -> dict[str, Column]:
    doc_hash = F.shiftrightunsigned(F.xxhash64(F.lit(config.seed), document_key()), 12)
    return {
        "origin": F.struct("source"),
        "size": F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("bigint"),
        "draw": (doc_hash + 0.5) / 2**52,
    }


def _compute_document_sizes(docs: DataFrame, config: MixConfig) -> DataFrame:
    return stage(
        packed(docs, doc_id=F.col("doc_id"), **_sampling_columns(config)).drop("row")
    )


def _sampling_rate(config: MixConfig) -> Column:
    capped_rate = F.least(
        F.lit(float(config.max_copies)), F.exp(F.col("tilt") * F.col("size"))
    )
    return F.when(F.col("size") > 0, capped_rate).otherwise(0.0)


def _sampling_priority(rate: Column) -> Column:
    """Return the priority for rounding a rate up, lowest first (Pareto sampling, Rosén 1997)."""
    down_weight = F.col("draw") * (1 - rate % 1)
    up_weight = (1 - F.col("draw")) * (rate % 1)
    return F.when(rate % 1 > 0, down_weight / (down_weight + up_weight))


def _add_copy_counts(
    doc_sizes: DataFrame, source_params: Lookup, config: MixConfig
) -> DataFrame:
    rate = F.col("rate")
    extra_copy = F.when(
        _sampling_priority(rate) <= F.col("last_priority"), 1
    ).otherwise(0)
    with_rates = attach(doc_sizes, source_params, spread_by=["draw"]).withColumn(
        "rate", _sampling_rate(config)
    )
    return with_rates.withColumn("copies", (F.floor(rate) + extra_copy).cast("int"))


def _solve_sampling_params(
    doc_sizes: DataFrame, weights: DataFrame, config: MixConfig
) -> Lookup:
    """Return a lookup of each source's `tilt` and its cutoff for rounding up, `last_priority`."""
    # Documents with the same source and size share a rate, so the solver only needs these aggregates.
    size_totals = stage(
        doc_sizes.groupBy("origin", "size").agg(F.sum("size").alias("words"))
    )
    tilts = _solve_tilts(
        size_totals, _compute_source_targets(size_totals, weights, config), config
    )
    candidates = (
        attach(doc_sizes, tilts, spread_by=["draw"])
        .select(
            "origin",
            "room",
            "size",
            _sampling_priority(_sampling_rate(config)).alias("priority"),
        )
        .dropna(subset="priority")
    )
    source_params = tilts.rows.select("origin", "source_size", "target", "tilt")
    return Lookup.of(
        source_params.join(_find_priority_cutoffs(candidates), "origin", "left"),
        "origin",
    )


def _find_priority_cutoffs(candidates: DataFrame) -> DataFrame:
    """Find the priority cutoff per source whose extra copies best fill its remaining budget, `room`.

    Priorities are bucketed and aggregated, so only the bucket containing the cutoff needs sorting.
    """
    candidates = candidates.withColumn(
        "band", F.floor(F.col("priority") * _NUM_PRIORITY_BUCKETS)
    )
    preceding_words = F.sum("words").over(
        Window.partitionBy("origin").orderBy("band")
    ) - F.col("words")
    buckets = stage(
        candidates.groupBy("origin", "room", "band")
        .agg(F.sum("size").alias("words"), F.max("priority").alias("priority"))
        .withColumn("left", F.col("room") - preceding_words)
    )
    cutoff_buckets = buckets.filter("0 <= left AND left < words").select(
        "origin", "band", "left"
    )
    cutoff_candidates = stage(
        attach(
            candidates,
            Lookup.of(cutoff_buckets, "origin", "band"),
            spread_by=["priority"],
        )
        .dropna(subset="left")
        .groupBy("origin", "left", "priority")
        .agg(F.sum("size").alias("words"))
    )
    cumulative = scan_ordered_groups(
        cutoff_candidates, ["origin"], ["priority"], {"before": sum_preceding("words")}
    )
    within_budget = union_all(
        [
            buckets.filter("words <= left"),
            cumulative.filter("before + words / 2 <= left"),
        ]
    )
    return within_budget.groupBy("origin").agg(F.max("priority").alias("last_priority"))


def _compute_source_targets(
    size_totals: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Allocate the word budget by weight, redistributing from capped sources (water-filling)."""
    weights = weights.filter(F.col("weight") < math.inf)
    weights = weights.groupBy(F.struct("source").alias("origin")).agg(
        F.max("weight").alias("own")
    )
    source_stats = size_totals.groupBy("origin").agg(
        F.sum("words").alias("source_size"),
        F.min(F.nullifzero("size")).alias("shortest"),
        F.max("size").alias("longest"),
        F.expr("try_divide(sum(words), sum(try_divide(words, size))) AS mean_size"),
    )
    weight = F.col("weight")
    capacity = config.max_copies * F.col("source_size")
    sources, totals = stage_with_metrics(
        source_stats.join(weights, "origin", "left").withColumn(
            "weight", F.greatest("own", F.lit(0.0))
        ),
        words=F.zeroifnull(F.sum("source_size")),
        weight=F.sum(weight),
    )
    budget = config.budget * totals["words"]
    words_per_weight = 0.0
    capped_words = 0
    uncapped_weight = totals["weight"]
    num_capped = 0
    while uncapped_weight:
        words_per_weight = (budget - capped_words) / uncapped_weight
        is_capped = capacity < words_per_weight * weight
        prev_num_capped = num_capped
        num_capped, capped_words, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.sum(F.when(is_capped, capacity)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if num_capped <= prev_num_capped:
            break
    return sources.withColumn(
        "target", F.least(capacity, words_per_weight * weight)
    ).drop("own", "weight")


def _solve_tilts(
    size_totals: DataFrame, targets: DataFrame, config: MixConfig
) -> Lookup:
    """Solve for each source's tilt using Newton's method on the dual.

    Each document has one source, so the Hessian is diagonal. Capping rates at `max_copies` makes
    the gradient non-smooth, so each source keeps a bracket around its solution and falls back to
    log-scale bisection whenever a Newton step would leave it.
    """
    ratio = F.try_divide("target", "source_size")
    bounds = [
        F.try_divide(F.log(ratio), size_col) for size_col in ("shortest", "longest")
    ]
    initial_tilt = F.when(ratio >= config.max_copies, math.inf).when(
        ratio > 0, F.log(ratio) / F.col("mean_size")
    )
    state = targets.select(
        "origin",
        "source_size",
        "target",
        F.least(*bounds).alias("low"),
        F.greatest(*bounds).alias("high"),
        initial_tilt.otherwise(-math.inf).alias("tilt"),
    )
    tilts = Lookup.of(state, "origin")

    rate = _sampling_rate(config)
    words = F.col("words")
    slope = F.when(rate < config.max_copies, rate * F.col("size"))
    tilt, gradient = F.col("tilt"), F.col("gradient")
    is_unconverged = F.abs(gradient) > _TOLERANCE * F.col("target")
    low = F.when(gradient < 0, tilt).otherwise(F.col("low"))
    high = F.when(gradient > 0, tilt).otherwise(F.col("high"))
    newton_tilt = tilt - F.try_divide(gradient, "hessian")
    bracketed_tilt = F.when((low < newton_tilt) & (newton_tilt < high), newton_tilt)
    next_tilt = F.when(
        is_unconverged, bracketed_tilt.otherwise(F.signum(tilt) * F.sqrt(low * high))
    ).otherwise(tilt)
    while True:
        derivatives = (
            attach(size_totals, tilts, spread_by=["size"])
            .groupBy(*state.columns)
            .agg(
                (F.sum(words * rate) - F.col("target")).alias("gradient"),
                F.sum(words * slope).alias("hessian"),
                (F.col("target") - F.sum(words * F.floor(rate))).alias("room"),
            )
        )
        derivatives, metrics = stage_with_metrics(
            derivatives,
            open=F.count_if(is_unconverged),
            size=F.zeroifnull(F.sum(estimate_row_bytes(derivatives))),
        )
        next_state = derivatives.withColumns(
            {"low": low, "high": high, "tilt": next_tilt}
        )
        tilts = Lookup(next_state, ("origin",), metrics["size"])
        if not metrics["open"]:
            return tilts
