"""Resample sources to target weights with entropy balancing, using only DataFrame operations.

The sampling rates minimize relative entropy to a baseline of one copy per document, subject to each source's target
word count. The solution is ``min(max_copies, exp(tilt * size))``, where ``tilt`` is the dual variable of the
source's constraint. Long documents are therefore upsampled or downsampled the most, and few documents are affected.

Every step aggregates before shuffling, so skewed sources are safe. Per-source state stays in DataFrames, which Spark
broadcasts when they are small enough, and only totals are collected to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickloom.llm.columns import deterministic_uniform, unique_column_name, word_count
from clickloom.llm.rows import with_global_index
from clickloom.operators.joins import lookup
from clickloom.scratch import materialize_parquet

MAX_NEWTON_STEPS = 60
# The longest documents dominate the curvature but their rates saturate quickly, so a plain Newton step undershoots.
STEP_LENGTHS = (1.0, 1.25, 1.6, 2.5, 4.0, 8.0, 20.0)
# Allowed relative error between a source's expected and target word counts. Rounding corrects the residual.
TOLERANCE = 1e-3
# At this tilt, the rate underflows to zero even for a one-word document.
ZERO_RATE_TILT = -1000.0
# Priorities are fixed-point integers at this scale. Each pass of the cutoff search drops fewer low-order bits.
PRIORITY_SCALE = 2**30
PRIORITY_SHIFTS = (24, 12, 0)


@dataclass(frozen=True)
class MixConfig:
    """Target composition and size of a data mix.

    Attributes:
        weights: A mapping from source to weight, where unlisted sources get zero. Alternatively, a sequence of
            weights assigned round-robin to the sources in code point order, nulls last.
        volume: Target word count as a multiple of the corpus word count.
        max_copies: Maximum copies per document. A source's shortfall is redistributed to the other sources.
        seed: Seed for randomized rounding.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    volume: float = 1.0
    max_copies: int = 2
    seed: int = 0

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(weights) < 0 or self.volume < 0 or self.max_copies < 1:
            raise ValueError(
                "a recipe needs weights, none negative, a volume from 0 and max_copies from 1"
            )


def compute_copy_counts(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return ``doc_id``, ``source``, ``size``, ``source_size``, ``target``, ``rate`` and ``copies`` for each row.

    Each source's sampled word count is within half a document or `TOLERANCE` of its target. Rows with the same id and
    text are rounded together and count as one document for that bound. A null source is its own group, and null or
    blank texts get zero copies. Other columns are ignored. The result is independent of row order and partitioning.
    """
    doc_sizes = materialize_parquet(
        docs.select("doc_id", "source", *_sampling_columns(config))
    )
    rate = _sampling_rate(F.col("size"), F.col("tilt"), config)
    copies = _copy_count(F.col("size"), rate, F.col("draw"), F.col("cutoff")).alias(
        "copies"
    )
    joined = lookup(doc_sizes, _build_sampling_plan(doc_sizes, config), ["source"])
    return joined.select(
        "doc_id", "source", "size", "source_size", "target", rate.alias("rate"), copies
    )


def mix_documents(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Replicate rows according to `compute_copy_counts`, keeping all columns. The only join key is ``source``."""
    sampling_col, plan_col, copy_col = (
        unique_column_name(docs, hint) for hint in ("own", "plan", "copy")
    )
    plans = _build_sampling_plan(
        materialize_parquet(docs.select("source", *_sampling_columns(config))), config
    ).select(F.struct("*").alias(plan_col))
    sized_docs = docs.withColumn(sampling_col, F.struct(*_sampling_columns(config)))
    joined = sized_docs.join(
        plans, F.col("source").eqNullSafe(F.col(plan_col)["source"]), "left"
    )
    rate = _sampling_rate(F.col(sampling_col)["size"], F.col(plan_col)["tilt"], config)
    copies = _copy_count(
        F.col(sampling_col)["size"],
        rate,
        F.col(sampling_col)["draw"],
        F.col(plan_col)["cutoff"],
    )
    return joined.withColumn(
        copy_col, F.explode(F.array_repeat(F.lit(0), copies))
    ).drop(sampling_col, plan_col, copy_col)


def _sampling_columns(config: MixConfig) -> list[Column]:
    return [
        word_count("text").alias("size"),
        deterministic_uniform("doc_id", "text", F.lit(config.seed)).alias("draw"),
    ]


def _sampling_rate(size: Column, tilt: Column, config: MixConfig) -> Column:
    return F.when(
        size > 0, F.least(F.exp(tilt * size), F.lit(float(config.max_copies)))
    ).otherwise(0.0)


def _rounding_priority(size: Column, rate: Column, draw: Column) -> Column:
    """Return the Pareto sampling priority for rounding up. P(priority < 0) equals the rate's fractional part.

    Priorities of long documents are scaled away from 0, so short documents lie near the cutoff and fine-tune the total.
    """
    fraction = rate - F.floor(rate)
    log_odds = F.log(draw / (1 - draw)) - F.log(fraction / (1 - fraction))
    return F.floor(
        F.signum(log_odds) * F.log1p(size * F.abs(log_odds)) * PRIORITY_SCALE
    )


def _copy_count(size: Column, rate: Column, draw: Column, cutoff: Column) -> Column:
    return (
        F.floor(rate)
        + F.when(_rounding_priority(size, rate, draw) < cutoff, 1).otherwise(0)
    ).cast("int")


def _build_sampling_plan(doc_sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Return each source's ``source_size``, ``target``, ``tilt`` and priority ``cutoff`` below which rates round up."""
    histogram = materialize_parquet(
        doc_sizes.groupBy("source", "size").agg(F.sum("size").alias("words"))
    )
    sources = _with_source_weights(
        histogram.groupBy("source").agg(F.sum("words").alias("source_size")),
        config.weights,
    )
    duals = _solve_duals(histogram, _with_targets(sources, config), config)
    plan = lookup(duals, _find_priority_cutoffs(doc_sizes, duals, config), ["source"])
    return materialize_parquet(
        plan.select("source", "source_size", "target", "tilt", "cutoff")
    )


def _with_source_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        weight_exprs = (
            F.when(F.col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        return materialize_parquet(
            sources.withColumn("weight", F.coalesce(*weight_exprs, F.lit(0.0)))
        )
    ranked = with_global_index(sources, [F.asc_nulls_last("source")], "place")
    weight_index = (F.col("place") % len(weights)).cast("int")
    return ranked.withColumn(
        "weight", F.lit([float(weight) for weight in weights])[weight_index]
    )


def _with_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Allocate targets by water-filling: raise the words per unit weight until uncapped sources cover the shortfall."""
    capacity = F.col("source_size") * float(config.max_copies)
    level = 0.0
    while True:
        is_capped = F.col("weight") * level >= capacity
        remaining_words = F.sum("source_size") * config.volume - F.sum(
            F.when(is_capped, capacity).otherwise(0)
        )
        (next_level,) = sources.agg(
            F.try_divide(remaining_words, F.sum(F.when(~is_capped, F.col("weight"))))
        ).first()
        if (
            next_level is None
            or next_level <= level
            or math.isclose(next_level, level, rel_tol=1e-12)
        ):
            return sources.select(
                "source",
                "source_size",
                F.least(F.col("weight") * level, capacity).alias("target"),
            )
        level = next_level


def _solve_duals(
    histogram: DataFrame, targets: DataFrame, config: MixConfig
) -> DataFrame:
    """Solve the dual with Newton's method. The gradient is the ``excess`` word count and the Hessian is diagonal.

    Each pass over the histogram evaluates all `STEP_LENGTHS`. The copy cap makes the gradient non-smooth, so each pass
    also tries a bisection step. The initial root bracket runs from 0 to the tilt for one-word documents.
    """
    size, words, target, low, high, best = map(
        F.col, ("size", "words", "target", "low", "high", "best")
    )

    def evaluate_tilt(tilt: Column) -> Column:
        rate = _sampling_rate(size, tilt, config)
        excess = F.sum(words * rate) - target
        return F.struct(
            _round_to_float32(F.abs(excess)).alias("error"),
            tilt.alias("tilt"),
            excess.alias("excess"),
            F.sum(
                F.when(F.exp(tilt * size) <= config.max_copies, words * rate * size)
            ).alias("curvature"),
            (target - F.sum(words * F.floor(rate))).alias("missing"),
        )

    tilt_bound = F.log(F.try_divide(target, "source_size"))
    is_capped = target >= F.col("source_size") * config.max_copies
    initial_tilt = (
        F.when(target == 0, ZERO_RATE_TILT)
        .when(is_capped, tilt_bound + 1)
        .otherwise(0.0)
    )
    bracket = {
        "low": F.least(tilt_bound, F.lit(0.0)),
        "high": F.greatest(tilt_bound, F.lit(0.0)),
    }
    duals = targets.withColumns(
        {**bracket, "trials": F.array_repeat(initial_tilt, len(STEP_LENGTHS) + 1)}
    )

    outcomes = F.array(
        *(evaluate_tilt(F.col("trials")[n]) for n in range(len(STEP_LENGTHS) + 1))
    ).alias("outcomes")
    updates = {
        "best": F.array_min("outcomes"),
        "low": F.greatest(
            low,
            F.array_max(
                F.filter("outcomes", lambda trial: trial["excess"] < 0)["tilt"]
            ),
        ),
        "high": F.least(
            high,
            F.array_min(
                F.filter("outcomes", lambda trial: trial["excess"] > 0)["tilt"]
            ),
        ),
    }
    converged = best["error"] <= TOLERANCE * target
    step = -F.try_divide(best["excess"], best["curvature"])
    steps = [
        F.least(F.greatest(best["tilt"] + length * step, low), high)
        for length in STEP_LENGTHS
    ]
    trials = (
        F.when(converged, best["tilt"]).otherwise(_round_to_float32(tilt))
        for tilt in (*steps, (low + high) / 2)
    )
    state = [*targets.columns, *bracket, F.array(*trials).alias("trials")]
    for _ in range(MAX_NEWTON_STEPS):
        results = materialize_parquet(
            lookup(histogram, duals, ["source"]).groupBy(*duals.columns).agg(outcomes)
        )
        results = results.withColumns(updates)
        if results.filter(~converged).isEmpty():
            return results.select(*targets.columns, "best.tilt", "best.missing")
        duals = results.select(*state)
    raise RuntimeError(f"The mix's rates did not settle in {MAX_NEWTON_STEPS} steps")


def _round_to_float32(value: Column) -> Column:
    """Round to single precision to drop a sum's low-order bits, which depend on task completion order."""
    return value.cast("float").cast("double")


def _find_priority_cutoffs(
    doc_sizes: DataFrame, duals: DataFrame, config: MixConfig
) -> DataFrame:
    """Find the priority at which rounding up covers each source's ``missing`` words, without sorting documents.

    Each pass sums words per priority bucket. The next refines only the bucket where the running total meets the deficit.
    """
    priority = _rounding_priority(
        F.col("size"),
        _sampling_rate(F.col("size"), F.col("tilt"), config),
        F.col("draw"),
    )
    preceding_window = (
        Window.partitionBy("source")
        .orderBy("prefix")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    search_state = duals.select(
        "source", "tilt", F.greatest("missing", F.lit(0.0)).alias("missing")
    )
    in_range = priority.isNotNull()
    for shift in PRIORITY_SHIFTS:
        candidates = lookup(doc_sizes, search_state, ["source"], "inner").filter(
            in_range
        )
        buckets = candidates.groupBy(
            "source", "tilt", "missing", F.shiftright(priority, shift).alias("prefix")
        )
        totals = buckets.agg(F.sum("size").alias("words"))
        deficits = totals.withColumn(
            "missing",
            F.col("missing") - F.zeroifnull(F.sum("words").over(preceding_window)),
        )
        eligible = deficits.filter("missing >= 0").withColumn(
            "last", F.max("prefix").over(Window.partitionBy("source"))
        )
        search_state = materialize_parquet(
            eligible.filter("prefix = last").drop("last")
        )
        in_range = F.shiftright(priority, shift) == F.col("prefix")
    include_bucket = (2 * F.col("missing") >= F.col("words")).cast("int")
    return search_state.select(
        "source", (F.col("prefix") + include_bucket).alias("cutoff")
    )
