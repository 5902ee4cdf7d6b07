"""Data-driven attribution with channel weights fitted by logistic regression."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.attribution.journeys import TOUCH_ORDER, build_touchpoints
from clickloom.functions.channels import channel_names
from clickloom.functions.times import WEEK
from clickloom.functions.values import unpivot_values
from clickloom.learning.logistic import LogisticModel, fit_logistic
from clickloom.operators.time_windows import TimedRows, look_ahead, look_back, total
from clickloom.scratch import materialize_checkpoint
from clickloom.settings import DEFAULTS, Settings
from clickloom.sources.tables import Sources

# Ensures a conversion is fully attributed even when all of its channels have a fitted weight of zero.
MIN_WEIGHT = 1e-4


def attribution_learned_credit(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    half_life: timedelta = WEEK,
) -> DataFrame:
    """Attribute conversions to touchpoints by their estimated contribution to the odds of converting.

    Each session defines a journey: its touchpoints, labelled by whether it converted. A journey's exposure to a
    channel is its time-decayed touchpoint count for that channel, and a logistic regression fits a non-negative
    ``channel_weight`` to each ``log1p(exposure)``. A conversion is split among channels by their log-odds
    contribution, and within a channel by the touchpoints' time decay.

    Returns one row per touchpoint that preceded a conversion, with ``conversions_touched`` and the ``credit``
    attributed to it. Credits sum to the number of conversions.
    """
    window = settings.attribution_window
    exposure_columns = _exposure_columns(settings)
    sessions, journeys = _build_journeys(Sources(spark, data_dir), settings, half_life)
    model = _fit_conversion_model(journeys, exposure_columns.values())
    channels = list(exposure_columns)
    features = model.features
    weights = [max(weight, MIN_WEIGHT) for weight in model.weights]
    channel_weight = F.map_from_arrays(F.lit(channels), F.lit(weights))[
        F.col("channel")
    ]

    total_contribution = sum(
        weight * feature for weight, feature in zip(weights, features, strict=True)
    )
    unpivoted_exposures = unpivot_values(exposure_columns).alias("channel", "exposure")
    exposure = F.col("exposure")
    conversion_exposures = journeys.filter("converted").select(
        "user_id",
        *TOUCH_ORDER,
        total_contribution.alias("all_added"),
        unpivoted_exposures,
    )
    credited_sessions = look_ahead(
        sessions,
        TimedRows(conversion_exposures.filter(exposure > 0), "session_id"),
        ["user_id", "channel"],
        window,
        conversions_touched=total(F.lit(1)),
        credit=total(
            channel_weight * F.log1p(exposure) / F.col("all_added") / exposure,
            half_life,
        ),
    )
    return credited_sessions.filter(F.col("credit").isNotNull()).select(
        F.col("session_id").alias("touch_session_id"),
        "user_id",
        F.col("time").alias("touch_time"),
        "channel",
        channel_weight.alias("channel_weight"),
        "conversions_touched",
        "credit",
    )


def compute_holdout_log_loss(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    half_life: timedelta = WEEK,
    folds: int = 5,
) -> DataFrame:
    """Evaluate the attribution model on a holdout set of one in ``folds`` users.

    Returns the number of holdout ``journeys``, the model's ``log_loss`` on them, and the ``baseline_loss`` of
    always predicting the holdout conversion rate.
    """
    _, journeys = _build_journeys(Sources(spark, data_dir), settings, half_life)
    is_holdout = F.xxhash64("user_id") % folds == 0
    converted = F.col("converted")
    probability = _fit_conversion_model(
        journeys.filter(~is_holdout), _exposure_columns(settings).values()
    ).probability()
    base_rate = F.avg(converted.cast("int"))
    return journeys.filter(is_holdout).agg(
        F.count("*").alias("journeys"),
        F.avg(-F.log(F.when(converted, probability).otherwise(1 - probability))).alias(
            "log_loss"
        ),
        (-base_rate * F.log(base_rate) - (1 - base_rate) * F.log(1 - base_rate)).alias(
            "baseline_loss"
        ),
    )


def _exposure_columns(settings: Settings) -> dict[str, str]:
    return {
        name: f"exposure_{index}"
        for index, name in enumerate(channel_names(settings.own_domain))
    }


def _build_journeys(
    sources: Sources, settings: Settings, half_life: timedelta
) -> tuple[TimedRows, DataFrame]:
    """Return all touchpoints, and the channel exposures of the journey ending at each one."""
    sessions = TimedRows(
        materialize_checkpoint(build_touchpoints(sources, settings)), "session_id"
    )
    exposure_columns = _exposure_columns(settings)
    exposure_aggs = {
        column: total(F.when(F.col("channel") == name, 1), half_life)
        for name, column in exposure_columns.items()
    }
    journeys = look_back(
        sessions, sessions, ["user_id"], settings.attribution_window, **exposure_aggs
    )
    return sessions, materialize_checkpoint(journeys.fillna(0, list(exposure_aggs)))


def _fit_conversion_model(
    journeys: DataFrame, exposure_columns: Iterable[str]
) -> LogisticModel:
    features = [F.log1p(column) for column in exposure_columns]
    return fit_logistic(
        journeys.select(*exposure_columns, "converted"),
        features,
        "converted",
        non_negative=True,
    )
