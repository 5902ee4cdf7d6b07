"""Session conversion and return visit prediction."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.attribution.journeys import with_conversion_flag
from clickloom.functions.channels import channel
from clickloom.functions.text import normalize_text
from clickloom.functions.times import days_between, timestamp
from clickloom.learning.logistic import fit_logistic, target_encode
from clickloom.operators.joins import union_all
from clickloom.operators.timeline import SUM, Timeline, running_aggregate
from clickloom.scratch import materialize_checkpoint
from clickloom.settings import DEFAULTS, Settings
from clickloom.sources.tables import Sources, filter_usable

RETURN_HORIZON = timedelta(days=14)


def conversion_propensity(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    *,
    cutoff: datetime,
) -> DataFrame:
    """Train a conversion model on sessions before ``cutoff`` and score the remaining sessions.

    Features use only data available at session start: device, traffic source, landing section and the user's
    lifetime counts of prior sessions and conversion events. ``converted`` is the ground-truth label.
    """
    sources = Sources(spark, data_dir)
    categoricals = {
        "channel": channel(settings.own_domain),
        "medium": normalize_text(F.col("utm_medium")),
        "section": F.regexp_extract("landing_page", "//([^/]*/?[^/?#]*)", 1),
        "device_type": F.col("device_type"),
        "library": F.col("library"),
    }
    session_features = sources.clean("sessions", **categoricals).select(
        "user_id", "session_id", "time", *categoricals
    )
    labelled = with_conversion_flag(
        session_features, sources.events_named(settings.session_conversion_events)
    )
    is_training = F.col("time") < timestamp(cutoff)
    sessions = materialize_checkpoint(with_user_history(labelled, sources, settings))
    sessions = target_encode(
        sessions, list(categoricals), "converted", is_training, "session_id"
    )
    features = [F.log1p("visits"), F.log1p("wins"), *map(F.col, categoricals)]
    model = fit_logistic(
        sessions.filter(is_training).select(
            *categoricals, "visits", "wins", "converted"
        ),
        features,
        "converted",
    )
    return sessions.filter(~is_training).select(
        "session_id", "user_id", "converted", model.probability().alias("score")
    )


def return_visit_prediction(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: datetime,
    horizon: timedelta = RETURN_HORIZON,
) -> DataFrame:
    """Predict which users will start another session within ``horizon`` of ``cutoff``.

    The model is trained on features as of ``cutoff - horizon``, so all training labels are known by the cutoff.
    ``returned`` is the ground-truth label.
    """
    sessions = materialize_checkpoint(
        Sources(spark, data_dir).clean("sessions").select("user_id", "time")
    )
    recency, tenure, frequency = map(
        F.log1p, ("days_absent", "days_known", "prior_sessions")
    )
    features = [
        recency,
        recency**2,
        tenure,
        frequency,
        1 / frequency,
        frequency * recency,
        F.log1p("recent_sessions"),
    ]
    model = fit_logistic(
        _build_user_features_as_of(sessions, cutoff - horizon, horizon).drop("user_id"),
        features,
        "returned",
    )
    users = _build_user_features_as_of(sessions, cutoff, horizon)
    return users.select(
        "user_id", "prior_sessions", "returned", model.probability().alias("score")
    )


def with_user_history(
    sessions: DataFrame, sources: Sources, settings: Settings = DEFAULTS
) -> DataFrame:
    """Add the user's counts of sessions (``visits``) and conversion events (``wins``) strictly before each session.

    Duplicates use their earliest timestamp. Using the latest would let a later retry change historical features.
    """
    conversions = sources.raw("all_events").filter(
        F.col("event_table_name").isin(*settings.session_conversion_events)
    )
    logs = {
        "visit": (sources.raw("sessions"), "session_id"),
        "win": (conversions, "event_id"),
    }
    first_occurrences = (
        filter_usable(df)
        .groupBy("user_id", F.col(key).alias("id"))
        .agg(F.min("time").alias("time"), F.lit(1).alias(kind))
        for kind, (df, key) in logs.items()
    )
    timeline_df = union_all(
        [sessions.withColumn("id", F.col("session_id")), *first_occurrences]
    )
    timeline_df = materialize_checkpoint(
        timeline_df.withColumn("is_history", F.isnull("session_id"))
    )
    running_counts = {
        f"{kind}s": running_aggregate(SUM, F.zeroifnull(kind)) for kind in logs
    }
    counts_df = (
        Timeline.of(timeline_df, ["user_id"], ["time", "is_history", "id"])
        .measure(**running_counts)
        .rows
    )
    return counts_df.filter(~F.col("is_history")).select(
        *sessions.columns, *running_counts
    )


def _build_user_features_as_of(
    sessions: DataFrame, as_of: datetime, horizon: timedelta
) -> DataFrame:
    """Build point-in-time user features, with a ``returned`` label for the horizon starting at ``as_of``."""
    as_of_time, time = timestamp(as_of), F.col("time")
    prior_time = F.when(time < as_of_time, time)
    return (
        sessions.filter(time < as_of_time + horizon)
        .groupBy("user_id")
        .agg(
            F.count(prior_time).alias("prior_sessions"),
            F.count_if(prior_time >= as_of_time - horizon).alias("recent_sessions"),
            F.floor(days_between(F.max(prior_time), as_of_time)).alias("days_absent"),
            F.floor(days_between(F.min(prior_time), as_of_time)).alias("days_known"),
            F.bool_or(time >= as_of_time).alias("returned"),
        )
        .filter(F.col("prior_sessions") > 0)
    )
