"""Event volume monitoring to catch broken tracking tags, which fail silently."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.functions.times import timestamp
from clickloom.sources.tables import Sources


def event_volume_anomalies(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime,
    weeks: int = 4,
    factor: float = 2,
    min_difference: int = 20,
) -> DataFrame:
    """Compare each event name's daily count with its mean on the same weekday of the preceding ``weeks``.

    A day is a ``drop`` or ``spike`` if it deviates from that baseline by at least a ratio of ``factor`` and by at
    least ``min_difference`` events. An event that stops arriving is still reported with a count of 0, even if all
    events stop. Only complete days before ``as_of`` with ``weeks`` of history since the first sync are evaluated,
    so outlier event timestamps cannot shift the date range.
    """
    sources = Sources(spark, data_dir, as_of)
    events = sources.clean("all_events").withColumnRenamed(
        "event_table_name", "event_name"
    )
    daily_counts = events.groupBy("event_name", F.to_date("time").alias("day")).count()
    first_sync_day, as_of_day = (
        F.to_date(timestamp(ts)) for ts in (sources.sync_span("all_events")[0], as_of)
    )

    lag_weeks = F.col("age")
    count = F.col("event_count")
    baseline = F.col("usual_count")
    is_large_diff = F.abs(count - baseline) >= min_difference
    status = F.when(is_large_diff & (count * factor <= baseline), "drop").when(
        is_large_diff & (count >= baseline * factor), "spike"
    )
    return (
        daily_counts.withColumn("age", F.explode(F.lit(list(range(weeks + 1)))))
        .groupBy("event_name", F.date_add("day", 7 * lag_weeks).alias("day"))
        .agg(
            F.sum(F.when(lag_weeks == 0, F.col("count")).otherwise(0)).alias(
                "event_count"
            ),
            (F.sum(F.when(lag_weeks > 0, F.col("count")).otherwise(0)) / weeks).alias(
                "usual_count"
            ),
        )
        .filter(
            F.col("day").between(
                F.date_add(first_sync_day, 7 * weeks), F.date_sub(as_of_day, 1)
            )
        )
        .withColumn("status", status.otherwise("normal"))
    )
