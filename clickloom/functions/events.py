"""Column expressions that map event names to funnel steps and conversions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def funnel_position(event_name: Column, funnel_events: Sequence[str]) -> Column:
    """Return the event's 1-based funnel position, or 0 if its name is null or not in the funnel."""
    steps = (
        F.when(event_name == event, position)
        for position, event in enumerate(funnel_events, start=1)
    )
    return F.coalesce(*steps, F.lit(0))


def is_conversion(event_name: Column, conversion_events: Sequence[str]) -> Column:
    """Return whether the event is a conversion, or null if its name is null."""
    return F.when(event_name.isNotNull(), event_name.isin(list(conversion_events)))
