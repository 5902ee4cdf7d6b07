"""General-purpose column helpers shared across jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)


def unpivot_values(values: Mapping[str, Column | str]) -> Column:
    """Unpivot the named values into one row each, with a name column and a value column."""
    return F.explode(F.map_from_arrays(F.lit(list(values)), F.array(*values.values())))
