"""Dynamic pivots on values discovered from the data."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.functions.text import safe_name


def discover_pivot_columns(df: DataFrame, pivot_col: str) -> dict[str, str]:
    """Return a mapping from sanitized column name to value for each distinct string in ``pivot_col``.

    Values are collected to the driver because the schema must be known before the query runs. Raises
    ``ValueError`` rather than truncating if there are more than ``spark.sql.pivotMaxValues`` values.
    """
    max_values = int(df.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    values = (
        df.select(pivot_col)
        .distinct()
        .select(safe_name(F.col(pivot_col)), pivot_col)
        .limit(max_values + 1)
        .collect()
    )
    if len(values) > max_values:
        raise ValueError(
            f"{pivot_col} has more than {max_values} values; raise spark.sql.pivotMaxValues to pivot on it"
        )
    return dict(sorted(values))


def pivot_counts(
    counts: DataFrame,
    keys: Sequence[str],
    pivot_col: str,
    values_by_name: Mapping[str, str],
) -> DataFrame:
    """Pivot one ``count`` per key and value into one row per key, filling missing counts with 0.

    Each key collects at most one map entry per item in ``values_by_name``.
    """
    position = F.array_position(
        F.lit(list(values_by_name.values())).cast("array<string>"), F.col(pivot_col)
    )
    count_maps = counts.groupBy(*keys).agg(
        F.map_from_entries(F.collect_list(F.struct(position, "count"))).alias("_cells")
    )
    count_cols = (
        F.expr(f"coalesce(_cells[{n}], 0)").alias(name)
        for n, name in enumerate(values_by_name, start=1)
    )
    return count_maps.select(*keys, *count_cols)
