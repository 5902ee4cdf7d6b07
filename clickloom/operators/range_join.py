"""Point-in-interval range joins on time, for jobs that need every matching pair."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.operators.joins import union_all
from clickloom.operators.time_windows import TimedRows
from clickloom.operators.timeline import SUM, Timeline, running_aggregate
from clickloom.scratch import materialize_checkpoint
from clickloom.session import get_shuffle_partitions

BLOCK_ROWS = 256
# At equal timestamps, interval starts sort before points and interval ends after, making both bounds inclusive.
_OPENS, _POINT, _CLOSES = range(3)


def block_index(rank: Column | str) -> Column:
    """Return the block index for a rank, with `BLOCK_ROWS` consecutive ranks per block."""
    return F.call_function("div", rank, F.lit(BLOCK_ROWS))


def join_blocks(
    ranges: DataFrame,
    blocks: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
) -> DataFrame:
    """Join each rank range, ``start_col`` to ``end_col``, to the rows of every ``_block`` it overlaps.

    Adaptive query execution sizes partitions by the join's input, but its output is far larger. The partition
    count is therefore set explicitly, on both sides because Spark may broadcast either one.
    """
    join_keys = [*keys, "_block"]
    num_partitions = get_shuffle_partitions(ranges.sparkSession)
    overlaps = ranges.withColumn(
        "_block", F.explode(F.sequence(block_index(start_col), block_index(end_col)))
    )
    return overlaps.repartition(num_partitions, *join_keys).join(
        blocks.repartition(num_partitions, *join_keys), join_keys
    )


def range_join(
    intervals: DataFrame,
    points: TimedRows,
    keys: Sequence[str],
    start: Column,
    end: Column,
) -> DataFrame:
    """Join each interval to the points with the same key between ``start`` and ``end``, inclusive.

    Interval rows must be distinct and share only the join key columns with the points. Each output row includes
    ``point_number``, the point's position in the interval by time and ID, and the interval's ``point_count``.

    Points are ranked per key, which turns each interval into a rank range. Ranges are joined to points by rank
    block, so the cost scales with the number of output pairs and a hot key is spread across many tasks.
    """
    interval_columns = [name for name in intervals.columns if name not in keys]
    boundaries = F.array(
        F.struct(start.alias("time"), F.lit(_OPENS).alias("_role")),
        F.struct(end.alias("time"), F.lit(_CLOSES).alias("_role")),
    )
    events = union_all(
        [
            points.rows.withColumns(
                {"_role": F.lit(_POINT), "_id": F.xxhash64(points.id, "time")}
            ),
            intervals.select(
                "*", F.inline(boundaries), F.xxhash64(*interval_columns).alias("_id")
            ),
        ]
    )
    is_point = F.col("_role") == _POINT
    timeline = Timeline.of(events, keys, ["time", "_role", points.id, "_id"])
    ranked = materialize_checkpoint(
        timeline.measure(_rank=running_aggregate(SUM, is_point.cast("int"))).rows
    )

    rank_ranges = (
        ranked.filter(~is_point)
        .groupBy(*intervals.columns)
        .agg((F.min("_rank") + 1).alias("_first"), F.max("_rank").alias("_last"))
        .filter(F.col("_first") <= F.col("_last"))
    )
    point_blocks = ranked.filter(is_point).select(
        *points.rows.columns, "_rank", block_index("_rank").alias("_block")
    )
    pairs = join_blocks(rank_ranges, point_blocks, keys, "_first", "_last")
    return pairs.filter(F.col("_rank").between(F.col("_first"), F.col("_last"))).select(
        *interval_columns,
        *points.rows.columns,
        (F.col("_rank") - F.col("_first") + 1).alias("point_number"),
        (F.col("_last") - F.col("_first") + 1).alias("point_count"),
    )
