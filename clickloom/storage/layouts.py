"""Table partition layouts that let typical reads and merges skip most partitions."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.functions.text import safe_name
from clickloom.functions.times import truncate_to_week

# Without a shuffle before the write, each task writes one file per week. This cap limits small files.
MAX_WEEKS_PER_TASK = 27


@dataclass(frozen=True)
class Layout:
    """Unpartitioned base layout that writes without repartitioning. Subclasses add a partition ``column``."""

    column = None

    def partition(self) -> Column:
        """Return the expression for a row's partition value."""
        return F.lit("")

    def distribute(self, df: DataFrame) -> DataFrame:
        """Co-locate rows that should be written to the same file."""
        return df

    def writes_in_place(self, partitions: Collection[str]) -> bool:
        """Return whether a large write to only these partitions can skip `distribute` and keep a good file layout."""
        return False

    def file_order(self) -> list[str]:
        return []

    def describe(self) -> dict:
        return {"kind": type(self).__name__, **asdict(self)}

    @staticmethod
    def described_by(kind: str, **fields: object) -> Layout:
        return {
            layout.__name__: layout for layout in (Layout, *Layout.__subclasses__())
        }[kind](**fields)


@dataclass(frozen=True)
class ByWeek(Layout):
    """Partitioned by the ``week`` of ``time``. Rows can arrive weeks late, so a merge rewrites the last few weeks."""

    time: str
    column = "week"

    def partition(self) -> Column:
        return truncate_to_week(self.time)

    def distribute(self, df: DataFrame) -> DataFrame:
        return df.hint("rebalance", self.column)

    def writes_in_place(self, partitions: Collection[str]) -> bool:
        return len(partitions) <= MAX_WEEKS_PER_TASK


@dataclass(frozen=True)
class ByDay(Layout):
    """Partitioned by the ``day`` of ``time``. Files hold disjoint, sorted ``key`` ranges to split large partitions."""

    time: str
    key: str
    column = "day"

    def partition(self) -> Column:
        return F.to_date(self.time)

    def distribute(self, df: DataFrame) -> DataFrame:
        return df.repartitionByRange(self.column, self.key)

    def file_order(self) -> list[str]:
        return [self.key]


@dataclass(frozen=True)
class Distributed(Layout):
    """Hash-partitioned on ``key`` into ``slices`` partitions, with each file sorted by ``sort_key``.

    ``slice`` uses the same hash as Spark's shuffle, so each slice maps to one task and one file. If the key is
    ``skewed``, Spark splits oversized slices into several files instead.
    """

    key: str
    sort_key: str
    slices: int
    skewed: bool = False
    column = "slice"

    @property
    def slice_sql(self) -> str:
        return f"pmod(hash(`{self.key}`), {self.slices})"

    def partition(self) -> Column:
        return F.expr(self.slice_sql)

    def distribute(self, df: DataFrame) -> DataFrame:
        return (
            df.hint("rebalance", self.column)
            if self.skewed
            else df.repartition(self.slices, self.key)
        )

    def file_order(self) -> list[str]:
        return [self.sort_key]


@dataclass(frozen=True)
class DatasetLayout(Layout):
    """One ``dataset`` partition per value of ``name``. Range partitioning on ``time`` and ``key`` handles skew."""

    name: str
    time: str
    key: str
    column = "dataset"

    def partition(self) -> Column:
        return safe_name(F.col(self.name))

    def distribute(self, df: DataFrame) -> DataFrame:
        return df.repartitionByRange(self.name, self.time, self.key)


UNPARTITIONED = Layout()
