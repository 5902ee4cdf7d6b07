"""Merging rows into a table, which plain Parquet cannot do, by rewriting only the partitions that change."""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.functions.values import flag
from clickloom.operators.dedupe import get_latest_records
from clickloom.operators.joins import (
    MembershipFilter,
    among,
    materialize_distinct_keys,
    lookup,
    union_all,
)
from clickloom.operators.slicing import is_large, spread
from clickloom.scratch import materialize_parquet
from clickloom.storage.layouts import ByDay, Layout
from clickloom.storage.table import Table, partition_name


@dataclass(frozen=True)
class Upsert:
    """Rows with distinct keys that are about to replace or add to a table's rows by ``key``.

    Recomputed histories have far too many keys to broadcast, but they replace just about the stored rows of their
    ``owners``. So only keys are shuffled, to find the exceptions to that rule. Whole rows are then matched against the
    owners and the exceptions, as `Members`, so they stay where they lie. Any owners give the same result.

    Attributes:
        census: How many ``keys`` have so many ``taken`` rows, and so many stored ones that are ``owned`` and
            ``foreign``. Each ``exception`` has a line of its own, with its key.
    """

    table: Table
    rows: DataFrame
    key: str
    owners: MembershipFilter
    census: DataFrame

    @classmethod
    def of(cls, table: Table, rows: DataFrame, key: str, owners: DataFrame) -> Upsert:
        """``rows`` and the distinct ``owners`` are read several times, so they should come from files."""
        members = MembershipFilter(owners)
        stored = table.read()
        keys = union_all(
            [members.marked(stored, "_owned").select(key, "_owned"), rows.select(key)]
        )
        size = sum(side.count() for side in (stored, rows) if is_large(side))
        sides = {
            "taken": F.isnull("_owned"),
            "owned": F.col("_owned"),
            "foreign": ~F.col("_owned"),
        }
        # Keys hardly repeat within a task, so counting them before the shuffle would only fill memory.
        by_key = spread(keys, [key], size).groupBy(key)
        counts = by_key.agg(
            *(F.count_if(side).alias(name) for name, side in sides.items())
        )
        exception = (
            F.when(F.col("taken") > 0, F.col("foreign")).otherwise(F.col("owned")) > 0
        )
        lines = counts.select(
            exception.alias("exception"),
            F.when(exception, F.col(key)).alias(key),
            *sides,
        )
        return cls(
            table,
            rows,
            key,
            members,
            materialize_parquet(
                lines.groupBy(lines.columns).agg(F.count("*").alias("keys"))
            ),
        )

    def counts(self) -> tuple[int, int, int]:
        """How many keys will be inserted, how many replaced, and how many rows stored. A key may be stored twice."""
        taken = F.col("taken") > 0
        stored = F.col("owned") + F.col("foreign")
        per_key = (
            flag(stored == 0),
            flag(taken & (stored > 0)),
            F.when(taken, 1).otherwise(stored),
        )
        return tuple(
            self.census.agg(
                *(F.zeroifnull(F.sum(each * F.col("keys"))) for each in per_key)
            ).first()
        )

    def apply(self, note: dict | None = None) -> Table:
        """Rewrite the partitions that change, as `merge` does."""
        exceptions = self.census.filter(F.col("exception"))
        spared, claimed = (
            MembershipFilter(exceptions.filter(kind).select(self.key))
            for kind in ("taken = 0", "taken > 0")
        )

        def picked(stored: DataFrame, replaced: bool) -> DataFrame:
            marked = claimed.marked(
                spared.marked(self.owners.marked(stored, "_owned"), "_spared"),
                "_claimed",
            )
            goes = F.when(F.col("_owned"), ~F.col("_spared")).otherwise(
                F.col("_claimed")
            )
            return marked.filter(goes == replaced).select(stored.columns)

        table, rows = self.table, self.rows
        keys = [self.key, *self.owners.keys.columns]
        changed = _find_changed_partitions(
            table.read(), keys, partial(picked, replaced=True), rows, table.layout
        )
        return _rewrite_partitions(
            table, changed, rows, picked(table.read(changed), replaced=False), note
        )


def merge(
    table: Table,
    rows: DataFrame,
    replacing: DataFrame,
    note: dict | None = None,
    within: Collection[str] | None = None,
    regroup: bool = True,
) -> Table:
    """Let ``rows`` stand in for the stored rows whose keys are in ``replacing``, and keep the rest.

    Both are read twice, so they should come from files. A partition whose rows all come back unchanged keeps its
    files. ``within`` may name the only partitions that can hold rows to replace; no other is then searched.

    Without ``regroup``, the rows that stay are copied rather than shuffled together with the new ones. That is
    cheaper, and leaves a few more files each time. Large partitions that the layout `writes_in_place` are not
    regrouped either way; scans pack their small files together.
    """
    keys = replacing.columns
    changed = _find_changed_partitions(
        table.read(within), keys, partial(among, keys=replacing), rows, table.layout
    )
    return _rewrite_partitions(
        table,
        changed,
        rows,
        lookup(table.read(changed), replacing, keys, "left_anti"),
        note,
        regroup,
    )


def upsert_by_day(table: Table, copies: DataFrame, key: str) -> Table:
    """Keep each record's latest copy filed under the ``day`` of its ``time``, clustered by ``key``.

    A copy that loses to the stored one changes nothing. One that wins rewrites its day and, if it moves the record,
    the day that it leaves.
    """
    if not table.exists:
        return table.replace(
            get_latest_records(copies, [key]), layout=ByDay("time", key)
        )
    # Most loaded ids are new. Those that are stored are often few enough to broadcast when the whole load is not.
    ids = materialize_distinct_keys(
        among(table.read().select(key), copies.select(key).distinct()), [key]
    )
    return merge(
        table,
        materialize_parquet(
            get_latest_records(copies.unionByName(among(table.read(), ids)), [key])
        ),
        ids,
    )


def _rewrite_partitions(
    table: Table,
    changed: list[str],
    rows: DataFrame,
    staying: DataFrame,
    note: dict | None,
    regroup: bool = True,
) -> Table:
    arriving = rows.filter(partition_name(table.layout.partition()).isin(changed))
    if not regroup:
        return table.replace_partitions(changed, arriving, note, staying)
    together = arriving.unionByName(staying)
    if table.layout.writes_in_place(changed) and is_large(table.read(changed)):
        return table.replace_partitions(
            changed, arriving.limit(0), note, staying=together
        )
    return table.replace_partitions(changed, together, note)


def _find_changed_partitions(
    stored: DataFrame,
    keys: list[str],
    replaced: Callable[[DataFrame], DataFrame],
    rows: DataFrame,
    layout: Layout,
) -> list[str]:
    """Compares a checksum per partition of the rows that are ``replaced``, by their ``keys``, with the new rows'."""
    if dict(stored.dtypes) != dict(rows.dtypes):
        raise ValueError("The table's columns have changed; it needs a full refresh")
    # A hash skips nulls, so it is also told where they are.
    checksum = F.expr(
        f"xxhash64({', '.join(f'`{name}`, isnull(`{name}`)' for name in stored.columns)})"
    )
    digest = layout.partition().alias("_partition"), checksum.cast("decimal(28)").alias(
        "_checksum"
    )
    going = replaced(stored.select(*keys, *digest)).select(
        "_partition", -F.col("_checksum")
    )
    balances = (
        rows.select(*digest)
        .union(going)
        .groupBy("_partition")
        .agg(F.sum("_checksum").alias("balance"))
    )
    return [
        name
        for (name,) in balances.filter("balance != 0")
        .select(partition_name(F.col("_partition")))
        .collect()
    ]
