"""Stopping a job at a chosen point, as the loss of its application would."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from clickloom.storage.table import Table

_publish = Table._publish
_failing_tables: list[str] = []
_lock = Lock()


class Outage(Exception):
    pass


@contextmanager
def outage_before_commit(path_end: str) -> Iterator[None]:
    """Lets changes to a table write their files, and fails them just before they would show. Threads may overlap."""
    with _lock:
        _failing_tables.append(path_end)
        Table._publish = _publish_unless_failing
    try:
        yield
    finally:
        with _lock:
            _failing_tables.remove(path_end)
            if not _failing_tables:
                Table._publish = _publish


def _publish_unless_failing(table: Table, *args, **kwargs) -> Table:
    if table.path.endswith(tuple(_failing_tables)):
        raise Outage(table.path)
    return _publish(table, *args, **kwargs)
