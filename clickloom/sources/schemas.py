"""Declared schemas of the source tables.

The four logs are append-only: the first column is the record id, and rows that share it are versions of one record.
``time`` is the event time and ``synced_at`` is the time of the sync that delivered the row.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ID = LongType()
TIME = TimestampNTZType()
TEXT = StringType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SCHEMAS = {
    "all_events": _build_schema(
        event_id=ID,
        user_id=ID,
        session_id=ID,
        time=TIME,
        event_table_name=TEXT,
        synced_at=TIME,
    ),
    "pageviews": _build_schema(
        event_id=ID,
        time=TIME,
        user_id=ID,
        session_id=ID,
        domain=TEXT,
        path=TEXT,
        query=TEXT,
        hash=TEXT,
        title=TEXT,
        previous_page=TEXT,
        gtm_user_data_visitor_type=TEXT,
        gtm_user_data_total_order_count=LongType(),
        gtm_user_data_cltv=DoubleType(),
        gtm_user_data_is_new_user=BooleanType(),
        gtm_cart_data_cart_value=DoubleType(),
        synced_at=TIME,
    ),
    "sessions": _build_schema(
        session_id=ID,
        user_id=ID,
        time=TIME,
        library=TEXT,
        platform=TEXT,
        device_type=TEXT,
        device=TEXT,
        country=TEXT,
        region=TEXT,
        city=TEXT,
        ip=TEXT,
        referrer=TEXT,
        landing_page=TEXT,
        landing_page_query=TEXT,
        landing_page_hash=TEXT,
        browser=TEXT,
        utm_source=TEXT,
        utm_campaign=TEXT,
        utm_medium=TEXT,
        utm_term=TEXT,
        utm_content=TEXT,
        synced_at=TIME,
    ),
    "order_events": _build_schema(
        event_id=ID,
        user_id=ID,
        session_id=ID,
        time=TIME,
        revenue_cents=LongType(),
        item_count=IntegerType(),
        synced_at=TIME,
    ),
    "users": _build_schema(
        user_id=ID, joindate=TIME, last_modified=TIME, identity=TEXT, email=TEXT
    ),
    "user_migrations": _build_schema(from_user_id=ID, to_user_id=ID, time=TIME),
    "utm_channel_mapping": _build_schema(
        priority=IntegerType(),
        channel=TEXT,
        attribution_utm_source=TEXT,
        attribution_utm_medium=TEXT,
        attribution_referrer=TEXT,
        attribution_landing_page_query=TEXT,
    ),
}

TRACKER_LOGS = ("all_events", "pageviews", "sessions")
LOGS = (*TRACKER_LOGS, "order_events")


def record_id_column(log: str) -> str:
    """Return the name of the log's record id column, its deduplication key."""
    return SCHEMAS[log].names[0]


def row_identity_columns(table: str) -> list[str]:
    """Return the columns that identify a distinct row. Log rows with the same id, time and sync time are identical."""
    return (
        [record_id_column(table), "time", "synced_at"]
        if table in LOGS
        else SCHEMAS[table].names
    )
