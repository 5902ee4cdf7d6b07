"""Source table builders for tests: hand-written rows and a randomized dataset with many edge cases.

All values are synthetic, including the email addresses and the deliberately malformed URLs.
"""

from __future__ import annotations

import math
import random
from collections.abc import Callable, Iterable, Iterator
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clickloom.functions.times import DAY, EPOCH, SECOND, MICROSECOND
from clickloom.sources.schemas import SCHEMAS, record_id_column

DEFAULT_SYNCED_AT = datetime(2024, 4, 1)
DST_TRANSITION = datetime(2024, 3, 10, 2)

EVENT_NAMES = [
    *["pageview", "add_to_cart", "checkout_step_viewed", "order_submitted"] * 5,
    *["account_created", "search"] * 2,
    *[
        None,
        "",
        " ",
        "Search",
        "Add_To_Cart",
        " order_submitted ",
        "a/b=c%20`.d",
        "größe\n選択",
    ],
    "__HIVE_DEFAULT_PARTITION__",
]
REFERRERS = [
    *[
        None,
        None,
        "",
        "https://www.google.com/search",
        "https://bing.com/",
        "https://shop.example.com/a",
    ],
    *[
        "HTTPS://News.Example.ORG:8080/x",
        "http://ÄB.example?x",
        "file:///tmp",
        "no host",
        "a1://x",
        "a\\b\nc",
    ],
]
QUERY_STRINGS = [
    *[
        None,
        "",
        "?gclid=1",
        "utm_source=a+b&utm_source=c",
        "??utm_source=x",
        "?utm_medium&utm_medium==&utm_term=",
    ],
    *["?utm_campaign=%C3%A9%2B&utm_term=%C3", "?utm_term=%zz+1&utm_content=%+1"],
    *[
        "?utm_content=%EF%BF%BD+\n&xutm_term=1",
        "&utm_source=bing&utm_term=%-1&utm_content=50%",
    ],
    "?utm_term=%ED%A0%80&utm_source=%F0%9F%98%80😀&utm_medium=%C0%80",
]
UTM_SOURCES = [None, None, "facebook", "Facebook", "bing_ads", "", "a\\b", "😀"]
UTM_MEDIUMS = [None, None, "cpc", "x_cpc", "CPC", "email", ""]
PATTERNS = [
    None,
    None,
    None,
    None,
    "%",
    "",
    "_",
    "%o%",
    "cpc",
    "a\\b%",
    "%google%",
    "face_ook",
    "%\\",
    "%.%/%",
    "%\n_",
]
CHANNELS = [
    None,
    "",
    " Padded ",
    'Ads, "paid"',
    "Ünï\ncode",
    "￮",
    "😀",
    "Email",
    "null",
    "a\\b",
    "two\r\nlines",
]


def make_timestamp(time_of_day: str, day: int = 1) -> datetime:
    """Return a timestamp for the given time and day in March 2024."""
    return datetime.fromisoformat(f"2024-03-{day:02d}T{time_of_day}")


def make_event(
    event_id: int,
    user_id: int | None,
    time: datetime | None,
    session_id: int = 1,
    name: str = "click",
) -> dict:
    """Build a row for any log table. Each table uses only the columns in its schema."""
    return {
        "event_id": event_id,
        "user_id": user_id,
        "time": time,
        "session_id": session_id,
        "event_table_name": name,
    }


def make_source_df(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    """Create a source table DataFrame. Missing columns are null, except ``synced_at``, which has a default."""
    return spark.createDataFrame(_to_arrow_table(name, rows), SCHEMAS[name])


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame through Arrow to avoid starting Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def write_tables(
    folder: Path, file_name: str = "part", **tables: Iterable[dict]
) -> str:
    """Write one Parquet file to each source table and return the data directory."""
    for name in SCHEMAS:
        table_dir = folder / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            _to_arrow_table(name, tables.get(name, ())),
            table_dir / f"{file_name}.parquet",
        )
    return str(folder)


def make_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate tables for a few users and sessions, with extreme IDs and timestamps that tie or fall on job thresholds."""
    rng = random.Random(seed)
    choice = rng.choice
    user_ids = [0, -1, 2**63 - 1, -(2**63), *rng.sample(range(1, 1000), 16)]
    user_by_session = {
        session_id: choice([user_ids[0], choice(user_ids), choice(user_ids)])
        for session_id in [-(2**63), 2**63 - 1, *range(60)]
    }
    base_times = [
        EPOCH,
        DST_TRANSITION,
        *(datetime(2024, 3, day) for day in (1, 4, 4, 11, 15, 18, 25, 29)),
    ]
    start_times = {
        session_id: choice(base_times)
        + choice([-MICROSECOND, 0 * MICROSECOND, 0 * MICROSECOND, MICROSECOND])
        for session_id in user_by_session
    }
    offsets = [
        seconds * SECOND
        for seconds in (
            0,
            0,
            0.5,
            59.999999,
            60,
            300,
            301,
            1800,
            1800.9,
            1801,
            3601,
            -0.5,
        )
    ]
    sync_times = [datetime(2024, 3, 17, 23)] * 3 + [
        datetime(2024, 3, day) for day in (2, 5, 18, 19, 25, 30)
    ]

    def generate_common_fields(session_id: int) -> dict:
        return {
            "user_id": choice(
                [user_by_session[session_id]] * 12
                + [choice(user_ids), choice(user_ids), None]
            ),
            "session_id": choice([session_id] * 8 + [None, 999]),
            "time": choice(
                [start_times[session_id] + choice(offsets)] * 15
                + [start_times[session_id] + 14 * DAY, None]
            ),
        }

    def generate_event(_: int) -> dict:
        return {
            **generate_common_fields(choice(list(user_by_session))),
            "event_table_name": choice(EVENT_NAMES),
        }

    def generate_order(_: int) -> dict:
        return {
            **generate_common_fields(choice(list(user_by_session))),
            "revenue_cents": choice([None, 0, 199, 5000, 10**13]),
        }

    def generate_pageview(_: int) -> dict:
        return {
            **generate_common_fields(choice(list(user_by_session))),
            "domain": choice([None, "", "shop.example.com"]),
            "path": choice([None, "", "/", "/A", '/a"\\']),
            "query": choice(QUERY_STRINGS),
            "title": choice(CHANNELS),
            "gtm_user_data_visitor_type": choice([None, "guest", "member"]),
            "gtm_user_data_is_new_user": choice([None, True, False]),
            "gtm_cart_data_cart_value": choice([None, 0.0, math.nan, rng.random()]),
        }

    def generate_session(session_id: int) -> dict:
        return {
            **generate_common_fields(session_id),
            "time": choice(
                [start_times[session_id]] * 10
                + [start_times[session_id] + choice(offsets), None]
            ),
            "library": choice([None, "web", "mobile", "mobile", "Mobile"]),
            "device_type": choice([None, "Desktop", "Mobile"]),
            **{
                column: choice([None, "", "A", "B"])
                for column in ("country", "region", "city", "utm_campaign")
            },
            "referrer": choice(REFERRERS),
            "landing_page_query": choice(QUERY_STRINGS),
            "utm_source": choice(UTM_SOURCES),
            "utm_medium": choice(UTM_MEDIUMS),
        }

    def generate_log_rows(
        name: str, record_ids: Iterable[int], generate_row: Callable[[int], dict]
    ) -> Iterator[dict]:
        """Yield up to three versions per record, each once or twice, with event times never far ahead of ``synced_at``."""
        for record_id in record_ids:
            base_row, versions = generate_row(record_id), {}
            for _ in range(choice([1, 1, 2, 3])):
                row = {
                    column: choice([base_row[column], base_row[column], value])
                    for column, value in generate_row(record_id).items()
                }
                row["synced_at"] = choice(
                    [
                        synced_at
                        for synced_at in sync_times
                        if synced_at + DAY > (row["time"] or synced_at)
                    ]
                    or [DEFAULT_SYNCED_AT]
                )
                versions[row["time"], row["synced_at"]] = {
                    **row,
                    record_id_column(name): record_id,
                }
            yield from [*versions.values()] * choice([1, 1, 2])

    cycle_ids = rng.sample(user_ids, 4)
    migrations = [
        *zip(cycle_ids, cycle_ids[1:] + cycle_ids[:1], strict=True),
        *((user_id, user_id + 1) for user_id in range(5000, 5020)),
        *(
            (choice([None, *user_ids]), choice([None, 5000, *user_ids]))
            for _ in range(18)
        ),
    ]
    pattern_columns = SCHEMAS["utm_channel_mapping"].names[2:]
    tables = {
        "all_events": list(
            generate_log_rows(
                "all_events", [-(2**63), 2**63 - 1, *range(700)], generate_event
            )
        ),
        "pageviews": list(
            generate_log_rows(
                "pageviews", [-(2**63), *range(500, 800)], generate_pageview
            )
        ),
        "sessions": list(
            generate_log_rows("sessions", user_by_session, generate_session)
        ),
        "order_events": list(
            generate_log_rows("order_events", range(60), generate_order)
        ),
        "users": [
            {
                "user_id": user_id,
                "joindate": choice([None, *base_times]),
                "last_modified": choice([None, *base_times]),
                "identity": choice([None, None, "", "k1", "K1", "k2", " "]),
                "email": choice(
                    [
                        None,
                        "",
                        "  ",
                        "a@example.com",
                        " A@Example.com ",
                        "\ta@example.com",
                        "É@x",
                        "é@x",
                    ]
                ),
            }
            for user_id in [*user_ids[:-3], 7000, 7001]
        ],
        "user_migrations": [
            {
                "from_user_id": from_user_id,
                "to_user_id": to_user_id,
                "time": choice([None, *base_times]),
            }
            for from_user_id, to_user_id in migrations + migrations[::5]
        ],
        "utm_channel_mapping": [
            {"priority": choice([None, -1, 1, 2, 3, 4, 5]), "channel": choice(CHANNELS)}
            | {column: choice(PATTERNS) for column in pattern_columns}
            for _ in range(40)
        ]
        + [{}, {}],
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _to_arrow_table(name: str, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        [{"synced_at": DEFAULT_SYNCED_AT, **row} for row in rows],
        to_arrow_schema(SCHEMAS[name]),
    )
