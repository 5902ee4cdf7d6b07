"""Tests for loading manually maintained and exported files. All data, including the corrupt lines, is synthetic."""

import gzip
import json

import pytest

from clickloom.attribution.rules import channel_rule_mapping
from clickloom.plans.builds import sessions_fact_build
from clickloom.plans.corrections import channel_rules_change_relabel
from clickloom.plans.late_data import warehouse_build_from_exports
from clickloom.plans.views import events_staged
from clickloom.plans.warehouse import SESSIONS, Warehouse
from clickloom.settings import Settings
from clickloom.sources.channel_rules import load_channel_rules
from clickloom.sources.exports import load_exports
from clickloom.sources.schemas import SCHEMAS, TRACKER_LOGS
from clickloom.sources.tables import Sources, read_ingested_rows, filter_usable
from clickloom.storage.table import Table
from clickloom.streaming.facts import stream_events_fact
from tests.comparing import assert_same_rows, assert_same_table, tuples
from tests.tables import (
    make_timestamp,
    make_edge_case_tables,
    make_event,
    make_source_df,
    write_tables,
)

HEADER = ",".join(SCHEMAS["utm_channel_mapping"].names)


def write_export(folder, file_name, **lines_by_log):
    for log in TRACKER_LOGS:
        (folder / log).mkdir(parents=True, exist_ok=True)
        with gzip.open(
            folder / log / f"{file_name}.json.gz", "wt", encoding="utf-8"
        ) as file:
            file.writelines(f"{line}\n" for line in lines_by_log.get(log, ()))
    return str(folder)


def test_reads_source_from_partition_directories(spark, tmp_path):
    events_df = make_source_df(
        spark,
        "all_events",
        [make_event(1, 1, make_timestamp("10:00"), name="add_to_cart")],
    )
    events_df.write.parquet(f"{tmp_path}/all_events.parquet/delivery=7")
    assert tuples(Sources(spark, str(tmp_path)).raw("all_events")) == tuples(events_df)
    assert stream_events_fact(spark, str(tmp_path)).count() == 1


def test_rules_loader_preserves_values_and_reports_validation_status(spark, tmp_path):
    lines = [
        HEADER,
        '1,"Ads, ""paid""\nété", a ,"",,%\\',
        "2,A,,,,",
        "2,A,,,,",
        "2,B,,,,",
        "1,,x,,,",
        ",Draft,,,,",
    ]
    (tmp_path / "rules.csv").write_text("\n".join(lines), encoding="utf-8")
    expected = [
        (1, 'Ads, "paid"\nété', " a ", "", None, "%\\", 1, "ok"),
        (2, "A", None, None, None, None, 2, "ambiguous"),
        (2, "B", None, None, None, None, 1, "ambiguous"),
        (1, None, "x", None, None, None, 1, "rejected"),
        (None, "Draft", None, None, None, None, 1, "rejected"),
    ]
    assert_same_rows(
        tuples(load_channel_rules(spark, str(tmp_path / "rules.csv"), str(tmp_path))),
        expected,
    )
    assert_same_rows(
        tuples(Table(spark, f"{tmp_path}/channel_rules").read()),
        [rule[:6] for rule in expected[:3]],
    )


@pytest.mark.parametrize(
    "text", [f"{HEADER}\nhigh,A,,,,", f"{HEADER.replace('priority', 'rank')}\n1,A,,,,"]
)
def test_rules_schema_mismatch_fails_without_writing(spark, tmp_path, text):
    (tmp_path / "rules.csv").write_text(text)
    with pytest.raises(Exception, match="rules.csv"):
        load_channel_rules(spark, str(tmp_path / "rules.csv"), str(tmp_path))
    assert not Table(spark, f"{tmp_path}/channel_rules").exists


def test_export_ingestion_is_lossless_and_idempotent(strained, tmp_path):
    tables = make_edge_case_tables(seed=4)
    lines = {
        log: [
            json.dumps(row, default=lambda time: time.isoformat())
            for row in tables[log]
        ]
        for log in tables
    }
    for batch in (0, 1, 1):
        export_dir = write_export(
            tmp_path / "export",
            f"half{batch}",
            **{log: lines[log][batch::2] for log in lines},
        )
        report_df = load_exports(strained, export_dir, str(tmp_path))
    assert dict(tuples(report_df.groupBy("source").sum("row_count"))) == {
        log: len(lines[log]) for log in TRACKER_LOGS
    }
    for log in TRACKER_LOGS:
        stored_df = Sources(strained, f"loaded:{tmp_path}").raw(log)
        assert_same_rows(
            tuples(stored_df),
            tuples(filter_usable(make_source_df(strained, log, tables[log]))),
        )


def test_invalid_lines_are_quarantined_with_reason(spark, tmp_path):
    synced_at_field = '"synced_at": "2024-03-01T10:00:00"'
    lines = [
        f'{{"event_id": 1, {synced_at_field}}}',
        f'{{"event_id": 2, "user_id": 1, {synced_at_field}}}',
        f'{{"event_id": 3, "user_id": "seven", {synced_at_field}}}',
        '{"event_id": 4, "user',
    ]
    load_exports(
        spark,
        write_export(tmp_path / "export", "part", all_events=lines),
        str(tmp_path),
    )
    actual_df = read_ingested_rows(spark, str(tmp_path), "all_events").select(
        "outcome", "raw_line"
    )
    expected = [
        ("no_user", None),
        ("no_time", None),
        ("malformed", lines[2]),
        ("malformed", lines[3]),
    ]
    assert_same_rows(tuples(actual_df), expected)


def test_exports_populate_fact_tables_and_streams(spark, tmp_path):
    def make_json_line(event_id, user_id, time_of_day):
        row = make_event(
            event_id, user_id, make_timestamp(time_of_day), name="order_submitted"
        ) | {"synced_at": make_timestamp("12:00")}
        return json.dumps(row, default=lambda time: time.isoformat())

    lines_by_day = {
        "mon": [make_json_line(1, 1, "10:00"), make_json_line(2, None, "10:00")],
        "tue": [make_json_line(1, 1, "10:00"), make_json_line(3, 1, "10:10")],
    }
    for day, lines in lines_by_day.items():
        export_dir = write_export(
            tmp_path / "export", day, **dict.fromkeys(TRACKER_LOGS, lines)
        )
        report_df = warehouse_build_from_exports(spark, export_dir, str(tmp_path))
    expected = [
        ("events", 3, 1, 2, 2),
        ("pageviews", 3, 1, 2, 1),
        ("sessions", 3, 1, 1, 1),
    ]
    assert_same_rows(tuples(report_df.drop("day")), expected)
    assert stream_events_fact(spark, f"loaded:{tmp_path}/sources").count() == 2


def test_rules_change_updates_only_channel_labels(spark, tmp_path):
    sessions = [
        make_event(0, n, make_timestamp("10:00"), n) | {"utm_source": source}
        for n, source in enumerate("abc")
    ]
    data_dir = write_tables(tmp_path, sessions=sessions)
    warehouse = Warehouse(spark, settings=Settings(channel_source="rules"))
    (tmp_path / "old.csv").write_text(f"{HEADER}\n1,A,a,,,\n2,B,b,,,")
    (tmp_path / "new.csv").write_text(f"{HEADER}\n1,A,a,,,\n2,C,c,,,")
    load_channel_rules(spark, f"{tmp_path}/old.csv", warehouse.target_dir)
    original_df = sessions_fact_build(
        spark, data_dir, warehouse.target_dir, warehouse.settings
    )

    changes_df = channel_rules_change_relabel(
        spark, f"{tmp_path}/new.csv", warehouse.target_dir
    ).drop("user_id")
    expected = [
        (0, "A", "A", False),
        (1, "B", "Unattributed", True),
        (2, "Unattributed", "C", True),
    ]
    assert_same_rows(tuples(changes_df), expected)
    assert_same_table(
        warehouse.current(SESSIONS).read().drop("channel"),
        original_df.drop("channel").toArrow(),
    )
    mapped_df = channel_rule_mapping(spark, data_dir, warehouse.target_dir)
    assert_same_rows(
        tuples(mapped_df.select("session_id", "channel")),
        tuples(changes_df.select("session_id", "channel")),
    )
