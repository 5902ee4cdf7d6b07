"""Tests for atomic table writes, table layouts and the shared scratch directory."""

from datetime import date, datetime
from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from clickloom.plans.publishing import (
    event_tables_split,
    events_distributed_sorted_table,
    session_event_pivot_discovered,
)
from clickloom.scratch import (
    materialize_checkpoint,
    get_shared_dir,
    working_tables,
    materialize_parquet,
)
from clickloom.storage.layouts import ByWeek
from clickloom.storage.merging import merge, upsert_by_day
from clickloom.storage.table import ConcurrentWriteError, Table
from tests.comparing import (
    assert_same_rows,
    assert_same_table,
    compute_expected,
    tuples,
)
from tests.tables import make_timestamp, make_event, make_df, make_source_df

SCHEMA = "id long, time timestamp_ntz, value string"
STORED_ROWS = [
    (1, make_timestamp("10:00", 1), "old"),
    (2, make_timestamp("10:00", 4), "old"),
    (3, make_timestamp("10:00", 11), "old"),
    (4, None, "old"),
]


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path)).replace(
        make_df(spark, SCHEMA, STORED_ROWS), layout=ByWeek("time")
    )


def upsert(table, updates, **options):
    updates = make_df(table.spark, SCHEMA, updates)
    return merge(table, updates, updates.select("id"), **options)


@pytest.mark.parametrize("regroup", [True, False])
def test_upsert_keeps_last_write_and_rewrites_only_changed_partitions(
    spark, table, regroup
):
    original_folders = table.folders
    upsert(
        table,
        [
            (1, make_timestamp("10:00", 5), "first"),
            STORED_ROWS[2],
            (None, None, "first"),
        ],
        regroup=regroup,
    )
    upsert(
        table,
        [(None, None, "second"), (5, make_timestamp("10:00", 20), "second")],
        regroup=regroup,
    )
    changed_rows = [
        (1, make_timestamp("10:00", 5), "first"),
        (None, None, "second"),
        (5, make_timestamp("10:00", 20), "second"),
    ]
    assert_same_rows(
        tuples(Table(spark, table.path).read()), STORED_ROWS[1:] + changed_rows
    )
    assert [name for name, _ in original_folders.items() & table.folders.items()] == [
        "2024-03-11"
    ]
    assert "2024-02-26" not in table.folders


def test_merge_detects_value_moved_between_columns(spark, tmp_path):
    table = Table(spark, str(tmp_path)).replace(
        make_df(spark, "id long, a long, b long", [(1, 7, None)])
    )
    updates_df = make_df(spark, "id long, a long, b long", [(1, None, 7)])
    assert tuples(merge(table, updates_df, updates_df.select("id")).read()) == [
        (1, None, 7)
    ]


def test_superseded_folders_are_left_for_retention_cleanup(table):
    original_folders = table.folders
    upsert(table, [(2, make_timestamp("10:00", 4), "new")])
    assert (
        table.superseded_folders() == [original_folders["2024-03-04"]]
        and Path(original_folders["2024-03-04"]).is_dir()
    )


def test_reads_latest_version_after_older_versions_are_pruned(spark, table):
    upsert(upsert(table, [(2, None, "new")]), [(2, None, "newest")])
    min(Path(table.path, "_versions").glob("*.json")).unlink()
    assert tuples(Table(spark, table.path).read().filter("id = 2")) == [
        (2, None, "newest")
    ]


@pytest.mark.parametrize(
    "change",
    [Table.replace, lambda table, df: table.replace_partitions(table.folders, df)],
)
def test_failed_write_leaves_table_unchanged(spark, table, change):
    failing_df = table.read().withColumn(
        "value", F.when(F.col("id") == 4, F.raise_error("lost")).otherwise("new")
    )
    with pytest.raises(Exception, match="lost"):
        change(table, failing_df)
    assert_same_rows(tuples(Table(spark, table.path).read()), STORED_ROWS)


def test_schema_change_requires_full_refresh(spark, table):
    with pytest.raises(ValueError, match="full refresh"):
        merge(table, spark.range(1), spark.range(1))
    assert table.replace(spark.range(1)).read().columns == ["id"]


def test_rejects_concurrent_write(spark, table):
    Table(spark, table.path).replace(spark.range(1))
    with pytest.raises(ConcurrentWriteError):
        table.replace(spark.range(2))
    assert Table(spark, table.path).read().count() == 1


def test_upsert_by_day_moves_rows_without_rewriting_other_partitions(
    any_session, tmp_path
):
    table = Table(any_session, str(tmp_path))
    first_batch = [
        make_event(1, 1, make_timestamp("10:00", 1)),
        make_event(2, 1, datetime.min),
        make_event(3, 1, None),
    ]
    upsert_by_day(
        table, make_source_df(any_session, "pageviews", first_batch), "event_id"
    )
    first_day_files = {
        file for file in table.read().inputFiles() if "day=2024-03-01" in file
    }
    second_batch = [
        make_event(1, 1, make_timestamp("09:00", 1)),
        make_event(2, 1, make_timestamp("10:00", 3)),
        make_event(3, 1, make_timestamp("10:00", 3)),
    ]
    stored_df = upsert_by_day(
        table, make_source_df(any_session, "pageviews", second_batch), "event_id"
    ).scan()
    expected = [(1, date(2024, 3, 1)), (2, date(2024, 3, 3)), (3, date(2024, 3, 3))]
    assert_same_rows(tuples(stored_df.select("event_id", "day")), expected)
    assert {
        file for file in stored_df.inputFiles() if "day=2024-03-03" not in file
    } == first_day_files


def test_distributed_table_contains_latest_events(on_all_inputs):
    def check(spark, data_dir):
        job = events_distributed_sorted_table
        assert_same_table(
            job(spark, data_dir).drop("slice"),
            compute_expected(job, data_dir, "latest_event_rows"),
        )

    on_all_inputs(check)


def test_slice_files_are_balanced_and_sorted(spark, sample_dir, tmp_path):
    events_distributed_sorted_table(spark, sample_dir, str(tmp_path), slices=5)
    times_per_file = [
        pq.ParquetFile(file).read()["event_time"].drop_null().to_pylist()
        for file in tmp_path.rglob("*.parquet")
    ]
    assert len(times_per_file) == 5
    assert all(times == sorted(times) for times in times_per_file)
    assert max(map(len, times_per_file)) < 1.2 * min(map(len, times_per_file))


def test_each_event_name_has_its_own_partition(spark, awkward_dir, tmp_path):
    catalog_df = event_tables_split(spark, awkward_dir, str(tmp_path))
    names_per_partition = [
        pq.read_table(folder)["event_name"].to_pylist()
        for folder in tmp_path.rglob("dataset=*")
    ]
    actual = [(*set(names), len(names)) for names in names_per_partition]
    assert_same_rows(actual, tuples(catalog_df.select("event_name", "event_count")))


def test_dynamic_pivot_has_one_column_per_event_name(on_all_inputs):
    def check(spark, data_dir):
        job = session_event_pivot_discovered
        report_df = job(spark, data_dir)
        assert_same_table(
            report_df.drop("column_name"),
            compute_expected(job, data_dir, "event_counts_per_session"),
        )
        column_names = tuples(report_df.select(F.lower("column_name")))
        assert len(set(column_names)) == len(column_names)

    on_all_inputs(check)


def test_checkpoint_is_written_to_shared_dir(spark):
    shared_dir = Path(get_shared_dir(spark).removeprefix("file:"))
    existing_paths = set(shared_dir.iterdir())
    df = materialize_checkpoint(spark.range(3))
    assert set(shared_dir.iterdir()) - existing_paths
    assert shared_dir.is_relative_to(
        spark.conf.get("spark.checkpoint.dir", str(shared_dir))
    )
    assert df.count() == 3


def test_cluster_requires_checkpoint_dir():
    mock_spark = Mock(
        **{
            "sparkContext.master": "yarn",
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.conf.get.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(mock_spark)


def test_working_tables_are_deleted_on_context_exit(spark):
    outer_df = materialize_parquet(spark.range(3))
    with working_tables(spark):
        files = materialize_parquet(spark.range(3)).inputFiles()
    assert files and not any(
        Path(file.removeprefix("file://")).exists() for file in files
    )
    assert outer_df.count() == 3
