"""Not-null and unique tests on key columns."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.operators.joins import union_all
from clickloom.scratch import resolve_output_dir
from clickloom.sources.schemas import row_identity_columns
from clickloom.sources.tables import Sources
from clickloom.storage.table import Table


@dataclass(frozen=True)
class KeyTest:
    source: str
    column: str
    test: Literal["not_null", "unique"]


KEY_COLUMNS = (
    ("users", "user_id"),
    ("sessions", "session_id"),
    ("pageviews", "event_id"),
    ("user_migrations", "from_user_id"),
    ("user_migrations", "to_user_id"),
)
SOURCE_KEY_TESTS = tuple(
    KeyTest(*column, test) for column in KEY_COLUMNS for test in ("not_null", "unique")
)


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the non-null values of ``key`` that occur more than once, with their ``row_count``."""
    counts = (
        df.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count("*").alias("row_count"))
    )
    return counts.filter(F.col("row_count") > 1)


def source_key_tests(
    spark: SparkSession, data_dir: str, tests: Sequence[KeyTest] = SOURCE_KEY_TESTS
) -> DataFrame:
    """Run not-null and unique tests on the raw sources' key columns, and report which pass.

    ``failures`` counts null rows for ``not_null`` and duplicated key values for ``unique``.
    """
    sources = Sources(spark, data_dir)
    results = []
    for (source, column), test_names in _group_tests_by_column(tests).items():
        is_null = F.col(column).isNull()
        row_count = F.col("count")
        failure_counts = {
            "not_null": F.zeroifnull(F.sum(F.when(is_null, row_count))),
            "unique": F.count_if(~is_null & (row_count > 1)),
        }
        key_counts = sources.raw(source).groupBy(column).count()
        summary = key_counts.select(
            F.lit(source).alias("source"),
            F.lit(column).alias("column_name"),
            F.zeroifnull(F.sum(row_count)).alias("rows_checked"),
            *(failure_counts[name].alias(name) for name in test_names),
        )
        results.append(
            summary.unpivot(
                ["source", "column_name", "rows_checked"],
                test_names,
                "test",
                "failures",
            )
        )
    passed = (F.col("failures") == 0).alias("passed")
    return union_all(results).select(
        "source", "column_name", "test", "rows_checked", "failures", passed
    )


def source_test_failures(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    tests: Sequence[KeyTest] = SOURCE_KEY_TESTS,
) -> DataFrame:
    """Store the key values that fail source tests, so they can be traced and fixed.

    ``distinct_rows`` is 1 for exact duplicates and greater than 1 for conflicting versions.
    """
    sources = Sources(spark, data_dir)
    failures = []
    for (source, column), test_names in _group_tests_by_column(tests).items():
        compare_columns = dict.fromkeys([column, *row_identity_columns(source)])
        versions = (
            sources.raw(source)
            .groupBy(*compare_columns)
            .agg(F.count("*").alias("_copies"))
        )
        key_counts = versions.groupBy(column).agg(
            F.sum("_copies").alias("row_count"), F.count("*").alias("distinct_rows")
        )
        failed_test = F.when(F.col(column).isNull(), "not_null").when(
            F.col("row_count") > 1, "unique"
        )
        failures.append(
            key_counts.filter(failed_test.isin(test_names)).select(
                F.lit(source).alias("source"),
                F.lit(column).alias("column_name"),
                F.col(column).alias("key_value"),
                failed_test.alias("test"),
                "row_count",
                "distinct_rows",
            )
        )
    return (
        Table(spark, f"{resolve_output_dir(spark, target_dir)}/source_test_failures")
        .replace(union_all(failures))
        .read()
    )


def _group_tests_by_column(
    tests: Sequence[KeyTest],
) -> dict[tuple[str, str], list[str]]:
    """Group test names by (source, column) so that tests on the same column share one scan."""
    grouped = defaultdict(list)
    for test in dict.fromkeys(tests):
        grouped[test.source, test.column].append(test.test)
    return grouped
