"""Load the manually maintained channel mapping from CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.operators.joins import lookup
from clickloom.scratch import resolve_output_dir
from clickloom.sources.schemas import SCHEMAS
from clickloom.sources.tables import Sources
from clickloom.storage.table import Table

RULES_TABLE = "channel_rules"

# Standard CSV as exported by spreadsheets. An unquoted empty field is null, and a quoted one is an empty string.
CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Spark also reads quoted empty strings as null unless nullValue is a sentinel that appears in no rule.
UNUSED_NULL_MARKER = "\0null\0"


def read_channel_rules(spark: SparkSession, csv_path: str) -> DataFrame:
    """Read rules from CSV, preserving values exactly. A row that does not match the schema fails the read."""
    reader = spark.read.options(
        **CSV_DIALECT,
        nullValue=UNUSED_NULL_MARKER,
        enforceSchema="false",
        mode="FAILFAST",
    )
    return reader.schema(SCHEMAS["utm_channel_mapping"]).csv(csv_path)


def get_active_rules(sources: Sources, rules_dir: str | None) -> DataFrame:
    """Return the rules that `load_channel_rules` wrote to ``rules_dir``, or the source table if none is given."""
    if rules_dir:
        return Table(sources.spark, f"{rules_dir}/{RULES_TABLE}").read()
    return sources.raw("utm_channel_mapping")


def load_channel_rules(
    spark: SparkSession, csv_path: str, target_dir: str | None = None
) -> DataFrame:
    """Write valid, deduplicated rules to ``channel_rules`` and return each distinct rule's validation status.

    A rule with a null priority or channel is ``rejected``. One that shares its priority with a rule for another
    channel is ``ambiguous``; it is still written, since ties resolve to the channel name that sorts first.
    """
    rules = read_channel_rules(spark, csv_path)
    is_valid = F.col("priority").isNotNull() & F.col("channel").isNotNull()
    table = Table(spark, f"{resolve_output_dir(spark, target_dir)}/{RULES_TABLE}")
    stored_rules = table.replace(rules.filter(is_valid).distinct()).read()

    priorities = stored_rules.groupBy("priority").agg(
        (F.min("channel") != F.max("channel")).alias("contested")
    )
    status = (
        F.when(~is_valid, "rejected")
        .when(F.col("contested"), "ambiguous")
        .otherwise("ok")
    )
    rule_counts = rules.groupBy(*rules.columns).agg(F.count("*").alias("copies"))
    return lookup(rule_counts, priorities, ["priority"]).select(
        *rule_counts.columns, status.alias("status")
    )
