"""Channel mapping from a manually maintained table of pattern rules, as an alternative to the built-in rules.

A rule matches a session if each of its non-null ``attribution_<column>`` patterns matches that column's entire
value: ``%`` matches any sequence of characters, ``_`` matches one, and everything else is literal. The lowest
priority value takes precedence, with ties broken by ascending channel name.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import islice
from operator import and_

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from clickloom.functions.channels import UNATTRIBUTED
from clickloom.functions.text import matches_pattern
from clickloom.scratch import materialize_checkpoint
from clickloom.sources.channel_rules import get_active_rules
from clickloom.sources.tables import Sources

MATCHED_COLUMNS = ("utm_source", "utm_medium", "referrer", "landing_page_query")
RULES_PER_PASS = 200


def channel_rule_mapping(
    spark: SparkSession, data_dir: str, rules_dir: str | None = None
) -> DataFrame:
    """Assign each session a marketing channel using the editable rule table, or the rules in ``rules_dir``."""
    sources = Sources(spark, data_dir)
    labelled_sessions = apply_channel_rules(
        sources.clean("sessions"), get_active_rules(sources, rules_dir)
    )
    return labelled_sessions.select("session_id", "user_id", "channel", "priority")


def channel_rule_usage(
    spark: SparkSession, data_dir: str, rules_dir: str | None = None
) -> DataFrame:
    """Count the sessions that each pattern rule matches, wins and decides, to find rules that can be removed.

    A rule wins a session if it is the highest-precedence match; ties on priority and channel are broken by pattern.
    It also decides the session if removing it would change the channel. A rule is ``unused`` if it matches no
    session, ``shadowed`` if it wins none, and ``redundant`` if it decides none. Any single such rule can be
    removed without changing a label.
    """
    sources = Sources(spark, data_dir)
    rules = get_valid_rules(get_active_rules(sources, rules_dir))
    sessions = sources.clean("sessions").select(
        *MATCHED_COLUMNS, F.array().cast("array<int>").alias("ranks")
    )
    ranked_rules = []
    for chunk in _iter_rules_by_priority(rules, RULES_PER_PASS):
        matched_ranks = F.array_compact(
            F.array(
                *(
                    F.when(_build_match_condition(rule), rank)
                    for rank, rule in enumerate(chunk, len(ranked_rules))
                )
            )
        )
        sessions = (
            materialize_checkpoint(sessions) if ranked_rules else sessions
        ).withColumn("ranks", F.concat("ranks", matched_ranks))
        ranked_rules += chunk

    channels = F.lit([rule.channel for rule in ranked_rules]).cast("array<string>")
    fallback = F.coalesce(
        F.get(channels, F.get("ranks", 1)), F.lit(UNATTRIBUTED)
    ).alias("fallback")
    matches = (
        sessions.groupBy("ranks")
        .count()
        .select("count", fallback, F.posexplode("ranks").alias("turn", "rank"))
    )
    ranked_rules_df = spark.createDataFrame(
        pa.table(
            {name: [rule[name] for rule in ranked_rules] for name in rules.columns}
            | {"rank": range(len(ranked_rules))}
        ),
        f"{rules.schema.toDDL()}, rank int",
    )
    is_first_match = F.col("turn") == 0
    conditions = {
        "matched": F.lit(True),
        "won": is_first_match,
        "decided": is_first_match & (F.col("channel") != F.col("fallback")),
    }
    totals = {
        name: F.zeroifnull(F.sum(F.when(condition, F.col("count"))))
        for name, condition in conditions.items()
    }
    matched, won, decided = totals.values()
    status = (
        F.when(matched == 0, "unused")
        .when(won == 0, "shadowed")
        .when(decided == 0, "redundant")
    )
    counts = (total.alias(f"sessions_{name}") for name, total in totals.items())
    matches_by_rule = ranked_rules_df.join(matches, "rank", "left").groupBy(
        *rules.columns
    )
    return matches_by_rule.agg(*counts, status.otherwise("active").alias("status"))


def get_valid_rules(rules: DataFrame) -> DataFrame:
    """Drop rules with a null priority or channel, and deduplicate the rest."""
    return rules.dropna(subset=["priority", "channel"]).distinct()


def apply_channel_rules(
    sessions: DataFrame, rules: DataFrame, rules_per_pass: int = RULES_PER_PASS
) -> DataFrame:
    """Add the first matching rule's ``channel`` and ``priority``, or "Unattributed" and null if none matches.

    Rules are combined into one expression, which avoids a join, compiles each pattern once and short-circuits on
    the first match. Larger rule tables are applied in multiple passes, in order of precedence.
    """
    sessions = sessions.withColumns(
        {"channel": F.lit(UNATTRIBUTED), "priority": F.lit(None).cast("int")}
    )
    for pass_index, chunk in enumerate(
        _iter_rules_by_priority(get_valid_rules(rules), rules_per_pass)
    ):
        if pass_index:
            sessions = materialize_checkpoint(sessions)
        first_match = F.coalesce(
            *(
                F.when(_build_match_condition(rule), index)
                for index, rule in enumerate(chunk)
            )
        )
        labels = {
            name: F.coalesce(_get_rule_field(chunk, name), name)
            for name in ("channel", "priority")
        }
        with_rule_index = sessions.withColumn(
            "_place", F.when(F.isnull("priority"), first_match)
        )
        sessions = with_rule_index.withColumns(labels).drop("_place")
    return sessions


def _iter_rules_by_priority(rules: DataFrame, chunk_size: int) -> Iterator[list[Row]]:
    """Yield chunks of rules in order of precedence."""
    sorted_rules = rules.orderBy(
        "priority", "channel", *(f"attribution_{c}" for c in MATCHED_COLUMNS)
    ).toLocalIterator()
    while chunk := list(islice(sorted_rules, chunk_size)):
        yield chunk


def _get_rule_field(rules: list[Row], name: str) -> Column:
    """Look up a field of the rule indexed by the ``_place`` column."""
    return F.get(F.lit([rule[name] for rule in rules]), "_place")


def _build_match_condition(rule: Row) -> Column:
    patterns = {column: rule[f"attribution_{column}"] for column in MATCHED_COLUMNS}
    conditions = [
        matches_pattern(column, pattern)
        for column, pattern in patterns.items()
        if pattern is not None
    ]
    return reduce(and_, conditions) if conditions else F.lit(True)
