"""Multi-hop identity resolution: grouping user ids by migration chain, shared identity or email."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.functions.text import normalize_text
from clickloom.functions.values import unpivot_values
from clickloom.identity.resolution import get_latest_migrations, filter_valid_migrations
from clickloom.operators.graphs import connected_components, resolve_chains
from clickloom.operators.joins import lookup, union_all
from clickloom.scratch import materialize_checkpoint
from clickloom.sources.tables import Sources


def duplicate_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find identities and email addresses shared by multiple user ids, which may belong to the same person."""
    match_keys = {
        "identity": F.col("identity"),
        "email": normalize_text(F.col("email")),
    }
    return (
        Sources(spark, data_dir)
        .raw("users")
        .select("*", unpivot_values(match_keys).alias("kind", "match_value"))
        .filter(F.col("match_value") != "")
        .groupBy("kind", "match_value")
        .agg(
            F.count("*").alias("user_count"),
            F.min_by(
                "user_id", F.struct(F.isnull("joindate"), "joindate", "user_id")
            ).alias("first_user_id"),
            F.max("last_modified").alias("last_modified"),
        )
        .filter(F.col("user_count") > 1)
    )


def identity_chain_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve migration chains of any length to their final user id, and flag cycles.

    A chain that enters a cycle resolves to the smallest id in the cycle.
    """
    migrations = filter_valid_migrations(
        Sources(spark, data_dir).raw("user_migrations")
    )
    edges = get_latest_migrations(migrations).select(
        F.col("from_user_id").alias("node"), F.col("to_user_id").alias("next")
    )
    resolved_chains = resolve_chains(edges).withColumnRenamed("node", "user_id")
    return (
        _extract_user_ids(migrations)
        .distinct()
        .join(resolved_chains, "user_id", "left")
        .select(
            "user_id",
            F.coalesce("end", "user_id").alias("final_user_id"),
            F.zeroifnull("hops").cast("int").alias("hops"),
            F.coalesce("cyclic", F.lit(False)).alias("cyclic"),
        )
    )


def identity_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all user ids into persons using connected components over migrations and shared identities.

    Users that share an identity are linked only to the smallest user id among them, rather than pairwise.
    """
    users, migrations = map(Sources(spark, data_dir).raw, ("users", "user_migrations"))
    identified_users = users.filter(F.col("identity") != "")
    identity_groups = identified_users.groupBy("identity").agg(
        F.min("user_id").alias("hub"), F.count("*").alias("holders")
    )
    identity_edges = lookup(
        identified_users,
        identity_groups.filter(F.col("holders") > 1),
        ["identity"],
        "inner",
    ).select("user_id", "hub")
    edges = identity_edges.union(migrations.select("from_user_id", "to_user_id")).toDF(
        "a", "b"
    )

    user_ids = union_all(
        [users.select("user_id"), _extract_user_ids(migrations).dropna()]
    )
    components = connected_components(edges).withColumnRenamed("node", "user_id")
    user_components = materialize_checkpoint(
        union_all([user_ids, components])
        .groupBy("user_id")
        .agg(F.coalesce(F.max("component"), "user_id").alias("component"))
    )
    persons = user_components.groupBy("component").agg(
        F.min("user_id").alias("person_id"), F.count("*").alias("id_count")
    )
    return lookup(user_components, persons, ["component"]).drop("component")


def _extract_user_ids(migrations: DataFrame) -> DataFrame:
    return migrations.select(
        F.explode(F.array("from_user_id", "to_user_id")).alias("user_id")
    )
