"""Holdout fold assignment and bounded sampling of labelled texts for classifier training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.llm.columns import text_or_empty
from clickloom.llm.rows import hash_sample

MAX_LABELLED_ROWS = 20_000


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, is ``fold``. False for null IDs."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    ).eqNullSafe(fold)


def sample_labelled_texts(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_rows: int = MAX_LABELLED_ROWS,
) -> DataFrame:
    """Sample up to ``max_rows`` distinct pairs of ``text`` and binary ``label`` by hashing ``doc_id``.

    Null labels and IDs are ignored. Rows with the same ID are deduplicated by taking the maximum label and text.
    Only the sampled IDs are broadcast, so the corpus is scanned but not shuffled.
    """
    valid_labels = labels.select(
        "doc_id", F.col(label_col).cast("int").alias("label")
    ).dropna()
    sampled_labels = hash_sample(
        valid_labels.groupBy("doc_id").agg(F.max("label").alias("label")),
        "doc_id",
        max_rows,
    )
    texts = docs.select("doc_id", text_or_empty("text").alias("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    return (
        texts.groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
        .select("text", "label")
        .distinct()
    )
