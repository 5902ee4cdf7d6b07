"""Pipeline that turns raw documents into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=hdfs:///scratch corpus_pipeline.py hdfs:///corpus hdfs:///prepared

Each stage writes its output as Parquet for the next stage to read, so losing an executor only requires rerunning
tasks of the current stage.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.llm.mixing import mix_documents
from clickloom.llm.packing import pack_pieces
from clickloom.llm.pii import fit_pii, redact_pii
from clickloom.llm.queries import (
    TRAINING_MIX_CONFIG,
    read_table,
    build_training_packing_config,
)
from clickloom.llm.repetition import drop_repetitive
from clickloom.llm.simhash import drop_near_duplicates
from clickloom.scratch import resolve_output_dir, working_tables
from clickloom.session import build_session


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, too short or repetitive."""
    return drop_repetitive(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster, and deduplicate identical rows."""
    return drop_near_duplicates(docs, shingle_words=3, radius=2)


def pii(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``."""
    return redact_pii(docs, fit_pii(docs)).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of words. Repeated documents keep their id."""
    return mix_documents(docs, TRAINING_MIX_CONFIG)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack every row, returning each chunk's token ids, their checksum and its position in a sequence."""
    return pack_pieces(docs, build_training_packing_config()).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("quality_rules", quality_rules),
    ("near_dedup", near_dedup),
    ("pii", pii),
    ("mixing", mixing),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str, target_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed chunks (empty for empty input).

    Each stage's output is kept in ``target_dir/<stage>``. ``target_dir`` defaults to a new directory in shared storage.
    """
    docs = read_table(spark, sf_dir, "documents")
    target_dir = resolve_output_dir(spark, target_dir)
    for name, stage in STAGES:
        with working_tables(spark):
            stage(spark, docs, sf_dir).write.parquet(f"{target_dir}/{name}")
        docs = spark.read.parquet(f"{target_dir}/{name}")
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, redact, mix and pack a corpus."
    )
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("target_dir", help="a new folder for the result of every stage")
    args = parser.parse_args()
    run(build_session(), args.data_dir, args.target_dir)


if __name__ == "__main__":
    main()
