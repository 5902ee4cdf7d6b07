"""Report queries that run each corpus operator with production parameters on the tables in a directory.

Reports contain checksums and counts instead of the operators' large outputs, so two runs are cheap to compare.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.llm.columns import WORD_PATTERN, text_or_empty
from clickloom.llm.labels import in_fold
from clickloom.llm.mixing import MixConfig, compute_copy_counts
from clickloom.llm.packing import PackingConfig, pack_pieces
from clickloom.llm.page_differencing import extract_main_text
from clickloom.llm.pii import fit_pii, detect_pii_spans
from clickloom.llm.pii_labelers import PII_KINDS
from clickloom.llm.quality_classifier import fit_quality, score_quality
from clickloom.llm.repetition import DEFAULT_RULES, repetition_metrics
from clickloom.llm.sharding import assign_shards, regular_tree, shard_for_key
from clickloom.llm.simhash import find_near_duplicate_groups
from clickloom.llm.top_k import quantize, top_k_inner_products
from clickloom.llm.toxicity import fit_toxicity, score_toxicity
from clickloom.scratch import materialize_parquet

TOKENIZER_FILE = "byte_bpe_50k.json"
TRAINING_MIX_CONFIG = MixConfig(weights=(3, 1, 2), volume=1.5, max_copies=2)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def build_training_packing_config(tokenizer_dir: str | None = None) -> PackingConfig:
    """Configure 2,048-token sequences using the tokenizer in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return PackingConfig(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into training sequences and report the position of each piece."""
    pieces = pack_pieces(
        read_table(spark, data_dir, "documents"),
        build_training_packing_config(tokenizer_dir),
    )
    return pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents for toxicity, with 20% held out from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(0, 5)
    model = fit_toxicity(docs, read_table(spark, data_dir, "labels").filter(~held_out))
    return score_toxicity(docs, model).select(
        *_prediction_columns(held_out, 0.5), F.size("toxic_clauses").alias("n_clauses")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents for quality, with 25% held out from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(2, 4)
    model = fit_quality(docs, read_table(spark, data_dir, "labels").filter(~held_out))
    return score_quality(docs, model).select(*_prediction_columns(held_out, 0.7))


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the full article text of every web page, including paragraphs shared with other articles."""
    extracted = extract_main_text(read_table(spark, data_dir, "pages"), keep_prose=True)
    n_chars = F.length("text").cast("long").alias("n_chars")
    return extracted.select(
        "page_id", "url", "text", n_chars, "shared_lines", "declared_lines"
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups = find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), shingle_words=3, radius=2
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def source_mix(
    spark: SparkSession, data_dir: str, recipe: MixConfig = TRAINING_MIX_CONFIG
) -> DataFrame:
    """Resample documents to their sources' target weights and report the word count each contributes."""
    mixed = compute_copy_counts(read_table(spark, data_dir, "documents"), recipe)
    sampled_words = F.col("size") * F.col("copies")
    return mixed.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "rate",
        "copies",
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's PII spans, with counts and a checksum of the spans confirmed by format alone."""
    docs = read_table(spark, data_dir, "documents")

    def serialize_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    def count_spans(name: str) -> Column:
        return (
            F.size(F.filter(certain_spans, lambda span: span["kind"] == name))
            .cast("long")
            .alias(f"n_{name}")
        )

    certain_spans = F.filter("found", lambda span: span["certain"])
    return docs.select(
        "doc_id", detect_pii_spans("text", fit_pii(docs)).alias("found")
    ).select(
        "doc_id",
        *(count_spans(kind.name) for kind in PII_KINDS if kind.certain),
        F.sha2(serialize_spans(certain_spans), 256).alias("base_sha256"),
        serialize_spans(F.col("found")).alias("spans"),
    )


def document_shards(spark: SparkSession, data_dir: str, shards: int = 24) -> DataFrame:
    """Assign documents to shards by id, and also report the assignment after adding one shard."""
    text = text_or_empty("text").cast("binary")
    digests = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.length(text).cast("long") + 8).alias("size"),
        F.crc32(text).alias("text_crc32"),
    )
    sharded = assign_shards(
        materialize_parquet(digests).withColumn("law", F.lit("key")),
        regular_tree(shards),
    )
    return sharded.withColumn(
        "grown_shard", shard_for_key(F.col("doc_id"), regular_tree(shards + 1))
    )


def nearest_embeddings(
    spark: SparkSession, data_dir: str, k: int = 20, query_step: int = 20
) -> DataFrame:
    """Find the exact top ``k`` embeddings by inner product for each id divisible by ``query_step``."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize(F.col("embedding"), scale=64).alias("vector")
    )
    return top_k_inner_products(
        vectors.filter(F.col("vec_id") % query_step == 0), vectors, k
    )


def repetition_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's repetition metrics and whether it passes the quality rules."""
    docs = read_table(spark, data_dir, "documents")
    text = text_or_empty("text")
    metrics = F.col("measures")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    n_symbols = (
        F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols")
    )
    with_metrics = docs.select(
        "doc_id",
        repetition_metrics(text).alias("measures"),
        n_symbols,
        lines.alias("lines"),
    )
    return with_metrics.select(
        "doc_id",
        "measures.n_words",
        "measures.word_chars",
        "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines")))
        .cast("long")
        .alias("n_dup_lines"),
        metrics["covered_words"].alias("n_repeat_words"),
        DEFAULT_RULES.fails_base(metrics).alias("base_failed"),
        DEFAULT_RULES.keeps(metrics).alias("kept"),
        "measures.covered_chars",
        "measures.longest_repeat",
    )


def _prediction_columns(held_out: Column, threshold: float) -> list[Column | str]:
    return [
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    ]
