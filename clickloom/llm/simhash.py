"""Near-duplicate detection using SimHash fingerprints and meet-in-the-middle Hamming ball hashing.

Two fingerprints within the radius share a variant that is within half the radius of both. Fingerprints are
deduplicated first, so the rows per variant are bounded by the ball size (65 at radius 2) for any corpus.
"""

from __future__ import annotations

from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickloom.llm.columns import unique_column_name
from clickloom.llm.per_text import map_utf8
from clickloom.llm.rows import long_array
from clickloom.operators.graphs import connected_components
from clickloom.operators.joins import lookup
from clickloom.scratch import materialize_parquet

BITS = 64
HASH_SEED = 42
SHINGLES_PER_BLOCK = 2**15
# Each fingerprint has 65 variants at radius 2 and 2,081 at radius 4. The next size, 43,745, is too large to shuffle.
MAX_RADIUS = 4


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute the SimHash of a text's word shingles (A-Z lower-cased, duplicates included) as a signed ``bigint``.

    Text shorter than ``shingle_words`` forms one shingle. Null or blank text hashes to 0, and tied bits are set to 0.
    """
    return map_utf8(
        text, partial(_compute_simhash, shingle_words=shingle_words), "long"
    )


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the minimum id in its connected component.

    Fingerprints are connected when their Hamming distance is at most ``radius``. Null and blank texts form one group.
    Duplicate rows are preserved, a group with only null ids has a null ``component_id``, and other columns are ignored.
    """
    fingerprints = materialize_parquet(
        docs.select("doc_id", fingerprint("text", shingle_words).alias("fingerprint"))
    )
    components = _min_per_component(fingerprints, "doc_id", radius).toDF(
        "fingerprint", "component_id"
    )
    return lookup(fingerprints, components, ["fingerprint"])


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Keep exactly one full row per group from `find_near_duplicate_groups`: the one with the minimum ``doc_id``.

    Null ids sort last, and ties on id are broken by a hash of the text.
    """
    hashes = {
        unique_column_name(docs, f"{name}_hash"): F.xxhash64(name)
        for name in ("doc_id", "text")
    }
    sort_key = F.struct(
        F.isnull("doc_id"),
        "doc_id",
        *(value.alias(name) for name, value in hashes.items()),
    )
    fingerprints = materialize_parquet(
        docs.select(
            sort_key.alias("row"),
            fingerprint("text", shingle_words).alias("fingerprint"),
        )
    )
    canonical = _min_per_component(fingerprints, "row", radius).select("row.*")
    rank_col = unique_column_name(docs, "copy")
    # Spark also applies this top-1 filter before the shuffle, and the join reuses the same shuffle.
    dedup_window = Window.partitionBy(*hashes).orderBy(*hashes)
    ranked = docs.withColumns(hashes).withColumn(
        rank_col, F.row_number().over(dedup_window)
    )
    return (
        ranked.filter(F.col(rank_col) == 1)
        .join(canonical, list(hashes), "left_semi")
        .drop(rank_col, *hashes)
    )


def find_hamming_edges(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Return verified edges (``a``, ``b``) that connect any two distinct ``fingerprint`` values within the radius.

    Fingerprints that share a variant are paired only with the one nearest to it. Connectivity is preserved: for any
    two within the radius, the fingerprint nearest to their midpoint is within the radius of both.
    """
    if not 0 <= radius <= MAX_RADIUS:
        raise ValueError(f"radius must be between 0 and {MAX_RADIUS}")
    flips = [
        bits
        for count in range((radius + 1) // 2 + 1)
        for bits in combinations(range(BITS), count)
    ]
    masks = long_array(
        np.array([sum(1 << bit for bit in bits) for bits in flips], np.uint64).view(
            np.int64
        )
    )
    exploded = fingerprints.select(
        "fingerprint", F.posexplode(masks).alias("flip", "mask")
    )
    variants = exploded.select(
        F.col("fingerprint").bitwiseXOR(F.col("mask")).alias("variant"), "flip"
    )
    collisions = variants.withColumn(
        "nearest", F.min("flip").over(Window.partitionBy("variant"))
    ).filter("flip != nearest")
    pair = [
        F.col("variant").bitwiseXOR(masks[F.col(flip_col)])
        for flip_col in ("flip", "nearest")
    ]
    candidate_edges = collisions.select(
        F.least(*pair).alias("a"), F.greatest(*pair).alias("b")
    ).distinct()
    return candidate_edges.filter(
        F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= radius
    )


def _min_per_component(
    fingerprints: DataFrame, value_col: str, radius: int
) -> DataFrame:
    """Return each distinct ``fingerprint`` with the minimum of ``value_col`` over its connected component."""
    min_value = F.min(value_col).alias(value_col)
    nodes = materialize_parquet(fingerprints.groupBy("fingerprint").agg(min_value))
    components = connected_components(
        find_hamming_edges(nodes, radius)
    ).withColumnRenamed("node", "fingerprint")
    component_mins = (
        components.join(nodes, "fingerprint").groupBy("component").agg(min_value)
    )
    propagated = lookup(components, component_mins, ["component"]).select(
        "fingerprint", value_col
    )
    return nodes.union(propagated).groupBy("fingerprint").agg(min_value)


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted, strict=False))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), SHINGLES_PER_BLOCK):
        bits = np.unpackbits(hashes[start : start + SHINGLES_PER_BLOCK].view(np.uint8))
        bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).view("<i8").item()
