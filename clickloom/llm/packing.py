"""Pack tokenized documents into training sequences with bounded-space online best-fit bin packing.

Each task packs its partition in a streaming pass. There is no shuffle and therefore no key skew, and memory is
bounded by the open bins and a small look-ahead buffer regardless of partition size. A retried task repacks its whole
partition. This is deterministic for file-backed input, so materialize any shuffled input first.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, islice, pairwise
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clickloom.llm.columns import text_or_empty
from clickloom.llm.per_text import use_small_batches
from clickloom.llm.tokenizing import Encoder

TOKEN_DTYPE = np.dtype("<u4")
SEQUENCES_PER_PARTITION = 2**36
SEQUENCES_PER_BATCH = 1024


@dataclass(frozen=True)
class PackingConfig:
    """Settings for tokenization and sequence packing.

    Attributes:
        tokenizer_file: Path to a ``tokenizers`` JSON file, read once on the driver and shipped with the tasks.
        end_id: End-of-document token id appended to every document.
        capacity: Maximum number of tokens per sequence.
        open_bins: Maximum number of partially filled sequences a task keeps open.
        look_ahead: Number of pieces to buffer and then pack longest first. Use 1 to pack in input order.
    """

    tokenizer_file: str
    end_id: int = 0
    capacity: int = 2048
    open_bins: int = 4096
    look_ahead: int = 4096

    def __post_init__(self) -> None:
        if min(self.capacity, self.open_bins, self.look_ahead) < 1:
            raise ValueError("capacity, open_bins and look_ahead must be positive")


class OpenBins:
    """A pool of at most ``limit`` open bins. Bit ``n`` of the bitset is set if some bin has ``n`` free slots."""

    def __init__(self, capacity: int, limit: int) -> None:
        self._capacity, self._limit = capacity, limit
        self._bitset = 0
        self._by_free_space = defaultdict(list)
        self._open = self._started = 0

    def place(self, length: int) -> tuple[int, int]:
        """Assign an item to the best-fit bin, or to a new bin if none fits. Return the bin id and offset."""
        if self._bitset >> length:
            bin_id, free_space = self._take_tightest(length)
        else:
            bin_id, free_space = self._started, self._capacity
            self._started += 1
        if free_space > length:
            if self._open == self._limit:
                self._take_tightest(0)
            self._put(bin_id, free_space - length)
        return bin_id, self._capacity - free_space

    def _take_tightest(self, length: int) -> tuple[int, int]:
        fit_mask = self._bitset >> length
        free_space = length + (fit_mask & -fit_mask).bit_length() - 1
        bin_id = self._by_free_space[free_space].pop()
        if not self._by_free_space[free_space]:
            self._bitset ^= 1 << free_space
        self._open -= 1
        return bin_id, free_space

    def _put(self, bin_id: int, free_space: int) -> None:
        self._by_free_space[free_space].append(bin_id)
        self._bitset |= 1 << free_space
        self._open += 1


def pack_pieces(docs: DataFrame, config: PackingConfig) -> DataFrame:
    """Return one row per document piece, with its document and sequence offsets and little-endian token ``ids``.

    Only documents longer than a sequence are split, with the short remainder first. A null or empty text yields only
    the end token. Each row is a separate document, even if its ``doc_id`` is null or duplicated. Pieces of equal
    length are packed in input order. Other columns are ignored, and empty input produces empty output.
    """
    use_small_batches(docs.sparkSession)
    tokenizer_json = Path(config.tokenizer_file).read_text(encoding="utf-8")
    schema = StructType.fromDDL(
        f"doc_id {_id_type(docs)}, piece int, start long, length long, ids binary, sequence_id long, offset long"
    )
    arrow_schema = to_arrow_schema(schema)

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins = OpenBins(config.capacity, config.open_bins)
        pieces = _tokenize_and_split(batches, tokenizer_json, config)
        while buffer := sorted(
            islice(pieces, config.look_ahead), key=itemgetter("length"), reverse=True
        ):
            for piece in buffer:
                piece["sequence_id"], piece["offset"] = bins.place(piece["length"])
            yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    pieces = docs.select(
        "doc_id", text_or_empty("text").cast("binary").alias("text")
    ).mapInArrow(pack_partition, schema)
    # A task-level id would not be unique: after a coalesce, one task packs several partitions.
    return pieces.withColumn(
        "sequence_id",
        F.spark_partition_id() * SEQUENCES_PER_PARTITION + F.col("sequence_id"),
    )


def pack_sequences(docs: DataFrame, config: PackingConfig) -> DataFrame:
    """Assemble the output of `pack_pieces` into training sequences with ``ids``, ``doc_ids`` and ``lengths``.

    All pieces of a sequence are in the same partition, so sorting within partitions is enough to group them.
    """
    schema = StructType.fromDDL(
        f"sequence_id long, ids binary, doc_ids array<{_id_type(docs)}>, lengths array<long>"
    )
    arrow_schema = to_arrow_schema(schema)

    def build_sequence(sequence_id: int, pieces: Iterable[dict]) -> dict:
        ids, doc_ids, lengths = zip(
            *map(itemgetter("ids", "doc_id", "length"), pieces), strict=True
        )
        return {
            "sequence_id": sequence_id,
            "ids": b"".join(ids),
            "doc_ids": doc_ids,
            "lengths": lengths,
        }

    def assemble(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = (piece for batch in batches for piece in batch.to_pylist())
        sequences = (
            build_sequence(*group)
            for group in groupby(pieces, itemgetter("sequence_id"))
        )
        while batch := list(islice(sequences, SEQUENCES_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(batch, arrow_schema)

    return (
        pack_pieces(docs, config)
        .sortWithinPartitions("sequence_id", "offset")
        .mapInArrow(assemble, schema)
    )


def _tokenize_and_split(
    batches: Iterable[pa.RecordBatch], tokenizer_json: str, config: PackingConfig
) -> Iterator[dict]:
    encode = None
    for batch in batches:
        encode = encode or Encoder(tokenizer_json)
        for doc_id, text in zip(
            batch["doc_id"].to_pylist(), batch["text"], strict=True
        ):
            ids = np.append(
                encode(text.as_py().decode(errors="replace")),
                TOKEN_DTYPE.type(config.end_id),
            ).astype(TOKEN_DTYPE)
            first_length = len(ids) % config.capacity or config.capacity
            boundaries = [0, *range(first_length, len(ids) + 1, config.capacity)]
            for index, (start, end) in enumerate(pairwise(boundaries)):
                tokens = ids[start:end]
                yield {
                    "doc_id": doc_id,
                    "piece": index,
                    "start": start,
                    "length": len(tokens),
                    "ids": bytes(tokens),
                }


def _id_type(docs: DataFrame) -> str:
    return docs.select("doc_id").dtypes[0][1]
