"""Apply a lightweight Python function to each value of a text column, in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from clickloom.llm.columns import text_or_empty

CHUNK_BYTES = 512 * 1024
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = "4m"


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to `BATCH_BYTES`, unless the session already sets a limit.

    Each task holds several off-heap copies of a batch, and Spark's default limit is sixteen times as large.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


def iter_chunks(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield chunks of whole texts, about `CHUNK_BYTES` each, to keep working memory independent of batch size."""
    chunk_ids = np.cumsum(pc.binary_length(texts).to_numpy()) // CHUNK_BYTES
    boundaries = [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1), len(texts)]
    return (texts[start:end] for start, end in pairwise(boundaries))


def map_utf8(
    column: Column | str, function: Callable[[bytes], object], result_type: str
) -> Column:
    """Apply ``function`` to each text's UTF-8 bytes, treating nulls as empty."""
    use_small_batches(SparkSession.active())
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def map_batch(texts: pa.Array) -> pa.Array:
        results = (
            pa.array(list(map(function, chunk.to_pylist())), arrow_type)
            for chunk in iter_chunks(texts)
        )
        return pa.concat_arrays(list(results))

    return F.arrow_udf(map_batch, spark_type)(text_or_empty(column).cast("binary"))


def map_text(
    column: Column | str, function: Callable[[str], object], result_type: str
) -> Column:
    """Apply ``function`` to each text, treating nulls as empty and replacing invalid UTF-8 with U+FFFD."""
    return map_utf8(
        column, lambda text: function(text.decode(errors="replace")), result_type
    )
