"""Quality rules that filter out repetitive texts using a word-level suffix array.

Each text is evaluated independently, so the operator runs in one pass without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.llm.columns import text_or_empty
from clickloom.llm.per_text import iter_chunks, use_small_batches
from clickloom.llm.suffix_array import find_maximal_repeats

METRICS_SCHEMA = (
    "n_words long, word_chars long, covered_words long, covered_chars long, longest_repeat long, "
    "repeats array<struct<start: long, end: long>>"
)


@dataclass(frozen=True)
class RepetitionRules:
    """Thresholds for the repetition filter. All limits are inclusive.

    Attributes:
        repeat_words: Minimum length, in words, for a sequence to count as a repeat.
        min_words: Minimum number of words in a text.
        max_word_percent: Maximum percentage of words covered by repeats.
        max_char_percent: Maximum percentage of word characters covered by repeats. Catches repeats of long words.
        max_repeat_words: Maximum length of a repeat, in words. Catches a duplicated section in a long text.
    """

    repeat_words: int = 8
    min_words: int = 20
    max_word_percent: int = 30
    max_char_percent: int = 30
    max_repeat_words: int = 200

    def fails_base(self, metrics: Column) -> Column:
        """Return whether the text violates ``min_words`` or ``max_word_percent``."""
        n_words = metrics["n_words"]
        return (n_words < self.min_words) | (
            100 * metrics["covered_words"] > self.max_word_percent * n_words
        )

    def keeps(self, metrics: Column) -> Column:
        return (
            ~self.fails_base(metrics)
            & (
                100 * metrics["covered_chars"]
                <= self.max_char_percent * metrics["word_chars"]
            )
            & (metrics["longest_repeat"] <= self.max_repeat_words)
        )


DEFAULT_RULES = RepetitionRules()


def repetition_metrics(
    text: Column | str, repeat_words: int = DEFAULT_RULES.repeat_words
) -> Column:
    """Compute a `METRICS_SCHEMA` struct over the full text. All metrics are zero for null or blank text.

    ``repeats`` holds the word ranges of every occurrence of a maximal repeat, including first and overlapping
    occurrences. The ``covered`` counts are computed over the union of those ranges.
    """

    def measure_repetition(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _compute_repetition_metrics(chunk, repeat_words)
                for chunk in iter_chunks(texts)
            ]
        )

    use_small_batches(SparkSession.active())
    return F.arrow_udf(measure_repetition, METRICS_SCHEMA)(text_or_empty(text))


def drop_repetitive(
    docs: DataFrame, rules: RepetitionRules = DEFAULT_RULES
) -> DataFrame:
    """Keep rows whose ``text`` passes the rules. Null text counts as too short; duplicate rows get the same result."""
    return docs.filter(rules.keeps(repetition_metrics("text", rules.repeat_words)))


def _compute_repetition_metrics(texts: pa.Array, repeat_words: int) -> pa.StructArray:
    """Compute metrics for a batch with one suffix array. Symbols encode (text, word), so repeats never span texts."""
    tokens = pc.ascii_split_whitespace(texts)
    is_word = pc.not_equal(tokens.flatten(), "")
    words = tokens.flatten().filter(is_word)
    text_ids = pc.list_parent_indices(tokens).filter(is_word).to_numpy()
    starts, ends = find_maximal_repeats(
        text_ids * len(words) + words.dictionary_encode().indices.to_numpy(),
        repeat_words,
    )

    char_offsets = np.append(0, np.cumsum(pc.utf8_length(words).to_numpy()))
    word_bounds = np.searchsorted(text_ids, np.arange(len(texts) + 1))
    repeat_bounds = np.searchsorted(starts, word_bounds)
    clipped_starts = np.maximum(starts, np.append(0, ends)[:-1])
    longest_repeat = np.zeros(len(texts), np.int64)
    np.maximum.at(longest_repeat, text_ids[starts], ends - starts)
    text_starts = word_bounds[text_ids[starts]]
    ranges = pa.StructArray.from_arrays(
        [starts - text_starts, ends - text_starts], ["start", "end"]
    )

    def sum_per_text(values: np.ndarray) -> np.ndarray:
        return np.diff(np.append(0, np.cumsum(values))[repeat_bounds])

    metrics = {
        "n_words": np.diff(word_bounds),
        "word_chars": np.diff(char_offsets[word_bounds]),
        "covered_words": sum_per_text(ends - clipped_starts),
        "covered_chars": sum_per_text(
            char_offsets[ends] - char_offsets[clipped_starts]
        ),
        "longest_repeat": longest_repeat,
        "repeats": pa.ListArray.from_arrays(repeat_bounds.astype(np.int32), ranges),
    }
    return pa.StructArray.from_arrays(list(metrics.values()), list(metrics))
