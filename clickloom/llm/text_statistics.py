"""Surface-level text statistics for any language with whitespace-delimited words."""

from __future__ import annotations

import unicodedata
from collections import Counter
from itertools import islice, pairwise
from operator import eq

import numpy as np
from pyspark.sql import Column

from clickloom.llm.per_text import map_text

CHARACTER_CLASSES = ("upper", "letter", "digit", "space", "stop", "exclaim", "symbol")
STATISTICS = (
    "words",
    "word_length",
    "line_words",
    "distinct_word_share",
    "top_word_share",
    "stutter_share",
    "distinct_pair_share",
    "plain_word_share",
    "duplicate_line_share",
    "ended_line_share",
    *(f"{name}_share" for name in CHARACTER_CLASSES),
)
# Common prose punctuation, and the terminal punctuation that marks a complete line.
PUNCTUATION = ".,;:'\"()-–—‘’“”«»。，、"
LINE_ENDS = tuple('.!?"”»。')
BASIC_PLANE_SIZE = 0x10000


def text_statistics(text: Column | str) -> Column:
    """Compute a struct of `STATISTICS` over the full text. All fields are 0 for null or empty text."""
    char_classes = np.array(
        [
            CHARACTER_CLASSES.index(_classify_character(chr(code_point)))
            for code_point in range(BASIC_PLANE_SIZE)
        ],
        np.uint8,
    )
    return map_text(
        text,
        lambda value: _compute_statistics(value, char_classes),
        ", ".join(f"{name} double" for name in STATISTICS),
    )


def _compute_statistics(text: str, char_classes: np.ndarray) -> tuple[float, ...]:
    """Compute `STATISTICS` for one text. Non-BMP characters, mostly emoji, count as symbols."""
    words = text.split()
    lines = [line for line in map(str.strip, text.split("\n")) if line]
    word_freqs = Counter(words)
    word_count = max(len(words), 1)
    line_count = max(len(lines), 1)
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    class_counts = np.bincount(
        char_classes.take(code_points, mode="clip"), minlength=len(CHARACTER_CLASSES)
    )
    return (
        len(words),
        sum(map(len, words)) / word_count,
        len(words) / line_count,
        len(word_freqs) / word_count,
        max(word_freqs.values(), default=0) / word_count,
        sum(map(eq, words, islice(words, 1, None))) / word_count,
        len(set(pairwise(words))) / max(len(words) - 1, 1),
        sum(map(str.isalpha, words)) / word_count,
        (len(lines) - len(set(lines))) / line_count,
        sum(line.endswith(LINE_ENDS) for line in lines) / line_count,
        *(class_counts / max(len(text), 1)).tolist(),
    )


def _classify_character(character: str) -> str:
    if character.isspace():
        return "space"
    if character in PUNCTUATION:
        return "stop"
    if character in "!?":
        return "exclaim"
    if character.isupper():
        return "upper"
    return {"L": "letter", "M": "letter", "N": "digit"}.get(
        unicodedata.category(character)[0], "symbol"
    )
