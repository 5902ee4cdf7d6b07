"""String expressions for surrogate keys, normalization, pattern matching and URL parsing."""

from __future__ import annotations

import re
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

NULL_KEY_PART = "<null>"
REPLACEMENT_CHARACTER = "\N{REPLACEMENT CHARACTER}"
SLUG_LENGTH = 48


def surrogate_key(*columns: str) -> Column:
    """Return the hex MD5 of the columns joined by ``-``. Nulls and empty strings hash differently."""
    key_parts = (
        F.coalesce(F.col(column).cast("string"), F.lit(NULL_KEY_PART))
        for column in columns
    )
    return F.md5(F.concat_ws("-", *key_parts))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def normalize_text(text: Column) -> Column:
    """Normalize user input for comparison by trimming spaces and lowercasing ASCII letters."""
    return ascii_lower(F.trim(text))


def safe_name(text: Column) -> Column:
    """Sanitize any string, including null, into a directory or column name.

    The name is a readable slug followed by a hash of the exact value, so strings that differ only in case,
    whitespace or punctuation do not collide, even where names are case-insensitive.
    """
    slug = F.left(
        F.regexp_replace(ascii_lower(text), "[^a-z0-9]+", "_"), F.lit(SLUG_LENGTH)
    )
    return F.coalesce(
        F.concat(slug, F.lit("_x"), F.left(F.md5(text), F.lit(16))), F.lit("unnamed")
    )


def matches_pattern(column: str, pattern: str) -> Column:
    """Return whether the entire value matches a pattern with ``%`` and ``_`` wildcards. Backslashes are literal.

    ``LIKE`` can backtrack catastrophically on long strings when a pattern has several inner segments. Matching
    each at its earliest position is always sufficient, so such patterns use a regex with atomic groups instead.
    """
    if pattern.count("%") <= 2:
        return F.like(column, F.lit(pattern.replace("\\", "\\\\")))
    prefix, *inner_segments, suffix = (
        re.escape(segment).replace("_", ".") for segment in pattern.split("%")
    )
    atomic_groups = "".join(f"(?>.*?{segment})" for segment in inner_segments)
    return F.rlike(column, F.lit(rf"(?s)\A{prefix}{atomic_groups}.*{suffix}\z"))


def url_host(url: Column) -> Column:
    """Extract the lowercased host from ``scheme://host...``, or return null for any other format."""
    return F.nullif(
        ascii_lower(F.regexp_extract(url, "^[A-Za-z]+://([^/?#:]*)", 1)), F.lit("")
    )


def query_parameter(query: Column, name: str) -> Column:
    """Extract the first value of query parameter ``name`` without decoding it, or return null if it is absent."""
    pattern = rf"(?:^\??|&){re.escape(name)}=([^&]*)"
    return F.get(F.regexp_extract_all(query, F.lit(pattern), 1), 0)


def url_decoded(value: Column) -> Column:
    """Decode ``+`` and ``%XX``, leaving values with a malformed escape or invalid UTF-8 unchanged.

    Spark's decoder replaces invalid bytes with U+FFFD. To distinguish these from legitimate U+FFFD characters,
    the value is first decoded with the legitimate ones masked.
    """
    masked = F.regexp_replace(value, f"(?i)%EF%BF%BD|{REPLACEMENT_CHARACTER}", "x")
    is_malformed = value.rlike("%(?![0-9A-Fa-f]{2})") | F.try_url_decode(
        masked
    ).contains(REPLACEMENT_CHARACTER)
    return F.when(is_malformed, value).otherwise(F.try_url_decode(value))
