"""Finding and replacing spans of a text with built-in functions. Offsets are code points, and ends are exclusive.

Taking a substring of UTF-8 costs its offset. These functions avoid that, so a long text that is full of matches costs
about what several short ones do.
"""

from __future__ import annotations

from collections.abc import Callable
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickloom.llm.columns import let

CONTEXT_CHARS = 40
# Decoding drops one byte order mark, so each piece is given one, lest it lose a mark of its own.
UTF32_BOM = b"\x00\x00\xfe\xff"


def regex_matches(text: Column, pattern: str) -> Column:
    """The leftmost non-overlapping matches, or null if there are none. The pattern must not match empty text.

    Each has its ``start``, ``end`` and ``value``, and the text ``before`` and ``after`` it up to the next match.
    """

    def located(values: Column, gaps: Column) -> Column:
        ends = prefix_scan(
            F.transform(values, lambda value, n: F.length(gaps[n]) + F.length(value)),
            add,
        )
        return F.transform(
            ends,
            lambda end, n: F.struct(
                (end - F.length(values[n])).alias("start"),
                end.alias("end"),
                values[n].alias("value"),
                F.right(gaps[n], F.lit(CONTEXT_CHARS)).alias("before"),
                F.left(gaps[n + 1], F.lit(CONTEXT_CHARS)).alias("after"),
            ),
        )

    return let(
        F.regexp_extract_all(text, F.lit(pattern), 0),
        lambda values: F.when(
            F.size(values) > 0,
            let(F.split(text, pattern), lambda gaps: located(values, gaps)),
        ),
    )


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """The text with each span replaced. Spans that overlap are replaced together, as the first of them."""

    def rebuilt(wide: Column, ordered: Column, reach: Column) -> Column:
        def between(start: Column, end: Column) -> Column:
            return F.decode(
                F.concat(
                    F.lit(UTF32_BOM), wide.substr(4 * start + 1, 4 * (end - start))
                ),
                "UTF-32",
            )

        def up_to(span: Column, n: Column) -> Column:
            done = F.coalesce(F.get(reach, n - 1), F.lit(0))
            return F.when(
                span["start"] >= done,
                F.concat(between(done, span["start"]), span["by"]),
            )

        return F.concat(
            F.array_join(F.transform(ordered, up_to), ""),
            between(F.element_at(reach, -1), F.length(text)),
        )

    def in_order(ordered: Column) -> Column:
        reaches = prefix_scan(ordered["end"], F.greatest)
        return let(
            F.encode(text, "UTF-32"),
            lambda wide: let(reaches, lambda reach: rebuilt(wide, ordered, reach)),
        )

    def edit(span: Column) -> Column:
        return F.struct(
            span["start"].alias("start"),
            span["end"].alias("end"),
            replacement(span).alias("by"),
        )

    edits = F.sort_array(F.transform(spans, edit))
    return let(
        edits,
        lambda ordered: F.when(F.size(ordered) > 0, in_order(ordered)).otherwise(text),
    )


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Running totals of a non-empty array, in logarithmically many passes. 0 must be neutral to ``combine``."""

    def doubled(totals: Column, level: Column) -> Column:
        step = F.pow(2, level).cast("int")
        return F.transform(
            totals,
            lambda total, n: combine(
                total, F.coalesce(F.get(totals, n - step), F.lit(0))
            ),
        )

    return let(
        values,
        lambda bound: F.aggregate(
            F.sequence(F.lit(0), F.floor(F.log2(F.size(bound)))), bound, doubled
        ),
    )
