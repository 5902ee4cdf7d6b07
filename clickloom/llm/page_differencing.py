"""Extract the main text of web pages by removing lines shared with pages at neighbouring URLs on the same host.

The first pass reduces pages to line hashes, sorts them by URL and splits them into short, overlapping runs, so even
a very large host is distributed across the cluster. The second pass removes the shared lines. Reading the pages
twice avoids materializing the full texts, which are shuffled once and never sorted.

Pages that differ only in markup-declared boilerplate have the same ``core`` hash. Within a template, only one
representative per core is sorted. Its duplicates are joined to its neighbours, so they are never collected into one group.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from clickloom.llm.alignment import longest_common_subsequence
from clickloom.llm.page_lines import extract_menu_links, extract_page_lines
from clickloom.llm.per_text import map_text
from clickloom.llm.rows import with_global_index
from clickloom.operators.dedupe import get_latest_records
from clickloom.operators.joins import lookup
from clickloom.scratch import materialize_parquet

URL_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#]*)([^#]*)"
RUN_PAGES = 128
CONTENT_KEYS = ["host", "digest"]
TEMPLATE_KEYS = ["host", "menu"]
DUPLICATE_KEYS = [*TEMPLATE_KEYS, "core"]
LINES_SCHEMA = "array<struct<text: string, is_prose: boolean, is_furniture: boolean>>"
FLAGS_SCHEMA = pa.schema(
    {"host": pa.string(), "digest": pa.int64(), "is_shared": pa.list_(pa.bool_())}
)


def extract_main_text(
    pages: DataFrame,
    num_neighbours: int = 6,
    use_markup: bool = True,
    keep_prose: bool = False,
) -> DataFrame:
    """Return ``page_id``, ``url``, the main ``text`` (one line per block) and removed line counts for each row.

    A page's visible lines are aligned with those of the ``num_neighbours`` pages on its host with the longest common
    path prefix. Ties are broken by distance in sort order, then by earlier position. A host may serve several templates
    under one path, so pages are grouped by their leading links. A line counts towards ``shared_lines`` if it matches at
    least half of the neighbours, with a minimum of two when available. Pages that differ only in declared boilerplate
    count once and share the same neighbours, so duplicates never remove each other's text or displace other neighbours.

    Differencing cannot detect boilerplate that varies between pages, or any in a template with only one page. With
    ``use_markup``, the remaining markup-declared boilerplate is removed afterwards and counted in ``declared_lines``.
    Lines marked up as article prose are removed only if all ``num_neighbours`` neighbours share them and they make up
    less than half of the prose lines. With ``keep_prose``, they are never removed.

    A null ``html`` yields empty text. Pages with no text, or whose ``url`` is null or has no host, are never used as
    neighbours. Duplicate rows are preserved, and other columns are ignored.
    """
    if not 1 <= num_neighbours <= RUN_PAGES:
        raise ValueError(f"partners must be between 1 and {RUN_PAGES}")
    host = F.nullif(F.lower(F.regexp_extract("url", URL_PATTERN, 1)), F.lit(""))
    pages = pages.select("page_id", "url", host.alias("host"), "html")
    flags = _flag_shared_lines(
        _with_representative(_build_page_outlines(pages, use_markup)),
        num_neighbours,
        keep_prose,
    )

    lines = map_text(
        "html", lambda html: extract_page_lines(html, use_markup), LINES_SCHEMA
    )
    parsed = pages.select("page_id", "url", "host", lines.alias("lines")).withColumn(
        "digest", F.xxhash64("lines")
    )
    unshared = F.filter(
        "lines", lambda _, index: ~F.coalesce(F.get("is_shared", index), F.lit(False))
    )
    differenced = lookup(parsed, flags.hint("shuffle_hash"), CONTENT_KEYS).withColumn(
        "unshared", unshared
    )
    return differenced.withColumn(
        "own", _non_boilerplate_texts(F.col("unshared"))
    ).select(
        "page_id",
        "url",
        F.array_join("own", "\n").alias("text"),
        (F.size("lines") - F.size("unshared")).alias("shared_lines"),
        (F.size("unshared") - F.size("own")).alias("declared_lines"),
    )


def _non_boilerplate_texts(lines: Column) -> Column:
    return F.filter(lines, lambda line: ~line["is_furniture"])["text"]


def _build_page_outlines(pages: DataFrame, use_markup: bool) -> DataFrame:
    """Hash the lines of each distinct page per host. ``menu`` is null if no other core on that host shares it."""
    page = map_text(
        "html",
        lambda html: (extract_menu_links(html), extract_page_lines(html, use_markup)),
        f"menu string, of {LINES_SCHEMA}",
    )
    parsed = pages.where(F.isnotnull("host")).select("host", "url", page.alias("page"))
    hashed = parsed.select(
        "host",
        F.regexp_extract("url", URL_PATTERN, 2).alias("path"),
        F.xxhash64("page.menu").alias("menu"),
        F.xxhash64("page.of").alias("digest"),
        F.xxhash64(_non_boilerplate_texts(F.col("page.of"))).alias("core"),
        F.transform("page.of.text", lambda text: F.xxhash64(text)).alias("hashes"),
        F.col("page.of.is_prose").alias("is_prose"),
    )
    deduplicated = materialize_parquet(
        get_latest_records(hashed, CONTENT_KEYS, ["path", "menu"])
    ).where(F.size("hashes") > 0)
    templates = deduplicated.groupBy(*TEMPLATE_KEYS).agg(
        (F.min("core") != F.max("core")).alias("has_others")
    )
    flagged = lookup(deduplicated, materialize_parquet(templates), TEMPLATE_KEYS)
    return flagged.withColumn("menu", F.when(F.col("has_others"), F.col("menu"))).drop(
        "has_others"
    )


def _with_representative(outlines: DataFrame) -> DataFrame:
    """Add the digest of the first page by path with the same template and core, or null if there are no duplicates."""
    representative = F.min_by("digest", F.struct("path", "digest")).alias(
        "representative"
    )
    groups = outlines.groupBy(*DUPLICATE_KEYS).agg(
        representative, F.count("*").alias("count")
    )
    return lookup(
        outlines,
        materialize_parquet(groups.where(F.col("count") > 1).drop("count")),
        DUPLICATE_KEYS,
    )


def _flag_shared_lines(
    outlines: DataFrame, num_neighbours: int, keep_prose: bool
) -> DataFrame:
    """Return per-line ``is_shared`` flags for each distinct page that has a neighbour on its host."""

    def flag_duplicate_pages(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                _with_shared_flags(page, page["nearest"], num_neighbours, keep_prose)
                for page in batch.to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(rows, FLAGS_SCHEMA)

    is_representative = F.col("digest") == F.coalesce("representative", "digest")
    representatives = materialize_parquet(
        _compare_with_neighbours(
            outlines.where(is_representative), num_neighbours, keep_prose
        )
    )
    neighbours = representatives.where(F.isnotnull("nearest")).select(
        "host", F.col("digest").alias("representative"), "nearest"
    )
    duplicates = lookup(
        outlines.where(~is_representative),
        neighbours,
        ["host", "representative"],
        "inner",
    )
    return representatives.drop("nearest").unionByName(
        materialize_parquet(
            duplicates.mapInArrow(flag_duplicate_pages, from_arrow_schema(FLAGS_SCHEMA))
        )
    )


def _compare_with_neighbours(
    outlines: DataFrame, num_neighbours: int, keep_prose: bool
) -> DataFrame:
    """Flag the shared lines of representative pages. Pages with duplicates also keep their neighbours' line hashes."""
    ordered = with_global_index(
        outlines.drop("core"), [*TEMPLATE_KEYS, "path", "digest"], "position"
    )
    first_run, last_run = (
        F.floor((F.col("position") + offset) / RUN_PAGES)
        for offset in (-num_neighbours, num_neighbours)
    )
    schema = FLAGS_SCHEMA.append(pa.field("nearest", pa.list_(pa.list_(pa.int64()))))

    def flag_run(run: pa.Table) -> pa.Table:
        pages = run.sort_by("position").to_pylist()
        rows = []
        for index, page in enumerate(pages):
            if page["position"] // RUN_PAGES == page["run"]:
                candidates = pages[
                    max(index - num_neighbours, 0) : index + num_neighbours + 1
                ]
                if neighbour_hashes := [
                    other["hashes"]
                    for other in _get_nearest_pages(page, candidates)[:num_neighbours]
                ]:
                    retained_hashes = (
                        None if page["representative"] is None else neighbour_hashes
                    )
                    rows.append(
                        {
                            **_with_shared_flags(
                                page, neighbour_hashes, num_neighbours, keep_prose
                            ),
                            "nearest": retained_hashes,
                        }
                    )
        return pa.Table.from_pylist(rows, schema)

    runs = ordered.withColumn(
        "run", F.explode(F.sequence(first_run, last_run))
    ).groupBy("run")
    return runs.applyInArrow(flag_run, from_arrow_schema(schema))


def _get_nearest_pages(page: dict, candidates: list[dict]) -> list[dict]:
    """Return other pages with the same template, nearest first. Distance grows monotonically outward in sort order."""

    def distance(other: dict) -> tuple[int, int]:
        return -len(commonprefix([page["path"], other["path"]])), abs(
            other["position"] - page["position"]
        )

    same_template = (
        other
        for other in candidates
        if other["host"] == page["host"] and other["menu"] == page["menu"]
    )
    return sorted((other for other in same_template if other is not page), key=distance)


def _with_shared_flags(
    page: dict, neighbour_hashes: list[list[int]], num_neighbours: int, keep_prose: bool
) -> dict:
    shared = _find_template_lines(page, neighbour_hashes, num_neighbours, keep_prose)
    return {
        **page,
        "is_shared": [index in shared for index in range(len(page["hashes"]))],
    }


def _find_template_lines(
    page: dict, neighbour_hashes: list[list[int]], num_neighbours: int, keep_prose: bool
) -> set[int]:
    match_counts = Counter(
        line
        for hashes in neighbour_hashes
        for line in longest_common_subsequence(page["hashes"], hashes)
    )
    min_matches = max(len(neighbour_hashes) / 2, min(len(neighbour_hashes), 2))
    non_prose = {
        line
        for line, count in match_counts.items()
        if count >= min_matches and not page["is_prose"][line]
    }
    prose = {
        line
        for line, count in match_counts.items()
        if count == num_neighbours and page["is_prose"][line]
    }
    return (
        non_prose
        if keep_prose or 2 * len(prose) >= sum(page["is_prose"])
        else non_prose | prose
    )
