"""Helpers for building small test corpora. All texts defined here are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.tables import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Names that the operators use for their internal temporary columns.
COLLIDING_COLUMNS = (
    "size draw rate copies target tilt cutoff fingerprint row _row _copy _own _plan _origin label lines host digest "
    "position kind features count ids piece cell floor"
).split()


def generate_prose(num_words: int, seed: int = 0) -> str:
    """Generate sentences of random words with almost no repeated phrases."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices("bdgklmnprst", k=rng.randint(2, 6))) + "a"
        for _ in range(num_words)
    )
    return " ".join(
        word + rng.choice(["", "", "", "", "", ",", ".", ".\n"]) for word in words
    )


def make_documents(
    spark: SparkSession, rows: Iterable[str | None | tuple]
) -> DataFrame:
    """Build a documents DataFrame from texts (assigned IDs from 0), (id, text) or (id, text, source) tuples."""
    rows = [
        (*row, "web")[:3] if isinstance(row, tuple) else (index, row, "web")
        for index, row in enumerate(rows)
    ]
    return make_df(
        spark,
        DOCUMENTS_SCHEMA,
        [
            (doc_id, text, None, source, len(text or ""))
            for doc_id, text, source in rows
        ],
    )


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in each column, blank, Unicode and very long texts, and duplicate rows and IDs."""
    return [
        (1, None, "web"),
        (2, "", None),
        (3, " \t\r\n\x0b\x0c", "web"),
        (None, generate_prose(30, 1), "books"),
        (None, None, None),
        (4, generate_prose(40, 2), "books"),
        (4, generate_prose(40, 2), "books"),
        (5, generate_prose(25, 3), None),
        (5, generate_prose(26, 4), "web"),
        (-(2**63), "İß 😀 ÉA x \0 ﻿", "😀"),
        (2**63 - 1, generate_prose(60_000, 5), "web"),
    ]


def with_colliding_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(name) for name in COLLIDING_COLUMNS})


def read_sample_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def held_out_accuracy(scores_df: DataFrame, labels: dict[int, int]) -> float:
    eval_rows = [
        row for row in scores_df.filter("held_out").collect() if row.doc_id in labels
    ]
    return sum(row.predicted == labels[row.doc_id] for row in eval_rows) / len(
        eval_rows
    )
