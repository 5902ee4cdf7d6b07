"""End-to-end tests that each stage's output reaches the packed sequences. Texts and the email address are synthetic."""

from collections import Counter

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from clickloom.cli import main
from clickloom.llm.__main__ import REPORTS
from clickloom.llm.queries import build_training_packing_config
from clickloom.scratch import materialize_parquet
from tests.llm.corpus import (
    make_documents,
    make_edge_case_rows,
    generate_prose,
    with_colliding_columns,
)


def test_each_stage_consumes_previous_stage_output(spark):
    clean_text = generate_prose(300, 11)
    pii_prefix = generate_prose(50, 12)
    injected_rows = [
        (20, clean_text),
        (21, clean_text.upper()),
        (22, "buy now " * 50),
        (23, f"{pii_prefix} jo@example.org"),
    ]
    docs_df = with_colliding_columns(
        make_documents(
            spark,
            [*make_edge_case_rows(), *((*row, "articles") for row in injected_rows)],
        )
    )
    input_dtypes, ids_by_stage = docs_df.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialize_parquet(stage(spark, docs_df, ""))
        ids_by_stage[name] = Counter(
            row.doc_id for row in docs_df.select("doc_id").collect()
        )

    assert ids_by_stage["quality_rules"] == Counter(
        [None, 4, 4, 5, 5, 2**63 - 1, 20, 21, 23]
    )
    assert (
        ids_by_stage["near_dedup"]
        == ids_by_stage["pii"]
        == ids_by_stage["quality_rules"] - Counter([4, 21])
    )
    tokenizer = Tokenizer.from_file(build_training_packing_config().tokenizer_file)
    pieces = docs_df.filter("doc_id BETWEEN 20 AND 23").collect()
    texts = [
        tokenizer.decode(np.frombuffer(piece.ids, "<u4")[:-1].tolist())
        for piece in pieces
    ]
    assert Counter(texts) == {clean_text: 2, f"{pii_prefix} [EMAIL]": 2}


def test_fully_filtered_corpus_returns_no_pieces(spark, tmp_path):
    make_documents(spark, [None, "too short"]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_report_runs_from_cli(spark, tmp_path):
    make_documents(spark, [generate_prose(30), "too short"]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    commands = {report.__name__: report for report in REPORTS}
    main(
        ["repetition_verdicts", str(tmp_path), "--output", f"{tmp_path}/report"],
        commands,
    )
    assert dict(
        spark.read.parquet(f"{tmp_path}/report").select("doc_id", "kept").collect()
    ) == {0: True, 1: False}
