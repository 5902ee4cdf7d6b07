"""Tests that sequence packing preserves document tokens exactly and leaves little unused capacity."""

import os
import random
import zlib
from collections import defaultdict
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from clickloom.llm.packing import OpenBins, pack_pieces, pack_sequences
from clickloom.llm.queries import packed_pieces, build_training_packing_config
from clickloom.llm.tokenizing import Encoder
from tests.comparing import get_query_plan
from tests.llm.corpus import (
    make_documents,
    make_edge_case_rows,
    generate_prose,
    read_sample_rows,
    with_colliding_columns,
)

PACKING = build_training_packing_config()
TOKENIZER = Tokenizer.from_file(PACKING.tokenizer_file)
ENCODER = Encoder(Path(PACKING.tokenizer_file).read_text(encoding="utf-8"))


def encode_text(text):
    return [*TOKENIZER.encode(text or "", add_special_tokens=False).ids, 0]


def reference_pieces(rows, capacity):
    for doc_id, text, *_ in rows:
        token_ids = np.array(encode_text(text), "<u4")
        for piece_index, end in enumerate(range(len(token_ids), 0, -capacity)[::-1]):
            start = max(end - capacity, 0)
            yield doc_id, piece_index, start, end - start, token_ids[
                start:end
            ].tobytes()


def sequence_lengths(pieces):
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id]
        lengths[piece.sequence_id] += piece.length
    return list(lengths.values())


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.text(max_size=5)
        | st.sampled_from(
            [" ", "\n", "\n\n", "'s", "'S", "<|endoftext|>", "\x85", "12"]
        )
    )
)
def test_encoder_matches_reference_tokenizer(parts):
    assert ENCODER("".join(parts)).tolist() == encode_text("".join(parts))[:-1]


@pytest.mark.parametrize("run", [" ", "ab"])
def test_encoder_handles_long_unbroken_runs(run):
    text = f"x{run * 200_000}y"
    assert ENCODER(text).tolist() == encode_text(text)[:-1]


def test_encoder_supports_word_bpe_vocabulary():
    tokenizer_path = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    expected = (
        Tokenizer.from_file(str(tokenizer_path))
        .encode("Hello,  Wörld", add_special_tokens=False)
        .ids
    )
    assert (
        Encoder(tokenizer_path.read_text(encoding="utf-8"))("Hello,  Wörld").tolist()
        == expected
    )


@pytest.mark.parametrize("limit", [1, 3, 50])
def test_open_bins_match_reference_best_fit(limit):
    rng, bins, open_bins, num_bins = random.Random(limit), OpenBins(20, limit), [], 0
    for length in (rng.randint(1, 20) for _ in range(500)):
        candidates = [candidate for candidate in open_bins if candidate[0] >= length]
        free_space, bin_id = min(
            candidates, key=lambda candidate: candidate[0], default=(20, num_bins)
        )
        num_bins += not candidates
        open_bins = [other for other in open_bins if other[1] != bin_id]
        if free_space > length:
            if len(open_bins) == limit:
                open_bins.remove(min(open_bins, key=lambda candidate: candidate[0]))
            open_bins.insert(0, (free_space - length, bin_id))
        assert bins.place(length) == (bin_id, 20 - free_space)


def test_preserves_tokens_for_edge_case_rows_and_boundary_lengths(spark):
    rows = [
        *make_edge_case_rows(),
        *((100 + count, " a" * count) for count in (62, 63, 64, 127, 128)),
    ]
    pieces = pack_pieces(
        with_colliding_columns(make_documents(spark, rows)),
        replace(PACKING, capacity=64, open_bins=2),
    ).collect()
    assert sorted((piece[:5] for piece in pieces), key=repr) == sorted(
        reference_pieces(rows, 64), key=repr
    )
    assert max(sequence_lengths(pieces)) == 64


def test_packs_sample_within_one_percent_of_optimal_without_shuffle(spark, sample_dir):
    result_df = packed_pieces(spark, sample_dir)
    pieces = result_df.collect()
    expected = reference_pieces(
        read_sample_rows(sample_dir, "documents", "doc_id", "text"), 2048
    )
    assert sorted(piece[:5] for piece in pieces) == sorted(
        (*piece[:4], zlib.crc32(piece[4])) for piece in expected
    )
    lengths = sequence_lengths(pieces)
    assert max(lengths) <= 2048 and len(lengths) <= 1.01 * sum(lengths) / 2048
    assert "Exchange" not in get_query_plan(result_df)


def test_sequences_concatenate_document_tokens_in_order(spark):
    texts = [generate_prose(num_words, num_words) for num_words in range(1, 40)]
    packed_doc_ids = []
    for sequence in pack_sequences(
        make_documents(spark, texts), replace(PACKING, capacity=256)
    ).collect():
        expected = [
            token for doc_id in sequence.doc_ids for token in encode_text(texts[doc_id])
        ]
        assert np.frombuffer(sequence.ids, "<u4").tolist() == expected
        packed_doc_ids += sequence.doc_ids
    assert sorted(packed_doc_ids) == list(range(len(texts)))


def test_empty_input_returns_no_sequences(spark):
    assert pack_sequences(make_documents(spark, []), PACKING).collect() == []


def test_sequence_ids_do_not_collide_after_coalesce(spark):
    docs_df = spark.range(0, 4, numPartitions=4).selectExpr(
        "id AS doc_id", "'word' AS text"
    )
    pieces = pack_pieces(docs_df, build_training_packing_config()).coalesce(1).collect()
    assert len({(piece.sequence_id, piece.offset) for piece in pieces}) == 4
