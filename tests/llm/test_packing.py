import struct
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rimelake.llm.corpus import tokenizer_path
from rimelake.llm.encoding import Encoder
from rimelake.llm.packing import (
    PackingConfig,
    assemble_sequences,
    pack_documents,
    packed_sequences,
)
from tests.llm.plain import EDGE_CASE_TEXTS, create_docs_df, make_doc_rows, prose
from tests.support.tables import assert_same_rows, collect_rows

VOCABULARY = "word_bpe_49k.json"


def check_packing_and_count_padding(
    pieces: list[dict], documents: list[dict], capacity: int
) -> int:
    """Assert that the pieces cover every document and fill each sequence contiguously from offset 0; return the padding token count."""
    tokenizer = Tokenizer.from_file(tokenizer_path(VOCABULARY))
    tokens_by_doc = {
        row["doc_id"]: [
            *tokenizer.encode(row["text"] or "", add_special_tokens=False).ids,
            2,
        ]
        for row in documents
    }
    doc_offsets = defaultdict(int)
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece["start"]):
        expected_ids = tokens_by_doc[piece["doc_id"]][
            piece["start"] : piece["start"] + piece["length"]
        ]
        assert (
            piece["start"] == doc_offsets[piece["doc_id"], piece["copy"]]
            and piece["length"] == len(expected_ids) > 0
        )
        assert (
            piece["ids_crc32"]
            == zlib.crc32(struct.pack(f"<{len(expected_ids)}I", *expected_ids))
            and piece.get("ids", expected_ids) == expected_ids
        )
        assert piece["doc_tokens"] == len(tokens_by_doc[piece["doc_id"]])
        doc_offsets[piece["doc_id"], piece["copy"]] += len(expected_ids)
    assert len(doc_offsets) == len(documents) and all(
        count == len(tokens_by_doc[doc_id])
        for (doc_id, _), count in doc_offsets.items()
    )
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == sequence_lengths[piece["sequence_id"]]
        sequence_lengths[piece["sequence_id"]] += piece["length"]
    assert max(sequence_lengths.values()) <= capacity
    return capacity * len(sequence_lengths) - sum(sequence_lengths.values())


def test_packs_sample_documents_with_minimal_padding(
    spark, sample_dir, sample_documents
):
    assert (
        check_packing_and_count_padding(
            collect_rows(packed_sequences(spark, sample_dir)), sample_documents, 4096
        )
        < 4096
    )


def test_packs_edge_case_long_and_duplicate_rows_across_many_pools(spark):
    rows = make_doc_rows(
        [
            *EDGE_CASE_TEXTS,
            "ΟΔΟΣ ́a",
            prose(0, 20_000),
            *(prose(seed, seed) for seed in range(150)),
        ]
    )
    rows += [rows[-1]] * 90 + [{"doc_id": None, "text": "no id"}] * 2
    config = PackingConfig(capacity=256, pool_bytes=20_000)
    pieces = collect_rows(
        pack_documents(create_docs_df(spark, rows), tokenizer_path(VOCABULARY), config)
    )
    assert check_packing_and_count_padding(pieces, rows, 256) < 0.02 * sum(
        piece["length"] for piece in pieces
    )
    reordered_df = create_docs_df(spark, rows[::-1]).repartition(3)
    assert_same_rows(
        pack_documents(reordered_df, tokenizer_path(VOCABULARY), config), pieces
    )


def test_assemble_sequences_concatenates_pieces_in_order_and_pads(spark):
    config = PackingConfig(capacity=64)
    rows = [*make_doc_rows(EDGE_CASE_TEXTS) * 2, {"text": "no id"}]
    pieces_df = pack_documents(
        create_docs_df(spark, rows), tokenizer_path(VOCABULARY), config
    )
    pieces_by_sequence = defaultdict(list)
    for piece in sorted(collect_rows(pieces_df), key=lambda piece: piece["offset"]):
        pieces_by_sequence[piece["sequence_id"]].append(piece)
    for sequence in collect_rows(assemble_sequences(pieces_df, config, pad_id=-1)):
        sequence_pieces = pieces_by_sequence.pop(sequence["sequence_id"])
        ids = [token for piece in sequence_pieces for token in piece["ids"]]
        assert (sequence["input_ids"], sequence["n_tokens"]) == (
            ids + [-1] * (64 - len(ids)),
            len(ids),
        )
        assert sequence["doc_ids"] == [piece["doc_id"] for piece in sequence_pieces]
        assert sequence["lengths"] == [piece["length"] for piece in sequence_pieces]
        assert sequence["cost"] == pytest.approx(
            sum(map(config.cost, sequence["lengths"]))
        )
    assert (
        not pieces_by_sequence
        and assemble_sequences(pieces_df.limit(0), config).isEmpty()
    )


@pytest.fixture(scope="module", params=[VOCABULARY, "byte_bpe_50k.json"])
def encoders(request):
    return Encoder(tokenizer_path(request.param)), Tokenizer.from_file(
        tokenizer_path(request.param)
    )


@settings(database=None, deadline=None)
@given(st.lists(st.text(" \n'sStTlL09.<éÉİß") | st.text(), min_size=1, max_size=5))
@example(
    [
        f"a{character}B {character}1{character}!"
        for character in map(chr, [*range(0x500), 0x4E00, 0x9FA5])
    ]
)
def test_encoder_matches_tokenizers_library(encoders, texts):
    encoder, tokenizer = encoders
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    ids, counts = encoder.encode(pa.array(texts))
    assert (ids.tolist(), counts.tolist()) == (
        sum(expected, []),
        list(map(len, expected)),
    )


def test_placement_prefers_lowest_cost_sequence_that_fits_over_emptiest():
    placements = PackingConfig(capacity=12, attention_weight=1).place(
        np.array([4, 7, 4, 3])
    )
    assert placements.tolist() == [
        [1, 0, 7, 0, 0],
        [0, 0, 4, 1, 0],
        [2, 0, 4, 1, 4],
        [3, 0, 3, 1, 8],
    ]


def test_placement_balances_costs_and_splits_only_short_documents():
    config = PackingConfig()
    lengths = np.random.default_rng(0).integers(1, 1500, 3000)
    doc_indices, _, piece_lengths, sequence_ids, _ = config.place(lengths).T
    costs = np.bincount(sequence_ids, config.cost(piece_lengths))
    assert costs.max() < 1.03 * costs.mean()
    assert lengths[np.bincount(doc_indices) > 1].sum() < 0.1 * lengths.sum()
