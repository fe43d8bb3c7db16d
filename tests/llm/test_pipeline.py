import struct
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import STAGES, run, write_sequences
from rimelake.llm.corpus import read_documents, tokenizer_path, materialize_to_parquet
from rimelake.llm.language import identify_languages, train_language_model
from rimelake.llm.passage_dedup import remove_repeated_passages
from rimelake.llm.sharding import assign_shards, build_regular_tree
from rimelake.llm.token_counts import count_tokens
from rimelake.operators.joins import Lookup, salted_join
from tests.llm.plain import (
    EDGE_CASE_TEXTS,
    expected_exact_dedup,
    create_docs_df,
    expected_near_dedup,
    make_doc_rows,
    expected_quality_counts,
)
from tests.support.tables import assert_same_rows, read_table, collect_rows

INTERNAL_COLUMN_NAMES = """row document key draw rate copies target size count kept score words root group weight data piece
    bucket pool copy start stripe first chunk recipe position by _salt""".split()

OTHER_OPERATORS = {
    "sharding": lambda spark, docs_df, _: assign_shards(
        docs_df, build_regular_tree([1, 1])
    ),
    "language": lambda spark, docs_df, _: identify_languages(
        docs_df, train_language_model(docs_df)
    ),
    "passages": lambda spark, docs_df, _: remove_repeated_passages(docs_df),
    "tokens": lambda spark, docs_df, _: count_tokens(
        docs_df, tokenizer_path("byte_bpe_50k.json")
    ),
}
OPERATORS = dict(STAGES) | OTHER_OPERATORS


def test_each_stage_consumes_previous_stage_output(spark, smallest_dir, tmp_path):
    docs_df = read_documents(spark, smallest_dir)
    stage_outputs = []
    for _, stage in STAGES:
        docs_df = materialize_to_parquet(stage(spark, docs_df, smallest_dir))
        stage_outputs.append(collect_rows(docs_df))
    filtered, exact_deduped, near_deduped, mixed, pieces = stage_outputs

    def filter_by_verdict(rows, verdicts):
        ids = {verdict["doc_id"] for verdict in verdicts if verdict["kept"]}
        return [row for row in rows if row["doc_id"] in ids]

    assert len(filtered) > len(exact_deduped) > len(near_deduped) > 100
    assert not any(
        expected_quality_counts(row["text"])["base_failed"] for row in filtered
    )
    assert_same_rows(
        exact_deduped, filter_by_verdict(filtered, expected_exact_dedup(filtered))
    )
    assert_same_rows(
        near_deduped,
        filter_by_verdict(exact_deduped, expected_near_dedup(exact_deduped)),
    )
    assert all(row in near_deduped for row in mixed) and len(mixed) == pytest.approx(
        1.5 * len(near_deduped), rel=0.15
    )
    packed_doc_counts = Counter(
        piece["doc_id"] for piece in pieces if piece["start"] == 0
    )
    assert packed_doc_counts == Counter(row["doc_id"] for row in mixed)
    assert_same_rows(run(spark, smallest_dir), pieces)

    write_sequences(spark, smallest_dir, str(tmp_path / "sequences.parquet"))
    sequences = {
        row["sequence_id"]: row["input_ids"]
        for row in read_table(str(tmp_path), "sequences")
    }
    assert set(map(len, sequences.values())) == {4096}
    for piece in pieces:
        ids = sequences[piece["sequence_id"]][
            piece["offset"] : piece["offset"] + piece["length"]
        ]
        assert zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)) == piece["ids_crc32"]


@pytest.mark.parametrize("name", ["exact_dedup", "near_dedup", "source_mixing"])
def test_salted_join_fallback_matches_broadcast_join(
    spark, smallest_dir, monkeypatch, name
):
    docs_df = read_documents(spark, smallest_dir)
    expected = collect_rows(OPERATORS[name](spark, docs_df, smallest_dir))

    def force_salted_join(lookup, facts, how="inner"):
        return salted_join(facts, lookup.rows, lookup.keys, how)

    monkeypatch.setattr(Lookup, "join_onto", force_salted_join)
    assert_same_rows(OPERATORS[name](spark, docs_df, smallest_dir), expected)


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_empty_result(spark, smallest_dir, name):
    assert (
        collect_rows(
            OPERATORS[name](
                spark, materialize_to_parquet(create_docs_df(spark, [])), smallest_dir
            )
        )
        == []
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_handles_nulls_duplicates_and_column_name_collisions(spark, smallest_dir, name):
    rows = make_doc_rows(
        [
            *EDGE_CASE_TEXTS,
            *(row["text"] for row in read_table(smallest_dir, "documents")[:20]),
        ]
    )
    colliding_columns = {
        column: F.create_map(F.lit(column), F.lit(1))
        for column in INTERNAL_COLUMN_NAMES
    }
    docs_df = create_docs_df(
        spark, [*rows, *rows[-3:], {}, {"text": rows[-1]["text"]}]
    ).withColumns({**colliding_columns, "a.b": F.lit(0)})
    result_df = OPERATORS[name](spark, docs_df, smallest_dir)
    output_rows = collect_rows(result_df)
    input_rows = collect_rows(docs_df)
    assert output_rows
    if name in dict(STAGES[:-1]):
        assert result_df.columns == docs_df.columns and all(
            row in input_rows for row in output_rows
        )
