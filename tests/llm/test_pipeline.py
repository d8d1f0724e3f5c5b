"""Tests for each corpus pipeline stage, and for every query on empty tables."""

from collections import Counter

import pytest

import corpus_pipeline
from airledger.llm import queries
from airledger.llm.byte_bpe import decode_text, tokenizer_from_ranks
from airledger.llm.corpus import read_corpus_table
from airledger.llm.words import vocabulary_path
from airledger.workspace import materialize
from tests.compare import rows
from tests.llm.corpora import generate_text, with_conflicting_columns, write_corpus


def test_each_stage_produces_expected_output(spark, tmp_path):
    texts = {n: generate_text(n, 300) for n in range(30)}
    texts |= {30: texts[1], 31: texts[2].replace(" ", "  "), 32: None, 33: ""}
    texts[34] = f"{generate_text(34, 200)}<{texts[3][:400]}>{generate_text(35, 200)}"
    # Deliberately corrupted for the test.
    texts |= {
        n: generate_text(n, 300).upper().replace(" ", "$$$ ") for n in range(40, 46)
    }
    docs = [(n, text, None, ("a", "b", None)[n % 3], None) for n, text in texts.items()]
    labels = [*((n, 1, 0) for n in range(0, 30, 2)), (40, 0, 0), (5, None, None)]
    data_dir = write_corpus(tmp_path, documents=[*docs, docs[7]], labels=labels)

    results = [
        with_conflicting_columns(read_corpus_table(spark, data_dir, "documents"))
    ]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], data_dir)))
    assert all(result.dtypes == results[0].dtypes for result in results[:-1])
    _, filtered_df, deduped_df, stripped_df, mixed_df, encoded_df = results

    assert {row.doc_id for row in filtered_df.collect()} == {*range(32), 34}
    assert rows(deduped_df, "doc_id") == [(n,) for n in [*range(30), 34]]
    expected = {n: texts[n] for n in range(30)} | {
        34: f"{generate_text(34, 200)}<>{generate_text(35, 200)}"
    }
    assert rows(stripped_df, "doc_id", "text", "n_chars") == [
        (n, t, len(t)) for n, t in expected.items()
    ]
    source_counts = Counter(row.source for row in mixed_df.collect())
    assert source_counts["a"] == 20 and source_counts[None] < 10 < source_counts["b"]
    tokenizer = tokenizer_from_ranks(vocabulary_path(queries.BYTE_BPE_RANKS))
    decoded_df = encoded_df.select("doc_id", decode_text("token_ids", tokenizer))
    assert rows(decoded_df) == rows(mixed_df, "doc_id", "text")
    assert rows(corpus_pipeline.run(spark, data_dir)) == rows(encoded_df)


@pytest.mark.parametrize(
    "query",
    [
        queries.nearest_embeddings,
        queries.quality_decisions,
        queries.language_predictions,
        queries.repeated_passages,
        queries.token_round_trip,
        queries.source_mix,
        queries.stored_tokens,
        corpus_pipeline.run,
    ],
)
def test_query_returns_no_rows_for_empty_tables(spark, tmp_path, query):
    assert query(spark, write_corpus(tmp_path)).collect() == []
