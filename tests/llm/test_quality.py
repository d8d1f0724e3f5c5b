"""Tests for importance resampling: weights, sampling and accuracy on held-out labels."""

import math

import numpy as np
import pyarrow as pa
import pytest

from airledger.llm.corpus import read_corpus_table
from airledger.llm.quality import (
    COMMON_LENGTH,
    SMOOTHING,
    fit_log_ratios,
    gumbel_top_k,
    importance_weights,
    filter_by_importance,
    ngram_buckets,
    resample_by_importance,
)
from airledger.llm.queries import read_good_ids
from airledger.operators.joins import BROADCAST_LIMIT_SETTING, DEFAULT_BROADCAST_LIMIT
from airledger.session import temporary_setting
from tests.builders import make_df
from tests.compare import rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_stored_rows,
)


def ids(spark, doc_ids):
    return make_df(spark, "doc_id long", [(doc_id,) for doc_id in doc_ids])


def test_ngrams_are_independent_of_adjacent_rows():
    texts = ["a b", "b b, c", *EDGE_CASE_TEXTS, "c"]
    row_indices, batch_buckets = ngram_buckets(pa.array(texts))
    for i, text in enumerate(texts):
        _, single_text_buckets = ngram_buckets(pa.array([text], pa.string()))
        assert np.array_equal(batch_buckets[:, row_indices == i], single_text_buckets)


def test_weights_match_smoothed_likelihood_ratio(spark):
    # Document 3 is an exact duplicate and is not counted; 5 is distinct but has the same n-grams.
    docs = [
        (1, "good words"),
        (2, "bad stuff"),
        (3, "bad stuff"),
        (4, None),
        (5, "bad  stuff"),
    ]
    docs_df = documents(spark, docs)
    weights_df = importance_weights(
        docs_df, fit_log_ratios(docs_df, ids(spark, [1, 1, 99]))
    )
    good_weight = COMMON_LENGTH * math.log((1 + SMOOTHING) / (1 / 3 + SMOOTHING))
    bad_weight = COMMON_LENGTH * math.log(SMOOTHING / (2 / 3 + SMOOTHING))
    expected = {1: good_weight, 2: bad_weight, 3: bad_weight, 4: 0, 5: bad_weight}
    assert dict(rows(weights_df, "doc_id", "log_weight")) == pytest.approx(expected)


def test_gumbel_top_k_samples_exactly_k_in_proportion_to_weights(spark):
    weights_df = spark.range(40_000).selectExpr(
        "id AS doc_id",
        "0 AS version",
        "1L AS n_ngrams",
        "ln(1 + 2 * (id % 2)) AS log_weight",
    )
    sample = rows(gumbel_top_k(weights_df, 2000, seed=5).filter("keep"), "doc_id")
    assert len(sample) == 2000
    assert sum(doc_id % 2 for (doc_id,) in sample) / 2000 == pytest.approx(
        0.75, abs=0.03
    )
    assert (
        rows(
            gumbel_top_k(weights_df.repartition(5), 2000, seed=5).filter("keep"),
            "doc_id",
        )
        == sample
    )


def test_filter_drops_only_corrupted_and_empty_rows_and_preserves_columns(spark):
    clean = [(n, generate_text(n, 200)) for n in range(60)]
    # Deliberately corrupted for the test.
    corrupted = [
        (n, generate_text(n, 200).upper().replace(" ", "!! ")) for n in range(60, 75)
    ]
    docs_df = documents(
        spark,
        [
            *clean,
            *corrupted,
            clean[1],
            (None, generate_text(99, 200)),
            (80, None),
            (81, ""),
        ],
    )
    filtered_df = filter_by_importance(docs_df, ids(spark, [*range(0, 60, 2), None]))
    assert filtered_df.columns == docs_df.columns
    assert rows(filtered_df, "doc_id") == [
        (None,),
        *sorted((n,) for n in [1, *range(60)]),
    ]


def test_filter_retains_clean_text_and_its_unlabelled_duplicates(spark):
    clean = [(n, generate_text(n, 200)) for n in range(60)]
    duplicates = [(n, clean[0][1]) for n in range(100, 1100)]
    filtered_df = filter_by_importance(
        documents(spark, [*clean, *duplicates]), ids(spark, range(0, 60, 2))
    )
    assert rows(filtered_df, "doc_id") == [(n,) for n, _ in [*clean, *duplicates]]


@pytest.mark.parametrize("broadcast_limit", [DEFAULT_BROADCAST_LIMIT, 0])
def test_log_ratios_ignore_duplicates_regardless_of_which_is_labelled(
    spark, broadcast_limit
):
    docs = [(n, generate_text(n, 50)) for n in range(6)]
    expected = fit_log_ratios(documents(spark, docs), ids(spark, [0, 1, 2]))
    duplicates = [docs[0], (10, docs[0][1]), (11, docs[1][1]), (None, docs[3][1])]
    docs_df = documents(spark, [*docs, *duplicates, (12, None), (13, None)])
    with temporary_setting(spark, BROADCAST_LIMIT_SETTING, str(broadcast_limit)):
        assert np.array_equal(
            fit_log_ratios(docs_df, ids(spark, [0, 10, 11, 2])), expected
        )


def test_empty_target_set_retains_all_non_empty_texts(spark):
    decisions_df = resample_by_importance(
        documents(spark, list(enumerate(EDGE_CASE_TEXTS))), ids(spark, [])
    )
    assert rows(decisions_df, "doc_id", "keep") == list(
        enumerate(map(bool, EDGE_CASE_TEXTS))
    )


def test_accuracy_on_held_out_labels(spark, medium_dir):
    docs_df = read_corpus_table(spark, medium_dir, "documents")
    target_ids_df = read_good_ids(spark, medium_dir).filter("doc_id % 3 != 0")
    keep_by_id = dict(
        rows(resample_by_importance(docs_df, target_ids_df), "doc_id", "keep")
    )
    labels = read_stored_rows(medium_dir, "labels", "doc_id", "quality")
    held_out = [(doc_id, is_good) for doc_id, is_good in labels if doc_id % 3 == 0]
    assert (
        np.mean([keep_by_id[doc_id] for doc_id, is_good in held_out if is_good]) >= 0.98
    )
    assert (
        np.mean([keep_by_id[doc_id] for doc_id, is_good in held_out if not is_good])
        <= 0.1
    )
