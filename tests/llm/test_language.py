"""Tests for language identification on synthetic languages and held-out documents."""

import zlib
from itertools import permutations

import pytest

from airledger.llm.corpus import read_corpus_table
from airledger.llm.language import fit_dictionaries, identify_languages
from airledger.llm.queries import language_predictions
from tests.builders import make_df
from tests.compare import rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_stored_rows,
    with_conflicting_columns,
)

SYLLABLES = {"aa": "ta ri mo ken lu", "bb": "zor vü gla shi eb", "cc": "да но пе ли жу"}
LABELLED_DOC_SCHEMA = "doc_id long, text string, lang string"


@pytest.fixture(scope="module")
def dictionaries(spark):
    docs = [
        (n, generate_text(n, 150, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for n in range(9)
    ]
    edge_cases = [
        (50, None, "dd"),
        (51, "123", "ee"),
        (52, "unlabelled", None),
        (None, "ta", "aa"),
    ]
    labelled_df = with_conflicting_columns(
        make_df(spark, LABELLED_DOC_SCHEMA, [*docs, *edge_cases, docs[0]])
    )
    return fit_dictionaries(labelled_df, sample_documents=8, dictionary_bytes=2000)


def test_dictionaries_respect_size_limit_and_require_labelled_text_with_letters(
    dictionaries,
):
    assert list(dictionaries) == list(SYLLABLES)
    assert all(1500 < len(content) <= 2000 for content in dictionaries.values())


def test_prediction_uses_full_text_and_ignores_case(spark, dictionaries):
    mostly_bb = generate_text(70, 20, SYLLABLES["aa"]) + generate_text(
        71, 400, SYLLABLES["bb"]
    )
    docs = [
        (1, generate_text(72, 40, SYLLABLES["cc"]).upper()),
        (2, mostly_bb),
        (2, mostly_bb),
    ]
    result_df = identify_languages(
        documents(spark, [*docs, (None, mostly_bb)]), dictionaries
    )
    assert rows(result_df, "doc_id", "lang") == [
        (None, "bb"),
        (1, "cc"),
        (2, "bb"),
        (2, "bb"),
    ]


def test_long_text_with_foreign_prefix_is_classified_by_dominant_language(
    spark, medium_dir
):
    dictionaries = fit_dictionaries(read_corpus_table(spark, medium_dir, "documents"))
    docs = read_stored_rows(medium_dir, "documents", "lang", "text")
    texts = {
        lang: " ".join(t for label, t in docs if label == lang and t)
        for lang in dictionaries
    }
    cases = [
        (texts[a][:10_000] + " " + texts[b][:700_000], b)
        for a, b in permutations(texts, 2)
    ]
    cases += [(text, lang) for lang, text in texts.items()]
    docs_df = documents(spark, [(n, text) for n, (text, _) in enumerate(cases)])
    result_df = identify_languages(docs_df, dictionaries)
    assert rows(result_df, "doc_id", "lang") == [
        (n, lang) for n, (_, lang) in enumerate(cases)
    ]


def test_long_text_without_spaces_is_not_truncated(spark, dictionaries):
    prefix = "".join(filter(str.isalpha, generate_text(73, 30_000, SYLLABLES["aa"])))
    body = "".join(filter(str.isalpha, generate_text(74, 200_000, SYLLABLES["bb"])))
    result_df = identify_languages(documents(spark, [(1, prefix + body)]), dictionaries)
    assert result_df.first().best_lang == "bb"


def test_low_margin_prediction_is_undetermined(spark, dictionaries):
    unknown_lang_df = documents(spark, [(1, generate_text(1, 300, "αβ γδ εζ ηθ"))])
    prediction = identify_languages(unknown_lang_df, dictionaries).first()
    assert prediction.best_lang in SYLLABLES and prediction.lang == "und"


@pytest.mark.parametrize("languages", [0, 1, 3])
def test_handles_edge_case_texts_with_any_number_of_languages(
    spark, dictionaries, languages
):
    texts = [*EDGE_CASE_TEXTS, "12 + 3 😀"]
    subset = dict(list(dictionaries.items())[:languages])
    predictions = rows(
        identify_languages(documents(spark, list(enumerate(texts))), subset)
    )
    for text, (_, best_lang, margin, _) in zip(texts, predictions, strict=True):
        assert best_lang in (
            subset if subset and any(map(str.isalpha, text or "")) else ["und"]
        )
        assert 0 <= margin <= 1


def test_accuracy_on_held_out_documents(spark, medium_dir):
    labels = dict(read_stored_rows(medium_dir, "documents", "doc_id", "lang"))
    predictions = language_predictions(spark, medium_dir).collect()
    assert sorted(row.doc_id for row in predictions) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in predictions
    )
    is_correct = [
        row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out
    ]
    assert sum(is_correct) / len(is_correct) >= 0.97
