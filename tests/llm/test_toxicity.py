"""Tests for language model probability distributions and toxicity classification on unseen texts."""

import math

import pytest

from adtally.llm.kneser_ney import SmoothingParams, fit_class_models
from adtally.llm.likelihood import LocalClassModels
from adtally.llm.toxicity import score_toxicity, train_toxicity
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_input_columns_preserved,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import make_df, physical_plan

# Synthetic words used in place of real insults.
INSULTS = ["grobwix", "grobwal", "grobwen"]


def text_of(n):
    return generate_text(n, 80) + f" {INSULTS[n % 3]} {INSULTS[n % 2].upper()}!" * (
        n % 4 == 0
    )


def make_labels_df(spark, rows):
    return make_df(spark, rows, "doc_id bigint, toxic int")


def make_word_counts_df(spark, rows):
    return make_df(spark, rows, "word string, ordinary bigint, toxic bigint").coalesce(
        1
    )


@pytest.fixture(scope="module")
def model(spark):
    docs_df = make_documents_df(
        spark,
        [(n, text_of(n)) for n in range(200)] + [(900, None), (None, "x"), (901, "y")],
    )
    labels = [(n, int(n % 4 == 0)) for n in range(200)] + [
        (0, 0),
        (4, 1),
        (900, 1),
        (None, 1),
        (901, None),
    ]
    return train_toxicity(
        with_conflicting_columns(docs_df, "toxic", "word").coalesce(2),
        make_labels_df(spark, labels),
    )


def test_letter_probabilities_match_kneser_ney_and_sum_to_one(spark):
    standard_params = SmoothingParams(order=2, discount=0.5, contrast=0)
    fitted = fit_class_models(
        make_word_counts_df(spark, [("ab", 3, 0), ("b", 1, 2)]), standard_params
    )
    models = LocalClassModels(
        fitted.order, fitted.words.collect(), fitted.letters.collect()
    )
    # Two of the bigrams " a", "ab", " b" and "b " end in "b". A space precedes "a" three times and "b" once.
    continuation_prob_b = (2 - 0.5) / 4
    expected = (
        (1 - 0.5) / 4 + 2 * 0.5 / 4 * continuation_prob_b,
        (2 - 0.5) / 2 + 0.5 / 2 * continuation_prob_b,
    )
    assert models.letter_probabilities(" b") == pytest.approx(expected, abs=1e-6)
    for context in " abz":
        probs_by_class = zip(
            *[models.letter_probabilities(context + letter) for letter in " ab"],
            strict=True,
        )
        for seen_probs, unseen_prob in zip(
            probs_by_class, models.letter_probabilities(context + "?"), strict=True
        ):
            assert math.fsum(seen_probs) + (
                0x110000 - 3
            ) * unseen_prob == pytest.approx(1)


def test_rare_word_counts_are_preserved_in_large_corpus(spark):
    rows = [("the", 10**12, 10**12), ("grobwix", 0, 30)]
    models = fit_class_models(make_word_counts_df(spark, rows), SmoothingParams())
    (entry,) = models.words.collect()
    assert (entry.word, entry.ordinary) == ("grobwix", 0)
    assert entry.toxic * 10**12 == pytest.approx(30 - 0.75 - 10 * 2)
    assert models.letters.filter("letter = 'x'").count() == 6


@pytest.mark.usefixtures("as_if_large")
def test_join_fallback_matches_broadcast_scores(spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        "grobwuz",
        "汉" * 45,
        *map(text_of, range(1000, 1020)),
        *[text_of(0)] * 20,
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, enumerate(texts)).coalesce(2),
        "digest",
        "word",
        "log_ratio",
    )
    expected = {
        row.doc_id: row.log_ratio for row in score_toxicity(docs_df, model).collect()
    }
    joined_df = score_toxicity(docs_df, model, broadcast_entries=0)
    assert "Python" not in physical_plan(joined_df)
    result_rows = joined_df.collect()
    assert len(result_rows) == len(texts)
    assert {row.doc_id: row.log_ratio for row in result_rows} == pytest.approx(
        expected, abs=1e-9
    )
    assert_input_columns_preserved(result_rows)


def test_classifies_unseen_texts_and_scores_unseen_insult_variants_higher(spark, model):
    rows = [(n, text_of(n)) for n in range(1000, 1100)] + [
        (2000, generate_text(7, 80) + " grobwuz grobwoy")
    ]
    *scored_rows, variant_row = score_toxicity(
        make_documents_df(spark, rows).coalesce(2), model
    ).collect()
    assert [row.predicted for row in scored_rows] == [
        int(row.doc_id % 4 == 0) for row in scored_rows
    ]
    assert variant_row.score > 2 * max(
        row.score for row in scored_rows if not row.predicted
    )


def test_scores_edge_cases_and_duplicates(spark, model):
    toxic_suffix_text = generate_text(3, 50_000) + " grobwix" * 2000
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "x" * 100_000]),
        (None, toxic_suffix_text),
        (None, toxic_suffix_text),
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, rows).coalesce(2), "score", "predicted", "log_ratio"
    )
    scored_rows = score_toxicity(docs_df, model).collect()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        for row in scored_rows
    )
    assert [(row.score, row.log_ratio) for row in scored_rows[:4]] == [(0, 0)] * 4
    assert [row.predicted for row in scored_rows] == [0] * (len(rows) - 2) + [1, 1]
    assert_input_columns_preserved(scored_rows)


def test_single_class_model_flags_no_documents(spark):
    docs_df = make_documents_df(spark, [(n, text_of(n)) for n in range(30)]).coalesce(1)
    single_class_model = train_toxicity(
        docs_df, make_labels_df(spark, [(n, 0) for n in range(30)])
    )
    assert score_toxicity(docs_df, single_class_model).filter("predicted = 1").isEmpty()
