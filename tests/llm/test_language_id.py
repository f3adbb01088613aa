"""Tests for language identification on held-out and mixed-language texts."""

import numpy as np
import pytest

from sprintgauge.llm.corpus import MAX_LANGUAGES
from sprintgauge.llm.language_id import (
    fit_proportions,
    fit_language_profiles,
    with_languages,
)
from sprintgauge.llm.queries import language_report
from tests.compare import collect_sorted_rows
from tests.llm.samples import (
    LANGUAGES,
    make_documents_df,
    make_edge_case_documents,
    prose,
)


@pytest.fixture(scope="module")
def profiles(spark):
    texts = [prose("training", 2000, lang) for lang in LANGUAGES]
    return fit_language_profiles(
        make_documents_df(
            spark,
            [*texts, "unlabelled", None, "123 ?"],
            langs=[*LANGUAGES, None, "xx", "yy"],
        )
    )


def test_accuracy_on_held_out_sample_documents(spark, sample):
    rows = (
        language_report(spark, sample)
        .join(spark.read.parquet(f"{sample}/documents.parquet"), "doc_id")
        .collect()
    )
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) >= 0.98


def test_detects_language_mixtures_and_ignores_single_foreign_word(spark, profiles):
    cases = [{"aa": 200}, {"bb": 140, "aa": 60}, {"cc": 100, "aa": 60, "bb": 40}]
    texts = [
        " ".join(prose("mixed", count, lang) for lang, count in word_counts.items())
        for word_counts in cases
    ]
    texts[0] += " schungkeit"
    actual = collect_sorted_rows(
        with_languages(make_documents_df(spark, texts), profiles),
        "doc_id",
        "lang_pred",
        "score",
        "lang_mixture",
    )
    for word_counts, (_, lang, score, mixture) in zip(cases, actual, strict=True):
        assert dict(mixture) == pytest.approx(
            {lang: count / 200 for lang, count in word_counts.items()}, abs=0.03
        )
        assert (lang, score) == mixture[0] == max(mixture, key=lambda entry: entry[1])


def test_only_texts_without_letters_are_undetermined(spark, profiles):
    assert profiles.languages == list(LANGUAGES)
    texts, docs = make_edge_case_documents(spark, "12 + 3 = 🙂", "語", "1a")
    rows = with_languages(docs, profiles).collect()
    assert len(rows) == len(texts)
    for row in rows:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert row.lang_pred in (LANGUAGES if has_letter else ["und"])
        assert 0 < row.score <= 1 if has_letter else row.score == 0
    assert collect_sorted_rows(
        with_languages(make_documents_df(spark, [None]), profiles), "lang_pred"
    ) == [("und",)]


def test_proportions_maximise_the_likelihood():
    likelihoods = np.array([[0.9, 0.1]] * 70 + [[0.2, 0.8]] * 30)
    grid = np.linspace(0, 1, 1001)
    best = grid[np.log(likelihoods @ np.stack([grid, 1 - grid])).sum(axis=0).argmax()]
    assert fit_proportions(likelihoods) == pytest.approx([best, 1 - best], abs=0.005)


def test_all_texts_are_undetermined_without_training_data(spark):
    empty_profiles = fit_language_profiles(make_documents_df(spark, []))
    assert with_languages(make_documents_df(spark, []), empty_profiles).isEmpty()
    assert collect_sorted_rows(
        with_languages(make_documents_df(spark, ["word"]), empty_profiles),
        "lang_pred",
        "score",
    ) == [("und", 0)]


def test_rejects_high_cardinality_label_column(spark):
    labels = list(map(str, range(MAX_LANGUAGES + 1)))
    with pytest.raises(ValueError, match="distinct values"):
        fit_language_profiles(make_documents_df(spark, labels, langs=labels))
