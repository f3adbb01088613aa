"""Tests for quality metrics against a Python reference, and for filtering on synthetic and labelled data."""

import random
from collections import Counter

import numpy as np
import pytest

from sprintgauge.llm.quality import (
    QualityRules,
    jensen_shannon_distance,
    fit_language_references,
    with_quality,
)
from sprintgauge.llm.queries import quality_report
from tests.compare import collect_sorted_rows
from tests.llm.samples import (
    LANGUAGES,
    make_documents_df,
    make_edge_case_documents,
    prose,
    words_of,
)

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)

# Deliberately corrupted synthetic texts.
LOW_QUALITY_TEXTS = [
    " ".join(f"{word}###" for word in prose("symbols", 300).split()),
    " ".join(f"{word}!!" for word in prose("shouting", 300).upper().split()),
    " | ".join(word for word in prose("keywords", 300).split() if len(word) > 3),
    " ".join(map(str, random.Random(0).sample(range(10**6), 300))),
]


def expected_metrics(text):
    words = words_of(text)
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + k
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for k in range(3)
        }
    )
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


@pytest.fixture(scope="module")
def references(spark):
    """Fit language references on a corpus where a third of the rows are copies of one low-quality text."""
    langs = [lang for lang in LANGUAGES for _ in range(40)]
    texts = [prose(n, 200, lang) for n, lang in enumerate(langs)]
    return fit_language_references(
        make_documents_df(
            spark, texts + LOW_QUALITY_TEXTS[:1] * 60, langs=langs + ["aa"] * 60
        )
    )


def test_computes_metrics_for_edge_case_texts(spark, references):
    texts, docs = make_edge_case_documents(
        spark, "a b c a b c d\n\n \n \nx\nx\nx \nX", "x x x x", "a b\nc a b c #*$ %&|<>"
    )
    actual = with_quality(docs, references).select("text", *METRIC_COLUMNS).collect()
    assert Counter(map(tuple, actual)) == Counter(
        (text, *expected_metrics(text)) for text in texts
    )


def test_rejects_low_quality_text_and_keeps_prose_regardless_of_language_label(
    spark, references
):
    clean_texts = [
        prose("short", 50),
        prose("mislabelled", 300, "bb"),
        prose("unlabelled", 300, "cc"),
    ]
    clean_texts.append(" ".join(chr(ord("一") + n) * 2 for n in range(100)))
    docs = make_documents_df(
        spark,
        clean_texts + LOW_QUALITY_TEXTS,
        langs=["aa", "aa", None, "zz", "aa", "aa", "aa", None],
    )
    rows = collect_sorted_rows(
        with_quality(docs, references), "doc_id", "kept", "base_failed", "nearest_lang"
    )
    assert [row[1:3] for row in rows] == [(True, False)] * 4 + [(False, False)] * 4
    assert [row[3] for row in rows[:3]] == ["aa", "bb", "cc"]


def test_references_are_exact_across_arrow_batches(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "3"})
    texts = [prose(n, 50 + 20 * n) + " burst" * 30 * (n == 0) for n in range(20)]
    shares = Counter()
    for words in map(words_of, texts):
        shares.update(
            {
                word: count / len(words) / len(texts)
                for word, count in Counter(words).items()
            }
        )
    reference = fit_language_references(
        make_documents_df(spark, [*texts, "too short", None])
    )["aa"]
    expected = {
        word: share
        for word, share in shares.items()
        if share >= QualityRules().common_word_share
    }
    assert "burst" in expected
    assert dict(
        zip(reference.words, reference.word_shares, strict=False)
    ) == pytest.approx(expected, abs=1e-6)


def test_applies_only_base_rules_without_references(spark):
    empty_docs = make_documents_df(spark, [])
    assert fit_language_references(empty_docs) == {}
    assert with_quality(empty_docs, {}).isEmpty()
    assert collect_sorted_rows(
        with_quality(make_documents_df(spark, [LOW_QUALITY_TEXTS[0], None]), {}),
        "doc_id",
        "kept",
    ) == [(0, True), (1, False)]


def test_distances_of_equal_overlapping_and_disjoint_histograms():
    distances = jensen_shannon_distance(
        np.array([[4, 0], [2, 2], [0, 9]]), np.array([1.0, 0.0])
    )
    assert distances == pytest.approx([0, 0.5579, 1], abs=1e-4)


def test_quality_filter_agrees_with_sample_labels(spark, sample):
    docs, labels = (
        spark.read.parquet(f"{sample}/{name}.parquet")
        for name in ("documents", "labels")
    )
    rows = (
        quality_report(spark, sample)
        .join(docs, "doc_id")
        .join(labels, "doc_id", "left")
        .collect()
    )
    assert all(
        tuple(row[name] for name in METRIC_COLUMNS) == expected_metrics(row.text)
        for row in rows
    )
    confusion_matrix = Counter(
        (row.quality, row.kept) for row in rows if not row.base_failed
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.05 * confusion_matrix[0, False] > 0
