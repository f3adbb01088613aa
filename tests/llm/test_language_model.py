"""Tests for n-gram automaton scores against a token-by-token evaluation of the smoothing formula."""

import math
import random
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, spark_partition_id

from sprintgauge.llm import language_model
from sprintgauge.llm.language_model import score_documents
from sprintgauge.llm.queries import likelihood_report
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm.samples import make_documents_df, make_edge_case_documents, words_of

END_TOKEN = None


def expected_scores(rows, order, prior=100.0):
    """Compute the expected scores for (doc_id, is_train, text) rows."""

    def extract_ngrams(text):
        tokens = [END_TOKEN, *words_of(text, lower=True), END_TOKEN]
        return [
            tuple(tokens[max(0, end - order) : end])
            for end in range(2, len(tokens) + 1)
        ]

    counts = Counter(
        ngram[start:]
        for _, is_train, text in rows
        if is_train
        for ngram in extract_ngrams(text)
        for start in range(len(ngram))
    )
    unigram_counts = [count for ngram, count in counts.items() if len(ngram) == 1]
    total = sum(unigram_counts)

    def probability(ngram):
        if len(ngram) == 1:
            return (counts[ngram] + 0.5) / (total + 0.5 * (len(unigram_counts) + 1))
        return (counts[ngram] + prior * probability(ngram[1:])) / (
            counts[ngram[:-1]] + prior
        )

    expected = []
    for doc_id, is_train, text in sorted(
        rows, key=lambda row: (row[0] is not None, row[0])
    ):
        ngrams = extract_ngrams(text)
        n_in_vocab = sum(counts[ngram[-1:]] > 0 for ngram in ngrams)
        scores = (
            sum(math.log10(probability(ngram[start:])) for ngram in ngrams)
            for start in (-1, 0)
        )
        expected.append((doc_id, is_train, len(ngrams), n_in_vocab, total, *scores))
    return expected


@pytest.mark.parametrize("order", [1, 2, 4])
def test_scores_edge_case_texts_across_blocks_and_lanes(spark, monkeypatch, order):
    monkeypatch.setattr(language_model, "LANES", 50)
    rng = random.Random(order)
    _, docs = make_edge_case_documents(
        spark,
        *(" ".join(rng.choices("aAbcdefg", k=rng.randrange(25))) for _ in range(80)),
    )
    is_train = col("doc_id") % 3 != 1
    rows = docs.select("doc_id", coalesce(is_train, lit(False)), "text").collect()
    assert_same_rows(
        collect_sorted_rows(score_documents(docs, is_train, order, block_bytes=15_000)),
        expected_scores(rows, order),
    )


def test_duplicate_rows_are_all_counted_and_scored_across_tasks(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    scores = score_documents(
        make_documents_df(spark, ["a b a"] * 900, [None] * 900),
        lit(True),
        block_bytes=300,
    )
    rows = scores.withColumn("task", spark_partition_id()).collect()
    assert_same_rows(
        [row[:-1] for row in rows], expected_scores([(None, True, "a b a")] * 900, 2)
    )
    assert len({row.task for row in rows}) > 4


def test_sample_corpus_scores_match_reference(spark, corpus, corpus_texts):
    rows = [
        (doc_id, zlib.crc32(str(doc_id).encode()) % 5 != 1, text)
        for doc_id, text in corpus_texts.items()
    ]
    expected = [
        (doc_id, not is_train, *metrics)
        for doc_id, is_train, *metrics in expected_scores(rows, 2)
    ]
    assert_same_rows(collect_sorted_rows(likelihood_report(spark, corpus)), expected)


def test_context_improves_the_held_out_likelihood(spark, sample):
    base_score, score = (
        likelihood_report(spark, sample)
        .filter("held_out")
        .agg(F.sum("base_score"), F.sum("score"))
        .first()
    )
    assert base_score < score < 0


def test_scores_are_zero_without_training_data(spark):
    assert collect_sorted_rows(
        score_documents(make_documents_df(spark, ["a b"]), lit(False))
    ) == [(0, False, 3, 0, 0, 0, 0)]
    assert score_documents(make_documents_df(spark, []), lit(True)).isEmpty()
