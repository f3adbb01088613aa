"""Tests for benchmark matching against a brute-force comparison of every window with every item."""

import math
import random
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from sprintgauge.llm.decontamination import (
    DEFAULT_MATCHING,
    BenchmarkIndex,
    build_block_index,
    drop_contaminated,
    find_matching_passages,
    with_contamination,
    join_within_radius,
)
from sprintgauge.llm.queries import contamination_report
from tests.compare import collect_sorted_rows
from tests.llm.samples import (
    make_documents_df,
    make_edge_case_documents,
    prose,
    with_clashing_columns,
)

STEM = "which of the following statements about the passage is true"
ITEMS = [
    prose(f"item{n}", n_words) for n, n_words in enumerate([5, 14, 40, 60, 90, 300])
]
ITEMS += [f"{STEM} {prose(n, 20)}" for n in range(4)] + ["la di " * 15]


def make_benchmark_df(spark, rows):
    return with_clashing_columns(
        spark.createDataFrame(rows, "item_id long, text string").coalesce(1)
    )


def shingles_of(text):
    words = re.findall(r"[^\W_]+", text.upper())
    return [" ".join(words[i : i + 5]) for i in range(len(words) - 4)]


def brute_force_window_matches(texts):
    """Return the highest window similarity for each (document, item) pair that scores at least 0.8."""
    bags = [Counter(shingles_of(item)) for item in ITEMS]
    item_freqs = Counter(shingle for bag in bags for shingle in bag)
    weights = {
        shingle: round(100 * math.log1p(len(bags) / n) / math.log1p(len(bags)))
        for shingle, n in item_freqs.items()
    }

    def sum_weights(bag):
        return sum(weights.get(shingle, 100) * count for shingle, count in bag.items())

    matches = {}
    for doc_id, shingles in enumerate(map(shingles_of, texts)):
        for item_id, bag in enumerate(bags):
            if not bag.keys().isdisjoint(shingles):
                windows = (
                    Counter(shingles[start : start + bag.total()])
                    for start in range(len(shingles))
                )
                matches[doc_id, item_id] = max(
                    sum_weights(window & bag) / sum_weights(window | bag)
                    for window in windows
                )
    return {
        pair: similarity for pair, similarity in matches.items() if similarity >= 0.8
    }


@pytest.fixture(scope="module")
def index(spark):
    return BenchmarkIndex(make_benchmark_df(spark, list(enumerate(ITEMS))))


def test_verbatim_edited_and_truncated_passages_match_brute_force(spark, index):
    rng = random.Random(1)
    texts = [f"{STEM} {prose('other')}", " ".join(ITEMS)]
    for item in ITEMS * 6:
        words = item.split()[rng.choice([0, 0, 2, 6]) :]
        for _ in range(rng.randrange(3)):
            position = rng.randrange(len(words) + 1)
            words[position : position + rng.randrange(2)] = ["changed"] * rng.randrange(
                2
            )
        passage = rng.choice([" ", "\n", " -- "]).join(words)
        prefix, suffix = (
            prose(rng.random(), rng.choice([0, 30, 240])) for _ in range(2)
        )
        texts.append(f"{prefix} {rng.choice([passage, passage.upper()])} {suffix}")
    expected = brute_force_window_matches(texts)
    assert sum(similarity < 0.9 for similarity in expected.values()) > 5
    actual = collect_sorted_rows(
        find_matching_passages(make_documents_df(spark, texts), index)
    )
    assert {row[:2]: row[2] for row in actual} == pytest.approx(expected)
    assert (1, 2, 1.0, 19, 59) in actual


def test_block_join_finds_each_fingerprint_within_hamming_radius_once(spark):
    rng = random.Random(2)
    indexed = [rng.getrandbits(64) for _ in range(5)]
    probes = [
        rng.choice(indexed)
        ^ sum(2**bit for bit in rng.sample(range(64), rng.randrange(20)))
        for _ in range(2000)
    ]

    def make_fingerprints_df(id_column, fingerprints):
        rows = [
            (i, 9, fingerprint - 2**63) for i, fingerprint in enumerate(fingerprints)
        ]
        return spark.createDataFrame(
            rows, f"{id_column} int, size int, fingerprint long"
        ).coalesce(1)

    blocks = build_block_index(make_fingerprints_df("item", indexed), DEFAULT_MATCHING)
    matches = join_within_radius(
        make_fingerprints_df("window", probes), blocks, DEFAULT_MATCHING
    )
    assert collect_sorted_rows(matches, "window", "item") == [
        (window, item)
        for window, probe in enumerate(probes)
        for item, fingerprint in enumerate(indexed)
        if (probe ^ fingerprint).bit_count() <= DEFAULT_MATCHING.radius
    ]


def test_keeps_edge_case_rows_and_drops_all_contaminated_copies(spark, index):
    texts, docs = make_edge_case_documents(
        spark, ITEMS[2], ITEMS[2], f"{prose('before', 20_000)} {ITEMS[3]}"
    )
    clean_docs = drop_contaminated(docs, index)
    assert clean_docs.columns == docs.columns
    clean_texts = [
        text for text in texts if not any(item in (text or "") for item in ITEMS)
    ]
    assert Counter(collect_sorted_rows(clean_docs, "text", "item_id")) == Counter(
        (text, "extra") for text in clean_texts
    )


def test_handles_edge_case_items_and_ties(spark, no_broadcasts):
    items = [
        (9, ITEMS[1]),
        (4, ITEMS[1]),
        (4, ITEMS[1]),
        (None, ITEMS[2]),
        (5, None),
        (6, ""),
        (7, "too short"),
    ]
    docs = make_documents_df(spark, [ITEMS[1], ITEMS[2], "too short", None])
    result = with_contamination(docs, BenchmarkIndex(make_benchmark_df(spark, items)))
    assert collect_sorted_rows(
        result, "doc_id", "contaminated", "n_items", "item_id", "similarity"
    ) == [
        (0, True, 2, 4, 1),
        (1, True, 1, None, 1),
        (2, False, 0, None, None),
        (3, False, 0, None, None),
    ]


def test_handles_empty_corpus_or_benchmark(spark, index):
    assert drop_contaminated(make_documents_df(spark, []), index).isEmpty()
    assert drop_contaminated(
        make_documents_df(spark, ITEMS), BenchmarkIndex(make_benchmark_df(spark, []))
    ).count() == len(ITEMS)


def test_flags_only_sample_documents_containing_benchmark_items(
    spark, corpus, corpus_texts
):
    items = [
        item.upper()
        for item in pq.read_table(f"{corpus}/benchmark.parquet")["text"].to_pylist()
    ]
    expected = {
        doc_id: any(item in text.upper() for item in items)
        for doc_id, text in corpus_texts.items()
    }
    assert any(expected.values())
    assert (
        dict(
            collect_sorted_rows(
                contamination_report(spark, corpus), "doc_id", "contaminated"
            )
        )
        == expected
    )
