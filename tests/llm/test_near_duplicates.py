"""Tests for near-duplicate components against a brute-force pairwise comparison."""

import random
from itertools import combinations

import pytest

from sprintgauge.llm import near_duplicates
from sprintgauge.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_components,
)
from sprintgauge.llm.queries import near_duplicate_report
from tests.compare import collect_sorted_rows
from tests.llm.samples import EDGE_CASE_TEXTS, make_documents_df, prose, words_of


def brute_force_components(texts_by_id, threshold_pct):
    """Compute the expected component rows from the Jaccard similarity of every pair of documents."""
    shingles = {}
    for doc_id, text in texts_by_id.items():
        words = words_of(text, lower=True)
        shingles[doc_id] = {
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))
        } - {()}
    roots = {doc_id: doc_id for doc_id in shingles}
    for left, right in combinations(shingles, 2):
        overlap = len(shingles[left] & shingles[right])
        if overlap and 100 * overlap >= threshold_pct * (
            len(shingles[left]) + len(shingles[right]) - overlap
        ):
            low, high = sorted((roots[left], roots[right]))
            roots = {
                doc_id: low if root == high else root for doc_id, root in roots.items()
            }
    return [
        (doc_id, len(shingles[doc_id]), root, doc_id == root)
        for doc_id, root in sorted(roots.items())
    ]


def apply_random_edits(text, n_edits, rng):
    words = text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def make_suffixed_copies(words, suffix, count):
    return [" ".join([*words, f"{suffix}{n}"]) for n in range(count)]


@pytest.fixture
def tiles(monkeypatch):
    """Capture the tiles generated by each search, using a block size of 16 sets."""
    monkeypatch.setattr(near_duplicates, "BLOCK_SETS", 16)
    captured, make_tiles = [], near_duplicates._tiles
    monkeypatch.setattr(
        near_duplicates,
        "_tiles",
        lambda *dfs: captured.append(make_tiles(*dfs)) or captured[-1],
    )
    return captured


def test_sample_corpus_matches_brute_force(spark, corpus, corpus_texts):
    expected = brute_force_components(corpus_texts, 85)
    assert not all(is_kept for *_, is_kept in expected)
    assert collect_sorted_rows(near_duplicate_report(spark, corpus)) == expected


def test_sparse_clusters_chains_boilerplate_and_edge_cases_match_brute_force_across_tiles(
    spark, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "BLOCK_SETS", 16)
    rng = random.Random(1)
    long_text = prose("long", 20_000)
    chain_words = prose("chain", 400).split()
    unique_words = [f"w{n}" for n in range(104)]
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *(
            "ONE",
            "two spaces",
            "Ä b",
            "ä b",
            long_text,
            apply_random_edits(long_text, 50, rng),
        ),
        *(
            apply_random_edits(prose("loose"), rng.randrange(1, 6), rng)
            for _ in range(120)
        ),
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 300, 9)),
        *(
            f"{prose('boilerplate', 100)} {prose(n, rng.randrange(5, 60))}"
            for n in range(60)
        ),
        *(
            " ".join(unique_words),
            " ".join(unique_words[:84]),
            " ".join(unique_words[21:]),
        ),
    ]
    rng.shuffle(texts)
    expected = brute_force_components(dict(enumerate(texts)), 80)
    assert (
        collect_sorted_rows(near_duplicate_components(make_documents_df(spark, texts)))
        == expected
    )


@pytest.mark.parametrize("with_original", [False, True])
def test_heavily_edited_copies_never_need_a_second_tile(spark, tiles, with_original):
    words = [f"w{n}" for n in range(200)]
    texts = [
        " ".join(
            f"own{n}" if i % 40 == 5 + n % 30 else word for i, word in enumerate(words)
        )
        for n in range(150)
    ]
    texts += [" ".join(words)] * with_original
    expected = brute_force_components(dict(enumerate(texts)), 80)
    assert (
        collect_sorted_rows(near_duplicate_components(make_documents_df(spark, texts)))
        == expected
    )
    assert tiles[0].filter("high > 0").isEmpty()


def test_large_clusters_of_related_versions_avoid_pairwise_comparison(spark, tiles):
    words = [f"w{n}" for n in range(200)]
    new_words = [f"v{n}" for n in range(70)]
    versions = {
        "first": words,
        "revised": new_words[:30] + words[30:],
        "extended": words + new_words,
    }
    texts = [
        text
        for name, version in versions.items()
        for text in make_suffixed_copies(version, name, 120)
    ]
    texts += [
        " ".join(version + [f"{name}note{n}" for n in range(90)])
        for name, version in versions.items()
    ]
    expected = brute_force_components(dict(enumerate(texts)), 80)
    assert sum(is_kept for *_, is_kept in expected) == 6
    assert (
        collect_sorted_rows(near_duplicate_components(make_documents_df(spark, texts)))
        == expected
    )
    assert tiles[0].count() <= 2 * len(texts)


@pytest.mark.parametrize(("shift", "components"), [(20, 1), (21, 2)])
def test_single_edge_at_threshold_merges_two_large_clusters(
    spark, tiles, shift, components
):
    words = [f"w{n}" for n in range(300)]
    texts = [
        *make_suffixed_copies(words[:184], "left", 40),
        *make_suffixed_copies(words[50:234], "right", 40),
    ]
    texts += [" ".join(words[start : start + 184]) for start in (15, 15 + shift)]
    expected = brute_force_components(dict(enumerate(texts)), 80)
    assert sum(is_kept for *_, is_kept in expected) == components
    assert (
        collect_sorted_rows(near_duplicate_components(make_documents_df(spark, texts)))
        == expected
    )


def test_finds_edges_that_bypass_large_bucket_representative(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_SETS", 8)
    rng, texts = random.Random(3), []
    for cluster in range(12):
        words = [f"f{cluster}w{n}" for n in range(110)]
        for page in range(30):
            page_words = [
                f"page{page}w{n}"
                for n in range(rng.choice([0, 4, 10, 12, 14, 16, 18, 20, 22]))
            ]
            texts.append(
                " ".join(
                    words[rng.randrange(25) : 110 - rng.randrange(25)] + page_words
                )
            )
    expected = brute_force_components(dict(enumerate(texts)), 80)
    assert (
        collect_sorted_rows(near_duplicate_components(make_documents_df(spark, texts)))
        == expected
    )


def test_components_preserve_duplicate_rows_and_connect_through_null_ids(
    spark, no_broadcasts
):
    words = [f"w{n}" for n in range(120)]
    left, middle, right = (" ".join(words[start : start + 100]) for start in (0, 8, 16))
    docs = make_documents_df(
        spark,
        [left, left, middle, right, "alone", None, None],
        [7, 7, None, 3, None, 9, 9],
    )
    assert collect_sorted_rows(
        near_duplicate_components(docs), "doc_id", "component_id", "kept"
    ) == [
        (None, None, False),
        (None, 3, False),
        (3, 3, True),
        *[(7, 3, False)] * 2,
        *[(9, 9, True)] * 2,
    ]
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert collect_sorted_rows(deduplicated, "doc_id", "text") == [
        (None, "alone"),
        (3, right),
        (9, None),
    ]
    assert deduplicated.first().row == "extra"


def test_empty_input_returns_no_components(spark):
    assert near_duplicate_components(make_documents_df(spark, [])).isEmpty()


def test_rejects_sketch_too_small_for_threshold():
    with pytest.raises(ValueError, match="cannot find pairs"):
        SimilarityConfig(percent=50, sketch_size=8)
