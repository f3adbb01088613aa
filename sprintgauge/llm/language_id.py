"""Language identification with support for multilingual documents.

Each language is modelled as a distribution over hashed character n-grams, which assigns every word a likelihood.
A document is a mixture that draws each word from one of its languages. Expectation-maximisation estimates the
proportions, and a language is added to the mixture only if it improves the likelihood by more than a penalty.
The approach follows Lui, Lau and Baldwin, "Automatic Detection and Language Identification of Multilingual
Documents" (2014).
"""

import math
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sprintgauge.llm.batches import (
    Pieces,
    lengths_to_offsets,
    code_points,
    map_characters,
    ngram_hashes,
    prepare_workers,
    split_words,
    with_computed,
)
from sprintgauge.llm.corpus import collect_languages, text_or_empty

UNDETERMINED = "und"
LONGEST_NGRAM = 3
BUCKETS = 2**16
# Probability mass spread uniformly over each language's buckets, to smooth n-grams unseen in training.
UNSEEN_SHARE = 0.01
# Floor on a word's likelihood relative to its most likely language, since names and loanwords occur in all.
OUTLIER_WORD_LIKELIHOOD = 1e-3
# Convergence threshold on the largest change in any proportion between iterations.
TOLERANCE = 1e-3

_PREDICTION_SCHEMA = "lang_pred string, score double, lang_mixture array<struct<lang: string, share: double>>"


@dataclass(frozen=True)
class LanguageProfiles:
    """The log-probability of each n-gram bucket (columns) in each language (rows)."""

    languages: list[str]
    log_probabilities: np.ndarray

    def word_likelihoods(self, words: pa.Array) -> np.ndarray:
        """Return each word's likelihood in each language, relative to its most likely language."""
        buckets, lengths = _hash_ngrams(words)
        starts = lengths_to_offsets(lengths)[:-1]
        log_probs = np.pad(self.log_probabilities, [(0, 0), (0, 1)])
        log_scores = np.stack(
            [np.add.reduceat(row[buckets].sum(axis=0), starts) for row in log_probs],
            axis=1,
        )
        # N-grams of every length cover each character, so average their log-likelihoods instead of summing them.
        return (
            np.exp((log_scores - log_scores.max(axis=1, keepdims=True)) / LONGEST_NGRAM)
            + OUTLIER_WORD_LIKELIHOOD
        )


def fit_language_profiles(docs: DataFrame) -> LanguageProfiles:
    """Fit n-gram profiles on the full text of every document with a `lang`, skipping languages with no letters.

    Each task pre-aggregates its counts, and the result has a fixed size per language regardless of corpus size.
    """

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(lambda: np.zeros(BUCKETS))
        for batch in batches:
            for lang in batch["lang"].unique():
                words = _extract_words_with_letters(
                    batch["text"].filter(pc.equal(batch["lang"], lang))
                )
                buckets, lengths = _hash_ngrams(words.distinct)
                frequencies = np.repeat(
                    np.bincount(words.codes, minlength=len(lengths)).astype(float),
                    lengths,
                )
                for row in buckets:
                    totals[languages.index(lang.as_py())] += np.bincount(
                        row, frequencies, BUCKETS
                    )[:BUCKETS]
        for lang_idx, total in totals.items():
            nonzero = np.flatnonzero(total)
            yield pa.record_batch(
                {
                    "cell": lang_idx * BUCKETS + nonzero,
                    "uses": total[nonzero].astype(np.int64),
                }
            )

    prepare_workers(docs.sparkSession)
    languages = collect_languages(docs)
    partial_counts = (
        docs.select("lang", "text")
        .dropna()
        .mapInArrow(count_ngrams, "cell long, uses long")
    )
    cell_counts = (
        partial_counts.groupBy("cell").agg(F.sum("uses").alias("uses")).toArrow()
    )
    counts = np.zeros((len(languages), BUCKETS))
    counts.flat[cell_counts["cell"].to_numpy()] = cell_counts["uses"].to_numpy()
    nonempty_langs = np.flatnonzero(counts.any(axis=1))
    probs = counts[nonempty_langs] / counts[nonempty_langs].sum(axis=1, keepdims=True)
    log_probs = np.log((1 - UNSEEN_SHARE) * probs + UNSEEN_SHARE / BUCKETS).astype(
        np.float32
    )
    return LanguageProfiles(
        [languages[lang_idx] for lang_idx in nonempty_langs], log_probs
    )


def with_languages(
    docs: DataFrame, profiles: LanguageProfiles, penalty: float = 3.0
) -> DataFrame:
    """Add `lang_mixture`, sorted by descending share, with the top language as `lang_pred` and its share as `score`.

    Each additional language must improve the log-likelihood of an n-word text by `penalty * log(n + 1)`.
    A text that is null or has no letters gets `und` with score 0, as does every text if `profiles` has no
    languages. Ties are broken by language name. Only `text` is read. Existing columns with the output names are
    overwritten, duplicate rows are preserved, and there is no shuffle.
    """

    def predict_languages(texts: pa.Array) -> list[list]:
        mixtures = [[] for _ in texts]
        if profiles.languages:
            words = _extract_words_with_letters(texts)
            likelihoods = profiles.word_likelihoods(words.distinct)
            for mixture, (start, end) in zip(
                mixtures, pairwise(words.bounds), strict=True
            ):
                if start < end:
                    shares = select_mixture(
                        likelihoods.take(words.codes[start:end], axis=0).astype(float),
                        penalty,
                    )
                    mixture += sorted(
                        ((profiles.languages[i], x) for i, x in shares.items()),
                        key=lambda s: -s[1],
                    )
        labels, scores = zip(
            *(mixture[0] if mixture else (UNDETERMINED, 0.0) for mixture in mixtures),
            strict=True
        )
        return [labels, scores, mixtures]

    return with_computed(docs, text_or_empty(), predict_languages, _PREDICTION_SCHEMA)


def select_mixture(likelihoods: np.ndarray, penalty: float) -> dict[int, float]:
    """Return the share of each selected language, given a text's likelihoods by word (rows) and language (columns).

    Languages are added greedily, ranked by their share in the full mixture, until the penalised log-likelihood
    stops improving.
    """
    ranked_langs = np.argsort(-fit_proportions(likelihoods), kind="stable").tolist()
    shares = np.ones(1)
    best_score = np.log(likelihoods[:, ranked_langs[0]]).sum()
    for size in range(2, len(ranked_langs) + 1):
        columns = likelihoods[:, ranked_langs[:size]]
        candidate_shares = fit_proportions(columns)
        score = np.log(columns @ candidate_shares).sum() - (
            size - 1
        ) * penalty * math.log(len(likelihoods) + 1)
        if score <= best_score:
            break
        shares, best_score = candidate_shares, score
    return dict(zip(ranked_langs, shares.tolist(), strict=False))


def fit_proportions(likelihoods: np.ndarray) -> np.ndarray:
    """Estimate the maximum-likelihood proportions of the languages (columns) by expectation-maximisation."""
    n_words, n_languages = likelihoods.shape
    shares = np.full(n_languages, 1 / n_languages)
    while True:
        updated = (
            shares * np.reciprocal(likelihoods.dot(shares)).dot(likelihoods) / n_words
        )
        if max(map(abs, (updated - shares).tolist())) < TOLERANCE:
            return updated
        shares = updated


def _extract_words_with_letters(texts: pa.Array) -> Pieces:
    """Return the lowercased words that contain at least one letter."""
    words = split_words(pc.utf8_lower(texts))
    has_letter = pc.match_substring_regex(words.distinct, r"\pL").to_numpy(
        zero_copy_only=False
    )[words.codes]
    return Pieces(
        words.distinct,
        words.codes[has_letter],
        lengths_to_offsets(has_letter)[words.bounds],
    )


def _hash_ngrams(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return hash buckets by n-gram length (rows) and character position (columns), and each word's padded length.

    Words are padded with a space at both ends, and digits and symbols are replaced by spaces. An n-gram that
    would cross into the next word gets the sentinel value `BUCKETS`.
    """
    characters, lengths = code_points(
        pc.binary_join_element_wise("", words.cast(pa.string()), "", " ")
    )
    characters = map_characters(
        characters, lambda c: ord(c if unicodedata.category(c)[0] in "LM" else " ")
    )
    buckets = np.empty((LONGEST_NGRAM, len(characters)), np.int32)
    ends = lengths_to_offsets(lengths)[1:]
    for end_offset, hashes in enumerate(ngram_hashes(characters, LONGEST_NGRAM)):
        buckets[end_offset, : len(hashes)] = hashes & np.uint64(BUCKETS - 1)
        buckets[end_offset, ends[:, None] - np.arange(1, end_offset + 1)] = BUCKETS
    return buckets, lengths
