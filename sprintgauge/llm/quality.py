"""Quality filters that reject documents that do not resemble prose in any of the corpus's languages.

Each language has two reference histograms: one for character classes and one for its most frequent words.
Documents are compared with them by Jensen-Shannon distance. Short texts have noisy histograms, so texts below a
minimum length fail without comparison, and thresholds are relaxed by the sampling noise expected for each length.
"""

import math
import unicodedata
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, xxhash64

from sprintgauge.llm.batches import (
    Pieces,
    code_points,
    map_characters,
    drop_blank_pieces,
    prepare_workers,
    sum_segments,
    split_words,
    with_computed,
)
from sprintgauge.llm.corpus import collect_languages, text_or_empty
from sprintgauge.sources.workspace import stage

CHARACTER_CLASSES = (
    "lower",
    "upper",
    "uncased",
    "digit",
    "space",
    "stop",
    "symbol",
    "punctuation",
    "other",
)
# Explicitly listed characters take precedence. All others are classified by Unicode category.
_LISTED_CHARACTERS = {"space": " \t\n\x0b\x0c\r", "stop": ".,", "symbol": "#*$%&|<>"}
_CATEGORIES = {
    "Ll": "lower",
    "Lu": "upper",
    "L": "uncased",
    "M": "uncased",
    "N": "digit",
    "P": "punctuation",
}

REPEAT_WINDOW = 3
# A text whose duplicates exceed this fraction of the corpus is counted only once when fitting the references.
MASS_DUPLICATE_SHARE = 0.001

# Reserved bin names. Each contains a space, so it cannot collide with a word bin.
_ALL_DOCUMENTS_BIN = "all documents"
_CLASS_BINS = [f"class {name}" for name in CHARACTER_CLASSES]
_BinWeights = Iterator[tuple[str, float]]
_QUALITY_METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "nearest_lang string, class_distance double, word_distance double, diverges boolean"
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the quality filters. Distances range from 0 to 1.

    Attributes:
        min_words: minimum word count. Shorter documents fail and are excluded from the references.
        max_repeat_percent: maximum percentage of a document's words that may be part of a repeated word trigram.
        max_class_distance: maximum distance between a long document's character class histogram and the reference.
        max_word_distance: maximum distance between a long document's common word histogram and the reference.
        common_word_share: minimum relative frequency in a language for a word to get its own bin. Others share one.
        min_reference_documents: number of documents of at least `min_words` required to fit a language's reference.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_class_distance: float = 0.3
    max_word_distance: float = 0.3
    common_word_share: float = 0.004
    min_reference_documents: int = 10


DEFAULT_RULES = QualityRules()


@dataclass(frozen=True)
class LanguageReference:
    """A language's mean character class and common word distributions. The last word bin covers all other words."""

    class_shares: np.ndarray
    words: list[str]
    word_shares: np.ndarray


def fit_language_references(
    docs: DataFrame, rules: QualityRules = DEFAULT_RULES
) -> dict[str, LanguageReference]:
    """Fit a reference for each `lang` by averaging over its documents with at least `rules.min_words` words.

    Documents are weighted equally and a mass-duplicated text counts as one document, so very long or heavily
    duplicated low-quality text cannot dominate the reference. Pass trusted documents if available.

    Common words are found exactly in two passes, without shuffling the full vocabulary. A common word gets at
    least half of the required weight from batches where its frequency exceeds half the threshold, so the first
    pass collects a bounded set of candidates and the second counts them.
    """

    def find_candidate_words(
        lang: str, texts: pa.Array, words: Pieces, weights: np.ndarray
    ) -> _BinWeights:
        frequencies = _weighted_word_frequencies(words, weights)
        is_common = frequencies > weights.sum() * rules.common_word_share / 2
        yield from zip(
            words.distinct.filter(is_common).to_pylist(),
            frequencies[is_common],
            strict=True,
        )
        yield _ALL_DOCUMENTS_BIN, weights.sum()

    def compute_histograms(
        lang: str, texts: pa.Array, words: Pieces, weights: np.ndarray
    ) -> _BinWeights:
        bins = _assign_word_bins(words, candidates[lang])
        class_counts = _class_counts(texts)
        yield from zip(
            candidates[lang],
            np.bincount(bins, _weighted_word_frequencies(words, weights)),
            strict=False,
        )
        yield from zip(
            _CLASS_BINS,
            weights / np.maximum(class_counts.sum(axis=1), 1) @ class_counts,
            strict=True,
        )

    weighted_docs = _with_duplicate_weights(docs)
    languages = collect_languages(docs)
    candidate_weights = _sum_bin_weights(
        weighted_docs,
        languages,
        find_candidate_words,
        rules,
        rules.common_word_share / 2,
    )
    candidates = {
        lang: sorted(bin_weights.keys() - {_ALL_DOCUMENTS_BIN})
        for lang, bin_weights in candidate_weights.items()
    }
    references = {}
    for lang, bin_weights in _sum_bin_weights(
        weighted_docs, languages, compute_histograms, rules
    ).items():
        doc_count = candidate_weights[lang].get(_ALL_DOCUMENTS_BIN, 0)
        if doc_count >= max(rules.min_reference_documents, 1):
            common_words = [
                word
                for word in candidates[lang]
                if bin_weights[word] >= doc_count * rules.common_word_share
            ]
            class_shares = (
                np.array([bin_weights[name] for name in _CLASS_BINS]) / doc_count
            )
            word_shares = (
                np.array([bin_weights[word] for word in common_words]) / doc_count
            )
            references[lang] = LanguageReference(
                class_shares,
                common_words,
                np.append(word_shares, max(1 - word_shares.sum(), 0)),
            )
    return references


def with_quality(
    docs: DataFrame,
    references: Mapping[str, LanguageReference],
    rules: QualityRules = DEFAULT_RULES,
) -> DataFrame:
    """Add quality metrics over each full text and a `kept` flag, replacing any columns with the same names.

    `base_failed` flags texts that are too short or repetitive, including null and empty texts, which have no words.
    `diverges` flags texts that exceed a distance threshold even for the best-fitting reference (`nearest_lang`),
    so an incorrect or null `lang` is tolerated. A document is kept if neither flag is set. Only the base rules
    apply when a document's `lang` has no reference or `references` is empty. Duplicate rows are preserved and no
    shuffle is required.
    """
    metrics_df = with_computed(
        docs,
        text_or_empty(),
        lambda texts: _compute_quality_metrics(texts, references, rules),
        _QUALITY_METRICS_SCHEMA,
    )
    n_words = col("n_words")
    base_failed = (n_words < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    diverges = col("diverges") & (
        col("lang").isNull() | col("lang").isin(list(references))
    )
    return metrics_df.withColumns(
        {
            "diverges": diverges,
            "base_failed": base_failed,
            "kept": ~base_failed & ~diverges,
        }
    )


def jensen_shannon_distance(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Return the Jensen-Shannon distance (0 to 1) between each histogram row and a reference distribution."""

    def entropy(probabilities: np.ndarray) -> np.ndarray:
        return -(
            probabilities * np.log2(np.where(probabilities > 0, probabilities, 1))
        ).sum(axis=-1)

    observed = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    return np.sqrt(
        np.clip(
            entropy((observed + reference) / 2)
            - (entropy(observed) + entropy(reference)) / 2,
            0,
            1,
        )
    )


def _with_duplicate_weights(docs: DataFrame) -> DataFrame:
    """Return `lang`, `text` and a `weight` that downweights mass-duplicated texts.

    There are fewer than 1 / MASS_DUPLICATE_SHARE such texts, so their counts are safe to broadcast.
    """
    texts = docs.select(
        "lang", "text", xxhash64("lang", "text").alias("digest")
    ).dropna()
    duplicate_counts = stage(
        texts.groupBy("digest")
        .count()
        .filter(col("count") > max(1, MASS_DUPLICATE_SHARE * docs.count()))
    )
    weight = 1 / coalesce("count", lit(1))
    return texts.join(broadcast(duplicate_counts), "digest", "left").select(
        "lang", "text", weight.alias("weight")
    )


def _sum_bin_weights(
    weighted_docs: DataFrame,
    languages: list[str],
    compute_bin_weights: Callable[[str, pa.Array, Pieces, np.ndarray], _BinWeights],
    rules: QualityRules,
    min_share: float | None = None,
) -> dict[str, dict[str, float]]:
    """Sum per-batch `compute_bin_weights` results by language and bin, optionally dropping bins below `min_share`."""

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch["lang"].unique().to_pylist():
                lang_batch = batch.filter(pc.equal(batch["lang"], lang))
                words = split_words(lang_batch["text"])
                weights = lang_batch["weight"].to_numpy() * (
                    words.lengths >= max(rules.min_words, 1)
                )
                bins, bin_weights = zip(
                    *compute_bin_weights(lang, lang_batch["text"], words, weights),
                    strict=True,
                )
                yield pa.record_batch(
                    {
                        "lang": [lang] * len(bins),
                        "bin": bins,
                        "mass": np.array(bin_weights, float),
                    }
                )

    prepare_workers(weighted_docs.sparkSession)
    partial_sums = weighted_docs.mapInArrow(
        aggregate_batches, "lang string, bin string, mass double"
    )
    totals = partial_sums.groupBy("lang", "bin").agg(
        F.round(F.sum("mass"), 6).alias("mass")
    )
    if min_share:
        totals = stage(totals)
        thresholds = totals.filter(col("bin") == _ALL_DOCUMENTS_BIN).select(
            "lang", (col("mass") * min_share).alias("floor")
        )
        totals = totals.join(broadcast(thresholds), "lang").filter(
            col("mass") >= col("floor")
        )
    weights_by_lang = {lang: {} for lang in languages}
    for row in totals.collect():
        weights_by_lang[row.lang][row.bin] = row.mass
    return weights_by_lang


def _weighted_word_frequencies(words: Pieces, weights: np.ndarray) -> np.ndarray:
    """Return the weighted sum of each distinct word's relative frequencies across texts."""
    return np.bincount(
        words.codes, np.repeat(weights / np.maximum(words.lengths, 1), words.lengths)
    )


def _assign_word_bins(words: Pieces, common_words: list[str]) -> np.ndarray:
    """Map each distinct word to its index in `common_words`, or to a final out-of-vocabulary bin."""
    return (
        pc.index_in(words.distinct, pa.array(common_words, words.distinct.type))
        .fill_null(len(common_words))
        .to_numpy()
    )


def _compute_quality_metrics(
    texts: pa.Array, references: Mapping[str, LanguageReference], rules: QualityRules
) -> list:
    words = split_words(texts)
    class_counts = _class_counts(texts)
    return [
        words.lengths,
        class_counts.sum(axis=1) - class_counts[:, CHARACTER_CLASSES.index("space")],
        class_counts[:, CHARACTER_CLASSES.index("symbol")],
        _count_duplicate_lines(texts),
        _count_repeated_words(words),
        *_compare_to_references(words, class_counts, references, rules),
    ]


def _compare_to_references(
    words: Pieces,
    class_counts: np.ndarray,
    references: Mapping[str, LanguageReference],
    rules: QualityRules,
) -> list:
    """Return each text's nearest language, its class and word distances, and whether either exceeds its threshold."""
    if not references:
        return [*[[None] * len(class_counts)] * 3, [False] * len(class_counts)]
    doc_indices = words.owners
    distances = []
    distance_ratios = []
    for reference in references.values():
        n_bins = len(reference.word_shares)
        word_counts = np.bincount(
            doc_indices * n_bins
            + _assign_word_bins(words, reference.words)[words.codes],
            minlength=len(class_counts) * n_bins,
        )
        word_counts = word_counts.reshape(-1, n_bins)
        class_distance = jensen_shannon_distance(class_counts, reference.class_shares)
        word_distance = jensen_shannon_distance(word_counts, reference.word_shares)
        distances.append((class_distance, word_distance))
        class_limit = _adjust_limit_for_sample_size(
            rules.max_class_distance, class_counts
        )
        word_limit = _adjust_limit_for_sample_size(rules.max_word_distance, word_counts)
        distance_ratios.append(
            (class_distance / class_limit, word_distance / word_limit)
        )
    exceeds_limit = np.max(distance_ratios, axis=1) > 1
    diverges = exceeds_limit.all(axis=0)
    nearest = np.where(
        exceeds_limit & ~diverges, np.inf, np.sum(distance_ratios, axis=1)
    ).argmin(axis=0)
    class_distance, word_distance = np.array(distances)[
        nearest, :, np.arange(len(class_counts))
    ].T
    is_too_short = words.lengths < max(rules.min_words, 1)
    result_columns = [
        pa.array(values, mask=is_too_short)
        for values in (
            np.array(list(references))[nearest],
            class_distance,
            word_distance,
        )
    ]
    return [*result_columns, diverges & ~is_too_short]


def _adjust_limit_for_sample_size(limit: float, counts: np.ndarray) -> np.ndarray:
    """Relax a distance threshold by the expected divergence of a same-sized sample drawn from the reference."""
    noise = (counts.shape[1] - 1) / (
        8 * math.log(2) * np.maximum(counts.sum(axis=1), 1)
    )
    return np.sqrt(limit**2 + noise)


def _class_counts(texts: pa.Array) -> np.ndarray:
    """Count characters by text (rows) and character class (columns)."""
    characters, lengths = code_points(texts)
    class_ids = map_characters(
        characters,
        lambda character: CHARACTER_CLASSES.index(_classify_character(character)),
    )
    class_ids_by_text = np.split(class_ids, np.cumsum(lengths)[:-1])
    return np.array(
        [
            np.bincount(ids, minlength=len(CHARACTER_CLASSES))
            for ids in class_ids_by_text
        ]
    )


def _classify_character(character: str) -> str:
    for class_name, class_characters in _LISTED_CHARACTERS.items():
        if character in class_characters:
            return class_name
    category = unicodedata.category(character)
    return _CATEGORIES.get(category) or _CATEGORIES.get(category[0], "other")


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    """Count the non-blank lines in each text that duplicate an earlier line."""
    lines = drop_blank_pieces(pc.split_pattern(texts, "\n"))
    distinct_line_keys = np.unique(lines.codes * np.int64(len(texts)) + lines.owners)
    return lines.lengths - np.bincount(
        distinct_line_keys % len(texts), minlength=len(texts)
    )


def _count_repeated_words(words: Pieces) -> np.ndarray:
    """Count the words covered by an n-gram that occurs more than once in the same text."""
    doc_indices = words.owners
    starts = np.flatnonzero(
        doc_indices[: 1 - REPEAT_WINDOW] == doc_indices[REPEAT_WINDOW - 1 :]
    )
    ngram_ids = doc_indices[starts]
    # Extend the n-grams one word at a time, pruning any that become unique within their text.
    for offset in range(REPEAT_WINDOW):
        _, ngram_ids = np.unique(
            ngram_ids * len(words.distinct) + words.codes[starts + offset],
            return_inverse=True,
        )
        is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[is_repeated]
        ngram_ids = ngram_ids[is_repeated]
    is_covered = np.zeros(len(doc_indices), bool)
    is_covered[starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return sum_segments(is_covered, words.bounds)
