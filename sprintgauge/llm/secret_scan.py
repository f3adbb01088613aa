"""Secret detection and redaction using only Spark SQL functions.

Three regex patterns detect secrets with a recognizable format. To detect other keys, every long token is scored
by two character-level Markov models, one for random strings and one for ordinary identifiers, and is flagged
as a secret if the log-likelihood ratio favours the random model.
"""

import json
import math
import string
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_prepend,
    col,
    concat,
    concat_ws,
    crc32,
    exists,
    explode,
    format_string,
    from_json,
    greatest,
    initcap,
    inline,
    isnotnull,
    length,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    reverse,
    right,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    translate,
    unhex,
    upper,
    when,
    xxhash64,
    zip_with,
)

from sprintgauge.llm.corpus import text_or_empty
from sprintgauge.llm.expressions import let, prefix_scan

# Secret kinds in tie-break order, and their detection patterns.
KINDS = ("assign", "access", "hex", "random")
ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
MIN_ASSIGNED_LENGTH = 8
ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{12,}"
HEX_STRING_PATTERN = "[0-9a-f]{32,}"
LONG_TOKEN_PATTERN = "[A-Za-z0-9+/_-]{20,}"

# Characters allowed in a long token, grouped by class.
CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    "+/_-",
)
# Interpolation weight of the class-level transition probability. It ensures that a word from a language unseen
# in training still scores as less random than a string with a case change or digit at every position.
CLASS_SHARE = 0.4

_ASCII = 128


@dataclass(frozen=True)
class RandomnessModel:
    """Log2 likelihood ratios (random string vs. identifier) for each transition between two ASCII codes.

    A token is classified as random if the mean over its transitions is at least `min_bits`.
    """

    log_ratios: list[list[float]]
    min_bits: float = 0.6

    def bits(self, token: Column) -> Column:
        """Return the mean log-likelihood ratio per transition for an ASCII token of two or more characters."""
        lookup_table = from_json(
            lit(json.dumps(self.log_ratios)), "array<array<double>>"
        )

        def mean_log_ratio(codes: Column) -> Column:
            num_transitions = size(codes) - 1
            indices = sequence(lit(1), num_transitions)
            return (
                aggregate(
                    indices,
                    lit(0.0),
                    lambda acc, i: acc + lookup_table[codes[i - 1]][codes[i]],
                )
                / num_transitions
            )

        return let(transform(split(token, ""), F.ascii), mean_log_ratio)


def fit_randomness_model(samples: DataFrame) -> RandomnessModel:
    """Fit both Markov models on the `sample` and `is_random` columns, ignoring rows where either is null.

    Both labels must be present; otherwise the returned model detects nothing.
    """
    bigram = explode(
        regexp_extract_all("sample", lit("(?=([A-Za-z0-9+/_-]{2}))"), 1)
    ).alias("step")
    counts = {True: Counter(), False: Counter()}
    for row in (
        samples.select("is_random", bigram)
        .dropna()
        .groupBy("is_random", "step")
        .count()
        .collect()
    ):
        counts[row["is_random"]][tuple(row["step"])] = row["count"]
    log_ratios = [[0.0] * _ASCII for _ in range(_ASCII)]
    if all(counts.values()):
        random_probs = _estimate_transition_probabilities(counts[True])
        identifier_probs = _estimate_transition_probabilities(counts[False])
        for (first, second), probability in random_probs.items():
            log_ratios[ord(first)][ord(second)] = round(
                math.log2(probability / identifier_probs[first, second]), 4
            )
    return RandomnessModel(log_ratios)


def generate_labelled_samples(
    docs: DataFrame, sample_documents: int = 1000, samples_per_document: int = 20
) -> DataFrame:
    """Generate training rows for `fit_randomness_model` from a corpus with no labelled secrets.

    Identifiers are built from corpus words in common naming styles, and random strings from hash digests
    in common key alphabets. The sample is bounded: about `sample_documents` documents are selected
    by hashing their id, and each yields at most `samples_per_document` rows per label.
    """
    num_buckets = max(1, math.ceil(docs.count() / sample_documents))
    phrase_pattern = (
        r"(?<![\w+/])[A-Z]?[a-z]{1,30}(?:\W{1,5}[A-Z]?[a-z]{1,30}){2}(?![\w+/])"
    )
    phrases = F.slice(
        regexp_extract_all(text_or_empty(), lit(phrase_pattern), 0),
        1,
        samples_per_document,
    )
    sampled_phrases = docs.filter(
        pmod(xxhash64("doc_id"), lit(num_buckets)) == 0
    ).select(explode(phrases).alias("phrase"))
    digest = sha2("phrase", 256).alias("digest")
    seeds = sampled_phrases.distinct().select(
        split(lower("phrase"), r"\W+").alias("words"), digest
    )

    def build_labelled_sample(styles: list[Column], is_random: bool) -> Column:
        style_index = pmod(F.hash("digest"), lit(len(styles)))
        return struct(
            array(*styles)[style_index].alias("sample"),
            lit(is_random).alias("is_random"),
        )

    identifier = build_labelled_sample(
        _identifier_styles(col("words"), crc32("digest").cast("string")), False
    )
    return seeds.select(
        inline(
            array(identifier, build_labelled_sample(_key_styles(col("digest")), True))
        )
    )


def with_secrets(
    docs: DataFrame, model: RandomnessModel, whole_assignments: bool = False
) -> DataFrame:
    """Add a `secrets` array of (`kind`, `start`, `end`) spans, with zero-based, end-exclusive code point offsets.

    Spans are sorted by start, then kind. Matches of one kind are leftmost and non-overlapping; different kinds
    may overlap. An `assign` span covers the assigned value, which is the part to redact; with `whole_assignments`
    it starts at the name, such as `password`. A `random` span is dropped if it is contained in another span.
    Null or empty text has no spans. An existing `secrets` column is replaced, duplicate rows are preserved,
    and no shuffle is required.
    """

    def meets_min_length(value: Column) -> Column:
        return length(value) >= MIN_ASSIGNED_LENGTH

    text = text_or_empty()
    candidate_spans = concat(
        _find_match_spans(
            text,
            "assign",
            ASSIGNMENT_PATTERN,
            meets_min_length,
            group=2,
            whole_match=whole_assignments,
        ),
        _find_match_spans(text, "access", ACCESS_KEY_PATTERN),
        _find_match_spans(text, "hex", HEX_STRING_PATTERN),
        _find_match_spans(
            text,
            "random",
            LONG_TOKEN_PATTERN,
            lambda token: model.bits(token) >= model.min_bits,
        ),
    )

    def drop_contained_random_spans(spans: Column) -> Column:
        def to_secret_or_null(span: Column, preceding_end: Column) -> Column:
            secret = struct(
                *(span[name].alias(name) for name in ("kind", "start", "end"))
            )
            return when(
                (span["kind"] != "random") | (span["end"] > preceding_end), secret
            )

        return F.filter(
            zip_with(spans, _max_preceding_end(spans), to_secret_or_null), isnotnull
        )

    return docs.withColumn(
        "secrets", let(sort_array(candidate_spans), drop_contained_random_spans)
    )


def redacted(text: Column, secrets: Column, marker: str = "[SECRET]") -> Column:
    """Replace each secret, or each group of overlapping secrets, with `marker`. Null text stays null."""

    def redact_spans(spans: Column) -> Column:
        def build_segment(span: Column, preceding_end: Column) -> Column:
            prefix_with_marker = concat(
                text.substr(preceding_end + 1, span["start"] - preceding_end),
                lit(marker),
            )
            return when(span.isNull(), substr(text, preceding_end + 1)).when(
                span["start"] >= preceding_end, prefix_with_marker
            )

        segments = zip_with(spans, _max_preceding_end(spans), build_segment)
        return when(size(spans) > 0, array_join(segments, "")).otherwise(text)

    return let(secrets, redact_spans)


def _max_preceding_end(spans: Column) -> Column:
    """Return the maximum end offset of the spans before each span, followed by the overall maximum."""
    return prefix_scan(array_prepend(spans["end"], 0), greatest)


def _find_match_spans(
    text: Column,
    kind: str,
    pattern: str,
    predicate: Callable[[Column], Column] = isnotnull,
    group: int = 0,
    whole_match: bool = False,
) -> Column:
    """Return the spans of captured values that satisfy `predicate`, or of their full matches if `whole_match` is set.

    The capture group must end where the match ends. Spark does not expose match positions, so end offsets are
    computed as a cumulative sum of gap and match lengths.
    """

    def build_span(matched_text: Column, end: Column) -> Column:
        start = (end - length(matched_text)).alias("start")
        rank = lit(KINDS.index(kind)).alias("rank")
        return struct(start, rank, lit(kind).alias("kind"), end.alias("end"))

    def locate_matches(values: Column) -> Column:
        matches = regexp_extract_all(text, lit(pattern), 0) if group else values
        gaps = F.slice(split(text, pattern), 1, size(values))
        end_offsets = prefix_scan(
            zip_with(gaps, matches, lambda gap, match: length(gap) + length(match))
        )
        candidate_spans = zip_with(
            matches if whole_match else values, end_offsets, build_span
        )
        spans = F.filter(candidate_spans, lambda _, i: predicate(values[i]))
        return when(exists(values, predicate), spans).otherwise(array())

    return let(regexp_extract_all(text, lit(pattern), group), locate_matches)


def _estimate_transition_probabilities(
    transition_counts: Counter,
) -> dict[tuple[str, str], float]:
    """Estimate character transition probabilities, interpolated with class-level probabilities."""
    char_to_class = {
        character: members for members in CHARACTER_CLASSES for character in members
    }
    char_totals = Counter()
    class_totals = Counter()
    class_transitions = Counter()
    for (first, second), count in transition_counts.items():
        char_totals[first] += count
        class_totals[char_to_class[first]] += count
        class_transitions[char_to_class[first], char_to_class[second]] += count

    def estimate_probability(first: str, second: str) -> float:
        source_class = char_to_class[first]
        target_class = char_to_class[second]
        class_prob = (
            (class_transitions[source_class, target_class] + 1)
            / (class_totals[source_class] + len(CHARACTER_CLASSES))
            / len(target_class)
        )
        char_prob = (transition_counts[first, second] + class_prob) / (
            char_totals[first] + 1
        )
        return CLASS_SHARE * class_prob + (1 - CLASS_SHARE) * char_prob

    return {
        (first, second): estimate_probability(first, second)
        for first in char_to_class
        for second in char_to_class
    }


def _identifier_styles(words: Column, digits: Column) -> list[Column]:
    pascal_case = array_join(transform(words, initcap), "")
    return [
        array_join(words, ""),
        initcap(array_join(words, "")),
        upper(array_join(words, "")),
        pascal_case,
        concat(words[2], pascal_case, right(digits, lit(2))),
        array_join(words, "_"),
        upper(array_join(words, "_")),
        concat_ws("-", words, right(digits, lit(4))),
        concat_ws("/", words[0], digits.substr(2, 4), words[1], words[2]),
        concat_ws("-", digits.substr(2, 3), reverse(digits)),
        format_string("__%s__/%s----%s", words[0], words[1], words[2]),
    ]


def _key_styles(hex_digest: Column) -> list[Column]:
    base64 = F.base64(unhex(hex_digest))
    alphanumeric = translate(base64, "+/=", "")
    return [
        hex_digest.substr(1, 40),
        upper(hex_digest.substr(1, 40)),
        base64,
        translate(base64, "+/", "-_"),
        alphanumeric,
        upper(alphanumeric),
        lower(alphanumeric),
    ]
