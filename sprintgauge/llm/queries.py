"""Reports that apply each corpus operator to a full table in a data directory, returning one row per document.

Large outputs such as token ids are reported as digests, which is enough to compare two runs or two tools.
"""

import os
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    sha2,
    transform,
)

from sprintgauge.llm.batches import lengths_to_offsets, split_bytes, with_computed
from sprintgauge.llm.byte_bpe import ByteVocabulary, with_decoded_bytes, with_token_ids
from sprintgauge.llm.corpus import in_fold, read_corpus_table, text_or_empty
from sprintgauge.llm.decontamination import BenchmarkIndex, with_contamination
from sprintgauge.llm.language_id import fit_language_profiles, with_languages
from sprintgauge.llm.language_model import score_documents
from sprintgauge.llm.near_duplicates import SimilarityConfig, near_duplicate_components
from sprintgauge.llm.quality import fit_language_references, with_quality
from sprintgauge.llm.secret_scan import (
    generate_labelled_samples,
    fit_randomness_model,
    with_secrets,
)
from sprintgauge.llm.sharding import assign_shards, record_size
from sprintgauge.llm.token_counts import TokenCounter, with_token_counts

PIECE_MODEL = "piece_bpe_32k.model"
RANK_FILE = "byte_bpe_50k.tiktoken"


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path to a vocabulary file in `tokenizer_dir`, which defaults to `$TOKENIZER_DIR`."""
    if not (base_dir := tokenizer_dir or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(f"Give the folder that holds {name}, or set TOKENIZER_DIR")
    return Path(base_dir, name)


def near_duplicate_report(
    spark: SparkSession, data_dir: str, similarity_percent: int = 85
) -> DataFrame:
    """Report each document's near-duplicate component and whether it is kept after deduplication."""
    return near_duplicate_components(
        read_corpus_table(spark, data_dir), SimilarityConfig(similarity_percent)
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality metrics and filter result, using references fitted on the same corpus."""
    docs = read_corpus_table(spark, data_dir)
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    divergence_cols = ["diverges", "nearest_lang", "class_distance", "word_distance"]
    return with_quality(docs, fit_language_references(docs)).select(
        "doc_id", *metric_cols, "base_failed", "kept", *divergence_cols
    )


def token_count_report(
    spark: SparkSession,
    data_dir: str,
    context_tokens: int = 4096,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Report each document's length in bytes and tokens, and whether it exceeds the model's context window."""
    counter = TokenCounter.from_file(tokenizer_file(PIECE_MODEL, tokenizer_dir))
    return with_token_counts(read_corpus_table(spark, data_dir), counter).select(
        "doc_id",
        octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > context_tokens).alias("over_limit"),
    )


def encoding_report(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report digests of each document's token ids (packed as little-endian 32-bit integers) and decoded bytes."""

    def pack_token_ids(token_ids: pa.ListArray) -> list[pa.Array]:
        return [
            split_bytes(
                token_ids.flatten().to_numpy().astype("<u4"),
                4 * lengths_to_offsets(token_ids.value_lengths().to_numpy()),
            )
        ]

    vocabulary = ByteVocabulary.from_file(tokenizer_file(RANK_FILE, tokenizer_dir))
    round_trip_df = with_decoded_bytes(
        with_token_ids(read_corpus_table(spark, data_dir), vocabulary), vocabulary
    )
    return with_computed(
        round_trip_df, col("token_ids"), pack_token_ids, "packed binary"
    ).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        sha2("packed", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the spans of secrets in each document. `base_sha256` covers pattern matches, not model detections.

    Each span covers the full match, so an assignment's span runs from its name to the end of its value.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        return array_join(
            transform(
                secrets, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    docs = read_corpus_table(spark, data_dir)
    pattern_kinds = ("assign", "access", "hex")
    return with_secrets(
        docs,
        fit_randomness_model(generate_labelled_samples(docs)),
        whole_assignments=True,
    ).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in pattern_kinds
        ),
        sha2(format_spans(filter_by_kind(*pattern_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        F.size(filter_by_kind("random")).cast("long").alias("n_random"),
    )


def likelihood_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's log10 probability under an n-gram model trained on 80% of the corpus."""
    scores = score_documents(read_corpus_table(spark, data_dir), ~in_fold(1))
    return scores.withColumn("trained", ~col("trained")).withColumnRenamed(
        "trained", "held_out"
    )


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's primary language and its proportion, using profiles fitted on 80% of the corpus."""
    docs = read_corpus_table(spark, data_dir)
    is_held_out = in_fold(0)
    return with_languages(
        docs, fit_language_profiles(docs.filter(~is_held_out))
    ).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "lang_pred",
        "score",
        array_join("lang_mixture.lang", ",").alias("languages"),
    )


def shard_report(spark: SparkSession, data_dir: str, n_shards: int = 16) -> DataFrame:
    """Report each document's shard assignment, with shards ordered by id and balanced by byte size.

    Adding a shard moves every boundary under size-balanced sharding, so `grown_shard` is always null.
    """
    size = record_size().alias("size")
    checksum = crc32(text_or_empty()).alias("text_crc32")
    records = read_corpus_table(spark, data_dir).select(
        "doc_id", size, checksum, lit("bytes").alias("law")
    )
    return assign_shards(records, n_shards, size=col("size")).withColumn(
        "grown_shard", lit(None).cast("int")
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains benchmark items, along with the match count and the closest match."""
    index = BenchmarkIndex(read_corpus_table(spark, data_dir, "benchmark"))
    return with_contamination(
        read_corpus_table(spark, data_dir).select("doc_id", "text"), index
    ).drop("text")
