"""From raw documents to token ids: filter, deduplicate, decontaminate, redact and encode.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py TABLE_FOLDER OUTPUT_FOLDER

Each stage takes the Spark session, the previous stage's output and the input table directory. All stages except
the last preserve the input schema, including any extra columns. Empty input produces empty output.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct, when

from sprintgauge import build_session
from sprintgauge.llm.byte_bpe import ByteVocabulary, with_token_ids
from sprintgauge.llm.corpus import read_corpus_table
from sprintgauge.llm.decontamination import BenchmarkIndex, drop_contaminated
from sprintgauge.llm.near_duplicates import drop_near_duplicates
from sprintgauge.llm.quality import fit_language_references, with_quality
from sprintgauge.llm.queries import RANK_FILE, tokenizer_file
from sprintgauge.llm.secret_scan import (
    generate_labelled_samples,
    fit_randomness_model,
    redacted,
    with_secrets,
)
from sprintgauge.sources.workspace import stage


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text."""
    scored = with_quality(
        docs.select("text", "lang", struct("*").alias("document")),
        fit_language_references(docs),
    )
    return scored.filter("kept").select("document.*")


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the row with the smallest id in each group."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark table. Rows with null or empty text are kept."""
    return drop_contaminated(
        docs, BenchmarkIndex(read_corpus_table(spark, sf_dir, "benchmark"))
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a marker and recompute `n_chars` for redacted rows. No rows are dropped."""
    model = fit_randomness_model(generate_labelled_samples(docs))
    scanned = with_secrets(docs.select("text", struct("*").alias("document")), model)
    cleaned = scanned.withColumn("text", redacted(col("text"), col("secrets")))
    n_chars = when(size("secrets") > 0, length("text")).otherwise(
        col("document.n_chars")
    )
    document = (
        col("document").withField("text", col("text")).withField("n_chars", n_chars)
    )
    return cleaned.select(document.alias("document")).select("document.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents into `doc_id`, `lang`, `source`, `token_ids` and `n_tokens`. Null text yields no tokens."""
    encoded = with_token_ids(docs, ByteVocabulary.from_file(tokenizer_file(RANK_FILE)))
    return encoded.select(
        "doc_id",
        "lang",
        "source",
        "token_ids",
        size("token_ids").cast("long").alias("n_tokens"),
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("secret_scan", redact_secrets),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result in the shared directory."""
    docs = read_corpus_table(spark, sf_dir)
    for _, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "source", help="the folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the token ids")
    arguments = parser.parse_args()
    run(build_session(), arguments.source).write.parquet(arguments.output)
