"""Corpus table reader and DataFrame helpers shared by several operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit

# Broadcast threshold for rows with a few fixed-width columns: about 50 MB as a hash table.
MAX_BROADCAST_ROWS = 1_000_000
# Models store one profile per language, so a `lang` column with higher cardinality is rejected.
MAX_LANGUAGES = 256


def read_corpus_table(
    spark: SparkSession, corpus_dir: str, table: str = "documents"
) -> DataFrame:
    """Read the `documents`, `benchmark` or `conversations` table."""
    return spark.read.parquet(f"{corpus_dir}/{table}.parquet")


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by the empty string."""
    return coalesce(col("text").cast("string"), lit(""))


def in_fold(fold: int, n_folds: int = 5) -> Column:
    """Return whether `doc_id` hashes to the given fold. A null id belongs to no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def with_join_hint(df: DataFrame, n_rows: int) -> DataFrame:
    """Mark a narrow DataFrame as the build side of a join: broadcast if small, otherwise shuffle hash.

    Both strategies avoid sorting the other side, which holds the texts.
    """
    return df.hint("broadcast" if n_rows <= MAX_BROADCAST_ROWS else "shuffle_hash")


def collect_languages(docs: DataFrame) -> list[str]:
    """Return the sorted distinct non-null `lang` values. Raises `ValueError` if there are over `MAX_LANGUAGES`."""
    lang_rows = (
        docs.select("lang").dropna().distinct().orderBy("lang").take(MAX_LANGUAGES + 1)
    )
    if len(lang_rows) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} distinct values")
    return [row.lang for row in lang_rows]
