"""Builders for small test corpora. All text is synthetic."""

import random
import re

import pyarrow as pa
from pyspark.sql.functions import lit

# The syllables and function words of three synthetic languages.
LANGUAGES = {
    "aa": ("ta ri no sen la mi kor du ve pa", "o te an li us"),
    "bb": ("sch ung äch ber keit zu pf ölk ig wen", "der ik om uf ze"),
    "cc": ("по ра ни ст ов ка ли ще ду мя", "и на не то же"),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c",
    "one",
    "  two  spaces  ",
    "no break spaces\u0085and\x1cseparators\x00",
    "Ünïcode ÄÖÜ straße 日本語のテキスト 🙂🙂 é ▁marks▁ ▁",
    "<s> </s> <unk> <|endoftext|> <0x41> it's we'LL 1234567 3.14",
    "a" * 5001 + " " * 99 + "!" * 70,
]

# Names that collide with the operators' output and intermediate columns.
CLASHING_COLUMNS = """
    row node group key size part shard slot count weight digest kept score n_tokens n_words token_ids decoded secrets
    owner item_id similarity block sketch text_hash document words end length trained lang_pred component_id
""".split() + ["odd.name"]


def prose(seed, words=120, lang="aa"):
    """Generate text in a synthetic language, with about one third function words."""
    rng = random.Random(f"{lang}{seed}")
    syllables, function_words = map(str.split, LANGUAGES[lang])

    def generate_word():
        return (
            rng.choice(function_words)
            if rng.random() < 0.35
            else "".join(rng.choices(syllables, k=3))
        )

    return " ".join(
        generate_word() + rng.choice([""] * 12 + [",", "."]) for _ in range(words)
    )


def words_of(text, lower=False):
    if lower:
        text = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_documents_table(texts, ids=None, langs=None):
    return pa.table(
        {
            "doc_id": pa.array(range(len(texts)) if ids is None else ids, pa.int64()),
            "text": pa.array(texts, pa.string()),
            "lang": pa.array(langs or ["aa"] * len(texts), pa.string()),
            "source": pa.nulls(len(texts), pa.string()),
            "n_chars": pa.array(
                [None if text is None else len(text) for text in texts], pa.int64()
            ),
        }
    )


def make_documents_df(spark, texts, ids=None, langs=None):
    """Build a documents DataFrame that includes CLASHING_COLUMNS. IDs default to a sequence from 0."""
    return with_clashing_columns(
        spark.createDataFrame(make_documents_table(texts, ids, langs)).coalesce(2)
    )


def with_clashing_columns(df):
    return df.withColumns(
        {name: lit("extra") for name in CLASHING_COLUMNS if name not in df.columns}
    )


def make_edge_case_documents(spark, *extra_texts):
    """Return edge-case texts and their DataFrame, including a very long text, a duplicate row and a null ID."""
    texts = [
        *EDGE_CASE_TEXTS,
        prose("long", 30_000),
        *extra_texts,
        "said twice",
        "said twice",
        "nameless",
    ]
    return texts, make_documents_df(
        spark, texts, [*range(len(texts) - 3), -5, -5, None], [None] * len(texts)
    )
