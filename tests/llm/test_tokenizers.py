"""Tests for token counts and byte-level BPE against SentencePiece and tiktoken."""

import hashlib
import random
import struct
import subprocess
import sys
import unicodedata
from collections import Counter

import pyarrow as pa
import pytest
import regex
import tiktoken
from pyspark import cloudpickle
from sentencepiece import SentencePieceProcessor

from sprintgauge.llm import byte_bpe
from sprintgauge.llm.batches import prepare_workers
from sprintgauge.llm.byte_bpe import (
    ByteVocabulary,
    MergeReplay,
    with_decoded_bytes,
    with_token_ids,
)
from sprintgauge.llm.queries import (
    PIECE_MODEL,
    RANK_FILE,
    encoding_report,
    token_count_report,
    tokenizer_file,
)
from sprintgauge.llm.token_counts import TokenCounter, with_token_counts
from tests.compare import collect_sorted_rows
from tests.llm.samples import make_documents_df, make_edge_case_documents

FRAGMENTS = [
    *"   \n\n\t\r'.=-0ae▁\x1c\x85  é日🙂�",
    "the",
    "The",
    "ing",
    "'s",
    "'ll",
    "<s>",
    "aaa",
    "  ",
]


def make_random_texts(count):
    rng = random.Random(5)
    return ["".join(rng.choices(FRAGMENTS, k=rng.randrange(30))) for _ in range(count)]


def make_tiktoken_encoding(vocabulary):
    pattern = vocabulary.split_pattern
    ranks = vocabulary.ranks
    return tiktoken.Encoding(
        "own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def counter():
    return TokenCounter.from_file(tokenizer_file(PIECE_MODEL))


@pytest.fixture(scope="module")
def pieces():
    return SentencePieceProcessor(model_file=str(tokenizer_file(PIECE_MODEL)))


@pytest.fixture(scope="module")
def vocabulary():
    return ByteVocabulary.from_file(tokenizer_file(RANK_FILE))


def test_edge_case_token_counts_match_sentencepiece(spark, counter, pieces):
    texts, docs = make_edge_case_documents(spark, *make_random_texts(2000))
    actual = with_token_counts(docs, counter).select("text", "n_tokens").collect()
    assert Counter(map(tuple, actual)) == Counter(
        (text, len(pieces.encode(text or ""))) for text in texts
    )


def test_whole_tokens_include_only_strings_that_encode_as_themselves(counter):
    whole_tokens = set(counter.whole_tokens.to_pylist())
    assert {" the", " "} <= whole_tokens
    assert not {"<s>", "<0x41>", "ing"} & whole_tokens


def test_sample_corpus_token_counts_match_sentencepiece(
    spark, corpus, corpus_texts, pieces
):
    counts = {doc_id: len(pieces.encode(text)) for doc_id, text in corpus_texts.items()}
    expected = [
        (doc_id, len(corpus_texts[doc_id].encode()), n, n > 4096)
        for doc_id, n in counts.items()
    ]
    assert collect_sorted_rows(token_count_report(spark, corpus)) == expected


@pytest.mark.parametrize("rank_file", [RANK_FILE, "byte_bpe_multi_50k.tiktoken"])
def test_edge_case_encodings_match_tiktoken_and_round_trip(
    spark, rank_file, configure, monkeypatch
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "300"})
    monkeypatch.setattr(byte_bpe, "REMEMBERED_TOKENS", 4000)
    vocabulary = ByteVocabulary.from_file(tokenizer_file(rank_file))
    encode = make_tiktoken_encoding(vocabulary).encode_ordinary
    texts, docs = make_edge_case_documents(spark, *make_random_texts(2000))
    rows = with_decoded_bytes(with_token_ids(docs, vocabulary), vocabulary).collect()
    assert Counter(row.text for row in rows) == Counter(texts)
    for row in rows:
        assert (row.token_ids, row.decoded) == (
            encode(row.text or ""),
            (row.text or "").encode(),
        )


def test_recently_assigned_unicode_letters_and_digits_match_tiktoken(spark, vocabulary):
    unassigned = "".join(
        c
        for c in map(chr, range(sys.maxunicode + 1))
        if unicodedata.category(c) == "Cn"
    )
    phrases = [
        f"a{c}'s 1{c}'ll {c}!" for c in regex.findall(r"[\p{L}\p{N}\uffff]", unassigned)
    ]
    texts = [
        " ".join(phrases[start : start + 500]) for start in range(0, len(phrases), 500)
    ]
    actual = collect_sorted_rows(
        with_token_ids(make_documents_df(spark, texts), vocabulary),
        "doc_id",
        "token_ids",
    )
    assert actual == list(
        enumerate(map(make_tiktoken_encoding(vocabulary).encode_ordinary, texts))
    )


def test_executors_encode_without_this_package_or_tiktoken(
    spark, vocabulary, monkeypatch
):
    prepare_workers(spark)
    monkeypatch.setattr(
        byte_bpe,
        "with_computed",
        lambda df, source, compute, columns: cloudpickle.dumps(compute),
    )
    worker_script = (
        "import pickle, sys, pyarrow; sys.modules.update(sprintgauge=None, tiktoken=None); "
        "print(pickle.load(sys.stdin.buffer)(pyarrow.array(['some text']))[0][0].as_py())"
    )
    stdout = subprocess.check_output(
        [sys.executable, "-c", worker_script], input=with_token_ids(None, vocabulary)
    )
    assert stdout.decode().strip() == str(
        make_tiktoken_encoding(vocabulary).encode_ordinary("some text")
    )


def test_overlapping_pairs_merge_from_the_left_and_never_across_words():
    vocabulary = ByteVocabulary(
        {bytes([b]): b for b in range(256)} | {b"aa": 256, b"aab": 257, b"xyz": 258}
    )
    ids, offsets = MergeReplay(
        [b"aaa", b"a", b"aaaab", b"xyz", b"xyzx"], vocabulary
    ).run()
    assert pa.ListArray.from_arrays(offsets, ids).to_pylist() == [
        [256, 97],
        [97],
        [256, 257],
        [258],
        list(b"xyzx"),
    ]


def test_decodes_unknown_ids_to_null_and_partial_utf8_to_raw_bytes(spark, vocabulary):
    lead_byte_id = make_tiktoken_encoding(vocabulary).encode_single_token(b"\xc3")
    df = spark.createDataFrame(
        enumerate([None, [], [lead_byte_id], [0, 10**6], [-1], [None]]),
        "n int, token_ids array<int>",
    )
    decoded = collect_sorted_rows(
        with_decoded_bytes(df.coalesce(1), vocabulary), "n", "decoded"
    )
    assert [data for _, data in decoded] == [b"", b"", b"\xc3", None, None, None]


def test_sample_corpus_digests_match_tiktoken(spark, corpus, corpus_texts, vocabulary):
    encode = make_tiktoken_encoding(vocabulary).encode_ordinary
    expected = []
    for doc_id, text in corpus_texts.items():
        ids = encode(text)
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (struct.pack(f"<{len(ids)}I", *ids), text.encode())
        )
        expected.append((doc_id, len(ids), *digests))
    assert collect_sorted_rows(encoding_report(spark, corpus)) == expected


@pytest.mark.parametrize("texts", [[], [None], ["", ""]])
def test_empty_or_null_input_returns_no_tokens(spark, counter, vocabulary, texts):
    docs_with_counts = with_token_counts(make_documents_df(spark, texts), counter)
    result = with_decoded_bytes(
        with_token_ids(docs_with_counts, vocabulary), vocabulary
    )
    assert collect_sorted_rows(result, "n_tokens", "token_ids", "decoded") == [
        (0, [], b"")
    ] * len(texts)
