"""End-to-end pipeline tests on a corpus with a synthetic case for each stage."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from sprintgauge.llm.byte_bpe import ByteVocabulary, with_decoded_bytes
from sprintgauge.llm.queries import RANK_FILE, tokenizer_file
from sprintgauge.sources.workspace import stage
from tests.compare import collect_sorted_rows
from tests.llm.samples import (
    make_documents_df,
    make_documents_table,
    make_edge_case_documents,
    prose,
)

BENCHMARK_ITEM = prose("item", 30)


@pytest.fixture
def folder(tmp_path):
    """Create a source directory with a one-item benchmark and an empty documents table."""
    pq.write_table(
        pa.table({"item_id": [1], "text": [BENCHMARK_ITEM]}),
        tmp_path / "benchmark.parquet",
    )
    pq.write_table(make_documents_table([]), tmp_path / "documents.parquet")
    return str(tmp_path)


def test_each_stage_handles_its_case_and_preserves_clean_documents(spark, folder):
    clean_texts = {n: prose(n, 200) for n in range(20)} | {None: prose("nameless", 200)}
    # The low-quality text and the password are synthetic test data.
    dirty_texts = {
        100: None,
        101: " ".join(f"{word}$$$" for word in prose("junk").split()),
        102: clean_texts[1],
        103: f"{clean_texts[2]} and one more line",
        104: f"{prose('leak')} {BENCHMARK_ITEM}",
        105: f"{prose('secret')} password=hunter2hunter2 end",
    }
    ids, texts = zip(
        *clean_texts.items(), *dirty_texts.items(), (0, clean_texts[0]), strict=True
    )
    docs, dropped_ids = make_documents_df(spark, list(texts), ids), []
    columns, input_ids = docs.columns, set(ids)
    for _, transform in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = stage(transform(spark, docs, folder))
        output_ids = {row.doc_id for row in docs.select("doc_id").collect()}
        dropped_ids.append(sorted(input_ids - output_ids))
        input_ids = output_ids
    assert dropped_ids == [[100, 101], [102, 103], [104], [], []]

    decoded = with_decoded_bytes(
        docs, ByteVocabulary.from_file(tokenizer_file(RANK_FILE))
    ).collect()
    expected = clean_texts | {105: f"{prose('secret')} password=[SECRET] end"}
    assert len(decoded) == len(expected)
    assert {row.doc_id: row.decoded.decode() for row in decoded} == expected


def test_redaction_preserves_edge_case_rows_and_updates_lengths(spark, folder):
    # The token is a dummy value.
    texts, docs = make_edge_case_documents(spark, "token: madeupvalue")
    rows = collect_sorted_rows(
        corpus_pipeline.redact_secrets(spark, docs, folder),
        "text",
        "n_chars",
        "secrets",
    )
    assert len(rows) == len(texts)
    assert {
        (None, None, "extra"),
        ("", 0, "extra"),
        ("token: [SECRET]", 15, "extra"),
    } <= set(rows)


def test_empty_corpus_returns_no_rows(spark, folder):
    result = corpus_pipeline.run(spark, folder)
    assert (result.columns, result.count()) == (
        ["doc_id", "lang", "source", "token_ids", "n_tokens"],
        0,
    )
