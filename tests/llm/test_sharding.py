"""Tests for shard assignment against a cumulative sum computed in plain Python."""

from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq

from sprintgauge.llm.queries import shard_report
from sprintgauge.llm.sharding import assign_shards, write_shards
from tests.compare import collect_sorted_rows
from tests.llm.samples import make_documents_df, make_edge_case_documents, prose

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def expected_shard_slots(sizes, n_shards):
    """Return the expected (shard, slot) of each row, given the row sizes."""
    assignments = []
    row_counts = Counter()
    offset = 0
    total = sum(sizes)
    for size in sizes:
        shard = (2 * offset + size) * n_shards // (2 * total)
        assignments.append((shard, row_counts[shard]))
        row_counts[shard] += 1
        offset += size
    return assignments


def test_sample_corpus_shards_are_ordered_by_id_and_balanced_by_bytes(
    spark, corpus, corpus_texts, configure
):
    configure(NO_COALESCE_CONF)
    sizes = [len(text.encode()) + 1 for text in corpus_texts.values()]
    rows = collect_sorted_rows(
        shard_report(spark, corpus), "doc_id", "size", "shard", "slot"
    )
    assert [row[1:] for row in rows] == [
        (size, *assignment)
        for size, assignment in zip(sizes, expected_shard_slots(sizes, 16), strict=True)
    ]
    for shard in range(16):
        assert abs(
            sum(row[1] for row in rows if row[2] == shard) - sum(sizes) / 16
        ) <= max(sizes)


def test_edge_case_rows_keep_columns_and_get_unique_slots(spark, configure):
    configure(NO_COALESCE_CONF)
    texts, docs = make_edge_case_documents(spark, *map(prose, range(50)))
    rows = collect_sorted_rows(
        assign_shards(docs, 40), "shard", "slot", "size", "doc_id", "text", "key"
    )
    assert Counter(row[4:] for row in rows) == Counter(
        (text, "extra") for text in texts
    )
    assert [row[:2] for row in rows] == expected_shard_slots(
        [len((row[4] or "").encode()) + 1 for row in rows], 40
    )
    assert [row[3] for row in rows] == [None, -5, -5, *range(len(texts) - 3)]


def test_distributes_duplicate_rows_across_all_shards(spark, configure):
    configure(NO_COALESCE_CONF)
    sharded = assign_shards(make_documents_df(spark, ["same"] * 300, [1] * 300), 3)
    assert collect_sorted_rows(sharded, "shard", "slot") == [
        (shard, slot) for shard in range(3) for slot in range(100)
    ]


def test_writes_small_shard_as_one_file_in_slot_order(spark, output):
    write_shards(
        assign_shards(make_documents_df(spark, ["text"] * 6, [5, 3, 1, 0, 2, 4]), 2),
        output,
    )
    files = sorted(Path(output).glob("shard=*/*.parquet"))
    assert [pq.ParquetFile(file).read()["doc_id"].to_pylist() for file in files] == [
        [0, 1, 2],
        [3, 4, 5],
    ]


def test_writes_large_shard_with_multiple_tasks_in_slot_order(spark, output, configure):
    configure(NO_COALESCE_CONF)
    write_shards(
        assign_shards(make_documents_df(spark, ["text"] * 200, range(199, -1, -1)), 1),
        output,
    )
    files = sorted(Path(output).glob("shard=0/*.parquet"))
    assert len(files) > 1
    assert [
        n for file in files for n in pq.ParquetFile(file).read()["doc_id"].to_pylist()
    ] == list(range(200))


def test_empty_input_returns_no_shards(spark):
    assert assign_shards(make_documents_df(spark, []), 4).isEmpty()
