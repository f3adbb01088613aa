"""Tests for input readers and output table guarantees."""

from datetime import UTC, date, datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, col, count, lit, lower, xxhash64

from sprintgauge import SchemaError, TableSource
from sprintgauge.operators.joins import LiteralKeyList, KeyList
from sprintgauge.sources import keyed_table
from sprintgauge.sources.keyed_table import TOMBSTONE_COLUMN, KeyedTable
from sprintgauge.sources.readers import read_capacity_plan, read_snapshots
from sprintgauge.sources.tables import VERSION_COLUMN, PartitionedTable, StoredTable
from sprintgauge.sources.workspace import resolve_output_folder, get_shared_folder
from tests.builders import make_plan_row, make_snapshot
from tests.compare import collect_sorted_rows


def test_missing_column_fails_fast(spark, messy):
    with pytest.raises(SchemaError, match="capacity_plan lacks the columns manager"):
        read_capacity_plan(
            spark, {"capacity_plan": read_capacity_plan(spark, messy).drop("manager")}
        )


def test_type_mismatch_fails_fast(spark, messy):
    snapshots_df = read_snapshots(spark, messy).withColumn("labels", lit("ux, docs"))
    with pytest.raises(
        SchemaError, match="issue_snapshots.labels is string, but must be array<string>"
    ):
        read_snapshots(spark, {"issue_snapshots": snapshots_df})


def test_missing_table_error_includes_table_name(spark):
    with pytest.raises(SchemaError, match="needs the table capacity_plan"):
        read_capacity_plan(spark, {})


def test_casts_numeric_story_points_and_timezone_aware_timestamps(spark, tables):
    source_df = read_snapshots(
        spark, tables(issue_snapshots=[make_snapshot()])
    ).withColumns(
        {"story_points": lit(0.5), "created": lit(datetime(2025, 5, 1, 7, tzinfo=UTC))}
    )
    snapshots_df = read_snapshots(spark, {"issue_snapshots": source_df})
    assert collect_sorted_rows(snapshots_df, "story_points", "created") == [
        ("0.5", datetime(2025, 5, 1, 7))
    ]


@pytest.mark.parametrize("file_format", ["csv", "json", "orc"])
def test_reads_non_parquet_formats_with_column_mapping(
    spark, tables, output, file_format
):
    plan_df = read_capacity_plan(
        spark,
        tables(
            capacity_plan=[
                make_plan_row("007", "R&D, 1", capacity=7.5),
                make_plan_row(capacity=None),
            ]
        ),
    )
    source_df = plan_df.select(*reversed(plan_df.columns)).withColumnRenamed(
        "member_id", "staff_no"
    )
    source_df.write.format(file_format).option("header", "true").save(output)
    source = TableSource(
        output, file_format, {"header": "true"}, column_map={"member_id": "staff_no"}
    )
    assert collect_sorted_rows(
        read_capacity_plan(spark, {"capacity_plan": source})
    ) == collect_sorted_rows(plan_df)


def test_reads_catalog_table_with_derived_column(spark, tables):
    read_capacity_plan(spark, tables(capacity_plan=[make_plan_row()])).drop(
        "director"
    ).createOrReplaceTempView("team_plan")
    source = TableSource(
        "team_plan", "table", column_map={"director": lower("manager")}
    )
    assert collect_sorted_rows(
        read_capacity_plan(spark, {"capacity_plan": source}), "director"
    ) == [("m1",)]


def test_column_map_derives_missing_ingestion_columns(spark, tables):
    rows = [make_snapshot(), make_snapshot(), make_snapshot(status="Done")]
    extract_df = read_snapshots(spark, tables(issue_snapshots=rows)).drop(
        "snapshot_id", "loaded_at"
    )
    extract_df.createOrReplaceTempView("extracts")
    derived_columns = {"snapshot_id": xxhash64("*"), "loaded_at": "execution_timestamp"}
    snapshots_df = read_snapshots(
        spark,
        {
            "issue_snapshots": TableSource(
                "extracts", "table", column_map=derived_columns
            )
        },
    )
    assert snapshots_df.select("snapshot_id", "loaded_at").distinct().count() == 2


def test_output_defaults_to_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in resolve_output_folder(spark, None)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    session = SimpleNamespace(
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
        conf={},
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(session)


def test_replace_and_append(spark, tmp_path):
    location = str(tmp_path / "odd [name], 100%")
    table = StoredTable(spark, location)
    table.replace(spark.range(0, 2))
    first_version_df = table.read()
    table.replace(spark.range(2, 3))
    table.append(spark.range(3, 4), label="batch/1")
    table.append(spark.range(4, 5), label="batch/1")
    assert collect_sorted_rows(StoredTable(spark, location).read()) == [(2,), (3,)]
    assert collect_sorted_rows(first_version_df) == [(0,), (1,)]
    assert table.labels() == ["batch/1"]


def test_failed_write_preserves_committed_data(spark, output):
    table = StoredTable(spark, output)
    table.replace(spark.range(1))
    with pytest.raises(SparkRuntimeException, match="stopped"):
        table.replace(
            spark.range(8).filter(assert_true(col("id") < 7, "stopped").isNull())
        )
    spark.range(5, 9).write.parquet(f"{output}/table_version=3")
    assert collect_sorted_rows(table.read()) == [(0,)]
    table.append(spark.range(1, 2))
    assert collect_sorted_rows(table.read()) == [(0,), (1,)]


def test_writes_preserve_unrelated_files(spark, tmp_path):
    unrelated_file = Path(tmp_path, "note.txt")
    unrelated_file.write_text("keep")
    table = StoredTable(spark, str(tmp_path))
    table.replace(spark.range(1))
    table.replace(spark.range(2))
    assert (unrelated_file.read_text(), table.read().count()) == ("keep", 2)


def test_unwritten_table_reads_as_empty_only_with_declared_schema(spark, output):
    assert collect_sorted_rows(StoredTable(spark, output, "id long").read()) == []
    with pytest.raises(FileNotFoundError):
        StoredTable(spark, output).read()


def test_replace_partitions_overwrites_or_clears_only_listed_partitions(spark, output):
    may_1, may_2, may_3 = (date(2025, 5, day) for day in (1, 2, 3))
    table = PartitionedTable(spark, output, "day date, n int", ["day"])
    df = spark.createDataFrame([(may_1, 1), (may_2, 2), (may_3, 3)], table.schema)
    table.replace_partitions(df, [[may_1], [may_2], [may_3]])
    table.replace_partitions(
        spark.createDataFrame([(may_2, 20)], table.schema), [[may_2], [may_3]]
    )
    assert collect_sorted_rows(table.read()) == [(may_1, 1), (may_2, 20)]


def test_keyed_table_records_only_changes_and_compacts_writes(
    spark, output, monkeypatch
):
    monkeypatch.setattr(keyed_table, "MAX_LIVE_WRITES", 2)
    schema = "team string, name string, n int"
    table = KeyedTable(spark, output, schema, ["team", "name"])
    table.upsert(
        spark.createDataFrame(
            [("a", "same", None), ("a", "up", 1), ("a", "gone", 1), ("b", "x", 1)],
            schema,
        )
    )
    incoming_rows = [("a", "new", 3), ("a", "same", None), ("a", "up", None)]
    team_a_df = spark.createDataFrame(incoming_rows, schema)
    table.reconcile(team_a_df, KeyList(team_a_df, "team"))
    assert collect_sorted_rows(table.read()) == [*incoming_rows, ("b", "x", 1)]
    changes_df = table.read_unmerged().filter(col(VERSION_COLUMN) == 2)
    assert collect_sorted_rows(changes_df, "name", TOMBSTONE_COLUMN) == [
        ("gone", True),
        ("new", False),
        ("up", False),
    ]

    table.upsert(team_a_df)
    assert collect_sorted_rows(table.read_unmerged(), *table.columns) == [
        *incoming_rows,
        ("b", "x", 1),
    ]


def test_single_key_update_reads_writes_and_compacts_only_its_bucket(
    spark, output, configure, monkeypatch
):
    monkeypatch.setattr(keyed_table, "MAX_LIVE_WRITES", 1)
    configure({keyed_table.BUCKETS_CONF_KEY: "5"})
    df = spark.range(100).select(col("id").cast("string").alias("key"), "id")
    table = KeyedTable(spark, output, df.schema, ["key"])
    table.upsert(df)
    before = table.log.partitions()

    configure({keyed_table.BUCKETS_CONF_KEY: "3"})
    assert len(table.read(LiteralKeyList(spark, "key", ["7"])).inputFiles()) == 1
    table.upsert(df.filter("id = 7").withColumn("id", -col("id")))
    after = table.log.partitions()
    assert (len(after), sum(after[bucket] != before[bucket] for bucket in after)) == (
        5,
        1,
    )
    assert table.read().agg(count("*"), F.min("id")).first() == (100, -7)
