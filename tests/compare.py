"""Comparing results with expected rows and with their statement in SQL."""

import math

import duckdb
from pyspark.sql import DataFrame

from sprintgauge.crosscheck import build_crosscheck_sql
from sprintgauge.sources.schemas import SCHEMAS


def collect_sorted_rows(frame: DataFrame, *columns: str) -> list[tuple]:
    """A result's rows as plain tuples, sorted with nulls first."""
    return _sort_rows(frame.select(*columns or frame.columns).collect())


def run_sql(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    """The column names and sorted rows of a DuckDB query over a folder of tables."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(f"{folder}/{table}.parquet").create_view(table)
        result = connection.sql(sql)
        return result.columns, _sort_rows(result.fetchall())


def assert_matches_sql(
    frame: DataFrame, name: str, folder: str, unstated: tuple[str, ...] = ()
) -> list[tuple]:
    """Check a result against the SQL of that name, which states all but the `unstated` columns."""
    columns, expected = run_sql(build_crosscheck_sql(name), folder)
    assert [column for column in frame.columns if column not in unstated] == columns
    assert_same_rows(
        _sort_rows([row[column] for column in columns] for row in frame.collect()),
        expected,
    )
    return expected


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    for found, wanted in zip(actual, expected, strict=False):
        assert _values_match(found, wanted), f"\n   found {found}\nexpected {wanted}"
    assert len(actual) == len(expected)


def _sort_rows(rows) -> list[tuple]:
    return sorted((_normalize_value(tuple(row)) for row in rows), key=_sort_key)


def _normalize_value(value):
    """Structs as tuples, whichever engine they come from."""
    if isinstance(value, dict):
        return _normalize_value(tuple(value.values()))
    if isinstance(value, tuple):
        return tuple(map(_normalize_value, value))
    return list(map(_normalize_value, value)) if isinstance(value, list) else value


def _sort_key(value):
    if isinstance(value, tuple | list):
        return True, [_sort_key(item) for item in value]
    return value is not None, round(value, 6) if isinstance(value, float) else value


def _values_match(found, wanted) -> bool:
    if isinstance(found, tuple | list) and isinstance(wanted, tuple | list):
        return len(found) == len(wanted) and all(map(_values_match, found, wanted))
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted and type(found) is type(wanted)
