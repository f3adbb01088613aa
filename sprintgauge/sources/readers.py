"""Read input tables from any Spark source and validate them against their declared schemas."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from os import PathLike

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import (
    DataType,
    IntegralType,
    NullType,
    NumericType,
    StructField,
    StructType,
    TimestampType,
)

from sprintgauge.functions.dates import to_utc_ntz
from sprintgauge.sources import files
from sprintgauge.sources.schemas import DATE, DOUBLE, SCHEMAS, TEXT, TIMESTAMP_NTZ
from sprintgauge.sources.tables import StoredTable


class SchemaError(ValueError):
    """Raised when an input table or declared column is missing, or a column has an incompatible type."""


@dataclass(frozen=True)
class TableSource:
    """The location, format and read options of one table.

    Attributes:
        location: a path, or a catalog table name if `format` is 'table'. Not required for connectors that
            take their target from `options`, such as JDBC.
        format: 'table' or any format that Spark can read.
        options: reader options for that format.
        column_map: maps each declared column that differs in the source to its source column name or an
            expression that computes it.
    """

    location: str | None = None
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    column_map: Mapping[str, str | Column] = field(default_factory=dict)


# A folder, a mapping keyed by table name, or a list of sources searched in order until one has the table.
# In a folder, a table is stored as `<table>.parquet`, or as `<table>` if it was written by one of the jobs.
type Source = str | PathLike | Mapping[str, DataFrame | TableSource] | Sequence[Source]


def resolve_table_source(
    spark: SparkSession, source: Source, table: str
) -> DataFrame | TableSource:
    """Look up a table in a source, raising `SchemaError` if it is missing."""
    table_source = _find_table_source(spark, source, table)
    if table_source is None:
        searched = sorted(source) if isinstance(source, Mapping) else source
        raise SchemaError(
            f"This job needs the table {table}, which is not in {searched}"
        )
    return table_source


def read_table(spark: SparkSession, source: Source, table: str) -> DataFrame:
    """Read an input table with its declared schema. Any `SchemaError` is raised before data is processed."""
    table_source = resolve_table_source(spark, source, table)
    if isinstance(table_source, TableSource):
        table_source = map_columns(
            load(spark, table_source, SCHEMAS[table]), table_source.column_map
        )
    return conform_to_schema(table_source, table)


def read_snapshots(spark: SparkSession, source: Source) -> DataFrame:
    """Read the snapshot fact table: the state of each issue per sprint and extraction."""
    return read_table(spark, source, "issue_snapshots")


def read_capacity_plan(spark: SparkSession, source: Source) -> DataFrame:
    """Read the capacity plan: story point capacity per person and sprint."""
    return read_table(spark, source, "capacity_plan")


def load(
    spark: SparkSession, source: TableSource, declared_schema: StructType
) -> DataFrame:
    """Load a table with its source column names. CSV and JSON use the declared types instead of schema inference."""
    reader = spark.read.options(**source.options)
    if source.format == "table":
        return reader.table(source.location)
    if source.format in ("csv", "json"):
        source_names = {
            name: column
            for name, column in source.column_map.items()
            if isinstance(column, str)
        }
        types = {
            source_names.get(column.name, column.name): column.dataType
            for column in declared_schema
        }
        has_header = (
            source.format == "csv"
            and str(source.options.get("header")).lower() == "true"
        )
        names = reader.csv(source.location).columns if has_header else types
        reader = reader.schema(
            StructType([StructField(name, types.get(name, TEXT)) for name in names])
        )
        reader = reader.option("mode", source.options.get("mode", "FAILFAST"))
    return reader.format(source.format).load(source.location)


def map_columns(df: DataFrame, column_map: Mapping[str, str | Column]) -> DataFrame:
    """Add declared columns from the source column names or expressions in `column_map`."""
    expressions = {
        name: col(column) if isinstance(column, str) else column
        for name, column in column_map.items()
    }
    return df.withColumns(expressions) if expressions else df


def conform_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Select a table's declared columns in schema order and cast them to their declared types."""
    declared = {column.name: column.dataType for column in SCHEMAS[table]}
    actual = {column.name: column.dataType for column in df.schema}
    if missing := [name for name in declared if name not in actual]:
        raise SchemaError(f"{table} lacks the columns {', '.join(missing)}")
    if list(actual.items()) == list(declared.items()):
        return df
    return df.select(
        *(
            _cast_column(table, name, actual[name], declared[name]).alias(name)
            for name in declared
        )
    )


def _find_table_source(
    spark: SparkSession, source: Source, table: str
) -> DataFrame | TableSource | None:
    if isinstance(source, Mapping):
        return source.get(table)
    if not isinstance(source, str | PathLike):
        return next(
            (
                result
                for candidate in source
                if (result := _find_table_source(spark, candidate, table)) is not None
            ),
            None,
        )
    if files.find_paths(spark, str(source), f"{table}.parquet"):
        return TableSource(f"{source}/{table}.parquet")
    stored_table = StoredTable(spark, f"{source}/{table}")
    return stored_table.read() if stored_table.latest() else None


def _cast_column(table: str, name: str, actual: DataType, declared: DataType) -> Column:
    if declared == TIMESTAMP_NTZ and isinstance(actual, TimestampType):
        return to_utc_ntz(col(name))
    if (
        actual.simpleString() == declared.simpleString()
        or isinstance(actual, NullType)
        or (actual == DATE and declared == TIMESTAMP_NTZ)
        or (isinstance(actual, NumericType) and declared in (DOUBLE, TEXT))
        or (isinstance(actual, IntegralType) and isinstance(declared, IntegralType))
    ):
        return col(name).cast(declared)
    raise SchemaError(
        f"{table}.{name} is {actual.simpleString()}, but must be {declared.simpleString()}"
    )
