"""Versioned output tables with atomic commits. Existing files are never deleted.

Each write goes to a new Parquet folder, `<table>/table_version=<n>`, and becomes visible only once its commit
marker is written, so a job that fails midway leaves the previous version readable. A write may have a label,
such as a batch ID. A write that repeats the latest label is skipped, which makes retries idempotent.
Concurrent writers are not supported.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from sprintgauge.sources import files

VERSION_COLUMN = "table_version"
_COMMIT_MARKER = "_COMMITTED"


@dataclass(frozen=True, order=True)
class Version:
    """A committed write: a full overwrite if `replaces` is true, otherwise an append."""

    number: int
    folder: str
    replaces: bool
    label: str
    marker: str


class VersionedFolder:
    """A storage location with one numbered subfolder per write."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location

    def versions(self) -> list[Version]:
        """Return all committed versions, oldest first."""
        return sorted(self._newest_first())

    def latest(self) -> Version | None:
        """Return the latest committed version without scanning older ones."""
        return next(self._newest_first(), None)

    def live_versions(self) -> list[Version]:
        """Return the versions that make up the current contents: the latest overwrite and all later appends."""
        versions = []
        for version in self._newest_first():
            versions.insert(0, version)
            if version.replaces:
                break
        return versions

    def labels(self) -> list[str]:
        """Return the labels of all committed versions, oldest first."""
        return [version.label for version in self.versions() if version.label]

    def latest_label(self) -> str | None:
        """Return the most recently committed label without scanning older versions."""
        return next(
            (version.label for version in self._newest_first() if version.label), None
        )

    def add_version(
        self, write_fn: Callable[[str], str | None], replaces: bool, label: str = ""
    ) -> None:
        """Call `write_fn` with a new version folder, then commit it. Folders left by failed writes are skipped.

        Any text that `write_fn` returns is stored in the commit marker.
        """
        if label and label == self.latest_label():
            return
        folder = (
            f"{self.location}/{VERSION_COLUMN}={max(self._folders(), default=0) + 1}"
        )
        mode = "replace" if replaces else "append"
        files.write_text_atomic(
            self.spark,
            folder,
            f"{_COMMIT_MARKER}-{mode}-{quote(label, safe='')}",
            write_fn(folder) or "",
        )

    def _folders(self) -> dict[int, str]:
        return {
            int(_parse_partition_value(folder)): folder
            for folder in files.find_paths(
                self.spark, self.location, f"{VERSION_COLUMN}=*"
            )
        }

    def _newest_first(self) -> Iterator[Version]:
        for number, folder in sorted(self._folders().items(), reverse=True):
            for marker in files.find_paths(self.spark, folder, f"{_COMMIT_MARKER}-*"):
                _, mode, label = marker.rpartition("/")[2].split("-", 2)
                yield Version(number, folder, mode == "replace", unquote(label), marker)


class _VersionedParquetTable(VersionedFolder):
    """Base class for versioned Parquet tables. If `schema` is given, a table with no writes reads as empty."""

    def __init__(
        self, spark: SparkSession, location: str, schema: StructType | str | None = None
    ):
        super().__init__(spark, location)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def read_folders(self, folders: Sequence[str]) -> DataFrame:
        """Read the given table folders, with each row's version number in `VERSION_COLUMN`."""
        schema = self.schema and StructType(list(self.schema)).add(
            VERSION_COLUMN, "integer"
        )
        if folders:
            paths = [files.escape_glob(folder) for folder in folders]
            return self.spark.read.load(
                paths, "parquet", schema, basePath=self.location
            )
        if schema is None:
            raise FileNotFoundError(f"Nothing has been written to {self.location}")
        return (
            self.spark.range(1)
            .select(lit(None).cast(schema).alias("row"))
            .select("row.*")
            .limit(0)
        )


class StoredTable(_VersionedParquetTable):
    """A table that supports full overwrites and appends."""

    def replace(self, df: DataFrame, label: str = "") -> None:
        """Overwrite the table with `df`."""
        self.add_version(self._in_schema(df).write.parquet, True, label)

    def append(self, df: DataFrame, label: str = "") -> None:
        """Append `df` to the table."""
        self.add_version(self._in_schema(df).write.parquet, False, label)

    def append_new(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Append only the rows whose keys are not already in the table. Keys must be unique and non-null."""
        self.append(self._in_schema(df).join(self.read(), list(keys), "left_anti"))

    def read(self) -> DataFrame:
        """Read the current version of the table. Later writes do not affect the returned DataFrame."""
        return self.read_folders(
            [version.folder for version in self.live_versions()]
        ).drop(VERSION_COLUMN)

    def _in_schema(self, df: DataFrame) -> DataFrame:
        self.schema = self.schema or df.schema
        return df.select(*self.schema.names)


class PartitionedTable(_VersionedParquetTable):
    """A table in which each write overwrites selected partitions, such as run dates, and retains the rest.

    Each commit marker is a manifest listing the folders in that version of the table, one per line and
    relative to the table root. External readers can therefore find the current data from the latest marker.
    Partition values are used as folder names, so they must be dates, numbers or plain words.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType | str,
        partition_by: Sequence[str],
    ):
        super().__init__(spark, location, schema)
        self.partition_by = partition_by

    def replace_partitions(
        self, df: DataFrame, partitions: Iterable[Sequence[object]], label: str = ""
    ) -> None:
        """Atomically truncate the given partitions and append `df`."""
        replaced_partitions = {
            "/".join(map("{}={}".format, self.partition_by, values))
            for values in partitions
        }

        def write_partitions(folder: str) -> str:
            df.select(*self.schema.names).write.partitionBy(*self.partition_by).parquet(
                folder
            )
            for partition in replaced_partitions:
                files.make_folder(self.spark, f"{folder}/{partition}")
            written_paths = files.find_paths(
                self.spark, folder, "/".join(f"{name}=*" for name in self.partition_by)
            )
            retained_entries = [
                entry
                for entry in self._manifest()
                if entry.partition("/")[2] not in replaced_partitions
            ]
            return "\n".join(
                [
                    *retained_entries,
                    *(
                        path[path.rindex(f"{VERSION_COLUMN}=") :]
                        for path in written_paths
                    ),
                ]
            )

        self.add_version(write_partitions, False, label)

    def partitions(self) -> dict[tuple[str, ...], list[str]]:
        """Return the folders of each partition, keyed by its partition values as strings."""
        folders = {}
        for entry in self._manifest():
            folders.setdefault(
                tuple(map(_parse_partition_value, entry.split("/")[1:])), []
            ).append(f"{self.location}/{entry}")
        return folders

    def read(self) -> DataFrame:
        """Read the current version of the table. Later writes do not affect the returned DataFrame."""
        return self.read_folders(list(chain(*self.partitions().values()))).select(
            *self.schema.names
        )

    def _manifest(self) -> list[str]:
        latest = self.latest()
        return files.read_text(self.spark, latest.marker).splitlines() if latest else []


def _parse_partition_value(folder: str) -> str:
    return folder.rpartition("=")[2]
