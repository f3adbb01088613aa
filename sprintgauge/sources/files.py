"""File system helpers that use the same Hadoop file systems and credentials as Spark."""

import re
from contextlib import closing

from pyspark.sql import SparkSession


def find_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths under a folder that match a glob pattern, or an empty list if the folder is missing."""
    file_system, glob = _resolve_hadoop_path(spark, f"{escape_glob(folder)}/{pattern}")
    return sorted(
        status.getPath().toString() for status in file_system.globStatus(glob) or ()
    )


def escape_glob(path: str) -> str:
    """Escape glob characters in a path, for APIs that would otherwise expand them."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def is_folder(spark: SparkSession, location: str) -> bool:
    """Return whether a location exists and is a folder."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.isDirectory(path)


def make_folder(spark: SparkSession, location: str) -> None:
    """Create a folder and its parents if they do not exist."""
    file_system, path = _resolve_hadoop_path(spark, location)
    file_system.mkdirs(path)


def get_size_bytes(spark: SparkSession, location: str) -> int:
    """Return the total size in bytes of all files under a location."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.getContentSummary(path).getLength()


def to_uri(spark: SparkSession, location: str) -> str:
    """Convert a location to a fully qualified URI that resolves the same way on every node."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toUri().toASCIIString()


def write_text_atomic(spark: SparkSession, folder: str, name: str, text: str) -> None:
    """Create a new text file atomically by writing a temporary file and renaming it."""
    file_system, temp_path = _resolve_hadoop_path(spark, f"{folder}/_DRAFT{name}")
    with closing(file_system.create(temp_path, False)) as stream:
        stream.write(text.encode())
    if not file_system.rename(
        temp_path, _resolve_hadoop_path(spark, f"{folder}/{name}")[1]
    ):
        raise OSError(f"Could not create {name} in {folder}")


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small text file into a string."""
    file_system, path = _resolve_hadoop_path(spark, location)
    with closing(file_system.open(path)) as stream:
        return stream.readAllBytes().decode()


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
