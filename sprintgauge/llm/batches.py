"""Vectorized Arrow and NumPy helpers for processing size-limited text batches in Spark tasks."""

import sys
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 * 2**20

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def prepare_workers(spark: SparkSession) -> None:
    """Pickle this package by value so it ships with tasks, and cap the Arrow batch size unless already configured.

    Intermediate arrays take about 20x a batch's text size, so Spark's default would exhaust a small executor's memory.
    """
    cloudpickle.register_pickle_by_value(sys.modules[__package__])
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


def with_computed(
    df: DataFrame,
    source: Column,
    compute: Callable[[pa.Array], Sequence],
    schema_ddl: str,
) -> DataFrame:
    """Add the columns declared in `schema_ddl` using an Arrow UDF, replacing any with the same names.

    `compute` takes a batch of `source` values and returns one array per output column.
    """
    prepare_workers(df.sparkSession)
    schema = StructType.fromDDL(schema_ddl)
    fields = list(to_arrow_type(schema))

    @arrow_udf(schema)
    def compute_batch(batch: pa.Array) -> pa.Array:
        # Python workers are reused across jobs, and Arrow's memory pool would otherwise retain its peak allocation.
        pa.default_memory_pool().release_unused()
        arrays = [
            pa.array(values, field.type)
            for values, field in zip(compute(batch), fields, strict=True)
        ]
        return pa.StructArray.from_arrays(arrays, fields=fields)

    result = compute_batch(source)
    return df.withColumns({name: result[name] for name in schema.names})


@dataclass(frozen=True)
class Pieces:
    """A batch of texts split into pieces (e.g. words), dictionary-encoded so each distinct piece is processed once.

    Attributes:
        distinct: the dictionary of unique pieces.
        codes: all pieces in order, as indices into `distinct`.
        bounds: offsets into `codes`; text i consists of `codes[bounds[i]:bounds[i + 1]]`.
    """

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, pieces: pa.Array, offsets: np.ndarray) -> "Pieces":
        encoded = pieces.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    @property
    def lengths(self) -> np.ndarray:
        """The number of pieces in each text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each piece belongs to."""
        return lengths_to_segment_ids(self.lengths)

    def distinct_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct piece, deterministic across machines."""
        return np.fromiter(
            map(
                xxhash.xxh3_64_intdigest,
                to_python_list(self.distinct.cast(pa.binary())),
            ),
            np.uint64,
        )


def split_words(texts: pa.Array) -> Pieces:
    """Split non-null texts into words on ASCII whitespace."""
    return drop_blank_pieces(pc.ascii_split_whitespace(texts))


def drop_blank_pieces(piece_lists: pa.ListArray) -> Pieces:
    """Drop pieces that are empty or contain only ASCII whitespace, and dictionary-encode the rest."""
    pieces = piece_lists.flatten()
    is_blank = pc.or_(pc.equal(pc.binary_length(pieces), 0), pc.ascii_is_space(pieces))
    offsets = lengths_to_offsets(piece_lists.value_lengths().to_numpy())
    blank_indices = np.flatnonzero(is_blank.to_numpy(zero_copy_only=False))
    return Pieces.of(
        pieces.filter(pc.invert(is_blank)),
        offsets - np.searchsorted(blank_indices, offsets),
    )


def to_python_list(values: pa.Array) -> list:
    """Convert a string or binary array to a Python list. Converting via NumPy is 10x faster than `to_pylist`."""
    return values.to_numpy(zero_copy_only=False).tolist()


def concat_bytes(texts: pa.Array) -> np.ndarray:
    """Concatenate non-null texts into a single byte array."""
    return np.frombuffer(
        b"".join(to_python_list(texts.cast(pa.large_binary()))), np.uint8
    )


def split_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split a byte array into byte strings at the given offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of non-null texts and the code point count of each text."""
    utf32_bytes = "".join(to_python_list(texts)).encode("utf-32-le")
    return np.frombuffer(utf32_bytes, np.uint32), pc.utf8_length(texts).to_numpy()


def map_characters(characters: np.ndarray, convert: Callable[[str], int]) -> np.ndarray:
    """Map code points through a lookup table, calling `convert` once per distinct character."""
    lookup = np.zeros(characters.max(initial=0) + 1, np.uint32)
    lookup[characters] = 1
    distinct_code_points = np.flatnonzero(lookup)
    lookup[distinct_code_points] = [
        convert(chr(code_point)) for code_point in distinct_code_points
    ]
    return lookup[characters]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment id of each element, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def sum_segments(counts: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integer counts in each segment defined by `offsets`."""
    return np.diff(lengths_to_offsets(counts)[offsets])


def gather_segments(
    values: np.ndarray, offsets: np.ndarray, segment_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate `values[offsets[i]:offsets[i + 1]]` for each segment id i, returning the values and new offsets."""
    starts = offsets[segment_ids]
    lengths = offsets[segment_ids + 1] - starts
    new_offsets = lengths_to_offsets(lengths)
    indices = np.repeat((starts - new_offsets[:-1]).astype(np.int32), lengths)
    indices += np.arange(len(indices), dtype=np.int32)
    return values[indices], new_offsets


def ngram_hashes(symbols: np.ndarray, max_n: int) -> Iterator[np.ndarray]:
    """Yield the 64-bit hashes of all n-grams for each n from 1 to `max_n`. Symbols must be unsigned integers."""
    hashes = np.ones(len(symbols) + 1, np.uint64)
    for offset in range(max_n):
        hashes = (hashes[:-1] + symbols[offset:]) * _ODD_MULTIPLIER
        hashes ^= hashes >> np.uint64(32)
        yield hashes
