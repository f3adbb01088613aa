"""Byte-level BPE encoding and decoding.

Instead of repeatedly scanning each word for its lowest-rank pair, each task concatenates the distinct words in
its partition and replays the vocabulary's merges over all of them in rank order. An inverted index from token
pairs to their positions means that a merge updates only the positions where it applies and their two
neighbours.
"""

import base64
import heapq
from collections import defaultdict
from collections.abc import Mapping, Sequence
from itertools import count, islice
from os import PathLike
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from sprintgauge.llm.batches import (
    lengths_to_offsets,
    split_bytes,
    gather_segments,
    with_computed,
)
from sprintgauge.llm.corpus import text_or_empty
from sprintgauge.llm.word_splitting import (
    SPLIT_PATTERN,
    WordSplitter,
    build_word_splitter,
)

# A task clears its cache of encoded words once it exceeds this many tokens. Evicted words are re-encoded on demand.
REMEMBERED_TOKENS = 750_000

_NONE = -1
_INDEX_CHUNK_SIZE = 2**17


class ByteVocabulary:
    """A trained byte-level BPE vocabulary. A token's id is its rank, and ranks are contiguous from 0."""

    def __init__(self, ranks: Mapping[bytes, int], split_pattern: str = SPLIT_PATTERN):
        if sorted(ranks.values()) != list(range(len(ranks))) or any(
            bytes([b]) not in ranks for b in range(256)
        ):
            raise ValueError(
                "A vocabulary needs a token for every byte, and ranks without gaps"
            )
        self.ranks = dict(ranks)
        self.split_pattern = split_pattern
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        merges = sorted(
            (ranks[token[:split_pos]] * len(ranks) + ranks[token[split_pos:]], rank)
            for token, rank in ranks.items()
            for split_pos in range(1, len(token))
            if token[:split_pos] in ranks and token[split_pos:] in ranks
        )
        self._pairs, self._merged = np.array(
            [*merges, (len(ranks) ** 2, _NONE)]
        ).T.copy()

    @classmethod
    def from_file(
        cls, path: str | PathLike, split_pattern: str = SPLIT_PATTERN
    ) -> "ByteVocabulary":
        """Load a rank file with one base64-encoded token and its rank per line."""
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, split_pattern
        )

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merged token id for each pair, or -1 if the pair has no merge."""
        pair_keys = left.astype(np.int64) * len(self.ranks) + right
        indices = self._pairs.searchsorted(pair_keys)
        return np.where(self._pairs[indices] == pair_keys, self._merged[indices], _NONE)


def with_token_ids(docs: DataFrame, vocabulary: ByteVocabulary) -> DataFrame:
    """Add or replace `token_ids`, the BPE encoding of the full text.

    Null or empty text yields no tokens, and no special tokens are added. Preserves duplicate rows, reads
    only the text column and does not shuffle.
    """
    encoder = _Encoder(vocabulary, build_word_splitter(vocabulary.split_pattern))
    return with_computed(
        docs,
        text_or_empty(),
        lambda texts: [encoder.encode(texts)],
        "token_ids array<int>",
    )


def with_decoded_bytes(df: DataFrame, vocabulary: ByteVocabulary) -> DataFrame:
    """Add or replace `decoded`, the bytes decoded from `token_ids`.

    The output is binary because a truncated id sequence can end inside a multi-byte character. A null or empty
    array yields empty bytes; an array containing a null or unknown id yields null.
    """
    tokens = sorted(vocabulary.ranks, key=vocabulary.ranks.get)
    token_bytes = np.frombuffer(b"".join(tokens), np.uint8)
    token_offsets = lengths_to_offsets(list(map(len, tokens)))

    def decode(id_lists: pa.ListArray) -> list[pa.Array]:
        ids = id_lists.flatten().fill_null(_NONE).to_numpy()
        list_offsets = lengths_to_offsets(
            id_lists.value_lengths().fill_null(0).to_numpy()
        )
        is_unknown = (ids < 0) | (ids >= len(token_offsets) - 1)
        data, offsets = gather_segments(
            token_bytes, token_offsets, np.where(is_unknown, 0, ids)
        )
        has_unknown_id = (
            np.diff(np.flatnonzero(is_unknown).searchsorted(list_offsets)) > 0
        )
        return [
            split_bytes(data, offsets[list_offsets]).take(
                pa.array(np.arange(len(id_lists)), mask=has_unknown_id)
            )
        ]

    return with_computed(df, col("token_ids"), decode, "decoded binary")


class _Encoder:
    """Per-task BPE encoder that caches encoded words, so each batch replays merges only for uncached words."""

    def __init__(self, vocabulary: ByteVocabulary, splitter: WordSplitter):
        self.vocabulary = vocabulary
        self.splitter = splitter
        self._forget()

    def _forget(self) -> None:
        self.words: defaultdict[str, int] = defaultdict()
        self.ids, self.bounds = np.empty(0, np.int32), np.zeros(1, np.int64)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        if len(self.ids) > REMEMBERED_TOKENS:
            self._forget()
        n_cached = len(self.words)
        self.words.default_factory = count(n_cached).__next__
        codes = [
            np.fromiter(map(self.words.__getitem__, words), np.int32)
            for words in self.splitter.split(texts)
        ]

        ids, offsets = MergeReplay(
            [w.encode() for w in islice(self.words, n_cached, None)], self.vocabulary
        ).run()
        self.ids, self.bounds = np.append(self.ids, ids), np.append(
            self.bounds, len(self.ids) + offsets[1:]
        )

        ids, offsets = gather_segments(self.ids, self.bounds, np.concatenate(codes))
        return pa.ListArray.from_arrays(
            offsets[lengths_to_offsets(list(map(len, codes)))], ids
        )


class MergeReplay:
    """Applies BPE merges in rank order to non-empty words stored as doubly linked lists of tokens.

    Each token is stored at the position of its first byte. An inverted index maps each pending merge's rank to
    its positions. It uses lazy deletion: stale entries are skipped when their rank is popped from the heap.
    """

    def __init__(self, words: Sequence[bytes], vocabulary: ByteVocabulary):
        self.vocabulary = vocabulary
        self.word_bounds = lengths_to_offsets(list(map(len, words)))
        self.whole = np.array(
            [vocabulary.ranks.get(word, _NONE) for word in words], np.int32
        )
        self.tokens = vocabulary.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        positions = np.arange(len(self.tokens), dtype=np.int32)
        self.before = positions - 1
        self.after = positions + 1
        self.before[self.word_bounds[:-1]] = self.after[self.word_bounds[1:] - 1] = (
            _NONE
        )
        self.pending = np.full_like(positions, _NONE)
        self.index: dict[int, bytearray] = {}
        self.ranks: list[int] = []
        for start in range(0, len(positions), _INDEX_CHUNK_SIZE):
            self._index_pairs(positions[start : start + _INDEX_CHUNK_SIZE])

    def run(self) -> tuple[np.ndarray, np.ndarray]:
        """Apply all merges and return the concatenated token ids and per-word offsets."""
        while self.ranks:
            rank = heapq.heappop(self.ranks)
            positions = np.frombuffer(self.index.pop(rank), np.int32).astype(np.intp)
            positions = positions[self.pending[positions] == rank]
            if len(positions):
                self._merge(self._leftmost(np.sort(positions)), rank)
        # A word that is in the vocabulary is encoded as that single token, even if no merge sequence produces it.
        in_vocabulary = self.whole != _NONE
        self.tokens[np.repeat(in_vocabulary, np.diff(self.word_bounds))] = _NONE
        self.tokens[self.word_bounds[:-1][in_vocabulary]] = self.whole[in_vocabulary]
        token_positions = np.flatnonzero(self.tokens != _NONE)
        return self.tokens[token_positions], token_positions.searchsorted(
            self.word_bounds
        )

    def _leftmost(self, positions: np.ndarray) -> np.ndarray:
        """Resolve overlapping pairs, as in `aaaa`, by keeping every other pair starting with the leftmost."""
        overlaps = self.after[positions[:-1]] == positions[1:]
        if not overlaps.any():
            return positions
        indices = np.arange(len(positions))
        run_starts = np.maximum.accumulate(
            np.where(np.append(False, overlaps), 0, indices)
        )
        return positions[(indices - run_starts) % 2 == 0]

    def _merge(self, positions: np.ndarray, rank: int) -> None:
        right_positions = self.after[positions]
        next_positions = self.after[right_positions]
        self.tokens[positions], self.after[positions] = rank, next_positions
        self.tokens[right_positions] = self.pending[right_positions] = self.pending[
            positions
        ] = _NONE
        has_next = next_positions != _NONE
        self.before[next_positions[has_next]] = positions[has_next]
        prev_positions = self.before[positions]
        prev_positions[1:][prev_positions[1:] == positions[:-1]] = _NONE
        self._index_pairs(
            np.concatenate([prev_positions[prev_positions != _NONE], positions])
        )

    def _index_pairs(self, positions: np.ndarray) -> None:
        """Add the mergeable pairs starting at `positions` to the inverted index. Positions must be distinct."""
        positions = positions[self.after[positions] != _NONE]
        ranks = self.vocabulary.merged(
            self.tokens[positions], self.tokens[self.after[positions]]
        )
        self.pending[positions] = ranks
        mergeable = (ranks != _NONE).nonzero()[0]
        if not len(mergeable):
            return
        order = mergeable[ranks[mergeable].argsort()]
        position_buffer = positions[order].astype(np.int32).data
        ranks = ranks[order]
        starts = [0, *((ranks[1:] != ranks[:-1]).nonzero()[0] + 1).tolist()]
        for rank, start, end in zip(
            ranks[starts].tolist(), starts, [*starts[1:], None], strict=True
        ):
            if rank not in self.index:
                self.index[rank] = bytearray()
                heapq.heappush(self.ranks, rank)
            self.index[rank] += position_buffer[start:end]
