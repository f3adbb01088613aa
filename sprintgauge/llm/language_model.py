"""Score documents with an n-gram language model of the corpus, evaluated as a weighted backoff automaton.

The model keeps every training n-gram, so it grows with the corpus and is never collected on one machine.
Documents are partitioned into blocks of bounded size, and n-grams into the same number of shards by 64-bit hash:

1. Each block sends its distinct n-grams to their shards, along with their counts in the block's training texts.
2. Each shard sums the counts and returns to every block the corpus totals for the n-grams it requested.
3. Each block builds the part of the automaton reachable from its texts and uses it to score them.

An n-gram is shuffled once per block however frequent it is, so there are no hot keys.

The model uses Dirichlet smoothing from MacKay and Peto, "A hierarchical Dirichlet language model" (1995):
P(w | h) = (c(hw) + a P(w | h')) / (c(h) + a), where h' is h without its first word. An unseen continuation
therefore incurs the backoff factor a / (c(h) + a), which is the weight of h's failure arc.
Unigrams have P(w) = (c(w) + 0.5) / (N + 0.5 (V + 1)), for N training tokens and vocabulary size V.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    when,
    xxhash64,
    zeroifnull,
)

from sprintgauge.llm.batches import (
    lengths_to_offsets,
    ngram_hashes,
    prepare_workers,
    split_words,
)
from sprintgauge.llm.corpus import text_or_empty
from sprintgauge.sources.workspace import stage

# Average amount of text that a task holds in memory at a time.
BLOCK_BYTES = 4 * 2**20
# A block's tokens are split into this many chunks and processed in lockstep, so each step is vectorized.
LANES = 2**15

_ROOT = 0
_END_HASH = np.uint64(0)
_SCORES_SCHEMA = "doc_id long, trained boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


def score_documents(
    docs: DataFrame,
    is_train: Column,
    order: int = 2,
    prior_strength: float = 100.0,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Train on the documents where `is_train` is true, then score all documents.

    Each text is tokenized into ASCII-lowercased words plus an end token; a null or empty text has only the end
    token. Every input row, including duplicates and rows with a null id, produces one row of `doc_id`, `trained`,
    `n_tokens`, `n_known` (tokens seen in training), `train_tokens`, `base_score` (unigram log10 probability) and
    `score` (log10 probability using n-grams of up to `order` tokens). Other columns are ignored. With no training
    text, both scores are 0.
    """
    if order < 1 or prior_strength <= 0:
        raise ValueError("order and prior_strength must be positive")
    prepare_workers(docs.sparkSession)
    trained = is_train.eqNullSafe(True).alias("trained")
    texts = docs.select(
        col("doc_id").cast("long"), trained, text_or_empty().alias("text")
    )
    smoothing = Smoothing(*_count_training_tokens(texts), prior_strength)
    partitioned_texts, n_blocks = _with_blocks(texts, block_bytes)

    def request_counts(block: pa.Table) -> pa.Table:
        ngrams = BlockNgrams(block["text"].combine_chunks(), order)
        return _build_count_requests(
            block["block"][0].as_py(),
            ngrams.keys,
            ngrams.counts(block["trained"].to_numpy()),
            n_blocks,
        )

    def compute_scores(block: pa.Table, responses: pa.Table) -> pa.Table:
        ngrams = BlockNgrams(block["text"].combine_chunks(), order)
        counts = np.empty(len(ngrams.keys))
        counts[ngrams.keys.argsort(kind="stable")] = np.concatenate(
            _decompress_column(responses.sort_by("shard"), "counts")
        )
        return _score_block(block, ngrams, counts, smoothing)

    blocks = partitioned_texts.groupBy("block")
    requests = blocks.applyInArrow(
        request_counts, "block long, shard long, size long, gaps binary, counts binary"
    )
    responses = requests.groupBy("shard").applyInArrow(
        _resolve_count_requests, "block long, shard long, size long, counts binary"
    )
    return blocks.cogroup(responses.groupBy("block")).applyInArrow(
        compute_scores, _SCORES_SCHEMA
    )


@dataclass(frozen=True)
class Smoothing:
    """Converts counts to probabilities using the training token count, vocabulary size and prior strength."""

    tokens: int
    distinct_tokens: int
    prior_strength: float

    def alone(self, count: np.ndarray) -> np.ndarray:
        return (count + 0.5) / (self.tokens + 0.5 * (self.distinct_tokens + 1))

    def in_context(
        self, count: np.ndarray, context_count: np.ndarray, lower_order_prob: np.ndarray
    ) -> np.ndarray:
        return (count + self.prior_strength * lower_order_prob) / (
            context_count + self.prior_strength
        )

    def backoff(self, context_count: np.ndarray) -> np.ndarray:
        return self.prior_strength / (context_count + self.prior_strength)


class BlockNgrams:
    """A block's texts as a single token sequence, with ids starting at 1 for its distinct n-grams.

    An end token is inserted before the first text and after every text, so it also serves as the start token.

    Attributes:
        keys: `keys[i - 1]` is the hash of the n-gram with id i.
        ending: `ending[m][p]` is the id of the m-token n-gram ending at position p. It is 0 (the empty n-gram)
            for m = 0 and where the n-gram would cross into the previous text.
    """

    def __init__(self, texts: pa.Array, order: int):
        words = split_words(pc.ascii_lower(texts))
        self.end_token = len(words.distinct)
        self.lengths = words.lengths + 1
        self.tokens = np.insert(words.codes, words.bounds, self.end_token)
        positions = np.arange(len(self.tokens)) - np.append(
            0, np.repeat(lengths_to_offsets(self.lengths)[:-1], self.lengths)
        )
        token_hashes = np.append(words.distinct_hashes(), _END_HASH)[self.tokens]
        self.keys, self.ending = np.empty(0, np.uint64), np.full(
            (order + 1, len(self.tokens)), _ROOT, np.int32
        )
        for context_length, hashes in enumerate(ngram_hashes(token_hashes, order)):
            ends = np.flatnonzero(positions >= context_length)
            distinct_hashes, inverse = np.unique(
                hashes[ends - context_length], return_inverse=True
            )
            self.ending[context_length + 1, ends] = inverse + len(self.keys) + 1
            self.keys = np.append(self.keys, distinct_hashes)

    def counts(self, text_mask: np.ndarray) -> np.ndarray:
        """Count the occurrences of each key in the texts selected by `text_mask`."""
        token_mask = np.append(False, np.repeat(text_mask, self.lengths))
        return np.bincount(
            self.ending[1:, token_mask].ravel(), minlength=len(self.keys) + 1
        )[1:]


class BackoffAutomaton:
    """The states and arcs of the corpus model that are reachable from one block's texts. Weights are log10.

    Each state is an n-gram context. It has an arc for every token that followed it in training, and a failure
    arc to the same context without its first token. The empty context has an arc for every token.
    """

    def __init__(
        self, ngrams: BlockNgrams, corpus_counts: np.ndarray, smoothing: Smoothing
    ):
        self.order = len(ngrams.ending) - 1
        self.labels = ngrams.end_token + 1
        counts = np.append(0, corpus_counts)
        source, label, self.failure = (
            np.full(len(counts), _ROOT, np.int32) for _ in range(3)
        )
        target = np.arange(len(counts), dtype=np.int32)
        probability = smoothing.alone(counts)
        for n in range(1, self.order + 1):
            ends = np.flatnonzero(ngrams.ending[n])
            ngram_ids = ngrams.ending[n, ends]
            lower_order_ids = ngrams.ending[n - 1]
            context = lower_order_ids[ends - 1]
            suffix = lower_order_ids[ends]
            source[ngram_ids], label[ngram_ids], self.failure[ngram_ids] = (
                context,
                ngrams.tokens[ends],
                suffix,
            )
            if n > 1:
                probability[ngram_ids] = smoothing.in_context(
                    counts[ngram_ids], counts[context], probability[suffix]
                )
            if n == self.order:
                target[ngram_ids] = suffix
        target[label == ngrams.end_token] = target[ngrams.ending[1, 0]]

        arcs = np.flatnonzero((counts > 0) | (source == _ROOT))[1:]
        keys = self._arc_keys(source[arcs], label[arcs])
        sorter = keys.argsort()
        self.arcs = keys[sorter]
        self.targets = target[arcs[sorter]]
        self.weights = np.log10(probability[arcs[sorter]])
        self.failure_weights = np.log10(smoothing.backoff(counts))

    def walk(self, tokens: np.ndarray) -> np.ndarray:
        """Return the weight of each token in a single left-to-right pass.

        A state depends on fewer than `order` tokens, so each lane starts `order - 1` tokens before its chunk.
        It then enters the chunk in the same state in which the previous lane finishes.
        """
        chunk_size = math.ceil(len(tokens) / LANES)
        starts = np.arange(0, len(tokens), chunk_size)
        states, weights = np.full(len(starts), _ROOT), []
        for offset in range(1 - self.order, chunk_size):
            weights.append(
                self._advance(states, tokens.take(starts + offset, mode="clip"))
            )
        return np.stack(weights[self.order - 1 :], axis=1).ravel()[: len(tokens)]

    def _advance(self, states: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Advance each state in place, following failure arcs until an arc matches its token. Returns the weights."""
        weights = np.zeros(len(states))
        pending = np.arange(len(states))
        while len(pending):
            lookup_keys = self._arc_keys(states[pending], tokens[pending])
            # Searching in key order improves cache locality, which is several times faster.
            sorter = lookup_keys.argsort()
            pending = pending[sorter]
            lookup_keys = lookup_keys[sorter]
            arcs = self.arcs.searchsorted(lookup_keys)
            has_arc = self.arcs.take(arcs, mode="clip") == lookup_keys
            matched = pending[has_arc]
            arcs = arcs[has_arc]
            pending = pending[~has_arc]
            weights[matched] += self.weights[arcs]
            states[matched] = self.targets[arcs]
            weights[pending] += self.failure_weights[states[pending]]
            states[pending] = self.failure[states[pending]]
        return weights

    def _arc_keys(self, states: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        return states.astype(np.int64) * self.labels + tokens


def _with_blocks(texts: DataFrame, block_bytes: int) -> tuple[DataFrame, int]:
    """Return the rows with a `block` id that is stable across reads, and the number of blocks.

    Hashing the row is deterministic and needs no staging. If the duplicates of one row would exceed the block
    size, rows are assigned by position instead, which must be staged to stay stable.
    """
    row_hash = xxhash64("doc_id", "text")
    stats = texts.groupBy(row_hash).agg(
        F.sum(octet_length("text") + 1).alias("bytes"), F.count("*").alias("rows")
    )
    dup_bytes = when(col("rows") > 1, col("bytes"))
    total_bytes, max_dup_bytes = stats.agg(
        zeroifnull(F.sum("bytes")), zeroifnull(F.max(dup_bytes))
    ).first()
    n_blocks = max(
        math.ceil(total_bytes / block_bytes),
        texts.sparkSession.sparkContext.defaultParallelism,
    )
    if max_dup_bytes <= block_bytes:
        return texts.withColumn("block", pmod(row_hash, lit(n_blocks))), n_blocks
    return (
        stage(
            texts.withColumn(
                "block", pmod(xxhash64(monotonically_increasing_id()), lit(n_blocks))
            )
        ),
        n_blocks,
    )


def _count_training_tokens(texts: DataFrame) -> tuple[int, int]:
    """Return the total and distinct training token counts."""

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = split_words(pc.ascii_lower(batch["text"]))
            tokens = np.append(words.distinct_hashes(), _END_HASH).view(np.int64)
            yield pa.record_batch(
                {
                    "token": tokens,
                    "uses": np.append(np.bincount(words.codes), len(batch)),
                }
            )

    counts = (
        texts.filter("trained")
        .select("text")
        .mapInArrow(count_tokens, "token long, uses long")
    )
    return tuple(counts.agg(zeroifnull(F.sum("uses")), count_distinct("token")).first())


def _build_count_requests(
    block: int, keys: np.ndarray, counts: np.ndarray, n_shards: int
) -> pa.Table:
    """Build one request row per shard (hash range) that contains any of the keys. Sorted keys are delta-encoded."""
    sorter = keys.argsort(kind="stable")
    shift = np.uint64(32)
    keys, counts = keys[sorter], counts[sorter]
    shard_ids = ((keys >> shift) * np.uint64(n_shards) >> shift).astype(np.int64)
    split_points = np.flatnonzero(np.diff(shard_ids)) + 1
    return pa.table(
        {
            "block": np.full(len(split_points) + 1, block),
            "shard": shard_ids[np.append(0, split_points)],
            "size": np.diff(split_points, prepend=0, append=len(keys)),
            "gaps": [
                _compress_integers(np.diff(part, prepend=np.uint64(0)))
                for part in np.split(keys, split_points)
            ],
            "counts": list(map(_compress_integers, np.split(counts, split_points))),
        }
    )


def _resolve_count_requests(requests: pa.Table) -> pa.Table:
    """Resolve one shard's requests by replacing each block's local counts with the totals across all blocks."""
    keys = np.concatenate(
        [deltas.cumsum() for deltas in _decompress_column(requests, "gaps")]
    )
    _, inverse = np.unique(keys, return_inverse=True)
    totals = np.bincount(
        inverse, np.concatenate(_decompress_column(requests, "counts"))
    )[inverse]
    compressed = list(
        map(
            _compress_integers,
            np.split(totals, lengths_to_offsets(requests["size"].to_numpy())[1:-1]),
        )
    )
    return requests.select(["block", "shard", "size"]).append_column(
        "counts", [compressed]
    )


def _score_block(
    block: pa.Table,
    ngrams: BlockNgrams,
    corpus_counts: np.ndarray,
    smoothing: Smoothing,
) -> pa.Table:
    def sum_per_text(values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values[1:], lengths_to_offsets(ngrams.lengths)[:-1])

    token_counts = corpus_counts[ngrams.ending[1] - 1]
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "trained": block["trained"],
            "n_tokens": ngrams.lengths,
            "n_known": sum_per_text((token_counts > 0).astype(np.int64)),
            "train_tokens": np.full(len(block), smoothing.tokens),
            "base_score": sum_per_text(np.log10(smoothing.alone(token_counts))),
            "score": sum_per_text(
                BackoffAutomaton(ngrams, corpus_counts, smoothing).walk(ngrams.tokens)
            ),
        }
    )


def _compress_integers(numbers: np.ndarray) -> bytes:
    """Byte-shuffle integers and compress them with zstd, so their leading zeros take almost no space."""
    return pa.compress(
        numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes(),
        "zstd",
        asbytes=True,
    )


def _decompress_column(table: pa.Table, column: str) -> list[np.ndarray]:
    return [
        np.frombuffer(pa.decompress(compressed, 8 * size, "zstd"), np.uint8)
        .reshape(8, -1)
        .T.ravel()
        .view("<u8")
        for compressed, size in zip(
            table[column].to_pylist(), table["size"].to_pylist(), strict=True
        )
    ]
