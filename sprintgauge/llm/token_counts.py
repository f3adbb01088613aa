"""Exact token counts for a SentencePiece BPE model, skipping BPE merges for most of the text.

Two properties are verified once from the model file. First, no vocabulary entry crosses the start of a run of
spaces, so text can be split there into pre-tokens that encode independently. Second, certain vocabulary
entries encode in isolation as exactly one token. Pre-tokens matching those entries count as 1; only the rest
are BPE-encoded, once per distinct value in each batch.
"""

from dataclasses import dataclass
from functools import cached_property
from os import PathLike
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from sprintgauge.llm.batches import (
    Pieces,
    lengths_to_offsets,
    split_bytes,
    concat_bytes,
    to_python_list,
    sum_segments,
    with_computed,
)
from sprintgauge.llm.corpus import text_or_empty

SPACE_MARK = "\u2581"
# Covers repeated and trailing spaces, a tab, a ligature, a full-width letter and a combining accent.
_NORMALIZATION_PROBE = "A  b\t\ufb01 \uff21 e\u0301 "


@dataclass(frozen=True)
class TokenCounter:
    """A serialized model and the strings verified to encode as a single token."""

    model: bytes
    whole_tokens: pa.Array

    @classmethod
    def from_file(cls, path: str | PathLike) -> "TokenCounter":
        """Load and validate a model file. Raises `ValueError` if the fast path would miscount for this model."""
        model = Path(path).read_bytes()
        processor = SentencePieceProcessor(model_proto=model)
        vocab = [
            processor.id_to_piece(token_id).replace(SPACE_MARK, " ")
            for token_id in range(processor.vocab_size())
        ]
        normalized = processor.normalize(_NORMALIZATION_PROBE).replace(SPACE_MARK, " ")
        if normalized != f" {_NORMALIZATION_PROBE}" or " " not in vocab:
            raise ValueError(
                f"{path} must put one space before a text and leave it otherwise unchanged"
            )
        if any(" " in piece.lstrip(" ") for piece in vocab):
            raise ValueError(
                f"{path} has tokens that reach from one word into the next"
            )
        encoded = _merge(processor, vocab)
        whole_tokens = [
            piece
            for token_id, piece in enumerate(vocab)
            if piece[0] == " " and encoded[token_id] == [token_id]
        ]
        return cls(model, pa.array(whole_tokens, pa.large_string()))

    @cached_property
    def _processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.model)

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each non-null text."""
        pieces = _pre_tokenize(texts)
        needs_encoding = pc.invert(pc.is_in(pieces.distinct, self.whole_tokens))
        encoded = _merge(
            self._processor, to_python_list(pieces.distinct.filter(needs_encoding))
        )
        token_counts = np.ones(len(pieces.distinct), np.int64)
        token_counts[needs_encoding.to_numpy(zero_copy_only=False)] = list(
            map(len, encoded)
        )
        return sum_segments(token_counts[pieces.codes], pieces.bounds)


def with_token_counts(docs: DataFrame, counter: TokenCounter) -> DataFrame:
    """Add or replace `n_tokens`, the token count of the full text excluding BOS and EOS tokens.

    Null or empty text has 0 tokens, and strings such as `<s>` are treated as plain text. Rows are counted
    independently, so duplicates are preserved. No other column is read and no shuffle is required.
    """
    return with_computed(
        docs, text_or_empty(), lambda texts: [counter.count(texts)], "n_tokens long"
    )


def _merge(processor: SentencePieceProcessor, pre_tokens: list[str]) -> list[list[int]]:
    """Encode each pre-token without its first space, since the model prepends one to any non-empty text."""
    encoded = processor.encode(
        [pre_token[1:] for pre_token in pre_tokens], num_threads=1
    )
    space_token_ids = [processor.piece_to_id(SPACE_MARK)]
    return [token_ids or space_token_ids for token_ids in encoded]


def _pre_tokenize(texts: pa.Array) -> Pieces:
    """Prepend a space to each non-empty text and split before each run of spaces."""
    prefixed = pc.utf8_replace_slice(
        pc.replace_substring(texts, SPACE_MARK, " "), 0, 0, " "
    )
    prefixed = pc.if_else(pc.equal(texts, ""), texts, prefixed)
    data = concat_bytes(prefixed)
    text_offsets = lengths_to_offsets(pc.binary_length(prefixed).to_numpy())
    is_space = data == ord(" ")
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
    is_boundary[text_offsets] = True
    split_offsets = np.flatnonzero(is_boundary)
    return Pieces.of(
        split_bytes(data, split_offsets).view(pa.large_string()),
        np.searchsorted(split_offsets, text_offsets),
    )
