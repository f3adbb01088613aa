"""Pre-tokenize text into words that a byte-level tokenizer encodes independently."""

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken

from sprintgauge.llm.batches import to_python_list

# Standard byte-level pre-tokenization pattern: contractions, letters, digits, symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_LETTERS_AND_DIGITS = r"[\p{L}\p{N}]"
_UNASSIGNED_CHARACTER = "\uffff"
_SURROGATES = range(0xD800, 0xE000)


@dataclass(frozen=True)
class WordSplitter:
    """A split pattern and a regex class of characters to treat as unassigned code points."""

    pattern: str
    unassigned: str

    def split(self, texts: pa.Array) -> Iterator[list[str]]:
        """Yield the list of pattern matches for each non-null text."""
        pattern = regex.compile(self.pattern)
        unassigned_flags = pc.match_substring_regex(texts, self.unassigned)
        for text, has_unassigned in zip(
            to_python_list(texts), to_python_list(unassigned_flags), strict=True
        ):
            if has_unassigned:
                masked = regex.sub(self.unassigned, _UNASSIGNED_CHARACTER, text)
                yield [
                    text[match.start() : match.end()]
                    for match in pattern.finditer(masked)
                ]
            else:
                yield pattern.findall(text)


def build_word_splitter(pattern: str) -> WordSplitter:
    """Build a splitter that applies `pattern` as tiktoken does, without requiring tiktoken on executors.

    The `regex` package may support a newer Unicode version. It would then attach newly added letters or digits
    to the adjacent word while tiktoken splits them off, so those characters are treated as unassigned.
    """
    return WordSplitter(pattern, _find_characters_unknown_to_tiktoken())


@cache
def _find_characters_unknown_to_tiktoken() -> str:
    """Return a character class of the letters and digits recognized by `regex` but not by tiktoken.

    tiktoken does not expose its Unicode version, but with a single-byte vocabulary it returns exactly what it matched.
    """
    code_points = np.delete(np.arange(sys.maxunicode + 1, dtype="<u4"), _SURROGATES)
    regex_chars = "".join(
        regex.findall(
            f"{_LETTERS_AND_DIGITS}+", code_points.tobytes().decode("utf-32-le")
        )
    )
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    probe = tiktoken.Encoding(
        "probe",
        pat_str=_LETTERS_AND_DIGITS,
        mergeable_ranks=byte_ranks,
        special_tokens={},
    )
    unmatched = set(regex_chars) - set(
        bytes(probe.encode_ordinary(regex_chars)).decode()
    )
    unknown_code_points = np.sort([*map(ord, unmatched), ord(_UNASSIGNED_CHARACTER)])
    runs = np.split(
        unknown_code_points, np.flatnonzero(np.diff(unknown_code_points) > 1) + 1
    )
    return "[" + "".join(f"{chr(run[0])}-{chr(run[-1])}" for run in runs) + "]"
