"""Split texts into pre-tokens, the segments whose boundaries byte-pair merges never cross.

The boundaries match those of `PATTERN`, but are computed for a batch of texts from their character
classes, without allocating a Python object per pre-token. Letters and digits are defined by Arrow's
Unicode tables.
"""

import sys
from collections.abc import Sequence
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The pre-tokenization regex used by the byte-level vocabularies.
PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Maximum lookahead, including the current character, needed to detect the start of a pre-token.
CONTEXT_CHARS = 2

_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_OTHER, _LETTER, _DIGIT, _WHITE_SPACE = range(4)
# Arrow treats the four ASCII separators as whitespace, but Unicode and `PATTERN` do not.
_SEPARATORS = slice(0x1C, 0x20)


class PreTokens(NamedTuple):
    """The flattened pre-tokens of a batch of texts.

    `pieces` holds their bytes and `starts` their code point offsets in the concatenated texts.
    `firsts` holds the index of each text's first piece. Both `starts` and `firsts` have an extra
    entry marking the end.
    """

    pieces: pa.LargeBinaryArray
    starts: np.ndarray
    firsts: np.ndarray


def split(texts: Sequence[str]) -> PreTokens:
    """Split each text into matches of `PATTERN`. Empty texts produce no pre-tokens."""
    joined = "".join(texts)
    boundaries = np.cumsum([0, *map(len, texts)])
    is_start = _mark_token_starts(
        np.frombuffer(joined.encode("utf-32-le"), "<u4"), boundaries
    )
    starts = np.append(np.flatnonzero(is_start), len(joined))
    return PreTokens(
        _split_at_starts(joined, is_start), starts, starts.searchsorted(boundaries)
    )


def _mark_token_starts(code_points: np.ndarray, boundaries: np.ndarray) -> np.ndarray:
    """Return a boolean mask of pre-token starts for texts concatenated at `boundaries`."""
    classes = _character_classes().take(code_points)
    is_boundary = np.zeros(len(code_points) + 1, bool)
    is_boundary[boundaries] = True
    is_start = is_boundary.copy()
    is_start[1:-1] |= classes[1:] != classes[:-1]

    # Split off the last character of a whitespace run that precedes non-whitespace. If it is a
    # plain space, attach it to the next pre-token.
    is_whitespace = classes == _WHITE_SPACE
    is_last_whitespace = is_whitespace[:-1] & ~is_whitespace[1:] & ~is_boundary[1:-1]
    is_start[:-2] |= is_last_whitespace
    is_start[1:-1] &= ~(is_last_whitespace & (code_points[:-1] == ord(" ")))

    apostrophes = np.flatnonzero(is_start[:-1] & (code_points == ord("'")))
    text_ends = boundaries[boundaries.searchsorted(apostrophes, "right")]
    for suffix in _CONTRACTIONS:
        matches = apostrophes[apostrophes + len(suffix) < text_ends]
        for offset, letter in enumerate(suffix, 1):
            matches = matches[code_points[matches + offset] == ord(letter)]
        is_start[matches + 1], is_start[matches + 1 + len(suffix)] = False, True
    return is_start[:-1]


def _split_at_starts(text: str, is_start: np.ndarray) -> pa.LargeBinaryArray:
    """Encode `text` as UTF-8 and split it before each code point marked in `is_start`."""
    encoded = text.encode()
    is_start_byte = np.frombuffer(encoded, np.uint8) & 0xC0 != 0x80
    is_start_byte[is_start_byte.copy()] = is_start
    offsets = np.append(np.flatnonzero(is_start_byte), len(encoded))
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(encoded)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


@cache
def _character_classes() -> np.ndarray:
    """Build a lookup table from code point to character class."""
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    all_chars = code_points.tobytes().decode("utf-32-le", "replace")
    characters = _split_at_starts(all_chars, np.ones(len(code_points), bool)).view(
        pa.large_string()
    )
    classes = np.full(len(code_points), _OTHER, np.uint8)
    predicates = {
        _LETTER: pc.utf8_is_alpha,
        _DIGIT: pc.utf8_is_numeric,
        _WHITE_SPACE: pc.utf8_is_space,
    }
    for char_class, predicate in predicates.items():
        classes[predicate(characters).to_numpy(zero_copy_only=False)] = char_class
    classes[_SEPARATORS] = _OTHER
    return classes
