"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993), over hashed tokens."""

from collections import defaultdict, deque

import numpy as np
import regex
from xxhash import xxh3_64_intdigest

_BASE = 0x9E3779B97F4A7C15
_INVERSE_BASE = pow(_BASE, -1, 2**64)
_ASCII_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_SEPARATORS_TO_SPACES = bytes.maketrans(
    _ASCII_SEPARATORS, b" " * len(_ASCII_SEPARATORS)
)
_OTHER_SEPARATORS = regex.compile(r"[^\x00-\x7f\p{L}\p{N}\p{M}]+")


class Tokens:
    """A text represented as the hashes of its lowercased alphanumeric tokens."""

    def __init__(self, text: str):
        if not text.isascii():
            text = _OTHER_SEPARATORS.sub(" ", text)
        tokens = text.lower().encode().translate(_SEPARATORS_TO_SPACES).split()
        self.values = np.fromiter(
            map(xxh3_64_intdigest, tokens), np.uint64, len(tokens)
        )
        self._sums = np.zeros(len(tokens) + 1, np.uint64)
        np.cumsum(self.values * _powers(_BASE, len(tokens)), out=self._sums[1:])
        self._unshift = _powers(_INVERSE_BASE, len(tokens))

    def __len__(self) -> int:
        return len(self.values)

    def window_hashes(self, length: int) -> np.ndarray:
        """Return the Karp-Rabin hash of each sliding window of `length` tokens."""
        shifted = self._sums[length:] - self._sums[:-length]
        return shifted * self._unshift[: len(shifted)]


def greedy_string_tiling(
    item: Tokens, text: Tokens, min_match: int
) -> list[tuple[int, int, int]]:
    """Return tiles as (item start, text start, length), ordered longest first, then leftmost.

    Repeatedly marks the longest common run of unmarked tokens in both inputs until no match of at
    least `min_match` tokens remains. Matches need not appear in the same order in both inputs.
    """
    item_marks = np.zeros(len(item), bool)
    text_marks = np.zeros(len(text), bool)

    def find_matches(length: int) -> tuple[dict[int, int], dict[int, deque]]:
        """Index unmarked windows as item hashes by start and matching text starts by hash."""
        item_starts, item_hashes = _unmarked_windows(item, item_marks, length)
        text_starts, text_hashes = _unmarked_windows(text, text_marks, length)
        is_match = np.isin(text_hashes, item_hashes, kind="sort")
        text_index = defaultdict(deque)
        for start, window_hash in zip(
            text_starts[is_match].tolist(), text_hashes[is_match].tolist()
        ):
            text_index[window_hash].append(start)
        return dict(zip(item_starts.tolist(), item_hashes.tolist())), text_index

    tiles, max_length = [], min(len(item), len(text))
    while max_length >= min_match and find_matches(min_match)[1]:
        length = min_match
        while length < max_length:
            mid = (length + max_length + 1) // 2
            length, max_length = (
                (mid, max_length) if find_matches(mid)[1] else (length, mid - 1)
            )
        item_windows, text_index = find_matches(length)
        for start, window_hash in item_windows.items():
            item_span = slice(start, start + length)
            candidates = text_index[window_hash]
            while candidates and not item_marks[item_span].any():
                text_span = slice(candidates[0], candidates.popleft() + length)
                if (
                    not text_marks[text_span].any()
                    and (item.values[item_span] == text.values[text_span]).all()
                ):
                    item_marks[item_span] = text_marks[text_span] = True
                    tiles.append((start, text_span.start, length))
        max_length = length - 1
    return tiles


def _unmarked_windows(
    tokens: Tokens, marks: np.ndarray, length: int
) -> tuple[np.ndarray, ...]:
    n_marked = np.append(0, marks.cumsum())
    starts = np.flatnonzero(n_marked[length:] == n_marked[:-length])
    return starts, tokens.window_hashes(length)[starts]


def _powers(base: int, count: int) -> np.ndarray:
    return np.full(count, base, np.uint64).cumprod()
