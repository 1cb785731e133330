"""Split texts into overlapping pieces so that identical windows always get the same anchor.

A window's anchor is its minimizer: the minimum hash of its fixed-length substrings (Roberts et
al., 2004). Adjacent windows usually share an anchor, and a piece is a run of such windows.
"""

from collections.abc import Callable, Iterator

import numpy as np
from xxhash import xxh3_64_intdigest

PIECE_TYPE = "struct<anchor bigint, digest bigint, start int, size int, n_anchors int>"

_WINDOWS_PER_BATCH = 16_384
_MAX_ANCHORS_PER_PIECE = 256
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def split_by_anchors(
    text: bytes, length: int, anchor_length: int
) -> Iterator[tuple[int, ...]]:
    """Yield `PIECE_TYPE` tuples that cover each window of `length` bytes exactly once.

    `n_anchors` counts the anchor's occurrences in the piece. A window can be duplicated in the
    corpus only if its anchor occurs at least twice, within one piece or across pieces.
    """
    # Mask the same bits in every block; otherwise a window's anchor would depend on its document.
    index_mask = np.uint64((1 << (_WINDOWS_PER_BATCH + length - 1).bit_length()) - 1)
    for block_start in range(0, len(text) - length + 1, _WINDOWS_PER_BATCH):
        block = text[block_start : block_start + _WINDOWS_PER_BATCH + length - 1]
        hashes = _rolling_reduce(
            np.frombuffer(block, np.uint8).astype(np.uint64),
            anchor_length,
            _combine_hashes,
        )
        # Pack the index into the low bits so the minimum also gives the argmin, leftmost on ties.
        indexed_hashes = hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64)
        minimizers = _rolling_reduce(
            indexed_hashes, length - anchor_length + 1, np.minimum
        )
        run_starts = [
            0,
            *(np.flatnonzero(minimizers[1:] != minimizers[:-1]) + 1).tolist(),
        ]
        anchors = hashes[minimizers[run_starts] & index_mask].view(np.int64).tolist()

        start = n_anchors = 0
        run_stops = [*run_starts[1:], len(minimizers)]
        for anchor, next_anchor, stop in zip(anchors, [*anchors[1:], None], run_stops):
            n_anchors += 1
            if next_anchor != anchor or n_anchors == _MAX_ANCHORS_PER_PIECE:
                piece = block[start : stop + length - 1]
                digest = xxh3_64_intdigest(piece) - 2**63
                yield anchor, digest, block_start + start, len(piece), n_anchors
                start, n_anchors = stop, 0


def _rolling_reduce(values: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    """Reduce each sliding window of `width` values, doubling the covered span at each step."""
    span = 1
    while span < width:
        step = min(span, width - span)
        values = combine(values[:-step], values[step:])
        span = span + step
    return values


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = left * _HASH_MULTIPLIER
    mixed ^= mixed >> np.uint64(29)
    mixed += right
    return mixed
