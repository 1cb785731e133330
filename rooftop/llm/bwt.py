"""Find duplicate substrings by merging the Burrows-Wheeler transforms (BWTs) of shards.

Each shard is sorted once, independently. The merge reads only the transforms: it refines their
interleave by one symbol per pass (Holt and McMillan, 2014), records the pass in which adjacent
suffixes diverge, and skips suffixes whose position is final (Egidi and Manzini, 2017).
"""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np

SHARD_BYTES = 32 * 1024

# This byte never occurs in valid UTF-8, so it makes all rotations of a shard distinct.
_TERMINATOR = b"\xff"


def transform(shard: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the BWT and inverse suffix array of a shard (under 2 MiB) plus its terminator.

    Rotations are ranked by increasingly long prefixes, packing as many ranks as fit in a sort key.
    """
    symbols = np.frombuffer(shard + _TERMINATOR, np.uint8)
    size = len(symbols)
    index_bits = size.bit_length()
    ranks = symbols.astype(np.uint64)
    rank_bits = 8
    depth = 1
    while True:
        ranks_per_key = (64 - index_bits) // rank_bits
        keys = np.arange(size, dtype=np.uint64)
        for slot in range(ranks_per_key):
            keys |= np.roll(ranks, -(slot * depth % size)) << (
                64 - (slot + 1) * rank_bits
            )
        keys.sort()
        order = (keys & ((1 << index_bits) - 1)).view(np.int64)
        prefixes = keys >> index_bits
        ranks[order[0]] = 0
        ranks[order[1:]] = np.cumsum(prefixes[1:] != prefixes[:-1], dtype=np.uint64)
        if ranks[order[-1]] == size - 1:
            return symbols[order - 1], ranks.view(np.int64)
        rank_bits = index_bits
        depth = depth * ranks_per_key


def merge_transforms(
    transforms: Sequence[np.ndarray], rows: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Interleave the suffixes that start `depth` symbols before `rows` of the concatenated BWTs.

    Pass `h` moves every row back one symbol (LF mapping) and stably sorts by that symbol, leaving
    the rows in the merged order of their first `h` symbols. Rows in a block share that prefix.

    Returns each row's longest common prefix (LCP) length with a neighbour in any pass and, if that
    equals `depth`, the id of its interval in the merged order. Other rows have interval 0.
    """
    symbols = np.concatenate(transforms)
    lf_mapping = np.empty(len(symbols), np.intp)
    offset = 0
    for shard in transforms:
        lf_mapping[offset + np.argsort(shard, kind="stable")] = offset + np.arange(
            len(shard)
        )
        offset += len(shard)

    lcp = np.full(len(rows), depth)
    intervals = np.zeros(len(rows), np.int32)
    input_indices = np.argsort(rows)
    rows = rows[input_indices]
    blocks = intervals.copy()
    for prefix_length in range(depth):
        if not len(rows):
            break
        leading = symbols.take(rows)
        order = np.argsort(leading, kind="stable")
        leading = leading.take(order)
        blocks = blocks.take(order)
        is_boundary = np.ones(len(rows) + 1, bool)
        is_boundary[1:-1] = (leading[1:] != leading[:-1]) | (blocks[1:] != blocks[:-1])
        is_unique = is_boundary[:-1] & is_boundary[1:]
        lcp[input_indices[order[is_unique]]] = prefix_length
        order = order[~is_unique]
        blocks = np.cumsum(is_boundary[:-1][~is_unique], dtype=np.int32)
        rows = lf_mapping.take(rows.take(order))
        input_indices = input_indices.take(order)
    intervals[input_indices] = blocks
    return lcp, intervals


def count_windows(
    pieces: Sequence[bytes],
    piece_counts: np.ndarray,
    length: int,
    shard_bytes: int = SHARD_BYTES,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the piece index, offset and occurrence count of every window of `length` bytes.

    `piece_counts` gives the number of copies of each piece. Pieces need at least `length` bytes.
    """
    sizes = np.fromiter(map(len, pieces), np.int64)
    starts, n_windows = np.cumsum(sizes) - sizes, sizes - length + 1
    _, bounds, shard_ids = np.unique(
        starts // shard_bytes, return_index=True, return_inverse=True
    )
    shards = (
        b"".join(pieces[first:stop]) for first, stop in pairwise([*bounds, len(pieces)])
    )
    transforms, shard_rows = zip(*map(transform, shards))
    # Shift the offsets by one terminator per preceding shard.
    starts += shard_ids
    row_at = np.concatenate(
        [rows + start for rows, start in zip(shard_rows, starts[bounds])]
    )

    piece = np.repeat(np.arange(len(pieces)), n_windows)
    offset = np.arange(len(piece)) - (np.cumsum(n_windows) - n_windows)[piece]
    lcp, interval = merge_transforms(
        transforms, row_at[starts[piece] + offset + length], length
    )
    interval_counts = np.bincount(interval, piece_counts[piece]).astype(np.int64)[
        interval
    ]
    return piece, offset, np.where(lcp == length, interval_counts, piece_counts[piece])
