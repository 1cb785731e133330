"""Byte-pair merging with a priority queue of ranks, in near-linear time for any piece length."""

from collections.abc import Mapping, Sequence
from itertools import accumulate, pairwise

import numpy as np

_NO_SYMBOL = -1
_BYTES = [bytes([byte]) for byte in range(256)]


class RankQueue(dict):
    """Bucket queue of positions by rank, with a three-level bitmap index of the active buckets.

    Each bit covers one rank in `low`, 64 in `middle` and 4,096 in `top`, so three find-first-set
    operations locate the lowest rank. Accessing a missing bucket creates it and marks it active.
    """

    def __init__(self, n_ranks: int):
        super().__init__()
        self.low = [0] * ((n_ranks >> 6) + 1)
        self.middle = [0] * ((n_ranks >> 12) + 1)
        self.top = 0

    def __missing__(self, rank: int) -> list[int]:
        self.low[rank >> 6] |= 1 << (rank & 63)
        self.middle[rank >> 12] |= 1 << (rank >> 6 & 63)
        self.top |= 1 << (rank >> 12)
        return self.setdefault(rank, [])

    def lowest(self) -> int:
        """Return the lowest rank that has a bucket."""
        block = _lowest_set_bit(self.top)
        word = (block << 6) + _lowest_set_bit(self.middle[block])
        return (word << 6) + _lowest_set_bit(self.low[word])

    def remove(self, rank: int) -> None:
        """Remove a bucket and clear any bits that no longer cover an active rank."""
        del self[rank]
        self.low[rank >> 6] ^= 1 << (rank & 63)
        if not self.low[rank >> 6]:
            self.middle[rank >> 12] ^= 1 << (rank >> 6 & 63)
            if not self.middle[rank >> 12]:
                self.top ^= 1 << (rank >> 12)


def merge_pairs(
    pieces: Sequence[bytes], ranks: Mapping[bytes, int], queue: RankQueue
) -> list[list[int]]:
    """Encode each pre-token as ids by merging adjacent symbols, lowest rank and leftmost first.

    The symbols of all pieces form doubly linked lists indexed by position in the concatenated
    bytes, and share one queue. Deletion is lazy: entries invalidated by a merge stay queued and
    are skipped when popped, because their rank no longer matches `pair_rank`.
    """
    joined, get_rank = b"".join(pieces), ranks.get
    boundaries = list(accumulate(map(len, pieces), initial=0))
    positions = list(range(-1, len(joined) + 1))
    next_pos, prev_pos = positions[2:], positions[:-1]
    for boundary in boundaries:
        prev_pos[boundary] = _NO_SYMBOL
    byte_ids = list(map(get_rank, _BYTES))
    ids = [byte_ids[byte] for byte in joined]
    pair_rank = _enqueue_byte_pairs(joined, boundaries, ranks, queue)

    preempted_ranks = set()
    while queue:
        rank = queue.lowest()
        bucket, is_preempted = queue[rank], False
        # A preempted bucket stays sorted: intervening merges make longer tokens and never add to it.
        if rank not in preempted_ranks:
            bucket.sort(reverse=True)
        while bucket and not is_preempted:
            start = bucket.pop()
            if pair_rank[start] != rank:
                continue
            next_start = next_pos[start]
            prev_start = prev_pos[start]
            stop = next_pos[start] = next_pos[next_start]
            ids[start] = rank
            ids[next_start] = pair_rank[next_start] = pair_rank[start] = None
            if prev_pos[stop] != _NO_SYMBOL:
                prev_pos[stop] = start
                pair_rank[start] = new_rank = get_rank(joined[start : next_pos[stop]])
                if new_rank is not None:
                    queue[new_rank].append(start)
                    is_preempted = new_rank < rank
            if prev_start != _NO_SYMBOL:
                pair_rank[prev_start] = new_rank = get_rank(joined[prev_start:stop])
                if new_rank is not None:
                    queue[new_rank].append(prev_start)
                    is_preempted = is_preempted or new_rank < rank
        if bucket:
            preempted_ranks.add(rank)
        else:
            preempted_ranks.discard(rank)
            queue.remove(rank)
    return [
        [token for token in ids[start:stop] if token is not None]
        for start, stop in pairwise(boundaries)
    ]


def _enqueue_byte_pairs(
    joined: bytes, boundaries: list[int], ranks: Mapping[bytes, int], queue: RankQueue
) -> list[int | None]:
    """Enqueue the byte pairs within pieces, batched by bucket. Return the rank at each position."""
    content = np.frombuffer(joined, np.uint8).astype(np.uint16)
    starts = np.delete(np.arange(-1, len(joined)), boundaries)
    pairs = content[starts] << 8 | content[starts + 1]
    order = pairs.argsort(kind="stable")
    starts = starts[order]
    group_offsets = np.flatnonzero(np.diff(pairs[order], prepend=-1, append=-1))
    pair_rank = np.full(len(joined), None, object)
    for group_start, group_stop in pairwise(group_offsets.tolist()):
        start = starts.item(group_start)
        rank = ranks.get(joined[start : start + 2])
        if rank is not None:
            queue[rank].extend(starts[group_start:group_stop].tolist())
            pair_rank[starts[group_start:group_stop]] = rank
    return pair_rank.tolist()


def _lowest_set_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1
