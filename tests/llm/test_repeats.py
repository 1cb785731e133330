"""Test substring deduplication against brute-force sliding-window counts."""

from collections import Counter
from os.path import commonprefix

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from rooftop.llm import bwt, jobs
from rooftop.llm.repeats import remove_repeats

SHORT_TEXTS = st.lists(
    st.text("abé", min_size=6, max_size=40).map(str.encode), min_size=1
)


def sliding_windows(content, length):
    return [
        content[start : start + length] for start in range(len(content) - length + 1)
    ]


def reference_remove_repeats(texts, length):
    """Yield the retained bytes and removed spans for each text."""
    contents = [text.encode() for text in texts]
    counts = Counter(
        hash(window)
        for content in contents
        for window in sliding_windows(content, length)
    )
    for content in contents:
        repeat_mask = np.zeros(len(content), bool)
        for start, window in enumerate(sliding_windows(content, length)):
            if counts[hash(window)] > 1:
                repeat_mask[start : start + length] = True
        boundaries = np.flatnonzero(
            np.diff(repeat_mask, prepend=False, append=False)
        ).tolist()
        retained_bytes = np.frombuffer(content, np.uint8)[~repeat_mask].tobytes()
        yield retained_bytes, list(zip(boundaries[::2], boundaries[1::2]))


@settings(deadline=None)
@given(SHORT_TEXTS, st.integers(1, 6))
def test_bwt_merge_matches_naive_rotation_sort(shards, depth):
    transforms, rotation_ranks = zip(*map(bwt.transform, shards))
    prefixes = []
    for shard, transform, shard_ranks in zip(shards, transforms, rotation_ranks):
        terminated = shard + b"\xff"
        rotations = [
            terminated[start:] + terminated[:start] for start in np.argsort(shard_ranks)
        ]
        assert rotations == sorted(rotations)
        assert transform.tobytes() == bytes(rotation[-1] for rotation in rotations)
        prefixes += [rotation[-depth:] for rotation in rotations]
    match_lengths, intervals = bwt.merge_transforms(
        transforms, np.arange(len(prefixes)), depth
    )
    counts = Counter(prefixes)
    repeated = sorted(prefix for prefix, count in counts.items() if count > 1)
    assert intervals.tolist() == [
        repeated.index(p) + 1 if counts[p] > 1 else 0 for p in prefixes
    ]
    common_suffixes = (
        commonprefix([prefixes[0][::-1], other[::-1]]) for other in prefixes[1:]
    )
    assert match_lengths[0] == max(map(len, common_suffixes))


@settings(deadline=None)
@given(SHORT_TEXTS, st.integers(1, 6), st.integers(1, 80))
def test_counts_windows_across_shards(chunks, length, shard_bytes):
    n_copies = np.arange(len(chunks)) % 3 + 1
    counts = Counter(
        w
        for chunk, n in zip(chunks, n_copies)
        for w in sliding_windows(chunk, length) * n
    )
    *_, actual = bwt.count_windows(chunks, n_copies, length, shard_bytes)
    assert actual.tolist() == [
        counts[w] for chunk in chunks for w in sliding_windows(chunk, length)
    ]
