"""Test SimHash connected components against a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from rooftop.llm import jobs, simhash
from rooftop.llm.components import connected_components


def reference_fingerprint(text):
    words = re.findall(
        "[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text)
    )
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1)) if words
    ]
    hashes = np.array(
        [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if a not in components[b]:
            components.update(
                dict.fromkeys(
                    components[a] | components[b], components[a] | components[b]
                )
            )
    return components


def find_hamming_pairs(values, radius):
    return [
        (a, b)
        for a, b in combinations(values, 2)
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]


def reference_components(documents):
    rows = [(doc_id, reference_fingerprint(text)) for doc_id, text in documents]
    fingerprints = {fp for _, fp in rows}
    components = find_components(fingerprints, find_hamming_pairs(fingerprints, 4))
    for doc_id, fp in rows:
        ids = [
            other_id
            for other_id, other_fp in rows
            if other_fp in components[fp] and other_id is not None
        ]
        yield {
            "id": doc_id,
            "fingerprint": f"{fp:016x}",
            "component": min(ids, default=None),
        }


def test_small_tiles_across_many_buckets_preserve_components(spark, as_if_huge):
    rng = random.Random(3)
    fingerprints = {0, 2**64 - 1}
    for _ in range(60):
        fp = rng.getrandbits(64)
        for _ in range(8):
            fp ^= sum(
                1 << bit for bit in rng.sample(range(64), rng.choice([1, 4, 4, 5]))
            )
            fingerprints.add(fp)
    fingerprints |= {byte << 30 for byte in range(256)} | {15, 31 << 8}
    signed = np.array(list(fingerprints), np.uint64).view(np.int64).tolist()
    df = spark.createDataFrame(pa.table({"fingerprint": signed}))
    edges = simhash.find_similarity_edges(df, radius=4, tile_size=16).collect()
    assert find_components(signed, edges) == find_components(
        signed, find_hamming_pairs(signed, 4)
    )


def test_prunes_tile_pairs_with_distant_popcounts(spark):
    rows = [(0, 1, 20, 25), (0, 2, 29, 30), (0, 3, 30, 40), (1, 4, 20, 25)]
    tiles = spark.createDataFrame(
        rows, "bucket long, tile long, lowest int, highest int"
    )
    pairs = {
        tuple(row)
        for row in simhash.find_candidate_tile_pairs(tiles, radius=4).collect()
    }
    assert pairs == {(1, 1), (1, 2), (2, 2), (2, 3), (3, 3), (4, 4)}


@pytest.mark.parametrize(
    ("n_bits", "radius"), [(0, 4), (5, 4), (13, 4), (22, 4), (9, 0), (3, 70)]
)
def test_at_least_one_blocking_mask_excludes_all_differing_bits(n_bits, radius):
    masks = simhash.build_blocking_masks(n_bits, radius)
    rng = random.Random(1)
    for _ in range(2000):
        diff_bits = sum(1 << bit for bit in rng.sample(range(64), min(radius, 64)))
        assert any(mask & diff_bits == 0 for mask in masks)


def test_contraction_alone_finds_chain_and_star_components(spark):
    edges = (
        [(n, n + 1) for n in range(40)]
        + [(100, n) for n in range(101, 400)]
        + [(500, 501)]
    )
    edges_df = spark.createDataFrame(pa.table(list(zip(*edges)), ["a", "b"]))
    actual = connected_components(edges_df, max_links=0).collect()
    nodes = [node for node, _ in actual]
    assert sorted(nodes) == sorted({node for edge in edges for node in edge})
    assert find_components(nodes, actual) == find_components(nodes, edges)
    assert len({component for _, component in actual}) == 3
