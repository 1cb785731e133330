"""Near-duplicate detection with SimHash (Charikar, 2002) and exact, tiled Hamming comparisons.

Distinct fingerprints are sorted by population count (popcount) and split into tiles. The popcount
difference is a lower bound on Hamming distance, so tile pairs whose popcounts differ by more than
the radius are pruned. The remaining pairs are compared with XOR and bit counts.

Tiling alone is quadratic in the corpus size. Tiles are therefore built within buckets that match
on a few bits, chosen so that any two fingerprints within the radius share a bucket.
"""

import math
from collections.abc import Iterator
from itertools import combinations, pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from rooftop.llm.batches import map_documents
from rooftop.llm.components import connected_components, find_local_components
from rooftop.llm.corpus import (
    join_results,
    text_bytes,
    text_hash_key,
    get_unused_column_name,
)
from rooftop.operators.staging import lookup, materialize, get_shuffle_partitions

SHINGLE_WORDS = 4
RADIUS = 4
TILE_SIZE = 1024
TILES_PER_GROUP = 8

_BITS = 64
_HASH_SEED = 42
_SHINGLES_PER_BATCH = 65_536
_TILE_SCHEMA = "bucket bigint, lowest int, highest int, fingerprints binary"


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Return each row's `doc_id`, 64-bit `fingerprint`, `component_id` and `component_size`.

    Fingerprints within Hamming distance `radius` are connected. A component's ID is its smallest
    `doc_id`, or null if all are null. Texts without words get fingerprint 0 and match as usual.
    """
    return _assign_components(docs, shingle_words, radius).select(
        "key.doc_id",
        "fingerprint",
        col("first.doc_id").alias("component_id"),
        "component_size",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Deduplicate documents, keeping the row with the smallest `doc_id` in each component.

    Null IDs sort last and ties are broken by text hash. If rows match on both, only one is kept.
    """
    duplicate_keys = materialize(
        _assign_components(docs, shingle_words, radius)
        .filter(col("component_size") > 1)
        .groupBy("key", (col("key") == col("first")).alias("stays"))
        .count()
        .filter(~col("stays") | (col("count") > 1))
    )
    unique_docs, _ = join_results(
        docs, _row_key(), duplicate_keys.select("key"), "anti"
    )
    tied_docs, _ = join_results(
        docs, _row_key(), duplicate_keys.filter("stays").select("key"), "semi"
    )
    key_col = get_unused_column_name(docs)
    return unique_docs.union(
        tied_docs.withColumn(key_col, _row_key())
        .dropDuplicates([key_col])
        .drop(key_col)
    )


def compute_simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash of binary text by bitwise majority vote over its XXH64 shingle hashes.

    ASCII letters are lowercased, repeated shingles count each time, and tied votes give 0. A text
    shorter than `shingle_words` is treated as a single shingle.
    """

    def simhash(content: bytes) -> int:
        words = content.lower().split()
        shifted = (words[shift:] for shift in range(min(shingle_words, len(words))))
        shingles = map(b" ".join, zip(*shifted))
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_HASH_SEED)), "<u8")
        votes = np.zeros(_BITS, np.int64)
        for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
            bits = np.unpackbits(
                hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8)
            )
            votes += bits.reshape(-1, _BITS).sum(axis=0, dtype=np.int32)
        return int(np.packbits(2 * votes > len(hashes)).view("<i8")[0])

    return map_documents(simhash, "bigint", text)


def find_similarity_edges(
    fingerprints: DataFrame, radius: int, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return edges `(a, b)` with the same connectivity as all `fingerprint` pairs within `radius`.

    Each tile pair emits a spanning forest, so the edge count for a dense cluster of near
    duplicates is roughly linear in its size rather than quadratic.
    """

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in zip(*batch.columns):
                left, right = (np.frombuffer(tile.as_py(), np.uint64) for tile in pair)
                matches = np.flatnonzero(
                    np.bitwise_count(left[:, None] ^ right) <= radius
                )
                a = left[matches // len(right)]
                b = right[matches % len(right)]
                star_edges = find_local_components(a[a != b], b[a != b])
                yield pa.record_batch(
                    [endpoints.view(np.int64) for endpoints in star_edges], ["a", "b"]
                )

    tiles = _build_tiles(
        materialize(fingerprints.select("fingerprint").distinct()), radius, tile_size
    )
    pairs = find_candidate_tile_pairs(tiles, radius)
    for side in ("left", "right"):
        contents = tiles.select(col("tile").alias(f"{side}_tile"), "fingerprints")
        pairs = pairs.join(
            contents.withColumnRenamed("fingerprints", side), f"{side}_tile"
        )
    return pairs.select("left", "right").mapInArrow(compare_tiles, "a bigint, b bigint")


def find_candidate_tile_pairs(tiles: DataFrame, radius: int) -> DataFrame:
    """Return tile pairs in the same bucket whose popcount ranges are at most `radius` apart."""
    fields = ("tile", "lowest", "highest")
    left, right = (
        tiles.select("bucket", *(col(name).alias(f"{side}_{name}") for name in fields))
        for side in ("left", "right")
    )
    gap = greatest("left_lowest", "right_lowest") - least(
        "left_highest", "right_highest"
    )
    pairs = (
        left.join(right, "bucket")
        .filter("left_tile <= right_tile")
        .filter(gap <= radius)
    )
    return pairs.select("left_tile", "right_tile")


def build_blocking_masks(n_bits: int, radius: int) -> list[int]:
    """Build masks of at least `n_bits` bits so that fingerprints within `radius` match on one.

    By the pigeonhole principle, at least `n_matching` of `radius + n_matching` disjoint blocks
    contain no differing bits.
    """
    for n_matching in range(1, n_bits + 1):
        width = math.ceil(n_bits / n_matching)
        if width * (radius + n_matching) < _BITS:
            blocks = [
                ((1 << width) - 1) << (width * i) for i in range(radius + n_matching)
            ]
            return [sum(subset) for subset in combinations(blocks, n_matching)]
    return [0]


def _build_tiles(
    distinct_fingerprints: DataFrame, radius: int, tile_size: int
) -> DataFrame:
    """Sort each bucket by popcount and split it into tiles. Large buckets span partitions."""

    def split_into_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bucket, popcounts, values = (column.to_numpy() for column in batch.columns)
            boundaries = [0, *np.flatnonzero(np.diff(bucket)) + 1, len(bucket)]
            starts = np.concatenate(
                [np.arange(*bounds, tile_size) for bounds in pairwise(boundaries)]
            )
            stops = np.append(starts[1:], len(bucket))
            contents = [
                values[start:stop].tobytes() for start, stop in zip(starts, stops)
            ]
            columns = [
                bucket[starts],
                popcounts[starts],
                popcounts[stops - 1],
                contents,
            ]
            yield pa.record_batch(
                columns, ["bucket", "lowest", "highest", "fingerprints"]
            )

    n_bits = (
        distinct_fingerprints.count() // (tile_size * TILES_PER_GROUP)
    ).bit_length()
    masks = lit(build_blocking_masks(n_bits, radius)).cast("array<bigint>")
    bucket = xxhash64("mask", col("fingerprint").bitwiseAND(col("mask"))).alias(
        "bucket"
    )
    bucketed = distinct_fingerprints.withColumn("mask", explode(masks)).select(
        bucket, bit_count("fingerprint").alias("ones"), "fingerprint"
    )
    return materialize(
        bucketed.repartitionByRange(get_shuffle_partitions(bucketed), *bucketed.columns)
        .sortWithinPartitions(*bucketed.columns)
        .mapInArrow(split_into_tiles, _TILE_SCHEMA)
        .withColumn("tile", monotonically_increasing_id())
    )


def _assign_components(docs: DataFrame, shingle_words: int, radius: int) -> DataFrame:
    """Return each row's `key` and `fingerprint`, with its component's size and `first` key."""
    fingerprint = compute_simhash(text_bytes(), shingle_words).alias("fingerprint")
    fingerprints = materialize(docs.select(_row_key().alias("key"), fingerprint))
    components = connected_components(find_similarity_edges(fingerprints, radius)).toDF(
        "fingerprint", "component"
    )
    component = coalesce("component", "fingerprint")
    labelled = fingerprints.join(lookup(components), "fingerprint", "left").withColumn(
        "component", component
    )
    canonical_key = F.min(struct(col("key.doc_id").isNull(), "key"))["key"].alias(
        "first"
    )
    duplicate_groups = (
        labelled.groupBy("component")
        .agg(canonical_key, count("*").alias("component_size"))
        .filter(col("component_size") > 1)
    )
    return (
        labelled.join(lookup(duplicate_groups), "component", "left")
        .withColumn("first", coalesce("first", "key"))
        .fillna({"component_size": 1})
    )


def _row_key() -> Column:
    return struct("doc_id", text_hash_key().alias("text"))
