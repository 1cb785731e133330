"""Detect documents that contain benchmark test items, even with their passages reordered.

A join on seeds (hashes of `min_match` consecutive tokens) generates the candidate (text, item)
pairs that could reach the coverage threshold. Greedy string tiling then computes the coverage of
each candidate. Case, punctuation and line breaks are ignored.
"""

from dataclasses import dataclass

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    bit_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_distinct,
    explode_outer,
    expr,
    flatten,
    inline_outer,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode,
    sequence,
    shiftright,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from rooftop.llm.batches import map_documents
from rooftop.llm.corpus import (
    join_results,
    filter_by_keys,
    text_hash_key,
    sanitized_text,
)
from rooftop.llm.tiling import Tokens, greedy_string_tiling
from rooftop.operators.staging import broadcast_if_small, lookup, materialize

_MAX_FILTER_WORDS = 2**22
_ITEM_BYTES_PER_BATCH = 4 * 1024**2
_TILES_SCHEMA = "array<struct<item_start int, text_start int, length int>>"


@dataclass(frozen=True)
class ContaminationSettings:
    """Thresholds for detecting benchmark contamination.

    A text leaks an item if tiles of at least `min_match` tokens cover at least `min_coverage` of
    the item. Seeds that occur in more than `common_seed_items` items, such as those of a shared
    instruction, are excluded from the join when that cannot cause a false negative, so
    `common_seed_items` affects only performance, never the result.
    """

    min_match: int = 5
    min_coverage: float = 0.5
    common_seed_items: int = 16


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: ContaminationSettings = ContaminationSettings(),
) -> DataFrame:
    """Return each row's `doc_id`, `contaminated` flag and `leaks`, highest coverage first.

    Each leak has a `coverage`, an `item_id` (null if the item has none) and `tiles`, in token
    positions. Rows of `benchmark` are deduplicated. Texts and items that are null or shorter than
    `min_match` tokens never match.
    """
    leak = struct("coverage", "item_id", "tiles")
    leaks = _find_leak_pairs(docs, benchmark, settings).groupBy("key")
    leaks_by_text = leaks.agg(sort_array(collect_list(leak), asc=False).alias("leaks"))
    doc_keys = docs.select("doc_id", text_hash_key().alias("key"))
    return doc_keys.join(lookup(leaks_by_text), "key", "left").select(
        "doc_id",
        col("leaks").isNotNull().alias("contaminated"),
        coalesce("leaks", array()).alias("leaks"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: ContaminationSettings = ContaminationSettings(),
) -> DataFrame:
    """Drop the rows that `find_leaks` flags as contaminated."""
    contaminated_keys = (
        _find_leak_pairs(docs, benchmark, settings).select("key").distinct()
    )
    return join_results(docs, text_hash_key(), contaminated_keys, "anti")[0]


def _find_leak_pairs(
    docs: DataFrame, benchmark: DataFrame, settings: ContaminationSettings
) -> DataFrame:
    """Return one row per distinct text `key` and benchmark item that it leaks."""
    texts = docs.select(text_hash_key().alias("key"), sanitized_text().alias("text"))
    items = materialize(
        benchmark.select("item_id", sanitized_text().alias("item_text"))
        .distinct()
        .withColumn("item", monotonically_increasing_id())
    )
    candidates = materialize(
        _find_candidate_pairs(texts, _build_item_seeds(items, settings), settings)
    )
    min_match = settings.min_match

    def compute_tilings(text: str, batch: list[dict]) -> list[tuple]:
        text_tokens, results = Tokens(text), []
        for entry in batch:
            item_tokens = Tokens(entry["item_text"])
            tiles = greedy_string_tiling(item_tokens, text_tokens, min_match)
            results.append(
                (
                    entry["item"],
                    sum(length for *_, length in tiles) / len(item_tokens),
                    tiles,
                )
            )
        return results

    # Batch the items to bound the row size, even when a text contains an entire benchmark.
    item_bytes = items.agg(F.sum(octet_length("item_text"))).first()[0] or 0
    batch_id = pmod(xxhash64("item"), lit(item_bytes // _ITEM_BYTES_PER_BATCH + 1))
    batches = (
        candidates.join(broadcast_if_small(items), "item")
        .groupBy("key", batch_id)
        .agg(collect_list(struct("item", "item_text")).alias("batch"))
    )
    schema = f"array<struct<item bigint, coverage double, tiles {_TILES_SCHEMA}>>"
    return (
        filter_by_keys(texts, "key", candidates)
        .dropDuplicates(["key"])
        .join(batches, "key")
        .select(
            "key", inline_outer(map_documents(compute_tilings, schema, "text", "batch"))
        )
        .filter(col("coverage") >= settings.min_coverage)
        .join(broadcast_if_small(items).select("item", "item_id"), "item")
    )


def _build_item_seeds(items: DataFrame, settings: ContaminationSettings) -> DataFrame:
    """Return each item's seeds to join on, and the number of tokens assumed to match (`granted`).

    If an item's common seeds alone cannot reach the coverage threshold, every leak must also match
    one of its other seeds. The common seeds are then dropped and assumed to match.
    """
    min_match = settings.min_match

    def compute_seeds(text: str) -> np.ndarray:
        return Tokens(text).window_hashes(min_match).view(np.int64)

    hashed_items = items.select(
        "item", map_documents(compute_seeds, "array<bigint>", "item_text").alias("all")
    )
    n_tokens = (array_size("all") + min_match - 1).alias("n_tokens")
    seeds = materialize(hashed_items).select("item", "all", n_tokens)
    seeds = seeds.select("item", "n_tokens", posexplode("all").alias("place", "seed"))
    items_per_seed = seeds.groupBy("seed").agg(count_distinct("item").alias("n_items"))
    common_seeds = lookup(
        items_per_seed.filter(col("n_items") > settings.common_seed_items)
    )
    is_common = col("n_items").isNotNull()
    flagged_seeds = seeds.join(common_seeds, "seed", "left").withColumn(
        "is_common", is_common
    )
    assumed_coverage = (
        flagged_seeds.filter("is_common")
        .groupBy("item", "n_tokens")
        .agg(_count_covered_tokens(min_match).alias("granted"))
        .filter(col("granted") / col("n_tokens") < settings.min_coverage)
    )
    return materialize(
        flagged_seeds.join(lookup(assumed_coverage), ["item", "n_tokens"], "left")
        .filter(~col("is_common") | col("granted").isNull())
        .select("seed", "item", "n_tokens", "place", "granted")
        .fillna(0, ["granted"])
    )


def _find_candidate_pairs(
    texts: DataFrame, seeds: DataFrame, settings: ContaminationSettings
) -> DataFrame:
    """Return (`key`, `item`) pairs with enough seed coverage, an upper bound on tile coverage."""
    min_match = settings.min_match
    bloom = _build_bloom_filter(seeds)

    def extract_candidate_seeds(text: str) -> np.ndarray:
        hashes = Tokens(text).window_hashes(min_match).view(np.int64)
        masks = 1 << (hashes >> 20 & 63) | 1 << (hashes >> 26 & 63)
        filter_words = bloom.value[hashes >> 32 & len(bloom.value) - 1]
        return np.unique(hashes[filter_words & masks == masks])

    candidate_seeds = map_documents(extract_candidate_seeds, "array<bigint>", "text")
    return (
        texts.select("key", explode_outer(candidate_seeds).alias("seed"))
        .join(broadcast_if_small(seeds), "seed")
        .groupBy("key", "item", "n_tokens", "granted")
        .agg(_count_covered_tokens(min_match).alias("covered"))
        .filter(
            (col("covered") + col("granted")) / col("n_tokens") >= settings.min_coverage
        )
        .select("key", "item")
    )


def _build_bloom_filter(seeds: DataFrame) -> Broadcast:
    """Broadcast a Bloom filter (at most 32 MiB, two bits set per seed) to prefilter the join."""
    words = np.zeros(min(4 << seeds.count().bit_length(), _MAX_FILTER_WORDS), np.int64)
    mask = expr(
        "shiftleft(1L, int(seed >> 20 & 63)) | shiftleft(1L, int(seed >> 26 & 63))"
    )
    word_index = shiftright("seed", 32).bitwiseAND(len(words) - 1)
    indices, values = seeds.groupBy(word_index).agg(bit_or(mask)).toArrow().columns
    words[indices.to_numpy()] = values.to_numpy()
    return seeds.sparkSession.sparkContext.broadcast(words)


def _count_covered_tokens(min_match: int) -> Column:
    """Return an aggregate counting the item tokens covered by the seeds that start at `place`."""
    spans = transform(
        collect_set("place"), lambda pos: sequence(pos, pos + min_match - 1)
    )
    return array_size(array_distinct(flatten(spans)))
