"""Exact substring deduplication: remove all repeated passages in a corpus (Lee et al., ACL 2022).

A suffix array over the whole corpus does not fit in one task, so suffixes are partitioned by the
anchor of their first `length` bytes, which puts matches in the same bucket. Within a bucket, the
Burrows-Wheeler transform (BWT) is computed per shard, and merging them yields the repeated ranges.

Only hashes are shuffled until the pieces of text that may contain a repeat are identified. Pieces
are deduplicated by a 128-bit hash and enter the merge once, along with their occurrence count.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    inline,
    lit,
    pmod,
    sort_array,
    struct,
    substring,
    xxhash64,
    zip_with,
)

from rooftop.llm.anchors import PIECE_TYPE, split_by_anchors
from rooftop.llm.batches import map_documents
from rooftop.llm.bwt import count_windows
from rooftop.llm.corpus import join_results, filter_by_keys, text_bytes, text_hash_key
from rooftop.operators.staging import lookup, materialize, get_shuffle_partitions

MIN_REPEAT_BYTES = 200
BUCKET_BYTES = 256 * 1024
MAX_ANCHOR_BYTES = 2 * 1024**2

_MAX_LENGTH = 1024**2
_RANGE_SCHEMA = "piece struct<high bigint, low bigint>, first bigint, last bigint"


def remove_repeats(
    docs: DataFrame,
    length: int = MIN_REPEAT_BYTES,
    max_anchor_bytes: int = MAX_ANCHOR_BYTES,
) -> DataFrame:
    """Remove every byte covered by a substring of `length` bytes that also occurs elsewhere.

    Matches never cross document boundaries, but may occur in the same document and overlap. All
    occurrences are removed, including those in duplicate rows. Each output row has its `doc_id`,
    `n_bytes`, the maximal removed `spans` as byte offsets `(start, stop)`, and the `kept` bytes,
    which may no longer be valid UTF-8.

    If the distinct pieces for one anchor exceed `max_anchor_bytes`, they are repartitioned by
    longer anchors. This bounds memory per task and does not change the result.
    """
    if not 1 <= length <= _MAX_LENGTH:
        raise ValueError(f"length must be between 1 and {_MAX_LENGTH}")
    texts = docs.select(
        "doc_id", text_hash_key().alias("key"), text_bytes().alias("content")
    )
    anchor_lengths = [math.ceil(length / 6), math.ceil(2 * length / 3), length]
    weighted_texts = texts.select("key", "content", lit(1).alias("copies"))
    windows = _find_repeated_windows(
        weighted_texts, length, anchor_lengths, max_anchor_bytes
    )
    joined, result_col = join_results(
        texts, col("key"), _merge_windows_into_spans(windows, length)
    )
    return joined.withColumn("spans", coalesce(result_col["spans"], array())).select(
        "doc_id",
        F.length("content").cast("bigint").alias("n_bytes"),
        "spans",
        _remove_spans(col("content"), col("spans")).alias("kept"),
    )


def _find_repeated_windows(
    texts: DataFrame, length: int, anchor_lengths: Sequence[int], max_anchor_bytes: int
) -> DataFrame:
    """Return the offset ranges `first..last` where repeated windows start, for each text `key`."""
    occurrences = _find_candidate_pieces(texts, length, anchor_lengths[0])
    pieces = materialize(
        occurrences.groupBy("piece").agg(
            F.sum("copies").alias("copies"),
            F.min(struct("key", "start", "size")).alias("source"),
        )
    )
    bytes_per_anchor = pieces.groupBy(col("piece.high").alias("anchor")).agg(
        F.sum("source.size").alias("n")
    )
    total_bytes, peak_bytes = (
        bytes_per_anchor.agg(F.sum("n"), F.max("n")).fillna(0).first()
    )
    n_buckets = total_bytes // BUCKET_BYTES + 1
    if peak_bytes <= max_anchor_bytes or len(anchor_lengths) == 1:
        ranges = _merge_buckets(
            _extract_piece_content(texts, pieces), length, n_buckets
        )
    else:
        skewed_anchors = lookup(bytes_per_anchor.filter(col("n") > max_anchor_bytes))
        regular_pieces, skewed_pieces = (
            _extract_piece_content(
                texts,
                pieces.join(skewed_anchors, col("piece.high") == col("anchor"), how),
            )
            for how in ("anti", "semi")
        )
        repartitioned = materialize(
            skewed_pieces.withColumnRenamed("piece", "key").repartition("key")
        )
        skewed_ranges = _find_repeated_windows(
            repartitioned, length, anchor_lengths[1:], max_anchor_bytes
        )
        ranges = _merge_buckets(regular_pieces, length, n_buckets).union(skewed_ranges)
    text_offsets = (
        (col("start") + col(bound)).alias(bound) for bound in ("first", "last")
    )
    return occurrences.join(ranges, "piece").select("key", *text_offsets)


def _find_candidate_pieces(
    texts: DataFrame, length: int, anchor_length: int
) -> DataFrame:
    """Locate the pieces whose anchor occurs more than once. Only these can contain a repeat."""

    def split_content(content: bytes) -> list[tuple]:
        return list(split_by_anchors(content, length, anchor_length))

    pieces_col = map_documents(split_content, f"array<{PIECE_TYPE}>", "content").alias(
        "cuts"
    )
    materialized = materialize(texts.select("key", "copies", pieces_col))
    occurrences = materialized.select("key", "copies", inline("cuts"))
    anchor_counts = occurrences.groupBy("anchor").agg(
        F.sum(col("copies") * col("n_anchors")).alias("n")
    )
    repeated_anchors = lookup(anchor_counts.filter(col("n") > 1).select("anchor"))
    piece_key = struct(col("anchor").alias("high"), col("digest").alias("low")).alias(
        "piece"
    )
    return materialize(
        occurrences.join(repeated_anchors, "anchor", "semi").select(
            "key", "copies", "start", "size", piece_key
        )
    )


def _extract_piece_content(texts: DataFrame, pieces: DataFrame) -> DataFrame:
    """Extract the `content` of each piece from one of the texts that contain it."""
    slice_spec = struct("piece", "copies", "source.start", "source.size")
    slices_by_key = materialize(
        pieces.groupBy("source.key").agg(collect_list(slice_spec).alias("wanted"))
    )
    sources = filter_by_keys(texts.select("key", "content"), "key", slices_by_key)
    content = substring("content", col("start") + 1, col("size")).alias("content")
    return (
        sources.dropDuplicates(["key"])
        .join(slices_by_key, "key")
        .select("content", inline("wanted"))
        .select("piece", "copies", content)
    )


def _merge_buckets(pieces: DataFrame, length: int, n_buckets: int) -> DataFrame:
    """Find the ranges of repeated windows in each piece using the merged BWT of its bucket."""

    def merge_bucket(bucket: pa.Table) -> pa.Table:
        contents = bucket["content"].to_pylist()
        copies = bucket["copies"].to_numpy()
        piece_indices, offsets, counts = count_windows(contents, copies, length)
        is_repeated = counts > 1
        continues_run = np.zeros(len(piece_indices) + 1, bool)
        continues_run[1:-1] = is_repeated[1:] & is_repeated[:-1] & (offsets[1:] > 0)
        is_first = is_repeated & ~continues_run[:-1]
        is_last = is_repeated & ~continues_run[1:]
        columns = [
            bucket["piece"].take(piece_indices[is_first]),
            offsets[is_first],
            offsets[is_last],
        ]
        return pa.table(columns, ["piece", "first", "last"])

    return (
        pieces.withColumn("bucket", pmod(xxhash64("piece.high"), lit(n_buckets)))
        .withColumn("piece", col("piece").cast("struct<high bigint, low bigint>"))
        .repartition(get_shuffle_partitions(pieces), "bucket")
        .groupBy("bucket")
        .applyInArrow(merge_bucket, _RANGE_SCHEMA)
    )


def _merge_windows_into_spans(windows: DataFrame, length: int) -> DataFrame:
    """Merge each text's overlapping or adjacent windows into `spans`."""
    window_spec = Window.partitionBy("key").orderBy("first", "last")
    prev_max_stop = (
        F.max("last").over(window_spec.rowsBetween(Window.unboundedPreceding, -1))
        + length
    )
    span = struct(F.min("first").alias("start"), (F.max("last") + length).alias("stop"))
    return (
        windows.distinct()
        .withColumn("opens", col("first") > prev_max_stop)
        .withColumn("span_no", count_if("opens").over(window_spec))
        .groupBy("key", "span_no")
        .agg(span.alias("span"))
        .groupBy("key")
        .agg(sort_array(collect_list("span")).alias("spans"))
    )


def _remove_spans(content: Column, spans: Column) -> Column:
    def slice_content(start: Column, stop: Column) -> Column:
        return substring(content, start + 1, stop - start).cast("string")

    starts = concat(array(lit(0)), spans["stop"])
    stops = concat(spans["start"], array(F.length(content)))
    # `array_join` only accepts strings. Casting to string and back preserves the bytes.
    return array_join(zip_with(starts, stops, slice_content), "").cast("binary")
