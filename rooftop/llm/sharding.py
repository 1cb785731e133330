"""Size-balanced sharding that uses a k-d tree to co-locate documents with similar metadata.

All nodes of a level are split at once, each along its widest dimension at the exact weighted
median. Ties are broken by the other dimensions, so skewed values are split like any other. Only
metadata is sorted; the texts are shuffled once, when the shards are written.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_max,
    array_position,
    coalesce,
    lit,
    octet_length,
    sha2,
    shiftright,
    struct,
    to_json,
    unhex,
    when,
    xxhash64,
)

from rooftop.llm.corpus import join_results, get_unused_column_name
from rooftop.operators.ordering import number_rows, with_running_totals
from rooftop.operators.staging import lookup, materialize
from rooftop.sources import datasets

RECORD_OVERHEAD_BYTES = 16
TARGET_BYTES = 1024**3


def record_size() -> Column:
    """Return a document's size in bytes: its UTF-8 text (0 if null) plus a fixed overhead."""
    return coalesce(octet_length("text"), lit(0)).cast("bigint") + RECORD_OVERHEAD_BYTES


def assign_shards(
    df: DataFrame,
    dimensions: Sequence[str],
    target_bytes: int = TARGET_BYTES,
    n_shards: int | None = None,
    tie_breakers: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Assign each metadata row a `shard` and a consecutive `slot` within it, both zero-based.

    The total `size` of a shard targets `target_bytes`, or an equal share if `n_shards` is given,
    and deviates by less than the largest row. A node with an odd number of leaves is split
    proportionally. With very few rows, some shards stay empty.

    A node's width in a dimension is the fraction of that dimension's distinct values it contains,
    which works for both categorical and numeric columns. Nulls sort first and a null size counts
    as 0. Duplicate rows each get a slot. Existing `shard` and `slot` columns are replaced.
    """
    points = materialize(
        df.drop("shard", "slot").select(
            struct("*").alias("row"),
            coalesce("size", lit(0)).cast("bigint").alias("size"),
            lit(0).alias("shard"),
        )
    )
    dim_cols = [F.col("row")[name] for name in dimensions]
    sort_cols = [*dim_cols, *(F.col("row")[name] for name in tie_breakers)]
    total_bytes, *global_widths = points.agg(
        F.sum("size"), *map(_dimension_width, dim_cols)
    ).first()
    if n_shards is None:
        n_shards = max(math.ceil((total_bytes or 0) / target_bytes), 1)
    if n_shards < 1 or not dimensions:
        raise ValueError("Sharding needs at least one shard and one dimension")

    # A node is identified by its first shard and spans `n_leaves` shards.
    points = points.withColumn("n_leaves", lit(n_shards))
    for _ in range((n_shards - 1).bit_length()):
        points = materialize(_split_nodes(points, dim_cols, global_widths, sort_cols))
    numbered = number_rows(points, sort_cols, ["shard"])
    return numbered.select("row.*", "shard", (F.col("row_no") - 1).alias("slot"))


def write_shards(
    docs: DataFrame,
    location: str,
    dimensions: Sequence[str],
    target_bytes: int = TARGET_BYTES,
) -> None:
    """Publish the documents as one Parquet file per shard, under `shard=<n>`, sorted by `slot`."""
    docs = docs.drop("shard", "slot")
    hash_col = get_unused_column_name(docs)
    hashed = docs.withColumn(hash_col, unhex(sha2(to_json(struct("*")), 256)))
    axes = {f"axis_{i}": name for i, name in enumerate(dimensions)}
    metadata = hashed.select(
        F.col(hash_col).alias("key"),
        record_size().alias("size"),
        *(F.col(name).alias(axis) for axis, name in axes.items()),
    )
    assignments = assign_shards(
        metadata, list(axes), target_bytes, tie_breakers=["key"]
    )
    # Deduplicate before the join, which restores the duplicates as one row per slot.
    deduplicated = hashed.dropDuplicates([hash_col])
    sharded, assignment = join_results(
        deduplicated,
        F.col(hash_col),
        assignments.select("key", "shard", "slot"),
        "inner",
    )
    sharded = sharded.withColumns(
        {name: assignment[name] for name in ("shard", "slot")}
    )
    sorted_docs = (
        sharded.drop(hash_col, assignment)
        .repartition("shard")
        .sortWithinPartitions("shard", "slot")
    )
    with datasets.new_version(docs.sparkSession, location) as version_dir:
        sorted_docs.write.partitionBy("shard").parquet(version_dir)


def _split_nodes(
    points: DataFrame,
    dim_cols: Sequence[Column],
    global_widths: Sequence[int],
    sort_cols: Sequence[Column],
) -> DataFrame:
    """Split each node and assign its rows to the children. Rows already in a leaf are unchanged."""
    widths = array(
        *(
            _dimension_width(col) / max(width, 1)
            for col, width in zip(dim_cols, global_widths)
        )
    )
    split_axis = array_position(widths, array_max(widths)) - 1
    node_stats = points.groupBy("shard").agg(
        F.sum("size").alias("total"), split_axis.alias("widest")
    )
    split_cols = [
        when(F.col("widest") == axis, col) for axis, col in enumerate(dim_cols)
    ]
    weighted = points.join(lookup(node_stats), "shard").withColumn(
        "through", F.col("size")
    )
    cumulative = with_running_totals(
        weighted, [*split_cols, *sort_cols], ["shard"], {"through": F.sum}
    )

    n_leaves = F.col("n_leaves")
    n_left = shiftright(n_leaves, 1)
    is_left = F.col("through") - F.col("size") / 2 < F.col("total") * (
        n_left / n_leaves
    )
    return cumulative.select(
        "row",
        "size",
        (F.col("shard") + when(is_left, 0).otherwise(n_left)).alias("shard"),
        when(is_left, n_left).otherwise(n_leaves - n_left).alias("n_leaves"),
    )


def _dimension_width(value: Column) -> Column:
    """Return the approximate distinct count minus one, counting null as a value."""
    return approx_count_distinct(xxhash64(value)) - 1
