"""Row numbers and running totals that scale to large or skewed groups.

A standard window sends each group to one task. Here rows are range-partitioned into roughly equal
partitions regardless of group size, and only per-partition aggregates are carried forward.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
)

from rooftop.operators.staging import lookup, materialize, get_shuffle_partitions

# Maps each column to an aggregate that can merge its own partial results: F.sum, F.min or F.max.
Aggregates = Mapping[str, Callable[[str], Column]]


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], by: Sequence[str] = ()
) -> DataFrame:
    """Add `row_no`, the 1-based row number within each group, ordered by `order_by`."""
    position_exprs = {
        # A struct works as a join key even when the group columns are null or there are none.
        "_group": struct(lit(0), *by),
        "_slice": spark_partition_id(),
        "_serial": monotonically_increasing_id(),
    }
    sorted_df = _range_partition(df, [*by, *order_by]).sortWithinPartitions(
        *by, *order_by
    )
    partitioned = materialize(sorted_df.withColumns(position_exprs))
    preceding_count = coalesce(
        F.sum("_rows").over(_preceding_partitions_window(["_group"])), lit(0)
    )
    offsets = (
        partitioned.groupBy("_group", "_slice")
        .agg(count("*").alias("_rows"), F.min("_serial").alias("_first"))
        .select(
            "_group", "_slice", (preceding_count + 1 - col("_first")).alias("_shift")
        )
    )
    row_no = (col("_serial") + col("_shift")).alias("row_no")
    return partitioned.join(lookup(offsets), ["_group", "_slice"]).select(
        *df.columns, row_no
    )


def with_running_totals(
    df: DataFrame,
    order_by: Sequence[Column | str],
    by: Sequence[str],
    aggregates: Aggregates,
) -> DataFrame:
    """Replace each column in `aggregates` with its inclusive running aggregate within the group.

    Nulls are ignored, so a row of nulls can be inserted to query the totals at its sort position.
    """
    partitioned = materialize(
        _range_partition(df, [*by, *order_by]).withColumn(
            "_slice", spark_partition_id()
        )
    )

    def aggregate_over(window: WindowSpec) -> dict[str, Column]:
        return {name: agg_fn(name).over(window) for name, agg_fn in aggregates.items()}

    preceding_totals = (
        partitioned.groupBy(*by, "_slice")
        .agg(*(agg_fn(name).alias(name) for name, agg_fn in aggregates.items()))
        .withColumns(
            {**aggregate_over(_preceding_partitions_window(by)), "_carried": lit(True)}
        )
    )
    running_window = (
        Window.partitionBy(*by, "_slice")
        .orderBy(col("_carried").asc_nulls_last(), *order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        partitioned.unionByName(preceding_totals, allowMissingColumns=True)
        .withColumns(aggregate_over(running_window))
        .filter(col("_carried").isNull())
        .select(df.columns)
    )


def top_k_per_group(
    df: DataFrame, order_by: Sequence[Column | str], by: Sequence[str], k: int
) -> DataFrame:
    """Return the top `k` rows of each group, with their rank in `rank_no`.

    For `k` up to `spark.sql.optimizer.windowGroupLimitThreshold` (1,000 by default), each task
    keeps only its local top `k` before the shuffle, so skewed groups are not a bottleneck.
    """
    rank = row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn("rank_no", rank).filter(col("rank_no") <= k)


def count_below(
    df: DataFrame, searches: Mapping[str, tuple[str, str]], max_length: int
) -> DataFrame:
    """Add columns that count the elements of a sorted array that are less than a value.

    `searches` maps each output column to a pair of SQL expressions, `(array, value)`. The binary
    search uses one projection per step so that Spark can generate code for it.
    """
    df = df.withColumns(dict.fromkeys(searches, lit(0)))
    for step in (2**power for power in reversed(range(max_length.bit_length()))):
        df = df.withColumns(
            {
                name: expr(
                    f"{name} + if(get({array}, {name} + {step - 1}) < {value}, {step}, 0)"
                )
                for name, (array, value) in searches.items()
            }
        )
    return df


def _range_partition(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition `df`, breaking ties by source partition ID to spread out duplicate keys."""
    with_partition_id = df.withColumn("_origin", spark_partition_id())
    return with_partition_id.repartitionByRange(
        get_shuffle_partitions(df), *order_by, "_origin"
    ).drop("_origin")


def _preceding_partitions_window(by: Sequence[str]) -> WindowSpec:
    """Return a window over a group's preceding summary rows (at most one per shuffle partition)."""
    return (
        Window.partitionBy(*by)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
