"""Convert range predicates into equi-joins on blocks of values, as in a segment tree.

Distinct values are ranked, and a block is an aligned range of 2^level ranks. Each query range
decomposes exactly into at most two blocks per level. Per-block aggregates can therefore answer
every query, regardless of the cardinality of either side.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    explode,
    expr,
    lit,
    map_from_arrays,
    sequence,
    when,
)

from rooftop.operators.ordering import with_running_totals
from rooftop.operators.staging import lookup, materialize

_MAX_LEVEL = 48


def explode_value_blocks(
    df: DataFrame, queries: DataFrame, tolerances: Mapping[str, float]
) -> tuple[DataFrame, DataFrame]:
    """Explode both sides, adding a `<name>_block` join key for each column in `tolerances`.

    Values must be finite. A row and a query match on all block keys exactly once if the row is
    within tolerance, and never otherwise.
    """
    ranked = _rank_values_and_bounds(df, queries, tolerances)
    level = explode(sequence(lit(0), lit(_MAX_LEVEL)))
    start = expr("-(-start >> level)")
    stop = expr("stop >> level")
    boundary_blocks = array(when(start % 2 == 1, start), when(stop % 2 == 1, stop - 1))
    query_blocks = lookup(
        ranked.filter(col("side") != 0)
        .groupBy("name", "value")
        .agg(F.min("rank").alias("start"), F.max("rank").alias("stop"))
        .withColumn("level", level)
        .filter(start < stop)
        .withColumn("number", explode(array_compact(boundary_blocks)))
        .select("name", "value", _block_id(col("number")))
    )
    row_blocks = lookup(
        ranked.filter(col("side") == 0)
        .withColumn("level", level)
        .select("name", "value", _block_id(expr("(rank - 1) >> level")))
        .join(query_blocks, ["name", "block"], "semi")
    )
    for name in tolerances:
        df = _with_blocks(df, row_blocks, name)
        queries = _with_blocks(queries, query_blocks, name)
    return df, queries


def _with_blocks(df: DataFrame, blocks: DataFrame, name: str) -> DataFrame:
    column_blocks = blocks.filter(col("name") == name).select("value", "block")
    return df.join(column_blocks.toDF(name, f"{name}_block"), name)


def _rank_values_and_bounds(
    df: DataFrame, queries: DataFrame, tolerances: Mapping[str, float]
) -> DataFrame:
    """Count the distinct row values up to each value (side 0) and query bound (sides -1 and 1)."""
    row_values, query_values = (
        side.unpivot([], list(tolerances), "name", "value").distinct()
        for side in (df, queries)
    )
    tolerance = map_from_arrays(lit(list(tolerances)), lit(list(tolerances.values())))[
        col("name")
    ]
    values_and_bounds = row_values.withColumn("side", lit(0)).union(
        query_values.withColumn("side", explode(lit([-1, 1])))
    )
    sort_key = col("value") + col("side") * tolerance
    rank_increment = (col("side") == 0).cast("bigint")
    with_sort_key = materialize(
        values_and_bounds.withColumns({"place": sort_key, "rank": rank_increment})
    )
    return with_running_totals(
        with_sort_key, ["place", "side"], ["name"], {"rank": F.sum}
    )


def _block_id(block_index: Column) -> Column:
    return (block_index * (_MAX_LEVEL + 1) + col("level")).alias("block")
