"""Test the skew-handling operators against naive reference implementations."""

import math
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    desc,
    lit,
    row_number,
    spark_partition_id,
    struct,
)

from rooftop.operators.joins import range_join, salted_join, substring_join
from rooftop.operators.ordering import number_rows, with_running_totals
from rooftop.operators.staging import (
    BROADCAST_LIMIT_SETTING,
    broadcast_if_small,
    lookup,
)
from rooftop.operators.value_blocks import explode_value_blocks
from tests.support import get_physical_plan


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame with half its rows on one hot key and a group with a null key."""
    key_expr = (
        "CASE WHEN id % 2 = 0 THEN 'hot' WHEN id % 7 > 0 THEN string(id % 7) END AS key"
    )
    return spark.range(0, 2000, 1, 5).selectExpr(
        key_expr, "id", "nullif(hash(id) % 9, 3) AS value"
    )


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize("by", [[], ["key"]])
def test_row_numbers_match_window_function(skewed, by):
    order_by = [desc("value"), "id"]
    window = Window.partitionBy(by).orderBy(order_by)
    expected_df = skewed.withColumn("row_no", row_number().over(window))
    assert set(number_rows(skewed, order_by, by).collect()) == set(
        expected_df.collect()
    )


@pytest.mark.usefixtures("as_if_huge")
def test_running_totals_match_window_function(skewed):
    aggregations = {"value": F.sum, "low": F.min, "high": F.max}
    df = skewed.withColumns({"low": F.hash("id"), "high": F.hash("id")})
    window = Window.partitionBy("key").orderBy("id")
    expected_df = df.withColumns(
        {name: agg_fn(name).over(window) for name, agg_fn in aggregations.items()}
    )
    assert set(with_running_totals(df, ["id"], ["key"], aggregations).collect()) == set(
        expected_df.collect()
    )


def test_number_rows_distributes_identical_rows_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    numbered_df = number_rows(
        spark.range(0, 8000, 1, 16).select(lit(1).alias("same")), ["same"]
    )
    result_pdf = numbered_df.select(
        "row_no", spark_partition_id().alias("task")
    ).toPandas()
    assert sorted(result_pdf.row_no) == list(range(1, 8001))
    assert result_pdf.task.value_counts().max() <= 2000


def test_range_join_returns_exactly_the_pairs_within_tolerance(spark):
    rng = random.Random(1)
    x_values = [*(n / 2 for n in range(-90, 90)), 1e300, -1e300, 2.0**53]
    rows = [
        (i, rng.choice("ab"), rng.choice(x_values), rng.randint(0, 8) / 2)
        for i in range(400)
    ]
    x_values += [math.nan, math.inf] * 5
    probes = [
        (i, rng.choice("abc"), rng.choice(x_values), rng.randint(0, 8) / 2)
        for i in range(150)
    ]
    pairs_df = range_join(
        spark.createDataFrame(rows, "row int, key string, x double, y double"),
        spark.createDataFrame(probes, "probe int, key string, x double, y double"),
        ["key"],
        {"x": 20, "y": 1},
    )
    assert sorted(pairs_df.select("row", "probe").collect()) == [
        (row_id, probe_id)
        for row_id, key, x, y in rows
        for probe_id, probe_key, probe_x, probe_y in probes
        if key == probe_key and abs(x - probe_x) <= 20 and abs(y - probe_y) <= 1
    ]


def test_substring_join_returns_each_matching_pair_once(spark):
    long_name = "a town with a very long name"
    texts = [
        "banana",
        "aaaa",
        "",
        "🏠 ra%",
        f"{long_name} north",
        f"{long_name} south, {long_name} north",
    ]
    substrings = [
        "a",
        "aa",
        "ana",
        "banana",
        "bananas",
        "%",
        "r.",
        "🏠 r",
        long_name,
        f"{long_name} north",
    ]
    pairs_df = substring_join(
        spark.createDataFrame([(text,) for text in texts], ["text"]),
        "text",
        spark.createDataFrame([(substring,) for substring in substrings], ["needle"]),
        "needle",
    )
    expected = [
        (text, substring)
        for text in texts
        for substring in substrings
        if substring in text
    ]
    assert sorted(pairs_df.collect()) == sorted(expected)


@pytest.mark.parametrize("prepare", [lookup, broadcast_if_small])
@pytest.mark.parametrize(("text_length", "is_broadcast"), [(10, True), (10_000, False)])
def test_broadcast_depends_on_measured_size_in_bytes(
    spark, configure, prepare, text_length, is_broadcast
):
    configure(
        {"spark.sql.autoBroadcastJoinThreshold": "-1", BROADCAST_LIMIT_SETTING: "5000"}
    )
    nested_col = array(struct(lit("x" * text_length).alias("text")))
    lookup_df = prepare(spark.range(3).withColumn("nested", nested_col))
    assert (
        "BroadcastHashJoin" in get_physical_plan(spark.range(100).join(lookup_df, "id"))
    ) == is_broadcast


def test_lookup_uses_aqe_skew_join_above_broadcast_limit(spark, configure, as_if_huge):
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    skewed_df = spark.range(0, 60_000, 1, 12).selectExpr(
        "if(id % 4 > 0, 0, id) AS key", "id AS value"
    )
    joined_df = skewed_df.join(
        lookup(spark.range(60_000).toDF("key").distinct()), "key", "left"
    )
    assert len(joined_df.collect()) == 60_000
    assert "skew=true" in get_physical_plan(joined_df)


def test_salted_join_distributes_hot_key_above_broadcast_limit(
    spark, skewed, as_if_huge
):
    lookup_df = spark.createDataFrame([("hot", 1), ("3", 2)], "key string, model int")
    joined_df = salted_join(skewed, lookup_df, ["key"], rows_per_salt=20)
    result_pdf = joined_df.withColumn("task", spark_partition_id()).toPandas()
    assert sorted(result_pdf.id) == sorted(
        row.id for row in skewed.join(lookup_df, "key").collect()
    )
    assert result_pdf.task.value_counts().max() < len(result_pdf) / 3


def test_rows_share_exactly_one_block_with_each_query_in_range(spark):
    rng = random.Random(2)
    rows, queries = (
        [(i, rng.randint(-40, 160) / 16, rng.randint(0, 50) / 10) for i in range(300)]
        for _ in range(2)
    )
    row_blocks_df, query_blocks_df = explode_value_blocks(
        spark.createDataFrame(rows, "row int, x double, y double"),
        spark.createDataFrame(queries, "question int, x double, y double"),
        {"x": 2, "y": 1},
    )
    assert sorted(
        row_blocks_df.join(query_blocks_df, ["x_block", "y_block"])
        .select("row", "question")
        .collect()
    ) == [
        (row_id, query_id)
        for row_id, x, y in rows
        for query_id, query_x, query_y in queries
        if query_x - 2 <= x <= query_x + 2 and query_y - 1 <= y <= query_y + 1
    ]
