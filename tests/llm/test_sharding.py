"""Test k-d tree sharding: balance, locality and output files."""

import zlib
from collections import defaultdict
from pathlib import Path

from rooftop.llm import jobs, sharding
from rooftop.sources.datasets import get_current_version, read_published
from tests.support import collect_rows


def group_by_shard(rows):
    shards = defaultdict(list)
    for row in rows:
        shards[row["shard"]].append(row)
    for shard_rows in shards.values():
        assert sorted(row["slot"] for row in shard_rows) == list(range(len(shard_rows)))
    return shards


def test_splits_widest_dimension_until_leaves_reach_target_size(spark, as_if_huge):
    grid = spark.range(256).selectExpr(
        "id doc_id", "id % 16 x", "id div 16 y", "3 size"
    )
    grid = grid.selectExpr("*", "'same' AS constant", "'old' AS shard")
    rows = collect_rows(
        sharding.assign_shards(grid, ["constant", "x", "y"], target_bytes=200)
    )
    assert len(rows) == 256
    assert all(row["shard"] == row["x"] // 8 * 2 + row["y"] // 8 for row in rows)


def test_splits_duplicate_rows_at_weighted_median(spark):
    df = spark.range(300).selectExpr(
        "7L doc_id", "id < 20 heavy", "if(id < 20, 7, 1) size"
    )
    shards = group_by_shard(
        collect_rows(sharding.assign_shards(df, ["heavy"], n_shards=3))
    )
    assert [len(shards[shard_id]) for shard_id in range(3)] == [140, 140, 20]
