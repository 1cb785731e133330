"""Test that results too large to broadcast join to the same rows and shuffle only those rows."""

import re

import pytest
from pyspark.sql.functions import col

from rooftop.llm import jobs, screening
from tests.support import get_physical_plan


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(60_000).select(col("id").cast("int"))
    keys = spark.range(0, 60_000, 3)
    candidates, unmatched = screening.split_by_bloom_filter(
        df, col("id"), keys, 20_000, "_work"
    )
    candidate_ids, unmatched_ids = (
        part.toArrow()["id"].to_pylist() for part in (candidates, unmatched)
    )
    assert sorted(candidate_ids + unmatched_ids) == list(range(60_000))
    assert all(row_id % 3 for row_id in unmatched_ids)
    assert len(candidate_ids) < 20_400
    assert "hashpartitioning" not in get_physical_plan(unmatched)
