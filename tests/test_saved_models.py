"""Tests for saved models, which score without retraining and are refreshed per segment."""

import pytest
from rooftop.plans import saved_models
from tests.support import assert_same_rows, select_columns, collect_rows

VALUATION_COLUMNS = (
    "query_id",
    "status",
    "n_segment",
    "cluster_id",
    "prediction",
    "rmse",
)


def test_saved_cluster_models_match_valuation_reports(spark, odd, tmp_path, request):
    expected = select_columns(odd.run("export_valuation_reports"), *VALUATION_COLUMNS)
    assert {row["status"] for row in expected} == {"ok", "invalid", "no_data"}
    for _ in ("with broadcasts", "without"):
        actual = collect_rows(saved_models.route_and_score(spark, odd.folder, tmp_path))
        assert_same_rows(select_columns(actual, *VALUATION_COLUMNS), expected)
        request.getfixturevalue("as_if_huge")
    assert all(row["cluster_id"] is None for row in actual if row["status"] != "ok")
