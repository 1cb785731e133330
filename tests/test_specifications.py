"""Tests that each job with a reference SQL query returns the same rows as that query."""

import pytest

from rooftop import catalog
from tests.support import assert_same_rows, parametrize_markets, collect_rows

# Jobs that split their groups or use a different join strategy for large inputs.
SIZE_DEPENDENT_JOBS = [
    "budget_match_summary",
    "check_valuation_requests",
    "comparable_price_histogram",
    "dashboard_view_pages",
    "filtered_kpis",
    "filtered_price_pages",
    "load_indexed_listings",
    "price_gap_to_comparables",
    "similar_listing_summary",
    "sort_listings",
]


@parametrize_markets("sample", "odd", "no_listings")
@pytest.mark.parametrize("job", catalog.get_reference_queries())
def test_job_matches_reference_query(job, market):
    assert_same_rows(market.run(job), market.expected(job))


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize("job", SIZE_DEPENDENT_JOBS)
def test_large_input_code_path_matches_reference_query(job, spark, odd):
    assert_same_rows(
        collect_rows(catalog.get_jobs()[job](spark, odd.folder)), odd.expected(job)
    )
