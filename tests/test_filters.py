"""Test the single-request operators and their consistency with the batch operators."""

import math

import pytest

from rooftop.operators import browse, cleaning, filters
from rooftop.plans.loading import clean_listings
from rooftop.schema import LISTING_COLUMNS, LISTING_FIELDS
from rooftop.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    make_listings_df,
    select_columns,
    get_physical_plan,
    collect_rows,
    make_raw_listing,
)


@pytest.fixture(scope="module")
def few(spark):
    rows = [
        make_raw_listing(1, price=100, bedrooms=1, title="Vue MER"),
        make_raw_listing(2, price=200, bedrooms=2.5, ptype="Appartements"),
        make_raw_listing(
            3, price=12_000_000, city=" rabat ", title="Équipée, vue jardin"
        ),
        make_raw_listing(4, price=0, city="Rabat Vallon", ptype="maisons"),
    ]
    return make_listings_df(spark, rows)


@pytest.mark.parametrize(
    ("operator", "arguments", "expected"),
    [
        (filters.segment_exact, ("Rabat", "appartements"), [1]),
        (filters.segment_contains, ("ABA", "APPARTEMENTS"), [1, 2, 3]),
        (filters.segment_contains, ("Ra%", "appartements"), []),
        (filters.filter_city_normalized, ("RABAT",), [1, 2, 3]),
        (filters.filter_city_normalized, (" rabat ",), []),
        (filters.within_budget, ("Rabat", 200, 1), [1, 2]),
        (filters.within_budget, ("Rabat", 200, 2), [2]),
        (filters.within_budget, ("Rabat", math.nan, 0), []),
        (filters.filter_listings, (), [1, 2, 3, 4]),
        (filters.filter_listings, ("", "appartements", 100, 0), [1, 3]),
        (filters.filter_listings, ("Rabat", None, math.nan, 100), [1]),
        (filters.filter_listings, (None, None, 200, 100), []),
        (filters.search_listings, ("  mer VUE ",), [1]),
        (filters.search_listings, ("ÉQUIPÉE 12000000",), [3]),
        (filters.search_listings, ("2.5",), [2]),
        (filters.search_listings, ("",), [1, 2, 3, 4]),
    ],
)
def test_single_request_returns_matching_listings(few, operator, arguments, expected):
    assert (
        sorted(row.listing_id for row in operator(few, *arguments).collect())
        == expected
    )


def test_public_fields_exclude_listing_id(few):
    assert tuple(filters.select_public_fields(few).columns) == LISTING_FIELDS


@pytest.mark.parametrize(("by", "ascending"), [("price", True), ("title", False)])
def test_pagination_matches_full_sort(spark, odd, by, ascending):
    listings_df = clean_listings(spark, odd.folder)
    expected_df = (
        browse.sort_listings(listings_df, by, ascending)
        .filter("page_no = 3")
        .orderBy("row_no")
    )
    actual_df = filters.page_listings(listings_df, 3, by, ascending)
    assert collect_rows(actual_df) == select_columns(
        collect_rows(expected_df), *LISTING_COLUMNS
    )
    assert "TakeOrderedAndProject" in get_physical_plan(actual_df)


def test_pagination_handles_deep_and_out_of_range_pages(spark, odd):
    listings_df = clean_listings(spark, odd.folder)
    expected = collect_rows(listings_df.orderBy("ptype", *LISTING_COLUMNS))[300:310]
    assert (
        len(expected) == 10
        and collect_rows(filters.page_listings(listings_df, 30, "ptype")) == expected
    )
    assert all(
        filters.page_listings(listings_df, page).isEmpty()
        for page in (-1, 300_000_000, 10**30)
    )


def test_vocabulary_based_batch_search_matches_reference(spark, odd):
    views_df = read_table(spark, odd.folder, "dashboard_views")
    actual_df = browse.match_searches(
        clean_listings(spark, odd.folder), views_df, max_per_scan=0
    )
    assert_same_rows(collect_rows(actual_df), odd.expected("search_listings"))


def test_segment_filter_is_pushed_down_and_prices_are_parsed_once(spark, sample):
    raw_df = read_table(spark, sample.folder, "listings_raw")
    plan = get_physical_plan(cleaning.clean_segment(raw_df, "Rabat", "maisons"))
    assert "EqualTo(city,Rabat)" in plan and "EqualTo(ptype,maisons)" in plan
    villa_count = len(
        sample.sql("FROM clean WHERE city = 'Rabat' AND ptype = 'villa&riad'")
    )
    assert cleaning.clean_segment(raw_df, "Rabat", "villa&riad").count() == villa_count
    assert plan.count("regexp_replace") == 1
