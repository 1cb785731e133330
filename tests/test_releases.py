"""Tests that jobs reuse the published, typed listings until the raw table changes."""

from rooftop.plans import inputs, loading, market, site
from tests.support import (
    add_file,
    assert_same_rows,
    get_physical_plan,
    collect_rows,
    make_raw_listing,
)


def test_jobs_skip_parsing_until_raw_table_changes(spark, tmp_path):
    def append_raw_listings(*prices):
        rows = [
            make_raw_listing(city="Rabat", ptype="villa & riad", price=price)
            for price in prices
        ]
        add_file(tmp_path, "listings_raw", rows)

    def plan_has_parsing(df):
        return "regexp" in get_physical_plan(df)

    def collect_prices(listings):
        return sorted(row.price for row in listings.collect())

    data_dir = str(tmp_path)
    append_raw_listings("1 000 DH", "3 000 DH", "3 000 DH", None)
    parsed_df = loading.clean_listings(spark, data_dir)
    ptype = parsed_df.first().ptype
    assert plan_has_parsing(parsed_df)

    site.refresh_site_data(spark, data_dir, output_dir=data_dir)
    published_df = loading.clean_listings(spark, data_dir)
    segment_df = inputs.load_segment_listings(spark, data_dir, "Rabat", ptype)
    assert published_df.dtypes == parsed_df.dtypes
    assert_same_rows(collect_rows(published_df), collect_rows(parsed_df))
    assert collect_prices(segment_df) == [1000, 3000, 3000]
    assert not any(
        map(
            plan_has_parsing,
            [published_df, segment_df, market.avg_price_by_city(spark, data_dir)],
        )
    )

    append_raw_listings("5 000 DH")
    assert collect_prices(loading.clean_listings(spark, data_dir)) == [
        1000,
        3000,
        3000,
        5000,
    ]
    assert inputs.load_segment_listings(spark, data_dir, "Rabat", ptype).count() == 4
