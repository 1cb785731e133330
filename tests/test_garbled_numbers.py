"""Extreme but parseable numbers must not break training or affect results that exclude them."""

import math
from fractions import Fraction
from statistics import mean

import pytest
from pyspark.sql.functions import col, lit

from rooftop.functions.precision import snap_to_bounds
from rooftop.operators import comparables, distributions, features, filter_log, trends
from tests.odd_tables import START, generate_edge_case_tables
from tests.support import (
    Market,
    make_df,
    make_listings_df,
    collect_rows,
    make_raw_listing,
    write_tables,
)


@pytest.fixture(scope="module", params=[17, 300])
def garbled(request, spark, tmp_path_factory):
    # Synthetic outliers that simulate concatenated digits, such as a price followed by a phone number.
    digits = "7" * request.param
    tables = generate_edge_case_tables()
    tables["listings_raw"] += [
        make_raw_listing(i, city="Casablanca", **{column: digits})
        for i in range(10)
        for column in ("price", "bedrooms")
    ]
    return Market(spark, write_tables(tmp_path_factory.mktemp("garbled"), **tables))


def test_recommender_factors_are_finite(garbled):
    factors = [
        factor
        for row in garbled.run("fit_recommender")
        for factor in row["factors"] or []
    ]
    assert factors and all(map(math.isfinite, factors))


def test_price_predictions_are_finite(garbled):
    rows = garbled.run("predict_price_clustered")
    assert rows and all(math.isfinite(row["prediction"]) for row in rows)


def test_filtered_means_ignore_excluded_listings(spark):
    bedroom_values = ["7" * 40, 2 * 10**15, "0." + "0" * 30 + "3", "9" * 308]
    rows = [
        make_raw_listing(i, price=i + 1, bedrooms=value)
        for i, value in enumerate(bedroom_values)
    ]
    filters = [(i, START, None, None, i + 1.0, i + 1.0, 0) for i in range(4)]
    kpis_df = filter_log.filtered_kpis(
        make_listings_df(spark, rows), make_df(spark, "filter_requests", filters)
    )
    assert [row.avg_bedrooms for row in sorted(kpis_df.collect())] == list(
        map(float, bedroom_values)
    )


def test_avg_comparable_price_excludes_own_price(spark):
    prices = [78 * 10**38, 2 * 10**15, 1000]
    rows = [make_raw_listing(i, price=price) for i, price in enumerate(prices)]
    gaps = sorted(
        comparables.compute_price_gaps(make_listings_df(spark, rows)).collect()
    )
    expected = [float(Fraction(sum(prices) - own_price, 2)) for own_price in prices]
    assert [row.avg_comparable_price for row in gaps] == pytest.approx(
        expected, rel=1e-15
    )


def smooth_curve(rows):
    price_counts_df = distributions.count_by_price(rows, ["deal"])
    return distributions.estimate_price_density(price_counts_df, ["deal"], exact=False)


@pytest.mark.parametrize(
    ("operator", "column", "order", "powers"),
    [
        (
            trends.price_trend_bands,
            "price",
            ["feature", "grid_no"],
            {"fit": 1, "lo": 1, "hi": 1},
        ),
        (
            trends.price_trend_bands,
            "bedrooms",
            ["feature", "grid_no"],
            {"lo": 0, "hi": 0},
        ),
        (
            lambda rows: trends.fit_price_trend(rows, "bedrooms"),
            "bedrooms",
            ["n"],
            {"slope": -1},
        ),
        (
            smooth_curve,
            "price",
            ["grid_no"],
            {"bandwidth": 1, "density": -1, "scaled": 0},
        ),
        (features.standardize, "bedrooms", ["listing_id"], {"z_bedrooms": 0}),
    ],
)
def test_statistics_scale_with_200_digit_values(spark, operator, column, order, powers):
    rows = [
        make_raw_listing(i, price=1000 + i * i % 37, area=40 + i, bedrooms=i % 5)
        for i in range(30)
    ]
    baseline_df = make_listings_df(spark, rows)
    factor = 2.0**660
    scaled_df = baseline_df.withColumn(column, col(column) * factor)
    expected, actual = (
        collect_rows(operator(df).orderBy(order)) for df in (baseline_df, scaled_df)
    )
    for name, power in powers.items():
        unscaled = [row[name] / factor**power for row in actual]
        assert unscaled == pytest.approx([row[name] for row in expected])


def test_snap_to_bounds_only_corrects_rounding_errors(spark):
    values = [0.9, 1 - 1e-15, 1.5, 2 + 1e-15, 2.1]
    snapped_cols = (snap_to_bounds(lit(value), lit(1.0), lit(2.0)) for value in values)
    assert spark.range(1).select(*snapped_cols).first() == (0.9, 1, 1.5, 2, 2.1)
