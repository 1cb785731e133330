"""Test that randomized and approximate jobs stay within their documented error bounds."""

import math
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import avg, col, count

from rooftop.functions.randomness import assign_fold
from rooftop.operators.features import split_train_test
from rooftop.operators.sampling import sample_groups
from rooftop.operators.trends import price_trend_bands
from rooftop.plans.loading import clean_listings
from tests.support import (
    assert_same_rows,
    make_listings_df,
    parametrize_markets,
    select_columns,
    collect_rows,
    make_raw_listing,
)


def group_prices(market, *keys):
    groups = defaultdict(list)
    for row in market.sql(f"SELECT {', '.join(keys)}, price FROM clean"):
        groups[tuple(row[key] for key in keys)].append(row["price"])
    return {key: np.array(prices) for key, prices in groups.items()}


@parametrize_markets("large", "odd", "no_listings")
def test_quantiles_are_observed_prices_within_one_percent_rank_error(market):
    groups = group_prices(market, "city", "ptype", "deal")
    rows = market.run("approx_price_quantiles")
    assert len(rows) == len(groups)
    for row in rows:
        prices = groups[row["city"], row["ptype"], row["deal"]]
        assert row["n"] == len(prices)
        for percentile in (10, 25, 50, 75, 90):
            estimate = row[f"p{percentile}"]
            assert estimate in prices
            assert 100 * (prices < estimate).sum() <= (percentile + 1) * len(prices)
            assert 100 * (prices <= estimate).sum() >= (percentile - 1) * len(prices)


@parametrize_markets("large", "odd", "no_listings")
def test_approx_distinct_counts_are_within_five_percent(market):
    rows = market.run("approx_distinct_adverts")
    exact_rows = market.sql("""
        SELECT
            if(grouping(city) = 1, 'all', 'city') AS grain, city,
            count(*) AS n_sightings, count(DISTINCT listing_id) AS adverts
        FROM (FROM listings_raw UNION ALL BY NAME FROM listing_feed)
        GROUP BY ROLLUP (city) HAVING grouping(city) = 1 OR city IS NOT NULL""")
    exact_columns = ("grain", "city", "n_sightings")
    assert_same_rows(
        select_columns(rows, *exact_columns), select_columns(exact_rows, *exact_columns)
    )
    distinct_counts = {row["city"]: row["adverts"] for row in exact_rows}
    for row in rows:
        assert row["approx_adverts"] == pytest.approx(
            distinct_counts[row["city"]], rel=0.05
        )


@parametrize_markets("large", "odd", "no_listings")
def test_binned_density_error_is_within_half_percent_of_peak(market):
    groups = {
        key: p
        for key, p in group_prices(market, "ptype", "deal").items()
        if np.ptp(p) > 0
    }
    rows = sorted(market.run("market_price_density"), key=lambda row: row["grid_no"])
    assert len(rows) == 200 * len(groups)
    for key, prices in groups.items():
        curve_pdf = pd.DataFrame(
            row for row in rows if (row["ptype"], row["deal"]) == key
        )
        bandwidth = prices.std(ddof=1) * len(prices) ** -0.2
        grid = np.linspace(prices.min(), prices.max(), 200)
        kernel_means = np.array(
            [np.exp(-(((x - prices) / bandwidth) ** 2) / 2).mean() for x in grid]
        )
        exact_density = kernel_means / (bandwidth * math.sqrt(2 * math.pi))
        assert set(curve_pdf.n) == {len(prices)}
        assert curve_pdf.bandwidth.to_numpy() == pytest.approx(bandwidth)
        assert curve_pdf.price.to_numpy() == pytest.approx(grid)
        assert (
            np.abs(curve_pdf.density - exact_density).max()
            <= 0.005 * exact_density.max()
        )


@parametrize_markets("sample", "odd")
def test_trend_bands_use_robust_standard_errors(market):
    bands_pdf = pd.DataFrame(market.run("price_trend_bands")).sort_values("grid_no")
    listings_pdf = pd.DataFrame(market.sql("FROM clean"))
    for feature in ("area", "bedrooms", "bathrooms"):
        x = listings_pdf[feature].astype(float)
        price = listings_pdf.price
        band_pdf = bands_pdf[bands_pdf.feature == feature]
        grid = np.linspace(x.min(), x.max(), 100)
        x_centered = (x - x.mean()).to_numpy()
        linear_fit = np.polynomial.Polynomial.fit(x, price, 1)
        influence = 1 / len(x) + np.outer(grid - x.mean(), x_centered) / (
            x_centered @ x_centered
        )
        half_width = 1.96 * np.linalg.norm(
            influence * (price - linear_fit(x)).to_numpy(), axis=1
        )
        assert band_pdf.x.to_numpy() == pytest.approx(grid)
        assert band_pdf.fit.to_numpy() == pytest.approx(linear_fit(grid))
        assert (band_pdf.hi - band_pdf.fit).to_numpy() == pytest.approx(half_width)
        assert (band_pdf.fit - band_pdf.lo).to_numpy() == pytest.approx(half_width)


def test_trend_bands_match_bootstrap_and_skip_constant_features(spark):
    rng = np.random.default_rng(5)
    area = rng.integers(30, 300, 1500)
    price = (area * rng.uniform(5000, 15_000, 1500)).round()
    rows = [make_raw_listing(i, area=area[i], price=price[i]) for i in range(1500)]
    band_pdf = (
        price_trend_bands(make_listings_df(spark, rows)).orderBy("grid_no").toPandas()
    )
    bootstrap_indices = rng.integers(0, 1500, (1000, 1500))
    bootstrap_fits = [
        np.polyval(np.polyfit(area[idx], price[idx], 1), band_pdf.x)
        for idx in bootstrap_indices
    ]
    lower, upper = np.percentile(bootstrap_fits, [2.5, 97.5], axis=0)
    assert set(band_pdf.feature) == {"area"}
    assert (band_pdf.hi - band_pdf.lo).to_numpy() == pytest.approx(
        upper - lower, rel=0.1
    )


@parametrize_markets("large", "odd", "no_listings")
def test_scatter_sample_preserves_distribution_per_property_type(market):
    columns = ("ptype", "listing_id", "price", "area", "bedrooms", "bathrooms")
    sample_pdf = pd.DataFrame(
        market.run("price_scatter_sample"), columns=[*columns, "weight"]
    )
    listings_pdf = pd.DataFrame(market.sql("FROM clean"), columns=columns)
    assert Counter(map(tuple, sample_pdf[list(columns)].values)) <= Counter(
        map(tuple, listings_pdf.values)
    )
    for ptype, group_pdf in listings_pdf.groupby("ptype"):
        group_sample_pdf = sample_pdf[sample_pdf.ptype == ptype]
        assert len(group_sample_pdf) == min(len(group_pdf), 1000)
        assert group_sample_pdf.weight.sum() == pytest.approx(len(group_pdf))
        for name in ("price", "area", "listing_id"):
            sample_cdf = np.searchsorted(
                np.sort(group_sample_pdf[name]), group_pdf[name], "right"
            ) / len(group_sample_pdf)
            assert (
                np.abs(sample_cdf - group_pdf[name].rank(method="max", pct=True)).max()
                <= 0.08
            )


def test_duplicates_are_sampled_proportionally_regardless_of_partitioning(spark):
    df = spark.range(30_000).selectExpr(
        "id % 2 AS key", "if(id % 3 = 0, -1, id) AS value"
    )
    sampled_rows = sorted(sample_groups(df, ["key"]).collect())
    assert sampled_rows == sorted(sample_groups(df.repartition(3), ["key"]).collect())
    for key in (0, 1):
        assert sampled_rows.count((key, -1, 15.0)) == pytest.approx(333, abs=50)


def test_train_test_split_is_independent_of_row_order(spark, odd):
    listings_df = clean_listings(spark, odd.folder)
    shuffled_split_df = split_train_test(listings_df.repartition(5))
    assert_same_rows(
        collect_rows(shuffled_split_df), collect_rows(split_train_test(listings_df))
    )


def test_folds_are_balanced_and_independent_of_train_test_split(spark):
    split_df = split_train_test(spark.range(30_000).toDF("listing_id"))
    fold_stats_df = split_df.groupBy(assign_fold(3)).agg(
        count("*"), avg(col("is_train").cast("int"))
    )
    expected = np.array([[fold, 10_000, 0.8] for fold in range(3)])
    assert np.array(sorted(fold_stats_df.collect())) == pytest.approx(
        expected, rel=0.03
    )
