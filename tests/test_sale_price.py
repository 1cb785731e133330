"""Tests for the market-wide sale price model."""

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql.functions import explode, expr, lit, sequence

from rooftop.functions.randomness import in_training_split
from rooftop.models.forest import ForestSettings
from rooftop.models.sale_price import SalePriceModel, fit_sale_model, tune_sale_model
from tests.support import (
    assert_same_rows,
    make_listings_df,
    collect_rows,
    make_raw_listing,
)

COLUMNS = ("listing_id", "city", "ptype", "area", "bedrooms", "bathrooms", "price")
SMALL_FOREST = ForestSettings(n_trees=5, max_depth=3)


def test_reloaded_model_with_many_cities_gives_same_predictions(spark, tmp_path):
    rows = [
        make_raw_listing(i, city=f"Town {i % 70}", area=i, price=9000 * i)
        for i in range(30, 170)
    ]
    sales = make_listings_df(spark, rows)
    model = fit_sale_model(sales, SMALL_FOREST)
    model.save(str(tmp_path))
    reloaded = SalePriceModel.load(spark, str(tmp_path))
    assert_same_rows(
        collect_rows(reloaded.score(sales)), collect_rows(model.score(sales))
    )


def test_model_without_sales_can_be_saved_and_predicts_null(spark, tmp_path):
    rentals = make_listings_df(
        spark, [make_raw_listing(i, deal="louer") for i in range(5)]
    )
    fit_sale_model(rentals).save(str(tmp_path))
    scored = SalePriceModel.load(spark, str(tmp_path)).score(rentals)
    assert [row.prediction for row in scored.collect()] == [None] * 5


def test_tuning_selects_no_model_when_a_fold_is_empty(spark):
    results, model = tune_sale_model(
        make_listings_df(
            spark,
            [make_raw_listing(1), make_raw_listing(1, area=50), make_raw_listing(2)],
        )
    )
    assert model is None
    assert [row[2:] for row in results.collect()] == [(3, None, None, None, False)] * 4


def test_predictions_match_mllib_with_many_duplicate_feature_vectors(spark):
    rows = [
        make_raw_listing(i, area=50 * (1 + i % 3), price=10**6 * 2 ** (i % 3))
        for i in range(3000)
    ]
    sales = make_listings_df(spark, rows)
    settings = ForestSettings(n_trees=300, max_depth=2)
    features_df = sales.withColumn(
        "features", array_to_vector(expr("array(area, 2D, 1D, 0D, 0D)"))
    )
    regressor = RandomForestRegressor(
        labelCol="price", numTrees=300, maxDepth=2, seed=settings.seed
    )
    expected_df = regressor.fit(features_df.filter(in_training_split())).transform(
        features_df
    )
    actual_df = fit_sale_model(sales, settings).score(sales)
    actual, expected = (
        dict(df.select("area", "prediction").collect())
        for df in (actual_df, expected_df)
    )
    assert actual == pytest.approx(expected, rel=0.05)


@pytest.fixture
def fitted_on(monkeypatch):
    """Record the training DataFrame passed to each RandomForestRegressor.fit call."""
    training_dfs = []
    original_fit = RandomForestRegressor.fit

    def record_and_fit(estimator, training_df):
        training_dfs.append(training_df)
        return original_fit(estimator, training_df)

    monkeypatch.setattr(RandomForestRegressor, "fit", record_and_fit)
    return training_dfs


def test_large_input_trains_on_full_split_without_extra_partitions(spark, fitted_on):
    ids = explode(sequence(lit(1).cast("bigint"), lit(400_000)))
    sales = make_listings_df(spark, [make_raw_listing(1)]).withColumn("listing_id", ids)
    fit_sale_model(sales, ForestSettings(n_trees=1, max_depth=1))
    (training_df,) = fitted_on
    assert training_df.count() == sales.filter(in_training_split()).count()
    assert training_df.rdd.getNumPartitions() == 24


def test_tuning_shuffles_each_fold_once_for_all_settings(spark, fitted_on, capsys):
    sales = make_listings_df(
        spark, [make_raw_listing(i, area=i, price=9000 * i) for i in range(30, 90)] * 2
    )
    tune_sale_model(
        sales, [ForestSettings(n_trees, 1) for n_trees in (1, 2)], n_folds=2
    )
    *trial_counts, final_count = (training_df.count() for training_df in fitted_on)
    assert (len(trial_counts), sum(trial_counts), final_count) == (4, 240, 120)
    for training_df in fitted_on:
        training_df.explain()
    assert "Exchange" not in capsys.readouterr().out
    assert len(set(map(id, fitted_on))) == 3
