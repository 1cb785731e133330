"""Test the per-group random forests against known target functions and MLlib."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql.functions import avg, col, explode, lit, sequence, sqrt, when

from rooftop.functions.randomness import in_training_split
from rooftop.models.bagging import fit_forests
from rooftop.models.forest import ForestSettings
from rooftop.models.points import holdout_rmse, to_points
from tests.support import assert_same_rows, collect_rows

KEYS, FEATURES = ["group"], ["area", "rooms"]
SETTINGS = ForestSettings(n_trees=30, max_depth=5)


@pytest.fixture(scope="module")
def sales(spark):
    rng = np.random.default_rng(4)
    area = rng.integers(30, 400, 6000)
    rooms = rng.integers(1, 7, 6000)
    price = (area * 8000 + rooms**2 * 40_000) * rng.lognormal(0, 0.2, 6000)
    columns = {"listing_id": range(6000), "area": area, "rooms": rooms, "price": price}
    return spark.createDataFrame(pd.DataFrame(columns).assign(group="a"))


def fit(df):
    return fit_forests(df, KEYS, FEATURES, SETTINGS)


def rmse(scored_df):
    return scored_df.agg(sqrt(avg((col("price") - col("prediction")) ** 2))).first()[0]


@pytest.mark.parametrize("n_variants", [1, 12], ids=["2,000 points", "72,000 points"])
def test_accuracy_matches_mllib(sales, n_variants):
    if n_variants > 1:
        variant = explode(sequence(lit(0), lit(n_variants - 1)))
        unique_id = col("listing_id") * n_variants + col("variant")
        unique_columns = {
            "listing_id": unique_id,
            "rooms": col("rooms") + unique_id / 1e6,
        }
        sales = sales.withColumn("variant", variant).withColumns(unique_columns)
    features_df = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(
        sales
    )
    mllib_regressor = RandomForestRegressor(
        labelCol="price", numTrees=30, maxDepth=5, seed=1
    )
    holdout_df = features_df.where(~in_training_split())
    baseline_rmse = rmse(
        mllib_regressor.fit(features_df.where(in_training_split())).transform(
            holdout_df
        )
    )
    assert rmse(fit(sales).score(holdout_df)) <= 1.03 * baseline_rmse


def test_aggregated_point_rmse_matches_listing_rmse(sales):
    forests = fit(sales)
    scored_points_df = forests.score(to_points(sales, KEYS + FEATURES))
    expected = rmse(forests.score(sales.where(~in_training_split())))
    assert scored_points_df.agg(holdout_rmse(col("prediction"))).first()[
        0
    ] == pytest.approx(expected)


def test_forest_ignores_holdout_rows_and_other_groups(sales):
    corrupted_df = sales.withColumn(
        "price", when(in_training_split(), col("price")).otherwise(1e12)
    )
    other_group_df = sales.withColumns({"group": lit("b"), "price": lit(5.0)})
    forests = fit(corrupted_df.unionByName(other_group_df).repartition(7))
    assert_same_rows(
        collect_rows(forests.score(sales)), collect_rows(fit(sales).score(sales))
    )


def test_each_tree_averages_a_bootstrap_sample_of_observed_prices(spark):
    train_listings = (
        spark.range(20).toDF("listing_id").where(in_training_split()).limit(2).collect()
    )
    rows = [
        (listing.listing_id, "a", 50, 1, price)
        for listing, price in zip(train_listings, (0.0, 1.0))
    ]
    train_df = spark.createDataFrame(rows, ["listing_id", *KEYS, *FEATURES, "price"])
    leaf_values = fit(train_df).table.first().forest.value
    assert len(leaf_values) == SETTINGS.n_trees and {0, 0.5, 1} <= set(leaf_values)
    assert set(leaf_values) <= {
        price_sum / n_samples
        for n_samples in range(1, 12)
        for price_sum in range(n_samples + 1)
    }


def test_predicts_step_and_constant_targets_and_null_for_invalid_inputs(spark):
    train_df = spark.range(900).selectExpr(
        "id AS listing_id",
        "array('step', 'flat', 'huge')[id % 3] AS group",
        "if(id % 2 = 0, 50, 150) AS area",
        "1 AS rooms",
        "array(area * 10D, 0.1D, area * 1e300)[id % 3] AS price",
    )
    expected = {
        ("step", -1e9): 500,
        ("step", 99.0): 500,
        ("step", 101.0): 1500,
        ("flat", 70.0): 0.1,
        ("huge", 150.0): pytest.approx(1.5e302),
        ("step", math.inf): None,
        ("step", None): None,
        ("unknown", 50.0): None,
    }
    queries_df = spark.createDataFrame(list(expected), "group string, area double")
    scored_df = fit(train_df).score(queries_df.withColumn("rooms", lit(3)))
    assert {
        (row.group, row.area): row.prediction for row in scored_df.collect()
    } == expected
