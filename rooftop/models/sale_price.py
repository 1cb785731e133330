"""A single market-wide MLlib random forest that predicts the price of sale listings.

It is trained on individual listings, including duplicates. Category codes are treated as
continuous features, so there is no limit on the number of cities.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched
from statistics import fmean
from typing import Self

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    avg,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    least,
    lit,
    sequence,
    size,
    when,
)

from rooftop.functions.precision import root_mean_square, snap_to_bounds
from rooftop.functions.predicates import is_valid_property, request_status
from rooftop.functions.randomness import assign_fold, in_training_split
from rooftop.models.forest import ForestSettings
from rooftop.models.points import to_examples
from rooftop.operators.features import (
    FULL_FEATURES,
    SEGMENT_CODES,
    assemble_features,
    index_categories,
    lookup_codes,
)
from rooftop.operators.staging import broadcast_if_small, materialize
from rooftop.schema import SALE, SEGMENT_KEYS, SIZE_FEATURES
from rooftop.session import run_concurrently
from rooftop.sources import datasets

SALE_FOREST = ForestSettings(n_trees=50, max_depth=5)
TUNING_GRID = tuple(
    ForestSettings(n_trees, depth) for n_trees in (20, 50) for depth in (5, 8)
)
N_FOLDS = 3

_LISTINGS_PER_SMALL_TASK = 10_000
_LISTINGS_PER_FULL_TASK = 500_000
_MAX_SMALL_TASKS = 24
_TUNING_SCHEMA = (
    "n_trees int, max_depth int, n_listings bigint, fold_rmse array<double>, "
    "cv_rmse double, baseline_rmse double, is_best boolean"
)


@dataclass(frozen=True)
class SalePriceModel:
    """A fitted forest (None if there was no training data) and the `segments` it can score.

    `segments` holds the category codes of every city and type on sale and the training price range.
    """

    forest: RandomForestRegressionModel | None
    segments: DataFrame

    def score(self, df: DataFrame) -> DataFrame:
        """Add `is_on_sale`, for the row's city and type, and `prediction`. Supports streaming."""
        encoded = df.join(broadcast_if_small(self.segments), list(SEGMENT_KEYS), "left")
        is_on_sale = col("city_idx").isNotNull().alias("is_on_sale")
        prediction = lit(None).cast("double")
        if self.forest is not None:
            features = assemble_features(FULL_FEATURES)
            vector = array_to_vector(
                coalesce(features, lit([0.0] * len(FULL_FEATURES)))
            )
            encoded = self.forest.transform(encoded.withColumn("features", vector))
            bounded_prediction = snap_to_bounds(
                *map(col, ("prediction", "lowest", "highest"))
            )
            prediction = when(features.isNotNull(), bounded_prediction)
        return encoded.select(*df.columns, is_on_sale, prediction.alias("prediction"))

    def answer(self, requests: DataFrame) -> DataFrame:
        """Add each valuation request's `status` and, if that is 'ok', its `prediction`."""
        status = request_status(is_valid_property(), col("is_on_sale"))
        return self.score(requests).select(
            *requests.columns,
            status.alias("status"),
            when(status == "ok", col("prediction")).alias("prediction"),
        )

    def save(self, location: str) -> None:
        """Publish the forest together with its category codes."""
        with datasets.new_version(self.segments.sparkSession, location) as version_dir:
            self.segments.write.parquet(f"{version_dir}/segments")
            if self.forest is not None:
                self.forest.save(f"{version_dir}/forest")

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> Self:
        """Load the latest model saved at `location`."""
        version_dir = datasets.get_current_version(spark, location)
        is_trained = datasets.exists(spark, f"{version_dir}/forest")
        forest = (
            RandomForestRegressionModel.load(f"{version_dir}/forest")
            if is_trained
            else None
        )
        return cls(forest, spark.read.parquet(f"{version_dir}/segments"))


def fit_sale_model(
    listings: DataFrame, settings: ForestSettings = SALE_FOREST
) -> SalePriceModel:
    """Fit on the training split of the sale listings. Category codes come from all listings."""
    return _fit_model(_encode_sales(listings), in_training_split(), settings)


def tune_sale_model(
    listings: DataFrame,
    grid: Sequence[ForestSettings] = TUNING_GRID,
    n_folds: int = N_FOLDS,
) -> tuple[DataFrame, SalePriceModel | None]:
    """Run a cross-validated grid search; return the errors and the best model refit on all sales.

    If any fold is empty, the errors are null and the model is None.
    """
    spark = listings.sparkSession
    sales = _encode_sales(listings).withColumn("fold", assign_fold(n_folds))
    n_listings, n_nonempty_folds = sales.agg(
        count("*"), size(collect_set("fold"))
    ).first()
    if n_nonempty_folds < n_folds:
        rows = [
            (s.n_trees, s.max_depth, n_listings, None, None, None, False) for s in grid
        ]
        return spark.createDataFrame(rows, _TUNING_SCHEMA), None
    folds = range(n_folds)
    train_dfs = [sales.filter(col("fold") != fold) for fold in folds]
    examples = run_concurrently(
        spark, *(partial(_prepare_training_examples, df) for df in train_dfs)
    )
    trials = [
        partial(_evaluate_forest, sales, fold, examples[fold], settings)
        for settings in grid
        for fold in folds
    ]
    trials += [partial(_evaluate_baseline, sales, fold) for fold in folds]
    # Each running fit caches a bootstrap sample of all rows, so limit concurrency on large inputs.
    row_capacity = spark.sparkContext.defaultParallelism * _LISTINGS_PER_FULL_TASK
    results = run_concurrently(
        spark, *trials, at_most=math.ceil(row_capacity / n_listings)
    )
    *grid_errors, baseline_errors = batched(results, n_folds)
    errors = dict(zip(grid, grid_errors))
    baseline_rmse = fmean(baseline_errors)
    best = min(grid, key=lambda s: (fmean(errors[s]), s.n_trees, s.max_depth))
    rows = [
        (
            s.n_trees,
            s.max_depth,
            n_listings,
            errors[s],
            fmean(errors[s]),
            baseline_rmse,
            s == best,
        )
        for s in grid
    ]
    return spark.createDataFrame(rows, _TUNING_SCHEMA), _fit_model(
        sales, lit(True), best
    )


def _encode_sales(listings: DataFrame) -> DataFrame:
    """Return the sale listings with category codes indexed across all deal types."""
    examples = to_examples(listings, [*SEGMENT_KEYS, "deal", *SIZE_FEATURES])
    codes = index_categories(examples, SEGMENT_KEYS)
    return materialize(
        lookup_codes(examples.filter(col("deal") == SALE), codes, SEGMENT_KEYS)
    )


def _fit_model(
    sales: DataFrame, is_training: Column, settings: ForestSettings
) -> SalePriceModel:
    train_df = sales.filter(is_training)
    lowest, highest = train_df.agg(F.min("price"), F.max("price")).first()
    price_range = {
        "lowest": lit(lowest).cast("double"),
        "highest": lit(highest).cast("double"),
    }
    segments = (
        sales.select(*SEGMENT_KEYS, *SEGMENT_CODES).distinct().withColumns(price_range)
    )
    forest = (
        None
        if lowest is None
        else _fit_forest(_prepare_training_examples(train_df), settings)
    )
    return SalePriceModel(forest, materialize(segments))


def _num_training_partitions(n_listings: int) -> int:
    """Return the number of partitions to use for the training listings.

    Each partition shuffles histograms for every node of every tree, regardless of its row count.
    Beyond `_MAX_SMALL_TASKS`, partitions therefore grow to full size before more are added.
    """
    n_small_tasks = min(
        math.ceil(n_listings / _LISTINGS_PER_SMALL_TASK), _MAX_SMALL_TASKS
    )
    return max(n_small_tasks, math.ceil(n_listings / _LISTINGS_PER_FULL_TASK))


def _prepare_training_examples(sales: DataFrame) -> DataFrame:
    """Return each listing's `features` and `label`, partitioned once for reuse across fits."""
    columns = ["listing_id", "price", *FULL_FEATURES]
    # Run-length encode duplicate rows for the shuffle, capping the run length to avoid skew.
    max_run_length = lit(_LISTINGS_PER_SMALL_TASK)
    run_starts = sequence(lit(0), col("count") - 1, max_run_length)
    run_length = least(col("count") - col("run"), max_run_length).cast("int")
    # MLlib's random sampling depends on row order, so the order must depend only on the data.
    runs = materialize(
        sales.groupBy(*columns)
        .count()
        .withColumn("run", explode(run_starts))
        .repartition(_num_training_partitions(sales.count()), *columns, "run")
        .sortWithinPartitions(*columns, "run")
        .select("price", *FULL_FEATURES, run_length.alias("length"))
    )
    label = explode(array_repeat("price", col("length"))).alias("label")
    return runs.select(_feature_vector(), label)


def _fit_forest(
    examples: DataFrame, settings: ForestSettings
) -> RandomForestRegressionModel:
    return RandomForestRegressor(
        numTrees=settings.n_trees,
        maxDepth=settings.max_depth,
        maxBins=settings.max_bins,
        seed=settings.seed,
    ).fit(examples)


def _evaluate_forest(
    sales: DataFrame, fold: int, examples: DataFrame, settings: ForestSettings
) -> float:
    """Fit a forest on the other folds' `examples` and return its RMSE on `fold`."""
    forest = _fit_forest(examples, settings)
    return _compute_fold_rmse(
        forest.transform(sales.select("*", _feature_vector())), fold
    )


def _evaluate_baseline(sales: DataFrame, fold: int) -> float:
    """Return the RMSE on `fold` of a baseline that predicts the other folds' mean price."""
    mean_price = sales.filter(col("fold") != fold).agg(avg("price"))
    return _compute_fold_rmse(sales.withColumn("prediction", mean_price.scalar()), fold)


def _compute_fold_rmse(scored: DataFrame, fold: int) -> float:
    rmse = root_mean_square(col("price") - col("prediction"))
    return scored.filter(col("fold") == fold).agg(rmse).first()[0]


def _feature_vector() -> Column:
    return array_to_vector(assemble_features(FULL_FEATURES)).alias("features")
