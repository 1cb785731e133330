"""Recommend property types for each city, and use them to recommend listings to buyers.

No user interaction history is available. Instead, each listing's price counts as one rating of its
type by its city, so a high score means that the type is highly valued in that city.
"""

import math
from dataclasses import dataclass
from functools import cached_property
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    inline,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from rooftop.functions.labels import match_score
from rooftop.models.factorization import FactorSettings, factorize
from rooftop.models.points import holdout_rmse, mean_training_price, to_points
from rooftop.operators.ordering import top_k_per_group
from rooftop.operators.staging import lookup, materialize, get_shuffle_partitions
from rooftop.schema import SEGMENT_KEYS
from rooftop.sources import datasets

# Ratings are prices in millions of dirhams; the top five types are recommended for each city.
PRICE_PER_RATING = 1_000_000
TOP_K = 5

TYPES_PER_PASS = 10_000


@dataclass(frozen=True)
class Recommender:
    """A fitted ALS model. `table` has columns `(side, label, n_ratings, n_train, factors)`.

    `side` is 'city' or 'ptype'. A label without training ratings has null factors.
    """

    table: DataFrame

    def labels(self, side: str) -> DataFrame:
        """Return all labels of one side, including untrained ones, with their `n_listings`."""
        df = self.table.filter(col("side") == side)
        return df.select(col("label").alias(side), col("n_ratings").alias("n_listings"))

    def score(self, df: DataFrame) -> DataFrame:
        """Add the `predicted_rating` of each row's city and type; null if either is untrained."""
        joined = df
        for side in SEGMENT_KEYS:
            joined = joined.join(lookup(self._factors(side)), side, "left")
        return joined.select(*df.columns, self._predicted_rating)

    def best_pairs(
        self, side: str, k: int = TOP_K, types_per_pass: int = TYPES_PER_PASS
    ) -> DataFrame:
        """Return the top `k` trained pairs per 'city' or per 'ptype', with their `rank_no`.

        Each task scores its cities against a bounded batch of types and emits only its top `k` per
        label. If the types do not fit in one batch, they are processed in multiple passes.
        """
        (other_side,) = set(SEGMENT_KEYS) - {side}
        cities = self._factors("city").repartition(
            get_shuffle_partitions(self.table), "city"
        )
        types = self._factors("ptype")
        n_passes = max(math.ceil(types.count() / types_per_pass), 1)
        top_pairs = None
        for pass_idx in range(n_passes):
            batch = types.filter(pmod(xxhash64("ptype"), n_passes) == pass_idx)
            batch = batch.agg(collect_list(struct("ptype", "ptype_factors"))).scalar()
            scores = cities.withColumn("batch", batch).select("*", inline("batch"))
            scores = scores.select(*SEGMENT_KEYS, self._predicted_rating)
            if top_pairs is not None:
                scores = scores.unionByName(materialize(top_pairs.drop("rank_no")))
            top_pairs = top_k_per_group(
                scores, [desc("predicted_rating"), other_side], [side], k
            )
        return top_pairs

    def ranking(self, side: str, k: int = TOP_K) -> DataFrame:
        """Return `best_pairs` with a row for every label and rank, padding gaps with nulls."""
        (other_side,) = set(SEGMENT_KEYS) - {side}
        n_ranks = (
            self.labels(other_side).agg(least(count("*"), lit(k)).cast("int")).scalar()
        )
        return (
            self.labels(side)
            .withColumn("n_ranks", n_ranks)
            .withColumn("rank_no", explode(sequence(lit(1), "n_ranks")))
            .join(self.best_pairs(side, k), [side, "rank_no"], "left")
            .select(side, "rank_no", "n_listings", other_side, "predicted_rating")
        )

    def keep_recommended(self, listings: DataFrame, k: int = TOP_K) -> DataFrame:
        """Filter listings to their city's top `k` types, adding the rating and match score."""
        scores = with_match_score(self.best_pairs("city", k).drop("rank_no"))
        return listings.join(lookup(scores), list(SEGMENT_KEYS))

    def save(self, location: str) -> None:
        """Publish the factors together with their labels."""
        datasets.publish(self.table, location)

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> Self:
        """Load the latest model saved at `location`."""
        return cls(datasets.read_published(spark, location))

    @cached_property
    def _predicted_rating(self) -> Column:
        """The dot product of the city and type factors, unrolled to enable Spark codegen."""
        rank = self.table.agg(F.max(array_size("factors"))).first()[0] or 1
        products = (f"city_factors[{i}] * ptype_factors[{i}]" for i in range(rank))
        return expr(" + ".join(products)).alias("predicted_rating")

    def _factors(self, side: str) -> DataFrame:
        trained = self.table.filter((col("side") == side) & col("factors").isNotNull())
        return trained.select(
            col("label").alias(side), col("factors").alias(f"{side}_factors")
        )


def price_rating(price: Column) -> Column:
    """Convert a listing price to a rating."""
    return price / PRICE_PER_RATING


def with_match_score(scores: DataFrame) -> DataFrame:
    """Add the `match_score` that the site shows for each `predicted_rating`."""
    return scores.withColumn("match_score", match_score(col("predicted_rating")))


def build_rating_matrix(listings: DataFrame) -> DataFrame:
    """Aggregate observed ratings by city and type, ranked by mean price within each city."""
    pairs = listings.groupBy(*SEGMENT_KEYS).agg(
        count("*").alias("n_ratings"),
        avg("price").alias("avg_price"),
        price_rating(avg("price")).alias("avg_rating"),
        price_rating(F.min("price")).alias("min_rating"),
        price_rating(F.max("price")).alias("max_rating"),
    )
    rank_window = Window.partitionBy("city").orderBy(desc("avg_price"), "ptype")
    return pairs.withColumn("rank_no", row_number().over(rank_window)).drop("avg_price")


def fit_recommender(
    listings: DataFrame, settings: FactorSettings = FactorSettings()
) -> Recommender:
    """Fit the recommender on the training split, scanning the listings once."""
    return _fit_points(to_points(listings, SEGMENT_KEYS), settings)


def load_or_fit_recommender(listings: DataFrame, location: str) -> Recommender:
    """Load the model at `location`, first fitting it on `listings` and saving it if missing."""
    if not datasets.is_published(listings.sparkSession, location):
        fit_recommender(listings).save(location)
    return Recommender.load(listings.sparkSession, location)


def evaluate_holdout(
    listings: DataFrame, settings: FactorSettings = FactorSettings()
) -> DataFrame:
    """Fit the model and compute its holdout RMSE, excluding cold-start cities and types."""
    points = to_points(listings, SEGMENT_KEYS)
    is_scored = col("predicted_rating").isNotNull()
    scored = _fit_points(points, settings).score(points)
    scored = scored.withColumns(
        {
            "scored": when(is_scored, col("test")),
            "cold": when(~is_scored, col("test")),
            "baseline": points.agg(mean_training_price()).scalar(),
        }
    )
    counts = {
        "n_ratings": "n",
        "n_train": "train.n",
        "n_cold": "cold.n",
        "n_scored": "scored.n",
    }
    errors = {
        "rmse": holdout_rmse(col("predicted_rating") * PRICE_PER_RATING, "scored"),
        "baseline_rmse": holdout_rmse(col("baseline"), "scored"),
    }
    return scored.agg(
        *(
            coalesce(F.sum(source), lit(0)).alias(name)
            for name, source in counts.items()
        ),
        *(price_rating(error).alias(name) for name, error in errors.items()),
    )


def _fit_points(points: DataFrame, settings: FactorSettings) -> Recommender:
    n_train = col("train.n")
    total = n_train * price_rating(col("train.mean"))
    pairs = points.filter(n_train > 0).select(
        *SEGMENT_KEYS, n_train.alias("n"), total.alias("total")
    )
    cities, types = (
        points.groupBy(side)
        .agg(F.sum("n").alias("n_ratings"), F.sum(n_train).alias("n_train"))
        .join(factors, side, "left")
        .withColumnRenamed(side, "label")
        .select(lit(side).alias("side"), "*")
        for side, factors in zip(SEGMENT_KEYS, factorize(pairs, settings))
    )
    return Recommender(materialize(cities.unionByName(types)))
