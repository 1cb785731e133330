"""Jobs that train the recommender and match listings to buyers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rooftop.models import recommender
from rooftop.operators import budgets
from rooftop.operators.staging import lookup, materialize
from rooftop.plans.loading import clean_listings
from rooftop.schema import LISTING_COLUMNS, SEGMENT_KEYS
from rooftop.sources.datasets import publish
from rooftop.sources.tables import read_requests, read_table
from rooftop.sources.workspace import resolve_output_dir


def city_type_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the city-by-type rating matrix used for training, ranked within each city."""
    return recommender.build_rating_matrix(clean_listings(spark, data_dir))


def fit_recommender(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save the recommender, then reload it and return its latent factors."""
    model_path = f"{resolve_output_dir(spark, output_dir)}/recommender"
    recommender.fit_recommender(clean_listings(spark, data_dir)).save(model_path)
    return recommender.Recommender.load(spark, model_path).table


def top_types_per_city(
    spark: SparkSession, data_dir: str, k: int = recommender.TOP_K
) -> DataFrame:
    """Return the top `k` property types per city by predicted rating, with match scores."""
    model = recommender.fit_recommender(clean_listings(spark, data_dir))
    return recommender.with_match_score(model.ranking("city", k))


def top_cities_per_type(
    spark: SparkSession, data_dir: str, k: int = recommender.TOP_K
) -> DataFrame:
    """Return the top `k` cities per property type by predicted rating."""
    return recommender.fit_recommender(clean_listings(spark, data_dir)).ranking(
        "ptype", k
    )


def recommender_holdout_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the recommender's holdout error with a baseline that predicts the mean rating."""
    return recommender.evaluate_holdout(clean_listings(spark, data_dir))


def recommend_listings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each buyer's affordable listings from their city's top five types as JSON.

    Briefs that are incomplete or have an unknown city are written to `unanswered_briefs`.
    """
    output_root = resolve_output_dir(spark, output_dir)
    listings = clean_listings(spark, data_dir)
    briefs = read_table(spark, data_dir, "buyer_briefs")
    model = recommender.fit_recommender(listings)
    briefs_with_status = budgets.with_brief_status(briefs, model.labels("city"))
    publish(
        briefs_with_status.filter(col("status") != "ok"),
        f"{output_root}/unanswered_briefs",
        "json",
    )
    return _publish_recommendations(model, listings, briefs, output_root)


def serve_recommendations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Publish recommendations from the saved model as JSON and return a response per buyer.

    The model is loaded from `model_dir`, which defaults to the path `fit_recommender` writes under
    `output_dir`, and is trained only if missing. Responses distinguish an unknown city from a
    city with no affordable listings.
    """
    output_root = resolve_output_dir(spark, output_dir)
    listings = clean_listings(spark, data_dir)
    briefs = read_table(spark, data_dir, "buyer_briefs")
    model = recommender.load_or_fit_recommender(
        listings, model_dir or f"{output_root}/recommender"
    )
    _publish_recommendations(model, listings, briefs, output_root)
    city_listings = listings.join(lookup(briefs.select("city")), "city", "semi")
    candidates = materialize(city_listings.select(*SEGMENT_KEYS, "price", "bedrooms"))
    return budgets.answer_briefs(candidates, briefs, model.best_pairs("city"))


def recommendation_shortlists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shortlist up to ten listings per logged recommendation request using a single model."""
    required_columns = ["listing_id", *SEGMENT_KEYS, "price", "bedrooms"]
    listings = materialize(clean_listings(spark, data_dir).select(required_columns))
    scores = recommender.fit_recommender(listings).best_pairs("city")
    requests = read_requests(spark, data_dir, "recommendation_requests")
    return budgets.build_shortlists(listings, requests, scores)


def within_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listings of any type that match each buyer's city, budget and minimum bedrooms."""
    briefs = read_table(spark, data_dir, "buyer_briefs")
    matches = budgets.match_briefs(clean_listings(spark, data_dir), briefs)
    return matches.select("brief_id", *LISTING_COLUMNS)


def budget_match_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the match count and price statistics for each logged recommendation request."""
    requests = read_requests(spark, data_dir, "recommendation_requests")
    return budgets.budget_match_summary(clean_listings(spark, data_dir), requests)


def _publish_recommendations(
    model: recommender.Recommender,
    listings: DataFrame,
    briefs: DataFrame,
    output_root: str,
) -> DataFrame:
    recommendations = model.keep_recommended(
        budgets.match_briefs(listings, briefs)
    ).select("brief_id", *LISTING_COLUMNS, "predicted_rating", "match_score")
    return publish(recommendations, f"{output_root}/recommendations", "json")
