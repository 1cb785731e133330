"""Jobs that compare a property or listing with similar listings."""

from pyspark.sql import DataFrame, SparkSession

from rooftop.models.appraisal import appraise
from rooftop.operators import comparables, distributions
from rooftop.plans.loading import clean_listings
from rooftop.schema import LISTING_COLUMNS
from rooftop.sources.tables import read_requests, read_table


def comparables_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each appraised property to listings of its city and type within 20 square metres."""
    properties = read_table(spark, data_dir, "query_points")
    pairs = comparables.comparables_by_area(clean_listings(spark, data_dir), properties)
    return pairs.select("query_id", *LISTING_COLUMNS)


def comparables_in_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each appraised property to similar listings in the cluster used for its valuation."""
    listings = clean_listings(spark, data_dir)
    appraisal = appraise(listings, read_table(spark, data_dir, "query_points"))
    return appraisal.similar_listings(listings)


def comparable_price_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 15-bin histogram of comparable prices for each logged valuation request."""
    requests = read_requests(spark, data_dir, "valuation_requests")
    requests_with_prices = comparables.with_comparable_prices(
        clean_listings(spark, data_dir), requests
    )
    return distributions.explode_histograms(requests_with_prices, ["request_id"])


def comparable_price_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the density of comparable prices for each appraised property."""
    price_counts = distributions.count_by_price(
        comparables_by_area(spark, data_dir), ["query_id"]
    )
    return distributions.estimate_price_density(price_counts, ["query_id"]).drop(
        "n", "bandwidth"
    )


def similar_listing_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the count and prices of similarly sized listings per logged valuation request."""
    requests = read_requests(spark, data_dir, "valuation_requests")
    return comparables.similar_listing_summary(
        clean_listings(spark, data_dir), requests
    )


def price_gap_to_comparables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each asking price's ratio to its comparables' mean, to find bargains and outliers."""
    return comparables.compute_price_gaps(clean_listings(spark, data_dir))
