"""Jobs that predict prices for properties submitted by visitors."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, lower

from rooftop.functions.predicates import all_finite
from rooftop.models.appraisal import VALUATION_COLUMNS, appraise
from rooftop.models.points import to_examples
from rooftop.models.valuation import predict_price_by_area
from rooftop.operators import comparables, distributions, filters, segments
from rooftop.plans.inputs import load_segment_listings
from rooftop.plans.loading import clean_listings
from rooftop.schema import SEGMENT_KEYS, SIZE_FEATURES
from rooftop.session import run_concurrently
from rooftop.sources.datasets import publish
from rooftop.sources.tables import read_requests, read_table
from rooftop.sources.workspace import resolve_output_dir

DEFAULT_CITY = "Casablanca"
DEFAULT_TYPE = "appartements"

log = logging.getLogger(__name__)


def check_valuation_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matching segment sizes per logged request, with a reason when there is no data."""
    requests = read_requests(spark, data_dir, "valuation_requests")
    return segments.check_requests(clean_listings(spark, data_dir), requests)


def predict_price(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    city: str = DEFAULT_CITY,
    ptype: str = DEFAULT_TYPE,
) -> DataFrame:
    """Predict prices from area for one segment's requests and publish histograms of comparables."""
    segment = load_segment_listings(spark, data_dir, city, ptype)
    segment = to_examples(segment, [*SEGMENT_KEYS, "area"])
    if segment.isEmpty():
        log.warning(
            "No listings of type %r in %r, so no request can be priced", ptype, city
        )
    requests = read_requests(spark, data_dir, "valuation_requests").filter(
        all_finite(["area"])
    )
    requests = filters.segment_exact(requests, city, ptype)
    predictions, comparable_prices = run_concurrently(
        spark,
        lambda: predict_price_by_area(segment, requests),
        lambda: comparables.with_comparable_prices(segment, requests),
    )
    histograms = distributions.explode_histograms(comparable_prices, ["request_id"])
    publish(
        histograms, f"{resolve_output_dir(spark, output_dir)}/comparable_histograms"
    )
    avg_price = col("avg_price").alias("avg_comparable_price")
    return predictions.select("request_id", "area", "n_segment", "prediction").join(
        comparable_prices.select("request_id", "n_comparables", avg_price), "request_id"
    )


def predict_price_clustered(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    city: str = DEFAULT_CITY,
    ptype: str = DEFAULT_TYPE,
) -> DataFrame:
    """Publish clustered model predictions as JSON for requests matching `city` and `ptype`."""
    requests = read_requests(spark, data_dir, "valuation_requests").filter(
        (lower("city") == lower(lit(city)))
        & (lower("ptype") == lower(lit(ptype)))
        & all_finite(SIZE_FEATURES)
    )
    appraisal = appraise(clean_listings(spark, data_dir), requests)
    if filters.segment_contains(appraisal.segments, city, ptype).isEmpty():
        types = segments.available_types_text(appraisal.segments).first().types
        log.warning(
            "No listings of type %r in %r. The types on offer are: %s",
            ptype,
            city,
            types,
        )
    predictions = appraisal.prices().select(
        "request_id", "n_segment", *VALUATION_COLUMNS
    )
    return publish(
        predictions, f"{resolve_output_dir(spark, output_dir)}/clustered_prices", "json"
    )


def predict_price_all_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each logged request with the basic model for its city and type."""
    requests = read_requests(spark, data_dir, "valuation_requests")
    predictions = predict_price_by_area(clean_listings(spark, data_dir), requests)
    return predictions.select("request_id", "status", "n_segment", "prediction")


def predict_price_clustered_all_segments(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Score each logged request with the clustered model for listings matching its search terms."""
    requests = read_requests(spark, data_dir, "valuation_requests")
    predictions = appraise(clean_listings(spark, data_dir), requests).prices()
    return predictions.select(
        "request_id", "status", "n_segment", "k", *VALUATION_COLUMNS
    )


def export_valuation_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish a valuation report and similar listings as JSON for each row in `query_points`."""
    output_root = resolve_output_dir(spark, output_dir)
    listings = clean_listings(spark, data_dir)
    appraisal = appraise(listings, read_table(spark, data_dir, "query_points"))
    similar_listings = appraisal.similar_listings(listings)
    similar_listings = publish(
        similar_listings, f"{output_root}/similar_listings", "json"
    )
    reports = publish(
        appraisal.reports(similar_listings), f"{output_root}/valuation_reports", "json"
    )
    return reports.drop("message")
