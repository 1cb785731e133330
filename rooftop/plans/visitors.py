"""Jobs that serve a single visitor request, taking the site's form fields as arguments."""

from pyspark.sql import DataFrame, SparkSession

from rooftop.functions.dashboard import DEFAULT_SORT
from rooftop.models.appraisal import appraise
from rooftop.models.recommender import load_or_fit_recommender
from rooftop.models.valuation import predict_price_by_area
from rooftop.operators import budgets, filters
from rooftop.operators.comparables import comparables_by_area
from rooftop.operators.distributions import CHART_COLUMNS, build_price_charts
from rooftop.plans.inputs import load_segment_listings
from rooftop.plans.loading import clean_listings
from rooftop.plans.valuation import DEFAULT_CITY, DEFAULT_TYPE
from rooftop.schema import LISTING_COLUMNS
from rooftop.sources.datasets import publish
from rooftop.sources.tables import query_points
from rooftop.sources.workspace import resolve_output_dir


def types_on_offer(
    spark: SparkSession, data_dir: str, city: str = DEFAULT_CITY
) -> DataFrame:
    """Return the distinct property types available in a city."""
    listings = filters.filter_city_normalized(clean_listings(spark, data_dir), city)
    return listings.select("ptype").distinct()


def page_listings(
    spark: SparkSession,
    data_dir: str,
    city: str | None = None,
    ptype: str | None = None,
    min_price: float = 0.0,
    max_price: float = 0.0,
    search: str | None = None,
    by: str = DEFAULT_SORT,
    ascending: bool = True,
    page_no: int = 0,
) -> DataFrame:
    """Return one page of the dashboard table, defaulting to its initial view."""
    listings = clean_listings(spark, data_dir)
    listings = filters.filter_listings(listings, city, ptype, min_price, max_price)
    if search:
        listings = filters.search_listings(listings, search)
    return filters.select_public_fields(
        filters.page_listings(listings, page_no, by, ascending)
    )


def recommend_for_buyer(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    city: str = DEFAULT_CITY,
    budget: float = 1_500_000.0,
    min_bedrooms: int = 2,
) -> DataFrame:
    """Return one buyer's affordable listings from their city's top five property types.

    Uses the model saved in `output_dir`, training it only if missing. Raises `ValueError` if the
    city has no listings, so an empty result always means that no listing meets the criteria.
    """
    listings = clean_listings(spark, data_dir)
    if filters.filter_equals(listings, city=city).isEmpty():
        raise ValueError(budgets.UNKNOWN_CITY_MESSAGE % city)
    model = load_or_fit_recommender(
        listings, f"{resolve_output_dir(spark, output_dir)}/recommender"
    )
    affordable_listings = filters.within_budget(listings, city, budget, min_bedrooms)
    recommendations = model.keep_recommended(affordable_listings)
    return recommendations.select(*LISTING_COLUMNS, "predicted_rating", "match_score")


def value_by_area(
    spark: SparkSession,
    data_dir: str,
    city: str = DEFAULT_CITY,
    ptype: str = DEFAULT_TYPE,
    area: float = 100.0,
) -> DataFrame:
    """Score one property with the basic model and add its comparables' histogram and density."""
    segment = load_segment_listings(spark, data_dir, city, ptype)
    query_point = query_points(spark, [(city, ptype, area, None, None)])
    chart = build_price_charts(comparables_by_area(segment, query_point), ["query_id"])
    return (
        predict_price_by_area(segment, query_point)
        .join(chart.withColumnRenamed("n", "n_comparables"), "query_id", "left")
        .fillna(0, ["n_comparables"])
        .select("status", "n_segment", "prediction", "n_comparables", *CHART_COLUMNS)
    )


def value_property(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    city: str = DEFAULT_CITY,
    ptype: str = DEFAULT_TYPE,
    area: float = 100.0,
    bedrooms: float = 3.0,
    bathrooms: float = 2.0,
) -> DataFrame:
    """Return one property's clustered valuation report and publish its similar listings as JSON."""
    listings = clean_listings(spark, data_dir)
    appraisal = appraise(
        listings, query_points(spark, [(city, ptype, area, bedrooms, bathrooms)])
    )
    location = f"{resolve_output_dir(spark, output_dir)}/similar_to_property"
    similar_listings = publish(appraisal.similar_listings(listings), location, "json")
    return appraisal.reports(similar_listings).drop("query_id")
