"""Jobs that produce data for the dashboard and the form drop-down lists."""

from pyspark.sql import DataFrame, SparkSession

from rooftop.functions.dashboard import DEFAULT_SORT
from rooftop.operators import browse, filter_log, filters, market, segments
from rooftop.plans.loading import clean_listings
from rooftop.schema import LISTING_COLUMNS
from rooftop.sources.datasets import publish
from rooftop.sources.tables import read_requests, read_table
from rooftop.sources.workspace import resolve_output_dir


def market_kpis(
    spark: SparkSession,
    data_dir: str,
    city: str | None = None,
    ptype: str | None = None,
    min_price: float = 0.0,
    max_price: float = 0.0,
) -> DataFrame:
    """Compute the listing count and mean price, area and bedrooms, with optional filters."""
    listings = clean_listings(spark, data_dir)
    return market.market_kpis(
        filters.filter_listings(listings, city, ptype, min_price, max_price)
    )


def dashboard_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the city and type filter options with their listing counts."""
    return market.facets(clean_listings(spark, data_dir))


def distinct_cities(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the distinct cities as JSON for the form drop-down lists."""
    cities = clean_listings(spark, data_dir).select("city").distinct()
    return publish(cities, f"{resolve_output_dir(spark, output_dir)}/cities", "json")


def distinct_types(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the distinct property types as JSON for the form drop-down lists."""
    types = clean_listings(spark, data_dir).select("ptype").distinct()
    return publish(
        types, f"{resolve_output_dir(spark, output_dir)}/property_types", "json"
    )


def types_in_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the available property types for each city in the valuation requests."""
    requests = read_table(spark, data_dir, "valuation_requests")
    return segments.types_in_cities(clean_listings(spark, data_dir), requests)


def filter_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listings that match each saved view's city, type and price filters."""
    views = read_table(spark, data_dir, "dashboard_views")
    matches = browse.match_filters(clean_listings(spark, data_dir), views)
    return matches.select("view_id", *LISTING_COLUMNS)


def search_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listings that match all search terms of each saved view."""
    views = read_table(spark, data_dir, "dashboard_views")
    return browse.match_searches(clean_listings(spark, data_dir), views)


def sort_listings(
    spark: SparkSession, data_dir: str, by: str = DEFAULT_SORT, ascending: bool = True
) -> DataFrame:
    """Sort all listings, by ascending price by default, and paginate them ten per page."""
    return browse.sort_listings(clean_listings(spark, data_dir), by, ascending)


def dashboard_view_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each saved view's page of ten listings after filtering, searching and sorting."""
    views = read_table(spark, data_dir, "dashboard_views")
    return browse.get_view_pages(clean_listings(spark, data_dir), views)


def filtered_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the KPIs for each logged filter request."""
    requests = read_requests(spark, data_dir, "filter_requests")
    return filter_log.filtered_kpis(clean_listings(spark, data_dir), requests)


def filtered_price_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the page of ten listings for each logged filter request, by ascending price."""
    requests = read_requests(spark, data_dir, "filter_requests")
    return filter_log.filtered_price_pages(clean_listings(spark, data_dir), requests)
