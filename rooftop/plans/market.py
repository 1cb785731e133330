"""Analysis page jobs: averages, shares, trends and price distributions.

Rental and sale prices are aggregated together unless a job groups by deal. Listings are not
deduplicated.
"""

from pyspark.sql import DataFrame, SparkSession

from rooftop.operators import distributions, market, report, trends
from rooftop.operators.filters import filter_listings
from rooftop.operators.sampling import SCATTER_SAMPLE_SIZE, sample_groups
from rooftop.plans.loading import clean_listings
from rooftop.schema import SEGMENT_KEYS, SIZE_FEATURES, SUBMARKET_KEYS
from rooftop.sources.datasets import publish
from rooftop.sources.tables import read_table
from rooftop.sources.workspace import resolve_output_dir


def avg_price_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average asking price and chart label for each property type."""
    return market.labelled_avg_price(clean_listings(spark, data_dir), "ptype")


def avg_price_by_deal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average asking price and chart label for each deal type."""
    return market.labelled_avg_price(clean_listings(spark, data_dir), "deal")


def avg_price_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average asking price for each city."""
    return market.compute_averages(clean_listings(spark, data_dir), ["city"], ["price"])


def avg_bedrooms_by_type(
    spark: SparkSession, data_dir: str, city: str | None = None
) -> DataFrame:
    """Return the average bedroom count by city and property type, optionally for one city."""
    listings = filter_listings(clean_listings(spark, data_dir), city=city)
    return market.compute_averages(listings, SEGMENT_KEYS, ["bedrooms"])


def avg_area_by_type(
    spark: SparkSession, data_dir: str, city: str | None = None
) -> DataFrame:
    """Return the average floor area by city and property type, optionally for one city."""
    listings = filter_listings(clean_listings(spark, data_dir), city=city)
    return market.compute_averages(listings, SEGMENT_KEYS, ["area"])


def rent_sale_share(
    spark: SparkSession, data_dir: str, ptype: str | None = None
) -> DataFrame:
    """Return the shares of rental and sale listings, optionally for one property type."""
    return market.rent_sale_share(
        filter_listings(clean_listings(spark, data_dir), ptype=ptype)
    )


def district_price_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up average price and price per square metre by deal, city, district and type."""
    return market.compute_district_breakdown(clean_listings(spark, data_dir))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and typical price range by city, type and deal, robust to outliers."""
    return market.estimate_price_quantiles(
        clean_listings(spark, data_dir), SUBMARKET_KEYS
    )


def approx_distinct_adverts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct advert count across raw listings and the feed, per city and overall."""
    raw, feed = (
        read_table(spark, data_dir, name) for name in ("listings_raw", "listing_feed")
    )
    return market.estimate_distinct_adverts(raw.unionByName(feed.select(raw.columns)))


def price_trend_bedrooms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a market-wide linear regression of price on bedroom count."""
    return trends.fit_price_trend(clean_listings(spark, data_dir), "bedrooms")


def price_trend_bathrooms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a market-wide linear regression of price on bathroom count."""
    return trends.fit_price_trend(clean_listings(spark, data_dir), "bathrooms")


def price_trend_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a market-wide linear regression of price on floor area."""
    return trends.fit_price_trend(clean_listings(spark, data_dir), "area")


def price_trend_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return plot data for the three trend lines and their 95% confidence bands."""
    return trends.price_trend_bands(clean_listings(spark, data_dir))


def segment_price_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the marginal price per square metre, bedroom or bathroom by city, type and deal."""
    return trends.fit_price_trends_by_group(
        clean_listings(spark, data_dir), SUBMARKET_KEYS
    )


def price_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the listings at each point of the price-versus-size scatter plots."""
    return trends.count_price_points(clean_listings(spark, data_dir))


def price_scatter_sample(
    spark: SparkSession, data_dir: str, size: int = SCATTER_SAMPLE_SIZE
) -> DataFrame:
    """Return a weighted random sample for plotting, stratified by property type."""
    plot_columns = ["listing_id", "price", *SIZE_FEATURES]
    listings = clean_listings(spark, data_dir).select("ptype", *plot_columns)
    return sample_groups(listings, ["ptype"], size).select(
        "ptype", "weight", *plot_columns
    )


def segment_price_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 15-bin price histogram for each city, type and deal."""
    price_counts = distributions.count_by_price(
        clean_listings(spark, data_dir), SUBMARKET_KEYS
    )
    return distributions.explode_histograms(
        distributions.compute_price_histogram(price_counts, SUBMARKET_KEYS),
        SUBMARKET_KEYS,
    )


def market_price_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the nationwide price density by type and deal, to within 0.5% of its peak."""
    group_keys = ["ptype", "deal"]
    price_counts = distributions.count_by_price(
        clean_listings(spark, data_dir), group_keys
    )
    return distributions.estimate_price_density(
        price_counts, group_keys, exact=False
    ).drop("scaled")


def analysis_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the data for all analysis page charts as a single table."""
    chart_data = report.analysis_report(clean_listings(spark, data_dir))
    return publish(
        chart_data, f"{resolve_output_dir(spark, output_dir)}/analysis_report"
    )
