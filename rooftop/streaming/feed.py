"""Streaming jobs over the scraper's feed of listing events.

No job uses a watermark: late events are always processed, and duplicates are dropped no matter
how long after the original they arrive.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_from_unix_date,
    floor,
    struct,
    unix_seconds,
)

from rooftop.operators import market
from rooftop.operators.budgets import match_briefs
from rooftop.operators.cleaning import clean_listings
from rooftop.schema import LISTING_COLUMNS, LISTING_FIELDS, SUBMARKET_KEYS
from rooftop.sources.tables import read_table, stream_table
from rooftop.sources.workspace import resolve_output_dir
from rooftop.streaming.copies import deduplicate_stream
from rooftop.streaming.sinks import append_to_table, upsert_to_table

_SECONDS_PER_DAY = 24 * 60 * 60


def stream_clean_listings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Clean incoming listing events and append each to a table exactly once."""
    events = _read_deduplicated_feed(spark, data_dir, "scraped_at", *LISTING_COLUMNS)
    return append_to_table(
        events, f"{resolve_output_dir(spark, output_dir)}/clean_sightings", every
    )


def stream_latest_listings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain a table of each listing's latest state and price change since it was first seen."""
    order_cols = ("scraped_at", "feed_id")
    latest_listings = (
        _read_deduplicated_feed(spark, data_dir, "scraped_at", *LISTING_COLUMNS)
        .groupBy("listing_id")
        .agg(
            F.min(struct(*order_cols, "price")).alias("first"),
            F.max(struct(*order_cols, *LISTING_FIELDS)).alias("last"),
            count("*").alias("n_sightings"),
        )
        .select(
            "listing_id",
            *(f"last.{name}" for name in LISTING_FIELDS),
            col("first.scraped_at").alias("first_seen"),
            col("last.scraped_at").alias("last_seen"),
            "n_sightings",
            col("first.price").alias("first_price"),
            (col("last.price") - col("first.price")).alias("price_change"),
        )
    )
    location = f"{resolve_output_dir(spark, output_dir)}/latest_listings"
    return upsert_to_table(
        latest_listings, location, ["listing_id"], "n_sightings", every
    )


def stream_market_kpis(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain the dashboard's counts and means per city, property type and deal type."""
    events = _read_deduplicated_feed(
        spark, data_dir, *SUBMARKET_KEYS, *market.KPI_FEATURES
    )
    kpis = market.compute_averages(events, SUBMARKET_KEYS, market.KPI_FEATURES)
    location = f"{resolve_output_dir(spark, output_dir)}/live_market_kpis"
    return upsert_to_table(kpis, location, SUBMARKET_KEYS, "n", every)


def stream_daily_price_trend(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain mean price and area per UTC day, city and deal; late events update their own day."""
    keys = ["scrape_day", "city", "deal"]
    features = ["price", "area"]
    epoch_day = floor(unix_seconds("scraped_at") / _SECONDS_PER_DAY).cast("int")
    events = _read_deduplicated_feed(
        spark, data_dir, "scraped_at", "city", "deal", *features
    )
    with_day = events.withColumn("scrape_day", date_from_unix_date(epoch_day))
    location = f"{resolve_output_dir(spark, output_dir)}/daily_price_trend"
    return upsert_to_table(
        market.compute_averages(with_day, keys, features), location, keys, "n", every
    )


def stream_buyer_matches(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Alert each buyer once per listing event that matches their city, budget and bedrooms."""
    detail_cols = (
        "listing_id",
        "scraped_at",
        "price",
        "bedrooms",
        "ptype",
        "deal",
        "url",
    )
    events = _read_deduplicated_feed(spark, data_dir, "city", *detail_cols)
    matches = match_briefs(events, read_table(spark, data_dir, "buyer_briefs"))
    alerts = matches.select("brief_id", "feed_id", *detail_cols)
    return append_to_table(
        alerts, f"{resolve_output_dir(spark, output_dir)}/buyer_alerts", every
    )


def _read_deduplicated_feed(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Return the cleaned, deduplicated event stream with `feed_id` and the given columns."""
    cleaned = clean_listings(stream_table(spark, data_dir, "listing_feed"))
    return deduplicate_stream(cleaned.select("feed_id", *columns), "feed_id")
