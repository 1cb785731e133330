"""Load clean listings from an up-to-date release, falling back to parsing the raw scraped data."""

from pyspark.sql import DataFrame, SparkSession

from rooftop.operators import cleaning
from rooftop.operators.filters import segment_exact
from rooftop.sources.releases import read_typed_listings
from rooftop.sources.tables import read_table


def load_clean_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all clean listings."""
    raw = read_table(spark, data_dir, "listings_raw")
    typed = read_typed_listings(raw, data_dir)
    return cleaning.clean_listings(raw) if typed is None else typed


def load_segment_listings(
    spark: SparkSession, data_dir: str, city: str, ptype: str
) -> DataFrame:
    """Load clean listings for an exact city and type. Both filters are pushed down to the scan."""
    raw = read_table(spark, data_dir, "listings_raw")
    typed = read_typed_listings(raw, data_dir)
    if typed is None:
        return cleaning.clean_segment(raw, city, ptype)
    return segment_exact(typed, city, ptype)
