"""Site releases: directories of datasets, each built from one snapshot of the scraped table."""

from pyspark.sql import DataFrame

from rooftop.schema import LISTING_COLUMNS
from rooftop.sources import datasets
from rooftop.sources.tables import fingerprint_table

TYPED_LISTINGS = "load_indexed_listings"

_RELEASES = "site/releases"


def get_release_folder(raw_df: DataFrame, base_dir: str) -> str:
    """Return the release path under `base_dir` for the scraped table's current files."""
    return f"{base_dir}/{_RELEASES}/{fingerprint_table(raw_df)}"


def read_typed_listings(raw_df: DataFrame, base_dir: str) -> DataFrame | None:
    """Return the cleaned listings published for `raw_df`, or None if they are missing or stale."""
    spark = raw_df.sparkSession
    if not datasets.exists(spark, f"{base_dir}/{_RELEASES}"):
        return None
    location = f"{get_release_folder(raw_df, base_dir)}/{TYPED_LISTINGS}"
    if not datasets.is_published(spark, location):
        return None
    return datasets.read_published(spark, location).select(*LISTING_COLUMNS)
