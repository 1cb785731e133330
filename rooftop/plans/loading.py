"""Jobs that load, clean, validate, upsert and export the listings."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from rooftop.operators import cleaning, features
from rooftop.plans.inputs import load_clean_listings
from rooftop.schema import LISTING_COLUMNS, LISTING_FIELDS, SEGMENT_KEYS, SIZE_FEATURES
from rooftop.sources import csv_dumps, csv_files, json_records
from rooftop.sources.datasets import publish
from rooftop.sources.tables import read_table
from rooftop.sources.upsert_table import UpsertTable
from rooftop.sources.workspace import resolve_output_dir

log = logging.getLogger(__name__)


def clean_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse scraped rows into typed listings and drop incomplete ones. Most jobs start here.

    Parsing is skipped if `refresh_site_data` has published the same scraped files to `data_dir`.
    """
    return load_clean_listings(spark, data_dir)


def parse_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the numeric fields of scraped rows. Invalid values become null; no rows are dropped."""
    return cleaning.parse_listings(read_table(spark, data_dir, "listings_raw"))


def load_indexed_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load clean listings with frequency-ranked codes for city, district, deal and type."""
    return features.with_category_codes(clean_listings(spark, data_dir))


def rejected_listings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine the scraped rows rejected by cleaning, with the columns that failed validation."""
    rejected = cleaning.rejected_listings(read_table(spark, data_dir, "listings_raw"))
    return publish(
        rejected, f"{resolve_output_dir(spark, output_dir)}/rejected_listings"
    )


def cleaning_loss_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the scraped rows dropped during cleaning, by city and invalid field."""
    return cleaning.count_cleaning_losses(
        read_table(spark, data_dir, "listings_raw"), ["city"]
    )


def impute_segment_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing size features of priced listings with the mean for their city and type."""
    parsed = cleaning.parse_listings(read_table(spark, data_dir, "listings_raw"))
    valid = cleaning.drop_incomplete(cleaning.filter_valid_prices(parsed), SEGMENT_KEYS)
    return cleaning.impute_means(
        valid.select("listing_id", *SEGMENT_KEYS, "price", *SIZE_FEATURES)
    )


def read_listings_csv(
    spark: SparkSession, data_dir: str, csv_path: str | None = None
) -> DataFrame:
    """Read and clean the scraper's CSV dumps from `csv_path`, or from `listing_dumps` by default."""
    raw, _ = _read_dumps(spark, data_dir, csv_path)
    return cleaning.clean_listings(raw).select(*LISTING_FIELDS)


def import_listings_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    csv_path: str | None = None,
) -> DataFrame:
    """Load the CSV dumps, without cleaning, into the `listings_raw` table that other jobs read.

    Dumps are read from `csv_path`, or from the `listing_dumps` table by default. `output_dir` can
    then be used as a `data_dir`. A rerun overwrites the table. Dumps with an invalid header are
    logged and recorded in `refused_dumps`.
    """
    resolved_dir = resolve_output_dir(spark, output_dir)
    raw, rejected_dumps = _read_dumps(spark, data_dir, csv_path)
    publish(rejected_dumps, f"{resolved_dir}/refused_dumps", "json")
    return publish(raw, f"{resolved_dir}/listings_raw.parquet")


def ingest_listing_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the CSV files delivered by the scraper into a table of clean listings."""
    records = csv_files.parse_deliveries(read_table(spark, data_dir, "listing_files"))
    listings = cleaning.clean_listings(records).select("file_id", *LISTING_FIELDS)
    return publish(
        listings, f"{resolve_output_dir(spark, output_dir)}/delivered_listings"
    )


def audit_listing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each delivered CSV file's header and count its accepted and rejected records."""
    records = csv_files.parse_deliveries(read_table(spark, data_dir, "listing_files"))
    return cleaning.audit_deliveries(records)


def export_listing_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the clean listings as the site's JSON records, and read them back."""
    output_path = f"{resolve_output_dir(spark, output_dir)}/listing_records"
    json_records.export_records(clean_listings(spark, data_dir), output_path)
    return json_records.read_records(spark, output_path)


def upsert_listing_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the feed, replacing each listing's stored rows with its latest scraped record.

    The first run initializes the table with the clean listings. Later runs write only feed updates.
    """
    table_path = f"{resolve_output_dir(spark, output_dir)}/listings"
    table = UpsertTable(
        spark, table_path, ["listing_id"], recency=["scraped_at", "feed_id"]
    )
    feed = cleaning.clean_listings(read_table(spark, data_dir, "listing_feed"))
    if not table.exists():
        null_recency_cols = {
            name: lit(None).cast(feed.schema[name].dataType) for name in table.recency
        }
        table.store(clean_listings(spark, data_dir).withColumns(null_recency_cols))
    table.upsert(feed)
    return table.read().select(*LISTING_COLUMNS, "scraped_at")


def _read_dumps(
    spark: SparkSession, data_dir: str, csv_path: str | None
) -> tuple[DataFrame, DataFrame]:
    if csv_path is None:
        chunks = read_table(spark, data_dir, "listing_dumps")
    else:
        chunks = csv_dumps.read_dump_files(spark, csv_path)
    raw, rejected_dumps = csv_dumps.parse_dumps(chunks)
    for dump in rejected_dumps.toLocalIterator():
        log.warning("Dump %s is skipped: its header lacks %s and repeats %s", *dump)
    return raw, rejected_dumps
