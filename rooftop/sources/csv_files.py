"""Scraper CSV readers for large dumps with a shared header and deliveries with per-file headers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    get,
    lit,
    octet_length,
    posexplode_outer,
    regexp_extract_all,
    size,
    when,
    xxhash64,
)

from rooftop.functions.reuse import compute_once
from rooftop.schema import EXTERNAL_NAMES
from rooftop.sources import csv_lines

LARGE_FILE_BYTES = 4 * 1024**2

_NON_BLANK_LINE_PATTERN = r"(?<![^\r\n])[ \t]*+[^\r\n]++"


def read_listings_csv(
    spark: SparkSession, path: str, multiline: bool = False
) -> DataFrame:
    """Read a dump of any size as raw listings. All files must have the same header.

    Columns are resolved by name. The dump has no advert IDs, so `listing_id` is a hash of the URL.
    `multiline` allows line breaks inside quotes, but each file is then read by a single task.
    Use `csv_dumps` to parse such files in parallel, each with its own header.
    """
    reader = spark.read.options(
        header=True, escape='"', multiLine=multiline, enforceSchema=False
    )
    df = reader.csv(str(path))
    missing = [header for header in EXTERNAL_NAMES.values() if header not in df.columns]
    if missing:
        raise ValueError(
            f"The header of {path} lacks the columns: {', '.join(missing)}"
        )
    listings = df.select(
        *(df[header].alias(name) for name, header in EXTERNAL_NAMES.items())
    )
    return listings.select(xxhash64("url").alias("listing_id"), "*")


def read_deliveries(spark: SparkSession, path: str) -> DataFrame:
    """Read delivered files from storage as a `listing_files` table, with one row per file."""
    return spark.read.text(str(path), wholetext=True).select(
        xxhash64("_metadata.file_path").alias("file_id"),
        "_metadata.file_name",
        col("value").alias("content"),
    )


def parse_deliveries(
    files: DataFrame, large_file_bytes: int = LARGE_FILE_BYTES
) -> DataFrame:
    """Parse each delivered file into raw records, resolving columns from its own header.

    Every row has its file's ID, name, `status` ('ok', 'empty' or 'bad_header') and
    `n_missing_columns`. A file without records yields one row with `is_record` set to false.
    Listing fields are null unless the status is 'ok'. Small files are parsed without a shuffle;
    lines from large files are repartitioned first.
    """
    is_large = coalesce(octet_length("content") > large_file_bytes, lit(False))
    large_file_lines = _explode_data_lines(files.filter(is_large)).repartition(
        "file_id", "line_no"
    )
    lines = _explode_data_lines(files.filter(~is_large)).unionByName(large_file_lines)
    fields = when(col("status") == "ok", csv_lines.split_fields(col("line")))
    return lines.withColumn("fields", fields).select(
        "file_id",
        "file_name",
        "status",
        "n_missing_columns",
        col("line").isNotNull().alias("is_record"),
        compute_once(**csv_lines.map_fields_to_columns()),
    )


def _explode_data_lines(files: DataFrame) -> DataFrame:
    """Explode each file into one row per data line, with the header's validation status."""
    text = csv_lines.strip_byte_order_mark("content")
    n_missing = size(csv_lines.missing_column_names("header"))
    n_duplicates = size(csv_lines.duplicate_column_names("header"))
    is_empty = col("header").isNull()
    return (
        files.withColumn(
            "lines", regexp_extract_all(text, lit(_NON_BLANK_LINE_PATTERN), 0)
        )
        .withColumn("header", csv_lines.split_fields(get("lines", 0)))
        .select(
            "file_id",
            "file_name",
            when(is_empty, "empty")
            .when((n_missing > 0) | (n_duplicates > 0), "bad_header")
            .otherwise("ok")
            .alias("status"),
            when(is_empty, len(EXTERNAL_NAMES))
            .otherwise(n_missing)
            .alias("n_missing_columns"),
            csv_lines.column_positions("header").alias("places"),
            F.slice("lines", 2, array_size("lines")).alias("lines"),
        )
        .select("*", posexplode_outer("lines").alias("line_no", "line"))
        .drop("lines")
    )
