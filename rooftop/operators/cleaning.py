"""Parse scraped text into typed listings and report on rejected rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    lit,
    struct,
    when,
)

from rooftop.functions.parsing import (
    normalize_type,
    parse_area,
    parse_number,
    parse_price,
    get_type_variants,
)
from rooftop.functions.predicates import all_not_null
from rooftop.functions.reuse import compute_once
from rooftop.operators.filters import segment_exact
from rooftop.operators.staging import lookup
from rooftop.schema import LISTING_FIELDS, SEGMENT_KEYS, SIZE_FEATURES

NUMBER_PARSERS = {
    "price": parse_price,
    "bedrooms": parse_number,
    "bathrooms": parse_number,
    "area": parse_area,
}
TEXT_FIELDS = tuple(name for name in LISTING_FIELDS if name not in NUMBER_PARSERS)


def parse_listings(raw: DataFrame) -> DataFrame:
    """Parse the numeric columns (null if unparseable) and normalize the property type."""
    parsed_columns = {name: col(f"_parsed_{name}") for name in NUMBER_PARSERS}
    parsed_columns["ptype"] = normalize_type(col("ptype"))
    return _with_parsed_numbers(raw).withColumns(parsed_columns).select(raw.columns)


def drop_incomplete(
    listings: DataFrame, required: Sequence[str] = LISTING_FIELDS
) -> DataFrame:
    """Drop rows with a null in any `required` field. Blank strings are not treated as missing."""
    return listings.filter(all_not_null(required))


def clean_listings(raw: DataFrame) -> DataFrame:
    """Parse listings and drop rows with a missing or unparseable field.

    Duplicates and extra columns are preserved.
    """
    return drop_incomplete(parse_listings(raw))


def clean_segment(raw: DataFrame, city: str, ptype: str) -> DataFrame:
    """Return clean listings for an exact city and type, pushing both predicates down to the scan.

    Spark cannot push down a predicate on the normalized type, so the raw type is filtered first.
    """
    candidates = raw.filter(col("ptype").isin(get_type_variants(ptype)))
    return segment_exact(clean_listings(candidates), city, ptype)


def filter_valid_prices(listings: DataFrame) -> DataFrame:
    """Keep parsed listings with a non-null price."""
    return drop_incomplete(listings, ["price"])


def rejected_listings(raw: DataFrame) -> DataFrame:
    """Return the raw rows dropped by cleaning, listing their null and unparseable columns."""
    missing = {name: col(name).isNull() for name in LISTING_FIELDS}
    null_after_parse = {
        name: col(f"_parsed_{name}").isNull() for name in NUMBER_PARSERS
    }
    unparseable = {
        name: is_null & ~missing[name] for name, is_null in null_after_parse.items()
    }
    is_clean = all_not_null(
        [*TEXT_FIELDS, *(f"_parsed_{name}" for name in NUMBER_PARSERS)]
    )
    return (
        _with_parsed_numbers(raw)
        .filter(~is_clean)
        .select(
            *raw.columns,
            _concat_matching_names(missing).alias("null_columns"),
            _concat_matching_names(unparseable).alias("unreadable_columns"),
        )
    )


def count_cleaning_losses(raw: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count the rows dropped by cleaning in each group. A row can fail multiple checks."""
    null_checks = {
        "n_bad_price": ["price"],
        "n_bad_area": ["area"],
        "n_bad_rooms": ["bedrooms", "bathrooms"],
        "n_null_text": TEXT_FIELDS,
    }
    return (
        parse_listings(raw)
        .groupBy(*by)
        .agg(
            count("*").alias("n_raw"),
            count_if(all_not_null(LISTING_FIELDS)).alias("n_clean"),
            *(
                count_if(~all_not_null(fields)).alias(name)
                for name, fields in null_checks.items()
            ),
        )
        .withColumn(
            "pct_dropped", 100.0 * (col("n_raw") - col("n_clean")) / col("n_raw")
        )
    )


def audit_deliveries(records: DataFrame) -> DataFrame:
    """Count total, clean and dropped records per file from `csv_files.parse_deliveries`."""
    return (
        parse_listings(records)
        .groupBy("file_id", "file_name", "status", "n_missing_columns")
        .agg(
            count_if("is_record").alias("n_records"),
            count_if(all_not_null(LISTING_FIELDS)).alias("n_clean"),
        )
        .withColumn("n_dropped", col("n_records") - col("n_clean"))
    )


def impute_means(listings: DataFrame, by: Sequence[str] = SEGMENT_KEYS) -> DataFrame:
    """Impute missing size features of parsed listings with the group mean.

    `n_filled` counts the imputed values in each row. The mean area is truncated to an integer.
    A value stays null if the feature is null for the entire group.
    """
    dtypes = dict(listings.dtypes)
    # A struct join key is null-safe and also works when there are no grouping columns.
    keyed = listings.withColumn("_group", struct(lit(0), *by))
    means = keyed.groupBy("_group").agg(
        *(avg(name).cast(dtypes[name]).alias(f"_mean_{name}") for name in SIZE_FEATURES)
    )
    imputed = {name: coalesce(name, f"_mean_{name}") for name in SIZE_FEATURES}
    n_filled = sum(
        (col(name).isNull() & value.isNotNull()).cast("int")
        for name, value in imputed.items()
    )
    return (
        keyed.join(lookup(means), "_group")
        .withColumns({**imputed, "n_filled": n_filled})
        .select(*listings.columns, "n_filled")
    )


def _with_parsed_numbers(raw: DataFrame) -> DataFrame:
    parsed = {
        f"_parsed_{name}": parse(col(name)) for name, parse in NUMBER_PARSERS.items()
    }
    return raw.select("*", compute_once(**parsed))


def _concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    return concat_ws(
        ",", *(when(condition, name) for name, condition in conditions.items())
    )
