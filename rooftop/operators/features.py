"""Feature engineering: category encoding, feature assembly, scaling and the train/test split."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count_if,
    desc,
    lit,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from rooftop.functions.precision import aggregate_with_scaling
from rooftop.functions.predicates import all_finite, all_not_null
from rooftop.functions.randomness import SEED, TRAIN_FRACTION, in_training_split
from rooftop.operators.market import count_labels
from rooftop.operators.ordering import number_rows
from rooftop.operators.staging import broadcast_if_small, lookup, materialize
from rooftop.schema import CATEGORICAL_COLUMNS, SEGMENT_KEYS, SIZE_FEATURES

SEGMENT_CODES = ("city_idx", "ptype_idx")
BASIC_FEATURES = ("area", *SEGMENT_CODES)
FULL_FEATURES = (*SIZE_FEATURES, *SEGMENT_CODES)


def index_categories(
    listings: DataFrame,
    columns: Sequence[str] = CATEGORICAL_COLUMNS,
    weight: str | None = None,
) -> DataFrame:
    """Index each column's labels from 0 by descending frequency: `(column_name, label, code, n)`.

    The codes match MLlib's `StringIndexer`, but the mapping stays in a DataFrame, so it supports
    any cardinality. `weight` names a count column if the rows are already aggregated.
    """
    counts = count_labels(listings, columns, weight)
    ranked = number_rows(counts, [desc("n"), "label"], by=["column_name"])
    code = (col("row_no") - 1).cast("double").alias("code")
    return materialize(ranked.select("column_name", "label", code, "n"))


def lookup_codes(df: DataFrame, codes: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add `<column>_idx` from the `codes` lookup table, with null for unseen labels."""
    code_lookup = broadcast_if_small(codes)
    encoded = df
    for name in columns:
        column_codes = code_lookup.filter(col("column_name") == name).select(
            col("label").alias(name), col("code").alias(f"{name}_idx")
        )
        encoded = encoded.join(column_codes, name, "left")
    return encoded.select(*df.columns, *(f"{name}_idx" for name in columns))


def with_category_codes(
    listings: DataFrame, columns: Sequence[str] = CATEGORICAL_COLUMNS
) -> DataFrame:
    """Add `<column>_idx` using category codes fitted on the input listings."""
    return lookup_codes(listings, index_categories(listings, columns), columns)


def assemble_features(columns: Sequence[str]) -> Column:
    """Combine numeric columns into an array, or null if any value is null or non-finite."""
    return when(
        all_finite(columns), array(*(col(name).cast("double") for name in columns))
    )


def encode_requests(requests: DataFrame, codes: DataFrame) -> DataFrame:
    """Add codes, `is_known` and both feature arrays. Unseen labels share the next unused code."""
    n_labels = codes.agg(
        *(count_if(col("column_name") == name) for name in SEGMENT_KEYS)
    ).first()
    return (
        lookup_codes(requests, codes, SEGMENT_KEYS)
        .withColumn("is_known", all_not_null(SEGMENT_CODES))
        .fillna(dict(zip(SEGMENT_CODES, n_labels)))
        .withColumn("basic_features", assemble_features(BASIC_FEATURES))
        .withColumn("clustered_features", assemble_features(FULL_FEATURES))
    )


def standardize(
    listings: DataFrame,
    by: Sequence[str] = SEGMENT_KEYS,
    features: Sequence[str] = SIZE_FEATURES,
) -> DataFrame:
    """Add per-group z-scores `z_<feature>` using the sample stddev; 0 if the group is constant."""

    def compute_stats(name: str) -> Column:
        value = col(name).cast("double")
        stddev = aggregate_with_scaling(
            value, lambda factor: stddev_samp(value * factor) / factor
        )
        stddev = when(F.min(name) < F.max(name), stddev)
        return struct(avg(name).alias("mean"), stddev.alias("deviation")).alias(
            f"_{name}"
        )

    def compute_z_score(name: str) -> Column:
        z_score = try_divide(
            col(name) - col(f"_{name}.mean"), col(f"_{name}.deviation")
        )
        return coalesce(z_score, lit(0.0)).alias(f"z_{name}")

    stats = listings.groupBy(*by).agg(*map(compute_stats, features))
    return listings.join(lookup(stats), list(by)).select(
        *listings.columns, *map(compute_z_score, features)
    )


def split_train_test(
    listings: DataFrame, train_fraction: float = TRAIN_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add `is_train`, splitting by listing ID to prevent leakage between train and test sets."""
    return listings.withColumn("is_train", in_training_split(train_fraction, seed))
