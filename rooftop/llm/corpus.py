"""Helpers for reading documents, computing their hash keys, and joining results back to them."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    struct,
    transform,
    xxhash64,
)

from rooftop.llm import screening
from rooftop.operators.staging import broadcast_if_small, is_broadcastable, materialize

# In Spark regexes, whitespace is only 0x20 and 0x09 to 0x0D. An explicit character class is slower.
WORD_PATTERN = r"\S+"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet` without enforcing a schema."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def sanitized_text() -> Column:
    """Return the `text` column as valid UTF-8, replacing null with an empty string."""
    return coalesce(make_valid_utf8("text"), lit(""))


def text_bytes() -> Column:
    """Return `sanitized_text` cast to binary."""
    return sanitized_text().cast("binary")


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once even if `func` or a nested lambda reuses it."""
    return transform(array(value), func)[0]


def text_hash_key() -> Column:
    """Return a 128-bit hash of the text, to be shuffled in place of the text itself.

    This is the join key for results that depend only on the text. Duplicate texts then share one
    computation, and null or duplicate ids have no effect.
    """
    text = coalesce("text", lit(""))
    return struct(xxhash64(text).alias("high"), xxhash64(lit(1), text).alias("low"))


def get_unused_column_name(df: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    name = "_work"
    while name in existing_names:
        name += "_"
    return name


def join_results(
    docs: DataFrame, key: Column, results_df: DataFrame, how: str = "left"
) -> tuple[DataFrame, Column]:
    """Join `results_df` on its `key` column; return the joined rows and the result struct column.

    Small results are broadcast to avoid shuffling the texts. For larger results, only the rows
    that pass a Bloom filter on the keys are shuffled, and adaptive query execution splits skewed
    keys. `how` is `left`, `inner`, `semi` or `anti`.
    """
    name = get_unused_column_name(docs)
    packed_df = materialize(results_df.select(struct("*").alias(name)))
    result_col = col(name)
    join_condition = key == result_col["key"]
    if (
        is_broadcastable(packed_df)
        or (n_keys := packed_df.count()) > screening.MAX_KEYS
    ):
        return docs.join(broadcast_if_small(packed_df), join_condition, how), result_col

    candidates_df, unmatched_df = screening.split_by_bloom_filter(
        docs, key, packed_df.select(f"{name}.key"), n_keys, name
    )
    is_filter_join = how in ("semi", "anti")
    if is_filter_join:
        packed_df = packed_df.select(struct(f"{name}.key").alias(name)).distinct()
    # Spark would push a semi or anti join below the Bloom filter, shuffling every row.
    if how in ("inner", "semi"):
        joined_df = candidates_df.join(packed_df.hint("merge"), join_condition)
    else:
        joined_df = candidates_df.join(packed_df.hint("merge"), join_condition, "left")
        joined_df = joined_df.union(unmatched_df.withColumn(name, lit(None)))
    if is_filter_join:
        joined_df = joined_df.filter(result_col.isNull() == (how == "anti")).drop(name)
    return joined_df, result_col


def filter_by_keys(docs: DataFrame, key: str, keys_df: DataFrame) -> DataFrame:
    """Semi-join `docs` with `keys_df` on the column `key`, using `join_results`."""
    return join_results(docs, col(key), keys_df.select(col(key).alias("key")), "semi")[
        0
    ]
