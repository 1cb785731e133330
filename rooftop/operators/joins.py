"""Range, substring and salted joins, implemented as equi-joins to avoid Cartesian products."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    explode,
    floor,
    length,
    lit,
    pmod,
    position,
    sequence,
    substring,
    xxhash64,
)

from rooftop.functions.predicates import all_finite, all_of
from rooftop.operators.staging import (
    is_broadcastable,
    lookup,
    materialize,
    get_shuffle_partitions,
)

ROWS_PER_SALT = 10_000

_JOIN_PREFIX_LENGTH = 16


def salted_join(
    left: DataFrame,
    right: DataFrame,
    join_keys: Sequence[str],
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Join distinct `left` rows to a materialized `right`, balancing expensive downstream work.

    Adaptive query execution sees only the narrow join input and would leave a skewed key in one
    task. If `right` is too large to broadcast, its rows are therefore replicated once per
    `rows_per_salt` matching `left` rows.
    """
    join_keys = list(join_keys)
    if is_broadcastable(right):
        return left.repartition(get_shuffle_partitions(left), *left.columns).join(
            broadcast(right), join_keys
        )
    left = materialize(left)
    salt_counts = lookup(
        left.groupBy(*join_keys).agg(ceil(count("*") / rows_per_salt).alias("_salt"))
    )
    salted = left.join(salt_counts, join_keys).withColumn(
        "_salt", pmod(xxhash64(*left.columns), "_salt")
    )
    salt_values = explode(sequence(lit(0), col("_salt") - 1))
    replicated = right.join(salt_counts, join_keys).withColumn("_salt", salt_values)
    repartitioned = salted.repartition(
        get_shuffle_partitions(left), *join_keys, "_salt"
    )
    return repartitioned.join(replicated.hint("merge"), [*join_keys, "_salt"]).drop(
        "_salt"
    )


def range_join(
    df: DataFrame,
    queries: DataFrame,
    join_keys: Sequence[str],
    tolerances: Mapping[str, float],
) -> DataFrame:
    """Join each query to the rows that match on `join_keys` and are within `tolerances`, inclusive.

    Both sides must have the columns in `tolerances`; the query's are returned as `asked_<name>`.
    Values are bucketed into bins as wide as a query's range, so each query checks only two bins
    per dimension. A query with a null or non-finite coordinate matches nothing.
    """
    queries = queries.filter(all_finite(tolerances))
    bin_exprs, range_conditions = {}, []
    for name, tolerance in tolerances.items():
        query_col = f"asked_{name}"
        bin_col = f"_{name}_cell"
        bin_width = 2.0 * tolerance
        low = col(query_col) - tolerance
        high = col(query_col) + tolerance
        query_bins = sequence(floor(low / bin_width), floor(high / bin_width))
        queries = queries.withColumnRenamed(name, query_col).withColumn(
            bin_col, explode(query_bins)
        )
        bin_exprs[bin_col] = floor(col(name) / bin_width)
        range_conditions.append(col(name).between(low, high))
    return (
        df.withColumns(bin_exprs)
        .join(lookup(queries), [*join_keys, *bin_exprs])
        .filter(all_of(range_conditions))
        .drop(*bin_exprs)
    )


def substring_join(
    texts: DataFrame,
    text_col: str,
    substrings: DataFrame,
    substring_col: str,
    join_keys: Sequence[str] = (),
) -> DataFrame:
    """Join on `join_keys` where `text_col` contains the non-empty `substring_col`.

    The character n-grams of each text are equi-joined to the prefix of each substring. The full
    substring is then checked, keeping only its first occurrence so that each pair is returned once.
    """
    ngrams = (
        texts.filter(col(text_col) != "")
        .withColumn("_start", explode(sequence(lit(1), length(text_col))))
        .withColumn("_stretch", substring(text_col, "_start", _JOIN_PREFIX_LENGTH))
        .withColumn("_length", explode(sequence(lit(1), length("_stretch"))))
        .withColumn("_anchor", F.left("_stretch", "_length"))
    )
    prefixes = substrings.withColumn(
        "_anchor", F.left(substring_col, lit(_JOIN_PREFIX_LENGTH))
    )
    return (
        ngrams.join(lookup(prefixes), [*join_keys, "_anchor"])
        .filter(position(substring_col, text_col) == col("_start"))
        .drop("_start", "_stretch", "_length", "_anchor")
    )
