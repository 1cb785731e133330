"""Fit one random forest per group of listings, using the same algorithm for any group size.

Spark bins each feature by quantile, draws a bootstrap sample of the listings for each tree, and
sums the sampled prices per cell (combination of bins). These sums are sufficient to fit a tree,
and their number is bounded by the binning. Each group's trees are then trained in a number of
tasks proportional to its share of the listings.
"""

import math
from collections.abc import Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    ceil,
    col,
    collect_list,
    explode,
    expr,
    flatten,
    floor,
    lit,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rooftop.functions.precision import power_of_two_near
from rooftop.functions.randomness import in_training_split
from rooftop.models import kernels
from rooftop.models.forest import Forests, ForestSettings
from rooftop.operators.ordering import count_below, with_running_totals
from rooftop.operators.staging import (
    broadcast_if_small,
    lookup,
    materialize,
    get_shuffle_partitions,
)

_TREES_PER_BATCH = 10
# The Poisson(1) CDF, truncated at the resolution of a 32-bit hash.
_POISSON_CDF = tuple(
    accumulate(math.exp(-1) / math.factorial(count) for count in range(12))
)
_NODES_SCHEMA = "is_root array<boolean>, feature array<tinyint>, value array<double>, child array<int>"


def fit_forests(
    examples: DataFrame,
    keys: Sequence[str],
    features: Sequence[str],
    settings: ForestSettings,
) -> Forests:
    """Fit one forest per group on the training split of the `points.to_examples` output."""
    keys = list(keys)
    training = examples.where(in_training_split())
    groups = materialize(
        _compute_split_thresholds(training, keys, features, settings.max_bins)
    )
    n_batches = math.ceil(settings.n_trees / _TREES_PER_BATCH)
    n_listings = groups.agg(F.sum("n_group")).scalar()
    n_tasks = ceil(col("n_group") / n_listings * get_shuffle_partitions(examples))
    group_params = {"unit": power_of_two_near(col("highest")), "n_tasks": n_tasks}
    enriched = training.join(broadcast_if_small(groups).withColumns(group_params), keys)

    bin_searches = {f"bin_{i}": (f"cuts[{i}]", name) for i, name in enumerate(features)}
    bin_edges = {
        name: expr(f"coalesce(get(cuts[{i}], bin_{i}), double('inf'))")
        for i, name in enumerate(features)
    }
    binned = (
        count_below(enriched, bin_searches, settings.max_bins - 1)
        .withColumns({**bin_edges, "amount": col("price") / col("unit")})
        .withColumn("batch", explode(sequence(lit(0), lit(n_batches - 1))))
        .withColumn("part", expr(f"batch * n_tasks div {n_batches}"))
    )
    cells = _compute_bootstrap_sums(
        binned, [*keys, "part", "unit", "batch", *features], settings.seed
    )
    parts = _fit_tree_batches(cells, [*keys, "part"], len(features), settings)
    sorted_parts = sort_array(collect_list(struct(*parts.columns[len(keys) :]))).alias(
        "parts"
    )
    table = (
        parts.groupBy(*keys).agg(sorted_parts).join(broadcast_if_small(groups), keys)
    )
    return Forests(
        materialize(table.select(*keys, _merge_forest_parts())),
        keys,
        features,
        settings,
    )


def _compute_split_thresholds(
    training: DataFrame, keys: list[str], features: Sequence[str], max_bins: int
) -> DataFrame:
    """Compute each group's size, price range and per-feature split thresholds (`cuts`).

    Thresholds are midpoints between adjacent values. All midpoints are used if there are at most
    `max_bins` distinct values; otherwise only those at the exact quantiles of the listings.
    """
    feature_values = array(*(col(name).cast("double") for name in features))
    group_keys = [*keys, "feature"]
    n = col("n")
    value = col("value")
    price_range = F.min("lowest").alias("lowest"), F.max("highest").alias("highest")
    value_counts = materialize(
        training.withColumns(dict.fromkeys(["lowest", "highest"], col("price")))
        .select(
            *keys,
            "lowest",
            "highest",
            posexplode(feature_values).alias("feature", "value"),
        )
        .groupBy(*group_keys, "value")
        .agg(F.count("*").alias("n"), *price_range)
    )
    totals = value_counts.groupBy(*group_keys).agg(
        F.sum(n).alias("n_group"), F.count("*").alias("n_values")
    )
    quantile = floor((col("through") - n / 2) / col("n_group") * max_bins)
    bins = (
        with_running_totals(
            value_counts.withColumn("through", n),
            ["value"],
            group_keys,
            {"through": F.sum},
        )
        .join(lookup(totals), group_keys)
        .groupBy(
            *group_keys,
            "n_group",
            when(col("n_values") > max_bins, quantile).otherwise(value),
        )
        .agg(F.min(value).alias("first"), F.max(value).alias("last"), *price_range)
    )

    def get_thresholds(feature_index: int) -> Column:
        feature_bins = F.filter("bins", lambda entry: entry["feature"] == feature_index)
        next_bins = F.slice(feature_bins, 2, max_bins)
        return array_compact(
            zip_with(feature_bins, next_bins, lambda a, b: a.last / 2 + b.first / 2)
        )

    sorted_bins = sort_array(collect_list(struct("feature", "first", "last"))).alias(
        "bins"
    )
    thresholds = array(*map(get_thresholds, range(len(features))))
    grouped_bins = bins.groupBy(*keys, "n_group").agg(sorted_bins, *price_range)
    return grouped_bins.withColumn("cuts", thresholds).drop("bins")


def _compute_bootstrap_sums(
    df: DataFrame, cell_keys: list[str], seed: int
) -> DataFrame:
    """Aggregate count and `amount` per cell: unweighted, then weighted for each tree in a batch.

    Bootstrap weights are derived from a hash, so they are deterministic across partitionings and
    task retries. As in the train/test split, exact duplicates are sampled together.
    """
    trees = range(_TREES_PER_BATCH)
    row_hash = f"hash({seed}, listing_id, price, batch)"
    draws = {f"weight_{tree}": expr(f"hash(_own, {tree})") for tree in trees}

    def to_poisson_weight(hash_col: str) -> Column:
        thresholds = (round(prob * 2**32) - 2**31 for prob in _POISSON_CDF)
        cases = " ".join(
            f"WHEN {hash_col} < {threshold} THEN {n}"
            for n, threshold in enumerate(thresholds)
        )
        return expr(f"CASE {cases} ELSE {len(_POISSON_CDF)} END")

    sums = (
        expr(f"sum({weight} * {term})")
        for weight in ("1", *draws)
        for term in ("1D", "amount")
    )
    return (
        df.withColumn("_own", expr(row_hash))
        .withColumns(draws)
        .withColumns({name: to_poisson_weight(name) for name in draws})
        .groupBy(*cell_keys)
        .agg(*(total.alias(f"sum_{i}") for i, total in enumerate(sums)))
    )


def _fit_tree_batches(
    cells: DataFrame, keys: list[str], n_features: int, settings: ForestSettings
) -> DataFrame:
    """Fit the trees in each part of a forest and return their node arrays."""
    schema = StructType(
        [*cells.select(*keys).schema, *StructType.fromDDL(_NODES_SCHEMA)]
    )
    arrow_schema = to_arrow_schema(schema)
    shape = settings.n_trees, 2**settings.max_depth, n_features
    draws = np.random.default_rng(settings.seed).random(shape)

    def fit_part(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        price_scale, *columns = (
            column.to_numpy() for column in table.columns[len(key) :]
        )
        batches = np.unique(columns[0])
        matrix = np.array(columns[1:])[:, np.lexsort(columns[n_features::-1])]
        # Every batch has the same cells, so the rows can be reshaped to (column, batch, cell).
        by_batch = matrix.reshape(len(matrix), len(batches), -1)
        bin_edges, (counts, totals), bootstrap_sums = np.split(
            by_batch, [n_features, n_features + 2]
        )
        weights, amounts = (
            np.concatenate(bootstrap_sums[offset::2].swapaxes(0, 1))
            for offset in (0, 1)
        )
        # A tiny group can produce an empty bootstrap sample. Fall back to all of its listings.
        is_empty = ~weights.any(axis=1)
        weights[is_empty], amounts[is_empty] = counts[0], totals[0]
        part_draws = draws[
            batches[0] * _TREES_PER_BATCH : (batches[-1] + 1) * _TREES_PER_BATCH
        ]
        samples = weights[: len(part_draws)], amounts[: len(part_draws)]
        feature, value, child = kernels.grow_trees(
            bin_edges[:, 0].T, *samples, part_draws
        )
        value[feature < 0] *= price_scale[0]
        fields = [*key, np.arange(len(value)) < len(part_draws), feature, value, child]
        return pa.table([[field] for field in fields], schema=arrow_schema)

    return (
        cells.repartition(get_shuffle_partitions(cells), *keys)
        .groupBy(*keys)
        .applyInArrow(fit_part, schema)
    )


def _merge_forest_parts() -> Column:
    """Concatenate a forest's `parts`. Child offsets are relative, so no reindexing is needed."""
    nodes = (
        flatten(f"parts.{name}").alias(name) for name in ("feature", "value", "child")
    )
    root_indices = transform(
        flatten("parts.is_root"), lambda is_root, i: when(is_root, i)
    )
    roots = array_compact(root_indices).alias("roots")
    return struct(roots, *nodes, "lowest", "highest").alias("forest")
