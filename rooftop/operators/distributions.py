"""Compute price histograms and kernel density estimates for any number of groups at once.

Both operate on pre-aggregated price counts, `(*keys, price, n)`, so a price shared by millions of
listings is processed only once.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    col,
    collect_list,
    exp,
    explode,
    floor,
    greatest,
    least,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
)

from rooftop.functions.precision import root_mean_square
from rooftop.operators.staging import broadcast_if_small, lookup, materialize
from rooftop.operators.trends import explode_grid, grid_value

HISTOGRAM_BINS = 15
CURVE_POINTS = 200
CHART_COLUMNS = ("min_price", "max_price", "bin_counts", "curve")

_NEGLIGIBLE_DENSITY = 1e-100
# Cutoffs in bandwidths. At the exact cutoff the Gaussian kernel underflows to 0 as a double; at the
# binned cutoff it is below 1e-17 of its peak.
_EXACT_KERNEL_CUTOFF = 39
_BINNED_KERNEL_CUTOFF = 9
_BINS_PER_BANDWIDTH = 50


def count_by_price(listings: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count listings by group and price, and materialize the result for reuse."""
    return materialize(listings.groupBy(*by, "price").agg(F.count("*").alias("n")))


def price_range_columns() -> list[Column]:
    """Return the `min_price` and `max_price` aggregate expressions."""
    return [F.min("price").alias("min_price"), F.max("price").alias("max_price")]


def compute_price_histogram(
    price_counts: DataFrame, by: Sequence[str], bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Return one row per group with its price range and the `bin_counts` of equal-width bins.

    Each bin includes its lower edge, and the last also includes its upper edge. Prices are compared
    with the same edges that `explode_histograms` reports, so rounding cannot cause a mismatch.
    """
    ranges = price_counts.groupBy(*by).agg(*price_range_columns())
    bin_index = sum(
        (col("price") >= bin_edge(lit(i), bins)).cast("int") for i in range(1, bins)
    )
    counts = (
        F.sum(when(col("_place") == i, col("n")).otherwise(0)) for i in range(bins)
    )
    return (
        price_counts.join(lookup(ranges), list(by))
        .withColumn("_place", bin_index)
        .groupBy(*by, "min_price", "max_price")
        .agg(array(*counts).alias("bin_counts"))
    )


def explode_histograms(histograms: DataFrame, by: Sequence[str]) -> DataFrame:
    """Explode histograms into `(bin_no, lo, hi, n)` rows, including empty bins."""
    bin_index = col("place")
    bins = size("bin_counts")
    return histograms.select(
        "*", posexplode("bin_counts").alias("place", "count")
    ).select(
        *by,
        (bin_index + 1).alias("bin_no"),
        bin_edge(bin_index, bins).alias("lo"),
        bin_edge(bin_index + 1, bins).alias("hi"),
        col("count").alias("n"),
    )


def estimate_price_density(
    price_counts: DataFrame,
    by: Sequence[str],
    n_points: int = CURVE_POINTS,
    exact: bool = True,
) -> DataFrame:
    """Evaluate a Gaussian KDE on a uniform grid for each group with at least two distinct prices.

    The bandwidth follows Scott's rule. `scaled` is the density scaled to the histogram counts.
    If `exact` is false, prices are first binned at 1/50 of the bandwidth, which bounds the work
    per group with an error of at most 0.5% of the curve's peak. In exact mode, densities below
    1e-100 are returned as 0 because their digits would depend on summation order.
    """
    kde_params = materialize(
        _compute_price_stats(price_counts, by)
        .filter(col("sd_price") > 0)
        .select(
            *by,
            "min_price",
            "max_price",
            col("n").alias("n_group"),
            (col("sd_price") * col("n") ** -0.2).alias("bandwidth"),
        )
    )
    price = col("price")
    n = col("n")
    bandwidth = col("bandwidth")
    span = col("max_price") - col("min_price")
    price_offset = price - col("min_price")
    weighted_prices = price_counts.join(broadcast_if_small(kde_params), list(by))
    if not exact:
        weighted_prices = weighted_prices.groupBy(
            *kde_params.columns, floor(price_offset / bandwidth * _BINS_PER_BANDWIDTH)
        ).agg((F.sum(n * price) / F.sum(n)).alias("price"), F.sum(n).alias("n"))
    cutoff = bandwidth * (_EXACT_KERNEL_CUTOFF if exact else _BINNED_KERNEL_CUTOFF)
    start = greatest(floor((price_offset - cutoff) / span * (n_points - 1)), lit(0))
    end = least(
        ceil((price_offset + cutoff) / span * (n_points - 1)), lit(n_points - 1)
    )
    distance = (grid_value("min_price", "max_price", n_points) - price) / bandwidth
    kernel_sums = (
        weighted_prices.withColumn(
            "grid_no", explode(sequence(start.cast("int"), end.cast("int")))
        )
        .groupBy(*by, "grid_no")
        .agg(F.sum(n * exp(-distance * distance / 2)).alias("height"))
    )
    density = col("height") / (col("n_group") * bandwidth * math.sqrt(2 * math.pi))
    density = when(density >= (_NEGLIGIBLE_DENSITY if exact else 0), density).otherwise(
        0.0
    )
    return (
        explode_grid(kde_params, "price", "min_price", "max_price", n_points)
        .join(kernel_sums, [*by, "grid_no"], "left")
        .select(
            *by,
            "grid_no",
            col("n_group").alias("n"),
            "bandwidth",
            "price",
            density.alias("density"),
            (density * col("n_group") * span / HISTOGRAM_BINS).alias("scaled"),
        )
    )


def build_price_charts(listings: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return one row per group with `n`, the price range, `bin_counts` and the density `curve`."""
    price_counts = count_by_price(listings, by)
    n = aggregate("bin_counts", lit(0).cast("bigint"), lambda acc, count: acc + count)
    curve = sort_array(collect_list(struct("grid_no", "scaled")))["scaled"]
    curves = (
        estimate_price_density(price_counts, by).groupBy(*by).agg(curve.alias("curve"))
    )
    return (
        compute_price_histogram(price_counts, by)
        .withColumn("n", n)
        .join(curves, list(by), "left")
    )


def bin_edge(index: Column, bins: Column | int) -> Column:
    """Return the bin edge at zero-based `index`. A zero-width range is padded by 0.5 per side."""
    padding = when(col("min_price") == col("max_price"), 0.5).otherwise(0.0)
    low = col("min_price") - padding
    high = col("max_price") + padding
    return when(index == bins, high).otherwise(low + index * (high - low) / bins)


def _compute_price_stats(price_counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return each group's `n`, price range and sample standard deviation `sd_price`.

    `sd_price` is null if the group has only one distinct price. Deviations from the mean are
    computed in a second pass to avoid precision loss.
    """
    n, price = col("n"), col("price")
    means = price_counts.groupBy(*by).agg((F.sum(n * price) / F.sum(n)).alias("_mean"))
    bessel_correction = sqrt(try_divide(F.sum(n), F.sum(n) - 1))
    stddev = root_mean_square(price - col("_mean"), weight=n) * bessel_correction
    sd_price = when(F.min(price) < F.max(price), stddev).alias("sd_price")
    grouped = price_counts.join(lookup(means), list(by)).groupBy(*by)
    return grouped.agg(F.sum(n).alias("n"), *price_range_columns(), sd_price)
