"""Price versus size: scatter points, least-squares trend lines and confidence bands."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    explode,
    greatest,
    lit,
    regr_slope,
    sequence,
    sqrt,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from rooftop.functions.precision import aggregate_with_scaling, power_of_two_near
from rooftop.operators.staging import materialize
from rooftop.schema import SIZE_FEATURES

BAND_POINTS = 100

_Z_SCORE_95 = 1.96


def trend_line(feature: str) -> Column:
    """Return a `(slope, intercept)` aggregate of price on `feature`; null for a constant feature."""
    x = col(feature).cast("double")
    is_constant_price = F.min("price") == F.max("price")
    slope = aggregate_with_scaling(
        x, lambda factor: regr_slope(col("price") * factor, x * factor)
    )
    slope = when(is_constant_price, 0.0).otherwise(slope)
    coefficients = struct(
        slope.alias("slope"), (avg("price") - slope * avg(x)).alias("intercept")
    )
    return when(F.min(x) < F.max(x), coefficients)


def fit_price_trend(listings: DataFrame, feature: str) -> DataFrame:
    """Regress price on `feature`, returning one row with the coefficients and the feature range."""
    x = col(feature).cast("double")
    return listings.agg(
        count("*").alias("n"),
        trend_line(feature).alias("line"),
        F.min(x).alias("x_min"),
        F.max(x).alias("x_max"),
    ).select("n", "line.*", "x_min", "x_max")


def fit_price_trends_by_group(listings: DataFrame, by: Sequence[str]) -> DataFrame:
    """Regress price on each size feature within each group."""
    trend_lines = listings.groupBy(*by).agg(
        count("*").alias("n"), *(trend_line(name).alias(name) for name in SIZE_FEATURES)
    )
    per_feature = trend_lines.unpivot(
        [*by, "n"], list(SIZE_FEATURES), "feature", "line"
    )
    return per_feature.select(*by, "feature", "n", "line.*")


def count_price_points(listings: DataFrame) -> DataFrame:
    """Count the listings at each distinct point of the three scatter plots."""
    return (
        _unpivot_features(listings)
        .groupBy("feature", "x", "price")
        .agg(count("*").alias("n"))
    )


def price_trend_bands(listings: DataFrame, points: int = BAND_POINTS) -> DataFrame:
    """Evaluate each trend line and its 95% confidence band on an evenly spaced grid.

    Uses the robust variance of White (1980) in place of the bootstrap, which converges to it. This
    needs only the count, mean and variance of the prices at each feature value, so the listings
    are scanned once. The broadcast tables have one row per feature.
    """
    price_stats = _compute_scaled_price_stats(listings)
    n, x, y = col("n"), col("x"), col("y")
    means = price_stats.groupBy("feature").agg(
        (F.sum(n * x) / F.sum(n)).alias("x_mean"),
        (F.sum(n * y) / F.sum(n)).alias("y_mean"),
    )
    with_means = price_stats.join(broadcast(means), "feature")
    x_centred = x - col("x_mean")
    x_sum_squares = F.sum(n * x_centred**2)
    slopes = with_means.groupBy("feature").agg(
        try_divide(F.sum(n * x_centred * (y - col("y_mean"))), x_sum_squares).alias(
            "slope"
        )
    )
    fit = col("y_mean") + col("slope") * x_centred
    squared_error = n * (col("y_deviation") ** 2 + (y - fit) ** 2)
    trend_lines = (
        with_means.join(broadcast(slopes), "feature")
        .groupBy("feature", "x_unit", "y_unit", "x_mean", "y_mean", "slope")
        .agg(
            F.sum(n).alias("n"),
            F.min(x).alias("x_min"),
            F.max(x).alias("x_max"),
            x_sum_squares.alias("spread"),
            array(
                *(F.sum(squared_error * x_centred**power) for power in range(3))
            ).alias("moments"),
        )
        .filter(col("x_min") < col("x_max"))
    )
    slope_weight = try_divide(x_centred, col("spread"))
    moments = col("moments")
    variance = (
        moments[0] / n**2
        + 2 * slope_weight * moments[1] / n
        + slope_weight**2 * moments[2]
    )
    half_width = _Z_SCORE_95 * sqrt(greatest(variance, lit(0.0)))
    return explode_grid(trend_lines, "x", "x_min", "x_max", points).select(
        "feature",
        "grid_no",
        (x * col("x_unit")).alias("x"),
        (fit * col("y_unit")).alias("fit"),
        ((fit - half_width) * col("y_unit")).alias("lo"),
        ((fit + half_width) * col("y_unit")).alias("hi"),
    )


def grid_value(min_col: str, max_col: str, points: int) -> Column:
    """Return the value at `grid_no` among `points` evenly spaced values in `[min_col, max_col]`."""
    return col(min_col) + col("grid_no") * (col(max_col) - col(min_col)) / (points - 1)


def explode_grid(
    df: DataFrame, output_col: str, min_col: str, max_col: str, points: int
) -> DataFrame:
    """Explode each row into one row per `grid_no`, with the grid value in `output_col`."""
    exploded = df.withColumn("grid_no", explode(sequence(lit(0), lit(points - 1))))
    return exploded.withColumn(output_col, grid_value(min_col, max_col, points))


def _compute_scaled_price_stats(listings: DataFrame) -> DataFrame:
    """Compute price count, mean `y` and standard deviation per `x`, scaled to be safe to square."""
    price = col("price")
    stddev = aggregate_with_scaling(
        price, lambda factor: stddev_pop(price * factor) / factor
    )
    price_stats = materialize(
        _unpivot_features(listings)
        .groupBy("feature", "x")
        .agg(count("*").alias("n"), avg(price).alias("y"), stddev.alias("y_deviation"))
    )
    scale_factors = price_stats.groupBy("feature").agg(
        *(power_of_two_near(F.max(F.abs(axis))).alias(f"{axis}_unit") for axis in "xy")
    )
    scaled = {
        name: col(name) / col(f"{name[0]}_unit") for name in ("x", "y", "y_deviation")
    }
    return price_stats.join(broadcast(scale_factors), "feature").withColumns(scaled)


def _unpivot_features(listings: DataFrame) -> DataFrame:
    return listings.unpivot("price", list(SIZE_FEATURES), "feature", "x")
