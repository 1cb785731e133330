"""Training data for fitting thousands of small models at once.

MLlib fits one model per call, which does not scale to a model per city, type and cluster. The
trainers here process all groups together, using two reduced forms of the listings. Examples are
listings without their text columns. Points are each group's distinct feature values, with
aggregated price statistics.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, stddev_pop, struct, try_divide, when

from rooftop.functions.precision import aggregate_with_scaling, root_mean_square
from rooftop.functions.randomness import in_training_split
from rooftop.operators.staging import materialize


def to_examples(listings: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Materialize each listing's id, price and `columns` so the scraped text is parsed once."""
    return materialize(listings.select("listing_id", *columns, "price"))


def price_statistics(price: Column) -> Column:
    """Aggregate non-null prices into a struct of `(n, mean, deviation, lowest, highest)`."""
    stddev = aggregate_with_scaling(
        price, lambda scale: stddev_pop(price * scale) / scale
    )
    return struct(
        count(price).alias("n"),
        _bounded_mean(avg(price), F.min(price), F.max(price)).alias("mean"),
        stddev.alias("deviation"),
        F.min(price).alias("lowest"),
        F.max(price).alias("highest"),
    )


def to_points(listings: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Group by `columns`, returning the count `n` and the `train` and `test` price statistics."""
    with_split = listings.withColumn("is_train", in_training_split())
    is_train = col("is_train")
    price = col("price")
    return materialize(
        with_split.groupBy(*columns).agg(
            count("*").alias("n"),
            price_statistics(when(is_train, price)).alias("train"),
            price_statistics(when(~is_train, price)).alias("test"),
        )
    )


def mean_training_price() -> Column:
    """Aggregate points into the mean price of their training listings; null if there are none."""
    mean = try_divide(F.sum(col("train.n") * col("train.mean")), F.sum("train.n"))
    return _bounded_mean(mean, F.min("train.lowest"), F.max("train.highest"))


def holdout_rmse(prediction: Column, split: str = "test") -> Column:
    """Aggregate points into the RMSE of `prediction` over the listings in `split`."""
    bias = col(f"{split}.mean") - prediction
    return root_mean_square(col(f"{split}.deviation"), bias, weight=col(f"{split}.n"))


def _bounded_mean(mean: Column, min_price: Column, max_price: Column) -> Column:
    """Return the exact price if all prices are equal, avoiding rounding error; otherwise `mean`."""
    return when(min_price == max_price, min_price).otherwise(mean)
