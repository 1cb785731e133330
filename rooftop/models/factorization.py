"""Alternating least squares (ALS) on ratings aggregated by city and property type.

Every listing is a rating, and the data is skewed: half of the ratings belong to one type. MLlib's
ALS would send all ratings of a type to a single task, and it does not support weights. Its normal
equations only need the rating count and sum per pair, so this module fits the same model from
those aggregates.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_position,
    col,
    collect_list,
    flatten,
    lit,
    pandas_udf,
    sort_array,
    transform,
)

from rooftop.functions.randomness import SEED, uniform
from rooftop.models import kernels
from rooftop.operators.staging import lookup, materialize

MAX_BROADCAST_TYPES = 500

_MAX_TASKS = 128
_CITIES_PER_BATCH = 100


@dataclass(frozen=True)
class FactorSettings:
    """ALS hyperparameters: rank, number of iterations and regularisation per rating."""

    rank: int = 10
    iterations: int = 10
    regularisation: float = 0.1
    seed: int = SEED


def factorize(
    pairs: DataFrame,
    settings: FactorSettings,
    max_shared_types: int = MAX_BROADCAST_TYPES,
) -> tuple[DataFrame, DataFrame]:
    """Fit `(city, factors)` and `(ptype, factors)` to `(city, ptype, n, total)`.

    Usually there are few types, so their factors are broadcast and each iteration is a single pass
    over the cities. With more than `max_shared_types`, every half-iteration requires a join.

    Ratings are scaled by the largest one so that squaring cannot overflow. The scale is a power of
    two and also applies to the regularisation, so the resulting model is unchanged.
    """
    draws = (
        uniform("factor", "ptype", lit(i), seed=settings.seed)
        for i in range(settings.rank)
    )
    max_rating = pairs.agg(F.max(F.abs("total") / col("n"))).first()[0] or 0.0
    scale = 2.0 ** (math.frexp(max(max_rating, 1.0))[1] // 2)
    pairs = pairs.withColumn("total", col("total") / scale**2)
    settings = replace(settings, regularisation=settings.regularisation / scale**2)
    initial_factors = array(*((draw - 0.5) / scale for draw in draws)).alias("factors")
    types = pairs.groupBy("ptype").agg(initial_factors, F.sum("n").alias("n"))
    type_rows = types.take(max_shared_types + 1)
    if 0 < len(type_rows) <= max_shared_types:
        types = _fit_with_broadcast_types(pairs, sorted(type_rows), settings)
    else:
        for _ in range(settings.iterations):
            cities = _solve_side(pairs, "city", types, settings)
            types = _solve_side(pairs, "ptype", cities, settings)
    cities = _solve_side(pairs, "city", types, settings)
    unscaled = transform("factors", lambda factor: factor * scale)
    return cities.withColumn("factors", unscaled), types.withColumn("factors", unscaled)


def _solve_side(
    pairs: DataFrame, side: str, fixed_factors: DataFrame, settings: FactorSettings
) -> DataFrame:
    """Solve for the factors of one side while holding the other side's factors fixed."""
    rank = settings.rank
    regularisation = settings.regularisation

    @pandas_udf("array<double>")
    def solve(equations: pd.Series, n: pd.Series) -> pd.Series:
        stacked = np.stack(equations).reshape(-1, rank, rank + 1)
        return pd.Series(
            list(kernels.solve_factors(stacked, n.to_numpy(), regularisation))
        )

    def build_equation(factor: Column) -> Column:
        gram_row = transform("factors", lambda other: col("n") * factor * other)
        return array_append(gram_row, col("total") * factor)

    terms = array_to_vector(flatten(transform("factors", build_equation)))
    other_side = fixed_factors.columns[0]
    return (
        pairs.join(lookup(fixed_factors.select(other_side, "factors")), other_side)
        .groupBy(side)
        .agg(
            vector_to_array(Summarizer.sum(terms)).alias("equations"),
            F.sum("n").alias("n"),
        )
        .select(side, solve("equations", "n").alias("factors"))
    )


def _fit_with_broadcast_types(
    pairs: DataFrame, type_rows: list[Row], settings: FactorSettings
) -> DataFrame:
    """Fit the type factors with one pass over the cities per iteration.

    Each task solves for its city factors and sums the normal equations per type. The data collected
    to the driver is bounded by the number of types and tasks, regardless of the number of cities.
    """
    labels, factors, n_ratings = map(list, zip(*type_rows))
    shape = (len(labels), settings.rank, settings.rank + 1)
    regularisation = settings.regularisation
    type_idx = (array_position(lit(labels), col("ptype")) - 1).cast("double")
    ratings = flatten(sort_array(collect_list(array(type_idx, "n", "total"))))
    cities = materialize(
        pairs.groupBy("city").agg(ratings.alias("ratings")).coalesce(_MAX_TASKS)
    )

    def sum_type_equations(type_factors: np.ndarray) -> np.ndarray:
        def sum_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            sums = np.zeros(shape)
            for batch in batches:
                for start in range(0, len(batch), _CITIES_PER_BATCH):
                    rows = batch["ratings"].to_numpy()[
                        start : start + _CITIES_PER_BATCH
                    ]
                    sums += kernels.accumulate_column_equations(
                        rows, type_factors, regularisation
                    )
            yield pd.DataFrame({"sums": [sums.ravel()]})

        partial_sums = cities.mapInPandas(sum_partition, "sums array<double>").collect()
        return np.sum([row.sums for row in partial_sums], axis=0).reshape(shape)

    factors = np.array(factors)
    n_ratings = np.array(n_ratings)
    for _ in range(settings.iterations):
        factors = kernels.solve_factors(
            sum_type_equations(factors), n_ratings, regularisation
        )
    return pairs.sparkSession.createDataFrame(
        pa.table({"ptype": labels, "factors": list(factors)})
    )
