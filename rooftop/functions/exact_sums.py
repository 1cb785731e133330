"""Exact sums of doubles that can be subtracted without loss of precision.

Subtracting large floating-point totals causes catastrophic cancellation. To avoid it, each value
is split into integer digits in base 2^62, which are summed separately. This is exact for every
finite double. Only digit positions used by the data get a column: typically one or two out of 35.
"""

import math
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    col,
    collect_set,
    floor,
    greatest,
    lit,
    log2,
    try_divide,
    when,
)

_DIGIT_BITS = 62
_MANTISSA_BITS = 53
_LOWEST_EXPONENT, _HIGHEST_EXPONENT = -1074, 1023


@dataclass(frozen=True)
class ExactSum:
    """Exact summation of the column `name` over the digit positions in `places`."""

    name: str
    places: tuple[int, ...]

    @classmethod
    def of(cls, df: DataFrame, *names: str) -> list[Self]:
        """Find the digit positions needed for the given finite columns of a materialized table."""

        def collect_places(name: str) -> Column:
            exponent = log2(F.abs(name))
            is_integer = col(name) % 1 == 0
            lowest_bit = exponent - _MANTISSA_BITS - 1
            bit_bounds = greatest(lowest_bit, when(is_integer, 0.0)), exponent + 1
            return array_union(
                *(collect_set(floor(bit / _DIGIT_BITS)) for bit in bit_bounds)
            )

        places_row = df.agg(*map(collect_places, names)).first()
        return [
            cls(name, tuple(sorted(places or [0])))
            for name, places in zip(names, places_row)
        ]

    def digits(self, count: Column | None = None) -> dict[str, Column]:
        """Return digit columns, weighted by `count`, to add and subtract in place of the value."""
        weight = (lit(1) if count is None else count).cast("decimal(18, 0)")
        return {
            column: (col(self.name) % _place_value(place + 1) / _place_value(place))
            .cast("bigint")
            .cast("decimal(19, 0)")
            * weight
            for column, place in self._columns().items()
        }

    def mean(self, count: Column) -> Column:
        """Combine the digit sums into a double divided by `count`; null if `count` is 0."""
        return sum(
            try_divide(col(column).cast("double"), count) * _place_value(place)
            for column, place in self._columns().items()
        )

    def _columns(self) -> dict[str, int]:
        return {
            f"{self.name}_digit_{index}": place
            for index, place in enumerate(self.places)
        }


def _place_value(place: int) -> float:
    exponent = max(place * _DIGIT_BITS, _LOWEST_EXPONENT)
    return math.ldexp(1, exponent) if exponent <= _HIGHEST_EXPONENT else math.inf
