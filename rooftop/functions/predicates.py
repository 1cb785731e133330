"""Null-safe request predicates. They never evaluate to null, so they can safely be negated."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, expr, isnan, lit, when

from rooftop.schema import SIZE_FEATURES


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND; true if there are none."""
    return reduce(operator.and_, conditions, lit(True))


def all_not_null(columns: Iterable[str]) -> Column:
    """Check that all the given columns are non-null."""
    return expr(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))


def all_finite(columns: Iterable[str]) -> Column:
    """Check that none of the given columns is null, infinite or NaN (which Spark sorts highest)."""
    condition = " AND ".join(
        f"abs(double(`{name}`)) < double('inf')" for name in columns
    )
    return expr(f"({condition}) IS TRUE")


def is_valid_property(features: Iterable[str] = SIZE_FEATURES) -> Column:
    """Check that a valuation request has a city, a property type and finite `features`."""
    return expr("(city <> '' AND ptype <> '') IS TRUE") & all_finite(features)


def is_valid_buyer_request() -> Column:
    """Check that a buyer request has a city, a budget and a minimum bedroom count."""
    return all_not_null(("city", "budget", "min_bedrooms")) & ~isnan("budget")


def fits_budget(budget: Column, min_bedrooms: Column) -> Column:
    """Check that a listing costs at most `budget` and has at least `min_bedrooms`."""
    is_match = (
        ~isnan(budget) & (col("price") <= budget) & (col("bedrooms") >= min_bedrooms)
    )
    return coalesce(is_match, lit(False))


def request_status(
    is_valid: Column, has_data: Column, missing: str = "no_data"
) -> Column:
    """Return 'invalid' if not `is_valid`, else 'ok' if `has_data`, else the `missing` status."""
    return when(~is_valid, "invalid").when(has_data, "ok").otherwise(missing)
