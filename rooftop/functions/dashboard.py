"""Column expressions for dashboard filtering, search and pagination."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    coalesce,
    col,
    concat_ws,
    forall,
    isnan,
    lit,
    lower,
    split,
    when,
)

from rooftop.functions.labels import plain_decimal

# Dashboard table columns, default sort column and page size.
DISPLAY_TEXT_COLUMNS = ("title", "ptype", "city", "district")
DISPLAY_NUMERIC_COLUMNS = ("area", "bedrooms", "bathrooms", "price")
DEFAULT_SORT = "price"
PAGE_SIZE = 10


def price_lower_bound(min_price: Column) -> Column:
    """Return the price filter's lower bound, or 0 if `min_price` is null or NaN."""
    return when(~isnan(min_price) & min_price.isNotNull(), min_price).otherwise(0.0)


def price_upper_bound(max_price: Column) -> Column:
    """Return the price filter's upper bound, or infinity if `max_price` is null, NaN or 0."""
    return when(~isnan(max_price) & (max_price != 0), max_price).otherwise(math.inf)


def page_offset(page_no: Column) -> Column:
    """Return the row offset for a zero-based page number, treating null as page 0."""
    return coalesce(page_no.cast("bigint"), lit(0)) * PAGE_SIZE


def parse_search_terms(text: Column) -> Column:
    """Split a query into distinct lowercase terms; null or blank text gives an empty array."""
    terms = split(lower(coalesce(text, lit(""))), " ")
    return array_distinct(array_remove(terms, ""))


def build_search_text() -> Column:
    """Lowercase and join a listing's display columns with spaces, which no search term contains."""
    numbers = (
        plain_decimal(col(name).cast("double")) for name in DISPLAY_NUMERIC_COLUMNS
    )
    return concat_ws(" ", lower(concat_ws(" ", *DISPLAY_TEXT_COLUMNS)), *numbers)


def matches_all_terms(terms: Column, text: Column | None = None) -> Column:
    """Check that every term is a literal substring of `text` (default: `build_search_text()`)."""
    search_text = build_search_text() if text is None else text
    return forall(terms, lambda term: search_text.contains(term))
