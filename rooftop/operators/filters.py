"""Serve a single request with simple filters that Spark pushes down to the scan.

See `browse`, `budgets` and `comparables` for batch versions that take a table of requests.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, col, desc, lit, lower, trim

from rooftop.functions.dashboard import (
    DEFAULT_SORT,
    PAGE_SIZE,
    price_upper_bound,
    price_lower_bound,
    matches_all_terms,
    parse_search_terms,
)
from rooftop.functions.predicates import all_of, fits_budget
from rooftop.operators.ordering import number_rows
from rooftop.schema import LISTING_COLUMNS, LISTING_FIELDS

MAX_ROWS_SKIPPED_IN_TASK = 100

_MAX_ROW_NUMBER = 2**63 - 1


def select_public_fields(listings: DataFrame) -> DataFrame:
    """Select the eleven fields shown to visitors."""
    return listings.select(*LISTING_FIELDS)


def filter_equals(listings: DataFrame, **values: object) -> DataFrame:
    """Filter to rows where each named column equals the given value."""
    return listings.filter(all_of(col(name) == value for name, value in values.items()))


def segment_exact(listings: DataFrame, city: str, ptype: str) -> DataFrame:
    """Filter by exact match on city and property type."""
    return filter_equals(listings, city=city, ptype=ptype)


def segment_contains(listings: DataFrame, city: str, ptype: str) -> DataFrame:
    """Filter by city substring and property type, both case-insensitive."""
    city_matches = lower("city").contains(lower(lit(city)))
    return listings.filter(city_matches & (lower("ptype") == lower(lit(ptype))))


def filter_city_normalized(listings: DataFrame, city: str) -> DataFrame:
    """Filter by case-insensitive match on the trimmed city column."""
    return listings.filter(lower(trim("city")) == lower(lit(city)))


def within_budget(
    listings: DataFrame, city: str, budget: float, min_bedrooms: int
) -> DataFrame:
    """Return listings in `city` that are within `budget` and have at least `min_bedrooms`."""
    meets_criteria = fits_budget(lit(budget), lit(min_bedrooms))
    return filter_equals(listings, city=city).filter(meets_criteria)


def filter_listings(
    listings: DataFrame,
    city: str | None = None,
    ptype: str | None = None,
    min_price: float | None = None,
    max_price: float | None = None,
) -> DataFrame:
    """Apply the dashboard filters. Empty values and a `max_price` of 0 are ignored."""
    equality_filters = {
        name: value for name, value in (("city", city), ("ptype", ptype)) if value
    }
    if min_price or max_price:
        bounds = price_lower_bound(lit(min_price)), price_upper_bound(lit(max_price))
        listings = listings.filter(col("price").between(*bounds))
    return filter_equals(listings, **equality_filters)


def search_listings(listings: DataFrame, text: str) -> DataFrame:
    """Return listings where every term in `text` appears in a displayed column, ignoring case."""
    return listings.filter(matches_all_terms(parse_search_terms(lit(text))))


def page_listings(
    listings: DataFrame,
    page_no: int = 0,
    by: str = DEFAULT_SORT,
    ascending: bool = True,
    size: int = PAGE_SIZE,
) -> DataFrame:
    """Return one page sorted by `by`. Pages are zero-indexed; out-of-range pages are empty.

    For small offsets, each task keeps only its top `offset + size` rows. Larger offsets use a
    distributed sort, so the number of rows merged in one task does not grow with the page number.
    """
    order_by = [asc(by) if ascending else desc(by), *LISTING_COLUMNS]
    offset = page_no * size
    if not 0 <= offset < _MAX_ROW_NUMBER - size:
        return listings.limit(0)
    if offset <= MAX_ROWS_SKIPPED_IN_TASK:
        return listings.orderBy(*order_by).offset(offset).limit(size)
    page = number_rows(listings, order_by).filter(
        col("row_no").between(offset + 1, offset + size)
    )
    return page.orderBy("row_no").drop("row_no")
