"""Format numbers for display on the site."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    floor,
    format_number,
    lit,
    rint,
    when,
)

from rooftop.functions.parsing import AREA_UNIT

# The site's currency suffix, and the factor that converts a predicted rating to a match score.
CURRENCY = "MAD"
MATCH_SCORE_FACTOR = 80

_MAX_EXACT_INTEGER = float(2**53)
# Number format with enough decimal places for any double.
_FULL_PRECISION_FORMAT = "0." + "#" * 340


def format_price(price: Column) -> Column:
    """Format a price for bar chart labels, e.g. '1,234.50MAD'."""
    return concat(format_number(price, 2), lit(CURRENCY))


def format_percent(percent: Column) -> Column:
    """Format a percentage for pie chart labels, e.g. '33.1%'."""
    return concat(format_number(percent, 1), lit("%"))


def format_area(area: Column) -> Column:
    """Format an area in whole square metres, e.g. '85 m²'."""
    return concat(round_half_up(area).cast("bigint").cast("string"), lit(AREA_UNIT))


def round_half_up(number: Column, decimals: int = 0) -> Column:
    """Round ties towards positive infinity; Spark's `round` rounds them away from zero."""
    scale = 10.0**decimals
    scaled = number * scale
    may_have_fraction = F.abs(scaled) < _MAX_EXACT_INTEGER / 2
    return when(may_have_fraction, floor(scaled + 0.5) / scale).otherwise(number)


def match_score(rating: Column) -> Column:
    """Convert a rating to a recommendation card score: one decimal, not clamped, 0 if null."""
    return coalesce(F.round(rating * MATCH_SCORE_FACTOR, 1), lit(0.0))


def plain_decimal(number: Column) -> Column:
    """Format a double without exponent or trailing zeros: '3', '2.5', '12000000', '0.0001'."""
    is_integer = (number == rint(number)) & (F.abs(number) < _MAX_EXACT_INTEGER)
    full_precision = call_function("format_number", number, lit(_FULL_PRECISION_FORMAT))
    return when(is_integer, floor(number).cast("string")).otherwise(full_precision)
