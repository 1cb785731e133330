"""Parse numbers from scraped text. Invalid input returns null, with ANSI mode on or off."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import lit, nullif, regexp_replace, replace, when

# Spark's cast is too permissive for scraped text: it also accepts 'nan', '1e2' and '3f'.
DECIMAL_PATTERN = r"^ *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++) *+\z"

# Source site formats for prices, areas and the one property type that has two spellings.
NON_NUMERIC_PATTERN = "[^0-9.]+"
AREA_UNIT = " m²"
VILLA_VARIANT = "villa & riad"
VILLA = "villa&riad"


def parse_number(text: Column) -> Column:
    """Parse ASCII digits with an optional sign, decimal point and padding as a finite double."""
    finite_value = nullif(nullif(_parse_decimal(text), lit(math.inf)), lit(-math.inf))
    # Adding zero normalizes -0.0 to 0.0.
    return finite_value + 0.0


def parse_price(text: Column) -> Column:
    """Parse a price from its digits and dots only: '1 200 DH' is 1200, '1.200.000' is null."""
    digits = nullif(regexp_replace(text, NON_NUMERIC_PATTERN, ""), lit(""))
    return nullif(digits.try_cast("double"), lit(math.inf))


def parse_area(text: Column) -> Column:
    """Strip the unit and truncate to an integer: '85.5 m²' is 85, while '120m²' is null."""
    return _parse_decimal(replace(text, lit(AREA_UNIT))).try_cast("int")


def normalize_type(ptype: Column) -> Column:
    """Normalize the spelling of the villa type, leaving other property types unchanged."""
    return when(ptype == VILLA_VARIANT, VILLA).otherwise(ptype)


def get_type_variants(ptype: str) -> list[str]:
    """Return all spellings that `normalize_type` may map to `ptype`."""
    return [VILLA, VILLA_VARIANT] if ptype == VILLA else [ptype]


def _parse_decimal(text: Column) -> Column:
    return when(text.rlike(DECIMAL_PATTERN), text.cast("double"))
