"""Column expressions for parsing the scraper's CSV lines and validating headers."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_position,
    array_remove,
    concat,
    expr,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    substring,
    transform,
    when,
)

from rooftop.schema import EXTERNAL_NAMES

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
_QUOTED_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"'
_FIELD_PATTERN = f"({_QUOTED_FIELD_PATTERN}|[^,]*+),"


def strip_byte_order_mark(text: Column | str) -> Column:
    """Remove the leading byte order mark (BOM) that some programs write."""
    return regexp_replace(text, f"^{_BYTE_ORDER_MARK}", "")


def split_fields(line: Column) -> Column:
    """Split a CSV line into unquoted fields. Malformed quoting affects only that line."""
    raw_fields = regexp_extract_all(concat(line, lit(",")), lit(_FIELD_PATTERN))
    return when(line.contains('"'), transform(raw_fields, _unquote)).otherwise(
        split(line, ",")
    )


def missing_column_names(header: str) -> Column:
    """Return the required column names that are missing from the `header` array."""
    return array_except(_required_names(), header)


def duplicate_column_names(header: str) -> Column:
    """Return the required column names that appear more than once in the `header` array."""
    return F.filter(
        _required_names(),
        lambda name: size(header) - size(array_remove(header, name)) > 1,
    )


def column_positions(header: str) -> Column:
    """Return the 1-based position of each required column in the `header` array."""
    return transform(_required_names(), lambda name: array_position(header, name))


def map_fields_to_columns() -> dict[str, Column]:
    """Map `fields` to listing columns by the positions in `places`; null if empty or missing."""
    return {
        name: expr(f"nullif(get(fields, int(places[{index}]) - 1), '')")
        for index, name in enumerate(EXTERNAL_NAMES)
    }


def _required_names() -> Column:
    return lit(list(EXTERNAL_NAMES.values()))


def _unquote(field: Column) -> Column:
    unquoted = substring(field, 2, length(field) - 2)
    is_quoted = field.rlike(rf"^{_QUOTED_FIELD_PATTERN}\z")
    return when(is_quoted, replace(unquoted, lit('""'), lit('"'))).otherwise(field)
