"""Prevent Spark from evaluating an expensive expression more than once per row."""

from pyspark.sql import Column
from pyspark.sql.functions import array, inline, struct


def compute_once(**columns: Column) -> Column:
    """Wrap expensive columns for a `select` so that downstream filters do not recompute them.

    Spark inlines a column's expression into every filter on it. Emitting the columns from a
    one-row generator prevents that. Filters on other columns are still pushed down to the scan.
    """
    return inline(
        array(struct(*(value.alias(name) for name, value in columns.items())))
    )
