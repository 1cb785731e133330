"""Guard against overflow, underflow and rounding error; scraped numbers can have hundreds of digits."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, lit, log2, sqrt, try_divide, when

_SAFE_MAGNITUDE = 2.0**400
_RESCALE_FACTOR = 2.0**600
_ROUNDING_TOLERANCE = 1e-12


def aggregate_with_scaling(
    magnitude: Column, agg_func: Callable[[float], Column]
) -> Column:
    """Evaluate `agg_func` with a scale factor that makes values up to `magnitude` safe to square.

    The factor is a power of two, so scaling is exact. All three candidates are accumulated in a
    single pass (Blue, 1978), and one is selected based on the group's maximum magnitude.
    """
    max_magnitude = F.max(F.abs(magnitude))
    return (
        when(max_magnitude > _SAFE_MAGNITUDE, agg_func(1 / _RESCALE_FACTOR))
        .when(max_magnitude < 1 / _SAFE_MAGNITUDE, agg_func(_RESCALE_FACTOR))
        .otherwise(agg_func(1.0))
    )


def root_mean_square(*components: Column, weight: Column | None = None) -> Column:
    """Aggregate the RMS of the Euclidean norm of `components`, skipping rows with a null."""
    row_weight = lit(1) if weight is None else weight

    def scaled_rms(factor: float) -> Column:
        squared_norm = sum((component * factor) ** 2 for component in components)
        total_weight = F.sum(when(squared_norm.isNotNull(), row_weight))
        return sqrt(try_divide(F.sum(row_weight * squared_norm), total_weight)) / factor

    return aggregate_with_scaling(sum(map(F.abs, components)), scaled_rms)


def power_of_two_near(magnitude: Column) -> Column:
    """Return a power of two within a factor of 4 of `magnitude` for exact division; 1 for zero."""
    return coalesce(F.pow(lit(2.0), ceil(log2(magnitude)) - 1), lit(1.0))


def snap_to_bounds(value: Column, lower: Column, upper: Column) -> Column:
    """Clamp a value that is out of bounds only by rounding error. Larger errors stay visible."""
    tolerance = F.abs(value) * _ROUNDING_TOLERANCE
    return (
        when((value < lower) & (value + tolerance >= lower), lower)
        .when((value > upper) & (value - tolerance <= upper), upper)
        .otherwise(value)
    )
