"""Deterministic sampling and splitting.

These functions hash values instead of calling `rand` or `randomSplit`, so results do not depend
on input partitioning or task retries.
"""

from pyspark.sql import Column
from pyspark.sql.functions import floor, lit, shiftrightunsigned, xxhash64

SEED = 123
TRAIN_FRACTION = 0.8


def uniform(salt: str, *cols: Column | str, seed: int = SEED) -> Column:
    """Hash `cols` to a uniform value in [0, 1); different salts give independent draws."""
    hash_value = xxhash64(lit(f"{salt}:{seed}"), *cols)
    return shiftrightunsigned(hash_value, 11) / float(2**53)


def in_training_split(fraction: float = TRAIN_FRACTION, seed: int = SEED) -> Column:
    """Check if a row is in the training split. Rows with the same `listing_id` share a split."""
    return uniform("split", "listing_id", seed=seed) < fraction


def assign_fold(n_folds: int, seed: int = SEED) -> Column:
    """Assign a zero-based cross-validation fold. Rows with the same `listing_id` share a fold."""
    return floor(uniform("fold", "listing_id", seed=seed) * n_folds).cast("int")
