"""Apply NumPy and Arrow functions to a task's rows in slices of bounded byte size."""

from collections.abc import Callable, Iterator
from functools import wraps

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

SLICE_BYTES = 256 * 1024


def iter_slices(batch, max_bytes: int = SLICE_BYTES) -> Iterator:
    """Split an Arrow array or batch into slices of at most `max_bytes`; a single row may exceed it."""
    if len(batch) > 1 and batch.nbytes > max_bytes:
        yield from iter_slices(batch[: len(batch) // 2], max_bytes)
        yield from iter_slices(batch[len(batch) // 2 :], max_bytes)
    else:
        yield batch


def map_slices(func: Callable, return_type: str, *cols: Column | str) -> Column:
    """Apply `func` as an Arrow UDF. It takes one list per column and returns a list of results.

    Rows are transferred in Arrow batches and converted to Python objects one slice at a time.
    """
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(batch: pa.Array) -> pa.Array:
        slices = (
            [field.to_pylist() for field in chunk.flatten()]
            for chunk in iter_slices(batch)
        )
        return pa.concat_arrays(
            [pa.array(func(*values), arrow_type) for values in slices]
        )

    apply.__name__ = func.__name__
    return arrow_udf(apply, spark_type)(struct(*cols))


def map_documents(func: Callable, return_type: str, *cols: Column | str) -> Column:
    """Apply `func` to `cols` row by row, for operations that process one full text at a time."""

    @wraps(func)
    def map_rows(*values: list) -> list:
        return list(map(func, *values))

    return map_slices(map_rows, return_type, *cols)
