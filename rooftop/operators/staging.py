"""Checkpoint intermediate results and choose a join strategy based on their measured size."""

from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    NumericType,
    StringType,
    StructType,
)

from rooftop.sources.workspace import ensure_checkpoint_dir

BROADCAST_LIMIT_SETTING = "spark.rooftop.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024**2

_WORD_BYTES = "8L"
# Per-row overhead in a broadcast hash table, excluding the values.
_ENTRY_BYTES = "32L"
_measured_bytes: WeakKeyDictionary[DataFrame, int] = WeakKeyDictionary()


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to shared storage so it survives executor loss, and record its size."""
    ensure_checkpoint_dir(df.sparkSession)
    observation = Observation()
    stored = df.observe(observation, _total_bytes(df)).checkpoint()
    _measured_bytes[stored] = observation.get["n_bytes"]
    return stored


def broadcast_if_small(stored: DataFrame) -> DataFrame:
    """Add a broadcast hint to a checkpointed or written table if it is within the size limit.

    A broadcast join does not shuffle the large side, so key skew has no cost. Larger tables use a
    sort-merge join, where adaptive query execution splits skewed partitions.
    """
    return broadcast(stored) if is_broadcastable(stored) else stored.hint("merge")


def is_broadcastable(stored: DataFrame) -> bool:
    """Return whether a checkpointed or written table is within the broadcast limit."""
    if stored not in _measured_bytes:
        _measured_bytes[stored] = stored.agg(_total_bytes(stored)).first().n_bytes
    limit = stored.sparkSession.conf.get(
        BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)
    )
    return _measured_bytes[stored] <= int(limit)


def lookup(table: DataFrame) -> DataFrame:
    """Materialize the smaller side of a join and mark it for broadcast if it is small enough."""
    return broadcast_if_small(materialize(table))


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's number of shuffle partitions.

    Passing it to `repartition` stops Spark from coalescing partitions by compressed size, which
    underestimates the work when rows are highly compressible or expensive to process.
    """
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _total_bytes(table: DataFrame) -> Column:
    row_bytes_sql = " + ".join(
        _estimated_bytes_sql(f"`{field.name}`", field.dataType)
        for field in table.schema
    )
    return F.expr(f"coalesce(sum({_ENTRY_BYTES} + {row_bytes_sql}), 0) AS n_bytes")


def _estimated_bytes_sql(expr: str, data_type: DataType) -> str:
    """Build SQL that estimates a value's in-memory size, including string and array contents."""
    if isinstance(data_type, StructType):
        return " + ".join(
            _estimated_bytes_sql(f"{expr}.`{field.name}`", field.dataType)
            for field in data_type
        )
    if isinstance(data_type, StringType | BinaryType):
        payload_bytes_sql = f"octet_length({expr})"
    elif isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        payload_bytes_sql = f"array_size({expr}) * {_WORD_BYTES}"
    elif isinstance(data_type, ArrayType):
        payload_bytes_sql = f"aggregate({expr}, 0L, (n, item) -> n + {_estimated_bytes_sql('item', data_type.elementType)})"
    else:
        return _WORD_BYTES
    return f"{_WORD_BYTES} + coalesce({payload_bytes_sql}, 0)"
