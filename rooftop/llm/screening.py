"""Pre-filter rows that cannot match a large table of join keys, without shuffling the rows.

The keys are summarized in a blocked Bloom filter (Putze, Sanders and Singler, 2007). The filter is
a regular table of bitmaps, at most 32 MiB by construction, that is broadcast to every task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitmap_construct_agg,
    broadcast,
    col,
    conv,
    explode,
    getbit,
    shiftright,
    shiftrightunsigned,
    struct,
    substring,
    xxhash64,
)

from rooftop.functions.predicates import all_of
from rooftop.operators.staging import materialize

# Spark's bitmap aggregate has 2**15 bits.
_POSITION_BITS = 15
_MAX_BLOCKS = 8192
_BITS_PER_KEY = 16
_N_PROBES = 3

# Above this many keys, the false positive rate reaches about 50%.
MAX_KEYS = (_MAX_BLOCKS << _POSITION_BITS) // 2


def split_by_bloom_filter(
    df: DataFrame, key: Column, keys: DataFrame, n_keys: int, temp_column: str
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows whose `key` may be in `keys` and rows whose key definitely is not.

    Every row is in exactly one output. The false positive rate is about 0.5% and rises beyond
    16 million keys. `keys` must have a single column, and `df` must not contain `temp_column`.
    """
    n_blocks = min((n_keys * _BITS_PER_KEY >> _POSITION_BITS) + 1, _MAX_BLOCKS)
    block, positions = _bloom_positions(keys[0], n_blocks)
    bitmaps = materialize(
        keys.select(block.alias("block"), explode(array(positions)).alias("place"))
        .groupBy("block")
        .agg(bitmap_construct_agg("place").alias("bitmap"))
        .select(struct("*").alias(temp_column))
    )
    # Cast to the type of `keys`, since equal numbers of different widths hash differently.
    block, positions = _bloom_positions(
        key.try_cast(keys.schema[0].dataType.simpleString()), n_blocks
    )
    filter_block = col(temp_column)
    joined = df.join(broadcast(bitmaps), block == filter_block["block"], "left")
    may_match = all_of(_has_bit(filter_block["bitmap"], pos) for pos in positions)
    return joined.filter(may_match).drop(temp_column), joined.filter(~may_match).drop(
        temp_column
    )


def _bloom_positions(key: Column, n_blocks: int) -> tuple[Column, list[Column]]:
    """Derive a key's block index and bit positions in that block from disjoint bits of one hash."""
    *positions, block = (
        shiftrightunsigned(xxhash64(key), i * _POSITION_BITS)
        for i in range(_N_PROBES + 1)
    )
    return block % n_blocks, [
        pos.bitwiseAND(2**_POSITION_BITS - 1) for pos in positions
    ]


def _has_bit(bitmap: Column, pos: Column) -> Column:
    """Check whether the bit at `pos` is set. A null bitmap yields false rather than null."""
    byte = substring(bitmap, shiftright(pos, 3).cast("int") + 1, 1)
    value = conv(F.hex(byte), 16, 10).cast("int")
    return getbit(value, (pos % 8).cast("int")).eqNullSafe(1)
