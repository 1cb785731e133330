"""Exactly-once table sinks: stopping a query at any point never loses or duplicates a row."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from rooftop.sources import datasets
from rooftop.sources.upsert_table import UpsertTable

# Duplicate and late messages can arrive at any time, so state never expires. Keep it on disk.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def append_to_table(
    stream: DataFrame, location: str, every: str | None = None
) -> DataFrame:
    """Append each row exactly once using Spark's transactional file sink, and return the table."""
    spark = stream.sparkSession
    table_path = f"{location}/table"
    _run_query(
        spark,
        stream.writeStream.format("parquet").option("path", table_path),
        location,
        every,
    )
    if not datasets.exists(spark, table_path):
        return spark.createDataFrame([], stream.schema)
    return spark.read.schema(stream.schema).parquet(table_path)


def upsert_to_table(
    agg_df: DataFrame,
    location: str,
    keys: Sequence[str],
    count_col: str,
    every: str | None = None,
) -> DataFrame:
    """Upsert the groups updated by each micro-batch, and return the table.

    A group's `count_col` increases monotonically, so it identifies the group's latest row. This
    makes replaying a batch after a failure idempotent.
    """
    spark = agg_df.sparkSession
    table = UpsertTable(spark, f"{location}/table", keys, recency=[count_col])
    writer = agg_df.writeStream.outputMode("update")
    _run_query(
        spark,
        writer.foreachBatch(lambda batch_df, _: table.upsert(batch_df)),
        location,
        every,
    )
    return table.read() if table.exists() else spark.createDataFrame([], agg_df.schema)


def _run_query(
    spark: SparkSession, writer: DataStreamWriter, location: str, every: str | None
) -> None:
    trigger = {"processingTime": every} if every else {"availableNow": True}
    with _default_settings(spark, _STATE_SETTINGS):
        query = writer.trigger(**trigger).start(
            checkpointLocation=f"{location}/checkpoint"
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def _default_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily apply any of `settings` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
