"""Input tables at `<data_dir>/<name>.parquet`, each a file, a directory or a published dataset."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, coalesce, lit, xxhash64

from rooftop.schema import TABLE_SCHEMAS
from rooftop.sources import datasets

MAX_BYTES_PER_BATCH = 64 * 1024**3


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table and cast it to its declared schema; fail fast if a column is missing."""
    schema = TABLE_SCHEMAS[name]
    location = f"{data_dir}/{name}.parquet"
    df = spark.read.parquet(
        next(datasets.list_complete_versions(spark, location), location)
    )
    missing = [column for column in schema if column not in df.columns]
    if missing:
        raise ValueError(
            f"Table {name} in {data_dir} lacks the columns: {', '.join(missing)}"
        )
    return df.selectExpr(
        *(f"CAST({column} AS {dtype}) AS {column}" for column, dtype in schema.items())
    )


def read_requests(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read and deduplicate a request log; a request logged twice is an exact duplicate."""
    return read_table(spark, data_dir, name).drop("requested_at").distinct()


def query_points(spark: SparkSession, properties: Iterable[Sequence]) -> DataFrame:
    """Build `query_points` from (city, ptype, area, bedrooms, bathrooms) rows, with IDs from 0."""
    rows = [
        (
            query_id,
            city,
            ptype,
            *(None if value is None else float(value) for value in features),
        )
        for query_id, (city, ptype, *features) in enumerate(properties)
    ]
    return spark.createDataFrame(rows, _schema_ddl("query_points"))


def fingerprint_table(df: DataFrame) -> str:
    """Hash the metadata of the source files of `df`; the result changes whenever they do."""
    file_cols = (
        "_metadata.file_path",
        "_metadata.file_size",
        "_metadata.file_modification_time",
    )
    file_hashes = df.select(xxhash64(*file_cols).alias("file")).distinct()
    return file_hashes.agg(F.hex(coalesce(bit_xor("file"), lit(0)))).first()[0]


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    max_batch_bytes: int = MAX_BYTES_PER_BATCH,
) -> DataFrame:
    """Read a table as a streaming file source with its declared schema."""
    # The file source treats a plain path as a directory; a glob also matches a single file.
    path_glob = f"{data_dir}/{{{name}.parquet}}"
    reader = spark.readStream.schema(_schema_ddl(name)).option(
        "maxBytesPerTrigger", max_batch_bytes
    )
    return reader.parquet(path_glob)


def _schema_ddl(name: str) -> str:
    return ", ".join(
        f"{column} {dtype}" for column, dtype in TABLE_SCHEMAS[name].items()
    )
