"""Versioned datasets with atomic publishing.

A dataset is a directory of versions: `v000001`, `v000002` and so on. The current version is the
highest one with a `_COMPLETE` marker, so readers never see partial output and a failed run leaves
the previous version in place. This module never deletes data: `list_superseded_versions` lists what
a storage retention policy may remove. Each dataset supports only one writer at a time.
"""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

COMPLETE_MARKER = "_COMPLETE"


@contextmanager
def new_version(spark: SparkSession, location: str) -> Iterator[str]:
    """Yield a new version directory and commit it if the block exits without an error."""
    version_dir = _version_folder(
        location, max(_list_version_numbers(spark, location), default=0) + 1
    )
    yield version_dir
    fs, marker_path = _resolve_hadoop_path(spark, f"{version_dir}/{COMPLETE_MARKER}")
    fs.create(marker_path, False).close()


def list_complete_versions(spark: SparkSession, location: str) -> Iterator[str]:
    """Yield the directories of all committed versions, newest first."""
    for version in sorted(_list_version_numbers(spark, location), reverse=True):
        version_dir = _version_folder(location, version)
        if exists(spark, f"{version_dir}/{COMPLETE_MARKER}"):
            yield version_dir


def list_superseded_versions(
    spark: SparkSession, location: str, keep: int = 2
) -> list[str]:
    """List the version directories older than the latest `keep` committed versions.

    A retention job may delete these. Keeping two versions lets a read that started just before
    the latest commit finish.
    """
    if keep < 1:
        raise ValueError("The current version must be kept")
    retained_dirs = list(islice(list_complete_versions(spark, location), keep))
    version_dirs = [
        _version_folder(location, n)
        for n in sorted(_list_version_numbers(spark, location))
    ]
    return (
        version_dirs[: version_dirs.index(retained_dirs[-1])] if retained_dirs else []
    )


def is_published(spark: SparkSession, location: str) -> bool:
    """Return whether the dataset has at least one committed version."""
    return any(list_complete_versions(spark, location))


def get_current_version(spark: SparkSession, location: str) -> str:
    """Return the directory of the latest committed version."""
    for version_dir in list_complete_versions(spark, location):
        return version_dir
    raise FileNotFoundError(f"Nothing is published at {location}")


def publish(rows: DataFrame, location: str, file_format: str = "parquet") -> DataFrame:
    """Write `rows` as a new dataset version and return them as read back from storage."""
    spark = rows.sparkSession
    with new_version(spark, location) as version_dir:
        rows.write.save(version_dir, file_format)
    return spark.read.load(version_dir, file_format, rows.schema)


def read_published(
    spark: SparkSession,
    location: str,
    file_format: str = "parquet",
    schema: StructType | str | None = None,
) -> DataFrame:
    """Read the current version of a dataset."""
    return spark.read.load(get_current_version(spark, location), file_format, schema)


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at `location`."""
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.exists(path)


def _version_folder(location: str, version: int) -> str:
    return f"{location}/v{version:06d}"


def _list_version_numbers(spark: SparkSession, location: str) -> list[int]:
    fs, pattern = _resolve_hadoop_path(spark, f"{location}/v*")
    names = (entry.getPath().getName() for entry in fs.globStatus(pattern) or [])
    return [int(name[1:]) for name in names if re.fullmatch("v[0-9]+", name)]


def _resolve_hadoop_path(spark: SparkSession, location: str):
    """Return the Hadoop `FileSystem` and `Path` for `location`, supporting any storage scheme."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
