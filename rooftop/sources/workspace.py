"""Resolve checkpoint and output directories, which must be on storage shared by all executors."""

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, setting it for `DataFrame.checkpoint` if needed.

    If none is configured, fall back to a temporary directory in local mode only.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="rooftop-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return `output_dir`, defaulting to a unique path under the shared checkpoint directory."""
    if output_dir is not None:
        return str(output_dir).rstrip("/")
    return f"{ensure_checkpoint_dir(spark)}/rooftop-{uuid.uuid4().hex}"
