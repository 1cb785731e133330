"""A Parquet table that supports upserts by key without a full rewrite each time."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, max_by, struct

from rooftop.sources import datasets

# Subdirectory of a change version that also includes all earlier change versions.
_MERGED = "merged"


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table: a snapshot plus the change batches written since.

    For each key, the row with the highest `recency` columns is kept, so batches can arrive out of
    order or be replayed. The cost of an upsert depends only on its batch size; after `max_changes`
    batches, the changes are merged with each other. The snapshot is rewritten only once they reach
    `rewrite_share` of its row count, so small batches never force a rewrite of a large table.
    """

    spark: SparkSession
    location: str
    keys: Sequence[str]
    recency: Sequence[str]
    max_changes: int = 16
    rewrite_share: float = 0.25

    def exists(self) -> bool:
        """Return whether a snapshot has been written."""
        return datasets.is_published(self.spark, self.location)

    def store(self, df: DataFrame) -> None:
        """Overwrite the table. A key may have duplicate rows until it is first updated."""
        with datasets.new_version(self.spark, self.location) as version_dir:
            df.write.parquet(f"{version_dir}/snapshot")

    def upsert(self, df: DataFrame) -> None:
        """Insert rows with new keys and update existing keys whose stored rows are older."""
        if not self.exists():
            self.store(self._latest(df))
            return
        version_dir = datasets.get_current_version(self.spark, self.location)
        datasets.publish(self._latest(df), f"{version_dir}/changes")
        change_dirs = self._change_folders(version_dir)
        if len(change_dirs) < self.max_changes:
            return
        changes = self._latest(self.spark.read.parquet(*change_dirs))
        snapshot_count = self.spark.read.parquet(f"{version_dir}/snapshot").count()
        if changes.count() >= self.rewrite_share * snapshot_count:
            self.compact()
            return
        with datasets.new_version(self.spark, f"{version_dir}/changes") as change_dir:
            changes.write.parquet(f"{change_dir}/{_MERGED}")

    def compact(self) -> None:
        """Merge the changes into a new snapshot that can be read without a join."""
        self.store(self.read())

    def read(self) -> DataFrame:
        """Return the current snapshot with all pending changes applied."""
        version_dir = datasets.get_current_version(self.spark, self.location)
        snapshot = self.spark.read.parquet(f"{version_dir}/snapshot")
        change_dirs = self._change_folders(version_dir)
        if not change_dirs:
            return snapshot
        changes = self.spark.read.schema(snapshot.schema).parquet(*change_dirs)
        join_keys = list(self.keys)
        unchanged = snapshot.join(changes, join_keys, "left_anti")
        with_recency = snapshot.filter(col(self.recency[0]).isNotNull())
        candidates = with_recency.join(changes, join_keys, "left_semi").unionByName(
            changes
        )
        return unchanged.unionByName(self._latest(candidates)).select(snapshot.columns)

    def _change_folders(self, version_dir: str) -> list[str]:
        unmerged_dirs = []
        for change_dir in datasets.list_complete_versions(
            self.spark, f"{version_dir}/changes"
        ):
            if datasets.exists(self.spark, f"{change_dir}/{_MERGED}"):
                return [*unmerged_dirs, f"{change_dir}/{_MERGED}"]
            unmerged_dirs.append(change_dir)
        return unmerged_dirs

    def _latest(self, df: DataFrame) -> DataFrame:
        value_cols = [name for name in df.columns if name not in self.keys]
        latest = max_by(struct(*value_cols), struct(*self.recency)).alias("latest")
        return df.groupBy(*self.keys).agg(latest).select(*self.keys, "latest.*")
