"""Per-group random forest price models, stored as a table and scored in the JVM."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr

from rooftop.functions.precision import snap_to_bounds
from rooftop.functions.predicates import all_finite
from rooftop.functions.randomness import SEED
from rooftop.models.points import holdout_rmse
from rooftop.operators.features import assemble_features
from rooftop.operators.joins import salted_join
from rooftop.operators.staging import broadcast_if_small, lookup, materialize
from rooftop.sources import datasets

_NEXT_NODE_EXPR = (
    "node + if(feature[node] < 0, 0, child[node] + int(x[feature[node]] > value[node]))"
)
_OPTIONAL_TABLES = ("errors", "sources")


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters: tree count, maximum depth and maximum bins per feature."""

    n_trees: int
    max_depth: int
    max_bins: int = 32
    seed: int = SEED


@dataclass(frozen=True)
class Forests:
    """Fitted forests: `table` holds the `keys` and `forest` of each group with training data.

    After evaluation, `errors` holds the `rmse` of each group with holdout data.
    `sources` optionally summarises each group's listings for change detection.
    """

    table: DataFrame
    keys: Sequence[str]
    features: Sequence[str]
    settings: ForestSettings
    errors: DataFrame | None = None
    sources: DataFrame | None = None

    def score(self, df: DataFrame) -> DataFrame:
        """Add `prediction` and, if the forests have been evaluated, `rmse`.

        The prediction is null if the group has no forest or any feature is not finite. Each tree
        is traversed once per distinct point, using one projection per level.
        """
        keys = list(self.keys)
        point_cols = [*self.keys, *self.features]
        points = df.filter(all_finite(self.features)).select(point_cols).distinct()
        traversals = (
            salted_join(points, self.table, keys)
            .select(
                *point_cols, assemble_features(self.features).alias("x"), "forest.*"
            )
            .withColumn("node", explode("roots"))
        )
        for _ in range(self.settings.max_depth):
            traversals = traversals.withColumn("node", expr(_NEXT_NODE_EXPR))
        leaf_mean = snap_to_bounds(
            expr("avg(value[node])"), F.min("lowest"), F.max("highest")
        )
        predictions = traversals.groupBy(*point_cols).agg(leaf_mean.alias("prediction"))
        if self.errors is not None:
            predictions = predictions.join(
                broadcast_if_small(self.errors), keys, "left"
            )
        output_cols = predictions.columns[len(point_cols) :]
        return df.join(lookup(predictions), point_cols, "left").select(
            *df.columns, *output_cols
        )

    def with_holdout_error(self, points: DataFrame) -> Self:
        """Return a copy with `errors` computed on the holdout split of `points`."""
        holdout = self.score(points.filter(col("test.n") > 0))
        rmse = holdout_rmse(col("prediction")).alias("rmse")
        return replace(self, errors=materialize(holdout.groupBy(*self.keys).agg(rmse)))

    def save(self, location: str) -> None:
        """Publish the forests, storing their features and settings as column metadata."""
        metadata = {"features": list(self.features), **asdict(self.settings)}
        with datasets.new_version(self.table.sparkSession, location) as version_dir:
            self.table.withMetadata("forest", metadata).write.parquet(
                f"{version_dir}/trees"
            )
            for name in _OPTIONAL_TABLES:
                if (table := getattr(self, name)) is not None:
                    table.write.parquet(f"{version_dir}/{name}")

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> Self:
        """Load the latest forests saved at `location`."""
        version_dir = datasets.get_current_version(spark, location)
        table = spark.read.parquet(f"{version_dir}/trees")
        metadata = dict(table.schema["forest"].metadata)
        features = metadata.pop("features")
        extra_tables = {
            name: spark.read.parquet(f"{version_dir}/{name}")
            for name in _OPTIONAL_TABLES
            if datasets.exists(spark, f"{version_dir}/{name}")
        }
        return cls(
            table,
            table.columns[:-1],
            features,
            ForestSettings(**metadata),
            **extra_tables,
        )
