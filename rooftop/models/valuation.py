"""The two valuation models, each fitted separately for every segment.

The basic model predicts price from area alone. The clustered model first clusters a segment's
listings by size and location, and then fits one forest per cluster.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_min,
    col,
    collect_set,
    count,
    when,
)

from rooftop.functions.predicates import is_valid_property, request_status
from rooftop.models.bagging import fit_forests
from rooftop.models.clusters import Clusters, fit_clusters
from rooftop.models.forest import Forests, ForestSettings
from rooftop.models.points import to_examples, to_points
from rooftop.operators.staging import lookup, materialize
from rooftop.schema import SEGMENT_KEYS

BASIC_FOREST = ForestSettings(n_trees=20, max_depth=5)
CLUSTER_FOREST = ForestSettings(n_trees=50, max_depth=5)


def fit_price_models(
    examples: DataFrame, keys: Sequence[str] = SEGMENT_KEYS
) -> Forests:
    """Fit a basic model per group, using only area since city and type are constant per group."""
    return fit_forests(examples, keys, ["area"], BASIC_FOREST)


def predict_price_by_area(listings: DataFrame, requests: DataFrame) -> DataFrame:
    """Add `status`, `n_segment` and the basic `prediction` for each request's exact segment."""
    is_valid = is_valid_property(["area"])
    segments = lookup(requests.filter(is_valid).select(*SEGMENT_KEYS).distinct())
    examples = to_examples(
        listings.join(segments, list(SEGMENT_KEYS), "semi"), [*SEGMENT_KEYS, "area"]
    )
    segment_counts = examples.groupBy(*SEGMENT_KEYS).agg(count("*").alias("n_segment"))
    status = request_status(is_valid, col("n_segment") > 0)
    return fit_price_models(examples).score(
        requests.join(lookup(segment_counts), list(SEGMENT_KEYS), "left").withColumns(
            {
                "status": status,
                "n_segment": when(status == "ok", col("n_segment")).otherwise(0),
            }
        )
    )


def cluster_points(
    examples: DataFrame, keys: Sequence[str], features: Sequence[str]
) -> tuple[Clusters, DataFrame]:
    """Cluster each group's points; return the clusters and the points with their `cluster_id`."""
    points = to_points(examples, [*keys, *features])
    clusters = fit_clusters(points, keys, features)
    return clusters, materialize(clusters.assign(points).drop("k", "distance"))


def fit_cluster_forests(
    clusters: Clusters, examples: DataFrame, points: DataFrame
) -> Forests:
    """Fit one forest per cluster in `points`, using the examples that match those points."""
    join_keys = [*clusters.keys, *clusters.features]
    clustered = examples.join(
        lookup(points.select(*join_keys, "cluster_id")), join_keys
    )
    return fit_forests(
        clustered, clusters.cluster_keys, clusters.features, CLUSTER_FOREST
    )


def route_to_clusters(
    df: DataFrame, clusters: Clusters, trained_clusters: DataFrame
) -> DataFrame:
    """Add `k` and `cluster_id`: the nearest cluster if trained, else the group's lowest trained id.

    Rows without finite features get a null `cluster_id`.
    """
    keys = list(clusters.keys)
    trained_ids = trained_clusters.groupBy(*keys).agg(
        collect_set("cluster_id").alias("_trained")
    )
    nearest_id = col("cluster_id")
    routed_id = when(array_contains("_trained", nearest_id), nearest_id)
    return (
        clusters.assign(df)
        .join(lookup(trained_ids), keys, "left")
        .withColumn(
            "cluster_id", routed_id.when(nearest_id.isNotNull(), array_min("_trained"))
        )
        .select(*df.columns, "k", "cluster_id")
    )
