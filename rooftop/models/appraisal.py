"""Cluster-based valuation and similar-listing lookup for user-submitted properties."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from rooftop.functions.predicates import is_valid_property, request_status
from rooftop.models.clusters import Clusters
from rooftop.models.forest import Forests
from rooftop.models.points import to_examples
from rooftop.models.valuation import (
    cluster_points,
    fit_cluster_forests,
    route_to_clusters,
)
from rooftop.operators.comparables import SIMILARITY_TOLERANCES
from rooftop.operators.distributions import CHART_COLUMNS, build_price_charts
from rooftop.operators.features import (
    FULL_FEATURES,
    SEGMENT_CODES,
    index_categories,
    lookup_codes,
)
from rooftop.operators.joins import range_join
from rooftop.operators.segments import (
    LOOSE_SEGMENT,
    no_data_message,
    resolve_loose_segments,
)
from rooftop.operators.staging import broadcast_if_small, lookup, materialize
from rooftop.schema import SEGMENT_KEYS, SIZE_FEATURES
from rooftop.session import run_concurrently
from rooftop.sources import datasets

VALUATION_COLUMNS = ("cluster_id", "prediction", "rmse")


@dataclass(frozen=True)
class Appraisal:
    """Properties routed to the clusters of their loose segments.

    `routed` has the input property columns plus `status`, `n_segment`, `k` and `cluster_id`.
    `examples` and the clustered `points` cover only the requested segments. `segments` contains
    all exact segments in the market, with their category codes.
    """

    routed: DataFrame
    clusters: Clusters
    examples: DataFrame
    points: DataFrame
    segments: DataFrame

    def prices(self) -> DataFrame:
        """Return the properties with `prediction`, `rmse` and a `message` if data is missing.

        Forests are trained only for clusters with at least one routed property.
        """
        keys = self.clusters.cluster_keys
        active_points = self.points.join(
            lookup(self.routed.select(keys).distinct()), keys, "semi"
        )
        forests = fit_cluster_forests(self.clusters, self.examples, active_points)
        predictions = forests.with_holdout_error(active_points).score(self.routed)
        message = when(col("status") == "no_data", no_data_message(self.segments))
        return predictions.withColumn("message", message)

    def similar_listings(self, listings: DataFrame) -> DataFrame:
        """Return each `query_id` and `cluster_id` with all similar-size listings in the cluster."""
        join_keys = [*SEGMENT_KEYS, *SIZE_FEATURES]
        query_cols = ["query_id", "cluster_id"]
        nearby = self._points_near(self.clusters.cluster_keys)
        labelled = nearby.join(broadcast_if_small(self.segments), list(SEGMENT_CODES))
        similar = labelled.select(*query_cols, *join_keys)
        return listings.join(lookup(similar), join_keys).select(
            *query_cols, *listings.columns
        )

    def reports(self, similar: DataFrame) -> DataFrame:
        """Return each `query_id`'s valuation with the count and chart of its `similar` listings.

        `n_nearby` counts the listings of similar size across all clusters of the segment.
        """
        prices, nearby, charts = run_concurrently(
            similar.sparkSession,
            self.prices,
            lambda: self._points_near(LOOSE_SEGMENT),
            lambda: build_price_charts(similar, ["query_id"]),
        )
        nearby_counts = nearby.groupBy("query_id").agg(F.sum("n").alias("n_nearby"))
        segment_cols = ("query_id", "status", "n_segment", "n_nearby")
        return (
            prices.join(nearby_counts, "query_id", "left")
            .join(charts.withColumnRenamed("n", "n_similar"), "query_id", "left")
            .fillna(0, ["n_nearby", "n_similar"])
            .select(
                *segment_cols,
                *VALUATION_COLUMNS,
                "n_similar",
                *CHART_COLUMNS,
                "message",
            )
        )

    def _points_near(self, join_keys: Sequence[str]) -> DataFrame:
        properties = self.routed.select("query_id", *join_keys, *SIZE_FEATURES)
        return range_join(self.points, properties, join_keys, SIMILARITY_TOLERANCES)


@dataclass(frozen=True)
class ClusteredModels:
    """Clusters and evaluated forests for a set of loose segments, plus all exact `segments`."""

    clusters: Clusters
    forests: Forests
    segments: DataFrame

    def score(self, properties: DataFrame) -> DataFrame:
        """Add `status`, `n_segment`, `k` and `VALUATION_COLUMNS`, consistent with `appraise`.

        The status is 'untrained' if the query text matches a set of cities with no fitted model.
        """
        resolved, _ = _resolve_segments(self.segments, properties)
        routed = materialize(
            route_to_clusters(resolved, self.clusters, self.forests.table)
        )
        predictions = self.forests.score(routed)
        is_untrained = (col("status") == "ok") & col("k").isNull()
        status = (
            when(is_untrained, "untrained").otherwise(col("status")).alias("status")
        )
        return predictions.select(
            *properties.columns, status, "n_segment", "k", *VALUATION_COLUMNS
        )

    def save(self, location: str) -> None:
        """Publish the segments, clusters and forests as a single dataset version."""
        with datasets.new_version(self.segments.sparkSession, location) as version_dir:
            self.segments.write.parquet(f"{version_dir}/segments")
            self.clusters.table.write.parquet(f"{version_dir}/clusters")
            self.forests.save(f"{version_dir}/forests")

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> Self:
        """Load the latest models saved at `location`."""
        version_dir = datasets.get_current_version(spark, location)
        forests = Forests.load(spark, f"{version_dir}/forests")
        clusters = Clusters(
            spark.read.parquet(f"{version_dir}/clusters"), LOOSE_SEGMENT, FULL_FEATURES
        )
        return cls(clusters, forests, spark.read.parquet(f"{version_dir}/segments"))


def appraise(listings: DataFrame, properties: DataFrame) -> Appraisal:
    """Cluster the loose segments requested by `properties` and route each property to a cluster.

    A segment can span several cities and spellings of the property type, so their codes are also
    features. Each property uses its segment's smallest (most frequent) codes. For the rest of the
    market, only listing counts by city and type are needed.
    """
    segments = _encode_segments(listings)
    resolved, members = _resolve_segments(segments, properties)
    examples = _build_segment_examples(listings, members)
    clusters, points = cluster_points(examples, LOOSE_SEGMENT, FULL_FEATURES)
    routed = route_to_clusters(resolved, clusters, points.filter(col("train.n") > 0))
    return Appraisal(materialize(routed), clusters, examples, points, segments)


def fit_cluster_models(
    listings: DataFrame, extra_queries: DataFrame
) -> ClusteredModels:
    """Fit models for the loose segments matched by the listings' labels or by `extra_queries`."""
    segments = _encode_segments(listings)
    queries = segments.select(*SEGMENT_KEYS).union(extra_queries.select(*SEGMENT_KEYS))
    _, members = _resolve_segments(
        segments, queries.withColumns(dict.fromkeys(SIZE_FEATURES, lit(0.0)))
    )
    examples = _build_segment_examples(listings, members)
    clusters, points = cluster_points(examples, LOOSE_SEGMENT, FULL_FEATURES)
    forests = fit_cluster_forests(clusters, examples, points).with_holdout_error(points)
    return ClusteredModels(clusters, forests, segments)


def _encode_segments(listings: DataFrame) -> DataFrame:
    segment_counts = materialize(
        listings.groupBy(*SEGMENT_KEYS).agg(count("*").alias("n_segment"))
    )
    codes = index_categories(segment_counts, SEGMENT_KEYS, weight="n_segment")
    return lookup_codes(segment_counts, codes, SEGMENT_KEYS)


def _resolve_segments(
    segments: DataFrame, properties: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the properties with their loose segment, codes and `status`, and segment members."""
    codes = (F.min(code).alias(code) for code in SEGMENT_CODES)
    segment_size = F.sum("n_segment").alias("n_segment")
    resolved, members = resolve_loose_segments(
        segments, properties, segment_size, *codes
    )
    status = request_status(is_valid_property(), col("n_segment") > 0)
    return resolved.fillna(0, ["n_segment"]).withColumn("status", status), members


def _build_segment_examples(listings: DataFrame, members: DataFrame) -> DataFrame:
    """Build one example per listing and loose segment it belongs to, with its category codes."""
    members = lookup(members.drop("n_segment"))
    matched_listings = listings.join(members, list(SEGMENT_KEYS), "semi")
    return to_examples(matched_listings, [*SEGMENT_KEYS, *SIZE_FEATURES]).join(
        members, list(SEGMENT_KEYS)
    )
