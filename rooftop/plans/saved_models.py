"""Jobs that train and save per-segment price models and reuse them for batch scoring."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size, when

from rooftop.functions.predicates import is_valid_property, request_status
from rooftop.models import appraisal, refresh
from rooftop.models.forest import Forests
from rooftop.plans.loading import clean_listings, upsert_listing_feed
from rooftop.sources.datasets import is_published
from rooftop.sources.tables import read_table
from rooftop.sources.workspace import resolve_output_dir

_BASIC = "basic_price_models"
_CLUSTERED = "clustered_price_models"


def fit_price_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save a basic model per city and type, and return a summary of each forest."""
    forests = refresh.fit_refreshable_models(clean_listings(spark, data_dir))
    forests.save(f"{resolve_output_dir(spark, output_dir)}/{_BASIC}")
    return _summarize_models(forests)


def score_points(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score `query_points` with the saved basic models, training them first if missing.

    `status` is 'invalid' if a row lacks a city, type or finite area, and 'no_data' if its segment
    has no model.
    """
    forests = Forests.load(
        spark,
        _ensure_basic_models(spark, data_dir, resolve_output_dir(spark, output_dir)),
    )
    query_points = read_table(spark, data_dir, "query_points")
    prediction = col("prediction")
    status = request_status(is_valid_property(["area"]), prediction.isNotNull())
    result_columns = status.alias("status"), when(status == "ok", prediction).alias(
        "prediction"
    )
    return forests.score(query_points).select(*query_points.columns, *result_columns)


def refresh_price_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the feed into the listings and retrain the saved basic models for changed segments.

    The models and merged listings are stored in `output_dir`. Missing models are first trained on
    the pre-upsert listings.
    """
    output_root = resolve_output_dir(spark, output_dir)
    model_path = _ensure_basic_models(spark, data_dir, output_root)
    return refresh.refresh_models(
        model_path, upsert_listing_feed(spark, data_dir, output_root)
    )


def fit_cluster_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save a clustered model per city and type, and return a summary of each forest.

    Cities use partial matching. Search terms in `query_points`, such as 'casa', also get models.
    """
    query_points = read_table(spark, data_dir, "query_points")
    models = appraisal.fit_cluster_models(clean_listings(spark, data_dir), query_points)
    models.save(f"{resolve_output_dir(spark, output_dir)}/{_CLUSTERED}")
    forests = models.forests
    return _summarize_models(forests).join(forests.errors, list(forests.keys), "left")


def route_and_score(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score `query_points` with the saved clustered models, training them first if missing."""
    output_root = resolve_output_dir(spark, output_dir)
    if not is_published(spark, f"{output_root}/{_CLUSTERED}"):
        fit_cluster_models(spark, data_dir, output_root)
    models = appraisal.ClusteredModels.load(spark, f"{output_root}/{_CLUSTERED}")
    return models.score(read_table(spark, data_dir, "query_points"))


def _ensure_basic_models(spark: SparkSession, data_dir: str, folder: str) -> str:
    """Return the path to the saved basic models, training them first if missing."""
    if not is_published(spark, f"{folder}/{_BASIC}"):
        fit_price_model(spark, data_dir, folder)
    return f"{folder}/{_BASIC}"


def _summarize_models(forests: Forests) -> DataFrame:
    return forests.table.select(
        *forests.keys,
        size("forest.value").alias("n_nodes"),
        col("forest.lowest").alias("min_price"),
        col("forest.highest").alias("max_price"),
    )
