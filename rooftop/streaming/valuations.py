"""Streaming inference for valuation requests."""

from pyspark.sql import DataFrame, SparkSession

from rooftop.models.sale_price import SalePriceModel, fit_sale_model
from rooftop.plans.loading import clean_listings
from rooftop.sources.datasets import is_published
from rooftop.sources.tables import stream_table
from rooftop.sources.workspace import resolve_output_dir
from rooftop.streaming.copies import deduplicate_stream
from rooftop.streaming.sinks import append_to_table


def stream_price_predictions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Predict a sale price once for each incoming request, using a saved model.

    The first run trains the model. Later runs reload it, so predictions are stable across restarts.
    """
    location = f"{resolve_output_dir(spark, output_dir)}/price_predictions"
    if not is_published(spark, f"{location}/model"):
        fit_sale_model(clean_listings(spark, data_dir)).save(f"{location}/model")
    requests = deduplicate_stream(
        stream_table(spark, data_dir, "valuation_requests"), "request_id"
    )
    predictions = SalePriceModel.load(spark, f"{location}/model").answer(requests)
    predictions = predictions.select(
        "request_id", "requested_at", "status", "prediction"
    )
    return append_to_table(predictions, location, every)
