"""Incrementally refresh the saved basic price models by retraining only changed segments."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when, xxhash64

from rooftop.models.evaluation import measure_price_models
from rooftop.models.forest import Forests
from rooftop.models.points import to_examples, to_points
from rooftop.models.valuation import fit_price_models
from rooftop.operators.staging import broadcast_if_small, materialize
from rooftop.schema import SEGMENT_KEYS
from rooftop.session import run_concurrently

_KEYS = list(SEGMENT_KEYS)
_POINT_COLUMNS = [*SEGMENT_KEYS, "area"]


def fit_refreshable_models(listings: DataFrame) -> Forests:
    """Fit a basic model per exact segment, with a digest of its listings for change detection."""
    examples = to_examples(listings, _POINT_COLUMNS)
    return replace(
        fit_price_models(examples), sources=_compute_segment_digests(examples)
    )


def refresh_models(location: str, listings: DataFrame) -> DataFrame:
    """Update the models at `location` from the current `listings` and return a per-segment report.

    `action` is 'added', 'removed', 'kept' or 'retrained'. Errors are computed on the current
    holdout listings; `stale_rmse` uses the previous model. The new models are published
    atomically, so an interrupted run leaves the previous ones in use.
    """
    old = Forests.load(listings.sparkSession, location)
    examples = to_examples(listings, _POINT_COLUMNS)
    digests = _compute_segment_digests(examples)
    changes = _detect_changes(old.sources, digests)
    is_unchanged, new = col("action") == "kept", old
    if not changes.filter(~is_unchanged).isEmpty():
        unchanged = broadcast_if_small(changes).filter(is_unchanged)
        retrained = fit_price_models(examples.join(unchanged, _KEYS, "anti"))
        table = old.table.join(unchanged, _KEYS, "semi").unionByName(retrained.table)
        replace(retrained, table=table, sources=digests).save(location)
        new = Forests.load(listings.sparkSession, location)

    points = to_points(examples, _POINT_COLUMNS)
    changed_points = points.join(
        broadcast_if_small(changes).filter(~is_unchanged), _KEYS, "semi"
    )
    errors, stale_errors = run_concurrently(
        listings.sparkSession,
        lambda: measure_price_models(new, points),
        lambda: old.with_holdout_error(changed_points).errors.withColumnRenamed(
            "rmse", "stale"
        ),
    )
    stale_rmse = (
        when(is_unchanged, col("rmse")).otherwise(col("stale")).alias("stale_rmse")
    )
    return (
        changes.join(errors, _KEYS, "left")
        .join(stale_errors, _KEYS, "left")
        .select(*changes.columns, "n_test", "rmse", "baseline_rmse", stale_rmse)
        .fillna(0, ["n_test"])
    )


def _compute_segment_digests(examples: DataFrame) -> DataFrame:
    """Compute each segment's row count and hash sum, which reflects duplicates but not order."""
    digest = F.sum(xxhash64("listing_id", "area", "price").cast("decimal(28, 0)"))
    aggregates = count("*").alias("n"), digest.alias("digest")
    return materialize(examples.groupBy(*_KEYS).agg(*aggregates))


def _detect_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    action = (
        when(col("n_before") == 0, "added")
        .when(col("n_after") == 0, "removed")
        .when(expr("n_before = n_after AND digest_before = digest_after"), "kept")
        .otherwise("retrained")
    )
    return materialize(
        before.toDF(*_KEYS, "n_before", "digest_before")
        .join(after.toDF(*_KEYS, "n_after", "digest_after"), _KEYS, "full")
        .fillna(0, ["n_before", "n_after"])
        .select(*_KEYS, action.alias("action"), "n_before", "n_after")
    )
