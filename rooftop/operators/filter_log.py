"""Evaluate a log of dashboard filters without joining requests to all their matching listings.

A single request can match every listing, so that join would grow quadratically. Instead, requests
and prices are sorted together, and each request reads the running totals at its two price bounds.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    inline,
    lit,
    sequence,
    struct,
    when,
)

from rooftop.functions.dashboard import PAGE_SIZE, page_offset
from rooftop.functions.exact_sums import ExactSum
from rooftop.operators.browse import SCOPE_COLUMNS, explode_scopes, with_filter_bounds
from rooftop.operators.ordering import number_rows, with_running_totals
from rooftop.operators.staging import lookup, materialize
from rooftop.schema import SEGMENT_KEYS
from rooftop.session import run_concurrently

# Tiebreakers that sort a price bound before or after listings at the same price (`side` 0).
_BEFORE, _AFTER = -1, 1


def filtered_kpis(listings: DataFrame, requests: DataFrame) -> DataFrame:
    """Return each request's match count and the mean price, area and bedrooms of its matches."""
    counts = materialize(
        listings.groupBy(*SEGMENT_KEYS, "price", "bedrooms").agg(
            count("*").alias("n"), F.sum("area").alias("areas")
        )
    )
    price_sum, bedroom_sum = ExactSum.of(counts, "price", "bedrooms")
    digits = {**price_sum.digits(col("n")), **bedroom_sum.digits(col("n"))}
    measures = ["n", "areas", *digits]
    totals_by_price = _aggregate_by_scope_and_price(
        counts.withColumns(digits), measures
    )
    bound_pair = array(_limit("min_price", _BEFORE), _limit("max_price", _AFTER))
    bounds = with_filter_bounds(requests).select(
        "request_id", *SCOPE_COLUMNS, inline(bound_pair)
    )
    is_upper = col("side") == _AFTER
    upper_minus_lower = (
        F.sum(when(is_upper, col(name)).otherwise(-col(name))).alias(name)
        for name in measures
    )
    range_totals = (
        _with_cumulative_totals(bounds, totals_by_price, measures)
        .groupBy("request_id")
        .agg(*upper_minus_lower)
    )
    # The count is zero or negative when `min_price` exceeds `max_price`.
    n = when(col("n") > 0, col("n"))
    return range_totals.select(
        "request_id",
        coalesce(n, lit(0)).alias("n"),
        price_sum.mean(n).alias("avg_price"),
        (col("areas").cast("double") / n).alias("avg_area"),
        bedroom_sum.mean(n).alias("avg_bedrooms"),
    )


def filtered_price_pages(listings: DataFrame, requests: DataFrame) -> DataFrame:
    """Return each request's page of matches by ascending price: `(row_no, listing_id, price)`.

    Each scope is sorted once. A page is then a contiguous range of positions in that order,
    offset by the number of listings below the request's minimum price.
    """
    listing_prices = materialize(listings.select(*SEGMENT_KEYS, "price", "listing_id"))
    scoped_prices = explode_scopes(listing_prices).drop(*SEGMENT_KEYS)
    ranked, page_positions = run_concurrently(
        listings.sparkSession,
        lambda: number_rows(scoped_prices, ["price", "listing_id"], by=SCOPE_COLUMNS),
        lambda: lookup(_get_page_positions(listing_prices, requests)),
    )
    return (
        ranked.withColumnRenamed("row_no", "position")
        .join(page_positions, [*SCOPE_COLUMNS, "position"])
        .filter(col("price") <= col("max_price"))
        .select("request_id", "row_no", "listing_id", "price")
    )


def _get_page_positions(listing_prices: DataFrame, requests: DataFrame) -> DataFrame:
    """Map each `row_no` on a request's page to its `position` within the sorted scope."""
    lower_bounds = (
        with_filter_bounds(requests)
        .withColumn("skip", page_offset(col("page_no")))
        .filter(col("skip") >= 0)
        .withColumn("limit", _limit("min_price", _BEFORE))
        .select("request_id", *SCOPE_COLUMNS, "max_price", "skip", "limit.*")
    )
    counts = listing_prices.groupBy(*SEGMENT_KEYS, "price").agg(
        count("*").alias("n_cheaper")
    )
    return (
        _with_cumulative_totals(
            lower_bounds,
            _aggregate_by_scope_and_price(counts, ["n_cheaper"]),
            ["n_cheaper"],
        )
        .withColumn(
            "row_no", explode(sequence(col("skip") + 1, col("skip") + PAGE_SIZE))
        )
        .withColumn("position", coalesce("n_cheaper", lit(0)) + col("row_no"))
        .select("request_id", "row_no", *SCOPE_COLUMNS, "position", "max_price")
    )


def _aggregate_by_scope_and_price(
    segment_totals: DataFrame, measures: Sequence[str]
) -> DataFrame:
    """Roll up the per-segment totals of `measures` by scope and price."""
    sums = (F.sum(name).alias(name) for name in measures)
    return explode_scopes(segment_totals).groupBy(*SCOPE_COLUMNS, "price").agg(*sums)


def _limit(price_column: str, side: int) -> Column:
    return struct(col(price_column).alias("price"), lit(side).alias("side"))


def _with_cumulative_totals(
    bounds: DataFrame, totals_by_price: DataFrame, measures: Sequence[str]
) -> DataFrame:
    """Add running sums of `measures` within each bound's scope; null if no price precedes it."""
    totals_by_price = totals_by_price.select(
        *SCOPE_COLUMNS, "price", lit(0).alias("side"), *measures
    )
    combined = totals_by_price.unionByName(bounds, allowMissingColumns=True)
    cumulative = with_running_totals(
        combined, ["price", "side"], SCOPE_COLUMNS, dict.fromkeys(measures, F.sum)
    )
    return cumulative.filter(col("side") != 0)
