"""Find comparable listings: those in the same segment as a property and of similar size.

Full lists of comparables are built only for properties under appraisal. For request logs and
listing-to-listing comparisons, both sides are first reduced to their distinct sizes.
"""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    try_divide,
    when,
    xxhash64,
)

from rooftop.functions.exact_sums import ExactSum
from rooftop.functions.predicates import all_finite
from rooftop.operators import distributions
from rooftop.operators.joins import range_join
from rooftop.operators.ordering import count_below
from rooftop.operators.segments import LOOSE_SEGMENT, resolve_loose_segments
from rooftop.operators.staging import broadcast_if_small, lookup, materialize
from rooftop.operators.value_blocks import explode_value_blocks
from rooftop.schema import SEGMENT_KEYS, SIZE_FEATURES, SUBMARKET_KEYS

# Maximum difference (inclusive) between a comparable and the property, in square metres and rooms.
AREA_TOLERANCE = 20
ROOM_TOLERANCES = {"bedrooms": 1, "bathrooms": 1}
SIMILARITY_TOLERANCES = {"area": AREA_TOLERANCE, **ROOM_TOLERANCES}

_AREAS_PER_BAND = 512
_CELL_AGGREGATES = {"n": F.sum, "prices": F.sum, "min_price": F.min, "max_price": F.max}
_PRICES_PER_CHUNK = 50_000


def comparables_by_area(listings: DataFrame, properties: DataFrame) -> DataFrame:
    """Join each property to the rows in its exact segment that are within the area tolerance."""
    probes = properties.drop("bedrooms", "bathrooms")
    return range_join(listings, probes, SEGMENT_KEYS, {"area": AREA_TOLERANCE})


def with_comparable_prices(listings: DataFrame, requests: DataFrame) -> DataFrame:
    """Add `n_comparables` and their `avg_price`, price range and `bin_counts` to each request.

    Listing areas are integers, so many requests share an area range, and each range is computed
    once. Ranges are never joined to individual prices: their bin edges are looked up in each
    area's sorted prices, and the resulting cumulative counts are summed.
    """
    price_counts = distributions.count_by_price(listings, [*SEGMENT_KEYS, "area"])
    range_keys = [*SEGMENT_KEYS, "_centre"]
    requests = requests.withColumn("_centre", _representative_area())
    ranges = requests.select(*range_keys).distinct().withColumn("area", col("_centre"))
    n = col("n")
    area_stats = materialize(
        price_counts.groupBy(*SEGMENT_KEYS, "area").agg(
            F.sum(n).alias("n"),
            F.sum(n * col("price")).alias("prices"),
            *distributions.price_range_columns(),
            ceil(count("*") / _PRICES_PER_CHUNK).alias("n_ladders"),
        )
    )
    summaries = _summarize_cells(
        comparables_by_area(area_stats, ranges), range_keys, "n_comparables"
    )
    histograms = _count_bins(
        _build_cumulative_price_chunks(price_counts, area_stats), summaries
    )
    enriched = requests.join(lookup(histograms), range_keys, "left")
    return enriched.fillna(0, ["n_comparables"]).drop("_centre")


def similar_listing_summary(listings: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the count and price statistics of similar listings in each request's loose segment.

    Requests are joined to aggregates by area and room-count block, not to individual listing sizes.
    """
    size_stats = materialize(
        listings.groupBy(*SEGMENT_KEYS, *SIZE_FEATURES).agg(
            count("*").alias("n"),
            F.sum("price").alias("prices"),
            *distributions.price_range_columns(),
        )
    )
    requests, segment_mapping = resolve_loose_segments(
        size_stats.select(*SEGMENT_KEYS).distinct(),
        requests.withColumn("area", _representative_area()),
    )
    distinct_requests = materialize(
        requests.select(*LOOSE_SEGMENT, *SIZE_FEATURES).dropna().distinct()
    )
    join_keys = [*LOOSE_SEGMENT, *(f"{name}_block" for name in ROOM_TOLERANCES)]
    size_stats, probes = explode_value_blocks(
        size_stats, distinct_requests, ROOM_TOLERANCES
    )
    block_stats = (
        size_stats.join(lookup(segment_mapping), list(SEGMENT_KEYS))
        .groupBy(*join_keys, "area")
        .agg(*(agg_fn(name).alias(name) for name, agg_fn in _CELL_AGGREGATES.items()))
    )
    matches = range_join(block_stats, probes, join_keys, {"area": AREA_TOLERANCE})
    requested_sizes = [col("asked_area").alias("area"), *ROOM_TOLERANCES]
    summaries = _summarize_cells(
        matches, [*LOOSE_SEGMENT, *requested_sizes], "n_similar"
    )
    return (
        requests.join(lookup(summaries), distinct_requests.columns, "left")
        .select("request_id", "n_similar", "min_price", "avg_price", "max_price")
        .fillna(0, ["n_similar"])
    )


def compute_price_gaps(listings: DataFrame) -> DataFrame:
    """Compare each price with the mean of other listings of similar area in the same submarket.

    A submarket is a city, property type and deal type. The mean is computed from the submarket's
    sliding-window totals, minus the contribution of rows with the same `listing_id`.
    """
    listing_prices = materialize(
        listings.select("listing_id", *SUBMARKET_KEYS, "area", "price")
    )
    (price_sum,) = ExactSum.of(listing_prices, "price")
    measures = {"n": lit(1), **price_sum.digits()}
    with_measures = listing_prices.withColumns(measures)
    listing_keys = ["listing_id", *SUBMARKET_KEYS]
    submarket_totals = _sum_within_area_tolerance(
        with_measures, SUBMARKET_KEYS, list(measures)
    )
    # Most listing IDs occur once and contribute only their own row, so they need no lookup entry.
    duplicate_totals = (
        _sum_within_area_tolerance(with_measures, listing_keys, list(measures))
        .filter(col("n") > 1)
        .withColumnsRenamed({name: f"own_{name}" for name in measures})
    )
    comparable_totals = {
        name: col(name) - coalesce(f"own_{name}", value)
        for name, value in measures.items()
    }
    mean_price = price_sum.mean(col("n"))
    return (
        listing_prices.join(lookup(submarket_totals), [*SUBMARKET_KEYS, "area"])
        .join(lookup(duplicate_totals), [*listing_keys, "area"], "left")
        .withColumns(comparable_totals)
        .select(
            *listing_prices.columns,
            col("n").alias("n_comparables"),
            mean_price.alias("avg_comparable_price"),
            try_divide(col("price"), mean_price).alias("price_ratio"),
        )
    )


def _build_cumulative_price_chunks(
    price_counts: DataFrame, area_stats: DataFrame
) -> DataFrame:
    """Build bounded arrays of sorted prices (`rungs`) and cumulative counts (`up_to`) per area."""
    area_keys = [*SEGMENT_KEYS, "area"]
    chunk_keys = [*SEGMENT_KEYS, "area", "ladder"]
    cumulative_count = F.sum("n").over(Window.partitionBy(*chunk_keys).orderBy("price"))
    return materialize(
        price_counts.join(
            broadcast_if_small(area_stats).select(*area_keys, "n_ladders"), area_keys
        )
        .withColumn("ladder", pmod(xxhash64("price"), "n_ladders"))
        .withColumn("up_to", cumulative_count)
        .groupBy(*chunk_keys)
        .agg(
            sort_array(collect_list("price")).alias("rungs"),
            sort_array(collect_list("up_to")).alias("up_to"),
        )
    )


def _count_bins(price_chunks: DataFrame, summaries: DataFrame) -> DataFrame:
    """Add `bin_counts` to each area range by differencing the cumulative counts at its bin edges."""
    bins = distributions.HISTOGRAM_BINS
    max_chunk_size = price_chunks.agg(F.max(size("rungs"))).first()[0] or 0
    probes = (
        comparables_by_area(price_chunks, summaries.withColumn("area", col("_centre")))
        .withColumn("place", explode(sequence(lit(1), lit(bins - 1))))
        .withColumn("edge", distributions.bin_edge(col("place"), bins))
    )
    cumulative = (
        f"sum(if(place = {i} AND rung > 0, up_to[rung - 1], 0))" for i in range(1, bins)
    )
    counts = (
        f"{upper} - {lower}"
        for lower, upper in pairwise(["0", *cumulative, "n_comparables"])
    )
    edge_positions = count_below(probes, {"rung": ("rungs", "edge")}, max_chunk_size)
    return edge_positions.groupBy(*summaries.columns).agg(
        array(*map(expr, counts)).alias("bin_counts")
    )


def _representative_area() -> Column:
    """Return a canonical value for all areas whose tolerance range covers the same integers."""
    area = col("area")
    min_area = ceil(area - AREA_TOLERANCE)
    max_area = floor(area + AREA_TOLERANCE)
    return when(all_finite(["area"]), min_area / 2 + max_area / 2)


def _summarize_cells(
    partial_aggs: DataFrame, by: Sequence[Column | str], count_alias: str
) -> DataFrame:
    return partial_aggs.groupBy(*by).agg(
        F.sum("n").alias(count_alias),
        F.min("min_price").alias("min_price"),
        (F.sum("prices") / F.sum("n")).alias("avg_price"),
        F.max("max_price").alias("max_price"),
    )


def _sum_within_area_tolerance(
    df: DataFrame, by: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """For each group and area, sum `measures` over all areas within the area tolerance.

    The window is partitioned into area bands that overlap by the tolerance, which keeps partitions
    small regardless of group size.
    """
    area = col("area").cast("bigint")

    def get_band(offset: int) -> Column:
        return floor((area + offset) / _AREAS_PER_BAND)

    window = (
        Window.partitionBy(*by, "_band")
        .orderBy(area)
        .rangeBetween(-AREA_TOLERANCE, AREA_TOLERANCE)
    )
    return (
        df.groupBy(*by, "area")
        .agg(*(F.sum(name).alias(name) for name in measures))
        .withColumn(
            "_band",
            explode(sequence(get_band(-AREA_TOLERANCE), get_band(AREA_TOLERANCE))),
        )
        .withColumns({name: F.sum(name).over(window) for name in measures})
        .filter(col("_band") == get_band(0))
        .drop("_band")
    )
