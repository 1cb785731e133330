"""Match buyer requests to listings by city, budget and minimum number of bedrooms.

Joining a full request log to the listings would produce a quadratic number of pairs. Instead,
"at least m bedrooms" is decomposed into aligned ranges of bedroom counts (blocks), as in a
Fenwick tree. A request and a listing share exactly one block if the listing has enough bedrooms,
and none otherwise. Each has at most 33 blocks, and about three in practice. Within a block only
the budget predicate remains, which is evaluated using running totals and small top-k lists.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    floor,
    format_string,
    getbit,
    greatest,
    least,
    lit,
    sequence,
    sort_array,
    struct,
    when,
)

from rooftop.functions.predicates import (
    fits_budget,
    is_valid_buyer_request,
    request_status,
)
from rooftop.operators.ordering import with_running_totals, top_k_per_group
from rooftop.operators.staging import lookup, materialize
from rooftop.session import run_concurrently

SHORTLIST_SIZE = 10
UNKNOWN_CITY_MESSAGE = "There are no listings in the city '%s'"

# Bedroom counts are offset so that every 32-bit `min_bedrooms` maps to a positive level.
_LEVEL_BITS = 32
_LEVEL_OFFSET = 2**_LEVEL_BITS


def match_briefs(listings: DataFrame, briefs: DataFrame) -> DataFrame:
    """Join each brief to all matching listings. `listings` may be a streaming DataFrame."""
    return (
        listings.join(lookup(briefs), "city")
        .filter(fits_budget(col("budget"), col("min_bedrooms")))
        .drop("budget", "min_bedrooms")
    )


def with_brief_status(briefs: DataFrame, cities: DataFrame) -> DataFrame:
    """Add `status`: 'invalid' if incomplete, 'unknown_city' if not in `cities`, otherwise 'ok'."""
    known_cities = lookup(
        cities.select("city").distinct().withColumn("_known", lit(True))
    )
    status = request_status(
        is_valid_buyer_request(), col("_known"), missing="unknown_city"
    )
    return briefs.join(known_cities, "city", "left").select(
        *briefs.columns, status.alias("status")
    )


def budget_match_summary(listings: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the count and the min, mean and max price of the listings matching each request."""
    price = col("price")
    measures = {
        "n_matches": (F.sum, lit(1)),
        "min_price": (F.min, price),
        "prices": (F.sum, price),
        "max_price": (F.max, price),
    }
    match_stats = _aggregate_within_budget(listings, requests, measures)
    return requests.join(match_stats, "request_id", "left").select(
        "request_id",
        coalesce("n_matches", lit(0)).alias("n_matches"),
        "min_price",
        (col("prices") / col("n_matches")).alias("avg_price"),
        "max_price",
    )


def build_shortlists(
    listings: DataFrame,
    requests: DataFrame,
    scores: DataFrame,
    size: int = SHORTLIST_SIZE,
) -> DataFrame:
    """Return each request's status, match counts and top listings, ranked by score, price and ID.

    `scores` contains the `predicted_rating` of each recommended city and property type.
    """
    scored = _with_scores(listings, scores)
    match_counts, top_listings = run_concurrently(
        listings.sparkSession,
        lambda: _with_counts(scored, requests),
        lambda: _top_listings_within_budget(
            scored.dropna(subset=["predicted_rating"]), requests, size
        ),
    )
    listing_ids = coalesce("listing_ids", array()).alias("listing_ids")
    shortlists = match_counts.join(top_listings, "request_id", "left")
    return shortlists.select(
        "request_id", "status", "n_affordable", "n_recommended", listing_ids
    )


def answer_briefs(
    listings: DataFrame, briefs: DataFrame, scores: DataFrame
) -> DataFrame:
    """Return each brief's status, match counts and its city's recommended types in rank order.

    The status is 'invalid', 'unknown_city' (with a `message`), 'none_affordable' or 'ok'.
    `scores` contains the `predicted_rating` and `rank_no` of each recommended city and type.
    """
    scores = materialize(scores)
    requests = briefs.withColumnRenamed("brief_id", "request_id")
    ranked_types = sort_array(
        collect_list(struct("rank_no", "ptype", "predicted_rating"))
    )
    rankings = lookup(scores.groupBy("city").agg(ranked_types.alias("ranking")))
    status = col("status")
    ranking = coalesce(when(status != "invalid", col("ranking")), array())
    none_affordable = (status == "ok") & (col("n_affordable") == 0)
    message = when(
        status == "unknown_city", format_string(UNKNOWN_CITY_MESSAGE, "city")
    )
    match_counts = _with_counts(_with_scores(listings, scores), requests)
    return match_counts.join(rankings, "city", "left").select(
        col("request_id").alias("brief_id"),
        when(none_affordable, "none_affordable").otherwise(status).alias("status"),
        message.alias("message"),
        "n_affordable",
        ranking["ptype"].alias("ptypes"),
        ranking["predicted_rating"].alias("predicted_ratings"),
        "n_recommended",
    )


def _with_scores(listings: DataFrame, scores: DataFrame) -> DataFrame:
    ratings = lookup(scores.select("city", "ptype", "predicted_rating"))
    return listings.join(ratings, ["city", "ptype"], "left")


def _with_counts(scored: DataFrame, requests: DataFrame) -> DataFrame:
    """Add each request's `status`, total match count and count of matches that have a score."""
    is_recommended = col("predicted_rating").isNotNull()
    measures = {
        "n_affordable": (F.sum, lit(1)),
        "n_recommended": (F.sum, is_recommended.cast("int")),
    }
    requests_with_status, match_counts = run_concurrently(
        scored.sparkSession,
        lambda: with_brief_status(requests, scored),
        lambda: _aggregate_within_budget(scored, requests, measures),
    )
    return requests_with_status.join(match_counts, "request_id", "left").fillna(
        0, list(measures)
    )


def _aggregate_within_budget(
    listings: DataFrame,
    requests: DataFrame,
    measures: Mapping[str, tuple[Callable[[Column | str], Column], Column]],
) -> DataFrame:
    """Compute each `(agg_fn, value)` measure over the listings matching each request.

    Requests with no matches are either omitted or have null measures.
    """
    agg_fns = {name: agg_fn for name, (agg_fn, _) in measures.items()}
    partial_aggs = materialize(
        listings.groupBy("city", _bedroom_level(), "price").agg(
            *(agg_fn(value).alias(name) for name, (agg_fn, value) in measures.items())
        )
    )
    budgets = requests.join(
        _get_requested_blocks(requests, partial_aggs), ["city", "min_bedrooms"]
    )
    budgets = budgets.filter(is_valid_buyer_request()).select(
        "request_id", "city", "block", col("budget").alias("price")
    )
    combined = _explode_level_blocks(partial_aggs).unionByName(
        budgets, allowMissingColumns=True
    )
    sort_order = ["price", col("request_id").asc_nulls_first()]
    return (
        with_running_totals(combined, sort_order, ["city", "block"], agg_fns)
        .filter(col("request_id").isNotNull())
        .groupBy("request_id")
        .agg(*(agg_fn(name).alias(name) for name, agg_fn in agg_fns.items()))
    )


def _top_listings_within_budget(
    scored: DataFrame, requests: DataFrame, size: int
) -> DataFrame:
    """Return the top `size` affordable `listing_ids` for each request.

    A budget only excludes higher-priced listings, so for each score and block only the `size`
    cheapest listings can appear in a shortlist.
    """
    price_order = ["price", "listing_id"]
    group_keys = ["city", "predicted_rating"]
    with_levels = scored.select(*group_keys, _bedroom_level(), *price_order)
    top_per_level = materialize(
        top_k_per_group(with_levels, price_order, [*group_keys, "level"], size)
    )
    sort_key = struct(-col("predicted_rating"), *price_order)
    candidates = (
        top_k_per_group(
            _explode_level_blocks(top_per_level),
            price_order,
            [*group_keys, "block"],
            size,
        )
        .join(_get_requested_blocks(requests, top_per_level), ["city", "block"])
        .groupBy("city", "min_bedrooms")
        .agg(sort_array(collect_list(sort_key)).alias("offers"))
    )
    affordable = F.filter("offers", lambda offer: offer["price"] <= col("budget"))
    return (
        requests.filter(is_valid_buyer_request())
        .join(lookup(candidates), ["city", "min_bedrooms"])
        .select(
            "request_id",
            F.slice(affordable, 1, size)["listing_id"].alias("listing_ids"),
        )
    )


def _bedroom_level() -> Column:
    """Return `level`: bedrooms floored, clamped to the range `min_bedrooms` resolves, and offset."""
    clamped = greatest(least(floor("bedrooms"), lit(2**31 - 1)), lit(-(2**31) - 1))
    return (clamped + _LEVEL_OFFSET).alias("level")


def _explode_level_blocks(df: DataFrame) -> DataFrame:
    """Explode each row into the blocks containing its `level`, each keyed by its lowest level."""
    return (
        df.withColumn("_bit", explode(sequence(lit(0), lit(_LEVEL_BITS))))
        .filter(getbit("level", "_bit") == 1)
        .withColumn("block", expr("level >> _bit << _bit"))
        .drop("level", "_bit")
    )


def _get_requested_blocks(requests: DataFrame, listing_levels: DataFrame) -> DataFrame:
    """Return the non-empty blocks covering each requested city's `min_bedrooms` and above."""
    # Listing levels are rounded down to multiples of powers of two; request levels are rounded up.
    negated_level = -(col("min_bedrooms").cast("bigint") + _LEVEL_OFFSET)
    request_levels = requests.select(
        "city", "min_bedrooms", negated_level.alias("level")
    ).distinct()
    request_blocks = _explode_level_blocks(request_levels).withColumn(
        "block", -col("block")
    )
    listing_blocks = _explode_level_blocks(
        listing_levels.select("city", "level").distinct()
    )
    return lookup(request_blocks.join(listing_blocks, ["city", "block"], "semi"))
