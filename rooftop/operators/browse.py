"""Filter, search, sort and paginate the dashboard table for a batch of saved views."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    asc,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    expr,
    get,
    length,
    lit,
    size,
    split,
    struct,
    transform,
    when,
)

from rooftop.functions.dashboard import (
    DEFAULT_SORT,
    DISPLAY_NUMERIC_COLUMNS,
    DISPLAY_TEXT_COLUMNS,
    PAGE_SIZE,
    build_search_text,
    price_upper_bound,
    price_lower_bound,
    matches_all_terms,
    page_offset,
    parse_search_terms,
)
from rooftop.functions.reuse import compute_once
from rooftop.operators.joins import substring_join
from rooftop.operators.ordering import number_rows, with_running_totals
from rooftop.operators.staging import lookup, materialize
from rooftop.schema import LISTING_COLUMNS, SEGMENT_KEYS

# A scope is the city and property type selected by a filter. As in the filter, '' is a wildcard.
SCOPE_COLUMNS = ("scope_city", "scope_ptype")
MAX_SEARCHES_PER_SCAN = 256

_SORT_KEYS = ("_number", "_rising_text", "_falling_text")


def with_filter_bounds(filters: DataFrame) -> DataFrame:
    """Replace `city` and `ptype` with scope columns and apply defaults to unset price bounds."""
    scope = {
        key: coalesce(name, lit("")) for key, name in zip(SCOPE_COLUMNS, SEGMENT_KEYS)
    }
    price_bounds = {
        "min_price": price_lower_bound(col("min_price")),
        "max_price": price_upper_bound(col("max_price")),
    }
    return filters.withColumns({**scope, **price_bounds}).drop(*SEGMENT_KEYS)


def explode_scopes(listings: DataFrame) -> DataFrame:
    """Explode each row into its matching scopes (at most four) to allow an equi-join."""
    for key, name in zip(SCOPE_COLUMNS, SEGMENT_KEYS):
        scope_values = expr(f"if({name} = '', array(''), array({name}, ''))")
        listings = listings.withColumn(key, explode(scope_values))
    return listings


def match_filters(listings: DataFrame, filters: DataFrame) -> DataFrame:
    """Join each filter to all listings that match it."""
    return _join_within_bounds(listings, lookup(with_filter_bounds(filters)))


def match_searches(
    listings: DataFrame, views: DataFrame, max_per_scan: int = MAX_SEARCHES_PER_SCAN
) -> DataFrame:
    """Join each `view_id` that has search terms to the listings that contain all of them.

    Up to `max_per_scan` searches are evaluated during the scan, with no shuffle. Larger batches
    are joined on the listings' tokens, so each listing is only checked against candidate searches.
    """
    searches = views.select(
        "view_id", parse_search_terms(col("search_text")).alias("words")
    )
    searches = searches.filter(size("words") > 0)
    texts = listings.select("*", compute_once(text=build_search_text()))
    search_fn = (
        _search_in_scan if searches.count() <= max_per_scan else _search_by_vocabulary
    )
    return search_fn(texts, searches).select("view_id", *listings.columns)


def sort_listings(
    listings: DataFrame, by: str = DEFAULT_SORT, ascending: bool = True
) -> DataFrame:
    """Add `row_no` and `page_no` in sort order, breaking ties on the other listing columns."""
    tiebreakers = [name for name in LISTING_COLUMNS if name != by]
    numbered = number_rows(listings, [asc(by) if ascending else desc(by), *tiebreakers])
    page_no = expr(f"(row_no - 1) div {PAGE_SIZE}").alias("page_no")
    return numbered.select("row_no", page_no, *listings.columns)


def get_view_pages(listings: DataFrame, views: DataFrame) -> DataFrame:
    """Return each view's requested page, with each listing's `row_no` and the view's `n_matches`.

    To avoid a full sort of the matches, running counts per sort value identify the few values that
    overlap the page, regardless of its offset. Running counts per `listing_id` then narrow those
    to at most ten IDs, and full rows are fetched only for these.
    """
    view_params = views.withColumns(
        {
            "words": parse_search_terms(col("search_text")),
            "_skip": page_offset(col("page_no")),
        }
    ).filter(col("_skip") >= 0)
    bounds = lookup(with_filter_bounds(view_params))

    def match_views(df: DataFrame) -> DataFrame:
        return (
            _join_within_bounds(df, bounds)
            .select(
                "*", compute_once(text=when(size("words") > 0, build_search_text()))
            )
            .filter(matches_all_terms(col("words"), col("text")))
            .withColumns(_sort_keys())
        )

    value_keys = ["view_id", "_skip", *_SORT_KEYS]
    matches = materialize(match_views(listings).select(*value_keys, "listing_id"))
    value_counts = materialize(
        matches.groupBy(*value_keys, lit(0).alias("_before")).count()
    )
    sort_order = [asc("_number"), asc("_rising_text"), desc("_falling_text")]
    overlapping = matches.join(
        lookup(_filter_runs_overlapping_page(value_counts, sort_order)), value_keys
    )
    id_counts = materialize(
        overlapping.groupBy(*value_keys, "_before", "listing_id").count()
    )
    page_listing_ids = lookup(_filter_runs_overlapping_page(id_counts, ["listing_id"]))

    full_rows = match_views(listings.join(page_listing_ids, "listing_id", "semi"))
    candidates = full_rows.join(page_listing_ids, [*value_keys, "listing_id"]).select(
        "view_id", "_skip", "_before", *listings.columns
    )
    return (
        number_rows(materialize(candidates), LISTING_COLUMNS, by=["view_id", "_before"])
        .withColumn("row_no", col("_before") + col("row_no"))
        .filter((col("row_no") - col("_skip")).between(1, PAGE_SIZE))
        .join(
            value_counts.groupBy("view_id").agg(F.sum("count").alias("n_matches")),
            "view_id",
        )
        .select("view_id", "row_no", "n_matches", *listings.columns)
    )


def _join_within_bounds(listings: DataFrame, bounds: DataFrame) -> DataFrame:
    return (
        explode_scopes(listings)
        .join(bounds, list(SCOPE_COLUMNS))
        .filter(col("price").between(col("min_price"), col("max_price")))
        .drop(*SCOPE_COLUMNS, "min_price", "max_price")
    )


def _filter_runs_overlapping_page(
    counts: DataFrame, sort_order: Sequence[Column | str]
) -> DataFrame:
    """Keep the runs of rows that overlap their view's page, with each run's offset in `_before`."""
    run_counts = counts.withColumn("_through", col("count"))
    start = col("_before")
    stop = col("_before") + col("count")
    return (
        with_running_totals(
            run_counts, sort_order, ["view_id", "_before"], {"_through": F.sum}
        )
        .withColumn("_before", start + col("_through") - col("count"))
        .filter((start < col("_skip") + PAGE_SIZE) & (stop > col("_skip")))
        .drop("count", "_through")
    )


def _sort_keys() -> dict[str, Column]:
    """Map a view's sort value to one of three sort key columns, by data type and direction."""

    def get_sort_value(columns: Sequence[str]) -> Column:
        return coalesce(*(when(col("sort_by") == name, col(name)) for name in columns))

    text = get_sort_value(DISPLAY_TEXT_COLUMNS)
    number = coalesce(get_sort_value(DISPLAY_NUMERIC_COLUMNS), DEFAULT_SORT)
    is_descending = coalesce("sort_desc", lit(False))
    return {
        "_number": when(text.isNotNull(), 0.0)
        .when(is_descending, -number)
        .otherwise(number),
        "_rising_text": coalesce(when(~is_descending, text), lit("")),
        "_falling_text": coalesce(when(is_descending, text), lit("")),
    }


def _search_in_scan(texts: DataFrame, searches: DataFrame) -> DataFrame:
    all_searches = searches.agg(collect_list(struct("view_id", "words"))).scalar()
    matched = F.filter(
        "searches", lambda search: matches_all_terms(search["words"], col("text"))
    )
    return (
        texts.withColumn("searches", all_searches)
        .withColumn("view_id", explode(matched["view_id"]))
        .drop("searches")
    )


def _search_by_vocabulary(texts: DataFrame, searches: DataFrame) -> DataFrame:
    """Join on tokens that contain a search's longest term, then check the remaining terms."""
    longest = array_max(
        transform("words", lambda w: struct(length(w), w.alias("word")))
    )
    keyed_searches = searches.withColumn("key_word", longest["word"])
    tokenized = texts.withColumn("tokens", array_distinct(split("text", " ")))
    exploded = tokenized.withColumn("token", explode("tokens"))
    token_matches = substring_join(
        exploded.select("token").distinct(), "token", keyed_searches, "key_word"
    )
    # Keep only the first token that contains `key_word` to avoid duplicate pairs.
    first_match = get(
        F.filter("tokens", lambda token: token.contains(col("key_word"))), 0
    )
    return exploded.join(lookup(token_matches), "token").filter(
        (first_match == col("token")) & matches_all_terms(col("words"), col("text"))
    )
