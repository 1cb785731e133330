"""Market metrics over clean listings, each computed in one scan with map-side aggregation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    grouping,
    lit,
    percentile_approx,
    theta_sketch_agg,
    theta_sketch_estimate,
    try_divide,
    when,
)

from rooftop.functions.labels import (
    format_area,
    format_percent,
    format_price,
    round_half_up,
)
from rooftop.schema import RENT, SALE, SEGMENT_KEYS

KPI_FEATURES = ("price", "area", "bedrooms")
PERCENTILES = (10, 25, 50, 75, 90)

_QUANTILE_ACCURACY = 1000
_SKETCH_LOG2_SIZE = 14


def mean_columns(features: Sequence[str]) -> list[Column]:
    """Return aggregate expressions for the row count `n` and each `avg_<feature>`."""
    return [
        count("*").alias("n"),
        *(avg(name).alias(f"avg_{name}") for name in features),
    ]


def compute_averages(
    listings: DataFrame, by: Sequence[Column | str], features: Sequence[str]
) -> DataFrame:
    """Compute the listing count and feature means per group. Supports streaming input."""
    return listings.groupBy(*by).agg(*mean_columns(features))


def labelled_avg_price(listings: DataFrame, by: str) -> DataFrame:
    """Compute the mean price for each value of `by`, with a formatted bar chart label."""
    return compute_averages(listings, [by], ["price"]).withColumn(
        "label", format_price(col("avg_price"))
    )


def deal_share_columns() -> list[Column]:
    """Return aggregate expressions for rent and sale counts and their percentages of the sum."""
    n_rent, n_sale = (count_if(col("deal") == deal) for deal in (RENT, SALE))
    return [
        n_rent.alias("n_rent"),
        n_sale.alias("n_sale"),
        try_divide(100.0 * n_rent, n_rent + n_sale).alias("pct_rent"),
        try_divide(100.0 * n_sale, n_rent + n_sale).alias("pct_sale"),
    ]


def rent_sale_share(listings: DataFrame) -> DataFrame:
    """Compute rent and sale shares per property type. Shares are null if a type has neither."""
    labels = {
        f"{deal}_label": format_percent(col(f"pct_{deal}")) for deal in ("rent", "sale")
    }
    return listings.groupBy("ptype").agg(*deal_share_columns()).withColumns(labels)


def market_kpis(listings: DataFrame) -> DataFrame:
    """Compute the dashboard KPIs as both exact and display values."""
    return compute_averages(listings, [], KPI_FEATURES).withColumns(
        {
            "shown_price": round_half_up(col("avg_price")),
            "shown_bedrooms": round_half_up(col("avg_bedrooms"), 1),
            "area_label": format_area(col("avg_area")),
        }
    )


def count_labels(
    df: DataFrame, columns: Sequence[str], weight_col: str | None = None
) -> DataFrame:
    """Count the labels in several string columns in one scan: `(column_name, label, n)`."""
    weighted = df.select(
        *columns, (col(weight_col) if weight_col else lit(1)).alias("n")
    )
    labels = weighted.unpivot("n", list(columns), "column_name", "label")
    return labels.groupBy("column_name", "label").agg(F.sum("n").alias("n"))


def facets(listings: DataFrame) -> DataFrame:
    """Return the dashboard's city and type filter options as `(facet, label, n)`."""
    return count_labels(listings, SEGMENT_KEYS).withColumnRenamed(
        "column_name", "facet"
    )


def compute_district_breakdown(listings: DataFrame) -> DataFrame:
    """Aggregate prices by deal, city, district and type, with district and city subtotals.

    The price per square metre excludes listings without a positive area.
    """
    dimensions = ["deal", "city", "district", "ptype"]
    area = col("area").cast("double")
    base_totals = listings.groupBy(*dimensions).agg(
        count("*").alias("n"),
        F.sum("price").alias("price"),
        F.sum(area).alias("area"),
        F.sum(when(area > 0, col("price"))).alias("measured_price"),
        F.sum(when(area > 0, area)).alias("measured_area"),
    )
    grain = (
        when(grouping("district") == 1, "city")
        .when(grouping("ptype") == 1, "district")
        .otherwise("type")
    )
    return (
        base_totals.groupingSets(
            [dimensions[:2], dimensions[:3], dimensions], *dimensions
        )
        .agg(
            grain.alias("grain"),
            F.sum("n").alias("n"),
            (F.sum("price") / F.sum("n")).alias("avg_price"),
            (F.sum("area") / F.sum("n")).alias("avg_area"),
            (F.sum("measured_price") / F.sum("measured_area")).alias("price_per_m2"),
        )
        .select("grain", *dimensions, "n", "avg_price", "avg_area", "price_per_m2")
    )


def estimate_price_quantiles(listings: DataFrame, by: Sequence[str]) -> DataFrame:
    """Estimate price percentiles per group with a mergeable sketch (about 0.1% rank error)."""
    probabilities = [percentile / 100 for percentile in PERCENTILES]
    quantiles = percentile_approx("price", probabilities, _QUANTILE_ACCURACY)
    return listings.groupBy(*by).agg(
        count("*").alias("n"),
        *(
            quantiles[i].alias(f"p{percentile}")
            for i, percentile in enumerate(PERCENTILES)
        ),
    )


def estimate_distinct_adverts(feed: DataFrame) -> DataFrame:
    """Estimate the distinct advert count per city and overall, with about 1% error.

    The theta sketch is exact at low cardinality and is unaffected by row order or duplicates.
    """
    approx_adverts = theta_sketch_estimate(
        theta_sketch_agg("listing_id", _SKETCH_LOG2_SIZE)
    )
    # A rollup of empty input has no grand total. An all-null row forces one without changing counts.
    null_row = feed.sparkSession.range(1).select()
    return (
        feed.select("city", "listing_id")
        .unionByName(null_row, allowMissingColumns=True)
        .rollup("city")
        .agg(
            when(grouping("city") == 1, "all").otherwise("city").alias("grain"),
            count("listing_id").alias("n_sightings"),
            approx_adverts.alias("approx_adverts"),
        )
        .filter((col("grain") == "all") | col("city").isNotNull())
        .select("grain", "city", "n_sightings", "approx_adverts")
    )
