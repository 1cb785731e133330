"""Metrics for every chart on the analysis page, computed in one scan of the listings."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, isnotnull, isnull, lit

from rooftop.functions.predicates import all_of
from rooftop.operators.market import KPI_FEATURES, deal_share_columns, mean_columns
from rooftop.operators.staging import materialize
from rooftop.operators.trends import trend_line
from rooftop.schema import SIZE_FEATURES, SUBMARKET_KEYS

# The property types with a pie chart, and the cities with size charts, on the analysis page.
CHARTED_TYPES = ("maisons", "appartements", "villa&riad")
CHARTED_CITIES = (
    "Casablanca",
    "Tanger",
    "Marrakech",
    "Rabat",
    "Agadir",
    "Essaouira",
    "Ifrane",
)

_PRICE_DIMENSIONS = {
    "price_by_deal": "deal",
    "price_by_type": "ptype",
    "price_by_city": "city",
}
_SHARE_MEASURES = {"pct_rent": "pct_rent", "pct_sale": "pct_sale"}
_SIZE_MEASURES = {"avg_bedrooms": "avg_bedrooms", "avg_area": "avg_area"}
_TREND_MEASURES = {"trend_slope": "line.slope", "trend_intercept": "line.intercept"}


def analysis_report(
    listings: DataFrame,
    types: Sequence[str] = CHARTED_TYPES,
    cities: Sequence[str] = CHARTED_CITIES,
) -> DataFrame:
    """Return one `(measure, city, label, figure)` row per bar, pie slice or trend coefficient.

    Pie chart and trend line rows are always present, with a null `figure` if data is missing.
    """
    grouping_sets = [["deal"], ["ptype"], ["city"], ["city", "ptype"], []]
    totals = materialize(
        listings.groupingSets(grouping_sets, *SUBMARKET_KEYS).agg(
            *mean_columns(KPI_FEATURES),
            *deal_share_columns(),
            *(trend_line(name).alias(name) for name in SIZE_FEATURES),
        )
    )

    def select_grouping_set(*keys: str) -> DataFrame:
        """Select a grouping set by its null pattern; clean listings never have null keys."""
        other_keys = [name for name in SUBMARKET_KEYS if name not in keys]
        return totals.filter(all_of([*map(isnotnull, keys), *map(isnull, other_keys)]))

    shares = select_grouping_set("ptype").filter(col("ptype").isin(*types))
    shares = _fill_missing_labels(shares.withColumnRenamed("ptype", "label"), types)
    trend_lines = select_grouping_set().unpivot(
        [], list(SIZE_FEATURES), "label", "line"
    )
    sizes = select_grouping_set("city", "ptype").filter(col("city").isin(*cities))
    charts = [
        *(
            _unpivot_measures(select_grouping_set(key), {name: "avg_price"}, key)
            for name, key in _PRICE_DIMENSIONS.items()
        ),
        _unpivot_measures(shares, _SHARE_MEASURES, "label"),
        _unpivot_measures(
            _fill_missing_labels(trend_lines, SIZE_FEATURES), _TREND_MEASURES, "label"
        ),
        _unpivot_measures(sizes, _SIZE_MEASURES, "ptype", col("city")),
    ]
    return reduce(DataFrame.unionByName, charts)


def _fill_missing_labels(df: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Return a row for every label. `df` has at most one per label, so it is safe to broadcast."""
    expected_labels = df.sparkSession.tvf.explode(lit(list(labels))).toDF("label")
    return expected_labels.join(broadcast(df), "label", "left")


def _unpivot_measures(
    df: DataFrame,
    measures: Mapping[str, str],
    label_col: str,
    city: Column | None = None,
) -> DataFrame:
    unpivoted = df.select(
        (lit("") if city is None else city).alias("city"),
        col(label_col).alias("label"),
        *(col(source_col).alias(measure) for measure, source_col in measures.items()),
    ).unpivot(["city", "label"], list(measures), "measure", "figure")
    return unpivoted.select("measure", "city", "label", "figure")
