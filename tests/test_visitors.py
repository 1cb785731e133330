"""Tests that single-visitor jobs and saved models return the same results as the batch jobs."""

import pytest

from rooftop.plans import dashboard, market, saved_models, visitors
from tests.odd_tables import START, generate_edge_case_tables
from tests.support import (
    Market,
    add_file,
    assert_same_rows,
    select_columns,
    collect_rows,
    write_tables,
)

PROPERTY = ("Casablanca", "appartements", 100.0, 3.0, 2.0)


@pytest.fixture(scope="module")
def asked(spark, tmp_path_factory):
    """Return a market of edge-case listings whose request tables hold only visitor job defaults."""
    input_dir = write_tables(
        tmp_path_factory.mktemp("asked"),
        listings_raw=generate_edge_case_tables()["listings_raw"],
        valuation_requests=[(0, START, *PROPERTY)],
        query_points=[(0, *PROPERTY)],
        buyer_briefs=[(0, "Casablanca", 1_500_000.0, 2)],
        filter_requests=[(0, START, "Casablanca", None, 3000.0, 900_000.0, 0)],
        dashboard_views=[
            (0, "Casablanca", None, 3000.0, 900_000.0, "mer", "area", True, 1)
        ],
    )
    return Market(spark, input_dir)


def drop_columns(rows, *columns):
    return [
        {name: value for name, value in row.items() if name not in columns}
        for row in rows
    ]


def test_recommend_for_buyer_matches_batch_job(asked):
    expected = drop_columns(asked.run("recommend_listings"), "brief_id")
    assert expected
    assert_same_rows(asked.run("recommend_for_buyer"), expected)


def test_recommend_for_buyer_raises_on_unknown_city(spark, asked):
    with pytest.raises(ValueError, match="Nowhere"):
        visitors.recommend_for_buyer(spark, asked.folder, city="Nowhere")


def test_value_by_area_matches_batch_jobs(asked):
    (result,) = asked.run("value_by_area")
    (batch_result,) = asked.run("predict_price_all_segments")
    bins = sorted(
        asked.expected("comparable_price_histogram"), key=lambda row: row["bin_no"]
    )
    curve = sorted(
        asked.expected("comparable_price_density"), key=lambda row: row["grid_no"]
    )
    assert result["prediction"] == batch_result["prediction"]
    assert result["bin_counts"] == [row["n"] for row in bins]
    assert result["curve"] == pytest.approx([row["scaled"] for row in curve])


def test_value_property_matches_batch_report(asked):
    (report,) = drop_columns(asked.run("export_valuation_reports"), "query_id")
    assert_same_rows(asked.run("value_property"), [{**report, "message": None}])


def test_dashboard_kpis_and_page_match_reference_queries(spark, asked):
    filters = {"city": "Casablanca", "min_price": 3000, "max_price": 900_000}
    kpis = collect_rows(dashboard.market_kpis(spark, asked.folder, **filters))
    expected = drop_columns(asked.expected("filtered_kpis"), "request_id")
    assert_same_rows(select_columns(kpis, *expected[0]), expected)
    view_options = {"search": "mer", "by": "area", "ascending": False, "page_no": 1}
    page = collect_rows(
        visitors.page_listings(spark, asked.folder, **filters, **view_options)
    )
    expected = sorted(
        asked.expected("dashboard_view_pages"), key=lambda row: row["row_no"]
    )
    assert page == select_columns(expected, *page[0])


def test_filtered_chart_data_matches_reference_queries(spark, asked):
    avg_areas = collect_rows(market.avg_area_by_type(spark, asked.folder, city="Rabat"))
    assert_same_rows(
        avg_areas,
        [r for r in asked.expected("avg_area_by_type") if r["city"] == "Rabat"],
    )
    (shares,) = collect_rows(
        market.rent_sale_share(spark, asked.folder, ptype="maisons")
    )
    assert shares in asked.expected("rent_sale_share")


@pytest.mark.parametrize(
    ("fit", "score", "in_one_go", "columns"),
    [
        (
            saved_models.fit_price_model,
            saved_models.score_points,
            "predict_price_all_segments",
            ["prediction"],
        ),
        (
            saved_models.fit_cluster_models,
            saved_models.route_and_score,
            "export_valuation_reports",
            ["cluster_id", "prediction", "rmse"],
        ),
    ],
)
def test_saved_models_score_without_listings_table(
    spark, asked, tmp_path, fit, score, in_one_go, columns
):
    assert all(
        row.n_nodes >= 20
        for row in fit(spark, asked.folder, tmp_path / "out").collect()
    )
    add_file(tmp_path, "query_points", [(0, *PROPERTY), (1, "Nowhere", *PROPERTY[1:])])
    known, unknown = collect_rows(
        score(spark, tmp_path, tmp_path / "out").orderBy("query_id")
    )
    assert_same_rows(
        select_columns([known], *columns),
        select_columns(asked.run(in_one_go), *columns),
    )
    assert (known["status"], unknown["status"], unknown["prediction"]) == (
        "ok",
        "no_data",
        None,
    )
