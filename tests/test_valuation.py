"""Tests for the valuation jobs: request coverage, output invariants and accuracy."""

import json
import logging
from pathlib import Path

import numpy as np
import pytest

from rooftop import catalog
from rooftop.models.appraisal import appraise
from rooftop.operators.features import FULL_FEATURES
from rooftop.plans import valuation
from rooftop.plans.loading import clean_listings
from rooftop.sources.datasets import get_current_version, read_published
from rooftop.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    parametrize_markets,
    select_columns,
    collect_rows,
)

EXACT_SEGMENT_SQL = "l.city = r.city AND l.ptype = r.ptype"
LOOSE_SEGMENT_SQL = (
    "contains(lower(l.city), lower(r.city)) AND lower(l.ptype) = lower(r.ptype)"
)
SIMILAR_AREA_SQL = "l.area BETWEEN r.area - 20 AND r.area + 20"
SIMILAR_SIZE_SQL = f"""{SIMILAR_AREA_SQL} AND l.bedrooms BETWEEN r.bedrooms - 1 AND r.bedrooms + 1
    AND l.bathrooms BETWEEN r.bathrooms - 1 AND r.bathrooms + 1"""
SEGMENTS_SQL = """(
    SELECT city, ptype, count(*) AS n, min(price) AS lowest, max(price) AS highest
    FROM clean GROUP BY ALL
)"""


def read_json_lines(spark, location):
    files = Path(get_current_version(spark, str(location))).glob("*.json")
    return [
        json.loads(line) for file in files for line in file.read_bytes().splitlines()
    ]


@parametrize_markets("sample", "odd", "no_listings")
def test_basic_model_returns_result_for_every_request(market):
    predictions = market.run("predict_price_all_segments")
    expected = market.sql(f"""
        SELECT
            request_id,
            CASE WHEN (r.city <> '' AND r.ptype <> '' AND isfinite(r.area)) IS NOT TRUE
                THEN 'invalid' WHEN n IS NULL THEN 'no_data' ELSE 'ok' END AS status,
            if(status = 'ok', n, 0) AS n_segment
        FROM valuations r LEFT JOIN {SEGMENTS_SQL} l ON {EXACT_SEGMENT_SQL}""")
    assert_same_rows(
        select_columns(predictions, "request_id", "status", "n_segment"), expected
    )
    assert not market.sql(f"""
        FROM predict_price_all_segments JOIN valuations r USING (request_id)
        LEFT JOIN {SEGMENTS_SQL} l ON {EXACT_SEGMENT_SQL}
        QUALIFY prediction NOT BETWEEN lowest AND highest
            OR status <> 'ok' AND prediction IS NOT NULL
            OR prediction IS DISTINCT FROM max(prediction)
                OVER (PARTITION BY r.city, r.ptype, r.area)""")


@parametrize_markets("sample", "odd", "no_listings")
def test_clustered_model_returns_result_for_every_request(market):
    predictions = market.run("predict_price_clustered_all_segments")
    segments_sql = f"""(
        SELECT r.*, coalesce(sum(n), 0)::BIGINT AS n, min(lowest) AS lowest, max(highest) AS highest
        FROM valuations r LEFT JOIN {SEGMENTS_SQL} l ON is_valid AND {LOOSE_SEGMENT_SQL} GROUP BY ALL
    )"""
    expected = market.sql(f"""
        SELECT
            request_id,
            CASE WHEN NOT is_valid THEN 'invalid' WHEN n = 0 THEN 'no_data' ELSE 'ok' END AS status,
            n AS n_segment,
            CASE WHEN n > 5 THEN least(n // 5, 5) WHEN n > 0 THEN 2 END AS k
        FROM {segments_sql}""")
    assert_same_rows(
        select_columns(predictions, "request_id", "status", "n_segment", "k"), expected
    )
    assert not market.sql(f"""
        FROM predict_price_clustered_all_segments JOIN {segments_sql} USING (request_id)
        WINDOW same AS (PARTITION BY lower(city), lower(ptype), area, bedrooms, bathrooms)
        QUALIFY prediction NOT BETWEEN lowest AND highest OR cluster_id NOT BETWEEN 0 AND k - 1
            OR (cluster_id IS NULL) <> (prediction IS NULL) OR n >= 20 AND prediction IS NULL
            OR status <> 'ok' AND coalesce(cluster_id, prediction, rmse) IS NOT NULL
            OR prediction IS DISTINCT FROM max(prediction) OVER same""")


@parametrize_markets("sample", "odd")
def test_single_segment_predictions_match_all_segments_job(market):
    segment_predictions = market.run("predict_price")
    market.run("predict_price_all_segments")
    assert_same_rows(
        segment_predictions,
        market.sql(f"""
            SELECT
                request_id, r.area, n_segment, prediction,
                count(l.price) AS n_comparables, avg(l.price) AS avg_comparable_price
            FROM predict_price_all_segments JOIN valuations r USING (request_id)
            LEFT JOIN clean l ON {EXACT_SEGMENT_SQL} AND {SIMILAR_AREA_SQL}
            WHERE r.city = 'Casablanca' AND r.ptype = 'appartements' AND isfinite(r.area)
            GROUP BY ALL"""),
    )


@parametrize_markets("sample", "odd")
def test_single_segment_clustered_predictions_match_all_segments_job(market):
    segment_predictions = market.run("predict_price_clustered")
    market.run("predict_price_clustered_all_segments")
    assert_same_rows(
        segment_predictions,
        market.sql(
            """
            SELECT request_id, n_segment, cluster_id, prediction, rmse
            FROM predict_price_clustered_all_segments JOIN valuations USING (request_id)
            WHERE is_valid AND lower(city) = 'casablanca' AND lower(ptype) = 'appartements'"""
        ),
    )


@pytest.mark.parametrize(
    ("job", "segment", "near"),
    [
        ("predict_price", EXACT_SEGMENT_SQL, SIMILAR_AREA_SQL),
        ("predict_price_all_segments", EXACT_SEGMENT_SQL, SIMILAR_AREA_SQL),
        ("predict_price_clustered", LOOSE_SEGMENT_SQL, SIMILAR_SIZE_SQL),
        ("predict_price_clustered_all_segments", LOOSE_SEGMENT_SQL, SIMILAR_SIZE_SQL),
    ],
    ids=lambda value: value if value.startswith("predict") else "",
)
def test_predictions_are_close_to_mean_of_many_comparables(large, job, segment, near):
    large.run(job)
    tolerance_checks = large.sql(f"""
        WITH asked AS (
            SELECT request_id, prediction, l.city, l.ptype, r.area, r.bedrooms, r.bathrooms
            FROM {job} JOIN valuations r USING (request_id) JOIN {SEGMENTS_SQL} l ON {segment}
            WHERE prediction IS NOT NULL
        )
        SELECT abs(prediction - avg(price)) <= stddev_pop(price) / 3 AS is_close
        FROM asked r JOIN clean l ON {EXACT_SEGMENT_SQL} AND {near}
        GROUP BY request_id, prediction HAVING count(*) >= 500""")
    assert len(tolerance_checks) >= 100
    assert np.mean([row["is_close"] for row in tolerance_checks]) >= 0.85


@pytest.mark.parametrize(
    "job", ["predict_price_clustered_all_segments", "comparables_in_cluster"]
)
def test_partitioning_and_join_strategy_do_not_change_valuations(
    spark, odd, request, job
):
    expected = odd.run(job)
    request.getfixturevalue("as_if_huge")
    assert_same_rows(collect_rows(catalog.get_jobs()[job](spark, odd.folder)), expected)


def test_publishes_histograms_for_scored_requests(spark, odd, tmp_path):
    scored_ids = set(
        valuation.predict_price(spark, odd.folder, tmp_path).toPandas().request_id
    )
    histograms = read_published(spark, f"{tmp_path}/comparable_histograms")
    expected = odd.expected("comparable_price_histogram")
    assert_same_rows(
        collect_rows(histograms),
        [row for row in expected if row["request_id"] in scored_ids],
    )


def test_empty_segment_logs_warning_and_keeps_requests(spark, odd, caplog):
    with caplog.at_level(logging.WARNING, "rooftop"):
        basic = valuation.predict_price(spark, odd.folder, city="Nowhere").collect()
        clustered = valuation.predict_price_clustered(
            spark, odd.folder, city="nowhere"
        ).collect()
    basic_warning, clustered_warning = (
        record.getMessage() for record in caplog.records
    )
    assert "Nowhere" in basic_warning and "appartements" in basic_warning
    assert "duplex, fermes, maisons" in clustered_warning
    assert basic and clustered
    assert {(row.n_segment, row.prediction) for row in basic + clustered} == {(0, None)}


@parametrize_markets("sample", "odd", "no_listings")
def test_comparables_are_all_similar_sized_listings_in_assigned_cluster(spark, market):
    properties = read_table(spark, market.folder, "query_points")
    appraisal = appraise(clean_listings(spark, market.folder), properties)
    assignments = appraisal.routed.join(
        appraisal.clusters.table, "segment_id"
    ).collect()
    models_by_query_id = {row.query_id: row for row in assignments}
    expected = []
    for row in market.sql(f"""
        SELECT r.query_id, NULL AS cluster_id, l.*, c.code AS city_idx, t.code AS ptype_idx
        FROM query_points r JOIN clean l ON r.city <> '' AND r.ptype <> '' AND {LOOSE_SEGMENT_SQL}
        JOIN codes c ON (c.column_name, c.label) = ('city', l.city)
        JOIN codes t ON (t.column_name, t.label) = ('ptype', l.ptype)
        WHERE {SIMILAR_SIZE_SQL}"""):
        model = models_by_query_id[row["query_id"]]
        centroid_offsets = (
            np.array([row[name] for name in FULL_FEATURES]) - model.centres
        )
        if (
            np.linalg.norm(centroid_offsets * model.scale, axis=1).argmin()
            == model.cluster_id
        ):
            del row["city_idx"], row["ptype_idx"]
            expected.append({**row, "cluster_id": model.cluster_id})
    assert bool(expected) == bool(market.value("SELECT count(*) FROM clean"))
    assert_same_rows(market.run("comparables_in_cluster"), expected)


@parametrize_markets("sample", "odd", "no_listings")
def test_reports_are_consistent_with_similar_listings(spark, market, tmp_path):
    reports = collect_rows(
        valuation.export_valuation_reports(spark, market.folder, tmp_path)
    )
    similar_listings = read_json_lines(spark, tmp_path / "similar_listings")
    saved_reports = {
        row["query_id"]: row
        for row in read_json_lines(spark, tmp_path / "valuation_reports")
    }
    assert_same_rows(similar_listings, market.run("comparables_in_cluster"))
    nearby_counts = market.sql(f"""
        SELECT query_id, count(l.price) AS n_nearby
        FROM query_points r LEFT JOIN clean l
            ON r.city <> '' AND r.ptype <> '' AND {LOOSE_SEGMENT_SQL} AND {SIMILAR_SIZE_SQL}
        GROUP BY ALL""")
    assert_same_rows(select_columns(reports, "query_id", "n_nearby"), nearby_counts)
    for report in reports:
        saved_report = saved_reports[report["query_id"]]
        assert {name: saved_report.get(name) for name in report} == report
        lists_available_types = "Available property types" in (
            saved_report.get("message") or ""
        )
        assert lists_available_types == (report["status"] == "no_data")
        comparables = [
            row for row in similar_listings if row["query_id"] == report["query_id"]
        ]
        prices = np.array([row["price"] for row in comparables])
        assert report["n_similar"] == len(prices) <= report["n_nearby"]
        assert report["bin_counts"] == (
            list(np.histogram(prices, 15)[0]) if len(prices) else None
        )
        if len(set(prices)) < 2:
            assert report["curve"] is None
            continue
        assert (report["min_price"], report["max_price"]) == (
            prices.min(),
            prices.max(),
        )
        bandwidth = prices.std(ddof=1) * len(prices) ** -0.2
        scaled_offsets = (
            np.linspace(prices.min(), prices.max(), 200)[:, None] - prices
        ) / bandwidth
        kernel_sums = np.exp(-(scaled_offsets**2) / 2).sum(axis=1) / (
            bandwidth * np.sqrt(2 * np.pi)
        )
        assert report["curve"] == pytest.approx(kernel_sums * np.ptp(prices) / 15)
