"""Tests that streaming output is unaffected by batching, arrival order, failures and restarts."""

import pytest
from pyspark.errors import StreamingQueryException

from rooftop import catalog
from rooftop.sources.upsert_table import UpsertTable
from rooftop.streaming.feed import stream_daily_price_trend, stream_market_kpis
from rooftop.streaming.valuations import stream_price_predictions
from tests.odd_tables import generate_edge_case_tables
from tests.support import (
    add_file,
    assert_same_rows,
    parametrize_markets,
    select_columns,
    collect_rows,
    make_raw_listing,
)

FEED_JOBS = [
    job for job in catalog.get_reference_queries() if job.startswith("stream_")
]


@pytest.mark.parametrize("job", FEED_JOBS)
def test_overlapping_feed_batches_give_same_output(spark, odd, tmp_path, job):
    tables = generate_edge_case_tables()
    feed = tables["listing_feed"]
    add_file(tmp_path, "buyer_briefs", tables["buyer_briefs"])
    for batch in (feed[140:], feed[:160]):
        add_file(tmp_path, "listing_feed", batch)
        catalog.get_jobs()[job](spark, tmp_path, tmp_path / "out")
    rerun_result = catalog.get_jobs()[job](spark, tmp_path, tmp_path / "out")
    assert_same_rows(collect_rows(rerun_result), odd.expected(job))


def test_batch_replay_after_post_write_failure_is_idempotent(
    spark, odd, tmp_path, monkeypatch
):
    original_upsert = UpsertTable.upsert

    def upsert_then_fail(table, df):
        original_upsert(table, df)
        raise OSError("connection lost")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(UpsertTable, "upsert", upsert_then_fail)
        stream_market_kpis(spark, odd.folder, tmp_path)
    result = stream_market_kpis(spark, odd.folder, tmp_path)
    assert_same_rows(collect_rows(result), odd.expected("stream_market_kpis"))


def test_daily_trend_uses_utc_regardless_of_session_time_zone(spark, odd, configure):
    configure({"spark.sql.session.timeZone": "Pacific/Auckland"})
    result = stream_daily_price_trend(spark, odd.folder)
    assert_same_rows(collect_rows(result), odd.expected("stream_daily_price_trend"))


@parametrize_markets("sample", "odd", "no_listings")
def test_each_request_is_output_once_and_scored_if_segment_has_sales(market):
    predictions = market.run("stream_price_predictions")
    expected = market.sql("""
        SELECT request_id, requested_at,
            CASE WHEN NOT is_valid THEN 'invalid'
                WHEN deal IS NULL THEN 'no_data' ELSE 'ok' END AS status
        FROM valuations
        LEFT JOIN (SELECT DISTINCT city, ptype, deal FROM clean WHERE deal = 'vendre')
            USING (city, ptype)""")
    assert_same_rows(
        select_columns(predictions, "request_id", "requested_at", "status"), expected
    )
    assert all(
        (row["prediction"] is not None) == (row["status"] == "ok")
        for row in predictions
    )


def test_predictions_correlate_with_comparable_sale_prices(large):
    large.run("stream_price_predictions")
    correlation = large.value("""
        SELECT corr(prediction, mean) FROM (
            SELECT request_id, prediction, avg(price) AS mean
            FROM stream_price_predictions JOIN valuations r USING (request_id)
            JOIN clean l USING (city, ptype)
            WHERE deal = 'vendre' AND abs(l.area - r.area) <= 20
            GROUP BY ALL HAVING count(*) >= 30
        )""")
    assert correlation >= 0.6


def test_restart_reuses_model_after_listings_change(spark, odd, tmp_path):
    tables = generate_edge_case_tables()
    add_file(tmp_path, "listings_raw", tables["listings_raw"])
    add_file(tmp_path, "valuation_requests", tables["valuation_requests"][:80])
    stream_price_predictions(spark, tmp_path, tmp_path / "out")
    add_file(
        tmp_path, "listings_raw", [make_raw_listing(i, price=10**9) for i in range(500)]
    )
    add_file(tmp_path, "valuation_requests", tables["valuation_requests"][60:])
    predictions = stream_price_predictions(spark, tmp_path, tmp_path / "out")
    assert_same_rows(collect_rows(predictions), odd.run("stream_price_predictions"))
