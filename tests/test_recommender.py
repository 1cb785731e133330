"""Tests for the recommender and the jobs built on it."""

import numpy as np
import pytest
from pyspark.ml.recommendation import ALS
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from rooftop.models import recommender
from rooftop.models.factorization import FactorSettings, factorize
from rooftop.models.recommender import Recommender, fit_recommender
from rooftop.operators.budgets import UNKNOWN_CITY_MESSAGE
from rooftop.plans.loading import clean_listings
from rooftop.plans.recommendation import recommend_listings, serve_recommendations
from rooftop.plans.visitors import recommend_for_buyer
from rooftop.sources.datasets import read_published
from tests.support import (
    assert_same_rows,
    parametrize_markets,
    select_columns,
    collect_rows,
)

SCORES_SQL = """(
    SELECT c.label AS city, t.label AS ptype,
        list_dot_product(c.factors, t.factors) AS predicted_rating
    FROM (FROM fit_recommender WHERE side = 'city' AND n_train > 0) c,
        (FROM fit_recommender WHERE side = 'ptype' AND n_train > 0) t
)"""
RECOMMENDED_SQL = f"""(
    FROM {SCORES_SQL}
    QUALIFY row_number() OVER (PARTITION BY city ORDER BY predicted_rating DESC, ptype) <= 5
)"""
BRIEF_MATCH_SQL = """l.city = b.city AND l.bedrooms >= b.min_bedrooms AND l.price <= b.budget
    AND NOT isnan(b.budget)"""
STATUS_SQL = """CASE
    WHEN b.city IS NULL OR min_bedrooms IS NULL OR coalesce(isnan(budget), true) THEN 'invalid'
    WHEN b.city IN (SELECT city FROM clean) THEN 'ok' ELSE 'unknown_city' END"""


@pytest.fixture(scope="module")
def ratings(spark):
    """Return noisy rank-one ratings with heavily skewed counts per (city, ptype) pair."""
    rng = np.random.default_rng(3)
    cities = rng.zipf(1.6, 3000) % 12
    types = rng.zipf(1.6, 3000) % 4
    values = (1 + cities / 6) * (0.5 + types / 2) + rng.normal(0, 0.2, 3000)
    rows = zip(cities.tolist(), types.tolist(), values.tolist())
    return spark.createDataFrame(rows, "city int, ptype int, rating double")


def pooled_scores(ratings, settings, **options):
    pair_stats = ratings.groupBy("city", "ptype").agg(
        count("*").alias("n"), F.sum("rating").alias("total")
    )
    city_factors, type_factors = (
        collect_factor_matrix(df) for df in factorize(pair_stats, settings, **options)
    )
    return city_factors @ type_factors.T


def collect_factor_matrix(factors):
    return np.array([row[1] for row in sorted(factors.collect())])


def test_factorizing_aggregated_ratings_matches_mllib_on_raw_ratings(ratings):
    als = ALS(userCol="city", itemCol="ptype", regParam=0.1, maxIter=30, seed=1)
    model = als.setNumBlocks(2).fit(ratings)
    expected = (
        collect_factor_matrix(model.userFactors)
        @ collect_factor_matrix(model.itemFactors).T
    )
    scores = pooled_scores(ratings, FactorSettings(iterations=30))
    assert scores == pytest.approx(expected, rel=0.01)


def test_join_fallback_for_many_types_gives_same_scores(ratings):
    settings = FactorSettings(iterations=3)
    join_scores = pooled_scores(ratings, settings, max_shared_types=2)
    assert join_scores == pytest.approx(pooled_scores(ratings, settings))


@parametrize_markets("sample", "large")
def test_frequent_pairs_score_near_their_mean_rating(market):
    market.run("fit_recommender")
    fraction_within_tolerance = market.value(f"""
        SELECT avg((abs(predicted_rating - mean) <= 0.1 + mean / 4)::INTEGER)
        FROM (SELECT city, ptype, avg(price) / 1e6 AS mean, count(*) AS n FROM clean GROUP BY ALL)
        JOIN {SCORES_SQL} USING (city, ptype) WHERE n >= 100""")
    assert fraction_within_tolerance >= 0.8


@parametrize_markets("odd", "no_listings")
@pytest.mark.parametrize(
    ("job", "per", "other"),
    [("top_types_per_city", "city", "ptype"), ("top_cities_per_type", "ptype", "city")],
)
def test_rankings_match_highest_dot_products(market, job, per, other):
    market.run("fit_recommender")
    expected = market.sql(f"""
        SELECT {per}, rank_no, n_listings, {other}, predicted_rating
        FROM (
            SELECT {per}, count(*) AS n_listings, unnest(range(1, 6)) AS rank_no
            FROM clean GROUP BY 1
        )
        LEFT JOIN (
            SELECT *, row_number() OVER (
                PARTITION BY {per} ORDER BY predicted_rating DESC, {other}
            ) AS rank_no
            FROM {SCORES_SQL}
        ) USING ({per}, rank_no)
        WHERE rank_no <= (SELECT count(DISTINCT {other}) FROM clean)""")
    actual = select_columns(
        market.run(job), per, "rank_no", "n_listings", other, "predicted_rating"
    )
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("per", ["city", "ptype"])
def test_reloaded_model_gives_same_rankings_in_multiple_passes(
    spark, odd, tmp_path, per
):
    model = fit_recommender(
        clean_listings(spark, odd.folder), FactorSettings(iterations=2)
    )
    model.save(str(tmp_path))
    multi_pass_rankings = Recommender.load(spark, str(tmp_path)).best_pairs(
        per, types_per_pass=3
    )
    assert_same_rows(
        collect_rows(multi_pass_rankings), collect_rows(model.best_pairs(per))
    )


@parametrize_markets("sample", "large")
def test_model_beats_mean_rating_baseline(market):
    (metrics,) = market.run("recommender_holdout_error")
    assert metrics["rmse"] < metrics["baseline_rmse"]


@parametrize_markets("sample", "odd", "no_listings")
def test_recommends_all_matching_listings_of_top_types(spark, market, tmp_path):
    market.run("fit_recommender")
    expected = market.sql(
        f"""
        SELECT brief_id, l.*, predicted_rating, round(80 * predicted_rating, 1) AS match_score
        FROM clean l JOIN {RECOMMENDED_SQL} USING (city, ptype) JOIN buyer_briefs b ON {BRIEF_MATCH_SQL}"""
    )
    assert_same_rows(
        collect_rows(recommend_listings(spark, market.folder, tmp_path)), expected
    )
    unanswered = read_published(spark, f"{tmp_path}/unanswered_briefs", "json")
    brief_statuses = market.sql(
        f"SELECT brief_id, {STATUS_SQL} AS status FROM buyer_briefs b"
    )
    expected_unanswered = [row for row in brief_statuses if row["status"] != "ok"]
    assert_same_rows(
        collect_rows(unanswered.select("brief_id", "status")), expected_unanswered
    )


@parametrize_markets("sample", "odd", "no_listings")
def test_shortlists_match_brute_force_search(market):
    market.run("fit_recommender")
    expected = market.sql(f"""
        SELECT
            request_id, status,
            count(price) AS n_affordable, count(predicted_rating) AS n_recommended,
            coalesce(
                list(listing_id ORDER BY predicted_rating DESC, price, listing_id)
                    FILTER (predicted_rating IS NOT NULL),
                []
            )[:10] AS listing_ids
        FROM (SELECT DISTINCT *, {STATUS_SQL} AS status FROM recommendation_requests b) b
        LEFT JOIN (FROM clean LEFT JOIN {RECOMMENDED_SQL} USING (city, ptype)) l ON {BRIEF_MATCH_SQL}
        GROUP BY ALL""")
    assert_same_rows(market.run("recommendation_shortlists"), expected)


@parametrize_markets("odd", "no_listings")
def test_serves_recommendations_from_saved_model(spark, market, tmp_path, monkeypatch):
    market.run("fit_recommender")
    expected = market.sql(
        f"""
        WITH rankings AS (
            SELECT city,
                list(ptype ORDER BY predicted_rating DESC, ptype) AS best,
                list(predicted_rating ORDER BY predicted_rating DESC) AS scores
            FROM {RECOMMENDED_SQL} GROUP BY city
        ),
        counted AS (
            SELECT brief_id, b.city, state, count(price) AS n, count(predicted_rating) AS n_best
            FROM (SELECT *, {STATUS_SQL} AS state FROM buyer_briefs b) b
            LEFT JOIN (FROM clean LEFT JOIN {RECOMMENDED_SQL} USING (city, ptype)) l ON {BRIEF_MATCH_SQL}
            GROUP BY ALL
        )
        SELECT
            brief_id, if(state = 'ok' AND n = 0, 'none_affordable', state) AS status,
            if(state = 'unknown_city', printf($${UNKNOWN_CITY_MESSAGE}$$, b.city), NULL) AS message,
            n AS n_affordable, coalesce(best, []) AS ptypes,
            coalesce(scores, []) AS predicted_ratings, n_best AS n_recommended
        FROM counted b LEFT JOIN rankings r ON b.city = r.city AND state <> 'invalid'"""
    )
    fit_recommender(clean_listings(spark, market.folder)).save(
        f"{tmp_path}/recommender"
    )
    monkeypatch.setattr(
        recommender, "fit_recommender", lambda _: pytest.fail("trained again")
    )
    assert_same_rows(
        collect_rows(serve_recommendations(spark, market.folder, tmp_path)), expected
    )
    published = read_published(spark, f"{tmp_path}/recommendations", "text")
    assert published.count() == sum(row["n_recommended"] for row in expected)
    if not published.isEmpty():
        assert not recommend_for_buyer(spark, market.folder, tmp_path).isEmpty()
