"""Test that each model beats a baseline on held-out data, has no target leakage and handles edge cases."""

import json
import math
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from tests.awkward_data import write_tables
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    make_df,
    collect_as_dict,
    run_queries_concurrently,
    fetch_sql_rows,
)
from visitloom.catalog import BATCH_JOBS
from visitloom.config import DEFAULT_PERIOD
from visitloom.models import queries
from visitloom.models.clusters import cluster_users
from visitloom.models.forecast import forecast_week
from visitloom.models.next_week import weekly_examples
from visitloom.models.response import run_response_model, score_contacts
from visitloom.models.training import load_model
from visitloom.operators.sql import ACCOUNTS, FEATURES, REPORTED_TIME, REPAIRED, VISITS
from visitloom.schemas import COUNT_FEATURES
from visitloom.shop import Shop
from visitloom.sources.exports import get_latest_complete_run_path
from visitloom.sources.tables import TABLE_SCHEMAS

NEXT_WEEK_FILTER = "visit_ts >= DATE '2018-05-28' AND visit_ts < DATE '2018-06-04'"
LAST_WEEK_FILTER = "visit_ts >= DATE '2018-05-21' AND visit_ts < DATE '2018-05-28'"

HELD_OUT_CONTACTS_SQL = f"""
WITH {FEATURES} SELECT contact_id, responded, days_visited_7d
FROM campaign_contacts JOIN features USING (user_id) WHERE sent_at >= DATE '2018-06-01'"""

ACTIVE_ACCOUNTS_SQL = f"""
WITH {ACCOUNTS}, {VISITS}
SELECT user_id, count(*) FILTER ({NEXT_WEEK_FILTER}) = 0, max(visit_ts) FILTER (visit_ts < DATE '2018-05-28') AS last_ts
FROM accounts JOIN visits USING (user_id) GROUP BY user_id HAVING last_ts >= DATE '2018-05-14'"""

WEEKLY_PAGELOADS_SQL = f"""
WITH {ACCOUNTS}, {VISITS}
SELECT user_id, count(*) FILTER (activity = 'pageload' AND {LAST_WEEK_FILTER}),
    count(*) FILTER (activity = 'pageload' AND {NEXT_WEEK_FILTER})
FROM accounts LEFT JOIN visits USING (user_id) GROUP BY user_id"""

HITS_TO_SCORE_SQL = """
SELECT log_id, lower(activity) = 'click' FROM visitor_logs
WHERE activity IS NULL OR (lower(activity) IN ('click', 'pageload') AND log_id % 10 = 0)"""

DAILY_PAGELOADS_SQL = f"""
WITH {VISITS},
daily AS (
    SELECT product_id, CAST(visit_ts AS DATE) AS day, count(*) AS loads FROM visits
    WHERE activity = 'pageload' AND product_id IS NOT NULL GROUP BY ALL
)
SELECT product_id, forecast_day, sum(loads * (day = forecast_day)::INT), sum(loads * (day = forecast_day - 7)::INT)
FROM daily, (SELECT DATE '2018-05-28' + CAST(range AS INT) AS forecast_day FROM range(7))
GROUP BY ALL HAVING bool_or(day BETWEEN DATE '2018-05-07' AND DATE '2018-05-27')"""


@pytest.fixture(params=["large_shop_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def result_of(spark, large_shop_dir, awkward_dir, empty_dir):
    model_jobs = [
        job for job in BATCH_JOBS.values() if job.__module__ == queries.__name__
    ]
    return run_queries_concurrently(
        spark, model_jobs, [large_shop_dir, awkward_dir, empty_dir]
    )


@pytest.fixture
def has_signal(data_dir, large_shop_dir):
    """Return whether the data has predictive signal. The random synthetic tables only support structural checks."""
    return data_dir == large_shop_dir


def roc_area(labels, scores):
    labels = np.array(labels, dtype=bool)
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        pd.Series(scores).rank()[labels].sum() - positives * (positives + 1) / 2
    ) / (positives * negatives)


def log_loss(labels, scores):
    return -np.mean(np.log(np.where(labels, scores, 1 - np.array(scores))))


def rmse(actual, predicted):
    return math.sqrt(
        np.mean((np.array(actual, dtype=float) - np.array(predicted, dtype=float)) ** 2)
    )


def collect_validated_probabilities(result_df, key_col, score_col, expected_rows):
    """Assert that the keys match ``expected_rows`` and all scores lie in (0, 1), then return scores in that order."""
    scores = collect_as_dict(result_df, key_col, score_col)
    assert scores.keys() == {row[0] for row in expected_rows}
    assert all(0 < score < 1 for score in scores.values())
    return [scores[row[0]] for row in expected_rows]


def test_response_propensity(result_of, data_dir, has_signal):
    contacts = fetch_sql_rows(data_dir, HELD_OUT_CONTACTS_SQL)
    scores = collect_validated_probabilities(
        result_of(queries.response_propensity, data_dir),
        "contact_id",
        "score",
        contacts,
    )
    if has_signal:
        labels, days_visited, scores = zip(
            *(
                (*row[1:], score)
                for row, score in zip(contacts, scores)
                if row[1] is not None
            )
        )
        assert roc_area(labels, scores) >= roc_area(labels, days_visited) - 0.01
        assert log_loss(labels, scores) <= 0.96 * log_loss(labels, np.mean(labels))


def test_churn_prediction(result_of, data_dir, has_signal):
    accounts = fetch_sql_rows(data_dir, ACTIVE_ACCOUNTS_SQL)
    scores = collect_validated_probabilities(
        result_of(queries.churn_prediction, data_dir),
        "user_id",
        "churn_score",
        accounts,
    )
    if has_signal:
        _, churned, last_visits = zip(*accounts)
        assert roc_area(churned, scores) >= 1 - roc_area(churned, last_visits)
        assert log_loss(churned, scores) <= 0.97 * log_loss(churned, np.mean(churned))


def test_next_week_pageloads(result_of, data_dir, has_signal):
    accounts = fetch_sql_rows(data_dir, WEEKLY_PAGELOADS_SQL)
    result_df = result_of(queries.next_week_pageloads, data_dir)
    rows_by_user = collect_as_dict(
        result_df, "user_id", "last_week_pageloads", "predicted_pageloads"
    )
    assert {user: row[0] for user, row in rows_by_user.items()} == {
        user: last_week for user, last_week, _ in accounts
    }
    assert all(0 <= predicted < math.inf for _, predicted in rows_by_user.values())
    if has_signal:
        last_week, predicted, actual = np.log1p(
            [(*rows_by_user[user], next_week) for user, _, next_week in accounts]
        ).T
        assert rmse(actual, predicted) <= 0.9 * rmse(actual, last_week)


def test_learned_activity_fill(result_of, data_dir, has_signal):
    hits = fetch_sql_rows(data_dir, HITS_TO_SCORE_SQL)
    result_df = result_of(queries.learned_activity_fill, data_dir)
    scores = collect_validated_probabilities(
        result_df, "log_id", "click_probability", hits
    )
    assert collect_as_dict(result_df, "log_id", "held_out") == {
        log_id: is_click is not None for log_id, is_click in hits
    }
    if has_signal:
        labels, scores = zip(
            *((row[1], score) for row, score in zip(hits, scores) if row[1] is not None)
        )
        assert log_loss(labels, scores) <= 0.9 * log_loss(labels, np.mean(labels))


def test_product_traffic_forecast(result_of, data_dir, has_signal):
    expected_rows = sorted(fetch_sql_rows(data_dir, DAILY_PAGELOADS_SQL))
    forecast_rows = sorted(
        result_of(queries.product_traffic_forecast, data_dir).collect()
    )
    assert [row[:2] for row in forecast_rows] == [
        expected[:2] for expected in expected_rows
    ]
    assert all(0 <= row.predicted_pageloads < math.inf for row in forecast_rows)
    if has_signal:
        _, _, actual, previous_week = zip(*expected_rows)
        assert rmse(
            actual, [row.predicted_pageloads for row in forecast_rows]
        ) <= 0.85 * rmse(actual, previous_week)


def test_outlier_date_does_not_add_zero_traffic_days_before_log_start(spark):
    days = [DEFAULT_PERIOD.end - timedelta(days_ago) for days_ago in range(1, 15)]
    constant_traffic = [
        (f"p{product}", day, 10) for product in range(30) for day in days
    ]
    counts_df = make_df(
        spark,
        "product_id string, day date, pageloads long",
        [*constant_traffic, ("p0", date(2018, 5, 1), 1)],
    )
    predicted = [
        row.predicted_pageloads
        for row in forecast_week(counts_df, DEFAULT_PERIOD).collect()
    ]
    # The tolerance allows for the outlier row, which still contributes one of its product's 141 pageloads.
    assert predicted == pytest.approx([10] * 30 * 7, rel=1 / 140)


def test_older_pageloads_affect_forecast_despite_many_newer_products(spark):
    def forecast_weekly_totals(day_offsets):
        high_traffic = [
            ("busy", DEFAULT_PERIOD.end - timedelta(days_ago), 5_000)
            for days_ago in day_offsets
        ]
        low_traffic = [
            (f"p{i}", DEFAULT_PERIOD.end - timedelta(days_ago), 1)
            for i in range(1_000)
            for days_ago in range(1, 8)
        ]
        counts_df = make_df(
            spark,
            "product_id string, day date, pageloads long",
            high_traffic + low_traffic,
        )
        return dict(
            forecast_week(counts_df, DEFAULT_PERIOD)
            .groupBy("product_id")
            .sum("predicted_pageloads")
            .collect()
        )

    baseline_totals = forecast_weekly_totals(range(8, 22))
    extended_totals = forecast_weekly_totals([*range(8, 22), *range(50, 57)])
    assert (
        extended_totals["busy"]
        > baseline_totals["busy"]
        > 1_000 * baseline_totals["p0"]
        > 0
    )


def test_account_rates_include_old_visits_and_are_robust_to_outlier_dates(spark):
    cutoff = DEFAULT_PERIOD.end
    visits = [
        (f"U{user}", days_ago) for user in range(200) for days_ago in range(1, 61)
    ] + [("once", 55), ("stray", 9_000)]
    daily_df = make_df(
        spark,
        "user_id string, visit_day date",
        [(user, cutoff - timedelta(days_ago)) for user, days_ago in visits],
    )
    daily_df = daily_df.selectExpr(
        "*",
        "1 AS visits",
        "1 AS pageloads",
        "cast(visit_day AS timestamp_ntz) AS last_ts",
    )
    rates = collect_as_dict(
        weekly_examples(daily_df.select("user_id").distinct(), daily_df, [cutoff]),
        "user_id",
        "day_rate",
    )
    assert (
        rates["U0"] == pytest.approx(1, abs=0.001)
        and rates["once"] > 0.005 > rates["stray"]
    )


def test_product_recommendations(result_of, data_dir, has_signal):
    pairs_sql = "SELECT DISTINCT user_id, product_id FROM {} AND user_id IS NOT NULL AND product_id IS NOT NULL"
    seen_pairs = set(
        fetch_sql_rows(
            data_dir, f"WITH {REPAIRED} {pairs_sql.format('repaired WHERE true')}"
        )
    )
    products_per_user = Counter(user for user, _ in seen_pairs)
    users_per_product = Counter(product for _, product in seen_pairs)
    recommendations = defaultdict(list)
    for row in sorted(result_of(queries.product_recommendations, data_dir).collect()):
        recommendations[row.user_id].append(row)
    assert recommendations.keys() <= products_per_user.keys()
    for user in products_per_user:
        products, scores = {row.product_id for row in recommendations[user]}, [
            row.score for row in recommendations[user]
        ]
        assert len(products) == min(
            10, len(users_per_product) - products_per_user[user]
        )
        assert [row.product_rank for row in recommendations[user]] == list(
            range(1, len(products) + 1)
        )
        assert all(
            product in users_per_product and (user, product) not in seen_pairs
            for product in products
        )
        assert scores == sorted(scores, reverse=True)
    if has_signal:
        held_out_pairs = set(
            fetch_sql_rows(
                data_dir,
                f"WITH {VISITS} {pairs_sql.format(f'visits WHERE {NEXT_WEEK_FILTER}')}",
            )
        )
        popularity_ranking = sorted(
            users_per_product,
            key=lambda product: (-users_per_product[product], product),
        )
        baseline_pairs = {
            (user, product)
            for user, count in products_per_user.items()
            for product in [
                product
                for product in popularity_ranking[: count + 10]
                if (user, product) not in seen_pairs
            ][:10]
        }
        recommended_pairs = {
            (user, row.product_id)
            for user, rows in recommendations.items()
            for row in rows
        }
        assert len(recommended_pairs & held_out_pairs) >= 1.1 * len(
            baseline_pairs & held_out_pairs
        )


def test_user_clusters(result_of, data_dir, has_signal):
    accounts = fetch_sql_rows(
        data_dir,
        f"WITH {FEATURES} SELECT user_id, {', '.join(COUNT_FEATURES)} FROM features",
    )
    clusters = collect_as_dict(
        result_of(queries.user_clusters, data_dir), "user_id", "cluster_id"
    )
    assert clusters.keys() == {user for user, *_ in accounts}
    if not accounts:
        return
    points = pd.DataFrame(np.log1p([counts for _, *counts in accounts]))
    labels = np.array([clusters[user] for user, *_ in accounts])
    assert set(labels) == set(range(5))
    distances = np.linalg.norm(
        points.values[:, None] - points.groupby(labels).mean().values, axis=2
    )
    assert np.mean(distances.argmin(axis=1) == labels) >= 0.99

    def compute_inertia(assignments):
        return (
            (points - points.groupby(assignments).transform("mean")) ** 2
        ).values.sum()

    if has_signal:
        assert compute_inertia(labels) <= 0.75 * compute_inertia(
            np.minimum([days_visited for _, days_visited, *_ in accounts], 4)
        )


@pytest.mark.parametrize("different", [1, 3, 5])
def test_up_to_k_distinct_points_get_separate_clusters(spark, tmp_path, different):
    rows = [(f"U{i}", 0, 0, max(0, different - 1 - i), 0) for i in range(200)]
    features_df = make_df(
        spark,
        ", ".join(["user_id string", *(f"{name} long" for name in COUNT_FEATURES)]),
        rows,
    )
    assert (
        len(
            set(
                collect_as_dict(
                    cluster_users(features_df, str(tmp_path)), "user_id", "cluster_id"
                ).values()
            )
        )
        == different
    )


def copy_tables_with_overrides(data_dir, output_dir, **sql_overrides):
    """Copy the tables in ``data_dir`` to ``output_dir``, replacing each overridden table with its query result."""
    with connect_duckdb(data_dir) as connection:
        relations = {
            name: connection.sql(sql_overrides.get(name, f"FROM {name}"))
            for name in TABLE_SCHEMAS
        }
        tables = {
            name: [dict(zip(relation.columns, row)) for row in relation.fetchall()]
            for name, relation in relations.items()
        }
    return write_tables(output_dir, **tables)


FUTURE_VISITS_REMOVED = {
    "visitor_logs": f"FROM visitor_logs WHERE ({REPORTED_TIME}) < DATE '2018-05-28'"
}
LATER_LABELS_FLIPPED = {"campaign_contacts": """SELECT * REPLACE (
        CASE WHEN sent_at >= DATE '2018-06-01' THEN 1 - responded ELSE responded END AS responded
    ) FROM campaign_contacts"""}
HELD_OUT_LABELS_SWAPPED = {"visitor_logs": """SELECT * REPLACE (
        CASE WHEN log_id % 10 <> 0 THEN activity WHEN lower(activity) = 'click' THEN 'pageload'
            WHEN lower(activity) = 'pageload' THEN 'click' ELSE activity END AS activity
    ) FROM visitor_logs"""}


@pytest.mark.parametrize(
    ("query", "alteration"),
    [
        (queries.churn_prediction, FUTURE_VISITS_REMOVED),
        (queries.next_week_pageloads, FUTURE_VISITS_REMOVED),
        (queries.product_traffic_forecast, FUTURE_VISITS_REMOVED),
        (queries.response_propensity, LATER_LABELS_FLIPPED),
        (queries.learned_activity_fill, HELD_OUT_LABELS_SWAPPED),
    ],
)
def test_predictions_have_no_target_leakage(
    spark, result_of, awkward_dir, tmp_path, query, alteration
):
    altered_dir = copy_tables_with_overrides(awkward_dir, tmp_path, **alteration)
    assert_same_rows(
        query(spark, altered_dir).collect(), result_of(query, awkward_dir).collect()
    )


def test_saved_model_reproduces_scores_and_has_quality_report(
    spark, awkward_dir, tmp_path
):
    shop = Shop(spark, awkward_dir)
    model_dir = str(tmp_path)
    features_df = shop.features()
    contacts_df = shop.table("campaign_contacts")
    scores = collect_as_dict(
        run_response_model(features_df, contacts_df, date(2018, 5, 25), model_dir),
        "contact_id",
        "score",
    )
    reloaded_scores = collect_as_dict(
        score_contacts(load_model(spark, model_dir), features_df, contacts_df),
        "contact_id",
        "score",
    )
    assert len(set(scores.values())) > 1 and scores.items() <= reloaded_scores.items()
    with open(
        f"{get_latest_complete_run_path(spark, f'{model_dir}/quality')}/quality.json"
    ) as report:
        assert json.load(report).keys() == {
            "cases",
            "roc_area",
            "log_loss",
            "constant_log_loss",
        }


def test_single_class_training_data_scores_every_contact_at_one_half(
    spark, awkward_dir, tmp_path
):
    shop = Shop(spark, awkward_dir)
    no_response_df = shop.table("campaign_contacts").where("responded = 0")
    scored_df = run_response_model(
        shop.features(), no_response_df, date(2018, 5, 25), str(tmp_path)
    )
    assert set(collect_as_dict(scored_df, "contact_id", "score").values()) == {0.5}
