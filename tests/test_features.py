"""Test each feature definition on a small hand-written set of users."""

from datetime import date

import pytest

from tests.support import make_hit, collect_as_dict, make_logs_df, make_users_df
from visitloom import Period, RunConfig, build_user_features

USERS = [
    ("U99", "2018-05-01 23:00:00-05:00", "A"),
    ("U99", "2018-05-20", "B"),
    ("U100", "2018-06-02", None),
    ("edges", "soon", None),
    ("ties", None, None),
    (None, "2018-01-01", "A"),
]
VISITS = [
    ("U99", "2018-05-22 01:00", "Old", "pageload", None),
    ("U99", "2018-05-22 02:00", "OLD", "PAGELOAD", None),
    ("U99", "2018-05-26 00:00", "new", "pageload", None),
    ("U99", "2018-05-27 00:00", "clicked", "click", "Windows"),
    ("U99", "2018-05-27 00:00", "clicked", "click", "windows"),
    ("edges", "2018-05-12 23:59:59.999999", "early", "pageload", "ios"),
    ("edges", "2018-05-13", "first", "click", "ios"),
    ("edges", "2018-05-20 23:59:59.999999", "first", "click", "ios"),
    ("edges", "2018-05-21", "first", "click", "ios"),
    ("edges", "2018-05-28", "late", "pageload", "ios"),
    ("ties", "2018-05-14", "a", "pageload", None),
    ("ties", "2018-05-15", "c", "pageload", "mac"),
    ("ties", "2018-05-15", "b", "pageload", "linux"),
    ("no account", "2018-05-22", "a", "pageload", "ios"),
    (None, "2018-05-22", "a", "pageload", "ios"),
]


def features(spark, config):
    hits = [
        make_hit(log_id, timestamp, user_id, user_id, *attributes)
        for log_id, (user_id, timestamp, *attributes) in enumerate(VISITS)
    ]
    return build_user_features(
        make_users_df(spark, USERS), make_logs_df(spark, hits), config
    )


@pytest.fixture(scope="module")
def rows(spark):
    return {row.user_id: row for row in features(spark, RunConfig()).collect()}


def test_returns_one_row_per_account_in_lexicographic_order(rows):
    assert list(rows) == ["U100", "U99", "edges", "ties"]


def test_account_without_visits_gets_default_values(rows):
    assert rows["U100"] == ("U100", 0, 0, -5, "Product101", None, "Product101", 0, 0)


def test_clicked_products_are_counted_but_not_ranked_and_top_os_can_be_null(rows):
    assert rows["U99"] == ("U99", 3, 3, 27, "old", None, "new", 3, 2)


def test_window_start_is_inclusive_and_recency_uses_full_period(rows):
    assert rows["edges"] == ("edges", 1, 1, None, "Product101", "ios", "early", 0, 1)


def test_ties_break_by_recency_then_lexicographic_order(rows):
    assert rows["ties"] == ("ties", 0, 3, None, "b", "linux", "b", 0, 0)


def test_config_controls_windows_default_product_and_account_age(spark):
    period = Period.parse("2018-05-20", "2018-05-27")
    config = RunConfig(
        period,
        as_of=date(2018, 5, 2),
        short_days=1,
        long_days=5,
        default_product="none",
    )
    result = collect_as_dict(
        features(spark, config),
        "user_id",
        "pageloads_7d",
        "user_vintage_days",
        "most_viewed_product_15d",
    )
    assert (result["U99"], result["ties"]) == ((1, 1, "old"), (0, None, "none"))


@pytest.mark.parametrize(
    ("start", "end"),
    [
        ("2018-5-7", "2018-05-28"),
        ("2018-02-30", "2018-05-28"),
        ("2018-05-28", "2018-05-07"),
        ("2018-05-14", "2018-05-28"),
    ],
)
def test_rejects_malformed_reversed_and_too_short_periods(start, end):
    with pytest.raises(ValueError):
        RunConfig(Period.parse(start, end))
