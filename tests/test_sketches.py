"""Check that sketch estimates are within their documented error bounds of the exact results."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import timedelta
from itertools import combinations

import pytest

from tests.support import make_hit, collect_as_dict, fetch_sql_rows, make_visits_df
from visitloom.analytics import queries
from visitloom.analytics.sketches import gap_quantiles
from visitloom.operators.sql import VISITS


@pytest.fixture(params=["large_shop_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def distinct_values_by_key(data_dir, key_expr, value_expr):
    """Return the distinct non-null values of `value_expr` for each non-null `key_expr` in the normalized visits."""
    values_by_key = defaultdict(set)
    for key, value in fetch_sql_rows(
        data_dir, f"WITH {VISITS} SELECT DISTINCT {key_expr}, {value_expr} FROM visits"
    ):
        if key is not None and value is not None:
            values_by_key[key].add(value)
    return values_by_key


def is_close(estimate, exact, of=None):
    return abs(estimate - exact) <= max(2, 0.05 * (exact if of is None else of))


def test_product_reach(spark, data_dir):
    exact = fetch_sql_rows(
        data_dir,
        """SELECT lower(product_id), count(*), count(DISTINCT web_client_id), count(DISTINCT user_id)
        FROM visitor_logs WHERE product_id IS NOT NULL GROUP BY 1""",
    )
    reach = collect_as_dict(
        queries.approx_product_reach(spark, data_dir),
        "product_id",
        "hits",
        "approx_clients",
        "approx_users",
    )
    assert len(reach) == len(exact)
    for product, hits, *counts in exact:
        assert reach[product][0] == hits
        for estimate, count in zip(reach[product][1:], counts):
            assert is_close(estimate, count) and (estimate == 0) == (count == 0)


def test_rolling_reach(spark, data_dir):
    clients = distinct_values_by_key(
        data_dir, "CAST(visit_ts AS DATE)", "web_client_id"
    )
    reach = collect_as_dict(
        queries.approx_rolling_reach(spark, data_dir),
        "visit_day",
        "clients_1d",
        "clients_7d",
        "clients_15d",
    )
    assert reach.keys() == clients.keys()
    for day, estimates in reach.items():
        for window_days, estimate in zip((1, 7, 15), estimates):
            window = (
                clients.get(day - timedelta(offset), ())
                for offset in range(window_days)
            )
            assert is_close(estimate, len(set().union(*window)))


def test_audience_overlap(spark, data_dir):
    users = distinct_values_by_key(data_dir, "os", "user_id")
    rows = queries.approx_audience_overlap(spark, data_dir).collect()
    assert sorted((row.os_a, row.os_b) for row in rows) == list(
        combinations(sorted(users), 2)
    )
    for row in rows:
        union_size = len(users[row.os_a] | users[row.os_b])
        overlap_size = len(users[row.os_a] & users[row.os_b])
        assert is_close(row.approx_either, union_size) and is_close(
            row.approx_both, overlap_size, of=union_size
        )
        assert 0 <= row.approx_both <= row.approx_either


def test_gap_quantiles(spark, data_dir):
    gaps = dict(
        fetch_sql_rows(
            data_dir,
            f"""WITH {VISITS} SELECT os, list(gap ORDER BY gap) FROM (
                SELECT os, epoch_us(visit_ts)
                    - lag(epoch_us(visit_ts)) OVER (PARTITION BY web_client_id ORDER BY visit_ts, log_id) AS gap
                FROM visits WHERE web_client_id IS NOT NULL AND visit_ts IS NOT NULL
            ) WHERE gap IS NOT NULL GROUP BY os""",
        )
    )
    rows = queries.approx_gap_quantiles(spark, data_dir).collect()
    assert len(rows) == len({(row.os, row.percentile) for row in rows}) == 5 * len(gaps)
    for row in rows:
        sorted_gaps = gaps[row.os]
        min_rank = bisect_left(sorted_gaps, row.gap_us) + 1
        max_rank = bisect_right(sorted_gaps, row.gap_us)
        target_rank = row.percentile * len(sorted_gaps) / 100
        tolerance = 0.001 * len(sorted_gaps) + 1
        assert row.gaps == len(sorted_gaps) and min_rank <= max_rank
        assert min_rank - tolerance <= target_rank <= max_rank + tolerance


def test_heavy_keys(spark, data_dir):
    rows = queries.approx_heavy_keys(spark, data_dir).collect()
    for column in ("web_client_id", "user_id", "product_id"):
        count_sql = f"WITH {VISITS} SELECT {column}, count(*) FROM visits WHERE {column} IS NOT NULL GROUP BY 1"
        exact = dict(fetch_sql_rows(data_dir, count_sql))
        total = sum(exact.values())
        estimates = {
            row.key_value: row.approx_rows for row in rows if row.column_name == column
        }
        assert {
            value for value, count in exact.items() if count >= 0.005 * total
        } <= estimates.keys()
        for value, estimate in estimates.items():
            assert (
                exact[value] >= 0.004 * total
                and abs(estimate - exact[value]) <= 0.001 * total
            )


def test_very_large_gap_keeps_microsecond_precision(spark):
    hits = [
        make_hit(1, "2018-05-10 10:00:00.000002"),
        make_hit(2, "9999-12-31 23:59:59.999999", os=None),
    ]
    assert {
        row.gap_us for row in gap_quantiles(make_visits_df(spark, hits)).collect()
    } == {251_876_354_399_999_997}
