from collections import defaultdict
from datetime import date, datetime

import pytest

from tallyloft.analytics import (
    attribution,
    engagement,
    journeys,
    nps,
    queries,
    revenue,
    traffic,
)
from tests.brute_force import components_by_search, rank_error, removal_probabilities
from tests.support import (
    ANSWER_SCHEMA,
    CHANNEL_SCHEMA,
    PAYMENT_SCHEMA,
    SESSION_TIME_SCHEMA,
    assert_rows,
    run_duckdb,
    collect_tuples,
)

SORTED_VISITS = """
    SELECT userid, channel, coalesce(bool_or(amount > 0), false)
    FROM user_session_channel JOIN session_timestamp USING (sessionid)
    LEFT JOIN session_transaction USING (sessionid)
    WHERE userid IS NOT NULL AND channel IS NOT NULL AND ts IS NOT NULL
    GROUP BY userid, ts, sessionid, channel ORDER BY userid, ts, sessionid, channel
"""


@pytest.fixture(scope="module")
def channels(frame):
    user_channels = zip([1, 1, 1, 2, 2, 3, 4], "ABCABAB")
    return frame(
        CHANNEL_SCHEMA,
        [
            (user, f"s{n}", channel)
            for n, (user, channel) in enumerate(user_channels, 1)
        ],
    )


@pytest.fixture(scope="module")
def times(frame):
    start_times = {
        "s1": datetime(2024, 1, 7, 10),
        "s2": datetime(2024, 2, 1, 10, 30),
        "s4": datetime(2024, 1, 7, 10, 15),
        "s5": datetime(2024, 1, 7, 10, 15),
        "s6": datetime(2024, 1, 31, 23, 59, 59),
        "s7": datetime(2024, 2, 10, 9),
    }
    return frame(SESSION_TIME_SCHEMA, start_times.items())


@pytest.fixture(scope="module")
def payments(frame):
    rows = [("s1", 100, False), ("s1", 50, True), ("s3", 20, False), ("s4", 0, False)]
    return frame(PAYMENT_SCHEMA, [*rows, ("s6", 30, None), ("s7", None, False)])


def test_monthly_revenue_is_sorted_and_null_without_paid_sessions(
    channels, times, payments
):
    assert collect_tuples(
        revenue.monthly_channel_revenue(channels, times, payments)
    ) == [
        ("2024-01", "A", 3, 2, 66.67, 180, 100),
        ("2024-01", "B", 1, 0, 0.0, None, None),
        ("2024-02", "B", 2, 0, 0.0, None, None),
    ]


def test_session_without_timestamp_is_dropped_or_sorted_last(channels, times):
    unaffected_rows = [(2, "A", "B"), (3, "A", "A"), (4, "B", "B")]
    assert_rows(
        attribution.first_last_channel(channels, times),
        [(1, "A", "B"), *unaffected_rows],
    )
    assert_rows(
        attribution.first_last_channel(channels, times, keep_untimed=True),
        [(1, "A", "C"), *unaffected_rows],
    )


def test_null_revenue_ranks_last(channels, payments):
    ranking_df = revenue.top_users_by_revenue(channels, payments)
    assert collect_tuples(ranking_df) == [(1, 170), (3, 30), (2, 0), (4, None)]


def test_activity_by_month_hour_and_weekday(channels, times):
    assert_rows(
        engagement.monthly_active_users(channels, times),
        [("2024-02", 2), ("2024-01", 3)],
    )
    assert_rows(traffic.peak_hour(times), [(10, 4)])
    assert_rows(traffic.peak_weekday_hour(times), [(0, 10, 3)])


def test_volume_band_lower_bound_is_inclusive(times):
    assert_rows(
        traffic.monthly_volume_band(times, low=2, high=4),
        [("2024-01", 4, ">= 4"), ("2024-02", 2, "2 and 4")],
    )


def test_sessions_can_be_filtered_by_user_id(channels, times):
    tied_ts = datetime(2024, 1, 7, 10, 15)
    assert_rows(
        attribution.user_session_sequence(channels, times, [2]),
        [(2, "s4", tied_ts, "A", 1, 2), (2, "s5", tied_ts, "B", 2, 1)],
    )
    assert_rows(
        attribution.user_session_touches(channels, times, [2]),
        [(2, tied_ts, "A", "A", "B"), (2, tied_ts, "B", "A", "B")],
    )
    assert_rows(attribution.user_session_touches(channels, times, []), [])


@pytest.mark.parametrize(
    ("scores", "expected"),
    [
        (list(enumerate([10, 9, 8, 7, 7, 6, 3, 0])), (8, 2, 3, -13)),
        ([(1, 10), (1, 2), (2, None)], (2, 1, 1, 0)),
        ([(None, 10)], (0, 0, 0, None)),
    ],
)
def test_daily_nps(frame, scores, expected):
    answers_df = frame(
        ANSWER_SCHEMA,
        [(respondent, datetime(2024, 1, 15, 9), score) for respondent, score in scores],
    )
    assert_rows(nps.daily_nps(answers_df), [(date(2024, 1, 15), *expected)])


def test_nps_category_changes_are_tracked_chronologically_per_respondent(frame):
    versions = [
        (1, 1, 10),
        (1, 2, 3),
        (1, 2, 8),
        (1, 3, 7),
        (2, 1, 9),
        (2, 2, 7),
        (3, 1, 0),
    ]
    answers_df = frame(
        ANSWER_SCHEMA,
        [
            (respondent, datetime(2024, 1, day), score)
            for respondent, day, score in versions
        ],
    )
    expected = [("promoter", "passive", 2), ("passive", "passive", 1)]
    assert_rows(nps.category_changes(answers_df), expected)


def test_removal_effects_match_per_channel_markov_solution(spark, data_dir):
    expected = removal_probabilities(run_duckdb(data_dir, SORTED_VISITS).fetchall())
    assert_rows(queries.channel_removal_attribution(spark, data_dir), expected)


def test_transitions_and_removal_effects_match_hand_computed_values(frame):
    visits = [(1, "a", "ads"), (1, "b", "mail"), (2, "c", "ads"), (3, "d", "mail")]
    times_df = frame(
        SESSION_TIME_SCHEMA,
        [(session, datetime(2024, 1, 1)) for _, session, _ in visits],
    )
    payments_df = frame(PAYMENT_SCHEMA, [("b", 5, None)])
    transitions_df = journeys.channel_steps(
        frame(CHANNEL_SCHEMA, visits), times_df, payments_df
    )
    assert_rows(
        transitions_df,
        [(None, "ads", 2, 0), (None, "mail", 1, 0), ("ads", "mail", 1, 1)],
    )
    assert_rows(
        journeys.removal_effects(transitions_df),
        [("ads", 1 / 3, 1 / 6), ("mail", 1 / 3, 0.0)],
    )


def test_user_growth_includes_month_where_all_users_churned(frame):
    visits = [(1, 1), (2, 1), (1, 3), (3, 3), (3, 4)]
    channels_df = frame(
        CHANNEL_SCHEMA, [(user, f"{user}-{month}", "ads") for user, month in visits]
    )
    times_df = frame(
        SESSION_TIME_SCHEMA,
        [(f"{user}-{month}", datetime(2024, month, 9)) for user, month in visits],
    )
    assert_rows(
        engagement.monthly_user_growth(channels_df, times_df),
        [
            ("2024-01", 2, 2, 0, 0, 0),
            ("2024-02", 0, 0, 0, 0, 2),
            ("2024-03", 2, 1, 0, 1, 0),
            ("2024-04", 1, 0, 1, 0, 1),
        ],
    )


def test_identity_groups_match_connected_components(spark, data_dir):
    rows = run_duckdb(
        data_dir, "SELECT userid, sessionid FROM user_session_channel"
    ).fetchall()
    rows = [(user, session) for user, session in rows if user is not None]
    user_by_session = {session: user for user, session in rows if session is not None}
    component_by_user = components_by_search(
        (user, user_by_session.get(session)) for user, session in rows
    )
    groups = defaultdict(set)
    for user, _ in rows:
        groups[component_by_user.get(user, user)].add(user)
    expected = [
        (user, group, len(users)) for group, users in groups.items() for user in users
    ]
    assert_rows(queries.user_identity_groups(spark, data_dir), expected)


@pytest.fixture(params=["large_dir", "awkward_dir"])
def sketched_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_active_users_are_within_three_percent(spark, sketched_dir):
    exact = run_duckdb(
        sketched_dir,
        """
        SELECT strftime(ts, '%Y-%m') AS month, channel, count(DISTINCT userid)
        FROM user_session_channel JOIN session_timestamp USING (sessionid)
        WHERE userid IS NOT NULL AND channel IS NOT NULL AND ts IS NOT NULL
        GROUP BY GROUPING SETS ((month, channel), (month))
        """,
    ).fetchall()
    actual = {
        row[:2]: row[2]
        for row in collect_tuples(queries.approx_active_users(spark, sketched_dir))
    }
    assert actual == {row[:2]: pytest.approx(row[2], rel=0.03, abs=1) for row in exact}


def test_finds_all_heavy_hitters_and_excludes_infrequent_users(spark, sketched_dir):
    exact = run_duckdb(
        sketched_dir,
        """
        SELECT channel, userid, count(*), sum(count(*)) OVER (PARTITION BY channel)
        FROM user_session_channel WHERE userid IS NOT NULL AND channel IS NOT NULL
        GROUP BY channel, userid
        """,
    ).fetchall()
    actual = {
        row[:2]: row[2:]
        for row in collect_tuples(queries.approx_heavy_users(spark, sketched_dir))
    }
    assert actual.keys() <= {row[:2] for row in exact}
    for channel, user, row_count, total in exact:
        if (channel, user) in actual:
            assert row_count >= 0.01 * total
            assert actual[channel, user] == (
                pytest.approx(row_count, abs=0.002 * total),
                total,
            )
        else:
            assert row_count < 0.02 * total


def test_approx_amount_quantiles_are_within_rank_error_bound(spark, sketched_dir):
    exact = run_duckdb(
        sketched_dir,
        """
        SELECT channel, list(amount) FROM user_session_channel
        JOIN session_transaction USING (sessionid) WHERE amount > 0 GROUP BY channel
        """,
    ).fetchall()
    weighted_amounts = {
        channel: [(amount, 1) for amount in amounts] for channel, amounts in exact
    }
    actual = collect_tuples(queries.approx_amount_quantiles(spark, sketched_dir))
    assert {row[0]: row[1] for row in actual} == {
        key: len(rows) for key, rows in weighted_amounts.items()
    }
    for channel, count, *estimates in actual:
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert (
                rank_error(weighted_amounts[channel], estimate, quantile)
                <= 0.002 * count + 1
            )


@pytest.mark.parametrize(
    "query",
    [
        queries.channel_removal_attribution,
        queries.user_identity_groups,
        queries.approx_active_users,
        queries.approx_heavy_users,
        queries.approx_amount_quantiles,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert_rows(query(spark, empty_dir), [])
