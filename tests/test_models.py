"""Each model is evaluated on held-out rows against a simple baseline."""

from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyloft.functions.dates import midnight
from tallyloft.models import conversion, names, queries, returning
from tallyloft.sources.datasets import read_table, read_session_tables
from tests.brute_force import area_under_curve, log_loss
from tests.support import assert_rows, run_duckdb, collect_tuples

LATER_VISITS_WITH_CHANNEL_RATE_SQL = """
    WITH visits AS (
        SELECT sessionid, userid, channel, ts, coalesce(bool_or(amount > 0), false) AS paid
        FROM user_session_channel JOIN session_timestamp USING (sessionid)
        LEFT JOIN session_transaction USING (sessionid)
        WHERE userid IS NOT NULL AND channel IS NOT NULL AND ts IS NOT NULL GROUP BY ALL
    ),
    past AS (SELECT channel, CAST(paid AS INT) AS paid FROM visits WHERE ts < '2024-05-01'),
    rates AS (SELECT channel, sum(paid) AS hits, count(*) AS tries FROM past GROUP BY ALL)
    SELECT visits.*,
           (coalesce(hits, 0) + 20 * (SELECT avg(paid) FROM past)) / (coalesce(tries, 0) + 20)
    FROM visits LEFT JOIN rates USING (channel) WHERE ts >= '2024-05-01'
"""
KNOWN_USERS_WITH_LAST_VISIT_SQL = """
    SELECT userid, bool_or(strftime(ts, '%Y-%m') = '2024-06'),
           epoch(max(ts) FILTER (ts < '2024-06-01')) AS last_visit
    FROM user_session_channel JOIN session_timestamp USING (sessionid)
    WHERE userid IS NOT NULL GROUP BY userid HAVING last_visit IS NOT NULL
"""
USER_METRICS_SQL = """
    SELECT userid, count(DISTINCT sessionid), count(DISTINCT channel), coalesce(max(revenue), 0)
    FROM user_session_channel LEFT JOIN (
        SELECT userid, sum(amount) AS revenue
        FROM (SELECT DISTINCT userid, sessionid FROM user_session_channel)
        JOIN session_transaction USING (sessionid) WHERE amount > 0 GROUP BY userid
    ) USING (userid)
    WHERE userid IS NOT NULL GROUP BY userid
"""


@pytest.fixture(params=["awkward_dir", "empty_dir"])
def odd_dir(request):
    return request.getfixturevalue(request.param)


def test_conversion_model_outperforms_channel_rate_baseline(spark, large_dir):
    *_, labels, probabilities = zip(
        *collect_tuples(queries.session_conversion_model(spark, large_dir))
    )
    *_, baseline_labels, channel_rates = zip(
        *run_duckdb(large_dir, LATER_VISITS_WITH_CHANNEL_RATE_SQL).fetchall()
    )
    assert log_loss(labels, probabilities) < 0.98 * log_loss(
        baseline_labels, channel_rates
    )


def test_conversion_model_scores_every_session_after_cutoff(spark, odd_dir):
    scored_df = queries.session_conversion_model(spark, odd_dir)
    expected = run_duckdb(odd_dir, LATER_VISITS_WITH_CHANNEL_RATE_SQL).fetchall()
    assert_rows(scored_df.drop("probability"), [row[:-1] for row in expected])
    assert all(0 < row[-1] < 1 for row in collect_tuples(scored_df))


def test_future_payments_do_not_leak_into_conversion_model(spark, sample_dir):
    channels_df, timestamps_df, payments_df = read_session_tables(spark, sample_dir)
    cutoff = date(2024, 5, 1)
    past_payments_df = payments_df.join(
        timestamps_df.filter(F.col("ts") < midnight(cutoff)), "sessionid", "semi"
    )
    full_data_scores_df, past_data_scores_df = (
        conversion.score_later_sessions(
            channels_df, timestamps_df, input_df, cutoff
        ).drop("paid")
        for input_df in (payments_df, past_payments_df)
    )
    assert_rows(past_data_scores_df, collect_tuples(full_data_scores_df))


def test_return_model_outperforms_recency_baseline(spark, large_dir):
    _, labels, probabilities = zip(
        *collect_tuples(queries.user_return_model(spark, large_dir))
    )
    _, baseline_labels, last_visits = zip(
        *run_duckdb(large_dir, KNOWN_USERS_WITH_LAST_VISIT_SQL).fetchall()
    )
    assert area_under_curve(labels, probabilities) > area_under_curve(
        baseline_labels, last_visits
    )


def test_return_model_scores_every_known_user(spark, odd_dir):
    scored_df = queries.user_return_model(spark, odd_dir)
    expected = run_duckdb(odd_dir, KNOWN_USERS_WITH_LAST_VISIT_SQL).fetchall()
    assert_rows(scored_df.drop("probability"), [row[:-1] for row in expected])
    assert all(0 <= row[-1] <= 1 for row in collect_tuples(scored_df))


def test_target_month_does_not_leak_into_return_model(spark, sample_dir):
    channels_df, timestamps_df, _ = read_session_tables(spark, sample_dir)
    target_month = date(2024, 6, 1)
    full_data_scores_df, past_data_scores_df = (
        returning.predict_returns(channels_df, input_df, target_month).drop("returned")
        for input_df in (
            timestamps_df,
            timestamps_df.filter(F.col("ts") < midnight(target_month)),
        )
    )
    assert_rows(past_data_scores_df, collect_tuples(full_data_scores_df))


def test_name_model_accuracy_is_comparable_to_suffix_baseline(spark, large_dir):
    predictions = {
        row[0]: row[1:]
        for row in collect_tuples(queries.name_gender_model(spark, large_dir))
    }
    labelled_rows = run_duckdb(
        large_dir,
        "FROM name_gender WHERE name IS NOT NULL AND gender IN ('F', 'M', 'Unisex')",
    ).fetchall()
    counts_by_suffix = defaultdict(Counter)
    for name, gender in labelled_rows:
        if not predictions[name][0]:
            counts_by_suffix[name[-2:]][gender] += 1
    held_out = [
        (name, gender) for name, gender in labelled_rows if predictions[name][0]
    ]
    accuracy = np.mean([predictions[name][1] == gender for name, gender in held_out])
    baseline_accuracy = np.mean(
        [
            max(names.LABELS, key=counts_by_suffix[name[-2:]].__getitem__) == gender
            for name, gender in held_out
        ]
    )
    assert len(held_out) > 500
    assert accuracy > max(baseline_accuracy - 0.005, 0.85)


def test_name_model_labels_every_name_once(spark, odd_dir):
    predictions_df = queries.name_gender_model(spark, odd_dir)
    distinct_names = run_duckdb(
        odd_dir, "SELECT DISTINCT name FROM name_gender WHERE name IS NOT NULL"
    )
    expected = [
        (name, sum(map(ord, name)) % 5 == 0) for (name,) in distinct_names.fetchall()
    ]
    assert_rows(predictions_df.drop("predicted_gender"), expected)
    assert {row[-1] for row in collect_tuples(predictions_df)} <= set(names.LABELS)


def test_held_out_labels_do_not_leak_into_name_model(spark, sample_dir):
    names_df = read_table(spark, sample_dir, "name_gender")
    relabelled_df = names_df.withColumn(
        "gender", F.when(names.is_held_out("name"), "Unisex").otherwise(F.col("gender"))
    )
    assert_rows(
        names.predict_name_genders(relabelled_df),
        collect_tuples(names.predict_name_genders(names_df)),
    )


@pytest.mark.parametrize("folder", ["sample_dir", "large_dir"])
def test_segments_have_lower_inertia_than_revenue_quintiles(spark, request, folder):
    rows = collect_tuples(queries.user_segments(spark, request.getfixturevalue(folder)))
    rows = np.array(sorted(rows, key=lambda row: (row[3], row[1], row[0])))
    features = np.log1p(rows[:, 1:4])
    segment_ids = rows[:, 4]

    def compute_inertia(clusters):
        return sum(
            ((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters
        )

    assert set(segment_ids) == set(range(5))
    clusters = [features[segment_ids == segment_id] for segment_id in range(5)]
    centroids = np.array([cluster.mean(axis=0) for cluster in clusters])
    nearest_centroid_ids = np.linalg.norm(features[:, None] - centroids, axis=2).argmin(
        axis=1
    )
    assert np.mean(nearest_centroid_ids == segment_ids) >= 0.99
    assert compute_inertia(clusters) < compute_inertia(np.array_split(features, 5))


def test_every_user_has_metrics_and_segment(spark, odd_dir):
    segments_df = queries.user_segments(spark, odd_dir)
    assert_rows(
        segments_df.drop("segment"), run_duckdb(odd_dir, USER_METRICS_SQL).fetchall()
    )
    assert {row[-1] for row in collect_tuples(segments_df)} <= set(range(5))
