"""Tests for the physical plan properties the library relies on for large, skewed data."""

import re
from collections import Counter
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyloft.analytics import (
    attribution,
    engagement,
    journeys,
    queries,
    revenue,
    sessions,
    sketches,
)
from tallyloft.functions.dates import midnight
from tallyloft.models import conversion
from tallyloft.operators import sequence
from tallyloft.operators.joins import salted_lookup_join
from tallyloft.operators.latest import keep_latest
from tallyloft.operators.sequence import number_rows
from tallyloft.quality import consistency
from tallyloft.quality import queries as quality
from tallyloft.sources import csv_bodies
from tallyloft.streaming.sightings import deduplicate_stream
from tallyloft.warehouse import queries as warehouse
from tests.support import (
    ANSWER_SCHEMA,
    PAYMENT_SCHEMA,
    assert_rows,
    final_plan,
    collect_tuples,
)

ROW_COUNT = 300_000
HOT_KEY_ROW_COUNT = ROW_COUNT // 3
# Lower Spark's size thresholds so that the small test dataset is planned like a large table.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "64",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "10k",
}


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def get_max_partition_fraction(df):
    sizes = [
        size for _, size in collect_tuples(df.groupBy(F.spark_partition_id()).count())
    ]
    return max(sizes) / sum(sizes)


@pytest.fixture
def hot_session(spark, settings):
    """Return channel, timestamp and payment DataFrames, each with 1/3 of its rows in one session."""
    settings(LARGE_SCALE_CONF)
    session_id = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).cast("string")
    df = spark.range(ROW_COUNT, numPartitions=8).withColumn("sessionid", session_id)
    return (
        df.select(
            F.col("id").alias("userid"), "sessionid", F.lit("ads").alias("channel")
        ),
        df.select("sessionid", midnight(date(2024, 1, 1)).alias("ts")),
        df.select(
            "sessionid", F.lit(1).alias("amount"), F.lit(False).alias("refunded")
        ),
    )


def test_hot_session_is_counted_without_join_fanout(hot_session):
    total = HOT_KEY_ROW_COUNT**3 + ROW_COUNT - HOT_KEY_ROW_COUNT
    report_df = revenue.monthly_channel_revenue(*hot_session)
    assert_rows(
        report_df, [("2024-01", "ads", ROW_COUNT, ROW_COUNT, 100.0, total, total)]
    )
    assert (
        sessions.session_facts(*hot_session).count()
        == ROW_COUNT - HOT_KEY_ROW_COUNT + 1
    )
    assert_rows(
        consistency.check_session_integrity(*hot_session).select("multiplied_sessions"),
        [(1,)],
    )


def test_revenue_report_aggregates_timestamps_and_payments_in_one_shuffle(hot_session):
    plan = get_physical_plan(revenue.monthly_channel_revenue(*hot_session))
    assert (plan.count("Exchange"), plan.count("Join")) == (6, 1)


def test_session_month_counts_are_exact_at_high_cardinality(spark, frame):
    times_df = spark.range(30_000, numPartitions=4).selectExpr(
        "'s' AS sessionid",
        "CAST(add_months(DATE '1600-01-01', id % 20000) AS TIMESTAMP_NTZ) AS ts",
    )
    result_df = sessions.session_months_with_revenue(
        times_df, frame(PAYMENT_SCHEMA, [("s", 5, False)])
    )
    expected = collect_tuples(sessions.session_months(times_df))
    assert_rows(result_df.select("sessionid", "month", "copies"), expected)


@pytest.mark.parametrize(
    "report",
    [
        revenue.monthly_channel_revenue,
        revenue.top_users_per_channel_month,
        lambda channels, times, payments: revenue.top_users_by_revenue(
            channels, payments
        ),
        lambda channels, times, payments: engagement.monthly_active_users(
            channels, times
        ),
        lambda channels, times, payments: engagement.cohort_retention(channels, times),
        lambda channels, times, payments: sketches.daily_user_sketches(channels, times),
        attribution.touch_revenue_attribution,
    ],
)
def test_hot_session_triggers_skew_join(hot_session, report):
    assert "skew=true" in final_plan(report(*hot_session))


@pytest.mark.parametrize("hot_table", ["channels", "times"])
@pytest.mark.parametrize(
    ("module", "report"),
    [
        (
            sequence,
            lambda channels, times, _: attribution.user_session_sequence(
                channels, times
            ),
        ),
        (sequence, journeys.channel_steps),
        (
            conversion,
            lambda *tables: conversion.score_later_sessions(*tables, date(2024, 1, 2)),
        ),
    ],
)
def test_joins_distribute_distinct_hot_session_visits_across_tasks(
    spark, settings, monkeypatch, hot_table, module, report
):
    settings(LARGE_SCALE_CONF)
    base_df = spark.range(ROW_COUNT, numPartitions=8)
    skewed_df = base_df.selectExpr("id", "string(if(id % 3 = 0, 0, id)) AS sessionid")
    uniform_df = base_df.selectExpr("id", "string(id) AS sessionid")
    channels_df, times_df = (
        skewed_df if name == hot_table else uniform_df for name in ("channels", "times")
    )

    def capture_joined_df(df, *_):
        raise StopIteration(df)

    function_name = "_slice" if module is sequence else "materialize"
    monkeypatch.setattr(module, function_name, capture_joined_df)
    with pytest.raises(StopIteration) as exc_info:
        report(
            channels_df.selectExpr("id AS userid", "sessionid", "'ads' AS channel"),
            times_df.selectExpr(
                "sessionid", "CAST(timestamp_seconds(id) AS TIMESTAMP_NTZ) AS ts"
            ),
            uniform_df.selectExpr("sessionid", "id % 2 AS amount"),
        )
    visits_df = exc_info.value.value
    joins = re.findall(r"\w+Join\S*", final_plan(visits_df))
    assert all(
        "skew=true" in join for join in (joins if hot_table == "times" else joins[:1])
    )
    partition_ids = (
        visits_df.withColumn("task", F.spark_partition_id())
        .toArrow()["task"]
        .to_pylist()
    )
    assert max(Counter(partition_ids).values()) < 0.2 * len(partition_ids)


@pytest.mark.parametrize("hot_user", ["77", "NULL"])
def test_salted_join_distributes_hot_user_without_aqe(spark, settings, hot_user):
    settings(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    visits_df = spark.range(30_000).selectExpr(
        f"if(id % 3 = 0, {hot_user}, id) AS userid", "id"
    )
    joined_df = salted_lookup_join(
        visits_df, visits_df.groupBy("userid").count(), "userid", visits_df
    )
    assert get_max_partition_fraction(joined_df) < 0.2
    assert_rows(
        joined_df.agg(F.count("count"), F.count_distinct("id")), [(30_000, 30_000)]
    )


@pytest.mark.parametrize("time", ["id", "0"])
def test_number_rows_distributes_large_group_even_with_identical_rows(
    spark, settings, time
):
    settings(LARGE_SCALE_CONF)
    df = spark.range(ROW_COUNT).selectExpr("77 AS userid", f"{time} AS time")
    numbered_df = number_rows(df, "userid", ["time"], copies_per_run=1000)
    assert get_max_partition_fraction(numbered_df) < 0.2
    stats_df = numbered_df.agg(F.min("seq"), F.max("seq"), F.count_distinct("seq"))
    assert_rows(stats_df, [(1, ROW_COUNT, ROW_COUNT)])


def test_keep_latest_partially_aggregates_before_single_shuffle(spark):
    df = spark.range(100).selectExpr("id % 3 AS key", "id AS version")
    map_side, reduce_side = get_physical_plan(
        keep_latest(df, ["key"], ["version"])
    ).split("Exchange")[::-1]
    assert "partial_max" in map_side and "Window" not in reduce_side


def test_deduplicate_stream_preserves_values(frame):
    rows = [
        (None, None, None),
        ("", 2**62, datetime(2024, 3, 10, 2, 30, 0, 1)),
        ("", None, None),
    ]
    assert_rows(
        deduplicate_stream(frame("a STRING, b BIGINT, c TIMESTAMP_NTZ", rows * 50)),
        rows,
    )


def test_top_n_limit_is_applied_before_shuffle(spark, sample_dir):
    plan = get_physical_plan(queries.top_users_per_channel_month(spark, sample_dir))
    assert re.search(r"WindowGroupLimit.*Partial", plan)
    assert "TakeOrderedAndProject" in get_physical_plan(
        queries.top_users_by_revenue(spark, sample_dir)
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, settings, sample_dir):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    daily_plan = get_physical_plan(warehouse.parameterized_sql(spark, sample_dir))
    assert re.search(
        r"PushedFilters.*GreaterThanOrEqual\(created_at.*LessThan\(created_at",
        daily_plan,
    )
    assert "ReadSchema: struct<created_at:timestamp_ntz>" in daily_plan
    channel_plan = get_physical_plan(queries.listed_channel_sessions(spark, sample_dir))
    assert re.search(r"PushedFilters.*IsNotNull\(userid\).*In\(channel", channel_plan)


@pytest.mark.parametrize(
    "query",
    [
        queries.first_purchase_lag,
        queries.attribution_tie_audit,
        queries.forecast_revision_by_lead,
    ],
)
def test_self_join_with_aggregate_reuses_exchange(spark, sample_dir, query):
    assert "ReusedExchange" in final_plan(query(spark, sample_dir))


@pytest.mark.parametrize(
    "query",
    [
        queries.month_channel_grid,
        queries.rolling_active_users,
        queries.shared_session_pairs,
        queries.user_session_touches,
        quality.check_csv_lines,
        quality.check_forecast_responses,
    ],
)
def test_plan_has_no_cartesian_product_nested_loop_or_python_udf(
    spark, sample_dir, query
):
    assert not re.search(
        "Cartesian|NestedLoop|Python|MapIn", get_physical_plan(query(spark, sample_dir))
    )


def test_each_csv_line_is_split_once(spark, sample_dir):
    assert (
        get_physical_plan(quality.check_csv_lines(spark, sample_dir)).count(
            "split(line"
        )
        == 1
    )


def test_load_and_intake_report_do_not_reparse_csv_bodies(frame):
    files_df = frame("file_id BIGINT, body STRING", [(1, "7,,9"), (2, "not an answer")])
    batch = csv_bodies.csv_body_source(files_df)(StructType.fromDDL(ANSWER_SCHEMA))
    assert "split" not in get_physical_plan(batch.rows) + get_physical_plan(
        batch.intake
    )
