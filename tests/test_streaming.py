import random
import threading
import time
import uuid
from datetime import datetime
from pathlib import Path
from urllib.parse import urlsplit

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallyloft import storage
from tallyloft.errors import LoadError
from tallyloft.sources.datasets import COLUMNS, SESSION_TABLES, read_table
from tallyloft.streaming import expected, flows, loads, queries, summaries
from tallyloft.streaming.cutoff import hourly_sessions_with_cutoff
from tallyloft.streaming.feeds import read_file_stream
from tallyloft.warehouse.tables import Table
from tests.awkward import generate_edge_case_tables, day, make_response_body
from tests.support import (
    ANSWER_SCHEMA,
    CHANNEL_SCHEMA,
    RESPONSE_SCHEMA,
    SESSION_TIME_SCHEMA,
    assert_matches_sql,
    assert_rows,
    run_duckdb,
    final_plan,
    collect_tuples,
)


class FileStreamSource:
    """A file-based streaming source for tests that reads one Parquet file per micro-batch."""

    def __init__(self, spark, frame, folder, columns):
        self.spark = spark
        self.frame = frame
        self.folder = folder
        self.columns = columns
        folder.mkdir()

    def deliver(self, rows):
        staging_path = self.folder / "_arriving"
        pq.write_table(self.frame(self.columns, rows).toArrow(), staging_path)
        staging_path.rename(self.folder / f"{uuid.uuid4().hex}.parquet")

    def feed(self):
        return read_file_stream(
            self.spark, str(self.folder), self.columns, files_per_batch=1
        )


@pytest.fixture
def inbox(spark, frame, tmp_path):
    return lambda columns: FileStreamSource(
        spark, frame, tmp_path / uuid.uuid4().hex, columns
    )


def make_timestamp(hour, minute=0):
    return datetime(2024, 3, 10, hour, minute)


def lose_the_cluster(*args, **kwargs):
    raise OSError("lost the cluster")


def to_local_path(folder):
    return Path(urlsplit(folder).path)


# Job name -> (flow builder, streamed tables, table that seeds the target, expected-result SQL).
JOBS = {
    "latest answers": (
        lambda read, target: loads.upsert_latest(
            read("nps"), target, ["id"], ["created_at"]
        ),
        ["nps"],
        "nps_replica",
        expected.LATEST_ANSWERS,
    ),
    "latest forecasts": (
        lambda read, target: loads.upsert_forecasts(read("forecast_responses"), target),
        ["forecast_responses"],
        "weather_forecast",
        expected.LATEST_FORECASTS,
    ),
    "staged files": (
        lambda read, target: loads.append_staged_files(
            read("nps_staged_files"), target, ANSWER_SCHEMA
        ),
        ["nps_staged_files"],
        None,
        expected.STAGED_ANSWERS,
    ),
    "matched sessions": (
        lambda read, target: loads.match_sessions(*read_visit_tables(read), target),
        ["user_session_channel", "session_timestamp"],
        None,
        expected.MATCHED_SESSIONS,
    ),
    "daily score": (
        lambda read, target: summaries.daily_nps(read("nps"), target),
        ["nps"],
        None,
        expected.DAILY_NPS,
    ),
    "hourly sessions": (
        lambda read, target: summaries.hourly_sessions(
            read("session_timestamp"), target
        ),
        ["session_timestamp"],
        None,
        expected.HOURLY_SESSIONS,
    ),
    "active users": (
        lambda read, target: summaries.monthly_active_users(
            *read_visit_tables(read), target
        ),
        ["session_timestamp"],
        None,
        expected.MONTHLY_ACTIVE_USERS,
    ),
    "first and last visits": (
        lambda read, target: summaries.first_last_channel(
            *read_visit_tables(read), target
        ),
        ["user_session_channel"],
        None,
        expected.FIRST_LAST_VISITS,
    ),
    "revenue": (
        lambda read, target: summaries.channel_revenue(
            *map(read, SESSION_TABLES), target
        ),
        ["session_transaction"],
        None,
        expected.CHANNEL_REVENUE,
    ),
}


def read_visit_tables(read):
    return read("user_session_channel"), read("session_timestamp")


@pytest.mark.parametrize("job", JOBS)
def test_results_are_unaffected_by_arrival_order_and_restart(
    spark, schema, inbox, awkward_dir, job
):
    build_flows, streamed_tables, seed_table, expected_sql = JOBS[job]
    sources = {name: inbox(COLUMNS[name]) for name in streamed_tables}
    target = schema.table("target")
    rows_by_table = generate_edge_case_tables(seed=1)
    if seed_table:
        target.publish(read_table(spark, awkward_dir, seed_table))

    def read_source(name):
        return (
            sources[name].feed()
            if name in sources
            else read_table(spark, awkward_dir, name)
        )

    for name in streamed_tables:
        random.Random(job).shuffle(rows_by_table[name])
    for offset in (0, 1):
        for name in streamed_tables:
            sources[name].deliver(rows_by_table[name][offset::2])
        build_flows(read_source, target).catch_up()
    result_df = target.read().drop("batch", "first_sessionid", "last_sessionid")
    assert_matches_sql(result_df, awkward_dir, expected_sql)


@pytest.fixture
def hourly(schema, inbox):
    """Return an hourly count table seeded with one session and a function to ingest more."""
    times = inbox(SESSION_TIME_SCHEMA)
    target = schema.table("hourly")

    def run(*session_ids, rebuild=False):
        if session_ids:
            times.deliver(
                [(session_id, make_timestamp(9)) for session_id in session_ids]
            )
        summaries.hourly_sessions(times.feed(), target).catch_up(rebuild=rebuild)

    run("a")
    return target, run


def test_failure_between_ingest_and_publish_loses_no_data(hourly, monkeypatch):
    target, run = hourly
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Table, "replace", lose_the_cluster)
        run("b")
    assert_rows(target.read(), [(make_timestamp(9), 1)])
    run()
    assert_rows(target.read(), [(make_timestamp(9), 2)])


def test_batch_replay_is_idempotent(hourly):
    target, run = hourly
    run("b")
    location = target.details()["location"]
    # Without its commit log entry, Spark treats the last batch as incomplete and replays it.
    for name in ("1", ".1.crc"):
        (to_local_path(target.folder("checkpoint")) / "commits" / name).unlink()
    run()
    assert target.details()["location"] == location
    run("b", "c")
    assert_rows(target.read(), [(make_timestamp(9), 3)])


def test_external_writes_are_overwritten_only_on_rebuild(hourly):
    target, run = hourly
    target.replace(target.read().withColumn("session_count", F.lit(99)))
    with pytest.raises(LoadError, match="rebuild"):
        run("b")
    assert_rows(target.read(), [(make_timestamp(9), 99)])
    run(rebuild=True)
    assert_rows(target.read(), [(make_timestamp(9), 2)])


def test_append_flow_does_not_truncate_existing_table(schema, frame, inbox):
    files = inbox("file_id BIGINT, body STRING")
    target = schema.table("answers")
    target.publish(frame(ANSWER_SCHEMA, [(1, make_timestamp(1), 9)]))
    files.deliver([(1, "7,,9")])
    with pytest.raises(LoadError, match="rebuild"):
        loads.append_staged_files(files.feed(), target, ANSWER_SCHEMA).catch_up()
    assert_rows(target.read(), [(1, make_timestamp(1), 9)])


def test_publish_reads_only_new_batches_regardless_of_log_length(
    schema, inbox, monkeypatch
):
    answers = inbox(ANSWER_SCHEMA)
    target = schema.table("answers")
    read_batch_ids = []
    target.create(ANSWER_SCHEMA)
    original_read_lines = storage.read_lines

    def spy_read_lines(spark, location):
        read_batch_ids.append(int(location.rpartition("/")[2]))
        return original_read_lines(spark, location)

    monkeypatch.setattr(storage, "read_lines", spy_read_lines)
    monkeypatch.setattr(flows, "BATCHES_PER_UPDATE", 6)
    for batch_ids in (range(12), range(12, 13), range(13, 14)):
        read_batch_ids.clear()
        for batch_id in batch_ids:
            answers.deliver([(batch_id, make_timestamp(1), 9)])
        loads.upsert_latest(answers.feed(), target, ["id"], ["created_at"]).catch_up()
        assert read_batch_ids == list(batch_ids)
    assert_rows(target.read().select("id"), zip(range(14)))


def test_unmatched_rows_survive_restarts_and_join_exactly_once(
    schema, frame, inbox, settings, monkeypatch
):
    channels = inbox(CHANNEL_SCHEMA)
    times = inbox(SESSION_TIME_SCHEMA)
    target = schema.table("visits")

    def run():
        loads.match_sessions(channels.feed(), times.feed(), target).catch_up()
        return target.read().select("userid", "ts")

    channels.deliver([(1, "s", "ads")])
    assert_rows(run(), [])
    times.deliver([("s", make_timestamp(1))])
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(flows, "replace_partitions", lose_the_cluster)
        run()
    for _ in range(2):
        assert_rows(run(), [(1, make_timestamp(1))])
    channels.deliver([(2, "s", "ads")])
    times.deliver([("s", make_timestamp(2))])
    assert_rows(
        run(),
        [(user_id, make_timestamp(hour)) for user_id in (1, 2) for hour in (1, 2)],
    )

    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    state_table = target.companion("waiting")
    new_df = frame(SESSION_TIME_SCHEMA, [("s", make_timestamp(3))])
    plan = final_plan(
        loads.find_matching_rows(state_table.read(), new_df, state_table.buckets())
    )
    assert "Bucketed: true" in plan and "Exchange" not in plan.partition("FileScan")[0]


def test_invalid_responses_are_reported_without_stopping_stream(schema, inbox):
    responses = inbox(RESPONSE_SCHEMA)
    target = schema.table("forecast")
    responses.deliver([(1, 5, make_timestamp(1), 200, "<html>")])
    responses.deliver(
        [(2, 5, make_timestamp(2), 200, make_response_body(day(0), day(1)))]
    )
    loads.upsert_forecasts(responses.feed(), target).catch_up()
    assert_rows(
        target.read().select("location_id", "created_date"), [(5, make_timestamp(2))]
    )
    assert_rows(
        target.companion("refused").read().drop("batch"),
        [(1, 5, make_timestamp(1), "bad_json")],
    )


def test_rejected_files_are_reported_without_stopping_stream(schema, inbox):
    files = inbox("file_id BIGINT, body STRING")
    target = schema.table("answers")
    for file in [(1, "not,an,answer"), (2, None), (3, "\n7,,9")]:
        files.deliver([file])
    loads.append_staged_files(files.feed(), target, ANSWER_SCHEMA).catch_up()
    assert_rows(target.read().drop("batch"), [(3, 2, 7, None, 9)])
    rejected_df = target.companion("refused").read().drop("batch")
    assert_rows(rejected_df, [(1, "id_invalid", 1), (2, "no_body", None)])


def test_follow_keeps_table_current_and_prunes_old_versions(spark, schema, inbox):
    answers = inbox(ANSWER_SCHEMA)
    target = schema.table("answers")
    stop_event = threading.Event()
    target.create(ANSWER_SCHEMA)
    flow = loads.upsert_latest(answers.feed(), target, ["id"], ["created_at"])
    stream_thread = threading.Thread(target=flow.follow, args=(0.2, stop_event))
    stream_thread.start()
    try:
        for hour in range(flows.RETAINED_VERSIONS + 1):
            answers.deliver([(1, make_timestamp(hour), hour)])
            deadline = time.monotonic() + 60
            while collect_tuples(target.read()) != [(1, make_timestamp(hour), hour)]:
                assert time.monotonic() < deadline
                time.sleep(0.1)
    finally:
        stop_event.set()
        stream_thread.join()
    assert not spark.streams.active
    assert len(storage.entries(spark, target.folder())) == flows.RETAINED_VERSIONS + 1


@pytest.mark.parametrize("restarting", [False, True])
def test_closed_window_is_final_and_late_rows_are_quarantined(
    spark, schema, inbox, restarting
):
    times = inbox(f"{SESSION_TIME_SCHEMA}, arrived_at TIMESTAMP_NTZ")
    target = schema.table("hourly")
    epoch_ts = datetime(1970, 1, 1)
    future_ts = datetime(2099, 1, 1)
    batches = [
        [
            ("a", make_timestamp(1)),
            ("a", make_timestamp(1)),
            ("b", make_timestamp(2, 59)),
            ("unset", epoch_ts),
            (None, make_timestamp(1)),
        ],
        [
            ("still in time", make_timestamp(1, 30)),
            ("a", make_timestamp(1)),
            ("c", make_timestamp(3)),
            ("ahead", future_ts),
        ],
        [
            ("late", make_timestamp(1, 40)),
            ("late too", make_timestamp(0)),
            ("d", make_timestamp(2)),
            ("e", make_timestamp(9)),
        ],
    ]
    for rows in batches:
        times.deliver([(*row, make_timestamp(9)) for row in rows])
        if restarting or rows is batches[-1]:
            hourly_sessions_with_cutoff(
                times.feed(), target, lateness_hours=1
            ).catch_up()

    closed_windows = [
        (epoch_ts, 0, 1),
        (make_timestamp(0), 0, 1),
        (make_timestamp(1), 2, 1),
        (make_timestamp(2), 2, 0),
        (make_timestamp(3), 1, 0),
    ]
    assert_rows(
        target.read(),
        [
            *((*window, True) for window in closed_windows),
            (make_timestamp(9), 1, 0, False),
        ],
    )
    assert_rows(
        target.companion("late").read().drop("batch"),
        [
            ("unset", epoch_ts),
            ("late", make_timestamp(1, 40)),
            ("late too", make_timestamp(0)),
        ],
    )
    assert_rows(target.companion("ahead").read().drop("batch"), [("ahead", future_ts)])
    state_df = spark.read.format("statestore").load(target.folder("checkpoint"))
    assert collect_tuples(state_df.select("key.sessionid")) == [("e",)]


def test_clock_skew_in_collector_feed_does_not_close_windows_early(spark, sample_dir):
    counts_by_hour = {
        row[0]: row[1:3]
        for row in collect_tuples(queries.stream_arrivals_cutoff(spark, sample_dir))
    }
    exact_counts = run_duckdb(
        sample_dir,
        """
        SELECT date_trunc('hour', ts), count(DISTINCT (sessionid, ts)), count(*)
        FROM session_arrivals WHERE sessionid IS NOT NULL AND ts <= arrived_at + INTERVAL 10 MINUTE
        GROUP BY ALL
        """,
    ).fetchall()
    assert counts_by_hour.keys() == {row[0] for row in exact_counts}
    assert all(
        counts_by_hour[hour][0] <= distinct <= sum(counts_by_hour[hour]) <= total
        for hour, distinct, total in exact_counts
    )
    assert sum(on_time for on_time, _ in counts_by_hour.values()) > 0.98 * sum(
        row[1] for row in exact_counts
    )
