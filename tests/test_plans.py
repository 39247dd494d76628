from datetime import date, datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tallyloft.errors import (
    CheckFailedError,
    ExportExistsError,
    LoadError,
    MissingTableError,
)
from tallyloft.operators.conform import max_length
from tallyloft.plans import daily, forecasts, name_lists, queries, summaries, transforms
from tallyloft.plans import replication as replication_module
from tallyloft.plans.replication import Replication
from tallyloft.warehouse import loader
from tallyloft.warehouse.access import analyst_view
from tallyloft.warehouse.loader import LoadReport, get_rejected_inputs
from tallyloft.warehouse.tables import Table
from tests.awkward import day, make_response_body
from tests.brute_force import nulls_last
from tests.support import ANSWER_SCHEMA, RESPONSE_SCHEMA, assert_rows, collect_tuples

DOWNLOADS_SCHEMA = "file_id BIGINT, http_status INT, body STRING"


def january_date(day_of_month):
    return date(2024, 1, day_of_month)


def january_noon(day_of_month):
    return datetime(2024, 1, day_of_month, 12, 0, 0, 5)


SOURCE_ROWS = [
    (1, january_noon(1), 2),
    (1, january_noon(2), 10),
    (2, january_noon(2), None),
    (3, january_noon(5), 7),
    (None,) * 3,
]
EXISTING_ROWS = [(1, january_noon(1), 2), (9, january_noon(1), 8)]
EXPECTED_AFTER_DAY_TWO = [
    (1, january_noon(2), 10),
    (2, january_noon(2), None),
    (9, january_noon(1), 8),
]


@pytest.fixture
def replication(schema, frame, tmp_path):
    target = schema.table("answers")
    target.publish(frame(ANSWER_SCHEMA, EXISTING_ROWS))
    reordered_df = frame(ANSWER_SCHEMA, SOURCE_ROWS).select("score", "id", "created_at")
    return Replication(reordered_df, target, staging=str(tmp_path))


@pytest.fixture
def break_calls(monkeypatch):
    """Patch a function to fail on the given calls (1-based) and record its positional arguments."""

    def inject_failures(owner, name, fail_on):
        original, calls = getattr(owner, name), []

        def wrapper(*args, **kwargs):
            calls.append(args)
            if len(calls) in fail_on:
                raise OSError("lost the cluster")
            return original(*args, **kwargs)

        monkeypatch.setattr(owner, name, wrapper)
        return calls

    return inject_failures


def test_refresh_names_creates_table_and_reports_rejected_inputs(schema, frame):
    target = schema.table("names")
    files = [
        (1, 200, "name,gender\nAda,F\n,\n"),
        (2, 500, "oops\nBo,M"),
        (3, 200, "h\nCy,M\nDi"),
    ]
    assert name_lists.refresh_names(
        frame(DOWNLOADS_SCHEMA, files), target
    ) == LoadReport(2, 3, 2)
    assert [max_length(column) for column in target.columns()] == [32, 8]
    assert_rows(
        get_rejected_inputs(target), [(2, "no_body", None), (3, "field_count", 3)]
    )

    with pytest.raises(LoadError):
        name_lists.refresh_names(frame(DOWNLOADS_SCHEMA, files[1:]), target)
    assert_rows(target.read(), [("Ada", "F"), ("", "")])


def test_refresh_forecasts_uses_latest_valid_response_even_if_empty(schema, frame):
    target = schema.table("forecast")
    valid_body = make_response_body(day(0), day(1))
    responses = [
        (1, 1, january_noon(1), 200, valid_body),
        (2, 1, january_noon(2), 200, make_response_body(day(0))),
    ]
    responses += [
        (3, 2, january_noon(1), 200, valid_body),
        (4, 2, january_noon(2), 503, valid_body),
    ]
    expected = [(2, january_date(3), 1.5, -1.0, 3.0, january_noon(1))]
    forecasts.refresh_forecasts(frame(RESPONSE_SCHEMA, responses), target, "Asia/Seoul")
    assert_rows(target.read(), expected)
    assert_rows(get_rejected_inputs(target), [(4, 2, "fetch_failed")])

    with pytest.raises(LoadError):
        forecasts.refresh_forecasts(frame(RESPONSE_SCHEMA, responses[3:]), target)
    assert_rows(target.read(), expected)


def test_upsert_forecasts_preserves_table_schema(schema, frame):
    target = schema.table("forecast")
    target.create(f"{forecasts.FORECAST_COLUMNS}, unit VARCHAR(1) DEFAULT 'C'")
    original_columns = target.columns()
    for _ in range(2):
        responses_df = frame(
            RESPONSE_SCHEMA,
            [(1, 1, january_noon(1), 200, make_response_body(day(0), day(1)))],
        )
        forecasts.upsert_forecasts(responses_df, target)
    assert_rows(
        target.read(), [(1, january_date(2), 1.5, -1.0, 3.0, january_noon(1), "C")]
    )
    assert target.columns() == original_columns


@pytest.mark.parametrize(
    "transform",
    [
        lambda df: df.select("absent"),
        lambda df: df.withColumn("id", F.raise_error("stop").cast("long")),
    ],
)
def test_failed_transform_preserves_existing_rows(replication, transform):
    with pytest.raises(PySparkException):
        transforms.refresh_with_transform(
            replication.source, transform, replication.target
        )
    assert_rows(replication.target.read(), EXISTING_ROWS)


@pytest.mark.parametrize(
    ("owner", "step"),
    [(replication_module, "write_csv"), (Table, "replace"), (loader, "expose")],
)
def test_replication_retry_is_idempotent_after_failure_at_any_step(
    replication, break_calls, tmp_path, owner, step
):
    break_calls(owner, step, fail_on={1})
    with pytest.raises(OSError):
        replication.days(january_date(2))
    replication.days(january_date(2))
    assert_rows(analyst_view(replication.target).read(), EXPECTED_AFTER_DAY_TWO)
    assert list(tmp_path.iterdir()) == []


def test_stale_staging_files_are_skipped_or_raise_when_disallowed(
    replication, frame, tmp_path
):
    frame(ANSWER_SCHEMA, [(66, january_noon(2), 6)]).write.csv(
        str(tmp_path / "staged-abc")
    )
    strict_replication = Replication(
        replication.source,
        replication.target,
        staging=str(tmp_path),
        allow_leftovers=False,
    )
    with pytest.raises(ExportExistsError):
        strict_replication.snapshot()
    assert_rows(replication.target.read(), EXISTING_ROWS)
    assert replication.snapshot().leftovers == (str(tmp_path / "staged-abc"),)
    assert_rows(replication.target.read(), SOURCE_ROWS)


def test_repair_rewrites_only_mismatched_partitions(schema, frame):
    existing_rows = [
        (1, january_noon(1), 2),
        (2, january_noon(2), None),
        (9, january_noon(3), 8),
        (4, january_noon(4), 1),
        (8, None, 1),
    ]
    target = schema.table("answers")
    target.create(f"{ANSWER_SCHEMA}, day DATE", partitioned_by="day")
    Replication(frame(ANSWER_SCHEMA, existing_rows), target).snapshot()

    def get_partition_files():
        return set(collect_tuples(target.read().select("day", F.input_file_name())))

    files_before = get_partition_files()
    replication = Replication(frame(ANSWER_SCHEMA, SOURCE_ROWS), target)
    assert replication.repair(january_date(4)) == [
        None,
        january_date(2),
        january_date(3),
    ]
    assert_rows(
        target.read().drop("day"),
        [*SOURCE_ROWS[:3], (4, january_noon(4), 1), (None,) * 3],
    )
    assert {partition for partition, _ in files_before & get_partition_files()} == {
        january_date(1),
        january_date(4),
    }
    assert replication.repair(january_date(4)) == []


def test_replication_raises_on_missing_target_table(replication, schema):
    with pytest.raises(MissingTableError):
        Replication(replication.source, schema.table("absent")).days(january_date(2))


def test_backfill_resumes_from_pending_dates(replication, break_calls):
    load_calls = break_calls(Replication, "days", fail_on={3})
    assert replication.backfill(january_date(2), january_date(3), 1, max_loads=1) == [
        january_date(3)
    ]
    with pytest.raises(OSError):
        replication.backfill(january_date(1), january_date(5), days_per_load=2)
    for _ in range(2):
        assert (
            replication.backfill(january_date(1), january_date(5), days_per_load=2)
            == []
        )
    requested_ranges = [(start.day, end.day) for _, start, end in load_calls]
    assert requested_ranges == [(2, 2), (1, 1), (3, 4), (3, 4), (5, 5)]
    assert_rows(
        replication.target.read(), [*EXPECTED_AFTER_DAY_TWO, (3, january_noon(5), 7)]
    )


def test_daily_pipeline_retries_each_step_once(replication, schema, break_calls):
    load_calls = break_calls(Replication, "days", fail_on={1})
    publish_calls = break_calls(daily, "publish_nps_summary", fail_on={1})
    daily.run_nps_day(
        replication, schema.table("summary"), january_date(2), retry_pause=0
    )
    assert (len(load_calls), len(publish_calls)) == (2, 2)
    assert_rows(schema.table("summary").read(), [(january_date(2), 2, 1, 0, 50)])


def test_daily_pipeline_aborts_when_retries_are_exhausted(
    replication, schema, break_calls
):
    load_calls = break_calls(Replication, "days", fail_on={1, 2, 3})
    with pytest.raises(OSError):
        daily.run_nps_day(
            replication, schema.table("summary"), january_date(1), retry_pause=0
        )
    assert len(load_calls) == 2
    assert not schema.table("summary").exists()


def test_date_without_answers_preserves_existing_summary(replication, schema):
    summary = schema.table("summary")
    for day_of_month in (1, 2):
        summaries.publish_nps_summary(
            replication.source, summary, january_date(day_of_month)
        )
    with pytest.raises(CheckFailedError, match="summary"):
        summaries.publish_nps_summary(replication.source, summary, january_date(3))
    assert_rows(summary.read(), [(january_date(2), 2, 1, 0, 50)])


def test_dates_without_answers_are_reported_and_keep_their_score(
    replication, schema, frame
):
    history = schema.table("history")
    summaries.store_nps_history(
        frame(ANSWER_SCHEMA, [(1, january_noon(n), 0) for n in (1, 2, 3)]), history
    )
    empty_dates = summaries.refresh_nps_history(
        replication.source, history, january_date(2), january_date(4)
    )
    assert empty_dates == [january_date(3), january_date(4)]
    assert_rows(
        history.read().select("ymd", "nps"),
        [(january_date(1), -100), (january_date(2), 50), (january_date(3), -100)],
    )


def test_copy_tables_overwrites_existing_copies(schema, frame):
    for rows in (EXISTING_ROWS, SOURCE_ROWS):
        (copy_df,) = summaries.copy_tables(
            {"answers": frame(ANSWER_SCHEMA, rows)}, schema
        )
    assert_rows(copy_df, SOURCE_ROWS)


def test_monthly_reports_are_sorted(spark, awkward_dir):
    revenue_keys = [
        row[:2]
        for row in collect_tuples(queries.monthly_channel_revenue(spark, awkward_dir))
    ]
    assert revenue_keys == sorted(revenue_keys, key=nulls_last)
    *months, null_month = [
        row[0]
        for row in collect_tuples(queries.monthly_active_users(spark, awkward_dir))
    ]
    assert months == sorted(months, reverse=True) and null_month is None
