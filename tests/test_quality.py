from datetime import date, datetime, timedelta

import pytest

from tallyloft.errors import CheckFailedError
from tallyloft.quality import checks, consistency, gates, queries
from tests.support import assert_rows, run_duckdb, collect_tuples

EVENTS_SCHEMA = "id INT, note STRING, at TIMESTAMP_NTZ"
TODAY = datetime(2024, 1, 15)
YESTERDAY = datetime(2024, 1, 14, 23, 59)


def test_column_counts_reports_total_non_null_and_distinct(frame):
    df = frame("value INT", [(value,) for value in (None, 1, 1, 0, 0, 4, 3)])
    assert_rows(checks.column_counts(df), [("value", 7, 6, 4)])


def test_duplicate_count_treats_nulls_as_equal_and_distinct_from_empty_string(frame):
    df = frame("word STRING", [(None,), (None,), ("",)])
    assert_rows(checks.count_duplicate_rows(df), [(3, 2, 1, False)])


def test_key_uniqueness_breaks_ties_by_smallest_numeric_key(frame):
    df = frame("id INT", [(10,), (9,), (None,)] * 2)
    assert_rows(checks.key_uniqueness(df, ["id"]), [("9", 2, 3, False)])


def test_key_uniqueness_supports_composite_keys(frame):
    df = frame("a INT, b INT", [(1, 1), (1, 2), (1, 2)])
    assert_rows(checks.key_uniqueness(df, ["a", "b"]), [("{1, 2}", 2, 1, False)])


def test_daily_volume_flags_entire_outage_without_affecting_later_days(frame):
    outage_days = range(21, 33)
    duplicated_day = 36
    partial_day = 38
    peak_day = 40
    rows = []
    for day in range(50):
        count = {partial_day: 9, peak_day: 200}.get(day, 8 if day % 7 == 5 else 20)
        copies = 0 if day in outage_days else 2 if day == duplicated_day else 1
        rows += [(n, None, TODAY + timedelta(day)) for n in range(count)] * copies
    report_df = checks.daily_volume(frame(EVENTS_SCHEMA, rows), "at")
    failed_dates = [
        ((TODAY + timedelta(day)).date(),)
        for day in [*outage_days, duplicated_day, partial_day]
    ]
    assert_rows(report_df.filter("NOT passed").select("run_date"), failed_dates)


def test_uncatalogued_channels_suggests_catalog_spelling(frame):
    channels_df = frame(
        "channel STRING", zip(["Mail", " mail", " mail", "radio", None])
    )
    catalog_df = frame("channel STRING", zip(["Mail", "Mail", "unused", None]))
    result_df = consistency.uncatalogued_channels(channels_df, catalog_df)
    assert_rows(result_df, [(" mail", 2, "Mail"), ("radio", 1, None)])


def test_channel_preview_returns_ten_distinct_channels(spark, data_dir):
    preview = collect_tuples(queries.channel_preview(spark, data_dir))
    assert len(set(preview)) == len(preview) == 10
    assert set(preview) <= set(
        run_duckdb(data_dir, "SELECT channel FROM user_session_channel").fetchall()
    )


@pytest.mark.parametrize(
    ("gate", "bad_rows"),
    [
        (gates.not_empty, []),
        (gates.no_duplicate_rows, [(1, None, TODAY)] * 2),
        (gates.require_unique_key("id"), [(None, "a", TODAY), (None, "b", TODAY)]),
        (gates.require_max_lengths({"note": 2}), [(1, "abc", TODAY)]),
        (gates.require_fresh_since("at", date(2024, 1, 15)), [(1, "a", YESTERDAY)]),
    ],
)
def test_quality_gate_accepts_valid_rows_and_rejects_invalid_rows(
    schema, frame, gate, bad_rows
):
    table = schema.table("events")
    good_rows = [(1, "ab", TODAY), (2, None, YESTERDAY)]
    table.publish(frame(EVENTS_SCHEMA, good_rows), [gate])
    with pytest.raises(CheckFailedError, match="events"):
        table.publish(frame(EVENTS_SCHEMA, bad_rows), [gate])
    assert_rows(table.read(), good_rows)
